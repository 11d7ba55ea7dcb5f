"""Reconciliation of the published fact table against its source to find stale days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from basketlens.frames import create_local_df, union_all
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.attribution import Matches, Offers
from basketlens.operators.baskets import enrich_lines
from basketlens.operators.intervals import explode_days
from basketlens.operators.joins import splittable_join
from basketlens.schemas import FACT_SCHEMA, INT, TEXT, build_schema
from basketlens.sources.published_fact import PublishedFact, Run
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables

RUN_RANGES_SCHEMA = build_schema(run_no=INT, rule=TEXT, first_day=INT, last_day=INT)


def _compute_daily_checksums(df: DataFrame, prefix: str) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*FACT_SCHEMA.names, *map(isnull, FACT_SCHEMA.names)).cast(
        "decimal(20, 0)"
    )
    return df.groupBy("day").agg(
        count("*").alias(f"{prefix}_rows"),
        sum_cents().alias(f"{prefix}_sales"),
        F.sum(row_hash).alias(f"{prefix}_checksum"),
    )


def _explode_run_days(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Return one row per run and ``day``, flagged as ``replaced`` if a later run overwrote it."""
    run_ranges = [
        (run_no, policy, day_range.first, day_range.last)
        for run_no, (days, policy) in enumerate(runs)
        for day_range in days.stretches()
    ]
    days = explode_days(create_local_df(spark, run_ranges, RUN_RANGES_SCHEMA))
    is_replaced = col("run_no") < F.max("run_no").over(Window.partitionBy("day"))
    return materialize(days.withColumn("replaced", is_replaced), "run-days")


def stale_days(spark: SparkSession, source: Source, model_root: str) -> DataFrame:
    """List the days of the stored fact table that republishing ``source`` would change.

    Each recorded run is replayed with its own days and match policy. This detects corrections,
    campaign table changes, unpublished days, and late-arriving lines that only change their
    basket's flags on another day. Days are compared by an order-independent checksum.
    """
    tables = open_tables(spark, source)
    fact = PublishedFact(spark, model_root)
    runs = fact.runs()
    latest_policy = runs[-1].matches if runs else Matches.EVERY.value
    lines = splittable_join(
        tables["transaction_data"].dropna(subset="day"),
        _explode_run_days(spark, runs),
        "day",
    ).fillna({"run_no": len(runs), "rule": latest_policy, "replaced": False})

    def recompute_fact(policy: str) -> DataFrame:
        offers = Offers.from_tables(tables, Matches(policy))
        return enrich_lines(
            lines.filter(col("rule") == policy), offers, within=["run_no"]
        )

    current = union_all(
        map(recompute_fact, {latest_policy, *(run.matches for run in runs)})
    )
    return (
        _compute_daily_checksums(fact.read(), "published")
        .join(
            _compute_daily_checksums(current.filter(~col("replaced")), "current"),
            "day",
            "full",
        )
        .fillna(0)
        .filter(col("published_checksum") != col("current_checksum"))
        .select(
            "day",
            "published_rows",
            "current_rows",
            to_dollars(col("current_sales") - col("published_sales")).alias(
                "sales_change"
            ),
        )
    )
