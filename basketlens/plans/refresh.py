"""Incrementally refresh stored tables from nightly, intraday and corrective reloads.

Applying batches sequentially would rewrite a day once per reload. Since a batch fully overwrites
its days, only the latest batch per day matters, so all pending batches are applied in a single
write with the same result. Each batch is applied only once, so it should not be listed in
``refresh_batches`` until all of its lines have arrived.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from basketlens.frames import create_empty_df
from basketlens.functions.coupons import line_total_aggs
from basketlens.functions.money import (
    to_cents,
    to_dollars,
    columns_to_dollars,
    sum_cents,
    sum_where,
)
from basketlens.operators.attribution import Offers
from basketlens.operators.baskets import enrich_lines
from basketlens.operators.joins import splittable_join
from basketlens.operators.reloads import (
    get_latest_batch_per_day,
    filter_lines_in_batch_range,
    filter_latest_batch_rows,
)
from basketlens.schemas import (
    BIGINT,
    DOUBLE,
    FACT_SCHEMA,
    INT,
    LINES_SCHEMA,
    SCHEMAS,
    TEXT,
    build_schema,
)
from basketlens.sources.day_table import DayTable
from basketlens.sources.keyed_table import KeyedTable
from basketlens.sources.storage import (
    exists,
    materialize,
    read_metadata,
    create_work_folder,
    write_metadata,
)
from basketlens.sources.tables import Source, open_tables

DAILY_KPIS_SCHEMA = build_schema(
    day=INT,
    store_id=TEXT,
    line_count=BIGINT,
    coupon_lines=BIGINT,
    sales=DOUBLE,
    coupon_disc=DOUBLE,
    batch_id=BIGINT,
)


@dataclass(frozen=True)
class LoadLog:
    """Tracks the initial load and the batches applied to a stored table.

    A step is logged only after its write, so it is repeated if a run is interrupted in between.
    Logged batches are skipped, and late-arriving older batches cannot overwrite their days.
    """

    spark: SparkSession
    folder: str

    def has_first_load(self) -> bool:
        """Return whether the initial load has completed."""
        return read_metadata(self.spark, f"{self.folder}/first_load.json") is not None

    def record_first_load(self) -> None:
        """Mark the initial load as complete."""
        write_metadata(
            self.spark, f"{self.folder}/first_load.json", {"status": "written"}
        )

    def waiting(self, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the pending batches and the ``(day, batch_id)`` pairs where they are the latest."""
        schema = SCHEMAS["refresh_batches"]
        path = f"{self.folder}/batches"
        applied = create_empty_df(self.spark, schema)
        if exists(self.spark, path):
            applied = self.spark.read.schema(schema).parquet(path)
        pending = batches.join(applied, "batch_id", "left_anti")
        latest_batches = get_latest_batch_per_day(applied.unionByName(pending)).join(
            pending, "batch_id", "left_semi"
        )
        return pending, materialize(latest_batches, "reloaded-days")

    def record(self, batches: DataFrame) -> None:
        """Mark ``batches`` as applied."""
        batches.write.parquet(f"{self.folder}/batches", mode="append")


def refresh_days(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Refresh and return the day-partitioned fact table under ``root``.

    The first run loads ``transaction_data``; every run then applies any pending batches. A batch
    overwrites its days even if it is empty, and basket flags are computed within each batch.
    """
    root = root or create_work_folder(spark, "fact")
    tables = open_tables(spark, source)
    offers = Offers.from_tables(tables)
    fact = DayTable(spark, f"{root}/transactions", FACT_SCHEMA)
    load_log = LoadLog(spark, f"{root}/loads")

    if not load_log.has_first_load():
        fact.write_days(
            enrich_lines(tables["transaction_data"].dropna(subset="day"), offers)
        )
        load_log.record_first_load()

    pending_batches, latest_batches = load_log.waiting(tables["refresh_batches"])
    if not latest_batches.isEmpty():
        lines = filter_lines_in_batch_range(
            tables["refresh_lines"], pending_batches
        ).drop("received_at")
        reloaded_lines = filter_latest_batch_rows(
            enrich_lines(lines, offers, within=["batch_id"]), latest_batches
        )
        fact.replace_days(reloaded_lines.select(*FACT_SCHEMA.names), latest_batches)
        load_log.record(pending_batches)
    return fact.read()


def compute_daily_kpis(lines: DataFrame) -> DataFrame:
    """Aggregate line count, coupon lines, sales and coupon discount per batch, day and store."""
    return (
        lines.dropna(subset="day")
        .groupBy("batch_id", "day", "store_id")
        .agg(*line_total_aggs(), sum_cents("coupon_disc").alias("coupon_disc"))
        .withColumns(columns_to_dollars("sales", "coupon_disc"))
    )


def upsert_daily_kpis(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Upsert pending batches into the dashboard's daily KPI table under ``root`` and return it.

    A batch replaces all rows for its days, so stores missing from a reloaded day are deleted.
    ``batch_id`` is null for rows that still come from the initial load.
    """
    root = root or create_work_folder(spark, "daily-kpis")
    tables = open_tables(spark, source)
    kpi_table = KeyedTable(spark, f"{root}/daily_kpis", DAILY_KPIS_SCHEMA, ["day"])
    load_log = LoadLog(spark, f"{root}/daily_kpi_loads")

    if not load_log.has_first_load():
        null_batch_id = lit(None).cast("long")
        kpi_table.upsert(
            compute_daily_kpis(
                tables["transaction_data"].withColumn("batch_id", null_batch_id)
            )
        )
        load_log.record_first_load()

    pending_batches, latest_batches = load_log.waiting(tables["refresh_batches"])
    if not latest_batches.isEmpty():
        kpi_table.upsert(
            compute_daily_kpis(
                filter_latest_batch_rows(tables["refresh_lines"], latest_batches)
            ),
            replaced=latest_batches,
        )
        load_log.record(pending_batches)
    return kpi_table.read()


def refresh_change_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each reloaded day's latest batch with the initial load.

    Lines have no ID, so they are compared on all columns and by occurrence count. A corrected line
    counts as one removed and one added.
    """
    tables = open_tables(spark, source)
    latest_batches = get_latest_batch_per_day(tables["refresh_batches"])
    initial_lines = splittable_join(
        tables["transaction_data"], latest_batches, "day", how="left_semi"
    )
    reloaded_lines = filter_latest_batch_rows(tables["refresh_lines"], latest_batches)

    is_reloaded = isnotnull("batch_id")
    line_counts = (
        initial_lines.unionByName(reloaded_lines, allowMissingColumns=True)
        .groupBy(*LINES_SCHEMA.names)
        .agg(
            count_if(~is_reloaded).alias("before"), count_if(is_reloaded).alias("after")
        )
    )
    count_diff = col("after") - col("before")
    changes = line_counts.groupBy("day").agg(
        F.sum("before").alias("lines_before"),
        F.sum("after").alias("lines_after"),
        sum_where(count_diff, count_diff > 0).alias("lines_added"),
        sum_where(-count_diff, count_diff < 0).alias("lines_removed"),
        to_dollars(F.sum(count_diff * to_cents("sales_value"))).alias("sales_change"),
    )
    return latest_batches.join(changes, "day", "left").fillna(0)
