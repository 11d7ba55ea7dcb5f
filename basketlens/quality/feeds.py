"""Data quality checks for each store's point-of-sale (POS) feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    signum,
    try_add,
)

from basketlens.functions.coupons import is_coupon_line, line_total_aggs
from basketlens.functions.days import (
    day_number,
    day_sequence,
    is_valid_hhmm,
    period_number,
)
from basketlens.functions.money import to_cents, to_dollars
from basketlens.schemas import LINES_SCHEMA
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables, read_lines


def line_consistency_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines with inconsistent column values per store, to find faulty POS terminals.

    A rule is skipped for lines where a value it needs is null.
    """
    quantity = col("quantity")
    sales = to_cents("sales_value")
    violations = {
        "wrong_week": col("week_no") != period_number(col("day"), 7) + 1,
        "impossible_time": ~is_valid_hhmm(col("trans_time")),
        "opposite_signs": signum(quantity) * signum(sales) < 0,
        "sales_without_quantity": (quantity == 0) & (sales != 0),
        "match_without_coupon": (to_cents("coupon_match_disc") != 0)
        & (col("coupon_disc") == 0),
        "coupon_adds_to_price": is_coupon_line() & (col("coupon_disc") * quantity > 0),
    }
    violation_counts = (
        count_if(condition).alias(name) for name, condition in violations.items()
    )
    lines_by_store = read_lines(spark, source).groupBy("store_id")
    return lines_by_store.agg(count("*").alias("line_count"), *violation_counts)


def repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact duplicate lines for each day and store that has any.

    Lines have no ID, so an item scanned twice looks like a line loaded twice, and no other job
    deduplicates them. An ``extra_share`` near 0.5 suggests that the feed was loaded twice.
    """
    duplicate_count = col("count") - 1
    return (
        read_lines(spark, source)
        .groupBy(*LINES_SCHEMA.names)
        .count()
        .groupBy("day", "store_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(duplicate_count).alias("extra_lines"),
            to_dollars(F.sum(duplicate_count * to_cents("sales_value"))).alias(
                "extra_sales"
            ),
        )
        .filter(col("extra_lines") > 0)
        .withColumn("extra_share", col("extra_lines") / col("line_count"))
    )


def store_feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of consecutive days on which a previously active store sent no lines.

    A single store has little effect on the chain's daily volume. ``expected_lines`` applies the
    store's overall share to the chain's lines during the gap, which distinguishes a feed outage
    from a low-volume store. ``is_open`` marks gaps still ongoing on the chain's last day.
    """
    dated_lines = read_lines(spark, source).dropna(subset=["store_id", "day"])
    store_volumes = materialize(
        dated_lines.groupBy("store_id", "day").count(), "store-days"
    )
    store_window = Window.partitionBy("store_id")
    next_day = lead("day").over(store_window.orderBy("day"))
    gaps = store_volumes.select(
        "store_id",
        try_add("day", lit(1)).alias("first_day"),
        coalesce(next_day - 1, store_volumes.agg(F.max("day")).scalar()).alias(
            "last_day"
        ),
        next_day.isNull().alias("is_open"),
        F.sum("count").over(store_window).alias("store_lines"),
    )
    chain_volumes = store_volumes.groupBy("day").agg(
        F.sum("count").alias("chain_lines")
    )
    store_share = col("store_lines") / store_volumes.agg(F.sum("count")).scalar()
    return (
        gaps.withColumn("day", explode(day_sequence(col("first_day"), col("last_day"))))
        .join(chain_volumes, "day", "left")
        .groupBy(*gaps.columns)
        .agg(coalesce(F.sum("chain_lines"), lit(0)).alias("chain_lines"))
        .withColumn("expected_lines", store_share * col("chain_lines"))
        .drop("store_lines", "chain_lines")
    )


def late_line_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile line arrival delays in days, to size the nightly reload's lookback window.

    ``covered_share`` is the share of lines that a lookback of ``days_late`` days would capture, and
    ``complete_day_share`` is the share of days that it would load completely. Lines that arrive
    early count as on time, and lines with a null day are excluded.
    """
    days_late = greatest(day_number("received_at") - col("day"), lit(0)).alias(
        "days_late"
    )
    dated_lines = open_tables(spark, source)["transaction_feed"].dropna(subset="day")
    is_max_delay = col("days_late") == F.max("days_late").over(
        Window.partitionBy("day")
    )
    delays = (
        dated_lines.groupBy("day", days_late)
        .agg(*line_total_aggs())
        .withColumn("completes_day", is_max_delay)
        .groupBy("days_late")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("coupon_lines").alias("coupon_lines"),
            to_dollars(F.sum("sales")).alias("sales"),
            count_if("completes_day").alias("days"),
        )
    )
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shares = {
        name: F.sum(measure).over(cumulative_window) / F.sum(measure).over(total_window)
        for name, measure in {
            "covered_share": "line_count",
            "complete_day_share": "days",
        }.items()
    }
    return delays.withColumns(shares).drop("days")
