"""Household-level streaming tables in which late data can update earlier results.

Both jobs persist their state in tables. Each micro-batch is pre-aggregated, so the raw rows of
a heavily skewed household key never end up in a single task. The job then reads only the state
partitions that contain the micro-batch's households or days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_add,
    xxhash64,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import to_cents, columns_to_dollars
from basketlens.operators.intervals import sessionize_intervals, interval_bounds_aggs
from basketlens.operators.joins import splittable_join
from basketlens.operators.redemptions import (
    COUPON_KEY,
    VISIT_KEY,
    join_redeemed_coupons,
)
from basketlens.operators.visits import aggregate_household_visits
from basketlens.schemas import BIGINT, DATASET_SCHEMAS, DOUBLE, INT, TEXT, build_schema
from basketlens.sources.keyed_table import KeyedTable
from basketlens.sources.storage import store, create_work_folder
from basketlens.sources.tables import Source, open_tables
from basketlens.streaming.arrivals import (
    MicroBatchStore,
    period_start_expr,
    collect_period_starts,
)
from basketlens.streaming.runner import open_stream, run

SESSIONS_SCHEMA = build_schema(
    household_key=TEXT,
    first_day=INT,
    last_day=INT,
    line_count=BIGINT,
    coupon_lines=BIGINT,
    sales=DOUBLE,
)

# Sessions are partitioned by a hash of the household key, so this must not change for an existing table.
SESSION_BUCKETS = 64

PURCHASES_SCHEMA = build_schema(
    household_key=TEXT, day=INT, product_id=TEXT, count=BIGINT
)
REDEMPTION_COLUMNS = DATASET_SCHEMAS["coupon_redempt"].names
RECONCILED_REDEMPTIONS_SCHEMA = build_schema(
    *DATASET_SCHEMAS["coupon_redempt"], backing_lines=BIGINT, purchase_day=INT
)


def stream_shopping_spells(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
    max_gap_days: int = 28,
) -> DataFrame:
    """Sessionize each household's visits, allowing at most ``max_gap_days`` between visits.

    New visits are merged with their households' existing sessions. The upsert replaces all of a
    household's rows, so two sessions bridged by a late line are merged into one.
    """
    root = root or create_work_folder(spark, "spells")
    bucket = pmod(xxhash64("household_key"), lit(SESSION_BUCKETS))
    table = KeyedTable(
        spark, f"{root}/table", SESSIONS_SCHEMA, ["household_key"], part=bucket
    )

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        visits = aggregate_household_visits(lines).withColumn("last_day", col("day"))
        visits = visits.withColumnRenamed("day", "first_day")
        affected_households = visits.select("household_key").distinct()
        bucket_ids = [
            bucket_id for (bucket_id,) in lines.select(bucket).distinct().collect()
        ]
        existing = table.read(bucket_ids).join(
            affected_households, "household_key", "left_semi"
        )
        intervals = visits.unionByName(existing.withColumn("sales", to_cents("sales")))
        sum_aggs = (
            F.sum(name).alias(name) for name in ("line_count", "coupon_lines", "sales")
        )
        sessions = (
            sessionize_intervals(intervals, "household_key", max_gap_days)
            .groupBy("household_key", "spell_no")
            .agg(*interval_bounds_aggs(), *sum_aggs)
        )
        table.upsert(sessions.withColumns(columns_to_dollars("sales")), batch_id)

    lines = open_stream(spark, source, "transaction_data")
    projected = lines.select("household_key", "day", "sales_value", "coupon_disc")
    run(spark, projected.writeStream.foreachBatch(merge_batch), root, every)
    return table.read()


def stream_redemption_match(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
    max_delay_days: int = 7,
) -> DataFrame:
    """Reconcile logged redemptions with coupon purchases, regardless of arrival order.

    A line matches a redemption if the household bought one of the coupon's products on that day or
    up to ``max_delay_days`` earlier. Each micro-batch is stored, then match counts are recomputed
    for new redemptions and for those its purchases could match. Redemptions are deduplicated.
    """
    root = root or create_work_folder(spark, "redemptions")
    coupon = open_tables(spark, source)["coupon"]
    table = KeyedTable(
        spark,
        f"{root}/table",
        RECONCILED_REDEMPTIONS_SCHEMA,
        REDEMPTION_COLUMNS,
        part=period_start_expr(),
    )
    purchase_store = MicroBatchStore(spark, f"{root}/arrivals", PURCHASES_SCHEMA)
    is_redemption = isnotnull("coupon_upc")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = store(batch_df.groupBy(*batch_df.columns).count(), f"{root}/arrived")
        purchase_store.add(incoming.filter(~is_redemption), batch_id)

        lookup_keys = _explode_day_offsets(
            incoming.filter(~is_redemption).select(*VISIT_KEY), 0, max_delay_days
        )
        existing = table.read(collect_period_starts(lookup_keys))
        affected = splittable_join(
            existing, lookup_keys.distinct(), *VISIT_KEY, how="left_semi"
        )
        redemptions = (
            incoming.filter(is_redemption)
            .select(*REDEMPTION_COLUMNS)
            .unionByName(affected.select(*REDEMPTION_COLUMNS))
        )
        redemptions = store(redemptions.distinct(), f"{root}/recount")

        candidates = purchase_store.read(
            collect_period_starts(_explode_day_offsets(redemptions, -max_delay_days, 0))
        )
        table.upsert(
            _count_matching_purchases(redemptions, candidates, coupon, max_delay_days),
            batch_id,
        )

    redemption_log = (
        open_stream(spark, source, "coupon_redempt")
        .select(*REDEMPTION_COLUMNS)
        .dropna()
    )
    lines = open_stream(spark, source, "transaction_data").filter(is_coupon_line())
    events = redemption_log.unionByName(
        lines.select(*VISIT_KEY, "product_id").dropna(), allowMissingColumns=True
    )
    run(spark, events.writeStream.foreachBatch(match_batch), root, every)
    return table.read()


def _explode_day_offsets(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
    """Repeat each row with ``day`` shifted by every offset from ``min_offset`` to ``max_offset`` inclusive."""
    exploded = df.withColumn(
        "shift", explode(sequence(lit(min_offset), lit(max_offset)))
    )
    return exploded.withColumn("day", try_add("day", "shift")).drop("shift")


def _count_matching_purchases(
    redemptions: DataFrame, purchases: DataFrame, coupon: DataFrame, max_delay_days: int
) -> DataFrame:
    purchases_by_coupon = (
        join_redeemed_coupons(
            purchases, _explode_day_offsets(redemptions, -max_delay_days, 0), coupon
        )
        .groupBy(*VISIT_KEY, *COUPON_KEY)
        .agg(F.sum("count").alias("lines"), F.max("day").alias("purchase_day"))
    )
    match_counts = (
        _explode_day_offsets(purchases_by_coupon, 0, max_delay_days)
        .groupBy(*REDEMPTION_COLUMNS)
        .agg(
            F.sum("lines").alias("backing_lines"),
            F.max("purchase_day").alias("purchase_day"),
        )
    )
    return redemptions.join(match_counts, REDEMPTION_COLUMNS, "left").fillna(
        0, "backing_lines"
    )
