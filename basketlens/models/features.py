"""Point-in-time history features and purchase mix for households."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    posexplode_outer,
    struct,
    when,
)

from basketlens.functions.money import to_dollars
from basketlens.operators.dimensions import with_product_attributes
from basketlens.session import get_task_count_for_rows
from basketlens.sources.storage import materialize

# Default recency, in days, for a household with no prior visits.
NEVER_SEEN_DAYS = 1_000

HISTORY_FEATURES = [
    "log_recency",
    "log_tenure",
    "log_overdue",
    "log_visits",
    "log_visits_28",
    "log_visits_91",
    "log_sales_91",
    "log_coupon_lines",
    "log_coupon_lines_91",
]


def with_history_features(
    df: DataFrame, visits: DataFrame, **periods: Column | int
) -> DataFrame:
    """Add ``HISTORY_FEATURES`` to distinct rows that have a ``household_key`` and ``as_of`` day.

    The features, ``recency_days`` and the ``so_far`` struct use only visits on or before
    ``as_of``. ``so_far`` holds the visit count as ``visits`` and the sum of each visit measure.
    Each entry in ``periods`` adds a similar struct covering that many days after ``as_of``, or
    that many days ending on ``as_of`` if the value is negative.

    Period totals are differences between a household's running totals on two days, looked up in
    one sorted pass. Cost therefore scales with input rows plus visits rather than their product.
    Data is repartitioned by household into enough partitions to keep each sort at a fixed size.
    """
    visits = visits.withColumns({"visits": lit(1), "visit_day": col("day")})
    measures = visits.drop("household_key", "day", "visit_day").columns
    offsets = {"so_far": 0, "month": -28, "quarter": -91} | periods
    probe_days = array(
        *(col("as_of").cast("long") + offset for offset in offsets.values())
    )
    events = df.withColumn("is_subject", lit(True))
    events = materialize(
        events.unionByName(visits, allowMissingColumns=True), "household-events"
    )
    row_count = events.agg(
        count("*") + count("is_subject") * (len(offsets) - 1)
    ).first()[0]
    probes = posexplode_outer(when(col("is_subject"), probe_days)).alias(
        "probe", "probe_day"
    )
    timeline = (
        events.repartition(
            get_task_count_for_rows(events.sparkSession, row_count), "household_key"
        )
        .select("*", probes)
        .withColumn("day", coalesce("probe_day", "day"))
    )

    running_window = (
        Window.partitionBy("household_key")
        .orderBy("day", asc_nulls_first("probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = struct(
        F.min("visit_day").over(running_window).alias("first_day"),
        F.max("visit_day").over(running_window).alias("last_day"),
        *(
            coalesce(F.sum(name).over(running_window), lit(0)).alias(name)
            for name in measures
        ),
    )
    probe_aggs = (
        F.max(when(col("probe") == probe_index, col("running"))).alias(name)
        for probe_index, name in enumerate(offsets)
    )
    snapshots = (
        timeline.withColumn("running", running_totals)
        .filter(isnotnull("probe"))
        .groupBy(*df.columns)
        .agg(*probe_aggs)
    )

    def sum_over_period(period: str) -> Column:
        sign = when(lit(offsets[period]) < 0, -1).otherwise(1)
        deltas = {name: col(period)[name] - col("so_far")[name] for name in measures}
        return struct(*((sign * delta).alias(name) for name, delta in deltas.items()))

    lifetime = col("so_far")
    month = sum_over_period("month")
    quarter = sum_over_period("quarter")
    recency = col("as_of") - lifetime["last_day"]
    tenure = col("as_of") - lifetime["first_day"]
    avg_visit_gap = (tenure - recency + 28) / (lifetime["visits"] + 1)
    raw_features = [
        coalesce(recency, lit(NEVER_SEEN_DAYS)),
        tenure,
        recency / avg_visit_gap,
        lifetime["visits"],
        month["visits"],
        quarter["visits"],
        to_dollars(quarter["sales"]),
        lifetime["coupon_lines"],
        quarter["coupon_lines"],
    ]
    log_features = [
        log1p(greatest(value, lit(0))).alias(name)
        for name, value in zip(HISTORY_FEATURES, raw_features, strict=True)
    ]
    period_totals = [sum_over_period(name).alias(name) for name in periods]
    history_cols = [recency.alias("recency_days"), *log_features, "so_far"]
    return snapshots.select(*df.columns, *history_cols, *period_totals)


def compute_purchase_mix(
    lines: DataFrame, product: DataFrame, attribute: str
) -> DataFrame:
    """Count line items as ``lines`` per household and non-null value of a product attribute."""
    return (
        with_product_attributes(
            lines.select("household_key", "product_id"), product, attribute
        )
        .dropna(subset=["household_key", attribute])
        .groupBy("household_key", attribute)
        .agg(count("*").alias("lines"))
    )
