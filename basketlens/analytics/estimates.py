"""Sketches, samples and confidence intervals for dashboards that accept a known error for speed."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import to_dollars, sum_where
from basketlens.operators.baskets import (
    aggregate_baskets,
    get_matching_basket_ids,
    filter_basket_lines,
)
from basketlens.operators.dimensions import with_product_attributes
from basketlens.operators.joins import flag_members
from basketlens.schemas import DOUBLE, INT, LINES_SCHEMA, build_schema
from basketlens.session import get_default_task_count
from basketlens.sources.storage import materialize, store, create_work_folder
from basketlens.sources.tables import Source, open_tables, read_lines

HOUSEHOLD_BATCH_SIZE = 256

# 2 ** 13 HyperLogLog (HLL) registers give distinct counts a standard error of about 1.2%.
SKETCH_BITS = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in a product's count is at most about 0.02% of all lines.
MAX_TRACKED_PRODUCTS = 10_000

HOUSEHOLD_TOTAL_COLUMNS = [
    "sales_with",
    "baskets_with",
    "sales_without",
    "baskets_without",
]
RESAMPLE_TOTALS_SCHEMA = build_schema(
    resample=INT, **dict.fromkeys(HOUSEHOLD_TOTAL_COLUMNS, DOUBLE)
)


def build_reach_sketches(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Build line counts and HLL sketches of shoppers and coupon users per department and week."""

    def household_sketch_agg(condition: Column) -> Column:
        # Hash the key first: HLL sketches ignore empty strings, which are valid keys here.
        household_hash = when(
            condition & isnotnull("household_key"), xxhash64("household_key")
        )
        return hll_sketch_agg(household_hash, SKETCH_BITS)

    return (
        with_product_attributes(lines, product, "department")
        .groupBy("department", "week_no")
        .agg(
            count("*").alias("line_count"),
            household_sketch_agg(lit(True)).alias("households"),
            household_sketch_agg(is_coupon_line()).alias("coupon_households"),
        )
    )


def reach_aggs() -> list[Column]:
    """Return aggregates that roll up any grouping or subset of ``build_reach_sketches`` rows."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("households", "coupon_households")
    )
    return [F.sum("line_count").alias("line_count"), *estimates]


def approx_household_reach(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Estimate distinct shoppers and coupon users by department and week, with subtotals.

    The sketches are written to ``reach_summaries`` under ``root``, and every grain is computed
    from them without rescanning the transaction lines.
    """
    tables = open_tables(spark, source)
    path = f"{root or create_work_folder(spark, 'reach')}/reach_summaries"
    sketches = store(
        build_reach_sketches(tables["transaction_data"], tables["product"]), path
    )
    grain = lit(["department_week", "department", "week", "total"])[grouping_id()]
    reach = sketches.cube("department", "week_no").agg(
        grain.alias("grain"), *reach_aggs()
    )
    return reach.select("grain", *sketches.columns)


def approx_basket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 basket value per store, with and without a coupon.

    Each estimate is an observed basket value with a rank error of at most 0.1%.
    """
    quantiles = percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        aggregate_baskets(
            read_lines(spark, source), F.min("store_id").alias("store_id")
        )
        .groupBy("store_id", "basket_with_disc")
        .agg(
            count("*").alias("baskets"),
            *(
                to_dollars(quantiles[i]).alias(name)
                for i, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.0015
) -> DataFrame:
    """Return products whose estimated share of coupon or non-coupon lines is >= ``min_share``.

    Each task shuffles one fixed-size top-k sketch per group instead of a count for every product.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = max(top_k, MAX_TRACKED_PRODUCTS)
    sketch = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(max_tracked)
    )
    products = inline("top").alias("product_id", "estimated_lines")
    return (
        read_lines(spark, source)
        .dropna(subset="product_id")
        .groupBy(is_coupon_line().alias("with_coupon"))
        .agg(sketch.alias("top"), count("*").alias("total_lines"))
        .select("with_coupon", products, "total_lines")
        .where(col("estimated_lines") >= col("total_lines") * min_share)
    )


def basket_sample(spark: SparkSession, source: Source, one_in: int = 10) -> DataFrame:
    """Return a weighted, stratified sample of whole baskets.

    All coupon baskets are kept, and the rest are sampled at a rate of ``1 / one_in``. Sampling
    uses a hash of the basket ID, so it is deterministic.
    """
    lines = filter_basket_lines(read_lines(spark, source))
    is_sampled = xxhash64("basket_id") / 2.0**64 + 0.5 < 1 / one_in
    weight = when(col("basket_with_disc"), 1).otherwise(one_in)
    coupon_baskets = materialize(
        get_matching_basket_ids(lines, is_coupon_line()), "coupon-baskets"
    )
    return (
        flag_members(lines, coupon_baskets, "basket_with_disc")
        .where(col("basket_with_disc") | is_sampled)
        .select(*LINES_SCHEMA.names, weight.alias("sample_weight"))
    )


def poisson_weights(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` Poisson(1) variates for each 64-bit seed using SplitMix64."""
    bits = seeds[:, None] + np.arange(1, num_draws + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    return np.searchsorted(cdf, (bits ^ bits >> 31) / 2**64).astype(float)


def coupon_gap_interval(
    spark: SparkSession, source: Source, resamples: int = 2_000
) -> DataFrame:
    """Estimate mean coupon minus non-coupon basket value, with a 95% bootstrap confidence interval.

    Baskets within a household are correlated, so whole households are resampled (cluster
    bootstrap). Poisson weights are seeded by the household key, so resampling takes a single pass,
    needs no coordination between tasks and is deterministic.
    """
    household_key = F.min("household_key").alias("household_key")
    has_coupon = col("basket_with_disc")
    household_totals = (
        aggregate_baskets(read_lines(spark, source), household_key)
        .dropna(subset="household_key")
        .groupBy("household_key")
        .agg(
            sum_where(col("sales"), has_coupon).alias("sales_with"),
            count_if(has_coupon).alias("baskets_with"),
            sum_where(col("sales"), ~has_coupon).alias("sales_without"),
            count_if(~has_coupon).alias("baskets_without"),
        )
        .select(xxhash64("household_key").alias("seed"), *HOUSEHOLD_TOTAL_COLUMNS)
    )
    household_totals = materialize(household_totals, "household-baskets")

    def resample_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(HOUSEHOLD_TOTAL_COLUMNS), resamples))
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            totals = batch[HOUSEHOLD_TOTAL_COLUMNS].to_numpy(float)
            for start in range(0, len(seeds), HOUSEHOLD_BATCH_SIZE):
                chunk = slice(start, start + HOUSEHOLD_BATCH_SIZE)
                sums += totals[chunk].T @ poisson_weights(seeds[chunk], resamples)
        yield pd.DataFrame(
            {"resample": range(resamples), **dict(zip(HOUSEHOLD_TOTAL_COLUMNS, sums))}
        )

    def mean_basket_value(suffix: str) -> Column:
        return try_divide(
            to_dollars(F.sum(f"sales_{suffix}")), F.sum(f"baskets_{suffix}")
        )

    gap = (mean_basket_value("with") - mean_basket_value("without")).alias("gap")
    repartitioned = household_totals.repartition(get_default_task_count(spark), "seed")
    bootstrap_gaps = (
        repartitioned.mapInPandas(resample_partition, RESAMPLE_TOTALS_SCHEMA)
        .groupBy("resample")
        .agg(gap)
    )
    return (
        household_totals.agg(count("*").alias("households"), gap)
        .withColumn(
            "bounds", bootstrap_gaps.agg(percentile("gap", [0.025, 0.975])).scalar()
        )
        .selectExpr(
            "households", "gap", "bounds[0] AS gap_low", "bounds[1] AS gap_high"
        )
    )
