"""Household segments and lookalike audiences built from purchase history."""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from basketlens.frames import create_empty_df, collect_bounded
from basketlens.models.features import compute_purchase_mix
from basketlens.operators.attribution import get_coupon_lines
from basketlens.operators.clustering import fit_clusters
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.operators.neighbours import find_nearest_neighbours
from basketlens.operators.ranking import with_row_index
from basketlens.schemas import BIGINT, DOUBLE, INT, TEXT, build_schema
from basketlens.session import run_concurrently
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables

MAX_DEPARTMENTS = 10_000
SEGMENTS_SCHEMA = build_schema(
    household_key=TEXT, line_count=BIGINT, segment=INT, distance=DOUBLE
)

# Distances below this are floating-point noise between equal profiles.
PROFILE_TOLERANCE = 1e-12


def household_segments(
    spark: SparkSession, source: Source, segments: int = 6, starts: int = 2
) -> DataFrame:
    """Cluster households by the share of their line items in each department.

    Runs k-means with ``starts`` different seeds and keeps the model with the lowest training cost.
    There are fewer than ``segments`` clusters only if there are fewer distinct profiles.
    ``distance`` is the Euclidean distance to the segment's centroid.
    """
    tables = open_tables(spark, source)
    mix = compute_purchase_mix(
        tables["transaction_data"], tables["product"], "department"
    )
    mix = materialize(mix, "department-mix")
    departments = collect_bounded(
        mix.select("department").distinct(), MAX_DEPARTMENTS, "departments"
    )
    if not departments:
        return create_empty_df(spark, SEGMENTS_SCHEMA)
    profiles = materialize(
        _build_share_profiles(mix, sorted(name for (name,) in departments)), "shares"
    )
    profiles = profiles.withColumn("features", array_to_vector("shares"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return fit_clusters(profiles, segments, seed, maxIter=50, tol=1e-3)

    best_model = min(
        run_concurrently(spark, fit_kmeans, range(starts)),
        key=lambda model: model.summary.trainingCost,
    )
    assignments = best_model.transform(profiles).withColumnRenamed(
        "prediction", "segment"
    )
    return _fill_empty_segments_and_add_distance(assignments, segments).select(
        *SEGMENTS_SCHEMA.names
    )


def _build_share_profiles(mix: DataFrame, departments: list[str]) -> DataFrame:
    """Return each household's ``line_count`` and its ``shares`` of line items by department."""
    positions = list(range(1, len(departments) + 1))
    households = (
        mix.withColumn("place", array_position(lit(departments), col("department")))
        .groupBy("household_key")
        .pivot("place", positions)
        .sum("lines")
        .fillna(0)
        .select("household_key", array(*map(str, positions)).alias("lines"))
        .withColumn("line_count", expr("aggregate(lines, 0L, (total, n) -> total + n)"))
    )
    shares = transform("lines", lambda count: count / col("line_count"))
    return households.select("household_key", "line_count", shares.alias("shares"))


def _fill_empty_segments_and_add_distance(
    assignments: DataFrame, num_segments: int
) -> DataFrame:
    """Fill each empty segment with the profile farthest from its centroid and add ``distance``."""
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    squared_diffs = zip_with("shares", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    while True:
        centroids = materialize(
            assignments.groupBy("segment").agg(centroid), "segment-means"
        )
        with_distance = assignments.join(centroids, "segment").withColumn(
            "distance", distance
        )
        empty_segments = set(range(num_segments)) - {
            row.segment for row in centroids.select("segment").collect()
        }
        if not empty_segments:
            return with_distance
        farthest = with_distance.orderBy(desc("distance"), "household_key").first()
        if farthest.distance < PROFILE_TOLERANCE:
            return with_distance
        new_segment = when(col("shares") == lit(farthest.shares), min(empty_segments))
        assignments = assignments.withColumn(
            "segment", coalesce(new_segment, "segment")
        )


def lookalike_households(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Find the most similar coupon users for each household that has never used a coupon.

    Households are compared by the cosine similarity of their line counts per commodity.
    Similarities are exact; the nearest-neighbour search is approximate, with about 90% recall.
    """
    tables = open_tables(spark, source)
    commodities = tables["product"].select("commodity_desc").dropna().distinct()
    mix = compute_purchase_mix(
        tables["transaction_data"], tables["product"], "commodity_desc"
    )
    entry = struct("features", col("lines").alias("weights"))
    profiles = (
        splittable_join(
            mix,
            with_row_index(commodities, "features", "commodity_desc"),
            "commodity_desc",
        )
        .groupBy("household_key")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            col("household_key").alias("key"), "entries.features", "entries.weights"
        )
    )
    coupon_users = get_coupon_lines(tables).select(col("household_key").alias("key"))
    profiles = materialize(
        flag_members(profiles, coupon_users, "is_user"), "commodity-profiles"
    )
    neighbours = find_nearest_neighbours(
        seekers=profiles.filter(~col("is_user")).drop("is_user"),
        candidates=profiles.filter("is_user").drop("is_user"),
        count=count,
    )
    return neighbours.toDF(
        "household_key", "neighbour_rank", "neighbour_key", "similarity"
    )
