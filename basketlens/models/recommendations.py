"""Coupon product recommendations for each household.

Matrix factorization embeddings group products bought by the same households into clusters (the
``shelf`` column). A score is the product's popularity times the household's affinity for its
cluster. The ranking within a cluster is therefore the same for all households, so the exact top N
can be found from each cluster's top products without scoring every household-product pair.
"""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from basketlens.frames import create_empty_df
from basketlens.operators.clustering import fit_clusters
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.operators.ranking import with_row_index
from basketlens.schemas import DOUBLE, INT, TEXT, build_schema
from basketlens.session import get_default_task_count
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables

RECOMMENDATIONS_SCHEMA = build_schema(
    household_key=TEXT, product_rank=INT, product_id=TEXT, score=DOUBLE
)

ALS_RANK = 8
ALS_MAX_ITER = 5

NUM_PRODUCT_CLUSTERS = 8
# Pseudocount added to observed and expected purchases per cluster to smooth affinity toward 1.
AFFINITY_PRIOR = 5
# Candidate ranks are split into buckets of this size so they can be distributed across tasks.
RANK_BUCKET_SIZE = 1_024


def coupon_recommendations(
    spark: SparkSession,
    source: Source,
    count: int = 10,
    held_out_days: int = 91,
    blocks: int = 4,
) -> DataFrame:
    """Recommend to each household ``count`` coupon products that it has not bought yet.

    The last ``held_out_days`` are excluded from training for evaluation; pass 0 to use all data.
    ``blocks`` is the number of ALS user and item blocks; increase it with the Spark cluster size.
    It also determines the random initialization, so changing it changes the scores.
    """
    tables = open_tables(spark, source)
    lines = (
        tables["transaction_data"].select("household_key", "product_id", "day").dropna()
    )
    history = lines.filter(
        col("day") <= lines.agg(F.max("day") - held_out_days).scalar()
    )
    purchases = materialize(history.drop("day").distinct(), "bought")
    if purchases.isEmpty():
        return create_empty_df(spark, RECOMMENDATIONS_SCHEMA)

    products = _cluster_and_rank_products(purchases, tables["coupon"], blocks)
    clustered_purchases = splittable_join(
        purchases, products, "product_id", how="inner"
    )
    candidates = _explode_candidate_ranks(
        _compute_affinities(clustered_purchases, products), count
    )
    unpurchased = candidates.join(
        clustered_purchases.filter("has_coupon"),
        ["household_key", "place"],
        "left_anti",
    )

    rank_window = Window.partitionBy("household_key").orderBy(
        desc("score"), "product_id"
    )
    return (
        splittable_join(unpurchased, products, "place", how="inner")
        .withColumn("score", col("affinity") * col("buyers"))
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= count)
        .select(*RECOMMENDATIONS_SCHEMA.names)
    )


def _fit_product_embeddings(purchases: DataFrame, blocks: int) -> DataFrame:
    """Fit ALS on purchases and return a unit-norm ``features`` vector per ``product_id``."""
    users = with_row_index(
        purchases.select("household_key").distinct(), "user", "household_key"
    )
    items = with_row_index(
        purchases.select("product_id").distinct(), "item", "product_id"
    )
    ratings = splittable_join(
        splittable_join(purchases, users, "household_key"), items, "product_id"
    )
    als = ALS(
        rank=ALS_RANK,
        maxIter=ALS_MAX_ITER,
        regParam=0.05,
        implicitPrefs=True,
        alpha=3.0,
        seed=1,
    )
    model = als.setNumBlocks(blocks).fit(
        ratings.selectExpr("user", "item", "1F AS rating")
    )
    factors = model.itemFactors.join(items, col("id") == col("item"))
    vectors = factors.select("product_id", array_to_vector("features").alias("raw"))
    return (
        Normalizer(inputCol="raw", outputCol="features").transform(vectors).drop("raw")
    )


def _cluster_and_rank_products(
    purchases: DataFrame, coupon: DataFrame, blocks: int
) -> DataFrame:
    """Assign each product a cluster (``shelf``) and a global rank (``place``).

    Products are ordered by cluster, then coupon products first, then by ``buyers`` descending.
    """
    embeddings = materialize(
        _fit_product_embeddings(purchases, blocks), "product-directions"
    )
    cluster_model = fit_clusters(
        embeddings, NUM_PRODUCT_CLUSTERS, maxIter=10, predictionCol="shelf"
    )
    products = (
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(cluster_model.transform(embeddings), "product_id")
        .select("product_id", "buyers", "shelf")
    )
    products = flag_members(products, coupon.select("product_id"), "has_coupon")
    sort_keys = ["shelf", desc("has_coupon"), desc("buyers"), "product_id"]
    return materialize(with_row_index(products, "place", *sort_keys), "shelves")


def _compute_affinities(
    clustered_purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the smoothed ratio of observed to expected purchases per household and cluster."""
    cluster_stats = products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers"),
        F.min("place").alias("top"),
        count_if("has_coupon").alias("offered"),
    )
    purchase_counts = clustered_purchases.groupBy("household_key", "shelf").agg(
        F.count("*").alias("seen"), count_if("has_coupon").alias("seen_offers")
    )
    household_window = Window.partitionBy("household_key")
    cluster_share = col("shelf_buyers") / F.sum("shelf_buyers").over(household_window)
    expected = F.sum("seen").over(household_window) * cluster_share
    cluster_ids = explode(sequence(lit(0), lit(NUM_PRODUCT_CLUSTERS - 1)))
    household_clusters = (
        purchase_counts.select("household_key")
        .distinct()
        .withColumn("shelf", cluster_ids)
    )
    return (
        splittable_join(household_clusters, cluster_stats, "shelf", how="inner")
        .join(purchase_counts, ["household_key", "shelf"], "left")
        .fillna(0)
        .withColumn(
            "affinity", (col("seen") + AFFINITY_PRIOR) / (expected + AFFINITY_PRIOR)
        )
    )


def _explode_candidate_ranks(affinities: DataFrame, count: int) -> DataFrame:
    """Explode each household-cluster pair into enough ranks for ``count`` unpurchased products."""
    last_rank = col("top") + least(col("seen_offers") + count, "offered") - 1
    bucket_ranks = sequence(
        "start", least(col("start") + RANK_BUCKET_SIZE - 1, last_rank)
    )
    return (
        affinities.filter(col("offered") > 0)
        .withColumn("start", explode(sequence("top", last_rank, lit(RANK_BUCKET_SIZE))))
        .repartition(
            get_default_task_count(affinities.sparkSession), "household_key", "start"
        )
        .select("household_key", "affinity", explode(bucket_ranks).alias("place"))
    )
