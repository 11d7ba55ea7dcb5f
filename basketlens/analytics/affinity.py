"""Market basket analysis for choosing which products a coupon or bundle should cover."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
    try_divide,
)

from basketlens.operators.components import symmetrize_edges, connected_components
from basketlens.operators.dimensions import get_basket_items
from basketlens.operators.itemsets import find_frequent_itemsets
from basketlens.operators.pairs import find_frequent_pairs
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables, read_lines


def product_pair_affinity(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent products.
    """
    lines = read_lines(spark, source)
    total_baskets = lines.agg(count_distinct("basket_id").cast("double")).scalar()
    lift = (
        col("baskets")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return find_frequent_pairs(lines, min_baskets).withColumn("lift", lift)


def product_affinity_groups(
    spark: SparkSession, source: Source, min_baskets: int = 5, one_in: int = 20
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and their
    Jaccard similarity is at least ``1 / one_in``. ``group_id`` is the group's minimum product ID.
    """
    union_size = col("baskets_a") + col("baskets_b") - col("baskets")
    pairs = find_frequent_pairs(
        read_lines(spark, source), min_baskets, max_ratio=one_in
    )
    edges = pairs.filter(col("baskets") * one_in >= union_size).select(
        "product_a", "product_b"
    )
    edges = materialize(edges, "product-links")
    degrees = symmetrize_edges(edges).groupBy("node").count()
    return (
        connected_components(edges)
        .join(degrees, "node")
        .select(
            col("node").alias("product_id"),
            col("component").alias("group_id"),
            col("component_size").alias("group_size"),
            col("count").alias("links"),
        )
    )


def frequent_commodity_sets(
    spark: SparkSession, source: Source, min_baskets: int = 20, one_in: int = 200
) -> DataFrame:
    """Return commodity itemsets in at least ``min_baskets`` baskets with support >= ``1 / one_in``.

    Commodities are deduplicated per basket, so each item array is bounded by the number of
    distinct commodities, regardless of the basket's line count.
    """
    tables = open_tables(spark, source)
    lines = get_basket_items(
        tables["transaction_data"], tables["product"], "commodity_desc"
    )
    items = collect_set("commodity_desc").alias("items")
    baskets = lines.groupBy("basket_id").agg(items).drop("basket_id")
    baskets = materialize(baskets, "basket-commodities")
    total_baskets = baskets.count()
    return find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(total_baskets / one_in))
    ).select(
        array_join(sort_array("items"), "|").alias("commodities"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
