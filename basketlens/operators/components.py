"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import materialize, materialize_with_cleanup


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return a two-column edge list in both directions, as ``node`` and ``neighbour``."""
    src, dst = edges.columns
    return edges.select(stack(lit(2), src, dst, dst, src)).toDF("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its component's minimum node and size.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. The
    hash changes between iterations, which shrinks any graph by a constant fraction on average, so
    even a long chain converges in O(log n) iterations. Aggregations and splittable joins handle
    high-degree nodes. Each iteration is materialized to truncate lineage and cleaned up at the end.
    """
    labels = materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_graph(edges), "component-labels"
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return splittable_join(labels, components, "label").drop("label")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Contract the graph until no edges remain and return each ``node``'s component ``label``."""
    label_mappings = []
    edges = edges.toDF("one", "other")
    for iteration in count():
        hashed_node, hashed_neighbour = (
            struct(xxhash64(name, lit(iteration)).alias("order"), col(name).alias("id"))
            for name in ("node", "neighbour")
        )
        label = F.min(least(hashed_node, hashed_neighbour))["id"].alias("label")
        label_mapping = materialize(
            symmetrize_edges(edges).groupBy("node").agg(label), "merged-nodes"
        )
        label_mappings.append(label_mapping)

        relabelled_edges = _relabel(
            _relabel(edges, "one", label_mapping), "other", label_mapping
        )
        remaining_edges = relabelled_edges.filter(col("one") != col("other")).select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        edges = materialize(remaining_edges.distinct(), "remaining-edges")
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    while label_mappings:
        labels = _relabel(label_mappings.pop(), "label", labels)
    return labels


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmapped nodes unchanged."""
    joined = splittable_join(df, label_mapping.toDF(column, "_label"), column)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
