"""Frequent itemset mining using level-wise Apriori with bitmap support counting.

Self-joining the frequent itemsets of size k generates the candidates of size k + 1. Support is
counted per tile (a block of baskets paired with a partition of the candidates) and then summed.
Total work scales linearly with the number of baskets, while memory per task stays constant.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from basketlens.frames import create_empty_df, union_all
from basketlens.schemas import BIGINT, TEXT, build_schema
from basketlens.session import get_task_count_for_rows
from basketlens.sources.storage import materialize, materialize_with_cleanup

ITEMSETS_SCHEMA = build_schema(items=ArrayType(TEXT), baskets=BIGINT)

BASKETS_PER_BLOCK = 1 << 17
ITEMSETS_PER_TILE = 100_000

# The block size is reduced if the bitmaps of all frequent items would exceed this many bits.
MAX_BLOCK_BITS = 1 << 29
ITEMSET_BATCH_SIZE = 64


def find_frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int,
    block: int = BASKETS_PER_BLOCK,
    tile_sets: int = ITEMSETS_PER_TILE,
) -> DataFrame:
    """Return the itemsets found in at least ``min_baskets`` baskets, with their ``baskets`` count.

    Each basket's ``items`` is an array of distinct strings. The result stays on the executors.
    """
    spark = baskets.sparkSession
    basket_count = baskets.count()
    min_baskets = max(min_baskets, 1)
    if basket_count < min_baskets:
        return create_empty_df(spark, ITEMSETS_SCHEMA)

    def filter_by_support(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        return materialize(
            totals.filter(col("baskets") >= min_baskets), "sets-of-one-size"
        )

    def run_apriori() -> DataFrame:
        item_counts = (
            baskets.select(explode("items").alias("item")).groupBy("item").count()
        )
        levels = [
            filter_by_support(
                item_counts.select(array("item"), "count").toDF(*ITEMSETS_SCHEMA.names)
            )
        ]
        block_count = math.ceil(
            basket_count * max(1 / block, levels[0].count() / MAX_BLOCK_BITS)
        )
        inverted_index = _build_inverted_index(baskets, levels[0], block_count)
        while True:
            candidates = materialize(
                _generate_candidates(levels[-1], len(levels)), "candidate-sets"
            )
            partition_count = math.ceil(candidates.count() / tile_sets)
            if not partition_count:
                return union_all(levels)
            levels.append(
                filter_by_support(
                    _count_support_by_block(
                        candidates, inverted_index, block_count, partition_count
                    )
                )
            )

    return materialize_with_cleanup(spark, run_apriori, "frequent-sets")


def _build_inverted_index(
    baskets: DataFrame, frequent_items: DataFrame, block_count: int
) -> DataFrame:
    """Build a posting list of basket IDs for each ``block`` and frequent ``item``."""
    # The generated IDs are materialized so they stay stable across retries.
    baskets_with_ids = baskets.select(
        "items", monotonically_increasing_id().alias("basket")
    )
    inverted_index = (
        materialize(baskets_with_ids, "numbered-baskets")
        .withColumn("block", pmod(xxhash64("basket"), lit(block_count)).cast("int"))
        .repartitionById(block_count, "block")
        .select("block", "basket", explode("items").alias("item"))
        .groupBy("block", "item")
        .agg(collect_list("basket").alias("holders"))
        .join(
            frequent_items.select(explode("items").alias("item")), "item", "left_semi"
        )
    )
    return materialize(inverted_index, "item-holders")


def _generate_candidates(sets: DataFrame, size: int) -> DataFrame:
    """Join sorted frequent itemsets that differ only in their last item.

    A candidate is pruned unless its suffix (all items but the first) is also frequent.
    """
    prefix_and_last = sets.select(
        F.slice("items", 1, size - 1), element_at("items", size)
    )
    return (
        prefix_and_last.toDF("stem", "one")
        .join(prefix_and_last.toDF("stem", "other"), "stem")
        .filter(col("one") < col("other"))
        .select(concat("stem", array("one", "other")).alias("items"))
        .withColumn("tail", F.slice("items", 2, size))
        .join(sets.select(col("items").alias("tail")), "tail", "left_semi")
        .select("items")
    )


def _count_support_by_block(
    candidates: DataFrame,
    inverted_index: DataFrame,
    block_count: int,
    partition_count: int,
) -> DataFrame:
    """Return one support count per candidate and basket block in which it occurs."""
    tile_keys = ["block", "part"]
    task_count = get_task_count_for_rows(
        inverted_index.sparkSession, block_count * partition_count, per_task=1
    )
    itemsets = candidates.select(
        "items",
        pmod(xxhash64("items"), lit(partition_count)).cast("int").alias("part"),
        explode(sequence(lit(0), lit(block_count - 1))).alias("block"),
    )
    postings = inverted_index.withColumn(
        "part", explode(sequence(lit(0), lit(partition_count - 1)))
    )
    itemsets, postings = (
        df.repartition(task_count, *tile_keys).groupBy(*tile_keys)
        for df in (itemsets, postings)
    )
    return itemsets.cogroup(postings).applyInArrow(_count_tile_support, ITEMSETS_SCHEMA)


def _count_tile_support(sets: pa.Table, held: pa.Table) -> pa.Table:
    """Count support for same-size itemsets by intersecting item bitmaps (one bit per basket)."""
    counts = np.zeros(len(sets), np.int64)
    if len(sets) and len(held):
        bitmaps = _build_bitmaps(held["holders"].combine_chunks())
        item_indices = pc.index_in(
            pc.list_flatten(sets["items"]), held["item"].combine_chunks()
        )
        bitmap_indices = (
            item_indices.fill_null(len(held)).to_numpy().reshape(len(sets), -1)
        )
        for start in range(0, len(sets), ITEMSET_BATCH_SIZE):
            batch = slice(start, start + ITEMSET_BATCH_SIZE)
            intersection = np.bitwise_and.reduce(bitmaps[bitmap_indices[batch]], axis=1)
            counts[batch] = np.bitwise_count(intersection).sum(axis=1)
    return pa.table({"items": sets["items"], "baskets": counts}).filter(counts > 0)


def _build_bitmaps(posting_lists: pa.ListArray) -> np.ndarray:
    """Build one bitmap per posting list, plus a trailing empty one for items not in the block."""
    baskets = posting_lists.flatten().dictionary_encode()
    word_indices, bit_offsets = np.divmod(baskets.indices.to_numpy(), 64)
    bitmaps = np.zeros(
        (len(posting_lists) + 1, len(baskets.dictionary) // 64 + 1), np.uint64
    )
    item_indices = pc.list_parent_indices(posting_lists).to_numpy()
    np.bitwise_or.at(
        bitmaps,
        (item_indices, word_indices),
        np.uint64(1) << bit_offsets.astype(np.uint64),
    )
    return bitmaps
