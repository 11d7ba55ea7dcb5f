"""Exact co-occurrence counts for products that are bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.operators.baskets import filter_basket_lines
from basketlens.operators.joins import splittable_join
from basketlens.operators.pair_packs import count_tile_pairs
from basketlens.operators.ranking import with_row_index
from basketlens.session import get_task_count_for_rows
from basketlens.sources.storage import materialize

PRODUCTS_PER_BLOCK = 512
COUPON_FLAG_COLUMN = "basket_with_disc"

# A counting task holds all its pairs in memory, while a generating task holds only their baskets.
PAIRS_COUNTED_PER_TASK = 2_000_000
PAIRS_GENERATED_PER_TASK = 8_000_000


def find_frequent_pairs(
    lines: DataFrame,
    min_baskets: int,
    max_ratio: int | None = None,
    block: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Find the pairs ``product_a`` < ``product_b`` that occur in at least ``min_baskets`` baskets.

    ``baskets`` and ``coupon_baskets`` count baskets with both products; ``baskets_a`` and
    ``baskets_b`` are each product's support. With ``max_ratio``, pairs whose ratio of larger to
    smaller support exceeds it are dropped. Baskets of every size are counted, and four
    optimizations limit the work while keeping the result exact:

    - A product on too few lines cannot be part of a frequent pair, so it is pruned first.
    - Among baskets larger than ``block``, each product is excluded from its ``min_baskets - 1``
      largest. A frequent pair is still found in its smallest basket, and is then looked up in
      the excluded ones.
    - The remaining items of a large basket are split into blocks, which separate tasks pair up.
    - Pairs are shuffled in compressed packs, never as individual rows. One task counts all pairs
      of the rarer product and drops the infrequent ones.

    The lines are never materialized. Duplicates are removed when their basket is aggregated, and
    a product's support is computed as the count of its self-pair.
    """
    basket_products = lines.select("basket_id", "product_id").dropna()
    basket_aggs = count("product_id").alias("lines"), bool_or(is_coupon_line()).alias(
        COUPON_FLAG_COLUMN
    )
    baskets = materialize(
        filter_basket_lines(lines).groupBy("basket_id").agg(*basket_aggs),
        "basket-sizes",
    )

    # Count pairs on integer indices instead of string IDs; the rarer product has the lower index.
    product_counts = (
        basket_products.groupBy("product_id")
        .count()
        .filter(col("count") >= min_baskets)
    )
    products = with_row_index(product_counts, "item", "count", "product_id")
    products = products.select("product_id", col("item").cast("int"))
    products = materialize(products, "frequent-products")
    large_baskets = _find_large_baskets(basket_products, baskets, block)

    def get_entries(how: str) -> DataFrame:
        selected = splittable_join(basket_products, large_baskets, "basket_id", how=how)
        # A shuffle hash join avoids both sorting the lines and broadcasting all products.
        return selected.join(products.hint("shuffle_hash"), "product_id").drop(
            "product_id"
        )

    large_entries = materialize(get_entries("inner").distinct(), "wide-entries")
    largest_first = Window.partitionBy("item").orderBy(desc("width"), desc("basket_id"))
    ranked = large_entries.withColumn("place", row_number().over(largest_first))
    excluded = materialize(
        ranked.filter(col("place") < min_baskets), "entries-set-aside"
    )
    remaining = large_entries.join(excluded, ["basket_id", "item"], "left_anti")

    # Pass a regular basket's coupon flag as an extra row to avoid joining it to the entries.
    coupon_flags = baskets.filter(COUPON_FLAG_COLUMN).drop("lines")
    regular_entries = get_entries("left_anti").unionByName(
        coupon_flags, allowMissingColumns=True
    )
    entries_to_pair = regular_entries.unionByName(remaining, allowMissingColumns=True)
    spark = lines.sparkSession
    max_pairs = _estimate_max_pairs(baskets, remaining, block)
    tiles = _build_tiles(
        entries_to_pair,
        block,
        get_task_count_for_rows(spark, max_pairs, PAIRS_GENERATED_PER_TASK),
    )

    excluded_counts = excluded.groupBy("item").agg(count("*").alias("sat_out"))
    num_shards = get_task_count_for_rows(spark, max_pairs, PAIRS_COUNTED_PER_TASK)
    pairs = count_tile_pairs(
        tiles, excluded_counts, products.count(), num_shards, min_baskets
    )
    pairs = materialize(pairs, "pairs")
    totals = (
        pairs.unionByName(
            _find_excluded_cooccurrences(pairs, excluded, large_entries, min_baskets)
        )
        .groupBy("low", "high")
        .agg(
            F.sum("baskets").alias("baskets"),
            F.sum("coupon_baskets").alias("coupon_baskets"),
        )
    )
    totals = materialize(totals.filter(col("baskets") >= min_baskets), "pair-totals")
    product_pairs = _resolve_product_ids(totals, products)
    if max_ratio is None:
        return product_pairs
    support_cols = "baskets_a", "baskets_b"
    return product_pairs.filter(
        greatest(*support_cols) <= max_ratio * least(*support_cols)
    )


def _find_large_baskets(
    basket_products: DataFrame, baskets: DataFrame, block: int
) -> DataFrame:
    """Return baskets of over ``block`` products, with that count (``width``) and the coupon flag."""
    candidates = materialize(baskets.filter(col("lines") > block), "long-baskets")
    basket_sizes = (
        splittable_join(basket_products, candidates, "basket_id", how="inner")
        .groupBy("basket_id", COUPON_FLAG_COLUMN)
        .agg(count_distinct("product_id").alias("width"))
    )
    return materialize(basket_sizes.filter(col("width") > block), "wide-baskets")


def _estimate_max_pairs(
    baskets: DataFrame, large_entries: DataFrame, block: int
) -> int:
    """Return an upper bound on the number of pairs, including self-pairs, for sizing tasks."""
    sizes = baskets.select(least("lines", lit(block)).alias("count"))
    sizes = sizes.unionByName(
        large_entries.groupBy("basket_id").count().select("count")
    )
    return int(sizes.agg(F.sum(col("count") * (col("count") + 1) / 2)).first()[0] or 0)


def _build_tiles(entries: DataFrame, block: int, num_partitions: int) -> DataFrame:
    """Build one tile per pair of blocks in a basket; ``width`` is null for single-block baskets.

    Each entry is replicated to every tile that involves its block, so one shuffle handles both
    regular baskets, which are a single tile, and large ones.
    """
    num_blocks = coalesce(ceil(col("width") / block), lit(1))
    block_id = pmod(xxhash64("item"), num_blocks)
    tile_key = ["basket_id", "row", "column"]
    row_items = collect_set(when(col("in_row"), col("item")))
    column_items = collect_set(when(~col("in_row"), col("item")))
    return (
        entries.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"row": least(block_id, "other"), "column": greatest(block_id, "other")}
        )
        .select(
            *tile_key,
            (block_id == col("row")).alias("in_row"),
            COUPON_FLAG_COLUMN,
            "item",
        )
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .agg(
            sort_array(row_items).alias("members"),
            when(col("row") != col("column"), column_items).alias("facing"),
            (count_if(COUPON_FLAG_COLUMN) > 0).alias("coupon"),
        )
        .drop(*tile_key)
    )


def _with_item_details(pairs: DataFrame, item_details: DataFrame) -> DataFrame:
    """Add ``low_end`` and ``high_end`` by joining both items to an (item, struct) lookup table."""
    for side in ("low", "high"):
        pairs = splittable_join(
            pairs, item_details.toDF(side, f"{side}_end"), side, how="inner"
        )
    return pairs


def _find_excluded_cooccurrences(
    pairs: DataFrame, excluded: DataFrame, entries: DataFrame, min_baskets: int
) -> DataFrame:
    """Return a row for each basket that contains both items of a pair but was excluded for either.

    All such baskets were excluded for the item with the lower cutoff (its smallest excluded
    basket), so only that item's list is probed.
    """
    basket = struct("width", "basket_id", COUPON_FLAG_COLUMN)
    details = struct(
        F.min(basket).alias("narrowest"), "item", collect_list(basket).alias("aside")
    )
    detail_cols = ["low_end", "high_end"]
    max_missed = least(size("low_end.aside"), size("high_end.aside"))
    probes = (
        _with_item_details(pairs, excluded.groupBy("item").agg(details))
        .filter(col("baskets") + max_missed >= min_baskets)
        .withColumn("item", greatest(*detail_cols)["item"])
        .select("low", "high", "item", inline(least(*detail_cols)["aside"]))
    )
    return splittable_join(
        probes, entries, "basket_id", "item", how="left_semi"
    ).select(
        "low",
        "high",
        lit(1).alias("baskets"),
        col(COUPON_FLAG_COLUMN).cast("int").alias("coupon_baskets"),
    )


def _resolve_product_ids(pairs: DataFrame, products: DataFrame) -> DataFrame:
    is_self_pair = col("low") == col("high")
    supports = pairs.filter(is_self_pair).select(col("low").alias("item"), "baskets")
    item_details = products.join(supports, "item").select(
        "item", struct("product_id", "baskets")
    )
    product_pairs = _with_item_details(pairs.filter(~is_self_pair), item_details)
    first = least("low_end", "high_end")
    second = greatest("low_end", "high_end")
    return product_pairs.select(
        first["product_id"].alias("product_a"),
        second["product_id"].alias("product_b"),
        "baskets",
        "coupon_baskets",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )
