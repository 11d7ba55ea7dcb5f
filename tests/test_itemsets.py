"""Tests that frequent itemsets do not depend on how baskets and candidates are partitioned."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import array_join

from basketlens.operators.itemsets import find_frequent_itemsets
from tests.support import assert_rows_equal, make_df


def test_support_counts_sum_across_blocks_with_missing_items(spark, new_work_folders):
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdefghij", rng.randrange(5))) for _ in range(60)]
    support = Counter(
        "".join(itemset)
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(basket, size)
    )
    baskets_df = make_df(
        spark, "items array<string>", [(basket[::-1],) for basket in baskets]
    )
    itemsets_df = find_frequent_itemsets(
        baskets_df, min_baskets=2, block=10, tile_sets=30
    )
    assert_rows_equal(
        itemsets_df.select(array_join("items", ""), "baskets"),
        [(itemset, count) for itemset, count in support.items() if count >= 2],
    )
    assert new_work_folders() == ["frequent-sets"]


def test_returns_no_itemsets_when_no_item_is_frequent(spark):
    baskets_df = make_df(spark, "items array<string>", [([],), (["a"],), (["b"],)])
    assert_rows_equal(find_frequent_itemsets(baskets_df, min_baskets=2), [])
