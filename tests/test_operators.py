"""Tests for edge cases and rarely used code paths in the generic operators."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array_join, desc, sort_array, spark_partition_id

from basketlens.operators.components import connected_components
from basketlens.operators.itemsets import find_frequent_itemsets
from basketlens.operators.joins import flag_members, salted_join, splittable_join
from basketlens.operators.neighbours import find_nearest_neighbours
from basketlens.operators.pairs import find_frequent_pairs
from basketlens.operators.ranking import with_rows_above, with_row_index
from tests.support import assert_rows_equal, get_final_plan, make_df, collect_rows


def test_splittable_join_matches_int_and_bigint_keys(spark):
    df = make_df(spark, "day int", [(1,), (2,), (None,)])
    lookup = make_df(
        spark, "day bigint, name string", [(1, "a"), (2**40, "b"), (None, "c")]
    )
    assert_rows_equal(
        splittable_join(df, lookup, "day"), [(1, "a"), (2, None), (None, None)]
    )


def test_flag_members_returns_non_null_flags_without_duplicating_rows(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    members = make_df(spark, "key string", [("a",), ("a",), (None,)])
    expected = [("a", True), ("a", True), ("b", False), (None, False)]
    assert_rows_equal(flag_members(df, members, "found"), expected)


@pytest.mark.parametrize("wide", [[39], [39] * 6, [9, 10, 12, 12, 15, 15, 18]])
def test_pair_counts_are_exact_when_baskets_exceed_block_size(spark, wide):
    rng = random.Random(len(wide))
    basket_sizes = [rng.randrange(1, 6) for _ in range(150)] + wide + [20]
    baskets = [sorted(map(str, rng.sample(range(40), size))) for size in basket_sizes]
    lines = [
        (str(basket_id), product, -float(basket_id % 3 == 0))
        for basket_id, basket in enumerate(baskets)
        for product in basket + basket[:1]
    ]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts, coupon_pair_counts = (
        Counter(pair for basket in baskets[::step] for pair in combinations(basket, 2))
        for step in (1, 3)
    )
    df = make_df(
        spark, "basket_id string, product_id string, coupon_disc double", lines
    )
    assert_rows_equal(
        find_frequent_pairs(df, min_baskets=3, block=8),
        [
            (
                a,
                b,
                count,
                coupon_pair_counts[a, b],
                product_counts[a],
                product_counts[b],
            )
            for (a, b), count in pair_counts.items()
            if count >= 3
        ],
    )


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    products = 40_000
    oversized = spark.range(products).selectExpr("'runaway' AS basket_id", "id")
    normal = spark.range(products * 2).selectExpr(
        "string(id DIV 2)", f"id % {products}"
    )
    lines = oversized.union(normal).selectExpr(
        "*", "string(id) AS product_id", "0D AS coupon_disc"
    )
    counts = find_frequent_pairs(lines, min_baskets=3).groupBy("baskets").count()
    assert_rows_equal(counts, [(3, products // 2)])


def test_multiple_disjoint_oversized_baskets_do_not_cause_pair_explosion(spark):
    products = 120_000
    oversized = spark.range(products).selectExpr(
        "concat('runaway', id DIV 20000) basket_id", "id"
    )
    normal = spark.range(products * 2).selectExpr(
        "string(id DIV 2)", f"id % {products}"
    )
    lines = oversized.union(normal).selectExpr(
        "*", "string(id) product_id", "0D coupon_disc"
    )
    counts = find_frequent_pairs(lines, min_baskets=3).groupBy("baskets").count()
    assert_rows_equal(counts, [(3, products // 2)])


def test_salted_join_distributes_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(1_000).selectExpr("if(id = 0, NULL, 'hot') AS key", "id")
    joined = salted_join(
        df, make_df(spark, "key string, n int", [("hot", 7)]), "key", ways=8
    )
    assert_rows_equal(
        joined, [(None, 0, None), *(("hot", i, 7) for i in range(1, 1_000))]
    )
    partition_sizes = collect_rows(joined.groupBy(spark_partition_id()).count())
    assert max(count for _, count in partition_sizes) < 500


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(99)]
    star = [(300, node) for node in range(200, 300)]
    edges = make_df(spark, "a int, b int", [*chain, *star, (501, 500), (500, 501)])
    components = [range(100), range(200, 301), range(500, 502)]
    expected = [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    assert_rows_equal(connected_components(edges), expected)


def test_rows_above_counts_greater_values_across_buckets(spark):
    values = [-(2**40), -65_537, -65_536, -1, 0, 0, 5, 65_535, 65_536, 65_536, 2**40]
    ranked = with_rows_above(
        make_df(spark, "x bigint", [(value,) for value in values]), "x"
    )
    assert_rows_equal(
        ranked, [(x, sum(other > x for other in values), len(values)) for x in values]
    )


def test_row_index_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed = with_row_index(spark.range(500), "place", desc("id"))
    assert_rows_equal(indexed, [(value, 499 - value) for value in range(500)])


def make_vectors_df(spark, vectors: np.ndarray):
    rows = [
        (str(key), vector.nonzero()[0].tolist(), vector[vector > 0].tolist())
        for key, vector in enumerate(vectors)
    ]
    return make_df(
        spark, "key string, features array<bigint>, weights array<bigint>", rows
    )


@pytest.mark.parametrize("distinct, copies", [(1, 1), (2, 1), (120, 60)])
def test_exhaustive_neighbour_search_is_exact_regardless_of_tiling(
    spark, distinct, copies
):
    vectors = np.random.default_rng(5).poisson(0.6, (distinct + 40, 12))
    vectors[:, 0] += ~vectors.any(axis=1)
    queries = vectors[:40]
    candidates = np.vstack([vectors[40:], *[vectors[-1]] * (copies - 1)])
    result = find_nearest_neighbours(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        count=3,
        caution=1e9,
        tile_rows=8,
    )

    unit_vectors = [
        x / np.linalg.norm(x, axis=1, keepdims=True) for x in (queries, candidates)
    ]
    cosines = unit_vectors[0] @ unit_vectors[1].T
    rows = collect_rows(result)
    assert len({(key, neighbour) for key, _, neighbour, _ in rows}) == 40 * min(
        3, distinct
    )
    for key, rank, neighbour, similarity in rows:
        assert similarity == pytest.approx(cosines[int(key), int(neighbour)])
        assert similarity == pytest.approx(np.sort(cosines[int(key)])[-rank])


def test_frequent_itemsets_are_exact_and_not_collected_to_driver(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample("abcdefgh", rng.randrange(8))) for _ in range(150)] + [
        ["rare"]
    ]
    counts = Counter(
        "".join(itemset)
        for basket in baskets
        for size in range(1, 9)
        for itemset in combinations(basket, size)
    )
    df = make_df(spark, "items array<string>", [(basket,) for basket in baskets])
    result = find_frequent_itemsets(df, min_baskets=15)
    assert "LocalTableScan" not in get_final_plan(result)
    assert_rows_equal(
        result.select(array_join(sort_array("items"), ""), "baskets"),
        [(itemset, count) for itemset, count in counts.items() if count >= 15],
    )
