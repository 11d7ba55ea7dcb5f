"""Tests that product co-occurrences are counted without shuffling one row per pair."""

import random
from collections import Counter
from itertools import combinations

import pytest

from basketlens.analytics.affinity import product_affinity_groups, product_pair_affinity
from basketlens.operators import pair_packs
from basketlens.operators.pairs import find_frequent_pairs
from tests.support import (
    assert_rows_equal,
    make_df,
    shuffled_bytes,
    shuffled_rows,
    write_tables,
)

GRID_SIZE = 30
LINE_COUNT = 2 * GRID_SIZE**2 + 2


@pytest.fixture
def grid(tmp_path) -> str:
    """Write a basket for each row and column of a product grid; only one pair co-occurs twice."""
    lines = [
        {"basket_id": basket, "product_id": f"{row}/{column}"}
        for row in range(GRID_SIZE)
        for column in range(GRID_SIZE)
        for basket in (f"row {row}", f"column {column}")
    ]
    repeated_pair = [
        {"basket_id": "again", "product_id": product} for product in ("0/0", "0/1")
    ]
    coupon_line = {"basket_id": "again", "coupon_disc": -1.0}
    return write_tables(
        tmp_path, transaction_data=[*lines, *repeated_pair, coupon_line]
    )


def test_pair_affinity_shuffle_is_bounded_by_line_count(spark, grid, watch_stored):
    shuffles = watch_stored(shuffled_rows)
    pairs_df = product_pair_affinity(spark, grid, min_baskets=2)
    assert_rows_equal(
        pairs_df, [("0/0", "0/1", 2, 1, 3, 3, 2 * (2 * GRID_SIZE + 1) / 9)]
    )
    assert max(sum(shuffles, [])) <= LINE_COUNT + 1


def test_affinity_groups_shuffle_is_bounded_by_line_count(spark, grid, watch_stored):
    shuffles = watch_stored(shuffled_rows)
    groups_df = product_affinity_groups(spark, grid, min_baskets=2)
    assert_rows_equal(groups_df, [("0/0", "0/0", 2, 1), ("0/1", "0/0", 2, 1)])
    assert max(sum(shuffles, [])) <= LINE_COUNT + 1


def test_affinity_groups_do_not_materialize_input_lines(spark, grid, watch_stored):
    materialized_counts = watch_stored(lambda df: df.count())
    assert product_affinity_groups(spark, grid, min_baskets=2).count() == 2
    assert max(materialized_counts) <= GRID_SIZE**2 + 1


def test_affinity_groups_shuffle_less_than_one_byte_per_pair(
    spark, tmp_path, watch_stored
):
    rng = random.Random(1)
    num_baskets = 200
    basket_size = 80
    lines = [
        {"basket_id": str(basket), "product_id": str(product)}
        for basket in range(num_baskets)
        for product in [*rng.sample(range(800), basket_size - 2), "bread", "butter"]
    ]
    source = write_tables(tmp_path, transaction_data=lines)
    shuffles = watch_stored(shuffled_bytes)
    groups_df = product_affinity_groups(spark, source, min_baskets=10, one_in=2)
    assert_rows_equal(groups_df, [("bread", "bread", 2, 1), ("butter", "bread", 2, 1)])
    assert max(sum(shuffles, [])) < num_baskets * basket_size * (basket_size - 1) / 2


def test_pair_counts_are_exact_with_small_batches_and_duplicate_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(pair_packs, "PAIRS_AT_ONCE", 7)
    rng = random.Random(2)
    basket_sizes = [rng.randrange(1, 9) for _ in range(120)] + [40] * 4
    baskets = [
        rng.choices("abcdefghijklmnopqrst", range(1, 21), k=size)
        for size in basket_sizes
    ]
    baskets += [["a"] * 200 + ["only here"] * 9]
    lines = [
        (str(basket_id), product, -float(basket_id % 3 == 0))
        for basket_id, basket in enumerate(baskets)
        for product in [*basket, None]
    ]
    deduped_baskets = [sorted(set(basket)) for basket in baskets]
    support = Counter(product for basket in deduped_baskets for product in basket)
    pair_counts, coupon_pair_counts = (
        Counter(
            pair
            for basket in deduped_baskets[::step]
            for pair in combinations(basket, 2)
        )
        for step in (1, 3)
    )
    lines_df = make_df(
        spark, "basket_id string, product_id string, coupon_disc double", lines
    )
    assert_rows_equal(
        find_frequent_pairs(lines_df, min_baskets=3, max_ratio=2, block=8),
        [
            (a, b, count, coupon_pair_counts[a, b], support[a], support[b])
            for (a, b), count in pair_counts.items()
            if count >= 3
            and support[a] <= 2 * support[b]
            and support[b] <= 2 * support[a]
        ],
    )
