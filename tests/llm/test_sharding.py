"""Test shard balance, row numbering and rebalancing between slot map versions."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from basketlens.llm.queries import shard_assignments
from basketlens.llm.sharding import (
    assign_shards,
    with_size_and_hashes,
    load_slot_map,
    with_shard_position,
    update_slot_map,
    write_shards,
)
from basketlens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_ordered_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def compute_shard_imbalance(assigned_df) -> float:
    shard_sizes = [
        total for _, total in collect_rows(assigned_df.groupBy("shard").sum("size"))
    ]
    return (max(shard_sizes) - min(shard_sizes)) * len(shard_sizes) / sum(shard_sizes)


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    counts = sorted(Counter(shard for shard, _ in shard_positions).items())
    assert sorted(shard_positions) == [
        (shard, position) for shard, count in counts for position in range(count)
    ]


def test_rebalancing_minimises_data_movement(spark, tmp_path):
    rng = random.Random(1)
    slot_map_dir = str(tmp_path)
    records_df = with_size_and_hashes(
        make_documents_df(spark, [random_prose(rng, 2) for _ in range(6_000)])
    )
    slot_maps = [
        update_slot_map(records_df, slot_map_dir, num_shards)
        for num_shards in (8, 8, 9, 7)
    ]
    assert [slot_map.version for slot_map in slot_maps] == [1, 1, 2, 3]
    assert (
        load_slot_map(spark, slot_map_dir, 2),
        load_slot_map(spark, slot_map_dir),
    ) == (slot_maps[2], slot_maps[3])
    assert all(
        compute_shard_imbalance(assign_shards(records_df, slot_map)) <= 0.01
        for slot_map in slot_maps[1:]
    )

    initial, scaled_up, scaled_down = (
        collect_ordered_by_id(assign_shards(records_df, slot_map), "shard")
        for slot_map in slot_maps[1:]
    )
    assert {new for old, new in zip(initial, scaled_up) if old != new} == {8}
    assert {old for old, new in zip(scaled_up, scaled_down) if old != new} == {7, 8}
    with pytest.raises(FileExistsError):
        slot_maps[0].save(spark, slot_map_dir)


def test_duplicates_are_colocated_unless_they_would_overfill_a_shard(spark, tmp_path):
    rng = random.Random(2)
    texts = [random_prose(rng, 2) for _ in range(2_000)]
    records_df = with_size_and_hashes(
        make_documents_df(spark, texts[:1] * 1_500 + texts[1:2] * 30 + texts)
    )
    assigned_df = assign_shards(
        records_df, update_slot_map(records_df, str(tmp_path / "map"), 8)
    )
    shards_by_text = defaultdict(set)
    for text, shard in collect_rows(assigned_df["text", "shard"]):
        shards_by_text[text].add(shard)
    assert [len(shards_by_text[text]) for text in texts] == [8] + [1] * 1_999
    assert compute_shard_imbalance(assigned_df) <= 0.01

    write_shards(assigned_df, str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        stored_df["doc_id", "text", "shard"],
        collect_rows(assigned_df["doc_id", "text", "shard"]),
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a"), (9, "é" * 2_000_000)]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    records_df = with_size_and_hashes(
        with_conflicting_columns(docs_df, "size", "shard", "count", "_stripe")
    )
    initial_slot_map = update_slot_map(records_df.limit(0), str(tmp_path), 8)
    assert set(Counter(initial_slot_map.shard_of_slot).values()) == {512}
    assert (
        with_shard_position(
            assign_shards(records_df.limit(0), initial_slot_map)
        ).collect()
        == []
    )

    slot_map = update_slot_map(records_df, str(tmp_path), 8)
    numbered_df = with_shard_position(assign_shards(records_df, slot_map))
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = [
        (len(text_bytes) + 1, zlib.crc32(text_bytes), "mine")
        for text_bytes in encoded_texts
    ]
    assert_rows_equal(numbered_df["size", "text_crc32", "_stripe"], expected)
    assert_contiguous_positions(collect_rows(numbered_df["shard", "position"]))


def test_sample_shards_are_balanced_without_python_udfs(spark, sample):
    assigned_df = shard_assignments(spark, sample)
    docs_df = read_corpus_table(spark, sample, "documents")
    assert_rows_equal(
        assigned_df.select("doc_id"), collect_rows(docs_df.select("doc_id"))
    )
    assert_contiguous_positions(collect_rows(assigned_df["shard", "slot"]))
    assert (
        set(collect_ordered_by_id(assigned_df, "shard")) == set(range(8))
        and compute_shard_imbalance(assigned_df) < 0.001
    )
    assert_no_python_udfs(assigned_df)
