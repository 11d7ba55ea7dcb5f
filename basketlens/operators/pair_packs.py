"""Pair counting on item indices, with the pairs shuffled as compressed binary packs.

Each pair is encoded as one integer and sharded by its lower item. The codes of a shard are sorted
and delta-encoded, which keeps the values small, and sent with their occurrence counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Approximate number of uncompressed pairs that a task processes at a time.
PAIRS_AT_ONCE = 2_000_000

PACKS_SCHEMA = "share int, pairs int, pack binary"
PAIR_COUNTS_SCHEMA = "low int, high int, baskets bigint, coupon_baskets bigint"


def count_tile_pairs(
    tiles: DataFrame, sat_out: DataFrame, items: int, shares: int, min_baskets: int
) -> DataFrame:
    """Count ``baskets`` and ``coupon_baskets`` for each pair ``low`` <= ``high`` in ``tiles``.

    A tile pairs its sorted ``members`` with the items in ``facing`` or, if that is null, with each
    other and themselves; ``coupon`` is its basket's coupon flag. ``items`` is the number of items,
    indexed from 0, and ``shares`` is the number of shards. ``sat_out`` holds the number of baskets
    excluded for each ``item``. A pair is dropped if it cannot reach ``min_baskets`` even with the
    excluded baskets of its lower item.
    """
    packs = tiles.mapInArrow(
        partial(_pack_tiles, items, shares, PAIRS_AT_ONCE), PACKS_SCHEMA
    )
    inputs = packs, sat_out.withColumn("share", col("item") % shares)
    packs, sat_out = (df.repartition(shares, "share").groupBy("share") for df in inputs)
    count_pairs = partial(_count_shard_pairs, items, shares, PAIRS_AT_ONCE, min_baskets)
    return packs.cogroup(sat_out).applyInArrow(
        lambda left, right: count_pairs(left, right), PAIR_COUNTS_SCHEMA
    )


def _split_into_chunks(sizes: np.ndarray, at_once: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into contiguous chunks of total size about ``at_once``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // at_once
    return np.split(np.arange(len(sizes)), _find_run_starts(chunk_ids)[1:])


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    lengths = lists.value_lengths().fill_null(0)
    return lists.flatten().to_numpy().astype(np.int64), lengths.to_numpy()


def _codes_per_shard(items: int, shares: int) -> int:
    """Return the size of each shard's code range."""
    return (items // shares + 1) * items * 2


def _encode_pairs(
    tiles: pa.RecordBatch, items: int, shares: int, at_once: int
) -> Iterator[np.ndarray]:
    """Encode each pair as an integer that sorts by shard, lower item, higher item and coupon flag."""
    members, member_counts = _flatten_lists(tiles["members"])
    cross_items, cross_counts = _flatten_lists(tiles["facing"])
    tile_idx = np.repeat(np.arange(len(tiles)), member_counts)
    is_diagonal = tiles["facing"].is_null().to_numpy(zero_copy_only=False)[tile_idx]
    has_coupon = tiles["coupon"].to_numpy(zero_copy_only=False)[tile_idx]

    # The items to pair with each member form a contiguous slice of this array.
    all_items = np.concatenate([members, cross_items])
    cross_ends = len(members) + np.cumsum(cross_counts)
    ends = np.where(
        is_diagonal, np.cumsum(member_counts)[tile_idx], cross_ends[tile_idx]
    )
    sizes = np.where(
        is_diagonal, ends - np.arange(len(members)), cross_counts[tile_idx]
    )
    for chunk in _split_into_chunks(sizes, at_once):
        member_idx = np.repeat(chunk, sizes[chunk])
        offsets = np.repeat(ends[chunk] - np.cumsum(sizes[chunk]), sizes[chunk])
        pair = members[member_idx], all_items[np.arange(len(member_idx)) + offsets]
        local_idx, shard_ids = np.divmod(np.minimum(*pair), shares)
        local_codes = (local_idx * items + np.maximum(*pair)) * 2 + has_coupon[
            member_idx
        ]
        yield shard_ids * _codes_per_shard(items, shares) + local_codes


def _pack_tiles(
    items: int, shares: int, at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_count = [], 0
    for tiles in batches:
        for codes in _encode_pairs(tiles, items, shares, at_once):
            if buffered_count and buffered_count + len(codes) > at_once:
                yield _pack_codes(
                    np.concatenate(buffer), _codes_per_shard(items, shares)
                )
                buffer, buffered_count = [], 0
            buffer.append(codes)
            buffered_count += len(codes)
    if buffered_count:
        yield _pack_codes(np.concatenate(buffer), _codes_per_shard(items, shares))


def _pack_codes(codes: np.ndarray, codes_per_shard: int) -> pa.RecordBatch:
    """Compress codes into one row per shard. Bytes are grouped by significance, as most are zero."""
    codes, counts = np.unique(codes, return_counts=True)
    shard_ids, codes = np.divmod(codes, codes_per_shard)
    starts = _find_run_starts(shard_ids)
    deltas = np.diff(codes, prepend=0)
    deltas[starts] = codes[starts]
    payloads = np.split(np.column_stack([deltas, counts]).view(np.uint8), starts[1:])
    codec = pa.Codec("zstd")
    return pa.record_batch(
        {
            "share": shard_ids[starts].astype(np.int32),
            "pairs": pa.array(map(len, payloads), pa.int32()),
            "pack": [
                codec.compress(payload.T.tobytes(), asbytes=True)
                for payload in payloads
            ],
        }
    )


def _unpack_codes(packs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decompress each pack and yield its codes and their occurrence counts."""
    codec = pa.Codec("zstd")
    for num_pairs, pack in zip(packs["pairs"].to_pylist(), packs["pack"].to_pylist()):
        byte_planes = np.frombuffer(
            codec.decompress(pack, 16 * num_pairs), np.uint8
        ).reshape(16, num_pairs)
        deltas, counts = byte_planes.T.copy().view(np.int64).T
        yield np.cumsum(deltas), counts


def _count_shard_pairs(
    items: int,
    shares: int,
    at_once: int,
    min_baskets: int,
    packs: pa.Table,
    sat_out: pa.Table,
) -> pa.Table:
    codes = counts = np.zeros(0, np.int64)
    for chunk in _split_into_chunks(packs["pairs"].to_numpy(), at_once):
        codes, counts = map(
            np.concatenate, zip((codes, counts), *_unpack_codes(packs.take(chunk)))
        )
        order = np.argsort(codes)
        starts = _find_run_starts(codes[order])
        codes = codes[order[starts]]
        counts = np.add.reduceat(counts[order], starts)

    starts = _find_run_starts(codes >> 1)
    baskets = np.add.reduceat(counts, starts)
    coupon_baskets = np.add.reduceat(counts * (codes & 1), starts)
    local_idx, high = np.divmod(codes[starts] >> 1, items)
    thresholds = np.full(items // shares + 1, min_baskets)
    thresholds[sat_out["item"].to_numpy() // shares] -= sat_out["sat_out"].to_numpy()
    is_candidate = baskets >= thresholds[local_idx]
    return pa.table(
        {
            "low": (
                local_idx[is_candidate] * shares + packs["share"][:1].to_numpy()
            ).astype(np.int32),
            "high": high[is_candidate].astype(np.int32),
            "baskets": baskets[is_candidate],
            "coupon_baskets": coupon_baskets[is_candidate],
        }
    )
