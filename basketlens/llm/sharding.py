"""Sharding through fixed virtual slots, using only DataFrame operations.

A record's slot is derived from its hash and never changes. When the corpus or the shard count
changes, only the small slot-to-shard map is updated, so only the records in reassigned slots
have to move.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from basketlens.frames import unique_column_name
from basketlens.llm.columns import nested_literal
from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import list_names, read_metadata, write_metadata

DEFAULT_NUM_SLOTS = 4096
MAX_SLOTS = 1 << 20
STRIPES_PER_SHARD = 1024


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts share a slot and therefore a shard, unless a duplicate group alone exceeds the
    target shard size. Its text hash is then listed in ``spread_groups`` and its records are hashed
    by id instead.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_groups: list[int]

    def slot(self, id_col: str) -> Column:
        """Return the virtual slot expression for rows from ``with_size_and_hashes``."""
        text_hash = col("text_hash")
        is_skewed = array_contains(
            nested_literal(self.spread_groups, "array<long>"), text_hash
        )
        key = when(is_skewed, xxhash64(id_col)).otherwise(text_hash)
        return pmod(key, lit(len(self.shard_of_slot))).cast("int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version to ``folder``. Existing versions are never overwritten."""
        path = f"{folder}/{_slot_map_file_name(self.version)}"
        if read_metadata(spark, path) is not None:
            raise FileExistsError(path)
        write_metadata(spark, path, asdict(self))


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load ``version`` (default: latest complete) from ``folder``, or return None if not found."""
    saved_names = [
        name for name in list_names(spark, folder) if name.startswith("slot-map-")
    ]
    candidates = (
        reversed(saved_names) if version is None else [_slot_map_file_name(version)]
    )
    payloads = (read_metadata(spark, f"{folder}/{name}") for name in candidates)
    return next(
        (SlotMap(**payload) for payload in payloads if payload is not None), None
    )


def _slot_map_file_name(version: int) -> str:
    return f"slot-map-{version:08d}.json"


def with_size_and_hashes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one for a separator), ``text_crc32`` and ``text_hash``.

    Texts are never truncated, and null is treated as an empty string. Existing columns with these
    names are overwritten.
    """
    text_bytes = coalesce(text_col, lit("")).cast("binary")
    return docs.withColumns(
        {
            "size": octet_length(text_bytes).cast("long") + 1,
            "text_crc32": crc32(text_bytes),
            "text_hash": xxhash64(text_bytes),
        }
    )


def update_slot_map(
    records: DataFrame,
    folder: str,
    n_shards: int,
    id_col: str = "doc_id",
    n_slots: int = DEFAULT_NUM_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance ``with_size_and_hashes`` rows across ``n_shards`` by byte size and save the map.

    The first call fixes the slot count and the oversized groups to hash by id. Later calls update
    the latest map in ``folder``: slots of removed shards are reassigned, then slots move from the
    largest shard to the smallest until the gap is within ``tolerance`` times the target shard size
    or no move helps. Ties go to the lower index. An unchanged map keeps its version, and slots are
    assigned round-robin for empty input. Only one total per slot is collected to the driver.
    """
    spark = records.sparkSession
    current = load_slot_map(spark, folder)
    n_slots = len(current.shard_of_slot) if current else n_slots
    if not 0 < n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(f"expected 1 <= shards <= slots <= {MAX_SLOTS}")
    if current is None:
        current = SlotMap(
            0, 0, [-1] * n_slots, _find_oversized_groups(records, n_shards)
        )

    size_by_slot = dict(
        records.groupBy(current.slot(id_col).alias("slot")).sum("size").collect()
    )
    slot_sizes = [size_by_slot.get(slot, 0) for slot in range(n_slots)]
    assignments = _rebalance_slots(
        _assign_unowned_slots(current.shard_of_slot, slot_sizes, n_shards),
        slot_sizes,
        n_shards,
        tolerance,
    )
    if (n_shards, assignments) == (current.shards, current.shard_of_slot):
        return current
    updated = replace(
        current, version=current.version + 1, shards=n_shards, shard_of_slot=assignments
    )
    updated.save(spark, folder)
    return updated


def _find_oversized_groups(records: DataFrame, n_shards: int) -> list[int]:
    """Return hashes of duplicate groups above the target shard size (fewer than ``n_shards``)."""
    total_size = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return sorted(
        row.text_hash
        for row in groups.filter(col("size") > total_size // n_shards).collect()
    )


def _assign_unowned_slots(
    assignments: Sequence[int], slot_sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Assign each unassigned slot to the least-loaded shard, largest slot first."""
    assignments = list(assignments)
    loads = [[0, shard] for shard in range(n_shards)]
    unassigned = []
    for slot, shard in enumerate(assignments):
        if 0 <= shard < n_shards:
            loads[shard][0] += slot_sizes[slot]
        elif slot_sizes[slot]:
            unassigned.append(slot)
        else:
            assignments[slot] = slot % n_shards
    heapq.heapify(loads)
    for slot in sorted(unassigned, key=lambda slot: -slot_sizes[slot]):
        load, assignments[slot] = loads[0]
        heapq.heapreplace(loads, [load + slot_sizes[slot], assignments[slot]])
    return assignments


def _rebalance_slots(
    assignments: Sequence[int],
    slot_sizes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Repeatedly move the best-fit slot from the most-loaded shard to the least-loaded one."""
    assignments = list(assignments)
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(slot_sizes) if size
    ):
        slots_by_shard[assignments[slot]].append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
    target_load = sum(loads) / n_shards

    while (imbalance := max(loads) - min(loads)) > tolerance * target_load:
        src_shard = loads.index(max(loads))
        dst_shard = loads.index(min(loads))
        ideal_size = min(loads[src_shard] - target_load, target_load - loads[dst_shard])
        best_idx = max(
            0,
            bisect_left(slots_by_shard[src_shard], (ideal_size, len(assignments))) - 1,
        )
        if slots_by_shard[src_shard][best_idx][0] >= imbalance:
            break
        size, slot = slots_by_shard[src_shard].pop(best_idx)
        insort(slots_by_shard[dst_shard], (size, slot))
        assignments[slot] = dst_shard
        loads[src_shard] -= size
        loads[dst_shard] += size
    return assignments


def assign_shards(
    records: DataFrame, slot_map: SlotMap, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to rows from ``with_size_and_hashes``, without a shuffle.

    Rows with null or duplicate ids are assigned like any other row. Existing columns with these
    names are overwritten.
    """
    shard = get(nested_literal(slot_map.shard_of_slot, "array<int>"), "virtual_slot")
    return records.withColumn("virtual_slot", slot_map.slot(id_col)).withColumn(
        "shard", shard
    )


def with_shard_position(records: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``position``, a zero-based row index per shard in deterministic pseudo-random order.

    To avoid sorting a whole shard in one task, each shard is hash-partitioned into stripes, which
    are numbered in parallel and offset by the row count of the preceding stripes. Duplicate rows
    get consecutive positions.
    """
    stripe_col = unique_column_name(records, "stripe")
    offset_col = unique_column_name(records, "before")
    sort_key = xxhash64(id_col, "text_hash")
    striped = records.withColumn(stripe_col, pmod(sort_key, lit(STRIPES_PER_SHARD)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(stripe_col))
    counts = striped.groupBy("shard", stripe_col).count()
    offsets = counts.select(
        "shard", stripe_col, (running_count - col("count")).alias(offset_col)
    )

    stripe_window = Window.partitionBy("shard", stripe_col).orderBy(
        sort_key, id_col, "text_hash"
    )
    numbered = striped.withColumn("position", row_number().over(stripe_window) - 1)
    joined = splittable_join(numbered, offsets, "shard", stripe_col)
    return joined.withColumn("position", col("position") + col(offset_col)).drop(
        stripe_col, offset_col
    )


def write_shards(records: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard.

    Large shards are split across multiple tasks and written as evenly sized files.
    """
    records.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
