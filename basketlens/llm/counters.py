"""Fixed-size counter tables, populated per task and aggregated on the executors."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from basketlens.llm.batches import slice_batch

BLOCK_SCHEMA = "block int, counts binary"
BLOCK_CELLS = 1024
MERGE_FAN_IN = 1024


def aggregate_counters(
    df: DataFrame, update: Callable[[np.ndarray, pa.RecordBatch], None], num_cells: int
) -> np.ndarray:
    """Return ``num_cells`` counters computed by calling ``update(table, slice)`` over ``df``.

    Each task populates a local table. The blocks are summed in a two-level tree aggregation, so no
    task merges more than about a thousand copies of a block and only one table is collected to the
    driver. Integer sums make the result independent of partitioning.
    """
    shape = (-(-num_cells // BLOCK_CELLS), BLOCK_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.int64)
        for batch in batches:
            for part in slice_batch(batch):
                update(table.reshape(-1), part)
        yield _to_record_batch(
            {block: table[block] for block in np.flatnonzero(table.any(axis=1))}
        )

    totals = (
        df.mapInArrow(count_partition, BLOCK_SCHEMA)
        .withColumn("lane", floor(spark_partition_id() / MERGE_FAN_IN))
        .repartition("block", "lane")
        .mapInArrow(_sum_blocks, BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(_sum_blocks, BLOCK_SCHEMA)
    )
    table = np.zeros(shape, np.int64)
    for block, counts in totals.collect():
        table[block] = np.frombuffer(counts, np.int64)
    return table.reshape(-1)[:num_cells]


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(BLOCK_CELLS, np.int64))
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            sums[block] += np.frombuffer(counts.as_buffer(), np.int64)
    yield _to_record_batch(sums)


def _to_record_batch(blocks: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "counts": counts}
    )
