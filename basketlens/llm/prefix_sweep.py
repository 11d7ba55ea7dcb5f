"""Prefix matching implemented as a sort-merge range join."""

from base64 import b64encode
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    last,
    lit,
    sequence,
    stack,
    try_element_at,
    when,
)

from basketlens.llm.columns import nested_literal
from basketlens.session import get_default_task_count
from basketlens.sources.storage import materialize

RANGES_PER_TASK = 4
SAMPLES_PER_BOUNDARY = 16

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every key with that prefix.
MAX_KEY_SENTINEL = b"\xff"


def with_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``value`` of each ``prefix`` matching ``key``, shortest prefix first.

    Each prefix defines a key interval, and any two intervals are either nested or disjoint.
    The key space is split into balanced range partitions, each of which sorts its keys together
    with the endpoints of overlapping intervals. A single sweep then tracks the stack of open
    intervals: its depth is the running sum of start (+1) and end (-1) events, and each level
    holds the interval most recently opened at that depth.

    Prefixes must be distinct. Equal keys go to the same task, so salt hot keys with a distinct
    suffix to avoid skew.
    """
    start = col("prefix").cast("binary")
    intervals = prefixes.select(
        start.alias("start"), concat(start, lit(MAX_KEY_SENTINEL)).alias("end"), "value"
    )
    df = materialize(df.withColumn("key", col("key").cast("binary")), "sweep-points")
    get_range_id = _build_range_partitioner(
        df.select("key").union(intervals.select("start"))
    )

    range_id = explode(sequence(get_range_id(col("start")), get_range_id(col("end"))))
    event_cols = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("key", "step")
    events = intervals.withColumn("range", range_id).select(
        "range", "value", event_cols
    )
    sweep_window = (
        Window.partitionBy("range")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(sweep_window).cast("int")
    max_depth = (
        events.select(depth.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    start_value = when(col("step") == 1, col("value"))
    level_values = [
        last(when(col("height") == level, start_value), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        df.withColumns({"range": get_range_id(col("key")), "step": lit(0)})
        .unionByName(events, allowMissingColumns=True)
        .withColumn("height", depth)
        .withColumn("stack", F.slice(array(*level_values), 1, col("height")))
        .filter(col("step") == 0)
        .select(*df.columns, "stack")
        .withColumn("key", col("key").cast("string"))
    )


def _build_range_partitioner(keys: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps a key to its range id by binary search over the boundaries.

    As usual in range partitioning, the boundaries come from a sample whose size scales with the
    task count. They affect only how work is distributed, never the result.
    """
    sample_size = (
        get_default_task_count(keys.sparkSession)
        * RANGES_PER_TASK
        * SAMPLES_PER_BOUNDARY
    )
    sample = keys.sample(sample_size / max(sample_size, keys.count()), seed=0).collect()
    bounds = sorted(row.key for row in sample)[
        SAMPLES_PER_BOUNDARY::SAMPLES_PER_BOUNDARY
    ]
    bounds_array = nested_literal(
        [b64encode(bound).decode() for bound in bounds], "array<binary>"
    )
    strides = nested_literal(
        [1 << bit for bit in range(len(bounds).bit_length())][::-1], "array<int>"
    )

    def get_range_id(key: Column) -> Column:
        def search_step(index: Column, stride: Column) -> Column:
            bound = try_element_at(bounds_array, index + stride)
            return when(bound <= key, index + stride).otherwise(index)

        return aggregate(strides, lit(0), search_step)

    return get_range_id
