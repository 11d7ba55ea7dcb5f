"""Helpers for processing Arrow batches of text in size-bounded slices."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from basketlens.frames import unique_column_name

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

SLICE_BYTES = 1 << 19
SPACE = ord(" ")


def slice_batch(batch: Batch, max_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        rows_per_slice = math.ceil(len(batch) / math.ceil(batch.nbytes / max_bytes))
        for offset in range(0, len(batch), rows_per_slice):
            yield from slice_batch(batch.slice(offset, rows_per_slice), max_bytes)
    elif len(batch):
        yield batch


def sliced_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that creates a transform once per task and applies it to every slice."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from map(transform, slice_batch(batch, max_bytes))
            # Reused workers would otherwise hold the pool's peak allocation in all later tasks.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not copy the UDF into each filter on its result.
    return arrow_udf(apply_to_slices, from_arrow_type(return_type)).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class NormalizedTexts(NamedTuple):
    """Texts as a flat array of lowercase code points, with a space before and after every word.

    Text ``i`` occupies ``points[bounds[i]:bounds[i + 1]]``, which is empty if it has no words.
    ``offsets`` maps each code point to its position in the original text.
    """

    points: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def normalize_texts(
    texts: list[str], is_word_char: Callable[[str], bool]
) -> NormalizedTexts:
    """Lowercase the texts and collapse each run of non-word characters into a single space."""
    joined = " ".join(["", *texts, ""])
    raw_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    char_counts = np.bincount(raw_points)
    fold_table = np.full(len(char_counts), SPACE, np.uint32)
    for char in filter(is_word_char, map(chr, np.flatnonzero(char_counts))):
        folded = char.casefold()
        fold_table[ord(char)] = ord(folded if len(folded) == 1 else char.lower()[0])

    points = fold_table.take(raw_points)
    keep_mask = points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    keep_indices = np.flatnonzero(keep_mask)
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(keep_indices, starts)
    offsets = keep_indices.copy()
    offsets[1:] -= np.repeat(starts[:-1], np.diff(bounds))
    return NormalizedTexts(points.take(keep_indices), bounds, offsets)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i], ..., starts[i] + counts[i] - 1``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
