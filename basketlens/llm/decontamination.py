"""Detect benchmark contamination in documents using fuzzy passage matching."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from basketlens.frames import union_all, unique_column_name
from basketlens.llm.batches import as_strings, normalize_texts, sliced_udf
from basketlens.llm.qgram_index import PassageMatches, PassageIndex
from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import materialize

LEAKS_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("edits", pa.int32()),
            ("coverage", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Lengths apply after normalizing case, punctuation and whitespace.

    A document leaks a benchmark item if it contains a passage from any offset in the item with at
    most ``edit_percent`` percent of its characters edited. A passage is at least ``passage_chars``
    long (about 13 words by default), or the entire item if that is shorter. A passage of twice
    that length is detected through its better-matching half. Items shorter than ``min_chars`` are
    skipped because they would match by chance.
    """

    passage_chars: int = 75
    edit_percent: int = 10
    min_chars: int = 20
    q: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 0 < q <= min_chars <= passage_chars")
        if not 0 <= self.edit_percent * self.q < 100:
            raise ValueError("that many edits can destroy every q-gram; lower q")

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each passage length, capped so one q-gram stays intact."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` array, with one entry per matched benchmark item, and a ``contaminated`` flag.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Each entry holds the item id, the code
    point span from the first matched passage to the last, the minimum ``edits`` among them, and
    ``coverage``, the fraction of possible passage start offsets that matched. The match for each
    offset is chosen by fewest edits, then longest passage, then earliest position.

    Documents are searched in full within their existing partitions. The benchmark is broadcast in
    blocks of about ``block_chars`` characters, with one pass over the documents per block. Only
    matches from passes after the first are materialized and joined back.

    Null and empty texts on either side never match, so an empty benchmark flags no documents.
    Benchmark items are deduplicated, duplicate documents are preserved, empty input gives empty
    output, and existing columns with the output names are replaced.
    """
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1

    def search_block(block: int) -> Column:
        in_block = pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        block_items = [
            tuple(item) for item in items.filter(in_block).distinct().collect()
        ]
        items_bc = docs.sparkSession.sparkContext.broadcast(block_items)
        return sliced_udf(lambda: LeakFinder(items_bc.value, rule).leaks, LEAKS_TYPE)(
            text_col
        )

    leaks_df = docs.withColumn("leaks", search_block(0))
    if num_blocks > 1:
        leaks_df = _add_leaks(
            leaks_df, map(search_block, range(1, num_blocks)), text_col
        )
    sorted_leaks_df = leaks_df.withColumn("leaks", sort_array("leaks"))
    return sorted_leaks_df.withColumn("contaminated", size("leaks") > 0)


def _add_leaks(
    docs: DataFrame, search_exprs: Iterable[Column], text_col: str
) -> DataFrame:
    """Evaluate each search in a separate pass and append its matches to ``leaks``."""
    key = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "leaks")
    keyed = docs.withColumn(key, sha2(text_col, 256))
    hit_dfs = (
        keyed.select(key, explode(expr).alias("leak")).distinct()
        for expr in search_exprs
    )
    hits = union_all(materialize(df, "benchmark-hits") for df in hit_dfs)
    text_hits = materialize(
        hits.groupBy(key).agg(collect_list("leak").alias(extra_col)), "text-hits"
    )
    all_leaks = coalesce(concat("leaks", extra_col), "leaks")
    return (
        splittable_join(keyed, text_hits, key)
        .withColumn("leaks", all_leaks)
        .drop(key, extra_col)
    )


class LeakFinder:
    """Searches texts for one block of ``(item_id, text)`` benchmark items."""

    def __init__(self, items: list[tuple[int | None, str]], rule: LeakRule) -> None:
        normalized = normalize_texts([text for _, text in items], str.isalnum)
        lengths = np.diff(normalized.bounds) - 1
        eligible = np.flatnonzero(lengths >= rule.min_chars)
        self._ids = [items[index][0] for index in eligible]
        self._offsets_in = np.maximum(lengths[eligible] - rule.passage_chars, 0) + 1
        self._index = PassageIndex(
            normalized.points,
            normalized.bounds[eligible],
            lengths[eligible],
            rule.passage_chars,
            rule.budgets(np.arange(2 * rule.passage_chars)),
            rule.q,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        normalized = normalize_texts(as_strings(texts), str.isalnum)
        best = PassageMatches(*np.empty((len(PassageMatches._fields), 0), np.int64))
        for matches in self._index.search(normalized):
            best = _best_match_per_offset(
                PassageMatches(*map(np.append, best, matches))
            )

        group_starts = _run_starts(best.text, best.item)
        leaks = [[] for _ in range(len(texts))]
        for group_start, group_end in zip(
            group_starts, [*group_starts[1:], len(best.text)]
        ):
            item = best.item[group_start]
            edits = best.edits[group_start:group_end].min()
            start = normalized.offsets[best.start[group_start:group_end].min()]
            end = normalized.offsets[best.end[group_start:group_end].max() - 1] + 1
            coverage = (group_end - group_start) / self._offsets_in[item]
            leaks[best.text[group_start]].append(
                (self._ids[item], start, end, edits, coverage)
            )
        return pa.array(leaks, LEAKS_TYPE)


def _best_match_per_offset(matches: PassageMatches) -> PassageMatches:
    """Return the best match per ``(text, item, offset)``, sorted by those keys."""
    text, item, offset, length, edits, start, end = matches
    order = np.lexsort((-start, end, -length, edits, offset, item, text))
    best_indices = order[_run_starts(text[order], item[order], offset[order])]
    return PassageMatches(*(column[best_indices] for column in matches))


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
