"""Test the q-gram filter and banded alignment against a full alignment of every pair."""

import random

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm import qgram_index
from basketlens.llm.decontamination import LeakFinder, LeakRule, find_leaks
from basketlens.llm.queries import benchmark_leaks
from basketlens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def min_edit_distance(passage: str, text: str) -> int:
    text_chars = np.array([*text], str)
    positions = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_chars != char)),
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return dp_row.min()


def find_matching_offsets(item: str, text: str, rule: LeakRule) -> dict[int, int]:
    """Map each item offset with a matching passage to its minimum edit distance, using full alignment."""
    text_chars = np.array([*text], str)
    positions = np.arange(len(text) + 1)
    min_length = min(len(item), rule.passage_chars)
    edits_by_offset = {}
    for offset in range(len(item) - min_length + 1):
        dp_row = np.zeros(len(text) + 1, int)
        for length, char in enumerate(
            item[offset : offset + 2 * rule.passage_chars - 1], 1
        ):
            dp_row = np.append(
                dp_row[0] + 1,
                np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_chars != char)),
            )
            dp_row = np.minimum.accumulate(dp_row - positions) + positions
            if (
                length >= min_length
                and 100 * dp_row.min() <= rule.edit_percent * length
            ):
                edits_by_offset[offset] = dp_row.min()
                break
    return edits_by_offset


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b" + text[position]])
            + text[position + 1 :]
        )
    return text


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("hits_at_once", [40, 1 << 19])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(qgram_index, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    rule = LeakRule(passage_chars=40, edit_percent=20, min_chars=12, q=3)

    def random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abcé", k=rng.randint(min_length, max_length)))

    items = [random_text(12, 40) for _ in range(8)]
    texts = [
        random_text(0, 9)
        + add_typos(rng, rng.choice(items), rng.randrange(11))
        + random_text(0, 9)
        for _ in range(200)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, passage in enumerate(items)
        if (edits := min_edit_distance(passage, text)) <= len(passage) // 5
    ]
    leaks_by_doc = (
        LeakFinder(list(enumerate(items)), rule).leaks(pa.array(texts)).to_pylist()
    )
    leaks = [
        (doc_id, leak)
        for doc_id, doc_leaks in enumerate(leaks_by_doc)
        for leak in doc_leaks
    ]
    assert (
        sorted((doc_id, leak["item_id"], leak["edits"]) for doc_id, leak in leaks)
        == expected
    )
    assert 50 < len({doc_id for doc_id, _ in leaks}) < 190
    for doc_id, leak in leaks:
        span = texts[doc_id][leak["start"] : leak["end"]]
        assert min_edit_distance(items[leak["item_id"]], span) == leak["edits"]


@pytest.mark.parametrize("chars", [75, 100, 110, 120])
def test_finds_quote_at_any_item_offset(chars):
    rng = random.Random(chars)
    item = "".join(random_words(rng, 150))
    texts = [
        f"{'0' * 30}{item[offset : offset + chars]}{'1' * 30}"
        for offset in range(len(item) - chars + 1)
    ]
    leaks_by_doc = (
        LeakFinder([(1, item)], LeakRule()).leaks(pa.array(texts)).to_pylist()
    )
    spans = [
        [(leak["start"], leak["end"], leak["edits"]) for leak in leaks]
        for leaks in leaks_by_doc
    ]
    assert spans == [[(30, 30 + chars, 0)]] * len(texts)


def test_edit_threshold_scales_with_passage_length():
    item = "".join(random_words(random.Random(3), 60))
    # Substitute characters in the middle of a 100-character quote.
    texts = [item[25:70] + "0" * edits + item[70 + edits : 125] for edits in (10, 12)]
    [leak], over_threshold_leaks = (
        LeakFinder([(1, item)], LeakRule()).leaks(pa.array(texts)).to_pylist()
    )
    assert (leak["start"], leak["end"], leak["edits"]) == (
        0,
        100,
        10,
    ) and over_threshold_leaks == []


@pytest.mark.parametrize("section_offsets, hits_at_once", [(7, 40), (256, 1 << 19)])
def test_edited_quote_distance_and_coverage_match_full_alignment(
    monkeypatch, section_offsets, hits_at_once
):
    monkeypatch.setattr(qgram_index, "SECTION_OFFSETS", section_offsets)
    monkeypatch.setattr(qgram_index, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(section_offsets)
    rule = LeakRule(passage_chars=22, edit_percent=15, min_chars=12, q=4)
    item, noise = ("".join(rng.choices("abcé", k=length)) for length in (80, 200))
    texts = [
        noise[offset : offset + rng.randrange(9)]
        + add_typos(rng, item[offset : offset + rng.randint(18, 45)], rng.randrange(10))
        + noise[offset + 99 : offset + 99 + rng.randrange(9)]
        for offset in range(len(item) - 17)
    ]
    matches_by_doc = [find_matching_offsets(item, text, rule) for text in texts]
    num_offsets = len(item) - rule.passage_chars + 1
    expected = [
        [(min(matches.values()), len(matches) / num_offsets)] if matches else []
        for matches in matches_by_doc
    ]
    leaks_by_doc = LeakFinder([(1, item)], rule).leaks(pa.array(texts)).to_pylist()
    assert [
        [(leak["edits"], leak["coverage"]) for leak in leaks] for leaks in leaks_by_doc
    ] == expected
    assert 15 < sum(map(bool, expected)) < len(texts) - 5


@pytest.mark.parametrize("block_chars", [400, 1_000_000])
def test_detects_injected_passages_without_false_positives(spark, block_chars):
    rng = random.Random(2)
    item = random_prose(rng, 5)
    other_item = random_prose(rng, 5)
    long_text = random_prose(rng, 20_000)
    item_ids_by_text = {
        f"{long_text} {item}": [7],
        item.upper().replace(" ", " | "): [7],
        f"{add_typos(rng, item, 15)} {other_item}": [7, 8],
        f"{random_prose(rng)} {item[60:230]} {random_prose(rng)}": [7],
        f"{random_prose(rng)} {item[:60]}": [],
        f"{item[60:120]} {random_prose(rng)} too short": [],
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*item_ids_by_text, *EDGE_CASE_TEXTS]),
        "leaks",
        "contaminated",
    )
    items = [
        (7, item),
        (7, item),
        (8, other_item),
        (9, None),
        (10, ""),
        (11, "too short"),
    ]
    leaks_by_doc = collect_ordered_by_id(
        find_leaks(docs_df, make_benchmark_df(spark, items), block_chars=block_chars),
        "leaks",
    )
    expected = [*item_ids_by_text.values(), *[[]] * len(EDGE_CASE_TEXTS)]
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc] == expected
    start = len(long_text) + 1
    assert list(leaks_by_doc[0][0].values()) == [
        7,
        start,
        start + len(item) - 1,
        0,
        1.0,
    ]


def test_repetitive_text_is_searched_in_bounded_windows():
    finder = LeakFinder([(1, "a" * 100)], LeakRule())
    [[leak]] = finder.leaks(pa.array(["a" * 30_000])).to_pylist()
    assert (leak["start"], leak["end"], leak["edits"]) == (0, 100, 0)


def test_handles_empty_inputs(spark):
    empty_benchmark_df = make_benchmark_df(spark, [])
    assert collect_ordered_by_id(
        find_leaks(make_documents_df(spark, ["some text"]), empty_benchmark_df),
        "contaminated",
    ) == [False]
    assert find_leaks(make_documents_df(spark, []), empty_benchmark_df).collect() == []


def test_sample_leak_counts_match_substring_search(spark, sample):
    items = [
        text.casefold()
        for _, text in collect_rows(read_corpus_table(spark, sample, "benchmark"))
    ]
    doc_rows = collect_rows(read_corpus_table(spark, sample, "documents"))
    expected = [
        (doc_id, sum(item in text.casefold() for item in items))
        for doc_id, text, *_ in doc_rows
    ]
    assert any(count for _, count in expected)
    assert_rows_equal(
        benchmark_leaks(spark, sample).select("doc_id", "n_items"), expected
    )
