"""Test text metrics against a Python reference and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketlens.llm.queries import quality_rule_verdicts
from basketlens.llm.tables import read_corpus_table
from basketlens.llm.weak_supervision import (
    fit_label_model,
    apply_quality_rules,
    with_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df, collect_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    alphabet = "aé#<  \n\r\v\x1c\xa0😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a a a a", random_prose(rng, 20_000)]
    metrics_df = with_text_metrics(
        with_conflicting_columns(make_documents_df(spark, texts), "n_words")
    )
    expected = [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(metrics_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.7, 0.55]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = make_df(
        spark, ", ".join(f"{name} int" for name in "abcdef"), votes.tolist()
    )
    model = fit_label_model(votes_df, {name: col(name) for name in "abcdef"})
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_keeps_documents_with_one_negative_vote_and_rejects_those_with_several(spark):
    rng = random.Random(2)
    good_texts = [random_prose(rng) for _ in range(150)] + [
        random_prose(rng) + "\nNo." * 4 for _ in range(5)
    ]
    good_texts += [random_prose(rng).replace("\n", " ") + " and then"]
    bad_texts = [
        separator.join(random_words(rng, 90))
        for separator in ("$$$ ", " | ")
        for _ in range(15)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, good_texts + bad_texts + EDGE_CASE_TEXTS),
        "kept",
        "count",
        "symbols",
    )
    expected = [True] * len(good_texts) + [False] * (
        len(bad_texts) + len(EDGE_CASE_TEXTS)
    )
    assert (
        collect_ordered_by_id(apply_quality_rules(with_text_metrics(docs_df)), "kept")
        == expected
    )


def test_keeps_all_clean_documents_and_handles_empty_input(spark):
    rng = random.Random(3)
    clean_df = make_documents_df(
        spark, [random_prose(rng, rng.randint(9, 40)) for _ in range(200)]
    )
    assert all(
        collect_ordered_by_id(apply_quality_rules(with_text_metrics(clean_df)), "kept")
    )
    assert (
        apply_quality_rules(with_text_metrics(make_documents_df(spark, []))).collect()
        == []
    )


def test_base_rule_thresholds_are_exclusive(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [distinct_words[:49], distinct_words[:50]]
    texts += [
        distinct_words[:75] + distinct_words[:25],
        distinct_words[:74] + distinct_words[:26],
    ]
    verdicts_df = apply_quality_rules(
        with_text_metrics(make_documents_df(spark, map(" ".join, texts)))
    )
    assert collect_ordered_by_id(verdicts_df, "base_failed") == [
        True,
        False,
        False,
        True,
    ]


def test_verdicts_agree_with_unseen_labels(spark, sample):
    verdicts_df = quality_rule_verdicts(spark, sample).filter(~col("base_failed"))
    labelled_df = verdicts_df.join(read_corpus_table(spark, sample, "labels"), "doc_id")
    assert (
        np.mean(
            [
                is_kept == label
                for is_kept, label in collect_rows(labelled_df["kept", "quality"])
            ]
        )
        > 0.99
    )
