"""Test random indexing, the neural network, and classifier accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from basketlens.llm import random_indexing
from basketlens.llm.network import fit_network, fit_temperature, sigmoid
from basketlens.llm.quality_classifier import fit_quality_model, score_quality
from basketlens.llm.queries import quality_scores
from basketlens.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)
from basketlens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import make_df, collect_rows


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning_or_batch_size(
    spark, monkeypatch
):
    texts = [f"the {pet} {verb}" for pet in ("cat", "dog") for verb in ("eats", "naps")]
    docs_df = make_documents_df(spark, [*texts, "add salt slowly"])
    vectors = learn_word_vectors(docs_df)
    assert np.array_equal(vectors, learn_word_vectors(docs_df.coalesce(1)))
    cat, dog, salt = (
        pool_word_vectors(word, vectors)[:DIMENSIONS]
        for word in (b"cat", b"dog", b"salt")
    )
    assert cat @ dog > 0.99 and abs(cat @ salt) < 0.5

    single_batch_vector = pool_word_vectors(b"the cat cat eats salt", vectors)
    monkeypatch.setattr(random_indexing, "TOKENS_AT_ONCE", 2)
    assert pool_word_vectors(b"the cat cat eats salt", vectors) == pytest.approx(
        single_batch_vector, abs=1e-6
    )


def test_larger_embedding_table_resolves_hash_collision(spark):
    words = [b"w%d" % i for i in range(2_000)]
    word_by_row = dict(
        zip((random_indexing.token_hashes(b" ".join(words)) >> 48).tolist(), words)
    )
    left_word, right_word = next(
        (word_by_row[row], word_by_row[row ^ 1])
        for row in word_by_row
        if row ^ 1 in word_by_row
    )
    docs_df = make_documents_df(
        spark, [f"the {left_word.decode()} naps", f"add {right_word.decode()} slowly"]
    )

    def compute_similarity(vectors: np.ndarray) -> float:
        return (
            pool_word_vectors(left_word, vectors)[:DIMENSIONS]
            @ pool_word_vectors(right_word, vectors)[:DIMENSIONS]
        )

    larger_table = fit_quality_model(
        docs_df, make_labels_df(spark, []), row_bits=16
    ).vectors
    assert compute_similarity(learn_word_vectors(docs_df)) > 0.99
    assert len(larger_table) == 1 << 16 and abs(compute_similarity(larger_table)) < 0.5


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3_000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    predicted = (
        fit_network(features[:2_000], labels[:2_000]).probabilities(features[2_000:])
        > 0.5
    )
    assert (predicted == labels[2_000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(3)
    texts = [
        random_prose(rng) if doc_id % 2 else "!! ".join(random_words(rng, 80)).upper()
        for doc_id in range(120)
    ]
    texts += [random_prose(rng, 8_000), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "label", "id", "features"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] * 2 + [
        (1, 0),
        (81, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_quality_model(docs_df, make_labels_df(spark, labels), max_examples=60)
    scores = collect_ordered_by_id(score_quality(docs_df, model), "score")
    assert [score >= 0.3 for score in scores[:120]] == [False, True] * 60
    null_score, empty_score, _, original_score, duplicate_score, _ = scores[121:]
    assert (
        null_score == empty_score
        and original_score == duplicate_score
        and all(0 <= score <= 1 for score in scores)
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert collect_ordered_by_id(
        score_quality(make_documents_df(spark, ["a", None]), model), "score"
    ) == [0.5, 0.5]
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_classifies_held_out_documents_accurately(spark, large_sample):
    labelled_df = quality_scores(spark, large_sample).join(
        read_corpus_table(spark, large_sample, "labels"), "doc_id"
    )
    rows = collect_rows(
        labelled_df.select("doc_id", "held_out", "score", "predicted", "quality")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    scores, predicted, labels = np.array([row[2:] for row in rows if row[1]]).T
    assert predicted[labels == 1].mean() > 0.99 and predicted[labels == 0].mean() < 0.06
    assert np.mean((scores - labels) ** 2) < 0.01
