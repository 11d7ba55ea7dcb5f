"""Test mixture inference on synthetic languages and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from basketlens.llm.language_id import (
    fit_language_model,
    identify_languages,
    infer_mixtures,
)
from basketlens.llm.queries import document_languages
from basketlens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_ordered_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df, collect_rows

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": SYLLABLES[:5] + "sch ung ein ber lich keit".split(),
    "cc": "да не ко ли ст ов".split(),
}


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_prose(rng, 300, syllables))
        for lang, syllables in LANGUAGES.items()
    ]
    edge_case_rows = [(None, "no label"), ("aa", None), ("aa", ""), ("zz", "123")]
    return fit_language_model(make_labelled_df(spark, edge_case_rows + rows))


def test_recovers_languages_and_shares_of_synthetic_mixtures(spark, model):
    rng = random.Random(2)
    word_counts_by_doc = [
        {"bb": 300},
        {"aa": 210, "bb": 90},
        {"cc": 150, "bb": 90, "aa": 60},
        {"aa": 200_000},
    ]
    texts = [
        " ".join(
            word
            for lang, n in word_counts.items()
            for word in random_words(rng, n, LANGUAGES[lang])
        )
        for word_counts in [*word_counts_by_doc, {"aa": 300, "bb": 1}]
    ]
    *mixtures, near_monolingual_mixture = collect_ordered_by_id(
        identify_languages(make_documents_df(spark, texts), model), "mixture"
    )
    for word_counts, mixture in zip(word_counts_by_doc, mixtures):
        assert [component["lang"] for component in mixture] == list(word_counts)
        expected_shares = np.array(list(word_counts.values())) / sum(
            word_counts.values()
        )
        assert [component["share"] for component in mixture] == pytest.approx(
            expected_shares, abs=0.05
        )
    assert near_monolingual_mixture == [{"lang": "aa", "share": 1.0}]


def test_mixture_shares_match_maximum_likelihood_estimate():
    scores = np.random.default_rng(3).normal(0, 4, (2, 400)) + [[1], [0]]
    grid = np.linspace(0, 1, 1_001)[:, None]
    log_likelihoods = np.log(
        grid * np.exp(scores[0]) + (1 - grid) * np.exp(scores[1])
    ).sum(axis=1)
    shares, _ = infer_mixtures(scores, np.array([400]), penalty=2.0)
    assert shares[0, 0] == pytest.approx(grid[log_likelihoods.argmax(), 0], abs=0.005)


def test_handles_edge_case_texts(spark, model):
    assert sorted(model.languages) == list(LANGUAGES)
    texts = [None, "", " \n", "12 😀 ٣ \u0301", "Да", "Да", "字"]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "score", "lang")
    rows = sorted(
        collect_rows(identify_languages(docs_df, model)["doc_id", "lang_pred", "score"])
    )
    assert [lang for _, lang, _ in rows[:6]] == ["und"] * 4 + ["cc"] * 2
    assert [score for *_, score in rows[:4]] == [0] * 4 and rows[4][2] == rows[5][
        2
    ] > 0.9
    assert rows[6][1] in LANGUAGES and rows[6][2] == pytest.approx(1 / 3, abs=0.01)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, ["word"]), empty_model)[
            ["lang_pred"]
        ],
        [("und",)],
    )
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []


def test_identifies_language_of_held_out_documents(spark, sample):
    labels_df = read_corpus_table(spark, sample, "documents").select("doc_id", "lang")
    rows = collect_rows(
        document_languages(spark, sample).drop("mixture").join(labels_df, "doc_id")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert all(0 <= score <= 1 for *_, score, _ in rows)
    assert (
        np.mean(
            [predicted == lang for _, held_out, predicted, _, lang in rows if held_out]
        )
        > 0.99
    )
