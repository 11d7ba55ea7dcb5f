"""Language identification with support for multilingual documents.

Based on Lui, Lau and Baldwin (2014): a document is a mixture of languages, each of which emits
words according to their character n-gram likelihoods. Expectation-maximisation (EM) estimates the
proportions, and a language is included only if it raises the likelihood by more than a penalty.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from basketlens.frames import collect_bounded
from basketlens.llm.batches import (
    SPACE,
    as_strings,
    normalize_texts,
    sliced_udf,
    with_struct_fields,
)
from basketlens.llm.columns import nested_literal
from basketlens.llm.counters import aggregate_counters

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
HASH_BITS = 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
EM_STEPS = 12

# Interpolation weight of the all-language background distribution, to smooth unseen n-grams.
SMOOTHING = 0.01

MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("mixture", MIXTURE_TYPE)]
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, most common first, and ``log_likelihoods[language, n-gram hash]``."""

    languages: list[str]
    log_likelihoods: np.ndarray


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Fit a model by counting the n-grams of labelled texts in a fixed-size table per language.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted.
    Fails if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select(
        col(lang_col).alias("lang"), col(text_col).alias("text")
    ).dropna()
    labels = labelled.select("lang").distinct()
    languages = sorted(
        row.lang for row in collect_bounded(labels, MAX_LANGUAGES, "languages")
    )
    lang_index = (
        array_position(nested_literal(languages, "array<string>"), col("lang")) - 1
    )
    counts = aggregate_counters(
        labelled.withColumn("lang", lang_index),
        _add_ngram_counts,
        len(languages) << HASH_BITS,
    )
    counts = counts.reshape(len(languages), 1 << HASH_BITS)
    counts[:, 0] = 0

    totals = counts.sum(axis=1)
    order = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    frequencies = counts[order].astype(np.float32) / totals[order, None].astype(
        np.float32
    )
    background = (frequencies.sum(axis=0) + 2.0**-HASH_BITS) / (len(order) + 1)
    # Every letter is part of n-grams of all lengths, but should count as evidence only once.
    log_likelihoods = (
        np.log((1 - SMOOTHING) * frequencies / background + SMOOTHING)
        / MAX_NGRAM_LENGTH
    )
    return LanguageModel([languages[i] for i in order], log_likelihoods)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0, text_col: str = "text"
) -> DataFrame:
    """Add the language ``mixture``, primary language ``lang_pred`` and ``score`` of each full text.

    ``mixture`` lists languages with their share of the words, largest first. Each additional
    language must improve the log-likelihood by ``penalty * log(1 + words)``. ``score`` is the
    primary language's share times its probability relative to the languages excluded from the
    mixture. Ties go to the more common language.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with the output names are overwritten. No shuffle is required.
    """
    languages = model.languages
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict(batch: pa.Array) -> pa.Array:
        texts = as_strings(batch)
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and languages:
            scores, word_counts = _word_scores(
                [texts[row] for row in valid_rows], broadcast_table.value
            )
            for row, shares, confidence in zip(
                valid_rows, *infer_mixtures(scores, word_counts, penalty)
            ):
                detected = np.argsort(-shares, kind="stable")[
                    : np.count_nonzero(shares)
                ]
                mixture = [
                    (languages[lang_index], shares[lang_index])
                    for lang_index in detected
                ]
                results[row] = (mixture[0][0], mixture[0][1] * confidence, mixture)
        return pa.array(results, PREDICTION_TYPE)

    return with_struct_fields(
        docs, sliced_udf(lambda: predict, PREDICTION_TYPE)(text_col)
    )


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _ngram_hashes(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes at every position for each n-gram length; 0 if an n-gram spans two words."""
    padded = np.append(code_points, np.full(MAX_NGRAM_LENGTH, SPACE, np.uint32))
    hashes = np.zeros(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for offset in range(MAX_NGRAM_LENGTH):
        next_chars = padded[offset : offset + len(code_points)]
        hashes = (hashes + next_chars) * HASH_MULTIPLIER
        yield (hashes >> (32 - HASH_BITS)) * (
            within_word if offset else next_chars != SPACE
        )
        if offset:
            within_word &= next_chars != SPACE


def _add_ngram_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
    normalized = normalize_texts(as_strings(batch["text"]), _is_word_char)
    # A word's n-grams start at the preceding space, so each text starts one position before its bound.
    lang_offsets = np.repeat(
        batch["lang"].to_numpy() << HASH_BITS, np.diff(normalized.bounds)
    )
    for hashes in _ngram_hashes(normalized.points[:-1]):
        np.add.at(table, lang_offsets + hashes, 1)


def _word_scores(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods ``[language, word]`` for all words in order, and word counts per text."""
    normalized = normalize_texts(texts, _is_word_char)
    code_points = normalized.points[:-1]
    word_starts = np.flatnonzero(code_points == SPACE)
    hashes = [ngrams.astype(np.intp) for ngrams in _ngram_hashes(code_points)]
    scores = [
        np.add.reduceat(sum(map(lang_scores.take, hashes)), word_starts)
        for lang_scores in table
    ]
    return np.array(scores), np.diff(
        np.searchsorted(word_starts, normalized.bounds - 1)
    )


def infer_mixtures(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares and the probability that its primary language is correct.

    ``scores[language, word]`` are log-likelihoods, with ``word_counts[i]`` consecutive columns for
    text ``i``. A fit over all languages ranks them and gives an upper bound on the likelihood. The
    best single language is then compared with refitted mixtures of the top two, three and so on.
    """
    scores = np.maximum(scores - scores.max(axis=0), -30)
    likelihoods = np.exp(scores)
    monolingual_scores = np.add.reduceat(
        scores, np.cumsum(word_counts) - word_counts, axis=1, dtype=np.float64
    )
    shares = (
        np.arange(len(scores))[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(np.float64)
    best_scores = monolingual_scores.max(axis=0)

    all_shares, upper_bound = _fit_shares(
        likelihoods, word_counts, np.ones_like(shares)
    )
    ranks = np.argsort(np.argsort(-all_shares, axis=0, kind="stable"), axis=0)
    for num_languages in range(2, len(scores) + 1):
        cost = (num_languages - 1) * penalty * np.log1p(word_counts)
        can_improve = upper_bound - cost > best_scores
        if not can_improve.any():
            break
        initial_shares = ((ranks < num_languages) * all_shares)[:, can_improve]
        candidate_likelihoods = likelihoods[:, np.repeat(can_improve, word_counts)]
        fitted_shares, log_likelihood = _fit_shares(
            candidate_likelihoods, word_counts[can_improve], initial_shares
        )
        penalised = log_likelihood - cost[can_improve]
        is_better = penalised > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        shares[:, improved], best_scores[improved] = (
            fitted_shares[:, is_better],
            penalised[is_better],
        )

    is_primary = np.arange(len(scores))[:, None] == shares.argmax(axis=0)
    competing_scores = np.where(is_primary | (shares == 0), monolingual_scores, -np.inf)
    confidence = np.exp(
        (monolingual_scores * is_primary).sum(axis=0)
        - np.logaddexp.reduce(competing_scores, axis=0)
    )
    return (shares / shares.sum(axis=0)).T, confidence


def _fit_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from ``initial_shares`` and return ``shares[language, text]`` and log-likelihoods.

    The iteration count is fixed, so a text's result does not depend on other texts in the batch.
    """
    text_offsets = np.cumsum(word_counts) - word_counts
    shares = initial_shares / initial_shares.sum(axis=0)
    for _ in range(EM_STEPS):
        responsibilities = likelihoods * np.repeat(
            shares.astype(np.float32), word_counts, axis=1
        )
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        shares = np.add.reduceat(responsibilities, text_offsets, axis=1) / word_counts
        shares[shares < 1e-9] = 0
    return shares, np.add.reduceat(np.log(marginals), text_offsets, dtype=np.float64)
