"""Weakly supervised quality filtering, with rule votes weighted by their estimated reliability.

No labels are needed. Expectation-maximisation (Dawid and Skene, 1979) uses the agreement between
rules to estimate how each votes on good and bad documents. Documents are classified by their
posterior probability of being good, so a single failed rule does not force a rejection.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, get, lit, try_divide, when

from basketlens.llm.batches import as_bytes, sliced_udf, with_struct_fields

BAD, ABSTAIN, GOOD = -1, 0, 1

# Vote patterns are collected to the driver for fitting, and n rules produce at most 3 ** n.
MAX_RULES = 12

# Pseudocounts (bad, abstain, good) for bad and good documents. They assume rules are better than
# chance, which prevents label switching and stabilizes the fit on a small corpus.
PRIOR_VOTES = np.array([[2.0, 2.0, 1.0], [0.1, 2.0, 2.9]])

# Lower bound on each vote's probability in either class, which caps the weight of a single rule.
MIN_VOTE_RATE = 0.01

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in ".?!\"'”»。？！")
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_lines",
    "n_sentence_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``METRIC_COLUMNS``, computed over the full text of each document.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the
    code points in words, ``n_dup_lines`` the lines that duplicate an earlier one,
    ``n_repeat_words`` the words in repeated trigrams, and ``n_top_word`` the occurrences of the
    most frequent word. Null or empty texts get zeros, duplicate rows are preserved, and existing
    columns with these names are overwritten.
    """
    return_type = pa.struct([(name, pa.int64()) for name in METRIC_COLUMNS])

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_metrics(text) for text in as_bytes(texts)], return_type
        )

    return with_struct_fields(
        docs, sliced_udf(lambda: compute_metrics, return_type)(text_col)
    )


def _compute_text_metrics(text: bytes) -> dict[str, int]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - count_bytes(string.whitespace.encode() + CONTINUATION_BYTES),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_lines": len(lines),
        "n_sentence_lines": sum(
            line.rstrip().endswith(SENTENCE_ENDS) for line in lines
        ),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_punctuation": count_bytes(string.punctuation.encode()),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    first_seen: dict[tuple[bytes, ...], int] = {}
    trigrams = zip(words, words[1:], words[2:])
    first_indices = list(map(first_seen.setdefault, trigrams, range(len(words))))
    if len(first_seen) == len(first_indices):
        return 0
    is_repeated = (np.bincount(first_indices) > 1)[first_indices]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))


def vote(bad: Column | bool = False, good: Column | bool = False) -> Column:
    """Build a rule's vote column, abstaining when neither condition holds or a metric is null."""
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return named rules that vote on whether a text is prose, based on ``with_text_metrics``."""
    symbol_ratio = try_divide("n_symbols", "n_words")
    punct_ratio = try_divide("n_punctuation", "n_words")
    mean_word_length = try_divide("word_chars", "n_words")
    repeat_ratio = try_divide("n_repeat_words", "n_words")
    top_word_ratio = try_divide(col("n_top_word") - 1, "n_words")
    # Ratios over one or two lines are uninformative, so line-based rules abstain on such texts.
    line_count = when(col("n_lines") >= 3, col("n_lines"))
    sentence_ratio = try_divide("n_sentence_lines", line_count)
    return {
        "symbols": vote(bad=symbol_ratio > 0.1, good=symbol_ratio < 0.01),
        "punctuation": vote(
            bad=punct_ratio > 0.6, good=punct_ratio.between(0.03, 0.35)
        ),
        "word_length": vote(bad=~mean_word_length.between(3, 10)),
        "capitals": vote(bad=try_divide("n_capitals", "word_chars") > 0.3),
        "digits": vote(bad=try_divide("n_digits", "word_chars") > 0.3),
        "repeated_phrases": vote(bad=repeat_ratio > 0.3, good=repeat_ratio < 0.1),
        "repeated_lines": vote(bad=try_divide("n_dup_lines", line_count) > 0.3),
        "dominant_word": vote(
            bad=top_word_ratio > 0.2, good=top_word_ratio.between(0.01, 0.12)
        ),
        "sentence_ends": vote(bad=sentence_ratio < 0.4, good=sentence_ratio > 0.8),
    }


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: the good-class prior and ``vote_rates[rule, is_good, vote + 1]``."""

    rules: Mapping[str, Column]
    good_share: float
    vote_rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.vote_rates * np.array([[1 - self.good_share], [self.good_share]])
        p_correct = joint[:, 0, BAD + 1] + joint[:, 1, GOOD + 1]
        p_incorrect = joint[:, 0, GOOD + 1] + joint[:, 1, BAD + 1]
        return dict(zip(self.rules, (p_correct / (p_correct + p_incorrect)).tolist()))

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_likelihood_ratios = np.log(
            self.vote_rates[:, 1] / self.vote_rates[:, 0]
        ).tolist()
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, weights in zip(self.rules.values(), log_likelihood_ratios):
            log_odds += get(lit(weights), rule + 1)
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    df: DataFrame,
    rules: Mapping[str, Column],
    max_iter: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate each rule's reliability from the votes on all rows of ``df``.

    Rows with the same votes are interchangeable, so Spark counts the vote patterns once and EM
    runs on those counts. Empty input returns the prior.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"expected between 1 and {MAX_RULES} rules")
    pattern_counts = df.groupBy(
        *(rule.alias(name) for name, rule in rules.items())
    ).count()
    patterns = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    votes, counts = patterns[:, :-1], patterns[:, -1]
    one_hot = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])

    # Initialize with a soft version of the strict filter: each BAD vote halves P(good).
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(max_iter):
        weights = np.stack([1 - p_good, p_good]) * counts
        class_priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        vote_counts = np.einsum("cp,prv->rcv", weights, one_hot) + PRIOR_VOTES
        rates = np.maximum(
            vote_counts / vote_counts.sum(axis=2, keepdims=True), MIN_VOTE_RATE
        )

        log_joint = (
            np.einsum("prv,rcv->cp", one_hot, np.log(rates))
            + np.log(class_priors)[:, None]
        )
        posterior = np.exp(log_joint[1] - np.logaddexp(*log_joint))
        # Pin documents with no BAD vote to the good class; otherwise EM would split a clean corpus.
        prev_p_good = p_good
        p_good = np.where((votes == BAD).any(axis=1), posterior, 1.0)
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
    return LabelModel(rules, float(class_priors[1]), rates)


def apply_quality_rules(
    metrics: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept`` to ``with_text_metrics`` output.

    A document fails the base check if it has too few words, as null and empty texts do, or too
    many repeated words. Otherwise it is kept if its probability is at least ``min_probability``.
    The model is fitted on all rows, including duplicates. Empty input gives an empty result, and
    existing columns with the output names are overwritten. ``metrics`` is scanned twice, so
    materialize it first.
    """
    model = fit_label_model(metrics, rules or prose_rules())
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    scored = metrics.withColumns(
        {
            "base_failed": (col("n_words") < min_words) | is_repetitive,
            "quality_probability": model.probability(),
        }
    )
    meets_threshold = col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)
