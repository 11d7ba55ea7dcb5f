"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from basketlens.llm import jaccard_join
from basketlens.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from basketlens.llm.jaccard_join import drop_near_duplicates, similarity_components
from basketlens.llm.queries import near_duplicate_groups
from basketlens.llm.shingle_sets import prefix_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df


def reference_components(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    shingle_sets, components = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1)) if words else []
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    for left_id, right_id in combinations(texts, 2):
        min_size, max_size = sorted(
            [len(shingle_sets[left_id]), len(shingle_sets[right_id])]
        )
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and components[left_id] != components[right_id]
        ):
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                new_root, old_root = sorted([components[left_id], components[right_id]])
                components = {
                    doc_id: new_root if root == old_root else root
                    for doc_id, root in components.items()
                }
    return [(doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts]


def make_near_duplicate(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random word-level edits."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            "uvw", k=rng.randrange(2)
        )
    return words


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_signature_within_size_bounds(percent):
    rng = random.Random(percent)
    for _ in range(1_500):
        num_shared = rng.choice([1, 2, 3, 7, 16, 30, 64, 120])
        num_unshared = num_shared * 100 // percent - num_shared
        tokens = [rng.getrandbits(63) for _ in range(num_shared + num_unshared)]
        frequency_choices = rng.choice([[2, 50, 1_000], [50], [1_000]])
        frequencies = {token: rng.choice(frequency_choices) for token in tokens}
        offset = rng.randint(0, num_unshared)
        left, right = tokens[: num_shared + offset], tokens[offset:]

        def compute_signatures(members: list[int]) -> dict[int, int]:
            sorted_tokens = sorted(
                members, key=lambda token: (frequencies[token], token)
            )
            counts = [frequencies[token] for token in sorted_tokens]
            return prefix_signatures(len(sorted_tokens), sorted_tokens, counts, percent)

        left_signatures, right_signatures = compute_signatures(
            left
        ), compute_signatures(right)
        shared_keys = left_signatures.keys() & right_signatures.keys()
        assert any(
            left_signatures[key] >= len(right) and right_signatures[key] >= len(left)
            for key in shared_keys
        )


def test_combines_frequent_tokens_without_quadratic_signature_count():
    tokens = sorted(random.Random(1).sample(range(1 << 62), 20_000))
    assert prefix_signatures(20_000, tokens, [2] * 20_000, 85).keys() == set(
        tokens[:3_001]
    )
    combined_signatures = prefix_signatures(20_000, tokens, [1_000] * 20_000, 85)
    assert (
        combined_signatures.keys().isdisjoint(tokens)
        and len(combined_signatures) < 30_000
    )


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_components_match_reference_for_dense_clusters_chains_and_boilerplate(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rng = random.Random(width)
    base, template, chain, long_text = (
        random_words(rng, count) for count in (80, 50, 90, 150_000)
    )
    texts = [
        make_near_duplicate(rng, base, rng.randrange((100 - percent) // 2))
        for _ in range(600)
    ]
    texts += [template + random_words(rng, rng.randrange(30)) for _ in range(80)]
    texts += [chain := make_near_duplicate(rng, chain, 1) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randrange(9)) for _ in range(80)]
    texts += [base] * 300 + [long_text, make_near_duplicate(rng, long_text, 99)]
    texts = [" ".join(words) for words in texts] + [
        *EDGE_CASE_TEXTS,
        "É A",
        "é a",
        "É\ta",
    ]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "id", "size", "component_id"
    )
    expected = reference_components(dict(enumerate(texts)), width, percent)
    assert_rows_equal(similarity_components(docs_df, width, percent), expected)


def test_large_cluster_merges_locally_when_representative_set_is_not_a_member(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    original_assign = jaccard_join._seat
    assignment_counts = []

    def assign_and_count(candidates_df):
        assignments_df = original_assign(candidates_df)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard_join, "_seat", assign_and_count)
    base = [f"w{i}" for i in range(100)]
    near_duplicates = [
        [*base[: doc_id % 80], f"own{doc_id}", *base[doc_id % 80 + 1 :]]
        for doc_id in range(2_000)
    ]
    docs_df = make_documents_df(spark, map(" ".join, [*near_duplicates, base[:80]]))
    component_sizes_df = (
        similarity_components(docs_df, width=1).groupBy("component_id").count()
    )
    assert_rows_equal(component_sizes_df, [(0, 2_000), (2_000, 1)])
    first_pass_count, second_pass_count = assignment_counts
    assert first_pass_count == 2_001 and second_pass_count < 200


def test_links_are_counted_across_tiles_and_weighted_by_duplicate_count(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    rng = random.Random(5)
    base, chain, duplicate, singleton = (random_words(rng, 60) for _ in range(4))
    texts = [make_near_duplicate(rng, base, rng.randrange(14)) for _ in range(60)]
    texts += [chain := make_near_duplicate(rng, chain, 4) for _ in range(10)]
    texts += [*texts[::7], *[base] * 9, duplicate, duplicate, singleton, [], []]
    rows = [*enumerate(texts), (0, texts[0]), (None, base)]
    word_sets = [set() if doc_id is None else set(words) for doc_id, words in rows]
    expected = [
        (
            doc_id,
            (
                sum(
                    5 * len(left & right) >= 4 * len(left | right)
                    for right in word_sets
                )
                - 1
                if left
                else 0
            ),
        )
        for (doc_id, _), left in zip(rows, word_sets)
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(doc_id, " ".join(words)) for doc_id, words in rows],
    )
    components_df = similarity_components(
        docs_df.coalesce(2), width=1, count_links=True
    )
    assert_rows_equal(components_df.select("doc_id", "n_links"), expected)


def test_deduplication_keeps_one_document_per_group(spark, new_work_folders):
    # With unigram shingles, IDs 5 and 3 have a Jaccard similarity of 4/5, exactly the threshold.
    rows = [
        (5, "a b c d"),
        (3, "a b c d e"),
        (3, "a b c d e"),
        (7, "other"),
        (7, "other"),
    ]
    rows += [(None, "a b c d"), (8, None), (9, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "count", "is_copy"
    )
    expected = [(3, "a b c d e"), (7, "other"), (None, "a b c d"), (8, None), (9, None)]
    assert_rows_equal(
        drop_near_duplicates(docs_df, width=1),
        [(*row, "mine", "mine") for row in expected],
    )
    assert new_work_folders() == ["duplicate-ids", "similarity-components"]


def test_handles_empty_input(spark):
    assert similarity_components(make_documents_df(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark, sample):
    assert_rows_equal(
        near_duplicate_groups(spark, sample),
        run_corpus_sql(sample, NEAR_DUPLICATE_GROUPS_SQL),
    )
