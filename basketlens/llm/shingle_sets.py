"""Task-local shingling, prefix-filter signatures and exact Jaccard comparison.

The signatures follow Wang et al., "Local similarity search for unstructured text" (2016).
"""

from bisect import bisect_left
from collections import defaultdict
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
from xxhash import xxh3_64_intdigest

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COLUMN_BATCH_SIZE = 8192

# Maximum document frequencies for indexing tokens singly and in pairs; the rest use triples.
FREQUENCY_CLASS_LIMITS = (16, 512)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all word shingles, ignoring ASCII case.

    A text shorter than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes.view(np.int64)
    shingle_size = min(shingle_size, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    tokens = np.sort(hashes.view(np.int64))
    return tokens[np.append(True, tokens[1:] != tokens[:-1])]


def min_overlap(size: int, threshold_pct: int) -> int:
    """Return the minimum number of tokens a set must share to reach the Jaccard threshold."""
    return -(-size * threshold_pct // 100)


def prefix_signatures(
    size: int, tokens: list[int], frequencies: list[int], threshold_pct: int
) -> dict[int, int]:
    """Map each prefix signature of a set to the maximum candidate set size it can match.

    ``tokens`` holds the tokens that also occur in other sets, rarest first. They are grouped into
    frequency classes whose signatures combine one, two or three tokens. Only a token that
    completes a combination counts against the mismatches allowed by the threshold, which extends
    the prefix. Similar sets always share a signature.

    Each class is split into hash buckets to avoid a quadratic number of combinations for long
    prefixes. The bucket count depends on the smaller set's size rounded down to a power of two, so
    signatures are generated for every power that this set or a smaller match can have.
    """
    required_overlap = min_overlap(size, threshold_pct)
    signatures: dict[int, int] = {}
    for power in range(required_overlap.bit_length() - 1, size.bit_length()):
        num_buckets, max_arity = _class_layout(1 << power, threshold_pct)
        buckets = defaultdict(list)
        max_overlap = len(tokens)
        for token, frequency in zip(tokens, frequencies):
            if max_overlap < required_overlap:
                break
            arity = min(max_arity, bisect_left(FREQUENCY_CLASS_LIMITS, frequency) + 1)
            bucket = buckets[arity, token % num_buckets]
            if len(bucket) >= arity - 1:
                max_size = max_overlap * (100 + threshold_pct) // threshold_pct - size
                for other_tokens in combinations(bucket, arity - 1):
                    signature = reduce(xor, other_tokens, token)
                    signatures[signature] = max(max_size, signatures.get(signature, 0))
                max_overlap -= 1
            bucket.append(token)
    return signatures


def _class_layout(min_size: int, threshold_pct: int) -> tuple[int, int]:
    """Return the buckets per class and maximum arity for sets of at least ``min_size`` tokens.

    Two sets can share k - 1 tokens in each bucket of class k without sharing a signature. That
    total must stay below the minimum overlap of similar sets.
    """
    overlap = min_overlap(min_size, threshold_pct)
    num_buckets = max(1, (min_size - overlap) // 2)
    arities = range(1, len(FREQUENCY_CLASS_LIMITS) + 2)
    return num_buckets, max(
        k for k in arities if num_buckets * k * (k - 1) // 2 < overlap
    )


def similarity_matrix(
    tokens: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the Jaccard threshold.

    ``tokens`` concatenates a small number of sets with the given ``sizes``. The diagonal is true.
    """
    order = np.argsort(tokens)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.append(False, np.diff(tokens[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, columns.max(initial=-1) + 1, COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return 100 * overlaps >= threshold_pct * (sizes[:, None] + sizes - overlaps)


def find_component_roots(
    tokens: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the lowest index in each set's connected component of the similarity graph.

    ``tokens`` concatenates a small number of sets with the given ``sizes``.
    """
    adjacency = similarity_matrix(tokens, sizes, threshold_pct)
    roots = np.arange(len(sizes))
    while True:
        min_roots = np.where(adjacency, roots, len(sizes)).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
