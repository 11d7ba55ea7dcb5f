"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), pooled per text.

Each token has a sparse index vector with a few +1 and -1 entries derived from its hash. Its word
vector is the sum of its neighbours' index vectors across the corpus, so tokens in similar contexts
get similar vectors without any training. Tokens are hashed into a configurable number of rows to
bound the table's memory use; tokens that collide share a vector.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from basketlens.llm.batches import as_bytes
from basketlens.llm.counters import aggregate_counters

ROW_BITS = 15
DIMENSIONS = 64
INDEX_ENTRIES = 4
POOLED_SIZE = DIMENSIONS + 4
TOKENS_AT_ONCE = 1 << 14

# Matches words (case preserved), runs of ASCII punctuation, and newlines.
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+|\n")


def token_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, TOKEN_PATTERN.findall(text)), "<u8")


def learn_word_vectors(
    docs: DataFrame, text_col: str = "text", row_bits: int = ROW_BITS
) -> np.ndarray:
    """Learn a table of ``2 ** row_bits`` unit vectors from all texts; unused rows are zero.

    During aggregation, each task holds the full table in memory, at 512 bytes per row.
    """
    if not 0 < row_bits <= 32:
        raise ValueError("row_bits must be between 1 and 32")
    sums = aggregate_counters(
        docs.select(text_col), _add_context_vectors, DIMENSIONS << row_bits
    )
    vectors = sums.reshape(-1, DIMENSIONS).astype(np.float32)
    # Square-root scaling stops the most frequent neighbours from dominating every vector.
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _rows(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    row_bits = (table.size // DIMENSIONS).bit_length() - 1
    return (hashes >> (64 - row_bits)).astype(np.intp)


def _add_context_vectors(table: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the index vectors of the previous and next tokens to each token's row.

    Each hash byte encodes one entry, and the left and right contexts use different bytes.
    """
    hashes = [token_hashes(text) for text in as_bytes(batch.column(0))]
    left = np.concatenate([text_hashes[:-1] for text_hashes in hashes])
    right = np.concatenate([text_hashes[1:] for text_hashes in hashes])
    for side, (target, context) in enumerate([(right, left), (left, right)]):
        entries = context.view(np.uint8).reshape(-1, 2, INDEX_ENTRIES)[:, side]
        flat_indices = _rows(target, table)[:, None] * DIMENSIONS + entries % DIMENSIONS
        np.add.at(table, flat_indices.ravel(), np.where(entries < 128, 1, -1).ravel())


def pool_word_vectors(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into ``POOLED_SIZE`` features; all zeros if it has no tokens.

    The features are the mean vector, its norm, the mean cosine similarity of adjacent tokens, the
    fraction of adjacent tokens with near-identical vectors, and the log token count.
    """
    rows = _rows(token_hashes(text), vectors)
    vector_sum = np.zeros(DIMENSIONS)
    similarity_sums = np.zeros(2)
    for start in range(0, len(rows), TOKENS_AT_ONCE):
        chunk = vectors.take(rows[start : start + TOKENS_AT_ONCE + 1], axis=0)
        vector_sum += chunk[:TOKENS_AT_ONCE].sum(axis=0)
        cosines = np.einsum("td,td->t", chunk[:-1], chunk[1:])
        similarity_sums += cosines.sum(), np.count_nonzero(cosines > 0.999)
    n_tokens = max(1, len(rows))
    mean = vector_sum / n_tokens
    return np.concatenate(
        [mean, [np.linalg.norm(mean)], similarity_sums / n_tokens, [np.log(n_tokens)]]
    )
