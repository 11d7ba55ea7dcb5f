"""Byte-level BPE encoding and decoding with pretrained merge ranks."""

import base64
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from basketlens.llm.batches import (
    as_strings,
    sliced_udf,
    slice_batch,
    with_struct_fields,
)
from basketlens.llm.rank_queue import RankQueue

Ranks = Mapping[bytes, int]

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each slice processes every rank it needs once, so large slices amortize that cost.
SLICE_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file, which has one base64 token and its rank on each line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    decode_back: bool = False,
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` separately, without special tokens.

    With ``decode_back``, the ids are also decoded into a binary ``decoded`` column in the same
    pass. No shuffle is required.

    Null and empty texts produce no ids. Texts and pre-tokens are never truncated, and pairs of
    equal rank merge left to right. Duplicate rows are preserved, empty input gives empty output,
    and existing columns with the output names are replaced.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern may not have capturing groups")
    ranks_bc = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    schema = pa.struct(
        [("token_ids", TOKEN_IDS_TYPE), *[("decoded", pa.binary())] * decode_back]
    )

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = BpeEncoder(ranks_bc.value, pattern)
        tokens = _tokens_by_id(ranks_bc.value)

        def encode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(
                text for part in slice_batch(texts) for text in as_strings(part)
            )
            fields = [ids]
            if decode_back:
                fields.append(
                    pa.concat_arrays(
                        [_decode(part, tokens) for part in slice_batch(ids)]
                    )
                )
            return pa.StructArray.from_arrays(fields, fields=list(schema))

        return encode

    return with_struct_fields(
        docs, sliced_udf(make_encoder, schema, SLICE_BYTES)(text_col)
    )


def decode_ids(df: DataFrame, ranks: Ranks, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    The result is binary because an id sequence may end partway through a character. It is null if
    the list is null or contains a null or out-of-vocabulary id.
    """
    ranks_bc = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def make_decoder() -> Callable[[pa.Array], pa.Array]:
        tokens = _tokens_by_id(ranks_bc.value)
        return lambda ids: _decode(ids, tokens)

    return df.withColumn("decoded", sliced_udf(make_decoder, pa.binary())(ids_col))


class BpeEncoder:
    """Vectorized BPE encoder for batches of text. A token's id is its merge rank."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array([*merges, (self._none,) * 3]).T
        keys = self._pair_key(left, right)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._merged = merged[order].astype(np.min_scalar_type(self._none))

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        pieces, indices, bounds = self._split(texts)
        encoded = self._encode_pieces(pieces).take(indices)
        return pa.ListArray.from_arrays(encoded.offsets.take(bounds), encoded.values)

    def _split(
        self, texts: Iterable[str]
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, a flat array of indices into them, and text bounds."""
        piece_to_index = defaultdict(count().__next__)
        indices = [
            np.fromiter(
                map(piece_to_index.__getitem__, self._pattern.findall(text)), np.int32
            )
            for text in texts
        ]
        bounds = np.cumsum([0, *map(len, indices)])
        return (
            [piece.encode() for piece in piece_to_index],
            np.concatenate(indices),
            bounds,
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode the pre-tokens in one flat array, separated by sentinels that never merge."""
        sizes = np.fromiter(map(len, pieces), np.int64)
        sentinels = np.append(0, np.cumsum(sizes + 1))
        ids = self._byte_ids[np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)]
        ids[sentinels] = self._none

        # A pre-token in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = np.fromiter(
            (self._ranks.get(piece, -1) for piece in pieces), np.int32
        )
        ids[sentinels[:-1][vocab_ids >= 0] + 1] = vocab_ids[vocab_ids >= 0]
        keep_mask = np.append(np.repeat(vocab_ids < 0, sizes + 1), True)
        keep_mask[sentinels] = keep_mask[sentinels[:-1] + 1] = True

        ids = self._merge(ids[keep_mask])
        is_sentinel = ids == self._none
        offsets = np.flatnonzero(is_sentinel) - np.arange(len(sentinels))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_sentinel])

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge adjacent tokens, lowest rank first and then leftmost, until no merge applies.

        Tokens form a doubly linked list, and the queue stores each pair by its left position. A
        merge enqueues the two pairs it creates; the entries it invalidates are skipped when popped
        (lazy deletion). Runtime is therefore near-linear in the number of bytes, even for a very
        long pre-token, and a whole rank bucket is merged in one step.
        """
        positions = np.arange(len(ids), dtype=np.int32)
        next_pos, prev_pos = positions + 1, positions - 1
        is_active = np.ones(len(ids), bool)
        sentinels = np.flatnonzero(ids == self._none)
        pair_ranks = self._rank_of(ids[:-1], ids[1:])
        queue = RankQueue(self._none)
        queue.push(pair_ranks, positions[:-1])

        while queue:
            rank, starts = queue.pop()
            starts = starts[pair_ranks[starts] == rank]
            if not len(starts):
                continue
            starts = np.sort(starts).astype(np.intp)
            selected = _select_non_overlapping_pairs(starts, next_pos)
            left_pos = prev_pos[selected]
            right_pos = next_pos[next_pos[selected]]
            left_ids = ids[left_pos]
            adjacent = np.flatnonzero(right_pos[:-1] == selected[1:])
            left_pos[adjacent + 1], left_ids[adjacent + 1] = selected[adjacent], rank
            left_ranks = self._rank_of(left_ids, rank)
            right_ranks = self._rank_of(rank, ids[right_pos])

            # In a modified vocabulary, a merge can create a lower-rank pair that must merge first.
            has_lower_rank = np.minimum(left_ranks, right_ranks) < rank
            if has_lower_rank.any():
                mask = _mask_through_first_marked(
                    has_lower_rank, np.searchsorted(sentinels, selected)
                )
                queue.push(np.full(len(starts), rank), starts)
                selected = selected[mask]
                left_pos = left_pos[mask]
                right_pos = right_pos[mask]
                left_ranks = left_ranks[mask]
                right_ranks = right_ranks[mask]

            removed = next_pos[selected]
            is_active[removed], pair_ranks[removed] = False, self._none
            ids[selected], next_pos[selected], prev_pos[right_pos] = (
                rank,
                right_pos,
                selected,
            )
            pair_ranks[selected] = right_ranks
            pair_ranks[left_pos] = left_ranks
            queue.push(
                np.concatenate([right_ranks, left_ranks]),
                np.concatenate([selected, left_pos]),
            )
        return ids[is_active]

    def _pair_key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return left * np.int64(self._none + 1) + right

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = self._pair_key(left, right)
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._merged[indices], self._none
        )


def _select_non_overlapping_pairs(
    starts: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select the first, third, etc. pair from each run of overlapping pairs, as in ``aaaa``."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    index = np.arange(len(starts))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return starts[(index - run_start) % 2 == 0]


def _mask_through_first_marked(marked: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Flag entries with no earlier marked entry in their group. ``groups`` must be sorted."""
    prior_marks = np.cumsum(marked) - marked
    return prior_marks == prior_marks[np.searchsorted(groups, groups)]


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    """Build an id-to-bytes lookup array, with nulls for gaps and a final null for unknown ids."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    unknown_id = len(tokens) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    pieces = tokens.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pieces, mask=ids.is_null()
    )
    return pc.binary_join(lists, b"")
