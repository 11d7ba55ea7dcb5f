"""Approximate passage matching by edit distance, using a q-gram filter and banded alignment.

A passage of m characters that matches with at most k edits shares at least m - q + 1 - k * q
q-grams with the matched text (Jokinen and Ukkonen, 1991), all on k + 1 adjacent diagonals
(Rasmussen, Stoye and Myers, 2006). The filter therefore has no false negatives.

A passage may start at any offset of an item. The bound is applied twice: first to whole item
sections, which overlap so that every passage is contained in one, and then with shorter q-grams to
a sliding window at every offset of the remaining sections.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketlens.llm.batches import NormalizedTexts, concat_ranges

HASH_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HITS_AT_ONCE = 1 << 19
BAND_BATCH_SIZE = 128
ALIGNMENT_BATCH_SIZE = 4096
SECTION_OFFSETS = 256


class PassageMatches(NamedTuple):
    """Parallel arrays of each match's text, item, passage and span ``points[start:end]``."""

    text: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


def qgram_hashes(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only add false-positive candidates."""
    n_grams = max(0, len(code_points) - q + 1)
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + n_grams]
        hashes *= HASH_MULTIPLIER
    return (hashes >> (32 - HASH_BITS)).astype(np.intp)


class PassageIndex:
    """Inverted q-gram index over the items ``code_points[starts[i]:starts[i] + lengths[i]]``.

    A passage is any item substring of ``min_length`` to ``len(max_edits) - 1`` characters, or the
    whole item if it is shorter. A passage of m characters may have up to ``max_edits[m]`` edits.
    """

    def __init__(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_length: int,
        max_edits: np.ndarray,
        q: int,
    ) -> None:
        self._points = code_points
        self._budgets = max_edits
        self._q = q
        self._shortest = min_length
        self._longest = len(max_edits) - 1
        self._slack = int(max_edits[-1])
        self._widest = SECTION_OFFSETS - 1 + self._longest

        section_counts = np.maximum(lengths - min_length, 0) // SECTION_OFFSETS + 1
        self._item = np.repeat(np.arange(len(starts)), section_counts)
        self._base = (
            concat_ranges(np.zeros_like(section_counts), section_counts)
            * SECTION_OFFSETS
        )
        self._starts = starts = starts[self._item] + self._base
        self._lengths = lengths = np.minimum(
            lengths[self._item] - self._base, self._widest
        )

        min_shared = np.arange(len(max_edits)) - q + 1 - max_edits * q
        min_shared[min_length:] = np.minimum.accumulate(min_shared[min_length:])
        self._least_shared = min_shared.take(lengths, mode="clip")
        # Check only the shortest length per edit limit: it matches whenever a longer one does.
        self._windows = (
            min_length + np.unique(max_edits[min_length:], return_index=True)[1]
        )

        positions = concat_ranges(starts, lengths - q + 1)
        hashes = qgram_hashes(code_points, q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._section = np.repeat(np.arange(len(starts)), lengths - q + 1)[order]
        self._offset = positions[order] - starts[self._section]
        self._first = np.zeros((1 << HASH_BITS) + 1, np.int32)
        np.add.at(self._first, hashes + 1, 1)
        self._occurs = self._first[1:] > 0
        np.cumsum(self._first, out=self._first)

    def search(self, texts: NormalizedTexts) -> Iterator[PassageMatches]:
        """Yield the best passage for each matching offset, at least once per occurrence."""
        for bands in self.candidates(texts):
            length_order = np.argsort(self._lengths[bands[1]])
            for batch_start in range(0, len(length_order), BAND_BATCH_SIZE):
                batch = length_order[batch_start : batch_start + BAND_BATCH_SIZE]
                yield from self._search_bands(
                    texts, *(column[batch] for column in bands)
                )

    def candidates(self, texts: NormalizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text, section and lowest diagonal of each band that meets the q-gram bound.

        Repetitive text can produce a very large number of hits, so they are processed in batches
        that overlap by the maximum match length.
        """
        hashes = qgram_hashes(texts.points, self._q)
        positions = np.flatnonzero(self._occurs.take(hashes[1:])) + 1
        posting_starts = self._first.take(hashes[positions])
        counts = self._first.take(hashes[positions] + 1) - posting_starts
        cumulative_hits = np.cumsum(counts)

        start = 0
        while start < len(positions):
            end = np.searchsorted(
                cumulative_hits, cumulative_hits[start] + HITS_AT_ONCE
            )
            overlap_end = np.searchsorted(
                positions, positions[end - 1] + self._longest + self._slack
            )
            batch = slice(start, overlap_end)
            yield self._dense_bands(
                texts, positions[batch], posting_starts[batch], counts[batch]
            )
            start = end

    def _dense_bands(
        self,
        texts: NormalizedTexts,
        positions: np.ndarray,
        posting_starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the bands with enough hits. A band is two adjacent bins of k + 1 diagonals."""
        bin_width = self._slack + 1
        n_texts = len(texts.bounds) - 1
        n_bins = (len(texts.points) + self._widest) // bin_width + 2
        text_idx = np.searchsorted(texts.bounds, positions, side="right") - 1
        shifted = (
            text_idx * n_bins * bin_width
            + positions
            - texts.bounds[text_idx]
            + self._widest
        )

        postings = concat_ranges(posting_starts, counts)
        bins = (np.repeat(shifted, counts) - self._offset.take(postings)) // bin_width
        bins += self._section.take(postings) * (n_texts * n_bins)
        bins, hit_counts = np.unique(bins, return_counts=True)
        hit_counts[:-1] += np.where(np.diff(bins) == 1, hit_counts[1:], 0)

        dense_bins = bins[
            hit_counts >= self._least_shared.take(bins // (n_texts * n_bins))
        ]
        section_idx, text_idx, bin_idx = np.unravel_index(
            dense_bins, (len(self._starts), n_texts, n_bins)
        )
        return text_idx, section_idx, bin_idx * bin_width - self._widest

    def _search_bands(
        self,
        texts: NormalizedTexts,
        text_idx: np.ndarray,
        section_idx: np.ndarray,
        diagonal: np.ndarray,
    ) -> Iterator[PassageMatches]:
        """Compare each section with its text on every diagonal of its band, then align them."""
        lengths = self._lengths[section_idx]
        n_diagonals = 3 * self._slack + 1
        rows = np.arange(max(lengths.max(), self._shortest) + 1)
        section_chars = self._points.take(
            self._starts[section_idx, None] + rows, mode="clip"
        ).view(np.int32)
        section_chars[rows >= lengths[:, None]] = -1

        text_start = texts.bounds[text_idx]
        text_end = texts.bounds[text_idx + 1] - 1
        origin = text_start + diagonal - self._slack
        positions = origin[:, None] + np.arange(len(rows) + n_diagonals - 1)
        text_chars = texts.points.take(positions, mode="clip").view(np.int32)
        text_chars[
            (positions < text_start[:, None]) | (positions >= text_end[:, None])
        ] = -2
        is_match = (
            sliding_window_view(text_chars, len(rows), axis=1) == section_chars[:, None]
        )

        is_candidate = self._hopeful_offsets(is_match, lengths)
        candidate_bands = np.flatnonzero(is_candidate.any(axis=1))
        mismatches = np.where(is_match[candidate_bands], rows[-1], rows)
        next_mismatch = np.minimum.accumulate(mismatches[..., ::-1], axis=2)[..., ::-1]
        indices, offsets = np.nonzero(is_candidate[candidate_bands])
        for batch_start in range(0, len(indices), ALIGNMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + ALIGNMENT_BATCH_SIZE)
            alignments = self._align(
                next_mismatch, lengths[candidate_bands], indices[batch], offsets[batch]
            )
            candidate_idx, offset, length, edits, start, end = map(
                np.concatenate, zip(*alignments)
            )
            band = candidate_bands[candidate_idx]
            yield PassageMatches(
                text_idx[band],
                self._item[section_idx[band]],
                self._base[section_idx[band]] + offset,
                length,
                edits,
                np.maximum(origin[band] + start, text_start[band]),
                np.minimum(origin[band] + end, text_end[band]),
            )

    def _hopeful_offsets(self, is_match: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a (band, offset) mask of passage starts with enough matching half-length grams."""
        gram_size = (self._q + 1) // 2
        n_grams = is_match.shape[2] - gram_size
        gram_matches = is_match[..., :n_grams].copy()
        for shift in range(1, gram_size):
            gram_matches &= is_match[..., shift : shift + n_grams]
        in_bounds = np.arange(n_grams) + gram_size <= lengths[:, None]
        cum_misses = np.zeros((len(is_match), n_grams + 1), np.int32)
        np.cumsum(in_bounds & ~gram_matches.any(axis=1), axis=1, out=cum_misses[:, 1:])

        offsets = np.arange(min(SECTION_OFFSETS, is_match.shape[2] - self._shortest))
        remaining = np.maximum(lengths, self._shortest)[:, None] - offsets
        is_candidate = np.zeros(remaining.shape, bool)
        for window in self._windows:
            misses = (
                cum_misses.take(offsets + window - gram_size + 1, axis=1, mode="clip")
                - cum_misses[:, offsets]
            )
            is_candidate |= (window <= remaining) & (
                misses <= gram_size * self._budgets[window]
            )
        return is_candidate

    def _align(
        self,
        next_mismatch: np.ndarray,
        lengths: np.ndarray,
        band: np.ndarray,
        offset: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each offset, yield the longest of the passages that match with the fewest edits.

        ``next_mismatch[band, diagonal, row]`` is the next mismatching row, so each extra edit takes
        one step across all diagonals (Landau and Vishkin, 1989). Each cell packs the furthest row
        and the starting diagonal as ``row * width + diagonal``, so a single maximum yields both.
        """
        width = next_mismatch.shape[1]
        diagonals = np.arange(width)
        cells = offset[:, None] * width + diagonals
        for edits in range(self._slack + 1):
            limit = np.minimum(offset + self._longest, lengths[band])[:, None]
            rows, start_diags = np.divmod(cells, width)
            rows = np.minimum(
                next_mismatch[band[:, None], diagonals, np.minimum(rows, limit)], limit
            )

            length = rows.max(axis=1) - offset
            best_diag = rows.argmax(axis=1)
            done = length >= np.minimum(lengths[band], self._shortest)
            done &= edits <= self._budgets[length]
            start = offset + start_diags[np.arange(len(band)), best_diag]
            end = offset + length + best_diag
            results = band, offset, length, np.full(len(band), edits), start, end
            yield tuple(column[done] for column in results)

            active = ~done & (edits < self._budgets[limit[:, 0] - offset])
            if not active.any():
                return
            band = band[active]
            offset = offset[active]
            frontier = rows[active] * width + start_diags[active]
            cells = frontier + width
            np.maximum(cells[:, :-1], frontier[:, 1:] + width, out=cells[:, :-1])
            np.maximum(cells[:, 1:], frontier[:, :-1], out=cells[:, 1:])
