"""A priority queue for small integer ranks, built on a hierarchical bitmap."""

import numpy as np

WORD_BITS = 64


class RankQueue:
    """Bucket queue that groups positions by rank and pops the lowest-ranked bucket first.

    A bitmap tracks the non-empty buckets. Each higher level has one bit per word of the level
    below, up to a single root word. Finding the lowest rank takes one find-first-set per level
    regardless of queue size: three steps for up to 262,144 ranks.
    """

    def __init__(self, n_ranks: int) -> None:
        self._ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks of ``n_ranks`` or higher."""
        order = np.argsort(ranks, kind="stable")[
            : np.count_nonzero(ranks < self._ranks)
        ]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(order)]
        ):
            if rank not in self._buckets:
                self._open_bucket(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1

        index = rank
        for level in self._levels:
            index //= WORD_BITS
            level[index] &= level[index] - 1
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open_bucket(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] |= 1 << bit
