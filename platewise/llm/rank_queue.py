"""Byte-pair encoding (BPE) merges driven by a bucket queue with one bucket per merge rank.

All pre-tokens are stored in one doubly linked list of tokens. A bucket holds the start positions of the pairs that
had its rank when they were enqueued, and a hierarchical bitmap finds the lowest non-empty bucket. Deletion is
lazy: a stale entry, whose pair has since changed, is skipped when its bucket is popped. A merge therefore costs the
same in a pre-token of a million bytes as in one of ten.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from platewise.llm.arrays import is_run_start

_WORD_BITS = 64
_NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Bucket queue of position arrays by rank. Each bitmap bit marks a non-zero word in the level below."""

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or num_ranks > 1:
            num_ranks = -(-num_ranks // _WORD_BITS)
            self._levels.append([0] * num_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._buckets:
            self._buckets[rank], index = [], rank
            for level in self._levels:
                index, bit = divmod(index, _WORD_BITS)
                level[index] |= 1 << bit
        self._buckets[rank].append(positions)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, using one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class PairRanks:
    """Merge ranks of all token pairs that concatenate to a token. ``barrier`` is a sentinel id that never merges."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.barrier = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        rank_by_pair[np.iinfo(np.int64).max] = _NO_RANK
        self._keys = np.array(sorted(rank_by_pair), np.int64)
        self._ranks = np.array(
            [rank_by_pair[key] for key in self._keys.tolist()], np.int32
        )

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = np.int64(left_ids) << 32 | right_ids
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


def merge_pretokens(
    pair_ranks: PairRanks, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pre-tokens that ``offsets`` delimits in the bytes of ``data``.

    Returns the token ids and the pre-tokens' offsets into them. Within each pre-token the lowest-ranked pair is
    merged first, and ties go to the leftmost pair.
    """
    tokens = _TokenLinkedList(
        pair_ranks, np.insert(pair_ranks.of_byte[data], offsets, pair_ranks.barrier)
    )
    while tokens.queue:
        tokens.merge(*tokens.queue.pop())
    remaining_ids = tokens.ids[tokens.ids >= 0]
    is_barrier = remaining_ids == pair_ranks.barrier
    return remaining_ids[~is_barrier], np.flatnonzero(is_barrier) - np.arange(
        len(offsets)
    )


class _TokenLinkedList:
    """Doubly linked list of tokens, indexed by first byte. A token merged into its left neighbour has id -1."""

    def __init__(self, pair_ranks: PairRanks, ids: np.ndarray) -> None:
        positions = np.arange(len(ids), dtype=np.int32)
        self.pairs = pair_ranks
        self.ids = ids
        self.queue = RankQueue(pair_ranks.barrier)
        self.before = positions - 1
        self.after = positions + 1
        self.ranks = np.full(len(ids), _NO_RANK, np.int32)
        for block in np.array_split(positions[:-1], len(ids) // 2**18 + 1):
            self.ranks[block] = pair_ranks.of(ids[block], ids[block + 1])
            self._file(block, self.ranks[block])

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge a bucket's pairs as if sequentially from the left, until a merge creates a lower-ranked pair."""
        valid_positions = np.sort(positions[self.ranks[positions] == rank])
        if len(valid_positions) == 0:
            return
        starts = self._without_overlaps(valid_positions)
        previous = self.before[starts]
        absorbed = self.after[starts]
        following = self.after[absorbed]
        previous_ids = self.ids[previous]
        adjacent = np.flatnonzero(following[:-1] == starts[1:])
        previous[adjacent + 1], previous_ids[adjacent + 1] = starts[adjacent], rank
        left_ranks = self.pairs.of(previous_ids, rank)
        right_ranks = self.pairs.of(rank, self.ids[following])

        lower_rank_idx = np.flatnonzero(np.minimum(left_ranks, right_ranks)[:-1] < rank)
        if len(lower_rank_idx):
            self.queue.push(
                rank, valid_positions[valid_positions > starts[lower_rank_idx[0]]]
            )
            self.merge(rank, starts[: lower_rank_idx[0] + 1])
            return

        self.ids[starts], self.ids[absorbed] = rank, -1
        self.after[starts], self.before[following] = following, starts
        # For two adjacent merges, the second one's left pair overwrites the first one's right pair.
        self.ranks[absorbed], self.ranks[starts], self.ranks[previous] = (
            _NO_RANK,
            right_ranks,
            left_ranks,
        )
        self._file(
            np.concatenate([starts, previous]),
            np.concatenate([right_ranks, left_ranks]),
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop every second pair in a run of identical tokens, since the preceding merge consumes its first token."""
        overlaps = self.after[starts[:-1]] == starts[1:]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return starts[(indices - run_starts) % 2 == 0]

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _NO_RANK)
        by_rank = mergeable[ranks[mergeable].argsort()]
        positions = positions[by_rank]
        ranks = ranks[by_rank]
        run_starts = np.flatnonzero(is_run_start(ranks))
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            self.queue.push(rank, positions[start:end])
