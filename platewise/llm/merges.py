"""Speculative byte-pair encoding (BPE) of words.

A token sequence is a word's encoding if and only if every adjacent pair is also the encoding of its own
bytes (Berglund and van der Merwe, 2023). Greedy longest-prefix matching proposes tokens for a batch of words,
vectorized checks verify all adjacent pairs, and only the words that fail fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from platewise.llm.arrays import counts_to_offsets, lookup_sorted, expand_group_indices

ID_TYPE = np.dtype("<u4")
# Batched merging rescans a word once per merge, so longer words are merged individually with a priority queue.
MAX_LOCKSTEP_LENGTH = 32

_BYTE_RANK, _NEVER = -1, 1 << 31


class MergeTable:
    """A vocabulary's BPE merge rules, indexed for proposing, verifying and merging tokens.

    ``tokens`` maps each id to its bytes. ``merges`` lists ``(left, right, merged)`` ids, highest priority first.
    """

    def __init__(
        self, tokens: dict[int, bytes], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._steps = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        byte_to_id = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        self._byte_ids = [byte_to_id[byte] for byte in range(256)]

        left_ids, right_ids, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._lefts, self._rights, self._ranks = np.full(
            (3, max(tokens) + 1), _BYTE_RANK
        )
        self._lefts[merged], self._rights[merged], self._ranks[merged] = (
            left_ids,
            right_ids,
            ranks,
        )
        if (
            len(np.unique(merged)) < len(merged)
            or (self._ranks[[left_ids, right_ids]] >= ranks).any()
        ):
            raise ValueError(
                "Every token must come from one merge, which follows those of its halves."
            )
        self._pairs, first_ranks = np.unique(
            left_ids << 32 | right_ids, return_index=True
        )
        self._pair_ranks = np.append(first_ranks, _NEVER)
        self._merged = merged

        # A token that is not the encoding of its own bytes is unreachable, so it must not be proposed.
        reachable_ids = set(self._byte_ids)
        for (left, right, token_id), is_valid in zip(
            merges, self._stay_apart(left_ids, right_ids, until=ranks)
        ):
            if is_valid and left in reachable_ids and right in reachable_ids:
                reachable_ids.add(token_id)
        self._index_prefixes({tokens[token_id]: token_id for token_id in reachable_ids})

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's token ids, packed as ``ID_TYPE``. Words must be non-empty."""
        ids, word_indices = self.propose(words)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed_indices = np.unique(
            word_indices[
                pair_starts[~self.compatible(ids[pair_starts], ids[pair_starts + 1])]
            ]
        ).tolist()

        packed = ids.astype(ID_TYPE).tobytes()
        offsets = ID_TYPE.itemsize * np.searchsorted(
            word_indices, np.arange(len(words) + 1)
        )
        encoded = [packed[start:end] for start, end in pairwise(offsets.tolist())]
        for i, exact_encoding in zip(
            failed_indices, self.merge_all([words[i] for i in failed_indices])
        ):
            encoded[i] = exact_encoding
        return encoded

    def propose(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest-prefix matching, returning the token ids and each token's word index."""
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = counts_to_offsets([len(word) for word in words])
        word_indices, _ = expand_group_indices(np.diff(offsets))
        word_ends = offsets[word_indices + 1]

        match_ids, match_ends = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._children[
                lookup_sorted(self._branches, nodes << 8 | data[starts + depth])
            ]
            depth += 1
            is_terminal = self._node_tokens[nodes] >= 0
            match_starts = starts[is_terminal]
            match_ids[match_starts], match_ends[match_starts] = (
                self._node_tokens[nodes[is_terminal]],
                match_starts + depth,
            )
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]

        is_token_start = np.zeros(len(data), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = match_ends[cursors][match_ends[cursors] < word_ends[cursors]]
        return match_ids[is_token_start], word_indices[is_token_start]

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs that are the encoding of their own bytes."""
        return self._stay_apart(
            left_ids, right_ids, until=np.full(len(left_ids), _NEVER)
        )

    def merge_all(self, words: Sequence[bytes]) -> list[bytes]:
        """Vectorized ``merge`` returning packed ids. Words with equal remaining symbol counts merge as one batch."""
        lengths = np.array([len(word) for word in words], np.int64)
        encoded = {
            i: np.array(self.merge(words[i]), ID_TYPE)
            for i in np.flatnonzero(lengths > MAX_LOCKSTEP_LENGTH)
        }
        symbols = np.array(self._byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        starts = counts_to_offsets(lengths)
        word_indices, ids = np.zeros(0, np.int64), np.zeros(
            (0, MAX_LOCKSTEP_LENGTH), np.int64
        )
        for width in range(MAX_LOCKSTEP_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_indices = np.append(word_indices, new_indices)
            ids = np.vstack(
                [ids, symbols[starts[new_indices, None] + np.arange(width)]]
            )
            ranks = np.pad(
                self._rank_of(ids[:, :-1], ids[:, 1:]),
                [(0, 0), (0, 1)],
                constant_values=_NEVER,
            )
            min_ranks, positions = ranks.min(axis=1), ranks.argmin(axis=1)
            done = min_ranks == _NEVER
            encoded.update(zip(word_indices[done].tolist(), ids[done].astype(ID_TYPE)))
            word_indices, ids, min_ranks, positions = (
                values[~done] for values in (word_indices, ids, min_ranks, positions)
            )
            ids[np.arange(len(ids)), positions] = self._merged[min_ranks]
            ids = ids[np.arange(width) != positions[:, None] + 1].reshape(
                len(ids), width - 1
            )
        return [encoded[i].tobytes() for i in range(len(words))]

    def merge(self, word: bytes) -> list[int]:
        """Return the exact encoding by repeatedly applying the highest-priority merge, leftmost first."""
        ids = [*(self._byte_ids[byte] for byte in word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        queue = [
            (*rule, pos)
            for pos, rule in enumerate(map(self._steps.get, pairwise(ids)))
            if rule
        ]
        heapq.heapify(queue)
        while queue:
            rank, merged, pos = heapq.heappop(queue)
            right_pos = next_pos[pos]
            if self._steps.get((ids[pos], ids[right_pos])) != (rank, merged):
                continue
            ids[pos], ids[right_pos] = merged, None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            if rule := self._steps.get((ids[prev_pos[pos]], merged)):
                heapq.heappush(queue, (*rule, prev_pos[pos]))
            if rule := self._steps.get((merged, ids[next_pos[pos]])):
                heapq.heappush(queue, (*rule, pos))
        return [token_id for token_id in ids if token_id is not None]

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pair_ranks[lookup_sorted(self._pairs, left_ids << 32 | right_ids)]

    def _stay_apart(
        self, left_ids: np.ndarray, right_ids: np.ndarray, until: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked before ``until``.

        Merges are undone in reverse order: the more recently merged token is replaced by its half at the boundary.
        """
        stays_separate = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        while len(pending):
            is_merged = self._rank_of(left_ids, right_ids) < until
            stays_separate[pending[is_merged]] = False
            left_ranks = self._ranks[left_ids]
            right_ranks = self._ranks[right_ids]
            split_left = left_ranks > right_ranks
            # Rank ties are broken leftmost first, so a merge across the boundary precedes the right token's merge.
            until = np.where(split_left, left_ranks, right_ranks + 1)
            left_ids = np.where(split_left, self._rights[left_ids], left_ids)
            right_ids = np.where(split_left, right_ids, self._lefts[right_ids])
            is_active = ~is_merged & (np.maximum(left_ranks, right_ranks) > _BYTE_RANK)
            pending = pending[is_active]
            left_ids = left_ids[is_active]
            right_ids = right_ids[is_active]
            until = until[is_active]
        return stays_separate

    def _index_prefixes(self, token_to_id: dict[bytes, int]) -> None:
        """Build a trie stored as sorted ``node << 8 | byte`` edges. A missing edge leads to the root, node 0."""
        prefixes = sorted(
            {
                token[:length]
                for token in token_to_id
                for length in range(len(token) + 1)
            }
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        edges = [
            prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]
        ]
        self._branches, order = np.unique(edges, return_index=True)
        self._children = np.append(order + 1, 0)
        self._node_tokens = np.array(
            [token_to_id.get(prefix, -1) for prefix in prefixes]
        )
