"""Blocked Bloom filters, sharded by word length, that can be probed for a word's edits without building the strings.

A word's hash is the sum of one pseudorandom value per (position, character) pair, so the hash of an edit can be
derived from a few prefix sums. A block is one cache line of eight lanes, and a word sets one bit in each lane.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    mix64,
    expand_group_indices,
    wrapping_sums,
)

LANES = 8
BLOCK_BYTES = 8 * LANES
# One extra bit is allocated per character, since longer words have more edits that could be false positives.
BITS_PER_WORD = 16
DELETION = -1

_PROBE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class WordCodePoints:
    """The flattened code points of several words, each with its word index (``owners``) and position (``places``)."""

    points: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordCodePoints:
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        return cls(
            code_points.astype(np.int64), *expand_group_indices(lengths), lengths
        )

    def hashes(self) -> np.ndarray:
        return wrapping_sums(
            _hash_char_position(self.places, self.points),
            counts_to_offsets(self.lengths),
        )

    def deletion_hashes(self) -> np.ndarray:
        """For each character, return the hash of its word with it deleted and later characters shifted left."""
        offsets = counts_to_offsets(self.lengths)
        char_hashes = _hash_char_position(self.places, self.points)
        prefix_sums = np.cumsum(char_hashes) - char_hashes
        shifted_sums = np.cumsum(_hash_char_position(self.places - 1, self.points))
        return (
            prefix_sums
            - prefix_sums[offsets[self.owners]]
            + shifted_sums[offsets[self.owners + 1] - 1]
            - shifted_sums
        )


@dataclass(frozen=True)
class FilterShards:
    """The layout of the concatenated filters, one per word length; shard ``i`` starts at block ``bounds[i]``."""

    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def sized_for(cls, word_counts: Mapping[int, int]) -> FilterShards:
        lengths, counts = (
            np.array(sorted(word_counts.items()), np.int64).reshape(-1, 2).T
        )
        return cls(
            lengths,
            counts_to_offsets(
                counts * (BITS_PER_WORD + lengths) // (8 * BLOCK_BYTES) + 1
            ),
        )

    def blocks_of(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's block index, given one word length per row, or -1 if that length has no shard."""
        shards = np.minimum(self.lengths.searchsorted(lengths), len(self.lengths) - 1)
        has_shard = self.lengths[shards] == lengths
        starts = np.where(has_shard, self.bounds[shards], -1)
        sizes = np.where(has_shard, np.diff(self.bounds)[shards], 1)
        return (
            starts[:, None] + (hashes >> np.uint64(1)).view(np.int64) % sizes[:, None]
        )

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word length of the shards that overlap ``blocks``."""
        min_length, max_length = self.lengths[
            self.bounds.searchsorted([blocks[0], blocks[-1]], "right") - 1
        ]
        return int(min_length), int(max_length)

    def entries(self, words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each word's block index and its bit mask for each lane."""
        chars = WordCodePoints.of(words)
        hashes = chars.hashes()
        blocks = self.blocks_of(chars.lengths, hashes[:, None])[:, 0]
        return blocks, [_lane_bit_mask(mix64(hashes), lane) for lane in range(LANES)]


@dataclass(frozen=True)
class EditBloomFilter:
    """The ``bits`` of consecutive blocks starting at ``first``, and the ``alphabet`` of code points to substitute."""

    shards: FilterShards
    first: int
    bits: np.ndarray
    alphabet: np.ndarray

    def likely_edits(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the word index, position and new code point (or ``DELETION``) of edits these blocks may contain.

        Each pair of words at edit distance 1 is linked by one canonical edit: a deletion from the longer word, at
        the start of any run of equal characters, or a substitution of the smaller code point with the larger.
        """
        chars = WordCodePoints.of(words)
        code_points = chars.points
        word_indices = chars.owners
        positions = chars.places
        lengths = chars.lengths[word_indices]
        candidates = np.flatnonzero(is_run_start(word_indices, code_points))
        hits, _ = self._passing(
            lengths[candidates] - 1, chars.deletion_hashes()[candidates, None], True
        )
        yield word_indices[candidates[hits]], positions[candidates[hits]], np.full(
            len(hits), DELETION
        )

        partial_hashes = chars.hashes()[word_indices] - _hash_char_position(
            positions, code_points
        )
        for candidates in np.array_split(
            np.arange(len(code_points)),
            len(code_points) * len(self.alphabet) // _PROBE_BATCH_SIZE + 1,
        ):
            hashes = partial_hashes[candidates, None] + _hash_char_position(
                positions[candidates, None], self.alphabet
            )
            hits, alphabet_indices = self._passing(
                lengths[candidates],
                hashes,
                code_points[candidates, None] < self.alphabet,
            )
            yield word_indices[candidates[hits]], positions[
                candidates[hits]
            ], self.alphabet[alphabet_indices]

    def _passing(
        self, lengths: np.ndarray, hashes: np.ndarray, probe_mask: np.ndarray | bool
    ) -> tuple[np.ndarray, ...]:
        """Probe the hashes selected by ``probe_mask`` and return the row and column indices of the hits.

        Most hashes are rejected by the first lane.
        """
        blocks = self.shards.blocks_of(lengths, hashes) - self.first
        flat_indices = np.flatnonzero(
            probe_mask & (blocks >= 0) & (blocks < len(self.bits))
        )
        blocks = blocks.ravel()[flat_indices]
        mixed_hashes = mix64(hashes.ravel()[flat_indices])
        for lane in range(LANES):
            hits = np.flatnonzero(
                self.bits[blocks, lane] & _lane_bit_mask(mixed_hashes, lane)
            )
            flat_indices = flat_indices[hits]
            blocks = blocks[hits]
            mixed_hashes = mixed_hashes[hits]
        return np.unravel_index(flat_indices, hashes.shape)


def _hash_char_position(positions: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return mix64((positions << 21 | code_points).view(np.uint64))


def _lane_bit_mask(mixed_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (mixed_hashes >> np.uint64(6 * lane) & np.uint64(63))
