"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from platewise.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    mix64,
    expand_group_indices,
)
from platewise.llm.words import WordSpans

EMPTY_BIN = np.iinfo(np.uint64).max
PARITY_WORDS = 16

_VALUE_BITS = 40


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of a batch of texts, each with the index of its source text."""

    hashes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Shingle the texts. One with fewer than ``shingle_size`` words gives one shingle, or none if it has no words."""
        words = WordSpans.of(texts)
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        text_indices, positions = expand_group_indices(counts)
        shingle_starts = words.bounds[text_indices] + positions
        text_ends = words.bounds[text_indices + 1]
        word_hashes = np.append(words.hashes(), np.zeros(shingle_size, np.uint64))
        hashes = np.zeros(len(text_indices), np.uint64)
        for offset in range(shingle_size):
            hashes = mix64(
                hashes
                + word_hashes[shingle_starts + offset]
                * (shingle_starts + offset < text_ends)
            )
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        is_distinct = is_run_start(text_indices, hashes)
        return cls(
            hashes[is_distinct],
            text_indices[is_distinct],
            np.bincount(text_indices[is_distinct], minlength=len(counts)),
        )

    def sketches(self, num_bins: int) -> np.ndarray:
        """Return ``num_bins`` values per set. Two sets agree in a bin with probability equal to their Jaccard similarity.

        In each of the first ``num_bins`` rounds every shingle is hashed to a bin. Each of the next ``num_bins``
        rounds sends all shingles to one bin in turn, so no bin can stay empty. A bin keeps its minimum
        value, and earlier rounds produce smaller values, so a set is finished once all its bins are filled.
        """
        sketches = np.full((len(self.sizes), num_bins), EMPTY_BIN)
        hashes = self.hashes
        row_offsets = self.owners * num_bins
        unfinished = np.flatnonzero(self.sizes)
        for round_idx, seed in enumerate(
            mix64(np.arange(2 * num_bins, dtype=np.uint64))
        ):
            if len(unfinished) == 0:
                break
            round_hashes = mix64(hashes ^ seed)
            hashed_bins = (round_hashes >> np.uint64(_VALUE_BITS)).view(
                np.int64
            ) * num_bins >> (64 - _VALUE_BITS)
            values = round_hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
                round_idx << _VALUE_BITS
            )
            np.minimum.at(
                sketches.ravel(),
                row_offsets
                + (hashed_bins if round_idx < num_bins else round_idx - num_bins),
                values,
            )
            has_empty_bin = sketches[unfinished].max(axis=1) == EMPTY_BIN
            if not has_empty_bin.all():
                keep_mask = np.repeat(has_empty_bin, self.sizes[unfinished])
                hashes = hashes[keep_mask]
                row_offsets = row_offsets[keep_mask]
                unfinished = unfinished[has_empty_bin]
        return sketches

    def band_keys(self, num_bands: int, bins_per_band: int) -> np.ndarray:
        """Return one row of LSH band hashes per set. Each band has its own seed, so bands do not share keys."""
        banded = self.sketches(num_bands * bins_per_band).reshape(
            -1, num_bands, bins_per_band
        )
        keys = mix64(np.arange(num_bands, dtype=np.uint64))
        for bin_idx in range(bins_per_band):
            keys = mix64(keys + banded[:, :, bin_idx])
        return keys

    def parities(self) -> np.ndarray:
        """Return a parity bitmap of ``PARITY_WORDS`` integers per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        num_bits = 64 * PARITY_WORDS
        bit_indices = self.owners * num_bits + (self.hashes % np.uint64(num_bits)).view(
            np.int64
        )
        flip_counts = np.bincount(bit_indices, minlength=len(self.sizes) * num_bits)
        return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, PARITY_WORDS)
