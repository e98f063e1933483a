"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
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

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 19

_IS_NON_SPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``CHUNK_BYTES`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(is_run_start(offsets // CHUNK_BYTES)).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes whose ``split()`` gives exactly the ``WORD_PATTERN`` matches. Nulls become empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as byte ranges in one buffer. Text ``i`` starts at word index ``bounds[i]``."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = _IS_NON_SPACE_BYTE
    ) -> WordSpans:
        """Split texts into maximal runs of the bytes flagged in the ``is_word_byte`` lookup table."""
        encoded = to_utf8_bytes(texts)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        buffer = np.frombuffer(b" ".join([*encoded, b" " * 8]), np.uint8)
        boundaries = np.flatnonzero(np.diff(is_word_byte[buffer], prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
        return cls(buffer, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.ends - self.starts)

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, read in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        block_counts = (lengths + 7) >> 3
        rows, positions = expand_group_indices(block_counts)
        blocks = (
            uint64_view[starts[rows] + 8 * positions]
            & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - 8 * positions, 8)]
        )
        block_hashes = mix64(mix64(blocks) + positions.view(np.uint64))
        return mix64(
            wrapping_sums(block_hashes, counts_to_offsets(block_counts))
            + lengths.view(np.uint64)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        text_indices, positions = expand_group_indices(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by combining it with a shifted copy."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each complete sliding window of ``width`` words."""
    for step in doubling_steps(width):
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
    return hashes
