"""NumPy helpers for ragged arrays within a single Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 increment and multipliers.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def wrapping_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each group modulo 2**64, or 0 for an empty group."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor in any key."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted keys, or -1 if it is not found."""
    if len(keys) == 0:
        return np.full(queries.shape, -1)
    # Most values repeat, so dictionary-encoding them first is cheaper than a binary search for each one.
    encoded = pa.array(queries.ravel()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    positions = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return np.where(keys[positions] == distinct, positions, -1)[
        encoded.indices.to_numpy()
    ].reshape(queries.shape)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
