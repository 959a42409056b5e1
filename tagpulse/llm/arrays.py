"""Vectorized NumPy helpers for use within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** num_bits`` slots."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each unsigned 64-bit hash to one of ``num_buckets`` equal-width ranges."""
    return top_bits((hashes >> np.uint64(32)) * np.uint64(num_buckets), 32)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - group_offsets(sizes)[group_ids]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def build_list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


class KeyIndex:
    """A linear-probing hash table from distinct 64-bit keys to their positions. Earlier keys take fewer probes."""

    def __init__(self, keys: np.ndarray):
        self._bits = (2 * len(keys) + 1).bit_length()
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            target_slots, first_indices = np.unique(slots, return_index=True)
            is_free = self._slots[target_slots] < 0
            self._slots[target_slots[is_free]] = pending[first_indices[is_free]]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = self._next(slots[collided])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        positions = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] != keys)
        while len(pending := pending[positions[pending] >= 0]):
            slots[pending] = self._next(slots[pending])
            positions[pending] = self._slots[slots[pending]]
            pending = pending[self._keys[positions[pending]] != keys[pending]]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return top_bits(keys * GOLDEN_RATIO_64, self._bits)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
