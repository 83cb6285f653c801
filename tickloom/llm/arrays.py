"""NumPy helpers for hashes, ranges and small graphs."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def make_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers that differ for every ``count`` and ``seed``."""
    return mix64(
        (np.arange(count, dtype=np.uint64) + np.uint64(seed << 40 | count << 20))
        * GOLDEN_RATIO_64
    ) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integers in the given ranges, in order."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open ranges that cover each of ``size`` positions."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index where any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


class KeySet:
    """A set of uniformly hashed 64-bit keys, with a bitmap prefilter that rejects most misses before binary search."""

    _SHIFT = 42

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._bitmap = np.zeros(1 << (64 - self._SHIFT), bool)
        self._bitmap[keys >> self._SHIFT] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` that are in the set, and their indices in the array it was built from."""
        candidate_indices = np.flatnonzero(
            self._bitmap[(keys >> self._SHIFT).view(np.int64)]
        )
        sorted_indices = np.searchsorted(self._sorted, keys[candidate_indices]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[sorted_indices] == keys[candidate_indices]
        return candidate_indices[is_match], self._order[sorted_indices[is_match]]


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once. Expects uniformly hashed keys."""
    sorted_keys = np.sort(keys)
    return KeySet(np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])).find(
        keys
    )[0]


def lowest_reachable(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the undirected ``src``-``dst`` edges, and the minimum node in each one's connected component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoint_indices[: len(src)], endpoint_indices[len(src) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return nodes, nodes[root]
