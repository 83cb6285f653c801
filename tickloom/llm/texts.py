"""Vectorized text processing: a batch of texts as one byte array, with word offsets and hashes in parallel arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    expand_ranges,
    mix64,
    make_odd_multipliers,
)

# Words are separated by ASCII whitespace only.
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextBuffer:
    """A batch of texts in one contiguous byte buffer.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.column = column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        padded = b"".join(
            [memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], bytes(8)]
        )
        padded = padded.lower() if lower else padded
        self.bounds = offsets - offsets[0]
        self.data = np.frombuffer(padded, np.uint8)[:-8]
        # Overlapping view: element i is the eight bytes starting at offset i, read as a little-endian uint64.
        self.octets = np.ndarray(len(self.data), "<u8", padded, strides=1)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def not_blank(self) -> np.ndarray:
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs selected by ``mask``, split at text boundaries."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        boundaries = self.bounds[(self.bounds > 0) & (self.bounds < len(mask))]
        is_start[boundaries] = mask[boundaries]
        is_end[boundaries - 1] = mask[boundaries - 1]
        return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given slices of ``data``, which may overlap, as an Arrow array."""
        return to_binary_array(
            self.data[expand_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with the bytes selected by ``mask`` removed."""
        return to_binary_array(
            self.data[~mask], sizes_to_offsets(np.diff(self.bounds) - self.count(mask))
        )


class WordSpans:
    """Word offsets in a text buffer. A word is a run of bytes selected by ``word_mask`` (default: non-whitespace).

    The words of text ``i`` have indices from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: TextBuffer, word_mask: np.ndarray | None = None):
        self.texts = texts
        self._inside = texts.not_blank() if word_mask is None else word_mask
        self.starts, self.ends = texts.runs(self._inside)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time. Long words fall back to xxHash."""
        sizes = self.ends - self.starts
        hashes = mix64(
            sizes.view(np.uint64) * GOLDEN_RATIO_64 ^ self._octets(self.starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self._octets(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.texts.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def _octets(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.texts.octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def column(self) -> pa.Array:
        return to_binary_array(
            self.texts.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    def count(self, word_indices: np.ndarray) -> np.ndarray:
        """Count how many of ``word_indices`` fall in each text. The indices must be sorted."""
        return np.diff(np.searchsorted(word_indices, self.bounds))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hash_windows(self, starts: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(make_odd_multipliers(width, seed)):
            total += self.hashes[offset:][starts] * multiplier
        return mix64(total)
