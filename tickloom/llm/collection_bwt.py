"""Build the suffix array and longest common prefix (LCP) array of a string collection, column by column.

Implements the Bauer-Cox-Rosone (BCR) algorithm with its LCP extension ("Lightweight LCP Construction for
Next-Generation Sequencing Datasets", WABI 2012). Strings are right-aligned. Each step reads the partial
Burrows-Wheeler transform (BWT) and LCP array from a file, inserts one more suffix of every string, and writes
the next file. Both files are streamed sequentially, one block at a time, so the per-byte cost of a step does
not depend on the size of the collection.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tickloom.llm.arrays import sizes_to_offsets
from tickloom.llm.texts import TextBuffer

# Maximum suffixes per file block, chosen so that a block and its working arrays fit in the CPU cache.
BLOCK_SUFFIXES = 1 << 18

# Aligned slices of the BWT and the LCP array.
Block = tuple[np.ndarray, np.ndarray]


class StepFiles:
    """Spill files, one per step. Each file is read and then deleted by the next step."""

    def __init__(self, files: FileSystem, directory: str):
        self._files = files
        self._folder = directory
        self._step = 0
        self._layouts: list[list[tuple[np.dtype, int]]] = []

    def write(self, blocks: Iterable[Block]) -> None:
        self._step += 1
        self._layouts = []
        with self._files.open_output_stream(
            f"{self._folder}/{self._step}", compression=None
        ) as stream:
            for block in blocks:
                self._layouts.append([(array.dtype, array.nbytes) for array in block])
                for array in block:
                    stream.write(array)

    def read(self) -> Iterator[Block]:
        """Return an iterator over the latest file's blocks. It stays valid if the next write starts first."""
        return self._blocks(f"{self._folder}/{self._step}", self._layouts)

    def _blocks(
        self, path: str, layouts: list[list[tuple[np.dtype, int]]]
    ) -> Iterator[Block]:
        with self._files.open_input_stream(path, compression=None) as stream:
            for layout in layouts:
                yield tuple(
                    np.frombuffer(stream.read_buffer(nbytes), dtype)
                    for dtype, nbytes in layout
                )
        self._files.delete_file(path)


@contextmanager
def step_files(shared_folder: str) -> Iterator[StepFiles]:
    """Yield ``StepFiles`` in a unique temporary subdirectory, so that task attempts never conflict."""
    files, parent_dir = FileSystem.from_uri(re.sub("^s3a:", "s3:", shared_folder))
    attempt_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    files.create_dir(attempt_dir)
    try:
        yield StepFiles(files, attempt_dir)
    finally:
        files.delete_dir(attempt_dir)


def build_suffix_array(
    strings: TextBuffer, files: StepFiles
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, offset and LCP with the previous suffix for each non-empty suffix,
    in sorted order. Equal suffixes are ordered by string index.
    """
    sizes = np.diff(strings.bounds)
    n_strings = len(strings)
    # Each string is preceded by a sentinel that sorts after every byte in use.
    sentinel = int(strings.data.max(initial=0)) + 1
    symbols = strings.data.astype(np.min_scalar_type(sentinel))

    def get_preceding_symbols(string_ids: np.ndarray, length: int) -> np.ndarray:
        column = np.full(len(string_ids), sentinel, symbols.dtype)
        is_longer = sizes[string_ids] > length
        column[is_longer] = symbols[
            strings.bounds[string_ids[is_longer] + 1] - length - 1
        ]
        return column

    max_length = int(sizes.max(initial=0))
    string_ids = np.arange(n_strings)
    ranker = _SuffixRanker(sentinel, string_ids[sizes > 0])
    files.write(
        ranker.watching(
            [
                (
                    get_preceding_symbols(string_ids, 0),
                    np.zeros(n_strings, np.min_scalar_type(max_length + 1)),
                )
            ]
        )
    )
    for length in range(1, max_length + 1):
        step = ranker.step()
        string_ids = string_ids[sizes[string_ids] >= length][step.order]
        ranker = _SuffixRanker(
            sentinel, n_strings + step.ranks[sizes[string_ids] > length]
        )
        files.write(
            ranker.watching(
                _insert_suffixes(
                    files.read(),
                    step,
                    get_preceding_symbols(string_ids, length),
                    n_strings,
                )
            )
        )

    bwt, lcp = map(np.concatenate, zip(*files.read()))
    suffix_string_ids, suffix_offsets = _locate_suffixes(bwt, sizes)
    return suffix_string_ids[n_strings:], suffix_offsets[n_strings:], lcp[n_strings:]


class _InsertionStep(NamedTuple):
    """Result of extending each active (most recently inserted) suffix by its preceding symbol.

    ``order`` is the sort order of the extended suffixes and ``ranks`` their ranks among all non-empty suffixes.
    ``changed`` holds the ranks of these suffixes and their successors, and ``lengths`` their new LCP values.
    """

    order: np.ndarray
    ranks: np.ndarray
    changed: np.ndarray
    lengths: np.ndarray


class _SuffixRanker:
    """Compute the next insertion step from the BWT blocks as they are written.

    An extended suffix's neighbour derives from the nearest suffix with the same BWT symbol, and their LCP is
    the minimum LCP between the two plus one. The only state carried across blocks is therefore, per symbol:
    its count, the minimum LCP since its last occurrence, and whether that was one of the ``active_positions``.
    """

    def __init__(self, max_symbol: int, active_positions: np.ndarray):
        self._newest = active_positions
        self._counts = np.zeros(max_symbol + 1, np.int64)
        self._least = np.full(max_symbol + 1, -1)
        self._was_newest = np.zeros(max_symbol + 1, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def watching(self, blocks: Iterable[Block]) -> Iterator[Block]:
        offset = 0
        for input_bwt, input_lcp in blocks:
            n_splits = -(-len(input_bwt) // BLOCK_SUFFIXES)
            for bwt, lcp in zip(
                np.array_split(input_bwt, n_splits), np.array_split(input_lcp, n_splits)
            ):
                self._see(bwt, lcp, offset)
                offset += len(bwt)
                yield bwt, lcp

    def step(self) -> _InsertionStep:
        symbols, ranks, lcp_values, sources = map(np.concatenate, zip(*self._found))
        rank_order = np.argsort(symbols, kind="stable")
        ranks = (sizes_to_offsets(self._counts)[symbols] + ranks)[rank_order]
        sources = sources[rank_order]
        return _InsertionStep(
            sources[sources >= 0], ranks[sources >= 0], ranks, lcp_values[rank_order]
        )

    def _see(self, bwt: np.ndarray, lcp: np.ndarray, offset: int) -> None:
        symbol_order = np.argsort(bwt, kind="stable")
        first_indices = np.searchsorted(
            bwt, np.arange(len(self._counts), dtype=bwt.dtype), sorter=symbol_order
        )
        counts = np.diff(first_indices, append=len(bwt))
        present_symbols = np.flatnonzero(counts)
        last_indices = (first_indices + counts - 1)[present_symbols]

        low, high = np.searchsorted(self._newest, [offset, offset + len(bwt)])
        active_positions = self._newest[low:high] - offset
        is_active = np.zeros(len(bwt), bool)
        source_indices = np.empty(len(bwt), np.int32)
        is_active[active_positions], source_indices[active_positions] = True, np.arange(
            low, high
        )
        is_active = is_active.take(symbol_order)
        follows_active = np.roll(is_active, 1)
        follows_active[first_indices[present_symbols]] = self._was_newest[
            present_symbols
        ]
        affected = np.flatnonzero(is_active | follows_active)

        positions = symbol_order[affected]
        symbols = bwt[positions].astype(np.intp)
        local_ranks = affected - first_indices[symbols]
        min_lcp = _range_min(
            lcp,
            np.where(local_ranks > 0, symbol_order[affected - 1] + 1, 0),
            positions + 1,
        )
        lcp_values = (
            np.where(
                local_ranks > 0, min_lcp, np.minimum(min_lcp, self._least[symbols])
            )
            + 1
        )
        sources = np.where(is_active[affected], source_indices[positions], -1)
        self._found.append(
            (
                bwt[positions],
                self._counts[symbols] + local_ranks,
                lcp_values.astype(lcp.dtype),
                sources,
            )
        )

        self._counts += counts
        self._least = np.minimum(self._least, lcp.min())
        self._least[present_symbols] = _range_min(
            lcp, symbol_order[last_indices] + 1, np.full(len(last_indices), len(lcp))
        )
        self._was_newest[present_symbols] = is_active[last_indices]


def _range_min(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each half-open range. An empty range at the end of ``lcp`` gives the dtype's maximum."""
    padded = np.append(lcp, lcp.dtype.type(np.iinfo(lcp.dtype).max))
    # Reverse the ranges so that reduceat treats the gaps between ascending ranges as empty and skips scanning them.
    return np.minimum.reduceat(
        padded, np.column_stack([starts, ends])[::-1].reshape(-1)
    )[::2][::-1]


def _insert_suffixes(
    blocks: Iterable[Block], step: _InsertionStep, symbols: np.ndarray, n_strings: int
) -> Iterator[Block]:
    """Insert the step's suffixes and their BWT ``symbols`` into the blocks, after the ``n_strings`` empty suffixes."""
    insert_positions = n_strings + step.ranks
    changed_positions = n_strings + step.changed
    n_old_before = insert_positions - np.arange(len(insert_positions))
    n_read = low = 0
    for bwt, lcp in blocks:
        start, n_read = n_read + low, n_read + len(bwt)
        high = np.searchsorted(n_old_before, n_read, "right")
        size = len(bwt) + high - low
        is_old = np.ones(size, bool)
        is_old[insert_positions[low:high] - start] = False
        new_bwt = np.empty(size, bwt.dtype)
        new_lcp = np.empty(size, lcp.dtype)
        new_bwt[is_old], new_bwt[insert_positions[low:high] - start] = (
            bwt,
            symbols[low:high],
        )
        first, end = np.searchsorted(changed_positions, [start, start + size])
        new_lcp[is_old], new_lcp[changed_positions[first:end] - start] = (
            lcp,
            step.lengths[first:end],
        )
        low = high
        yield new_bwt, new_lcp


def _locate_suffixes(
    bwt: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each suffix's string index and offset by following the LF mapping from the end of every string."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        len(sizes), len(sizes) + len(bwt), dtype=np.int32
    )
    suffix_string_ids = np.zeros(len(bwt), np.int32)
    suffix_offsets = np.zeros(len(bwt), np.int32)
    string_ids = positions = np.arange(len(sizes))
    for length in range(1, int(sizes.max(initial=0)) + 1):
        is_active = sizes[string_ids] >= length
        string_ids = string_ids[is_active]
        positions = lf_mapping[positions[is_active]]
        suffix_string_ids[positions], suffix_offsets[positions] = (
            string_ids,
            sizes[string_ids] - length,
        )
    return suffix_string_ids, suffix_offsets
