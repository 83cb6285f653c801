"""Byte-level substring deduplication with sharded suffix arrays, keeping the first occurrence.

A suffix array of the whole corpus does not fit in one task, and building it column by column takes one
step per byte of the longest document. The corpus is therefore split into collections of short strings:

1. Each fixed-length window selects an anchor: its minimizer, the substring with the lowest hash. Identical
   windows select identical anchors. Consecutive windows that share an anchor form a segment, which is
   shorter than twice the window length.
2. Segments with a globally unique anchor contain no duplicates and are skipped. The rest are deduplicated.
3. A hot anchor with many distinct strings, such as a common line, would skew one task. Its strings are
   re-segmented with longer anchors, which still co-locate identical windows, until no hot anchors remain.
4. The strings are partitioned by anchor, then trimmed within each partition by repeating the uniqueness
   check with longer anchors.
5. Each task builds the suffix array and longest common prefix (LCP) array of its shard (``collection_bwt``)
   and uses them to find windows with an earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    sizes_to_offsets,
    count_covering_ranges,
    mix64,
    make_odd_multipliers,
    find_duplicate_indices,
    run_starts,
)
from tickloom.llm.collection_bwt import StepFiles, step_files, build_suffix_array
from tickloom.llm.exchange import Records, find_duplicate_keys
from tickloom.llm.frames import (
    Columns,
    add_columns,
    flatten,
    to_list_array,
    map_batches,
    deduplicate_by_key,
    estimate_num_partitions,
    temp_column_name,
    stage,
    stage_result,
    text_bytes,
)
from tickloom.llm.texts import TextBuffer
from tickloom.operators.relational import lookup_join, union_all
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import create_scratch_dir

# Target bytes of string data per suffix array. Extracting the suffix order needs 25 times as much memory.
SHARD_BYTES = 8_000_000
# An anchor with more distinct strings than this is treated as a hot key.
ANCHOR_STRINGS = 512

# Anchor length as a fraction of the window, for the initial pass and each re-segmentation of hot anchors.
# In the last pass an anchor spans its whole window, so it has only one distinct string.
_ANCHOR_FRACTIONS = (1 / 3, 2 / 3, 0.9, 1)
_BLOCK_WINDOWS = 1 << 17
_SEGMENTS_PER_BATCH = 20_000
_STRINGS_SCHEMA = "doc_id long, start long, anchor long, string binary"


class Segmenter:
    """Splits texts into segments. Each segment's mark bit-packs its start, window count and anchor offset."""

    def __init__(self, window: int, anchor_fraction: float):
        if not 8 <= window < 1 << 15:
            raise ValueError("the length of a repeat must be from 8 to 32,767 bytes")
        self.window = window
        anchor_length = (
            window
            if anchor_fraction == 1
            else max(8, int(window * anchor_fraction) // 8 * 8)
        )
        # Anchors are hashed eight bytes at a time, starting at these offsets.
        offsets = [*range(0, anchor_length - 8, 8), anchor_length - 8]
        self._factors = dict(zip(offsets, make_odd_multipliers(len(offsets))))
        self.choices = window - anchor_length + 1

    def find(self, batch: pa.RecordBatch) -> Records:
        texts = TextBuffer(batch["text"])
        n_windows = np.maximum(np.diff(texts.bounds) - self.window + 1, 0)
        is_valid_start = (
            count_covering_ranges(
                texts.bounds[:-1], texts.bounds[:-1] + n_windows, len(texts.data)
            )
            > 0
        )
        segment_blocks = [np.zeros((3, 0), np.int64)]
        for block_start in range(0, len(texts.data) - self.window + 1, _BLOCK_WINDOWS):
            anchors = self._anchors(
                texts.octets[
                    block_start : block_start + _BLOCK_WINDOWS + self.window - 1
                ]
            )
            starts = run_starts(
                anchors, is_valid_start[block_start : block_start + len(anchors)]
            )
            segments = np.array(
                [
                    block_start + starts,
                    np.diff(starts, append=len(anchors)),
                    anchors[starts] - starts,
                ]
            )
            segment_blocks.append(segments[:, is_valid_start[block_start + starts]])
        starts, counts, offsets = np.concatenate(segment_blocks, axis=1)
        row_idx = np.searchsorted(texts.bounds, starts, "right") - 1
        return {
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "mark": (starts - texts.bounds[row_idx]) << 32 | counts << 16 | offsets,
            "key": self._keys(texts, starts + offsets),
        }

    def _anchors(self, octets: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimizer (lowest-hash substring), leftmost on ties."""
        size = len(octets) - max(self._factors) - 7
        hashes = sum(
            octets[offset : offset + size] * factor
            for offset, factor in self._factors.items()
        )
        rolling_min = hashes >> 20 << 20 | np.arange(size, dtype=np.uint64)
        span = 1
        while span < self.choices:
            step = min(span, self.choices - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return (rolling_min & np.uint64((1 << 20) - 1)).view(np.int64)

    def _keys(self, texts: TextBuffer, anchors: np.ndarray) -> np.ndarray:
        return mix64(
            sum(
                mix64(texts.octets[anchors + offset]) * factor
                for offset, factor in self._factors.items()
            )
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extract the marked segments as strings."""
        for batch in batches:
            texts = TextBuffer(batch["text"])
            all_row_idx, all_marks = flatten(batch["marks"])
            for chunk_start in range(0, len(all_marks), _SEGMENTS_PER_BATCH):
                row_idx, marks = (
                    values[chunk_start : chunk_start + _SEGMENTS_PER_BATCH]
                    for values in (all_row_idx, all_marks)
                )
                starts, counts = _unpack_marks(marks)
                buffer_starts = texts.bounds[row_idx] + starts
                yield {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "anchor": self._keys(texts, buffer_starts + (marks & 0xFFFF)).view(
                        np.int64
                    ),
                    "string": texts.slices(
                        buffer_starts, buffer_starts + counts + self.window - 1
                    ),
                }

    def cut_again(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Re-segment extracted strings, where each ``text`` begins at offset ``start`` of its source document."""
        for batch in batches:
            indexed_batch = pa.record_batch(
                {"doc_id": np.arange(len(batch)), "text": batch["text"]}
            )
            segments = self.find(indexed_batch)
            marks = to_list_array(
                segments["mark"],
                np.searchsorted(segments["doc_id"], np.arange(len(batch) + 1)),
            )
            for substrings in self.cut([indexed_batch.append_column("marks", marks)]):
                source_rows = batch.take(substrings["doc_id"])
                yield {
                    **substrings,
                    "doc_id": source_rows["doc_id"],
                    "start": source_rows["start"].to_numpy() + substrings["start"],
                }


def _unpack_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return marks >> 32, marks >> 16 & 0xFFFF


def _pack_mark(start: Column, n_windows: Column) -> Column:
    return F.shiftleft(start, 32) + F.shiftleft(n_windows.cast("long"), 16)


def _trim_to_repeated_anchors(strings: pa.Table, window: int) -> pa.Table:
    """Trim ``strings`` to the spans whose windows have a long anchor that is duplicated within the table."""
    column = strings["string"].combine_chunks()
    texts = TextBuffer(column)
    segments = Segmenter(window, 0.9).find(
        pa.record_batch({"text": column, "doc_id": np.arange(len(column))})
    )
    duplicate_idx = find_duplicate_indices(segments["key"])
    starts, counts = _unpack_marks(segments["mark"][duplicate_idx])
    starts += texts.bounds[segments["doc_id"][duplicate_idx]]
    span_starts, span_ends = texts.runs(
        count_covering_ranges(starts, starts + counts, len(texts.data)) > 0
    )
    row_idx = np.searchsorted(texts.bounds, span_starts, "right") - 1
    doc_offsets = (
        strings["start"].to_numpy()[row_idx] + span_starts - texts.bounds[row_idx]
    )
    trimmed = (
        strings.select(["anchor", "doc_id"])
        .take(row_idx)
        .append_column("start", pa.array(doc_offsets))
    )
    return trimmed.append_column(
        "string", texts.slices(span_starts, span_ends + window - 1)
    )


def find_duplicate_windows(
    strings: TextBuffer, window: int, files: StepFiles
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, offset and window count of each run of windows seen earlier in the collection."""
    suffix_string_idx, suffix_offsets, lcp = build_suffix_array(strings, files)
    matches_previous = lcp >= window
    duplicate_idx = np.flatnonzero(
        matches_previous | np.append(matches_previous[1:], False)
    )
    positions = (
        strings.bounds[suffix_string_idx[duplicate_idx]] + suffix_offsets[duplicate_idx]
    )
    group_starts = np.flatnonzero(~matches_previous[duplicate_idx])
    first_positions = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(positions)),
    )
    repeat_positions = np.sort(positions[positions != first_positions])
    run_idx = run_starts(repeat_positions - np.arange(len(repeat_positions)))
    string_idx = np.searchsorted(strings.bounds, repeat_positions[run_idx], "right") - 1
    return (
        string_idx,
        repeat_positions[run_idx] - strings.bounds[string_idx],
        np.diff(run_idx, append=len(repeat_positions)),
    )


def _deduplicate_segments(
    segments_df: DataFrame, window: int, anchor_strings: int
) -> tuple[DataFrame, DataFrame]:
    """Keep the first occurrence of each segment, splitting hot anchors, and total each shared anchor's bytes as ``load``."""
    finalized_strings, finalized_loads = [], []
    for anchor_fraction in (*_ANCHOR_FRACTIONS[1:], None):
        first_occurrences_df = segments_df.groupBy("anchor", "string").agg(
            F.min(F.struct("doc_id", "start")).alias("first")
        )
        strings_df = stage(first_occurrences_df.select("anchor", "string", "first.*"))
        loads_df = strings_df.groupBy("anchor").agg(
            F.count("*").alias("n"), F.sum(F.octet_length("string")).alias("load")
        )
        loads_df = stage(loads_df.where(F.col("n") > 1))
        hot_anchors_df = loads_df.where(F.col("n") > anchor_strings).select("anchor")
        if anchor_fraction is None or hot_anchors_df.isEmpty():
            return union_all(strings_df, *finalized_strings), union_all(
                loads_df, *finalized_loads
            )
        hot_anchors_df = stage(hot_anchors_df)
        finalized_strings.append(
            lookup_join(strings_df, hot_anchors_df, ["anchor"], "left_anti")
        )
        finalized_loads.append(loads_df.where(F.col("n") <= anchor_strings))
        skewed_df = lookup_join(
            strings_df, hot_anchors_df, ["anchor"], "left_semi"
        ).select("doc_id", "start", text_bytes("string"))
        segments_df = map_batches(
            skewed_df, _STRINGS_SCHEMA, Segmenter(window, anchor_fraction).cut_again
        )


def _search_shards(
    strings: DataFrame, loads: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return marks for the windows in the deduplicated ``strings`` that have an earlier occurrence."""
    spark = strings.sparkSession
    num_partitions = estimate_num_partitions(
        spark, loads.agg(F.sum("load")).first()[0] or 0, shard_bytes
    )
    # Qualify the path, since PyArrow treats a path without a scheme as local to the executor.
    scratch_dir = Folder(spark, create_scratch_dir(spark, "suffixes")).qualified()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batches = list(batches)
        if not batches or not len(
            shard := _trim_to_repeated_anchors(pa.Table.from_batches(batches), window)
        ):
            return
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        with step_files(scratch_dir) as files:
            row_idx, offsets, counts = find_duplicate_windows(
                TextBuffer(shard["string"].combine_chunks()), window, files
            )
        starts = shard["start"].to_numpy()[row_idx] + offsets
        yield {
            "doc_id": shard["doc_id"].to_numpy()[row_idx],
            "mark": starts << 32 | counts << 16,
        }

    candidates_df = lookup_join(strings, loads, ["anchor"], "left_semi")
    return map_batches(
        candidates_df.repartition(num_partitions, "anchor"),
        "doc_id long, mark long",
        search_partition,
    )


def find_duplicate_spans(
    docs: DataFrame, n_bytes: int, window: int, shard_bytes: int, anchor_strings: int
) -> DataFrame:
    """Return, per ``doc_id``, ``marks`` that encode runs of windows. A window has an earlier occurrence if it is
    covered by more ``suspect`` than ``cleared`` marks. Every window with a duplicate anchor is marked ``suspect``,
    the first occurrence of each string is marked ``cleared``, and duplicates that the suffix arrays find within
    those first occurrences are marked ``suspect`` again.
    """
    segmenter = Segmenter(window, _ANCHOR_FRACTIONS[0])
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
    candidates_df = stage(
        find_duplicate_keys(
            texts_df, 2 * n_bytes / (segmenter.choices + 1), ["key"], segmenter.find
        )
    )
    segments_df = map_batches(
        texts_df.join(candidates_df, "doc_id"), _STRINGS_SCHEMA, segmenter.cut
    )
    strings_df, loads_df = _deduplicate_segments(segments_df, window, anchor_strings)

    cleared_df = strings_df.select(
        "doc_id",
        _pack_mark(F.col("start"), F.octet_length("string") - window + 1).alias("mark"),
    )
    cleared_df = cleared_df.groupBy("doc_id").agg(
        F.collect_list("mark").alias("cleared")
    )
    matches_df = _search_shards(strings_df, loads_df, window, shard_bytes)
    matches_df = matches_df.groupBy("doc_id").agg(F.collect_list("mark").alias("found"))
    suspect_marks = F.coalesce(F.concat("marks", "found"), "marks").alias("suspect")
    joined_df = candidates_df.join(cleared_df, "doc_id", "left").join(
        matches_df, "doc_id", "left"
    )
    return joined_df.select("doc_id", F.struct(suspect_marks, "cleared").alias("marks"))


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    anchor_strings: int = ANCHOR_STRINGS,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches are exact, may overlap, never
    cross document boundaries and are detected on the original input. Adds ``n_bytes``, ``n_removed``,
    the maximal removed ``spans`` (start, end) and the ``kept`` bytes, which may end in the middle of a
    character. The suffix arrays are built in the session's shared checkpoint directory, which must be
    accessible to PyArrow. ``shard_bytes`` and ``anchor_strings`` affect only partitioning, not the result.

    Null text is treated as empty. Very long texts are split into short strings like any other, so they
    do not skew a shard. Rows with a null ``doc_id`` are dropped; for duplicate ids, the row with the
    maximum text is kept. Empty input yields an empty DataFrame. Output columns overwrite input columns
    of the same name; all others pass through.
    """
    docs, n_bytes = deduplicate_by_key(docs, "doc_id", "text")
    search_params = min_length, shard_bytes, anchor_strings
    duplicates_df = stage_result(
        docs.sparkSession, lambda: find_duplicate_spans(docs, n_bytes, *search_params)
    )

    def remove_marked_spans(batch: pa.RecordBatch) -> Columns:
        texts = TextBuffer(batch["text"])

        def compute_coverage(col_name: str) -> np.ndarray:
            row_idx, marks = flatten(batch[col_name])
            starts, counts = _unpack_marks(marks)
            return count_covering_ranges(
                texts.bounds[row_idx] + starts,
                texts.bounds[row_idx] + starts + counts,
                len(texts.data),
            )

        span_starts, span_ends = texts.runs(
            compute_coverage("suspect") > compute_coverage("cleared")
        )
        removed_mask = (
            count_covering_ranges(
                span_starts, span_ends + min_length - 1, len(texts.data)
            )
            > 0
        )
        span_starts, span_ends = texts.runs(removed_mask)
        bounds = np.searchsorted(span_starts, texts.bounds)
        doc_starts = np.repeat(texts.bounds[:-1], np.diff(bounds))
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        return {
            "n_bytes": np.diff(texts.bounds),
            "n_removed": np.diff(sizes_to_offsets(span_ends - span_starts)[bounds]),
            "spans": to_list_array(spans, bounds),
            "kept": texts.without(removed_mask),
        }

    marks_col = temp_column_name()
    marked_df = docs.join(
        duplicates_df.withColumnRenamed("marks", marks_col), "doc_id", "left"
    )
    input_cols = [
        text_bytes(),
        *(F.col(marks_col)[name].alias(name) for name in ("suspect", "cleared")),
    ]
    schema = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return add_columns(marked_df, input_cols, schema, remove_marked_spans).drop(
        marks_col
    )
