"""Compact word-shingle sets for set similarity joins.

A shingle that occurs in only one document contributes to that document's set size but never to an
intersection. After one corpus-wide frequency count, each set is therefore stored as its size plus its
shared shingles, rarest first, and the text is no longer needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import KeySet, mix64, find_duplicate_indices, run_starts
from tickloom.llm.exchange import (
    Records,
    coalesce_record_batches,
    compute_marks_by_shuffle,
    route_by_document,
)
from tickloom.llm.frames import Columns, WorkerCache, map_batches, text_bytes
from tickloom.llm.texts import TextBuffer, WordSpans

# Up to this many of the most frequent shingles are pre-counted and broadcast. This avoids skew in the
# hash-partitioned count, where each of these hot keys would send all its documents to one task.
MAX_COMMON_SHINGLES = 500_000
MIN_COMMON_COUNT = 128

_BYTES_PER_WORD = 6


def hash_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each row's distinct shingles. A text under ``width`` words is one shingle."""
    words = WordSpans(TextBuffer(column, lower=True))
    starts_by_size = {
        size: words.bounds[:-1][words.counts == size] for size in range(1, width)
    }
    starts_by_size[width] = words.window_starts(width)
    row_idx = words.owners[np.concatenate(list(starts_by_size.values()))]
    hashes = np.concatenate(
        [words.hash_windows(starts, size) for size, starts in starts_by_size.items()]
    )
    dedup_keys = hashes ^ mix64(row_idx.view(np.uint64))
    duplicate_idx = find_duplicate_indices(dedup_keys)
    keep_mask = np.ones(len(dedup_keys), bool)
    keep_mask[duplicate_idx] = False
    keep_mask[
        duplicate_idx[np.unique(dedup_keys[duplicate_idx], return_index=True)[1]]
    ] = True
    return row_idx[keep_mask], hashes[keep_mask]


def _to_frequency_ordered_tokens(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build tokens that sort rare shingles first: a 6-bit frequency bucket followed by 57 hash bits."""
    return np.minimum(2 * np.log2(counts), 63).astype(np.uint64) << 57 | hashes >> 7


def _find_common_shingles(
    texts_df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most frequent shingles and lower bounds on their counts."""

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shingle_batches = (
            dict(zip(("doc_id", "hash"), hash_shingles(batch["text"], width)))
            for batch in batches
        )
        for records in coalesce_record_batches(shingle_batches):
            sorted_hashes = np.sort(records["hash"])
            group_starts = run_starts(sorted_hashes)
            counts = np.diff(group_starts, append=len(sorted_hashes))
            yield {
                "hash": sorted_hashes[group_starts[counts > 2]].view(np.int64),
                "count": counts[counts > 2],
            }

    counts_df = (
        map_batches(texts_df, "hash long, count long", compute_partial_counts)
        .groupBy("hash")
        .agg(F.sum("count").alias("n"))
    )
    top_shingles = (
        counts_df.where(F.col("n") >= MIN_COMMON_COUNT)
        .orderBy(F.desc("n"), "hash")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    return top_shingles["hash"].to_numpy().view(np.uint64), top_shingles["n"].to_numpy()


def find_shared_shingles(docs: DataFrame, n_bytes: int, width: int) -> DataFrame:
    """Return, per ``doc_id``, the shingle set ``size`` and the sorted ``tokens`` shared with other documents."""
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
    common_shingles = WorkerCache(
        docs.sparkSession,
        _find_common_shingles(texts_df, width),
        lambda stats: (KeySet(stats[0]), stats[1]),
    )

    def build_records(batch: pa.RecordBatch) -> Records:
        row_idx, values = hash_shingles(batch["text"], width)
        keys, counts = common_shingles.get()
        match_idx, lookup_idx = keys.find(values)
        values[match_idx] = _to_frequency_ordered_tokens(
            values[match_idx], counts[lookup_idx]
        )
        is_resolved = np.zeros(len(values), bool)
        is_resolved[match_idx] = True
        # Also emit each document's set size, encoded as a negative number so that it sorts before the tokens.
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.bincount(row_idx, minlength=len(batch))
        return {
            "doc_id": np.concatenate([doc_ids[row_idx], doc_ids]),
            "value": np.concatenate([values, (~sizes).view(np.uint64)]),
            "settled": np.concatenate([is_resolved, np.ones(len(batch), bool)]),
        }

    def assign_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for records in coalesce_record_batches(map(build_records, batches)):
            yield np.where(
                records["settled"],
                route_by_document(records["doc_id"]),
                records["value"],
            ), records

    def resolve_tokens(records: Records) -> tuple[np.ndarray, np.ndarray]:
        values = records["value"]
        is_resolved = records["settled"]
        unresolved_idx = np.flatnonzero(~is_resolved)
        # The high bits determined the partition, so rehash to restore a uniform distribution.
        shared_idx = unresolved_idx[
            find_duplicate_indices(mix64(values[unresolved_idx]))
        ]
        _, group_idx, counts = np.unique(
            values[shared_idx], return_inverse=True, return_counts=True
        )
        values[shared_idx] = _to_frequency_ordered_tokens(
            values[shared_idx], counts[group_idx]
        )
        is_resolved[shared_idx] = True
        return records["doc_id"][is_resolved], values[is_resolved].view(np.int64)

    record_dtypes = {"value": "u8", "doc_id": "i8", "settled": "?"}
    marks_df = compute_marks_by_shuffle(
        texts_df,
        n_bytes / _BYTES_PER_WORD,
        record_dtypes,
        assign_partition_keys,
        resolve_tokens,
    )
    tokens = F.slice("marks", 2, F.size("marks") - 1)
    return marks_df.select(
        "doc_id", F.bitwise_not(F.col("marks")[0]).alias("size"), tokens.alias("tokens")
    )
