"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted by
the same amount, less than the period, to both land on the cover. Short anchors therefore only need
to be hashed at cover positions (about a quarter of all positions) for two identical windows to share
an anchor at the same offset. Only duplicate anchors are then extended to the full windows around
them. Candidate pairs are never materialized: anchors and windows are counted by hash.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import count_covering_ranges
from tickloom.llm.exchange import Records, find_duplicate_keys
from tickloom.llm.frames import (
    Columns,
    add_columns,
    flatten,
    deduplicate_by_key,
    temp_column_name,
    stage,
    stage_result,
    text_bytes,
)
from tickloom.llm.texts import TextBuffer, WordSpans

# The cover for this period has five residues, the minimum possible for any period above 13.
MAX_PERIOD = 21

_BYTES_PER_WORD = 6


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo ``period``."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def find_repeated_windows(docs: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return, per ``doc_id``, the starting word offsets (``marks``) of windows that occur more than once."""
    period = min(MAX_PERIOD, (3 * window + 4) // 5)
    anchor_length = window - period + 1
    cover_mask = np.isin(np.arange(period), difference_cover(period))

    def build_position_records(
        batch: pa.RecordBatch, words: WordSpans, starts: np.ndarray
    ) -> Records:
        row_idx = words.owners[starts]
        return {
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "mark": starts - words.bounds[row_idx],
        }

    def hash_anchors(batch: pa.RecordBatch) -> Records:
        words = WordSpans(TextBuffer(batch["text"]))
        starts = words.window_starts(anchor_length)
        starts = starts[
            cover_mask[(starts - words.bounds[words.owners[starts]]) % period]
        ]
        return {
            **build_position_records(batch, words, starts),
            "key": words.hash_windows(starts, anchor_length),
        }

    def hash_candidate_windows(batch: pa.RecordBatch) -> Records:
        words = WordSpans(TextBuffer(batch["text"]))
        row_idx, anchor_offsets = flatten(batch["marks"])
        doc_starts = words.bounds[row_idx]
        anchor_coverage = count_covering_ranges(
            doc_starts + np.maximum(anchor_offsets - period + 1, 0),
            doc_starts + anchor_offsets + 1,
            len(words),
        )
        starts = words.window_starts(window)
        starts = starts[anchor_coverage[starts] > 0]
        keys = {
            name: words.hash_windows(starts, window, seed)
            for seed, name in enumerate(("key", "check"))
        }
        return {**build_position_records(batch, words, starts), **keys}

    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
    n_anchors = n_bytes / _BYTES_PER_WORD * cover_mask.mean()
    duplicate_anchors_df = stage(
        find_duplicate_keys(texts_df, n_anchors, ["key"], hash_anchors)
    )
    n_windows = (
        duplicate_anchors_df.agg(F.sum(F.size("marks"))).first()[0] or 0
    ) / cover_mask.mean()
    return find_duplicate_keys(
        texts_df.join(duplicate_anchors_df, "doc_id"),
        n_windows,
        ["key", "check"],
        hash_candidate_windows,
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every word covered by a ``window``-word sequence that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected on the
    original input. Words are split on ASCII whitespace and matched exactly, using 128-bit window hashes.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Adds ``n_words``
    (the input word count) and ``n_removed``.

    Null text has zero words and stays null. Rows are retained even if all their words are removed. A very
    long text is processed unsplit, in its own batch. Rows with a null ``doc_id`` are dropped; for duplicate
    ids, the row with the maximum text is kept. Empty input yields an empty DataFrame. Output columns
    overwrite input columns of the same name; all others pass through.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs, n_bytes = deduplicate_by_key(docs, "doc_id", "text")
    duplicates_df = stage_result(
        docs.sparkSession, lambda: find_repeated_windows(docs, n_bytes, window)
    )

    def remove_marked_words(batch: pa.RecordBatch) -> Columns:
        texts = TextBuffer(batch["text"])
        words = WordSpans(texts)
        row_idx, window_offsets = flatten(batch["marks"])
        starts = words.bounds[row_idx] + window_offsets
        removed_idx = np.flatnonzero(
            count_covering_ranges(starts, starts + window, len(words))
        )
        ends = np.minimum(
            np.append(words.starts, len(texts.data))[removed_idx + 1],
            texts.bounds[words.owners[removed_idx] + 1],
        )
        deduped_texts = texts.without(
            count_covering_ranges(words.starts[removed_idx], ends, len(texts.data)) > 0
        )
        return {
            deduped_col: deduped_texts,
            "n_words": words.counts,
            "n_removed": words.count(removed_idx),
        }

    marks_col = temp_column_name()
    deduped_col = temp_column_name()
    marked_df = docs.join(
        duplicates_df.withColumnRenamed("marks", marks_col), "doc_id", "left"
    )
    schema = f"{deduped_col} binary, n_words long, n_removed long"
    deduped_df = add_columns(
        marked_df,
        [text_bytes(), F.col(marks_col).alias("marks")],
        schema,
        remove_marked_words,
    )
    return deduped_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col(deduped_col).cast("string"))
    ).drop(marks_col, deduped_col)
