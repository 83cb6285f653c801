"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

The search is exact. Vectors are quantised to integers, and each anchor is scored once against every row
using ``packed_products``: first against rows with the same label to find its positives, then against rows
with other labels to find the negatives within each positive's score band.

Anchors are broadcast in blocks of bounded size, so the rows are shuffled only once, to balance partitions,
and the cross join is never materialized as Spark rows. Each task keeps only the top-k rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets
from tickloom.llm.frames import (
    Columns,
    flatten,
    map_batches,
    deduplicate_by_key,
    estimate_num_partitions,
    stage,
)
from tickloom.llm.packed_products import MAX_NORM, PackedVectors, max_norm_bound
from tickloom.operators.relational import top_n_per_key
from tickloom.operators.timeline import Timeline, count_before
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import create_scratch_dir, scratch_scope

TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# Number of anchors and rows scored at a time, sized so that a tile fits in the CPU cache.
TILE_ANCHORS = 32
TILE_ROWS = 2048
ROWS_PER_TASK = 100_000

# Sentinel values below and above every valid score.
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _VectorBatch:
    """A batch of ids, labels and vectors. Shorter vectors are zero-padded to the maximum dimension."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> _VectorBatch:
        row_indices, values = flatten(batch["vector"])
        vectors = np.zeros((len(batch), dimensions), np.int64)
        vectors[
            row_indices,
            np.arange(len(row_indices))
            - sizes_to_offsets(np.bincount(row_indices))[row_indices],
        ] = values
        return cls(
            batch["vec_id"].to_numpy(),
            batch["label"].to_numpy(zero_copy_only=False),
            vectors,
        )


class _TopKAccumulator:
    """Track the ``size`` highest-scoring rows for each anchor and score band."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self._low = low
        self._high = high
        self._size = size
        self._scores = np.full((*low.shape, size), _LOWEST)
        self._ids = np.zeros_like(self._scores)

    def offer(
        self, anchor_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a tile of scores into the top-k. ``ids`` must be ascending so that ties go to the lowest id."""
        is_candidate = self._contending(anchor_indices, scores)
        if not is_candidate.any():
            return
        scores, ids = scores[:, None, is_candidate], ids[is_candidate]
        masked_scores = np.where(
            scores <= self._high[anchor_indices, :, None], scores, _LOWEST
        )
        best_scores = [self._scores[anchor_indices]]
        best_ids = [self._ids[anchor_indices]]
        for _ in range(self._size):
            max_indices = masked_scores.argmax(axis=2, keepdims=True)
            best_scores.append(np.take_along_axis(masked_scores, max_indices, 2))
            best_ids.append(ids[max_indices])
            np.put_along_axis(masked_scores, max_indices, _LOWEST, 2)
        scores, ids = np.concatenate(best_scores, axis=2), np.concatenate(
            best_ids, axis=2
        )
        order = np.lexsort([ids, ~scores])[..., : self._size]
        self._scores[anchor_indices], self._ids[anchor_indices] = (
            np.take_along_axis(values, order, 2) for values in (scores, ids)
        )

    def found(self) -> Columns:
        in_band = self._scores >= self._low[..., None]
        anchor_indices, band_indices, _ = np.nonzero(in_band)
        return {
            "anchor": anchor_indices,
            "band": band_indices,
            "vec_id": self._ids[in_band],
            "score": self._scores[in_band],
        }

    def _contending(self, anchor_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the tile's rows that could enter the top-k. Few qualify once the bands are full."""
        threshold = np.maximum(
            self._low[anchor_indices], self._scores[anchor_indices, :, -1]
        ).min(axis=1, keepdims=True)
        return (
            (scores >= threshold)
            & (scores <= self._high[anchor_indices].max(axis=1, keepdims=True))
        ).any(axis=0)


def _score_tiles(
    anchors: _VectorBatch, rows: _VectorBatch, same_label: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (anchor indices, ascending row ids, scores) for each tile. Excluded pairs score ``_LOWEST``."""
    id_order = np.argsort(rows.ids)
    max_anchor_norm = max_norm_bound(anchors.vectors)
    if same_label:
        common_labels = np.intersect1d(anchors.labels, rows.labels)
        groups = (
            (
                np.flatnonzero(anchors.labels == label),
                id_order[rows.labels[id_order] == label],
            )
            for label in common_labels
        )
    else:
        groups = [(np.arange(len(anchors.ids)), id_order)]
    anchor_keys, row_keys = (
        (anchors.ids, rows.ids) if same_label else (anchors.labels, rows.labels)
    )
    for anchor_indices, row_indices in groups:
        for tile_rows in np.array_split(
            row_indices, math.ceil(len(row_indices) / TILE_ROWS)
        ):
            packed = PackedVectors(rows.vectors[tile_rows], max_anchor_norm)
            for tile_anchors in np.array_split(
                anchor_indices,
                math.ceil(
                    len(anchor_indices) * len(tile_rows) / (TILE_ANCHORS * TILE_ROWS)
                ),
            ):
                scores = packed.products(anchors.vectors[tile_anchors])
                scores[anchor_keys[tile_anchors, None] == row_keys[tile_rows]] = _LOWEST
                yield tile_anchors, rows.ids[tile_rows], scores


def _search_top_k(
    df: DataFrame,
    anchors: _VectorBatch,
    low: np.ndarray,
    high: np.ndarray,
    size: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``size`` rows scoring in [``low``, ``high``], ranked per ``anchor`` and ``band`` index."""
    broadcast_block = df.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        anchor_batch, *band_bounds = broadcast_block.value
        top_k = _TopKAccumulator(*band_bounds, size)
        for batch in filter(len, batches):
            for tile in _score_tiles(
                anchor_batch,
                _VectorBatch.of(batch, anchor_batch.vectors.shape[1]),
                same_label,
            ):
                top_k.offer(*tile)
        yield top_k.found()

    candidates = map_batches(
        df, "anchor int, band int, vec_id long, score long", search_partition
    )
    try:
        return stage(
            top_n_per_key(
                candidates,
                ["anchor", "band"],
                [F.desc("score"), F.asc("vec_id")],
                size,
                "rank",
            )
        )
    finally:
        broadcast_block.destroy()


def _mine_block(
    df: DataFrame,
    anchors: _VectorBatch,
    positives: int,
    negatives: int,
    band: tuple[int, int],
) -> DataFrame:
    full_score_range = [
        np.full((len(anchors.ids), 1), limit) for limit in (_LOWEST + 1, _HIGHEST)
    ]
    top_positives = _search_top_k(
        df, anchors, *full_score_range, positives, same_label=True
    ).toArrow()
    anchor_indices, ranks, scores = (
        top_positives[name].to_numpy() for name in ("anchor", "rank", "score")
    )

    # Bands for missing positives stay empty. Compute the bounds with Python integers to avoid int64 overflow.
    low = np.full((len(anchors.ids), positives), _HIGHEST)
    high = np.full((len(anchors.ids), positives), _LOWEST)
    low[anchor_indices, ranks - 1] = -(-band[0] * scores.astype(object) // 100)
    high[anchor_indices, ranks - 1] = band[1] * scores.astype(object) // 100
    hard_negatives = _search_top_k(df, anchors, low, high, negatives, same_label=False)

    pairs = {
        "anchor": anchor_indices,
        "band": ranks - 1,
        "anchor_id": anchors.ids[anchor_indices],
    }
    pairs = pa.table(
        {**pairs, "positive_id": top_positives["vec_id"], "positive_score": scores}
    )
    hard_negatives = hard_negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    triplets = hard_negatives.join(
        F.broadcast(df.sparkSession.createDataFrame(pairs)), ["anchor", "band"]
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Deduplicate by id, drop invalid rows and quantise each embedding to an integer ``vector``."""
    input_df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        "embedding",
        is_anchor.alias("asks"),
    )
    deduplicated, _ = deduplicate_by_key(input_df, "vec_id", "embedding")
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    # A null or non-finite component makes the norm bound null, infinite or NaN, all of which fail the filter.
    norm_bound = F.sqrt(
        F.aggregate(
            scaled, F.lit(0.0), lambda acc, value: acc + F.pow(F.abs(value) + 1, 2)
        )
    )
    valid_df = deduplicated.where(F.col("label").isNotNull() & (norm_bound < MAX_NORM))
    return valid_df.select(
        "vec_id",
        "label",
        "asks",
        F.transform(scaled, lambda value: F.floor(value)).alias("vector"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_components: int = 2_000_000,
) -> DataFrame:
    """Return triplets (``TRIPLETS_SCHEMA``) for rows of ``vectors`` (vec_id, label, embedding) matching ``is_anchor``.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are the top
    ``positives`` other rows with the same label. Each positive is paired with the top ``negatives`` rows with
    a different label whose score lies within ``band``, an inclusive percentage range of the positive's score.
    The upper bound excludes likely mislabelled rows, and the lower bound excludes uninformative easy negatives.

    Anchors are broadcast in blocks of at most ``block_components`` components. Each block scans all rows
    twice, so compute grows with anchors times rows while memory stays bounded.

    A row is skipped if its id, label or vector is null, if any component is null or non-finite, or if the
    vector is large enough that a score could overflow 64 bits. Shorter or empty vectors are zero-padded.
    Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, regardless of
    their names. The result is empty if the input is empty or has no anchors.
    """
    if min(positives, negatives) < 1 or not 0 <= band[0] <= band[1] <= 100:
        raise ValueError(
            "expected at least one positive and one negative, and a band within 0 to 100 per cent"
        )
    spark = vectors.sparkSession
    output_dir = Folder(spark, create_scratch_dir(spark, "triplets"))
    with scratch_scope():
        n_partitions = estimate_num_partitions(spark, vectors.count(), ROWS_PER_TASK)
        quantised = stage(
            _quantise_vectors(vectors, is_anchor, scale).repartition(
                n_partitions, "vec_id"
            )
        )
        n_anchors, dimensions = quantised.agg(
            F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        ).first()
        anchors_per_block = max(
            1, block_components // max(dimensions, positives * negatives)
        )
        anchors = (
            Timeline.of(quantised.where("asks"), [], ["vec_id"])
            .scan(number=count_before())
            .rows
        )
        anchors, quantised = stage(
            anchors.select(*quantised.columns, "number")
        ), quantised.drop("asks")
        for start in range(0, n_anchors, anchors_per_block):
            block = (
                anchors.where(
                    F.col("number").between(start, start + anchors_per_block - 1)
                )
                .toArrow()
                .combine_chunks()
            )
            with scratch_scope():
                triplets = _mine_block(
                    quantised,
                    _VectorBatch.of(block.to_batches()[0], dimensions),
                    positives,
                    negatives,
                    band,
                )
                output_dir.write_once(f"from_{start}", triplets)
    return output_dir.read(TRIPLETS_SCHEMA)
