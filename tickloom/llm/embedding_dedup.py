"""Find near-duplicate vectors using locality-sensitive hashing (LSH) with collision counting.

Unit vectors are projected onto many random lines. For each projection, the vectors are sorted and a window is
centred on each one; two vectors collide if one falls in the other's window. Similar vectors collide in most
projections and dissimilar ones in few, so cosine similarity is computed only for pairs with enough collisions.
The cutoff is the highest count that a pair exactly at the threshold reaches with the target probability (as in
Huang et al., "Query-Aware Locality-Sensitive Hashing", VLDB 2015).

A window covers a fixed fraction of all vectors, so counting collisions over the whole table would be quadratic.
They are counted within cells (LSH buckets) of several random hyperplane partitions of the sphere instead. The
partitions become finer and more numerous as the table grows, with enough of them to maintain the target recall.

Each vector belongs to one cell per partition, so only its projections, quantized to one byte each, are shuffled
at first. The full embedding is sent only to cells where it has enough collisions with another vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lowest_reachable
from tickloom.llm.frames import (
    Columns,
    add_columns,
    arrow_schema,
    to_list_array,
    deduplicate_by_key,
    stage,
    stage_result,
    to_batch,
)
from tickloom.llm.texts import TextBuffer, to_binary_array
from tickloom.operators.components import connected_components
from tickloom.operators.relational import lookup_join

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
HALF_WINDOW = 1.5
# Quantization steps per half window, used when a projection is encoded as one byte.
STEPS_PER_HALF_WINDOW = 16

_SEARCH_RESULT_SCHEMA = "representative long, n_links long, root long"


@dataclass(frozen=True)
class LshPlan:
    threshold: float
    bits: int
    partitions: int
    lines: int
    half_width: float
    min_collisions: int
    seed: int

    def directions(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the normals of the hyperplanes that define the cells, and the random projection matrix."""
        rng = np.random.default_rng([self.seed, dimensions])
        hyperplanes = rng.normal(size=(dimensions, self.partitions * self.bits))
        return hyperplanes, rng.normal(size=(dimensions, self.lines))


def calibrate_lsh(
    n_vectors: int,
    threshold: float,
    recall: float,
    cell_size: int,
    n_projections: int,
    seed: int,
) -> LshPlan:
    """Choose LSH parameters that find a pair at ``threshold`` with probability ``recall``, and closer pairs more often.

    The false negative budget is split evenly between cell assignment and collision counting.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    miss_rate = (1 - recall) / 2
    bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / cell_size)))
    p_same_cell = (1 - math.acos(threshold) / math.pi) ** bits
    p_collision = math.erf(HALF_WINDOW / math.sqrt(2))
    pmf = [
        math.comb(n_projections, n)
        * p_collision**n
        * (1 - p_collision) ** (n_projections - n)
        for n in range(n_projections + 1)
    ]
    return LshPlan(
        threshold=threshold,
        bits=bits,
        partitions=math.ceil(math.log(miss_rate) / math.log(1 - p_same_cell)),
        lines=n_projections,
        half_width=HALF_WINDOW * math.sqrt(2 - 2 * threshold),
        min_collisions=int(np.searchsorted(np.cumsum(pmf), miss_rate, "right")),
        seed=seed,
    )


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_width: float
) -> np.ndarray:
    """Count the projections in which each candidate falls in each query's window. Inputs have one row per vector."""
    counts = np.zeros(
        (len(queries), len(candidates)), np.min_scalar_type(queries.shape[1])
    )
    rank_dtype = np.uint16 if len(candidates) < 1 << 15 else np.uint32
    for centres, projection in zip(queries.T, candidates.T):
        order = np.argsort(projection)
        ranks = np.empty(len(projection), rank_dtype)
        ranks[order] = np.arange(len(projection))
        start = np.searchsorted(projection[order], centres - half_width, "left").astype(
            rank_dtype
        )
        end = np.searchsorted(projection[order], centres + half_width, "right").astype(
            rank_dtype
        )
        # Unsigned subtraction wraps ranks below the window to large values, so one comparison checks both bounds.
        counts += ranks - start[:, None] < (end - start)[:, None]
    return counts


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_sketches(column: pa.Array, plan: LshPlan) -> Columns:
    """Return each vector's ``cells`` and quantized projections (``steps``). Quantization never loses a collision."""
    dims = column.value_lengths().to_numpy()
    cells = np.zeros((len(column), plan.partitions), np.int64)
    quantized = np.zeros((len(column), plan.lines), np.uint8)
    for dim in np.unique(dims):
        vectors, (hyperplanes, directions) = _l2_normalize(
            _to_matrix(column.filter(dims == dim))
        ), plan.directions(int(dim))
        sign_bits = (vectors @ hyperplanes > 0).reshape(-1, plan.partitions, plan.bits)
        cells[dims == dim] = sign_bits @ (1 << np.arange(plan.bits))
        quantized[dims == dim] = (
            vectors @ directions * (STEPS_PER_HALF_WINDOW / plan.half_width) + 128
        ).clip(0, 255)
    row_offsets = np.arange(len(column) + 1)
    return {
        "cells": to_list_array(cells.reshape(-1), row_offsets * plan.partitions),
        "steps": to_binary_array(quantized.reshape(-1), row_offsets * plan.lines),
    }


def _prefilter_tile(tile: pa.Table, plan: LshPlan) -> pa.Table:
    """Keep the rows of a tile whose quantized projections have enough collisions with another row."""
    quantized = (
        TextBuffer(tile["steps"].combine_chunks())
        .data.reshape(len(tile), -1)
        .astype(np.int16)
    )
    left, right = (
        np.flatnonzero(tile["page"].to_numpy() == tile[name][0].as_py())
        for name in ("low", "high")
    )
    is_candidate = (
        count_collisions(quantized[left], quantized[right], STEPS_PER_HALF_WINDOW)
        >= plan.min_collisions
    )
    is_candidate &= left[:, None] != right
    return tile.take(
        np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    ).drop_columns("steps")


def _search_tile(tile: pa.Table, plan: LshPlan) -> Columns:
    """Return each linked vector's link count and local component root within a tile (one or two pages of a cell)."""
    partition, low_page, high_page = (
        tile[name][0].as_py() for name in ("partition", "low", "high")
    )
    ids, copies, pages = (
        tile[name].to_numpy() for name in ("representative", "copies", "page")
    )
    vectors = _l2_normalize(_to_matrix(tile["embedding"].combine_chunks()))
    cells = _to_matrix(tile["cells"].combine_chunks())
    left = np.flatnonzero(pages == low_page)
    right = np.flatnonzero(pages == high_page)

    # Evaluate each pair only in the first partition where it shares a cell, to avoid double-counting links.
    is_candidate = (
        ids[left, None] < ids[right]
        if low_page == high_page
        else np.ones((len(left), len(right)), bool)
    )
    for earlier_partition in range(partition):
        is_candidate &= (
            cells[left, earlier_partition, None] != cells[right, earlier_partition]
        )
    if is_candidate.any():
        projections = vectors @ plan.directions(vectors.shape[1])[1]
        is_candidate &= (
            count_collisions(projections[left], projections[right], plan.half_width)
            >= plan.min_collisions
        )
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left, right = left[row_mask], right[column_mask]
    a, b = np.nonzero(
        is_candidate[row_mask][:, column_mask]
        & (vectors[left] @ vectors[right].T >= plan.threshold)
    )

    a, b = left[a], right[b]
    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    nodes, roots = lowest_reachable(a, b)
    return {
        "representative": ids[nodes],
        "n_links": n_links[nodes].astype(np.int64),
        "root": ids[roots],
    }


def _search_buckets(
    distinct_vectors: DataFrame, plan: LshPlan, page_size: int
) -> DataFrame:
    """Search each cell for links without materializing vector pairs as rows.

    Large cells are split into pages, and each pair of pages is processed as one tile.
    """
    sketch_schema = "cells array<long>, steps binary"
    sketches = stage(
        add_columns(
            distinct_vectors,
            [F.col("embedding")],
            sketch_schema,
            lambda chunk: _compute_sketches(chunk[0], plan),
        )
    )
    size = F.size("embedding").alias("size")
    exploded_cells = F.posexplode("cells").alias("partition", "cell")
    cell_members = sketches.select("representative", "steps", size, exploded_cells)
    cell_key = ["size", "partition", "cell"]
    cell_counts = cell_members.groupBy(cell_key).count().where(F.col("count") > 1)
    paged = lookup_join(
        cell_members,
        cell_counts.select(
            *cell_key, F.ceil(F.col("count") / page_size).alias("pages")
        ),
        cell_key,
    )
    paged = paged.withColumn("page", F.pmod(F.xxhash64("representative"), "pages"))
    replicated = paged.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("page", "other"), "high": F.greatest("page", "other")}
    )
    tiles = tiles.drop("pages", "other")
    tile_key = [*cell_key, "low", "high"]
    result_schema = arrow_schema(_SEARCH_RESULT_SCHEMA)
    candidates = tiles.groupBy(tile_key).applyInArrow(
        lambda tile: _prefilter_tile(tile, plan), tiles.drop("steps").schema
    )
    return (
        candidates.join(sketches.drop("steps"), "representative")
        .groupBy(tile_key)
        .applyInArrow(
            lambda tile: pa.Table.from_batches(
                [to_batch(_search_tile(tile, plan), result_schema)]
            ),
            _SEARCH_RESULT_SCHEMA,
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    n_projections: int = 32,
    cell_size: int = 400,
    page_size: int = 1500,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (true for the row with that minimum id).

    Two rows are linked if the search finds that their ``embedding`` values have a cosine similarity of at least
    ``threshold``, in double precision. Pairs below the threshold are never linked, and identical vectors always
    are. Null, empty and zero vectors, and those with a null or non-finite component, have no links. Vectors of
    different dimensions are never linked.

    Rows with a null ``vec_id`` are dropped; for duplicate ids, the greatest vector is used. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """

    def build() -> DataFrame:
        deduplicated, _ = deduplicate_by_key(
            vectors.select(F.col("vec_id").cast("long"), "embedding"),
            "vec_id",
            "embedding",
        )
        is_finite = F.forall(
            "embedding",
            lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False)),
        )
        valid_vectors = deduplicated.where(
            is_finite & F.exists("embedding", lambda value: value != 0)
        )
        distinct_vectors = valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("representative"), F.count("*").alias("copies")
        )
        distinct_vectors = stage(distinct_vectors)
        plan = calibrate_lsh(
            distinct_vectors.count(), threshold, recall, cell_size, n_projections, seed
        )
        tile_results = stage(_search_buckets(distinct_vectors, plan, page_size))

        link_counts = tile_results.groupBy("representative").agg(
            F.sum("n_links").alias("others")
        )
        roots = connected_components(
            tile_results.select(
                F.col("representative").alias("a"), F.col("root").alias("b")
            )
        )
        results = distinct_vectors.join(link_counts, "representative", "left").join(
            roots.withColumnRenamed("node", "representative"), "representative", "left"
        )
        linked = lookup_join(valid_vectors, results, ["embedding"]).select(
            "vec_id",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "representative").alias("component_id"),
        )
        component_id = F.coalesce("component_id", "vec_id")
        return (
            deduplicated.select("vec_id")
            .join(linked, "vec_id", "left")
            .select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )

    return stage_result(vectors.sparkSession, build)
