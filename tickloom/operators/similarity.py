"""Cosine similarity search over symbols' return vectors.

An inverted file (IVF) index partitions the vectors into cells around centroids fitted on a sample.
Each vector is a *member* of its nearest cell and a *query* against the cells that could contain a
match. Queries and members are cogrouped into tiles of bounded size and compared by matrix
multiplication. Each tile emits a few rows per symbol rather than every pair, so a large cluster of
near-duplicates only increases the number of tiles.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.components import connected_components
from tickloom.operators.relational import lookup_join, top_n_per_key
from tickloom.operators.vectors import to_matrix
from tickloom.sources.scratch import materialize

TILE_ROWS = 2048
# The number of cells matches the number of vectors per cell, so the centroids and their training
# sample grow only with the square root of the number of symbols.
SAMPLE_PER_CELL = 32
# Number of vectors searched exactly to calibrate how many cells the others must probe.
CALIBRATION_QUERIES = 256
# An exact search replicates every vector to nearly every row of tiles, so it uses large tiles with
# TILE_VALUES values per side, and processes each tile in blocks of BLOCK_PAIRS pairs.
TILE_VALUES = 1 << 20
BLOCK_PAIRS = 1 << 22
# The fraction of non-matching pairs allowed through the prefilter, and the pass rate above which one
# matrix product for the whole block is cheaper than computing a cosine per candidate pair.
PREFILTER_PASS_RATE = 0.0005
CROWDED_SHARE = 0.004

# Maps (symbols, similarity to each centroid, home cells) to a mask of the cells each symbol probes.
_ProbeSelector = Callable[[list[str], np.ndarray, np.ndarray], np.ndarray]


def co_movement_groups(
    vectors: DataFrame, threshold: float = 0.8, tile_rows: int | None = None
) -> DataFrame:
    """Link symbols with cosine similarity of at least ``threshold`` and group them into connected components.

    The result is exact. Identical vectors are deduplicated before comparison. A vector skips a cell only
    if it is too far from that cell's boundary for any member to match. This pruning is effective at high
    thresholds or in low dimensions, but at 0.8 over sixty dates nearly all distinct vectors are still
    paired. A cheap upper bound then eliminates most pairs, and the cosine is computed only for the rest.
    """
    all_vectors = vectors
    deduped = vectors.groupBy("vector").agg(
        F.min("stock_symbol").alias("stock_symbol"), F.count("*").alias("copies")
    )
    vectors = materialize(deduped).select("stock_symbol", "vector", "copies")
    index = _IvfIndex.fit(vectors, tile_rows, fewest_members=1, for_probing=False)
    prefilter = _CosinePrefilter.fit(index.sample, threshold)
    centroids = index.centres
    radius = math.sqrt(2 - 2 * threshold) + 1e-6
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))

    def select_nearby_cells(
        _, scores: np.ndarray, home_cells: np.ndarray
    ) -> np.ndarray:
        is_near = (
            scores.max(axis=1, keepdims=True) - scores
            <= radius * centroid_distances[home_cells] + 1e-9
        )
        # Each pair of cells only needs to be compared once.
        return is_near & (np.arange(len(centroids)) >= home_cells[:, None])

    def link_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        symbols = (
            queries["stock_symbol"].to_pylist() + members["stock_symbol"].to_pylist()
        )
        nodes, node_ids = np.unique(
            np.array(symbols, dtype=object), return_inverse=True
        )
        weights = np.zeros(len(nodes), np.int64)
        weights[node_ids] = np.concatenate([queries["copies"], members["copies"]])
        is_cross_cell = queries["home"].to_numpy() != queries["cell"].to_numpy()
        links = np.zeros(len(nodes), np.int64)
        labels = np.arange(len(nodes))
        for rows, columns in prefilter.links(
            to_matrix(queries["vector"]), to_matrix(members["vector"])
        ):
            a = node_ids[rows]
            b = node_ids[queries.num_rows + columns]
            # Within a cell, every pair appears in both directions and every symbol matches itself.
            is_unique_pair = is_cross_cell[rows] | (a < b)
            a, b = a[is_unique_pair], b[is_unique_pair]
            links += np.bincount(
                np.concatenate([a, b]), weights[np.concatenate([b, a])], len(nodes)
            ).astype(np.int64)
            labels = _label_components(labels[a], labels[b], len(nodes))[labels]
        linked, local_roots = links > 0, nodes[labels]
        return pa.table(
            {
                "a": _to_string_array(nodes[linked]),
                "b": _to_string_array(local_roots[linked]),
                "links": links[linked],
            }
        )

    edges = materialize(
        index.meet(
            vectors, select_nearby_cells, link_tile, "a string, b string, links bigint"
        )
    )
    degrees = edges.groupBy(F.col("a").alias("stock_symbol")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(edges).withColumnRenamed("node", "stock_symbol")
    deduped = materialize(
        vectors.join(degrees, "stock_symbol", "left")
        .join(roots, "stock_symbol", "left")
        .select(
            "vector",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("root", "stock_symbol").alias("group_symbol"),
        )
    )
    group_sizes = deduped.groupBy("group_symbol").agg(
        F.sum("copies").alias("group_size")
    )
    memberships = lookup_join(
        all_vectors, lookup_join(deduped, group_sizes, ["group_symbol"]), ["vector"]
    )
    return memberships.select("stock_symbol", "links", "group_symbol", "group_size")


def similar_symbols(
    vectors: DataFrame, k: int = 5, recall: float = 0.97, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each symbol's ``k`` approximate nearest neighbours, with their exact cosine similarity.

    Each symbol probes only its nearest cells. The number of probes is calibrated on a sample to
    achieve roughly the target ``recall``.
    """
    index = _IvfIndex.fit(vectors, tile_rows, fewest_members=k + 1, for_probing=True)

    def find_nearest(queries: pa.Table, members: pa.Table) -> pa.Table:
        query_matrix = to_matrix(queries["vector"])
        member_matrix = to_matrix(members["vector"])
        # Take one extra candidate, since a symbol may match itself.
        limit = min(k + 1, members.num_rows)
        columns = np.argpartition(-(query_matrix @ member_matrix.T), limit - 1, axis=1)[
            :, :limit
        ].ravel()
        rows = np.repeat(np.arange(queries.num_rows), limit)
        return pa.table(
            {
                "stock_symbol": queries["stock_symbol"].take(rows),
                "peer": members["stock_symbol"].take(columns),
                "similarity": np.clip(
                    (query_matrix[rows] * member_matrix[columns]).sum(axis=1), -1, 1
                ),
                "cell": members["cell"].take(columns),
            }
        )

    def search(selector: _ProbeSelector) -> DataFrame:
        pairs = index.meet(
            vectors,
            selector,
            find_nearest,
            "stock_symbol string, peer string, similarity double, cell int",
        )
        candidates = pairs.where(F.col("peer") != F.col("stock_symbol"))
        return top_n_per_key(
            candidates,
            ["stock_symbol"],
            [F.desc("similarity"), F.asc("peer")],
            k,
            "peer_rank",
        )

    num_probes = _estimate_num_probes(index, search, recall)
    neighbours = search(lambda _, scores, home_cells: _cell_ranks(scores) < num_probes)
    return neighbours.select("stock_symbol", "peer_rank", "peer", "similarity")


@dataclass(frozen=True)
class _CosinePrefilter:
    """An upper bound on cosine similarity, from the leading principal components and the residual norm.

    The residuals of two vectors contribute at most the product of their norms, so there are no false
    negatives. The sample only affects how many pairs are pruned.
    """

    axes: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> _CosinePrefilter:
        """Select the fewest principal axes that meet ``PREFILTER_PASS_RATE`` on a held-out part of the sample."""
        validation, training = np.split(
            sample, [min(CALIBRATION_QUERIES, len(sample) // 2)]
        )
        axes = np.linalg.eigh(training.T @ training)[1][:, ::-1]
        unlinked = validation @ validation.T < threshold

        def meets_pass_rate(count: int) -> bool:
            prefilter = cls(axes[:, :count], threshold)
            reduced = prefilter.heads(validation)
            return (
                np.count_nonzero(prefilter.passes(reduced, reduced) & unlinked)
                <= PREFILTER_PASS_RATE * unlinked.size
            )

        return cls(
            axes[:, : bisect_left(range(len(axes)), True, key=meets_pass_rate)].copy(),
            threshold,
        )

    def heads(self, vectors: np.ndarray) -> np.ndarray:
        projected = vectors @ self.axes
        residual_norms = np.sqrt(
            np.maximum(
                np.square(vectors).sum(axis=1) - np.square(projected).sum(axis=1), 0
            )
        )
        return np.column_stack([projected, residual_norms]).astype(np.float32)

    def passes(self, own_reduced: np.ndarray, other_reduced: np.ndarray) -> np.ndarray:
        tolerance = (own_reduced.shape[1] + 8) * np.finfo(np.float32).eps
        return own_reduced @ other_reduced.T >= self.threshold - tolerance

    def links(
        self, own: np.ndarray, other: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices into ``own`` and ``other`` of pairs that meet the threshold, block by block."""
        other_reduced = self.heads(other)
        block_size = max(1, BLOCK_PAIRS // len(other))
        for offset in range(0, len(own), block_size):
            block = own[offset : offset + block_size]
            is_candidate = self.passes(self.heads(block), other_reduced)
            if np.count_nonzero(is_candidate) > CROWDED_SHARE * is_candidate.size:
                rows, columns = np.nonzero(block @ other.T >= self.threshold)
            else:
                rows, columns = np.divmod(np.flatnonzero(is_candidate), len(other))
                is_link = (
                    np.einsum("ij,ij->i", block[rows], other[columns]) >= self.threshold
                )
                rows, columns = rows[is_link], columns[is_link]
            yield offset + rows, columns


@dataclass(frozen=True)
class _IvfIndex:
    """An IVF index: the cell centroids, a sample of the vectors, and the subset held out from training."""

    centres: np.ndarray
    sample: np.ndarray
    held_out: dict[str, np.ndarray]
    tile_rows: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        tile_rows: int | None,
        fewest_members: int,
        for_probing: bool,
    ) -> _IvfIndex:
        """Fit the index on a sample. An exact search probes most cells anyway, so its cells are at least tile-sized."""
        num_vectors, num_dims = vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        if not num_vectors:
            return cls(np.ones((1, 1)), np.ones((1, 1)), {}, TILE_ROWS)
        tile_rows = tile_rows or max(TILE_ROWS, TILE_VALUES // num_dims)
        num_cells = (
            math.isqrt(num_vectors)
            if for_probing
            else min(math.isqrt(num_vectors), math.ceil(num_vectors / tile_rows))
        )
        sample_size = num_cells * SAMPLE_PER_CELL + CALIBRATION_QUERIES
        oversampled = vectors.sample(
            min(1.0, 2 * sample_size / num_vectors), seed=0
        ).orderBy(F.xxhash64("stock_symbol"))
        sample = oversampled.limit(sample_size).toArrow()
        matrix = to_matrix(sample["vector"])
        num_held_out = min(CALIBRATION_QUERIES, len(matrix) // 2)
        held_out = dict(zip(sample["stock_symbol"].to_pylist()[:num_held_out], matrix))
        return cls(
            _fit_centroids(matrix[num_held_out:], num_cells, fewest_members),
            matrix,
            held_out,
            tile_rows,
        )

    def meet(
        self,
        vectors: DataFrame,
        selector: _ProbeSelector,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup queries and members by tile and apply ``kernel`` to each tile."""
        centroids = self.centres

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = to_matrix(batch["vector"]) @ centroids.T
                home_cells = scores.argmax(axis=1)
                probe_mask = selector(
                    batch["stock_symbol"].to_pylist(), scores, home_cells
                )
                offsets = np.concatenate(
                    [[0], np.cumsum(probe_mask.sum(axis=1))]
                ).astype(np.int32)
                probes = pa.ListArray.from_arrays(
                    offsets, np.nonzero(probe_mask)[1].astype(np.int32)
                )
                yield batch.append_column(
                    "home", pa.array(home_cells, pa.int32())
                ).append_column("visits", probes)

        assigned_schema = StructType(
            [*vectors.schema, *StructType.fromDDL("home int, visits array<int>")]
        )
        assigned = materialize(vectors.mapInArrow(assign_cells, assigned_schema))
        members = assigned.withColumn("cell", F.col("home")).drop("visits")
        queries = assigned.withColumn("cell", F.explode("visits")).drop("visits")
        # Small enough to broadcast: one row per centroid.
        grid = F.broadcast(
            self._tiles_across(members, "columns").join(
                self._tiles_across(queries, "rows"), "cell"
            )
        )

        def assign_tiles(df: DataFrame, own: str, other: str) -> DataFrame:
            tiled = (
                df.join(grid, "cell")
                .withColumn(own, F.pmod(F.xxhash64("stock_symbol"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            )
            # Both sides derive from one DataFrame; new attribute IDs avoid ambiguous column references.
            return tiled.toDF(*tiled.columns)

        def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
            return (
                kernel(left, right)
                if left.num_rows and right.num_rows
                else pa.table({})
            )

        tile_keys = ["cell", "rows", "columns"]
        left = assign_tiles(queries, "rows", "columns")
        right = assign_tiles(members, "columns", "rows")
        return (
            left.groupBy(*tile_keys)
            .cogroup(right.groupBy(*tile_keys))
            .applyInArrow(apply_kernel, schema)
        )

    def _tiles_across(self, df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / self.tile_rows).alias(name))


def _fit_centroids(
    sample: np.ndarray, count: int, fewest_members: int, steps: int = 8
) -> np.ndarray:
    """Run spherical k-means and keep centroids with at least ``fewest_members`` members, or the first if none do."""
    centroids = sample[:count].copy()
    for _ in range(steps):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids), sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    sizes = np.bincount(_nearest_centroids(sample, centroids), minlength=len(centroids))
    return (
        centroids[sizes >= fewest_members]
        if sizes.max() >= fewest_members
        else centroids[:1]
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(vectors, math.ceil(len(vectors) / TILE_ROWS))
    return np.concatenate([(block @ centroids.T).argmax(axis=1) for block in blocks])


def _estimate_num_probes(
    cells: _IvfIndex, search: Callable[[_ProbeSelector], DataFrame], recall: float
) -> int:
    """Estimate how many of the nearest cells must be probed to reach ``recall`` on the held-out vectors."""
    if len(cells.centres) == 1:
        return 1
    query_symbols = set(cells.held_out)

    def select_all_cells(symbols: list[str], scores: np.ndarray, _) -> np.ndarray:
        return np.broadcast_to(
            np.array([symbol in query_symbols for symbol in symbols])[:, None],
            scores.shape,
        )

    ranks = {
        symbol: _cell_ranks((cells.centres @ vector)[None])[0]
        for symbol, vector in cells.held_out.items()
    }
    probe_depths = [
        ranks[row.stock_symbol][row.cell] for row in search(select_all_cells).collect()
    ]
    return int(np.quantile(probe_depths, recall, method="higher")) + 1


def _cell_ranks(scores: np.ndarray) -> np.ndarray:
    """Rank the cells for each vector, from nearest (0) to farthest."""
    return np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)


def _label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in a tile with the lowest node ID in its connected component, given edges (a, b)."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        endpoint_labels = labels[a], labels[b]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _to_string_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.string())
