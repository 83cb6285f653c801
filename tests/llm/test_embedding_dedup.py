"""Test collision-counting LSH against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    index_by_id,
    connected_components,
    read_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.embedding_dedup import (
    calibrate_lsh,
    count_collisions,
    find_near_duplicate_vectors,
)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_counts_projections_within_collision_window():
    rng = np.random.default_rng(0)
    query_projections = rng.normal(size=(30, 12))
    candidate_projections = rng.normal(size=(50, 12))
    expected = (np.abs(query_projections[:, None] - candidate_projections) <= 0.4).sum(
        axis=2
    )
    assert (
        count_collisions(query_projections, candidate_projections, 0.4) == expected
    ).all()


def test_bucket_size_stays_constant_as_table_grows():
    small_params, large_params = (
        calibrate_lsh(num_rows, 0.95, 0.995, 400, 32, 0) for num_rows in (10**5, 10**8)
    )
    assert (
        large_params.bits == small_params.bits + 10
        and large_params.partitions < 4 * small_params.partitions
    )


def test_high_recall_above_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(1)
    bases = rng.normal(size=(1200, 48))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(rng, bases[:600], 0.9501),
            make_vectors_at_cosine(rng, bases[600:], 0.9499),
        ]
    )
    result = index_by_id(
        find_near_duplicate_vectors(
            table(spark, list(enumerate(vectors.tolist()))), cell_size=20
        ),
        "vec_id",
    )
    link_counts = np.array([result[vec_id].n_links for vec_id in range(len(vectors))])
    assert (link_counts <= brute_force_adjacency(vectors).sum(axis=1)).all()
    assert link_counts[:600].mean() >= 0.98


def test_cluster_spanning_multiple_pages_is_not_double_counted(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(rng, np.tile(rng.normal(size=16), (150, 1)), 0.999)
    vectors = np.vstack(
        [rng.normal(size=(100, 16)), cluster, cluster[:20], 3 * cluster[:5]]
    )
    result = index_by_id(
        find_near_duplicate_vectors(
            table(spark, list(enumerate(vectors.tolist()))), page_size=40
        ),
        "vec_id",
    )
    adjacency = brute_force_adjacency(vectors)
    roots = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    assert {vec_id: tuple(row)[1:] for vec_id, row in result.items()} == {
        vec_id: (adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = list(enumerate(invalid_vectors)) + [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, None),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), (20, [1e300, 1e300])]
    result = index_by_id(
        find_near_duplicate_vectors(
            with_conflicting_columns(table(spark, rows), "n_links", "kept")
        ),
        "vec_id",
    )
    singletons = {
        vec_id: (0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    }
    assert {vec_id: tuple(row)[1:] for vec_id, row in result.items()} == singletons | {
        20: (1, 20, True),
        21: (1, 20, False),
    }
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0


def test_recall_on_sample_embeddings(spark, data_root):
    rows = read_rows(f"{data_root}/sf0.1", "embeddings")
    result = index_by_id(
        queries.embedding_groups(spark, f"{data_root}/sf0.1"), "vec_id"
    )
    expected = brute_force_adjacency(np.array([row["embedding"] for row in rows])).sum(
        axis=1
    )
    actual = np.array([result[row["vec_id"]].n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() == pytest.approx(
        expected.sum(), rel=0.01
    )
