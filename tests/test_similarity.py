"""Tests that compare connected components, similarity search and the market factor with brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_df, rows_of, run_sql
from tickloom.operators import similarity, vectors
from tickloom.operators.components import connected_components
from tickloom.plans import equivalent_sql, market
from tickloom.sources.dataset import load


def reference_components(edges, nodes):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_vectors(spark, size, copies=0):
    """Generate loosely clustered unit vectors, of which the first ``copies`` are identical."""
    rng = np.random.default_rng(size)
    matrix = rng.normal(size=(12, 8))[rng.integers(12, size=size)] + rng.normal(
        scale=0.9, size=(size, 8)
    )
    matrix[:copies] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    symbols = [f"S{i:04d}" for i in range(size)]
    return (
        create_df(
            spark,
            zip(symbols, matrix.tolist()),
            "stock_symbol string, vector array<double>",
        ),
        symbols,
        matrix,
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 40)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    component_ids = reference_components(
        edges, {node for edge in edges for node in edge}
    )
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_co_movement_groups_are_exact_across_cells_and_tiles(spark):
    vectors_df, symbols, matrix = make_vectors(spark, 450, copies=150)
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(symbols), dtype=bool)
    component_ids = reference_components(
        list(zip(*np.nonzero(adjacency))), range(len(symbols))
    )
    component_sizes = np.bincount(list(component_ids.values()))
    expected = [
        (
            symbol,
            adjacency[i].sum(),
            symbols[component_ids[i]],
            component_sizes[component_ids[i]],
        )
        for i, symbol in enumerate(symbols)
    ]
    assert_rows_equal(
        similarity.co_movement_groups(vectors_df, threshold=0.9, tile_rows=40), expected
    )


def make_market_vectors(size, num_dates=61):
    """Generate unit vectors with varying exposure to one market factor. Every tenth is similar to its predecessor."""
    rng = np.random.default_rng(num_dates)
    matrix = rng.uniform(0, 1.2, (size, 1)) * rng.normal(size=num_dates) + rng.normal(
        size=(size, num_dates)
    )
    matrix[1::10] = matrix[::10] + rng.normal(scale=0.85, size=matrix[::10].shape)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("sampled", [1, 400])
def test_prefilter_has_no_false_negatives_regardless_of_sample_size(
    monkeypatch, sampled
):
    monkeypatch.setattr(similarity, "BLOCK_PAIRS", 100_000)
    matrix = make_market_vectors(2000)
    prefilter = similarity._CosinePrefilter.fit(matrix[:sampled], 0.8)
    edges = np.concatenate(
        [np.column_stack(block) for block in prefilter.links(matrix, matrix)]
    )
    assert np.array_equal(edges, np.argwhere(matrix @ matrix.T >= 0.8))


def test_prefilter_prunes_most_pairs_using_fewer_dimensions():
    matrix = make_market_vectors(2000)
    prefilter = similarity._CosinePrefilter.fit(matrix[::5], 0.8)
    projections = prefilter.heads(matrix)
    assert (
        projections.shape[1] < 50
        and prefilter.passes(projections, projections).mean() < similarity.CROWDED_SHARE
    )


def test_co_movement_groups_merge_across_blocks_within_a_tile(spark):
    matrix = make_market_vectors(3000)
    symbols = [f"S{i:04d}" for i in np.random.default_rng(0).permutation(len(matrix))]
    vectors_df = create_df(
        spark,
        zip(symbols, matrix.tolist()),
        "stock_symbol string, vector array<double>",
    )
    adjacency = (matrix @ matrix.T >= 0.75) & ~np.eye(len(symbols), dtype=bool)
    component_ids = reference_components(
        [(symbols[a], symbols[b]) for a, b in np.argwhere(adjacency)], symbols
    )
    component_sizes = Counter(component_ids.values())
    expected = [
        (symbol, degree, component_ids[symbol], component_sizes[component_ids[symbol]])
        for symbol, degree in zip(symbols, adjacency.sum(axis=1))
    ]
    assert_rows_equal(
        similarity.co_movement_groups(vectors_df, threshold=0.75), expected
    )


@pytest.mark.parametrize(
    ("size", "copies", "tile_rows"),
    [(1500, 0, 60), (300, 100, 40), (4, 0, 2), (1, 0, 2)],
)
def test_similar_symbols_has_high_recall(spark, size, copies, tile_rows):
    vectors_df, symbols, matrix = make_vectors(spark, size, copies)
    cosines = matrix @ matrix.T
    top_k = min(5, size - 1)
    np.fill_diagonal(cosines, -2)
    rows = sorted(rows_of(similarity.similar_symbols(vectors_df, tile_rows=tile_rows)))
    assert [row[:2] for row in rows] == [
        (symbol, rank) for symbol in symbols for rank in range(1, top_k + 1)
    ]
    hits = 0
    for symbol, _, peer, cosine in rows:
        symbol_cosines = cosines[symbols.index(symbol)]
        assert cosine == pytest.approx(symbol_cosines[symbols.index(peer)])
        hits += cosine >= np.sort(symbol_cosines)[-top_k] - 1e-9
    assert hits >= 0.9 * len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(row[0], row[2]) for row in rows}) == len(rows)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_market_factor_matches_leading_singular_vector(spark, request, data):
    data_dir = request.getfixturevalue(data)
    bars = run_sql(data_dir, equivalent_sql.load("daily_bars")).to_pandas()
    returns = bars.pivot(
        index="stock_symbol", columns="trade_date", values="daily_return"
    ).clip(-0.2, 0.2)
    returns = returns[
        (returns.count(axis=1) >= 20) & (returns.abs().max(axis=1) > 0)
    ].fillna(0)
    unit_vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    loadings = unit_vectors @ np.linalg.svd(unit_vectors)[2][0]
    loadings *= np.sign(loadings.sum())
    expected = [
        (symbol, loading, np.mean(loadings**2))
        for symbol, loading in zip(returns.index, loadings)
    ]
    assert_rows_equal(market.market_factor(spark, data_dir), expected)


def test_blocked_pairing_of_large_dashboards_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(vectors, "DASHBOARD_BLOCK", 2)
    result_df = vectors.charted_correlations(
        load(spark, odd_dir, "saved_series"), load(spark, odd_dir, "tick_history")
    )
    assert_rows_equal(
        result_df, run_sql(odd_dir, equivalent_sql.load("charted_pair_correlation"))
    )
