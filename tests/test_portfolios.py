"""Tests for selection operators against a full sort, and backtests and value at risk against hand-computed results."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df
from tickloom import schemas
from tickloom.operators import portfolios, relational, selection
from tickloom.operators.selection import (
    exact_quantiles,
    top_fraction_per_key,
    with_quantile_bins,
)
from tickloom.operators.timeline import Timeline

DAY = 86_400


def create_history_df(spark, closes_by_symbol):
    """Build tick history with one close per symbol on every other date, skipping closes that are None.

    Each close has an earlier tick and a later NaN tick, neither of which may be used as the close.
    """
    rows = [
        (symbol, at(2 * day * DAY + second), float(price))
        for symbol, prices in closes_by_symbol.items()
        for day, close in enumerate(prices)
        if close is not None
        for second, price in [(0, 999), (1, close), (2, math.nan)]
    ]
    return create_df(spark, rows, schemas.STORED_TICK_SCHEMA)


@pytest.mark.parametrize(
    ("share", "accuracy"),
    [(Fraction(1, 10), 2000), (Fraction(2, 3), 20), (Fraction(1), 100)],
)
def test_top_fraction_matches_full_sort(spark, tiny_slices, share, accuracy):
    rng = random.Random(0)
    edge_case_scores = [0.0, -0.0, 1.0, 1.0, 1.0, math.inf, -math.inf]
    groups = {
        size: [
            rng.choice([rng.gauss(0, 1), rng.choice(edge_case_scores)])
            for _ in range(size)
        ]
        for size in range(32)
    }
    groups |= {100: [rng.random() for _ in range(20_000)], 101: [1.0] * 300}
    rows = [
        (key, score, name)
        for key, scores in groups.items()
        for name, score in enumerate(scores)
    ]
    expected = [
        (key, name)
        for key, scores in groups.items()
        for name in sorted(range(len(scores)), key=lambda name: -scores[name])[
            : math.ceil(len(scores) * share)
        ]
    ]
    scores_df = create_df(
        spark,
        [*rows, (None, 5.0, 0), (1, None, 7), (1, math.nan, 8)],
        "key int, score double, name int",
    )
    top_df = top_fraction_per_key(
        scores_df, ["key"], "score", ["name"], share, accuracy
    )
    assert_rows_equal(top_df.select("key", "name"), expected)


def test_top_fraction_ranks_only_small_subset_of_large_group(spark, monkeypatch):
    ranked_row_counts = []

    class CountingTimeline(Timeline):
        @classmethod
        def of(cls, df, keys, order):
            ranked_row_counts.append(df.count())
            return Timeline.of(df, keys, order)

    monkeypatch.setattr(selection, "Timeline", CountingTimeline)
    scores_df = spark.range(1_000_003).withColumns(
        {"key": F.lit(0), "score": F.col("id") * 7919.0 % 1_000_003}
    )
    top_df = top_fraction_per_key(scores_df, ["key"], "score", ["id"], Fraction(1, 10))
    assert top_df.agg(F.count("*"), F.min("score")).first() == (100_001, 900_002)
    assert ranked_row_counts[0] < 5000


def test_momentum_matches_hand_computed_results(spark):
    closes = {
        "B": [10, 20, 22, None, 30],
        "a": [10, 20, 10, 11, 11],
        "c": [10, 10, 10, 20, 40],
    }
    holdings_df = portfolios.momentum_holdings(
        create_history_df(spark, closes), [1, 3], Fraction(1, 3)
    )
    dates = [at(2 * i * DAY).date() for i in range(5)]
    # B wins the tie-break with a, then is held on a day with no close. c doubles, but its return is capped at 20%.
    assert_rows_equal(
        holdings_df.select("lookback", "trade_date", "stock_symbol", "is_entry"),
        [
            (1, dates[2], "B", True),
            (1, dates[3], "B", False),
            (1, dates[4], "c", True),
            (3, dates[4], "c", True),
        ],
    )
    assert_rows_equal(
        portfolios.equity_curves(holdings_df),
        [
            (1, dates[2], 1, 1, 1.1, 110.0),
            (1, dates[3], 1, 0, 1.0, 110.0),
            (1, dates[4], 1, 1, 1.2, 132.0),
            (3, dates[4], 1, 1, 1.2, 120.0),
        ],
    )


def test_value_at_risk_matches_hand_computed_results(spark):
    history_df = create_history_df(
        spark, {"A": [100, 90, 99, 33], "B": [100, None, 90, 81], "ONCE": [5]}
    )
    holdings = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (1, "ONCE"),
        (1, None),
        (2, "B"),
        (3, "ONCE"),
        (3, ""),
    ]
    risk_df = portfolios.value_at_risk(
        create_df(spark, holdings, "fund int, symbol string"),
        history_df,
        "fund",
        Fraction(1, 2),
    )
    # Fund 1 has daily returns of (-0.1 + 0) / 2, (0.1 - 0.1) / 2 and (-0.2 - 0.1) / 2.
    assert_rows_equal(risk_df, [(1, 2, 3, 0.85, 0.95, 0.9), (2, 1, 2, 0.9, 0.9, 0.9)])


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(relational, "SPLIT_ROWS", 50)
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(2500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = relational.salted_lookup_join(
        skewed_df, lookup_df, "key", spread_by="id"
    )
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key"))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 0")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 700


@pytest.mark.parametrize("accuracy", [10, 2000])
def test_exact_quantiles_match_full_sort(spark, tiny_slices, accuracy):
    rng = random.Random(1)
    probabilities = [
        Fraction(0),
        Fraction(1, 20),
        Fraction(1, 2),
        Fraction(501, 1000),
        Fraction(1),
    ]
    edge_case_scores = [0.0, -0.0, 1.0, 1.0, math.inf, -math.inf]
    groups = {
        n: [
            rng.choice([rng.gauss(0, 1), rng.choice(edge_case_scores)])
            for _ in range(n)
        ]
        for n in range(1, 42)
    }
    groups |= {
        100: [rng.random() for _ in range(20_000)],
        101: [1.0] * 300,
        102: [1.0] * 5000 + [2.0] * 5000,
    }
    expected = [
        (
            key,
            len(scores),
            [
                sorted(scores)[max(math.ceil(len(scores) * p), 1) - 1]
                for p in probabilities
            ],
        )
        for key, scores in groups.items()
    ]
    rows = [(key, score) for key, scores in groups.items() for score in scores]
    scores_df = create_df(
        spark,
        [*rows, (None, 5.0), (1, None), (1, math.nan), (0, None)],
        "key int, score double",
    )
    assert_rows_equal(
        exact_quantiles(scores_df, ["key"], "score", probabilities, accuracy), expected
    )


@pytest.mark.parametrize(
    "shares",
    [[], [Fraction(1, 2), Fraction(1, 4)], [Fraction(3, 2)], [Fraction(-1, 2)]],
)
def test_exact_quantiles_reject_empty_unsorted_or_out_of_range_probabilities(
    spark, shares
):
    with pytest.raises(ValueError, match="rising shares"):
        exact_quantiles(
            create_df(spark, [], "key int, score double"), ["key"], "score", shares
        )


def test_tied_scores_are_assigned_their_lowest_quantile_bin(spark):
    scores = [1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, None, math.nan]
    scores_df = create_df(
        spark, [("k", score) for score in scores], "key string, score double"
    )
    binned_df = with_quantile_bins(scores_df, ["key"], "score", 4, "quartile")
    assert_rows_equal(
        binned_df.select("score", "quartile"), zip(scores, [1, 1, 1, 1, 1, 3, 4, 4])
    )


def test_each_momentum_quantile_earns_next_day_returns(spark):
    closes = {
        "A": [100, 90, 99, 99],
        "B": [100, 100, 200, 100],
        "C": [100, 110, None, 50],
        "D": [100, 120, 108, 108],
    }
    backtest_df = portfolios.backtest_momentum_quantiles(
        create_history_df(spark, closes), [1], bins=2
    )
    third_date = at(4 * DAY).date()
    fourth_date = at(6 * DAY).date()
    expected = [
        (1, 1, third_date, 2, 1.0, 1.15, 115.0),
        (1, 2, third_date, 2, 1.2, 0.95, 95.0),
        (1, 1, fourth_date, 2, 1.1, 1.0, 115.0),
        (1, 2, fourth_date, 1, 2.0, 0.8, 76.0),
    ]
    assert_rows_equal(backtest_df, expected)
