"""Tests that the models beat their baselines on held-out data and have no look-ahead bias."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df, rows_of, run_sql
from tickloom import schemas
from tickloom.functions import times
from tickloom.operators import models
from tickloom.plans import equivalent_sql
from tickloom.plans.models import DAILY_SPLIT, INTRADAY_SPLIT
from tickloom.sources.dataset import load


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def test_next_average_beats_naive_baseline(spark, large_dir):
    forecast = models.forecast_next_average(
        load(spark, large_dir, "ticks"), INTRADAY_SPLIT
    )
    forecast_pdf = forecast.rows.toArrow().to_pandas()
    error, baseline_error = (
        (forecast_pdf[["forecast", "previous"]].div(forecast_pdf.actual, axis=0) - 1)
        .abs()
        .clip(upper=0.01)
        .mean()
    )
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (error, baseline_error)
    )
    assert error <= 0.9 * baseline_error


def test_next_average_covers_all_eligible_rows_without_lookahead(spark, odd_dir):
    ticks_df = load(spark, odd_dir, "ticks")
    forecast_df = models.forecast_next_average(ticks_df, INTRADAY_SPLIT).rows
    expected_sql = """
        SELECT symbol, window_start, lag(actual) OVER in_order, actual
        FROM (SELECT symbol, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start, avg(price) AS actual
              FROM ticks WHERE symbol <> '' AND isfinite(price) AND price > 0 GROUP BY ALL)
        WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start)
        QUALIFY lag(window_start, 3) OVER in_order = window_start - INTERVAL 15 SECOND
            AND window_start >= '2024-03-28'"""
    assert_rows_equal(forecast_df.drop("forecast"), run_sql(odd_dir, expected_sql))

    cutoff = F.lit(INTRADAY_SPLIT + timedelta(seconds=20))
    perturbed_df = ticks_df.withColumn(
        "price", F.col("price") * F.when(F.col("arrival_ts") >= cutoff, 3).otherwise(1)
    )
    perturbed_forecast_df = models.forecast_next_average(
        perturbed_df, INTRADAY_SPLIT
    ).rows
    before, after = (
        rows_of(df.where(F.col("window_start") <= cutoff).drop("actual"))
        for df in (forecast_df, perturbed_forecast_df)
    )
    assert before and [row[-1] for row in before] == [row[-1] for row in after]


def test_move_size_beats_constant_baseline(spark, large_dir):
    forecast = models.forecast_move_size(
        load(spark, large_dir, "tick_history"), DAILY_SPLIT
    )
    assert forecast.error <= 0.95 * forecast.baseline_error


def test_move_size_covers_all_eligible_rows_without_lookahead(spark, odd_dir):
    history_df = load(spark, odd_dir, "tick_history")
    forecast_df = models.forecast_move_size(history_df, DAILY_SPLIT).rows
    expected_sql = f"""
        SELECT stock_symbol, trade_date, least(abs(daily_return), 0.2) FROM ({equivalent_sql.load("daily_bars")})
        WHERE daily_return IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY trade_date) > 10 AND trade_date >= '2024-03-11'"""
    assert_rows_equal(forecast_df.drop("forecast"), run_sql(odd_dir, expected_sql))
    assert all(0 <= value <= 0.2 for (value,) in rows_of(forecast_df, "forecast"))

    cutoff = F.lit(DAILY_SPLIT + timedelta(days=3))
    factor = F.when(times.utc_date("trade_time") >= cutoff, 3).otherwise(1)
    perturbed_df = history_df.withColumn("trade_price", F.col("trade_price") * factor)
    perturbed_forecast_df = models.forecast_move_size(perturbed_df, DAILY_SPLIT).rows
    assert_rows_equal(
        *(
            df.where(F.col("trade_date") <= cutoff).drop("actual")
            for df in (forecast_df, perturbed_forecast_df)
        )
    )


@pytest.mark.parametrize("data", ["large_dir", "odd_dir"])
def test_clusters_are_compact_and_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    history_df = load(spark, data_dir, "tick_history")
    clusters_df = models.cluster_symbols(history_df)
    features_sql = f"""
        SELECT stock_symbol, avg(abs(move)), 1 + avg(move), ln(sum(n))
        FROM (SELECT *, CASE WHEN abs(daily_return) > 0.2 THEN 0.2 * sign(daily_return) ELSE daily_return END AS move
              FROM ({equivalent_sql.load("daily_bars")}))
        GROUP BY stock_symbol HAVING count(move) >= 10"""
    assert_rows_equal(clusters_df.drop("cluster_id"), run_sql(data_dir, features_sql))

    features_pdf = (
        clusters_df.toArrow().to_pandas().set_index(["stock_symbol", "cluster_id"])
    )
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    assert (
        np.square(scaled_pdf - scaled_pdf.groupby("cluster_id").transform("mean"))
        .sum()
        .sum()
        <= 0.4 * scaled_pdf.size
    )
    assert_rows_equal(models.cluster_symbols(history_df.repartition(7)), clusters_df)


def test_anomalies_are_labeled_with_their_cause(spark):
    rows = [
        [0, seq, at(seq), "A", 100 + seq % 3 * 0.01, at(seq - 1)]
        for seq in [*range(200), *range(900, 1000)]
    ]
    rows[50][4], rows[80][4], rows[120][5] = 1000.0, float("nan"), at(-7200)
    ticks_df = create_df(spark, rows + rows[:10], schemas.TICK_SCHEMA)
    scores_df = models.score_anomalies(
        ticks_df, create_df(spark, [], schemas.STORED_TICK_SCHEMA)
    )
    assert scores_df.count() == len(rows)
    expected = [(50, "move"), (80, "bad_price"), (120, "delay"), (900, "pause")]
    assert_rows_equal(scores_df.where("is_anomaly").select("seq", "cause"), expected)


def test_anomaly_scores_are_finite_for_all_edge_case_ticks(spark, odd_dir, tiny_slices):
    ticks_df = load(spark, odd_dir, "ticks")
    scores = rows_of(
        models.score_anomalies(ticks_df, load(spark, odd_dir, "tick_history")), "score"
    )
    assert len(scores) == ticks_df.distinct().count()
    assert all(score is not None and 0 <= score < float("inf") for (score,) in scores)
