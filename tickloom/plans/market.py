"""Queries on tick history: bars, indicators and cross-symbol analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import (
    daily,
    history,
    portfolios,
    recurrences,
    similarity,
    sketches,
    vectors,
)
from tickloom.sources.dataset import load


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low, close, mean and return per symbol and day."""
    return daily.compute_daily_bars(_load_history(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return daily.top_movers(_load_history(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's 5-day moving average close crosses its 20-day moving average."""
    return daily.find_crossovers(_load_history(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling window of 20 daily returns per symbol."""
    return daily.rolling_volatility(_load_history(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index, with counts of advancing and declining symbols."""
    return daily.market_index(_load_history(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the market."""
    return daily.market_beta(_load_history(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to each symbol's closes and project it one week ahead."""
    return daily.fit_trend(_load_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum drawdown and its recovery."""
    return history.max_drawdown(_load_history(spark, data_dir))


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored price with its symbol's exponential moving average."""
    return recurrences.exponential_average(_load_history(spark, data_dir))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs at which a price reversed by 5% or more."""
    return recurrences.find_swings(_load_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price range and approximate 5th, 50th and 95th percentiles."""
    return sketches.price_quantiles(_load_history(spark, data_dir))


def exact_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exact 5th, 50th and 95th price percentiles, for results that must be reproducible."""
    return history.price_percentiles(_load_history(spark, data_dir))


def charted_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns between symbols that share a dashboard."""
    return vectors.charted_correlations(
        load(spark, data_dir, "saved_series"), _load_history(spark, data_dir)
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor in daily returns."""
    return vectors.market_factor(vectors.unit_vectors(_load_history(spark, data_dir)))


def co_movement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by similar returns, directly or transitively."""
    return similarity.co_movement_groups(
        vectors.unit_vectors(_load_history(spark, data_dir))
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by return similarity."""
    return similarity.similar_symbols(
        vectors.unit_vectors(_load_history(spark, data_dir))
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the top decile of symbols by 5-, 10- or 20-day momentum, rebalanced daily."""
    return portfolios.equity_curves(
        portfolios.momentum_holdings(_load_history(spark, data_dir))
    )


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day return of each momentum decile, from the biggest losers to the biggest gainers."""
    return portfolios.backtest_momentum_quantiles(
        _load_history(spark, data_dir)
    ).withColumnRenamed("rung", "decile")


def dashboard_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day 95% value at risk and expected shortfall of each dashboard's equal-weighted portfolio."""
    return portfolios.value_at_risk(
        load(spark, data_dir, "saved_series"), _load_history(spark, data_dir)
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tick_history")
