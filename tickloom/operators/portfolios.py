"""Portfolio backtests and risk metrics, computed from the stored daily closes.

Ticks are first aggregated to one row per symbol and day. After that, the data collected per symbol,
portfolio or strategy is bounded by the number of trading days, and anything unbounded is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.values import clamp, is_non_empty
from tickloom.operators import daily
from tickloom.operators.relational import salted_lookup_join
from tickloom.operators.selection import (
    ceil_fraction,
    top_fraction_per_key,
    with_quantile_bins,
)
from tickloom.sources.scratch import materialize

LOOKBACKS = (5, 10, 20)


def momentum_signals(
    history: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Compute the momentum ``signal`` at the close and the forward return per symbol, day and ``lookback``.

    A trading day is a date on which any symbol has a close. The signal is the close divided by the close
    ``lookback`` trading days earlier. ``earning`` is the clipped return on ``next_date``, or 0 without a close.
    """
    closes = materialize(
        daily.compute_daily_bars(history).select(
            "stock_symbol", "trade_date", "close_price"
        )
    )
    calendar_window = Window.orderBy("trade_date")
    # One row per day, so it is small enough for a single-partition window and a broadcast.
    calendar = (
        closes.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(calendar_window),
                "next_date": F.lead("trade_date").over(calendar_window),
            }
        )
    )
    symbol_window = Window.partitionBy("stock_symbol").orderBy("day_no")
    close = F.col("close_price")

    def close_at_offset(days: int) -> Column:
        return F.max(close).over(symbol_window.rangeBetween(days, days))

    price_ratios = {
        f"rise_{days}": close / close_at_offset(-days) for days in lookbacks
    }
    forward_return = F.coalesce(
        clamp(close_at_offset(1) / close - 1, -daily.RETURN_LIMIT, daily.RETURN_LIMIT),
        F.lit(0.0),
    )
    signal_structs = [
        F.struct(F.lit(days).alias("lookback"), F.col(f"rise_{days}").alias("signal"))
        for days in lookbacks
    ]
    return materialize(
        closes.join(F.broadcast(calendar), "trade_date")
        .withColumns({**price_ratios, "earning": forward_return})
        .where(F.col("next_date").isNotNull())
        .select(
            "stock_symbol",
            "day_no",
            "next_date",
            "earning",
            F.inline(F.array(*signal_structs)),
        )
        .where(F.col("signal").isNotNull())
    )


def momentum_holdings(
    history: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    fraction: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Select the top ``fraction`` of symbols by momentum for each ``lookback`` and day.

    Symbols are ranked by :func:`momentum_signals`, with ties broken by symbol, and held on the next day,
    ``trade_date``. ``is_entry`` marks a symbol that was not held the day before. There is no look-ahead bias.
    """
    holdings = top_fraction_per_key(
        momentum_signals(history, lookbacks),
        ["lookback", "day_no"],
        "signal",
        ["stock_symbol"],
        fraction,
    )
    last_held_day = F.lag("day_no").over(
        Window.partitionBy("stock_symbol", "lookback").orderBy("day_no")
    )
    is_entry = ~last_held_day.eqNullSafe(F.col("day_no") - 1)
    return holdings.withColumnRenamed("next_date", "trade_date").select(
        "lookback",
        "trade_date",
        "stock_symbol",
        "signal",
        "earning",
        is_entry.alias("is_entry"),
    )


def equity_curves(holdings: DataFrame, capital: float = 100.0) -> DataFrame:
    """Compute turnover, growth and compounded ``capital`` per lookback and day of :func:`momentum_holdings`."""
    daily_stats = holdings.groupBy("lookback", "trade_date").agg(
        F.count("*").alias("holdings"),
        F.count_if("is_entry").alias("entries"),
        (1 + F.avg("earning")).alias("growth"),
    )
    running_window = (
        Window.partitionBy("lookback")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_stats.withColumn(
        "equity", capital * F.product("growth").over(running_window)
    )


def backtest_momentum_quantiles(
    history: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    bins: int = 10,
    capital: float = 100.0,
) -> DataFrame:
    """Backtest each of ``bins`` signal quantiles, numbered from weakest to strongest in the ``rung`` column.

    A predictive signal has returns that increase across quantiles, which the top quantile alone cannot show.
    Tied signals share a quantile, so one can be empty on a given day; it then has no row and its equity is unchanged.
    """
    binned = with_quantile_bins(
        momentum_signals(history, lookbacks),
        ["lookback", "day_no"],
        "signal",
        bins,
        "rung",
    )
    daily_stats = binned.groupBy(
        "lookback", "rung", F.col("next_date").alias("trade_date")
    ).agg(
        F.count("*").alias("holdings"),
        F.max("signal").alias("highest_signal"),
        (1 + F.avg("earning")).alias("growth"),
    )
    running_window = (
        Window.partitionBy("lookback", "rung")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_stats.withColumn(
        "equity", capital * F.product("growth").over(running_window)
    )


def value_at_risk(
    holdings: DataFrame,
    history: DataFrame,
    portfolio_col: str = "dashboard_id",
    tail: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Compute one-day value at risk and expected shortfall of equal-weighted portfolios by historical simulation.

    Each portfolio, identified by ``portfolio_col``, holds its distinct ``symbol`` values that have at least one
    daily return. Every date on which any of them has a return is a scenario. Its outcome is 1 plus the mean
    clipped return of all holdings, with missing returns treated as 0. With k = ceil(``n_days`` * ``tail``),
    ``worst_ratio`` is the lowest outcome, ``var_ratio`` the k-th lowest and ``shortfall_ratio`` the mean of the k lowest.
    """
    returns = daily.compute_daily_returns(history).groupBy(
        F.col("stock_symbol").alias("symbol")
    )
    returns = returns.agg(F.collect_list(F.struct("trade_date", "move")).alias("moves"))
    positions = materialize(
        holdings.where(is_non_empty("symbol"))
        .select(portfolio_col, "symbol")
        .distinct()
    )
    # A null sentinel adds one extra row per holding, so the null-date group counts the portfolio's symbols.
    exploded_returns = F.inline(
        F.array_append(
            "moves", F.lit(None).cast(returns.schema["moves"].dataType.elementType)
        )
    )
    daily_totals = (
        salted_lookup_join(positions, returns, "symbol", spread_by=portfolio_col)
        .select(portfolio_col, exploded_returns)
        .groupBy(portfolio_col, "trade_date")
        .agg(F.count("*").alias("n"), F.sum("move").alias("total"))
    )
    scenarios = daily_totals.groupBy(portfolio_col).agg(
        F.max("n").alias("n_symbols"),
        F.count("total").alias("n_days"),
        F.sort_array(F.collect_list("total")).alias("totals"),
    )
    k = ceil_fraction(F.col("n_days"), tail).cast("int")
    tail_mean = (
        F.aggregate(F.slice("totals", 1, k), F.lit(0.0), lambda acc, x: acc + x) / k
    )
    tail_totals = {
        "worst": F.get("totals", 0),
        "var": F.get("totals", k - 1),
        "shortfall": tail_mean,
    }
    ratios = [
        (1 + total / F.col("n_symbols")).alias(f"{name}_ratio")
        for name, total in tail_totals.items()
    ]
    return scenarios.select(portfolio_col, "n_symbols", "n_days", *ratios)
