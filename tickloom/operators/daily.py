"""Daily analytics on the tick table.

Ticks are first aggregated to one row per symbol and day. A symbol then has at most one row per
calendar day regardless of its tick volume, so windows partitioned by symbol are safe from skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.values import clamp, is_positive
from tickloom.operators.relational import top_n_per_key

TRADING_DAYS_PER_YEAR = 252
# Cross-symbol statistics clip returns to this magnitude, so a single bad tick cannot dominate them.
RETURN_LIMIT = 0.2
# Minimum number of returns needed for a meaningful beta or correlation.
MIN_RETURNS = 20


def get_valid_prices(history: DataFrame) -> DataFrame:
    """Return the stored ticks with a finite, positive price, cast to double."""
    price = F.col("trade_price").cast("double").alias("price")
    return history.where(is_positive("trade_price")).select(
        "stock_symbol", "trade_time", price
    )


def date_window() -> WindowSpec:
    return Window.partitionBy("stock_symbol").orderBy("trade_date")


def compute_daily_bars(history: DataFrame) -> DataFrame:
    """Compute open, high, low, close, mean and return for each symbol and UTC day with ticks.

    Spark prunes any measures that the caller does not use.
    """
    low, high = F.min("price"), F.max("price")
    return (
        get_valid_prices(history)
        .groupBy("stock_symbol", times.utc_date("trade_time").alias("trade_date"))
        .agg(
            F.min_by("price", "trade_time").alias("open_price"),
            high.alias("high_price"),
            low.alias("low_price"),
            F.max_by("price", "trade_time").alias("close_price"),
            F.count("*").alias("n"),
            # Clamp the mean so accumulated floating-point error cannot push it outside the day's range.
            F.least(F.greatest(F.avg("price"), low), high).alias("average"),
        )
        .withColumn("previous_close", F.lag("close_price").over(date_window()))
        .withColumn("daily_return", F.col("close_price") / F.col("previous_close") - 1)
    )


def clipped_return() -> Column:
    return clamp(F.col("daily_return"), -RETURN_LIMIT, RETURN_LIMIT)


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Compute each symbol's clipped daily return, as ``move``, for every close after its first."""
    return (
        compute_daily_bars(history)
        .where(F.col("daily_return").isNotNull())
        .select("stock_symbol", "trade_date", clipped_return().alias("move"))
    )


def top_movers(history: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` gainers and top ``n`` losers."""
    change = F.col("daily_return")
    moves = (
        compute_daily_bars(history)
        .where(change != 0)
        .withColumn("side", F.when(change > 0, "gain").otherwise("loss"))
    )
    ranked = top_n_per_key(
        moves,
        ["trade_date", "side"],
        [F.abs(change).desc(), F.asc("stock_symbol")],
        n,
        "mover_rank",
    )
    return ranked.select(
        "trade_date",
        "side",
        "mover_rank",
        "stock_symbol",
        "close_price",
        "daily_return",
    )


def find_crossovers(
    history: DataFrame, short_days: int = 5, long_days: int = 20
) -> DataFrame:
    """Find the days on which the short moving average of closing prices crosses the long one."""
    spread = F.col("short_average") - F.col("long_average")
    moving_averages = compute_daily_bars(history).select(
        "stock_symbol",
        "trade_date",
        F.row_number().over(date_window()).alias("closes"),
        F.avg("close_price").over(_trailing_window(short_days)).alias("short_average"),
        F.avg("close_price").over(_trailing_window(long_days)).alias("long_average"),
    )
    # Ignore spreads within floating-point tolerance, since their sign is meaningless.
    signals = moving_averages.where(
        (F.col("closes") >= long_days) & (F.abs(spread) > 1e-12 * F.col("long_average"))
    )
    return (
        signals.withColumn("direction", F.when(spread > 0, "up").otherwise("down"))
        .withColumn("before", F.lag("direction").over(date_window()))
        .where(F.col("direction") != F.col("before"))
        .select(
            "stock_symbol", "trade_date", "direction", "short_average", "long_average"
        )
    )


def rolling_volatility(history: DataFrame, days: int = 20) -> DataFrame:
    """Compute the annualised standard deviation of each symbol's last ``days`` log returns."""
    log_return = F.log(F.col("close_price") / F.col("previous_close"))
    return (
        compute_daily_bars(history)
        .where(F.col("previous_close").isNotNull())
        .select(
            "stock_symbol",
            "trade_date",
            F.lag("trade_date", days - 1).over(date_window()).alias("first_date"),
            (
                F.stddev_samp(log_return).over(_trailing_window(days))
                * math.sqrt(TRADING_DAYS_PER_YEAR)
            ).alias("volatility"),
        )
        .where(F.col("first_date").isNotNull())
    )


def market_index(history: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index of all symbols, with daily counts of advancers and decliners."""
    daily_return = F.col("move")
    daily_stats = (
        compute_daily_returns(history)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.avg(daily_return).alias("mean_return"),
        )
    )
    # Only one row per day remains, so an unpartitioned window fits in a single task.
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_stats.withColumn(
        "index_level",
        base_level * F.product(1 + F.col("mean_return")).over(cumulative_window),
    )


def market_beta(history: DataFrame) -> DataFrame:
    """Compute each symbol's beta and correlation against the mean return of all symbols."""
    returns = compute_daily_returns(history)
    # One row per day, so this is small enough to broadcast regardless of the number of symbols.
    market_returns = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg("move").alias("market"))
    )
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.regr_slope("move", "market").alias("beta"),
            correlation("move", "market").alias("correlation"),
        )
        .where(F.col("n_days") >= MIN_RETURNS)
    )


def fit_trend(history: DataFrame, min_days: int = 10, days_ahead: int = 7) -> DataFrame:
    """Fit a linear regression to each symbol's log closes and extrapolate ``days_ahead`` past the last close."""
    first_date = F.first("trade_date").over(date_window())
    log_closes = compute_daily_bars(history).select(
        "stock_symbol",
        F.datediff("trade_date", first_date).alias("t"),
        F.log("close_price").alias("level"),
    )
    intercept = F.regr_intercept("level", "t")
    slope = F.regr_slope("level", "t")
    return (
        log_closes.groupBy("stock_symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.exp(intercept).alias("start_price"),
            F.exp(slope).alias("daily_growth"),
            F.exp(intercept + slope * (F.max("t") + days_ahead)).alias(
                "projected_price"
            ),
        )
        .where(F.col("n_days") >= min_days)
    )


def find_missing_days(history: DataFrame) -> DataFrame:
    """Find gaps of consecutive trading days without a valid price, between each symbol's first and last close.

    A trading day is one on which any symbol has a valid price.
    """
    symbol_days = compute_daily_bars(history).select("stock_symbol", "trade_date")
    calendar_window = Window.orderBy("trade_date")
    # One row per day, so the calendar fits in a single task and is small enough to broadcast.
    calendar = (
        symbol_days.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(calendar_window),
                "day_before": F.lag("trade_date").over(calendar_window),
                "day_after": F.lead("trade_date").over(calendar_window),
            }
        )
    )
    return (
        symbol_days.join(F.broadcast(calendar), "trade_date")
        .select(
            "stock_symbol",
            F.lag("day_after").over(date_window()).alias("first_missing"),
            F.col("day_before").alias("last_missing"),
            (F.col("day_no") - F.lag("day_no").over(date_window()) - 1).alias("n_days"),
        )
        .where(F.col("n_days") > 0)
    )


def close_periods(history: DataFrame) -> DataFrame:
    """Return each close with the date range in which it is the previous close.

    The range is (``close_date``, ``next_date``], and is open-ended when ``next_date`` is null.
    """
    return compute_daily_bars(history).select(
        F.col("stock_symbol").alias("close_symbol"),
        F.col("trade_date").alias("close_date"),
        F.lead("trade_date").over(date_window()).alias("next_date"),
        F.col("close_price").alias("previous_close"),
    )


def correlation(col1: str, col2: str) -> Column:
    """Aggregate the Pearson correlation over rows where both columns are non-null; null if either is constant.

    Spark's built-in ``corr`` raises on a constant column in ANSI mode.
    """
    denominator = F.sqrt(F.regr_syy(col1, col2)) * F.sqrt(F.regr_sxx(col1, col2))
    return clamp(F.try_divide(F.regr_sxy(col1, col2), denominator), -1.0, 1.0)


def _trailing_window(num_rows: int) -> WindowSpec:
    return date_window().rowsBetween(1 - num_rows, 0)
