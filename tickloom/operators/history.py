"""Operators on each symbol's full tick history, ordered by trade time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.values import is_finite
from tickloom.operators import daily
from tickloom.operators.relational import lookup_join
from tickloom.operators.selection import exact_quantiles
from tickloom.operators.timeline import Timeline, count_before, max_before
from tickloom.sources.scratch import materialize


def timeline(ticks: DataFrame) -> Timeline:
    return Timeline.of(ticks, ["stock_symbol"], ["trade_time"])


def read_range(
    history: DataFrame, symbols: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the stored ticks for ``symbols`` in [start, end), numbered per symbol as ``tick_no``."""
    trade_time = F.col("trade_time")
    in_range = history.where((trade_time >= F.lit(start)) & (trade_time < F.lit(end)))
    # Materialize the symbols so Spark knows their size when deciding whether to broadcast them.
    requested_symbols = materialize(
        symbols.select(F.col("symbol").alias("stock_symbol")).distinct()
    )
    return with_tick_number(
        lookup_join(in_range, requested_symbols, ["stock_symbol"], "left_semi")
    )


def with_tick_number(history: DataFrame) -> DataFrame:
    """Add ``tick_no``, the 1-based row number of each symbol's ticks in trade-time order."""
    numbered = timeline(history).scan(earlier=count_before()).rows
    return numbered.select(*history.columns, (F.col("earlier") + 1).alias("tick_no"))


def thin(history: DataFrame, every: int = times.HOUR) -> DataFrame:
    """Downsample to each symbol's last tick with a finite price per period of ``every`` microseconds."""
    value_cols = [name for name in history.columns if name != "stock_symbol"]
    return (
        history.where(is_finite("trade_price"))
        .groupBy(
            "stock_symbol", times.window_start("trade_time", every).alias("period")
        )
        .agg(F.max_by(F.struct(*value_cols), "trade_time").alias("last"))
        .select("stock_symbol", "last.*")
    )


def price_percentiles(
    history: DataFrame, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute the count (``n``) and exact percentiles of each symbol's positive prices, without interpolation."""
    quantiles = exact_quantiles(
        daily.get_valid_prices(history),
        ["stock_symbol"],
        "price",
        [Fraction(p, 100) for p in percents],
    )
    percentile_cols = [
        F.col("quantiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]
    return quantiles.select("stock_symbol", "n", *percentile_cols)


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times.

    A tick at or above all earlier prices starts a new drawdown episode and marks the recovery of the
    previous one. Episodes are reduced by aggregation, so a single ordered pass is enough.
    """
    price = F.col("price")
    trade_us = F.unix_micros("trade_time")
    with_peaks = timeline(daily.get_valid_prices(history)).scan(
        last_high=max_before(F.struct(price, trade_us.alias("time"))),
        first_high=max_before(F.struct(price, (-trade_us).alias("earliness"))),
    )
    # A symbol's first tick has no earlier high, so it forms its own episode with zero drawdown.
    peak = F.coalesce(F.col("last_high.price"), price)
    drawdown = F.greatest(1 - price / peak, F.lit(0.0))
    in_drawdown = F.col("last_high").isNull() | (price < peak)
    episodes = with_peaks.rows.groupBy(
        "stock_symbol", F.col("last_high.time").alias("episode")
    ).agg(
        F.max(
            F.when(
                in_drawdown,
                F.struct(drawdown.alias("drawdown"), (-trade_us).alias("earliness")),
            )
        ).alias("trough"),
        F.max(peak).alias("peak_price"),
        F.max(F.coalesce(-F.col("first_high.earliness"), trade_us)).alias("peak_time"),
        F.min(F.when(~in_drawdown, trade_us)).alias("recovery_time"),
    )
    worst_episode = F.max_by(
        F.struct("trough.*", "peak_price", "peak_time", "recovery_time"), "trough"
    )
    return (
        episodes.groupBy("stock_symbol")
        .agg(worst_episode.alias("deepest"))
        .select(
            "stock_symbol",
            "deepest.drawdown",
            "deepest.peak_price",
            F.timestamp_micros("deepest.peak_time").alias("peak_time"),
            F.timestamp_micros(-F.col("deepest.earliness")).alias("trough_time"),
            F.timestamp_micros("deepest.recovery_time").alias("recovery_time"),
        )
    )
