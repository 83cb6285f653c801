"""Windowed average prices and the messages that publish them.

Only totals (a count and a sum) are stored and merged. The average is derived last, which avoids
averaging averages. Spark partially aggregates totals in each task before the shuffle, so a hot
symbol with a third of all ticks costs no more here than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import strict_json, times
from tickloom.functions.times import AVERAGE_WINDOW, DAY, HOUR, MINUTE, SECOND
from tickloom.functions.values import is_finite, is_positive, is_non_empty
from tickloom.operators.relational import (
    lookup_join,
    assign_overlapping_blocks,
    union_all,
)
from tickloom.operators.timeline import Timeline, first_after
from tickloom.schemas import ARRIVAL_ORDER

GRAINS = {"5s": AVERAGE_WINDOW, "1m": MINUTE, "1h": HOUR, "1d": DAY}


def totals(
    ticks: DataFrame,
    by: Sequence[str] = ("symbol",),
    every: int | None = AVERAGE_WINDOW,
    time: str = "arrival_ts",
) -> DataFrame:
    """Aggregate finite prices into ``n`` and ``price_sum`` per group and ``window_start``.

    With ``every=None`` the whole input is treated as one window. Empty windows produce no rows.
    """
    window_cols = (
        [times.window_start(time, every).alias("window_start")] if every else []
    )
    aggregates = [F.count("*").alias("n"), F.sum("price").alias("price_sum")]
    return (
        ticks.where(is_finite("price"))
        .groupBy(*by, *window_cols)
        .agg(*aggregates)
        .where(F.col("n") > 0)
    )


def mean() -> Column:
    """Derive the average from a row of totals, or null if its count is zero."""
    return F.try_divide("price_sum", "n").alias("average")


def to_message(time: Column | str, *, by_symbol: bool) -> Column:
    """Serialize a row's ``average`` as a JSON payload with ``time`` as its timestamp."""
    fields = [times.epoch_seconds(time).alias("timestamp"), F.col("average")]
    return strict_json.to_payload(
        F.struct(F.col("symbol"), *fields) if by_symbol else F.struct(*fields)
    )


def rollup_averages(ticks: DataFrame) -> DataFrame:
    """Compute totals and averages at every grain, per symbol and across all symbols.

    The ticks are scanned once into 5-second totals; only those are fanned out to the other grouping sets.
    """
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            times.window_start("window_start", duration).alias("window_start"),
            F.lit(all_symbols).alias("all_symbols"),
            (F.lit(None).cast("string") if all_symbols else F.col("symbol")).alias(
                "symbol"
            ),
        )
        for grain, duration in GRAINS.items()
        for all_symbols in (False, True)
    ]
    return (
        totals(ticks)
        .select(F.inline(F.array(*grouping_sets)), "n", "price_sum")
        .groupBy("grain", "window_start", "all_symbols", "symbol")
        .agg(*_sum_totals())
        .withColumn("average", mean())
    )


def fill_gaps(ticks: DataFrame, max_gap: int = 12) -> DataFrame:
    """Compute 5-second averages per symbol, forward-filling gaps of up to ``max_gap`` empty windows."""
    lookahead = (max_gap + 1) * AVERAGE_WINDOW
    windows = assign_overlapping_blocks(
        totals(ticks.where(is_non_empty("symbol"))),
        "window_start",
        DAY,
        after=lookahead,
    )
    next_start = F.lead("window_start").over(
        Window.partitionBy("symbol", "block").orderBy("window_start")
    )
    time_to_next = times.micros_between("window_start", next_start)
    last_offset = F.when(
        time_to_next <= lookahead, time_to_next - AVERAGE_WINDOW
    ).otherwise(0)
    is_filled = F.col("offset") > 0
    return (
        windows.withColumn("last_offset", last_offset)
        .where(~F.col("is_copy"))
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), "last_offset", F.lit(AVERAGE_WINDOW))),
        )
        .select(
            "symbol",
            times.add_micros("window_start", F.col("offset")).alias("window_start"),
            F.when(is_filled, 0).otherwise(F.col("n")).alias("n"),
            mean(),
            is_filled.alias("is_filled"),
        )
    )


def time_weighted(ticks: DataFrame, max_duration: int = 5 * SECOND) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and minute.

    A price stays in effect until the symbol's next tick, for at most ``max_duration`` microseconds.
    """
    prices = ticks.where(is_non_empty("symbol") & is_positive("price")).select(
        "symbol", *ARRIVAL_ORDER, "price"
    )
    timeline = Timeline.of(
        prices, ["symbol"], ARRIVAL_ORDER, may_drop_copies=True
    ).scan(next_ts=first_after("arrival_ts"))
    start = F.unix_micros("arrival_ts")
    end = F.col("end")
    minute = F.col("minute")
    minutes = F.sequence(
        times.floor_to(start, MINUTE), times.floor_to(end - 1, MINUTE), F.lit(MINUTE)
    )
    duration = F.least(end, minute + MINUTE) - F.greatest(start, minute)
    return (
        timeline.rows.withColumn(
            "end", F.least(F.unix_micros("next_ts"), start + max_duration)
        )
        .where(end > start)
        .withColumn("minute", F.explode(minutes))
        .groupBy("symbol", F.timestamp_micros(minute).alias("minute_start"))
        .agg(
            F.sum(duration).alias("held_us"),
            (F.sum(duration * F.col("price")) / F.sum(duration)).alias(
                "weighted_average"
            ),
        )
    )


def expand_to_sliding_windows(panes: DataFrame, duration: int) -> DataFrame:
    """Explode each 5-second pane into one row per sliding window of ``duration`` that contains it.

    Windows are identified by ``window_end``. Sliding over panes instead of ticks multiplies rows only
    after they have been aggregated.
    """
    window_ends = F.array(
        *(
            times.add_micros("window_end", offset)
            for offset in range(0, duration, AVERAGE_WINDOW)
        )
    )
    return panes.withColumn("window_end", F.explode(window_ends))


def join_market_totals(symbol_totals: DataFrame) -> DataFrame:
    """Join the totals of each non-empty symbol to the market-wide totals for the same window."""
    market = symbol_totals.groupBy("window_start").agg(*_sum_totals())
    market = market.select(
        "window_start", F.col("n").alias("market_n"), mean().alias("market_average")
    )
    share = (F.col("n") / F.col("market_n")).alias("share")
    joined = lookup_join(
        symbol_totals.where(is_non_empty("symbol")), market, ["window_start"]
    )
    return joined.select(
        "symbol", "window_start", "n", mean(), "market_n", "market_average", share
    )


def compare_feeds(quote_ticks: DataFrame, other_ticks: DataFrame) -> DataFrame:
    """Compare the tick counts and average prices of two feeds per symbol and minute, in one shuffle."""
    feeds = {"quote": quote_ticks, "tick": other_ticks}
    prices = union_all(
        *(
            ticks.where(is_non_empty("symbol") & is_positive("price")).select(
                "symbol",
                times.window_start("arrival_ts", MINUTE).alias("minute_start"),
                F.col("price").alias(feed),
            )
            for feed, ticks in feeds.items()
        )
    )
    measures = [
        m
        for feed in feeds
        for m in (
            F.count(feed).alias(f"{feed}_n"),
            F.avg(feed).alias(f"{feed}_average"),
        )
    ]
    return (
        prices.groupBy("symbol", "minute_start")
        .agg(*measures)
        .withColumn("price_ratio", F.col("quote_average") / F.col("tick_average"))
    )


def _sum_totals() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum")]
