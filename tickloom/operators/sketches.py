"""Approximate aggregations using mergeable sketches. Each task keeps fixed-size state per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import DAY, HOUR
from tickloom.functions.values import is_finite, is_non_empty

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def price_quantiles(history: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return each symbol's exact price range and approximate 5th, 50th and 95th percentiles."""
    price = F.col("trade_price").cast("double")
    return (
        history.where(is_finite("trade_price"))
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("n"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
            *_approx_quantiles(
                price, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
            ),
        )
    )


def delay_percentiles(ticks: DataFrame, rank_error: float = 0.0004) -> DataFrame:
    """Return approximate percentiles of trade-to-arrival latency in microseconds, per arrival hour."""
    delay = times.micros_between("trade_time", "arrival_ts")
    return (
        ticks.where(F.col("trade_time").isNotNull())
        .groupBy(_arrival_hour())
        .agg(
            F.count("*").alias("n"),
            F.min(delay).alias("min_us"),
            F.max(delay).alias("max_us"),
            *_approx_quantiles(
                delay, {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}, rank_error
            ),
        )
    )


def distinct_counts(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols and tick-table keys per hour, per day and overall.

    Sketches are built once at hourly grain, then merged for the coarser grains.
    """
    hourly_sketches = (
        ticks.where(is_non_empty("symbol") & F.col("trade_time").isNotNull())
        .groupBy(_arrival_hour())
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "trade_time"), _HLL_BITS).alias(
                "tick_keys"
            ),
        )
    )
    period_starts = {
        "hour": F.col("hour_start"),
        "day": times.window_start("hour_start", DAY),
        "all": F.lit(None),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), start.cast("timestamp").alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("symbols", "tick_keys")
    ]
    return (
        hourly_sketches.select(F.inline(F.array(*periods)), "n", "symbols", "tick_keys")
        .groupBy("grain", "period_start")
        .agg(F.sum("n").alias("n"), *estimates)
    )


def find_heavy_hitters(ticks: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return all symbols with at least ``min_fraction`` of an hour's ticks, and none with less than half that.

    A frequent-items sketch with m counters has an error of at most about 4/m of the total. The sketch is
    sized to make that a tenth of ``min_fraction``, and the cutoff is set halfway between the two bounds.
    """
    num_counters = round(40 / min_fraction)
    top_k = round(2 / min_fraction)
    hourly_top_k = (
        ticks.where(is_non_empty("symbol"))
        .groupBy(_arrival_hour())
        .agg(
            F.count("*").alias("hour_total"),
            F.expr(f"approx_top_k(symbol, {top_k}, {num_counters})").alias("top"),
        )
    )
    return (
        hourly_top_k.select("hour_start", "hour_total", F.inline("top"))
        .where(F.col("count") >= 0.75 * min_fraction * F.col("hour_total"))
        .select(
            "hour_start",
            F.col("item").alias("symbol"),
            "hour_total",
            F.col("count").alias("estimated_n"),
        )
    )


def _arrival_hour() -> Column:
    return times.window_start("arrival_ts", HOUR).alias("hour_start")


def _approx_quantiles(
    value: Column, levels: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return named quantile columns from a single sketch, with relative rank error at most ``rank_error``."""
    estimates = F.percentile_approx(value, list(levels.values()), round(1 / rank_error))
    return [estimates[i].alias(name) for i, name in enumerate(levels)]
