"""Operators on decoded ticks: deduplication, stale quotes, outliers, price jumps and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import MINUTE
from tickloom.functions.values import div, is_finite, is_positive, is_non_empty
from tickloom.operators.relational import lookup_join
from tickloom.operators.timeline import Timeline, last_before, sum_before
from tickloom.schemas import ARRIVAL_ORDER, OFFSET_COLUMNS
from tickloom.sources.scratch import materialize

# Trades are ordered by event time, then by arrival order.
TRADE_ORDER = ("trade_time", *ARRIVAL_ORDER)


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return the ticks that are valid for storage: those with a symbol, a finite price and a trade time."""
    return ticks.where(
        is_non_empty("symbol") & is_finite("price") & F.col("trade_time").isNotNull()
    )


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a symbol and a positive price, so that price ratios are well defined."""
    return ticks.where(is_non_empty("symbol") & is_positive("price"))


def latest_per_key(ticks: DataFrame) -> DataFrame:
    """Return the last tick to arrive for each symbol and trade time, with the number of ticks it overwrote."""
    version = F.struct(*ARRIVAL_ORDER, "price")
    return (
        filter_valid_trades(ticks)
        .distinct()
        .groupBy("symbol", "trade_time")
        .agg(
            F.max(version).alias("last"),
            F.min(version).alias("first"),
            F.count("*").alias("writes"),
        )
        .select(
            "symbol",
            "trade_time",
            "last.price",
            *(f"last.{name}" for name in ARRIVAL_ORDER),
            F.col("first.price").alias("first_price"),
            (F.col("writes") - 1).alias("overwritten"),
        )
    )


def find_stale_runs(ticks: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive ticks with the same price and trade time."""
    trade = F.struct("price", "trade_time")
    timeline = Timeline.of(
        filter_valid_trades(ticks), ["symbol"], ARRIVAL_ORDER, may_drop_copies=True
    ).mark_copies()
    is_repeat = trade.eqNullSafe(F.col("trade_before"))
    return (
        timeline.scan(trade_before=last_before(trade))
        .number_runs(~is_repeat)
        .rows.groupBy("symbol", "run_no")
        .agg(
            F.max(F.when(~is_repeat, F.col("source_partition"))).alias(
                "first_partition"
            ),
            F.max(F.when(~is_repeat, F.col("seq"))).alias("first_seq"),
            F.max("price").alias("price"),
            F.max("trade_time").alias("trade_time"),
            F.count_if(~F.col("is_copy")).alias("n_ticks"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("n_ticks") >= min_length)
        .drop("run_no")
    )


def find_outliers(
    ticks: DataFrame, low: float = 0.9, high: float = 1.1, min_ticks: int = 5
) -> DataFrame:
    """Find ticks whose price ratio to their symbol's exact median for that minute is outside [low, high].

    Minutes with fewer than ``min_ticks`` ticks are skipped. For an even count, the lower median is used.
    """
    keys = ["symbol", "minute"]
    minute = times.window_start("arrival_ts", MINUTE)
    rows = (
        filter_priced_ticks(ticks)
        .select(*OFFSET_COLUMNS, "symbol", "arrival_ts", "price")
        .withColumn("minute", minute)
    )
    # The median lies between the min and max, so a minute with a narrow price range has no outliers.
    min_price = F.min("price")
    max_price = F.max("price")
    spread = rows.groupBy(*keys).agg(
        ((max_price / min_price > high) | (min_price / max_price < low)).alias(
            "is_wide"
        )
    )
    # Deduplicate first: duplicate rows compress so well that the join would not detect them as skew.
    candidates = materialize(
        lookup_join(rows.distinct(), spread.where("is_wide"), keys, "left_semi")
    )

    ratio = F.col("price") / F.col("median_price")
    return (
        lookup_join(candidates, _lower_medians(candidates, keys, min_ticks), keys)
        .where((ratio > high) | (ratio < low))
        .select(
            *OFFSET_COLUMNS,
            "symbol",
            "arrival_ts",
            "price",
            "median_price",
            ratio.alias("price_ratio"),
        )
    )


def find_price_jumps(
    ticks: DataFrame, low: float = 0.95, high: float = 1.05
) -> DataFrame:
    """Find ticks whose price ratio to the symbol's previous tick is at most ``low`` or at least ``high``."""
    rows = filter_priced_ticks(ticks).select(
        *OFFSET_COLUMNS, "symbol", "arrival_ts", "price"
    )
    # A duplicate follows its original at the same price, so it does not trigger a second alert.
    timeline = Timeline.of(rows, ["symbol"], ARRIVAL_ORDER, may_drop_copies=True)
    ratio = F.col("price") / F.col("previous_price")
    return (
        timeline.scan(previous_price=last_before("price"))
        .rows.where((ratio >= high) | (ratio <= low))
        .select(*rows.columns, "previous_price", ratio.alias("price_ratio"))
    )


def realised_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared log returns between minute closes, per symbol and day."""
    closes = (
        filter_priced_ticks(ticks)
        .where(F.col("trade_time").isNotNull())
        .groupBy("symbol", times.window_start("trade_time", MINUTE).alias("minute"))
        .agg(F.max_by("price", F.struct(*TRADE_ORDER)).alias("close"))
        .withColumn("trade_date", times.utc_date("minute"))
    )
    # Window partitions are bounded: a day has at most 1,440 minute closes.
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("minute")
    log_return = F.col("move")
    return (
        closes.withColumn(
            "move", F.log(F.col("close") / F.lag("close").over(day_window))
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(log_return).alias("n_returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def sessionize(bursts: DataFrame, max_gap: int) -> DataFrame:
    """Merge each symbol's tick bursts into sessions, splitting on gaps longer than ``max_gap`` microseconds.

    Each burst has ``first_arrival``, ``last_arrival``, a tick count ``n``, and ``n_priced`` prices that
    sum to ``price_sum``. A symbol's bursts must not overlap.
    """
    timeline = Timeline.of(bursts, ["symbol"], ["first_arrival"]).scan(
        end_before=last_before("last_arrival")
    )
    is_new_session = F.coalesce(
        times.micros_between("end_before", "first_arrival") > max_gap, F.lit(True)
    )
    return (
        timeline.number_runs(is_new_session)
        .rows.groupBy("symbol", "run_no")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("n").alias("n"),
            F.try_divide(F.sum("price_sum"), F.sum("n_priced")).alias("average"),
        )
        .drop("run_no")
    )


def _lower_medians(rows: DataFrame, keys: list[str], min_ticks: int) -> DataFrame:
    """Compute exact lower medians from per-price counts, so no task has to hold all of a group's prices."""
    price_counts = rows.groupBy(*keys, "price").agg(F.count("*").alias("n"))
    ranked = Timeline.of(price_counts, keys, ["price"]).scan(below=sum_before("n")).rows
    group_sizes = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_ticks)
    )
    median_rank = div(F.col("size") + 1, 2)
    return (
        lookup_join(ranked, group_sizes, keys)
        .where(
            (F.col("below") < median_rank)
            & (median_rank <= F.col("below") + F.col("n"))
        )
        .select(*keys, F.col("price").alias("median_price"))
    )
