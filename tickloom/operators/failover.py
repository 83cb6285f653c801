"""Identify the backup feed ticks that arrive during a gap in the primary feed.

Logically this is an anti join on symbol and a time range, but a range join would compare every backup
tick of a symbol with all of its primary ticks. Instead, time is bucketed into slots as long as the range.
A primary tick covers the rest of its own slot and the start of the next, so the uncovered part of a slot
is a single interval. That allows an equi-join with one row per symbol and slot on the right side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.relational import lookup_join
from tickloom.operators.timeline import Timeline, first_after, last_before
from tickloom.schemas import ARRIVAL_ORDER

PRIMARY, BACKUP = "primary", "backup"

# A symbol's primary feed is considered stale once its last tick is older than this.
FAILOVER_TIMEOUT = 5 * times.SECOND

COVERAGE_KEY = ("symbol", "slot")
# A slot is covered up to and including ``until``, and again from ``since`` onward. Either may be null.
COVERAGE_SCHEMA = "symbol string, slot timestamp, until timestamp, since timestamp"


def compute_coverage(primary: DataFrame, timeout: int = FAILOVER_TIMEOUT) -> DataFrame:
    """Compute the time covered by primary ticks, per symbol and slot.

    Coverage rows are merged by taking the latest ``until`` and the earliest ``since``.
    """
    arrival_ts = F.col("arrival_ts")
    null_ts = F.lit(None).cast("timestamp")

    def make_coverage(slot: Column, until: Column, since: Column) -> Column:
        return F.struct(slot.alias("slot"), until.alias("until"), since.alias("since"))

    current_slot = make_coverage(
        times.window_start(arrival_ts, timeout), null_ts, arrival_ts
    )
    next_slot = make_coverage(
        times.window_end(arrival_ts, timeout),
        times.add_micros(arrival_ts, timeout),
        null_ts,
    )
    return (
        primary.select("symbol", F.inline(F.array(current_slot, next_slot)))
        .groupBy(*COVERAGE_KEY)
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )


def flag_covered(
    backup: DataFrame, coverage: DataFrame, timeout: int = FAILOVER_TIMEOUT
) -> DataFrame:
    """Add ``is_covered``: whether a primary tick for the symbol arrived in [arrival - ``timeout``, arrival]."""
    arrival_ts = F.col("arrival_ts")
    with_slot = backup.withColumn("slot", times.window_start(arrival_ts, timeout))
    is_covered = F.coalesce(
        (arrival_ts <= F.col("until")) | (arrival_ts >= F.col("since")), F.lit(False)
    )
    joined = lookup_join(
        with_slot,
        coverage.select(*COVERAGE_KEY, "until", "since"),
        COVERAGE_KEY,
        "left",
    )
    return joined.select(*backup.columns, is_covered.alias("is_covered"))


def periods(merged_log: DataFrame) -> DataFrame:
    """Summarize each run of consecutive backup ticks per symbol, with the primary ticks before and after it.

    ``lost_at`` and ``lost_price`` come from the last primary tick before the run, and are null if there was
    none. ``resumed_at`` and ``resumed_price`` come from the first one after it, and are null while the symbol
    is still on the backup feed. Compared with the run's first and last price, they show the price jump at
    failover and failback.
    """
    tick = F.struct(*ARRIVAL_ORDER, "price")
    primary_tick = F.when(F.col("feed") == PRIMARY, tick)
    # A primary tick covers its own timestamp, so ticks from the two feeds never tie in the log.
    timeline = Timeline.of(merged_log, ["symbol"], ARRIVAL_ORDER).scan(
        lost=last_before(primary_tick), resumed=first_after(primary_tick)
    )
    return (
        timeline.rows.where(F.col("feed") == BACKUP)
        .groupBy("symbol", "lost", "resumed")
        .agg(
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
            F.count("*").alias("n_ticks"),
        )
        .select(
            "symbol",
            F.col("first.arrival_ts").alias("first_arrival"),
            F.col("last.arrival_ts").alias("last_arrival"),
            "n_ticks",
            F.col("first.price").alias("first_price"),
            F.col("last.price").alias("last_price"),
            F.col("lost.arrival_ts").alias("lost_at"),
            F.col("lost.price").alias("lost_price"),
            F.col("resumed.arrival_ts").alias("resumed_at"),
            F.col("resumed.price").alias("resumed_price"),
        )
    )
