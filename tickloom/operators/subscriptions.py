"""Operators that match ticks to their symbol's subscription intervals.

A range join on symbol would compare every tick of a high-volume symbol with every one of its
subscriptions. Instead, subscription starts and ends are unioned into the symbol's timeline as
boundary rows, and a single sorted pass matches them to the ticks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import HOUR, SECOND
from tickloom.functions.values import div, is_positive, is_non_empty
from tickloom.operators.relational import repeat_rows, union_all
from tickloom.operators.timeline import Timeline, last_before, sum_before
from tickloom.schemas import OFFSET_COLUMNS
from tickloom.sources.scratch import materialize

# Sentinel later than any real timestamp, in epoch microseconds.
_MAX_MICROS = (1 << 63) - 1
# Branching factor of the segment tree: each level merges this many summaries from the level below.
_FAN_OUT = 32


def filter_within_subscriptions(
    rows: DataFrame, subscriptions: DataFrame, time: str = "arrival_ts"
) -> DataFrame:
    """Return the rows whose ``time`` falls within any subscription for their symbol (a range semi-join)."""
    boundaries = materialize(_subscription_boundaries(subscriptions))
    events = union_all(
        boundaries.select(
            "symbol",
            F.timestamp_micros("at").alias(time),
            "is_end",
            F.lit(False).alias("is_row"),
        ),
        rows.where(is_non_empty("symbol")).withColumns(
            {"is_row": F.lit(True), "digest": F.xxhash64(*rows.columns)}
        ),
    )
    # Boundaries sort before rows with the same timestamp, making intervals start-inclusive and
    # end-exclusive. The digest lets many rows that share a timestamp be split across slices.
    order = [time, "is_row", "digest"]
    delta = F.when(F.col("is_end"), -1).when(~F.col("is_end"), 1)

    def filter_subscribed(timeline: Timeline, change: Column) -> DataFrame:
        # Rows with the same timestamp get the same result, so after slicing the digest need not be shuffled or sorted.
        timeline = replace(timeline, order=[time, "is_row"]).scan(
            values_in=~F.col("is_row"), open_periods=sum_before(change)
        )
        return timeline.rows.where(F.col("is_row") & (F.col("open_periods") > 0))

    timeline = Timeline.of(events, ["symbol"], order)
    if not timeline.is_piled_up:
        return filter_subscribed(timeline, delta).select(rows.columns)
    # Handle skew from duplicates: collapse identical rows into one with a count, then expand after the scan.
    deduped = materialize(
        events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    )
    matched = filter_subscribed(
        Timeline.of(deduped, ["symbol"], order), delta * F.col("copies")
    )
    return repeat_rows(matched, "copies").select(rows.columns)


def compute_returns(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the last known price as of each subscription's start and end, and the exit-to-entry ratio.

    An open subscription uses its symbol's latest price as the exit price.
    """
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_MICROS))
    boundaries = materialize(subscriptions).select(
        "symbol",
        F.col("open_seq").alias("seq"),
        F.col("close_seq").isNull().alias("is_open"),
        F.lit(True).alias("is_edge"),
        F.inline(_boundary_array(F.unix_micros("valid_from"), end)),
    )
    prices = ticks.where(is_non_empty("symbol") & is_positive("price")).select(
        "symbol",
        F.unix_micros("arrival_ts").alias("at"),
        F.lit(False).alias("is_edge"),
        *OFFSET_COLUMNS,
        "price",
    )
    timeline = Timeline.of(
        union_all(boundaries, prices),
        ["symbol"],
        ["at", "is_edge", *OFFSET_COLUMNS],
        may_drop_copies=True,
    )
    known_price = F.col("known_price")
    return (
        timeline.scan(known_price=last_before("price"))
        .rows.where("is_edge")
        .groupBy("symbol", F.col("seq").alias("open_seq"), "is_open")
        .agg(
            F.max(F.when(~F.col("is_end"), known_price)).alias("entry_price"),
            F.max(F.when(F.col("is_end"), known_price)).alias("exit_price"),
        )
        .withColumn("price_ratio", F.col("exit_price") / F.col("entry_price"))
    )


def compute_coverage(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each subscription's tick count, number of distinct seconds with a tick, and longest gap.

    An open subscription ends one second after the feed's last tick. Subscription boundaries split
    each symbol's timeline into segments. Each segment is summarised once, and each subscription
    aggregates the segments between its start and end.
    """
    feed_end = ticks.agg(F.max(F.unix_micros("arrival_ts")) + SECOND).scalar()
    start = F.unix_micros("valid_from")
    end = F.greatest(start, F.coalesce(F.unix_micros("valid_to"), feed_end))
    intervals = materialize(
        subscriptions.select(
            "symbol", "open_seq", start.alias("start"), end.alias("end")
        )
    )

    segments = materialize(_summarise_segments(ticks, intervals))
    spans = materialize(
        segments.where(F.col("open_seq").isNotNull())
        .groupBy("symbol", "open_seq")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
    )
    tick_stats = _merge_segments(
        _get_covering_segments(segments.where(F.col("n") > 0), spans), ["open_seq"]
    )

    duration = F.col("end") - F.col("start")
    longest_gap = F.greatest(
        F.col("first") - F.col("start"), F.col("gap"), F.col("end") - F.col("last")
    )
    return intervals.join(tick_stats, "open_seq", "left").select(
        "symbol",
        "open_seq",
        duration.alias("duration_us"),
        F.coalesce("n", F.lit(0)).alias("n_ticks"),
        F.coalesce("seconds", F.lit(0)).alias("covered_seconds"),
        F.coalesce(longest_gap, duration).alias("longest_silence_us"),
    )


def polling_load(subscriptions: DataFrame, period: int = HOUR) -> DataFrame:
    """Return the mean number of subscribed symbols per period and the number of calls needed to poll them.

    Periods run from the earliest subscription boundary to the latest. Subscriptions are never exploded
    into one row per period: each boundary applies a prorated delta to its own period and a full delta
    to all later ones.
    """
    event_time = F.col("at")
    delta = F.when(F.col("is_end"), -1).otherwise(1)
    start = times.floor_to(event_time, period)
    changes = (
        _subscription_boundaries(subscriptions)
        .groupBy(start.alias("start"))
        .agg(
            F.sum(delta).alias("net"),
            F.sum(delta * (start + period - event_time) / SECOND).alias(
                "partial_seconds"
            ),
        )
    )
    # At most one row per period remains, so a single-partition window is safe.
    period_window = Window.orderBy("start")
    fill_until = F.coalesce(
        F.lead("start").over(period_window) - period, F.col("start")
    )
    prorated_seconds = (F.col("watched") - F.col("net")) * (period / SECOND) + F.col(
        "partial_seconds"
    )
    calls = F.when(F.col("at") == F.col("start"), prorated_seconds).otherwise(
        F.col("watched") * (period / SECOND)
    )
    return (
        changes.withColumns(
            {"watched": F.sum("net").over(period_window), "last_quiet": fill_until}
        )
        .withColumn("at", F.explode(F.sequence("start", "last_quiet", F.lit(period))))
        .select(
            F.timestamp_micros("at").alias("period_start"),
            (calls / (period / SECOND)).alias("mean_symbols"),
            calls.alias("calls"),
        )
    )


def _subscription_boundaries(subscriptions: DataFrame) -> DataFrame:
    """Return the start and end boundaries of non-empty subscriptions, in epoch microseconds."""
    intervals = subscriptions.where(
        F.coalesce(F.col("valid_to") > F.col("valid_from"), F.lit(True))
    )
    boundaries = intervals.select(
        "symbol",
        F.inline(
            _boundary_array(F.unix_micros("valid_from"), F.unix_micros("valid_to"))
        ),
    )
    return boundaries.where(F.col("at").isNotNull())


def _boundary_array(start: Column, end: Column) -> Column:
    return F.array(
        F.struct(start.alias("at"), F.lit(False).alias("is_end")),
        F.struct(end.alias("at"), F.lit(True).alias("is_end")),
    )


def _same_second_flag(earlier: Column, later: Column) -> Column:
    return (times.floor_to(earlier, SECOND) == times.floor_to(later, SECOND)).cast(
        "bigint"
    )


def _summarise_segments(ticks: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate the ticks between consecutive boundaries. ``place`` is the segment index within a symbol."""
    boundaries = intervals.where(F.col("end") > F.col("start")).select(
        "symbol",
        F.col("open_seq").alias("seq"),
        F.inline(_boundary_array(F.col("start"), F.col("end"))),
    )
    arrivals = ticks.where(is_non_empty("symbol")).select(
        "symbol", F.unix_micros("arrival_ts").alias("at"), *OFFSET_COLUMNS
    )
    events = union_all(
        boundaries.drop("is_end").withColumn("is_tick", F.lit(False)),
        arrivals.withColumn("is_tick", F.lit(True)),
    )
    is_tick = F.col("is_tick")
    event_time = F.col("at")
    timeline = Timeline.of(
        events, ["symbol"], ["at", "is_tick", *OFFSET_COLUMNS], may_drop_copies=True
    ).mark_copies()
    rows = timeline.number_runs(
        ~is_tick, before=last_before(F.struct(event_time, is_tick))
    ).rows.where(~F.col("is_copy"))
    tick_time = F.when(is_tick, event_time)
    prev_tick_time = F.when(is_tick & F.col("before.is_tick"), F.col("before.at"))
    return rows.groupBy("symbol", F.col("run_no").alias("place")).agg(
        F.max(F.when(~is_tick, F.col("seq"))).alias("open_seq"),
        F.count(tick_time).alias("n"),
        F.min(tick_time).alias("first"),
        F.max(tick_time).alias("last"),
        (
            F.count(tick_time)
            - F.count_if(_same_second_flag(prev_tick_time, event_time) == 1)
        ).alias("seconds"),
        F.max(event_time - prev_tick_time).alias("gap"),
    )


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group of adjacent segments into one summary. A group has at most a few dozen segments."""
    first_tick_time = F.col("first")
    prev_tick_time = F.lag("last").over(
        Window.partitionBy(*keys).orderBy(first_tick_time)
    )
    return (
        segments.withColumn("before", prev_tick_time)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.min(first_tick_time).alias("first"),
            F.max("last").alias("last"),
            F.sum(
                F.col("seconds")
                - F.coalesce(
                    _same_second_flag(F.col("before"), first_tick_time), F.lit(0)
                )
            ).alias("seconds"),
            F.max(F.greatest("gap", first_tick_time - F.col("before"))).alias("gap"),
        )
    )


def _get_covering_segments(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the summaries that cover each span's segment index range [``low``, ``high``).

    When subscriptions overlap, one span can contain many segments. As in a segment tree query, it uses
    merged summaries from coarser levels and individual segments only at its ends, so the number of rows
    per span stays logarithmic.
    """
    max_width = spans.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 0
    low, high = F.col("low"), F.col("high")
    coarse_low = div(low + _FAN_OUT - 1, _FAN_OUT)
    coarse_high = div(high, _FAN_OUT)
    summaries, parts = segments.drop("open_seq"), []

    def append_summaries(indices: Column) -> None:
        span_indices = spans.select(
            "symbol", "open_seq", F.explode(indices).alias("place")
        )
        parts.append(span_indices.join(summaries, ["symbol", "place"]))

    while max_width > 2 * _FAN_OUT:
        unaligned_indices = F.concat(
            _range(low, coarse_low * _FAN_OUT), _range(coarse_high * _FAN_OUT, high)
        )
        append_summaries(
            F.when(coarse_low < coarse_high, unaligned_indices).otherwise(
                _range(low, high)
            )
        )
        spans = spans.where(coarse_low < coarse_high).withColumns(
            {"low": coarse_low, "high": coarse_high}
        )
        summaries = _merge_segments(
            summaries.withColumn("place", div("place", _FAN_OUT)), ["symbol", "place"]
        )
        max_width //= _FAN_OUT
    append_summaries(_range(low, high))
    return union_all(*parts)


def _range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
