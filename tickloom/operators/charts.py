"""From published averages to the point series that dashboards draw."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import strict_json
from tickloom.functions.values import div, is_finite
from tickloom.operators.relational import (
    evaluate_once,
    lookup_join,
    top_n_per_key,
    union_all,
)
from tickloom.operators.timeline import Timeline, count_before
from tickloom.schemas import ARRIVAL_ORDER, POINTS_TYPE
from tickloom.sources.scratch import materialize

# A chart shows this many points per symbol.
CHART_POINTS = 100
# The channel on which averages are relayed to dashboards.
AVERAGE_CHANNEL = "average-price"


def filter_by_channel(messages: DataFrame, channel: str) -> DataFrame:
    return messages.where(F.col("channel") == channel).drop("channel")


def to_points(messages: DataFrame) -> DataFrame:
    """Replace each valid average's payload by ``symbol``, ``x`` (its time) and ``y`` (its price).

    A valid average is a strict JSON object with finite numbers in ``timestamp`` and ``average``.
    Other messages are dropped. Market-wide averages have a null symbol.
    """
    text, average = F.col("_text"), F.col("_average")
    parsed = evaluate_once(
        messages.withColumn("_text", strict_json.decode_utf8("payload")),
        "_average",
        strict_json.parse_json_object(
            text, "symbol string, timestamp double, average double"
        ),
    )
    is_valid = (
        strict_json.is_parsed(average)
        & is_finite(average["timestamp"])
        & is_finite(average["average"])
    )
    return strict_json.with_raw_fields(
        parsed.where(is_valid), text, average, {"symbol": "symbol"}
    ).select(
        *(name for name in messages.columns if name != "payload"),
        "symbol",
        average["timestamp"].alias("x"),
        average["average"].alias("y"),
    )


def get_corrected_points(messages: DataFrame) -> DataFrame:
    """``symbol``, ``x`` and ``y`` of an average topic, where a correction replaces what it corrects."""
    return (
        to_points(messages)
        .groupBy("symbol", "x")
        .agg(F.max_by("y", F.struct(*ARRIVAL_ORDER)).alias("y"))
    )


def get_latest_points(points: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Each symbol's last ``n`` points to arrive; ``recency`` is 1 for the very last."""
    return top_n_per_key(
        points, ["symbol"], [F.desc(name) for name in ARRIVAL_ORDER], n, "recency"
    )


def paginate_points(
    points: DataFrame, symbols: DataFrame, size: int = CHART_POINTS
) -> DataFrame:
    """The whole history of each of ``symbols`` by rising ``seq``, in pages of ``size`` points.

    A symbol without points gets one empty page.
    """
    charted = materialize(
        lookup_join(points, symbols, ["symbol"], "left_semi").select(
            "symbol", "seq", "x", "y"
        )
    )
    numbered = Timeline.of(charted, ["symbol"], ["seq"]).scan(place=count_before()).rows
    first_pages = symbols.select("symbol", F.lit(0).cast("bigint").alias("page_no"))
    return (
        union_all(numbered.withColumn("page_no", div("place", size)), first_pages)
        .groupBy("symbol", "page_no")
        .agg(_collect_series("seq").alias("points"))
        .select("symbol", "page_no", F.size("points").alias("n_points"), "points")
    )


def latest_series(points: DataFrame, order: str, n: int = CHART_POINTS) -> DataFrame:
    """Each symbol's last ``n`` points by the column ``order``, as one array in that order."""
    kept = top_n_per_key(points, ["symbol"], [F.desc(order)], n, "recency")
    return kept.groupBy("symbol").agg(_collect_series(order).alias("points"))


def points_or_empty(points: Column | str) -> Column:
    return F.coalesce(points, F.array().cast(POINTS_TYPE))


def refresh_series(
    saved: DataFrame, points: DataFrame, n: int = CHART_POINTS
) -> DataFrame:
    """Append each symbol's new points to all its saved series, and keep the last ``n`` of each."""
    new = latest_series(
        points.where(F.col("symbol").isNotNull()), "seq", n
    ).withColumnRenamed("points", "new")
    joined = F.concat(points_or_empty("points"), points_or_empty("new"))
    return (
        lookup_join(saved, new, ["symbol"], "left")
        .withColumn(
            "points", F.slice(joined, F.greatest(F.size(joined) - n + 1, F.lit(1)), n)
        )
        .select(
            "series_id",
            "dashboard_id",
            "symbol",
            F.size("points").alias("n_points"),
            F.size(points_or_empty("new")).alias("n_new"),
            "points",
        )
    )


def downsample(points: DataFrame, seconds: int = 300) -> DataFrame:
    """Keep the first, last, lowest and highest point of each symbol and bucket of ``seconds``.

    Those four are what a line chart shows of a bucket one pixel wide. Ties go to the lowest seq.
    """
    x, y = F.col("x"), F.col("y")
    rest = x % seconds
    bucket = x - rest - F.when(rest < 0, seconds).otherwise(0)
    extremes = [
        F.min(F.struct(key.alias("key"), "seq", "x", "y")).dropFields("key")
        for key in (x, -x, y, -y)
    ]
    return (
        points.groupBy("symbol", bucket.alias("bucket_start"))
        .agg(
            F.array_distinct(F.array(*extremes)).alias("chosen"),
            F.count("*").alias("bucket_points"),
        )
        .select(F.inline("chosen"), "symbol", "bucket_start", "bucket_points")
        .select("seq", "symbol", "bucket_start", "x", "y", "bucket_points")
    )


def filter_chart_candidates(
    points: DataFrame, n: int = CHART_POINTS, *, one_per_place: bool = False
) -> DataFrame:
    """Drop the points that cannot be charted, whenever their symbol turns out to be watched from.

    A chart shows the ``n`` points with the highest ``place`` among those whose time ``at`` is not
    before the symbol was added. If ``n`` others beat a point in both, it will never be shown. Those
    are sought among twice as many, so that a few points placed far in the future spoil nothing.

    With ``one_per_place``, the points of a place count as one, with their latest ``at``. If any of them
    stays, so does the latest, and the caller can settle which one stands among the points that are left.
    """
    rivals = (
        points.groupBy("symbol", "place").agg(F.max("at").alias("at"))
        if one_per_place
        else points
    )
    nth_latest = F.get(F.sort_array(F.collect_list("at"), asc=False), n - 1)
    # Once written, the floors have a known size. If that is small, the points are not shuffled to meet them.
    floors = materialize(
        top_n_per_key(rivals, ["symbol"], [F.desc("place")], 2 * n, "recency")
        .groupBy("symbol")
        .agg(F.min("place").alias("lowest_place"), nth_latest.alias("earliest_at"))
    )
    may_show = (F.col("place") >= F.col("lowest_place")) | (
        F.col("at") > F.col("earliest_at")
    )
    return (
        lookup_join(points, floors, ["symbol"]).where(may_show).select(points.columns)
    )


def build_watched_series(
    points: DataFrame,
    symbols: DataFrame,
    n: int,
    standing: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The chart of each of ``symbols`` from its ``watched_since`` on; empty where that is null.

    ``standing`` drops from the points in question those that others replace.
    """
    shown = standing(
        lookup_join(points, symbols, ["symbol"]).where(
            F.col("at") >= F.col("watched_since")
        )
    )
    return symbols.join(latest_series(shown, "place", n), "symbol", "left").withColumn(
        "points", points_or_empty("points")
    )


def _collect_series(order: str) -> Column:
    point = F.when(F.col(order).isNotNull(), F.struct(order, "x", "y"))
    return F.transform(
        F.sort_array(F.collect_list(point)),
        lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")),
    )
