"""Queries that prepare chart data for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators import charts, watchlist
from tickloom.plans.workspace import Workspace
from tickloom.schemas import OFFSET_COLUMNS
from tickloom.sources.dataset import load, load_for_decoding
from tickloom.sources.folders import Folder


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel's averages as chart points, labelled with their UTC time of day."""
    return _load_points(spark, data_dir).withColumn(
        "label", times.format_time_of_day(F.col("x"))
    )


def watched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points whose symbol is on the watchlist."""
    points = _load_points(spark, data_dir)
    return watchlist.filter_watched(
        points, load(spark, data_dir, "watch_commands")
    ).select(points.columns)


def drop_removed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved series, excluding symbols that were removed from the watchlist."""
    saved_series = load(spark, data_dir, "saved_series")
    return watchlist.exclude_removed(
        saved_series, load(spark, data_dir, "watch_commands")
    ).select(saved_series.columns)


def symbol_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, paginated chart history of every watched symbol."""
    return charts.paginate_points(
        _load_points(spark, data_dir),
        watchlist.watched(load(spark, data_dir, "watch_commands")),
    )


def last_n_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest published averages, up to the number of points a chart displays."""
    points = charts.to_points(load_for_decoding(spark, data_dir, "average_messages"))
    return charts.get_latest_points(points).select(
        "symbol", "recency", *OFFSET_COLUMNS, "x", "y"
    )


def saved_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved series with the channel's points, write the result, and read it back."""
    refreshed = charts.refresh_series(
        load(spark, data_dir, "saved_series"), _load_points(spark, data_dir)
    )
    return (
        Folder(spark, Workspace(spark).folder)
        .write_once("saved_series", refreshed)
        .read(refreshed.schema)
    )


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum point per five-minute window."""
    return charts.downsample(_load_points(spark, data_dir))


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = charts.filter_by_channel(
        load_for_decoding(spark, data_dir, "channel_messages"), charts.AVERAGE_CHANNEL
    )
    return charts.to_points(messages).select("seq", "symbol", "x", "y")
