"""Build standing price alerts and find the tick that triggers each one.

A popular symbol has a very large number of both alerts and ticks, so joining them would explode the row
count. Instead, they are unioned and sorted by price. An alert's triggering tick is the earliest tick
beyond its level, which a single running-minimum scan finds for all alerts at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import is_finite, is_positive, is_non_empty
from tickloom.operators.relational import union_all
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.operators.timeline import Timeline, min_before
from tickloom.schemas import ARRIVAL_ORDER
from tickloom.sources.scratch import materialize

ABOVE, BELOW = "above", "below"
ALERT_KEY = ("series_id", "side")
ALERT_COLUMNS = (*ALERT_KEY, "dashboard_id", "symbol", "level")


def build_breakout_alerts(saved_series: DataFrame) -> DataFrame:
    """Build two alerts per saved chart series: one for prices above its maximum and one for prices below its minimum."""
    prices = F.filter(F.col("points.y"), is_positive)
    sides = [
        F.struct(F.lit(side).alias("side"), agg_fn(prices).alias("level"))
        for side, agg_fn in [(ABOVE, F.array_max), (BELOW, F.array_min)]
    ]
    return filter_valid_alerts(
        saved_series.select(
            "series_id", "dashboard_id", "symbol", F.inline(F.array(*sides))
        )
    )


def filter_valid_alerts(alerts: DataFrame) -> DataFrame:
    """Keep alerts with a non-empty symbol, a valid side and a finite level."""
    return alerts.where(
        is_non_empty("symbol") & F.col("side").isin(ABOVE, BELOW) & is_finite("level")
    ).select(*ALERT_COLUMNS)


def get_first_tick_per_price(ticks: DataFrame) -> DataFrame:
    """Return the first ``tick`` to arrive per symbol and price. Later ones can never be the first to cross a level."""
    tick = F.struct(*ARRIVAL_ORDER, "price")
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol", "price")
        .agg(F.min(tick).alias("tick"))
        .drop("price")
    )


def with_triggering_tick(alerts: DataFrame, first_ticks: DataFrame) -> DataFrame:
    """Add ``firing``: the earliest tick from :func:`get_first_tick_per_price` strictly beyond each alert's level."""

    def signed_price(price_col: str) -> Column:
        """Return a sort key that decreases as the price moves further in the alert's direction."""
        return (
            F.when(F.col("side") == ABOVE, -F.col(price_col))
            .otherwise(F.col(price_col))
            .alias("distance")
        )

    ticks_by_side = first_ticks.withColumn("side", F.explode(F.lit([ABOVE, BELOW])))
    alerts_and_ticks = union_all(
        alerts.select(
            *ALERT_COLUMNS, signed_price("level"), F.lit(False).alias("is_tick")
        ),
        ticks_by_side.select(
            "symbol",
            "side",
            "tick",
            signed_price("tick.price"),
            F.lit(True).alias("is_tick"),
        ),
    )
    # An alert sorts before ticks priced exactly at its level, so those ticks do not trigger it.
    timeline = Timeline.of(
        materialize(alerts_and_ticks),
        ["symbol", "side"],
        ["distance", "is_tick", "series_id"],
    )
    return (
        timeline.scan(firing=min_before("tick"))
        .rows.where(~F.col("is_tick"))
        .select(*ALERT_COLUMNS, "firing")
    )
