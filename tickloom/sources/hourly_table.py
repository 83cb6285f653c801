"""A table of hourly average prices by trade time, maintained by daily incremental loads."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators import averages
from tickloom.sources.keyed_table import KeyedTable, merge_keep_latest

_KEY = ("symbol", "hour_start", "load_date")
_SCHEMA = (
    "symbol string, hour_start timestamp, load_date date, n bigint, price_sum double"
)


class HourlyAverages:
    """Partial aggregates keyed by symbol, trade hour and tick arrival date.

    A late tick contributes to an earlier hour without reading or rewriting that hour's existing rows.
    Loads are idempotent: reloading a date replaces its aggregates, so no tick is counted twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, _SCHEMA, merge_keep_latest(_KEY), "hour_start"
        )
        self.table.folder.create()

    def load(self, ticks: DataFrame, load_date: date) -> None:
        """Upsert hourly aggregates for the ticks that arrived on ``load_date`` (UTC)."""
        start = datetime.combine(load_date, time(), UTC)
        arrival_ts = F.col("arrival_ts")
        daily_ticks = ticks.where(
            (arrival_ts >= F.lit(start))
            & (arrival_ts < F.lit(start + timedelta(days=1)))
        )
        totals = averages.totals(
            daily_ticks.where(F.col("trade_time").isNotNull()),
            every=times.HOUR,
            time="trade_time",
        )
        updates = totals.withColumnRenamed("window_start", "hour_start").withColumn(
            "load_date", F.lit(load_date)
        )
        self.table.upsert(
            updates, f"{load_date:%Y%m%d}_{uuid.uuid4().hex}", merged=True
        )

    def load_all(self, ticks: DataFrame) -> None:
        """Run one load for each distinct arrival date, oldest first."""
        arrival_dates = ticks.select(times.utc_date("arrival_ts")).distinct().collect()
        for load_date in sorted(row[0] for row in arrival_dates):
            self.load(ticks, load_date)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("symbol", "hour_start")
            .agg(
                F.sum("n").alias("n"),
                F.sum("price_sum").alias("price_sum"),
                F.count("*").alias("loads"),
            )
            .select("symbol", "hour_start", "n", "price_sum", averages.mean(), "loads")
        )
