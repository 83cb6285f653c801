"""Streaming job that evaluates price alerts against a tick stream."""

from __future__ import annotations

import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators import alerts
from tickloom.operators.relational import lookup_join
from tickloom.sources.keyed_table import KeyedTable, merge_by_aggregation
from tickloom.sources.scratch import materialize
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings

_ALERT_TRIGGER_TYPE = "struct<arrival_ts: timestamp, source_partition: bigint, seq: bigint, price: double>"


class PriceAlertJob(BatchJob):
    """Maintains a table of alerts, each with the first tick whose price crossed the alert's level.

    Ticks are ordered by arrival, so a late tick can replace a trigger with an earlier one. Each alert keeps
    the earliest trigger found in any batch; the tick history is not stored. On startup, new ``alert_rules``
    are inserted and evaluated against subsequent ticks. Existing alerts keep their level and trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        alert_rules: DataFrame,
        source: Topic,
        path: str,
        settings: JobSettings,
    ):
        super().__init__(spark, settings)
        self.standing = alert_rules
        self.source = source
        merge_earliest = merge_by_aggregation(alerts.ALERT_COLUMNS, firing=F.min)
        self.table = KeyedTable(
            spark,
            path,
            f"{schemas.ALERT_SCHEMA}, firing {_ALERT_TRIGGER_TYPE}",
            merge_earliest,
        )

    def open(self, resources: ExitStack) -> None:
        super().open(resources)
        resources.enter_context(self.table.as_only_writer())
        new_alerts = alerts.filter_valid_alerts(self.standing).join(
            self._all_versions(), list(alerts.ALERT_KEY), "left_anti"
        )
        if not new_alerts.isEmpty():
            self.table.upsert(
                new_alerts.withColumn("firing", F.lit(None).cast(_ALERT_TRIGGER_TYPE)),
                uuid.uuid4().hex,
            )

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark)

    def process(self, batch: DataFrame, label: str) -> None:
        first_ticks = materialize(alerts.get_first_tick_per_price(batch))
        candidate_alerts = materialize(self._in_reach(first_ticks))
        if not candidate_alerts.isEmpty():
            self.table.upsert(
                alerts.with_triggering_tick(candidate_alerts, first_ticks),
                label,
                merged=True,
            )

    def read(self) -> DataFrame:
        """Return all alerts with the arrival time, offset and price of the triggering tick (null until triggered)."""
        return self.table.read().select(*alerts.ALERT_COLUMNS, "firing.*")

    def _all_versions(self) -> DataFrame:
        return self.table.read_unmerged(self.table.parts())

    def _in_reach(self, first_ticks: DataFrame) -> DataFrame:
        """Return alerts whose level the batch crosses, unless triggered before its first tick for their symbol."""
        price, level = F.col("tick.price"), F.col("level")
        price_ranges = first_ticks.groupBy("symbol").agg(
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.min("tick").alias("earliest"),
        )
        is_crossed = F.when(
            F.col("side") == alerts.ABOVE, level < F.col("high")
        ).otherwise(level > F.col("low"))
        is_open = F.col("firing").isNull() | (F.col("firing") > F.col("earliest"))
        crossed_alerts = lookup_join(
            self._all_versions(), price_ranges, ["symbol"]
        ).where(is_crossed)
        return (
            crossed_alerts.groupBy(*alerts.ALERT_COLUMNS)
            .agg(F.bool_and(is_open).alias("is_open"))
            .where("is_open")
        )
