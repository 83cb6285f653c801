"""Streaming job that merges two feeds into one tick log, failing over to the backup during gaps in the primary."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import times
from tickloom.functions.values import is_finite, is_non_empty
from tickloom.operators import failover, quotes
from tickloom.operators.failover import BACKUP, PRIMARY
from tickloom.operators.relational import union_all
from tickloom.session import defaults
from tickloom.sources.keyed_table import (
    REVISION,
    Commit,
    KeyedTable,
    merge_by_aggregation,
)
from tickloom.sources.quote_loads import screened
from tickloom.sources.spans import TimeRanges
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings
from tickloom.streaming.outbox import build_timestamped_payload

_TICK_COLUMNS = ("feed", *schemas.OFFSET_COLUMNS, "arrival_ts", *quotes.TICK_FIELDS)
_LOG_SCHEMA = f"feed string, {schemas.TICK_SCHEMA}, withdrawn boolean"

# Target partition size for file scans and shuffles. By default, Spark splits files evenly across cores into
# partitions of up to 128 MB, and each partition is cached as one block of about three times that size.
MAX_PARTITION_BYTES = "16m"


class FailoverJob(BatchJob):
    """Logs every valid primary quote, plus the backup ticks that no primary quote covers.

    A quote covers a backup tick for the same symbol if it precedes the tick within the ``patience`` timeout.
    Neither feed blocks the other. A backup tick is logged immediately unless it is already covered, and a
    late quote retracts the backup ticks that it covers. The log is therefore always correct for the input
    read so far, regardless of order. Coverage only grows, so a tick that is covered on arrival can be
    dropped, and retractions are final.

    Each batch reads only the time ranges that its ticks can affect, and a larger file backlog produces
    more tasks rather than larger ones. Redelivered ticks are deduplicated, and quotes without a valid price
    are quarantined.

    If ``target`` is set, every insert and retraction is also published there once, as a change feed for
    downstream consumers. A retraction repeats the original tick with ``withdrawn`` set.
    """

    query_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": MAX_PARTITION_BYTES
    }

    def __init__(
        self,
        spark: SparkSession,
        primary: Topic,
        backup: Topic,
        path: str,
        settings: JobSettings,
        patience: int = failover.FAILOVER_TIMEOUT,
        target: Topic | None = None,
    ):
        super().__init__(spark, settings)
        self.primary = primary
        self.backup = backup
        self.patience = patience
        self.target = target
        self.quarantine = self.side_output("quarantine")
        merge_coverage = merge_by_aggregation(
            failover.COVERAGE_KEY, until=F.max, since=F.min
        )
        self.cover = self.state_table(
            "cover", failover.COVERAGE_SCHEMA, merge_coverage, "slot"
        )
        self.log = KeyedTable(
            spark,
            path,
            _LOG_SCHEMA,
            merge_by_aggregation(_TICK_COLUMNS, withdrawn=F.max),
            "arrival_ts",
        )

    def open(self, resources: ExitStack) -> None:
        super().open(resources)
        # A file source partitions each batch using the config of the session that created it, not the query's copy.
        resources.enter_context(
            defaults(
                self.spark, {"spark.sql.files.maxPartitionBytes": MAX_PARTITION_BYTES}
            )
        )

    def stream(self) -> DataFrame:
        messages = self.primary.stream(self.spark).withColumn("feed", F.lit(PRIMARY))
        ticks = self.backup.stream(self.spark).where(
            is_non_empty("symbol") & is_finite("price")
        )
        # Nest the fields in a struct to avoid name collisions with the columns decoded from the quotes.
        ticks = ticks.select(
            *schemas.ARRIVAL_ORDER, F.struct(*quotes.TICK_FIELDS).alias("tick")
        )
        return union_all(messages, ticks.withColumn("feed", F.lit(BACKUP)))

    def process(self, batch: DataFrame, label: str) -> None:
        is_backup = F.col("feed") == BACKUP
        tick = F.col("tick")
        fields = [
            F.when(is_backup, tick[name]).otherwise(F.col(name)).alias(name)
            for name in quotes.TICK_FIELDS
        ]
        # Cache both feeds only after decoding, because a raw payload is several times the size of its tick.
        with screened(
            batch, self.quarantine, label, ["feed", *fields], exempt=is_backup
        ) as validated_quotes:
            ticks = quotes.get_accepted_ticks(validated_quotes).select(*_TICK_COLUMNS)
            primary_ticks = ticks.where(~is_backup & is_non_empty("symbol"))
            coverage_commit = self.cover.upsert(
                failover.compute_coverage(primary_ticks, self.patience),
                label,
                merged=True,
            )
            changes = union_all(
                primary_ticks, self._needed(ticks.where(is_backup))
            ).withColumn("withdrawn", F.lit(False))
            # An empty log has nothing to retract, so skip rereading the new coverage.
            if self.log.parts():
                retracted_ticks = self._overruled(self.cover.rows_of(coverage_commit))
                changes = union_all(
                    changes, retracted_ticks.withColumn("withdrawn", F.lit(True))
                )
            log_commit = self.log.upsert(changes, label)
        if self.target:
            self.target.publish(self._messages(log_commit), label)

    def read(self) -> DataFrame:
        """Return the merged tick log, with each tick's source in ``feed``."""
        return self.log.read().where(~F.col("withdrawn")).select(*_TICK_COLUMNS)

    def withdrawn(self) -> DataFrame:
        """Return the backup ticks that were logged and then retracted because a late quote covered them."""
        return self.log.read().where("withdrawn").select(*_TICK_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.quarantine.read(schemas.REJECT_SCHEMA)

    def _needed(self, backup_ticks: DataFrame) -> DataFrame:
        """Return the new backup ticks that are not covered by any quote read so far."""
        coverage = TimeRanges.of(
            backup_ticks, times.window_start("arrival_ts", self.patience)
        ).read(self.cover)
        return failover.flag_covered(backup_ticks, coverage, self.patience).where(
            ~F.col("is_covered")
        )

    def _overruled(self, new_coverage: DataFrame) -> DataFrame:
        """Return the logged backup ticks that are covered by new quotes."""
        time_ranges = TimeRanges.of(new_coverage, "slot").widened(
            after=self.patience - 1
        )
        logged_ticks = time_ranges.read(self.log, F.col("feed") == BACKUP).where(
            ~F.col("withdrawn")
        )
        return failover.flag_covered(
            logged_ticks.select(*_TICK_COLUMNS), new_coverage, self.patience
        ).where("is_covered")

    def _messages(self, commit: Commit) -> DataFrame:
        """Build a commit's change messages. They depend only on the log, so a replayed batch sends the same ones."""
        committed_rows = self.log.rows_of(commit)
        existing_rows = TimeRanges.of(committed_rows, "arrival_ts").read(
            self.log, F.col(REVISION) < commit.first
        )
        changes = committed_rows.join(
            existing_rows, ["feed", *schemas.OFFSET_COLUMNS, "withdrawn"], "left_anti"
        )
        trade_time = times.epoch_seconds("trade_time").alias("trade_time")
        payload = build_timestamped_payload(
            "arrival_ts",
            "feed",
            *schemas.OFFSET_COLUMNS,
            "symbol",
            "price",
            trade_time,
            "withdrawn",
        )
        return changes.select(payload.alias("payload"))
