"""Jobs that persist a topic's messages: the tick store and the raw archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom import schemas
from tickloom.functions import times
from tickloom.operators import quotes
from tickloom.sources.folders import Folder
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import Topic
from tickloom.streaming.job import Job, JobSettings
from tickloom.streaming.quote_job import QuoteJob


class TickStoreJob(QuoteJob):
    """Upserts every quote that passes storage validation into the tick table."""

    for_storage = True

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        table: TickTable,
        settings: JobSettings,
        **options,
    ):
        super().__init__(spark, source, settings, **options)
        self.table = table

    def columns(self) -> Sequence[str]:
        return quotes.TICK_FIELDS

    def process_checked(self, validated_df: DataFrame, label: str) -> None:
        self.table.upsert(quotes.get_accepted_ticks(validated_df), label)


class ArchiveJob(Job):
    """Archives a topic's messages unmodified as Parquet, partitioned by UTC arrival date and hour."""

    def __init__(
        self, spark: SparkSession, source: Topic, path: str, settings: JobSettings
    ):
        super().__init__(spark, settings)
        self.source = source
        self.path = path

    def writer(self) -> DataStreamWriter:
        partition_columns = {
            "arrival_date": times.utc_date("arrival_ts"),
            "arrival_hour": times.utc_hour("arrival_ts"),
        }
        messages_df = self.source.stream(self.spark).withColumns(partition_columns)
        return (
            messages_df.writeStream.format("parquet")
            .partitionBy(*partition_columns)
            .option("path", self.path)
        )


def read_archive(
    spark: SparkSession,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read archived messages for replay, pruning partitions outside the inclusive date range."""
    messages_df = spark.read.schema(
        f"{schemas.MESSAGE_SCHEMA}, arrival_date date, arrival_hour int"
    ).parquet(path)
    if first_day:
        messages_df = messages_df.where(F.col("arrival_date") >= F.lit(first_day))
    if last_day:
        messages_df = messages_df.where(F.col("arrival_date") <= F.lit(last_day))
    return messages_df.drop("arrival_date", "arrival_hour")


def replay_archive(
    spark: SparkSession, path: str, target: Topic, start: datetime, end: datetime
) -> None:
    """Publish the archived messages that arrived in [start, end) to ``target``, one day at a time.

    A folder-backed topic preserves offsets and arrival times, so its consumers reproduce the original
    results. Publishing each day of a given range to it is also idempotent, so an interrupted replay can be
    completed by rerunning it. A broker assigns new offsets and timestamps.
    """
    start_micros = times.to_micros(start)
    end_micros = times.to_micros(end)
    for partition_name in Folder(spark, path).names():
        day = date.fromisoformat(partition_name.removeprefix("arrival_date="))
        day_start_micros = (day - times.micros_to_date(0)).days * times.DAY
        range_start = max(start_micros, day_start_micros)
        range_end = min(end_micros, day_start_micros + times.DAY)
        if range_start < range_end:
            is_in_range = F.col("arrival_ts").between(
                times.timestamp_literal(range_start),
                times.timestamp_literal(range_end - 1),
            )
            target.publish(
                read_archive(spark, path, day, day).where(is_in_range),
                f"replay_{range_start}_{range_end}",
            )
