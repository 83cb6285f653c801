"""Entry points that run the service's core jobs on a data directory: averages, store, relay, poller and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators import charts
from tickloom.plans.workspace import Workspace
from tickloom.sources.channels import FolderChannels
from tickloom.sources.command_log import CommandLog
from tickloom.sources.dataset import as_topic, load
from tickloom.sources.quote_loads import recover_quotes
from tickloom.streaming.averages import AverageJob, BatchAverageJob
from tickloom.streaming.dashboard import DashboardJob, TopicDashboardJob
from tickloom.streaming.poller import replay_polls
from tickloom.streaming.relay import RelayJob, backfill
from tickloom.streaming.services import ChartPipeline, QuoteFanOut, QuoteService
from tickloom.streaming.store import ArchiveJob, TickStoreJob, read_archive


def symbol_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quotes into 5-second averages per symbol and return the published messages."""
    workspace = Workspace(spark)
    job = AverageJob(
        spark,
        as_topic(data_dir, "quote_messages"),
        workspace.topic("averages"),
        workspace.settings,
    )
    return job.run().published().drop("price_sum")


def market_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quotes into 5-second averages across all symbols and return the published messages."""
    workspace = Workspace(spark)
    source = as_topic(data_dir, "quote_messages")
    return (
        AverageJob(
            spark,
            source,
            workspace.topic("averages"),
            workspace.settings,
            by_symbol=False,
        )
        .run()
        .published()
    )


def live_batch_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each micro-batch per symbol and return the messages with their send timestamps."""
    workspace = Workspace(spark)
    target = workspace.topic("averages")
    BatchAverageJob(
        spark, as_topic(data_dir, "quote_messages"), target, workspace.settings
    ).run()
    points = charts.to_points(
        target.read(spark).withColumn("message", F.col("payload").cast("string"))
    )
    return points.select(
        "symbol",
        F.timestamp_seconds("x").alias("sent_at"),
        F.col("y").alias("average"),
        "message",
    )


def tick_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quotes into a new tick table and return its contents."""
    workspace = Workspace(spark)
    with workspace.tick_table() as table:
        TickStoreJob(
            spark, as_topic(data_dir, "quote_messages"), table, workspace.settings
        ).run()
        return table.read()


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quotes quarantined for a formatted price and return the keys they inserted or updated."""
    workspace = Workspace(spark)
    with workspace.tick_table() as table:
        job = TickStoreJob(
            spark, as_topic(data_dir, "quote_messages"), table, workspace.settings
        )
        return recover_quotes(job.run().quarantine, table)


def average_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the averages topic to the dashboard channel and return the messages a subscriber receives."""
    workspace = Workspace(spark)
    channels = FolderChannels(workspace.path("channels"))
    RelayJob(
        spark,
        as_topic(data_dir, "average_messages"),
        charts.AVERAGE_CHANNEL,
        channels,
        workspace.settings,
    ).run()
    return channels.subscription().read(spark)


def relay_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the averages that the subscriber missed and return the backfilled messages."""
    workspace = Workspace(spark)
    channels = FolderChannels(workspace.path("channels"))
    sent = load(spark, data_dir, "average_messages")
    received = load(spark, data_dir, "channel_messages")
    backfill(sent, received, charts.AVERAGE_CHANNEL, channels, workspace.settings.home)
    return channels.subscription().read(spark)


def quote_poller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the provider's reply for each watched symbol and polling round, and return the published quotes."""
    workspace = Workspace(spark)
    commands = load(spark, data_dir, "watch_commands")
    replies = load(spark, data_dir, "provider_replies")
    return replay_polls(
        commands, replies, workspace.topic("quotes"), workspace.settings.home
    ).published()


def dashboard_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream channel messages and watchlist commands into a chart series per watched symbol, and return the series."""
    workspace = Workspace(spark)
    messages = as_topic(data_dir, "channel_messages")
    commands = as_topic(data_dir, "watch_commands")
    job = DashboardJob(
        spark,
        messages,
        commands,
        charts.AVERAGE_CHANNEL,
        workspace.path("series"),
        workspace.settings,
    )
    return job.run().read()


def topic_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the watched symbols' chart series directly from the averages topic. Corrections overwrite their points."""
    workspace = Workspace(spark)
    averages = as_topic(data_dir, "average_messages")
    commands = as_topic(data_dir, "watch_commands")
    return (
        TopicDashboardJob(
            spark, averages, commands, workspace.path("series"), workspace.settings
        )
        .run()
        .read()
    )


def quote_fan_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the quote topic to the tick store and the averages, and summarise both per symbol."""
    workspace = Workspace(spark)
    with workspace.tick_table() as table:
        source = as_topic(data_dir, "quote_messages")
        return (
            QuoteFanOut(
                spark, source, table, workspace.topic("averages"), workspace.settings
            )
            .run()
            .summary()
        )


def quotes_to_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quotes through the averaging, relay and dashboard stages and return the chart series."""
    workspace = Workspace(spark)
    pipeline = ChartPipeline(
        spark,
        as_topic(data_dir, "quote_messages"),
        as_topic(data_dir, "watch_commands"),
        workspace.topic("averages"),
        FolderChannels(workspace.path("channels")),
        workspace.path("series"),
        workspace.settings,
    )
    return pipeline.run().dashboard.read()


def quote_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end on the provider's replies and summarise each stage's output per symbol."""
    workspace = Workspace(spark)
    with workspace.tick_table() as table:
        service = QuoteService(
            spark,
            CommandLog(
                spark, as_topic(data_dir, "watch_commands").path, must_exist=True
            ),
            as_topic(data_dir, "provider_replies"),
            workspace.topic("quotes"),
            table,
            workspace.topic("averages"),
            FolderChannels(workspace.path("channels")),
            workspace.path("series"),
            workspace.settings,
        )
        return service.run().summary()


def quote_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the quote topic by date and hour, and return message statistics per hour and source partition."""
    workspace = Workspace(spark)
    ArchiveJob(
        spark,
        as_topic(data_dir, "quote_messages"),
        workspace.path("archive"),
        workspace.settings,
    ).run()
    return (
        read_archive(spark, workspace.path("archive"))
        .groupBy(
            times.window_start("arrival_ts", times.HOUR).alias("hour_start"),
            "source_partition",
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_if(F.col("payload").isNull()).alias("null_payloads"),
            F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("payload_bytes"),
        )
    )
