"""Job groups that run several streaming jobs behind a single entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import watchlist
from tickloom.operators.charts import AVERAGE_CHANNEL, get_corrected_points
from tickloom.operators.relational import union_all
from tickloom.sources.channels import FolderChannels
from tickloom.sources.command_log import CommandLog
from tickloom.sources.provider import Fetch
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import Topic
from tickloom.streaming.averages import AverageJob
from tickloom.streaming.dashboard import DashboardJob
from tickloom.streaming.job import JobGroup, JobSettings
from tickloom.streaming.poller import LivePollJob, ReplyStreamJob
from tickloom.streaming.relay import RelayJob
from tickloom.streaming.store import TickStoreJob


class QuoteFanOut(JobGroup):
    """Runs the tick store and per-symbol average jobs as independent consumers of one quote topic.

    Each job has its own checkpoint and quarantine, so either can stop, fail or lag without affecting the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        quotes: Topic,
        table: TickTable,
        averages: Topic,
        settings: JobSettings,
    ):
        self.store = TickStoreJob(spark, quotes, table, settings.stage("store"))
        self.averages = AverageJob(spark, quotes, averages, settings.stage("averages"))
        super().__init__({self.store: None, self.averages: None}, settings)
        self._outputs = spark, table, averages

    def summary(self) -> DataFrame:
        """Return per-symbol statistics for the tick table and average topic. Corrected averages count once."""
        spark, table, topic = self._outputs
        stored_df = table.read().withColumnRenamed("stock_symbol", "symbol")
        return (
            union_all(
                stored_df, get_corrected_points(topic.read(spark)).select("symbol", "y")
            )
            .groupBy("symbol")
            .agg(
                F.count("trade_time").alias("stored_rows"),
                F.max("trade_time").alias("last_trade_time"),
                F.max_by("trade_price", "trade_time").alias("last_price"),
                F.count("y").alias("n_averages"),
                F.max("y").alias("max_average"),
            )
        )


class ChartPipeline(JobGroup):
    """Averages raw quotes and relays the results into chart series for the watched symbols.

    Jobs stop in upstream-to-downstream order, so the final averages still reach the charts.
    """

    def __init__(
        self,
        spark: SparkSession,
        quotes: Topic,
        commands: Topic,
        averages: Topic,
        channels: FolderChannels,
        series_path: str,
        settings: JobSettings,
        channel: str = AVERAGE_CHANNEL,
    ):
        self.averages = AverageJob(spark, quotes, averages, settings.stage("averages"))
        self.relay = RelayJob(
            spark, averages, channel, channels, settings.stage("relay")
        )
        self.dashboard = DashboardJob(
            spark,
            channels.subscription(),
            commands,
            channel,
            series_path,
            settings.stage("dashboard"),
            order="window",
        )
        super().__init__(
            {
                self.averages: None,
                self.relay: self.averages,
                self.dashboard: self.relay,
            },
            settings,
        )


class QuoteService(JobGroup):
    """Runs the poller, tick store, average, relay and dashboard jobs as a single service.

    ``provider`` is either a function that fetches a symbol's quote or a topic of provider responses.
    Stages communicate only through the ``quotes`` and ``averages`` topics and ``channels``, and each has
    its own checkpoint. Shutdown propagates downstream from the poller, with shared flush and close timeouts.
    """

    def __init__(
        self,
        spark: SparkSession,
        commands: CommandLog,
        provider: Fetch | Topic,
        quotes: Topic,
        table: TickTable,
        averages: Topic,
        channels: FolderChannels,
        series_path: str,
        settings: JobSettings,
        channel: str = AVERAGE_CHANNEL,
        fetch_seconds: float = 1.0,
    ):
        poller_settings = settings.stage("poller", interval="1 second")
        if callable(provider):
            self.poller = LivePollJob(
                spark, commands, provider, quotes, poller_settings, fetch_seconds
            )
            poller_delay = 0
        else:
            self.poller = ReplyStreamJob(
                spark, commands.topic, provider, quotes, poller_settings
            )
            poller_delay = settings.lateness
        self.store = TickStoreJob(spark, quotes, table, settings.stage("store"))
        # Extend the allowed lateness so a window cannot close while the poller is still buffering its quotes.
        chart_settings = settings.stage(
            "charts", lateness=settings.lateness + poller_delay
        )
        pipeline = ChartPipeline(
            spark,
            quotes,
            commands.topic,
            averages,
            channels,
            series_path,
            chart_settings,
            channel,
        )
        self.averages, self.relay, self.dashboard = pipeline.jobs
        upstream_by_job = {
            self.poller: None,
            self.store: self.poller,
            **pipeline.feeders,
            self.averages: self.poller,
        }
        super().__init__(upstream_by_job, settings)
        self._commands = commands
        self._average_topic = averages

    def is_running(self) -> bool:
        """Return whether the service is running and none of its stages has failed."""
        return super().is_running() and not any(job.has_failed() for job in self.jobs)

    def summary(self) -> DataFrame:
        """Return per-stage output counts and chart points for every symbol ever added. Unwatched symbols have no points."""
        add_commands_df = watchlist.valid_commands(self._commands.read()).where(
            F.col("op") == watchlist.ADD
        )
        outputs = {
            "added": add_commands_df,
            "published": self.poller.ledger.published(),
            "stored_rows": self.store.table.read().withColumnRenamed(
                "stock_symbol", "symbol"
            ),
            "n_averages": get_corrected_points(
                self._average_topic.read(self.poller.spark)
            ),
        }
        tagged_df = union_all(
            *(
                df.select("symbol", F.lit(name).alias("output"))
                for name, df in outputs.items()
            )
        )
        counts_df = tagged_df.groupBy("symbol").agg(
            *(F.count_if(F.col("output") == name).alias(name) for name in outputs)
        )
        charts_df = self.dashboard.read().select("symbol", "points")
        return (
            counts_df.where(F.col("added") > 0)
            .drop("added")
            .join(charts_df, "symbol", "left")
        )
