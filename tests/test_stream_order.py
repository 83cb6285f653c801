"""Streaming job results are independent of row order, batch boundaries and restarts.

The input tables are shuffled and split into three files. Each is fed to a new job instance that resumes
from the previous run, so most rows arrive after the results they affect have been written.
"""

import threading
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import FileStreamFeed, assert_rows_equal, run_sql
from tickloom import schemas
from tickloom.functions import times
from tickloom.operators.alerts import build_breakout_alerts
from tickloom.operators.charts import AVERAGE_CHANNEL, get_corrected_points
from tickloom.plans import equivalent_sql
from tickloom.sources import keyed_table
from tickloom.sources.channels import FolderChannels
from tickloom.sources.command_log import CommandLog
from tickloom.sources.dataset import load
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import averages, boards, signals, tick_tables
from tickloom.streaming.alerts import PriceAlertJob
from tickloom.streaming.dashboard import DashboardJob, TopicDashboardJob
from tickloom.streaming.failover import FailoverJob
from tickloom.streaming.job import JobSettings
from tickloom.streaming.relay import RelayJob
from tickloom.streaming.services import QuoteService
from tickloom.streaming.store import TickStoreJob
from tickloom.streaming.subscribed import SubscribedAverageJob

NUM_BATCHES = 3


class TableReplayer:
    """Replays the tables in a data directory through a job in batches."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.settings = JobSettings(f"{work_dir}/home", drain=True)
        self.table = f"{work_dir}/table"
        self.target = FolderTopic(f"{work_dir}/target")
        self.feeds = {}

    def source(self, table_name):
        self.feeds[table_name] = FileStreamFeed(
            self.folder / table_name, schemas.TABLE_SCHEMAS[table_name]
        )
        return self.feeds[table_name].topic

    def run(self, job_factory, hanging_table=None):
        """Run a new job per batch. A write to ``hanging_table`` hangs in the second batch, forcing a stop timeout."""
        for batch_index in range(NUM_BATCHES):
            job = job_factory()
            for table_name, feed in self.feeds.items():
                arrow_table = pq.read_table(
                    Path(self.data_dir, f"{table_name}.parquet")
                )
                feed.add(
                    arrow_table.take(
                        list(range(batch_index, arrow_table.num_rows, NUM_BATCHES))
                    )
                )
            if hanging_table and batch_index == 1:
                self._stop_while_writing(job, getattr(job, hanging_table))
            else:
                job.run()
        return job

    def _stop_while_writing(self, job, table):
        write_started = threading.Event()

        def blocking_upsert(*_, **__):
            write_started.set()
            self.spark.range(0, 1 << 60, 1, 1).agg(F.max(F.xxhash64("id"))).collect()

        table.upsert = blocking_upsert
        job.settings = replace(
            job.settings, drain=False, flush_seconds=0.5, close_seconds=120
        )
        job.start()
        assert write_started.wait(120)
        assert job.stop()[:2] == (("home",), ())

    def check(self, actual_df, query_name):
        assert_rows_equal(
            actual_df, run_sql(self.data_dir, equivalent_sql.load(query_name))
        )


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    # Compact after every second commit so that three batches are enough to exercise compaction.
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    monkeypatch.setattr("tickloom.streaming.dashboard.REDUCE_FROM", 100)
    return TableReplayer(spark, odd_dir, tmp_path)


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (tick_tables.TradeTimeAverageJob, "ticks", "stream_trade_time_average"),
        (tick_tables.MinuteBarJob, "ticks", "stream_minute_bars"),
        (tick_tables.DistinctTradeJob, "ticks", "stream_drop_repeats"),
        (tick_tables.FeedSessionJob, "ticks", "stream_feed_sessions"),
        (boards.WatchlistJob, "watch_commands", "stream_watchlist"),
    ],
)
def test_table_jobs(spark, replay, job, table, query):
    finished_job = replay.run(
        lambda: job(spark, replay.source(table), replay.table, replay.settings)
    )
    replay.check(finished_job.read(), query)
    if job is tick_tables.TradeTimeAverageJob:
        assert (
            finished_job.late_ticks().count()
            == finished_job.read().groupBy().sum("n_late").first()[0]
            > 0
        )


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (signals.SlidingAverageJob, "stream_sliding_average"),
        (signals.PriceJumpJob, "stream_price_jumps"),
    ],
)
def test_signals(spark, replay, job, query):
    finished_job = replay.run(
        lambda: job(spark, replay.source("ticks"), replay.target, replay.settings)
    )
    replay.check(finished_job.published(), query)


def test_tick_store(spark, replay):
    table = TickTable(spark, f"market_{uuid.uuid4().hex}", "ticks", replay.table)
    job = replay.run(
        lambda: TickStoreJob(
            spark, replay.source("quote_messages"), table, replay.settings
        )
    )
    replay.check(table.read(), "tick_store_job")
    replay.check(spark.table(table.name).drop("trade_date"), "tick_store_job")
    expected_rejects = run_sql(replay.data_dir, equivalent_sql.load("quote_rejects"))
    assert_rows_equal(job.rejects(), expected_rejects.select(job.rejects().columns))


def test_relay(spark, replay):
    channels = FolderChannels(replay.table)
    replay.run(
        lambda: RelayJob(
            spark,
            replay.source("average_messages"),
            AVERAGE_CHANNEL,
            channels,
            replay.settings,
        )
    )
    replay.check(channels.subscription().read(spark), "average_relay_job")


def test_quote_board(spark, replay):
    source = replay.source("ticks")
    history_df = load(spark, replay.data_dir, "tick_history")
    job = replay.run(
        lambda: boards.QuoteBoardJob(
            spark, source, history_df, replay.table, replay.settings
        )
    )
    replay.check(job.read(), "stream_latest_price")


def test_subscribed_averages(spark, replay):
    def make_job():
        sources = replay.source("ticks"), replay.source("watch_commands")
        return SubscribedAverageJob(spark, *sources, replay.table, replay.settings)

    replay.check(replay.run(make_job).read(), "stream_subscribed_average")


def test_dashboard(spark, replay):
    def make_job():
        sources = replay.source("channel_messages"), replay.source("watch_commands")
        return DashboardJob(
            spark, *sources, AVERAGE_CHANNEL, replay.table, replay.settings
        )

    replay.check(replay.run(make_job).read(), "dashboard_series_job")


def test_topic_dashboard(spark, replay):
    def make_job():
        sources = replay.source("average_messages"), replay.source("watch_commands")
        return TopicDashboardJob(spark, *sources, replay.table, replay.settings)

    replay.check(
        replay.run(make_job, hanging_table="series").read(), "topic_dashboard_job"
    )


def test_failover(spark, replay):
    def make_job():
        sources = replay.source("quote_messages"), replay.source("ticks")
        return FailoverJob(spark, *sources, replay.table, replay.settings)

    job = replay.run(make_job, hanging_table="log")
    replay.check(job.read(), "feed_failover_job")
    assert not job.withdrawn().isEmpty()


def test_price_alerts(spark, replay, tiny_slices):
    alerts_df = build_breakout_alerts(load(spark, replay.data_dir, "saved_series"))
    job = replay.run(
        lambda: PriceAlertJob(
            spark, alerts_df, replay.source("ticks"), replay.table, replay.settings
        )
    )
    replay.check(job.read(), "price_alert_job")


def test_quote_service_handles_commands_arriving_after_replies(
    spark, sample_dir, tmp_path
):
    replay = TableReplayer(spark, sample_dir, tmp_path)
    sources = CommandLog(spark, replay.source("watch_commands").path), replay.source(
        "provider_replies"
    )
    tick_sinks = FolderTopic(f"{tmp_path}/quotes"), TickTable(
        spark, f"market_{uuid.uuid4().hex}", "ticks", replay.table
    )
    chart_sinks = (
        replay.target,
        FolderChannels(f"{tmp_path}/channels"),
        f"{tmp_path}/series",
    )
    replay.feeds["provider_replies"].add(
        pq.read_table(Path(sample_dir, "provider_replies.parquet"))
    )
    commands = pq.read_table(Path(sample_dir, "watch_commands.parquet")).sort_by("seq")
    published_counts = []
    for batch, hold_open in [
        (commands[: len(commands) // 2], True),
        (commands[len(commands) // 2 :], False),
    ]:
        replay.feeds["watch_commands"].add(batch)
        service = QuoteService(
            spark,
            *sources,
            *tick_sinks,
            *chart_sinks,
            replace(replay.settings, hold_open=hold_open),
        ).run()
        published_counts.append(service.poller.ledger.published().count())
    assert 0 < published_counts[0] < published_counts[1]
    replay.check(service.summary(), "quote_service_job")
