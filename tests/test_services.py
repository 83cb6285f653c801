"""Tests for the poller, relay, dashboard, alerts and concurrently running jobs."""

import json
import time
import uuid
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    START,
    FileStreamFeed,
    assert_rows_equal,
    at,
    create_df,
    make_live_settings,
    published,
    make_quote_payload,
    rows_of,
    wait_until,
)
from tickloom import schemas
from tickloom.functions.times import to_micros
from tickloom.sources.channels import (
    ClientChannels,
    FolderChannels,
    TopicChannelAdapter,
    open_channels,
    open_subscription,
)
from tickloom.sources.command_log import CommandLog
from tickloom.sources.folders import Folder
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from tickloom.streaming.boards import QuoteBoardJob, WatchlistJob
from tickloom.streaming.dashboard import DashboardJob
from tickloom.streaming.job import JobSettings
from tickloom.streaming.load_test import LoadTestJob
from tickloom.streaming.poller import LivePollJob, replay_polls
from tickloom.streaming.relay import RelayJob
from tickloom.streaming.services import ChartPipeline, QuoteFanOut
from tickloom.streaming.signals import PriceJumpJob
from tickloom.streaming.store import ArchiveJob, read_archive


@pytest.fixture
def drain(tmp_path):
    return JobSettings(str(tmp_path / "home"), drain=True)


@pytest.fixture
def live(drain):
    return make_live_settings(drain.home, interval="200 milliseconds")


@pytest.fixture
def target(tmp_path):
    return FolderTopic(str(tmp_path / "target"))


def test_replay_polls_publishes_each_round_once(spark, target, tmp_path):
    command_rows = [
        (0, at(1), "A", "ADD"),
        (1, at(1), "", "ADD"),
        (2, at(4), "A", "REMOVE"),
    ]
    commands_df = create_df(spark, command_rows, schemas.COMMAND_SCHEMA)
    replies = [
        (0, "A", at(0), 200, "too early"),
        (1, "A", at(1), 500, "error page"),
        (2, "A", at(1), 200, "1"),
        (3, "A", at(1), 200, "second answer"),
    ]
    later_replies = [
        (4, "A", at(2), None, None),
        (5, "B", at(3), 404, None),
        (6, "A", at(3), 200, "3"),
        (7, "A", at(4), 200, "too late"),
    ]
    for reply_rows in (replies, replies, replies + later_replies):
        ledger = replay_polls(
            commands_df,
            create_df(spark, reply_rows, schemas.REPLY_SCHEMA),
            target,
            str(tmp_path),
        )
    assert_rows_equal(
        target.read(spark).select("arrival_ts", "payload"),
        [(at(1), b"1"), (at(3), b"3")],
    )
    assert_rows_equal(
        ledger.failures().select("reply_id", "http_status"), [(1, 500), (4, None)]
    )
    rejected_df = Folder(spark, f"{tmp_path}/rejected_commands").read(
        f"{schemas.COMMAND_SCHEMA}, reason string"
    )
    assert_rows_equal(
        rejected_df.select("seq", "reason").distinct(), [(1, "missing_symbol")]
    )


def test_live_poller_skips_only_failing_symbol(spark, target, live, tmp_path):
    def fetch(symbol):
        if symbol == "DOWN":
            raise TimeoutError("no answer")
        return [{"StockSymbol": symbol, "LastTradePrice": "1.5"}]

    command_log = CommandLog(spark, str(tmp_path / "commands"))
    command_log.add(["A", "DOWN", "GONE"])
    command_log.remove(["GONE"])
    job = LivePollJob(
        spark,
        command_log,
        fetch,
        target,
        replace(live, clock=time.time),
        fetch_seconds=60,
    ).start()
    wait_until(lambda: len(published(spark, target)) >= 2)
    job.stop()
    assert {message[0]["StockSymbol"] for message in published(spark, target)} == {"A"}
    assert_rows_equal(
        target.read(spark).select("arrival_ts"),
        job.ledger.published().select("round_ts").distinct(),
    )
    assert set(rows_of(job.ledger.failures(), "symbol", "payload")) == {
        ("DOWN", "TimeoutError('no answer')")
    }


def test_poll_avoids_rereading_ledger_and_commands_and_records_skipped_rounds(
    spark, target, live, tmp_path
):
    command_log = CommandLog(spark, str(tmp_path / "commands"))
    appends_per_read = []
    job = LivePollJob(
        spark,
        CommandLog(spark, command_log.topic.path),
        lambda symbol: symbol,
        target,
        live,
    )
    job.commands.read = lambda appends: appends_per_read.append(
        len(appends)
    ) or command_log.read(appends)

    def poll(second):
        job.poll(to_micros(at(second)))

    with patch.object(
        job.ledger.table, "read", side_effect=AssertionError("a round read the ledger")
    ):
        command_log.add(["A"])
        command_log.add(["B"])
        poll(0), poll(1), poll(1)
        command_log.remove(["A"])
        poll(4), poll(3)
    assert appends_per_read == [2, 1]
    expected = [
        (at(0), b"A"),
        (at(0), b"B"),
        (at(1), b"A"),
        (at(1), b"B"),
        (at(4), b"B"),
    ]
    assert_rows_equal(target.read(spark).select("arrival_ts", "payload"), expected)
    assert_rows_equal(job.ledger.skipped_rounds(), [(at(2),), (at(3),)])
    assert job.ledger.failures().isEmpty()


def test_dashboard_can_consume_topic_instead_of_channel(spark, drain, tmp_path):
    assert open_subscription(
        "kafka://one:9092/averages", "prices"
    ) == TopicChannelAdapter(KafkaTopic("one:9092", "averages"), "prices")
    averages = FileStreamFeed(tmp_path / "averages")
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)
    commands.add([(0, START, "A", "ADD")])
    averages.add(
        [
            (
                0,
                0,
                at(9),
                json.dumps(
                    {"symbol": "A", "timestamp": at(5).timestamp(), "average": 2}
                ).encode(),
            )
        ]
    )
    sources = TopicChannelAdapter(averages.topic, "prices"), commands.topic
    job = DashboardJob(
        spark, *sources, "prices", str(tmp_path / "series"), drain, order="window"
    ).run()
    assert_rows_equal(
        job.read().select("symbol", "points"), [("A", [(at(5).timestamp(), 2.0)])]
    )


def test_command_log_has_set_semantics(spark, tmp_path):
    command_log = CommandLog(spark, str(tmp_path))
    assert_rows_equal(command_log.add(["A", "a", "A"]), [("A",), ("a",)])
    assert_rows_equal(command_log.remove(["A", "absent"]), [("a",)])
    with pytest.raises(ValueError, match="empty"):
        command_log.add([""])


def test_load_test_feed_alternates_symbols(spark, target, live):
    job = LoadTestJob(spark, ["A", "B"], target, live, per_second=4).start()
    wait_until(lambda: len(published(spark, target)) >= 4)
    job.stop()
    quotes = [message[0] for message in published(spark, target)]
    assert [quote["StockSymbol"] for quote in quotes[:4]] == ["A", "B", "A", "B"]
    assert all(30 <= quote["LastTradePrice"] <= 120 for quote in quotes)


def test_relay_publishes_through_client_on_executors(spark, drain, tmp_path):
    class FileClient:
        def __init__(self, directory):
            self.file = open(f"{directory}/{uuid.uuid4().hex}.heard", "w")

        def pipeline(self, transaction):
            self.waiting = []
            return self

        def publish(self, channel, payload):
            self.waiting.append(f"{channel} {payload.hex()}\n")

        def execute(self):
            self.file.writelines(self.waiting)
            self.waiting.clear()

        def close(self):
            self.file.close()

    feed = FileStreamFeed(tmp_path / "averages")
    feed.add([(0, 0, START, b"\xff"), (0, 1, START, b"\xff"), (1, 0, START, None)])
    RelayJob(
        spark,
        feed.topic,
        "prices",
        ClientChannels(partial(FileClient, str(tmp_path))),
        drain,
    ).run()
    received = sorted(
        line
        for path in tmp_path.glob("*.heard")
        for line in path.read_text().splitlines()
    )
    assert received == ["prices ", "prices ff", "prices ff"]


def test_uri_scheme_selects_transport(spark):
    topic = open_topic("kafka://one:9092,two:9092/quotes")
    assert topic == KafkaTopic("one:9092,two:9092", "quotes")
    assert (
        topic.source_options()["subscribe"] == topic.sink_options()["topic"] == "quotes"
    )
    assert open_topic("s3a://bucket/quotes") == FolderTopic("s3a://bucket/quotes")
    assert isinstance(open_channels("redis://host:6379"), ClientChannels)
    with pytest.raises(ValueError, match="brokers"):
        open_topic("kafka://one:9092")
    kafka_df = create_df(
        spark,
        [(b"v", 3, 7, START)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert_rows_equal(from_kafka(kafka_df), [(3, 7, START, b"v")])


def test_series_retains_latest_points_and_resets_after_remove(spark, drain, tmp_path):
    channel = FileStreamFeed(tmp_path / "channel", schemas.CHANNEL_SCHEMA)
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)

    def compute_series():
        job = DashboardJob(
            spark,
            channel.topic,
            commands.topic,
            "prices",
            str(tmp_path / "series"),
            drain,
        ).run()
        return {
            row.symbol: [point.y for point in row.points]
            for row in job.read().collect()
        }

    def make_point(seq, symbol):
        return (
            seq,
            "prices",
            at(seq),
            json.dumps({"symbol": symbol, "timestamp": -seq, "average": seq}),
        )

    commands.add([(0, START, "A", "ADD"), (1, START, "B", "ADD")])
    channel.add(
        [*(make_point(seq, "A") for seq in range(105)), make_point(105, "unwatched")]
    )
    assert compute_series() == {"A": list(range(5, 105)), "B": []}
    commands.add(
        [
            (2, at(200), "A", "REMOVE"),
            (3, at(200), "B", "REMOVE"),
            (4, at(201), "A", "ADD"),
        ]
    )
    assert compute_series() == {"A": []}


def test_late_tick_retracts_alert(spark, target, drain, tmp_path):
    feed = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    for seconds_and_prices in (
        [(0, 100.0), (10, 106.0)],
        [(20, 50.0)],
        [(5, 103.0), (20, 50.0)],
    ):
        feed.add(
            (0, second, at(second), "A", price, None)
            for second, price in seconds_and_prices
        )
        job = PriceJumpJob(spark, feed.topic, target, drain).run()
    alerts = [
        (message["seq"], message["previous_price"], message["withdrawn"])
        for message in published(spark, target)
    ]
    assert alerts == [(10, 100, False), (20, 106, False), (10, 100, True)]
    assert_rows_equal(job.published().select("seq"), [(20,)])


def test_stateful_job_reprocesses_uncommitted_batch(spark, drain, tmp_path):
    feed = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)
    make_job = partial(WatchlistJob, spark, feed.topic, str(tmp_path / "table"), drain)

    class FailAfterWriteJob(WatchlistJob):
        def process(self, batch_df, label):
            super().process(batch_df, label)
            raise OSError("lost the cluster")

    feed.add([(5, START, "A", "ADD")])
    with pytest.raises(Exception, match="lost the cluster"):
        FailAfterWriteJob(*make_job.args).run()
    feed.add([(3, START, "A", "REMOVE")])
    assert_rows_equal(make_job().run().read(), [("A", True, 5, START, 2)])


def test_board_jobs_use_rocksdb_state_store_with_changelog_checkpointing(
    spark, drain, tmp_path
):
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)
    ticks = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    history_df = create_df(spark, [], schemas.STORED_TICK_SCHEMA)
    for seq in (5, 3):
        commands.add([(seq, at(seq), "A", "ADD")])
        ticks.add([(0, seq, at(seq), "A", float(seq), at(seq))])
        watchlist_job = WatchlistJob(
            spark, commands.topic, f"{tmp_path}/watched", drain.stage("watched")
        ).run()
        board_job = QuoteBoardJob(
            spark, ticks.topic, history_df, f"{tmp_path}/board", drain.stage("board")
        ).run()
    assert_rows_equal(watchlist_job.read().select("last_seq", "n_commands"), [(5, 2)])
    assert_rows_equal(board_job.read().select("price"), [(5.0,)])
    for job in (watchlist_job, board_job):
        assert (
            "rocksdbGetCount" in job.query.lastProgress.stateOperators[0].customMetrics
        )
        assert any(Path(job.settings.home).rglob("2.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_archive_resumes_and_filters_by_date_partition(spark, drain, tmp_path):
    feed = FileStreamFeed(tmp_path / "quotes")
    path = str(tmp_path / "archive")
    rows = [(0, 0, at(86_400), b"\xff"), (0, 1, START, None)]
    for row in rows:
        feed.add([row])
        ArchiveJob(spark, feed.topic, path, drain).run()
    assert Path(path, "arrival_date=2024-03-26", "arrival_hour=14").is_dir()
    assert_rows_equal(read_archive(spark, path), rows)
    assert_rows_equal(read_archive(spark, path, last_day=date(2024, 3, 26)), rows[1:])


def test_fan_out_consumers_run_independently(spark, target, live, tmp_path):
    feed = FileStreamFeed(tmp_path / "quotes")
    table = TickTable(
        spark, f"market_{uuid.uuid4().hex}", "ticks", str(tmp_path / "market")
    )
    fan_out = QuoteFanOut(spark, feed.topic, table, target, live).start()
    fan_out.averages.stop()
    feed.add(
        [
            (0, 0, START, make_quote_payload("A", 10)),
            (0, 1, START, make_quote_payload(None, 20)),
        ]
    )
    fan_out.store.catch_up()
    assert (table.read().count(), published(spark, target)) == (1, [])

    fan_out.store.stop()
    feed.add(
        [
            (0, 2, at(5), make_quote_payload("B", 30)),
            (0, 3, at(60), make_quote_payload("B", 31)),
        ]
    )
    fan_out.averages.start().catch_up().stop()
    assert (table.read().count(), len(published(spark, target))) == (1, 3)
    assert (fan_out.store.rejects().count(), fan_out.averages.rejects().count()) == (
        1,
        0,
    )

    QuoteFanOut(spark, feed.topic, table, target, replace(live, drain=True)).run()
    assert (table.read().count(), len(published(spark, target))) == (2, 4)


def test_stopping_live_pipeline_flushes_last_closed_window_to_dashboard(
    spark, target, live, tmp_path
):
    quotes = FileStreamFeed(tmp_path / "quotes")
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)
    channels = FolderChannels(str(tmp_path / "channels"))
    pipeline = ChartPipeline(
        spark,
        quotes.topic,
        commands.topic,
        target,
        channels,
        str(tmp_path / "series"),
        live,
    ).start()
    commands.add([(0, START, "A", "ADD")])
    quotes.add(
        [
            (0, 0, at(1), make_quote_payload("A", 10)),
            (0, 1, at(2), make_quote_payload("A", 20)),
            (0, 2, at(60), make_quote_payload("A", 1)),
        ]
    )
    pipeline.averages.catch_up()
    pipeline.stop()
    assert_rows_equal(
        pipeline.dashboard.read(), [("A", START, 1, [(at(5).timestamp(), 15.0)])]
    )
