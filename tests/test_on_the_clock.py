"""Tests that live jobs publish as processing time advances, even when no new input arrives."""

import json
import time
import uuid
from dataclasses import replace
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
from tickloom.functions import times
from tickloom.sources import provider
from tickloom.sources.channels import FolderChannels
from tickloom.sources.command_log import CommandLog
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.averages import AverageJob
from tickloom.streaming.poller import LivePollJob, ReplyStreamJob
from tickloom.streaming.services import ChartPipeline, QuoteFanOut, QuoteService
from tickloom.streaming.signals import PriceJumpJob, SlidingAverageJob


@pytest.fixture
def live(tmp_path):
    return make_live_settings(tmp_path / "home", lateness=2 * times.SECOND)


@pytest.fixture
def target(tmp_path):
    return FolderTopic(str(tmp_path / "target"))


@pytest.fixture
def quotes(tmp_path):
    """Return a feed that has one quote in each of four windows and then goes idle."""
    feed = FileStreamFeed(tmp_path / "quotes")
    feed.add(
        (0, second, at(second), make_quote_payload("A", second))
        for second in (1, 6, 11, 16)
    )
    return feed


@pytest.fixture
def table(spark, tmp_path):
    return TickTable(
        spark, f"market_{uuid.uuid4().hex}", "ticks", str(tmp_path / "market")
    )


def read_published_times(spark, topic):
    return sorted(
        message["timestamp"] - START.timestamp() for message in published(spark, topic)
    )


@pytest.mark.parametrize("by_symbol", [True, False])
def test_idle_feed_publishes_each_window_once_as_clock_advances(
    spark, quotes, target, live, by_symbol
):
    job = (
        AverageJob(spark, quotes.topic, target, live, by_symbol=by_symbol)
        .start()
        .catch_up()
    )
    for now, expected in [
        (16.9, [5, 10]),
        (17, [5, 10, 15]),
        (21.9, [5, 10, 15]),
        (22, [5, 10, 15, 20]),
    ]:
        live.clock.move_to(now)
        assert read_published_times(spark, target) == expected
    live.clock.move_to(23)
    with patch.object(
        KeyedTable,
        "read_unmerged",
        side_effect=AssertionError("an idle beat read a table"),
    ):
        live.clock.move_to(9999)
    assert not job.stop().unflushed
    assert read_published_times(spark, target) == [5, 10, 15, 20]


def test_clock_does_not_close_windows_while_backlog_remains(
    spark, quotes, target, live
):
    for seq in (20, 21):
        quotes.add([(0, seq, at(17), make_quote_payload("A", 1))])
    job = AverageJob(
        spark, quotes.topic, target, replace(live, clock=time.time)
    ).start()
    wait_until(lambda: 20 in read_published_times(spark, target))
    job.stop()
    assert sorted(message["average"] for message in published(spark, target)) == [
        1,
        6,
        6,
        11,
    ]


def test_hold_open_ignores_clock_but_rejected_messages_advance_watermark(
    spark, quotes, target, live
):
    job = AverageJob(spark, quotes.topic, target, replace(live, hold_open=True)).start()
    live.clock.move_to(9999)
    assert read_published_times(spark, target) == [5, 10]
    quotes.add([(0, 99, at(30), b"not a quote")])
    job.catch_up().stop()
    assert read_published_times(spark, target) == [5, 10, 15, 20]


@pytest.mark.parametrize(
    ("kind", "early", "in_the_end"),
    [
        (SlidingAverageJob, [5, 10], list(range(5, 75, 5))),
        (PriceJumpJob, [10], [10, 11]),
    ],
)
def test_signal_jobs_publish_while_feed_is_idle(
    spark, target, live, tmp_path, kind, early, in_the_end
):
    feed = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    feed.add(
        (0, second, at(second), "A", float(second), None) for second in (1, 10, 11)
    )
    job = kind(spark, feed.topic, target, live).start()
    for now, expected in [(12, early), (9999, in_the_end)]:
        live.clock.move_to(now)
        assert read_published_times(spark, target) == expected
    job.stop()
    assert read_published_times(spark, target) == in_the_end


def test_fan_out_and_chart_pipeline_publish_last_window_without_new_input(
    spark, quotes, table, target, live, tmp_path
):
    live = replace(live, clock=time.time)
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)
    commands.add([(0, START, "A", "ADD")])
    fan_out = QuoteFanOut(
        spark, quotes.topic, table, target, live.stage("fan_out")
    ).start()
    outputs = (
        FolderTopic(f"{tmp_path}/averages"),
        FolderChannels(f"{tmp_path}/channels"),
        f"{tmp_path}/series",
    )
    pipeline = ChartPipeline(
        spark, quotes.topic, commands.topic, *outputs, live.stage("chain")
    ).start()
    wait_until(
        lambda: len(read_published_times(spark, target)) == 4
        and rows_of(pipeline.dashboard.read(), "n_points") == [(4,)]
    )
    fan_out.stop(), pipeline.stop()
    assert (
        read_published_times(spark, target)
        == read_published_times(spark, outputs[0])
        == [5, 10, 15, 20]
    )


def test_many_hanging_fetches_time_out_without_blocking_other_symbols(spark):
    def fetch(symbol):
        time.sleep(20 * symbol.startswith("hangs"))
        return symbol

    symbols = [f"hangs {i}" for i in range(100)] + ["A", "z"]
    symbols_df = provider.partition_symbols(
        create_df(spark, [(symbol,) for symbol in symbols], "symbol string")
    )
    start_time = time.monotonic()
    replies = rows_of(
        provider.fetch_quotes(symbols_df, fetch, times.timestamp_literal(0)),
        "symbol",
        "http_status",
        "payload",
    )
    assert time.monotonic() - start_time < 15
    assert set(replies) == {("A", 200, "A"), ("z", 200, "z")} | {
        (symbol, None, "timeout") for symbol in symbols[:100]
    }


def test_polls_overlap_while_fetch_hangs_and_stop_flushes_in_flight_polls(
    spark, target, live, tmp_path
):
    def fetch(symbol):
        time.sleep(20 * (symbol == "HANGS"))
        return json.dumps(time.time())

    command_log = CommandLog(spark, str(tmp_path / "commands"))
    command_log.add(["A", "HANGS"])
    job = LivePollJob(
        spark,
        command_log,
        fetch,
        target,
        replace(live, clock=time.time),
        fetch_seconds=4,
    ).start()
    wait_until(lambda: published(spark, target))
    assert not job.stop().unflushed
    fetch_times = published(spark, target)
    assert (
        len(fetch_times) > 1
        and min(later - earlier for earlier, later in zip(fetch_times, fetch_times[1:]))
        < 4
    )
    poll_times = [row.arrival_ts for row in target.read(spark).orderBy("seq").collect()]
    assert poll_times == sorted(set(poll_times))
    assert rows_of(job.ledger.failures(), "symbol", "payload") == [
        ("HANGS", "timeout")
    ] * len(poll_times)


def test_streamed_replies_are_buffered_until_command_stream_catches_up(
    spark, target, live, tmp_path
):
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)
    replies = FileStreamFeed(tmp_path / "replies", schemas.REPLY_SCHEMA)

    def run_job(hold_open=True):
        settings = replace(live, drain=True, hold_open=hold_open)
        return ReplyStreamJob(
            spark, commands.topic, replies.topic, target, settings
        ).run()

    replies.add(
        (second, "A", at(second), 500 if second == 10 else 200, str(second))
        for second in range(0, 80, 10)
    )
    commands.add([(0, at(5), "A", "ADD"), (1, at(5), "A", "add")])
    run_job()
    assert published(spark, target) == []
    commands.add([(2, at(35), "A", "REMOVE"), (3, at(65), "A", "ADD")])
    run_job()
    assert sorted(published(spark, target)) == [20, 30]
    commands.add([(4, at(66), "A", "REMOVE"), (5, at(45), "A", "ADD")])
    job = run_job(hold_open=False)
    assert sorted(published(spark, target)) == [20, 30, 50, 60, 70]
    assert_rows_equal(job.ledger.failures().select("reply_id"), [(10,)])
    assert_rows_equal(
        job.rejected_commands().select("seq", "reason"), [(1, "unknown_op")]
    )


def test_quote_service_writes_polled_quotes_to_store_and_charts(
    spark, table, live, tmp_path
):
    def fetch(symbol):
        now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        time.sleep(20 * (symbol == "HANGS"))
        return [
            {
                "StockSymbol": symbol,
                "LastTradePrice": 7 if symbol == "A" else "n/a",
                "LastTradeDateTime": now,
            }
        ]

    command_log = CommandLog(spark, str(tmp_path / "commands"))
    command_log.add(["A", "BAD", "HANGS"])
    quotes = FolderTopic(f"{tmp_path}/polled")
    averages = FolderTopic(f"{tmp_path}/averages")
    chart_outputs = FolderChannels(f"{tmp_path}/channels"), f"{tmp_path}/series"
    settings = replace(live, clock=time.time, interval="2 seconds")
    service = QuoteService(
        spark, command_log, fetch, quotes, table, averages, *chart_outputs, settings
    ).start()
    wait_until(lambda: published(spark, averages))
    assert not service.stop().unflushed and not spark.streams.active

    valid_row, invalid_row, timeout_row = service.summary().orderBy("symbol").collect()
    assert (
        valid_row.published
        == invalid_row.published
        == service.store.rejects().count()
        >= valid_row.stored_rows
        > 0
    )
    assert [point.y for point in valid_row.points] == [7] * valid_row.n_averages != []
    assert invalid_row[2:] == (0, 0, []) and timeout_row[1:] == (0, 0, 0, [])
