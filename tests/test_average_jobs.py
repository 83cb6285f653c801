"""Tests for the messages that the average jobs publish and when they publish them."""

import json
import threading
import uuid
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    START,
    FileStreamFeed,
    assert_rows_equal,
    at,
    make_live_settings,
    published,
    make_quote_payload,
    rows_of,
    run_sql,
)
from tickloom.functions.times import SECOND
from tickloom.operators import charts
from tickloom.plans import equivalent_sql, services
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.averages import AverageJob, BatchAverageJob
from tickloom.streaming.job import JobSettings
from tickloom.streaming.quote_job import QuoteJob

T0 = START.timestamp()


class QuoteFeed(FileStreamFeed):
    def send(self, *quotes):
        """Append one batch of quotes, given as (arrival time in seconds, symbol, price) tuples."""
        start_seq = 100 * len(list(self.path.iterdir()))
        self.add(
            (0, start_seq + i, at(time), make_quote_payload(symbol, price))
            for i, (time, symbol, price) in enumerate(quotes)
        )


@pytest.fixture
def feed(tmp_path):
    return QuoteFeed(tmp_path / "quotes")


@pytest.fixture
def target(tmp_path):
    return FolderTopic(str(tmp_path / "averages"))


@pytest.fixture
def live(tmp_path):
    return make_live_settings(tmp_path / "home", lateness=2 * SECOND)


@pytest.fixture
def drain(tmp_path):
    return JobSettings(str(tmp_path / "home"), drain=True)


def read_published_averages(spark, topic):
    return [
        (m.get("symbol"), m["timestamp"] - T0, m["average"])
        for m in published(spark, topic)
    ]


def test_window_is_published_once_after_watermark_passes(spark, feed, target, live):
    job = AverageJob(spark, feed.topic, target, live).start()
    feed.send((0, "A", 100), (1, "A", 100))
    feed.send((4.999999, "A", 115), (5, "B", 50))
    job.catch_up()
    assert read_published_averages(spark, target) == []

    feed.send((16, "A", 90))
    job.catch_up()
    assert sorted(read_published_averages(spark, target)) == [
        ("A", 5, 105),
        ("B", 10, 50),
    ]

    job.stop()
    assert sorted(read_published_averages(spark, target)) == [
        ("A", 5, 105),
        ("B", 10, 50),
    ]


def test_stop_mid_window_publishes_one_message_per_window(
    spark, feed, target, live, drain
):
    for batch in (
        [(0, "A", 10)],
        [(1, "A", 20), (16, "A", 1)],
        [(17, "A", 3), (40, "A", 7)],
    ):
        feed.send(*batch)
        AverageJob(spark, feed.topic, target, live).start().catch_up().stop()
    assert sorted(read_published_averages(spark, target)) == [
        ("A", 5, 15),
        ("A", 20, 2),
    ]
    # Finishing a drain run closes the last window. The empty windows in between emit no messages.
    AverageJob(spark, feed.topic, target, drain).run()
    assert sorted(read_published_averages(spark, target)) == [
        ("A", 5, 15),
        ("A", 20, 2),
        ("A", 45, 7),
    ]


def test_stop_times_out_when_flush_blocks(spark, feed, target, live):
    unblock_flush = threading.Event()

    class BlockingFlushJob(AverageJob):
        def flush(self):
            unblock_flush.wait(120)

    job = (
        BlockingFlushJob(
            spark, feed.topic, target, replace(live, flush_seconds=3, close_seconds=1)
        )
        .start()
        .catch_up()
    )
    report = job.stop()
    assert (report.unflushed, report.unclosed) == (
        ("home",),
        ("home",),
    ) and 3.5 < report.seconds < 5
    assert not job.query.isActive
    with pytest.raises(RuntimeError, match="still running"):
        job.start()
    unblock_flush.set()
    assert not job.wait().is_running()


def test_restart_publishes_only_new_or_corrected_windows(spark, feed, target, drain):
    feed.send((0, "A", 10), (0, "B", 1))
    AverageJob(spark, feed.topic, target, drain).run()
    AverageJob(spark, feed.topic, target, drain).run()
    assert sorted(read_published_averages(spark, target)) == [("A", 5, 10), ("B", 5, 1)]

    feed.send((1, "A", 20), (7, "A", 3))
    job = AverageJob(spark, feed.topic, target, drain).run()
    assert sorted(read_published_averages(spark, target)[2:]) == [
        ("A", 5, 15),
        ("A", 10, 3),
    ]
    assert_rows_equal(
        job.published().select("symbol", "n", "average"),
        [("A", 2, 15.0), ("A", 1, 3.0), ("B", 1, 1.0)],
    )
    assert_rows_equal(
        charts.get_corrected_points(target.read(spark)),
        [("A", T0 + 5, 15), ("A", T0 + 10, 3), ("B", T0 + 5, 1)],
    )


def test_hold_open_publishes_window_once_across_runs(spark, feed, target, drain):
    for batch in [(0, "A", 10)], [(1, "A", 20)], [(30, "A", 1)]:
        feed.send(*batch)
        AverageJob(spark, feed.topic, target, replace(drain, hold_open=True)).run()
    assert read_published_averages(spark, target) == [("A", 5, 15)]


def test_stop_mid_batch_causes_no_data_loss(spark, feed, target, live):
    batch_started = threading.Event()

    class SignalingJob(AverageJob):
        def process_checked(self, validated_df, label):
            batch_started.set()
            super().process_checked(validated_df, label)

    feed.send((0, "A", 10), (20, "A", 20))
    job = SignalingJob(spark, feed.topic, target, live).start()
    assert batch_started.wait(120)
    job.stop()
    AverageJob(spark, feed.topic, target, replace(live, drain=True)).run()
    assert sorted(read_published_averages(spark, target)) == [
        ("A", 5, 10),
        ("A", 25, 20),
    ]


def test_out_of_order_backlog_publishes_one_message_per_window(
    spark, feed, target, drain
):
    for batch in [(100, "A", 1)], [(0, "A", 2)], [(101, "A", 3)], [(1, "A", 4)]:
        feed.send(*batch)
    AverageJob(spark, feed.topic, target, drain).run()
    assert sorted(read_published_averages(spark, target)) == [
        ("A", 5, 3),
        ("A", 105, 2),
    ]


@pytest.mark.parametrize("after_sending", [False, True])
def test_publish_failure_causes_no_data_loss_or_duplicates(
    spark, feed, target, live, after_sending
):
    class FlakyTopic:
        def publish(self, messages, label):
            if after_sending:
                target.publish(messages, label)
            raise OSError("the broker went away")

    feed.send((0, "A", 10), (18, "A", 20))
    with pytest.raises(StreamingQueryException, match="the broker went away"):
        AverageJob(spark, feed.topic, FlakyTopic(), live).start().catch_up()
    AverageJob(spark, feed.topic, target, live).start().catch_up().stop()
    assert read_published_averages(spark, target) == [("A", 5, 10)]
    AverageJob(spark, feed.topic, target, replace(live, drain=True)).run()
    assert read_published_averages(spark, target) == [("A", 5, 10), ("A", 20, 20)]


def test_invalid_messages_are_quarantined_and_reported(spark, feed, target, drain):
    feed.send((0, "A", 10), (1, None, 20), (2, "A", "n/a"))
    feed.send((20, "A", "n/a"))
    reports = []
    job = AverageJob(
        spark, feed.topic, target, drain, by_symbol=False, on_batch=reports.append
    ).run()
    assert published(spark, target) == [{"timestamp": T0 + 5, "average": 15}]
    assert [report[1:4] for report in reports] == [(3, 1, 15), (1, 1, None)]
    assert [report.seconds for report in reports] == [
        progress.batchDuration / 1000 for progress in job.query.recentProgress
    ]
    assert_rows_equal(
        job.rejects().select("payload", "reason"),
        [(make_quote_payload("A", "n/a"), "bad_price")] * 2,
    )


def test_reporting_triggers_no_spark_action_and_retried_batch_is_reported_once(
    spark, feed, drain
):
    reports, spark_job_counts = [], []

    class CountingJob(QuoteJob):
        def process(self, batch_df, label):
            tracker = spark.sparkContext.statusTracker()
            job_group = uuid.uuid4().hex
            spark.sparkContext.setJobGroup(job_group, "one batch")
            super().process(batch_df, label)
            spark_job_counts.append(len(tracker.getJobIdsForGroup(job_group)))

        def process_checked(self, validated_df, label):
            if not spark_job_counts:
                spark_job_counts.append(None)
                raise OSError("lost the cluster")

    feed.send((0, "A", 10), (1, "A", "n/a"))
    feed.add([])
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        CountingJob(spark, feed.topic, drain, on_batch=reports.append).run()
    feed.send((0, "A", 1), (1, "A", 2))
    with patch("tickloom.sources.quote_loads.use_all_cores", lambda df: df):
        CountingJob(spark, feed.topic, drain, on_batch=reports.append).run()
    assert [report[1:4] for report in reports] == [
        (2, 1, 10),
        (0, 0, None),
        (2, 0, 1.5),
    ]
    # The quarantine write is the only Spark job in the batch.
    assert spark_job_counts[-1] == 1


def test_strict_mode_fails_on_invalid_message(spark, feed, target, drain):
    feed.send((0, "A", "n/a"))
    with pytest.raises(StreamingQueryException, match="bad_price"):
        AverageJob(spark, feed.topic, target, drain, strict=True).run()


def test_job_without_input_publishes_nothing(spark, feed, target, drain):
    assert AverageJob(spark, feed.topic, target, drain).run().published().count() == 0
    assert published(spark, target) == []


@pytest.mark.parametrize(
    ("by_symbol", "expected"),
    [
        (True, [("A", 1, 15), ("B", 1, 60), ("A", 3, 7)]),
        (False, [(None, 1, 30), (None, 3, 7)]),
    ],
)
def test_batch_averages_ignore_arrival_times(
    spark, feed, target, drain, by_symbol, expected
):
    feed.send((0, "A", 10), (999, "A", 20), (5, "B", 60))
    feed.send((0, "A", "n/a"))
    feed.send((0, "A", 7))
    clock = iter(F.lit(at(second)) for second in (1, 2, 3))
    BatchAverageJob(
        spark, feed.topic, target, drain, by_symbol=by_symbol, clock=lambda: next(clock)
    ).run()
    assert (
        sorted(read_published_averages(spark, target), key=lambda message: message[1:])
        == expected
    )


def test_single_batch_averages_entire_topic(spark, odd_dir):
    result = services.live_batch_average_job(spark, odd_dir)
    expected_sql = f"SELECT symbol, avg(price) FROM ({equivalent_sql.load('typed_ticks')}) GROUP BY symbol"
    assert_rows_equal(
        result.select("symbol", "average"), run_sql(odd_dir, expected_sql)
    )
    assert len(set(rows_of(result, "sent_at"))) == 1
