"""Tests that a job group flushes from upstream to downstream and that its stages share two shutdown timeouts."""

import logging
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    START,
    FileStreamFeed,
    make_live_settings,
    published,
    wait_until,
)
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.job import BatchJob, JobGroup


class CopyJob(BatchJob):
    def __init__(self, spark, source, settings):
        super().__init__(spark, settings)
        self.source = source
        self.target = FolderTopic(settings.path("out"))
        self.is_flushed = False

    def stream(self):
        return self.source.stream(self.spark)

    def process(self, batch_df, label):
        self.target.publish(batch_df, label)

    def flush(self):
        self.is_flushed = True


@pytest.fixture
def feed(tmp_path):
    return FileStreamFeed(tmp_path / "feed")


@pytest.fixture
def chain(spark, feed, tmp_path):
    """Return a factory for a group of jobs a, b and c, each of which copies its upstream's output."""

    def make_group(**overrides):
        settings = make_live_settings(tmp_path, **overrides)
        upstream_by_job = {}
        upstream = None
        for name in "abc":
            job = CopyJob(
                spark, upstream.target if upstream else feed.topic, settings.stage(name)
            )
            upstream_by_job[job], upstream = upstream, job
        return JobGroup(upstream_by_job, settings)

    return make_group


def test_stop_flushes_pending_data_through_all_stages_without_waiting_for_trigger(
    spark, feed, chain
):
    group = chain(interval="1000 hours").start()
    wait_until(
        lambda: all(
            job.query.status["message"].startswith("Waiting") for job in group.jobs
        )
    )
    feed.add([(0, 0, START, b"1")])
    assert group.stop()[:2] == ((), ())
    assert published(spark, group.jobs[-1].target) == [1] and all(
        job.is_flushed for job in group.jobs
    )
    assert not group.is_running() and group.stop()[:2] == ((), ())


@pytest.mark.parametrize("drain", [False, True])
def test_stages_share_flush_deadline_and_next_run_recovers_from_timeout(
    spark, feed, chain, caplog, drain
):
    group = chain(flush_seconds=4, drain=drain)
    batch_started = threading.Event()

    def process_forever(*_):
        batch_started.set()
        spark.range(0, 1 << 60, 1, 1).agg(F.max(F.xxhash64("id"))).collect()

    group.jobs[0].process = process_forever
    feed.add([(0, 0, START, b"1")])
    group.start()
    assert batch_started.wait(120)
    with caplog.at_level(logging.WARNING):
        report = group.stop()
    assert (report.unflushed, report.unclosed) == (
        ("a", "b", "c"),
        (),
    ) and 4 <= report.seconds < 8
    assert "flush ran out of time after 4 seconds: a, b, c" in caplog.text
    assert not spark.streams.active and not any(job.is_flushed for job in group.jobs)
    wait_until(lambda: not spark.sparkContext.statusTracker().getActiveJobsIds())

    assert published(spark, chain(drain=True).run().jobs[-1].target) == [1]


def test_drain_does_not_flush_failed_stage_or_its_downstream(spark, feed, chain):
    group = chain(drain=True)
    group.jobs[1].process = lambda *_: 1 / 0
    feed.add([(0, 0, START, b"1")])
    with pytest.raises(ExceptionGroup) as exc_info:
        group.run()
    assert len(exc_info.value.exceptions) == 1
    assert [job.is_flushed for job in group.jobs] == [True, False, False]


def test_heartbeat_error_fails_job(spark, chain):
    job = chain().jobs[0]
    job.on_caught_up = lambda now: 1 / 0
    with pytest.raises(ZeroDivisionError):
        job.run()
    assert not job.query.isActive


def fail_after_writing(job, times):
    """Patch a job so each batch fails ``times`` times after publishing, and return the list of attempted labels."""
    original_process, attempts = job.process, []

    def process_then_fail(batch_df, label):
        original_process(batch_df, label)
        attempts.append(label)
        if attempts.count(label) <= times:
            raise ConnectionError("the storage went away")

    job.process = process_then_fail
    return attempts


def test_drain_keeps_restarting_while_making_progress(spark, feed, chain):
    group = chain(drain=True, restarts=1, pause_seconds=0)
    attempts = fail_after_writing(group.jobs[0], times=1)
    for seq in range(3):
        feed.add([(0, seq, START, str(seq).encode())])
    assert (
        published(spark, group.run().jobs[-1].target) == [0, 1, 2]
        and len(attempts) == 6
    )


def test_persistent_batch_failure_exhausts_restarts(feed, chain):
    job = chain(restarts=2, pause_seconds=0).jobs[0]
    attempts = fail_after_writing(job, times=99)
    feed.add([(0, 0, START, b"1")])
    with pytest.raises(StreamingQueryException, match="the storage went away"):
        job.run()
    assert len(attempts) == 3 and not job.is_flushed


def test_live_stage_restarts_without_interrupting_other_stages(spark, feed, chain):
    group = chain(restarts=1, pause_seconds=0)
    attempts = fail_after_writing(group.jobs[1], times=1)
    first_query, _, last_query = (job.query for job in group.start().jobs)
    feed.add([(0, 0, START, b"1")])
    wait_until(lambda: len(attempts) == 2)
    assert (
        first_query.isActive
        and last_query.isActive
        and all(job.is_running() for job in group.jobs)
    )
    assert group.stop()[:2] == ((), ()) and published(spark, group.jobs[-1].target) == [
        1
    ]


def test_stop_interrupts_restart_backoff_and_still_flushes(spark, feed, chain, caplog):
    job = chain(restarts=1, pause_seconds=60).jobs[0]
    fail_after_writing(job, times=1)
    feed.add([(0, 0, START, b"1")])
    job.start()
    wait_until(lambda: "a failed and resumes in 60 seconds" in caplog.text)
    report = job.stop()
    assert report[:2] == ((), ()) and report.seconds < 40
    assert job.is_flushed and published(spark, job.target) == [1]
