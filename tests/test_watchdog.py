"""Watchdog tests: clock-driven timeouts, late data, and comparison with a reference implementation."""

import random
from collections import Counter

import pytest

from tests.support import (
    FileStreamFeed,
    assert_rows_equal,
    at,
    make_live_settings,
    published,
    wait_until,
)
from tickloom import schemas
from tickloom.functions.times import SECOND
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.job import JobSettings
from tickloom.streaming.watchdog import WatchdogJob


@pytest.fixture
def feed(tmp_path):
    return FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)


@pytest.fixture
def target(tmp_path):
    return FolderTopic(str(tmp_path / "status"))


def add(feed, arrivals):
    feed.add(
        (0, seq, at(seconds), symbol, None, None)
        for seq, (symbol, seconds) in enumerate(arrivals)
    )


def heard(spark, topic):
    start = at(0).timestamp()
    return [
        (m["symbol"], m["timestamp"] - start, m["status"], m["withdrawn"])
        for m in published(spark, topic)
    ]


def reference_status_changes(arrivals, timeout):
    changes = set()
    for symbol, time in arrivals:
        symbol_times = [
            other_time
            for other_symbol, other_time in arrivals
            if other_symbol == symbol
        ]
        if not any(time - timeout <= other_time < time for other_time in symbol_times):
            changes.add((symbol, time, "live"))
        if not any(time < other_time <= time + timeout for other_time in symbol_times):
            changes.add((symbol, time + timeout, "silent"))
    return changes


def test_silent_feed_is_reported_once_on_timeout(spark, feed, target, tmp_path):
    settings = make_live_settings(tmp_path / "home")
    add(feed, [("A", 1), ("A", 31), ("B", 2), ("", 3), (None, 4)])
    job = WatchdogJob(spark, feed.topic, target, settings).start().catch_up()
    settings.clock.move_to(69)
    initial_messages = [
        ("A", 1, "live", False),
        ("B", 2, "live", False),
        ("B", 32, "silent", False),
    ]
    assert sorted(heard(spark, target)) == initial_messages
    settings.clock.move_to(70)
    assert heard(spark, target)[3:] == [("A", 61, "silent", False)]

    add(feed, [("B", 100)])
    job.catch_up()
    settings.clock.move_to(110)
    wait_until(lambda: len(heard(spark, target)) == 5)
    job.stop()
    assert heard(spark, target)[4:] == [("B", 100, "live", False)]


@pytest.mark.parametrize("patience", [7, 30])
def test_unretracted_messages_match_reference_after_late_data_and_restarts(
    spark, feed, target, tmp_path, patience
):
    rng = random.Random(patience)
    start_times = [0, 3600 - 5 * patience, 36_000 - 5 * patience]
    arrivals = [
        (rng.choice("AAB"), rng.choice(start_times) + rng.randrange(12 * patience))
        for _ in range(120)
    ]
    settings = JobSettings(str(tmp_path / "home"), drain=True)
    for end, start in zip([40, 117, 119, 120], [0, 35, 117, 119]):
        add(feed, arrivals[start:end])
        job = WatchdogJob(spark, feed.topic, target, settings, patience * SECOND).run()
        net_counts = Counter()
        for *change, withdrawn in heard(spark, target):
            net_counts[tuple(change)] += -1 if withdrawn else 1
            assert net_counts[tuple(change)] in (0, 1)
        assert set(+net_counts) == reference_status_changes(arrivals[:end], patience)
    assert 0 in net_counts.values()
    assert_rows_equal(
        job.published(),
        [(symbol, at(time), status) for symbol, time, status in +net_counts],
    )


def test_rejects_timeout_shorter_than_window(spark, feed, target, tmp_path):
    with pytest.raises(ValueError, match="patience"):
        WatchdogJob(spark, feed.topic, target, JobSettings(str(tmp_path)), 4 * SECOND)
