"""Tests that late-arriving rows reprocess only the affected date partitions, not the full history."""

import os

import pytest

from tests.support import (
    FileStreamFeed,
    assert_rows_equal,
    at,
    create_df,
    published,
    make_quote_payload,
)
from tickloom import schemas
from tickloom.functions.times import SECOND
from tickloom.sources import spans
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.boards import QuoteBoardJob
from tickloom.streaming.failover import FailoverJob
from tickloom.streaming.job import JobSettings
from tickloom.streaming.signals import PriceJumpJob
from tickloom.streaming.subscribed import SubscribedAverageJob

DAY = 86_400


def make_tick(seq, seconds, price, symbol="A"):
    return 0, seq, at(seconds), symbol, float(price), at(seconds)


@pytest.fixture
def drain(tmp_path):
    return JobSettings(str(tmp_path / "home"), drain=True)


@pytest.fixture
def feed(tmp_path):
    return FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)


@pytest.fixture
def days_read(monkeypatch):
    """Record the date partitions read from each state table, as day offsets from the start date."""
    days_by_table = {}
    original_read = KeyedTable.read_unmerged

    def read_with_tracking(table, parts):
        days = days_by_table.setdefault(table.folder.path.rpartition("/")[2], set())
        days.update(part.day and (part.day - at(0).date()).days for part in parts)
        return original_read(table, parts)

    monkeypatch.setattr(KeyedTable, "read_unmerged", read_with_tracking)
    return days_by_table


def test_late_tick_reprocesses_only_its_partition_and_the_next_tick(
    spark, feed, drain, days_read, tmp_path
):
    target = FolderTopic(str(tmp_path / "alerts"))
    price_by_day = {0: 100, 1: 200, 2: 100, 4: 110, 5: 110, 6: 300, 7: 300}
    feed.add(
        make_tick(10 * day + n, day * DAY + n, price)
        for day, price in price_by_day.items()
        for n in range(3)
    )
    PriceJumpJob(spark, feed.topic, target, drain).run()
    feed.add([make_tick(100, 7 * DAY + 60, 300)])
    PriceJumpJob(spark, feed.topic, target, drain).run()
    assert sorted(alert["seq"] for alert in published(spark, target)) == [
        10,
        20,
        40,
        60,
    ]

    days_read.clear()
    feed.add([make_tick(101, 2 * DAY + 60, 109)])
    job = PriceJumpJob(spark, feed.topic, target, drain).run()
    assert days_read["ticks"] == {2, 7} and days_read["sent"] <= {2, 4}
    assert {
        (alert["seq"], alert["withdrawn"]) for alert in published(spark, target)[4:]
    } == {(101, False), (40, True)}
    assert_rows_equal(
        job.published().select("seq", "previous_price"),
        [(10, 100.0), (20, 200.0), (101, 100.0), (60, 110.0)],
    )


def test_late_ticks_and_commands_reprocess_only_affected_partitions(
    spark, feed, drain, days_read, tmp_path
):
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)

    def run_and_get_counts():
        days_read.clear()
        job = SubscribedAverageJob(
            spark, feed.topic, commands.topic, str(tmp_path / "totals"), drain
        ).run()
        return {
            (row.symbol, (row.start - int(at(0).timestamp())) // DAY): row.n
            for row in collect_rows(job)
        }

    def collect_rows(job):
        return (
            job.read()
            .selectExpr("symbol", "unix_seconds(window_start) AS start", "n")
            .collect()
        )

    feed.add(
        make_tick(day, day * DAY, 1, symbol) for day in range(6) for symbol in "AB"
    )
    commands.add(
        [
            (0, at(0), "A", "ADD"),
            (10, at(0), "B", "ADD"),
            (20, at(3 * DAY - 1), "B", "REMOVE"),
        ]
    )
    expected = {("A", day): 1 for day in range(6)} | {("B", day): 1 for day in range(3)}
    assert run_and_get_counts() == expected

    feed.add([make_tick(50, DAY + 1, 1), make_tick(51, 5 * DAY + 1, 1)])
    assert run_and_get_counts() == (expected := expected | {("A", 1): 2, ("A", 5): 2})
    assert days_read["ticks"] == {1, 5} and "commands" not in days_read

    commands.add([(15, at(2 * DAY - 1), "B", "REMOVE")])
    del expected["B", 2]
    assert run_and_get_counts() == expected
    assert days_read["ticks"] == {2, 3}


def test_late_quote_retracts_backup_ticks_and_reads_only_their_partitions(
    spark, feed, drain, days_read, tmp_path
):
    quotes = FileStreamFeed(tmp_path / "quotes")
    midnight = 10 * 3600

    def run_job():
        days_read.clear()
        return FailoverJob(
            spark, quotes.topic, feed.topic, str(tmp_path / "log"), drain
        ).run()

    boundary_times = [
        midnight - 2.000001,
        midnight - 2,
        midnight + 3,
        midnight + 3.000001,
    ]
    feed.add(
        [
            *(
                make_tick(seq, time, 1)
                for seq, time in enumerate([*boundary_times, 3 * DAY, 5 * DAY])
            ),
            make_tick(6, midnight, 1, "B"),
        ]
    )
    assert run_job().read().count() == 7

    quotes.add(
        [
            (0, 0, at(midnight - 2), make_quote_payload("A", -1)),
            (0, 1, at(midnight), make_quote_payload("B", "n/a")),
        ]
    )
    job = run_job()
    assert days_read["log"] == days_read["cover"] == {0, 1}
    assert_rows_equal(job.withdrawn().select("seq"), [(1,), (2,)])
    assert_rows_equal(job.rejects().select("reason"), [("bad_price",)])

    feed.add([make_tick(2, boundary_times[2], 1), make_tick(3, boundary_times[3], 1)])
    job = run_job()
    assert days_read["cover"] == {1} and not days_read["log"]
    assert_rows_equal(
        job.read().select("feed", "seq"),
        [("primary", 0), *(("backup", seq) for seq in (0, 3, 4, 5, 6))],
    )


def test_quote_board_finds_previous_close_for_late_trade(spark, feed, drain, tmp_path):
    history_df = create_df(
        spark,
        [(s, at(day * DAY), 10.0 + day) for day in range(5) for s in "AB"],
        schemas.STORED_TICK_SCHEMA,
    )
    feed.add([make_tick(0, 9 * DAY, 28)])
    feed.add([make_tick(1, 2 * DAY, 11, "B"), make_tick(2, 0, 5, "C")])
    job = QuoteBoardJob(
        spark, feed.topic, history_df, str(tmp_path / "board"), drain
    ).run()
    assert_rows_equal(
        job.read().select("symbol", "price_ratio"),
        [("A", 2.0), ("B", 1.0), ("C", None)],
    )


def test_late_tick_reads_edge_partitions_only_up_to_adjacent_ticks_of_its_symbol(
    spark, feed, drain, days_read, tmp_path
):
    def run_job(*rows):
        days_read.clear()
        feed.add(rows)
        return PriceJumpJob(
            spark, feed.topic, FolderTopic(str(tmp_path / "alerts")), drain
        ).run()

    constant_price_ticks = [
        make_tick(day, day * DAY, 100) for day in (0, 280, 299, 300, 301, 700)
    ]
    run_job(
        *constant_price_ticks,
        make_tick(1000, 0, 50, "rare"),
        make_tick(1001, 700 * DAY, 50, "rare"),
    )
    run_job(make_tick(701, 700 * DAY + 1, 100))

    run_job(make_tick(2000, 300 * DAY + 1, 200), make_tick(2001, 300 * DAY, 7, "new"))
    assert days_read["edges"] == {299, 300, 301}

    job = run_job(
        make_tick(2002, 300 * DAY, 60, "rare"), make_tick(2003, 699 * DAY, 100)
    )
    expected = [(2000, 100.0), (301, 200.0), (2002, 50.0), (1001, 60.0)]
    assert_rows_equal(job.published().select("seq", "previous_price"), expected)


def test_restored_file_is_ingested_regardless_of_modification_time(
    spark, feed, drain, tmp_path
):
    quotes = FileStreamFeed(tmp_path / "quotes")
    for seq, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        feed.add([make_tick(seq, seq, 1)])
        os.utime(feed.path / f"{seq}.parquet", (mtime, mtime))
        job = FailoverJob(
            spark, quotes.topic, feed.topic, str(tmp_path / "log"), drain
        ).run()
    assert_rows_equal(job.read().select("seq"), [(0,), (1,)])


def test_time_ranges_isolate_outliers_and_merge_smallest_gaps_first(spark, monkeypatch):
    def get_time_ranges(*seconds):
        time_ranges = spans.TimeRanges.of(
            create_df(spark, [(at(second),) for second in seconds], "time timestamp"),
            "time",
        )
        return [
            tuple(micros / SECOND - at(0).timestamp() for micros in bounds)
            for bounds in time_ranges.bounds
        ]

    assert get_time_ranges() == []
    assert get_time_ranges(10, 14_399, 14_400, 14_402, 9 * DAY) == [
        (10, 10),
        (14_399, 14_402),
        (9 * DAY, 9 * DAY),
    ]
    monkeypatch.setattr(spans, "MAX_SPANS", 2)
    assert get_time_ranges(10, 14_399, 14_400, 14_402, 9 * DAY) == [
        (10, 14_402),
        (9 * DAY, 9 * DAY),
    ]
