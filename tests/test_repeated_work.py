"""Tests that jobs avoid redundant scans and recomputation, and that these optimizations handle edge-case rows."""

import json
import math
import random
from collections import Counter

import pytest

from tests.support import (
    FileStreamFeed,
    assert_rows_equal,
    at,
    create_df,
    make_quote_payload,
)
from tickloom import schemas
from tickloom.operators.subscriptions import filter_within_subscriptions
from tickloom.sources.folders import Folder
from tickloom.sources.keyed_table import KeyedTable
from tickloom.streaming import dashboard
from tickloom.streaming.failover import FailoverJob
from tickloom.streaming.job import JobSettings
from tickloom.streaming.subscribed import SubscribedAverageJob

PERIODS_SCHEMA = "symbol string, valid_from timestamp, valid_to timestamp"
ARRIVALS_SCHEMA = "symbol string, arrival_ts timestamp, id bigint"


@pytest.fixture
def drain(tmp_path):
    return JobSettings(str(tmp_path / "home"), drain=True)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans, write_once = {}, Folder.write_once

    def spy_write_once(folder, name, df, *args):
        plans[folder.path.rpartition("/")[2]] = physical_plan(df)
        return write_once(folder, name, df, *args)

    monkeypatch.setattr(Folder, "write_once", spy_write_once)
    return plans


def physical_plan(df):
    return df._jdf.queryExecution().sparkPlan()


def count_scans(plan):
    """Count a plan's scans by source type: ``files``, ``cache`` or ``other``."""
    scan_types = {"FileSourceScanExec": "files", "InMemoryTableScanExec": "cache"}
    leaves = plan.collectLeaves()
    return Counter(
        scan_types.get(leaves.apply(i).getClass().getSimpleName(), "other")
        for i in range(leaves.size())
    )


def test_sliced_input_is_scanned_once_and_sorted_without_digest(spark, tiny_slices):
    arrivals_df = create_df(
        spark, [("A", at(second), second) for second in range(600)], ARRIVALS_SCHEMA
    ).persist()
    # Most slices contain no subscription boundary, so their state is carried forward from earlier slices.
    filtered_df = filter_within_subscriptions(
        arrivals_df,
        create_df(
            spark, [("A", at(10), at(300)), ("A", at(500), None)], PERIODS_SCHEMA
        ),
    )
    plan = physical_plan(filtered_df)
    assert_rows_equal(
        filtered_df.select("id"),
        [(second,) for second in (*range(10, 300), *range(500, 600))],
    )
    arrivals_df.unpersist()
    assert count_scans(plan)["cache"] == 1
    window_nodes = [line for line in plan.toString().splitlines() if "Window" in line]
    assert len(window_nodes) == 2 and not any("digest" in line for line in window_nodes)


@pytest.mark.parametrize("copies", [2, 900])
def test_subscription_filter_matches_range_join(spark, tiny_slices, copies):
    rng = random.Random(copies)
    periods = [
        (rng.choice("AB"), at(start), at(start + rng.randrange(-3, 25)))
        for start in range(0, 200, 15)
    ]
    periods += [
        ("A", at(230), None),
        ("no rows", at(0), None),
        ("", at(0), None),
        (None, at(0), None),
    ]
    rows = [
        (rng.choice(["A", "A", "B", "C", "", None]), at(rng.randrange(250)), row_id)
        for row_id in range(900)
    ]
    rows += [("A", None, 0), *[("A", at(230), None)] * copies]

    def is_subscribed(symbol, arrival_ts):
        return any(
            symbol == period_symbol
            and start <= arrival_ts
            and (not end or arrival_ts < end)
            for period_symbol, start, end in periods
        )

    expected = [row for row in rows if row[0] and row[1] and is_subscribed(*row[:2])]
    assert_rows_equal(
        filter_within_subscriptions(
            create_df(spark, rows, ARRIVALS_SCHEMA),
            create_df(spark, periods, PERIODS_SCHEMA),
        ),
        expected,
    )


def test_backlog_is_averaged_without_rereading_ticks(spark, drain, written, tmp_path):
    ticks = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)

    def compute_averages():
        return (
            SubscribedAverageJob(
                spark, ticks.topic, commands.topic, str(tmp_path / "totals"), drain
            )
            .run()
            .read()
        )

    prices = [
        ("A", 1.0),
        ("A", 4.0),
        ("A", None),
        ("A", math.nan),
        (None, 2.0),
        ("", 2.0),
        ("B", 2.0),
    ]
    rows = [
        (0, seq, at(1 + seq / 2), symbol, price, None)
        for seq, (symbol, price) in enumerate(prices)
    ]
    ticks.add([*rows, rows[0]])
    symbol_actions = [
        ("A", "ADD"),
        ("A", None),
        (None, "ADD"),
        ("", "ADD"),
        ("B", "add"),
    ]
    commands.add(
        [
            (seq, at(0), *symbol_action)
            for seq, symbol_action in enumerate(symbol_actions)
        ]
        * 2
    )
    assert_rows_equal(compute_averages(), [("A", at(0), 3, 2.0)])
    assert count_scans(written["periods"]) == {"files": 1}
    assert count_scans(written["totals"]) == {"files": 1, "cache": 1}

    ticks.add([])
    commands.add([(8, at(1.5), "A", "REMOVE"), (9, at(4), "B", "ADD")])
    assert_rows_equal(compute_averages(), [("A", at(0), 2, 1.0), ("B", at(0), 1, 2.0)])
    assert count_scans(written["periods"]) == {"files": 3}


def make_average_record(seq, arrival_seconds, symbol, timestamp, average):
    return (
        seq % 2,
        seq,
        at(arrival_seconds),
        json.dumps(
            {"symbol": symbol, "timestamp": timestamp, "average": average}
        ).encode(),
    )


@pytest.fixture
def chart(spark, drain, tmp_path, monkeypatch):
    """Return a function that appends a batch and runs a dashboard limited to two points per symbol.

    The threshold is lowered so that small test batches take the large-batch reduction path.
    """
    monkeypatch.setattr(dashboard, "REDUCE_FROM", 1)
    average_feed = FileStreamFeed(tmp_path / "averages")
    command_feed = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)

    def run_batch(averages, commands):
        average_feed.add(averages)
        command_feed.add(commands)
        return dashboard.TopicDashboardJob(
            spark,
            average_feed.topic,
            command_feed.topic,
            f"{tmp_path}/series",
            drain,
            size=2,
        ).run()

    return run_batch


def test_dashboard_resolves_corrections_and_watchlist_once(chart, written):
    job = chart(
        [make_average_record(x, x, "A", x, 1) for x in range(9)],
        [(0, at(0), "A", "ADD")],
    )
    assert_rows_equal(job.read(), [("A", at(0), 2, [(7.0, 1.0), (8.0, 1.0)])])
    assert written["points"].toString().count("partial_max(struct(") == 1
    assert count_scans(written["series"]) == {"files": 3}


def test_resent_and_invalid_averages_do_not_evict_chart_points(chart):
    # The averages are synthetic, and some are deliberately invalid.
    points = [make_average_record(x, x, "A", x, 1) for x in range(9)]
    resent = [make_average_record(seq, 9, "A", 8, seq) for seq in range(10, 20)]
    corrected = [make_average_record(20, 30, "A", -0.0, 5)]
    invalid = [
        make_average_record(21, 9, None, 9, 1),
        make_average_record(22, 9, "A", None, 1),
        make_average_record(23, 9, "A", 9, None),
        (0, 24, at(9), None),
    ]
    symbol_actions = [("A", "ADD"), ("no points", "ADD"), ("A", None), (None, "ADD")]
    job = chart(
        (points + resent + corrected + invalid) * 2,
        [
            (seq, at(0), *symbol_action)
            for seq, symbol_action in enumerate(symbol_actions)
        ]
        * 2,
    )
    empty_series = ("no points", at(0), 0, [])
    assert_rows_equal(
        job.read(), [("A", at(0), 2, [(7.0, 1.0), (8.0, 19.0)]), empty_series]
    )
    retained_df = job.points.read_unmerged(job.points.parts()).select("y", "at")
    assert_rows_equal(
        retained_df,
        [(5.0, at(30)), (1.0, at(5)), (1.0, at(6)), (1.0, at(7)), (19.0, at(9))],
    )

    job = chart([], [(5, at(7), "A", "REMOVE"), (6, at(8), "A", "ADD")])
    assert_rows_equal(
        job.read(), [("A", at(8), 2, [(0.0, 5.0), (8.0, 19.0)]), empty_series]
    )


@pytest.fixture
def merge_feeds(spark, drain, tmp_path):
    """Return a function that appends a batch to each feed and runs the failover job."""
    quotes = FileStreamFeed(tmp_path / "quotes")
    ticks = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)

    def run_batch(primary_rows, backup_rows):
        quotes.add(primary_rows)
        ticks.add(backup_rows)
        return FailoverJob(
            spark, quotes.topic, ticks.topic, str(tmp_path / "log"), drain
        ).run()

    return run_batch


def test_backlog_coverage_is_aggregated_and_read_once(
    merge_feeds, written, monkeypatch
):
    parts_read = Counter()
    read_unmerged = KeyedTable.read_unmerged

    def spy_read_unmerged(table, parts):
        parts_read[table] += len(parts)
        return read_unmerged(table, parts)

    monkeypatch.setattr(KeyedTable, "read_unmerged", spy_read_unmerged)
    job = merge_feeds(
        [(0, 0, at(1), make_quote_payload("A", 1))],
        [(0, second, at(second), "A", 2.0, None) for second in (6, 7)],
    )
    assert_rows_equal(job.read().select("feed", "seq"), [("primary", 0), ("backup", 7)])
    assert (
        parts_read[job.cover],
        written["cover"].toString().count("partial_min("),
    ) == (1, 1)


def test_failover_handles_invalid_and_duplicate_ticks_after_empty_first_batch(
    merge_feeds,
):
    assert merge_feeds([], []).read().isEmpty()

    # The quotes are synthetic, and most are deliberately invalid.
    payloads = [
        make_quote_payload("A", 1),
        make_quote_payload(None, 1),
        make_quote_payload("", 1),
        make_quote_payload("B", None),
        None,
    ]
    ticks = [("A", 2.0), ("B", 2.0), (None, 2.0), ("", 2.0), ("B", None)]
    primary_rows = [(0, seq, at(4), payload) for seq, payload in enumerate(payloads)]
    job = merge_feeds(
        primary_rows * 2,
        [(0, seq, at(9), *tick, None) for seq, tick in enumerate(ticks)] * 2,
    )
    assert_rows_equal(job.read().select("feed", "seq"), [("primary", 0), ("backup", 1)])

    job = merge_feeds([(0, 9, at(4), make_quote_payload("B", 1))], [])
    assert_rows_equal(
        job.read().select("feed", "seq"), [("primary", 0), ("primary", 9)]
    )
    assert_rows_equal(job.withdrawn().select("feed", "seq"), [("backup", 1)])
