"""Tests for failover, price alerts, schema drift and the topic dashboard, using hand-computed cases."""

import json
import math
import random

import pytest

from tests.support import START, FileStreamFeed, assert_rows_equal, at, create_df
from tickloom import schemas
from tickloom.functions.times import SECOND
from tickloom.operators import alerts, drift, failover
from tickloom.operators.charts import get_corrected_points
from tickloom.streaming.alerts import PriceAlertJob
from tickloom.streaming.dashboard import TopicDashboardJob
from tickloom.streaming.job import JobSettings


@pytest.fixture
def drain(tmp_path):
    return JobSettings(str(tmp_path / "home"), drain=True)


@pytest.mark.parametrize("patience", [1, 7])
def test_coverage_matches_range_join(spark, patience):
    rng = random.Random(patience)
    schema = "symbol string, arrival_ts timestamp"
    primary = [(rng.choice("AB"), rng.randrange(-400, 400) / 2) for _ in range(90)]
    backup = [
        (symbol, half_seconds / 2)
        for symbol in "ABC"
        for half_seconds in range(-420, 420)
    ]
    feed_dfs = [
        create_df(spark, [(symbol, at(time)) for symbol, time in feed], schema)
        for feed in (primary, backup)
    ]
    flagged_df = failover.flag_covered(
        feed_dfs[1],
        failover.compute_coverage(feed_dfs[0], patience * SECOND),
        patience * SECOND,
    )
    expected = [
        (
            s,
            at(t),
            any(
                s == primary_symbol and t - patience <= primary_time <= t
                for primary_symbol, primary_time in primary
            ),
        )
        for s, t in backup
    ]
    assert_rows_equal(flagged_df, expected)


def test_alert_thresholds_use_only_valid_points(spark):
    points = [
        {"x": None, "y": y} for y in (5.0, None, math.nan, math.inf, 0.0, 3.0)
    ] + [None]
    saved_series = [
        (1, 9, "A", points),
        (2, 9, "A", points[1:5]),
        (3, 9, "", points),
        (4, 9, "A", None),
    ]
    alerts_df = alerts.build_breakout_alerts(
        create_df(spark, saved_series, schemas.SAVED_SERIES_SCHEMA)
    )
    assert_rows_equal(alerts_df, [(1, "above", 9, "A", 5.0), (1, "below", 9, "A", 3.0)])


def test_alert_records_earliest_tick_strictly_beyond_threshold(spark, drain, tmp_path):
    feed = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    alert_rules = [
        (1, "above", 0, "A", 10.0),
        (1, "below", 0, "A", 5.0),
        (2, "above", 0, "A", 12.0),
    ]

    def run_and_get_trigger_seqs(*ticks):
        feed.add((0, second, at(second), "A", price, None) for second, price in ticks)
        job = PriceAlertJob(
            spark,
            create_df(spark, alert_rules, schemas.ALERT_SCHEMA),
            feed.topic,
            f"{tmp_path}/alerts",
            drain,
        )
        return [
            row.seq for row in job.run().read().orderBy("series_id", "side").collect()
        ]

    assert run_and_get_trigger_seqs(
        (1, 10.0), (2, 5.0), (3, -1.0), (7, 20.0), (8, 11.0), (7, 20.0)
    ) == [7, None, 7]
    alert_rules.append((3, "below", 0, "A", 15.0))
    assert run_and_get_trigger_seqs((6, 12.0), (9, 30.0), (10, 4.0)) == [6, 10, 7, 6]


def test_field_drift_reports_field_types_per_hour(spark):
    # Synthetic quotes, including deliberate edge cases and malformed JSON.
    first_hour_payloads = [
        r'[{"p": "1", "a\"{": null, "n": {"p": 1, "p": 2}, "p": "2"}, {"later": 1}]',
        r' [ {"p": 1e999, "P": false, "": ["\\"], "n": "{"} ] ',
        '[{"p": 1}] trailing',
        '[{"p": 1, "cut": ',
        '["p"]',
    ]
    rows = [
        (1, seq, at(9 - seq), payload.encode())
        for seq, payload in enumerate(first_hour_payloads)
    ]
    rows += [
        (2, 0, at(3600), b'[{"p": -0.5}]'),
        (0, 7, at(3600), b'[{"p": 3}]'),
        (0, 8, at(3601), b"[{}]"),
    ]
    first_hour_fields = [("p", "string", 0), ('a"{', "null", 0), ("n", "object", 0)]
    first_hour_fields += [
        ("p", "number", 1),
        ("P", "boolean", 1),
        ("", "array", 1),
        ("n", "string", 1),
    ]
    expected = [
        (START, name, json_type, 1, 0.5, 1, seq, True)
        for name, json_type, seq in first_hour_fields
    ]
    expected += [
        (at(3600), "p", "number", 2, 2 / 3, 0, 7, False),
        (at(3600), "p", "absent", 1, 1 / 3, 0, 8, True),
    ]
    assert_rows_equal(
        drift.detect_field_drift(
            create_df(spark, rows, schemas.MESSAGE_SCHEMA), required=["p"]
        ),
        expected,
    )


def test_latest_arrival_across_partitions_overwrites_point(spark, drain, tmp_path):
    averages = FileStreamFeed(tmp_path / "averages")
    commands = FileStreamFeed(tmp_path / "commands", schemas.COMMAND_SCHEMA)

    def make_average_message(partition, seq, arrival, x, y):
        return (
            partition,
            seq,
            at(arrival),
            json.dumps({"symbol": "A", "timestamp": x, "average": y}).encode(),
        )

    averages.add(
        [
            make_average_message(1, 0, 20, 1.0, 1),
            make_average_message(1, 1, 20, 1.0000001, 2),
            make_average_message(1, 2, 9, 1e300, 3),
        ]
    )
    older_messages = [make_average_message(2, n, 10 + n, n - 50, 5) for n in range(40)]
    averages.add(
        [make_average_message(0, 99, 20, 1.0, 4), *older_messages, (3, 0, at(20), None)]
    )
    commands.add([(0, at(10), "A", "ADD")])
    job = TopicDashboardJob(
        spark, averages.topic, commands.topic, str(tmp_path / "series"), drain, size=3
    ).run()
    assert_rows_equal(
        job.read(), [("A", at(10), 3, [(-11.0, 5.0), (1.0, 1.0), (1.0000001, 2.0)])]
    )
    # The far-future point must not prevent the job from evicting points that can never be displayed.
    assert job.points.read().count() < 10
    assert_rows_equal(
        get_corrected_points(averages.topic.read(spark)).where("x = 1").select("y"),
        [(1.0,)],
    )
