"""Tests for the daily analytics and audit queries, using small inputs with hand-computed results."""

import json
import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    create_arrow_table,
    assert_rows_equal,
    at,
    make_quote_payload,
)
from tickloom import schemas
from tickloom.plans.catalog import all_queries

DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables, leaving all other tables empty."""

    def run_query(name, **tables):
        for table, schema in schemas.TABLE_SCHEMAS.items():
            pq.write_table(
                create_arrow_table(tables.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def day(offset):
    return START.date() + timedelta(days=offset)


def closes(**prices_by_symbol):
    """Build one tick per symbol per day. A price of None skips that day."""
    daily_prices = [
        (symbol, i, price)
        for symbol, prices in prices_by_symbol.items()
        for i, price in enumerate(prices)
    ]
    return [
        (symbol, at(i * DAY), float(price))
        for symbol, i, price in daily_prices
        if price
    ]


def test_daily_bars_skip_invalid_prices_and_missing_days(run):
    ticks = [
        ("A", at(second), price)
        for second, price in enumerate([10.0, 14.0, 0.0, 8.0, 12.0, math.nan])
    ]
    assert_rows_equal(
        run("daily_bars", tick_history=[*ticks, ("A", at(3 * DAY), 15.0)]),
        [
            ("A", day(0), 10.0, 14.0, 8.0, 12.0, 4, 11.0, None, None),
            ("A", day(3), *[15.0] * 4, 1, 15.0, 12.0, 0.25),
        ],
    )


def test_top_movers_break_ties_by_symbol_and_exclude_unchanged_prices(run):
    result = run(
        "top_movers",
        tick_history=closes(b=[8, 10], B=[4, 5], C=[2, 4], D=[5, 5], E=[8, 6]),
    )
    assert_rows_equal(
        result.select("side", "mover_rank", "stock_symbol", "daily_return"),
        [
            ("gain", 1, "C", 1.0),
            ("gain", 2, "B", 0.25),
            ("gain", 3, "b", 0.25),
            ("loss", 1, "E", -0.25),
        ],
    )


def test_market_index_compounds_clipped_returns(run):
    result = run("market_index", tick_history=closes(A=[10, 20, 18], B=[100, 90, None]))
    assert_rows_equal(
        result, [(day(1), 2, 1, 1, 0.05, 105.0), (day(2), 1, 0, 1, -0.1, 94.5)]
    )


def test_beta_is_two_when_only_one_of_two_symbols_moves(run):
    result = run(
        "market_beta",
        tick_history=closes(A=[64, 72] * 11, B=[5] * 22, short=[None] * 22 + [1, 2]),
    )
    assert_rows_equal(result, [("A", 21, 2.0, 1.0), ("B", 21, 0.0, None)])


def test_max_drawdown_reports_peak_trough_and_recovery(run):
    assert_rows_equal(
        run(
            "max_drawdown",
            tick_history=closes(A=[8, 6, 16, 16, 4, 4, 16], rising=[1, 2], sunk=[4, 3]),
        ),
        [
            ("A", 0.75, 16.0, at(2 * DAY), at(4 * DAY), at(6 * DAY)),
            ("rising", 0.0, 1.0, at(0), at(0), None),
            ("sunk", 0.25, 4.0, at(0), at(DAY), None),
        ],
    )


def test_rolling_volatility_of_alternating_prices(run):
    expected = math.log(2) * math.sqrt(20 / 19 * 252)
    assert_rows_equal(
        run("rolling_volatility", tick_history=closes(A=[1, 2] * 10 + [1])),
        [("A", day(20), day(1), expected)],
    )


def test_price_trend_fits_exponential_growth(run):
    doubling_prices = [None if n == 4 else 3 * 2**n for n in range(11)]
    assert_rows_equal(
        run("price_trend_fit", tick_history=closes(A=doubling_prices, B=[1] * 9)),
        [("A", 10, 3.0, 2.0, 3.0 * 2**17)],
    )


def test_offset_audit_detects_gaps_duplicates_and_out_of_order_timestamps(run):
    rows = [
        (7, seq, at(second), None)
        for seq, second in [(10, 0), (11, 5), (11, 5), (15, 4), (17, 4)]
    ]
    assert_rows_equal(
        run("topic_offset_audit", quote_messages=rows),
        [("quote_messages", 7, 4, 1, 10, 17, 4, 3, 1)],
    )


def test_ingest_rate_drops_incomplete_block(run):
    rows = [(0, 2 * n, at(n * n), None) for n in range(25)]
    assert_rows_equal(
        run("ingest_rate", quote_messages=rows),
        [(0, 0, 0, 18, at(81), 81.0), (0, 1, 20, 38, at(361), 280.0)],
    )


def test_outage_ends_on_success_or_time_gap(run):
    replies = [
        (0, 500, None),
        (1, None, None),
        (1, 200, None),
        (2, 503, None),
        (2, 200, "[]"),
        (3, 429, None),
    ]
    rows = [
        (reply_id, "A", at(second), *reply)
        for reply_id, (second, *reply) in enumerate([*replies, (9, 404, None)])
    ]
    assert_rows_equal(
        run("provider_outages", provider_replies=rows),
        [
            ("A", at(0), at(1), 2, 3, at(2)),
            ("A", at(3), at(3), 1, 1, None),
            ("A", at(9), at(9), 1, 1, None),
        ],
    )


def test_stale_run_requires_ten_identical_ticks(run):
    prices = [1.0] * 9 + [2.0] * 5 + [None] + [2.0] * 5
    rows = [(0, seq, at(seq), "A", price, START) for seq, price in enumerate(prices)]
    assert_rows_equal(
        run("stale_quote_runs", ticks=[*rows, rows[0]]),
        [("A", 0, 9, 2.0, START, 10, at(9), at(19))],
    )


def make_ticks(*seconds_and_prices):
    """Build ticks for symbol A with the trade time equal to the arrival time."""
    return [
        (0, seq, at(time), "A", float(price), at(time))
        for seq, (time, price) in enumerate(seconds_and_prices)
    ]


def make_listing_quotes(*listings):
    """Build one quote message per (symbol, provider ID, exchange) tuple, one second apart."""
    payloads = [
        json.dumps([dict(zip(("StockSymbol", "ID", "Index"), listing))]).encode()
        for listing in listings
    ]
    return [(0, seq, at(seq), payload) for seq, payload in enumerate(payloads)]


def heard(*points):
    payloads = [
        json.dumps({"symbol": "A", "timestamp": x, "average": y}) for x, y in points
    ]
    return [
        (seq, "average-price", at(seq), payload) for seq, payload in enumerate(payloads)
    ]


def test_crossover_requires_sign_change(run):
    result = run(
        "moving_average_crossovers", tick_history=closes(A=[10] * 19 + [5, 15, 30, 30])
    )
    assert_rows_equal(result, [("A", day(21), "up", 14.0, 11.0)])


def test_gaps_up_to_one_minute_are_forward_filled(run):
    result = run(
        "gap_filled_averages", ticks=make_ticks((0, 1), (1, 3), (65, 5), (135, 7))
    )
    filled = [("A", at(second), 0, 2.0, True) for second in range(5, 65, 5)]
    observed = [
        ("A", at(second), n, average, False)
        for second, n, average in [(0, 2, 2.0), (65, 1, 5.0), (135, 1, 7.0)]
    ]
    assert_rows_equal(result, filled + observed)


def test_time_weighted_average_holds_price_until_next_tick_or_five_seconds(run):
    result = run("time_weighted_average", ticks=make_ticks((0, 10), (1, 20), (58, 25)))
    assert_rows_equal(
        result,
        [
            ("A", START, 8_000_000, (10 + 5 * 20 + 2 * 25) / 8),
            ("A", at(60), 3_000_000, 25.0),
        ],
    )


def test_feed_comparison_includes_windows_missing_from_one_feed(run):
    ticks = make_ticks((1, 10), (2, 20), (60, 5))
    result = run(
        "feed_comparison",
        quote_messages=[(0, 0, START, make_quote_payload("A", 30))],
        ticks=ticks,
    )
    assert_rows_equal(
        result,
        [("A", START, 1, 30.0, 2, 15.0, 2.0), ("A", at(60), 0, None, 1, 5.0, None)],
    )


def test_outliers_use_lower_median_of_minutes_with_enough_ticks(run):
    ticks = make_ticks(
        *enumerate([89, 90, 100, 104, 110, 1000]), (60, 1), (61, 1), (62, 500)
    )
    assert_rows_equal(
        run("price_outliers", ticks=ticks).select("seq", "median_price"),
        [(0, 100.0), (5, 100.0)],
    )


def test_intraday_volatility_uses_minute_closing_prices(run):
    result = run(
        "intraday_volatility",
        ticks=make_ticks((0, 999), (59, 1), (60, math.e**3), (600, 1 / math.e)),
    )
    assert_rows_equal(result, [("A", day(0), 2, 5.0, 4.0)])


def test_reverted_listing_creates_new_version(run):
    quotes = make_listing_quotes(
        ("A", "1", "N"),
        ("A", "1", "N"),
        ("A", "", "X"),
        ("A", "1", None),
        ("A", "1", "N"),
    )
    versions = [
        (1, "N", at(0), at(3), 2),
        (2, None, at(3), at(4), 1),
        (3, "N", at(4), None, 1),
    ]
    assert_rows_equal(
        run("symbol_listing_versions", quote_messages=quotes).drop(
            "symbol", "provider_id"
        ),
        versions,
    )


def test_aliases_are_grouped_transitively_by_provider_id(run):
    quotes = make_listing_quotes(
        ("C", "2"), ("B", "2"), ("B", "1"), ("A", "1"), ("D", ""), ("E", "")
    )
    expected = [
        *((symbol, "A", 3, 2) for symbol in "ABC"),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]
    assert_rows_equal(run("symbol_alias_groups", quote_messages=quotes), expected)


def test_relayed_messages_are_matched_on_payload_bytes(run):
    sent = [(0, seq, START, payload.encode()) for seq, payload in enumerate("abbcd")]
    arrivals = [(1, "b"), (2, "c"), (9, "c"), (6, "d"), (7, "e")]
    received = [
        (seq, "average-price", at(time), payload)
        for seq, (time, payload) in enumerate(arrivals)
    ]
    tables = {
        "average_messages": sent,
        "channel_messages": [*received, (9, "other", START, "a")],
    }
    verdicts = [(b"a", "lost"), (b"b", "short"), (b"c", "repeated"), (b"e", "foreign")]
    assert_rows_equal(
        run("relay_delivery_audit", **tables).select("payload", "verdict"), verdicts
    )
    assert_rows_equal(run("relay_latency", **tables), [(START, 4, 3, 1, 3.0, 6.0)])


def test_downsampling_keeps_first_last_min_and_max_points(run):
    result = run(
        "series_downsample",
        channel_messages=heard((10, 5), (20, 9), (30, 9), (40, 1), (299, 4), (300, 2)),
    )
    assert_rows_equal(
        result.select("seq", "bucket_points"), [(0, 5), (1, 5), (3, 5), (4, 5), (5, 1)]
    )


def test_series_refresh_appends_and_keeps_last_hundred_points(run):
    saved_points = [{"x": float(x), "y": 1.0} for x in range(99)]
    saved_series = [
        (1, 0, "A", saved_points),
        (2, 0, "A", None),
        (3, 0, "B", saved_points[:1]),
    ]
    result = run(
        "saved_series_refresh",
        saved_series=saved_series,
        channel_messages=heard((7, 2), (3, 4)),
    )
    new_points = [(7.0, 2.0), (3.0, 4.0)]
    old_points = [(float(x), 1.0) for x in range(99)]
    assert_rows_equal(
        result.select("series_id", "n_new", "points"),
        [
            (1, 2, old_points[1:] + new_points),
            (2, 2, new_points),
            (3, 0, old_points[:1]),
        ],
    )


def test_polling_load_counts_one_call_per_watched_symbol_per_second(run):
    commands = [
        (0, at(1800), "A", "ADD"),
        (1, at(3000), "B", "ADD"),
        (2, at(7200 + 900), "A", "REMOVE"),
    ]
    expected = [(START, 2400.0), (at(3600), 7200.0), (at(7200), 4500.0)]
    assert_rows_equal(
        run("polling_load", watch_commands=commands).select("period_start", "calls"),
        expected,
    )


def test_availability_deduplicates_replies(run):
    responses = [
        (0, 200, "[]"),
        (0, 200, "[]"),
        (1, 200, None),
        (2, None, None),
        (3, 429, "slow down"),
    ]
    replies = [
        (reply_id, "A", START, status, payload)
        for reply_id, status, payload in responses
    ]
    expected = [
        (START, outcome, 1, 0.25)
        for outcome in ("ok", "no_payload", "timeout", "throttled")
    ]
    assert_rows_equal(run("provider_availability", provider_replies=replies), expected)
