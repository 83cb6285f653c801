"""Tests that compare recurrences, subscription coverage and sketches with brute-force results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from tests.support import assert_rows_equal, at, create_df, rows_of, run_sql
from tickloom import schemas
from tickloom.operators import daily, recurrences, subscriptions
from tickloom.plans import audits, market
from tickloom.sources.dataset import load


def histories(spark, odd_dir):
    """Return the edge-case tick history plus random walks with steps near, far below and far above the reversal threshold."""
    rng, rows = random.Random(3), []
    for symbol, volatility in {
        "calm": 0.002,
        "edgy": 0.012,
        "jumpy": 0.03,
        "wild": 0.2,
    }.items():
        price = 100.0
        for second in range(1500):
            price = min(max(price * (1 + rng.gauss(0, volatility)), 90), 112)
            rows.append((symbol, at(second), round(price, 1)))
    return load(spark, odd_dir, "tick_history").unionByName(
        create_df(spark, rows, schemas.STORED_TICK_SCHEMA)
    )


def by_symbol(history_df):
    series = defaultdict(list)
    for symbol, time, price in rows_of(daily.get_valid_prices(history_df)):
        series[symbol].append((time, price))
    return {symbol: sorted(ticks) for symbol, ticks in series.items()}


@pytest.fixture(
    params=[(None, 10_000), (9, 10_000), (200, 7)],
    ids=["whole", "cut", "cut and in small batches"],
)
def history(request, spark, odd_dir, monkeypatch):
    slice_rows, batch_rows = request.param
    if slice_rows:
        request.getfixturevalue("tiny_slices")
        monkeypatch.setattr("tickloom.operators.timeline.TARGET_ROWS", slice_rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    yield histories(spark, odd_dir)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_exponential_average_matches_brute_force(history):
    expected = []
    for symbol, ticks in by_symbol(history).items():
        ema = ticks[0][1]
        for time, price in ticks:
            ema = 0.1 * price + 0.9 * ema
            expected.append((symbol, time, price, ema))
    assert_rows_equal(recurrences.exponential_average(history), expected)


def test_swings_match_brute_force(history):
    expected = []
    for symbol, ticks in by_symbol(history).items():
        swings, extreme = [], ticks[0]
        for time, price in ticks:
            kind = "trough" if len(swings) % 2 else "peak"
            if (kind == "peak" and price <= 0.95 * extreme[1]) or (
                kind == "trough" and price >= 1.05 * extreme[1]
            ):
                swings.append((symbol, len(swings) + 1, kind, *extreme, time))
                extreme = (time, price)
            else:
                extreme = (max if kind == "peak" else min)(
                    extreme, (time, price), key=lambda tick: tick[1]
                )
        expected += swings
    assert_rows_equal(recurrences.find_swings(history), expected)


def test_coverage_of_heavily_overlapping_subscriptions(spark, monkeypatch):
    monkeypatch.setattr(subscriptions, "_FAN_OUT", 4)
    rng = random.Random(5)
    arrivals = sorted(rng.randrange(400) / 4 for _ in range(150))
    periods = [sorted(rng.sample(range(-20, 420), 2)) for _ in range(100)]
    expected = []
    for open_seq, (start, end) in enumerate(
        (start / 4, end / 4) for start, end in periods
    ):
        period_arrivals = [second for second in arrivals if start <= second < end]
        max_gap = max(
            later - earlier
            for earlier, later in zip(
                [start, *period_arrivals], [*period_arrivals, end]
            )
        )
        covered_seconds = len(set(map(int, period_arrivals)))
        expected.append(
            (
                "A",
                open_seq,
                int((end - start) * 1e6),
                len(period_arrivals),
                covered_seconds,
                int(max_gap * 1e6),
            )
        )
    ticks_df = create_df(
        spark,
        [(0, seq, at(second), "A", None, None) for seq, second in enumerate(arrivals)],
        schemas.TICK_SCHEMA,
    )
    intervals_df = create_df(
        spark,
        [
            ("A", open_seq, at(start / 4), at(end / 4))
            for open_seq, (start, end) in enumerate(periods)
        ],
        "symbol string, open_seq bigint, valid_from timestamp, valid_to timestamp",
    )
    assert_rows_equal(subscriptions.compute_coverage(ticks_df, intervals_df), expected)


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    return f"{data_root}/sf0.1" if request.param == "large" else odd_dir


@pytest.mark.parametrize(
    ("query", "values", "levels", "tolerance"),
    [
        (
            market.approx_price_quantiles,
            "SELECT stock_symbol, list_sort(list(trade_price::DOUBLE)) FROM tick_history WHERE isfinite(trade_price)",
            (0.05, 0.5, 0.95),
            0.01,
        ),
        (
            audits.approx_delay_percentiles,
            "SELECT date_trunc('hour', arrival_ts), list_sort(list(epoch_us(arrival_ts) - epoch_us(trade_time))) "
            "FROM ticks WHERE trade_time IS NOT NULL",
            (0.5, 0.95, 0.99),
            0.002,
        ),
    ],
)
def test_approx_quantiles_are_within_rank_error(
    spark, data_dir, query, values, levels, tolerance
):
    exact = dict(rows_of(run_sql(data_dir, f"{values} GROUP BY 1")))
    rows = rows_of(query(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(exact)
    for key, n, min_value, max_value, *estimates in rows:
        assert (n, min_value, max_value) == (
            len(exact[key]),
            exact[key][0],
            exact[key][-1],
        )
        for quantile, estimate in zip(levels, estimates, strict=True):
            assert (
                bisect.bisect_left(exact[key], estimate)
                <= (quantile + tolerance) * n + 1
            )
            assert (
                bisect.bisect_right(exact[key], estimate)
                >= (quantile - tolerance) * n - 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', arrival_ts)
                                    WHEN 'day' THEN date_trunc('day', arrival_ts) END,
                  count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_time))
           FROM ticks, unnest(['hour', 'day', 'all']) grains(grain)
           WHERE symbol <> '' AND trade_time IS NOT NULL GROUP BY 1, 2""",
    )
    for actual, expected in zip(
        rows_of(audits.approx_distinct_counts(spark, data_dir)),
        rows_of(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_busiest_symbols_finds_all_heavy_hitters_within_error_bound(
    spark, data_dir
):
    arrivals = run_sql(
        data_dir,
        "SELECT date_trunc('hour', arrival_ts), symbol FROM ticks WHERE symbol <> ''",
    )
    counts = Counter(rows_of(arrivals))
    hourly_totals = Counter(hour for hour, _ in counts.elements())
    heavy_hitters = {
        (hour, symbol): stats
        for hour, symbol, *stats in rows_of(
            audits.approx_busiest_symbols(spark, data_dir)
        )
    }
    assert {
        key for key, n in counts.items() if n >= 0.01 * hourly_totals[key[0]]
    } <= heavy_hitters.keys()
    for (hour, symbol), (total, estimate) in heavy_hitters.items():
        assert total == hourly_totals[hour] and counts[hour, symbol] >= 0.005 * total
        assert abs(estimate - counts[hour, symbol]) <= 0.005 * total
