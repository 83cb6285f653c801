"""Writes to keyed tables, the tick table and the hourly table are idempotent and atomic."""

import math
import uuid
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_rows_equal,
    at,
    create_df,
    messages,
    make_quote_payload,
    rows_of,
)
from tickloom import schemas
from tickloom.sources import keyed_table
from tickloom.sources.folders import ManagedFolder
from tickloom.sources.hourly_table import HourlyAverages
from tickloom.sources.keyed_table import KeyedTable, merge_by_aggregation
from tickloom.sources.quote_loads import merge_quotes
from tickloom.sources.tick_table import TickTable

DAY = 86_400
COUNTS_SCHEMA = "name string, time timestamp, n bigint"


def create_counts_table(spark, path):
    return KeyedTable(
        spark,
        str(path),
        COUNTS_SCHEMA,
        merge_by_aggregation(["name", "time"], n=F.sum),
        "time",
    )


def ticks(spark, *rows):
    """Build a tick DataFrame from (seq, symbol, price, trade time in seconds) tuples, arriving in seq order."""
    tick_rows = [
        (0, seq, at(seq), symbol, price, at(time)) for seq, symbol, price, time in rows
    ]
    return create_df(spark, tick_rows, schemas.TICK_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return TickTable(
        spark, f"market_{uuid.uuid4().hex}", "ticks", str(tmp_path / "market")
    )


@pytest.fixture
def failing_commits(monkeypatch):
    """Return a context manager in which every write fails just before it is committed."""

    def raise_connection_error(*_):
        raise OSError("lost the connection")

    class CommitFailureInjector:
        def __enter__(self):
            monkeypatch.setattr(ManagedFolder, "move_to", raise_connection_error)

        def __exit__(self, exc_type, *_):
            monkeypatch.undo()
            assert exc_type is OSError
            return True

    return CommitFailureInjector()


def test_missing_table_is_empty(spark, tmp_path):
    assert create_counts_table(spark, tmp_path / "none").read().count() == 0


def test_upsert_is_idempotent_per_label(spark, tmp_path):
    df = create_df(
        spark, [("a", START, 1), ("a", START, 2), (None, START, 5)], COUNTS_SCHEMA
    )
    for label in ("first", "second", "first"):
        create_counts_table(spark, tmp_path).upsert(df, label)
    assert_rows_equal(
        create_counts_table(spark, tmp_path).read(),
        [("a", START, 6, 2), (None, START, 10, 2)],
    )


def test_commit_compaction_preserves_rows_and_bounds_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    monkeypatch.setattr(keyed_table, "GRACE_SECONDS", 0)
    previous_run_table = create_counts_table(spark, tmp_path)
    first_commit = previous_run_table.upsert(
        create_df(spark, [("a", at(-DAY), 1)], COUNTS_SCHEMA), "0"
    )
    table = create_counts_table(spark, tmp_path)
    for batch_id in range(1, 9):
        table.upsert(
            create_df(spark, [("a", START, batch_id)], COUNTS_SCHEMA), str(batch_id)
        )
    assert_rows_equal(
        table.read().drop("revision"), [("a", at(-DAY), 1), ("a", START, 36)]
    )
    assert {part.commit[:2] for part in table.parts()} == {(1, 8), (9, 9)}
    # The table deletes its own compacted commits but leaves the previous run's for manual cleanup.
    assert not table.has("1")
    assert (
        f"{tmp_path}/{table.parts_of(first_commit)[0].folder}"
        in table.obsolete_folders()
    )


def test_upsert_keeps_latest_arrival_when_old_batch_is_replayed(spark, table):
    old_df = ticks(spark, (0, "AAA", 100.0, 0), (3, "BBB", 40.0, DAY))
    new_df = ticks(
        spark, (1, "AAA", 90.0, 0), (2, "AAA", 109.36, 2), (4, "BBB", 41.0, DAY)
    )
    for batch_id, batch_df in enumerate([old_df, new_df, old_df]):
        table.upsert(batch_df, str(batch_id))
    expected = [
        ("AAA", START, 90.0),
        ("AAA", at(2), 109.36000061035156),
        ("BBB", at(DAY), 41.0),
    ]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.table(table.name).drop("trade_date"), expected)
    assert_rows_equal(table.read(first_day=at(DAY).date()), expected[2:])


def test_prices_are_rounded_half_even_before_cast_to_float(spark, table):
    table.upsert(ticks(spark, (0, "A", 0.0078125, 0), (1, "B", 1e-7, 0)), "prices")
    assert [
        round(row.trade_price, 8)
        for row in table.read().orderBy("stock_symbol").collect()
    ] == [0.007812, 0]


def test_existing_table_is_preserved_and_reregistered(spark, tmp_path):
    namespace = f"market_{uuid.uuid4().hex}"
    TickTable(spark, namespace, "ticks", str(tmp_path)).upsert(
        ticks(spark, (0, "A", 1.0, 0)), "first"
    )
    # The second namespace simulates a new session with an empty catalog.
    for name in (namespace, f"{namespace}_again"):
        assert (
            spark.table(TickTable(spark, name, "ticks", str(tmp_path)).name).count()
            == 1
        )


def test_table_without_root_defaults_to_warehouse_dir(spark):
    table = TickTable(spark, f"market_{uuid.uuid4().hex}", "ticks")
    table.upsert(ticks(spark, (0, "A", 1.0, 0)), "first")
    assert spark.table(table.name).count() == 1


@pytest.mark.parametrize("name", ["", "a.b", "a`; DROP TABLE b", "../up"])
def test_rejects_unsafe_table_names(spark, name):
    with pytest.raises(ValueError, match="not a valid name"):
        TickTable(spark, "market", name)


def test_failed_upsert_preserves_data_and_merge_is_idempotent(
    spark, table, tmp_path, failing_commits
):
    stored_rows = [
        ("A", START, 1.0),
        ("B", START, None),
        ("C", START, 3.0),
        ("D", START, None),
    ]
    table.load(create_df(spark, stored_rows, schemas.STORED_TICK_SCHEMA))
    messages_df = messages(
        spark,
        [
            make_quote_payload("A", 1),
            make_quote_payload("B", 2),
            make_quote_payload("E", 5),
            b"[]",
        ],
    )
    with failing_commits:
        table.upsert(ticks(spark, (9, "A", 7.0, 0)), "doomed")
    assert_rows_equal(table.read(), stored_rows)

    first_df, second_df = (
        merge_quotes(messages_df, table, f"{tmp_path}/bad").drop("trade_time")
        for _ in range(2)
    )
    unmatched_rows = [("C", 3.0, "kept"), ("D", None, "kept")]
    assert_rows_equal(
        first_df,
        [
            ("A", 1.0, "same"),
            ("B", 2.0, "updated"),
            ("E", 5.0, "inserted"),
            *unmatched_rows,
        ],
    )
    assert_rows_equal(
        second_df,
        [("A", 1.0, "same"), ("B", 2.0, "same"), ("E", 5.0, "same"), *unmatched_rows],
    )


def test_downsampling_is_atomic_and_skips_recent_days(spark, table, failing_commits):
    old_rows = [
        ("A", at(0), 1.0),
        ("A", at(60), 2.0),
        ("A", at(120), float("nan")),
        ("A", at(3600), -1.0),
    ]
    unpriced_rows = [("A", at(-DAY), None)]
    recent_rows = [("A", at(DAY), None), ("A", at(DAY + 1), 5.0)]
    table.load(
        create_df(
            spark, old_rows + unpriced_rows + recent_rows, schemas.STORED_TICK_SCHEMA
        )
    )
    cutoff = at(DAY).date()
    with failing_commits:
        table.thin_before(cutoff)
    assert table.read().count() == 7

    for _ in range(2):
        table.thin_before(cutoff)
        assert_rows_equal(table.read(), [old_rows[1], old_rows[3], *recent_rows])
        assert spark.table(table.name).count() == 4
    assert len(table.files.commits()) == 2
    assert [Path(path).name for path in table.files.obsolete_folders()] == [
        "day=2024-03-25",
        "day=2024-03-26",
    ]

    table.upsert(ticks(spark, (0, "A", 9.0, 61)), "late")
    table.thin_before(cutoff)
    assert_rows_equal(table.read(), [("A", at(61), 9.0), old_rows[3], *recent_rows])


def make_skewed_history(spark, num_rows):
    """Generate ticks across ten days, with one hot symbol holding a third of the rows."""
    symbol = F.when(F.col("id") % 3 == 0, "HOT").otherwise(
        F.concat(F.lit("é"), F.col("id") % 299)
    )
    time = F.timestamp_seconds(
        START.timestamp() + F.col("id") % 10 * DAY + F.floor(F.col("id") / 10)
    )
    price = (
        F.when(F.col("id") % 50 > 0, F.col("id") % 7)
        .otherwise(float("nan"))
        .cast("float")
    )
    return (
        spark.range(num_rows)
        .select(symbol, time, price)
        .toDF("stock_symbol", "trade_time", "trade_price")
    )


def count_scanned_rows(df):
    """Execute the query and return the total number of rows read by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


@pytest.mark.parametrize("size", [3, 6000])
def test_segments_are_contiguous_ranges_of_bounded_size(spark, table, size):
    history_df = make_skewed_history(spark, size)
    table.load(history_df)
    segments = sorted(rows_of(table.compact().describe()))
    sorted_rows = sorted(rows_of(history_df))
    offset = 0
    for segment_id, (*id_and_bounds, n_rows, n_symbols, price_sum) in enumerate(
        segments
    ):
        rows, offset = sorted_rows[offset : offset + n_rows], offset + n_rows
        assert id_and_bounds == [
            segment_id,
            *rows[0][:2],
            *rows[-1][:2],
        ] and n_rows <= math.ceil(size / 8)
        assert (n_symbols, price_sum) == (
            len({row[0] for row in rows}),
            sum(row[2] for row in rows if row[2] >= 0),
        )
    assert offset == size and len(segments) <= 32
    assert_rows_equal(table.read(), history_df)


def test_symbol_filter_prunes_most_of_compacted_table(spark, table):
    history_df = make_skewed_history(spark, 30_000)
    table.load(history_df)
    assert count_scanned_rows(table.read_symbols(["é7"])) == 30_000
    table.compact()
    assert count_scanned_rows(table.read_symbols(["é7"])) < 30_000 / 5
    assert (
        count_scanned_rows(table.read_symbols(["HOT"], at(DAY), at(2 * DAY)))
        < 30_000 / 5
    )
    assert table.read_symbols(["absent"]).inputFiles() == []

    predicate = F.col("stock_symbol").isin("é7", "HOT") & F.col("trade_time").between(
        at(DAY + 2), at(3 * DAY + 2)
    )
    symbols_df = create_df(
        spark, [("é7",), ("HOT",), ("HOT",), (None,)], "symbol string"
    )
    for symbols in (["é7", "HOT"], symbols_df):
        assert_rows_equal(
            table.read_symbols(symbols, at(DAY + 2), at(3 * DAY + 3)),
            history_df.where(predicate),
        )


def test_compaction_is_atomic_and_table_stays_writable(
    spark, table, tmp_path, failing_commits, monkeypatch
):
    def assert_table_rows(*expected):
        for df in (
            table.read(),
            table.read_symbols(["A", "B"]),
            spark.table(table.name).drop("trade_date"),
        ):
            assert_rows_equal(
                df, [(symbol, at(time), price) for symbol, time, price in expected]
            )

    table.upsert(ticks(spark, (5, "A", 1.0, 0), (6, "B", 2.0, DAY)), "first")
    with failing_commits:
        table.compact()
    assert_table_rows(("A", 0, 1.0), ("B", DAY, 2.0))
    assert table.compact().path == table.compact().path

    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    table.upsert(ticks(spark, (4, "A", 8.0, 0), (7, "A", 3.0, 60)), "second")
    outcomes_df = table.merge(ticks(spark, (8, "B", 4.0, DAY)), "third")
    assert_rows_equal(
        outcomes_df.where("outcome <> 'kept'").select("outcome"), [("updated",)]
    )
    assert_table_rows(("A", 0, 1.0), ("A", 60, 3.0), ("B", DAY, 4.0))

    table.thin_before(at(DAY).date())
    assert_table_rows(("A", 60, 3.0), ("B", DAY, 4.0))
    active_files = table.read().inputFiles() + spark.table(table.name).inputFiles()
    assert table.obsolete_folders() and not [
        path for path in table.obsolete_folders() if path in " ".join(active_files)
    ]
    assert (
        spark.table(
            TickTable(
                spark, f"again_{uuid.uuid4().hex}", "ticks", f"{tmp_path}/market"
            ).name
        ).count()
        == 2
    )


def test_hourly_loads_apply_late_data_without_double_counting(
    spark, tmp_path, failing_commits
):
    ticks_df = ticks(
        spark,
        (0, "A", 1.0, 0),
        (1, "A", 2.0, 59),
        (DAY, "A", 6.0, 10),
        (DAY + 1, None, 4.0, DAY),
    )
    table = HourlyAverages(spark, str(tmp_path))
    first_day = date(2024, 3, 26)
    table.load(ticks_df, first_day)
    with failing_commits:
        table.load(ticks_df, first_day + timedelta(days=1))
    assert_rows_equal(table.read(), [("A", START, 2, 3.0, 1.5, 1)])
    table.load_all(ticks_df)
    assert_rows_equal(
        table.read(), [("A", START, 3, 9.0, 3.0, 2), (None, at(DAY), 1, 4.0, 4.0, 1)]
    )
