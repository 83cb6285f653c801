"""Test point-in-time (as-of) reads of the tick table against a linear scan."""

import uuid

import pytest

from tests.support import assert_rows_equal, at, create_df
from tickloom import cli, schemas
from tickloom.sources.tick_table import TickTable

HOUR = 3600
HISTORY = [("BUSY", at(hour * HOUR), float(hour)) for hour in range(200)]
HISTORY += [
    ("OLD", at(-500 * HOUR), 1.0),
    ("LATE", at(150 * HOUR), 2.0),
    ("VOID", at(0), None),
    ("OTHER", at(0), 3.0),
]
REQUESTED_SYMBOLS = ["BUSY", "BUSY", "OLD", "LATE", "VOID", "UNKNOWN", None]


@pytest.fixture
def namespace():
    return f"market_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, namespace, tmp_path):
    table = TickTable(spark, namespace, "ticks", str(tmp_path / "market"))
    table.load(create_df(spark, HISTORY, schemas.STORED_TICK_SCHEMA))
    return table


def symbols(spark, names):
    return create_df(spark, [(name,) for name in names], "symbol string")


def expected_latest_ticks(as_of):
    return {
        tick[0]: tick
        for tick in HISTORY
        if tick[0] in REQUESTED_SYMBOLS and tick[1] <= as_of
    }.values()


def test_returns_latest_tick_before_and_after_compaction(spark, table):
    assert_rows_equal(
        table.read_as_of(symbols(spark, REQUESTED_SYMBOLS), at(150 * HOUR)),
        expected_latest_ticks(at(150 * HOUR)),
    )
    table.compact()
    for as_of in map(at, [-501 * HOUR, 150 * HOUR - 1, 150 * HOUR, 999 * HOUR]):
        assert_rows_equal(
            table.read_as_of(symbols(spark, REQUESTED_SYMBOLS), as_of),
            expected_latest_ticks(as_of),
        )


def test_prunes_to_one_segment_and_upserts_override_compacted_rows(
    spark, table, namespace, tmp_path
):
    assert table.compact().index().where("stock_symbol = 'BUSY'").count() >= 8
    input_files = table.read_as_of(
        symbols(spark, ["BUSY"]), at(100 * HOUR)
    ).inputFiles()
    assert sum(str(tmp_path / "market") in file for file in input_files) == 1

    ticks = [
        ("BUSY", 7.0, at(100 * HOUR)),
        ("BUSY", 8.0, at(100 * HOUR + 1)),
        ("OLD", 9.0, at(-600 * HOUR)),
    ]
    table.upsert(
        create_df(
            spark,
            [(0, seq, at(0), *tick) for seq, tick in enumerate(ticks)],
            schemas.TICK_SCHEMA,
        ),
        "later",
    )
    path_args = [
        "--root",
        str(tmp_path / "market"),
        "--output",
        str(tmp_path / "found"),
    ]
    cli.main(
        [
            "as-of",
            namespace,
            "ticks",
            at(100 * HOUR).isoformat(),
            "BUSY",
            "OLD",
            *path_args,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(path_args[-1]),
        [("BUSY", at(100 * HOUR), 7.0), ("OLD", at(-500 * HOUR), 1.0)],
    )
