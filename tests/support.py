"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import time
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.job import JobSettings

START = datetime(2024, 3, 26, 14, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_quote_payload(
    symbol: object, price: object, time: str | None = "2024-03-26T14:00:00Z"
) -> bytes:
    return json.dumps(
        [{"StockSymbol": symbol, "LastTradePrice": price, "LastTradeDateTime": time}]
    ).encode()


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def messages(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    """Create a DataFrame with one message per payload, one second apart in a single topic partition."""
    return create_df(
        spark,
        [(0, seq, at(seq), payload) for seq, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


class FileStreamFeed:
    """A streaming source directory that tests add files to. Each file becomes one micro-batch."""

    def __init__(self, path: Path, schema: str = schemas.MESSAGE_SCHEMA):
        path.mkdir(parents=True, exist_ok=True)
        self.path = path
        self.topic = FolderTopic(str(path), schema, files_per_batch=1)

    def add(self, rows: Iterable[Sequence] | pa.Table) -> None:
        table = (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(rows, self.topic.schema)
        )
        file_index = len(list(self.path.iterdir()))
        staging_path = self.path / f"_{file_index}"
        pq.write_table(table, staging_path)
        # The file source processes files in modification time order.
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        staging_path.rename(self.path / f"{file_index}.parquet")


def published(spark: SparkSession, topic: FolderTopic) -> list:
    """Return a topic's parsed JSON messages in offset order."""
    return [
        json.loads(row.payload)
        for row in topic.read(spark).orderBy("seq").select("payload").collect()
    ]


def wait_until(condition: Callable[[], object], seconds: float = 90) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


class FakeClock:
    """A job clock frozen at ``seconds`` after ``START`` until a test changes it."""

    def __init__(self, seconds: float = 0):
        self.seconds = seconds
        self.readings = 0

    def __call__(self) -> float:
        self.readings += 1
        return at(self.seconds).timestamp()

    def move_to(self, seconds: float) -> None:
        """Set the time and wait until a running job's heartbeat has processed the change."""
        self.seconds, initial_readings = seconds, self.readings
        wait_until(lambda: self.readings >= initial_readings + 2)


def make_live_settings(home: Path | str, **changes) -> JobSettings:
    """Return job settings with a short trigger interval, a frozen clock and generous timeouts for slow machines."""
    defaults = {
        "interval": "100 milliseconds",
        "flush_seconds": 120,
        "close_seconds": 120,
        "clock": FakeClock(),
    }
    return JobSettings(str(home), **defaults | changes)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as plain tuples with UTC timestamps, in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns)),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence] | pa.Table | DataFrame
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, other values exactly."""
    actual_rows = rows_of(actual)
    if isinstance(expected, pa.Table | DataFrame):
        expected_rows = rows_of(expected)
    else:
        expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for i, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        assert _is_close(left, right), f"row {i} is {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {(actual_rows + expected_rows)[:3]}"


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point rounding cannot reorder rows."""
    exact_values = [
        (i, value)
        for i, value in enumerate(row)
        if not isinstance(value, float | tuple | None)
    ]
    return repr(exact_values), [
        f"{value:.6e}" if isinstance(value, float) else repr(value is None)
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
