"""Generate a small synthetic dataset of edge cases for the tests.

It has the same tables as the sample data, but with frequent ties, duplicates, nulls, out-of-order
timestamps and malformed payloads. The data is skewed: one symbol accounts for over a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tickloom import schemas

EDGE_CASE_NAMES = ["HOT"] * 6 + [
    "hot",
    "HOT ",
    " ",
    "O'X\\\"",
    "É",
    "É",
    "\U0001f4c8",
    "￮",
    "",
    None,
]
INVALID_NUMBERS = [None, float("nan"), float("inf"), -float("inf"), 0.0, -1.25]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"[null]",
    b"[{}]",
    b"null",
    b'[{"Stock',
    b"\xff\xfe[]",
    b"{'a': 1}",
    b"<html>",
]

# Timestamps in the live feeds span this date boundary.
MIDNIGHT = datetime(2024, 3, 28, tzinfo=UTC)


def write_tables(output_dir: Path, seed: int = 1) -> Path:
    generator = _EdgeCaseDataGenerator(seed)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.random.shuffle(rows)
        pq.write_table(create_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return output_dir


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.averages = [self._average() for _ in range(700)]

    def quote_messages(self) -> list[tuple]:
        return [
            (*metadata, self._or_broken(self._quote(metadata[2])))
            for metadata in self._places(600)
        ]

    def average_messages(self) -> list[tuple]:
        return [
            (*metadata, self._or_broken(self.pick(self.averages).encode()))
            for metadata in self._places(600)
        ]

    def channel_messages(self) -> list[tuple]:
        channels = ["average-price"] * 12 + [
            "Average-Price",
            "average-price ",
            "heartbeat",
        ]
        payloads = [
            *self.averages,
            *[None, "", "alive", '{"timestamp": 1, "average": "2"}'] * 5,
        ]
        return [
            (seq, self.pick(channels), time, self.pick(payloads))
            for seq, time in self._log(900)
        ]

    def ticks(self) -> list[tuple]:
        rows = [
            (
                *metadata,
                self.pick(EDGE_CASE_NAMES),
                self._price(),
                self._trade_time(metadata[2]),
            )
            for metadata in self._places(1200)
        ]
        stale_ticks = [
            (
                9,
                seq,
                MIDNIGHT + timedelta(seconds=seq),
                "STUCK",
                5.0 + seq // 12,
                MIDNIGHT,
            )
            for seq in range(40)
        ]
        return (
            rows
            + stale_ticks
            + self.random.choices(rows + stale_ticks, k=100)
            + [stale_ticks[0]] * 200
        )

    def tick_history(self) -> list[tuple]:
        prices = {("HOT", MIDNIGHT): 100.0, ("hot", MIDNIGHT): None}
        market_returns = [self.random.gauss(0, 0.03) for _ in range(45)]
        for symbol in [*filter(None, EDGE_CASE_NAMES), "FLAT", "BRIEF"]:
            price, volatility = 100.0, self.pick([0.005, 0.03])
            for day, market_return in enumerate(
                market_returns[: 5 if symbol == "BRIEF" else None]
            ):
                price *= 1 + market_return + self.random.gauss(0, volatility)
                for _ in range(self.pick([0, 1, 2, 2, 3, 3])):
                    time = datetime(2024, 2, 12, tzinfo=UTC) + timedelta(
                        days=day, minutes=self.pick([0, 20, 59, 1439])
                    )
                    stored_price = (
                        7.0
                        if symbol == "FLAT"
                        else round(price * self.pick([1] * 30 + [10]))
                    )
                    prices[symbol, time] = self.pick(
                        [stored_price] * 40 + INVALID_NUMBERS
                    )
        return [(*key, price) for key, price in prices.items()]

    def watch_commands(self) -> list[tuple]:
        operations = ["ADD"] * 6 + ["REMOVE"] * 4 + ["add", "REMOVE ", None]
        rows = [
            (seq, time, self.pick(EDGE_CASE_NAMES), self.pick(operations))
            for seq, time in self._log(300, jitter=200)
        ]
        early_time = MIDNIGHT - timedelta(hours=1)
        return [
            *rows,
            (10**12, early_time, "HOT", "REMOVE"),
            (10**12 + 1, early_time, "HOT", "ADD"),
            (-5, early_time, "STUCK", "ADD"),
        ]

    def provider_replies(self) -> list[tuple]:
        statuses = [200] * 5 + [500, 503, None]
        rows = [
            (
                reply_id,
                symbol,
                MIDNIGHT + timedelta(seconds=self.random.randint(-40, 40)),
                status,
                payload,
            )
            for reply_id in range(500)
            for symbol, payload in [
                (
                    self.pick(EDGE_CASE_NAMES),
                    self.pick(['[{"a": "é"}]', "[]", "[1]", None]),
                )
            ]
            for status in [404 if symbol == "hot" else self.pick(statuses)]
        ]
        quote_generator = _EdgeCaseDataGenerator(0)
        quote_replies = [
            (500 + second, "HOT", time, 200, quote_generator._quote(time).decode())
            for second in range(100)
            for time in [MIDNIGHT + timedelta(seconds=second)]
        ]
        return rows + quote_replies + self.random.choices(rows, k=30)

    def saved_series(self) -> list[tuple]:
        candidate_points = [
            {"x": 1.0, "y": 2.0},
            {"x": None, "y": 3.0},
            {"x": 0.5, "y": None},
            None,
        ]
        lengths = [0, 1, 60, 100, 150]
        return [
            (
                series_id,
                series_id % 7,
                self.pick([*EDGE_CASE_NAMES, "FLAT", "BRIEF", "UNKNOWN"]),
                self.pick([points] * 4 + [None]),
            )
            for series_id in range(60)
            for points in [self.random.choices(candidate_points, k=self.pick(lengths))]
        ]

    def _log(self, size: int, jitter: int = 6) -> list[tuple[int, datetime]]:
        """Generate increasing offsets with gaps, paired with timestamps that may tie, jump ahead or be out of order."""
        seq = self.random.randrange(10**10)
        seconds = -size * 0.6
        entries = []
        for _ in range(size):
            seq += self.pick([1] * 8 + [2, 1000])
            seconds += self.pick([0, 0, 0.25, 0.5, 1] * 12 + [5, 30, 65])
            entries.append(
                (
                    seq,
                    MIDNIGHT
                    + timedelta(
                        seconds=round(seconds * 4) / 4 - self.pick([0] * 5 + [jitter])
                    ),
                )
            )
        return entries

    def _places(self, size: int) -> list[tuple[int, int, datetime]]:
        return [
            (partition, *entry)
            for partition in range(3)
            for entry in self._log(size // 3)
        ]

    def _price(self) -> float | None:
        return self.pick(
            [100.0, 100.0, 101.5, 105.0, 95.0, 110.0, 89.75, 1000.0] * 5
            + INVALID_NUMBERS
        )

    def _trade_time(self, arrival_time: datetime) -> datetime | None:
        lag_seconds = self.pick([0, 0, 1, 10, 14, 15, 7200, -90, None])
        return (
            None
            if lag_seconds is None
            else arrival_time.replace(microsecond=0) - timedelta(seconds=lag_seconds)
        )

    def _quote(self, arrival_time: datetime) -> bytes:
        times = [
            f"{arrival_time:%Y-%m-%dT%H:%M:%SZ}",
            f"{arrival_time:%Y-%m-%dT%H:%MZ}",
        ] * 5 + ["2024-02-30T10:00Z", "", None]
        prices = ["100.25", "99", 75, 12.5, " 1e2 ", "-3", "0", "0.0078125"] * 3 + [
            "1,234.50",
            "NaN",
            "1e999",
            None,
        ]
        fields = {
            "StockSymbol": self.pick(EDGE_CASE_NAMES),
            "LastTradePrice": self.pick(prices),
            "LastTradeDateTime": self.pick(times),
            "Index": self.pick(["NORTH"] * 8 + ["SOUTH", None]),
        }
        instrument_id = str(EDGE_CASE_NAMES.index(fields["StockSymbol"]) // 2)
        fields["ID"] = self.pick(
            [instrument_id] * 40 + ["", None, f"shared{int(instrument_id) // 2}"]
        )
        return json.dumps(
            [fields] * self.pick([1] * 9 + [2]), ensure_ascii=self.pick([True, False])
        ).encode()

    def _average(self) -> str:
        time = (
            MIDNIGHT.timestamp() + self.random.randint(-400, 400) + self.pick([0, 0.5])
        )
        return json.dumps(
            {
                "timestamp": time,
                "symbol": self.pick(EDGE_CASE_NAMES),
                "average": self.pick([self._price(), 7]),
            }
        )

    def _or_broken(self, payload: bytes) -> bytes | None:
        return self.pick([payload] * 100 + MALFORMED_PAYLOADS)
