"""Tests for recovering quotes from a job's quarantine and replaying messages from the archive."""

import uuid

from tests.support import FileStreamFeed, assert_rows_equal, at, make_quote_payload
from tickloom import cli
from tickloom.sources.quote_loads import recover_quotes
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.job import JobSettings
from tickloom.streaming.store import TickStoreJob

HOUR = 3600


def test_recovered_quotes_are_upserted_in_arrival_order(spark, tmp_path):
    prices = {
        "NEW": ["1,000", "1,001"],
        "LAST": ["999", "$1,002"],
        "FIRST": ["1,003", "998"],
        "SAME": ["5", "$5"],
    }
    payloads = [
        make_quote_payload(symbol, price)
        for symbol, symbol_prices in prices.items()
        for price in symbol_prices
    ]
    payloads += [
        make_quote_payload("UNCLEAR", "12,50"),
        make_quote_payload("", "1,000"),
        make_quote_payload("TIMELESS", "1,000", None),
        b"[",
        None,
    ]
    feed = FileStreamFeed(tmp_path / "quotes")
    namespace = f"market_{uuid.uuid4().hex}"
    root = str(tmp_path / "market")
    feed.add((0, seq, at(seq), payload) for seq, payload in enumerate(payloads))
    table = TickTable(spark, namespace, "ticks", root)
    job = TickStoreJob(
        spark, feed.topic, table, JobSettings(str(tmp_path / "home"), drain=True)
    ).run()

    outcomes_df = recover_quotes(job.quarantine, table).select(
        "stock_symbol", "outcome"
    )
    assert_rows_equal(
        outcomes_df, [("NEW", "inserted"), ("LAST", "updated"), ("SAME", "same")]
    )
    cli.main(
        [
            "recover",
            job.quarantine.path,
            namespace,
            "ticks",
            "--root",
            root,
            "--output",
            str(tmp_path / "again"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "again")).select("outcome"), [("same",)] * 3
    )
    assert_rows_equal(
        table.read().drop("trade_time"),
        [("NEW", 1001.0), ("LAST", 1002.0), ("FIRST", 998.0), ("SAME", 5.0)],
    )


def test_replay_is_idempotent_and_preserves_messages_in_time_range(spark, tmp_path):
    sent_rows = [
        (hour % 2, hour, at(hour * HOUR), None if hour == 20 else bytes([hour, 255]))
        for hour in range(0, 70, 5)
    ]
    FileStreamFeed(tmp_path / "quotes").add(sent_rows)
    archive_path = str(tmp_path / "archive")
    target_path = str(tmp_path / "replayed")
    cli.main(
        [
            "archive",
            str(tmp_path / "quotes"),
            archive_path,
            "--home",
            str(tmp_path / "home"),
            "--drain",
        ]
    )
    for _ in range(2):
        cli.main(
            [
                "replay",
                archive_path,
                target_path,
                "--start",
                at(5 * HOUR).isoformat(),
                "--end",
                at(40 * HOUR).isoformat(),
            ]
        )
        assert_rows_equal(FolderTopic(target_path).read(spark), sent_rows[1:8])
