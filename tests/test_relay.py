"""Tests that the relay delivers each partition in offset order and retries without sending duplicates."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START,
    FileStreamFeed,
    create_arrow_table,
    assert_rows_equal,
    at,
    create_df,
    messages,
)
from tickloom import cli, schemas
from tickloom.operators import audits
from tickloom.sources.channels import ClientChannels, DeliveryError, FolderChannels
from tickloom.streaming.job import JobSettings
from tickloom.streaming.relay import RelayJob, backfill


@pytest.fixture
def feed(tmp_path):
    """Return a feed of three partitions, each with offsets 10 to 39, shuffled into one file."""
    rows = [
        (partition, seq, START, f"{partition} {seq}".encode())
        for partition in range(3)
        for seq in range(10, 40)
    ]
    random.Random(0).shuffle(rows)
    feed = FileStreamFeed(tmp_path / "averages")
    feed.add(rows)
    return feed


@pytest.fixture
def relay(spark, feed, tmp_path):
    settings = JobSettings(str(tmp_path / "home"), drain=True)
    return lambda target: RelayJob(spark, feed.topic, "prices", target, settings).run()


@pytest.fixture
def server(tmp_path):
    """Return a factory for channels whose fake client appends payloads to one file.

    Creating a marker file named ``refuse <payload>`` makes the round trip containing that payload fail once.
    """

    class FakeClient:
        def pipeline(self, transaction):
            self.waiting = []
            return self

        def publish(self, channel, payload):
            self.waiting.append(payload.decode())

        def execute(self):
            for payload in self.waiting:
                if (failure_marker := tmp_path / f"refuse {payload}").exists():
                    failure_marker.unlink()
                    raise ConnectionResetError("the server went away")
            with open(tmp_path / "heard", "a") as log_file:
                log_file.write("".join(f"{payload}\n" for payload in self.waiting))
            self.waiting.clear()

        def close(self):
            self.waiting = None

    return partial(ClientChannels, FakeClient, pause_seconds=0, messages_per_trip=10)


def heard(directory):
    """Return the offsets the server received for each partition, in delivery order."""
    received = [
        tuple(map(int, line.split()))
        for line in (directory / "heard").read_text().splitlines()
    ]
    return [
        [seq for source_partition, seq in received if source_partition == partition]
        for partition in range(3)
    ]


def test_retry_resumes_from_high_water_mark(relay, server, tmp_path):
    (tmp_path / "refuse 1 25").touch()
    (tmp_path / "refuse 2 10").touch()
    relay(server())
    assert heard(tmp_path) == [list(range(10, 40))] * 3


def test_partition_failure_is_isolated_and_rerun_sends_only_undelivered_messages(
    relay, server, feed, tmp_path
):
    (tmp_path / "refuse 1 35").touch()
    with pytest.raises(
        StreamingQueryException, match="partition 1 failed.*the server went away"
    ):
        relay(server(attempts=1))
    all_offsets = list(range(10, 40))
    assert heard(tmp_path) == [all_offsets, all_offsets[:20], all_offsets]

    feed.add([(0, 3, START, b"0 3")])
    relay(server(attempts=1))
    assert heard(tmp_path) == [[*all_offsets, 3], all_offsets, all_offsets]


def test_folder_channels_receive_messages_in_offset_order(relay, tmp_path):
    relay(FolderChannels(str(tmp_path / "channels")))
    files = sorted(Path(tmp_path, "channels").rglob("*.parquet"))
    offsets = [
        (row["source_partition"], row["seq"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert offsets == [
        (partition, seq) for partition in range(3) for seq in range(10, 40)
    ]


def make_subscriber_log(payloads, channel="prices"):
    return [(seq, channel, START, payload) for seq, payload in enumerate(payloads)]


def test_find_undelivered_reports_latest_duplicates_of_a_payload(spark, tiny_slices):
    sent_df = messages(
        spark, [b"lost", b"heard", None, b"\xff", b"twice", *[b"often"] * 40]
    )
    log_df = create_df(
        spark,
        make_subscriber_log(
            ["heard", "twice", "twice", "foreign", None, *["often"] * 38]
        ),
        schemas.CHANNEL_SCHEMA,
    )
    undelivered_df = audits.find_undelivered(sent_df, log_df).select("seq", "payload")
    assert_rows_equal(
        undelivered_df, [(0, b"lost"), (3, b"\xff"), (43, b"often"), (44, b"often")]
    )


def test_backfill_resumes_after_failure_without_duplicates(
    spark, server, feed, tmp_path
):
    delivered = [
        f"{partition} {seq}"
        for partition in range(3)
        for seq in range(10, 15 if partition else 40)
    ]
    log_df = create_df(
        spark,
        make_subscriber_log(delivered) + make_subscriber_log(["1 20"], "elsewhere"),
        schemas.CHANNEL_SCHEMA,
    )

    def run_backfill():
        backfill(
            feed.topic.read(spark),
            log_df,
            "prices",
            server(attempts=1),
            str(tmp_path / "home"),
        )

    (tmp_path / "refuse 1 30").touch()
    with pytest.raises(DeliveryError):
        run_backfill()
    feed.add([(1, 40, START, b"1 40")])
    run_backfill()
    run_backfill()
    assert heard(tmp_path) == [[], list(range(15, 41)), list(range(15, 40))]


def test_cli_resend_filters_by_time_range(spark, tmp_path):
    FileStreamFeed(tmp_path / "sent").add(
        [(0, seq, at(seq), str(seq).encode()) for seq in range(6)]
    )
    pq.write_table(
        create_arrow_table(make_subscriber_log(["2"]), schemas.CHANNEL_SCHEMA),
        tmp_path / "log",
    )
    paths = [str(tmp_path / name) for name in ("sent", "log", "channels")]
    time_range_args = ["--since", at(1).isoformat(), "--until", at(4).isoformat()]
    cli.main(
        [
            "resend",
            *paths,
            "--channel",
            "prices",
            "--home",
            str(tmp_path / "home"),
            *time_range_args,
        ]
    )
    assert_rows_equal(
        FolderChannels(paths[2]).subscription().read(spark).select("seq"),
        [(1,), (3,), (4,)],
    )


def test_message_is_out_of_order_only_after_higher_offset_in_same_partition(
    spark, tiny_slices
):
    sent_rows = [
        (partition, seq, START, f"{partition} {seq}".encode())
        for partition in range(2)
        for seq in range(30)
    ]
    sent_rows += [(0, 98, START, b"resent"), (0, 99, START, b"resent")]
    in_order = [f"0 {seq}" for seq in range(30)]
    out_of_order = [f"1 {seq}" for seq in [0, *range(3, 30), 2, 1]]
    log_df = create_df(
        spark,
        make_subscriber_log(["resent", *out_of_order, *in_order, "0 4"]),
        schemas.CHANNEL_SCHEMA,
    )
    assert_rows_equal(
        audits.check_delivery_order(
            create_df(spark, sent_rows, schemas.MESSAGE_SCHEMA), log_df
        ),
        [(0, 30, 0, 0), (1, 30, 2, 28)],
    )
