"""Tests for the outputs of the merged tick log: the change topic and the failover periods."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    FileStreamFeed,
    assert_rows_equal,
    at,
    create_df,
    published,
    make_quote_payload,
)
from tickloom import schemas
from tickloom.operators import failover
from tickloom.plans import streams
from tickloom.session import defaults
from tickloom.sources import keyed_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.failover import FailoverJob
from tickloom.streaming.job import JobSettings


class UnreachableTopic(FolderTopic):
    def publish(self, messages, label):
        raise ConnectionError("the broker is down")


@pytest.fixture
def cached_payloads(spark, monkeypatch):
    """Record the non-null payloads of every persisted DataFrame."""
    payloads, df_class = [], type(spark.range(0))
    original_persist = df_class.persist

    def spy_persist(df, *args):
        original_persist(df, *args)
        if "payload" in df.columns:
            payloads.extend(
                bytes(row.payload) for row in df.select("payload").dropna().collect()
            )
        return df

    monkeypatch.setattr(df_class, "persist", spy_persist)
    return payloads


@pytest.fixture
def cached_blocks(spark, monkeypatch):
    """Record the row count of each non-empty partition of every persisted DataFrame."""
    partition_sizes = []
    df_class = type(spark.range(0))
    original_persist = df_class.persist

    def spy_persist(df, *args):
        original_persist(df, *args)
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(df_class, "persist", spy_persist)
    return partition_sizes


def test_each_insert_and_retraction_is_published_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    quotes = FileStreamFeed(tmp_path / "quotes")
    ticks = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    target = FolderTopic(str(tmp_path / "changes"))
    settings = JobSettings(str(tmp_path / "home"), drain=True)

    def run_and_get_changes(topic=target):
        previous_count = len(published(spark, target))
        FailoverJob(
            spark,
            quotes.topic,
            ticks.topic,
            str(tmp_path / "log"),
            settings,
            target=topic,
        ).run()
        return sorted(
            (m["feed"], m["seq"], m["withdrawn"])
            for m in published(spark, target)[previous_count:]
        )

    backup_ticks = [(0, seq, at(10 * seq), "A", 1.5, None) for seq in range(3)]
    ticks.add([*backup_ticks[:2], backup_ticks[0]])
    assert run_and_get_changes() == [("backup", 0, False), ("backup", 1, False)]

    quotes.add([(0, 1, at(8), make_quote_payload("A", 2))])
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        run_and_get_changes(UnreachableTopic(target.path))
    assert run_and_get_changes() == [("backup", 1, True), ("primary", 1, False)]

    ticks.add(backup_ticks)
    assert run_and_get_changes() == [("backup", 2, False)]
    offset = {"source_partition": 0, "seq": 2}
    trade = {"symbol": "A", "price": 1.5, "trade_time": None}
    header = {"timestamp": at(20).timestamp(), "feed": "backup", "withdrawn": False}
    assert published(spark, target)[-1] == header | offset | trade


def test_failover_periods_are_bounded_by_adjacent_primary_quotes(spark, tiny_slices):
    feed_patterns = {"A": "bbppbbbbbbbpb", "never quoted": "bb", "never lost": "ppp"}
    rows = [
        (
            {"b": failover.BACKUP, "p": failover.PRIMARY}[feed_code],
            0,
            seq,
            at(10 * seq),
            symbol,
            float(seq),
            None,
        )
        for symbol, pattern in feed_patterns.items()
        for seq, feed_code in enumerate(pattern)
    ]
    expected = [
        ("A", at(0), at(10), 2, 0.0, 1.0, None, None, at(20), 2.0),
        ("A", at(40), at(100), 7, 4.0, 10.0, at(30), 3.0, at(110), 11.0),
        ("A", at(120), at(120), 1, 12.0, 12.0, at(110), 11.0, None, None),
        ("never quoted", at(0), at(10), 2, 0.0, 1.0, None, None, None, None),
    ]
    assert_rows_equal(
        failover.periods(create_df(spark, rows, f"feed string, {schemas.TICK_SCHEMA}")),
        expected,
    )


def test_failover_periods_do_not_cache_valid_quote_payloads(
    spark, tmp_path, cached_payloads
):
    FileStreamFeed(tmp_path / "quote_messages.parquet").add(
        [
            (0, 0, at(0), make_quote_payload("A", 1)),
            (0, 1, at(30), make_quote_payload("A", 5)),
        ]
    )
    backup_ticks = [
        (0, seq, at(second), "A", 2.0 + seq, None)
        for seq, second in enumerate([5, 10, 20, 30])
    ]
    FileStreamFeed(tmp_path / "ticks.parquet", schemas.TICK_SCHEMA).add(backup_ticks)

    periods_df = streams.failover_periods(spark, str(tmp_path))
    assert_rows_equal(
        periods_df, [("A", at(10), at(20), 2, 3.0, 4.0, at(0), 1.0, at(30), 5.0)]
    )
    assert cached_payloads == []


def test_feed_merge_caches_only_rejected_quote_payloads(
    spark, tmp_path, cached_payloads
):
    # The malformed payloads are synthetic test data.
    bad_price_payload = make_quote_payload("A", "n/a")
    truncated_payload = make_quote_payload("A", 3)[:20]
    payloads = [
        make_quote_payload("A", 1),
        bad_price_payload,
        truncated_payload,
        None,
        make_quote_payload("", 2),
    ]
    quotes = FileStreamFeed(tmp_path / "quotes")
    ticks = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    quotes.add((0, seq, at(10 * seq), payload) for seq, payload in enumerate(payloads))
    ticks.add(
        [
            (0, 0, at(5), "A", 7.0, None),
            (0, 1, at(10), "A", -8.0, at(9)),
            (0, 2, at(20), "B", 0.0, None),
        ]
    )
    settings = JobSettings(str(tmp_path / "home"), drain=True)
    job = FailoverJob(
        spark, quotes.topic, ticks.topic, str(tmp_path / "log"), settings
    ).run()

    expected = [
        ("primary", 0, 0, at(0), "A", 1.0, at(0)),
        ("backup", 0, 1, at(10), "A", -8.0, at(9)),
        ("backup", 0, 2, at(20), "B", 0.0, None),
    ]
    assert_rows_equal(job.read(), expected)
    expected_rejects = [
        (1, bad_price_payload, "bad_price"),
        (2, truncated_payload, "bad_envelope"),
        (3, None, "bad_envelope"),
    ]
    assert_rows_equal(
        job.rejects().select("seq", "payload", "reason"), expected_rejects
    )
    assert sorted(cached_payloads) == sorted([bad_price_payload, truncated_payload])


def test_cached_partition_size_does_not_grow_with_backlog(
    spark, tmp_path, cached_blocks
):
    def measure_max_partition_size(num_files):
        data_dir = tmp_path / str(num_files)
        quotes = FileStreamFeed(data_dir / "quote_messages.parquet")
        ticks = FileStreamFeed(data_dir / "ticks.parquet", schemas.TICK_SCHEMA)
        # Spark assigns each file a 4 MB open cost, so small files fill an input partition as larger ones would.
        for seq in range(num_files):
            quotes.add([(0, seq, at(20 * seq), make_quote_payload("A", 1))])
            ticks.add(
                [
                    (0, 2 * seq + delay, at(20 * seq + 5 + delay), "A", 2.0, None)
                    for delay in (0, 1)
                ]
            )
        cached_blocks.clear()
        log_df = streams.feed_failover_job(spark, str(data_dir))
        expected = [
            row
            for seq in range(num_files)
            for row in (("primary", seq), ("backup", 2 * seq + 1))
        ]
        assert_rows_equal(log_df.select("feed", "seq"), expected)
        return max(cached_blocks)

    num_cores = spark.sparkContext.defaultParallelism
    assert measure_max_partition_size(12 * num_cores) == measure_max_partition_size(
        4 * num_cores
    )


@pytest.mark.parametrize("chosen", [None, "48m"])
def test_partition_size_defaults_are_scoped_to_run_and_respect_session_config(
    spark, tmp_path, monkeypatch, chosen
):
    conf_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    observed_values = []

    def record_conf(job, batch_df, label):
        observed_values.extend(batch_df.sparkSession.conf.get(key) for key in conf_keys)

    monkeypatch.setattr(FailoverJob, "process", record_conf)
    quotes = FileStreamFeed(tmp_path / "quotes")
    ticks = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    quotes.add([(0, 0, at(0), make_quote_payload("A", 1))])
    settings = JobSettings(str(tmp_path / "home"), drain=True)
    with defaults(spark, dict.fromkeys(conf_keys, chosen) if chosen else {}):
        FailoverJob(
            spark, quotes.topic, ticks.topic, str(tmp_path / "log"), settings
        ).run()
        assert observed_values == [chosen or "16m"] * 2
        assert [spark.conf.get(key, None) for key in conf_keys] == [chosen] * 2
