"""End-to-end tests for the CLI, using directory-backed topics."""

import os
import signal
import threading
import time
import uuid
from pathlib import Path

import pytest

from tests.support import published
from tickloom import cli
from tickloom.plans.catalog import all_queries
from tickloom.sources.topics import FolderTopic


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        cli.main(command.format(tmp=tmp_path).split())
        return capsys.readouterr().out.split()

    return run_command


def test_generated_quotes_are_stored_and_charted(spark, run, tmp_path):
    namespace = f"market_{uuid.uuid4().hex}"
    assert run("watch {tmp}/commands add AAA CCC") == ["AAA", "CCC"]
    assert run("watch {tmp}/commands remove CCC") == ["AAA"]
    run("generate {tmp}/quotes --size 240 --start 2100-01-01")

    run(
        f"store {{tmp}}/quotes {namespace} ticks --root {{tmp}}/market --home {{tmp}}/store --drain"
    )
    assert spark.table(f"{namespace}.ticks").count() == 4
    assert len(run(f"thin {namespace} ticks 2100-01-02 --root {{tmp}}/market")) == 1
    assert spark.table(f"{namespace}.ticks").count() == 2
    assert len(run(f"compact {namespace} ticks --root {{tmp}}/market")) == 2
    run(
        f"read {namespace} ticks BBB --start 2100-01-01 --root {{tmp}}/market --output {{tmp}}/read"
    )
    assert spark.read.parquet(f"{tmp_path}/read").select(
        "stock_symbol", "tick_no"
    ).collect() == [("BBB", 1)]

    run("average {tmp}/quotes {tmp}/averages --home {tmp}/average --drain")
    run("relay {tmp}/averages {tmp}/channels --home {tmp}/relay --drain")
    run(
        "dashboard {tmp}/channels {tmp}/commands {tmp}/series --home {tmp}/dashboard --drain"
    )
    series = (
        spark.read.parquet(f"{tmp_path}/series")
        .where("watched_since IS NOT NULL")
        .collect()
    )
    assert [(row.symbol, len(row.points)) for row in series] == [("AAA", 24)]


def test_sigterm_preserves_open_window_for_next_run(spark, run, tmp_path):
    def terminate_after_first_batch():
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "home/checkpoint/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        os.kill(os.getpid(), signal.SIGTERM)

    def read_window_ends():
        return [
            message["timestamp"] % 60
            for message in published(spark, FolderTopic(f"{tmp_path}/averages"))
        ]

    run("generate {tmp}/quotes --size 12 --start 2100-01-01")
    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    run("average {tmp}/quotes {tmp}/averages --home {tmp}/home --overall --lateness 0")
    assert read_window_ends() == [5]
    run("average {tmp}/quotes {tmp}/averages --home {tmp}/home --overall --drain")
    assert read_window_ends() == [5, 10]


@pytest.mark.parametrize(
    ("line", "kind"),
    [
        (
            "topic-dashboard {tmp}/averages {tmp}/commands {tmp}/series",
            "TopicDashboardJob",
        ),
        ("failover {tmp}/quotes {tmp}/ticks {tmp}/log --patience 2", "FailoverJob"),
        (
            "failover {tmp}/quotes {tmp}/ticks {tmp}/log --changes {tmp}/changes",
            "FailoverJob",
        ),
        ("watchdog {tmp}/ticks {tmp}/status --patience 12", "WatchdogJob"),
        (
            "alert {tmp}/ticks {tmp}/alerts --saved-series {odd}/saved_series.parquet",
            "PriceAlertJob",
        ),
        (
            "poll {tmp}/commands {tmp}/quotes --fetch json:dumps --fetch-seconds 0.5",
            "LivePollJob",
        ),
        (
            "serve {tmp}/c {tmp}/q live ticks {tmp}/a {tmp}/h {tmp}/s --root {tmp}/m --fetch json:dumps",
            "QuoteService",
        ),
        ("watch-table {tmp}/commands {tmp}/result", "WatchlistJob"),
        (
            "board {tmp}/ticks board_market ticks {tmp}/result --root {tmp}/market",
            "LiveQuoteBoardJob",
        ),
        ("summarize {tmp}/ticks {tmp}/result bars", "MinuteBarJob"),
        ("summarize {tmp}/ticks {tmp}/result sessions", "FeedSessionJob"),
        ("subscribed {tmp}/ticks {tmp}/commands {tmp}/result", "SubscribedAverageJob"),
        ("sliding {tmp}/ticks {tmp}/averages", "SlidingAverageJob"),
        ("jumps {tmp}/ticks {tmp}/alerts --restarts 3", "PriceJumpJob"),
        (
            "poll {tmp}/commands {tmp}/quotes --url https://example.org/{{symbol}}",
            "LivePollJob",
        ),
    ],
)
def test_subcommand_builds_expected_job(spark, odd_dir, tmp_path, line, kind):
    args = cli.build_parser().parse_args(
        [*line.format(tmp=tmp_path, odd=odd_dir).split(), "--home", str(tmp_path)]
    )
    job = args.action_of_command(spark, args)
    assert (
        type(job).__name__,
        job.settings.flush_seconds,
        job.settings.close_seconds,
    ) == (kind, 10, 10)


def test_query_writes_its_result(spark, run, sample_dir, tmp_path):
    run(f"query active_watchlist {sample_dir} --output {{tmp}}/result")
    assert spark.read.parquet(f"{tmp_path}/result").columns == [
        "symbol",
        "watched_since",
        "times_opened",
    ]


def test_query_fails_on_missing_table_without_creating_directory(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="quote_messages"):
        run("query symbol_average_job {tmp}/mistyped")
    assert not (tmp_path / "mistyped").exists()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
