"""The command line: one subcommand per job, and one that runs any ready-made query."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import signal
import threading
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import SECOND
from tickloom.operators import alerts, charts, history, quotes
from tickloom.plans.catalog import all_queries
from tickloom.session import build_session
from tickloom.sources.channels import FolderChannels, open_channels, open_subscription
from tickloom.sources.command_log import CommandLog
from tickloom.sources.folders import Folder
from tickloom.sources.provider import Fetch, url_provider
from tickloom.sources.quote_loads import recover_quotes
from tickloom.sources.tick_table import EARLIEST, LATEST, TickTable
from tickloom.sources.topics import FolderTopic, open_topic
from tickloom.streaming.alerts import PriceAlertJob
from tickloom.streaming.averages import AverageJob, BatchAverageJob
from tickloom.streaming.boards import LiveQuoteBoardJob, WatchlistJob
from tickloom.streaming.dashboard import DashboardJob, TopicDashboardJob
from tickloom.streaming.failover import FailoverJob
from tickloom.streaming.job import Job, JobGroup, JobSettings
from tickloom.streaming.load_test import LoadTestJob
from tickloom.streaming.poller import LivePollJob, replay_polls
from tickloom.streaming.relay import RelayJob, backfill
from tickloom.streaming.services import ChartPipeline, QuoteFanOut, QuoteService
from tickloom.streaming.shutdown import StopReport
from tickloom.streaming.signals import PriceJumpJob, SlidingAverageJob
from tickloom.streaming.store import ArchiveJob, TickStoreJob, replay_archive
from tickloom.streaming.subscribed import SubscribedAverageJob
from tickloom.streaming.tick_tables import (
    DistinctTradeJob,
    FeedSessionJob,
    MinuteBarJob,
    TradeTimeAverageJob,
)
from tickloom.streaming.watchdog import WatchdogJob

Arguments = argparse.Namespace

_TOPIC_HELP = "kafka://brokers/topic, or a folder"
_HELP = {
    "source": f"topic to read: {_TOPIC_HELP}",
    "target": f"topic to write: {_TOPIC_HELP}",
    "quotes": f"quote topic: {_TOPIC_HELP}",
    "ticks": "folder of a feed of decoded ticks",
    "log": "folder of the merged tick log",
    "alerts": "folder of the alert table",
    "averages": f"average topic: {_TOPIC_HELP}",
    "commands": "folder of watchlist commands",
    "channels": "folder that stands in for the publish/subscribe server",
    "heard": "average topic at kafka://brokers/topic, or the folder that a relay writes",
    "server": "redis://host:port, or a folder",
    "received": "Parquet log of what a subscriber has heard",
    "series": "folder of the series table",
    "archive": "folder of the archive",
    "namespace": "namespace of the tick table",
    "table": "name of the tick table",
    "result": "folder of the table that the job keeps",
    "quarantine": "folder of the store's rejected messages: HOME/quarantine",
}
_SUMMARY_JOBS = {
    "bars": MinuteBarJob,
    "averages": TradeTimeAverageJob,
    "trades": DistinctTradeJob,
    "sessions": FeedSessionJob,
}


def average(spark: SparkSession, args: Arguments) -> Job:
    """Publish 5-second average prices of a quote topic."""
    job = BatchAverageJob if args.per_batch else AverageJob
    source = open_topic(args.source)
    target = open_topic(args.target)
    return job(
        spark,
        source,
        target,
        _build_settings(args),
        by_symbol=not args.overall,
        strict=args.strict,
    )


def store(spark: SparkSession, args: Arguments) -> Job:
    """Upsert a quote topic into the tick table."""
    return TickStoreJob(
        spark,
        open_topic(args.source),
        _get_tick_table(spark, args),
        _build_settings(args),
        strict=args.strict,
    )


def relay(spark: SparkSession, args: Arguments) -> Job:
    """Pass a topic on, unchanged, to a publish/subscribe channel."""
    return RelayJob(
        spark,
        open_topic(args.source),
        args.channel,
        open_channels(args.server),
        _build_settings(args),
    )


def resend(spark: SparkSession, args: Arguments) -> None:
    """Send the messages that a subscriber has missed once more, in offset order."""
    sent = (
        open_topic(args.source)
        .read(spark)
        .where(F.col("arrival_ts").between(F.lit(args.since), F.lit(args.until)))
    )
    heard = spark.read.schema(schemas.CHANNEL_SCHEMA).parquet(args.received)
    backfill(sent, heard, args.channel, open_channels(args.server), args.home)


def poll(spark: SparkSession, args: Arguments) -> Job | None:
    """Fetch a quote for every watched symbol each second, and publish it."""
    log = CommandLog(spark, args.commands)
    target = open_topic(args.target)
    if fetch := _resolve_fetch(args):
        return LivePollJob(
            spark, log, fetch, target, _build_settings(args), args.fetch_seconds
        )
    replay_polls(
        log.read(),
        FolderTopic(args.replies, schemas.REPLY_SCHEMA).read(spark),
        target,
        args.home,
    )
    return None


def dashboard(spark: SparkSession, args: Arguments) -> Job:
    """Keep a chart series for every watched symbol."""
    sources = (
        open_subscription(args.heard, args.channel),
        CommandLog(spark, args.commands).topic,
    )
    return DashboardJob(
        spark,
        *sources,
        args.channel,
        args.series,
        _build_settings(args),
        order=args.order,
    )


def topic_dashboard(spark: SparkSession, args: Arguments) -> Job:
    """Keep the chart series straight from the average topic, where a correction replaces its point."""
    sources = open_topic(args.averages), CommandLog(spark, args.commands).topic
    return TopicDashboardJob(spark, *sources, args.series, _build_settings(args))


def failover(spark: SparkSession, args: Arguments) -> Job:
    """Log the quotes as ticks, and a second feed's ticks while a symbol has no quote."""
    feeds = open_topic(args.quotes), _get_ticks_topic(args)
    target = open_topic(args.changes) if args.changes else None
    return FailoverJob(
        spark,
        *feeds,
        args.log,
        _build_settings(args),
        round(args.patience * SECOND),
        target,
    )


def watchdog(spark: SparkSession, args: Arguments) -> Job:
    """Publish when a symbol's feed falls silent, and when it is live again."""
    source = _get_ticks_topic(args)
    target = open_topic(args.target)
    return WatchdogJob(
        spark, source, target, _build_settings(args), round(args.patience * SECOND)
    )


def alert(spark: SparkSession, args: Arguments) -> Job:
    """Record for each standing alert the first tick beyond its level."""
    if args.levels:
        standing = spark.read.schema(schemas.ALERT_SCHEMA).parquet(args.levels)
    else:
        standing = alerts.build_breakout_alerts(
            spark.read.schema(schemas.SAVED_SERIES_SCHEMA).parquet(args.saved_series)
        )
    return PriceAlertJob(
        spark, standing, _get_ticks_topic(args), args.alerts, _build_settings(args)
    )


def watch_table(spark: SparkSession, args: Arguments) -> Job:
    """Keep a table of the watched and unwatched symbols."""
    return WatchlistJob(
        spark,
        CommandLog(spark, args.commands).topic,
        args.result,
        _build_settings(args),
    )


def board(spark: SparkSession, args: Arguments) -> Job:
    """Keep each symbol's latest trade, against its previous close in the tick table."""
    return LiveQuoteBoardJob(
        spark,
        _get_ticks_topic(args),
        _get_tick_table(spark, args),
        args.result,
        _build_settings(args),
    )


def summarize(spark: SparkSession, args: Arguments) -> Job:
    """Keep a tick feed's minute bars, averages by trade time, distinct trades or live sessions."""
    return _SUMMARY_JOBS[args.summary](
        spark, _get_ticks_topic(args), args.result, _build_settings(args)
    )


def subscribed(spark: SparkSession, args: Arguments) -> Job:
    """Keep 5-second averages of the ticks that arrive while their symbol is watched."""
    commands = CommandLog(spark, args.commands).topic
    return SubscribedAverageJob(
        spark, _get_ticks_topic(args), commands, args.result, _build_settings(args)
    )


def sliding(spark: SparkSession, args: Arguments) -> Job:
    """Publish each symbol's one-minute mean, low and high every 5 seconds."""
    return SlidingAverageJob(
        spark, _get_ticks_topic(args), open_topic(args.target), _build_settings(args)
    )


def jumps(spark: SparkSession, args: Arguments) -> Job:
    """Publish an alert when a price moves 5 per cent or more from one tick to the next."""
    return PriceJumpJob(
        spark, _get_ticks_topic(args), open_topic(args.target), _build_settings(args)
    )


def serve(spark: SparkSession, args: Arguments) -> JobGroup:
    """Run the whole service: poller, tick store, averages, relay and dashboard."""
    provider = _resolve_fetch(args) or FolderTopic(args.replies, schemas.REPLY_SCHEMA)
    stored = open_topic(args.quotes), _get_tick_table(spark, args)
    charted = open_topic(args.averages), FolderChannels(args.channels), args.series
    log = CommandLog(spark, args.commands)
    return QuoteService(
        spark,
        log,
        provider,
        *stored,
        *charted,
        _build_settings(args),
        args.channel,
        args.fetch_seconds,
    )


def fan_out(spark: SparkSession, args: Arguments) -> JobGroup:
    """Run the tick store and the per-symbol averages on one quote topic."""
    return QuoteFanOut(
        spark,
        open_topic(args.source),
        _get_tick_table(spark, args),
        open_topic(args.averages),
        _build_settings(args),
    )


def chain(spark: SparkSession, args: Arguments) -> JobGroup:
    """Run the averages, the relay and the dashboard, from quotes to chart series."""
    sources = open_topic(args.source), CommandLog(spark, args.commands).topic
    targets = open_topic(args.averages), FolderChannels(args.channels), args.series
    return ChartPipeline(spark, *sources, *targets, _build_settings(args), args.channel)


def archive(spark: SparkSession, args: Arguments) -> Job:
    """Archive a topic in folders by date and hour."""
    return ArchiveJob(
        spark, open_topic(args.source), args.archive, _build_settings(args)
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Publish a period of the archive on a topic again."""
    replay_archive(spark, args.archive, open_topic(args.target), args.start, args.end)


def recover(spark: SparkSession, args: Arguments) -> None:
    """Store the quarantined quotes whose only fault is a formatted price."""
    _write_or_show(
        recover_quotes(Folder(spark, args.quarantine), _get_tick_table(spark, args)),
        args,
    )


def load_test(spark: SparkSession, args: Arguments) -> Job:
    """Publish random quotes at a steady rate."""
    target = open_topic(args.target)
    return LoadTestJob(
        spark,
        args.symbols,
        target,
        _build_settings(args),
        seed=args.seed,
        per_second=args.per_second,
    )


def generate(spark: SparkSession, args: Arguments) -> None:
    """Publish a repeatable set of random quotes at once."""
    symbols = spark.createDataFrame(
        [(symbol,) for symbol in args.symbols], "symbol string"
    )
    open_topic(args.target).publish(
        quotes.generate_test_feed(symbols, args.size, args.seed, args.start),
        uuid.uuid4().hex,
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Add symbols to the watchlist or remove them, and print the watchlist."""
    log = CommandLog(spark, args.commands)
    watched = (
        log.watched()
        if args.action == "list"
        else getattr(log, args.action)(args.symbols)
    )
    for row in watched.orderBy("symbol").toLocalIterator():
        print(row.symbol)


def thin(spark: SparkSession, args: Arguments) -> None:
    """Thin old ticks to one per symbol and hour, and print the folders that can then be deleted."""
    table = _get_tick_table(spark, args)
    table.thin_before(args.before)
    print(*table.obsolete_folders(), sep="\n")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Sort the tick table into segments by symbol, and print the folders that can then be deleted."""
    table = _get_tick_table(spark, args)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def read(spark: SparkSession, args: Arguments) -> None:
    """Read some symbols' stored ticks, numbered in trade-time order."""
    ticks = _get_tick_table(spark, args).read_symbols(
        args.symbols, args.start, args.end
    )
    _write_or_show(
        history.with_tick_number(ticks).orderBy("stock_symbol", "tick_no"), args
    )


def as_of(spark: SparkSession, args: Arguments) -> None:
    """Read the last stored tick that some symbols had at a given time."""
    symbols = spark.createDataFrame(
        [(symbol,) for symbol in args.symbols], "symbol string"
    )
    _write_or_show(
        _get_tick_table(spark, args)
        .read_as_of(symbols, args.time)
        .orderBy("stock_symbol"),
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Spark jobs for stock quote feeds."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *places: str, interval: str | None = None
    ) -> argparse.ArgumentParser:
        """Declare a subcommand. One with an ``interval`` is a streaming job."""
        options = subcommands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        options.set_defaults(action_of_command=action)
        for place in places:
            options.add_argument(place, help=_HELP[place])
        if "table" in places:
            options.add_argument(
                "--root", help="folder of the namespace (default: in the warehouse)"
            )
        if {"channels", "heard", "server"} & set(places):
            options.add_argument(
                "--channel", default=charts.AVERAGE_CHANNEL, help="channel name"
            )
        if interval:
            options.add_argument(
                "--home",
                required=True,
                help="shared folder for checkpoint, state and quarantine",
            )
            options.add_argument(
                "--drain", action="store_true", help="process what is there, then end"
            )
            options.add_argument(
                "--interval", default=interval, help="time between batches"
            )
            options.add_argument(
                "--lateness",
                type=float,
                default=5,
                help="seconds to wait for slow partitions",
            )
            options.add_argument(
                "--hold-open",
                action="store_true",
                help="close windows only by the feed's own times",
            )
            options.add_argument(
                "--flush-seconds",
                type=float,
                default=10,
                help="time limit for a stop's flush",
            )
            options.add_argument(
                "--close-seconds",
                type=float,
                default=10,
                help="time limit for closing after that",
            )
            options.add_argument(
                "--restarts",
                type=int,
                default=0,
                help="times in a row to resume after a failure",
            )
        return options

    averaging = command(average, "source", "target", interval="5 seconds")
    averaging.add_argument(
        "--overall", action="store_true", help="one average over all symbols"
    )
    averaging.add_argument(
        "--per-batch", action="store_true", help="average each batch, not each window"
    )
    for options in (
        averaging,
        command(store, "source", "namespace", "table", interval="5 seconds"),
    ):
        options.add_argument(
            "--strict", action="store_true", help="fail on a bad message"
        )

    command(relay, "source", "server", interval="1 second")
    resending = command(resend, "source", "received", "server")
    resending.add_argument(
        "--home",
        required=True,
        help="shared folder for the record of what has been resent",
    )
    resending.add_argument(
        "--since",
        type=_instant,
        default=EARLIEST,
        help="first arrival time to make up for",
    )
    resending.add_argument(
        "--until",
        type=_instant,
        default=LATEST,
        help="last one; later messages may be in flight",
    )
    command(archive, "source", "archive", interval="5 minutes")
    command(fan_out, "source", "namespace", "table", "averages", interval="5 seconds")
    command(
        chain,
        "source",
        "commands",
        "averages",
        "channels",
        "series",
        interval="5 seconds",
    )
    charting = command(dashboard, "heard", "commands", "series", interval="5 seconds")
    charting.add_argument(
        "--order",
        choices=["window", "receipt"],
        default="window",
        help="how points are placed",
    )

    command(topic_dashboard, "averages", "commands", "series", interval="5 seconds")
    merging = command(failover, "quotes", "ticks", "log", interval="5 seconds")
    merging.add_argument(
        "--patience",
        type=float,
        default=5,
        help="seconds without a quote before falling back",
    )
    merging.add_argument(
        "--changes",
        metavar="TOPIC",
        help=f"topic for the log's entries and withdrawals: {_TOPIC_HELP}",
    )
    guarding = command(watchdog, "ticks", "target", interval="5 seconds")
    guarding.add_argument(
        "--patience",
        type=float,
        default=30,
        help="seconds without a tick that make a silence",
    )
    standing = command(
        alert, "ticks", "alerts", interval="5 seconds"
    ).add_mutually_exclusive_group(required=True)
    standing.add_argument(
        "--levels",
        metavar="TABLE",
        help=f"Parquet table of alerts: {schemas.ALERT_SCHEMA}",
    )
    standing.add_argument(
        "--saved-series",
        metavar="TABLE",
        help="saved charts, whose highs and lows are the levels",
    )

    command(watch_table, "commands", "result", interval="5 seconds")
    command(board, "ticks", "namespace", "table", "result", interval="5 seconds")
    command(summarize, "ticks", "result", interval="5 seconds").add_argument(
        "summary", choices=_SUMMARY_JOBS
    )
    command(subscribed, "ticks", "commands", "result", interval="5 seconds")
    command(sliding, "ticks", "target", interval="5 seconds")
    command(jumps, "ticks", "target", interval="5 seconds")

    polling = command(poll, "commands", "target", interval="1 second")
    places = (
        "commands",
        "quotes",
        "namespace",
        "table",
        "averages",
        "channels",
        "series",
    )
    for options in (polling, command(serve, *places, interval="5 seconds")):
        options.add_argument(
            "--fetch-seconds",
            type=float,
            default=1,
            help="time after which a fetch is abandoned",
        )
        provider = options.add_mutually_exclusive_group(required=True)
        provider.add_argument(
            "--url", help="URL of a symbol's quotes, with {symbol} in it"
        )
        provider.add_argument(
            "--fetch",
            metavar="MODULE:FUNCTION",
            help="function from a symbol to its quotes",
        )
        provider.add_argument(
            "--replies", metavar="FOLDER", help="recorded replies to publish instead"
        )

    steady = command(load_test, "target", interval="1 second")
    at_once = command(generate, "target")
    steady.add_argument("--per-second", type=int, default=2)
    at_once.add_argument("--size", type=int, required=True, help="number of messages")
    at_once.add_argument(
        "--start", type=_instant, default=datetime.now(UTC), help="time of the first"
    )
    for options in (steady, at_once):
        options.add_argument("--symbols", nargs="+", default=["AAA", "BBB"])
        options.add_argument("--seed", type=int, default=0)

    watching = command(watch, "commands")
    watching.add_argument("action", choices=["add", "remove", "list"])
    watching.add_argument("symbols", nargs="*")

    command(thin, "namespace", "table").add_argument(
        "before", type=date.fromisoformat, help="first date kept whole"
    )
    replaying = command(replay, "archive", "target")
    replaying.add_argument(
        "--start", type=_instant, default=EARLIEST, help="first arrival time"
    )
    replaying.add_argument(
        "--end", type=_instant, default=LATEST, help="arrival time to stop before"
    )
    recovering = command(recover, "quarantine", "namespace", "table")
    command(compact, "namespace", "table")
    reading = command(read, "namespace", "table")
    reading.add_argument("symbols", nargs="+")
    reading.add_argument(
        "--start", type=_instant, default=EARLIEST, help="first trade time"
    )
    reading.add_argument(
        "--end", type=_instant, default=LATEST, help="trade time to stop before"
    )
    valuing = command(as_of, "namespace", "table")
    valuing.add_argument("time", type=_instant, help="last trade time that counts")
    valuing.add_argument("symbols", nargs="+")

    querying = command(query)
    querying.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "data_dir", help="folder with the tables, each as NAME.parquet"
    )
    for options in (recovering, reading, valuing, querying):
        options.add_argument(
            "--output", help="new folder to write the result to, instead of showing it"
        )
    return parser


def run_until_stopped(job: Job | JobGroup) -> StopReport:
    """Run a job to its end. SIGINT and SIGTERM make it flush and close within its time limits."""
    stopping = threading.Event()
    previous = {
        number: signal.signal(number, lambda *_: stopping.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.start()
        while job.is_running() and not stopping.wait(0.2):
            pass
        return job.stop()
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    if job := args.action_of_command(
        SparkSession.getActiveSession() or build_session(), args
    ):
        if unflushed := run_until_stopped(job).unflushed:
            raise SystemExit(
                f"the flush of {', '.join(unflushed)} ran out of time; the next run makes up for it"
            )


def _build_settings(args: Arguments) -> JobSettings:
    lateness = round(args.lateness * SECOND)
    limits = (args.flush_seconds, args.close_seconds)
    return JobSettings(
        args.home,
        args.drain,
        args.interval,
        lateness,
        args.hold_open,
        *limits,
        restarts=args.restarts,
    )


def _get_ticks_topic(args: Arguments) -> FolderTopic:
    return FolderTopic(args.ticks, schemas.TICK_SCHEMA)


def _resolve_fetch(args: Arguments) -> Fetch | None:
    if args.url:
        return url_provider(args.url, args.fetch_seconds)
    return pkgutil.resolve_name(args.fetch) if args.fetch else None


def _instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names a zone."""
    moment = datetime.fromisoformat(text)
    return moment.replace(tzinfo=moment.tzinfo or UTC)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _get_tick_table(spark: SparkSession, args: Arguments) -> TickTable:
    return TickTable(spark, args.namespace, args.table, args.root)
