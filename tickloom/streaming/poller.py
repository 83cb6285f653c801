"""Polling the quote provider for watched symbols and publishing its replies."""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Iterator
from concurrent.futures import Future, wait
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import times
from tickloom.operators import watchlist
from tickloom.operators.audits import is_successful_reply
from tickloom.operators.relational import join_null_safe, union_all
from tickloom.operators.subscriptions import filter_within_subscriptions
from tickloom.sources.command_log import CommandLog
from tickloom.sources.folders import Folder
from tickloom.sources.keyed_table import (
    REVISION,
    KeyedTable,
    keep_all,
    merge_keep_latest,
)
from tickloom.sources.provider import Fetch, partition_symbols, fetch_quotes
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.topics import Producer, Topic
from tickloom.streaming.job import BatchJob, JobSettings
from tickloom.streaming.outbox import Outbox, OutboxMixin, PublishStep

# Backpressure limit: with this many rounds in flight, the cluster is behind and the next round is skipped.
MAX_OPEN_ROUNDS = 4

# Each symbol and round has at most one successful fetch (null ``failure_id``) and any number of failures.
_FETCH_KEY = ("symbol", "round_ts", "failure_id")
_ROUND_LABEL_PATTERN = re.compile(r"round_(\d+)_\w+")


class PollLedger:
    """Write-ahead log of all fetches, used to publish each quote once per symbol and round.

    Replies are committed to the ledger before they are published, so if a run fails in between,
    the next run completes the delivery.
    """

    def __init__(self, spark: SparkSession, home: str, target: Topic):
        self.table = KeyedTable(
            spark,
            f"{home}/fetches",
            f"{schemas.REPLY_SCHEMA}, failure_id bigint",
            keep_all,
            "round_ts",
        )
        self.target = target
        self._producer: Producer = target
        self._is_delivered = False

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache the ledger and topic positions in memory to avoid directory listings on every round."""
        self._producer = self.target.sole_producer()
        try:
            with self.table.as_only_writer():
                yield
        finally:
            self._producer = self.target

    def record(self, replies: DataFrame, label: str) -> None:
        """Record and publish the replies that are not already in the ledger."""
        self._commit(_filter_new_fetches(replies, self.table.read()), label)

    def record_round(self, round_micros: int, replies: DataFrame) -> None:
        """Record and publish the round at ``round_micros`` (epoch microseconds) without reading earlier rounds.

        A round at or before the last recorded one is ignored. Any rounds in between are marked as skipped.
        """
        commit = self.table.last_upsert()
        label_match = commit and _ROUND_LABEL_PATTERN.fullmatch(commit.label)
        last_round_micros = (
            int(label_match[1]) if label_match else round_micros - times.SECOND
        )
        if round_micros <= last_round_micros:
            self._deliver()
            return
        fetches = replies.withColumn("failure_id", _failure_id())
        if round_micros > last_round_micros + times.SECOND:
            skipped_df = replies.sparkSession.range(
                last_round_micros + times.SECOND, round_micros, times.SECOND, 1
            )
            fetches = union_all(
                fetches,
                skipped_df.select(F.timestamp_micros("id"), "id").toDF(
                    "round_ts", "failure_id"
                ),
            )
        self._commit(fetches, f"round_{round_micros}_{uuid.uuid4().hex}")

    def skipped_rounds(self) -> DataFrame:
        """Return the timestamps of rounds skipped because the live poller was down or busy."""
        return (
            self.table.read()
            .where(F.col("reply_id").isNull() & F.col("failure_id").isNotNull())
            .select("round_ts")
        )

    def published(self) -> DataFrame:
        return _extract_quotes(self.table.read())

    def failures(self) -> DataFrame:
        is_failure = F.col("failure_id").isNotNull() & F.col("reply_id").isNotNull()
        return self.table.read().where(is_failure).drop("failure_id", REVISION)

    def _commit(self, fetches: DataFrame, label: str) -> None:
        if not self._is_delivered:
            self._deliver()
        self._is_delivered = False
        self.table.upsert(fetches, label)
        self._deliver()

    def _deliver(self) -> None:
        if commit := self.table.last_upsert():
            self._producer.publish(_messages(self.table.rows_of(commit)), commit.label)
        self._is_delivered = True


def replay_polls(
    commands: DataFrame, replies: DataFrame, target: Topic, home: str
) -> PollLedger:
    """Replay a log of provider replies, publishing the quotes that polling the watchlist would have produced.

    A rerun with the same ``home`` skips rounds that were already published. Each run writes its
    rejected commands to a separate directory under ``home/rejected_commands``.
    """
    spark = replies.sparkSession
    label = uuid.uuid4().hex
    Folder(spark, f"{home}/rejected_commands").write_once(
        label, watchlist.invalid_commands(commands)
    )
    ledger = PollLedger(spark, home, target)
    ledger.record(
        filter_within_subscriptions(
            replies, watchlist.build_subscriptions(commands), time="round_ts"
        ),
        label,
    )
    return ledger


class ReplyStreamJob(OutboxMixin, BatchJob):
    """Publishes streamed provider replies for symbols that were on the watchlist at the time.

    A published quote cannot be retracted, so a round is buffered until both the command and reply streams
    have passed it, the wall clock has passed it, or a drain ends. Either stream may therefore run ahead.
    Rounds from a late reply or a late ADD are still published, once each. A late REMOVE only suppresses
    rounds that have not been published yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        commands: Topic,
        replies: Topic,
        target: Topic,
        settings: JobSettings,
    ):
        super().__init__(spark, settings)
        self.sources = commands, replies
        self.commands = self.state_table("commands", schemas.COMMAND_SCHEMA, keep_all)
        # Rows with a null ``reply_id`` are markers for each batch's earliest and latest command timestamps.
        self.replies = self.state_table(
            "replies", schemas.REPLY_SCHEMA, keep_all, "round_ts"
        )
        self.ledger = PollLedger(spark, settings.home, target)
        is_marker = F.col("reply_id").isNull()
        max_command_ts, max_reply_ts = (
            F.max(F.when(condition, F.col("round_ts")))
            for condition in (is_marker, ~is_marker)
        )
        min_progress = F.when(max_command_ts <= max_reply_ts, max_command_ts).when(
            max_reply_ts < max_command_ts, max_reply_ts
        )
        self.outbox = Outbox(
            self,
            self.replies,
            self.ledger.table,
            target,
            self._due,
            _messages,
            progress=min_progress,
        )

    def stream(self) -> DataFrame:
        return union_all(*(source.stream(self.spark) for source in self.sources))

    def process(self, batch_df: DataFrame, label: str) -> None:
        batch_df = batch_df.persist()
        is_reply = F.col("reply_id").isNotNull()
        try:
            new_commands = self.commands.rows_of(
                self.commands.upsert(batch_df.where(~is_reply), label)
            )
            markers_df = new_commands.select(
                F.explode(F.array(F.min("ts"), F.max("ts"))).alias("round_ts")
            )
            self.replies.upsert(
                union_all(batch_df.where(is_reply), markers_df).where(
                    F.col("round_ts").isNotNull()
                ),
                label,
            )
        finally:
            batch_df.unpersist()
        self.outbox.after_batch()

    def rejected_commands(self) -> DataFrame:
        """Return the invalid commands with their rejection reason."""
        return watchlist.invalid_commands(self.commands.read().drop(REVISION))

    def _due(self, step: PublishStep) -> DataFrame:
        subscriptions = watchlist.build_subscriptions(self.commands.read())
        subscribed_replies = filter_within_subscriptions(
            step.read(self.replies), subscriptions, time="round_ts"
        )
        return _filter_new_fetches(subscribed_replies, step.read(self.ledger.table))


class LivePollJob(BatchJob):
    """Calls ``fetch`` once per second for every symbol on the watchlist defined by ``commands``.

    Run it with a one-second interval. A call that takes longer than ``fetch_seconds`` is abandoned and
    recorded as a timeout. Rounds run concurrently, so a slow round does not delay the next one, but they
    are published in order. The provider only serves current quotes, so rounds missed while the job is
    down cannot be backfilled; the ledger records them as skipped. The watchlist is kept in a state table,
    and only commands that this run has not yet applied are read.
    """

    has_input = False

    def __init__(
        self,
        spark: SparkSession,
        commands: CommandLog,
        fetch: Fetch,
        target: Topic,
        settings: JobSettings,
        fetch_seconds: float = 1.0,
    ):
        super().__init__(spark, settings)
        self.commands = commands
        self.fetch = fetch
        self.fetch_seconds = fetch_seconds
        self.ledger = PollLedger(spark, settings.home, target)
        self.last_commands = self.state_table(
            "watchlist", schemas.COMMAND_SCHEMA, merge_keep_latest(["symbol"], ["seq"])
        )
        self._applied: set[str] = set()
        self._watched: DataFrame | None = None
        self._open_rounds: deque[Future] = deque()
        self._last_moment = 0

    def open(self, resources: ExitStack) -> None:
        super().open(resources)
        resources.enter_context(self.ledger.as_only_writer())
        resources.callback(self._forget_watchlist)
        resources.callback(wait, self._open_rounds)
        self._open_rounds.clear()

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.format("rate")
            .options(rowsPerSecond=1, numPartitions=1)
            .load()
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        while self._open_rounds and self._open_rounds[0].done():
            self._open_rounds.popleft().result()
        symbols = self._watchlist()
        round_micros = self.settings.now() // times.SECOND * times.SECOND
        if (
            round_micros > self._last_moment
            and len(self._open_rounds) < MAX_OPEN_ROUNDS
        ):
            previous_round, self._last_moment = (
                self._open_rounds[-1] if self._open_rounds else None
            ), round_micros

            def poll_in_own_job_group() -> None:
                # In the query's job group, stopping the query would cancel the round instead of flushing it.
                self.spark.sparkContext.setJobGroup(label, "polling round")
                self._poll(round_micros, symbols, previous_round)

            self._open_rounds.append(self.current_run.spawn(poll_in_own_job_group))

    def poll(self, round_micros: int) -> None:
        """Fetch and publish one round at ``round_micros`` (epoch microseconds) without starting the job."""
        self._poll(round_micros, self._watchlist())

    def flush(self) -> None:
        for future in self._open_rounds:
            future.result()

    def _poll(
        self,
        round_micros: int,
        symbols: DataFrame,
        previous_round: Future | None = None,
    ) -> None:
        with scratch_scope():
            replies = materialize(
                fetch_quotes(
                    symbols,
                    self.fetch,
                    times.timestamp_literal(round_micros),
                    self.fetch_seconds,
                )
            )
            if previous_round:
                previous_round.result()
            self.ledger.record_round(round_micros, replies)

    def _watchlist(self) -> DataFrame:
        new_appends = sorted(set(self.commands.appends()) - self._applied)
        if new_appends:
            self.last_commands.upsert(
                watchlist.valid_commands(self.commands.read(new_appends)),
                uuid.uuid4().hex,
            )
            self._applied.update(new_appends)
            self._forget_watchlist()
        if self._watched is None:
            self._watched = partition_symbols(
                self.last_commands.read().where(F.col("op") == watchlist.ADD)
            ).persist()
        return self._watched

    def _forget_watchlist(self) -> None:
        if self._watched is not None:
            self._watched.unpersist()
        self._watched = None


def _failure_id() -> Column:
    return F.when(~is_successful_reply(), F.col("reply_id"))


def _filter_new_fetches(replies: DataFrame, recorded_df: DataFrame) -> DataFrame:
    """Return every failure and the first success per symbol and round, excluding those in ``recorded_df``."""
    fetches = (
        replies.groupBy("symbol", "round_ts", _failure_id().alias("failure_id"))
        .agg(F.min(F.struct("reply_id", "http_status", "payload")).alias("reply"))
        .select(*_FETCH_KEY, "reply.*")
    )
    return join_null_safe(
        fetches, recorded_df.select(*_FETCH_KEY), _FETCH_KEY, "left_anti"
    )


def _extract_quotes(fetches: DataFrame) -> DataFrame:
    successes = fetches.where(F.col("failure_id").isNull())
    return successes.select(
        "symbol",
        "round_ts",
        "reply_id",
        F.col("payload").cast("binary").alias("payload"),
    )


def _messages(fetches: DataFrame) -> DataFrame:
    return _extract_quotes(fetches).select(
        F.col("round_ts").alias("arrival_ts"), "payload"
    )
