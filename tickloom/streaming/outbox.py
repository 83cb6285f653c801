"""Transactional outbox that publishes each windowed result once, after its window closes.

A job keeps its aggregates in a keyed table, and the outbox tracks how far they have been published.
Results are first committed to the outbox table under a label that encodes this position, and only then
published to the topic. After a failure, the last commit is redelivered under the same label.

A window closes ``lateness`` after its end. On an active feed, event time advances the watermark. On an
idle feed, wall-clock time does, but only once the job has caught up, so a backlog never closes windows early.

Late rows are not dropped: a window that was already published is republished with its corrected
value. ``charts.get_corrected_points`` reads a topic with these corrections applied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import strict_json, times
from tickloom.sources.keyed_table import REVISION, KeyedTable, CommitPartition
from tickloom.sources.topics import Topic
from tickloom.streaming.job import Job

# Sentinels in epoch microseconds: the start of the year 1000, and a value later than any timestamp.
_MIN_TIMESTAMP_MICROS = -30_610_224_000 * times.SECOND
_MAX_TIMESTAMP_MICROS = 1 << 64


class OutboxPosition(NamedTuple):
    """A position covering all state rows up to ``revision`` with a time at or before the watermark ``closed``."""

    revision: int = 0
    closed: int = _MIN_TIMESTAMP_MICROS

    @classmethod
    def of(cls, table: KeyedTable) -> OutboxPosition:
        """Parse the position from the label of the table's last commit."""
        commit = table.last_upsert()
        return cls(*map(int, commit.label.split("_"))) if commit else cls()

    @property
    def label(self) -> str:
        return f"{self.revision}_{self.closed}"

    def covers(self, time_column: str) -> Column:
        return (F.col(REVISION) <= self.revision) & (
            F.col(time_column) <= times.timestamp_literal(self.closed)
        )

    def parts_beyond(self, state: KeyedTable) -> list[CommitPartition]:
        """Return the partitions of ``state`` that may contain rows not covered by this position."""
        day = times.micros_to_date(self.closed)
        return [
            part
            for part in state.parts()
            if part.commit.last > self.revision or part.day >= day
        ]


class PublishStep(NamedTuple):
    """An incremental publish from ``start`` to ``end``. No row before ``earliest`` has changed since ``start``."""

    start: OutboxPosition
    end: OutboxPosition
    earliest: int

    def is_due(self, time_column: str) -> Column:
        return self.end.covers(time_column) & ~self.start.covers(time_column)

    def read(self, state: KeyedTable, look_back: int = 0) -> DataFrame:
        """Read the merged state from ``look_back`` before the earliest change up to the end watermark."""
        since = self.earliest - look_back
        in_range = F.col(state.time_column).between(
            times.timestamp_literal(since), times.timestamp_literal(self.end.closed)
        )
        return state.read(
            state.parts(since=times.micros_to_date(since)), where=in_range
        )


class _Backlog(NamedTuple):
    """Time bounds and event-time progress of the state rows at ``revision`` with results beyond ``start``."""

    start: OutboxPosition
    revision: int
    earliest: int | None
    latest: int | None
    progress: int | None


@dataclass
class Outbox:
    """Commits each step's ``results`` to the ``sent`` table, then publishes them as ``messages``.

    Each ``state`` row aggregates the ``window`` microseconds before its time, and affects results for
    up to ``reach`` microseconds after it. ``progress`` is an aggregate expression that computes the
    feed's event-time progress from the unpublished state rows. It defaults to their latest time.
    """

    job: Job
    state: KeyedTable
    sent: KeyedTable
    topic: Topic
    results: Callable[[PublishStep], DataFrame]
    messages: Callable[[DataFrame], DataFrame]
    window: int = 0
    reach: int = 0
    progress: Column | None = None
    _is_delivered: bool = field(default=False, init=False)
    _backlog: _Backlog | None = field(default=None, init=False)

    def after_batch(self, observed_micros: int | None = None) -> None:
        """Publish windows closed by event time. ``observed_micros`` can advance it past the last valid row.

        A backlog may be out of order, so in drain mode publishing is deferred until the drain ends.
        """
        if not self.job.settings.drain:
            self._publish(observed_micros)

    def on_caught_up(self, now: int) -> None:
        """Publish windows closed by wall-clock time. Runs no Spark job while nothing is due."""
        if not self.job.settings.hold_open:
            self._publish(now)

    def flush(self) -> None:
        """Publish closed windows. Only the end of a drain closes every window.

        A window still open at shutdown stays in the state, so the next run publishes it once, in full.
        """
        settings = self.job.settings
        self._publish(
            _MAX_TIMESTAMP_MICROS if settings.drain and not settings.hold_open else None
        )

    def open_rows(self, position: OutboxPosition) -> DataFrame:
        """Return unmerged state rows that affect results beyond ``position``, including those within ``reach``."""
        finalized = position._replace(closed=position.closed - self.reach)
        return self.state.read_unmerged(finalized.parts_beyond(self.state)).where(
            ~finalized.covers(self.state.time_column)
        )

    def _publish(self, observed_micros: int | None) -> None:
        if not self._is_delivered:
            self._deliver()
        if step := self._next_step(observed_micros):
            self._is_delivered = False
            self.sent.upsert(self.results(step), step.end.label, merged=True)
            self._deliver()

    def _next_step(self, observed_micros: int | None) -> PublishStep | None:
        start, revision, earliest, latest, progress = self._current_backlog()
        if earliest is None:
            return None
        # The state only guarantees that the feed has reached the start of its latest window.
        candidates = [
            _MIN_TIMESTAMP_MICROS,
            observed_micros,
            None if progress is None else progress - self.window,
        ]
        watermark = min(
            max(ts for ts in candidates if ts is not None) - self.job.settings.lateness,
            latest + self.reach,
        )
        end = OutboxPosition(
            revision, max(start.closed, watermark - watermark % (self.window or 1))
        )
        return (
            PublishStep(start, end, earliest)
            if end != start and earliest <= end.closed
            else None
        )

    def _current_backlog(self) -> _Backlog:
        start = OutboxPosition.of(self.sent)
        last_commit = self.state.last_upsert()
        if not last_commit:
            return _Backlog(start, 0, None, None, None)
        if self._backlog is None or (self._backlog.start, self._backlog.revision) != (
            start,
            last_commit.last,
        ):
            time_column = self.state.time_column
            pending_df = self.open_rows(start)
            bounds = (
                F.min(time_column),
                F.max(time_column),
                F.max(time_column) if self.progress is None else self.progress,
            )
            self._backlog = _Backlog(
                start,
                last_commit.last,
                *pending_df.agg(*map(F.unix_micros, bounds)).first(),
            )
        return self._backlog

    def _deliver(self) -> None:
        if commit := self.sent.last_upsert():
            self.topic.publish(
                self.messages(self.sent.rows_of(commit)),
                f"{self.job.id}_{commit.label}",
            )
        self._is_delivered = True


def make_message_builder(payload: Column) -> Callable[[DataFrame], DataFrame]:
    """Return an outbox ``messages`` function that produces one message per result row."""
    return lambda results_df: results_df.select(payload.alias("payload"))


def build_timestamped_payload(time_column: str, *fields: Column | str) -> Column:
    """Build a JSON object with ``time_column`` as ``timestamp`` in epoch seconds, followed by ``fields``."""
    return strict_json.to_payload(
        F.struct(times.epoch_seconds(time_column).alias("timestamp"), *fields)
    )


class OutboxMixin:
    """Mixin for jobs that publish their results through an ``outbox``."""

    outbox: Outbox

    def on_caught_up(self, now: int) -> None:
        self.outbox.on_caught_up(now)

    def flush(self) -> None:
        self.outbox.flush()
