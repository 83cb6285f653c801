"""Starting, stopping and resuming streaming jobs."""

from __future__ import annotations

import itertools
import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from concurrent.futures import wait
from contextlib import ExitStack, suppress
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import SECOND
from tickloom.session import apply_plan_settings, defaults
from tickloom.sources.folders import Folder
from tickloom.sources.keyed_table import KeyedTable, MergeFunction
from tickloom.sources.scratch import scratch_scope
from tickloom.streaming.shutdown import POLL_SECONDS, JobRun, StopReport, stop_runs

log = logging.getLogger(__name__)

MAX_BACKOFF_SECONDS = 60

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class JobSettings:
    """Runtime configuration for a streaming job.

    Attributes:
        home: The job's directory on shared storage, holding its checkpoint, state and quarantine.
            A job restarted with the same directory resumes where it stopped.
        drain: Process the available data and exit, instead of running a batch every ``interval``.
        lateness: Microseconds to delay a result so that slow partitions can catch up.
        hold_open: Close windows on event time only, not on wall-clock time or at the end of a drain.
            Use it to replay a recorded feed, or to drain a topic that is still being written.
        flush_seconds: Shutdown timeout for processing pending input and publishing due results.
        close_seconds: Additional timeout for cancelling work that is still running.
        clock: Returns the current time in epoch seconds.
        restarts: Maximum number of automatic restarts after a failure. Progress resets the count.
        pause_seconds: Backoff before the first restart. It doubles with each further restart.
    """

    home: str
    drain: bool = False
    interval: str = "5 seconds"
    lateness: int = 5 * SECOND
    hold_open: bool = False
    flush_seconds: float = 10
    close_seconds: float = 10
    clock: Callable[[], float] = time.time
    restarts: int = 0
    pause_seconds: float = 1

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"

    def stage(self, name: str, **overrides) -> JobSettings:
        """Return settings for one stage of a multi-job pipeline, with its own subdirectory."""
        return replace(self, home=self.path(name), **overrides)

    def now(self) -> int:
        """Return the current time in epoch microseconds."""
        return round(self.clock() * SECOND)


class Job(ABC):
    """A single streaming query and its checkpoint.

    A live job runs a batch every interval, and a heartbeat notifies it whenever its source has no new
    data. Stopping it runs a final drain, which processes pending input without waiting for a trigger.
    """

    # Session config for this job's query only. Values set by the session's owner take precedence.
    query_settings: Mapping[str, str] = {}
    # False for clock-driven jobs, which have no input to drain on shutdown.
    has_input = True

    def __init__(self, spark: SparkSession, settings: JobSettings):
        self.spark = apply_plan_settings(spark)
        self.settings = settings
        self.query: StreamingQuery | None = None
        self.current_run: JobRun | None = None
        self._state_tables: list[KeyedTable] = []
        # Serializes batches and the heartbeat, which write to the same tables.
        self._writing = threading.Lock()

    @property
    def id(self) -> str:
        """The query ID. Labels derived from it survive a restart but not a checkpoint reset."""
        # The first batch can run before start() has returned the query.
        active_query_id = self.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        return (active_query_id or self.query.id).replace("-", "")

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    def open(self, resources: ExitStack) -> None:
        """Set up a run. Anything added to ``resources`` is released when the run ends, even on failure."""
        for table in self._state_tables:
            resources.enter_context(table.as_only_writer())

    def on_caught_up(self, now: int) -> None:
        """Called when a live job has processed all input that arrived by ``now`` (epoch microseconds)."""

    def flush(self) -> None:
        """Publish buffered results. Called once a drain or shutdown has processed all input."""

    def start(self, after: Job | None = None) -> Self:
        """Start in the background. A drain or shutdown waits for the upstream job ``after`` to finish."""
        if self.is_running():
            raise RuntimeError(f"the job at {self.settings.home} is still running")
        upstream_run = after and after.current_run
        with self._writing:
            resources = self._begin()
            name = self.settings.home.rstrip("/").rpartition("/")[2]
            self.current_run = JobRun(
                self.spark,
                name,
                lambda run: self._persevere(run, upstream_run, resources),
            )
        return self

    def is_running(self) -> bool:
        return self.current_run is not None and not self.current_run.outcome.done()

    def has_failed(self) -> bool:
        return (
            self.current_run is not None
            and not self.is_running()
            and bool(self.current_run.outcome.exception())
        )

    def catch_up(self) -> Self:
        """Block until a live job has processed all data currently in the source."""
        self.query.processAllAvailable()
        return self

    def wait(self) -> Self:
        """Block until the job has finished and flushed. Raises the job's error if it failed."""
        if self.current_run:
            self.current_run.outcome.result()
        return self

    def stop(self) -> StopReport:
        """Flush and close within the configured timeouts. Raises the job's error if it failed."""
        runs = [self.current_run] if self.current_run else []
        report = stop_runs(
            runs, self.settings.flush_seconds, self.settings.close_seconds
        )
        if self.has_failed():
            self.wait()
        return report

    def run(self) -> Self:
        return self.start().wait()

    def side_output(self, name: str) -> Folder:
        return Folder(self.spark, self.settings.path(name))

    def state_table(
        self,
        name: str,
        schema: str,
        merge: MergeFunction,
        time_column: str | None = None,
    ) -> KeyedTable:
        """Register a state table in the job's directory, so it shares the checkpoint's lifecycle."""
        self._state_tables.append(
            KeyedTable(self.spark, self.settings.path(name), schema, merge, time_column)
        )
        return self._state_tables[-1]

    def _launch(self, **trigger) -> StreamingQuery:
        writer = (
            self.writer()
            .option("checkpointLocation", self.settings.path("checkpoint"))
            .trigger(**trigger)
        )
        with _START_LOCK, defaults(self.spark, self.query_settings):
            self.query = writer.start()
        return self.query

    def _begin(self) -> ExitStack:
        """Open the job and, if it is live, start its query. Returns the resources to release afterwards."""
        with ExitStack() as stack:
            self.open(stack)
            if not self.settings.drain:
                self._launch(processingTime=self.settings.interval)
            return stack.pop_all()

    def _persevere(
        self, run: JobRun, upstream_run: JobRun | None, resources: ExitStack | None
    ) -> None:
        """Run the job, retrying with backoff. All attempts share one run, so downstream jobs keep waiting."""
        failures, max_batch_id = 0, -1
        while True:
            try:
                if resources is None:
                    with self._writing, run.untagged():
                        resources = self._begin()
                return self._see_through(run, upstream_run, resources)
            except Exception as error:
                batch_id = getattr(
                    self.query and self.query.lastProgress, "batchId", -1
                )
                failures, max_batch_id = (
                    1 if batch_id > max_batch_id else failures + 1
                ), max(batch_id, max_batch_id)
                if failures > self.settings.restarts or run.stopping.is_set():
                    raise
                backoff = min(
                    self.settings.pause_seconds * 2 ** min(failures - 1, 32),
                    MAX_BACKOFF_SECONDS,
                )
                log.warning(
                    "%s failed and resumes in %s seconds: %s", run.name, backoff, error
                )
                # A stop request interrupts the backoff so that a final attempt can flush.
                run.stopping.wait(backoff)
                resources = None

    def _see_through(
        self, run: JobRun, upstream_run: JobRun | None, resources: ExitStack
    ) -> None:
        is_live = not self.settings.drain
        with resources, scratch_scope():
            if is_live and not self._serve(run):
                return
            # The end of a drain closes all windows, so partial input must not be treated as complete.
            upstream_aborted = upstream_run and (
                upstream_run.outcome.exception() or upstream_run.abandoned.is_set()
            )
            if run.abandoned.is_set() or (upstream_aborted and not is_live):
                return
            now = self.settings.now()
            if (self.has_input or not is_live) and not self._drain(run):
                return
            if is_live:
                self.on_caught_up(now)
            self.flush()

    def _serve(self, run: JobRun) -> bool:
        """Supervise the live query until it terminates. Returns whether a stop was requested."""
        query = self.query
        heartbeat = run.spawn(lambda: self._beat(query))
        while not run.stopping.wait(POLL_SECONDS) and not heartbeat.done():
            pass
        _wait_for_batch_commit(query, run)
        error = query.exception()
        query.stop()
        wait([heartbeat])
        if error:
            raise error
        with suppress(StreamingQueryException):
            heartbeat.result()
        return run.stopping.is_set()

    def _beat(self, query: StreamingQuery) -> None:
        while query.isActive:
            # Returns as soon as a trigger finds no new data, and never while there is a backlog.
            query.processAllAvailable()
            now = self.settings.now()
            with self._writing, scratch_scope():
                if query.isActive:
                    self.on_caught_up(now)

    def _drain(self, run: JobRun) -> bool:
        """Process all data currently in the source. Returns False if the run was abandoned."""
        with run.untagged():
            query = self._launch(availableNow=True)
        while not query.awaitTermination(POLL_SECONDS):
            if run.abandoned.is_set():
                query.stop()
        return not run.abandoned.is_set()


def _wait_for_batch_commit(query: StreamingQuery, run: JobRun) -> None:
    """Wait for the in-flight batch. If batches run back to back, the one that just started is replayed later."""
    trigger_timestamps = set()
    for poll_count in itertools.count():
        if not (
            query.isActive and query.status["isTriggerActive"]
        ) or run.abandoned.wait(POLL_SECONDS):
            return
        # Fetching progress takes many JVM calls, so doing it on every poll would slow the batch down.
        if poll_count % 10 == 0:
            trigger_timestamps.add(getattr(query.lastProgress, "timestamp", None))
            if len(trigger_timestamps) > 1:
                return


class BatchJob(Job):
    """A job that processes each micro-batch as a static DataFrame via ``foreachBatch``."""

    output_mode = "append"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. A batch replayed after a failure has the same ``label``."""

    def writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._writing, scratch_scope():
                try:
                    self.process(batch_df, batch_label(self.id, batch_id))
                except Exception:
                    if self.current_run.stopping.is_set() and not self.query.isActive:
                        # The long traceback of a cancelled action causes a stack overflow in Spark.
                        raise InterruptedError(
                            "the batch was cut short by a stop"
                        ) from None
                    raise

        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


def batch_label(job_id: str, batch_id: int) -> str:
    return f"{job_id}_{batch_id}"


class JobGroup:
    """Jobs that start and stop together but keep their own checkpoints.

    ``upstream_by_job`` maps each job to the earlier job that writes its source, or None. Live jobs never
    wait for each other. A drain or shutdown propagates downstream, with branches running in parallel.
    """

    def __init__(
        self, upstream_by_job: Mapping[Job, Job | None], settings: JobSettings
    ):
        self.feeders = upstream_by_job
        self.jobs = list(upstream_by_job)
        self.settings = settings

    def start(self) -> Self:
        try:
            for job, upstream_job in self.feeders.items():
                job.start(after=upstream_job)
        except Exception:
            self.stop()
            raise
        return self

    def is_running(self) -> bool:
        return any(job.is_running() for job in self.jobs)

    def wait(self) -> Self:
        """Block until all jobs have finished. Raises an exception group if any failed."""
        wait([run.outcome for run in self._runs()])
        self._raise_failures()
        return self

    def stop(self) -> StopReport:
        """Flush and close all jobs within the configured timeouts, which apply to the group as a whole."""
        report = stop_runs(
            self._runs(), self.settings.flush_seconds, self.settings.close_seconds
        )
        self._raise_failures()
        return report

    def run(self) -> Self:
        return self.start().wait()

    def _runs(self) -> list[JobRun]:
        return [job.current_run for job in self.jobs if job.current_run]

    def _raise_failures(self) -> None:
        if errors := [
            job.current_run.outcome.exception() for job in self.jobs if job.has_failed()
        ]:
            raise BaseExceptionGroup("streaming jobs failed", errors)
