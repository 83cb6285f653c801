"""Two-phase graceful shutdown, with one deadline per phase shared by all jobs.

In the flush phase, jobs finish processing the input they have received and publish any results that are
due. In the close phase, anything still running is cancelled. Cancellation loses no data, because the next
run retries an unfinished batch under the same label.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import InheritableThread
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Interval at which a waiting thread checks whether it should stop waiting.
POLL_SECONDS = 0.05


class StopReport(NamedTuple):
    """The result of a shutdown.

    Attributes:
        unflushed: Jobs whose flush timed out. Their next run completes the remaining work.
        unclosed: Unflushed jobs that also failed to close in time. Terminate the process before restarting them.
    """

    unflushed: tuple[str, ...]
    unclosed: tuple[str, ...]
    seconds: float


class JobRun:
    """Manages the background threads for a single run of a job."""

    def __init__(
        self, spark: SparkSession, name: str, run_fn: Callable[[JobRun], None]
    ):
        self.name = name
        self.stopping = threading.Event()
        self.abandoned = threading.Event()
        self._spark = spark
        self._tag = uuid.uuid4().hex
        self.outcome = self.spawn(lambda: run_fn(self))

    def spawn(self, task: Callable[[], object]) -> Future:
        """Run ``task`` in a background thread. Once the run is abandoned, errors are ignored as cancellation errors."""
        future = Future()

        def run_task() -> None:
            try:
                self._spark.sparkContext.addJobTag(self._tag)
                future.set_result(task())
            except BaseException as error:
                if self.abandoned.is_set():
                    future.set_result(None)
                else:
                    future.set_exception(error)

        InheritableThread(run_task, session=self._spark, daemon=True).start()
        return future

    @contextmanager
    def untagged(self) -> Iterator[None]:
        """Temporarily remove the job tag while starting a streaming query.

        A query cancels its own Spark jobs, and a tag would break the session's Python listeners.
        """
        self._spark.sparkContext.removeJobTag(self._tag)
        try:
            yield
        finally:
            self._spark.sparkContext.addJobTag(self._tag)

    def abandon(self) -> None:
        self.abandoned.set()
        self._spark.sparkContext.cancelJobsWithTag(self._tag)


def stop_runs(
    runs: Sequence[JobRun], flush_seconds: float, close_seconds: float
) -> StopReport:
    """Stop all runs, returning within ``flush_seconds + close_seconds`` regardless of how many there are."""
    start_time = time.monotonic()
    for run in runs:
        run.stopping.set()
    unclosed = unflushed = _wait_for_runs(runs, flush_seconds)

    deadline = time.monotonic() + close_seconds
    while unclosed:
        # Cancel repeatedly, because a thread that was between two Spark jobs may submit another.
        for run in unclosed:
            run.abandon()
        unclosed = _wait_for_runs(unclosed, POLL_SECONDS)
        if time.monotonic() + POLL_SECONDS > deadline:
            break

    report = StopReport(
        _get_run_names(unflushed),
        _get_run_names(unclosed),
        time.monotonic() - start_time,
    )
    if unflushed:
        log.warning(
            "flush ran out of time after %s seconds: %s",
            flush_seconds,
            ", ".join(report.unflushed),
        )
    if unclosed:
        log.error(
            "not closed after %s more seconds: %s",
            close_seconds,
            ", ".join(report.unclosed),
        )
    return report


def _wait_for_runs(runs: Sequence[JobRun], timeout_seconds: float) -> list[JobRun]:
    wait([run.outcome for run in runs], timeout_seconds)
    return [run for run in runs if not run.outcome.done()]


def _get_run_names(runs: Sequence[JobRun]) -> tuple[str, ...]:
    return tuple(run.name for run in runs)
