"""Per-batch metrics for quote jobs, collected without extra Spark actions.

Counts are observed during a pass the job already makes, and the duration comes from the progress
event that Spark sends to listeners after committing the batch. Failed batches are not reported.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    JStreamingQueryListener,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tickloom.streaming.job import batch_label

log = logging.getLogger(__name__)

# Spark may drop listener events under load, so a finishing job waits only this long for the last one.
LAST_EVENT_TIMEOUT_SECONDS = 5


class BatchReport(NamedTuple):
    label: str
    messages: int
    rejected: int
    mean_price: float | None
    seconds: float | None = None


def log_report(report: BatchReport) -> None:
    log.info("batch %s: %d messages, %d rejected, mean price %s, %.2f s", *report)


class BatchMonitor(StreamingQueryListener):
    """Adds the batch duration to each report registered with :meth:`expect` and passes it to ``on_batch``."""

    def __init__(self, on_batch: Callable[[BatchReport], None]):
        self._on_batch = on_batch
        self._expected: dict[str, BatchReport] = {}
        self._reported = threading.Condition()

    @contextmanager
    def listening(self, spark: SparkSession) -> Iterator[None]:
        """Register the listener for the duration of the context. A clean exit waits for pending reports."""
        self._expected.clear()
        spark.streams.addListener(self)
        try:
            yield
            with self._reported:
                self._reported.wait_for(
                    lambda: not self._expected, LAST_EVENT_TIMEOUT_SECONDS
                )
        finally:
            spark.streams.removeListener(self)

    def expect(self, report: BatchReport) -> None:
        self._expected[report.label] = report

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        label = batch_label(progress.id.hex, progress.batchId)
        if report := self._expected.get(label):
            try:
                self._on_batch(report._replace(seconds=progress.batchDuration / 1000))
            finally:
                with self._reported:
                    self._expected.pop(label, None)
                    self._reported.notify_all()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: only completed batches are reported."""

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """No-op: the job itself raises the error of a failed query."""

    @cached_property
    def _jlistener(self) -> JavaObject:
        return SparkContext._jvm.PythonStreamingQueryListenerWrapper(
            _JsonListenerBridge(self)
        )


class _JsonListenerBridge(JStreamingQueryListener):
    """Fetches each progress event from the JVM as a single JSON string.

    PySpark's default bridge makes hundreds of JVM calls for every batch of every query in the session.
    With a few jobs running, it lags by seconds and slows their batches down.
    """

    def onQueryProgress(self, jevent: JavaObject) -> None:
        self.pylistener.onQueryProgress(
            QueryProgressEvent.fromJson(json.loads(jevent.json()))
        )

    def onQueryStarted(self, jevent: JavaObject) -> None:
        """No-op: the event is unused, and PySpark 4.1 cannot deserialize it if the query has job tags."""
