"""Base class for consumers of the quote topic, providing validation, quarantine and batch reports."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickloom import schemas
from tickloom.sources.quote_loads import screened
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings
from tickloom.streaming.monitor import BatchMonitor, BatchReport, log_report


class QuoteJob(BatchJob):
    """Decodes each batch once, quarantines invalid messages and calls :meth:`process_checked`.

    With ``strict``, an invalid message fails the job instead. ``on_batch`` receives each batch's report
    on a Spark listener thread after the batch is committed.
    """

    # Whether validation also requires a symbol and a trade time.
    for_storage = False

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        settings: JobSettings,
        *,
        strict: bool = False,
        on_batch: Callable[[BatchReport], None] = log_report,
    ):
        super().__init__(spark, settings)
        self.source = source
        self.strict = strict
        self.monitor = BatchMonitor(on_batch)
        self.quarantine = self.side_output("quarantine")
        # Latest arrival time in the current batch, including rejected messages, in epoch microseconds.
        self.last_arrival: int | None = None

    @abstractmethod
    def process_checked(self, checked_df: DataFrame, label: str) -> None:
        """Process a batch that has been validated by :func:`screened`."""

    def columns(self) -> Sequence[Column | str]:
        """Return the columns the job needs from each validated message."""
        return ["symbol", "price"]

    def open(self, resources: ExitStack) -> None:
        super().open(resources)
        resources.enter_context(self.monitor.listening(self.spark))

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark)

    def process(self, batch_df: DataFrame, label: str) -> None:
        options = {"for_storage": self.for_storage, "strict": self.strict}
        observation = Observation()
        with screened(
            batch_df,
            self.quarantine,
            label,
            self.columns(),
            tally=observation,
            **options,
        ) as checked_df:
            metrics = observation.get
            self.last_arrival = metrics.pop("last_arrival")
            if metrics["messages"]:
                self.process_checked(checked_df, label)
        self.monitor.expect(BatchReport(label, **metrics))

    def rejects(self) -> DataFrame:
        """Return the quarantined messages with their rejection reason and original bytes."""
        return self.quarantine.read(schemas.REJECT_SCHEMA)
