"""Temporary topics, tables and job working directories for a single query run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tick_table import TickTable, sql_literal
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.job import JobSettings


class Workspace:
    """A new scratch directory. With ``settings``, a job keeps its state there and runs until its input is drained."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = create_scratch_dir(spark, "run")
        self.settings = JobSettings(self.path("job"), drain=True)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.path(name))

    @contextmanager
    def tick_table(self) -> Iterator[TickTable]:
        """Yield a new tick table. It is dropped from the catalog on exit, but its files remain readable."""
        namespace = f"market_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {sql_literal(self.path('catalog'))}"
        )
        try:
            yield TickTable(self.spark, namespace, "ticks", self.path("market"))
        finally:
            self.spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
