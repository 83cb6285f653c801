"""Message topics backed by Kafka or by a Parquet directory that emulates it."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.sources.folders import Folder

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


class Producer(Protocol):
    def publish(self, messages: DataFrame, label: str) -> None:
        """Append each row's ``payload``. ``label`` identifies the write so that retries can be detected."""


class Topic(Producer, Protocol):
    """An append-only log of messages with a partition, an offset and an arrival time."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the topic's current contents as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the topic as a streaming DataFrame."""

    def sole_producer(self) -> Producer:
        """Return a producer that may assume exclusive write access while it is in use."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is exactly-once, for one producer at a time.

    With a custom ``schema`` it also serves decoded feeds, such as ticks or watchlist commands.
    A backlog is read in batches of ``bytes_per_batch``, or of ``files_per_batch`` if that is set.
    A consumer that starts before its producer creates the directory, unless ``must_exist`` is set.
    """

    path: str
    schema: str = schemas.MESSAGE_SCHEMA
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 << 30
    must_exist: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self._folder(spark).read(self.schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        # By default the source skips files over a week older than the newest one, such as those from a restored backup.
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        folder = self._folder(spark)
        if folder.is_file():
            # The file source rejects a single file path, but accepts a glob that matches only that file.
            parent, _, name = folder.path.rpartition("/")
            return reader.parquet(f"{parent or '.'}/{{{name}}}")
        return reader.parquet(folder.create().path)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append messages, assigning offsets and an arrival time if they are missing, as a broker would."""
        self.sole_producer().publish(messages, label)

    def sole_producer(self) -> Producer:
        return _FolderProducer(self.path)

    def _folder(self, spark: SparkSession) -> Folder:
        folder = Folder(spark, self.path)
        if self.must_exist and not folder.exists():
            raise FileNotFoundError(f"there is no topic at {self.path}")
        return folder


@dataclass
class _FolderProducer:
    """A producer that lists the topic directory once, then tracks the write count in memory."""

    path: str
    writes: int | None = None

    def publish(self, messages: DataFrame, label: str) -> None:
        folder = Folder(messages.sparkSession, self.path)
        self.writes = folder.count() if self.writes is None else self.writes + 1
        row_number = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        metadata_defaults = {
            "source_partition": F.spark_partition_id().cast("bigint"),
            "seq": row_number + (self.writes << _ROW_BITS),
            "arrival_ts": F.current_timestamp(),
        }
        metadata_columns = [
            F.col(name) if name in messages.columns else default.alias(name)
            for name, default in metadata_defaults.items()
        ]
        # Only a write that creates a directory consumes its offsets; otherwise, recount on the next publish.
        write_count, self.writes = self.writes, None
        if folder.write_once(label, messages.select(*metadata_columns, "payload")):
            self.writes = write_count


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package; publishing is at-least-once.

    ``brokers`` is a comma-separated list. ``options`` are passed to the source and the sink unchanged,
    for example ``startingOffsets``, ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        records = messages.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**self.sink_options()).save()

    def sole_producer(self) -> Producer:
        return self

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("source_partition"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").alias("payload"),
    )


def use_all_cores(messages: DataFrame) -> DataFrame:
    """Repartition raw messages if they have too few partitions to keep the cores busy.

    Parsing a payload costs several times more than shuffling it, so this pays off before decoding a
    topic with few partitions or a few highly compressed files. Input with enough partitions is unchanged.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages
        if 2 * messages.rdd.getNumPartitions() > cores
        else messages.repartition(cores, "seq")
    )


def open_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    brokers, _, name = address.removeprefix("kafka://").partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://brokers/topic, got {address!r}")
    return KafkaTopic(brokers, name)
