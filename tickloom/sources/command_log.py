"""An append-only log of watchlist commands, stored in a directory that users and programs can write to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators import watchlist
from tickloom.sources.folders import Folder
from tickloom.sources.topics import FolderTopic


class CommandLog:
    """Persists symbol additions and removals as appended commands, so the watchlist survives restarts."""

    def __init__(self, spark: SparkSession, path: str, must_exist: bool = False):
        self.spark = spark
        self.topic = FolderTopic(path, schemas.COMMAND_SCHEMA, must_exist=must_exist)

    def add(self, symbols: Sequence[str]) -> DataFrame:
        """Add ``symbols`` and return the updated watchlist."""
        return self._append(watchlist.ADD, symbols)

    def remove(self, symbols: Sequence[str]) -> DataFrame:
        """Remove ``symbols`` and return the updated watchlist."""
        return self._append(watchlist.REMOVE, symbols)

    def appends(self) -> list[str]:
        """Return the names of the log's segments, each a file or a directory."""
        return Folder(self.spark, self.topic.path).names()

    def read(self, segment_names: Sequence[str] | None = None) -> DataFrame:
        """Read the commands in the given segments, or in the whole log by default."""
        if segment_names is None:
            return self.topic.read(self.spark)
        paths = [f"{self.topic.path}/{name}" for name in segment_names]
        return self.spark.read.schema(schemas.COMMAND_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def watched(self) -> DataFrame:
        return watchlist.watched(self.read())

    def _append(self, op: str, symbols: Sequence[str]) -> DataFrame:
        if not symbols or not all(symbols):
            raise ValueError("expected one or more symbols, none of them empty")
        first_seq = self.read().agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
        indexed_symbols = self.spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(list(symbols))).alias("place", "symbol")
        )
        seq = F.col("place").cast("bigint") + first_seq
        commands = indexed_symbols.select(
            seq.alias("seq"),
            F.current_timestamp().alias("ts"),
            "symbol",
            F.lit(op).alias("op"),
        )
        # The directory is named after its first seq, so only one of two concurrent writers can commit it.
        if not Folder(self.spark, self.topic.path).write_once(
            f"{first_seq:019d}", commands
        ):
            raise FileExistsError(
                f"another writer has just appended command {first_seq}; try again"
            )
        return self.watched()
