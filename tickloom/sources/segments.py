"""Compacted tick storage: Parquet files (segments) that each hold a contiguous range of symbol and trade time.

Partitioning by date scatters a symbol's ticks across every day's files. Segments cluster them, and a
small index maps symbols to files, so reading a symbol skips all other files::

    table_segments/0000000002-0000000117/rows/    the second compaction, covering commits up to 117
    table_segments/0000000002-0000000117/index/   one row per file and symbol
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.values import finite_or_null
from tickloom.operators.timeline import Timeline, count_before
from tickloom.sources.folders import Folder, empty_dataframe
from tickloom.sources.scratch import materialize

# Minimum number of range partitions. A file holds up to twice the average partition size, capped at MAX_SEGMENT_ROWS.
MIN_RANGE_PARTITIONS = 16
MAX_SEGMENT_ROWS = 5_000_000

_SORT_COLUMNS = ("stock_symbol", "trade_time")
_INDEX_SCHEMA = "file string, stock_symbol string, first_time timestamp, last_time timestamp, n_rows bigint, price_sum double"


@dataclass(frozen=True)
class SegmentSnapshot:
    """The immutable output of one compaction, covering all of a table's commits up to ``revision``."""

    parent: Folder
    schema: StructType
    generation: int
    revision: int

    @classmethod
    def all_in(cls, parent: Folder, schema: StructType) -> list[SegmentSnapshot]:
        """List the snapshots in a directory, oldest first. Only the last one is active."""
        return [
            cls(parent, schema, *map(int, name.split("-"))) for name in parent.names()
        ]

    @property
    def name(self) -> str:
        return f"{self.generation:010d}-{self.revision:010d}"

    @property
    def path(self) -> str:
        return f"{self.parent.path}/{self.name}"

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as sorted files in one shuffle and index them. Data and index are published atomically.

        Range partitioning uses both symbol and time, so a high-volume symbol spans several partitions.
        The boundaries are sampled; an oversized partition rolls over into an additional file.
        """
        row_count = df.count()
        num_partitions = max(
            MIN_RANGE_PARTITIONS, math.ceil(2 * row_count / MAX_SEGMENT_ROWS)
        )
        max_rows_per_file = max(
            1, min(math.ceil(2 * row_count / MIN_RANGE_PARTITIONS), MAX_SEGMENT_ROWS)
        )
        sorted_df = (
            df.select(self.schema.names)
            .repartitionByRange(num_partitions, *_SORT_COLUMNS)
            .sortWithinPartitions(*_SORT_COLUMNS)
        )
        with self.parent.staging(self.name) as staging_dir:
            sorted_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
                f"{staging_dir.path}/rows"
            )
            staged_df = self.parent.spark.read.schema(self.schema).parquet(
                f"{staging_dir.path}/rows"
            )
            index_df = staged_df.groupBy(
                F.col("_metadata.file_name").alias("file"), "stock_symbol"
            ).agg(
                F.min("trade_time").alias("first_time"),
                F.max("trade_time").alias("last_time"),
                F.count("*").alias("n_rows"),
                F.coalesce(
                    F.sum(finite_or_null(F.col("trade_price").cast("double"))),
                    F.lit(0.0),
                ).alias("price_sum"),
            )
            index_df.orderBy("stock_symbol").write.parquet(f"{staging_dir.path}/index")

    def index(self) -> DataFrame:
        return self.parent.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.path}/index"
        )

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the given segment files, or all of them by default."""
        paths = [
            f"{self.path}/rows/{file}" for file in ([""] if files is None else files)
        ]
        spark = self.parent.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )

    def files_with(
        self, symbols_df: DataFrame, start: datetime, end: datetime
    ) -> list[str]:
        """Return the files whose time range for any ``stock_symbol`` in ``symbols_df`` overlaps [start, end)."""
        overlapping_df = self.index().where(
            (F.col("last_time") >= F.lit(start)) & (F.col("first_time") < F.lit(end))
        )
        files_df = (
            overlapping_df.join(symbols_df, "stock_symbol", "left_semi")
            .select("file")
            .distinct()
        )
        return sorted(row.file for row in files_df.collect())

    def files_at(self, symbols_df: DataFrame, as_of: datetime) -> list[str]:
        """Return the files with each ``stock_symbol``'s latest tick at or before ``as_of``, at most one per symbol."""
        candidates_df = (
            self.index()
            .where(F.col("first_time") <= F.lit(as_of))
            .join(symbols_df, "stock_symbol", "left_semi")
        )
        latest_df = candidates_df.groupBy("stock_symbol").agg(
            F.max_by("file", "first_time").alias("file")
        )
        return sorted(row.file for row in latest_df.select("file").distinct().collect())

    def describe(self) -> DataFrame:
        """Return one row per segment, numbered in key order, with its key range, counts and sum of finite prices."""
        first_key = F.struct(F.col("stock_symbol").alias("first_symbol"), "first_time")
        last_key = F.struct(F.col("stock_symbol").alias("last_symbol"), "last_time")
        file_stats_df = (
            self.index()
            .groupBy("file")
            .agg(
                F.min(first_key).alias("first"),
                F.max(last_key).alias("last"),
                F.sum("n_rows").alias("n_rows"),
                F.count("*").alias("n_symbols"),
                F.sum("price_sum").alias("price_sum"),
            )
        )
        file_stats_df = materialize(
            file_stats_df.select(
                "first.*", "last.*", "n_rows", "n_symbols", "price_sum"
            )
        )
        numbered = Timeline.of(file_stats_df, [], ["first_symbol", "first_time"]).scan(
            segment_no=count_before()
        )
        return numbered.rows.select("segment_no", *file_stats_df.columns)
