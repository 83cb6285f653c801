"""The tick table: one price per symbol and trade time, with last-write-wins semantics."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import times
from tickloom.functions.values import to_storage_price
from tickloom.operators.history import thin
from tickloom.operators.relational import lookup_join, union_all
from tickloom.schemas import ARRIVAL_ORDER
from tickloom.sources.folders import Folder
from tickloom.sources.keyed_table import (
    REVISION,
    Commit,
    KeyedTable,
    MergeFunction,
    CommitPartition,
    keep_all,
    merge_keep_latest,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.segments import SegmentSnapshot

KEY_COLUMNS = ("stock_symbol", "trade_time")
COLUMNS = (*KEY_COLUMNS, "trade_price")

EARLIEST = datetime(1, 1, 1, tzinfo=UTC)
LATEST = datetime.max.replace(tzinfo=UTC)

# Each write stores its message's arrival order, so a replayed batch cannot overwrite a newer write.
# Backfilled history has a null arrival order, so any message takes precedence over it.
_WRITES_SCHEMA = f"{schemas.STORED_TICK_SCHEMA}, arrival_ts timestamp, source_partition bigint, seq bigint"
_WRITE_ORDER = (*ARRIVAL_ORDER, REVISION)
_THINNED = "thinned"


class _UncompactedWrites(KeyedTable):
    """The commits of a tick table that have not yet been compacted into segments."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            _WRITES_SCHEMA,
            merge_keep_latest(KEY_COLUMNS, _WRITE_ORDER),
            "trade_time",
            sort_by=KEY_COLUMNS,
        )
        self.segment_folder = Folder(spark, f"{path}_segments")
        self.segment_schema = self.schema[:].add("day", "date")

    def compactions(self) -> list[SegmentSnapshot]:
        return SegmentSnapshot.all_in(self.segment_folder, self.segment_schema)

    def snapshot(self) -> tuple[SegmentSnapshot | None, list[CommitPartition]]:
        """Return the active segment snapshot and the partitions written after it."""
        segments = next(reversed(self.compactions()), None)
        return segments, [
            partition
            for partition in super().parts()
            if not segments or partition.commit.last > segments.revision
        ]

    def parts(self, since: date | None = None) -> list[CommitPartition]:
        return [
            partition
            for partition in self.snapshot()[1]
            if since is None or partition.day >= since
        ]


class TickTable:
    """Tick storage: recent writes in Parquet partitioned by trade date, merged over any compacted segments.

    In the catalog, ``namespace.name`` is a view with one row per key, over the external table
    ``namespace.name_writes``. Both are created if they do not exist. ``root`` is the
    namespace location, which defaults to a directory in the warehouse.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, root: str | None = None
    ):
        for identifier in (namespace, name):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(
                    f"{identifier!r} is not a valid name: use letters, digits and underscores"
                )
        self.spark = spark
        self.name = f"`{namespace}`.`{name}`"
        self._writes = f"`{namespace}`.`{name}_writes`"
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
            + (f" LOCATION {sql_literal(root)}" if root else "")
        )
        location = f"{root or spark.catalog.getDatabase(namespace).locationUri}/{name}"
        self.files = _UncompactedWrites(spark, location)
        self._registered: set[CommitPartition] = set()
        self._create()

    def upsert(self, ticks_df: DataFrame, label: str) -> Commit:
        """Upsert ticks, which must have a symbol, a price and a trade time. Idempotent for a given ``label``."""
        df = ticks_df.withColumns(
            {"stock_symbol": F.col("symbol"), "trade_price": to_storage_price("price")}
        )
        return self._commit(df, label, merged=False)

    def load(self, history_df: DataFrame, label: str = "history") -> Commit:
        """Backfill historical ticks with their prices unchanged. The input must have one row per key."""
        null_arrival_columns = [
            F.lit(None).cast(self.files.schema[name].dataType).alias(name)
            for name in ARRIVAL_ORDER
        ]
        return self._commit(
            history_df.select(*COLUMNS, *null_arrival_columns), label, merged=True
        )

    def merge(self, ticks_df: DataFrame, label: str) -> DataFrame:
        """Upsert ticks, and return the full table with each key's merge result as ``outcome``."""
        commit = self.upsert(ticks_df, label)
        segments, partitions = self.files.snapshot()
        existing_df = self.files.read_unmerged(
            [partition for partition in partitions if partition.commit != commit]
        )
        if segments:
            existing_df = union_all(existing_df, segments.read())
        version = F.struct(*_WRITE_ORDER, "trade_price")
        versions_df = union_all(
            existing_df.select(*KEY_COLUMNS, version.alias("old")),
            self.files.rows_of(commit).select(*KEY_COLUMNS, version.alias("new")),
        )
        old, new = F.col("old"), F.col("new")
        outcome = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull() | (new < old), "kept")
            .when(new["trade_price"] == old["trade_price"], "same")
            .otherwise("updated")
        )
        return (
            versions_df.groupBy(*KEY_COLUMNS)
            .agg(F.max(old).alias("old"), F.max(new).alias("new"))
            .select(
                *KEY_COLUMNS,
                F.greatest(old, new)["trade_price"].alias("trade_price"),
                outcome.alias("outcome"),
            )
        )

    def thin_before(self, cutoff: date) -> None:
        """Downsample the days before ``cutoff`` to one tick per symbol and hour.

        Days that are already downsampled and have no newer writes are skipped. Segments are not
        partitioned by day, so a table that has them is fully recompacted.
        """
        segments, partitions = self.files.snapshot()
        if segments:
            is_before_cutoff = times.utc_date("trade_time") < F.lit(cutoff)
            self._compact(
                lambda df: union_all(
                    thin(df.where(is_before_cutoff)), df.where(~is_before_cutoff)
                )
            )
        else:
            days = {
                partition.day
                for partition in partitions
                if partition.day < cutoff and partition.commit.label != _THINNED
            }
            self.files.rewrite(sorted(days), thin, _THINNED)
        self._register()

    def compact(self) -> SegmentSnapshot:
        """Rewrite the table as segments sorted by symbol and trade time, unless it is already fully compacted.

        Compaction is atomic: readers see either the old table or the new one, even after an interruption. Later
        writes are again partitioned by date. Like any write, this must not run concurrently with another writer.
        """
        segments, partitions = self.files.snapshot()
        if partitions or not segments:
            segments = self._compact(keep_all)
        self._register()
        return segments

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Read the given date range, one row per key. Uncompacted partitions outside the range are pruned."""
        segments, partitions = self.files.snapshot()
        partitions = [
            partition
            for partition in partitions
            if first_day <= partition.day <= last_day
        ]
        day_bounds = [
            F.lit(day.isoformat()).cast("date") for day in (first_day, last_day)
        ]
        compacted_df = segments and segments.read().where(
            F.col("day").between(*day_bounds)
        )
        return self._overlay(
            compacted_df, self.files.read(partitions), partitions
        ).select(*COLUMNS)

    def read_symbols(
        self,
        symbols: Sequence[str] | DataFrame,
        start: datetime = EARLIEST,
        end: datetime = LATEST,
    ) -> DataFrame:
        """Read the ticks in [start, end) for ``symbols``, given as a list or a DataFrame with a ``symbol`` column.

        Only matching segments and the uncompacted partitions for those days are scanned. A list is
        also pushed down as a filter, which skips the Parquet pages of other symbols within each file.
        """
        predicate = (F.col("trade_time") >= F.lit(start)) & (
            F.col("trade_time") < F.lit(end)
        )
        if isinstance(symbols, DataFrame):
            symbols_df = keys_df = materialize(
                symbols.select(F.col("symbol").alias("stock_symbol")).distinct()
            )
        else:
            symbol_column = F.explode(F.lit(list(symbols)).cast("array<string>")).alias(
                "stock_symbol"
            )
            symbols_df = self.spark.range(1, numPartitions=1).select(symbol_column)
            keys_df = None
            predicate &= F.col("stock_symbol").isin(list(symbols))
        first_day, last_day = (
            times.micros_to_date(times.to_micros(ts)) for ts in (start, end)
        )
        segments, partitions = self.files.snapshot()
        partitions = [
            partition
            for partition in partitions
            if first_day <= partition.day <= last_day
        ]
        compacted_df = segments and segments.read(
            segments.files_with(symbols_df, start, end)
        ).where(predicate)
        if segments and keys_df is not None:
            compacted_df = lookup_join(
                compacted_df, keys_df, keys_df.columns, "left_semi"
            )
        return self._overlay(
            compacted_df, self.files.read(partitions, predicate, keys_df), partitions
        ).select(*COLUMNS)

    def read_as_of(self, symbols_df: DataFrame, as_of: datetime) -> DataFrame:
        """Return the latest tick at or before ``as_of`` for each ``symbol`` that has one, with its stored price.

        At most one segment is scanned per symbol, regardless of history length, plus the uncompacted
        partitions up to that day. Partial aggregation limits each task's output to one row per symbol.
        """
        keys_df = materialize(
            symbols_df.select(F.col("symbol").alias("stock_symbol")).distinct()
        )
        segments, partitions = self.files.snapshot()
        last_day = times.micros_to_date(times.to_micros(as_of))
        versions_df = self.files.read_unmerged(
            [partition for partition in partitions if partition.day <= last_day]
        )
        if segments:
            versions_df = union_all(
                versions_df, segments.read(segments.files_at(keys_df, as_of))
            )
        return (
            lookup_join(
                versions_df.where(F.col("trade_time") <= F.lit(as_of)),
                keys_df,
                keys_df.columns,
                "left_semi",
            )
            .groupBy("stock_symbol")
            .agg(
                F.max(F.struct("trade_time", *_WRITE_ORDER, "trade_price")).alias(
                    "last"
                )
            )
            .select("stock_symbol", "last.trade_time", "last.trade_price")
        )

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded directories. Delete them manually once in-flight reads have finished."""
        return self.files.obsolete_folders() + [
            segments.path for segments in self.files.compactions()[:-1]
        ]

    def _overlay(
        self,
        compacted_df: DataFrame | None,
        recent_df: DataFrame,
        partitions: Sequence[CommitPartition],
    ) -> DataFrame:
        """Merge ``recent_df`` over the compacted rows. Days not in ``partitions`` pass through without a shuffle."""
        if compacted_df is None:
            return recent_df
        columns = self.files.schema.names
        if not partitions:
            return compacted_df.select(columns)
        is_affected_day = F.col("day").isin(
            sorted({partition.day for partition in partitions})
        )
        merged_df = self.files.merge(
            compacted_df.where(is_affected_day).select(columns).union(recent_df)
        )
        return (
            compacted_df.where(~is_affected_day).select(columns).unionByName(merged_df)
        )

    def _compact(self, transform: MergeFunction) -> SegmentSnapshot:
        old_segments, partitions = self.files.snapshot()
        df = transform(
            self._overlay(
                old_segments and old_segments.read(),
                self.files.read(partitions),
                partitions,
            )
        )
        revision = max(
            [partition.commit.last for partition in partitions],
            default=old_segments.revision if old_segments else 0,
        )
        new_segments = SegmentSnapshot(
            self.files.segment_folder,
            self.files.segment_schema,
            old_segments.generation + 1 if old_segments else 1,
            revision,
        )
        new_segments.write(df.withColumn("day", times.utc_date("trade_time")))
        return new_segments

    def _commit(self, df: DataFrame, label: str, merged: bool) -> Commit:
        commit = self.files.upsert(df, label, merged=merged)
        active = set(self.files.parts())
        added = set(self.files.parts_of(commit))
        if active == self._registered | added:
            self._alter_partitions({partition.folder for partition in added}, set())
            self._registered = active
        else:
            self._register()
        return commit

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._writes} ({_WRITES_SCHEMA}, {REVISION} bigint, `commit` string, day date) "
            f"USING parquet PARTITIONED BY (`commit`, day) LOCATION {sql_literal(self.files.folder.create().path)}"
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS {_latest_writes_sql(self._writes)}"
        )
        self._register()

    def _register(self) -> None:
        """Sync the catalog with the active segments and partitions. Dropping an external partition deletes no files."""
        segments, partitions = self.files.snapshot()
        if segments:
            # A single ALTER VIEW atomically adds the segments and excludes the writes they supersede.
            column_list = ", ".join(self.files.segment_schema.names)
            segments_table = (
                "parquet.`" + f"{segments.path}/rows".replace("`", "``") + "`"
            )
            recent_sql = f"SELECT {column_list} FROM {self._writes} WHERE {REVISION} > {segments.revision}"
            union_sql = (
                f"(SELECT {column_list} FROM {segments_table} UNION ALL {recent_sql})"
            )
            self.spark.sql(f"ALTER VIEW {self.name} AS {_latest_writes_sql(union_sql)}")
        active = {partition.folder for partition in partitions}
        registered = {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._writes}").collect()
        }
        self._alter_partitions(active - registered, registered - active)
        self._registered = set(partitions)

    def _alter_partitions(self, to_add: set[str], to_drop: set[str]) -> None:
        if to_add:
            self.spark.sql(
                f"ALTER TABLE {self._writes} ADD IF NOT EXISTS {' '.join(map(_partition_clause, to_add))}"
            )
        if to_drop:
            self.spark.sql(
                f"ALTER TABLE {self._writes} DROP IF EXISTS {', '.join(map(_partition_clause, to_drop))}"
            )
        self.spark.catalog.refreshTable(self._writes)


def _latest_writes_sql(source: str) -> str:
    return (
        f"SELECT stock_symbol, trade_time, max_by(trade_price, struct({', '.join(_WRITE_ORDER)})) AS trade_price, "
        f"day AS trade_date FROM {source} GROUP BY day, stock_symbol, trade_time"
    )


def _partition_clause(folder: str) -> str:
    partition_spec = (component.split("=") for component in folder.split("/"))
    return f"PARTITION ({', '.join(f'`{name}` = {sql_literal(value)}' for name, value in partition_spec)})"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
