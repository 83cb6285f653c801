"""Upserts on plain Parquet, using merge-on-read.

Parquet has no MERGE, and rewriting a whole day for every five-second batch does not scale. An
upsert therefore only appends a directory, and rows with the same key are merged at read time::

    table/commit=0000000001-0000000016-folded/day=2024-03-26/   16 commits compacted into one
    table/commit=0000000017-0000000017-<label>/day=2024-03-26/

Commits are immutable and published by an atomic rename, so an interrupted write loses no data and
a retried write is deduplicated by its label. A table supports only one writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import utc_date
from tickloom.operators.relational import lookup_join
from tickloom.session import apply_plan_settings
from tickloom.sources.folders import Folder, ManagedFolder, empty_dataframe

# Column holding the number of the commit that last modified a row.
REVISION = "revision"
# Tiered compaction: every FAN_IN commits are compacted into one, as is every FAN_IN of those. This
# keeps both write amplification and the number of directories a reader opens logarithmic.
FAN_IN = 16
# Day-partitioned tables are read one day at a time, so larger compactions would only stall the writer.
MAX_DAILY_COMPACTION_SPAN = 4096
# Superseded commits are retained this long for readers that have already listed them.
GRACE_SECONDS = 3600

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_by_aggregation(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that aggregates each column per key, e.g. ``n=F.sum``."""
    agg_funcs = {**aggregates, REVISION: F.max}
    return lambda rows: rows.groupBy(*keys).agg(
        *(f(name).alias(name) for name, f in agg_funcs.items())
    )


def merge_keep_latest(
    keys: Sequence[str], order: Sequence[str] = (REVISION,)
) -> MergeFunction:
    """Return a merge function that deduplicates by key, keeping the last row by ``order``."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in (*keys, *order)]
        latest_df = rows.groupBy(*keys).agg(
            F.max(F.struct(*order, *value_columns)).alias("winner")
        )
        return latest_df.select(*keys, "winner.*")

    return merge


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


class Commit(NamedTuple):
    """A directory covering commit numbers ``first`` through ``last``."""

    first: int
    last: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.label}"


class CommitPartition(NamedTuple):
    """A day partition of a commit. ``day`` is None if the table has no time column."""

    commit: Commit
    day: date | None

    @property
    def folder(self) -> str:
        return f"commit={self.commit.name}" + (f"/day={self.day}" if self.day else "")


class KeyedTable:
    """A merge-on-read table whose rows are combined by ``merge``, which must be associative.

    ``time_column`` partitions the files by UTC day. It must be non-null, and rows that are merged
    must fall on the same day. With ``sort_by``, files are also rebalanced and sorted for range scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = apply_plan_settings(spark)
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(f"{schema}, {REVISION} bigint")
        self.merge = merge
        self.time_column = time_column
        self.sort_by = sort_by
        self._days: dict[Commit, list[date | None]] = {}
        self._written: dict[Commit, ManagedFolder] = {}
        self._folded_at: dict[Commit, float] = {}
        self._known: frozenset[Commit] | None = None

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache the commit listing within this context. The caller must ensure there are no other writers."""
        self._known = frozenset(self.commits())
        try:
            yield
        finally:
            self._known = None

    def upsert(self, rows: DataFrame, label: str, *, merged: bool = False) -> Commit:
        """Upsert ``rows`` into the table, unless a commit with ``label`` already exists.

        Set ``merged`` if the input already has one row per key, to avoid a shuffle.
        """
        commits = self.commits()
        for commit in commits:
            if commit.label == label:
                return commit
        revision = max((commit.last for commit in commits), default=0) + 1
        self._fold(revision - 1)
        rows = rows.withColumn(REVISION, F.lit(revision).cast("bigint")).select(
            self.schema.names
        )
        return self._write(
            Commit(revision, revision, label), rows if merged else self.merge(rows)
        )

    def rewrite(
        self, days: Sequence[date], transform: MergeFunction, label: str
    ) -> None:
        """Atomically overwrite the partitions for ``days`` with the result of applying ``transform`` to them."""
        partitions = [partition for partition in self.parts() if partition.day in days]
        if partitions:
            revision = max(commit.last for commit in self.commits()) + 1
            self._write(
                Commit(0, revision, label), transform(self.read(partitions)), partitions
            )

    def read(
        self,
        partitions: Sequence[CommitPartition] | None = None,
        where: Column | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the merged rows of ``partitions``, defaulting to the table's current snapshot.

        ``where`` and ``keys`` (the key values to look up) filter the rows before the merge,
        so both may only reference key columns.
        """
        partitions = self.parts() if partitions is None else partitions
        df = self.read_unmerged(partitions)
        if where is not None:
            df = df.where(where)
        if keys is not None:
            df = lookup_join(df, keys.distinct(), keys.columns, "left_semi")
        if len({partition.day for partition in partitions}) < len(partitions):
            df = self.merge(df)
        return df.select(self.schema.names)

    def read_unmerged(self, partitions: Sequence[CommitPartition]) -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.folder.path}/{partition.folder}" for partition in partitions]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def rows_of(self, commit: Commit) -> DataFrame:
        return self.read_unmerged(self.parts_of(commit))

    def commits(self) -> list[Commit]:
        if (cached_commits := self._known) is not None:
            return sorted(cached_commits)
        parsed_names = (
            name.removeprefix("commit=").split("-", 2) for name in self.folder.names()
        )
        return [
            Commit(int(first), int(last), label) for first, last, label in parsed_names
        ]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def last_upsert(self) -> Commit | None:
        return max(
            (commit for commit in self.commits() if commit.first == commit.last),
            default=None,
        )

    def parts_of(self, commit: Commit) -> list[CommitPartition]:
        if commit not in self._days:
            names = (
                (self.folder / f"commit={commit.name}").names()
                if self.time_column
                else None
            )
            days = (
                [None]
                if names is None
                else [date.fromisoformat(n.removeprefix("day=")) for n in names]
            )
            self._days[commit] = days
        return [CommitPartition(commit, day) for day in self._days[commit]]

    def parts(self, since: date | None = None) -> list[CommitPartition]:
        """Return the partitions on or after ``since`` that no compaction or rewrite has superseded."""
        active, covered_from = [], {}
        for commit in sorted(self.commits(), key=lambda c: (-c.last, c.first)):
            for partition in self.parts_of(commit):
                if commit.first < covered_from.get(partition.day, commit.first + 1):
                    covered_from[partition.day] = commit.first
                    active.append(partition)
        return [
            partition for partition in active if since is None or partition.day >= since
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded partitions. Those left by earlier runs must be deleted manually."""
        all_partitions = {
            partition
            for commit in self.commits()
            for partition in self.parts_of(commit)
        }
        return sorted(
            f"{self.folder.path}/{partition.folder}"
            for partition in all_partitions - set(self.parts())
        )

    def _write(
        self,
        commit: Commit,
        rows: DataFrame,
        superseded: Sequence[CommitPartition] = (),
    ) -> Commit:
        rows = rows.select(self.schema.names)
        if self.time_column:
            rows = rows.withColumn("day", utc_date(self.time_column))
            if self.sort_by:
                rows = rows.hint("rebalance", "day").sortWithinPartitions(
                    "day", *self.sort_by
                )
        # An overwritten day needs a partition directory even if it ends up empty.
        days = {str(partition.day) for partition in superseded if partition.day}
        # Invalidate the cache: after a failed write, only a fresh listing shows whether it was committed.
        cached_commits, self._known = self._known, None
        commit_dir = self.folder.write_once(
            f"commit={commit.name}", rows, self.time_column and "day", days
        )
        if commit_dir:
            self._written[commit] = commit_dir
        if cached_commits is not None:
            self._known = cached_commits | {commit}
        return commit

    def _fold(self, last: int) -> None:
        span = 1
        while last and last % (span * FAN_IN) == 0:
            span *= FAN_IN
        if span == 1:
            return
        if self.time_column:
            span = min(span, MAX_DAILY_COMPACTION_SPAN)
        compacted = Commit(last - span + 1, last, "folded")
        partitions = [
            partition
            for partition in self.parts()
            if partition.commit.first >= compacted.first
        ]
        self._write(compacted, self.read(partitions), partitions)
        self._remove_own_folded_commits(compacted)

    def _remove_own_folded_commits(self, compacted: Commit) -> None:
        now = time.monotonic()
        for commit in list(self._written):
            if commit != compacted and commit.first >= compacted.first:
                self._folded_at.setdefault(commit, now)
            elif now - self._folded_at.get(commit, now) > GRACE_SECONDS:
                self._written.pop(commit).remove()
                self._days.pop(commit, None)
                del self._folded_at[commit]
                if self._known is not None:
                    self._known -= {commit}
