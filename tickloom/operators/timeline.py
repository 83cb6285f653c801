"""Skew-resistant ordered window operations, for data in which one key can hold a large share of the rows.

``Window.partitionBy("symbol")`` sends all ticks of the busiest symbol to one task. A
:class:`Timeline` range-partitions such hot keys into slices at sampled split points, evaluates the
window within each slice, and merges in a one-row aggregate of the preceding or following slices.
The result equals that of the plain window; the sample only affects load balancing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.values import column
from tickloom.operators.relational import evaluate_once, join_null_safe, union_all

# A row's zero-based slice index within its key, and whether that key was split.
SLICE_COLUMN = "_slice"
IS_SPLIT_COLUMN = "_is_cut"

# Keys with fewer rows than this are not worth splitting.
MIN_ROWS_SETTING = "spark.tickloom.minSliceRows"
DEFAULT_MIN_ROWS = 50_000
TARGET_ROWS = 2_000_000
# Bounds the size of the sample, split points and slice aggregates, and thus every broadcast in this module.
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Scan:
    """A window computation over preceding or following rows, with the logic to merge it across slices."""

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]


def last_before(value: Column | str) -> Scan:
    """Build a scan for the last non-null value in preceding rows."""
    return Scan(
        column(value),
        lambda name, window: F.expr(f"lag({name}) ignore nulls").over(window),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        F.coalesce,
    )


def first_after(value: Column | str) -> Scan:
    """Build a scan for the first non-null value in following rows."""
    return Scan(
        column(value),
        lambda name, window: F.expr(f"lead({name}) ignore nulls").over(window),
        lambda values, sort_key: F.min_by(values, F.when(values.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum value in preceding rows."""
    return Scan(
        column(value),
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def min_before(value: Column | str) -> Scan:
    """Build a scan for the minimum value in preceding rows."""
    return Scan(
        column(value),
        lambda name, window: F.min(name).over(_preceding_frame(window)),
        lambda values, _: F.min(values),
        F.least,
    )


def sum_before(value: Column | str) -> Scan:
    """Build a scan that sums an integer or boolean column over preceding rows, yielding 0 if there are none."""
    return Scan(
        column(value).cast("bigint"),
        lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda values, _: F.sum(values),
        lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def count_before() -> Scan:
    """Build a scan that counts preceding rows."""
    return sum_before(F.lit(1))


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with ``SLICE_COLUMN`` and ``IS_SPLIT_COLUMN`` added."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: _SplitPoints | None
    # Whether a slice is oversized because of ties in ``order``, which no split point can separate.
    is_piled_up: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        may_drop_copies: bool = False,
    ) -> Timeline:
        """Partition ``df`` into slices. ``order`` must be unique within a key, except for exact duplicates.

        Set ``may_drop_copies`` if duplicates do not affect the caller's result; the input is then
        deduplicated if they would skew a slice. This eagerly counts and samples ``df``, and a scan
        reads it up to twice more, so materialize an input that is expensive to compute.
        """
        splits = _SplitPoints.sample(df, keys, order)
        if not splits:
            return cls(
                df.withColumns({SLICE_COLUMN: F.lit(0), IS_SPLIT_COLUMN: F.lit(False)}),
                keys,
                order,
                None,
                False,
            )
        if splits.repeats and may_drop_copies:
            return cls(splits.assign(df.distinct()), keys, order, splits, False)
        return cls(splits.assign(df), keys, order, splits, splits.repeats)

    @property
    def has_cuts(self) -> bool:
        return self.cuts is not None

    def scan(self, *, values_in: Column | None = None, **scans: Scan) -> Timeline:
        """Add one column for each scan.

        ``values_in`` is a predicate that prunes the input of the slice aggregates. The scanned
        values must be null in all rows that do not match it.
        """
        inputs = {f"_in_{name}": scan.value for name, scan in scans.items()}
        df = self.rows.withColumns(inputs)
        result = df.withColumns(
            {
                name: scan.over(f"_in_{name}", self._in_slice())
                for name, scan in scans.items()
            }
        )
        if self.has_cuts:
            sort_key = F.struct(*self.order)
            slice_aggs = [
                s.summarize(F.col(name), sort_key).alias(name)
                for name, s in zip(inputs, scans.values())
            ]
            cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
            carry_cols = {
                f"_out_{name}": scan.over(f"_in_{name}", cross_slice_window)
                for name, scan in scans.items()
            }
            split_rows = df.where(IS_SPLIT_COLUMN)
            if values_in is not None:
                # A slice with no matching rows still needs the values carried over from other slices.
                split_rows = union_all(split_rows.where(values_in), self.cuts.slices())
            carries = (
                split_rows.groupBy(*self.keys, SLICE_COLUMN)
                .agg(*slice_aggs)
                .withColumns(carry_cols)
                .drop(*inputs)
            )
            result = (
                self.attach(carries, result)
                .withColumns(
                    {
                        name: scan.join(F.col(name), F.col(f"_out_{name}"))
                        for name, scan in scans.items()
                    }
                )
                .drop(*carry_cols)
            )
        return replace(self, rows=result.drop(*inputs))

    def mark_copies(self) -> Timeline:
        """Flag duplicates: ``is_copy`` is true for all but one of the rows with the same key and sort key."""
        sort_key = F.struct(*self.order)
        is_duplicate = sort_key.eqNullSafe(F.lag(sort_key).over(self._in_slice()))
        return replace(self, rows=self.rows.withColumn("is_copy", is_duplicate))

    def number_runs(self, is_run_start: Column, **scans: Scan) -> Timeline:
        """Add ``run_no``, a 1-based run number per key that increments wherever ``is_run_start`` is true."""
        numbered = self.scan(run_no=sum_before(is_run_start), **scans).rows
        return replace(
            self,
            rows=numbered.withColumn(
                "run_no", F.col("run_no") + is_run_start.cast("bigint")
            ),
        )

    def where(self, condition: Column) -> Timeline:
        return replace(self, rows=self.rows.where(condition))

    def attach(self, per_slice: DataFrame, df: DataFrame | None = None) -> DataFrame:
        """Left-join ``per_slice`` to ``df``, which defaults to this timeline's rows.

        ``per_slice`` has one row per slice of the split keys, so it is small enough to broadcast.
        """
        df = self.rows if df is None else df
        return join_null_safe(
            df, F.broadcast(per_slice), [*self.keys, SLICE_COLUMN], "left"
        )

    def _in_slice(self) -> WindowSpec:
        # IS_SPLIT_COLUMN is determined by the key. Partitioning by it lets a later scan's slice
        # aggregation push its filter below this window and skip the unsplit keys.
        return Window.partitionBy(*self.keys, IS_SPLIT_COLUMN, SLICE_COLUMN).orderBy(
            *self.order
        )


@dataclass(frozen=True)
class _SplitPoints:
    """The sorted slice boundaries of each hot key."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_key: int
    repeats: bool

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> _SplitPoints | None:
        total_rows = df.count()
        slice_size = _rows_per_slice(df, total_rows)
        if total_rows <= slice_size:
            return None
        step = min(SAMPLES_PER_SLICE, slice_size)
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
        splits = (
            df.select(*keys, F.struct(*order).alias("position"))
            .sample(step / slice_size, seed=0)
            .withColumn("rank", rank)
            .where(F.col("rank") % step == 0)
            .groupBy(*keys)
            .agg(
                F.array_sort(F.collect_set("position")).alias("_cuts"),
                F.count("*").alias("drawn"),
            )
            .where(F.col("drawn") > 0)
            .withColumn("repeats", F.col("drawn") > F.size("_cuts"))
        )
        # Collect to the driver so that every later evaluation uses the same split points.
        collected = splits.toArrow()
        if not collected.num_rows:
            return None
        table = df.sparkSession.createDataFrame(collected, splits.schema).select(
            *keys, "_cuts"
        )
        return cls(
            table,
            keys,
            order,
            pc.max(collected["drawn"]).as_py(),
            pc.any(collected["repeats"]).as_py(),
        )

    def slices(self) -> DataFrame:
        """Return one row for each slice of the split keys."""
        return self.table.select(
            *self.keys,
            F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias(SLICE_COLUMN),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, found by binary search over the split points of its key."""
        if self.keys:
            df = join_null_safe(df, F.broadcast(self.table), self.keys, "left")
        else:
            df = df.withColumn("_cuts", self.table.scalar())
        sort_key = F.struct(*self.order)
        slice_index = F.col("_passed")
        df = df.withColumns(
            {IS_SPLIT_COLUMN: F.col("_cuts").isNotNull(), "_passed": F.lit(0)}
        )
        for bit in reversed(range(self.most_per_key.bit_length())):
            probe = slice_index + (1 << bit)
            df = df.withColumn(
                "_passed",
                F.when(F.get("_cuts", probe - 1) < sort_key, probe).otherwise(
                    slice_index
                ),
            )
        # Without this optimization barrier, Catalyst traces joins on the slice index back through
        # the binary search, at a planning cost that triples with every step.
        return evaluate_once(df, SLICE_COLUMN, slice_index).drop("_cuts", "_passed")


def _rows_per_slice(df: DataFrame, total_rows: int) -> int:
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    rows_per_task = total_rows // (4 * spark.sparkContext.defaultParallelism)
    return max(
        min_rows, min(rows_per_task, TARGET_ROWS), math.ceil(total_rows / MAX_SLICES)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
