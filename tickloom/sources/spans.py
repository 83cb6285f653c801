"""The time ranges covered by a batch, used to prune a job's table reads.

A batch usually contains the last few seconds of data plus a few late records. A single range from the
earliest to the latest would scan everything in between, so the ranges are tracked separately.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.sources.keyed_table import KeyedTable

# Limits the size of the scan predicate. Above this limit, ranges are merged across the smallest gaps.
MAX_SPANS = 32


@dataclass(frozen=True)
class TimeRanges:
    """A set of time ranges, each with inclusive bounds in epoch microseconds."""

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, rows: DataFrame, time: Column | str) -> TimeRanges:
        """Build ranges that cover every ``time`` in ``rows``. Only each hour's min and max are collected."""
        min_max = F.unix_micros(F.min(time)), F.unix_micros(F.max(time))
        hourly_df = rows.groupBy(times.window_start(time, times.HOUR)).agg(*min_max)
        hourly_bounds = sorted((start, end) for _, start, end in hourly_df.collect())
        if not hourly_bounds:
            return cls(())
        gaps = sorted(
            (
                (hourly_bounds[i][0] - hourly_bounds[i - 1][1], i)
                for i in range(1, len(hourly_bounds))
            ),
            reverse=True,
        )
        splits = sorted(i for gap, i in gaps[: MAX_SPANS - 1] if gap > times.MINUTE)
        return cls(
            tuple(
                (hourly_bounds[i][0], hourly_bounds[j - 1][1])
                for i, j in zip([0, *splits], [*splits, len(hourly_bounds)])
            )
        )

    def widened(self, before: int = 0, after: int = 0) -> TimeRanges:
        return TimeRanges(
            tuple((start - before, end + after) for start, end in self.bounds)
        )

    def holds(self, time: str) -> Column:
        predicates = (
            F.col(time).between(
                times.timestamp_literal(start), times.timestamp_literal(end)
            )
            for start, end in self.bounds
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def read(self, table: KeyedTable, *conditions: Column) -> DataFrame:
        """Read the merged rows within these ranges, pruning day partitions and filtering by time in the scan."""
        predicate = reduce(operator.and_, conditions, self.holds(table.time_column))
        return table.read(
            [partition for partition in table.parts() if self._touches(partition.day)],
            where=predicate,
        )

    def _touches(self, day: date) -> bool:
        return any(
            times.micros_to_date(start) <= day <= times.micros_to_date(end)
            for start, end in self.bounds
        )
