"""General-purpose DataFrame helpers for joins, unions and windowing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import floor_to

# In a join whose output is far larger than its input, keys with more rows than this are salted.
SPLIT_ROWS = 10_000
# Upper bound on the number of salted keys, since they are broadcast.
MAX_SALTED_KEYS = 100_000


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter, but Catalyst cannot
    push a filter through the generator that produces the column.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    partitions. It cannot split a join that shares its partitioning with an upstream or downstream
    aggregation, so the key columns of the table and the result are recreated as new attributes.
    """

    def recreate_keys(df: DataFrame) -> DataFrame:
        return reduce(lambda acc, key: evaluate_once(acc, key, F.col(key)), keys, df)

    return recreate_keys(rows.join(recreate_keys(table), list(keys), how))


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Perform an inner :func:`lookup_join`, salting hot keys with a hash of the ``spread_by`` column.

    AQE detects skew from input size, so it misses a key whose many small rows each match a large
    lookup row. ``rows`` is counted eagerly and then scanned twice more.
    """
    rows_per_task = max(SPLIT_ROWS, math.ceil(rows.count() / MAX_SALTED_KEYS))
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_pieces")
    )
    hot_keys = F.broadcast(salt_counts.where(F.col("_pieces") > 1))
    n_salts = F.coalesce("_pieces", F.lit(1))
    salted = rows.join(hot_keys, key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(spread_by), n_salts).alias("_piece")
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_piece")
    # An explicit partition count stops AQE from coalescing the salted partitions.
    salted = salted.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "_piece"
    )
    return salted.join(
        table.join(hot_keys, key, "left").select(*table.columns, all_salts),
        [key, "_piece"],
    ).drop("_piece")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the ``rank`` column.

    For ``n`` up to spark.sql.optimizer.windowGroupLimitThreshold, Spark applies the limit in every
    task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= n)


def repeat_rows(rows: DataFrame, count: str, per_task: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in the ``count`` column, splitting large counts across tasks."""
    chunk_offset = F.col("_done")
    return (
        rows.withColumn(
            "_done", F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(per_task)))
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.col(count) - chunk_offset, F.lit(per_task))
                )
            ),
        )
        .drop("_done", "_copy")
    )


def assign_overlapping_blocks(
    rows: DataFrame, time: str, length: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to overlapping time blocks, for windows with a bounded lookback or lookahead.

    Each ``block`` also gets copies of the rows up to ``before`` microseconds before its start
    and ``after`` microseconds past its end, flagged with ``is_copy``. A window partitioned by block
    then has all the rows it needs, regardless of the length of the full history.
    """
    micros = F.unix_micros(time)
    blocks = F.sequence(
        floor_to(micros - after, length),
        floor_to(micros + before, length),
        F.lit(length),
    )
    return rows.withColumn("block", F.explode(blocks)).withColumn(
        "is_copy", F.col("block") != floor_to(micros, length)
    )
