"""Daily return vectors per symbol, with factor analysis and pairwise correlations built on them.

A vector has one entry per trading day, so its length depends on the calendar and not on the
number of symbols or ticks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.values import is_non_empty
from tickloom.operators import daily
from tickloom.operators.relational import lookup_join
from tickloom.sources.folders import empty_dataframe
from tickloom.sources.scratch import materialize

# For dashboards with more symbols than this, the self-join is split across several tasks.
DASHBOARD_BLOCK = 256


def aligned_returns(history: DataFrame) -> DataFrame:
    """Return a ``moves`` array per symbol with one entry per trading day, null on days without a return."""
    dates = (
        daily.get_valid_prices(history)
        .select(F.unix_date(times.utc_date("trade_time")))
        .distinct()
    )
    calendar = sorted(row[0] for row in dates.collect())
    day_index = F.array_position(
        F.lit(calendar).cast("array<int>"), F.unix_date("trade_date")
    ).cast("int")

    def null_padding(length):
        return F.array_repeat(F.lit(None).cast("double"), length)

    gap_days = F.col("day") - F.lag("day", 1, 0).over(daily.date_window()) - 1
    segments = F.sort_array(F.collect_list(F.struct("day", "piece")))["piece"]
    return (
        daily.compute_daily_returns(history)
        .withColumn("day", day_index)
        .withColumn("piece", F.concat(null_padding(gap_days), F.array("move")))
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("norm"),
            F.concat(
                F.flatten(segments), null_padding(len(calendar) - F.max("day"))
            ).alias("moves"),
        )
    )


def unit_vectors(history: DataFrame) -> DataFrame:
    """Return the L2-normalized return ``vector`` of each symbol with enough returns and a non-zero norm."""
    eligible = aligned_returns(history).where(
        (F.col("n_days") >= daily.MIN_RETURNS) & (F.col("norm") > 0)
    )
    vector = F.transform("moves", lambda x: F.coalesce(x, F.lit(0.0)) / F.col("norm"))
    return materialize(eligible.select("stock_symbol", vector.alias("vector")))


def market_factor(vectors: DataFrame) -> DataFrame:
    """Compute each symbol's loading on the first (uncentered) principal component of the return vectors.

    Tasks accumulate a days-by-days Gram matrix; the factor is its leading eigenvector.
    """
    cells = vectors.mapInArrow(_accumulate_gram_matrix, "sums array<double>").select(
        F.posexplode("sums")
    )
    sums = (
        cells.groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
    )
    if not len(sums):
        return empty_dataframe(
            vectors.sparkSession,
            "stock_symbol string, loading double, explained double",
        )
    # The extra last row and column hold the sum of the vectors and their count.
    gram = sums.reshape(round(len(sums) ** 0.5), -1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    factor = (
        eigenvectors[:, -1]
        if eigenvectors[:, -1] @ gram[-1, :-1] >= 0
        else -eigenvectors[:, -1]
    )

    terms = F.zip_with("vector", F.lit(factor.tolist()), lambda a, b: a * b)
    loading = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return vectors.select(
        "stock_symbol",
        F.greatest(F.lit(-1.0), F.least(loading, F.lit(1.0))).alias("loading"),
        F.lit(float(eigenvalues[-1] / gram[-1, -1])).alias("explained"),
    )


def charted_correlations(saved_series: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a dashboard."""
    returns = materialize(aligned_returns(history).select("stock_symbol", "moves"))
    pairs = _count_charted_pairs(saved_series)
    for side in "ab":
        pairs = lookup_join(
            pairs, returns.toDF(f"symbol_{side}", side), [f"symbol_{side}"], "left"
        )
    # A pair's exploded rows stay in one task, so partial aggregation collapses them before the shuffle.
    n_days = F.regr_count("a", "b")
    return (
        pairs.select(
            "symbol_a", "symbol_b", "dashboards", F.inline_outer(F.arrays_zip("a", "b"))
        )
        .groupBy("symbol_a", "symbol_b", "dashboards")
        .agg(
            n_days.alias("n_days"),
            F.when(n_days >= daily.MIN_RETURNS, daily.correlation("a", "b")).alias(
                "correlation"
            ),
        )
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _accumulate_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram = None
    for batch in batches:
        augmented = np.column_stack(
            [to_matrix(batch["vector"]), np.ones(batch.num_rows)]
        )
        gram = (
            augmented.T @ augmented if gram is None else gram + augmented.T @ augmented
        )
    if gram is not None:
        yield pa.record_batch({"sums": [gram.ravel()]})


def _count_charted_pairs(saved_series: DataFrame) -> DataFrame:
    """Count the dashboards that each pair of symbols shares.

    Every pair is an output row of the report, so none can be pruned. To limit skew, a large
    dashboard's symbols are hashed into blocks, and each pair of blocks is a separate join key.
    """
    members = (
        saved_series.where(is_non_empty("symbol"))
        .select("dashboard_id", "symbol")
        .distinct()
    )
    block_counts = members.groupBy("dashboard_id").agg(
        F.ceil(F.count("*") / DASHBOARD_BLOCK).alias("blocks")
    )
    replicated = lookup_join(members, block_counts, ["dashboard_id"]).select(
        "dashboard_id",
        "symbol",
        F.pmod(F.xxhash64("symbol"), F.col("blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    left = replicated.toDF("dashboard_id", "symbol_a", "block_a", "block_b")
    right = replicated.toDF("dashboard_id", "symbol_b", "block_b", "block_a")
    return (
        left.join(right, ["dashboard_id", "block_a", "block_b"])
        .where(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("dashboards"))
    )
