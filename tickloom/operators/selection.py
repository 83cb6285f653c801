"""Exact top-fraction selection and quantiles per group, without fully sorting each group.

A fixed top-k can be pruned in each task before the shuffle. A top fraction cannot, because k grows
with the group size. Instead, a quantile sketch with bounded rank error gives lower and upper bounds
on each group's cutoff score. Rows above the bounds are selected and rows below them are dropped.
Only the few rows within the bounds are ranked (in slices, if ties make them numerous), and an exact
count determines how many of those to select.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import div
from tickloom.operators.relational import lookup_join
from tickloom.operators.timeline import Timeline, count_before, sum_before
from tickloom.sources.scratch import materialize

# The sketch's rank error is at most group size / accuracy. The bounds allow for this multiple of that error.
_SAFETY_FACTOR = 3


def ceil_fraction(n: Column, fraction: Fraction) -> Column:
    """Return ceil(``n`` * ``fraction``) using integer arithmetic."""
    return div(n * fraction.numerator + fraction.denominator - 1, fraction.denominator)


def top_fraction_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    score: str,
    tiebreakers: Sequence[str],
    fraction: Fraction,
    accuracy: int = 2000,
) -> DataFrame:
    """Return the top ceil(n * ``fraction``) of each key's n rows by ``score``, a double column.

    Ties are broken by ``tiebreakers`` in ascending order; those columns must uniquely identify a row
    within its key. Rows with a null key, or a null or NaN score, are excluded. ``accuracy`` only affects
    how many rows are ranked. The input is read twice, so materialize it if it is expensive to compute.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    value = F.col(score)
    margin = _SAFETY_FACTOR / accuracy
    rows = rows.where(value.isNotNull() & ~F.isnan(value))
    quantiles = [
        max(0.0, float(1 - fraction) - margin),
        min(1.0, float(1 - fraction) + margin),
    ]
    target_count = ceil_fraction(F.count("*"), fraction)
    bounds = rows.groupBy(*keys).agg(
        target_count.alias("_wanted"),
        F.percentile_approx(value, quantiles, accuracy).alias("_bracket"),
    )
    # The sketch depends on merge order, so materialize it to ensure it is computed only once.
    pruned = lookup_join(rows, materialize(bounds), keys).where(
        value >= F.col("_bracket")[0]
    )
    helper_columns = {"_is_sure": value > F.col("_bracket")[1], "_falling": -value}
    candidates = materialize(pruned.withColumns(helper_columns).drop("_bracket"))

    remaining_slots = candidates.groupBy(*keys).agg(
        (F.max("_wanted") - F.count_if("_is_sure")).alias("_places")
    )
    borderline = Timeline.of(
        candidates.where(~F.col("_is_sure")), keys, ["_falling", *tiebreakers]
    )
    ranked = lookup_join(
        borderline.scan(_ahead=count_before()).rows, remaining_slots, keys
    )
    selected = ranked.where(F.col("_ahead") < F.col("_places"))
    return (
        candidates.where("_is_sure")
        .select(rows.columns)
        .union(selected.select(rows.columns))
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    score: str,
    levels: Sequence[Fraction],
    accuracy: int = 2000,
) -> DataFrame:
    """Return each key's row count ``n`` and ``quantiles``: the ceil(n * level)-th lowest ``score`` per level.

    Spark's built-in exact percentile collects all of a key's values in one task. Here, a score below a
    quantile's bounds is rounded up to the lower bound, which leaves every quantile unchanged, and equal
    scores are pre-aggregated within each task. Only the distinct scores within the bounds are sorted.

    A level of 0 returns the minimum score. As in :func:`top_fraction_per_key`, null keys and null or NaN
    scores are excluded, ``accuracy`` only affects performance, and the input is read twice.
    """
    if not levels or sorted([0, *levels, 1]) != [0, *levels, 1]:
        raise ValueError("expected rising shares from 0 to 1")
    value = F.col(score)
    margin = _SAFETY_FACTOR / accuracy
    bounds = F.col("_ends")
    rows = rows.select(*keys, score).where(value.isNotNull() & ~F.isnan(value))
    bound_levels = [
        min(1.0, max(0.0, level + sign * margin))
        for level in levels
        for sign in (-1, 1)
    ]
    key_bounds = rows.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, bound_levels, accuracy).alias("_ends"),
    )
    rounded = [
        F.when(value <= bounds[i + 1], F.greatest(value, bounds[i]))
        for i in range(0, len(bound_levels), 2)
    ]
    histogram = (
        lookup_join(rows, materialize(key_bounds), keys)
        .where(value <= bounds[len(bound_levels) - 1])
        .groupBy(*keys, "n", F.coalesce(*rounded).alias("_step"))
        .agg(F.count("*").alias("_rows"))
    )
    ranked = (
        Timeline.of(materialize(histogram), keys, ["_step"])
        .scan(_below=sum_before("_rows"))
        .rows
    )
    running_count = F.col("_below") + F.col("_rows")
    quantiles = [
        F.min(F.when(running_count >= ceil_fraction(F.col("n"), level), F.col("_step")))
        for level in levels
    ]
    return ranked.groupBy(*keys, "n").agg(F.array(*quantiles).alias("quantiles"))


def with_quantile_bins(
    rows: DataFrame, keys: Sequence[str], score: str, bins: int, name: str
) -> DataFrame:
    """Add a column ``name`` with the quantile bin of ``score`` within its key, from 1 (lowest) to ``bins``.

    Unlike ``ntile``, this does not sort each key's rows and never splits ties: equal scores all go to the
    lowest bin that any of them would fall in. Rows excluded by :func:`exact_quantiles` are dropped.
    """
    bin_edges = exact_quantiles(
        rows, keys, score, [Fraction(i, bins) for i in range(1, bins + 1)]
    )
    bin_edges = materialize(
        bin_edges.select(*keys, F.col("quantiles").alias("_limits"))
    )
    value = F.col(score)
    bin_number = sum(
        ((F.col("_limits")[i] < value).cast("int") for i in range(bins - 1)), F.lit(1)
    )
    valid_rows = rows.where(value.isNotNull() & ~F.isnan(value))
    return lookup_join(valid_rows, bin_edges, keys).select(
        *rows.columns, bin_number.alias(name)
    )
