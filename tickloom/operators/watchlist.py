"""Watchlist state, derived by replaying a log of ADD and REMOVE commands.

Commands are applied in ``seq`` order. ``ts`` is the effective time, but it is not monotonic and is
never used for ordering. Adding a watched symbol or removing an unwatched one is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import is_non_empty
from tickloom.operators.relational import lookup_join, union_all
from tickloom.operators.timeline import Timeline, first_after, last_before, sum_before
from tickloom.sources.scratch import materialize

ADD = "ADD"
REMOVE = "REMOVE"


def is_valid_command() -> Column:
    """Return whether a command has a non-empty symbol and a supported operation. Never null."""
    return F.coalesce(
        is_non_empty("symbol") & F.col("op").isin(ADD, REMOVE), F.lit(False)
    )


def valid_commands(commands: DataFrame) -> DataFrame:
    return commands.where(is_non_empty("symbol") & F.col("op").isin(ADD, REMOVE))


def invalid_commands(commands: DataFrame) -> DataFrame:
    """Return the invalid commands with their rejection reason."""
    reason = F.when(is_non_empty("symbol"), "unknown_op").otherwise("missing_symbol")
    return commands.where(~is_valid_command()).withColumn("reason", reason)


def status(commands: DataFrame) -> DataFrame:
    """Return each symbol's latest valid command and valid command count. Also supports streaming input."""
    return (
        valid_commands(commands)
        .groupBy("symbol")
        .agg(
            F.max_by(F.col("op") == ADD, "seq").alias("active"),
            F.max("seq").alias("last_seq"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.count("*").alias("n_commands"),
        )
    )


def watched(commands: DataFrame) -> DataFrame:
    """Return the symbols whose latest valid command is an ADD."""
    return status(commands).where("active").select("symbol")


def get_removed_symbols(commands: DataFrame) -> DataFrame:
    """Return the symbols whose latest valid command is a REMOVE."""
    return status(commands).where(~F.col("active")).select("symbol")


def filter_watched(df: DataFrame, commands: DataFrame) -> DataFrame:
    return lookup_join(df, watched(commands), ["symbol"], "left_semi")


def exclude_removed(df: DataFrame, commands: DataFrame) -> DataFrame:
    return lookup_join(df, get_removed_symbols(commands), ["symbol"], "left_anti")


def add_symbols(watchlist: DataFrame, symbols: DataFrame) -> DataFrame:
    """Merge ``symbols`` into the watchlist; ``is_new`` flags those that were not already on it."""
    existing = watchlist.select("symbol", F.lit(False).alias("is_new"))
    incoming = symbols.where(is_non_empty("symbol")).select(
        "symbol", F.lit(True).alias("is_new")
    )
    return (
        union_all(existing, incoming)
        .groupBy("symbol")
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def remove_symbols(watchlist: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the watchlist without ``symbols``."""
    return watchlist.join(symbols.select("symbol").distinct(), "symbol", "left_anti")


def build_subscriptions(commands: DataFrame) -> DataFrame:
    """Return one row per subscription interval, from its opening ADD to the next REMOVE (null if still open)."""
    is_add = F.col("op") == ADD
    timeline = _symbol_timeline(commands).scan(
        was_watched=last_before(is_add),
        closing=first_after(F.when(~is_add, F.struct("seq", "ts"))),
    )
    return timeline.rows.where(is_add & ~_was_watched()).select(
        "symbol",
        F.col("seq").alias("open_seq"),
        F.col("ts").alias("valid_from"),
        F.col("closing.seq").alias("close_seq"),
        F.col("closing.ts").alias("valid_to"),
    )


def active(commands: DataFrame) -> DataFrame:
    """Return each watched symbol with the start of its open subscription and its total subscription count."""
    open_since = F.max(F.when(F.col("close_seq").isNull(), F.col("valid_from")))
    return (
        build_subscriptions(commands)
        .groupBy("symbol")
        .agg(open_since.alias("watched_since"), F.count("*").alias("times_opened"))
        .where(F.col("watched_since").isNotNull())
    )


def compute_command_effects(commands: DataFrame) -> DataFrame:
    """Return each command's effect and the resulting watchlist size."""
    is_add = F.col("op") == ADD
    effect = (
        F.when(is_add == _was_watched(), "ignored")
        .when(is_add, "added")
        .otherwise("removed")
    )
    applied = (
        _symbol_timeline(commands)
        .scan(was_watched=last_before(is_add))
        .rows.withColumn("effect", effect)
    )
    rejected = commands.where(~is_valid_command()).withColumn(
        "effect", F.lit("rejected")
    )
    effects = materialize(
        union_all(applied, rejected).select("seq", "symbol", "op", "effect")
    )

    size_delta = (
        F.when(F.col("effect") == "added", 1)
        .when(F.col("effect") == "removed", -1)
        .otherwise(0)
    )
    with_size = (
        Timeline.of(effects, [], ["seq"]).scan(size_before=sum_before(size_delta)).rows
    )
    return with_size.select(
        *effects.columns, (F.col("size_before") + size_delta).alias("watchlist_size")
    )


def since_last_remove(commands: DataFrame) -> DataFrame:
    """Compact a log of valid commands by dropping those superseded by each symbol's latest REMOVE.

    All subsequent ADDs are retained, because a late-arriving REMOVE may fall between them.
    """
    last_remove = (
        commands.where(F.col("op") == REMOVE)
        .groupBy("symbol")
        .agg(F.max("seq").alias("floor"))
    )
    is_retained = F.col("floor").isNull() | (F.col("seq") >= F.col("floor"))
    return (
        lookup_join(commands, last_remove, ["symbol"], "left")
        .where(is_retained)
        .drop("floor")
    )


def watched_since(recent_commands: DataFrame) -> DataFrame:
    """Return the time of each symbol's first ADD in the output of :func:`since_last_remove`; null if unwatched."""
    add_seq = F.when(F.col("op") == ADD, F.col("seq"))
    return recent_commands.groupBy("symbol").agg(
        F.min_by("ts", add_seq).alias("watched_since")
    )


def _symbol_timeline(commands: DataFrame) -> Timeline:
    return Timeline.of(valid_commands(commands), ["symbol"], ["seq"])


def _was_watched() -> Column:
    return F.coalesce(F.col("was_watched"), F.lit(False))
