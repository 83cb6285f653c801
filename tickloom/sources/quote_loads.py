"""Batch loads of the quote topic. Each load decodes the topic once and quarantines invalid messages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.values import is_non_empty
from tickloom.operators import quotes
from tickloom.sources.folders import Folder
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import use_all_cores


@contextmanager
def screened(
    messages: DataFrame,
    quarantine: Folder,
    label: str,
    columns: Sequence[Column | str],
    *,
    for_storage: bool = False,
    strict: bool = False,
    tally: Observation | None = None,
    exempt: Column | None = None,
) -> Iterator[DataFrame]:
    """Validate the messages, quarantine the rejected ones under ``label`` and yield the cached result.

    Each row has its arrival order, its ``reason`` and the requested ``columns`` from ``quotes.check``.
    With ``strict``, any rejected message fails the run after it is quarantined. The same pass records
    these metrics in ``tally``: the ``messages`` and ``rejected`` counts, the ``mean_price`` of accepted
    messages and ``last_arrival`` in epoch microseconds. Rows matching ``exempt`` are never rejected,
    so a second feed in the same batch can share the pass and the cache.
    """
    # Only the quarantine needs the raw payload, so avoid caching it for accepted messages.
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias(
        "payload"
    )
    validated_df = quotes.check(use_all_cores(messages), for_storage=for_storage)
    if exempt is not None:
        validated_df = validated_df.withColumn(
            "reason", F.when(exempt, None).otherwise(F.col("reason"))
        )
    validated_df = validated_df.select(
        *schemas.ARRIVAL_ORDER, "reason", *columns, rejected_payload
    )
    validated_df.persist()
    try:
        rejected_df = quotes.get_rejected_messages(
            validated_df.observe(tally, *_load_metrics()) if tally else validated_df
        )
        if not quarantine.write_once(label, rejected_df) and tally:
            # A previous attempt already wrote the rejected messages; run a no-op write to collect the metrics.
            rejected_df.write.format("noop").mode("append").save()
        if strict:
            quotes.require_no_rejects(quotes.get_rejected_messages(validated_df))
        yield validated_df
    finally:
        validated_df.unpersist()


def _load_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count("reason").alias("rejected"),
        F.avg(F.when(F.col("reason").isNull(), F.col("price"))).alias("mean_price"),
        F.max(F.unix_micros("arrival_ts")).alias("last_arrival"),
    ]


def load_tick_log(
    messages: DataFrame, path: str, quarantine: str, label: str, *, strict: bool = False
) -> DataFrame:
    """Append the messages with a valid price to the tick log at ``path``, and return the log.

    The load is idempotent for a given ``label``.
    """
    spark = messages.sparkSession
    log_dir = Folder(spark, path)
    with screened(
        messages, Folder(spark, quarantine), label, quotes.TICK_FIELDS, strict=strict
    ) as validated_df:
        log_dir.write_once(label, quotes.get_accepted_ticks(validated_df))
    return log_dir.read(schemas.TICK_SCHEMA)


def quarantine_unstorable(
    messages: DataFrame, quarantine: str, label: str, *, strict: bool = False
) -> DataFrame:
    """Write the messages that fail tick table validation to ``quarantine``, and return its full contents."""
    quarantine_dir = Folder(messages.sparkSession, quarantine)
    quarantine_dir.write_once(
        label,
        quotes.get_rejected_messages(
            quotes.check(use_all_cores(messages), for_storage=True)
        ),
    )
    if strict:
        quotes.require_no_rejects((quarantine_dir / label).read(schemas.REJECT_SCHEMA))
    return quarantine_dir.read(schemas.REJECT_SCHEMA)


def merge_quotes(
    messages: DataFrame, table: TickTable, quarantine: str, *, strict: bool = False
) -> DataFrame:
    """Upsert the valid messages, and return the table with the merge outcome for each key."""
    label = uuid.uuid4().hex
    quarantine_dir = Folder(table.spark, quarantine)
    with screened(
        messages,
        quarantine_dir,
        label,
        quotes.TICK_FIELDS,
        for_storage=True,
        strict=strict,
    ) as validated_df:
        return table.merge(quotes.get_accepted_ticks(validated_df), label)


def recover_quotes(quarantine: Folder, table: TickTable) -> DataFrame:
    """Repair and upsert quotes quarantined only for price formatting, and return the keys where they took effect.

    Repaired quotes keep their original arrival order, so the result is the same as if they had been accepted
    on first load, and recovery is idempotent. The ``outcome`` is ``inserted``, ``updated`` or ``same``.
    The quarantine is not modified.
    """
    rejected_df = quarantine.read(schemas.REJECT_SCHEMA).where(
        F.col("reason") == "bad_price"
    )
    repaired_df = quotes.repair_prices(rejected_df).where(
        is_non_empty("symbol") & F.col("trade_time").isNotNull()
    )
    return table.merge(repaired_df, uuid.uuid4().hex).where(F.col("outcome") != "kept")
