"""Data quality audits for the feeds: offsets, ingest rates, delivery, provider failures and listings."""

from __future__ import annotations

from collections.abc import Mapping
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import HOUR, SECOND
from tickloom.functions.values import div, is_non_empty
from tickloom.operators.components import connected_components
from tickloom.operators.relational import lookup_join, union_all
from tickloom.operators.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
    max_before,
)
from tickloom.schemas import ARRIVAL_ORDER
from tickloom.sources.scratch import materialize


def offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing offsets, redelivered rows and backward clock steps per topic and partition."""
    keys = ["topic", "source_partition"]
    rows = union_all(
        *(
            df.select(F.lit(name).alias("topic"), *ARRIVAL_ORDER)
            for name, df in topics.items()
        )
    )
    timeline = Timeline.of(rows, keys, ["seq"], may_drop_copies=True).scan(
        seq_before=last_before("seq"), ts_before=last_before("arrival_ts")
    )
    offset_stats = timeline.rows.groupBy(*keys).agg(
        F.count_if(~F.col("seq").eqNullSafe(F.col("seq_before"))).alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.greatest(F.max(F.col("seq") - F.col("seq_before") - 1), F.lit(0)).alias(
            "largest_hole"
        ),
        F.count_if(F.col("arrival_ts") < F.col("ts_before")).alias("steps_back"),
    )
    return offset_stats.join(
        rows.groupBy(*keys).agg(F.count("*").alias("delivered")), keys
    ).select(
        *keys,
        "messages",
        (F.col("delivered") - F.col("messages")).alias("redelivered"),
        "first_seq",
        "last_seq",
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("messages")).alias(
            "missing"
        ),
        "largest_hole",
        "steps_back",
    )


def ingest_rate(messages: DataFrame, block_size: int = 10) -> DataFrame:
    """Measure how many seconds each full block of messages took to arrive, per partition.

    Each block is timed from the end of the previous block; the first is timed from its own first message.
    """
    timeline = Timeline.of(
        messages.select(*ARRIVAL_ORDER), ["source_partition"], ["seq"]
    ).scan(place=count_before())
    # Copy each message into the next block too, so that block's start time is available without a second sort.
    is_original = F.col("ahead") == 0
    original_seq = F.when(is_original, F.col("seq"))
    arrival_ts = F.col("arrival_ts")
    return (
        timeline.rows.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            "source_partition",
            (div("place", block_size) + F.col("ahead")).alias("block_no"),
        )
        .agg(
            F.count(original_seq).alias("size"),
            F.min(original_seq).alias("first_seq"),
            F.max(original_seq).alias("last_seq"),
            F.max(F.when(is_original, arrival_ts)).alias("block_end"),
            F.max(F.when(~is_original | (F.col("place") == 0), arrival_ts)).alias(
                "block_start"
            ),
        )
        .where(F.col("size") == block_size)
        .withColumn(
            "seconds", times.micros_between("block_start", "block_end") / SECOND
        )
        .drop("size", "block_start")
    )


def find_delivery_mismatches(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return the payloads whose sent and received counts differ, comparing payloads byte for byte."""
    n_sent, n_recv = F.col("sent"), F.col("heard")
    verdict = (
        F.when(n_recv == 0, "lost")
        .when(n_sent == 0, "foreign")
        .when(n_recv < n_sent, "short")
        .otherwise("repeated")
    )
    first_seen = F.least("first_sent", "first_heard").alias("first_seen")
    mismatched = _match_payloads(sent, received).where(n_sent != n_recv)
    return mismatched.select(
        "payload", "sent", "heard", verdict.alias("verdict"), first_seen
    )


def relay_latency(
    sent: DataFrame, received: DataFrame, slow_threshold: int = 5 * SECOND
) -> DataFrame:
    """Count the distinct payloads delivered and measure their first-delivery latency, per hour sent.

    A delivery is slow if it took more than ``slow_threshold`` microseconds. With the default, that means
    the next average was already due.
    """
    latency = times.micros_between("first_sent", "first_heard")
    return (
        _match_payloads(sent, received)
        .where(F.col("sent") > 0)
        .groupBy(times.window_start("first_sent", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("payloads"),
            F.count(latency).alias("delivered"),
            F.count_if(latency > slow_threshold).alias("slow"),
            (F.avg(latency) / SECOND).alias("mean_seconds"),
            (F.max(latency) / SECOND).alias("max_seconds"),
        )
    )


def find_undelivered(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return the messages in ``sent`` that a subscriber has not received, with their offsets.

    Subscribers do not see offsets, so when a payload was received fewer times than it was sent, its last
    copies in arrival order are treated as lost. Null payloads cannot be matched and are excluded.
    """
    missing = _match_payloads(sent, received).where(F.col("heard") < F.col("sent"))
    candidates = lookup_join(
        sent,
        materialize(missing.select("payload", F.col("heard").alias("_heard"))),
        ["payload"],
    )
    timeline = Timeline.of(materialize(candidates), ["payload"], ARRIVAL_ORDER).scan(
        _earlier=count_before()
    )
    return timeline.rows.where(F.col("_earlier") >= F.col("_heard")).select(
        sent.columns
    )


def check_delivery_order(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Check whether a subscriber received the messages of each source partition in offset order.

    Only payloads sent exactly once can be traced to an offset, and only their first delivery is used.
    A ``traced`` message counts as ``overtaken`` if a higher offset from its partition was received before
    it. ``most_behind`` is the largest such offset lag.
    """
    payload = F.col("payload").cast("binary").alias("payload")
    offset = F.struct("source_partition", "seq")
    combined = union_all(
        sent.select(payload, offset.alias("offset")),
        received.select(payload, F.col("seq").alias("turn")),
    )
    traced = (
        combined.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.count("offset").alias("sent"),
            F.min("offset").alias("offset"),
            F.min("turn").alias("turn"),
        )
        .where((F.col("sent") == 1) & F.col("turn").isNotNull())
        .select("offset.*", "turn")
    )
    timeline = Timeline.of(materialize(traced), ["source_partition"], ["turn"]).scan(
        high_water=max_before("seq")
    )
    lag = F.greatest(F.col("high_water") - F.col("seq"), F.lit(0))
    return timeline.rows.groupBy("source_partition").agg(
        F.count("*").alias("traced"),
        F.count_if(lag > 0).alias("overtaken"),
        F.max(lag).alias("most_behind"),
    )


def _match_payloads(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return the sent and received counts and the earliest timestamps for each distinct payload."""
    sides = {"sent": sent, "heard": received}
    payload = F.col("payload").cast("binary").alias("payload")
    combined = union_all(
        *(
            df.select(payload, F.col("arrival_ts").alias(side))
            for side, df in sides.items()
        )
    )
    return (
        combined.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            *(F.count(side).alias(side) for side in sides),
            *(F.min(side).alias(f"first_{side}") for side in sides),
        )
    )


def is_successful_reply() -> Column:
    """Return whether the provider responded with a quote. The result is never null."""
    return (
        F.col("http_status").eqNullSafe(HTTPStatus.OK.value)
        & F.col("payload").isNotNull()
    )


def compute_availability(replies: DataFrame) -> DataFrame:
    """Count the provider's distinct replies per hour and outcome, with each outcome's share of the hour."""
    status = F.col("http_status")
    outcome = (
        F.when(is_successful_reply(), "ok")
        .when(status.isNull(), "timeout")
        .when(status == HTTPStatus.OK.value, "no_payload")
        .when(status == HTTPStatus.NOT_FOUND.value, "unknown_symbol")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "throttled")
        .otherwise("error")
    )
    # Each window partition has at most six rows, one per outcome.
    share = F.col("replies") / F.sum("replies").over(Window.partitionBy("hour_start"))
    return (
        replies.groupBy(
            times.window_start("round_ts", HOUR).alias("hour_start"),
            outcome.alias("outcome"),
        )
        .agg(F.count_distinct("reply_id").alias("replies"))
        .withColumn("share", share)
    )


def find_outages(replies: DataFrame) -> DataFrame:
    """Find runs of failed polling rounds at most one second apart, with the time of the next success."""
    rounds = materialize(
        replies.where(F.col("symbol").isNotNull())
        .groupBy("symbol", "round_ts")
        .agg(
            F.bool_or(is_successful_reply()).alias("is_ok"),
            F.count_distinct("reply_id").alias("replies"),
        )
    )
    is_ok = F.col("is_ok")
    round_ts = F.col("round_ts")
    timeline = Timeline.of(rounds, ["symbol"], ["round_ts"]).scan(
        ts_before=last_before(round_ts),
        ok_before=last_before(is_ok),
        recovered_ts=first_after(F.when(is_ok, round_ts)),
    )
    continues_outage = ~F.col("ok_before") & (
        times.micros_between("ts_before", round_ts) <= SECOND
    )
    return (
        timeline.number_runs(~F.coalesce(continues_outage, F.lit(False)))
        .rows.where(~is_ok)
        .groupBy("symbol", "run_no")
        .agg(
            F.min(round_ts).alias("first_round"),
            F.max(round_ts).alias("last_round"),
            F.count("*").alias("rounds"),
            F.sum("replies").alias("replies"),
            F.max("recovered_ts").alias("recovered_ts"),
        )
        .drop("run_no")
    )


def listing_versions(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's provider id and exchange, with validity periods."""
    listings = materialize(
        quotes.where(is_non_empty("symbol") & is_non_empty("provider_id")).select(
            "symbol", *ARRIVAL_ORDER, "provider_id", "exchange_name"
        )
    )
    listing = F.struct("provider_id", "exchange_name")
    timeline = Timeline.of(listings, ["symbol"], ARRIVAL_ORDER).scan(
        listing_before=last_before(listing)
    )
    is_change = ~listing.eqNullSafe(F.col("listing_before"))
    return (
        timeline.number_runs(
            is_change, valid_to=first_after(F.when(is_change, F.col("arrival_ts")))
        )
        .rows.groupBy(
            "symbol",
            F.col("run_no").alias("version_no"),
            "provider_id",
            "exchange_name",
        )
        .agg(
            F.min("arrival_ts").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.count("*").alias("messages"),
        )
    )


def alias_groups(quotes: DataFrame) -> DataFrame:
    """Group symbols that are transitively connected by shared provider ids."""
    symbol_ids = materialize(
        quotes.where(is_non_empty("symbol"))
        .select("symbol", F.nullif("provider_id", F.lit("")).alias("id"))
        .distinct()
    )
    # Link each symbol to the minimum symbol sharing its id, which connects them without generating all pairs.
    owners = (
        symbol_ids.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("symbol").alias("owner"))
    )
    edges = lookup_join(symbol_ids, owners, ["id"]).select(
        F.col("symbol").alias("a"), F.col("owner").alias("b")
    )
    id_counts = owners.groupBy(F.col("owner").alias("symbol")).agg(
        F.count("*").alias("ids")
    )
    members = (
        symbol_ids.select("symbol")
        .distinct()
        .join(id_counts, "symbol", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "symbol"),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    groups = members.groupBy("group_symbol").agg(
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("ids"), F.lit(0)).alias("group_ids"),
    )
    return lookup_join(members, groups, ["group_symbol"]).select(
        "symbol", "group_symbol", "group_size", "group_ids"
    )
