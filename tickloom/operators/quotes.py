"""Quote messages: decoding, validation, encoding and a load-test feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import strict_json, times
from tickloom.functions.values import (
    finite_or_null,
    is_finite,
    is_non_empty,
    parse_decimal,
)
from tickloom.operators.relational import evaluate_once
from tickloom.operators.timeline import Timeline, count_before
from tickloom.schemas import ARRIVAL_ORDER, OFFSET_COLUMNS
from tickloom.sources.scratch import materialize

# Maps our column names to the fields of the provider's quote object.
QUOTE_FIELDS = {
    "symbol": "StockSymbol",
    "price_text": "LastTradePrice",
    "time_text": "LastTradeDateTime",
    "exchange_name": "Index",
    "provider_id": "ID",
    "price_with_currency": "LastTradeWithCurrency",
    "clock_text": "LastTradeTime",
    "long_time_text": "LastTradeDateTimeLong",
}
# Trade columns added to a message during validation.
TICK_FIELDS = ("symbol", "price", "trade_time")

# A message rejected for one of these reasons has no price, so it cannot be averaged either.
UNPRICED_REASONS = ("bad_encoding", "bad_envelope", "bad_price")

# A display-formatted price, with an optional sign, currency symbol and thousands separators.
_FORMATTED_PRICE_PATTERN = r"\A\s*+(?:[+-]?[$€£¥]?|[$€£¥][+-])(?:[1-9]\d{0,2}(?:,\d{3})++|\d++)(?:\.\d++)?\s*+\z"
# In euro prices, a single separator before three digits could be a thousands or a decimal separator.
_AMBIGUOUS_PRICE_PATTERN = r"€[+-]?\d{1,3}[.,]\d{3}\s*+\z"

# The load-test feed has integer prices in this inclusive range, at two messages per second.
TEST_PRICE_RANGE = (30, 120)
TEST_MESSAGE_GAP = times.SECOND // 2
# The generator broadcasts up to this many symbols; above that it uses a shuffle join.
MAX_BROADCAST_SYMBOLS = 200_000


class RejectedQuoteError(ValueError):
    """Raised in strict mode, where an invalid message fails the run."""


def decode(
    messages: DataFrame,
    fields: Sequence[str] = tuple(QUOTE_FIELDS),
    to_convert: Sequence[str] = (),
) -> DataFrame:
    """Add ``envelope_ok`` and the requested quote fields, as strings, to each message.

    A quote is the first object of a strict UTF-8 JSON array; later elements are ignored. If there
    is no quote, ``envelope_ok`` is false and all fields are null. Unquoted values keep their raw
    JSON text, except for the fields in ``to_convert``, where only the parsed value matters.
    """
    schema = ", ".join(f"`{QUOTE_FIELDS[name]}` string" for name in fields)
    text, quote = F.col("_text"), F.col("_quote")
    parsed = evaluate_once(
        messages.withColumn("_text", strict_json.decode_utf8("payload")),
        "_quote",
        strict_json.parse_first_array_object(text, schema),
    )
    is_parsed = strict_json.is_parsed(quote)
    raw_fields = {name: QUOTE_FIELDS[name] for name in fields if name not in to_convert}
    parsed_values = {
        name: F.when(is_parsed, quote[QUOTE_FIELDS[name]])
        for name in fields
        if name in to_convert
    }
    decoded = strict_json.with_raw_fields(
        parsed.withColumn("envelope_ok", is_parsed), text, quote, raw_fields
    )
    return decoded.withColumns(parsed_values).drop("_text", "_quote")


def decode_trade(messages: DataFrame) -> DataFrame:
    """Add ``envelope_ok``, the three trade fields as strings, and ``price`` and ``trade_time`` (null if invalid)."""
    decoded = decode(
        messages,
        ["symbol", "price_text", "time_text"],
        to_convert=["price_text", "time_text"],
    )
    return evaluate_once(
        decoded, "price", parse_decimal(F.col("price_text"))
    ).withColumns(
        {
            "price": finite_or_null("price"),
            "trade_time": times.parse_trade_time(F.col("time_text")),
        }
    )


def check(messages: DataFrame, *, for_storage: bool = False) -> DataFrame:
    """Validate each message, adding ``symbol``, ``price``, ``trade_time`` and the first rejection ``reason``.

    Averaging requires only a price. ``for_storage`` also requires the tick table's key: symbol and trade time.
    ``reason`` is null for an accepted message.
    """
    is_utf8 = F.is_valid_utf8(F.col("payload").cast("string"))
    reason = F.when(
        ~F.col("envelope_ok"),
        F.when(~is_utf8, "bad_encoding").otherwise("bad_envelope"),
    )
    reason = reason.when(F.col("price").isNull(), "bad_price")
    if for_storage:
        reason = reason.when(~is_non_empty("symbol"), "missing_symbol").when(
            F.col("trade_time").isNull(), "bad_time"
        )
    return decode_trade(messages).select(
        *messages.columns, *TICK_FIELDS, reason.alias("reason")
    )


def get_accepted_ticks(checked: DataFrame) -> DataFrame:
    """Return the messages that passed validation as ticks. Repeated quotes are not deduplicated."""
    return checked.where(F.col("reason").isNull()).drop("payload", "reason")


def get_rejected_messages(checked: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payloads."""
    return checked.where(F.col("reason").isNotNull()).select(
        *OFFSET_COLUMNS, "arrival_ts", "payload", "reason"
    )


def to_ticks(messages: DataFrame) -> DataFrame:
    """Convert the messages with a valid price to ticks."""
    return get_accepted_ticks(check(messages))


def require_no_rejects(rejects: DataFrame) -> None:
    """Raise :class:`RejectedQuoteError` if any message was rejected."""
    example = rejects.select(*OFFSET_COLUMNS, "reason").first()
    if example:
        raise RejectedQuoteError(
            f"{example.reason} in partition {example.source_partition} at offset {example.seq}"
        )


def repair_prices(messages: DataFrame) -> DataFrame:
    """Recover ticks from messages that were rejected only because their price is display-formatted.

    Providers add a thousands separator to prices of 1,000 and above, so without this the highest-priced
    symbols are never averaged or stored. Only unambiguous formats are parsed: '-1,234.50' is; '12,50', '0,500' and
    '€1.234' are not.
    """
    text = F.col("price_text")
    is_repairable = text.rlike(_FORMATTED_PRICE_PATTERN) & ~text.rlike(
        _AMBIGUOUS_PRICE_PATTERN
    )
    formatted = decode_trade(messages).where(F.col("price").isNull() & is_repairable)
    repaired = formatted.withColumn(
        "price", F.regexp_replace(text, r"[^\d.-]", "").try_cast("double")
    )
    return repaired.where(is_finite("price")).select(
        *OFFSET_COLUMNS, "arrival_ts", *TICK_FIELDS, "price_text"
    )


def quality_report(messages: DataFrame) -> DataFrame:
    """Count messages by symbol and storage validation outcome, with each outcome's share of the symbol's total."""
    outcomes = (
        check(messages, for_storage=True)
        .groupBy("symbol", F.coalesce("reason", F.lit("ok")).alias("outcome"))
        .agg(
            F.count("*").alias("messages"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )
    # A symbol has at most six outcomes, so the window partitions stay small.
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("symbol"))
    return outcomes.select(
        "symbol",
        "outcome",
        "messages",
        share.alias("share"),
        "first_arrival",
        "last_arrival",
    )


def encode(ticks: DataFrame) -> DataFrame:
    """Serialise the ticks with a finite price as quote messages, preserving their offsets."""
    payload = _build_payload(F.col("price"), times.format_trade_time("trade_time"))
    return ticks.where(is_finite("price")).select(
        *ARRIVAL_ORDER, payload.alias("payload")
    )


def generate_test_feed(
    symbols: DataFrame, n_messages: int, seed: int, start: datetime
) -> DataFrame:
    """Generate a load-test feed of ``n_messages`` quote messages, assigning ``symbols`` round-robin."""
    distinct_symbols = materialize(symbols.select("symbol").distinct())
    n_symbols = distinct_symbols.count()
    if n_messages and not n_symbols:
        raise ValueError("a test feed needs at least one symbol")
    symbol_index = (
        Timeline.of(distinct_symbols, [], ["symbol"])
        .scan(turn=count_before())
        .rows.select("symbol", "turn")
    )
    slots = symbols.sparkSession.range(n_messages).select(
        F.col("id").alias("seq"),
        F.timestamp_micros(
            F.col("id") * TEST_MESSAGE_GAP + times.to_micros(start)
        ).alias("arrival_ts"),
        (F.col("id") % max(n_symbols, 1)).alias("turn"),
    )
    return random_quotes(
        slots.join(
            (
                F.broadcast(symbol_index)
                if n_symbols <= MAX_BROADCAST_SYMBOLS
                else symbol_index
            ),
            "turn",
        ),
        seed,
    )


def random_quotes(slots: DataFrame, seed: int) -> DataFrame:
    """Generate a short-form quote message from each row's ``seq``, ``arrival_ts`` and ``symbol``.

    The price is a hash of the seed and ``seq``, so it is deterministic regardless of partitioning
    or task retries.
    """
    low, high = TEST_PRICE_RANGE
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("seq").cast("string")))
    price = (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % (high - low + 1)
        + low
    )
    payload = _build_payload(
        price, times.format_trade_time("arrival_ts", seconds=False)
    )
    partition = F.lit(0).cast("bigint")
    return slots.select(
        partition.alias("source_partition"),
        "seq",
        "arrival_ts",
        payload.alias("payload"),
    )


def _build_payload(price: Column, time_text: Column) -> Column:
    values = {"symbol": F.col("symbol"), "price_text": price, "time_text": time_text}
    return strict_json.to_payload(
        F.array(F.struct(*(v.alias(QUOTE_FIELDS[name]) for name, v in values.items())))
    )
