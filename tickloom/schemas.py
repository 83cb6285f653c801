"""Explicit schemas for the topics and tables. Schemas are never inferred from files."""

# The columns that identify a message's offset in its topic, and the sort order that determines the latest message.
OFFSET_COLUMNS = ("source_partition", "seq")
ARRIVAL_ORDER = ("arrival_ts", "source_partition", "seq")

MESSAGE_SCHEMA = (
    "source_partition bigint, seq bigint, arrival_ts timestamp, payload binary"
)
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"
RELAYED_SCHEMA = "source_partition bigint, seq bigint, arrival_ts timestamp, channel string, payload binary"
CHANNEL_SCHEMA = "seq bigint, channel string, arrival_ts timestamp, payload string"
TICK_SCHEMA = (
    "source_partition bigint, seq bigint, arrival_ts timestamp, "
    "symbol string, price double, trade_time timestamp"
)
STORED_TICK_SCHEMA = "stock_symbol string, trade_time timestamp, trade_price float"
COMMAND_SCHEMA = "seq bigint, ts timestamp, symbol string, op string"
REPLY_SCHEMA = "reply_id bigint, symbol string, round_ts timestamp, http_status int, payload string"
POINTS_TYPE = "array<struct<x:double,y:double>>"
SAVED_SERIES_SCHEMA = (
    f"series_id bigint, dashboard_id bigint, symbol string, points {POINTS_TYPE}"
)
ALERT_SCHEMA = (
    "series_id bigint, side string, dashboard_id bigint, symbol string, level double"
)

TABLE_SCHEMAS = {
    "quote_messages": MESSAGE_SCHEMA,
    "average_messages": MESSAGE_SCHEMA,
    "channel_messages": CHANNEL_SCHEMA,
    "ticks": TICK_SCHEMA,
    "tick_history": STORED_TICK_SCHEMA,
    "watch_commands": COMMAND_SCHEMA,
    "provider_replies": REPLY_SCHEMA,
    "saved_series": SAVED_SERIES_SCHEMA,
}
