"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.values import div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Prices are averaged, published and charted in windows of this length.
AVERAGE_WINDOW = 5 * SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The two accepted trade time formats: yyyy-MM-ddTHH:mm:ssZ and yyyy-MM-ddTHH:mmZ.
_TRADE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?Z\z"


def to_micros(dt: datetime) -> int:
    """Convert a time-zone-aware ``datetime`` to epoch microseconds."""
    return (dt - _EPOCH) // timedelta(microseconds=1)


def micros_to_date(micros: int) -> date:
    """Convert epoch microseconds to a UTC date."""
    return _EPOCH.date() + timedelta(days=micros // DAY)


def timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def floor_to(number: Column, step: int) -> Column:
    return number - F.pmod(number, F.lit(step))


def window_start(timestamp: Column | str, duration: int) -> Column:
    """Return the start of the epoch-aligned window of ``duration`` microseconds that contains ``timestamp``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), duration))


def window_end(timestamp: Column | str, duration: int) -> Column:
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), duration) + duration)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return epoch seconds as an exact decimal, which serialises to JSON without scientific notation."""
    return (F.unix_micros(timestamp).cast("decimal(19,0)") / SECOND).cast(
        "decimal(19,6)"
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        div(floor_to(F.unix_micros(timestamp), DAY), DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return div(F.pmod(F.unix_micros(timestamp), F.lit(DAY)), HOUR).cast("int")


def parse_trade_time(text: Column) -> Column:
    """Parse a quote's trade time string to a timestamp, or return null if it is invalid."""
    with_seconds = F.when(
        F.octet_length(text) == 17, F.replace(text, F.lit("Z"), F.lit(":00Z"))
    )
    return F.when(
        text.rlike(_TRADE_TIME_PATTERN),
        F.coalesce(with_seconds, text).try_cast("timestamp"),
    )


def format_trade_time(timestamp: Column | str, *, seconds: bool = True) -> Column:
    """Format ``timestamp`` as a quote's trade time, truncated to the second or to the minute."""
    time_of_day = _format_second_of_day(
        div(F.pmod(F.unix_micros(timestamp), F.lit(DAY)), SECOND), seconds
    )
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit("T"), time_of_day, F.lit("Z")
    )


def format_time_of_day(seconds: Column) -> Column:
    """Format epoch seconds as HH:mm:ss. Accepts any finite value, however large."""
    seconds_per_day = DAY // SECOND
    return _format_second_of_day(
        F.pmod(F.floor(seconds % seconds_per_day), F.lit(seconds_per_day)), True
    )


def _format_second_of_day(second_of_day: Column, with_seconds: bool) -> Column:
    fields = [div(second_of_day, 3600), div(second_of_day, 60) % 60]
    if with_seconds:
        fields.append(second_of_day % 60)
    return F.concat_ws(":", *(F.lpad(field.cast("string"), 2, "0") for field in fields))
