"""Predicates and conversions for prices and symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# A decimal number with optional sign, fraction, exponent and surrounding ASCII whitespace.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input. Spark sorts NaN above infinity."""
    return (column(number) > -INFINITY) & (column(number) < INFINITY)


def is_positive(number: Column | str) -> Column:
    """Return whether the number is finite and greater than zero, as required for computing price ratios."""
    return (column(number) > 0) & (column(number) < INFINITY)


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty. Whitespace counts as non-empty."""
    return column(text).isNotNull() & (column(text) != "")


def finite_or_null(number: Column | str) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(is_finite(number), column(number))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a double, or return null if it is invalid. Values that overflow become infinite.

    A plain cast would also accept 'NaN', '1.5d' and hexadecimal floats.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_storage_price(price: Column | str) -> Column:
    """Convert a price to the tick table's format: rounded half to even at six decimals, as a 32-bit float."""
    return F.bround(price, 6).cast("float")


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to the range [``low``, ``high``], preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def div(number: Column | str, divisor: int) -> Column:
    """Perform integer division, exact for all 64-bit values."""
    return F.call_function("div", column(number), F.lit(divisor))
