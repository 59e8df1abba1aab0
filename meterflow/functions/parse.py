"""Parsing of measure and time texts.

A measure is valid when, after removing leading and trailing white space, it
is an optionally signed decimal number with an optional fraction and exponent,
and its value is finite. Comma decimals, ``NaN``, ``Infinity`` and empty text
are invalid.

Instants are validated by shape first and then cast, so no lenient parser
accepts forms the feed does not allow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# ISO-8601 date-time with a zone: 'Z' or '+hh:mm' / '-hh:mm'.
FEED_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Device clock text, read as UTC: 'yyyy-MM-dd HH:mm:ss' with 1 to 6 fraction digits optional.
DEVICE_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_INFINITY = float("inf")
# The white-space characters stripped around a measure (those of regex \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text: Column | str) -> Column:
    """Text without leading and trailing white space (any of ``WHITE_SPACE``)."""
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def is_decimal_text(text: Column | str) -> Column:
    """True when the stripped text has the shape of a decimal number."""
    return F.coalesce(stripped(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_valid_measure(text: Column | str) -> Column:
    """True when the text is a decimal number whose value is finite."""
    value = stripped(text).try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(_INFINITY))
    return is_decimal_text(text) & finite


def measure_value(text: Column | str) -> Column:
    """The double of a text already known to be a valid measure."""
    return stripped(text).try_cast("double")


def decimal_value(text: Column | str) -> Column:
    """The finite double the text denotes, or null when it is not valid."""
    return F.when(is_valid_measure(text), measure_value(text))


def feed_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 text with an explicit zone; null otherwise."""
    col = _col(text)
    return F.when(col.rlike(FEED_INSTANT_PATTERN), col.try_cast("timestamp"))


def device_instant(text: Column | str) -> Column:
    """Instant of a device clock text read as UTC; null otherwise."""
    col = _col(text)
    return F.when(col.rlike(DEVICE_INSTANT_PATTERN), F.concat(col, F.lit("Z")).try_cast("timestamp"))
