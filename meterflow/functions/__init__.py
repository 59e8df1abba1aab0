"""Column expressions used inside the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from meterflow.functions.ids import string_hash_id
from meterflow.functions.parse import (
    decimal_value,
    device_instant,
    feed_instant,
    is_decimal_text,
    is_valid_measure,
    measure_value,
)
from meterflow.functions.periods import day_of, hour_of, month_stamp, year_stamp
from meterflow.functions.text import last_match, last_segment

__all__ = [
    "string_hash_id",
    "decimal_value",
    "device_instant",
    "feed_instant",
    "is_decimal_text",
    "is_valid_measure",
    "measure_value",
    "day_of",
    "hour_of",
    "month_stamp",
    "year_stamp",
    "last_match",
    "last_segment",
]
