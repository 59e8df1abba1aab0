"""Calendar buckets of the rollups.

Months are stamped on their 2nd day and years on 2 January: that is the
stamp stored with every monthly and yearly figure, so series from different
sources line up on the same dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: Column | str) -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))


def day_of(ts: Column | str) -> Column:
    """Calendar date of ``ts`` (or of a date)."""
    return F.to_date(_col(ts))


def month_stamp(day: Column | str) -> Column:
    """The 2nd day of the month holding ``day``."""
    return F.date_add(F.trunc(_col(day), "month"), 1)


def year_stamp(day: Column | str) -> Column:
    """2 January of the year holding ``day``."""
    return F.date_add(F.trunc(_col(day), "year"), 1)
