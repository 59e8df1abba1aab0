"""Text helpers for store URIs and device payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(uri: Column | str) -> Column:
    """Last '/'-separated segment of a URI; null stays null."""
    col = F.col(uri) if isinstance(uri, str) else uri
    return F.substring_index(col, "/", -1)


def last_match(payload: Column | str, name: str) -> Column:
    """Value of the last ``name=value;`` pair in a payload, or '' when none.

    Matches are scanned left to right without overlap; the closing ';' is
    required, and the name is not anchored, so ``CONSUMPTION`` also matches
    inside ``MAX_CONSUMPTION``.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    matches = F.regexp_extract_all(col, F.lit(name + "=([^;]*);"), 1)
    return F.coalesce(F.try_element_at(matches, F.lit(-1)), F.lit(""))
