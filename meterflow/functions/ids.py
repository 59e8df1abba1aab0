"""Identifier hash for consumers and contracts.

Ids are the signed 32-bit string hash ``h = 31*h + u`` over the UTF-16 code
units ``u`` of the text, wrapping at 32 bits, written as signed decimal text.
It is computed as a column expression: the text is encoded as UTF-16BE, its hex
form is cut into 4-digit units, and the units are folded modulo 2**32 with
64-bit arithmetic, which cannot overflow under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MODULUS = 1 << 32
_SIGN_BIT = 1 << 31


def string_hash_id(text: Column | str) -> Column:
    """Signed 32-bit string hash of ``text`` as decimal text; null counts as ''."""
    col = F.col(text) if isinstance(text, str) else text
    hex_units = F.hex(F.encode(F.coalesce(col, F.lit("")), "UTF-16BE"))
    units = F.transform(
        F.regexp_extract_all(hex_units, F.lit("([0-9A-F]{4})"), 1),
        lambda unit: F.conv(unit, 16, 10).cast("long"),
    )
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda acc, unit: F.pmod(acc * 31 + unit, F.lit(_MODULUS)),
    )
    signed = F.when(folded >= _SIGN_BIT, folded - _MODULUS).otherwise(folded)
    return signed.cast("string")
