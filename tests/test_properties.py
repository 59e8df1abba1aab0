"""Column functions against plain-Python versions on many random inputs.

Each test builds one DataFrame of random (made-up) texts and compares the
Spark expression with a direct Python computation row by row.
"""

from __future__ import annotations

import math
import random
import re


from meterflow.functions.ids import string_hash_id
from meterflow.functions.parse import decimal_value
from meterflow.functions.text import last_match

RNG_SEED = 20270109


def java_string_hash(text: str) -> str:
    h = 0
    units = text.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return str(h - (1 << 32) if h >= (1 << 31) else h)


def python_measure(text: str | None) -> float | None:
    if text is None:
        return None
    stripped = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


def random_texts(alphabet: str, count: int, max_len: int, rng: random.Random) -> list[str]:
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(count)]


def test_id_hash_matches_the_plain_definition(spark):
    rng = random.Random(RNG_SEED)
    alphabet = "aAbB@.-_09 éèçÜß€日本\U0001F600\U00010348"
    texts = random_texts(alphabet, 400, 24, rng) + ["", "Aa", "BB"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["id"] for r in df.select("t", string_hash_id("t").alias("id")).collect()}
    assert got == {t: java_string_hash(t) for t in texts}


def test_measure_parsing_matches_the_plain_definition(spark):
    rng = random.Random(RNG_SEED + 1)
    texts = random_texts("0123456789+-.eE ,\t", 600, 10, rng)
    texts += ["NaN", "Infinity", "-Infinity", "1e400", "-1e400", "1.5d", "0x10", " 7 ", "\t3.25\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", decimal_value("t").alias("v")).collect()
    for row in rows:
        want = python_measure(row["t"])
        got = row["v"]
        assert (got is None and want is None) or (got is not None and want is not None and math.isclose(got, want)), row


def test_last_match_matches_the_plain_definition(spark):
    rng = random.Random(RNG_SEED + 2)
    tokens = ["CONSUMPTION=", "MAX_CONSUMPTION=", "CUSTOMER_KEY=", "1", "2.5", ";", "x", "=", " "]
    texts = ["".join(rng.choice(tokens) for _ in range(rng.randint(0, 10))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", last_match("t", "CONSUMPTION").alias("c"), last_match("t", "CUSTOMER_KEY").alias("k"))
    for row in out.collect():
        for name, col in (("CONSUMPTION", "c"), ("CUSTOMER_KEY", "k")):
            found = re.findall(name + r"=([^;]*);", row["t"])
            assert row[col] == (found[-1] if found else ""), row


def python_feed_instant(text: str):
    import datetime as dt

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})",
                        text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_feed_instants_match_the_plain_definition(spark):
    from meterflow.functions.parse import feed_instant

    rng = random.Random(RNG_SEED + 3)
    texts = []
    for _ in range(400):
        date = f"{rng.randint(1999, 2030):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        clock = f"{rng.randint(0, 24):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
        fraction = rng.choice(["", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 6)))])
        zone = rng.choice(["Z", "+01:00", "-05:30", "+14:00", "", " Z"])
        sep = rng.choice(["T", "T", "T", " "])
        texts.append(f"{date}{sep}{clock}{fraction}{zone}")
    texts += ["2022-01-02T16:00:00Z", "02/01/2022 16:00", "", "2022-01-04T07:00:00+01:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", feed_instant("t").alias("v")).collect():
        assert row["v"] == python_feed_instant(row["t"]), row
