"""Raw CSV feeds: consumers, contracts and meter readings bound by position.

Ids follow the store's conventions: a consumer id is the 32-bit hash of the
e-mail exactly as given; a provider id is ``country/siret``; a contract id is
``provider id/consumer id``. A reading line is routed to a contract through its
customer key, the last contract line with that key winning. Lines are never
dropped silently: every line is either a typed reading, a rejected line with a
reason, or an orphan (no contract for its key).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ids import string_hash_id
from meterflow.functions.parse import decimal_value, feed_instant

# Builds an id from an e-mail column. The default is the store's 32-bit hash, under
# which two of some 77,000 e-mails probably share an id; a wider one avoids that.
MakeId = Callable[[Column], Column]


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def build_consumers(consumer_rows: DataFrame, make_id: MakeId = string_hash_id) -> DataFrame:
    """Consumer records with hashed ids and ``country/department/city`` city ids."""
    return consumer_rows.select(
        "row_pos",
        make_id(_text("email")).alias("consumer_id"),
        _text("email").alias("email"),
        _text("first_name").alias("first_name"),
        _text("last_name").alias("last_name"),
        _text("display_name").alias("display_name"),
        _text("street_and_number").alias("street"),
        _text("post_code").alias("post_code"),
        F.concat_ws("/", _text("country_iso"), _text("department_iso"), _text("city_name")).alias("city_id"),
        _text("country_iso").alias("country_id"),
    )


def _contract_id_columns(make_id: MakeId) -> tuple[Column, Column, Column]:
    provider = F.concat_ws("/", _text("country"), _text("siret"))
    consumer = make_id(_text("email"))
    return provider, consumer, F.concat_ws("/", provider, consumer)


def build_contracts(contract_rows: DataFrame, make_id: MakeId = string_hash_id) -> DataFrame:
    """Contract records with provider, consumer and contract ids; all lines kept."""
    provider, consumer, contract = _contract_id_columns(make_id)
    return contract_rows.select(
        "row_pos",
        provider.alias("provider_id"),
        consumer.alias("consumer_id"),
        contract.alias("contract_id"),
        _text("customer_key").alias("customer_key"),
        _text("display_name").alias("display_name"),
    )


def contract_by_key(contract_rows: DataFrame, make_id: MakeId = string_hash_id) -> DataFrame:
    """customer_key (as given) -> contract_id of the last contract line with that key.

    All contract lines take part, including those whose contract id repeats
    an earlier line. An aggregation (map-side partial, then final), so a key
    repeated on many lines never gathers its lines in one place.
    """
    _, _, contract = _contract_id_columns(make_id)
    return (
        contract_rows.where(F.col("customer_key").isNotNull())
        .select("customer_key", "row_pos", contract.alias("contract_id"))
        .groupBy("customer_key")
        .agg(F.max_by("contract_id", "row_pos").alias("contract_id"))
    )


def resolved_lines(consumption_rows: DataFrame, contract_rows: DataFrame,
                   make_id: MakeId = string_hash_id) -> DataFrame:
    """Reading lines whose key equals a contract line's key exactly, with that contract.

    The key map holds one row per key, so the join never fans out. A key
    holding a large share of the lines is split by adaptive skew handling
    when the map is too large to broadcast.
    """
    return consumption_rows.join(contract_by_key(contract_rows, make_id), "customer_key").select(
        "row_pos", "customer_key", "contract_id", "ts", "kwh"
    )


def resolve_feed_contracts(consumption_rows: DataFrame, contract_rows: DataFrame) -> DataFrame:
    return resolved_lines(consumption_rows, contract_rows).select("row_pos", "customer_key", "contract_id")


def _typed_lines(resolved: DataFrame) -> DataFrame:
    instant = feed_instant("ts")
    value = decimal_value("kwh")
    reason = F.when(instant.isNull(), F.lit("bad_time")).when(value.isNull(), F.lit("bad_value"))
    return resolved.select(
        "row_pos", "customer_key", "contract_id",
        F.col("ts").alias("ts_text"), F.col("kwh").alias("kwh_text"),
        instant.alias("instant"), value.alias("value"), reason.alias("reason"),
    )


def build_readings(resolved: DataFrame) -> DataFrame:
    """row_pos, contract_id, ts, kwh of resolved lines with a valid time and value; others are left out."""
    return _typed_lines(resolved).where(F.col("reason").isNull()).select(
        "row_pos", "contract_id", F.col("instant").alias("ts"), F.col("value").alias("kwh")
    )


def rejected_feed_rows(resolved: DataFrame) -> DataFrame:
    """Resolved lines whose time (checked first) or value cannot be read."""
    return _typed_lines(resolved).where(F.col("reason").isNotNull()).select(
        "row_pos", "customer_key", "ts_text", "kwh_text", "reason"
    )


def routed_lines(consumption_rows: DataFrame, contract_rows: DataFrame, make_id: MakeId = string_hash_id) -> DataFrame:
    """Every reading line once, with its ``status``, so that one pass over the feed can store them all.

    ``reading``: contract_id, ts and kwh are set; ``rejected``: an unreadable time
    or value, with both texts and the reason; ``orphan``: no contract for its key.
    """
    lines = _typed_lines(consumption_rows.join(contract_by_key(contract_rows, make_id), "customer_key", "left"))
    orphan, reading = F.col("contract_id").isNull(), F.col("reason").isNull()
    return lines.select(
        F.when(orphan, "orphan").when(reading, "reading").otherwise("rejected").alias("status"),
        "row_pos", "customer_key", "contract_id",
        F.when(~orphan & reading, F.col("instant")).alias("ts"), F.when(~orphan & reading, F.col("value")).alias("kwh"),
        F.when(orphan | ~reading, F.col("ts_text")).alias("ts_text"), F.when(orphan | ~reading, F.col("kwh_text")).alias("kwh_text"),
        F.when(~orphan, F.col("reason")).alias("reason"))


def orphan_feed_keys(consumption_rows: DataFrame, contract_rows: DataFrame) -> DataFrame:
    """Reading-line keys that match no contract line, with their line counts.

    Lines are counted per key first, so only one row per key meets the
    contract keys. Null keys form one orphan row.
    """
    per_key = consumption_rows.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n_rows"))
    known = contract_rows.select("customer_key").distinct()
    return per_key.join(known, "customer_key", "left_anti")


def id_hash_collisions(consumers: DataFrame) -> DataFrame:
    """Consumer ids shared by two or more distinct e-mails, with the sorted e-mails.

    Pairs are de-duplicated and counted before any list is built, and lists
    are built only for the colliding ids.
    """
    pairs = consumers.select("consumer_id", "email").distinct()
    shared = pairs.groupBy("consumer_id").agg(F.count(F.lit(1)).alias("n_emails")).where(
        F.col("n_emails") >= 2
    )
    return (
        pairs.join(shared, "consumer_id", "left_semi")
        .groupBy("consumer_id")
        .agg(F.count(F.lit(1)).alias("n_emails"), F.sort_array(F.collect_list("email")).alias("emails"))
    )


def position_cutoff(feed: DataFrame, n: int, buckets: int = 1024) -> int | None:
    """The position of the n-th line (positions are unique), or None when the
    feed has at most n lines.

    An exact selection without sorting the feed: each pass counts the lines
    of the current position range in at most ``buckets`` equal-width buckets
    (a small aggregate), keeps the bucket holding the n-th line, and narrows
    the range to it. Range filters on ``row_pos`` reach the Parquet scan, and
    a 64-bit range needs at most 7 passes.
    """
    pos = F.col("row_pos")
    low, high, total = feed.agg(F.min(pos), F.max(pos), F.count(F.lit(1))).first()
    if total is None or total <= n:
        return None
    need = n
    while True:
        width = max(1, -(-(high - low + 1) // buckets))
        counts = sorted(
            (r[0], r[1])
            for r in feed.where(pos.between(low, high))
            .groupBy(F.expr(f"(row_pos - {low}L) div {width}L"))
            .count()
            .collect()
        )
        before = 0
        for bucket, count in counts:
            if before + count >= need:
                break
            before += count
        need -= before
        low, high = low + bucket * width, min(high, low + (bucket + 1) * width - 1)
        if count == need:
            return feed.where(pos.between(low, high)).agg(F.max(pos)).first()[0]
        if width == 1:
            return low


def capped_feed(feed: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` lines of a feed by position (all lines if fewer).

    The cutoff position is found first (``position_cutoff``, a few small
    aggregate passes), then the feed is filtered by it: no task ever holds
    n lines for sorting, however large n is.
    """
    cutoff = position_cutoff(feed, n)
    if cutoff is None:
        return feed
    return feed.where(F.col("row_pos") <= F.lit(cutoff))


def map_records(rows: DataFrame, mapper: Callable[[], Column]) -> DataFrame:
    """Expand each row into the records returned by ``mapper``.

    ``mapper()`` builds an ``array<struct>`` column from the row's columns; a
    null or empty array skips the row. The structs' fields become the columns.
    """
    return rows.select(F.explode(mapper()).alias("_record")).select("_record.*")


# The same result in SQL (DuckDB). The id hash is restated over code points split into
# UTF-16 units, independently of the hex-based column expression above.
def _hash_sql(text: str) -> str:
    return f"""(CASE WHEN coalesce({text}, '') = '' THEN '0' ELSE CAST(
 (SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (SELECT
  list_reduce(flatten(list_transform(string_split({text}, ''), lambda c: CASE WHEN unicode(c) < 65536
     THEN [unicode(c)::BIGINT]
     ELSE [((unicode(c) - 65536) >> 10) + 55296, ((unicode(c) - 65536) & 1023) + 56320] END)),
     lambda a, u: (a * 31 + u) % 4294967296) AS h)) AS VARCHAR) END)"""


BUILD_CONSUMERS_SQL = f"""
SELECT row_pos, {_hash_sql("coalesce(email, '')")} AS consumer_id, coalesce(email, '') AS email,
       coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(display_name, '') AS display_name, coalesce(street_and_number, '') AS street,
       coalesce(post_code, '') AS post_code,
       coalesce(country_iso, '') || '/' || coalesce(department_iso, '') || '/' || coalesce(city_name, '') AS city_id,
       coalesce(country_iso, '') AS country_id
FROM consumer_rows
"""

BUILD_CONTRACTS_SQL = f"""
SELECT row_pos, provider_id, consumer_id, provider_id || '/' || consumer_id AS contract_id,
       customer_key, display_name
FROM (SELECT row_pos, coalesce(country, '') || '/' || coalesce(siret, '') AS provider_id,
             {_hash_sql("coalesce(email, '')")} AS consumer_id,
             coalesce(customer_key, '') AS customer_key, coalesce(display_name, '') AS display_name
      FROM contract_rows) c
"""

_RESOLVED_SQL = f"""
built AS ({BUILD_CONTRACTS_SQL}),
keymap AS (SELECT c.customer_key, arg_max(b.contract_id, b.row_pos) AS contract_id
           FROM built b JOIN contract_rows c ON c.row_pos = b.row_pos
           WHERE c.customer_key IS NOT NULL GROUP BY c.customer_key),
resolved AS (SELECT f.row_pos, f.customer_key, k.contract_id, f.ts, f.kwh
             FROM consumption_rows f JOIN keymap k ON k.customer_key = f.customer_key),
checked AS (SELECT *,
    CASE WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
         THEN TRY_CAST(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant,
    CASE WHEN coalesce(regexp_full_match(regexp_replace(kwh, '^\\s+|\\s+$', '', 'g'),
                                         '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
              AND coalesce(isfinite(TRY_CAST(regexp_replace(kwh, '^\\s+|\\s+$', '', 'g') AS DOUBLE)), false)
         THEN TRY_CAST(regexp_replace(kwh, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value
  FROM resolved)
"""

RESOLVE_FEED_CONTRACTS_SQL = f"WITH {_RESOLVED_SQL} SELECT row_pos, customer_key, contract_id FROM resolved"

BUILD_READINGS_SQL = f"""WITH {_RESOLVED_SQL}
SELECT row_pos, contract_id, instant AS ts, value AS kwh FROM checked
WHERE instant IS NOT NULL AND value IS NOT NULL"""

REJECTED_FEED_ROWS_SQL = f"""WITH {_RESOLVED_SQL}
SELECT row_pos, customer_key, ts AS ts_text, kwh AS kwh_text,
       CASE WHEN instant IS NULL THEN 'bad_time' ELSE 'bad_value' END AS reason
FROM checked WHERE instant IS NULL OR value IS NULL"""

ORPHAN_FEED_KEYS_SQL = """
SELECT customer_key, count(*) AS n_rows FROM consumption_rows f
WHERE NOT EXISTS (SELECT 1 FROM contract_rows c WHERE c.customer_key = f.customer_key)
GROUP BY customer_key
"""

ID_HASH_COLLISIONS_SQL = f"""WITH b AS ({BUILD_CONSUMERS_SQL}),
pairs AS (SELECT DISTINCT consumer_id, email FROM b)
SELECT consumer_id, count(*) AS n_emails, list_sort(list(email)) AS emails
FROM pairs GROUP BY consumer_id HAVING count(*) >= 2"""

CAPPED_FEED_SQL = """
SELECT row_pos, customer_key, ts, kwh FROM consumption_rows ORDER BY row_pos LIMIT 1000000
"""
