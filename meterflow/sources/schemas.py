"""Explicit schemas of every input. Nothing is inferred: keys such as post
codes and customer keys have leading zeros and must stay text."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _document(properties: StructType) -> StructType:
    return StructType([
        StructField("_uri", StringType()),
        StructField("_t", ArrayType(StringType())),
        StructField("_p", properties),
    ])


READING_DOCS = _document(StructType([
    StructField("contract", StringType()),
    StructField("date", TimestampType()),
    StructField("global_kwh", StringType()),
]))

CONTRACT_DOCS = _document(StructType(_strings("provider", "consumer", "customer_key", "display_name")))

CONSUMER_DOCS = _document(StructType(_strings(
    "first_name", "last_name", "display_name", "email", "person_id", "full_address",
    "street_and_number", "post_code", "post_name", "country",
)))

AREAS = _document(StructType([
    StructField("country", StringType()),
    StructField("name", ArrayType(StructType(_strings("v", "l")))),
]))

DEVICE_MESSAGES = StructType(
    [StructField("msg_id", LongType())]
    + _strings("email", "project_id", "device_id", "pin", "pintype", "ts", "stringvalue")
    + [StructField("doublevalue", DoubleType())]
)

# Raw CSV feeds: fields in file order, bound by position, all text.
CONSUMER_FIELDS = (
    "first_name", "last_name", "display_name", "gender", "email", "birth_date",
    "full_address", "street_and_number", "sup_field", "post_code", "po_box", "cedex",
    "country_iso", "region_iso", "department_iso", "city_name", "consumer_ref",
)
CONTRACT_FIELDS = ("siret", "country", "email", "display_name", "customer_key")
CONSUMPTION_FIELDS = ("customer_key", "ts", "kwh")


def feed_schema(fields: tuple[str, ...]) -> StructType:
    """All-text CSV schema for fields bound by position."""
    return StructType(_strings(*fields))


def feed_table_schema(fields: tuple[str, ...]) -> StructType:
    """Schema of a feed table that already carries its line position."""
    return StructType([StructField("row_pos", LongType())] + _strings(*fields))


CONSUMER_ROWS = feed_table_schema(CONSUMER_FIELDS)
CONTRACT_ROWS = feed_table_schema(CONTRACT_FIELDS)
CONSUMPTION_ROWS = feed_table_schema(CONSUMPTION_FIELDS)

TABLE_SCHEMAS = {
    "reading_docs": READING_DOCS,
    "contract_docs": CONTRACT_DOCS,
    "consumer_docs": CONSUMER_DOCS,
    "areas": AREAS,
    "device_messages": DEVICE_MESSAGES,
    "consumer_rows": CONSUMER_ROWS,
    "contract_rows": CONTRACT_ROWS,
    "consumption_rows": CONSUMPTION_ROWS,
}
