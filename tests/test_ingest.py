"""Ingestion: ids, payloads, merges, imports, CSV positions, pulls and streams.

E-mails, keys and payloads below are made up for the tests.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.functions.ids import string_hash_id
from meterflow.operators import accounts, feeds, territory
from meterflow.plans import devices as pulls
from meterflow.plans import imports
from meterflow.sources import schemas
from meterflow.sources.feeds import read_csv_feed
from meterflow.sources.store import insert_if_absent, read_table
from meterflow.sources.tables import Tables
from meterflow.streaming import devices as streams


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_id_hash_examples(spark):
    cases = {"ada@example.org": "519419838", "cy@example.org": "-1925363818", "": "0",
             "Aa": "2112", "BB": "2112", "Sèvres": "-1700862753", "\U0001F600": "1772899"}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r["e"]: r["id"] for r in df.select("e", string_hash_id("e").alias("id")).collect()}
    assert got == cases


def test_id_hash_collisions_are_listed(spark):
    rows = spark.createDataFrame(
        [(1, "Aa"), (2, "BB"), (3, "Aa"), (4, "zed@example.org")], "row_pos bigint, email string")
    built = rows.select("row_pos", string_hash_id("email").alias("consumer_id"), "email")
    out = feeds.id_hash_collisions(built).collect()
    assert [(r["consumer_id"], r["n_emails"], r["emails"]) for r in out] == [("2112", 2, ["Aa", "BB"])]


PAYLOADS = [
    (1, "CUSTOMER_KEY=7;CONSUMPTION=0.5;", "2024-01-01 10:00:00", "7", "0.5"),
    (2, "CONSUMPTION=1;CUSTOMER_KEY=7;CONSUMPTION=2;", "2024-01-01 11:00:00.5", "7", "2"),
    (3, "CUSTOMER_KEY=7;CONSUMPTION=1;MAX_CONSUMPTION=9;", "2024-01-01 12:00:00", "7", "9"),
    (4, "CUSTOMER_KEY=7;CONSUMPTION=1", "2024-01-01 13:00:00", "7", ""),
    (5, "TEMPERATURE=20;", "2024-01-01 14:00:00", None, None),
    (6, "CUSTOMER_KEY=7;CONSUMPTION=3;", "0000-00-00 00:00:00", "7", "3"),
    (7, "CUSTOMER_KEY=7;CONSUMPTION=4;", "2024-01-01 10:00:00", "7", "4"),
]


def device_rows(spark, rows=PAYLOADS):
    data = [(m, None, "p", "d", "V1", "virtual", t, s, None) for m, s, t, *_ in rows]
    return spark.createDataFrame(data, schemas.DEVICE_MESSAGES)


def key_contracts(spark):
    return spark.createDataFrame([
        ("k-b", ["enercontr:EnergyConsumptionContract_0"], ("prov", "p1", "7", None)),
        ("k-a", ["enercontr:EnergyConsumptionContract_0"], ("prov", "p2", "7", None)),
    ], schemas.CONTRACT_DOCS)


def test_insert_if_absent_keeps_first_and_never_updates(spark):
    path = os.path.join(scratch(), "table")
    first = spark.createDataFrame([("x", 2, "late"), ("x", 1, "early"), ("y", 3, "only")], "k string, pos bigint, v string")
    assert insert_if_absent(spark, first, path, ["k"], "pos") == 2
    again = spark.createDataFrame([("x", 0, "newer"), ("z", 5, "new")], "k string, pos bigint, v string")
    assert insert_if_absent(spark, again, path, ["k"], "pos") == 1
    assert insert_if_absent(spark, again, path, ["k"], "pos") == 0
    stored = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert stored == {"x": "early", "y": "only", "z": "new"}


def test_contract_for_email_statuses(spark):
    consumers = spark.createDataFrame([
        ("u1", [], (None, None, None, "one@example.org", None, None, None, None, None, None)),
        ("u2", [], (None, None, None, "twin@example.org", None, None, None, None, None, None)),
        ("u3", [], (None, None, None, "twin@example.org", None, None, None, None, None, None)),
        ("u4", [], (None, None, None, "idle@example.org", None, None, None, None, None, None)),
        ("u5", [], (None, None, None, "busy@example.org", None, None, None, None, None, None)),
    ], schemas.CONSUMER_DOCS)
    contracts = spark.createDataFrame([
        ("c1", [], ("prov", "u1", "1", None)),
        ("c5a", [], ("prov", "u5", "2", None)),
        ("c5b", [], ("prov", "u5", "3", None)),
    ], schemas.CONTRACT_DOCS)
    emails = spark.createDataFrame([(e,) for e in ["one@example.org", "nobody@example.org", "twin@example.org",
                                                   "idle@example.org", "busy@example.org", "ONE@example.org"]],
                                   "email string")
    got = {r["email"]: (r["status"], r["contract"])
           for r in accounts.contract_for_email(emails, consumers, contracts).collect()}
    assert got == {
        "one@example.org": ("ok", "c1"), "nobody@example.org": ("no_person", None),
        "twin@example.org": ("many_persons", None), "idle@example.org": ("no_contract", None),
        "busy@example.org": ("many_contracts", None), "ONE@example.org": ("no_person", None),
    }


def test_municipalities_filter_type_country_and_names(spark):
    areas = spark.createDataFrame([
        ("a1", ["geoci:City_0", "geocifr:Commune_0"], ("https://x/FR", [("Alpha", "en"), ("ALPHA", "fr")])),
        ("a2", ["geocifr:Commune_0"], ("https://x/FR", [])),
        ("a3", ["geocifr:Commune_0"], ("https://x/FR", None)),
        ("a4", ["geocifr:Departement_0"], ("https://x/FR", [("Dept", "fr")])),
        ("a5", ["geocifr:Commune_0"], ("https://x/BE", [("Beta", "fr")])),
        ("a6", ["geocifr:Commune_0"], (None, [("Gamma", "fr")])),
    ], schemas.AREAS)
    got = {r["area"]: r["name"] for r in territory.municipalities(areas).collect()}
    assert got == {"a1": "Alpha", "a2": None, "a3": None}


def test_csv_feed_positions_follow_file_order(spark):
    folder = scratch()
    # Two invented feed files: quoted fields may hold commas.
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("key,ts,kwh\n")
        f.write('00001,2024-01-01T00:00:00Z,"1.5"\n00002,2024-01-01T01:00:00Z,2\n')
    with open(os.path.join(folder, "part-2.csv"), "w") as f:
        f.write("key,ts,kwh\n00003,\"2024-01-01T02:00:00Z\",3\n")
    rows = read_csv_feed(spark, folder, schemas.CONSUMPTION_FIELDS).orderBy("row_pos").collect()
    assert [(r["row_pos"], r["customer_key"], r["kwh"]) for r in rows] == [
        (1, "00001", "1.5"), (2, "00002", "2"), (3, "00003", "3")]
    capped = read_csv_feed(spark, folder, schemas.CONSUMPTION_FIELDS, max_rows=2).collect()
    assert sorted(r["customer_key"] for r in capped) == ["00001", "00002"]


def test_capped_feed_takes_smallest_positions(spark, small_root):
    feed = Tables(spark, small_root).consumption_rows
    got = sorted(r["row_pos"] for r in feeds.capped_feed(feed, 5).collect())
    assert got == sorted(r["row_pos"] for r in feed.orderBy("row_pos").limit(5).collect())


def test_import_law_and_repeat(spark, small_root):
    t = Tables(spark, small_root)
    store = scratch()
    summary = {r["entity"]: r for r in imports.import_dataset(
        spark, t.consumer_rows, t.contract_rows, t.consumption_rows, store).collect()}
    for row in summary.values():
        assert row["lines_read"] == row["written"] + row["duplicates"] + row["orphans"] + row["rejected"]
    assert imports.merge_consumers(spark, t.consumer_rows, store) == 0
    assert imports.merge_contracts(spark, t.contract_rows, store) == 0
    assert imports.stored_lines(spark, store, "rejected").count() == summary["readings"]["rejected"]
    assert imports.stored_lines(spark, store, "orphan").count() == summary["readings"]["orphans"]


# Made-up feed lines. The e-mails "Aa" and "BB" have the same 32-bit hash.
CONSUMERS = [(1, "Aa"), (2, "BB")]


def test_wider_ids_keep_colliding_consumers_apart(spark):
    rows = spark.createDataFrame(CONSUMERS, "row_pos long, email string")
    for name in ("first_name", "last_name", "display_name", "street_and_number", "post_code", "country_iso",
                 "department_iso", "city_name"):
        rows = rows.withColumn(name, F.lit("x"))
    assert imports.merge_consumers(spark, rows, scratch()) == 1
    assert imports.merge_consumers(spark, rows, scratch(), make_id=lambda email: F.sha2(email, 256)) == 2


def test_strict_load_stops_at_an_unreadable_line(spark, small_root):
    t = Tables(spark, small_root)
    store = scratch()
    with pytest.raises(imports.RefusedFeed, match="has a bad_(time|value)"):
        imports.strict_import(spark, t.consumer_rows, t.contract_rows, t.consumption_rows, store)
    assert not Path(store, imports.LINES).exists() and imports.merge_consumers(spark, t.consumer_rows, store) == 0
    clean = t.consumption_rows.where("ts rlike '^2024.*Z$' and kwh rlike '^[0-9]+$'")
    rows = imports.strict_import(spark, t.consumer_rows, t.contract_rows, clean, store).collect()
    assert [r["status"] for r in rows] == ["loaded"] * 3
    assert rows[2]["written"] == imports.stored_lines(spark, store, "reading").count() > 0


@pytest.mark.parametrize("name", ["rejected_readings", "rejected_feed_rows"])
def test_rejected_rows_are_read_from_their_quarantine(spark, small_root, name):
    from meterflow import jobs

    kept = getattr(jobs, name)(spark, small_root)
    assert kept.count() > 0
    assert all("/quarantine/" in path for path in kept.inputFiles())


def _write_parts(spark, df, folder, bounds):
    for i, (lo, hi) in enumerate(bounds):
        part = df.where((F.col("msg_id") > lo) & (F.col("msg_id") <= hi))
        part.coalesce(1).write.mode("error").parquet(os.path.join(folder, f"batch-{i}"))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approximate_counts_stay_within_bounds(spark, scale):
    from support import data_dir

    from meterflow import jobs

    root = data_dir(scale)
    approx = {(r["city"], r["period"]): r["reporting_contracts"]
              for r in jobs.approx_city_day_contracts(spark, root).collect()}
    listed = jobs.listed_city_contracts(spark, root)
    exact_df = (jobs.typed_readings(spark, root).select("contract", F.to_date("ts").alias("period")).distinct()
                .join(listed, "contract").groupBy("city", "period").count())
    exact = {(r["city"], r["period"]): r["count"] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_device_key_estimates_stay_within_bounds(spark):
    from support import data_dir

    from meterflow import jobs
    from meterflow.functions.parse import device_instant

    root = data_dir("sf0.01")
    approx = {r["period"]: r["active_keys"] for r in jobs.approx_device_keys_per_day(spark, root).collect()}
    extracted = jobs.extract_device_readings(spark, root).where(device_instant("ts").isNotNull())
    exact_df = extracted.groupBy(F.to_date(device_instant("ts")).alias("period")).agg(
        F.countDistinct("customer_key").alias("n"))
    exact = {r["period"]: r["n"] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("n", [1, 2, 7, 100, 1999, 2000, 5000])
def test_position_cutoff_is_exact(spark, small_root, n):
    feed = Tables(spark, small_root).consumption_rows
    got = sorted(r["row_pos"] for r in feeds.capped_feed(feed, n).select("row_pos").collect())
    want = sorted(r["row_pos"] for r in feed.select("row_pos").collect())[:n]
    assert got == want


def test_position_cutoff_on_sparse_positions(spark):
    positions = [3, 10, 11, 2**40, 2**40 + 5, 2**62]
    feed = spark.createDataFrame([(p,) for p in positions], "row_pos bigint")
    for n in range(1, len(positions) + 1):
        got = sorted(r["row_pos"] for r in feeds.capped_feed(feed, n).collect())
        assert got == positions[:n]


def test_feed_keys_match_exactly_as_given(spark):
    contract_rows = spark.createDataFrame([
        (1, "111", "FR", "a@example.org", "A", "K1"),
        (2, "222", "FR", "b@example.org", "B", "K1"),
        (3, "333", "FR", "c@example.org", "C", None),
    ], schemas.CONTRACT_ROWS)
    feed = spark.createDataFrame([
        (10, "K1", "2024-01-01T00:00:00Z", "1"), (11, " K1", "2024-01-01T00:00:00Z", "1"),
        (12, "", "2024-01-01T00:00:00Z", "1"), (13, None, "2024-01-01T00:00:00Z", "1"),
    ], schemas.CONSUMPTION_ROWS)
    resolved = {r["row_pos"]: r["contract_id"] for r in feeds.resolve_feed_contracts(feed, contract_rows).collect()}
    b_id = feeds.build_contracts(contract_rows).where("row_pos = 2").first()["contract_id"]
    assert resolved == {10: b_id}
    orphans = {r["customer_key"]: r["n_rows"] for r in feeds.orphan_feed_keys(feed, contract_rows).collect()}
    assert orphans == {" K1": 1, "": 1, None: 1}


def test_json_documents_read_with_the_envelope_schema(spark):
    from meterflow.operators import readings
    from meterflow.sources.documents import scan_documents

    folder = scratch()
    # Invented reading documents; the measure arrives as text or as a number.
    with open(os.path.join(folder, "readings.json"), "w") as f:
        f.write('{"_uri": "c/1", "_t": ["enercons:EnergyConsumption_0"], '
                '"_p": {"contract": "c", "date": "2024-01-01T00:10:00Z", "global_kwh": "2.5"}}\n')
        f.write('{"_uri": "c/2", "_t": [], "_p": {"contract": "c", "date": "2024-01-01T00:40:00Z", "global_kwh": 3}}\n')
        f.write('{"_uri": "c/3", "_t": [], "_p": {"contract": "c", "date": null, "global_kwh": "1"}}\n')
    docs = scan_documents(spark, folder, "reading_docs", fmt="json")
    typed = sorted(r["kwh"] for r in readings.typed_readings(docs).collect())
    assert typed == [2.5, 3.0]
    assert [r["reason"] for r in readings.rejected_readings(docs).collect()] == ["no_date"]


def test_map_records_expands_and_skips(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, None)], "id bigint, k int")

    def mapper():
        record = F.struct(F.col("id").alias("source"), F.lit("r").alias("kind"))
        return F.when(F.col("k").isNull(), F.lit(None)).otherwise(F.array_repeat(record, F.col("k")))

    out = sorted((r["source"], r["kind"]) for r in feeds.map_records(rows, mapper).collect())
    assert out == [(2, "r"), (3, "r"), (3, "r")]


def test_quantile_ranks_stay_within_bounds(spark):
    import math

    from support import data_dir

    from meterflow import jobs
    from meterflow.operators import rollups

    root = data_dir("sf0.01")
    got = {(r["city"], r["period"]): r for r in jobs.approx_city_month_quantiles(spark, root).collect()}
    months = rollups.contract_rollup(jobs.typed_readings(spark, root), "sum", "month")
    values = (months.join(jobs.listed_city_contracts(spark, root), "contract")
              .groupBy("city", "period").agg(F.sort_array(F.collect_list("value")).alias("v")))
    exact = {(r["city"], r["period"]): r["v"] for r in values.collect()}
    assert got.keys() == exact.keys()
    for key, vals in exact.items():
        n = len(vals)
        row = got[key]
        assert row["n_contracts"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_registered_record_mapping_counts_every_source_row(spark, small_root):
    from meterflow import jobs

    records = jobs.map_records(spark, small_root)
    counts = {r["model"]: r["count"] for r in records.groupBy("model").count().collect()}
    t = Tables(spark, small_root)
    assert counts["persid:Identity_0"] == t.consumer_rows.count()
    assert counts["enercontr:EnergyConsumptionContract_0"] == t.contract_rows.count()
    assert counts["enercons:EnergyConsumption_0"] == jobs.build_readings(spark, small_root).count()
    readings_out = records.where(F.col("model") == "enercons:EnergyConsumption_0")
    assert readings_out.where(F.col("properties")["globalKWH"].isNull()).count() == 0
