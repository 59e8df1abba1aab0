"""Named queries over one dataset folder.

Every function takes ``(spark, root)`` where ``root`` holds the input tables
as ``{table}.parquet``, plus optional parameters, and returns a DataFrame.
Jobs that write (imports, refreshes, streams) use a fresh folder under the
session's shared root for each run and return what they stored.

Calendar buckets are UTC: each job pins the session time zone.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.parse import decimal_value, feed_instant
from meterflow.operators import (
    accounts, changes, comparisons, coverage, devices, feeds, forecasts, indicators, providers, readings, rollups, segments,
    series, spikes, territory,
)
from meterflow.plans import consumption as plans_consumption
from meterflow.plans import devices as device_pulls
from meterflow.plans import backfill, erasure, imports, refresh
from meterflow.session import configure, materialize, run_folder, size_shuffles
from meterflow.sources.store import append_records
from meterflow.streaming import devices as streams
from meterflow.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    size_shuffles(spark, root)
    return Tables(spark, root)


def _typed(t: Tables) -> DataFrame:
    return readings.typed_readings(t.reading_docs)


def _quarantined(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows that were set aside to a quarantine table of their own; return what it holds."""
    path = os.path.join(run_folder(spark, name), "quarantine")
    append_records(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- readings

def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings (contract, ts, kwh) of the reading documents: the input of every rollup."""
    return _typed(_tables(spark, root))


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the reading documents that cannot be typed, with the first failing check as reason."""
    return _quarantined(spark, readings.rejected_readings(_tables(spark, root).reading_docs), "rejected-readings")


def duplicate_reading_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reading ids delivered more than once, and whether their copies disagree."""
    return readings.duplicate_reading_ids(_tables(spark, root).reading_docs)


def orphan_stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings whose contract URI names no stored contract, per URI."""
    t = _tables(spark, root)
    return readings.orphan_stored_readings(_typed(t), t.contract_docs)


def contracts_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored contracts that never received a valid reading."""
    t = _tables(spark, root)
    return readings.contracts_without_readings(_typed(t), t.contract_docs)


# ---------------------------------------------------------------- contract rollups

def contract_avg_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading per contract and clock hour."""
    return rollups.avg_hour(_typed(_tables(spark, root)))


def contract_rollup(spark: SparkSession, root: str, metric: str, grain: str) -> DataFrame:
    """One of the six contract rollups (avg or sum by day, month or year)."""
    return rollups.contract_rollup(_typed(_tables(spark, root)), metric, grain)


def contract_avg_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each day's raw readings per contract."""
    return contract_rollup(spark, root, "avg", "day")


def contract_sum_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily total per contract: the sum of the day's hourly means."""
    return contract_rollup(spark, root, "sum", "day")


def contract_avg_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily total per contract and month, over the days with data."""
    return contract_rollup(spark, root, "avg", "month")


def contract_sum_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total per contract."""
    return contract_rollup(spark, root, "sum", "month")


def contract_avg_year(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of each contract's monthly means per year."""
    return contract_rollup(spark, root, "avg", "year")


def contract_sum_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly total per contract."""
    return contract_rollup(spark, root, "sum", "year")


# ---------------------------------------------------------------- cities

def municipalities(spark: SparkSession, root: str) -> DataFrame:
    """French municipalities with their first listed name."""
    return territory.municipalities(_tables(spark, root).areas)


def list_cities(spark: SparkSession, root: str) -> DataFrame:
    """Names of municipalities where some consumer holds a contract."""
    t = _tables(spark, root)
    return territory.list_cities(t.areas, t.consumer_docs, t.contract_docs)


def contract_cities(spark: SparkSession, root: str) -> DataFrame:
    """Each stored contract with its consumer, customer key, city and country."""
    t = _tables(spark, root)
    return territory.contract_cities(t.contract_docs, t.consumer_docs)


def busiest_city(spark: SparkSession, root: str) -> str | None:
    """The listed city with the most contracts (ties: smallest name).

    Used as the default city of the single-city queries.
    """
    t = _tables(spark, root)
    row = (
        territory.listed_city_contracts(t.areas, t.consumer_docs, t.contract_docs)
        .groupBy("city").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("city"))
        .select("city")
        .first()
    )
    return row["city"] if row else None


def _city(spark: SparkSession, root: str, city: str | None) -> str:
    chosen = city if city is not None else busiest_city(spark, root)
    return chosen if chosen is not None else ""


def city_contracts(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Contracts of one city (default: the listed city with the most contracts)."""
    t = _tables(spark, root)
    return territory.city_contracts(t.contract_docs, t.consumer_docs, _city(spark, root, city))


def city_avg(spark: SparkSession, root: str, grain: str, city: str | None = None) -> DataFrame:
    """Mean contract total of one city at a grain, over the contracts that reported."""
    t = _tables(spark, root)
    name = _city(spark, root, city)
    contracts = territory.city_contracts(t.contract_docs, t.consumer_docs, name)
    return territory.city_avg(_typed(t), contracts, grain).select("city", "period", "value")


def city_avg_day(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Mean daily total across one city's reporting contracts."""
    return city_avg(spark, root, "day", city)


def city_avg_month(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Mean monthly total across one city's reporting contracts."""
    return city_avg(spark, root, "month", city)


def city_avg_year(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Mean yearly total across one city's reporting contracts."""
    return city_avg(spark, root, "year", city)


def city_avg_day_substring(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Daily city mean with the looser substring matching of city and country."""
    t = _tables(spark, root)
    name = _city(spark, root, city)
    contracts = territory.city_contracts_substring(t.contract_docs, t.consumer_docs, name)
    return territory.city_avg(_typed(t), contracts, "day").select("city", "period", "value")


def _listed(t: Tables) -> DataFrame:
    return territory.listed_city_contracts(t.areas, t.consumer_docs, t.contract_docs)


def _saved_days(spark: SparkSession, t: Tables) -> DataFrame:
    """Daily means and totals of every contract, saved once for jobs that read
    several grains (the readings are then scanned once)."""
    return refresh.saved_days(spark, rollups.daily(_typed(t)), keep_partitioning=True)


def _day_totals(days: DataFrame) -> DataFrame:
    return days.select("contract", "period", F.col("sum_value").alias("value"))


def _saved_listed(spark: SparkSession, t: Tables) -> DataFrame:
    """The contract -> city map, saved once for jobs that join it several times."""
    return materialize(spark, _listed(t))


def all_city_averages(spark: SparkSession, root: str) -> DataFrame:
    """Daily, monthly and yearly means of every listed city, from one scan of the readings."""
    t = _tables(spark, root)
    return territory.all_city_averages(_day_totals(_saved_days(spark, t)), _saved_listed(spark, t))


def city_series(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Every listed city's mean series at one grain, numbered in date order."""
    t = _tables(spark, root)
    day_totals = rollups.sum_day(_typed(t))
    rows = territory.all_city_averages(day_totals, _listed(t)).where(F.col("grain") == grain)
    return series.with_position(rows, "city").select("city", "pos", "period", "value")


def city_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per listed city: contract count and its latest day, month and year means."""
    t = _tables(spark, root)
    listed = _saved_listed(spark, t)
    cities = territory.list_cities(t.areas, t.consumer_docs, t.contract_docs)
    city_rows = territory.all_city_averages(_day_totals(_saved_days(spark, t)), listed)
    return territory.city_overview(city_rows, listed, cities)


def approx_city_day_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts reporting per city and day (counted exactly), for coverage monitoring."""
    t = _tables(spark, root)
    return territory.approx_city_day_contracts(_typed(t), _listed(t))


def approx_city_month_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of contract monthly totals per city and month."""
    t = _tables(spark, root)
    month_totals = rollups.contract_rollup(_typed(t), "sum", "month")
    return territory.approx_city_month_quantiles(month_totals, _listed(t))


def available_years(spark: SparkSession, root: str) -> DataFrame:
    """Years with data per contract and per listed city, for year selectors."""
    t = _tables(spark, root)
    years = materialize(spark, _typed(t).select("contract", F.year("ts").alias("year")).distinct())
    cities = years.join(_listed(t), "contract").select(F.col("city").alias("subject"), "year").distinct()
    return (
        years.select(F.lit("contract").alias("scope"), F.col("contract").alias("subject"), "year")
        .unionByName(cities.select(F.lit("city").alias("scope"), "subject", "year"))
    )


# ---------------------------------------------------------------- indicators

def latest_period_rows(spark: SparkSession, root: str, unit: str = "month") -> DataFrame:
    """Each contract's daily totals in its own latest month (or year)."""
    return indicators.latest_period_rows(rollups.sum_day(_typed(_tables(spark, root))), unit)


def _month_totals(spark: SparkSession, root: str) -> DataFrame:
    return rollups.contract_rollup(_typed(_tables(spark, root)), "sum", "month")


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Latest monthly total against the previous calendar month, per contract."""
    return indicators.monthly_trend(_month_totals(spark, root))


def monthly_trend_same_year(spark: SparkSession, root: str) -> DataFrame:
    """Trend with the previous month looked up only within the same year (missing = 0)."""
    return indicators.monthly_trend_same_year(_month_totals(spark, root))


def peak_day(spark: SparkSession, root: str) -> DataFrame:
    """Day with the largest total in each contract's latest month."""
    return indicators.peak_day(rollups.sum_day(_typed(_tables(spark, root))))


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    """Month with the largest total in each contract's latest year."""
    return indicators.peak_month(_month_totals(spark, root))


def latest_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean raw reading of each contract's last observed day."""
    return indicators.latest_daily_average(rollups.avg_day(_typed(_tables(spark, root))))


def contract_overview(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard indicators of every contract, from one scan of the readings."""
    days = _saved_days(spark, _tables(spark, root))
    day_avgs = days.select("contract", "period", F.col("avg_value").alias("value"))
    day_totals = days.select("contract", "period", F.col("sum_value").alias("value"))
    months = rollups.monthly(day_totals)
    month_avgs = months.select("contract", "period", F.col("avg_value").alias("value"))
    month_totals = months.select("contract", "period", F.col("sum_value").alias("value"))
    return indicators.contract_overview(day_avgs, day_totals, month_avgs, month_totals)


# ---------------------------------------------------------------- series

def contract_series(spark: SparkSession, root: str, metric: str = "sum", grain: str = "day") -> DataFrame:
    """Every contract's series for one metric and grain, numbered in date order."""
    rows = contract_rollup(spark, root, metric, grain)
    return series.with_position(rows, "contract").select("contract", "pos", "period", "value")


def series_for_year(spark: SparkSession, root: str, metric: str = "sum", grain: str = "day",
                    year: int | None = None) -> DataFrame:
    """Each contract's series within one year, by default its first year with data."""
    return series.series_for_year(contract_rollup(spark, root, metric, grain), grain, year)


def labelled_series(spark: SparkSession, root: str, scope: str = "contract", metric: str = "sum",
                    grain: str = "month") -> DataFrame:
    """Report rows with period label, unit and display text next to the value."""
    if scope == "city":
        if metric != "avg":
            raise ValueError("city series exist for metric 'avg' only")
        rows = city_series(spark, root, grain)
        return series.labelled_series(rows, "city", metric, grain, "city")
    rows = contract_rollup(spark, root, metric, grain)
    return series.labelled_series(rows, "contract", metric, grain, "contract")


def series_pages(spark: SparkSession, root: str, metric: str = "sum", grain: str = "day") -> DataFrame:
    """Chart pages of 7 days or 6 months per contract and year, with range and maximum."""
    return series.series_pages(contract_rollup(spark, root, metric, grain), grain)


def first_rows(spark: SparkSession, root: str, metric: str = "sum", grain: str = "day",
               n: int = 10) -> DataFrame:
    """Preview: the first n rows of a contract rollup in key order."""
    return series.first_rows(contract_rollup(spark, root, metric, grain), n)


def contract_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, paged monthly totals of each contract's latest year with shares."""
    return series.contract_year_report(_month_totals(spark, root))


# ---------------------------------------------------------------- raw feeds

def _contracts_built(t: Tables) -> DataFrame:
    return feeds.build_contracts(t.contract_rows)


def build_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Consumer records built from raw consumer lines (hashed ids, composite city ids)."""
    return feeds.build_consumers(_tables(spark, root).consumer_rows)


def build_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract records built from raw contract lines (provider, consumer, contract ids)."""
    return _contracts_built(_tables(spark, root))


def resolve_feed_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contract of each raw reading line, the last contract line per key winning."""
    t = _tables(spark, root)
    return feeds.resolve_feed_contracts(t.consumption_rows, t.contract_rows)


def build_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the resolved raw reading lines."""
    t = _tables(spark, root)
    return feeds.build_readings(feeds.resolved_lines(t.consumption_rows, t.contract_rows))


def rejected_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the resolved raw reading lines with an unreadable time or value."""
    t = _tables(spark, root)
    rejected = feeds.rejected_feed_rows(feeds.resolved_lines(t.consumption_rows, t.contract_rows))
    return _quarantined(spark, rejected, "rejected-feed-rows")


def orphan_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw reading keys that match no contract line, with line counts."""
    t = _tables(spark, root)
    return feeds.orphan_feed_keys(t.consumption_rows, t.contract_rows)


def id_hash_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Consumer ids shared by different e-mails."""
    return feeds.id_hash_collisions(feeds.build_consumers(_tables(spark, root).consumer_rows))


def capped_feed(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """The first n raw reading lines by position (the import cap)."""
    return feeds.capped_feed(_tables(spark, root).consumption_rows, n)


RECORD_FIELDS = "model string, uri string, properties map<string, string>"


def _consumer_record() -> F.Column:
    uri = F.concat(F.lit("persid:Identity_0/"), F.col("consumer_id"))
    props = F.create_map(
        F.lit("email"), F.col("email"), F.lit("displayName"), F.col("display_name"),
        F.lit("postName"), F.col("city_id"), F.lit("country"), F.col("country_id"))
    return F.array(F.struct(F.lit("persid:Identity_0").alias("model"), uri.alias("uri"), props.alias("properties")))


def _contract_record() -> F.Column:
    uri = F.concat(F.lit("enercontr:EnergyConsumptionContract_0/"), F.col("contract_id"))
    props = F.create_map(
        F.lit("provider"), F.col("provider_id"), F.lit("consumer"), F.col("consumer_id"),
        F.lit("customerKey"), F.col("customer_key"), F.lit("displayName"), F.col("display_name"))
    return F.array(F.struct(F.lit("enercontr:EnergyConsumptionContract_0").alias("model"),
                            uri.alias("uri"), props.alias("properties")))


def _reading_record() -> F.Column:
    uri = F.concat_ws("/", F.lit("enercons:EnergyConsumption_0"), F.col("contract_id"),
                      F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    props = F.create_map(
        F.lit("contract"), F.col("contract_id"), F.lit("date"), F.col("ts").cast("string"),
        F.lit("globalKWH"), F.col("kwh").cast("string"))
    record = F.struct(F.lit("enercons:EnergyConsumption_0").alias("model"), uri.alias("uri"), props.alias("properties"))
    return F.when(F.col("ts").isNotNull() & F.col("kwh").isNotNull(), F.array(record))


def map_records(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line mapped to store records; unreadable reading lines map to none."""
    t = _tables(spark, root)
    contracts = _contracts_built(t)
    typed_lines = feeds.resolved_lines(t.consumption_rows, t.contract_rows).select(
        "contract_id",
        F.col("row_pos"),
        feed_instant("ts").alias("ts"),
        decimal_value("kwh").alias("kwh"),
    )
    return (
        feeds.map_records(feeds.build_consumers(t.consumer_rows), _consumer_record)
        .unionByName(feeds.map_records(contracts, _contract_record))
        .unionByName(feeds.map_records(typed_lines, _reading_record))
    )


# ---------------------------------------------------------------- device messages

def extract_device_readings(spark: SparkSession, root: str) -> DataFrame:
    """Customer key and consumption text of each device consumption message."""
    return devices.extract_device_readings(_tables(spark, root).device_messages)


def resolve_device_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The stored contract of each device message (smallest contract URI per key)."""
    t = _tables(spark, root)
    return devices.resolve_device_contracts(devices.extract_device_readings(t.device_messages), t.contract_docs)


def orphan_device_keys(spark: SparkSession, root: str) -> DataFrame:
    """Device message keys that match no stored contract, with message counts."""
    t = _tables(spark, root)
    return devices.orphan_device_keys(devices.extract_device_readings(t.device_messages), t.contract_docs)


def rejected_device_messages(spark: SparkSession, root: str) -> DataFrame:
    """Resolved device messages with an unreadable time or value."""
    t = _tables(spark, root)
    resolved = devices.resolved_messages(devices.extract_device_readings(t.device_messages), t.contract_docs)
    return devices.rejected_device_messages(resolved)


def approx_device_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer keys sending consumption per day (counted exactly)."""
    return devices.approx_device_keys_per_day(devices.extract_device_readings(_tables(spark, root).device_messages))


# ---------------------------------------------------------------- accounts

def contract_for_email(spark: SparkSession, root: str) -> DataFrame:
    """Each log-in e-mail resolved to one contract, or the reason it is not."""
    t = _tables(spark, root)
    return accounts.contract_for_email(t.device_messages.select("email"), t.consumer_docs, t.contract_docs)


def email_series(spark: SparkSession, root: str, metric: str = "sum", grain: str = "day") -> DataFrame:
    """The series of every e-mail that resolves to one contract."""
    t = _tables(spark, root)
    resolved = materialize(spark, accounts.contract_for_email(
        t.device_messages.select("email"), t.consumer_docs, t.contract_docs))
    wanted = accounts.resolved_contracts(resolved)
    return accounts.email_series(resolved, rollups.contract_rollup(_typed(t), metric, grain, wanted))


# ---------------------------------------------------------------- store plans

def consumption(spark: SparkSession, root: str, metric: str = "avg", grain: str = "year",
                by: str = "city", city: str | None = None) -> DataFrame:
    """One consumption result through all its levels (default: yearly mean of the busiest city)."""
    t = _tables(spark, root)
    contracts = None
    if by == "city":
        if city is None:
            city = busiest_city(spark, root)
            if city is None:
                plans_consumption.check_request(metric, grain, by, "any")
                return spark.createDataFrame([], "subject string, period date, value double")
        contracts = territory.city_contracts(t.contract_docs, t.consumer_docs, city)
    return plans_consumption.consumption(_typed(t), metric, grain, by, contracts, city)


def merge_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Consumer table after an insert-if-absent merge of the consumer feed into an empty store."""
    t = _tables(spark, root)
    store = run_folder(spark, "merge-consumers")
    imports.merge_consumers(spark, t.consumer_rows, store)
    return imports.stored(spark, store, "consumers").select(
        "consumer_id", "row_pos", "email", "first_name", "last_name", "display_name",
        "street", "post_code", "city_id", "country_id")


def merge_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract table after an insert-if-absent merge of the contract feed into an empty store."""
    t = _tables(spark, root)
    store = run_folder(spark, "merge-contracts")
    imports.merge_contracts(spark, t.contract_rows, store)
    return imports.stored(spark, store, "contracts").select(
        "contract_id", "row_pos", "provider_id", "consumer_id", "customer_key", "display_name")


def import_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Load the three raw feeds into a fresh store and summarise what was read, written and set aside."""
    t = _tables(spark, root)
    store = run_folder(spark, "import")
    return imports.import_dataset(spark, t.consumer_rows, t.contract_rows, t.consumption_rows, store)


def refresh_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of all contract rollups and city series in a fresh store; returns what is stored."""
    t = _tables(spark, root)
    store = run_folder(spark, "refresh")
    return refresh.refresh_rollups(spark, t.reading_docs, _listed(t), store)


def city_series_or_compute(spark: SparkSession, root: str, city: str | None = None,
                           grain: str = "day") -> DataFrame:
    """One city's series served from the store, computed and stored first when absent."""
    t = _tables(spark, root)
    name = _city(spark, root, city)
    contracts = territory.city_contracts(t.contract_docs, t.consumer_docs, name)
    store = run_folder(spark, "city-series")
    return refresh.city_series_or_compute(spark, _typed(t), contracts, store, name, grain)


def pull_new_device_rows(spark: SparkSession, root: str) -> DataFrame:
    """Device readings stored by incremental pulls (a second pull finds nothing new)."""
    t = _tables(spark, root)
    store = run_folder(spark, "device-pull")
    device_pulls.pull_new_device_rows(spark, t.device_messages, t.contract_docs, store)
    return device_pulls.pull_new_device_rows(spark, t.device_messages, t.contract_docs, store)


def pull_device_rows_since(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Device readings stored by a pull restricted to messages at or after an instant."""
    t = _tables(spark, root)
    if since is None:
        since = dt.datetime(2023, 1, 1)
    store = run_folder(spark, "device-since")
    return device_pulls.pull_device_rows_since(spark, t.device_messages, t.contract_docs, store, since)


# ---------------------------------------------------------------- streams

def _stream_source(t: Tables, name: str) -> tuple[str, str | None]:
    """Folder to stream and file-name filter for one input table."""
    path = t.path(name)
    if os.path.isdir(path):
        return path, None
    return t.root, os.path.basename(path)


def ingest_device_stream(spark: SparkSession, root: str) -> DataFrame:
    """Device readings stored by the ingestion stream run over the device messages."""
    t = _tables(spark, root)
    run = run_folder(spark, "device-stream")
    store = os.path.join(run, "store")
    source, glob = _stream_source(t, "device_messages")
    query = streams.ingest_device_stream(spark, source, t.path("contract_docs"), store,
                                         os.path.join(run, "checkpoint"), glob=glob)
    query.awaitTermination()
    return device_pulls.stored_readings(spark, store)


def device_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean per contract kept live by the stream over the stored device readings."""
    t = _tables(spark, root)
    run = run_folder(spark, "device-hourly")
    store = os.path.join(run, "store")
    source, glob = _stream_source(t, "device_messages")
    ingest = streams.ingest_device_stream(spark, source, t.path("contract_docs"), store,
                                          os.path.join(run, "ingest-checkpoint"), glob=glob)
    ingest.awaitTermination()
    hourly = streams.hourly_device_means(spark, store, os.path.join(run, "hourly-checkpoint"))
    hourly.awaitTermination()
    return streams.hourly_means(spark, store)


def listed_city_contracts(spark: SparkSession, root: str) -> DataFrame:
    """contract -> city for every listed city."""
    return _listed(_tables(spark, root))


# ---------------------------------------------------------------- providers

def provider_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption per energy provider."""
    t = _tables(spark, root)
    month_totals = rollups.contract_rollup(_typed(t), "sum", "month")
    return providers.provider_month_totals(month_totals, t.contract_docs)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without valid readings inside each contract's own span."""
    return indicators.reading_gaps(rollups.sum_day(_typed(_tables(spark, root))))


# ---------------------------------------------------------------- insights

def _french_homes(t: Tables) -> DataFrame:
    """contract -> city for every contract with a home in France."""
    return territory.french_contract_cities(t.contract_docs, t.consumer_docs)


def clean_month_totals(spark: SparkSession, root: str, factor: float = spikes.FACTOR) -> DataFrame:
    """Monthly totals with and without readings far above their contract's usual level, which go to a quarantine."""
    typed = _typed(_tables(spark, root))
    values = materialize(spark, spikes.spike_values(typed, factor))
    _quarantined(spark, typed.join(values, ["contract", "kwh"], "left_semi"), "spikes")
    return spikes.clean_month_totals(typed, values)


def hourly_load_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of the hourly forecasts over the last 28 days; next week's forecasts are written to the store."""
    hours = materialize(spark, rollups.avg_hour(_typed(_tables(spark, root))))
    append_records(forecasts.forecast_ahead(hours), os.path.join(run_folder(spark, "forecast"), "hourly_forecasts"))
    return forecasts.backtest(hours)


def usage_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Contracts in ``k`` groups by the time of day at which they use energy."""
    return segments.usage_segments(rollups.avg_hour(_typed(_tables(spark, root))), k)


def household_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every contract's monthly total next to its city's mean, with its rank in the city."""
    homes = _french_homes(_tables(spark, root))
    return comparisons.household_comparison(_month_totals(spark, root), homes)


def city_savings(spark: SparkSession, root: str) -> DataFrame:
    """Each city's months against the same months a year before, over the same contracts."""
    return comparisons.city_savings(contract_avg_month(spark, root), _french_homes(_tables(spark, root)))


def city_open_data(spark: SparkSession, root: str, min_contracts: int = 10) -> DataFrame:
    """Monthly city figures for publication, written as a table of their own; small places are pooled."""
    t = _tables(spark, root)
    figures = comparisons.open_city_figures(_month_totals(spark, root), t.contract_docs, t.consumer_docs, min_contracts)
    path = os.path.join(run_folder(spark, "city-open-data"), "city_figures")
    append_records(figures, path)
    return spark.read.schema(figures.schema).parquet(path)


def trace_to_city(spark: SparkSession, root: str) -> DataFrame:
    """Where every stored reading ends: in a city's figures, or at the document that keeps it out."""
    t = _tables(spark, root)
    return coverage.trace_to_city(t.reading_docs, t.contract_docs, t.consumer_docs, t.areas)


def lasting_changes(spark: SparkSession, root: str, min_days: int = changes.MIN_DAYS) -> DataFrame:
    """Periods between lasting changes of each contract's consumption, compared with everyone else's."""
    typed = _typed(_tables(spark, root))
    clean = typed.join(spikes.spike_values(typed), ["contract", "kwh"], "left_anti")
    return changes.lasting_changes(rollups.avg_day(clean), min_days)


def strict_import(spark: SparkSession, root: str) -> DataFrame:
    """All-or-nothing load of each raw feed, with a report of the first unreadable line."""
    t = _tables(spark, root)
    return imports.strict_import(spark, t.consumer_rows, t.contract_rows, t.consumption_rows, run_folder(spark, "strict-import"),
                                 report=True)


def rekey_people(spark: SparkSession, root: str) -> DataFrame:
    """People and contracts loaded under ids that never collide, with a crosswalk from the 32-bit ids."""
    t = _tables(spark, root)
    return imports.rekey_people(spark, t.consumer_rows, t.contract_rows, run_folder(spark, "rekeyed"))


def import_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Each city's monthly consumption, from the raw feed lines to city means."""
    t = _tables(spark, root)
    return imports.import_city_report(spark, t.consumer_rows, t.contract_rows, t.consumption_rows, run_folder(spark, "city-report"))


def backfill_device_readings(spark: SparkSession, root: str) -> DataFrame:
    """Contract-months that gain readings which devices sent but the store lacks, after a nightly rebuild."""
    t = _tables(spark, root)
    listed, former = _saved_listed(spark, t), run_folder(spark, "refresh")
    refresh.refresh_rollups(spark, t.reading_docs, listed, former)
    return backfill.backfill_device_readings(
        spark, t.device_messages, t.contract_docs, t.reading_docs, listed, former, run_folder(spark, "backfill"))


def erase_people(spark: SparkSession, root: str, emails: list[str]) -> DataFrame:
    """Rows removed from every table, and from the rollups, at the request of the people with these e-mails."""
    t = _tables(spark, root)
    listed, former = _saved_listed(spark, t), run_folder(spark, "refresh")
    refresh.refresh_rollups(spark, t.reading_docs, listed, former)
    return erasure.erase_people(spark, {name: t.read(name) for name in erasure.TABLES}, emails, listed, former,
                                run_folder(spark, "erasure"))
