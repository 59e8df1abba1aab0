"""Hourly consumption forecasts: a contract's own level, shaped by the hour of the day and the season.

All contracts together teach two short profiles: how consumption at each hour of
the day, and in each month, compares with a contract's median. A contract's level
is the median of its hourly means with both profiles divided out. The forecast
for an hour is the level times the two profile values, so even a contract with
few readings gets the shape that all share.

Medians keep a single faulty reading from moving a forecast.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.ranks import exact_medians
from meterflow.session import materialize

TEST_DAYS = 28
AHEAD_DAYS = 7


class Model(NamedTuple):
    """Median of value / level by hour of the day (0-23) and by month (1-12), and each contract's level."""

    hours: dict[int, float]
    months: dict[int, float]
    levels: DataFrame


def _factor(profile: dict[int, float], key: Column) -> Column:
    if not profile:
        return F.lit(1.0)
    values = F.create_map(*[F.lit(x) for pair in sorted(profile.items()) for x in pair])
    return F.coalesce(F.try_element_at(values, key), F.lit(1.0))


def _profile(rows: DataFrame, key: Column, ratio: Column) -> dict[int, float]:
    """The median ratio of each key (a few dozen values); keys whose median is 0 are left out."""
    medians = rows.groupBy(key.alias("key")).agg(F.percentile_approx(ratio, 0.5, 10_000).alias("ratio")).collect()
    return {r["key"]: r["ratio"] for r in medians if r["ratio"] and r["ratio"] > 0}


def shape(model_hours: dict[int, float], model_months: dict[int, float], period: Column) -> Column:
    """What an hour's consumption is, compared with a contract's level."""
    return _factor(model_hours, F.hour(period)) * _factor(model_months, F.month(period))


def learn(hours: DataFrame, medians: DataFrame) -> Model:
    """Fit the model on hourly means (contract, period, value); ``medians`` are those of each contract's values."""
    relative = materialize(hours.sparkSession, hours.join(medians.where("median > 0"), "contract").select(
        "period", (F.col("value") / F.col("median")).alias("ratio")))
    by_hour = _profile(relative, F.hour("period"), F.col("ratio"))
    by_month = _profile(relative, F.month("period"), F.col("ratio") / _factor(by_hour, F.hour("period")))
    level = F.percentile_approx(F.col("value") / shape(by_hour, by_month, F.col("period")), 0.5, 10_000)
    return Model(by_hour, by_month, hours.groupBy("contract").agg(level.alias("level")))


def predict(model: Model, wanted: DataFrame) -> DataFrame:
    """``wanted`` (contract, period and others) with a forecast; contracts without a level are left out."""
    return wanted.join(model.levels, "contract").withColumn(
        "forecast", F.col("level") * shape(model.hours, model.months, F.col("period"))).drop("level")


def first_test_day(last: dt.datetime, days: int = TEST_DAYS) -> dt.datetime:
    """Start of the last ``days`` calendar days, that of ``last`` included."""
    return dt.datetime.combine(last.date() - dt.timedelta(days=days - 1), dt.time())


def backtest(hours: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """contract, period, forecast, baseline and value of the last days' hours, forecast from the hours before.

    The baseline is the median of the contract's earlier hours.
    """
    last = hours.agg(F.max("period")).first()[0]
    cutoff = F.lit(first_test_day(last or dt.datetime(1970, 1, 1), days))
    known = hours.where(F.col("period") < cutoff)
    medians = materialize(hours.sparkSession, exact_medians(known, ["contract"], "value"))
    tested = hours.where(F.col("period") >= cutoff).join(medians, "contract")
    return predict(learn(known, medians), tested).select(
        "contract", "period", "forecast", F.col("median").alias("baseline"), "value")


def forecast_ahead(hours: DataFrame, days: int = AHEAD_DAYS) -> DataFrame:
    """contract, period, forecast for every hour of the days after the last observed one, learned from all hours."""
    last = hours.agg(F.max("period")).first()[0] or dt.datetime(1970, 1, 1)
    start = F.lit(first_test_day(last, 1) + dt.timedelta(days=1))
    model = learn(hours, exact_medians(hours, ["contract"], "value"))
    ahead = F.explode(F.sequence(start, start + F.make_dt_interval(F.lit(days), F.lit(-1)), F.make_dt_interval(F.lit(0), F.lit(1))))
    return predict(model, model.levels.select("contract", ahead.alias("period")))
