"""Lasting changes of consumption, as after new heating or a move.

A contract's day is compared with the mean of all contracts on that date, so that
weather and season drop out. Each contract's days are then cut into the periods
that describe them most cheaply: every period costs the squared deviations from
its mean, plus a fixed price that keeps short-lived swings from counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 14
# Costs this close (relative to the total squared deviation) count as equal.
EQUAL = 1e-9


def cheapest_cuts(series: list[np.ndarray], min_days: int) -> list[list[int]]:
    """For each series of levels, the first day of every period of its cheapest cut, in order.

    For each end, the best start of the last period follows from the best cuts
    of the days before it. Among equal costs the earliest start wins. All series
    advance together, one row of a table each; rows of shorter ones are filled up
    at the end, where nothing is read.
    """
    size = np.array([len(levels) for levels in series])
    longest = int(size.max())
    centred = np.zeros((len(series), longest))
    for row, levels in enumerate(series):
        centred[row, :len(levels)] = levels - levels.mean()
    total = (centred**2).sum(1, keepdims=True)
    price = 3 * total / size[:, None] * np.log(size)[:, None]
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    cost, start = np.full((len(series), longest + 1), np.inf), np.zeros((len(series), longest + 1), int)
    cost[:, 0] = 0.0
    for end in range(min_days, longest + 1):
        first = slice(0, end - min_days + 1)
        spread = squares[:, [end]] - squares[:, first] - (sums[:, [end]] - sums[:, first])**2 / (end - np.arange(first.stop))
        costs = cost[:, first] + spread + price
        least = costs.min(1, keepdims=True)
        start[:, end] = np.argmax(costs <= least + total * EQUAL, axis=1)
        cost[:, end] = least[:, 0]
    cuts = []
    for row in range(len(series)):
        cut, end = [], int(size[row]) if size[row] >= 2 * min_days else 0
        while end:
            end = int(start[row, end])
            cut.insert(0, end)
        cuts.append(cut or [0])
    return cuts


def cheapest_cut(levels: np.ndarray, min_days: int) -> list[int]:
    """First day of every period of the cheapest cut of one series, in order."""
    return cheapest_cuts([levels], min_days)[0]


def _periods(days: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """The periods of whole contracts, whose days follow one another in order."""
    contract, level = days["contract"].to_numpy(), days["level"].to_numpy()
    firsts = np.flatnonzero(np.r_[True, contract[1:] != contract[:-1]])
    series = np.split(level, firsts[1:])
    alike: dict[int, list[int]] = {}  # series of similar length share a table
    for i, levels in enumerate(series):
        alike.setdefault(len(levels).bit_length(), []).append(i)
    start = np.sort([firsts[i] + day for some in alike.values()
                     for i, cut in zip(some, cheapest_cuts([series[i] for i in some], min_days)) for day in cut])
    end = np.r_[start[1:], len(days)]
    return pd.DataFrame({
        "contract": contract[start], "first_day": days["period"].to_numpy()[start], "last_day": days["period"].to_numpy()[end - 1],
        "n_days": end - start, "mean_level": np.add.reduceat(level, start) / (end - start)})


def _cutter(min_days: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_ = None  # the days so far of a batch's last contract, which the next batch may continue
        for batch in batches:
            days = batch if open_ is None else pd.concat([open_, batch], ignore_index=True)
            if days.empty:
                continue
            last = (days["contract"] == days["contract"].iloc[-1]).to_numpy()
            open_ = days[last]
            if not last.all():
                yield _periods(days[~last], min_days)
        if open_ is not None:
            yield _periods(open_, min_days)

    return cut


def lasting_changes(day_avgs: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """contract, first_day, last_day, n_days and mean_level of each period between lasting changes.

    Contracts are cut many at a time, in the order of a sort that Spark can spill.
    A contract has at most one row per day of the calendar, so few days are held at once.
    """
    means = day_avgs.groupBy("period").agg(F.avg("value").alias("mean")).where("mean > 0")
    levels = day_avgs.join(means, "period").select("contract", "period", (F.col("value") / F.col("mean")).alias("level"))
    return levels.repartition("contract").sortWithinPartitions("contract", "period").mapInPandas(
        _cutter(min_days), "contract string, first_day date, last_day date, n_days long, mean_level double")
