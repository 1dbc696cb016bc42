"""Demand of each zone over time: forecasts, and dates on which the level changed for good.

Trips are counted per zone and period where they lie. A zone's whole series is then one short
row, whatever the number of trips, and zones are worked on side by side.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import tables
from farebox.session import materialize

PICKUP = "tpep_pickup_datetime"
#: How much of each new week a zone's level takes over, and how much of the fleet's growth goes on.
LEVEL_WEIGHTS = (0.1, 0.2, 0.35, 0.5, 0.75, 1.0)
GROWTH_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _period(start: dt.date, days: int) -> Column:
    return F.floor(F.datediff(F.to_date(PICKUP), F.lit(start)) / days).cast("int")


def demand_series(trips: DataFrame, start: dt.date, days: int, periods: int) -> DataFrame:
    """``LocationID`` and its ``counts`` of pickups in each of ``periods`` periods of ``days`` days, for zones with any."""
    inside = trips.select(F.col("PULocationID").alias("LocationID"), _period(start, days).alias("period")).where(
        F.col("LocationID").isNotNull() & F.col("period").between(0, periods - 1))
    wide = inside.groupBy("LocationID").pivot("period", list(range(periods))).count()
    return wide.select("LocationID", F.array(*[F.coalesce(F.col(str(i)), F.lit(0)) for i in range(periods)]).alias("counts"))


def _ahead(counts: np.ndarray, totals: np.ndarray, weights: tuple[float, float], periods: int) -> np.ndarray:
    """Forecasts for the periods after ``counts``, one row a zone.

    Each zone keeps its exponentially smoothed level. All move with the growth of the fleet,
    the last four periods against the four before.
    """
    level = counts[:, :4].mean(axis=1)
    for period in counts.T:
        level = level + weights[0] * (period - level)
    late, early = totals[-4:].sum(), totals[-8:-4].sum()
    growth = (late / early) ** 0.25 if late and early else 1.0
    return level[:, None] * growth ** (weights[1] * np.arange(1, periods + 1))


def _matrix(batch: pd.DataFrame, periods: int) -> np.ndarray:
    return np.array(batch["counts"].tolist(), float).reshape(len(batch), periods)


def forecast_demand(series: DataFrame, past: int, ahead: int) -> DataFrame:
    """``LocationID``, ``ahead`` (1, 2...) and ``forecast`` for the periods after each series of ``past`` counts.

    The weights are those that would have forecast the last ``ahead`` known periods best from
    the ones before, over all zones together.
    """
    settings = list(itertools.product(LEVEL_WEIGHTS, GROWTH_WEIGHTS))
    totals = np.array(series.agg(*[F.coalesce(F.sum(F.get("counts", F.lit(i))), F.lit(0)) for i in range(past)]).first(), float)

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = _matrix(batch, past)
            missed = [((_ahead(counts[:, :-ahead], totals[:-ahead], s, ahead) - counts[:, -ahead:]) ** 2).sum() for s in settings]
            yield pd.DataFrame({"setting": range(len(settings)), "error": missed})

    tried = series.mapInPandas(errors, "setting int, error double").groupBy("setting").agg(F.sum("error").alias("error"))
    best = tried.orderBy("error", "setting").first()
    chosen = settings[best["setting"]] if best else settings[0]

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _ahead(_matrix(batch, past), totals, chosen, ahead)
            yield pd.DataFrame({"LocationID": np.repeat(batch["LocationID"].to_numpy(), ahead), "ahead": np.tile(np.arange(1, ahead + 1), len(batch)), "forecast": found.ravel()})

    return series.mapInPandas(forecast, "LocationID long, ahead int, forecast double")


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, start: dt.date = dt.date(2021, 1, 4), past: int = 17, ahead: int = 4) -> DataFrame:
    """Pickups of every lookup zone in the ``ahead`` weeks after ``past`` known ones: as forecast from those, and as they came."""
    series = materialize(demand_series(trips, start, 7, past), "demand")
    forecasts = forecast_demand(series, past, ahead)
    week = _period(start, 7) - (past - 1)
    actual = (trips.select(F.col("PULocationID").alias("LocationID"), week.alias("ahead")).where(F.col("ahead").between(1, ahead))
              .groupBy("LocationID", "ahead").agg(F.count("*").alias("actual")))
    wanted = zones.select("LocationID").distinct().select("LocationID", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("ahead"))
    return wanted.join(forecasts, ["LocationID", "ahead"], "left").join(actual, ["LocationID", "ahead"], "left").select(
        "LocationID", F.date_add(F.lit(start), 7 * (F.col("ahead") + past - 1)).alias("week_start"), F.coalesce("actual", F.lit(0)).alias("actual_pickups"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast_pickups"))


def level_changes(counts: Sequence[int], shortest: int) -> list[int]:
    """Where a series should be cut into periods of at least ``shortest`` values with a level each.

    The squared deviations from the periods' means and a price for each cut add up to the
    least possible sum. Of equally good cuts the fewest count, then the earliest. The price
    grows with the series' own noise, taken from the differences of neighbours.
    """
    x = np.array(counts, np.int64)
    n = len(x)
    price = 3 * math.log(n) * float((np.diff(x) ** 2).mean()) / 2 if n > 1 else 0.0
    if not price or n < 2 * shortest:
        return []
    sums, squares = (np.concatenate([[0], np.cumsum(v)]).astype(float) for v in (x, x * x))
    size = np.arange(n + 1) - np.arange(n + 1)[:, None]
    cost = np.where(size >= shortest, squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(size, 1), np.inf)
    nearly = 1e-9 * (1 + squares[-1])  # sums of fractions that should be equal differ by less
    best = [cost[:, n]]  # by number of cuts: the least cost of the values from each place on
    while np.isfinite(best[-1][0]):
        best.append((cost + best[-1]).min(axis=1))
    whole = np.array([b[0] + k * price for k, b in enumerate(best)])
    left = int(np.flatnonzero(whole <= whole.min() + nearly)[0])
    cuts = [0]
    while left:
        at = cuts[-1]
        cuts.append(int(np.flatnonzero(cost[at] + best[left - 1] <= best[left][at] + nearly)[0]))
        left -= 1
    return cuts[1:]


def zone_trip_breaks(trips: DataFrame, start: dt.date = dt.date(2021, 1, 1), days: int = 181, shortest: int = 14) -> DataFrame:
    """The dates on which a zone's daily pickups moved to a new level, with the mean of the periods before and after."""
    def breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for zone, counts in zip(batch["LocationID"], batch["counts"]):
                cuts = [0, *level_changes(counts, shortest), days]
                means = [float(np.mean(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
                rows += [(zone, start + dt.timedelta(days=cut), *pair) for cut, pair in zip(cuts[1:-1], zip(means, means[1:]))]
            yield pd.DataFrame(rows, columns=["PULocationID", "break_date", "mean_before", "mean_after"])

    return demand_series(trips, start, 1, days).mapInPandas(breaks, "PULocationID long, break_date date, mean_before double, mean_after double")


def run_zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return zone_demand_forecast(tables.yellow_trips(spark, folder), tables.zones(spark, folder))


def run_zone_trip_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return zone_trip_breaks(tables.yellow_trips(spark, folder))
