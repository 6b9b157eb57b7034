"""Forecasts per store from its own past days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.time import utc_day, utc_timestamp
from reelcount.operators.rentals import current_with_copy
from reelcount.sources.tables import Tables


def seasonal_forecast(counts: np.ndarray, ahead: int, period: int = 7) -> np.ndarray:
    """Exponential smoothing with a level and additive seasons, ``ahead`` steps on.

    How fast level and seasons follow the data is chosen by the squared error
    of forecasts a full ``ahead`` steps on, made at every past period's end.
    """
    n = len(counts)
    if n < 2 * period:
        return np.full(ahead, counts.mean() if n else 0.0)
    head = counts[:2 * period].reshape(2, period)
    grid = np.array([(a, g) for a in (0.002, 0.01, 0.03, 0.1, 0.3) for g in (0.0, 0.01, 0.05, 0.2)])
    alpha, gamma = grid.T
    level = np.full(len(grid), head.mean())
    season = np.repeat((head.mean(0) - head.mean())[None], len(grid), axis=0)
    error = np.zeros(len(grid))
    for day in range(n):
        k = day % period
        if k == 0 and day >= 2 * period and day + ahead <= n:
            seasons = season[:, np.arange(ahead) % period]
            error += ((level[:, None] + seasons - counts[day:day + ahead]) ** 2).sum(1)
        before = level
        level = alpha * (counts[day] - season[:, k]) + (1 - alpha) * level
        season[:, k] = gamma * (counts[day] - before) + (1 - gamma) * season[:, k]
    best = int(error.argmin())
    return np.maximum(level[best] + season[best, (n + np.arange(ahead)) % period], 0.0)


def daily_rental_forecast_by_store(t: Tables, cutoff: str = "2025-12-04 00:00:00",
                                   days: int = 28) -> DataFrame:
    """Each store's expected rentals on each of the ``days`` from ``cutoff`` on, and the actual ones.

    Rentals are first counted per store and day, so the model of a store sees
    one number for each day since its first rental.
    """
    start = utc_timestamp(cutoff)
    first = F.to_date(start)
    daily = (current_with_copy(t, "rental_date").groupBy(
        "store_id", utc_day("rental_date").alias("day"), (F.col("rental_date") < start).alias("past"))
        .agg(F.count(F.lit(1)).alias("n")))
    stores = t.inventory.select("store_id").distinct()
    past = stores.join(daily.where("past"), "store_id", "left").select(
        "store_id", F.date_diff(first, "day").alias("ago"), "n")

    def predict(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.dropna()  # a store without rentals has one empty row
        ago = rows["ago"].to_numpy(dtype=int)
        counts = np.zeros(ago.max(initial=0))
        counts[len(counts) - ago] = rows["n"].to_numpy(dtype=float)
        return pd.DataFrame({"store_id": key[0], "_in": np.arange(days),
                             "forecast": seasonal_forecast(counts, days)})

    expected = past.groupBy("store_id").applyInPandas(predict, "store_id long, _in int, forecast double")
    actual = daily.where("not past").select("store_id", "day", F.col("n").alias("actual"))
    return (expected.withColumn("day", F.date_add(first, F.col("_in")))
            .join(actual, ["store_id", "day"], "left")
            .select("store_id", "day", "forecast", F.coalesce("actual", F.lit(0)).alias("actual")))


def still_out(returned: np.ndarray, left: np.ndarray, upto: int) -> np.ndarray:
    """Share of rentals still out after each day of age, from -1 to ``upto`` (product-limit estimate).

    ``returned`` and ``left`` count, per age in days, the rentals that came back
    at that age and all those last seen at it, returned or still out.
    """
    at_risk = left[::-1].cumsum()[::-1]
    # Half a rental more at risk keeps the few oldest ones from deciding everything.
    stays = 1 - returned / (at_risk + 0.5)
    curve = np.concatenate([[1.0], np.cumprod(stays)])
    return np.concatenate([curve, np.full(max(0, upto + 2 - len(curve)), curve[-1])])


def expected_returns_by_store(t: Tables, cutoff: str = "2025-12-04 00:00:00", days: int = 14) -> DataFrame:
    """How many of the copies out at ``cutoff`` each store gets back on each of the next ``days``.

    All rentals made before, returned or not, tell how likely a copy comes back at
    each age, per number of days that its film may be kept.  Only counts per
    store, such number and age reach the model, whatever the number of rentals.
    """
    start = utc_timestamp(cutoff)
    first = F.to_date(start)
    films = t.film.select("film_id", F.col("rental_duration").alias("allowed"))
    back = F.greatest(F.date_diff(utc_day("return_date"), utc_day("rental_date")), F.lit(0))
    known = F.col("return_date") < start
    rentals = (current_with_copy(t, "rental_date", "return_date").where(F.col("rental_date") < start)
               .join(films, "film_id")
               .select("store_id", "allowed", F.coalesce(known, F.lit(False)).alias("returned"),
                       F.date_diff(first, utc_day("rental_date")).alias("out_for"), back.alias("back"),
                       F.date_diff(utc_day("return_date"), first).alias("ahead")))
    # A copy still out has been seen on every day before the cutoff's.
    seen = F.when(F.col("returned"), F.col("back")).otherwise(F.col("out_for") - 1)
    counts = rentals.groupBy("store_id", "allowed", "returned", seen.alias("age"),
                             F.when(~F.col("returned") & (F.col("ahead") < days), F.col("ahead")).alias("ahead")
                             ).agg(F.count(F.lit(1)).alias("n"))
    ages = counts.groupBy("allowed", "returned", "age").agg(F.sum("n").alias("n"))

    def curve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        last = int(rows["age"].max())
        left = np.bincount(rows["age"], rows["n"], last + 1)
        came = rows[rows["returned"]]
        out = still_out(np.bincount(came["age"], came["n"], last + 1), left, last + days)
        return pd.DataFrame({"allowed": [key[0]], "still_out": [out]})

    curves = ages.groupBy("allowed").applyInPandas(curve, "allowed int, still_out array<double>")
    waiting = counts.where("not returned")
    day = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_in")
    # Entry age + 1 of a curve is the share still out after that age.
    before, after, now = (F.get("still_out", F.col("age") + 1 + k) for k in (F.col("_in"), F.col("_in") + 1, 0))
    expected = (waiting.groupBy("store_id", "allowed", "age").agg(F.sum("n").alias("n"))
                .join(curves, "allowed").select("*", day)
                .groupBy("store_id", "_in").agg(F.sum(F.col("n") * (before - after) / now).alias("forecast")))
    actual = waiting.groupBy("store_id", F.col("ahead").alias("_in")).agg(F.sum("n").alias("actual"))
    return expected.join(actual, ["store_id", "_in"], "left").select(
        "store_id", F.date_add(first, F.col("_in")).alias("day"), "forecast",
        F.coalesce("actual", F.lit(0)).alias("actual"))
