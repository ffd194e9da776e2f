"""Chart and map tables, named SQL views and the resampled band.

These are the tables behind the dashboard's charts and map; drawing is
left to the caller, which receives small aggregated DataFrames.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.functions.stats import exact_mean, one_decimal_text
from weatherlake.operators.aggregates import (
    SCALE,
    city_day_hour_sums,
    city_means,
    daily_means,
    means_from_sums,
    city_day_hour_means,
)
from weatherlake.operators.selections import filter_city

CITY_MEANS_VIEW = "mean_temp_by_city_and_day"
CITY_DAY_HOUR_VIEW = "mean_temp_by_city_day_and_hour"


def city_daily_series(readings: DataFrame, town: str) -> DataFrame:
    """Mean °C by date for one town (towns sharing the name are one series)."""
    return filter_city(daily_means(readings), town).select("date", "temp_C")


def city_day_series(readings: DataFrame, town: str) -> DataFrame:
    """Mean °C by day of month for one town, over all its readings of that day number."""
    kept = filter_city(readings, town).where(F.col("created_at").isNotNull())
    return kept.groupBy(F.dayofmonth("created_at").alias("day")).agg(
        exact_mean("temp_C", SCALE["temp_C"]).alias("temp_C")
    )


def city_hour_series(wide: DataFrame, town: str) -> DataFrame:
    """Mean °C by (day of month, hour) for one town: one hourly series per day."""
    return filter_city(city_day_hour_means(wide), town).select("day", "hour", "temp_C")


def map_points(wide: DataFrame) -> DataFrame:
    """One map point per (town, day, hour) group with a label for the marker.

    The label is the upper-cased town, then ``Temp (C): `` and
    ``Humidity: `` with one decimal each, rounded half away from zero from
    the exact group sums.  It is NULL when the town or a value is missing.
    """
    sums = means_from_sums(city_day_hour_sums(wide), keep_sums=True)
    label = F.concat(
        F.upper("city"),
        F.lit("\nTemp (C): "),
        one_decimal_text(F.col("temp_C__sum"), F.col("temp_C__n"), SCALE["temp_C"]),
        F.lit("\nHumidity: "),
        # humidity sums are whole percents; in tenths they carry one decimal
        one_decimal_text(F.col("humidity__sum") * F.lit(10), F.col("humidity__n"), 1),
    )
    return sums.select("city", "day", "hour", "lat", "lon", "temp_C", "humidity", label.alias("label"))


def register_views(spark: SparkSession, readings: DataFrame, wide: DataFrame) -> None:
    """Registers the per-town means and the per-town, day and hour means as session views."""
    city_means(readings).createOrReplaceTempView(CITY_MEANS_VIEW)
    city_day_hour_means(wide).createOrReplaceTempView(CITY_DAY_HOUR_VIEW)


def city_day_hour_by_sql(spark: SparkSession) -> DataFrame:
    """Selects everything from the registered per-town, day and hour view."""
    return spark.sql(f"SELECT * FROM {CITY_DAY_HOUR_VIEW}")


def bootstrap_band(
    hourly: DataFrame, resamples: int = 1000, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """95% band of the mean °C per town and hour by resampling the daily values.

    A town's rows hold one hourly mean per hour and date, so a group grows
    with the number of dates, not with the number of readings.  Each town is
    resampled in pandas inside a Spark task (``applyInPandas``), all its
    hours at once; every (town, hour) has its own seed derived from
    ``seed``, the town and the hour, so the band repeats from run to run.
    """
    lo_q, hi_q = (1 - level) / 2 * 100, (1 + level) / 2 * 100

    def band(city: str, hour: int, values: np.ndarray) -> tuple:
        n = len(values)
        if n == 0:
            return city, hour, 0, None, None, None
        rng = np.random.default_rng([seed, hour, *city.encode("utf-8")])
        values = np.sort(values)  # rows arrive in any order
        means = values[rng.integers(0, n, size=(resamples, n))].mean(axis=1)
        low, high = np.percentile(means, [lo_q, hi_q])
        return city, hour, n, float(values.mean()), float(low), float(high)

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        city = pdf["city"].iloc[0]
        rows = [
            band(city, int(hour), part["temp_C"].dropna().to_numpy(dtype="float64"))
            for hour, part in pdf.groupby("hour", sort=True)
        ]
        return pd.DataFrame(rows, columns=["city", "hour", "n", "temp_C", "band_low", "band_high"])

    schema = "city string, hour int, n bigint, temp_C double, band_low double, band_high double"
    towns = hourly.where(F.col("city").isNotNull()).select("city", "hour", "temp_C")
    return towns.groupBy("city").applyInPandas(resample, schema)
