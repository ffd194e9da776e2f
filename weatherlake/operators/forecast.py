"""Temperature forecast from the hourly means of earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days after which a day's weight in a town's level has halved.
HALF_LIFE = 2.0


def temperature_forecast(hourly: DataFrame, day: dt.date) -> DataFrame:
    """Mean °C per town and hour of ``day``, from the hourly means before it.

    A forecast is the town's recent level plus the daily curve that all towns share.  The level is
    the mean distance from that curve, in which recent days weigh most.  The tables hold hourly
    means, not readings, so they stay small.
    """
    known = hourly.where((F.col("date") < F.lit(day)) & F.col("temp_C").isNotNull()).select("date", "hour", "city", "temp_C")
    towns = known.groupBy("city").agg(F.avg("temp_C").alias("mean"), F.max("date").alias("last"))
    placed = known.join(towns, "city")
    curve = placed.groupBy("hour").agg(F.avg(F.col("temp_C") - F.col("mean")).alias("shape"))
    # Counted from the town's own last day, so a town that fell silent long ago keeps its weights.
    weight = F.pow(F.lit(0.5), F.datediff("last", "date") / HALF_LIFE)
    level = F.sum(weight * (F.col("temp_C") - F.col("shape"))) / F.sum(weight)
    levels = placed.join(curve, "hour").groupBy("city").agg(level.alias("level"))
    hours = levels.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.join(curve, "hour", "left").select(
        F.lit(day).alias("date"), "city", "hour", (F.col("level") + F.coalesce("shape", F.lit(0.0))).alias("temp_C")
    )


def forecast_error(forecast: DataFrame, hourly: DataFrame) -> float | None:
    """Mean absolute error in °C against the hourly means; None if no town and hour is in both."""
    seen = hourly.select("date", "city", "hour", F.col("temp_C").alias("seen"))
    return forecast.join(seen, ["date", "city", "hour"]).agg(F.avg(F.abs(F.col("temp_C") - F.col("seen")))).first()[0]
