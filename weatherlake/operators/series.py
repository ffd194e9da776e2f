"""Hourly series without short holes, and sums over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.functions.stats import exact_mean

EPOCH = "1970-01-01"


def complete_hours(hourly: DataFrame, most_missing: int = 6) -> DataFrame:
    """Hourly °C per town with holes of up to ``most_missing`` hours filled on a straight line.

    Rows that ``hourly`` has stay as they are; filled ones say so.  Longer holes stay open, and
    nothing is added before a town's first hour or after its last.
    """
    number = F.datediff("date", F.lit(EPOCH).cast("date")).cast("long") * 24 + F.col("hour")
    known = hourly.where("temp_C IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL").select("city", number.alias("at"), "temp_C")
    by_town = Window.partitionBy("city").orderBy("at")  # one row per town and hour
    steps = known.select("city", "at", "temp_C", F.lead("at").over(by_town).alias("next"), F.lead("temp_C").over(by_town).alias("next_C"))
    missing = F.col("next") - F.col("at") - 1
    hours = F.when(missing.between(1, most_missing), F.sequence(F.col("at"), F.col("next") - 1)).otherwise(F.array("at"))
    rows = steps.withColumn("hour_number", F.explode(hours))
    share = (F.col("hour_number") - F.col("at")) / (F.col("next") - F.col("at"))
    line = F.col("temp_C") + (F.col("next_C") - F.col("temp_C")) * share
    between = F.greatest(F.least("temp_C", "next_C"), F.least(F.greatest("temp_C", "next_C"), line))
    filled = F.col("hour_number") != F.col("at")
    return rows.select(
        "city",
        F.date_add(F.lit(EPOCH).cast("date"), F.floor(F.col("hour_number") / 24).cast("int")).alias("date"),
        F.pmod("hour_number", F.lit(24)).cast("int").alias("hour"),
        F.when(filled, between).otherwise(F.col("temp_C")).alias("temp_C"),
        filled.alias("filled"),
    )


def time_weighted_days(readings: DataFrame, longest_gap: int = 6) -> DataFrame:
    """Mean °C per date and town over the time of the day, not over its readings.

    Between two readings the temperature is taken to change evenly; gaps of more than
    ``longest_gap`` hours don't count.  An hour that was polled ten times as often therefore weighs
    no more than any other.  ``hours`` tells how much of the day is covered; where that is nothing,
    the mean is that of the readings.
    """
    at = F.hour("created_at") * 3600 + F.minute("created_at") * 60 + F.second("created_at").cast("int")
    known = readings.where("city IS NOT NULL AND date IS NOT NULL AND temp_C IS NOT NULL")
    # One row per second at most, however many readings there are, before a day is put in order.
    points = known.groupBy("date", "city", at.alias("at")).agg(exact_mean("temp_C", 2).alias("temp_C"))
    by_time = Window.partitionBy("date", "city").orderBy("at")
    steps = points.select(
        "date", "city", "temp_C", (F.lead("at").over(by_time) - F.col("at")).alias("gap"), F.lead("temp_C").over(by_time).alias("next_C")
    )
    gap = F.when(F.col("gap") <= longest_gap * 3600, F.col("gap"))
    weighted = F.sum((F.col("temp_C") + F.col("next_C")) / 2 * gap) / F.sum(gap)
    return steps.groupBy("date", "city").agg(
        F.coalesce(weighted, F.avg("temp_C")).alias("temp_C"), (F.coalesce(F.sum(gap), F.lit(0)) / 3600).alias("hours")
    )


def heating_degree_days(hours: DataFrame, base_C: float = 18) -> DataFrame:
    """Per month and town how far and how long it was colder than ``base_C``, in degrees times days.

    ``hours`` has one row per town and hour, so each hour weighs the same; ``hours`` in the result
    tells how much of the month is covered.
    """
    need = F.greatest(F.lit(float(base_C)) - F.col("temp_C"), F.lit(0.0))
    found = hours.groupBy(F.trunc("date", "month").alias("month"), "city").agg(
        F.count("*").alias("hours"), (F.sum(need) / 24).alias("degree_days")
    )
    return found.select("month", "city", "hours", "degree_days")
