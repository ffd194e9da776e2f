"""Readings that look like sensor errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.clock import calendar_date, parse_clock


def faulty_readings(docs: DataFrame, kelvin: float = 10, spreads: float = 6, least_readings: int = 10) -> DataFrame:
    """Compares each temperature with the town's usual one of that date; every document stays.

    ``usual_temp`` is the median of the town's date and ``spread`` the median distance from it.
    A reading is ``faulty`` if it lies more than ``kelvin`` and more than ``spreads`` times the
    spread away.  Spells of cold or heat move the median along, so they aren't flagged.

    Temperatures are counted in hundredths first, which keeps comparisons exact and makes the
    medians cheap: a town and date hold few different values, however many readings.
    """
    usable = F.col("temp").isNotNull() & ~F.isnan("temp") & F.col("city_id").isNotNull()
    day = calendar_date(parse_clock("created_at"))
    rows = docs.select("_id", "temp", "city_id", day.alias("day"), F.when(usable, F.round(F.col("temp") * 100).try_cast("bigint")).alias("units"))
    group = ["city_id", "day"]
    counted = rows.where("units IS NOT NULL AND day IS NOT NULL").groupBy(*group, "units").agg(F.count("*").alias("n"))
    usual = counted.groupBy(*group).agg(F.percentile("units", 0.5, F.col("n")).alias("usual"), F.sum("n").alias("readings"))
    usual = usual.where(F.col("readings") >= least_readings).drop("readings")
    distance = F.abs(F.col("units") - F.col("usual"))
    spread = counted.join(usual, group).groupBy(*group, "usual").agg(F.percentile(distance, 0.5, F.col("n")).alias("spread"))
    # Where this reading has no usable temperature, its group's figures don't concern it.
    of_reading = lambda value: F.when(F.col("units").isNotNull(), value)
    far = (distance > kelvin * 100) & (distance > F.col("spread") * spreads)
    return rows.join(spread, group, "left").select(
        "_id",
        "temp",
        of_reading(F.col("usual") / 100).alias("usual_temp"),
        of_reading(F.col("spread") / 100).alias("spread"),
        of_reading(far).alias("faulty"),
    )
