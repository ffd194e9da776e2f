"""Row selections: one town, the latest rows, top-k and display orders.

"Latest" selections compare against a one-row global aggregate that is
joined back as a broadcast semi-join; the broadcast side is exactly one row
by construction.  Top-k selections use ``orderBy().limit()``, which Spark
runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.operators.aggregates import MEASURES


def filter_city(df: DataFrame, town: str, column: str = "city") -> DataFrame:
    """Rows whose town equals ``town`` when both are lower-cased; NULL never matches."""
    return df.where(F.lower(F.col(column)) == F.lower(F.lit(town)))


def rows_at_hour(df: DataFrame, hour: int) -> DataFrame:
    """Rows for one hour of the day, with ``hour`` dropped."""
    return df.where(F.col("hour") == F.lit(hour)).drop("hour")


def latest_day(hourly: DataFrame) -> DataFrame:
    """Hourly means of the most recent date over all towns."""
    newest = hourly.agg(F.max("date").alias("date"))
    return hourly.join(F.broadcast(newest), "date", "left_semi").select(*hourly.columns)


def latest_hour(hourly: DataFrame, global_hour: bool = False) -> DataFrame:
    """Hourly means of the latest hour of the most recent date.

    ``global_hour=True`` takes the greatest hour over all dates instead,
    which is empty whenever an earlier date reached a later hour.
    """
    if global_hour:
        newest = hourly.agg(F.max("date").alias("date"), F.max("hour").alias("hour"))
    else:
        newest = hourly.agg(F.max(F.struct("date", "hour")).alias("m")).select("m.date", "m.hour")
    return hourly.join(F.broadcast(newest), ["date", "hour"], "left_semi").select(*hourly.columns)


def latest_conditions(hourly: DataFrame) -> DataFrame:
    """Each town's most recent hourly means, one row per town.

    A max over a (date, hour, values) struct per town: a partial aggregate,
    so a busy town never gathers in one task.
    """
    latest = hourly.groupBy("city").agg(
        F.max(F.struct("date", "hour", *MEASURES)).alias("m")
    )
    return latest.select("city", "m.date", "m.hour", *[f"m.{c}" for c in MEASURES])


def sorted_report(hourly: DataFrame) -> DataFrame:
    """Hourly means sorted for display by date, hour and town."""
    return hourly.orderBy("date", "hour", "city")


def weather_table(hourly: DataFrame, n: int = 7, per_city: bool = False) -> DataFrame:
    """The last ``n`` hourly-means rows by (date, hour, town), in ascending order, without date and hour.

    ``per_city=True`` instead keeps each town's own latest row, newest
    towns first, so a partly filled hour cannot repeat or drop a town.
    """
    if per_city:
        latest = latest_conditions(hourly)
        last = latest.orderBy(F.desc("date"), F.desc("hour"), F.desc("city")).limit(n)
    else:
        last = hourly.orderBy(F.desc("date"), F.desc("hour"), F.desc("city")).limit(n)
    return last.orderBy("date", "hour", "city").select("city", *MEASURES)


def last_rows(standard: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent readings by ``created_at`` then ``id``, newest first; NULLs last."""
    return standard.orderBy(
        F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last()
    ).limit(n)


def preview(df: DataFrame, n: int = 20, key: str = "_id") -> DataFrame:
    """The ``n`` rows with the smallest unique ``key``, in ascending order, so the preview repeats."""
    return df.orderBy(key).limit(n)
