"""Town names that change: which name was valid when, and reports under the name of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.functions.clock import calendar_date, parse_clock
from weatherlake.functions.stats import exact_mean
from weatherlake.functions.temperature import to_celsius


def name_periods(docs: DataFrame) -> DataFrame:
    """The names under which each town's readings came: ``city_id``, ``city``, ``valid_from``, ``valid_to``.

    A date's name is the one that most of its readings carry (ties: the smaller), in capitals and
    without surrounding spaces, so a late or misspelt reading renames nothing.  A period ends
    before ``valid_to``, where the next name starts; the last one is open (NULL).
    """
    name = F.upper(F.trim("city_name"))
    date = calendar_date(parse_clock("created_at"))
    named = docs.select("city_id", date.alias("date"), name.alias("city")).where("city_id IS NOT NULL AND date IS NOT NULL AND city != ''")
    counts = named.groupBy("city_id", "date", "city").agg((-F.count("*")).alias("votes"))
    daily = counts.groupBy("city_id", "date").agg(F.min(F.struct("votes", "city"))["city"].alias("city"))
    by_date = Window.partitionBy("city_id").orderBy("date")  # one row per town and date
    changes = daily.withColumn("before", F.lag("city").over(by_date)).where("NOT city <=> before")
    return changes.select("city_id", "city", F.col("date").alias("valid_from"), F.lead("date").over(by_date).alias("valid_to"))


def daily_means_by_id(docs: DataFrame) -> DataFrame:
    """Readings and mean °C per date and town id, whatever the town was called."""
    date = calendar_date(parse_clock("created_at"))
    known = docs.select("city_id", date.alias("date"), to_celsius("temp").alias("temp_C")).where("city_id IS NOT NULL AND date IS NOT NULL")
    return known.groupBy("date", "city_id").agg(F.count("*").alias("readings"), exact_mean("temp_C", 2).alias("temp_C"))


def add_name_at(rows: DataFrame, periods: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``city``, the name that the town ``city_id`` had on ``date``; NULL if none was valid.

    Fails if two periods of a town overlap, because its rows would then come twice.
    """
    by_start = Window.partitionBy("city_id").orderBy("valid_from")
    following = F.lead("valid_from").over(by_start)
    apart = following.isNull() | F.coalesce(F.col("valid_to") <= following, F.lit(False))
    checked = periods.withColumn("apart", apart).where(
        F.assert_true("apart", F.concat(F.lit("periods overlap for town "), F.col("city_id").cast("string"))).isNull()
    )
    names = checked.select(F.col("city_id").alias("__town"), "city", F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"))
    valid = (F.col(date) >= F.col("__from")) & (F.col("__to").isNull() | (F.col(date) < F.col("__to")))
    return rows.join(names, (rows["city_id"] == names["__town"]) & valid, "left").drop("__town", "__from", "__to")
