"""Upkeep of the document collection: readings stored more than once, and hours without readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.functions.clock import parse_clock
from weatherlake.operators.lookups import add_city
from weatherlake.schemas import STORED_DOC_SCHEMA

READING_COLUMNS = STORED_DOC_SCHEMA.fieldNames()[1:]


def distinct_readings(docs: DataFrame) -> DataFrame:
    """One document per reading, under the first of its ids, with the number of ``copies``.

    Documents hold the same reading if every column but ``_id`` is equal; NULL equals NULL.
    """
    kept = docs.groupBy(*READING_COLUMNS).agg(F.min("_id").alias("_id"), F.count("*").alias("copies"))
    return kept.select("_id", *READING_COLUMNS, "copies")


def removed_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Ids that ``distinct_readings`` left out, each with the id ``kept_id`` that stands for it."""
    repeated = kept.where("copies > 1").withColumnRenamed("_id", "kept_id").alias("k")
    same = reduce(lambda a, b: a & b, (F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in READING_COLUMNS))
    return docs.alias("d").join(repeated, same).where("d._id != k.kept_id").select("d._id", "k.kept_id")


def reading_gaps(docs: DataFrame, cities: DataFrame) -> DataFrame:
    """Runs of whole clock hours without a reading, per town, up to the latest hour of any town."""
    at = parse_clock("created_at")
    number = F.datediff(at, F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)
    hours = docs.select("city_id", number.alias("hour")).where("city_id IS NOT NULL AND hour IS NOT NULL").distinct()
    latest = hours.agg(F.max("hour")).scalar()
    following = F.lead("hour").over(Window.partitionBy("city_id").orderBy("hour"))
    runs = hours.withColumn("next", following).withColumn("next", F.coalesce("next", latest + 1))
    start = lambda hour: F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    gaps = runs.where("next - hour > 1").select(
        "city_id",
        start(F.col("hour") + 1).alias("from_hour"),
        start(F.col("next") - 1).alias("to_hour"),
        (F.col("next") - F.col("hour") - 1).cast("bigint").alias("hours"),
    )
    return add_city(gaps, cities).select("city_id", "city", "from_hour", "to_hour", "hours")
