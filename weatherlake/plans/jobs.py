"""Ready-to-run jobs over a data folder.

Every function here takes a Spark session and the folder that holds the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs
that write (lake layers, topics, document tables, streams) keep their
output under a fresh folder inside the session's ``spark.checkpoint.dir``,
which on a cluster is the shared folder every executor can reach.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.functions import clock, ids, temperature
from weatherlake.operators import aggregates, collection, forecast, names, percentiles, places, quality, replies, selections, series, shapes
from weatherlake.operators.lookups import add_city, add_country
from weatherlake.plans import readings as rd
from weatherlake.plans import reports
from weatherlake.schemas import KELVIN_FIELDS, STANDARD_COLUMNS
from weatherlake.sources.tables import document_scan as scan_documents
from weatherlake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Defaults of the parameterised jobs.
REPORT_HOUR = 14
RUN_DATE = date(2024, 3, 29)


def _docs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "stored_docs"),
        read_table(spark, folder, "cities"),
        read_table(spark, folder, "countries"),
    )


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    # Only aggregates use these readings, and none of them reads the country name.
    docs, cities, _ = _docs(spark, folder)
    return rd.report_readings(docs, cities)


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.hourly_means(_readings(spark, folder))


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    docs, cities, _ = _docs(spark, folder)
    return rd.report_wide(docs, cities)


def default_town(spark: SparkSession, folder: str) -> str:
    """The upper-cased name of the first town of the town dimension."""
    return read_table(spark, folder, "cities").select("city_name").first()[0].upper()


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the cluster's shared
    folder; jobs never fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/weatherlake/{job}/{uuid.uuid4().hex}"


# --- lookups, shapes and scalar functions over the document collection ---


def city_lookup(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs").select("_id", "city_id")
    return add_city(docs, read_table(spark, folder, "cities")).select("_id", "city_id", "city")


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs").select("_id", F.col("country").alias("code"))
    return add_country(docs, read_table(spark, folder, "countries"), "code", "country").select(
        "_id", "code", "country"
    )


def extract_id(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs")
    return docs.select("_id", ids.extract_id("_id").alias("id"))


def to_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs")
    return docs.select("_id", *[temperature.to_fahrenheit(c).alias(f"{c}_F") for c in KELVIN_FIELDS])


def to_celsius(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs")
    return docs.select("_id", *[temperature.to_celsius(c).alias(f"{c}_C") for c in KELVIN_FIELDS])


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs")
    typed = docs.select("_id", clock.parse_clock("created_at").alias("created_at"))
    return clock.with_date_parts(typed)


def calendar_date(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs")
    return docs.select("_id", clock.calendar_date(clock.parse_clock("created_at")).alias("date"))


def project_raw(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.project_raw(shapes.typed_documents(read_table(spark, folder, "stored_docs")))


def project_wide(spark: SparkSession, folder: str) -> DataFrame:
    return rd.wide_documents(*_docs(spark, folder))


def project_serving(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.serving_shape(rd.standard_documents(*_docs(spark, folder)))


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs").select("_id")
    return shapes.with_row_index(docs)


def document_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_documents(spark, table_path(folder, "stored_docs"))


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return selections.preview(read_table(spark, folder, "stored_docs"), n)


# --- reports over the standard readings ---


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly(spark, folder)


def daily_means(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.daily_means(_readings(spark, folder))


def city_means(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.city_means(_readings(spark, folder))


def city_day_hour_means(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.city_day_hour_means(_wide(spark, folder))


def hour_of_day_means(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.hour_of_day_means(_readings(spark, folder))


def current_hour_means(spark: SparkSession, folder: str, hour: int = REPORT_HOUR) -> DataFrame:
    return selections.rows_at_hour(aggregates.hour_of_day_means(_readings(spark, folder)), hour)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.hourly_profile(_hourly(spark, folder))


def hourly_profile_band(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.hourly_profile_band(_hourly(spark, folder))


def bootstrap_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bootstrap_band(_hourly(spark, folder))


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.freshness(_readings(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    # The lookups neither add nor drop rows, so the documents alone tell the size.
    return aggregates.table_shape(read_table(spark, folder, "stored_docs"), len(STANDARD_COLUMNS))


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_cities(_readings(spark, folder))


def filter_city(spark: SparkSession, folder: str, town: str | None = None) -> DataFrame:
    town = town if town is not None else default_town(spark, folder)
    return selections.filter_city(rd.standard_documents(*_docs(spark, folder)), town)


def latest_day(spark: SparkSession, folder: str) -> DataFrame:
    return selections.latest_day(_hourly(spark, folder))


def latest_hour(spark: SparkSession, folder: str) -> DataFrame:
    return selections.latest_hour(_hourly(spark, folder))


def latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return selections.latest_conditions(_hourly(spark, folder))


def sorted_report(spark: SparkSession, folder: str) -> DataFrame:
    return selections.sorted_report(_hourly(spark, folder))


def weather_table(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    return selections.weather_table(_hourly(spark, folder), n)


def last_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return selections.last_rows(rd.standard_documents(*_docs(spark, folder)), n)


def city_daily_series(spark: SparkSession, folder: str, town: str | None = None) -> DataFrame:
    town = town if town is not None else default_town(spark, folder)
    return reports.city_daily_series(_readings(spark, folder), town)


def city_day_series(spark: SparkSession, folder: str, town: str | None = None) -> DataFrame:
    town = town if town is not None else default_town(spark, folder)
    return reports.city_day_series(_readings(spark, folder), town)


def city_hour_series(spark: SparkSession, folder: str, town: str | None = None) -> DataFrame:
    town = town if town is not None else default_town(spark, folder)
    return reports.city_hour_series(_wide(spark, folder), town)


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.map_points(_wide(spark, folder))


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder)
    reports.register_views(spark, rd.standard_readings(*docs), rd.wide_documents(*docs))
    return reports.city_day_hour_by_sql(spark)


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.daily_extremes(_readings(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    docs, cities, _ = _docs(spark, folder)
    return collection.reading_gaps(docs, cities)


def faulty_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.faulty_readings(read_table(spark, folder, "stored_docs"))


def nearest_town(spark: SparkSession, folder: str, within_km: float = 50) -> DataFrame:
    return places.nearest_town(read_table(spark, folder, "stored_docs"), read_table(spark, folder, "cities"), within_km)


def complete_hours(spark: SparkSession, folder: str) -> DataFrame:
    return series.complete_hours(_hourly(spark, folder))


def time_weighted_days(spark: SparkSession, folder: str) -> DataFrame:
    return series.time_weighted_days(_readings(spark, folder))


def names_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean °C per date and town id, under the name that the town had on that date."""
    docs = read_table(spark, folder, "stored_docs")
    daily = names.daily_means_by_id(docs)
    return names.add_name_at(daily, names.name_periods(docs)).select("date", "city_id", "city", "readings", "temp_C")


def heating_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    return series.heating_degree_days(complete_hours(spark, folder))


def temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles per month and town, read from a stored table of daily summaries."""
    docs, cities, _ = _docs(spark, folder)
    work = work_folder(spark, "temperature_percentiles")
    percentiles.daily_summaries(docs).write.parquet(f"{work}/summaries")
    monthly = percentiles.period_percentiles(spark.read.parquet(f"{work}/summaries"), F.trunc("date", "month"), "month")
    return add_city(monthly, cities).where("city IS NOT NULL").select("month", "city_id", "city", "readings", "p05", "p50", "p95")


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return replies.daily_weather(read_table(spark, folder, "api_responses"), read_table(spark, folder, "cities"))


def temperature_forecast(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Forecast for ``day``, by default the latest date with readings, so that its error can be logged."""
    stored = f"{work_folder(spark, 'temperature_forecast')}/hourly"
    _hourly(spark, folder).write.parquet(stored)  # read three times below
    hourly = spark.read.parquet(stored)
    latest = hourly.agg(F.max("date")).first()[0]
    found = forecast.temperature_forecast(hourly, day or latest or RUN_DATE)
    if latest and day in (None, latest):
        log.info("mean absolute error of the forecast for %s: %s °C", latest, forecast.forecast_error(found, hourly))
    return found
