"""The hourly report kept up to date from export to export.

Exports are cumulative, so most documents come again and again.  Each version of a document (its
JSON text) is cleaned when it first appears and kept with its converted values.  Later exports look
these values up, so an export is read once and only its new versions are cleaned.

Tables below ``<root>/refresh/``, one folder per export date: ``copies`` (how often the export holds
each version, with its values), ``versions`` (the cleaned versions first seen in that export) and
``sums``, from which the report's means follow.  The sums are written last, so an export that was
cut short is simply applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.functions.clock import calendar_date
from weatherlake.functions.stats import mean_from_sums
from weatherlake.functions.temperature import to_celsius, to_fahrenheit
from weatherlake.operators.aggregates import MEASURES, SCALE
from weatherlake.operators.lookups import add_city
from weatherlake.sources import lake, landing

GROUP = ["date", "hour", "city_id"]
VALUES = [f"{m}__units" for m in MEASURES]
READING = [*GROUP, *VALUES]
SUMS = ["readings", *(f"{m}__{part}" for m in MEASURES for part in ("sum", "n"))]


def _table(root: str, name: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/refresh/{name}/snapshot_date={day.isoformat()}"


def applied_before(spark: SparkSession, root: str, day: dt.date) -> list[dt.date]:
    """The exports before ``day`` that are part of the stored sums."""
    days = lake.snapshot_dates(spark, root, "refresh/sums")
    return [d for d in days if d < day and lake.exists(spark, f"{_table(root, 'sums', d)}/_SUCCESS")]


def _with_readings(found: DataFrame) -> DataFrame:
    """Each version's place in the report and its measures in whole units of their last decimal.

    They come from ``held`` where an earlier export had the version; only the others (``new``) are cleaned.
    """
    unseen = found.withColumn("__doc", F.when(F.col("held").isNull(), F.col("__doc")))
    typed = landing.typed_documents(unseen, keep=("version", "copies", "held"), only_objects=False)
    measures = {"temp_F": to_fahrenheit("temp"), "temp_C": to_celsius("temp"), "humidity": F.col("humidity")}
    units = [F.round(measures[m] * 10 ** SCALE[m]).try_cast("bigint").alias(v) for m, v in zip(MEASURES, VALUES)]
    cleaned = F.struct(calendar_date("created_at").alias("date"), F.hour("created_at").alias("hour"), "city_id", *units)
    reading = F.coalesce("held", cleaned).alias("reading")
    return typed.select("version", "copies", F.col("held").isNull().alias("new"), reading).select("version", "copies", "new", "reading.*")


def apply_export(lines: DataFrame, cities: DataFrame, root: str, day: dt.date) -> str:
    """Brings the report from the last export before ``day`` to the one of ``day``; returns its path.

    ``lines`` are the lines of that export.  The report equals one built from this export alone.
    Applying an export again replaces what it wrote and changes nothing.
    """
    spark = lines.sparkSession
    earlier = applied_before(spark, root, day)
    read = lambda name, days: spark.read.parquet(*(_table(root, name, d) for d in days))

    found = landing.document_versions(lines).groupBy("version").agg(F.count("*").alias("copies"), F.first("__doc").alias("__doc"))
    if earlier:
        found = found.join(read("versions", earlier).select("version", F.struct(*READING).alias("held")), "version", "left")
    else:
        found = found.withColumn("held", F.lit(None))
    _with_readings(found).write.mode("overwrite").parquet(_table(root, "copies", day))
    copies = read("copies", [day])
    copies.where("new").select("version", *READING).write.mode("overwrite").parquet(_table(root, "versions", day))

    parts = [F.sum("copies").alias("readings")]
    for measure, value in zip(MEASURES, VALUES):
        parts += [
            F.sum(F.col(value) * F.col("copies")).alias(f"{measure}__sum"),
            F.sum(F.when(F.col(value).isNotNull(), F.col("copies"))).alias(f"{measure}__n"),
        ]
    sums = copies.where("date IS NOT NULL AND city_id IS NOT NULL").groupBy(*GROUP).agg(*parts)
    sums.write.mode("overwrite").parquet(_table(root, "sums", day))
    return lake.write_layer(report_from_sums(read("sums", [day]), cities), root, "trusted", day)


def report_from_sums(sums: DataFrame, cities: DataFrame) -> DataFrame:
    """The hourly means report; towns that share a name share a group, unknown ones are left out."""
    named = add_city(sums, cities).where("city IS NOT NULL").groupBy("hour", "date", "city").agg(*(F.sum(c).alias(c) for c in SUMS))
    means = [mean_from_sums(F.col(f"{m}__sum"), F.coalesce(f"{m}__n", F.lit(0)), SCALE[m]).alias(m) for m in MEASURES]
    return named.select("hour", "date", "city", *means)
