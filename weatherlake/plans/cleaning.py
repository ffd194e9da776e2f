"""Cleaning and refresh pipelines: landing export to cleansed and trusted datasets.

``clean_landing`` reads only the newest landing export (exports are
cumulative), types it, enriches it and writes one date of the cleansed
layer.  Cleaning is a chain of narrow transforms with broadcast lookups, so
it runs without a shuffle.  ``refresh_reports`` exports the document
collection first, then cleans that export, so every stored document is
covered, and writes the serving rows and the hourly means report.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame

from weatherlake.operators import aggregates
from weatherlake.operators.shapes import serving_shape, standard_shape, wide_shape
from weatherlake.schemas import RAW_COLUMNS
from weatherlake.sources import lake
from weatherlake.sources.landing import export_landing, newest_lines, read_landing_lines, scan_lines

log = logging.getLogger(__name__)

SHAPES = {"standard": standard_shape, "wide": wide_shape}


def cleaned(lines: DataFrame, cities: DataFrame, countries: DataFrame, shape: str = "standard"):
    """The documents of landing lines in the standard or wide shape, and the scan's observation."""
    docs, observation = scan_lines(lines)
    return SHAPES[shape](docs.select(*RAW_COLUMNS), cities, countries), observation


def clean_landing(
    lines: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    root: str,
    run_date: dt.date | str,
    shape: str = "standard",
    newest: bool = True,
) -> str:
    """Cleans the newest export (or with ``newest=False`` all ``lines``) into ``<root>/cleansed/snapshot_date=<run_date>``; returns the path."""
    frame, observation = cleaned(newest_lines(lines) if newest else lines, cities, countries, shape)
    path = lake.write_layer(frame, root, "cleansed", run_date)
    metrics = observation.get
    log.info("cleaned %s: %s unreadable of %s lines", path, metrics.get("unreadable_lines"), metrics.get("lines"))
    return path


def refresh_reports(
    docs: DataFrame, cities: DataFrame, countries: DataFrame, root: str, run_date: dt.date | str
) -> dict[str, str]:
    """Exports the collection, cleans that export and writes the served data.

    Writes ``landing`` (the export), ``cleansed`` (standard shape), the
    serving rows at ``<root>/serving/snapshot_date=<d>`` and the hourly means
    report at ``<root>/trusted/snapshot_date=<d>``; returns those paths.
    """
    spark = docs.sparkSession
    export_landing(docs, root, run_date)
    lines = read_landing_lines(spark, root, run_date)
    cleansed = clean_landing(lines, cities, countries, root, run_date, newest=False)
    standard = spark.read.parquet(cleansed)
    serving = lake.dated_path(root, "serving", run_date)
    serving_shape(standard).write.mode("overwrite").parquet(serving)
    report = aggregates.hourly_means(aggregates.with_date(standard))
    trusted = lake.write_layer(report, root, "trusted", run_date)
    return {"cleansed": cleansed, "serving": serving, "trusted": trusted}
