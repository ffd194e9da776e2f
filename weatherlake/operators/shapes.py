"""Row shapes: typed raw documents and the standard, wide and serving shapes.

Every step here is a narrow transform (projection, expression or broadcast
lookup), so the whole cleaning chain runs inside the scan's stages with no
shuffle.  Each shape is built as the two lookups and one projection, which
keeps the plan small to analyse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.clock import date_part_columns, parse_clock
from weatherlake.functions.ids import extract_id
from weatherlake.functions.temperature import to_celsius, to_fahrenheit
from weatherlake.operators.lookups import join_dimensions
from weatherlake.schemas import KELVIN_FIELDS, RAW_COLUMNS, SERVING_COLUMNS, STANDARD_COLUMNS, WIDE_COLUMNS


def typed_documents(stored_docs: DataFrame) -> DataFrame:
    """Stored documents with ``created_at`` parsed from its text (NULL when unparsable).

    Returns the raw columns ``_id, created_at, city_id, lat, lon, country,
    temp, max_temp, min_temp, feels_like, humidity``; ``city_name`` is left out.
    """
    cols = [parse_clock("created_at").alias(c) if c == "created_at" else F.col(c) for c in RAW_COLUMNS]
    return stored_docs.select(*cols)


def project_raw(raw: DataFrame) -> DataFrame:
    """Replaces ``_id`` with the extracted ``id``, moved to the front."""
    rest = [c for c in RAW_COLUMNS if c != "_id"]
    return raw.select(extract_id("_id").alias("id"), *rest)


def standard_shape(
    raw: DataFrame, cities: DataFrame, countries: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The 15-column standard shape from typed raw documents.

    Adds ``id`` (bare object id), ``city`` (town name), ``temp_F``,
    ``temp_C`` and ``hour``; ``country`` becomes the country name.  Columns
    named in ``extra`` are kept after the standard ones.
    """
    derived = {
        "country": F.col("__country_name"),
        "id": extract_id("_id"),
        "city": F.col("city"),
        "temp_F": to_fahrenheit("temp"),
        "temp_C": to_celsius("temp"),
        "hour": F.hour("created_at"),
    }
    joined = join_dimensions(raw, cities, countries)
    cols = [derived[c].alias(c) if c in derived else raw[c] for c in STANDARD_COLUMNS]
    return joined.select(*cols, *[raw[c] for c in extra])


def wide_shape(raw: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """The 20-column wide shape: every temperature in °F and °C, calendar parts and a row index.

    ``index`` is unique and never NULL; it depends on partitioning, so only
    uniqueness is promised.
    """
    derived = {
        "index": F.monotonically_increasing_id(),
        "id": extract_id("_id"),
        "country": F.col("__country_name"),
        "city": F.col("city"),
        **date_part_columns("created_at"),
    }
    for c in KELVIN_FIELDS:
        derived[f"{c}_F"] = to_fahrenheit(c)
        derived[f"{c}_C"] = to_celsius(c)
    joined = join_dimensions(raw, cities, countries)
    return joined.select(*[derived[c].alias(c) if c in derived else raw[c] for c in WIDE_COLUMNS])


def serving_shape(standard: DataFrame) -> DataFrame:
    """The nine columns the dashboard serves, in order."""
    return standard.select(*SERVING_COLUMNS)


def with_row_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Adds a unique, never-NULL BIGINT per row without a shuffle.

    Values depend on partitioning (partition number in the high bits), so
    only uniqueness is promised.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
