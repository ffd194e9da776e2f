"""Dimension lookups: town names and country names.

Both are many-to-one left joins from the observation side, which is large,
to a dimension.  Spark sends the dimension to every task while its size is
below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides above.  No observation row is ever dropped or
repeated: dimension keys are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def town_dimension(cities: DataFrame) -> DataFrame:
    """``(__city_key, city)``: the town name per town id, ready to join."""
    return cities.select(F.col("city_id").alias("__city_key"), F.col("city_name").alias("city"))


def country_dimension(countries: DataFrame) -> DataFrame:
    """``(__country_key, __country_name)``: the country name per two-letter code, ready to join."""
    return countries.select(
        F.col("country_code").alias("__country_key"), F.col("country_name").alias("__country_name")
    )


def join_dimensions(df: DataFrame, cities: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Adds ``city`` (from ``city_id``) and ``__country_name`` (from the exact ``country`` code).

    With ``countries=None`` the country lookup is skipped and ``__country_name``
    is NULL: Spark keeps an unused left join, so callers that never read the
    country name save one lookup per row.
    """
    towns = town_dimension(cities)
    joined = df.join(towns, df["city_id"] == towns["__city_key"], "left")
    if countries is None:
        return joined.withColumn("__country_name", F.lit(None).cast("string"))
    names = country_dimension(countries)
    return joined.join(names, joined["country"] == names["__country_key"], "left")


def add_city(df: DataFrame, cities: DataFrame, key: str = "city_id", out: str = "city") -> DataFrame:
    """Adds ``out`` = the town name for ``key``; unknown or NULL ids give NULL."""
    towns = town_dimension(cities).withColumnRenamed("city", out)
    return df.join(towns, df[key] == towns["__city_key"], "left").drop("__city_key")


def add_country(df: DataFrame, countries: DataFrame, code: str, out: str) -> DataFrame:
    """Adds ``out`` = the country name for ``code`` matched exactly, keeping the code column.

    A lower-case or padded code, an unknown code and NULL all give NULL,
    and the row is kept.
    """
    names = country_dimension(countries)
    joined = df.join(names, df[code] == names["__country_key"], "left")
    return joined.withColumnRenamed("__country_name", out).drop("__country_key")
