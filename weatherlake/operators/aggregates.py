"""Report aggregates over readings.

Readings are observations in the standard shape plus ``date`` (the
calendar day of ``created_at``).  Every aggregate is a hash aggregate with
a map-side partial step, so a town holding a large share of all rows is
combined inside each task before the shuffle and never lands whole in one
task.  Grouping keys are a few hundred towns times hours and dates, so the
shuffled data is tiny next to the scan.

NULL keys: the hourly, daily and hour-of-day reports leave out readings
with no town or time; ``city_means``, ``city_day_hour_means`` and
``distinct_cities`` keep NULL as its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.functions.clock import calendar_date
from weatherlake.functions.stats import exact_mean, mean_from_sums, mean_half_even, scaled_sum
from weatherlake.functions.temperature import to_celsius

# The three measures of the dashboard reports.
MEASURES = ["temp_F", "temp_C", "humidity"]

# Decimal places each measure carries, which makes its mean exact.
SCALE = {
    "temp_F": 2,
    "temp_C": 2,
    "humidity": 0,
    "feels_like": 6,  # as stored, not converted
    "min_temp_F": 2,
    "max_temp_F": 2,
    "feels_like_F": 2,
    "min_temp_C": 2,
    "max_temp_C": 2,
    "feels_like_C": 2,
}


def with_date(standard: DataFrame) -> DataFrame:
    """Readings: the standard shape plus ``date``."""
    return standard.withColumn("date", calendar_date("created_at"))


def _means(columns: list[str]) -> list:
    return [exact_mean(c, SCALE[c]).alias(c) for c in columns]


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean °F, °C and humidity per date, hour and town (the dashboard's central table)."""
    kept = readings.where(F.col("city").isNotNull() & F.col("created_at").isNotNull())
    return kept.groupBy("date", "hour", "city").agg(*_means(MEASURES)).select(
        "hour", "date", "city", *MEASURES
    )


def daily_means(readings: DataFrame) -> DataFrame:
    """Mean °F, °C and humidity per date and town, over all readings of the day."""
    kept = readings.where(F.col("city").isNotNull() & F.col("created_at").isNotNull())
    return kept.groupBy("date", "city").agg(*_means(MEASURES)).select("date", "city", *MEASURES)


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Lowest and highest °C per date and town; NaN doesn't count."""
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    kept = readings.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    found = kept.groupBy("date", "city").agg(
        F.min(number("min_temp")).alias("least"), F.max(number("max_temp")).alias("most")
    )
    return found.select("date", "city", to_celsius("least").alias("min_temp_C"), to_celsius("most").alias("max_temp_C"))


def city_means(readings: DataFrame) -> DataFrame:
    """Mean humidity, °F, °C and kelvin feels-like per town; NULL town is its own group."""
    cols = ["humidity", "temp_F", "temp_C", "feels_like"]
    return readings.groupBy("city").agg(*_means(cols)).select("city", *cols)


CITY_DAY_HOUR_MEASURES = [
    "humidity",
    "min_temp_F",
    "temp_F",
    "max_temp_F",
    "feels_like_F",
    "min_temp_C",
    "temp_C",
    "max_temp_C",
    "feels_like_C",
]


def city_day_hour_sums(wide: DataFrame) -> DataFrame:
    """Per (city, day of month, hour): mean position, and exact sums and counts of each measure.

    ``day`` ignores the month.  NULL values of the keys form their own groups.
    """
    aggs = [F.avg("lat").alias("lat"), F.avg("lon").alias("lon")]
    for c in CITY_DAY_HOUR_MEASURES:
        aggs.append(scaled_sum(c, SCALE[c]).alias(f"{c}__sum"))
        aggs.append(F.count(c).alias(f"{c}__n"))
    return wide.groupBy("city", "day", "hour").agg(*aggs)


def means_from_sums(sums: DataFrame, keep_sums: bool = False) -> DataFrame:
    means = {
        c: mean_from_sums(F.col(f"{c}__sum"), F.col(f"{c}__n"), SCALE[c])
        for c in CITY_DAY_HOUR_MEASURES
    }
    out = sums.withColumns(means)
    cols = ["city", "day", "hour", "lat", "lon", *CITY_DAY_HOUR_MEASURES]
    if keep_sums:
        cols += [c for c in sums.columns if "__" in c]
    return out.select(*cols)


def city_day_hour_means(wide: DataFrame) -> DataFrame:
    """Mean position, humidity and all eight converted temperatures per town, day of month and hour."""
    return means_from_sums(city_day_hour_sums(wide))


def hour_of_day_means(readings: DataFrame) -> DataFrame:
    """Mean °F, °C and humidity per town and hour over all dates, rounded half to even to 2 places."""
    kept = readings.where(F.col("city").isNotNull() & F.col("hour").isNotNull())
    return kept.groupBy("city", "hour").agg(
        *[mean_half_even(c, 2).alias(c) for c in MEASURES]
    )


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Mean over dates of each hour's mean °C per town, so every date weighs the same."""
    return hourly.groupBy("city", "hour").agg(F.avg("temp_C").alias("temp_C"))


def hourly_profile_band(hourly: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean over dates of hourly °C per town and hour, with a normal 95% band.

    band = mean ± z·s/√n, where s is the sample standard deviation over the
    dates; NULL when fewer than two dates have a value.
    """
    kept = hourly.where(F.col("temp_C").isNotNull())
    agg = kept.groupBy("city", "hour").agg(
        F.count("temp_C").alias("n"),
        F.avg("temp_C").alias("temp_C"),
        F.stddev_samp("temp_C").alias("__s"),
    )
    half = F.lit(z) * F.col("__s") / F.sqrt(F.col("n"))
    enough = F.col("n") >= 2
    return agg.select(
        "city",
        "hour",
        "n",
        "temp_C",
        F.when(enough, F.col("temp_C") - half).alias("band_low"),
        F.when(enough, F.col("temp_C") + half).alias("band_high"),
    )


def freshness(readings: DataFrame) -> DataFrame:
    """Latest date, and the latest hour on that date, per town plus one overall row (city NULL)."""
    day = F.unix_date("date")
    known = readings.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    # One number orders dates and hours, so this is a hash aggregate over a single scan.
    latest = known.rollup("city").agg(F.max(day * 24 + F.col("hour")).alias("latest"))
    return latest.select(
        "city",
        F.date_from_unix_date(F.floor(F.col("latest") / 24).cast("int")).alias("latest_date"),
        F.pmod("latest", F.lit(24)).cast("int").alias("latest_hour"),
    )


def table_shape(df: DataFrame, columns: int | None = None) -> DataFrame:
    """One row: the number of rows of ``df`` and of its columns, or the number given for them."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(columns or len(df.columns)).cast("int").alias("columns")
    )


def distinct_cities(readings: DataFrame) -> DataFrame:
    """Distinct towns (NULL included) ranked by first appearance.

    ``first_seen`` is the least non-NULL ``created_at``; ties go by town name
    with NULL last, and towns never seen with a time come last.  The ranking
    runs over one row per town, so its single ordered partition stays small.
    """
    firsts = readings.groupBy("city").agg(F.min("created_at").alias("first_seen"))
    order = Window.orderBy(F.col("first_seen").asc_nulls_last(), F.col("city").asc_nulls_last())
    return firsts.select(
        F.row_number().over(order).cast("int").alias("position"), "city", "first_seen"
    )
