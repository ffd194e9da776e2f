"""Reports from provider replies on what the observation messages leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions import json_fields as jf
from weatherlake.operators.lookups import add_city


def daily_weather(replies: DataFrame, cities: DataFrame) -> DataFrame:
    """Sky, mean air pressure, greatest wind speed and rain per date and town.

    Missing and wrongly typed values are skipped.  Replies are first summed up per sky, which
    combines a busy town's replies in each task, then per town.
    """
    body = F.col("body")
    parsed = jf.fence(
        replies.where(jf.top_kind(body) == "{").select(F.to_date("fetched_at").alias("date"), jf.parse_json_text(body).alias("v"))
    )
    v = F.col("v")
    entries = F.coalesce(F.try_variant_get(v, "$.weather", "array<variant>"), F.array().cast("array<variant>"))
    fields = parsed.select(
        "date",
        jf.typed_value(v, "id", "integer", "bigint").alias("city_id"),
        jf.typed_value(v, "main.pressure", "number", "double").alias("pressure"),
        jf.typed_value(v, "wind.speed", "number", "double").alias("wind_speed"),
        jf.typed_value(v, "rain.1h", "number", "double").alias("rain_1h"),
        F.transform(entries, lambda e: jf.typed_value(e, "main", "string", "string")).alias("skies"),
    ).where("city_id IS NOT NULL")
    # One row per sky; only a reply's first row counts for its measures.
    rows = fields.select("*", F.posexplode_outer("skies").alias("position", "sky"))
    first = F.coalesce("position", F.lit(0)) == 0
    by_sky = rows.groupBy("date", "city_id", "sky").agg(
        F.count("sky").alias("times"),
        F.count_if(first).alias("replies"),
        F.sum(F.when(first, F.col("pressure"))).alias("pressure"),
        F.count(F.when(first, F.col("pressure"))).alias("pressures"),
        F.max("wind_speed").alias("wind_speed"),
        F.max("rain_1h").alias("rain_1h"),
    )
    days = by_sky.groupBy("date", "city_id").agg(
        F.sum("replies").alias("replies"),
        F.min(F.struct(-F.col("times"), "sky"))["sky"].alias("sky"),
        F.try_divide(F.sum("pressure"), F.sum("pressures")).alias("pressure"),
        F.max("wind_speed").alias("wind_speed"),
        F.coalesce(F.max("rain_1h"), F.lit(0.0)).alias("rain_1h"),
    )
    return add_city(days, cities).select("date", "city_id", "city", "replies", "sky", "pressure", "wind_speed", "rain_1h")
