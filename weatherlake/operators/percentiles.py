"""Temperature percentiles of any period from small daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.clock import calendar_date, parse_clock
from weatherlake.functions.temperature import to_celsius

#: Size of a summary.  Ranks are off by about 0.3 percent at this size, one in a hundred times by more.
SKETCH_SIZE = 1_000


def daily_summaries(docs: DataFrame) -> DataFrame:
    """One quantile sketch of °C per town and date; its size is bounded, however many readings it covers."""
    number = F.col("temp").isNotNull() & ~F.isnan("temp")
    kept = docs.where(number & F.col("city_id").isNotNull()).select(
        "city_id", calendar_date(parse_clock("created_at")).alias("date"), to_celsius("temp").alias("temp_C")
    )
    kept = kept.where("date IS NOT NULL AND temp_C IS NOT NULL")
    return kept.groupBy("city_id", "date").agg(F.kll_sketch_agg_double("temp_C", SKETCH_SIZE).alias("summary"))


def period_percentiles(summaries: DataFrame, period: Column, name: str = "period", percents: tuple[int, ...] = (5, 50, 95)) -> DataFrame:
    """Number of readings and percentiles per ``period`` (an expression over ``date``) and town.

    Reads the summaries alone, so it works after the readings themselves are gone.
    """
    merged = summaries.groupBy(period.alias(name), "city_id").agg(F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))
    return merged.select(
        name,
        "city_id",
        F.kll_sketch_get_n_double("summary").alias("readings"),
        *(F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).alias(f"p{p:02d}") for p in percents),
    )
