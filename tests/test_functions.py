"""Column functions on edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weatherlake.functions.clock import parse_clock, with_date_parts, whole_second
from weatherlake.functions.ids import extract_id, replay_safe_id
from weatherlake.functions.stats import one_decimal_text
from weatherlake.functions.temperature import to_celsius, to_fahrenheit
from weatherlake.functions.text import space_tokens


def test_extract_id_forms(spark):
    # Made-up document ids in each stored form.
    hex_id = "65e10cc300ea1d88e32a0928"
    rows = [
        (f'{{"$oid": "{hex_id}"}}',),
        (f'{{"$oid":"{hex_id}"}}',),
        ("bf558c72056cdf4ccc0a1b0a",),
        ("obs-00-00000003",),
        ("",),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(extract_id("s")).collect()]
    assert got == [hex_id, hex_id, "bf558c72056cdf4ccc0a1b0a", None, None, None]
    quoted = spark.createDataFrame(rows[:1], "s string").select(extract_id("s", keep_quotes=True)).first()[0]
    assert quoted == f'"{hex_id}"'


def test_conversions_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(280.0,), (233.15,), (273.15,), (None,), (273.155,)], "k double")
    got = df.select(to_celsius("k"), to_fahrenheit("k")).collect()
    assert [tuple(r) for r in got] == [(6.85, 44.33), (-40.0, -40.0), (0.0, 32.0), (None, None), (0.01, 32.01)]


def test_clock_parsing_and_parts(spark):
    df = spark.createDataFrame([("2021-12-31 23:59:59",), ("2024-02-30 10:00:00",), ("2024-03-05",), (None,)], "s string")
    parts = with_date_parts(df.select(parse_clock("s").alias("created_at"))).collect()
    assert tuple(parts[0]) == (dt.datetime(2021, 12, 31, 23, 59, 59), 12, 31, 23)
    assert all(r["created_at"] is None and r["month"] is None for r in parts[1:])


def test_whole_second_truncates(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-15 00:03:42.904596' AS t")
    assert df.select(whole_second("t")).first()[0] == dt.datetime(2024, 3, 15, 0, 3, 42)


def test_replay_safe_id_is_stable(spark):
    df = spark.createDataFrame([("weather.current", 0, 17)], "topic string, partition int, offset long")
    value = df.select(replay_safe_id("topic", "partition", "offset")).first()[0]
    assert len(value) == 24 and value == df.select(replay_safe_id("topic", "partition", "offset")).first()[0]


def test_space_tokens_keep_empty_pieces(spark):
    # Made-up message texts.
    df = spark.createDataFrame([("a b  a",), ("b",), ("",), (None,)], "t string")
    words = df.select(F.explode(space_tokens("t")).alias("w")).groupBy("w").count().collect()
    assert {r["w"]: r["count"] for r in words} == {"a": 2, "b": 2, "": 2}


def test_one_decimal_text(spark):
    # (sum in hundredths, count) pairs and their one-decimal means.
    df = spark.createDataFrame([(-345, 1), (-4, 1), (8367, 1), (25099, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(one_decimal_text(F.col("s"), F.col("n"), 2)).collect()]
    assert got == ["-3.5", "0.0", "83.7", "83.7", None]
