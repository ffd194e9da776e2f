"""Restoring, de-duplicating and forecasting from the collection; all documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.fixtures import golden_docs, towns
from weatherlake.operators import collection
from weatherlake.operators.aggregates import daily_extremes, hourly_means
from weatherlake.operators.forecast import forecast_error, temperature_forecast
from weatherlake.operators.replies import daily_weather
from weatherlake.plans import jobs, pipelines
from weatherlake.plans.readings import report_readings
from weatherlake.schemas import API_RESPONSE_SCHEMA, LANDING_LINE_SCHEMA
from weatherlake.sources import landing

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_LINE_SCHEMA)


def _exports(spark):
    old = {"_id": "a", "created_at": "not a time", "city_name": "Köln", "temp": 280.5, "humidity": 70}
    new = {"_id": "a", "created_at": "2024-03-02 10:00:00", "temp": "warm", "source": "x"}
    return _lines(
        spark,
        [
            (DAYS[0], json.dumps(old)),
            (DAYS[0], json.dumps([{"_id": "b", "city_id": 7, "created_at": "not a time"}, 5, {"temp": 1.5}])),
            (DAYS[1], "[]"),
            (DAYS[2], json.dumps(new)),
            (DAYS[2], json.dumps(new)),
            (DAYS[2], '{"_id": "b", "city_id"'),
            (DAYS[2], "12"),
        ],
    )


def test_restore_takes_the_newest_copy_as_a_whole(spark):
    copies = landing.landing_copies(_exports(spark))
    rows = {r["_id"]: r.asDict() for r in landing.newest_copies(copies).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["created_at"] == "2024-03-02 10:00:00"
    assert rows["a"]["temp"] is None and rows["a"]["city_name"] is None and rows["a"]["humidity"] is None
    assert rows["b"]["created_at"] == "not a time" and rows["b"]["city_id"] == 7
    problems = copies.where("problem is not null").select("problem", "text").collect()
    assert sorted(map(tuple, problems)) == [("no_id", '{"temp":1.5}'), ("unreadable", "12"), ("unreadable", '{"_id": "b", "city_id"')]


def test_restored_documents_are_the_exported_ones(spark, sf0001):
    restored = pipelines.restore_collection(spark, sf0001)
    scanned = pipelines.json_scan(spark, sf0001).select("_id").where("_id is not null").distinct()
    assert restored.count() == scanned.count() == restored.join(scanned, "_id").count()
    stored = jobs.document_scan(spark, sf0001)
    compact = stored.withColumn("_id", F.regexp_replace("_id", '": "', '":"'))
    same = restored.select("_id", "created_at", "city_name").where("created_at is not null and city_name is not null")
    assert same.count() > 0 and same.exceptAll(compact.select(same.columns)).count() == 0


def test_export_audit_counts_against_all_earlier_exports(spark):
    rows = landing.export_audit(_exports(spark)).orderBy("snapshot_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 2, 0, 0), (0, 0, 2, 0), (1, 0, 1, 2)]
    assert landing.export_audit(_lines(spark, [])).collect() == []


def test_repeated_readings_keep_their_first_id(spark):
    docs = golden_docs(spark).limit(3)
    again = docs.withColumn("_id", F.concat(F.lit("~"), "_id"))
    kept = collection.distinct_readings(docs.union(again).union(again.withColumn("temp", F.lit(None).cast("double"))))
    assert sorted(r["copies"] for r in kept.collect()) == [1, 1, 1, 2, 2, 2]
    removed = collection.removed_documents(docs.union(again), kept).collect()
    assert len(removed) == 3 and all(r["_id"] == "~" + r["kept_id"] for r in removed)
    assert collection.distinct_readings(kept.drop("copies")).where("copies > 1").count() == 0


def test_forecast_ignores_later_days_and_beats_the_plain_profile(spark, sf001):
    hourly = jobs.hourly_means(spark, sf001)
    day = hourly.agg(F.max("date")).first()[0]
    before = hourly.where(F.col("date") < F.lit(day))
    found = temperature_forecast(hourly, day)
    rows = found.collect()
    assert len(rows) == 24 * before.where("temp_C is not null").select("city").distinct().count()
    assert all(r["temp_C"] == r["temp_C"] and r["temp_C"] is not None for r in rows)
    assert {(r["city"], r["hour"]): round(r["temp_C"], 6) for r in temperature_forecast(before, day).collect()} == {
        (r["city"], r["hour"]): round(r["temp_C"], 6) for r in rows
    }
    profile = before.groupBy("city", "hour").agg(F.avg("temp_C").alias("temp_C")).where("temp_C is not null").withColumn("date", F.lit(day))
    both = found.join(profile.select("city", "hour"), ["city", "hour"])
    assert forecast_error(both, hourly) < forecast_error(profile, hourly)


def test_forecast_of_a_town_silent_for_years_and_without_readings(spark):
    readings = report_readings(golden_docs(spark), towns(spark))
    rows = temperature_forecast(hourly_means(readings), dt.date(2200, 1, 1)).collect()
    assert len(rows) == 3 * 24 and all(abs(r["temp_C"]) < 100 for r in rows)
    assert temperature_forecast(hourly_means(readings), dt.date(2000, 1, 1)).collect() == []


def test_weather_of_partial_replies(spark):
    at = dt.datetime(2024, 3, 1, 10)
    bodies = [
        '{"id": 104, "weather": [{"main": "Rain"}, {"main": "Clouds"}, 3], "main": {"pressure": 1000}, "rain": {"1h": 0.5}}',
        '{"id": 104, "weather": "none", "main": "x", "wind": {"speed": 3}}',
        '{"id": 1, "weather": []}',
        '{"id": "1"}',
        "[1]",
        None,
    ]
    rows = [(n, at, "x", 200, body) for n, body in enumerate(bodies)]
    found = daily_weather(spark.createDataFrame(rows, API_RESPONSE_SCHEMA), towns(spark)).orderBy("city_id").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, None, 1, None, None, None, 0.0),
        (104, "Berwald", 2, "Clouds", 1000.0, 3.0, 0.5),
    ]


def test_extremes_skip_nan(spark):
    docs = golden_docs(spark).withColumn("max_temp", F.expr("CASE WHEN humidity = 81 THEN double('NaN') ELSE max_temp END"))
    rows = {(r["date"], r["city"]): r for r in daily_extremes(report_readings(docs, towns(spark))).collect()}
    berwald = rows[dt.date(2022, 1, 11), "Berwald"]
    assert (berwald["min_temp_C"], berwald["max_temp_C"]) == (-1.0, 1.0)
