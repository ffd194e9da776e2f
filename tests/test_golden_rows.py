"""Six made-up readings that tell the similar reports apart."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import countries, golden_docs, towns
from weatherlake.operators import aggregates, selections
from weatherlake.plans.readings import standard_readings


@pytest.fixture(scope="module")
def readings(spark):
    return standard_readings(golden_docs(spark), towns(spark), countries(spark))


@pytest.fixture(scope="module")
def hourly(readings):
    return aggregates.hourly_means(readings)


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_conversions_and_lookups(readings):
    rows = {r["id"]: r for r in readings.collect()}
    parvel = rows["000000000000000000000003"]
    assert (parvel["temp_C"], parvel["temp_F"], parvel["city"], parvel["country"]) == (6.85, 44.33, "Parvel", "Fersia")
    lundby = rows["000000000000000000000004"]
    assert (lundby["temp_C"], lundby["temp_F"]) == (-40.0, -40.0)
    unknown = rows["000000000000000000000006"]
    assert (unknown["city"], unknown["country"], unknown["temp_F"]) == (None, None, 80.33)


def test_city_means_keeps_the_null_town(readings):
    rows = by(aggregates.city_means(readings).collect(), "city")
    assert len(rows) == 4 and (None,) in rows
    assert rows[("Berwald",)]["temp_C"] == pytest.approx(3.0)


def test_hourly_means_split_dates(hourly):
    rows = by(hourly.collect(), "city", "date", "hour")
    assert len(rows) == 4
    assert rows[("Berwald", dt.date(2022, 1, 11), 10)]["temp_C"] == pytest.approx(1.0)
    assert rows[("Berwald", dt.date(2022, 1, 12), 10)]["temp_C"] == pytest.approx(7.0)


def test_hour_of_day_means_pool_all_readings(readings):
    rows = by(aggregates.hour_of_day_means(readings).collect(), "city", "hour")
    berwald = rows[("Berwald", 10)]
    assert berwald["temp_C"] == 3.0 and berwald["humidity"] == 83.67


def test_hourly_profile_weighs_dates_equally(hourly):
    rows = by(aggregates.hourly_profile(hourly).collect(), "city", "hour")
    assert rows[("Berwald", 10)]["temp_C"] == pytest.approx(4.0)


def test_hourly_profile_band(hourly):
    rows = by(aggregates.hourly_profile_band(hourly).collect(), "city", "hour")
    berwald = rows[("Berwald", 10)]
    assert round(berwald["band_low"], 2) == -1.88 and round(berwald["band_high"], 2) == 9.88
    assert rows[("Parvel", 23)]["band_low"] is None


def test_latest_day_and_hour(hourly):
    day = {(r["city"], r["hour"]) for r in selections.latest_day(hourly).collect()}
    assert day == {("Lundby", 9), ("Berwald", 10)}
    hour = selections.latest_hour(hourly).collect()
    assert [(r["city"], r["hour"]) for r in hour] == [("Berwald", 10)]
    assert selections.latest_hour(hourly, global_hour=True).count() == 0


def test_weather_table_last_rows(hourly):
    last = [r["city"] for r in selections.weather_table(hourly).collect()]
    assert len(last) == 4 and last.count("Berwald") == 2
    assert selections.weather_table(hourly, per_city=True).count() == 3


def test_latest_conditions_one_row_per_town(hourly):
    rows = by(selections.latest_conditions(hourly).collect(), "city")
    assert set(rows) == {("Berwald",), ("Parvel",), ("Lundby",)}
    assert rows[("Berwald",)]["date"] == dt.date(2022, 1, 12)


def test_filter_city_ignores_case(readings):
    assert selections.filter_city(readings, "bErWaLd").count() == 3


def test_bootstrap_band_repeats_and_brackets_the_mean(hourly):
    from weatherlake.plans.reports import bootstrap_band

    first = by(bootstrap_band(hourly).collect(), "city", "hour")
    again = by(bootstrap_band(hourly).collect(), "city", "hour")
    assert first == again
    berwald = first[("Berwald", 10)]
    assert berwald["n"] == 2 and berwald["band_low"] <= berwald["temp_C"] <= berwald["band_high"]
    parvel = first[("Parvel", 23)]
    assert parvel["band_low"] == parvel["band_high"] == parvel["temp_C"]


def test_day_of_month_merges_months_but_dates_do_not(spark):
    from pyspark.sql import Row

    from weatherlake.plans.readings import wide_documents
    from weatherlake.schemas import STORED_DOC_SCHEMA

    # Two made-up Berwald readings at the same hour on 12 January and 12 February.
    base = golden_docs(spark).first().asDict()
    rows = [
        Row(**{**base, "_id": "obs-a", "created_at": "2022-01-12 10:05:00"}),
        Row(**{**base, "_id": "obs-b", "created_at": "2022-02-12 10:15:00"}),
    ]
    docs = spark.createDataFrame(rows, STORED_DOC_SCHEMA)
    by_day = aggregates.city_day_hour_means(wide_documents(docs, towns(spark), countries(spark)))
    assert by_day.count() == 1
    hourly = aggregates.hourly_means(standard_readings(docs, towns(spark), countries(spark)))
    assert hourly.count() == 2


def test_sql_views_are_registered(spark, sf0001):
    from weatherlake.plans import jobs

    rows = jobs.sql_views(spark, sf0001).count()
    assert spark.catalog.tableExists("mean_temp_by_city_and_day")
    assert spark.catalog.tableExists("mean_temp_by_city_day_and_hour")
    assert spark.sql("SELECT * FROM mean_temp_by_city_and_day").count() > 0
    assert rows == spark.sql("SELECT * FROM mean_temp_by_city_day_and_hour").count()
