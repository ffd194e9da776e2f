"""Incremental refresh, positions, series and percentiles on small inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.fixtures import golden_docs, towns
from weatherlake.operators import aggregates, names, percentiles, places, quality, series
from weatherlake.plans import incremental, jobs
from weatherlake.operators.shapes import standard_shape
from weatherlake.plans.readings import report_readings
from weatherlake.schemas import CITY_SCHEMA, STORED_DOC_SCHEMA
from weatherlake.sources import landing


def test_each_export_gives_the_report_of_a_full_refresh(spark, scratch):
    """Made-up exports: a document changes, one goes, one comes twice, one export is empty."""
    docs = [json.loads(line) for line in golden_docs(spark).toJSON().collect()]
    warmer = docs[0] | {"temp": 290.0}
    exports = {
        dt.date(2024, 3, 1): [json.dumps(d) for d in docs[:4]] + ["broken {", "[]"],
        dt.date(2024, 3, 2): [json.dumps([warmer, *docs[1:3]]), json.dumps(docs[4]), json.dumps(docs[4])],
        dt.date(2024, 3, 3): ["[]"],
        dt.date(2024, 3, 4): [json.dumps(d) for d in docs],
    }
    lines = {day: spark.createDataFrame([(day, t) for t in text], "snapshot_date date, line string") for day, text in exports.items()}
    want = {}
    for day in [*exports, dt.date(2024, 3, 4), dt.date(2024, 3, 2)]:
        path = incremental.apply_export(lines[day], towns(spark), f"{scratch}/lake", day)
        full = aggregates.hourly_means(report_readings_of(spark, lines[day]))
        found = spark.read.parquet(path)
        assert sorted(map(str, found.collect())) == sorted(map(str, full.collect())), day
        want[day] = found.count()
    assert want[dt.date(2024, 3, 3)] == 0 and want[dt.date(2024, 3, 4)] == 4
    versions = spark.read.parquet(f"{scratch}/lake/refresh/versions")
    assert versions.count() == versions.select("version").distinct().count() == len(docs) + 1


def test_an_export_is_read_once_and_keeps_odd_documents(spark, scratch):
    """Made-up exports whose lines are counted as they are read."""
    docs = [json.loads(line) for line in golden_docs(spark).toJSON().collect()]
    text = [json.dumps(d) for d in [*docs, docs[0], docs[0] | {"temp": None}, docs[1] | {"city_id": None}, docs[2] | {"created_at": "never"}, {}]]
    text += ["null", "7", "[null, 7, {}]", ""]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for number, kept in enumerate([text[: len(docs)], text, text[::-1]], 1):
        day, before = dt.date(2024, 3, number), read.value
        lines = spark.createDataFrame([(day, t) for t in kept], "snapshot_date date, line string")
        path = incremental.apply_export(lines.mapInArrow(counted, lines.schema), towns(spark), f"{scratch}/lake", day)
        assert read.value - before == len(kept)
        full = aggregates.hourly_means(report_readings_of(spark, lines))
        assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, full.collect())), day


def report_readings_of(spark, lines):
    typed = landing.json_scan(lines).drop("snapshot_date")
    return aggregates.with_date(standard_shape(typed, towns(spark), None))


@pytest.mark.parametrize("within", [50, 900])
def test_nearest_town_equals_a_comparison_with_all_towns(spark, within):
    rng = np.random.default_rng(8)
    place = lambda: (float(np.round(rng.choice([rng.uniform(-90, 90), rng.uniform(88, 90), -90.0]), 3)), float(np.round(rng.choice([rng.uniform(-180, 180), 179.99, -180.0]), 3)))
    cities = [(i, f"t{i}", "XX", *place()) for i in range(300)]
    cities += [(1_000, "twin", "XX", *cities[0][3:])]
    spots = [place() for _ in range(400)] + [c[3:] for c in cities[:50]] + [(None, 1.0), (1.0, math.nan), (91.0, 0.0), (0.0, 180.5)]
    near = [(float(lat + d / 150), float(lon + d / 100)) for (_, _, _, lat, lon), d in zip(cities, rng.uniform(-50, 50, 300)) if abs(lat) < 89 and abs(lon) < 179]
    rows = [(str(i), None, None if i % 2 else 5_000, None, lat, lon, *[None] * 6) for i, (lat, lon) in enumerate(spots + near)]
    found = {r._id: r for r in places.nearest_town(spark.createDataFrame(rows, STORED_DOC_SCHEMA), spark.createDataFrame(cities, CITY_SCHEMA), within).collect()}
    assert len(found) == len(rows)
    positions = np.radians([c[3:] for c in cities])
    for row in rows:
        lat, lon = row[4:6]
        want = (None, None)
        if lat is not None and abs(lat) <= 90 and abs(lon) <= 180:
            a, b = math.radians(lat), math.radians(lon)
            h = np.sin((positions[:, 0] - a) / 2) ** 2 + np.cos(positions[:, 0]) * math.cos(a) * np.sin((positions[:, 1] - b) / 2) ** 2
            km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))
            best = int(np.argmin(km))
            if km[best] <= within:
                want = (km[best], cities[best][0])
        got = found[row[0]]
        assert (got.distance_km is None) == (want[0] is None), row
        assert want[0] is None or (got.distance_km == pytest.approx(want[0], abs=1e-6) and (got.city_id == want[1] or abs(km[got.city_id if got.city_id < 1_000 else 0] - want[0]) < 1e-6))


def test_filled_series_is_complete_once(spark):
    day = dt.date(2024, 2, 28)
    known = [("A", day, 22, 1.0), ("A", dt.date(2024, 2, 29), 2, 9.0), ("A", dt.date(2024, 2, 29), 10, 0.0), ("A", day, 23, None), ("B", day, 5, 3.0)]
    hourly = spark.createDataFrame(known, "city string, date date, hour int, temp_C double")
    found = series.complete_hours(hourly)
    got = {(r.city, r.date.day, r.hour): (r.temp_C, r.filled) for r in found.collect()}
    assert got == {
        ("A", 28, 22): (1.0, False), ("A", 28, 23): (3.0, True), ("A", 29, 0): (5.0, True), ("A", 29, 1): (7.0, True),
        ("A", 29, 2): (9.0, False), ("A", 29, 10): (0.0, False), ("B", 28, 5): (3.0, False),
    }
    assert series.complete_hours(found).count() == found.count()
    months = {(r.city, r.month): (r.hours, r.degree_days) for r in series.heating_degree_days(found, base_C=4).collect()}
    assert months[("A", dt.date(2024, 2, 1))] == (6, pytest.approx((3 + 1 + 4) / 24))


def test_polling_more_often_hardly_moves_the_mean_of_a_day(spark):
    """Made-up readings of a day that warms up evenly, every ten minutes; one hour is then polled each minute."""
    at = lambda minute: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minute)
    rows = [("A", at(m), m / 60) for m in range(0, 1_440, 10)]
    often = rows + [("A", at(m), m / 60) for m in range(1_320, 1_380) for _ in range(10) if m % 10]
    odd = [("A", None, 99.0), (None, at(5), 99.0), ("A", at(5), None), ("B", at(0), 1.0), ("B", at(600), 3.0)]
    means = []
    for given in (rows, often + odd):
        readings = spark.createDataFrame([(c, t, t and t.date(), round(v, 2) if v else v) for c, t, v in given], "city string, created_at timestamp_ntz, date date, temp_C double")
        found = {r.city: r for r in series.time_weighted_days(readings).collect()}
        means.append(found["A"].temp_C)
        assert found["A"].hours == pytest.approx(1_430 / 60)
    assert means[1] == pytest.approx(means[0], abs=0.01) and (found["B"].temp_C, found["B"].hours) == (2.0, 0.0)


def test_reports_keep_the_name_of_their_time(spark):
    """A made-up town is renamed on the 3rd; one late reading still carries the old name."""
    sent = [(1, "Oldham "), (1, "oldham"), (2, None), (3, "Newham"), (3, "NEWHAM"), (3, "Oldham"), (5, "Newham")]
    rows = [(str(i), f"2024-03-0{day} 10:00:00", 7, name, 0.0, 0.0, None, 280.0, *[None] * 4) for i, (day, name) in enumerate(sent)]
    rows += [("x", None, 7, "Gone", *[None] * 8), ("y", "2024-03-01 10:00:00", None, "Gone", *[None] * 8), ("z", "2024-03-01 10:00:00", 8, None, *[None] * 8)]
    docs = spark.createDataFrame(rows, STORED_DOC_SCHEMA)
    periods = names.name_periods(docs)
    march = lambda day: dt.date(2024, 3, day)
    assert sorted(map(tuple, periods.collect())) == [(7, "NEWHAM", march(3), None), (7, "OLDHAM", march(1), march(3))]
    found = names.add_name_at(names.daily_means_by_id(docs), periods).collect()
    assert {(r.city_id, r.date.day): (r.city, r.readings) for r in found} == {
        (7, 1): ("OLDHAM", 2), (7, 2): ("OLDHAM", 1), (7, 3): ("NEWHAM", 3), (7, 5): ("NEWHAM", 1), (8, 1): (None, 1),
    }
    for end in (march(4), None):
        twice = periods.where("city = 'NEWHAM'").unionByName(spark.createDataFrame([(7, "OLDHAM", march(1), end)], periods.schema))
        with pytest.raises(Exception, match="periods overlap for town 7"):
            names.add_name_at(names.daily_means_by_id(docs), twice).collect()


def test_spells_are_not_faults(spark):
    """Made-up readings: one sensor error, in a normal and in a very cold day."""
    rows = []
    for day, shift in ((1, 0), (2, -40)):
        temps = [280 + shift + i / 10 for i in range(12)] + [330.0 + shift, None, math.nan]
        rows += [(f"{day}-{i}", f"2024-03-0{day} 10:00:00", 7, None, 0.0, 0.0, None, t, *[None] * 4) for i, t in enumerate(temps)]
    found = quality.faulty_readings(spark.createDataFrame(rows, STORED_DOC_SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r._id for r in found if r.faulty} == {"1-12", "2-12"} and {r._id for r in found if r.faulty is None} == {"1-13", "1-14", "2-13", "2-14"}


def test_percentiles_keep_within_one_percent(spark, sf001):
    cities = {r["city_id"]: r["city_name"] for r in pq.read_table(os.path.join(sf001, "cities.parquet")).to_pylist()}
    values = defaultdict(list)
    for r in report_readings(*(jobs._docs(spark, sf001)[:2])).where("temp_C IS NOT NULL AND date IS NOT NULL").select("city_id", "date", "temp_C").collect():
        if r.city_id in cities:
            values[r.date.replace(day=1), r.city_id].append(r.temp_C)
    found = jobs.temperature_percentiles(spark, sf001).collect()
    assert {(r.month, r.city_id) for r in found} == set(values)
    for r in found:
        group = np.array(values[r.month, r.city_id])
        assert r.readings == len(group) and r.city == cities[r.city_id]
        assert group.min() <= r.p05 <= r.p50 <= r.p95 <= group.max()
        for percent, value in ((5, r.p05), (50, r.p50), (95, r.p95)):
            assert (group < value).mean() <= (percent + 1) / 100 and (group <= value).mean() >= (percent - 1) / 100


def test_summaries_stay_small(spark):
    docs = spark.range(200_000).selectExpr("'2024-03-01 00:00:00' AS created_at", "1L AS city_id", "250 + rand(1) * 50 AS temp")
    assert len(percentiles.daily_summaries(docs).first().summary) < 40_000
