"""Lake layers: dated writes replace only their own date; bad layers and roots fail before writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.fixtures import golden_docs
from weatherlake.sources import lake, landing


def test_same_date_is_replaced_and_other_dates_stay(spark, scratch):
    first = spark.range(3).toDF("n")
    lake.write_layer(first, scratch, "cleansed", "2024-03-28")
    lake.write_layer(first, scratch, "cleansed", "2024-03-29")
    lake.write_layer(spark.range(5, 6).toDF("n"), scratch, "cleansed", "2024-03-29")
    read = lambda d: sorted(r.n for r in lake.read_layer(spark, scratch, "cleansed", d, first.schema).collect())
    assert read("2024-03-29") == [5]
    assert read("2024-03-28") == [0, 1, 2]


def test_empty_frame_replaces_the_date(spark, scratch):
    lake.write_layer(spark.range(3).toDF("n"), scratch, "trusted", "2024-03-29")
    lake.write_layer(spark.range(0).toDF("n"), scratch, "trusted", "2024-03-29")
    assert lake.read_layer(spark, scratch, "trusted", "2024-03-29", spark.range(0).schema).count() == 0


@pytest.mark.parametrize("layer", ["landing", "curated", ""])
def test_unknown_or_landing_layer_is_rejected_before_writing(spark, scratch, layer):
    with pytest.raises(ValueError):
        lake.write_layer(spark.range(1).toDF("n"), scratch, layer, "2024-03-29")
    assert os.listdir(scratch) == []


def test_export_needs_an_existing_root(spark, scratch):
    missing = os.path.join(scratch, "no-such-lake")
    with pytest.raises(FileNotFoundError):
        landing.export_landing(golden_docs(spark), missing, "2024-03-29")
    assert not os.path.exists(missing)


def test_export_round_trip_and_newest_snapshot(spark, scratch):
    docs = golden_docs(spark)
    landing.export_landing(docs.limit(2), scratch, "2024-03-28")
    landing.export_landing(docs, scratch, "2024-03-29")
    assert lake.latest_snapshot_date(spark, scratch) == dt.date(2024, 3, 29)
    back = landing.read_exported_documents(spark, scratch, "2024-03-29")
    assert back.count() == docs.count()
    first = back.where("created_at = '2022-01-11 10:05:00'").first()
    assert first["_id"] == '{"$oid":"000000000000000000000001"}'
    assert first["temp"] == 273.15 and first["humidity"] == 80


def test_newest_export_wins_even_when_empty(spark):
    # Made-up landing lines: an older export with a document, a newer one holding [].
    lines = spark.createDataFrame(
        [(dt.date(2024, 3, 8), '{"_id": "obs-1", "temp": 280.0}'), (dt.date(2024, 3, 15), "[]")],
        "snapshot_date date, line string",
    )
    assert landing.latest_snapshot(lines).count() == 0
    assert landing.json_scan(lines).count() == 1


def test_landing_scan_types_fields_one_by_one(spark):
    # Made-up landing lines with mistyped, missing and extra fields.
    lines = spark.createDataFrame(
        [
            (dt.date(2024, 3, 8), '{"_id": {"$oid": "65e1"}, "humidity": "71", "temp": "n/a", "city_id": 12, "source": "x"}'),
            (dt.date(2024, 3, 8), '[{"_id": "obs-2", "city_id": 12.5, "created_at": "2024-03-01 00:01:23"}, 7]'),
            (dt.date(2024, 3, 8), '{"_id": "obs-3"'),
            (dt.date(2024, 3, 8), "42"),
        ],
        "snapshot_date date, line string",
    )
    docs, observation = landing.scan_lines(lines)
    rows = {r["_id"]: r for r in docs.collect()}
    assert set(rows) == {'{"$oid":"65e1"}', "obs-2"}
    first = rows['{"$oid":"65e1"}']
    assert (first["humidity"], first["temp"], first["city_id"]) == (None, None, 12)
    second = rows["obs-2"]
    assert second["city_id"] is None and second["created_at"] == dt.datetime(2024, 3, 1, 0, 1, 23)
    assert observation.get["unreadable_lines"] == 2


def test_refresh_covers_a_document_stored_just_before_it(spark, scratch):
    from pyspark.sql import Row

    from tests.fixtures import countries, towns
    from weatherlake.plans.cleaning import refresh_reports
    from weatherlake.schemas import STORED_DOC_SCHEMA

    docs = golden_docs(spark)
    # A made-up reading stored right before the refresh, in an hour no other reading has.
    late = Row(**{**docs.first().asDict(), "_id": "obs-late", "created_at": "2022-01-13 07:00:00"})
    with_late = docs.union(spark.createDataFrame([late], STORED_DOC_SCHEMA))
    paths = refresh_reports(with_late, towns(spark), countries(spark), scratch, "2024-03-29")
    report = spark.read.parquet(paths["trusted"])
    assert report.where("date = DATE'2022-01-13' AND hour = 7 AND city = 'Berwald'").count() == 1
    assert spark.read.parquet(paths["serving"]).count() == with_late.count()
