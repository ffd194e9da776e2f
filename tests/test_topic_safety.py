"""Topics and exports keep every record: late files, new positions, several topics, empty results."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from weatherlake.functions.clock import parse_clock
from weatherlake.functions.ids import extract_id
from weatherlake.functions.json_fields import parse_json_text
from weatherlake.operators.aggregates import city_means
from weatherlake.plans import cleaning, pipelines, reports
from weatherlake.schemas import TOPIC_RECORD_SCHEMA
from weatherlake.sources import lake, topics
from weatherlake.sources.tables import read_table


def test_refresh_cleans_its_own_export_and_survives_an_empty_collection(spark, sf0001, scratch):
    docs, cities, countries = (read_table(spark, sf0001, t) for t in ("stored_docs", "cities", "countries"))
    lake.make_folder(spark, f"{scratch}/lake")
    day = dt.date(2024, 3, 29)
    cleaning.export_landing(docs.limit(3), f"{scratch}/lake", day + dt.timedelta(days=1))
    paths = cleaning.refresh_reports(docs, cities, countries, f"{scratch}/lake", day)
    assert spark.read.parquet(paths["cleansed"]).count() == docs.count()
    empty = cleaning.refresh_reports(docs.limit(0), cities, countries, f"{scratch}/lake", day)
    assert spark.read.parquet(empty["trusted"]).count() == 0


def test_streams_return_empty_tables_for_an_empty_topic(spark, sf0001, scratch):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic_messages.parquet")
    for name in ("cities", "countries"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    for job in ("topic_scan", "stream_word_count", "stream_relay", "stream_ingest", "stream_rejects", "stream_clean", "stream_hourly_means"):
        assert getattr(pipelines, job)(spark, scratch).count() == 0, job


def test_a_second_run_in_the_same_folder_resumes(spark, sf0001, scratch):
    first = pipelines.stream_ingest(spark, sf0001, work=f"{scratch}/work").count()
    batches = len(os.listdir(f"{scratch}/work/checkpoint/commits"))
    assert pipelines.stream_ingest(spark, sf0001, work=f"{scratch}/work").count() == first
    assert len(os.listdir(f"{scratch}/work/checkpoint/commits")) == batches


def test_values_at_the_edges(spark):
    texts = spark.createDataFrame([('{"a":1}{"b":2}',), ('{"a":1} {"b":2}',), ('{"a":1} x}',), (' {"a":1} \n',), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(parse_json_text(F.col("t")).isNotNull()).collect()] == [False, False, False, True, False, False]
    odd = spark.createDataFrame([("a" * 24 + "\n", "2024-03-01 00:00:00\n")], "i string, t string")
    assert odd.select(extract_id("i"), parse_clock("t")).first() == (None, None)
    readings = spark.createDataFrame(
        [("x", 50.0, 10.0, 60, 280.004), ("x", 50.0, 10.0, 60, 280.004), ("x", float("nan"), 10.0, 60, float("nan"))],
        "city string, temp_F double, temp_C double, humidity int, feels_like double",
    )
    row = city_means(readings).first()
    assert (row.feels_like, row.temp_F) == (280.004, 50.0)


def test_resampled_band_does_not_depend_on_row_order(spark):
    hourly = spark.range(60).select(F.lit("x").alias("city"), (F.col("id") % 2).cast("int").alias("hour"), F.sin("id").alias("temp_C"))
    bands = [sorted(reports.bootstrap_band(h).collect()) for h in (hourly, hourly.orderBy(F.desc("id")))]
    assert bands[0] == bands[1]
