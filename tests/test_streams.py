"""Streaming queries equal their batch forms over several micro-batches, and restarts add nothing twice."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_docs, towns
from weatherlake.functions.text import message_text, space_tokens
from weatherlake.operators import aggregates
from weatherlake.plans import pipelines
from weatherlake.plans.readings import report_readings
from weatherlake.sources import topics
from weatherlake.sources.tables import read_table
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming import queries as streams

TOPIC = "weather.current"


def split_topic(sf_dir, folder, parts):
    """Writes the topic's records as ``parts`` files in offset order, one micro-batch each."""
    table = pq.read_table(os.path.join(sf_dir, "topic_messages.parquet"))
    table = table.sort_by([("offset", "ascending")])
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))


def stream(spark, folder):
    return topics.read_topic_stream(spark, folder, TOPIC, options={"maxFilesPerTrigger": "1"})


@pytest.fixture()
def topic_dir(scratch, sf0001):
    folder = os.path.join(scratch, "topic")
    split_topic(sf0001, folder, 3)
    return folder


def add_replayed_file(folder, sf_dir):
    """A later file that repeats the first 50 positions (a replay) — nothing in it is new."""
    table = pq.read_table(os.path.join(sf_dir, "topic_messages.parquet")).sort_by([("offset", "ascending")])
    pq.write_table(table.slice(0, 50), os.path.join(folder, "part-replay.parquet"))


def test_word_count_equals_batch_count(spark, scratch, topic_dir, sf0001):
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    streams.word_count(stream(spark, topic_dir), out, ckpt).awaitTermination()
    records = read_table(spark, sf0001, "topic_messages")
    want = records.select(F.explode(space_tokens(message_text("value"))).alias("word")).groupBy("word").count()
    got = VersionedTable(spark, out).read(want.schema)
    assert got.count() == want.count()
    assert got.subtract(want).count() == 0


def test_starting_at_latest_reads_only_later_records(spark, scratch, topic_dir):
    out, ckpt, start = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/start"

    def run():
        latest = topics.read_topic_stream(spark, topic_dir, TOPIC, starting="latest", start_offsets=start)
        streams.topic_capture(latest, out, ckpt).awaitTermination()

    run()
    assert not os.path.exists(out) or spark.read.parquet(out).count() == 0
    # Records that arrive after the start: the same messages at later offsets.
    later = pq.read_table(os.path.join(topic_dir, "part-0.parquet"))
    shifted = later.set_column(
        later.schema.get_field_index("offset"), "offset", pc.add(later.column("offset"), 10**9)
    )
    pq.write_table(shifted, os.path.join(topic_dir, "part-later.parquet"))
    run()
    assert spark.read.parquet(out).count() == later.num_rows


def test_word_count_counts_every_row_across_restarts(spark, scratch, topic_dir, sf0001):
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    streams.word_count(stream(spark, topic_dir), out, ckpt).awaitTermination()
    add_replayed_file(topic_dir, sf0001)
    streams.word_count(stream(spark, topic_dir), out, ckpt).awaitTermination()
    every_file = spark.read.schema(read_table(spark, sf0001, "topic_messages").schema).parquet(topic_dir)
    want = every_file.select(F.explode(space_tokens(message_text("value"))).alias("word")).groupBy("word").count()
    got = VersionedTable(spark, out).read(want.schema)
    assert got.count() == want.count() and got.subtract(want).count() == 0


def test_late_hour_replaces_only_its_date(spark, scratch):
    cleaned = report_readings(golden_docs(spark), towns(spark)).drop("date")
    for part, rows in enumerate((cleaned.where("day(created_at) = 11 or hour = 9"), cleaned.where("day(created_at) = 12 and hour = 10"))):
        rows.write.mode("append").parquet(f"{scratch}/cleaned")
        if part:
            kept = {p.name for p in Path(f"{scratch}/hourly/date=2022-01-11").rglob("*.parquet")}
        stream = spark.readStream.schema(cleaned.schema).parquet(f"{scratch}/cleaned")
        streams.hourly_means(stream, f"{scratch}/hourly", f"{scratch}/checkpoint").awaitTermination()
    assert kept == {p.name for p in Path(f"{scratch}/hourly/date=2022-01-11").rglob("*.parquet")}
    want = aggregates.hourly_means(aggregates.with_date(cleaned)).select("date", "hour", "city", "temp_C")
    found = VersionedTable(spark, f"{scratch}/hourly", "date").read(want.schema)
    assert found.count() == want.count() and found.exceptAll(want).count() == 0


def test_json_scan_logs_unreadable_lines(spark, odd, caplog):
    with caplog.at_level("INFO", "weatherlake.plans.pipelines"):
        pipelines.json_scan(spark, odd)
    lines = sum(r["unreadable_lines"] for r in pipelines.export_audit(spark, odd).collect())
    assert f"{lines} unreadable of" in caplog.text
