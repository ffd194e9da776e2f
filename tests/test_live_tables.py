"""Tables that change under a stream: stops, restarts and messages in any order."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_duckdb
from weatherlake.plans.reference_sql import reference_sql
from weatherlake.sources import lake, topics
from weatherlake.sources.tables import read_table
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming import alarms


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t", "day")
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "day int, word string")
    table.replace(rows, [1, 2])
    monkeypatch.setattr(VersionedTable, "_point_to", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.replace(rows.where("word = 'a'"), [1])
    monkeypatch.undo()
    held = lambda parts=None: sorted(map(tuple, VersionedTable(spark, f"{scratch}/t", "day").read(rows.schema, parts).collect()))
    assert held() == [(1, "a"), (1, "b"), (2, "c")]
    table.replace(rows.where("word = 'b'"), [1])
    assert held() == [(1, "b"), (2, "c")] and held([2]) == [(2, "c")]
    table.replace(rows.where("false"), [2])
    assert held() == [(1, "b")]


def test_only_own_superseded_folders_are_deleted(spark, scratch):
    rows = spark.createDataFrame([("a",)], "word string")
    VersionedTable(spark, f"{scratch}/t").replace(rows)
    later = VersionedTable(spark, f"{scratch}/t")
    for _ in range(5):
        later.replace(rows)
    folders = [n for n in os.listdir(f"{scratch}/t") if n.startswith("table_version")]
    assert len(folders) == 4 and later.read(rows.schema).count() == 1  # the first run's, the current one and two before it


def test_two_writers_do_not_mix(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table._point_to(1, {})
    with pytest.raises(RuntimeError):
        table._point_to(1, {})
    assert lake.exists(spark, f"{scratch}/t/_current/000000000001")


@pytest.mark.parametrize("order", ["offset", "partition", "shuffled"])
def test_silences_do_not_depend_on_the_order_of_messages(spark, sf0001, scratch, order):
    records = pq.read_table(os.path.join(sf0001, "topic_messages.parquet"))
    places = np.random.default_rng(5).permutation(records.num_rows)
    records = records.take(places) if order == "shuffled" else records.sort_by(order)
    os.makedirs(f"{scratch}/topic")
    cities = read_table(spark, sf0001, "cities")
    for part in range(3):  # the stream stops after each file and starts again
        pq.write_table(records.slice(part * (records.num_rows // 3), records.num_rows // 3 + 3 * (part == 2)), f"{scratch}/topic/{part}.parquet")
        stream = topics.read_topic_stream(spark, f"{scratch}/topic", "weather.current")
        alarms.watch_silences(stream, f"{scratch}/silences", f"{scratch}/checkpoint").awaitTermination()
    found = alarms.read_silences(spark, f"{scratch}/silences", cities)
    _, want = run_duckdb(reference_sql("silence_alarms"), sf0001)
    assert_same_rows(found.collect(), want)
    assert want


def test_an_alarm_is_raised_during_the_silence_and_ends_with_the_next_message(spark, sf0001, scratch):
    records = pq.read_table(os.path.join(sf0001, "topic_messages.parquet")).sort_by("timestamp").to_pylist()
    template = next(r for r in records if b'"city_id": ' in (r["value"] or b"") and r["value"].endswith(b"}") and b'"warm"' not in r["value"])
    start, seen = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc), []
    os.makedirs(f"{scratch}/topic")
    for number, (hour, value) in enumerate([(0, template["value"]), (2.9, b"not a reading"), (3, b"not a reading"), (7, template["value"])]):
        row = template | {"offset": number, "timestamp": start + dt.timedelta(hours=hour), "value": value}
        spark.createDataFrame([row], read_table(spark, sf0001, "topic_messages").schema).write.mode("append").parquet(f"{scratch}/topic")
        stream = topics.read_topic_stream(spark, f"{scratch}/topic", "weather.current")
        alarms.watch_silences(stream, f"{scratch}/silences", f"{scratch}/checkpoint").awaitTermination()
        silences = VersionedTable(spark, f"{scratch}/silences", "day").read(alarms.SILENCES).collect()
        seen.append([None if s.ended_at is None else (s.ended_at - s.last_seen) // 3_600_000_000 for s in silences])
    assert seen == [[], [], [None], [7]]
