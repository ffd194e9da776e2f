"""Queries whose output SQL cannot state, checked by brute force in Python or by exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from weatherlake.plans import jobs, pipelines
from weatherlake.schemas import MESSAGE_FIELDS, WIDE_COLUMNS

HEX = set("0123456789abcdefABCDEF")


def brute_id(raw):
    if raw is None:
        return None
    text = raw.replace(" ", "")
    if text.startswith('{"$oid":"') and text.endswith('"}'):
        inner = text[len('{"$oid":"') : -2]
        return inner if len(inner) == 24 and set(inner) <= HEX else None
    return raw if len(raw) == 24 and set(raw) <= HEX else None


def convert(k, to):
    if k is None:
        return None
    c = Decimal(repr(k)) - Decimal("273.15")
    v = c if to == "C" else c * Decimal("1.8") + 32
    return float(v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_wide(folder):
    docs = pq.read_table(os.path.join(folder, "stored_docs.parquet")).to_pylist()
    towns = {r["city_id"]: r["city_name"] for r in pq.read_table(os.path.join(folder, "cities.parquet")).to_pylist()}
    names = {r["country_code"]: r["country_name"] for r in pq.read_table(os.path.join(folder, "countries.parquet")).to_pylist()}
    rows = []
    for d in docs:
        try:
            created = dt.datetime.strptime(d["created_at"], "%Y-%m-%d %H:%M:%S") if d["created_at"] else None
        except ValueError:
            created = None
        row = {
            "id": brute_id(d["_id"]),
            "created_at": created,
            "month": created.month if created else None,
            "day": created.day if created else None,
            "hour": created.hour if created else None,
            "city_id": d["city_id"],
            "city": towns.get(d["city_id"]),
            "country": names.get(d["country"]),
            "lat": d["lat"],
            "lon": d["lon"],
            "humidity": d["humidity"],
        }
        for t in ("min_temp", "temp", "max_temp", "feels_like"):
            row[f"{t}_F"] = convert(d[t], "F")
            row[f"{t}_C"] = convert(d[t], "C")
        rows.append(tuple(row[c] for c in WIDE_COLUMNS[1:]))
    return rows


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("table_dir", ["sf0001", "odd"])
def test_project_wide_equals_brute_force(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    df = jobs.project_wide(spark, folder)
    got = df.collect()
    assert df.columns == WIDE_COLUMNS
    indexes = [r["index"] for r in got]
    assert None not in indexes and len(set(indexes)) == len(indexes)
    got_rows = sorted((tuple(r[c] for c in WIDE_COLUMNS[1:]) for r in got), key=key)
    assert got_rows == sorted(brute_wide(folder), key=key)


def test_row_index_is_unique_and_complete(spark, sf0001):
    df = jobs.row_index(spark, sf0001).repartition(5)
    rows = df.collect()
    assert len(rows) == len({r["index"] for r in rows}) == len({r["_id"] for r in rows})
    assert len(rows) == pq.read_metadata(os.path.join(sf0001, "stored_docs.parquet")).num_rows


def test_encode_message_round_trips_every_document(spark, sf0001):
    docs = {d["_id"]: d for d in pq.read_table(os.path.join(sf0001, "stored_docs.parquet")).to_pylist()}
    rows = pipelines.encode_message(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        decoded = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(decoded) == MESSAGE_FIELDS
        assert decoded == {k: docs[r["_id"]][k] for k in MESSAGE_FIELDS}


def test_topic_publish_writes_one_unkeyed_message_per_document(spark, sf0001):
    rows = pipelines.topic_publish(spark, sf0001).collect()
    docs = pq.read_table(os.path.join(sf0001, "stored_docs.parquet")).to_pylist()
    assert len(rows) == len(docs)
    assert all(r["key"] is None and r["topic"] == "weather.replay" for r in rows)
    sent = sorted(json.dumps(json.loads(bytes(r["value"])), sort_keys=True) for r in rows)
    want = sorted(json.dumps({k: d[k] for k in MESSAGE_FIELDS}, sort_keys=True) for d in docs)
    assert sent == want


def test_publish_observations_values_decode_to_their_fields(spark, sf0001):
    rows = pipelines.publish_observations(spark, sf0001).collect()
    assert rows
    for r in rows:
        decoded = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(decoded) == MESSAGE_FIELDS
        fields = {k: r[k] for k in MESSAGE_FIELDS}
        fields["created_at"] = r["created_at"].strftime("%Y-%m-%d %H:%M:%S")
        assert decoded == fields


def test_clean_wide_matches_clean_standard(spark, sf0001):
    wide = pipelines.clean_wide(spark, sf0001)
    standard = pipelines.clean_standard(spark, sf0001)
    assert wide.count() == standard.count() == wide.select("index").distinct().count()
    cols = ["id", "created_at", "hour", "city_id", "city", "country", "temp_F", "temp_C", "humidity"]
    assert wide.select(*cols).exceptAll(standard.select(*cols)).count() == 0
