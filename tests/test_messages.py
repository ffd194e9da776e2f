"""Message classification, decoding and keyed appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weatherlake.operators import messages
from weatherlake.schemas import TOPIC_RECORD_SCHEMA

GOOD = (
    '{"created_at": "2022-01-11 10:05:00", "city_id": 104, "city_name": "Berwald", "lat": 52.5, '
    '"lon": 13.5, "country": "DE", "temp": 273.15, "max_temp": 274.15, "min_temp": 272.15, '
    '"feels_like": 271.15, "humidity": 80}'
)

# Made-up topic messages and the outcome each must get.
CASES = [
    (GOOD, "accepted"),
    (GOOD.replace('"humidity": 80', '"humidity": null'), "accepted"),
    (GOOD.replace("}", ', "source": "poller-1"}'), "accepted"),
    (GOOD.replace(', "humidity": 80', ""), "missing_key"),
    (GOOD.replace('"temp": 273.15', '"temp": "warm"'), "bad_type"),
    (GOOD.replace('"humidity": 80', '"humidity": 80.0'), "bad_type"),
    (GOOD.replace('"humidity": 80', '"humidity": 3000000000'), "bad_type"),
    (GOOD.replace('"city_id": 104', f'"city_id": {2**70}'), "bad_type"),
    (GOOD.replace('"city_name": "Berwald"', '"city_name": 5'), "bad_type"),
    (GOOD.replace("2022-01-11 10:05:00", "2022-01-11T10:05:00"), "bad_type"),
    (GOOD[:40], "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("[1, 2]", "malformed"),
    ("hello", "malformed"),
    (GOOD + " junk", "malformed"),
]


def records(spark, values):
    ts = dt.datetime(2024, 3, 1)
    rows = [
        (None, None if v is None else v.encode("utf-8"), "weather.current", 0, i, ts, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_each_message_gets_its_outcome(spark):
    got = messages.classified(records(spark, [v for v, _ in CASES])).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [want for _, want in CASES]


def test_accepted_fields_are_typed(spark):
    row = messages.validate_messages(records(spark, [GOOD])).first()
    assert row["created_at"] == dt.datetime(2022, 1, 11, 10, 5) and row["city_id"] == 104
    assert row["humidity"] == 80 and row["temp"] == 273.15


def test_accepted_plus_rejected_equals_input(spark):
    recs = records(spark, [v for v, _ in CASES])
    summary = {r["reason"]: r["messages"] for r in messages.reject_summary(recs).collect()}
    assert sum(summary.values()) == len(CASES) and set(summary) == set(messages.OUTCOMES)


def test_decode_keeps_unparsable_text_aside(spark):
    got = messages.decode_message(records(spark, [GOOD, GOOD[:40], "", None])).orderBy("offset").collect()
    assert got[0]["corrupt"] is None and got[0]["city_name"] == "Berwald"
    assert got[1]["corrupt"] == GOOD[:40] and got[1]["city_name"] is None
    assert got[2]["corrupt"] == "" and got[3]["corrupt"] is None


def test_encode_then_validate_round_trips(spark):
    recs = records(spark, [GOOD, GOOD.replace('"humidity": 80', '"humidity": null')])
    fields = messages.validate_messages(recs)
    encoded = fields.select(
        F.lit(None).cast("binary").alias("key"),
        messages.encode_message({k: F.col(k) for k in fields.columns[2:]}).alias("value"),
        F.lit("weather.current").alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    again = messages.validate_messages(encoded)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fields.collect()))
