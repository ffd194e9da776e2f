"""Schemas and column orders shared by batch and streaming jobs.

One observation is one town's weather at one moment.  It travels as an
11-field JSON message, is stored as a document with an ``_id`` and is
cleaned into three output shapes: *standard* (15 columns), *wide*
(20 columns) and *serving* (9 columns).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The eleven keys of an observation message, in the order producers write them.
MESSAGE_FIELDS = [
    "created_at",
    "city_id",
    "city_name",
    "lat",
    "lon",
    "country",
    "temp",
    "max_temp",
    "min_temp",
    "feels_like",
    "humidity",
]

# The four kelvin temperatures of an observation.
KELVIN_FIELDS = ["temp", "max_temp", "min_temp", "feels_like"]

# JSON kind each message field must have when it is not null.
FIELD_KINDS = {
    "created_at": "clock",
    "city_id": "integer",
    "city_name": "string",
    "lat": "number",
    "lon": "number",
    "country": "string",
    "temp": "number",
    "max_temp": "number",
    "min_temp": "number",
    "feels_like": "number",
    "humidity": "integer",
}

# Spark type of each typed observation field.
FIELD_TYPES = {
    "created_at": TimestampNTZType(),
    "city_id": LongType(),
    "city_name": StringType(),
    "lat": DoubleType(),
    "lon": DoubleType(),
    "country": StringType(),
    "temp": DoubleType(),
    "max_temp": DoubleType(),
    "min_temp": DoubleType(),
    "feels_like": DoubleType(),
    "humidity": IntegerType(),
}

# Clock readings are written as this pattern, with no zone.
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

STORED_DOC_SCHEMA = StructType(
    [
        StructField("_id", StringType()),
        StructField("created_at", StringType()),
        StructField("city_id", LongType()),
        StructField("city_name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("country", StringType()),
        StructField("temp", DoubleType()),
        StructField("max_temp", DoubleType()),
        StructField("min_temp", DoubleType()),
        StructField("feels_like", DoubleType()),
        StructField("humidity", IntegerType()),
    ]
)

CITY_SCHEMA = StructType(
    [
        StructField("city_id", LongType()),
        StructField("city_name", StringType()),
        StructField("country_code", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

COUNTRY_SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField("country_name", StringType()),
    ]
)

# Columns of a topic record as Spark's Kafka source exposes them.
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

API_RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("city_query", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

LANDING_LINE_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("line", StringType()),
    ]
)

# Typed raw document as the landing scan reads it (city_name is not kept).
RAW_COLUMNS = [
    "_id",
    "created_at",
    "city_id",
    "lat",
    "lon",
    "country",
    "temp",
    "max_temp",
    "min_temp",
    "feels_like",
    "humidity",
]

STANDARD_COLUMNS = [
    "created_at",
    "city_id",
    "lat",
    "lon",
    "country",
    "temp",
    "max_temp",
    "min_temp",
    "feels_like",
    "humidity",
    "id",
    "city",
    "temp_F",
    "temp_C",
    "hour",
]

WIDE_COLUMNS = [
    "index",
    "id",
    "created_at",
    "month",
    "day",
    "hour",
    "city_id",
    "city",
    "country",
    "lat",
    "lon",
    "humidity",
    "min_temp_F",
    "temp_F",
    "max_temp_F",
    "feels_like_F",
    "min_temp_C",
    "temp_C",
    "max_temp_C",
    "feels_like_C",
]

SERVING_COLUMNS = [
    "created_at",
    "hour",
    "country",
    "city",
    "lat",
    "lon",
    "temp_F",
    "temp_C",
    "humidity",
]

DOCUMENT_COLUMNS = ["_id", "partition", "offset"] + MESSAGE_FIELDS

REJECT_REASONS = ["malformed", "missing_key", "bad_type"]
