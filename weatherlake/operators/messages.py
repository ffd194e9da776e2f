"""Checking, decoding and encoding observation messages.

Every message is classified once, first match wins:

* ``malformed``: NULL, empty, not JSON, or not a JSON object;
* ``missing_key``: one of the eleven observation keys is absent;
* ``bad_type``: a present, non-null value has the wrong kind;
* ``accepted`` otherwise (null values are accepted).

Classification is a narrow per-row expression, so it runs inside the scan
stage of batch and streaming queries alike.  Removing replayed reads of a
log position is a keyed de-duplication, one shuffle on (topic, partition,
offset) whose keys are spread evenly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.functions import json_fields as jf
from weatherlake.functions.clock import whole_second
from weatherlake.functions.ids import replay_safe_id
from weatherlake.functions.text import message_text
from weatherlake.schemas import CLOCK_FORMAT, MESSAGE_FIELDS, REJECT_REASONS

POSITION = ["topic", "partition", "offset"]
OUTCOMES = ["accepted", *REJECT_REASONS]

# Where each observation field sits in a provider reply.
REPLY_PATHS = {
    "city_id": "id",
    "city_name": "name",
    "lat": "coord.lat",
    "lon": "coord.lon",
    "country": "sys.country",
    "temp": "main.temp",
    "max_temp": "main.temp_max",
    "min_temp": "main.temp_min",
    "feels_like": "main.feels_like",
    "humidity": "main.humidity",
}


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def checked_fields(records: DataFrame) -> DataFrame:
    """Topic records plus ``__text``, the per-field checks and the typed fields (see ``with_typed_fields``)."""
    parsed = records.withColumn("__text", message_text("value"))
    parsed = parsed.withColumn("__v", jf.parse_json_text(F.col("__text")))
    return jf.with_typed_fields(parsed, "__v", {k: k for k in MESSAGE_FIELDS}, text="__text")


def _reason() -> Column:
    missing = _any([~F.col(f"__has_{k}") for k in MESSAGE_FIELDS])
    wrong = _any([F.col(f"__bad_{k}") for k in MESSAGE_FIELDS])
    return (
        F.when(F.col("__text").isNull() | ~F.col("__object"), F.lit("malformed"))
        .when(missing, F.lit("missing_key"))
        .when(wrong, F.lit("bad_type"))
        .otherwise(F.lit("accepted"))
    )


def classified(records: DataFrame) -> DataFrame:
    """Topic records plus ``__text``, ``reason`` (the outcome) and the eleven typed fields.

    Fields hold their values for accepted messages and are NULL otherwise.
    """
    checked = checked_fields(records).withColumn("reason", _reason())
    accepted = F.col("reason") == F.lit("accepted")
    fields = [F.when(accepted, F.col(k)).alias(k) for k in MESSAGE_FIELDS]
    return jf.fence(checked.select(*records.columns, "__text", "reason", *fields))


def validate_messages(records: DataFrame) -> DataFrame:
    """Accepted messages with their typed fields, repeated reads kept; extra keys dropped."""
    return (
        classified(records)
        .where(F.col("reason") == F.lit("accepted"))
        .select("partition", "offset", *MESSAGE_FIELDS)
    )


def replay_dedup(records: DataFrame) -> DataFrame:
    """One record per log position (topic, partition, offset)."""
    return records.distinct()  # copies at one position are equal


def message_rejects(records: DataFrame) -> DataFrame:
    """Rejected log positions, once each, with the reason and the message text.

    Rejects are a small share of the topic, so they are filtered before the
    de-duplication shuffle.
    """
    rejected = classified(records).where(F.col("reason") != F.lit("accepted"))
    return replay_dedup(rejected).select(
        "partition", "offset", "reason", F.col("__text").alias("value")
    )


def reject_summary(records: DataFrame) -> DataFrame:
    """Count of distinct log positions per outcome; all four outcomes always appear."""
    # Copies at one position are equal, so de-duplicating the (position, outcome)
    # pairs is a plain hash aggregate with no per-group buffer.
    outcomes = classified(records).select(*POSITION, "reason").distinct()
    counts = outcomes.agg(
        *[F.count_if(F.col("reason") == F.lit(o)).alias(o) for o in OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.select(F.expr(f"stack({len(OUTCOMES)}, {pairs}) AS (reason, messages)"))


def arrival_delay(records: DataFrame, utc_offset_hours: int = 1) -> DataFrame:
    """Accepted log positions per whole hour from reading to arrival, and the share arrived by then.

    ``created_at`` is a local clock ``utc_offset_hours`` ahead of UTC.
    """
    clock = F.col("created_at")
    seconds = (
        F.datediff(clock, F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400
        + F.hour(clock) * 3_600 + F.minute(clock) * 60 + F.second(clock)
    )
    micros = F.unix_micros("timestamp") - (seconds - utc_offset_hours * 3_600) * 1_000_000
    accepted = classified(records).where((F.col("reason") == "accepted") & clock.isNotNull())
    delays = accepted.select(*POSITION, F.floor(micros / 3_600_000_000).alias("delay_hours")).distinct()
    counts = delays.groupBy("delay_hours").agg(F.count("*").alias("messages"))
    # One row per hour of delay from here on.
    so_far = F.sum("messages").over(Window.orderBy("delay_hours"))
    return counts.select("delay_hours", "messages", (so_far / F.sum("messages").over(Window.partitionBy())).alias("arrived"))


def decode_message(records: DataFrame) -> DataFrame:
    """Typed fields of every record, with unparsable text kept aside in ``corrupt``.

    A JSON object whose present, non-null values all have the right kind
    gives its fields (a missing key gives NULL); anything else gives NULL
    fields and ``corrupt`` = the text.  A NULL value gives NULL ``corrupt``.
    """
    checked = checked_fields(records)
    wrong = _any([F.col(f"__bad_{k}") for k in MESSAGE_FIELDS])
    checked = checked.withColumn("__decodable", F.col("__object") & ~wrong)
    fields = [F.when(F.col("__decodable"), F.col(k)).alias(k) for k in MESSAGE_FIELDS]
    return checked.select(
        "partition",
        "offset",
        *fields,
        F.when(~F.col("__decodable"), F.col("__text")).alias("corrupt"),
    )


def to_documents(accepted: DataFrame) -> DataFrame:
    """Accepted messages as documents with a replay-safe ``_id`` per log position."""
    return accepted.select(
        replay_safe_id("topic", "partition", "offset").alias("_id"),
        "partition",
        "offset",
        *MESSAGE_FIELDS,
    )


def encode_message(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON object of the eleven observation fields in order, nulls written as null.

    A TIMESTAMP_NTZ ``created_at`` is written as ``yyyy-MM-dd HH:mm:ss``.
    """
    return F.to_json(
        F.struct(*[fields[k].alias(k) for k in MESSAGE_FIELDS]),
        {"ignoreNullFields": "false", "timestampNTZFormat": CLOCK_FORMAT},
    ).cast("binary")


def flattened_replies(replies: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Provider replies classified and flattened into observation fields.

    ``reason`` is NULL for a reply holding all ten fields (a null value
    counts as present), ``malformed`` when the body is NULL or not a JSON
    object, and ``missing_key`` otherwise.  ``created_at`` is the fetch time
    truncated to the whole second.  The columns in ``keep`` come first.
    """
    parsed = replies.withColumn("__v", jf.parse_json_text(F.col("body")))
    is_object = jf.top_kind(F.col("body")) == F.lit("{")
    checked = jf.with_typed_fields(parsed, "__v", REPLY_PATHS, is_object=is_object, text="body")
    missing = _any([~F.col(f"__has_{k}") for k in REPLY_PATHS])
    reason = F.when(~F.col("__object"), F.lit("malformed")).when(missing, F.lit("missing_key"))
    return checked.select(
        *keep,
        reason.alias("reason"),
        whole_second("fetched_at").alias("created_at"),
        *REPLY_PATHS,
    )


def flatten_payload(replies: DataFrame) -> DataFrame:
    """The ten observation fields of every complete provider reply, renamed."""
    flat = flattened_replies(replies).where(F.col("reason").isNull())
    return flat.select("response_id", *[k for k in MESSAGE_FIELDS if k != "created_at"])


def observation_messages(flattened: DataFrame) -> DataFrame:
    """Complete flattened replies as messages: the eleven fields and the encoded ``value``."""
    flat = flattened.where(F.col("reason").isNull())
    value = encode_message({k: F.col(k) for k in MESSAGE_FIELDS})
    return flat.select("response_id", *MESSAGE_FIELDS, value.alias("value"))


def reply_rejects(flattened: DataFrame) -> DataFrame:
    """Flattened replies that give no message, with the reason."""
    return flattened.where(F.col("reason").isNotNull()).select("response_id", "reason")
