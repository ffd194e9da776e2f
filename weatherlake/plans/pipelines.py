"""Ready-to-run jobs for the lake, the messages and the streams, over a data folder.

Like ``weatherlake.plans.jobs``, each function takes a Spark session and
the folder holding the input tables and returns a DataFrame.  Jobs that
write keep their lake, topics, tables and checkpoints in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they wrote,
read back.  Streaming jobs run with an ``availableNow`` trigger: they drain
the topic as it is at start and stop.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.functions.clock import report_label, run_label, whole_second
from weatherlake.functions.text import message_text as text_of
from weatherlake.functions.text import space_tokens
from weatherlake.operators import collection, messages
from weatherlake.plans import cleaning, incremental
from weatherlake.plans.jobs import RUN_DATE, work_folder
from weatherlake.schemas import DOCUMENT_COLUMNS, MESSAGE_FIELDS, STANDARD_COLUMNS, STORED_DOC_SCHEMA, TOPIC_RECORD_SCHEMA
from weatherlake.sources import documents, lake, landing, topics
from weatherlake.sources.tables import read_table
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming import alarms
from weatherlake.streaming import queries as streams

log = logging.getLogger(__name__)

OBSERVATION_TOPIC = "weather.current"
RELAY_TOPIC = "weather.relay"
REPLAY_TOPIC = "weather.replay"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def _dims(spark: SparkSession, folder: str):
    return read_table(spark, folder, "cities"), read_table(spark, folder, "countries")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _record_stream(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    # The topic's archived records: every file named topic_messages*.parquet in the folder.
    return topics.read_topic_stream(
        spark, f"{folder.rstrip('/')}/topic_messages*.parquet", OBSERVATION_TOPIC, starting
    )


def _new_lake(spark: SparkSession, job: str) -> str:
    root = f"{work_folder(spark, job)}/lake"
    lake.make_folder(spark, root)
    return root


# --- landing and lake ---


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported document, typed and stored as a table; logs how many lines were unreadable."""
    work = work_folder(spark, "json_scan")
    docs, observation = landing.scan_lines(_lines(spark, folder))
    docs.write.parquet(f"{work}/documents")
    counts = observation.get
    log.info("%s unreadable of %s exported lines", counts.get("unreadable_lines"), counts.get("lines"))
    return spark.read.schema(docs.schema).parquet(f"{work}/documents")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return landing.latest_snapshot(_lines(spark, folder))


def clean_standard(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    root = _new_lake(spark, "clean_standard")
    path = cleaning.clean_landing(_lines(spark, folder), *_dims(spark, folder), root, run_date)
    return spark.read.parquet(path).select(*STANDARD_COLUMNS)


def clean_wide(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    root = _new_lake(spark, "clean_wide")
    path = cleaning.clean_landing(_lines(spark, folder), *_dims(spark, folder), root, run_date, "wide")
    return spark.read.parquet(path)


def parquet_scan(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    root = _new_lake(spark, "parquet_scan")
    cleaning.clean_landing(_lines(spark, folder), *_dims(spark, folder), root, run_date)
    schema = spark.read.parquet(lake.dated_path(root, "cleansed", run_date)).schema
    return lake.read_layer(spark, root, "cleansed", run_date, schema)


def layer_write(
    spark: SparkSession, folder: str, layer: str = "trusted", run_date: dt.date = RUN_DATE
) -> DataFrame:
    root = _new_lake(spark, "layer_write")
    frame, _ = cleaning.cleaned(landing.newest_lines(_lines(spark, folder)), *_dims(spark, folder))
    path = lake.write_layer(frame, root, layer, run_date)
    return spark.read.schema(frame.schema).parquet(path)


def landing_export(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    root = _new_lake(spark, "landing_export")
    landing.export_landing(read_table(spark, folder, "stored_docs"), root, run_date)
    return landing.read_exported_documents(spark, root, run_date)


def refresh_reports(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    root = _new_lake(spark, "refresh_reports")
    docs = read_table(spark, folder, "stored_docs")
    paths = cleaning.refresh_reports(docs, *_dims(spark, folder), root, run_date)
    return spark.read.parquet(paths["trusted"])


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all exports in order of their dates and returns the report after the newest one."""
    root, lines = _new_lake(spark, "incremental_refresh"), _lines(spark, folder)
    path = None
    for (day,) in sorted(lines.select("snapshot_date").distinct().collect()):  # one row per export
        path = incremental.apply_export(lines.where(F.col("snapshot_date") == F.lit(day)), read_table(spark, folder, "cities"), root, day)
    if path is None:
        raise ValueError("no landing export to read")
    return spark.read.parquet(path)


def export_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.export_audit(_lines(spark, folder))


def restore_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the document table from all exports; what can't be used goes to a quarantine table."""
    work = work_folder(spark, "restore_collection")
    landing.landing_copies(_lines(spark, folder)).write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")  # the exports are parsed once for both tables
    copies.where("problem IS NOT NULL").select("snapshot_date", "problem", "text").write.parquet(f"{work}/quarantine")
    landing.newest_copies(copies).write.parquet(f"{work}/documents")
    return spark.read.schema(STORED_DOC_SCHEMA).parquet(f"{work}/documents")


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps one document per reading; a second table lists each removed id and the id kept for it."""
    work = work_folder(spark, "dedup_documents")
    docs = read_table(spark, folder, "stored_docs")
    collection.distinct_readings(docs).write.parquet(f"{work}/documents")
    kept = spark.read.parquet(f"{work}/documents")
    collection.removed_documents(docs, kept).write.parquet(f"{work}/removed")
    return kept


def date_labels(spark: SparkSession, folder: str) -> DataFrame:
    days = _lines(spark, folder).select("snapshot_date").distinct()
    return days.select(
        "snapshot_date",
        run_label("snapshot_date").alias("run_label"),
        report_label("snapshot_date").alias("report_label"),
    )


# --- messages ---


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.validate_messages(_records(spark, folder))


def decode_message(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_message(_records(spark, folder))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_rejects(_records(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return messages.reject_summary(_records(spark, folder))


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return messages.arrival_delay(_records(spark, folder))


def replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return messages.replay_dedup(_records(spark, folder))


def message_text(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).select(text_of("value").alias("value"), "timestamp")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    records = _records(spark, folder)
    return records.select(
        "partition", "offset", F.posexplode(space_tokens(text_of("value"))).alias("pos", "word")
    ).select("partition", "offset", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def encode_message(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "stored_docs")
    value = messages.encode_message({k: F.col(k) for k in MESSAGE_FIELDS})
    return docs.select("_id", value.alias("value"))


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    return messages.flatten_payload(read_table(spark, folder, "api_responses"))


def ingest_stamp(spark: SparkSession, folder: str) -> DataFrame:
    replies = read_table(spark, folder, "api_responses")
    return replies.select("response_id", whole_second("fetched_at").alias("created_at"))


def publish_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every complete reply to the observation topic; rejected replies go to a rejects table."""
    work = work_folder(spark, "publish_observations")
    messages.flattened_replies(read_table(spark, folder, "api_responses")).write.parquet(f"{work}/replies")
    replies = spark.read.parquet(f"{work}/replies")  # parsed once for messages, rejects and the result
    out = messages.observation_messages(replies)
    topics.publish(topics.unkeyed(out.select("response_id", "value")), f"{work}/topic", OBSERVATION_TOPIC)
    messages.reply_rejects(replies).write.mode("append").parquet(f"{work}/rejects")
    return out


def topic_publish(spark: SparkSession, folder: str, topic: str = REPLAY_TOPIC) -> DataFrame:
    """Publishes every stored observation as an unkeyed JSON message and returns the records written."""
    work = work_folder(spark, "topic_publish")
    docs = read_table(spark, folder, "stored_docs")
    value = messages.encode_message({k: F.col(k) for k in MESSAGE_FIELDS})
    topics.publish(topics.unkeyed(docs.select(value.alias("value"))), f"{work}/topic", topic)
    return spark.read.parquet(f"{work}/topic").select("key", "value", "topic")


def document_append(spark: SparkSession, folder: str) -> DataFrame:
    """Appends all accepted topic messages to a new document table and returns the table."""
    work = work_folder(spark, "document_append")
    checked = messages.classified(_records(spark, folder))
    docs = messages.to_documents(checked.where(F.col("reason") == F.lit("accepted")))
    target = f"{work}/documents"
    documents.append_new(docs, target, "partition", "offset", key="_id")
    return documents.read_table_in_order(spark, target, docs.schema)


# --- streams ---


# Each takes ``work``, the folder of its tables and checkpoint.  A later run with the same folder
# goes on where the last one stopped; without one, a run starts anew.


def topic_scan(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or work_folder(spark, "topic_scan")
    streams.topic_capture(_record_stream(spark, folder), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return documents.read_table_in_order(spark, f"{work}/out", TOPIC_RECORD_SCHEMA)


def stream_word_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or work_folder(spark, "stream_word_count")
    streams.word_count(_record_stream(spark, folder), f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    schema = streams.word_counts(_records(spark, folder)).schema
    return VersionedTable(spark, f"{work}/counts").read(schema)


def stream_relay(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or work_folder(spark, "stream_relay")
    streams.relay(_record_stream(spark, folder), f"{work}/{RELAY_TOPIC}", f"{work}/checkpoint").awaitTermination()
    schema = streams.relayed_records(_records(spark, folder)).schema
    return documents.read_table_in_order(spark, f"{work}/{RELAY_TOPIC}", schema)


def _ingest(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Runs the ingest and returns the classified messages, for the schemas of its tables."""
    streams.ingest(
        _record_stream(spark, folder), f"{work}/documents", f"{work}/rejects", f"{work}/checkpoint"
    ).awaitTermination()
    return messages.classified(_records(spark, folder))


def stream_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or work_folder(spark, "stream_ingest")
    schema = messages.to_documents(_ingest(spark, folder, work)).schema
    return documents.read_table_in_order(spark, f"{work}/documents", schema).select(*DOCUMENT_COLUMNS)


def stream_rejects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The rejects table the ingest stream keeps: each rejected log position once, with its reason."""
    work = work or work_folder(spark, "stream_rejects")
    schema = streams.rejected_records(_ingest(spark, folder, work)).schema
    return documents.read_table_in_order(spark, f"{work}/rejects", schema)


def stream_clean(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or work_folder(spark, "stream_clean")
    dims = _dims(spark, folder)
    streams.clean(_record_stream(spark, folder), *dims, f"{work}/cleansed", f"{work}/checkpoint").awaitTermination()
    schema = streams.cleaned_records(_records(spark, folder), *dims).schema
    return documents.read_table_in_order(spark, f"{work}/cleansed", schema).select(*STANDARD_COLUMNS)


def stream_hourly_means(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Cleans the topic as a stream, then keeps hourly means from the cleaned rows as a second stream."""
    work = work or work_folder(spark, "stream_hourly_means")
    cleansed, dims = f"{work}/cleansed", _dims(spark, folder)
    streams.clean(_record_stream(spark, folder), *dims, cleansed, f"{work}/clean_checkpoint").awaitTermination()
    schema = streams.cleaned_records(_records(spark, folder), *dims).schema
    lake.make_folder(spark, cleansed)  # missing while no message was accepted
    cleaned = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(cleansed)
    streams.hourly_means(cleaned, f"{work}/hourly", f"{work}/hourly_checkpoint").awaitTermination()
    hourly = streams.hourly_from_sums(streams.hourly_sums(spark.createDataFrame([], schema))).schema
    return VersionedTable(spark, f"{work}/hourly", "date").read(hourly)


def silence_alarms(spark: SparkSession, folder: str, work: str | None = None, hours: float = 3) -> DataFrame:
    """Each town's silences of some hours, from its last message before to the next one after."""
    work = work or work_folder(spark, "silence_alarms")
    found, checkpoint = f"{work}/silences", f"{work}/checkpoint"
    alarms.watch_silences(_record_stream(spark, folder), found, checkpoint, hours).awaitTermination()
    return alarms.read_silences(spark, found, read_table(spark, folder, "cities"), hours)
