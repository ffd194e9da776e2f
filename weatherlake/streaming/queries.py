"""Structured Streaming queries over the observation topic.

All queries share the batch transforms of ``weatherlake.operators``.  Each
one keeps a checkpoint, so a stopped query resumes where it left off; with
``available_now=True`` a run drains the input present at start and stops,
which is how scheduled jobs process a topic incrementally.

Exactly once per log position: sinks that append keyed rows go through
``foreachBatch`` and ``append_new``, which writes only positions the table
does not hold.  A micro-batch re-run after a failure, a position read
twice, or a replay from an older offset therefore never adds a second row,
and no streaming de-duplication state has to grow with the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherlake.functions.clock import calendar_date
from weatherlake.functions.ids import replay_safe_id
from weatherlake.functions.stats import mean_from_sums, scaled_sum
from weatherlake.functions.text import message_text, space_tokens
from weatherlake.operators.aggregates import MEASURES, SCALE
from weatherlake.operators.messages import classified, to_documents
from weatherlake.operators.shapes import standard_shape
from weatherlake.schemas import RAW_COLUMNS
from weatherlake.sources.versions import VersionedTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (on local disk, spilling, checkpointed) unless a provider is set.

    The in-memory default holds every key on the JVM heap, which a running
    count over an open vocabulary outgrows.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_query(writer, checkpoint: str, available_now: bool, query_name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def with_persisted_batch(fn):
    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, epoch_id)
        finally:
            batch.unpersist()

    return run


def topic_capture(
    records: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Writes every record of the stream, repeats included, to a Parquet folder."""
    writer = records.writeStream.format("parquet").option("path", target).outputMode("append")
    return start_query(writer, checkpoint, available_now)


def word_counts(records: DataFrame) -> DataFrame:
    """Running count of every space-separated token of the message text."""
    tokens = records.select(F.explode(space_tokens(message_text("value"))).alias("word"))
    return tokens.groupBy("word").count()


def word_count(
    records: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the full token count table at ``target`` (a ``VersionedTable``), replaced after every micro-batch.

    Counts are never evicted.  Each micro-batch replaces the table with the
    complete counts, so re-running a batch after a failure writes the same
    table again.
    """
    use_rocksdb_state(records.sparkSession)
    table = VersionedTable(records.sparkSession, target)

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.replace(batch)

    writer = word_counts(records).writeStream.outputMode("complete").foreachBatch(write)
    return start_query(writer, checkpoint, available_now)


def relayed_records(records: DataFrame) -> DataFrame:
    """Records as the second topic holds them."""
    return records.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value"
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    """Rows of the rejects table from classified messages."""
    rejected = checked.where(F.col("reason") != F.lit("accepted"))
    return rejected.select("partition", "offset", "reason", F.col("__text").alias("value"))


def cleaned_records(records: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Accepted messages in the standard shape, with their log position."""
    accepted = classified(records).where(F.col("reason") == F.lit("accepted"))
    raw = accepted.select(
        replay_safe_id("topic", "partition", "offset").alias("_id"), "partition", "offset", *RAW_COLUMNS[1:]
    )
    return standard_shape(raw, cities, countries, extra=("partition", "offset"))


def hourly_sums(cleaned: DataFrame) -> DataFrame:
    """Exact per-(date, hour, town) sums and counts of the three measures."""
    kept = cleaned.where(F.col("city").isNotNull() & F.col("created_at").isNotNull())
    aggs = []
    for c in MEASURES:
        aggs += [scaled_sum(c, SCALE[c]).alias(f"{c}__sum"), F.count(c).alias(f"{c}__n")]
    return kept.groupBy(calendar_date("created_at").alias("date"), "hour", "city").agg(*aggs)


def hourly_from_sums(sums: DataFrame) -> DataFrame:
    means = [mean_from_sums(F.col(f"{c}__sum"), F.col(f"{c}__n"), SCALE[c]).alias(c) for c in MEASURES]
    return sums.select("hour", "date", "city", *means)


def hourly_means(
    cleaned: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the hourly means table at ``target`` up to date from a stream of cleaned rows.

    Groups are never closed: a late message updates the hour of its own
    ``created_at`` however late it arrives.  State holds one row per
    (date, hour, town), which grows with calendar time and towns, not with
    the number of messages.  The table is a ``VersionedTable`` with a part per
    date; a micro-batch replaces only the dates whose means it changes, and a
    stop at any moment leaves all hours in place.
    """
    use_rocksdb_state(cleaned.sparkSession)
    table = VersionedTable(cleaned.sparkSession, target, "date")

    def write(batch: DataFrame, epoch_id: int) -> None:
        changed = hourly_from_sums(batch)
        days = [r["date"] for r in changed.select("date").distinct().collect()]
        held = table.read(changed.schema, days)
        table.replace(held.join(changed, ["date", "hour", "city"], "left_anti").unionByName(changed), days)

    writer = hourly_sums(cleaned).writeStream.outputMode("update").foreachBatch(with_persisted_batch(write))
    return start_query(writer, checkpoint, available_now)

