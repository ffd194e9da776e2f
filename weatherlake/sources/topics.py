"""Observation topics: reading records as a stream and publishing messages.

With ``fmt="kafka"`` these use Spark's Kafka source and sink, whose options
pass straight through.  Any other format reads or writes a folder of files
holding the same columns as the Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), which is how topic contents
are archived and replayed without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.schemas import TOPIC_RECORD_SCHEMA
from weatherlake.sources import lake


def read_topic_stream(
    spark: SparkSession,
    source: str,
    topic: str,
    starting: str = "earliest",
    fmt: str = "parquet",
    options: dict | None = None,
    start_offsets: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of ``topic``'s records with the Kafka source's columns.

    For Kafka, ``source`` is the bootstrap servers; Kafka keeps the starting
    offsets in the query's checkpoint.  For files, ``source`` is a folder or
    glob of record files and other topics in them are filtered out.
    ``starting="latest"`` then skips every record present when the query
    first starts: the last offset of each topic partition is recorded once
    at ``start_offsets`` (a folder beside the checkpoint), and a restart
    reads it back, so records that arrived after the first start are kept.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .options(**opts)
            .load()
        )
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest' for file topics")
    stream = (
        # Files may arrive late with an old time; by default Spark skips those older than a week.
        spark.readStream.format(fmt)
        .schema(TOPIC_RECORD_SCHEMA)
        .option("maxFileAge", "36500d")
        .options(**opts)
        .load(source)
    ).where(F.col("topic") == F.lit(topic))
    if starting == "latest":
        if start_offsets is None:
            raise ValueError("starting='latest' on a file topic needs start_offsets")
        stream = _after_start(spark, stream, source, topic, fmt, start_offsets)
    return stream


def _after_start(
    spark: SparkSession, stream: DataFrame, source: str, topic: str, fmt: str, store: str
) -> DataFrame:
    """Records after the last offset each topic partition had when the query first started."""
    if not lake.exists(spark, store):
        ends = (
            spark.read.format(fmt)
            .schema(TOPIC_RECORD_SCHEMA)
            .load(source)
            .where(F.col("topic") == F.lit(topic))
            .groupBy("partition")
            .agg(F.max("offset").alias("end"))
        )
        ends.write.mode("errorifexists").parquet(store)
    # One row per topic partition, so the whole table is a small literal map.
    pairs = spark.read.parquet(store).collect()
    if not pairs:
        return stream
    ends_map = F.create_map(*[F.lit(x) for r in pairs for x in (r["partition"], r["end"])])
    return stream.where(F.col("offset") > F.coalesce(ends_map[F.col("partition")], F.lit(-1)))


def publish(records: DataFrame, target: str, topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publishes ``key``/``value`` records (and any extra columns, for file topics) to ``topic``.

    For Kafka, ``target`` is the bootstrap servers and only key and value
    are sent.  For files, records are appended to the folder ``target`` with
    the columns of the Kafka source.  Records without a position get
    partition 0 and offsets above those the folder holds; they rise but may
    leave gaps.  A file topic takes one publisher at a time.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("topic", topic)
            .options(**opts)
            .save()
        )
        return
    placed = records.withColumn("topic", F.lit(topic))
    if "offset" not in records.columns:
        placed = placed.withColumns(
            {
                "partition": F.lit(0),
                "offset": F.lit(_next_offset(records.sparkSession, target, fmt)) + F.monotonically_increasing_id(),
                "timestamp": F.current_timestamp(),
                "timestampType": F.lit(0),
            }
        )
    placed.write.mode("append").format(fmt).options(**opts).save(target)


def _next_offset(spark: SparkSession, target: str, fmt: str) -> int:
    """One above the greatest offset in partition 0 of a file topic."""
    if not lake.exists(spark, target):
        return 0
    held = spark.read.format(fmt).schema(TOPIC_RECORD_SCHEMA).load(target).where("partition = 0")
    return held.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]


def unkeyed(values: DataFrame, value: str = "value") -> DataFrame:
    """Records with no key, as producers of observations send them."""
    rest = [c for c in values.columns if c != value]
    return values.select(F.lit(None).cast("binary").alias("key"), F.col(value).alias("value"), *rest)
