"""Steps that several operators share: cutting lineage, dealing out large groups, arrays of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(session: SparkSession) -> str:
    """The folder that the driver and all executors share: the session's ``spark.checkpoint.dir``."""
    folder = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder and read from there from now on.

    A lost executor then costs a reread, not a recomputation.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def deal_groups(rows: DataFrame, key: str, limit: int, salt: str) -> DataFrame:
    """``rows`` of every ``key`` that has at least two, dealt out for comparing all its rows.

    A key with more than ``limit`` rows is split into chunks by the hash of ``salt``, and every
    pair of chunks (one with itself, too) becomes a task group, so no group has over about twice
    the limit.  Adds ``group`` (rows are partitioned and sorted by it), ``chunk`` and ``alone``
    (true where a group holds one chunk: only then are pairs within a chunk new).
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / limit).cast("int")
    dealt = rows.join(sizes.select(key, chunks.alias("chunks")), key).withColumn(
        "chunk", F.pmod(F.xxhash64(salt, key), "chunks").cast("int")
    )
    paired = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    group = F.xxhash64(key, F.least("chunk", "partner"), F.greatest("chunk", "partner"))
    return (
        paired.select("*", group.alias("group"), (F.col("chunk") == F.col("partner")).alias("alone"))
        .drop("chunks", "partner")
        .repartition("group")
        .sortWithinPartitions("group")
    )


def over_whole_groups(
    work: Callable[[pa.Table], pa.RecordBatch], rows_at_once: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over rows sorted by ``group``: calls ``work`` on tables of whole groups.

    Small groups are handed over together; only the last group waits for its next rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= rows_at_once:
                table = pa.Table.from_batches(waiting)
                group = np.concatenate([np.asarray(x["group"]) for x in waiting])
                cut = int(np.searchsorted(group, group[-1]))
                if cut:
                    yield work(table.slice(0, cut))
                waiting, rows = table.slice(cut).to_batches(), rows - cut
        if rows:
            yield work(pa.Table.from_batches(waiting))

    return run


def merge_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of ``a[i]`` and ``b[i]``; ``label`` holds each member's smallest index."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, up := label[label]):
            label = up
