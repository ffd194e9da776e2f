"""Alarms for towns that fall silent, from the live topic.

A town's state holds the runs of its messages: stretches without a pause of the alarm's length.
What lies between two runs was a silence.  A timer on the topic's own clock ends the last run, so
the alarm is raised while the town is still silent.  Messages may arrive in any order: one that
turns up late joins or extends runs and thereby takes back or shortens what was reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from weatherlake.operators.lookups import add_city
from weatherlake.operators.messages import classified
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming.queries import start_query, use_rocksdb_state, with_persisted_batch

#: Times are microseconds since 1970; ``day`` splits the table of silences.
SILENCES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("city_id", "last_seen", "ended_at")] + [T.StructField("day", T.IntegerType())]
)
DAY = 86_400_000_000
#: How far behind the latest record a message may be and still count; Spark drops older ones.
LATEST_DAYS = 3_650


def joined_runs(start: np.ndarray, end: np.ndarray, pause: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of messages from shorter ones in any order: those less than ``pause`` apart become one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    apart = start[1:] - reach[:-1] >= pause
    return start[np.r_[True, apart]], reach[np.r_[apart, True]]


def _runs_of_batches(pause: int):
    """Each town's runs within a batch, so that a busy town sends few rows to its state.

    A row without a town tells the time even if no message of the batch was accepted.
    """

    def rows(town: int | None, start: np.ndarray, end: np.ndarray, clock: int) -> pa.RecordBatch:
        times = pa.array(np.full(len(start), clock)).cast(pa.timestamp("us", "UTC"))
        return pa.record_batch({"city_id": pa.array([town] * len(start), pa.int64()), "start": start, "end": end, "clock": times})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            clock = batch.column("at").to_numpy().max()
            yield rows(None, np.array([clock]), np.array([clock]), clock)
            known = batch.filter(batch.column("city_id").is_valid())
            city, at = (known.column(c).to_numpy() for c in ("city_id", "at"))
            order = np.argsort(city, kind="stable")
            towns, first = np.unique(city[order], return_index=True)
            for town, times in zip(towns.tolist(), np.split(at[order], first[1:])):
                yield rows(town, *joined_runs(times, times, pause), clock)

    return run


def _silences(start: np.ndarray, end: np.ndarray, alarmed: bool) -> dict[int, int | None]:
    """When each silence began and ended; the last one is still going on if its alarm was raised."""
    found: dict[int, int | None] = dict(zip(end[:-1].tolist(), start[1:].tolist()))
    return found | {int(end[-1]): None} if alarmed else found


def _follow_town(pause: int):
    """Updates a town's runs and returns the silences that are new, have changed or turned out wrong."""

    # The watermark runs this far behind the clock, and so do the timers.
    behind = LATEST_DAYS * DAY // 1_000

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):
            return
        before: dict[int, int | None] = {}
        start = end = np.zeros(0, np.int64)
        if state.exists:
            held, alarmed = state.get
            start, end = np.frombuffer(held, np.int64).reshape(2, -1)
            before = _silences(start, end, alarmed)
        if not state.hasTimedOut:
            for frame in frames:
                start, end = joined_runs(np.r_[start, frame["start"]], np.r_[end, frame["end"]], pause)
        due = -(-(int(end[-1]) + pause) // 1_000) - behind
        alarmed = state.hasTimedOut or due <= state.getCurrentWatermarkMs()
        state.update((np.stack([start, end]).tobytes(), bool(alarmed)))
        if not alarmed:
            state.setTimeoutTimestamp(due - 1)  # fires once the watermark has passed it
        after = _silences(start, end, alarmed)
        changed = [(key[0], at, until, False) for at, until in after.items() if before.get(at, 0) != until]
        changed += [(key[0], at, None, True) for at in before.keys() - after.keys()]
        columns = dict(zip(("city_id", "last_seen", "ended_at", "wrong"), zip(*changed))) if changed else {}
        yield pd.DataFrame({c: pd.Series(columns.get(c, ()), dtype=t) for c, t in zip(("city_id", "last_seen", "ended_at", "wrong"), ("int64", "int64", "Int64", "bool"))})

    return follow


def changed_silences(records: DataFrame, hours: float) -> DataFrame:
    """A stream of changes to the towns' silences; ``wrong`` ones are to be taken back.

    The clock that raises alarms is the greatest broker time of any record, read or rejected.
    """
    pause = int(hours * 3_600_000_000)
    town = F.when(F.col("reason") == "accepted", F.col("city_id")).cast("long")
    times = classified(records).select(town.alias("city_id"), F.unix_micros("timestamp").alias("at"))
    runs = times.mapInArrow(_runs_of_batches(pause), "city_id long, start long, end long, clock timestamp")
    runs = runs.withWatermark("clock", f"{LATEST_DAYS} days")
    return runs.groupBy("city_id").applyInPandasWithState(
        _follow_town(pause),
        "city_id long, last_seen long, ended_at long, wrong boolean",
        "runs binary, alarmed boolean",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def watch_silences(records: DataFrame, target: str, checkpoint: str, hours: float = 3, available_now: bool = True) -> StreamingQuery:
    """Keeps the table of silences at ``target`` up to date from the topic.

    A silence is known by its town and the message before it, so a batch that runs again after a
    stop writes the same rows: no alarm, and no end of one, is lost or repeated.
    """
    use_rocksdb_state(records.sparkSession)
    table = VersionedTable(records.sparkSession, target, "day")

    def write(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.withColumn("day", F.floor(F.col("last_seen") / DAY).cast("int"))
        days = [r["day"] for r in changed.select("day").distinct().collect()]  # dates of silences that changed
        if days:
            held = table.read(SILENCES, days).join(changed, ["city_id", "last_seen"], "left_anti")
            table.replace(held.unionByName(changed.where("NOT wrong").drop("wrong")), days)

    writer = changed_silences(records, hours).writeStream.outputMode("update").foreachBatch(with_persisted_batch(write))
    return start_query(writer, checkpoint, available_now)


def read_silences(spark: SparkSession, target: str, cities: DataFrame, hours: float = 3) -> DataFrame:
    """All silences with the town's name and the time of the alarm; ``ended_at`` is NULL while one goes on."""
    found = add_city(VersionedTable(spark, target, "day").read(SILENCES), cities)
    due = F.col("last_seen") + int(hours * 3_600_000_000)
    return found.select(
        "city_id",
        "city",
        F.timestamp_micros("last_seen").alias("last_seen"),
        F.timestamp_micros(due).alias("alarm_at"),
        F.timestamp_micros("ended_at").alias("ended_at"),
    )
