"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.llm.shared import stored


#: Keys that may hold over one in this many rows: there are no more of them than this, so they are
#: sent to every task, and their rows stay where they are.
MOST_HUBS = 10_000


def _look_up(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key`` (nulls where none).

    ``total`` is the number of rows or more.  Rows with a frequent key are joined without a
    shuffle, so a key that holds a third of them doesn't end up in one task.
    """
    hubs = rows.groupBy(key).count().where(F.col("count") * MOST_HUBS > total).select(key)
    at_hubs = rows.join(F.broadcast(hubs.join(values, key, "left")), key)
    elsewhere = rows.join(F.broadcast(hubs), key, "left_anti").join(values, key, "left")
    return at_hubs.unionByName(elsewhere)


def _with_least(links: DataFrame, end: str, total: int) -> DataFrame:
    """Adds ``least``, the smallest smaller neighbour of the node in column ``end`` (null: none)."""
    least = links.groupBy(F.col("node").alias("end")).agg(F.min("other").alias("least"))
    return _look_up(links.withColumn("end", F.col(end)), least, "end", total)


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Hangs every larger neighbour of a node on the smallest node of its neighbourhood."""
    return _with_least(links, "other", total).select("node", F.coalesce("least", "other").alias("other"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Hangs a node and its smaller neighbours on the smallest of them."""
    moved = F.when(F.col("other") > F.col("least"), F.col("other")).otherwise(F.col("node"))
    ends = _with_least(links, "node", total).select(F.explode(F.array("node", moved)).alias("node"), "least")
    return ends.withColumnRenamed("least", "other")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has two long columns, ``node`` and ``other``, in any order and with repeats; rows
    with a null or with two equal ends are ignored, and nodes without links are not returned.
    Large-star and small-star steps alternate until every node hangs directly on its root, which
    takes a few rounds (logarithmic in the size of the largest component).  The links stay
    distributed; only their count and checksum reach the driver.
    """
    links = stored(
        links.where("node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        hung = stored(_large_star(links, state[0]).distinct())
        links = stored(_small_star(hung, state[0]).distinct())
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(roots)


def name_components(members: DataFrame) -> DataFrame:
    """Adds ``name``, the smallest ``least`` of all members with the same ``component``."""
    members = stored(members)
    names = members.groupBy("component").agg(F.min("least").alias("name"))
    return _look_up(members, names, "component", members.count())
