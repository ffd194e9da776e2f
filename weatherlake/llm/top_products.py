"""Exact top-k search by inner product, from the longest vectors to the shortest."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that are compared at once.
BLOCK = 2_048
QUERY_BLOCK = 512
#: Vectors that one task holds while all queries pass by, on average.
GROUP = 16_384
#: Leading dimensions of the rotated vectors whose products are summed before the bound is tried.
LEADING = 16
#: Longer vectors are not rotated: the rotation has the square of this many cells.
MOST_ROTATED = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)
    )


def _matrix(lists: pa.Array, dimension: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), dimension)


def principal_rotation(vectors: DataFrame, dimension: int) -> np.ndarray:
    """The right singular vectors of all ``vector`` rows, largest singular value first.

    They are the eigenvectors of the summed outer products, which tasks add up on their own.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            rows = _matrix(batch.column(0), dimension).astype(np.float64)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(dimension**2, dtype=np.int64), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    gram = np.zeros(dimension**2)
    for cell, value in cells.collect():  # dimension squared rows
        gram[cell] = value
    return np.linalg.eigh(gram.reshape(dimension, dimension))[1][:, ::-1]


class Block(NamedTuple):
    """Vectors of one dimension with what bounds their products."""

    ids: np.ndarray
    vectors: np.ndarray
    leading: np.ndarray  # the first components after the rotation
    rest: np.ndarray  # length of the others
    length: np.ndarray

    def take(self, rows: np.ndarray) -> Block:
        return Block(*(x[rows] for x in self))


def _blocks(rows: pa.RecordBatch, size: int, rotation: np.ndarray) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Cuts rows into blocks of one dimension each, in their order, beside the rows themselves."""
    dimensions = np.asarray(rows.column("vector").value_lengths())
    for dimension in np.unique(dimensions):
        same = rows.filter(pa.array(dimensions == dimension))
        for at in range(0, same.num_rows, size):
            part = same.slice(at, size)
            vectors = _matrix(part.column("vector"), dimension)
            turned = vectors @ rotation if dimension == len(rotation) else vectors.astype(np.float64)
            rest = np.linalg.norm(turned[:, LEADING:], axis=1)
            length = np.linalg.norm(vectors.astype(np.float64), axis=1)
            yield Block(part.column("id").to_numpy(), vectors, turned[:, :LEADING], rest, length), part


def _best(query: np.ndarray, vector_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best scores, ties to the smaller id."""
    order = np.lexsort((vector_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def block_scores(queries: Block, least: np.ndarray, held: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a query and a vector whose product may reach the query's ``least``, with products.

    The products of the leading rotated dimensions plus the lengths of the rests, multiplied,
    bound the whole from above (Cauchy-Schwarz); only pairs that pass are computed in integers.
    """
    bound = queries.leading @ held.leading.T
    bound += queries.rest[:, None] * held.rest
    slack = 1e-9 * queries.length * held.length.max(initial=0) + 1e-6
    i, j = np.nonzero(bound >= (least - slack)[:, None])
    score = np.empty(len(i), np.int64)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        score[part] = np.einsum("ij,ij->i", queries.vectors[i[part]], held.vectors[j[part]])
    return i, j, score


def search(queries: Block, least: np.ndarray, blocks: list[Block], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors in ``blocks``: position of the query, id and score.

    ``least`` is what a score must reach to matter.  Blocks come by descending length; each one
    raises ``least``, and once no query can reach its own, neither can the shorter vectors that follow.
    """
    least = least.copy()
    query, found, score = (np.zeros(0, np.int64) for _ in range(3))
    for held in blocks:
        open_ = np.flatnonzero(queries.length * held.length.max() * (1 + 1e-9) + 1e-6 >= least)
        if not len(open_):
            break
        i, j, product = block_scores(queries.take(open_), least[open_], held)
        i = open_[i]
        other = queries.ids[i] != held.ids[j]
        query, found, score = (
            np.concatenate(x) for x in ((query, i[other]), (found, held.ids[j[other]]), (score, product[other]))
        )
        best = _best(query, found, score, k)
        query, found, score = query[best], found[best], score[best]
        last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
        least[query[last]] = np.maximum(least[query[last]], score[last])
    return query, found, score


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner products, except the query itself.

    Both tables have ``id`` (long) and ``vector`` (array of long); rows with a null in either are
    ignored, and a query isn't compared with rows of its own id.  Vectors meet only those with as
    many components.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id and a query has fewer rows only if there are fewer vectors.

    The longest vectors of all give every query a score that its answers must reach.  Then the
    vectors are dealt out in groups, as many as their number needs.  A task holds a group by
    descending length while the queries pass by, and stops where no vector can be long enough.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("length")
    vectors, queries = (x.where("id is not null and vector is not null").select("id", "vector", length) for x in (vectors, queries))
    sizes = vectors.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("rows"))
    total, common = sizes.agg(F.sum("rows"), F.max(F.struct("rows", "dimension"))["dimension"]).first()
    groups = (total or 0) // GROUP + 1
    usual = vectors.where(F.size("vector") == (common or 0))
    rotation = principal_rotation(usual, common) if common and common <= MOST_ROTATED else np.zeros((0, 0))
    first = usual.orderBy(F.desc("length"), "id").limit(BLOCK).toArrow()
    first_ids = first["id"].to_numpy()
    longest = np.array(first["vector"].to_pylist(), dtype=np.float64).reshape(len(first), common or 0)

    def with_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the k-th best score among the longest vectors."""
        for batch in batches:
            for block, part in _blocks(batch, QUERY_BLOCK, rotation):
                least = np.full(part.num_rows, -np.inf)
                if block.vectors.shape[1] == longest.shape[1] and len(longest) >= k:
                    scores = block.vectors @ longest.T
                    scores[block.ids[:, None] == first_ids] = -np.inf
                    least = np.partition(scores, -k, axis=1)[:, -k]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least)], [*part.schema.names, "least"])

    asked = queries.mapInArrow(with_least, "id bigint, vector array<bigint>, length double, least double").select(
        "*", F.lit(True).alias("asked"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group")
    )
    held = vectors.select(
        "*", F.lit(None).cast("double").alias("least"), F.lit(False).alias("asked"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
    )
    dealt = held.unionByName(asked).repartition("group").sortWithinPartitions("group", "asked", F.desc("length"), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, {}
        for batch in batches:
            step = batch.column("group").to_numpy() * 2 + batch.column("asked").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, step[1:] != step[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(step)]):
                group, asks = divmod(int(step[start]), 2)
                if group != current:
                    current, blocks = group, {}
                for block, part in _blocks(batch.slice(start, end - start), QUERY_BLOCK if asks else BLOCK, rotation):
                    same = blocks.setdefault(block.vectors.shape[1], [])
                    if asks:
                        query, found, score = search(block, part.column("least").to_numpy(), same, k)
                        yield pa.record_batch({"query_id": block.ids[query], "vec_id": found, "score": score})
                    else:
                        same.append(block)

    found = dealt.mapInArrow(compare, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
