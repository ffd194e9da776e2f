"""Hard negatives: vectors that score close to an anchor's positives but carry another label."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and anchors that are compared at once, and blocks of vectors that share a task.
BLOCK = 2_048
ANCHOR_BLOCK = 512
GROUP_BLOCKS = 8
#: One-bit codes of a vector; each describes what the ones before it leave over.
CODES = 4
#: Anchors whose estimates are summed at once, so that they stay in the processor's cache.
ROWS = 32
SEED = 20240311


@cache
def rotation(dimension: int) -> np.ndarray:
    """A random rotation; every task derives the same one."""
    return np.linalg.qr(np.random.default_rng((SEED, dimension)).normal(size=(dimension, dimension)))[0]


class Codes(NamedTuple):
    """One-bit codes of rotated vectors.

    ``scale`` is the alignment of a code with what it describes: code times scale is the nearest
    point to that in the code's direction.  The vector is the sum of these points and a rest.
    """

    bits: np.ndarray  # codes x vectors x words of 64 signs
    scale: np.ndarray  # codes x vectors
    coded: np.ndarray  # length of the sum
    rest: np.ndarray  # length of the rest
    length: np.ndarray


def encode(vectors: np.ndarray) -> Codes:
    dimension = vectors.shape[1]
    whole = rest = vectors @ rotation(dimension)
    bits, scale = [], []
    for _ in range(CODES):
        signs = np.zeros((len(rest), -(-dimension // 64) * 64), bool)
        signs[:, :dimension] = rest > 0
        bits.append(np.packbits(signs, axis=1).view(np.uint64))
        scale.append(np.abs(rest).sum(1) / np.sqrt(dimension))
        rest = rest - np.where(rest > 0, 1, -1) * (scale[-1] / np.sqrt(dimension))[:, None]
    norm = lambda x: np.linalg.norm(x, axis=1)
    return Codes(np.array(bits), np.array(scale), norm(whole - rest), norm(rest), norm(whole))


def intervals(a: Codes, b: Codes, rows: slice, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of some vectors of ``a`` with all of ``b``, and how far off they may be.

    Differing signs give the inner products of the codes.  What the estimate leaves out are the
    products with the rests, which can't exceed the lengths multiplied (Cauchy-Schwarz).
    """
    estimate = np.zeros((rows.stop - rows.start, b.bits.shape[1]))
    for other, other_scale in zip(b.bits, b.scale):
        inner = np.zeros_like(estimate)
        for own, own_scale in zip(a.bits[:, rows], a.scale[:, rows]):
            differing = np.bitwise_count(own[:, None, 0] ^ other[:, 0]).astype(np.int32)
            for word in range(1, own.shape[1]):
                differing += np.bitwise_count(own[:, None, word] ^ other[:, word])
            inner += own_scale[:, None] * (dimension - 2 * differing)
        estimate += inner * (other_scale / dimension)
    off = a.rest[rows, None] * b.length + a.coded[rows, None] * b.rest
    return estimate, off * (1 + 1e-9) + 1e-6


def _first(key: np.ndarray, score: np.ndarray, vector_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each key, ties to the smaller id."""
    order = np.lexsort((vector_id, -score, key))
    return order[np.arange(len(order)) - np.searchsorted(key[order], key[order]) < k]


class Anchors:
    """A block of anchors, the ranges of scores they look for, and the best matches so far."""

    def __init__(self, ids, labels, vectors, lows, highs, k: int, same_label: bool) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lows, self.highs = lows, highs  # anchors x ranges; empty ranges have low > high
        self.k, self.same_label = k, same_label
        self.codes = encode(vectors.astype(np.float64))
        self.key = self.score = self.found = np.zeros(0, np.int64)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: Codes) -> None:
        """Scores the vectors that may still be among an anchor's best."""
        ranges = self.lows.shape[1]
        counts = np.bincount(self.key, minlength=self.lows.size)
        least = self.lows.copy().ravel()
        full = counts >= self.k
        worst = np.full(self.lows.size, np.iinfo(np.int64).max)
        np.minimum.at(worst, self.key, self.score)
        least[full] = np.maximum(least[full], worst[full])
        some = self.lows <= self.highs
        low = np.where(some, least.reshape(self.lows.shape), np.iinfo(np.int64).max).min(1)
        high = np.where(some, self.highs, np.iinfo(np.int64).min).max(1)
        key, score, found = [self.key], [self.score], [self.found]
        for start in range(0, len(self.ids), ROWS):
            rows = slice(start, min(start + ROWS, len(self.ids)))
            estimate, off = intervals(self.codes, codes, rows, self.vectors.shape[1])
            open_ = (estimate + off >= low[rows, None]) & (estimate - off <= high[rows, None])
            open_ &= (self.labels[rows, None] == labels) == self.same_label
            open_ &= self.ids[rows, None] != ids
            i, j = np.nonzero(open_)
            exact = np.einsum("ij,ij->i", self.vectors[i + start], vectors[j])
            inside = (self.lows[i + start] <= exact[:, None]) & (exact[:, None] <= self.highs[i + start])
            pair, which = np.nonzero(inside)
            key.append((i[pair] + start) * ranges + which)
            score.append(exact[pair])
            found.append(ids[j[pair]])
        key, score, found = map(np.concatenate, (key, score, found))
        best = _first(key, score, found, self.k)
        self.key, self.score, self.found = key[best], score[best], found[best]

    def matches(self) -> pa.RecordBatch:
        anchor, which = np.divmod(self.key, self.lows.shape[1])
        return pa.record_batch({"anchor_id": self.ids[anchor], "range": which, "vec_id": self.found, "score": self.score})


def _blocks(size: int, columns: tuple[str, ...], coded: bool):
    """Packs rows into one row for each ``size`` of them; vectors of different lengths stay apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            for dimension in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dimension))
                for at in range(0, rows.num_rows, size):
                    part = rows.slice(at, size)
                    packed = {c: part.column(c).to_numpy() for c in ("id", "label")}
                    packed |= {c: part.column(c).flatten().to_numpy() for c in columns}
                    if coded:
                        codes = encode(packed["vector"].reshape(-1, dimension).astype(np.float64))
                        packed |= {"bits": codes.bits, "scales": np.concatenate([codes.scale, *(x[None] for x in codes[2:])])}
                    values = {"dimension": pa.array([dimension], pa.int32()), "first": [packed["id"][0]]}
                    yield pa.record_batch(values | {c: [x.tobytes()] for c, x in packed.items()})

    return run


def _best_matches(anchors: DataFrame, held: DataFrame, groups: int, k: int, same_label: bool) -> DataFrame:
    """For each range of each anchor the ``k`` highest scores in it: ``anchor_id``, ``range``, ``vec_id``, ``score``, ``rank``.

    Every block of anchors meets every group of blocks of vectors, and what it has found so far
    narrows what it looks for in the next block.
    """
    names = ("id", "label", "vector", "low", "high")
    asked = anchors.mapInArrow(
        _blocks(ANCHOR_BLOCK, names[2:], False), "dimension int, first long, " + ", ".join(f"{c} binary" for c in names)
    )
    asked = asked.select("dimension", *(F.col(c).alias(f"a_{c}") for c in ("first", *names)))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda c, kind=np.int64: np.frombuffer(batch.column(c)[row].as_buffer(), kind)
                dimension, first = batch.column("dimension")[row].as_py(), batch.column("a_first")[row].as_py()
                if (dimension, first) != current:
                    if block:
                        yield block.matches()
                    ids = value("a_id")
                    shaped = (value(f"a_{c}").reshape(len(ids), -1) for c in names[2:])
                    current, block = (dimension, first), Anchors(ids, value("a_label"), *shaped, k, same_label)
                ids, scales = value("id"), value("scales", np.float64)
                scales = scales.reshape(CODES + 3, len(ids))
                codes = Codes(value("bits", np.uint64).reshape(CODES, len(ids), -1), scales[:CODES], *scales[CODES:])
                block.meet(ids, value("label"), value("vector").reshape(len(ids), -1), codes)
        if block:
            yield block.matches()

    met = asked.join(held, ["dimension", "group"]).drop("group")
    found = met.mapInArrow(compare, "anchor_id long, range long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """The best-scoring vectors of other labels that stay below each of an anchor's positives.

    ``vectors`` has ``id`` and ``label`` (long) and ``vector`` (array of long); ``is_anchor`` picks
    the anchors.  A score is the inner product with the anchor, higher ones come first, and ties go
    to the smaller id.  An anchor's positives are its first rows of the same label.  For each of
    them the result has the first rows of other labels that score between ``least_percent`` and
    ``most_percent`` of the positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Only vectors of equal length are compared.  Rows with a null in any column take no part; of
    rows that share an id, one does.  There are fewer positives or negatives only where there are
    fewer such rows, and none at all in an empty table.  Scores are exact: codes only tell which
    pairs can't reach the wanted range.
    """
    whole = F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.select("id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    groups = vectors.count() // (BLOCK * GROUP_BLOCKS) + 1
    held = rows.mapInArrow(
        _blocks(BLOCK, ("vector",), True), "dimension int, first long, id binary, label binary, vector binary, bits binary, scales binary"
    ).withColumn("group", F.pmod(F.xxhash64("first"), F.lit(groups)).cast("int")).drop("first")
    anchors = rows.where(is_anchor)
    everything = F.array(F.lit(-(1 << 62))).alias("low"), F.array(F.lit(1 << 62)).alias("high")
    liked = _best_matches(anchors.select("*", *everything), held, groups, positives, same_label=True)
    by_anchor = liked.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("liked"))
    # Each anchor gets equally many ranges, so that a block is a table; the ones too many are empty.
    floor = lambda hundredths: ((hundredths - F.pmod(hundredths, F.lit(100))) / 100).cast("long")
    ranges = lambda end, none: F.transform(
        F.sequence(F.lit(0), F.lit(positives - 1)), lambda n: F.coalesce(end(F.get("liked", n)["score"]), F.lit(none))
    )
    low = ranges(lambda score: -floor(-score * least_percent), 1).alias("low")
    high = ranges(lambda score: floor(score * most_percent), 0).alias("high")
    with_ranges = anchors.join(by_anchor, anchors["id"] == by_anchor["anchor_id"]).select("id", "label", "vector", low, high)
    disliked = _best_matches(with_ranges, held, groups, negatives, same_label=False)
    positive = liked.select("anchor_id", (F.col("rank") - 1).cast("long").alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return disliked.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
