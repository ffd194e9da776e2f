"""Exact removal of byte strings that a corpus holds more than once.

A suffix array would bring equal strings side by side, but one of a whole corpus fits no machine.
Here suffixes are sorted bucket by bucket, and a sample decides which ones need sorting at all.
The sample takes the positions of a difference cover: whatever two places a repeated string starts
at, one sampled position lies equally far behind both.  A suffix near which no sampled string
occurs twice can't tie with another for the whole length, so only the others go to the buckets.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Difference covers by period: every distance, modulo the period, lies between two of the members.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (1, 5, 11, 24, 25, 27),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121),
}
#: Text that a task handles at once, and text whose suffixes share a bucket, in bytes.
BLOCK_BYTES = 1 << 23
BUCKET_BYTES = 1 << 24
#: Buckets of small inputs, as a power of two.
LEAST_BUCKETS = 8
#: Positions that are hashed at once.
SLICE = 1 << 20
SEED = 20240307


@cache
def _hashing(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for every byte value, and the powers of an odd number and of its inverse."""
    byte_value = np.random.default_rng(SEED).integers(0, 1 << 64, 256, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = [np.full(SLICE + width, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for power in powers:
        power[0] = 1
        np.cumprod(power, out=power)
    return byte_value, *powers


def string_keys(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit key of the ``width`` bytes from each position of ``at`` (ascending) on."""
    byte_value, power, inverse = _hashing(width)
    found = np.empty(len(at), np.uint64)
    for low in range(0, len(data), SLICE):
        first, last = np.searchsorted(at, (low, low + SLICE))
        if first == last:
            continue
        part = byte_value[data[low : low + SLICE + width]]
        part *= power[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        here = at[first:last] - low
        found[first:last] = (sums[here + width] - sums[here]) * inverse[here]
    found ^= found >> np.uint64(32)  # the low bits of such sums vary least
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


class Block:
    """Some texts laid end to end, and which of their strings other blocks hold as well."""

    def __init__(self, texts: list[bytes], length: int, bucket_bits: int) -> None:
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.length, self.bucket_bits = length, bucket_bits
        self.period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * length)

    def _inside(self, at: np.ndarray, width: int) -> np.ndarray:
        """The positions from which ``width`` bytes lie within one text."""
        return at[at + width <= self.ends[np.searchsorted(self.ends, at, side="right")]]

    def sampled(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The cover's positions, keys of the strings that start there, and the bytes to compare.

        The strings are as long as any repeated string goes on after its sampled position.  Their
        keys only rule suffixes out, so four bytes and the bucket's number will do.
        """
        at = (np.arange(0, len(self.data), self.period)[:, None] + COVERS[self.period]).ravel()
        width = self.length - self.period + 1
        at = self._inside(at[at < len(self.data)], width)
        return at, string_keys(self.data, at, width), 4

    def suffixes(self, sample_repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The suffixes that may tie for the whole length, with keys of their leading bytes."""
        hits = self.sampled()[0][sample_repeats]
        near = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(near, np.maximum(hits - self.period + 1, 0), 1)
        np.add.at(near, hits + 1, -1)
        at = self._inside(np.flatnonzero(near[:-1].cumsum() > 0), self.length)
        return at, string_keys(self.data, at, self.length), 8 - self.bucket_bits // 8

    def distinct(self, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different keys in order, cut to the bucket's number and ``width`` bytes; each key's place and frequency there."""
        bits = min(64, self.bucket_bits + 8 * width)
        return np.unique(keys >> np.uint64(64 - bits), return_inverse=True, return_counts=True)[0:3]

    def asked(self, block: int, keys: np.ndarray, width: int) -> pa.Table:
        """One row for each bucket, with this block's keys there."""
        values = self.distinct(keys, width)[0]
        below = np.uint64(min(64, self.bucket_bits + 8 * width) - self.bucket_bits)
        cuts = np.searchsorted(values, np.arange(1, 1 << self.bucket_bits, dtype=np.uint64) << below)
        rest = (values & ((np.uint64(1) << below) - np.uint64(1))).view(np.uint8).reshape(-1, 8)[:, :width]
        # Byte by byte: the leading bytes of sorted keys hardly change, so the shuffle compresses them.
        parts = [part.T.tobytes() for part in np.split(rest, cuts)]
        some = [i for i, part in enumerate(parts) if part]
        columns = [[block] * len(some), some, [width] * len(some), [parts[i] for i in some]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, ASKED_TYPES)], ["block", "bucket", "width", "keys"])

    def repeated(self, keys: np.ndarray, width: int, answers: pa.Table) -> np.ndarray:
        """Whether each key occurs twice, here or in another block."""
        values, place, count = self.distinct(keys, width)
        rows = answers.filter(pc.equal(answers["width"], width)).sort_by("bucket")
        flags = [np.unpackbits(np.frombuffer(r["shared"], np.uint8), count=r["n"]) for r in rows.to_pylist()]
        shared = np.concatenate([*flags, np.zeros(0, np.uint8)]).astype(bool)
        assert len(shared) == len(values), "every key has an answer"
        return (shared | (count > 1))[place]

    def spans(self, starts: np.ndarray) -> list[tuple[int, int]]:
        """The maximal runs of bytes that repeated strings from ``starts`` on cover, text by text."""
        if not len(starts):
            return []
        text = np.searchsorted(self.ends, starts, side="right")
        new = np.r_[True, (starts[1:] > starts[:-1] + self.length) | (text[1:] != text[:-1])]
        last = np.r_[new[1:], True]
        return list(zip(starts[new].tolist(), (starts[last] + self.length).tolist()))


ASKED_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
ASKED = "block long, bucket int, width int, keys binary"
ANSWERED = "block long, bucket int, width int, n int, shared binary"


def _shared_keys(bucket: pa.Table) -> pa.Table:
    """Sorts one bucket and tells each block which of its keys other blocks hold, too."""
    width = bucket["width"][0].as_py()
    parts = []
    for keys in bucket["keys"]:
        short = np.frombuffer(keys.as_buffer(), np.uint8).reshape(width, -1)
        wide = np.zeros((short.shape[1], 8), np.uint8)
        wide[:, :width] = short.T
        parts.append(wide.view(np.uint64).ravel())
    keys = np.sort(np.concatenate(parts))
    twice = np.append(np.unique(keys[1:][keys[1:] == keys[:-1]]), np.uint64(0xFFFFFFFFFFFFFFFF))
    flags = [np.packbits(twice[np.searchsorted(twice[:-1], part)] == part).tobytes() for part in parts]
    sizes = pa.array([len(part) for part in parts], pa.int32())
    return bucket.drop_columns("keys").append_column("n", sizes).append_column("shared", pa.array(flags, pa.binary()))


def repeated_spans(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Strings are compared as UTF-8 and within texts only; overlapping places count, and all strings
    are judged on the texts as given.  Returns one row per row of ``docs``: the id, ``n_bytes``,
    ``spans`` (``start`` and ``end`` of each maximal removed run, in bytes) and ``kept`` (the
    remaining bytes; a cut may fall inside a character).

    Null texts are empty, and texts shorter than ``length`` stay whole.  Repeated rows repeat each
    other's text, so all of it goes.  Texts may be of any length, ids may be null or repeated, and
    an empty table gives an empty result.  Strings are told apart by 64-bit keys: with n strings in
    the corpus, one of them is removed by mistake with chance n / 2^64.

    Texts are shuffled once, in blocks.  A block sends each of its keys once, however often it
    occurs there, so a passage that fills a third of the corpus is no heavier than any other.
    """
    if length < 1:
        raise ValueError("length must be positive")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("number"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bucket_bits = max(LEAST_BUCKETS, (size // BUCKET_BYTES).bit_length())
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(size // BLOCK_BYTES + 1))).repartition("block")

    def opened(table: pa.Table) -> tuple[pa.Table, Block]:
        table = table.sort_by("number")
        return table, Block(table["text"].to_pylist(), length, bucket_bits)

    def ask_for_samples(table: pa.Table) -> pa.Table:
        _, block = opened(table)
        return block.asked(table["block"][0].as_py(), *block.sampled()[1:])

    def open_suffixes(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        return block.suffixes(block.repeated(*block.sampled()[1:], answers))

    def ask_for_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, block = opened(table)
        return block.asked(table["block"][0].as_py(), *open_suffixes(block, answers)[1:])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, block = opened(table)
        at, keys, width = open_suffixes(block, answers)
        removed = block.spans(at[block.repeated(keys, width, answers)])
        texts, spans, kept, next_span, start = table["text"].to_pylist(), [], [], 0, 0
        for one in texts:
            own, parts, done = [], [], 0
            while next_span < len(removed) and removed[next_span][0] < start + len(one):
                low, high = (x - start for x in removed[next_span])
                own.append({"start": low, "end": high})
                parts.append(one[done:low])
                done, next_span = high, next_span + 1
            spans.append(own)
            kept.append(b"".join([*parts, one[done:]]))
            start += len(one)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        sizes = pa.array([len(t) for t in texts], pa.int64())
        return pa.table([table["id"], sizes, pa.array(spans, span), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    def answer(asked: DataFrame) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(_shared_keys, ANSWERED)

    samples = answer(blocks.groupBy("block").applyInArrow(ask_for_samples, ASKED))
    suffixes = answer(blocks.groupBy("block").cogroup(samples.groupBy("block")).applyInArrow(ask_for_suffixes, ASKED))
    answers = samples.unionByName(suffixes)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("spans", span), T.StructField("kept", T.BinaryType())])
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
    return found.withColumnRenamed("id", id_column)
