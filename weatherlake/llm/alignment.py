"""Aligning the tokens of two tokenizers over the same texts.

Token ends that both tokenizers share cut a text into groups, and within a group every token of one
side is linked to every token of the other.  How often a corpus links two ids tells which token of
the second vocabulary stands for a token of the first.

There are far more links than fit in memory, so they are counted outside it: each block of texts
writes sorted, compressed runs of its different pairs, dealt out by the first id.  A task merges the
runs of a part of the ids.  As all pairs of a first id come together, its highest count is known
when they end; the counts then go back to the blocks that asked for them.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake.llm.shared import stored

#: How the first tokenizer splits a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose pairs share runs, in bytes.
BLOCK_BYTES = 1 << 22
#: Parts into which the first ids are dealt.
PARTS = 256
#: Runs that are merged at once, and records that a merge takes from a run at a time.
RUNS_AT_ONCE = 64
CHUNK = 1 << 14
#: Links in a group up to which its repeated ids aren't gathered first.
SMALL_GROUP = 64


class ByteTokenizer:
    """A byte-level BPE from a tokenizer file; special tokens inside texts are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.token_bytes[number] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentencepiece model, which itself puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Vocabularies:
    """Both tokenizers with the lengths and the printed forms of their tokens."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.sides = (ByteTokenizer(a_path), PieceTokenizer(b_path))
        self.lengths = [np.array([len(t) for t in side.token_bytes]) for side in self.sides]
        # An id is followed by a comma or, where its side of the group ends, by "|" or ";".
        self.printed = [f"{i}{end}" for side, last in zip(self.sides, "|;") for end in (",", last) for i in range(len(side.token_bytes))]
        self.rows = -(-len(self.lengths[0]) // PARTS)  # first ids in a part

    def pair_keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for two ids, which orders pairs by part, first id and second id."""
        return ((a % PARTS) * self.rows + a // PARTS) * len(self.lengths[1]) + b


@cache
def vocabularies(a_path: str, b_path: str) -> Vocabularies:
    return Vocabularies(a_path, b_path)


def _gathered(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and frequency of the tokens; in large groups each id comes once."""
    many = large[group]
    keys, count = np.unique(group[many] << 32 | ids[many], return_counts=True)
    group, ids = np.r_[group[~many], keys >> 32], np.r_[ids[~many], keys & 0xFFFFFFFF]
    order = np.argsort(group, kind="stable")
    return group[order], ids[order], np.r_[np.ones((~many).sum(), np.int64), count][order]


class Aligned:
    """The groups and links of some texts; texts that a tokenizer doesn't give back have none."""

    def __init__(self, texts: list[str | None], both: Vocabularies) -> None:
        some = [i for i, t in enumerate(texts) if t]
        tokens = [side.encode([texts[i] for i in some]) for side in both.sides]
        kept = []
        for k, i in enumerate(some):
            want = b" " + texts[i].encode()
            if all(b"".join(map(side.token_bytes.__getitem__, ids[k])) == want for side, ids in zip(both.sides, tokens)):
                kept.append(k)
        self.both, self.rows = both, np.array([some[k] for k in kept], np.int64)  # the texts that have tokens
        self.counts = [np.array([len(ids[k]) for k in kept], np.int64) for ids in tokens]
        self.ids = [np.fromiter((x for k in kept for x in ids[k]), np.int64, n.sum()) for ids, n in zip(tokens, self.counts)]
        ends = [length[ids].cumsum() for length, ids in zip(both.lengths, self.ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        self.group = [np.searchsorted(shared, end) for end in ends]
        self.sizes = [np.bincount(g, minlength=len(shared)) for g in self.group]
        # The last token of a text ends its last group.
        self.last_group = self.group[0][self.counts[0].cumsum() - 1] if len(kept) else np.zeros(0, np.int64)
        self.groups = np.diff(self.last_group, prepend=-1)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text (a position in ``rows``), pair key and number of each text's different links."""
        large = self.sizes[0] * self.sizes[1] > SMALL_GROUP
        (a_group, a, a_times), (b_group, b, b_times) = (_gathered(g, i, large) for g, i in zip(self.group, self.ids))
        width = np.bincount(b_group, minlength=len(large))
        first = (width.cumsum() - width)[a_group]
        width = width[a_group]
        left = np.repeat(np.arange(len(a)), width)
        right = np.arange(len(left)) - np.repeat(width.cumsum() - width - first, width)
        text = np.searchsorted(self.last_group, a_group)[left]
        keys = text << 40 | self.both.pair_keys(a[left], b[right])
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], (a_times[left] * b_times[right])[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        times = np.add.reduceat(times, starts) if len(keys) else times
        return keys[starts] >> 40, keys[starts] & ((1 << 40) - 1), times

    def printed(self) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3`` with the ids in order."""
        codes = np.empty(sum(map(len, self.ids)), np.int64)
        before = 0
        for side, (group, ids, sizes) in enumerate(zip(self.group, self.ids, self.sizes)):
            # The other side's tokens that come before a group's: those of earlier groups, for the second side also its own.
            other = self.sizes[1 - side].cumsum() - (0 if side else self.sizes[1])
            last = np.r_[group[1:] != group[:-1], True][: len(ids)]
            codes[np.arange(len(ids)) + other[group]] = before + last * len(self.both.lengths[side]) + ids
            before += 2 * len(self.both.lengths[side])
        table, start = self.both.printed.__getitem__, 0
        for size in sum(self.counts):
            yield "".join(map(table, codes[start : start + size].tolist()))[:-1]
            start += size


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 32-bit numbers as one compressed value."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(c.astype("<u4").tobytes() for c in columns))


def unpacked(value: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value), "<u4").reshape(columns, -1).astype(np.int64)


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """One sorted run of keys and counts from several; equal keys add up.

    The heap holds how far each run's next chunk reaches.  All records up to the least of these
    ends are complete, so they are summed and leave the merge.
    """
    at = [0] * len(runs)
    reach = lambda i: (int(runs[i][0][min(at[i] + CHUNK, runs[i].shape[1]) - 1]), i)
    heap = [reach(i) for i, run in enumerate(runs) if run.shape[1]]
    heapq.heapify(heap)
    done = [np.zeros((2, 0), np.int64)]
    while heap:
        bound, parts = heap[0][0], []
        for _, i in heap:
            end = int(np.searchsorted(runs[i][0], bound, side="right"))
            parts.append(runs[i][:, at[i] : end])
            at[i] = end
        keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, np.concatenate([p[1] for p in parts]))
        done.append(np.stack([keys, counts]))
        while heap and at[heap[0][1]] == runs[heap[0][1]].shape[1]:
            heapq.heappop(heap)
        heap = [reach(i) for _, i in heap if at[i] < runs[i].shape[1]]
        heapq.heapify(heap)
    return np.concatenate(done, axis=1)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {c: batch.column(c)[row].as_py() for c in ("part", "block", "run")}


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of each part, a few at a time; they arrive sorted by part."""

    def total(part: int, run: np.ndarray) -> pa.RecordBatch:
        low, high = (run[1] & 0xFFFFFFFF), run[1] >> 32
        return pa.record_batch({"part": pa.array([part], pa.int32()), "block": pa.array([None], pa.int64()), "run": [packed(run[0], low, high)]})

    part, runs = None, []
    for row in _by_part(batches):
        if part is not None and row["part"] != part:
            yield total(part, merge_runs(runs))
            runs = []
        part = row["part"]
        runs.append(unpacked(row["run"], 2))
        if len(runs) == RUNS_AT_ONCE:
            runs = [merge_runs(runs)]
    if runs:
        yield total(part, merge_runs(runs))


def _answers(second_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends each run the counts of its pairs; a part's totals come before its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = count = best = np.zeros(0, np.int64)
        for row in _by_part(batches):
            if row["block"] is None:
                keys, low, high = unpacked(row["run"], 3)
                count = high << 32 | low
                first = np.flatnonzero(np.diff(keys // second_ids, prepend=-1))
                best = np.repeat(np.maximum.reduceat(count, first), np.diff(first, append=len(keys))) == count
                continue
            at = np.searchsorted(keys, unpacked(row["run"], 2)[0])
            answer = packed(count[at] & 0xFFFFFFFF, count[at] >> 32, best[at])
            yield pa.record_batch({"block": [row["block"]], "part": pa.array([row["part"]], pa.int32()), "answer": [answer]})

    return run


def aligned_tokens(
    docs: DataFrame,
    describe: Callable[[str], str] = str,
    a_path: str | None = None,
    b_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Aligns the tokens of every text under two tokenizers and counts their links in all texts.

    The first tokenizer is a byte-level BPE, which gets a space before each text, the second a
    sentencepiece model, which adds one (by default those in ``TOKENIZER_DIR``).  Returns one row
    per row of ``docs``: the id, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (what
    ``describe`` makes of ``a1,a2|b1;a3|b2,b3``), ``n_links``, ``n_best`` (links whose pair is in
    as many texts as any pair of their first id) and ``count_sum`` (over the links, the number of
    texts that hold their pair).

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no
    tokens: zeros and an empty ``groups``.  Texts may be of any length, repeated rows count as
    texts of their own, ids may be null or repeated, and an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("number"))
    id_type = rows.select("id").limit(0).toArrow().schema.field("id").type
    numbers = ("n_a", "n_b", "n_groups", "n_links")

    def align(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """A row for every text, with its links as places in the block's runs, and the runs."""
        both, texts, block = vocabularies(*paths), batch.column("text").to_pylist(), batch.column("number")[0].as_py()
        found = Aligned(texts, both)
        text, key, times = found.links()
        pairs, place = np.unique(key, return_inverse=True)
        cuts = np.searchsorted(text, np.arange(len(found.rows) + 1))
        columns = {c: np.zeros(len(texts), np.int64) for c in numbers}
        columns["n_links"][found.rows] = np.bincount(text, times, len(found.rows)).astype(np.int64)
        for name, values in zip(numbers, (*found.counts, found.groups)):
            columns[name][found.rows] = values
        groups, links = [""] * len(texts), [None] * len(texts)
        for k, printed in enumerate(found.printed()):
            part = slice(cuts[k], cuts[k + 1])
            groups[found.rows[k]], links[found.rows[k]] = describe(printed), packed(place[part], times[part])
        n = len(texts)
        nothing = pa.nulls(n, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *map(pa.array, columns.values()), pa.array(groups), pa.array([block] * n), nothing, pa.array(links, pa.binary())], names
        )
        in_texts = np.bincount(place, minlength=len(pairs))
        part = pairs // (both.rows * len(both.lengths[1]))
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        runs = [packed(pairs[s:e], in_texts[s:e]) for s, e in zip(starts, np.r_[starts[1:], len(pairs)])]
        m = len(runs)
        if m:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(m, id_type), *(pa.nulls(m, pa.int64()) for _ in numbers), pa.nulls(m, pa.string()), pa.array([block] * m), pa.array(part[starts].astype(np.int32)), pa.array(runs, pa.binary())], names
            )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")])
            cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                if low < high:
                    yield from align(batch.slice(low, high - low))

    long = T.LongType()
    fields = [T.StructField(c, long) for c in numbers]
    schema = T.StructType([rows.schema["id"], *fields, T.StructField("groups", T.StringType()), T.StructField("block", long), T.StructField("part", T.IntegerType()), T.StructField("run", T.BinaryType())])
    names = schema.fieldNames()
    found = stored(rows.mapInArrow(blocks, schema))
    runs = found.where("part is not null").select("part", "block", "run")
    run_type = "part int, block long, run binary"
    totals = runs.repartition("part").sortWithinPartitions("part").mapInArrow(_totals, run_type)
    merged = totals.unionByName(runs).repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first())
    second_ids = len(PieceTokenizer(paths[1]).token_bytes)
    answers = merged.mapInArrow(_answers(second_ids), "block long, part int, answer binary")

    def add_up(texts: pa.Table, replies: pa.Table) -> pa.Table:
        """Adds up the counts of each text's links."""
        parts = [unpacked(r, 3) for r in replies.sort_by("part")["answer"].to_pylist()]
        low, high, best = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
        count, sums = high << 32 | low, []
        for links in texts["run"].to_pylist():
            place, times = unpacked(links, 2) if links else np.zeros((2, 0), np.int64)
            sums.append((int(times @ best[place]), int(times @ count[place])))
        columns = [texts[c] for c in ("id", *numbers, "groups")] + [pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]
        return pa.table(columns, [*names[:6], "n_best", "count_sum"])

    result = T.StructType([*schema.fields[:6], T.StructField("n_best", long), T.StructField("count_sum", long)])
    texts = found.where("part is null")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, result).withColumnRenamed("id", id_column)
