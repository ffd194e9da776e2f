"""Packing tokenised texts into as few sequences of a fixed length as possible."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from weatherlake.llm.shared import stored

SEQUENCE = 4_096
END_ID = 1
#: Pieces that one task packs; each such group may leave one sequence underfull.
GROUP_ROWS = 30_000
#: Words whose ids a task remembers.
WORDS_KEPT = 600_000
#: Columns of the packed pieces and of the steps before.
PIECE_COLUMNS = ("piece", "start", "length", "ids_crc32", "number", "group", "sequence_id", "offset")
#: White space for Python's ``split`` but not for the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """The ids of words as little-endian 32-bit numbers; words are encoded when first asked for."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def encoded(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encoded(word)
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids


word_ids = cache(WordIds)


def token_bytes(text: str, path: str) -> bytes:
    """The ids of a text, then ``END_ID``.

    The tokenizer drops white space and never joins what it separates, so a text's ids are those
    of its words.
    """
    words = word_ids(path)
    ids = words.encoded(text) if SEPARATORS.search(text) else b"".join(map(words.__getitem__, text.split()))
    return ids + END_ID.to_bytes(4, "little")


def _exchange(donor: np.ndarray, target: np.ndarray, room: int) -> tuple[list[int], list[int]] | None:
    """The lengths to move from ``donor`` and back from ``target`` that fill ``room`` best.

    One length moves alone, for one other, or for two; or two move for one.  Equal lengths are
    tried once; a sequence holds few different ones, so all choices can be tried.
    """

    def pairs(lengths: np.ndarray) -> list[tuple[int, ...]]:
        kinds, counts = np.unique(lengths, return_counts=True)
        i, j = np.triu_indices(len(kinds))
        good = (i < j) | (counts[i] > 1)
        return list(zip(kinds[i[good]].tolist(), kinds[j[good]].tolist()))

    ones = [[(int(x),) for x in np.unique(side)] for side in (donor, target)]
    best: tuple[int, tuple[int, ...], tuple[int, ...]] | None = None
    for out, back in ((ones[0], [(), *ones[1], *pairs(target)]), (pairs(donor), ones[1])):
        if not out or not back:
            continue
        sums = np.array([sum(b) for b in back])
        order = np.argsort(sums, kind="stable")
        for lengths in out:
            at = np.searchsorted(sums[order], sum(lengths) - room)
            if at < len(order):
                gain = sum(lengths) - int(sums[order[at]])
                if gain > 0 and (best is None or gain > best[0]):
                    best = (gain, lengths, back[order[at]])
    return (list(best[1]), list(best[2])) if best else None


def pack(lengths: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """A bin number for every length, so that no bin holds over ``size``.

    Best fit, longest first, gives the start.  Local search then moves or exchanges members
    between the emptiest bin and fuller bins with room.  Every step moves length to the fuller
    side, so the sum of squared fills grows until the emptiest bin is empty or no step is left.
    """
    bins: list[list[int]] = []  # members of each bin
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit r is set if a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = some >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            chosen = by_room[free].pop()
            some ^= (not by_room[free]) << free
        else:
            free, chosen = size, len(bins)
            bins.append([])
            room.append(size)
        bins[chosen].append(item)
        room[chosen] = free - length
        by_room[room[chosen]].append(chosen)
        some |= 1 << room[chosen]
    filled, least = len(bins), -(-int(lengths.sum()) // size)
    while filled > least:
        donor = max((b for b in range(len(bins)) if bins[b]), key=room.__getitem__)
        moved = False
        for target in sorted((b for b in range(len(bins)) if bins[b] and 0 < room[b]), key=room.__getitem__):
            while bins[donor] and target != donor and room[target] and room[target] <= room[donor]:
                found = _exchange(lengths[bins[donor]], lengths[bins[target]], room[target])
                if not found:
                    break
                moved = True
                for source, goal, chosen in ((donor, target, found[0]), (target, donor, found[1])):
                    for length in chosen:
                        item = next(i for i in bins[source] if lengths[i] == length)
                        bins[source].remove(item)
                        bins[goal].append(item)
                        room[source] += length
                        room[goal] -= length
        if not bins[donor]:
            filled -= 1
        elif not moved:
            break
    number = np.zeros(len(lengths), np.int64)
    for b, members in enumerate(bins):
        number[members] = b
    return number


def tokenised_pieces(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE) -> DataFrame:
    """The pieces of every text: ``piece``, ``start``, ``length`` and ``ids_crc32``; only texts over ``size`` are cut.

    The id keeps its name unless that is one of ``PIECE_COLUMNS``: then it is called ``doc_id``.
    """
    name = "doc_id" if id_column in PIECE_COLUMNS else id_column
    rows = docs.select(F.col(id_column).alias(name), F.coalesce(text_column, F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(token_bytes(text.as_py(), path))
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    found.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *rest = np.array(found, dtype=np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, [name, "piece", "start", "length", "ids_crc32"])

    fields = [T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    return rows.mapInArrow(cut, T.StructType([rows.schema[0], *fields]))


def pack_texts(
    docs: DataFrame, path: str | None = None, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE
) -> DataFrame:
    """Packs all texts into sequences of at most ``size`` tokens; one row per piece of a text.

    Adds to the ``tokenised_pieces`` ``sequence_id`` and ``offset``, the piece's place there; places follow each
    other without gaps.  ``path`` is a tokenizer file that drops white space, by default the
    word-based one in ``TOKENIZER_DIR``.  Null and blank texts are one end token.  Repeated rows
    and rows without an id are packed like any other.

    Pieces are numbered and dealt out evenly in groups of about ``GROUP_ROWS``, which are packed
    on their own: each group costs at most about one sequence more than packing all together.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(tokenised_pieces(docs, path, id_column, text_column, size).withColumn("number", F.monotonically_increasing_id()))
    groups = pieces.count() // GROUP_ROWS + 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")  # the same packing whatever the order of arrival
        lengths = table["length"].to_numpy()
        number = pack(lengths, size)
        order = np.argsort(number, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, number[order][1:] != number[order][:-1]]
        offset = np.empty_like(lengths)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        sequence = number + (table["group"].to_numpy() << 32)
        return table.drop_columns(["number", "group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kept = [f for f in pieces.schema.fields if f.name != "number"]
    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, schema)
