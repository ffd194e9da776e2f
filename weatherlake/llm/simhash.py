"""Near-duplicate texts by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.llm.components import connected_components, name_components
from weatherlake.llm.shared import deal_groups, merge_sets, over_whole_groups, stored

BITS = 64
HASH_SEED = 42
#: Fingerprints joined at once; larger groups are joined chunk by chunk.
GROUP_LIMIT = 50_000
#: Node pairs that the trie join expands at once, which bounds its memory.
PAIRS_AT_ONCE = 1 << 17


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_per_shingle)))
    if len(words) < words_per_shingle:
        shingles = iter([words])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed long; null and blank texts give zero."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return hashed(text)


def trie_links(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints within ``max_bits`` of each other, group by group.

    The distinct values of a group form a binary trie: a node is a range of the sorted values that
    share a prefix.  Pairs of nodes are expanded together, one bit a step, from (root, root); a
    pair carries the number of bits in which its prefixes differ and is dropped beyond
    ``max_bits``, or when its values are connected already.  Returns one link from every value to
    the smallest member of its set, which connects as much as all links would.
    """
    order = np.lexsort((values, groups))
    values, groups = values[order], groups[order]
    n = len(values)
    label = np.arange(n)
    start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.zeros(0, np.int64)
    end = np.r_[start[1:], n][: len(start)]
    zeros: dict[int, np.ndarray] = {}
    many = end - start > 1
    stack = [(0, start[many], end[many], start[many], end[many], np.zeros(many.sum(), np.int8))]
    changes = np.zeros(n, np.int64)  # how often the set changes along the sorted values
    changes[1:] = 1
    changes = changes.cumsum()
    while stack:
        depth, alo, ahi, blo, bhi, bits = stack.pop()
        if len(alo) > PAIRS_AT_ONCE:
            half = len(alo) // 2
            for cut in (slice(half, None), slice(half)):
                stack.append((depth, *(x[cut] for x in (alo, ahi, blo, bhi, bits))))
            continue
        one_set = (
            (changes[ahi - 1] == changes[alo]) & (changes[bhi - 1] == changes[blo]) & (label[alo] == label[blo])
        )
        single = (ahi - alo == 1) & (bhi - blo == 1) & ~one_set
        near = np.bitwise_count(values[alo[single]] ^ values[blo[single]]) <= max_bits
        if near.any():
            label = merge_sets(label, alo[single][near], blo[single][near])
            changes = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        rest = ~(one_set | single)
        alo, ahi, blo, bhi, bits = (x[rest] for x in (alo, ahi, blo, bhi, bits))
        if not len(alo):
            continue
        if depth not in zeros:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            zeros[depth] = np.r_[0, np.cumsum(bit == 0)]
        z = zeros[depth]
        amid, bmid = alo + z[ahi] - z[alo], blo + z[bhi] - z[blo]
        same = alo == blo  # a node with itself: its two mixed pairs are one
        children = []
        for a0, a1, a_side in ((alo, amid, 0), (amid, ahi, 1)):
            for b0, b1, b_side in ((blo, bmid, 0), (bmid, bhi, 1)):
                spent = bits + (a_side != b_side)
                keep = (a0 < a1) & (b0 < b1) & (spent <= max_bits)
                if (a_side, b_side) == (1, 0):
                    keep &= ~same
                children.append([x[keep] for x in (a0, a1, b0, b1, spent)])
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*children))))
    linked = np.flatnonzero(label != np.arange(n))
    return values[linked], values[label[linked]]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``node``, ``other`` that connect the distinct values of ``value`` at ``max_bits`` or less.

    Two such values agree in at least one of ``max_bits + 1`` blocks of bits, so every value goes
    to one group for each block, and the values of a group are joined as a trie of their own.
    """

    def links(table: pa.Table) -> pa.RecordBatch:
        values = table["value"].to_numpy().view(np.uint64)
        a, b = trie_links(values, table["group"].to_numpy(), max_bits)
        return pa.record_batch({"node": a.view(np.int64), "other": b.view(np.int64)})

    bounds = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(
        *(
            F.xxhash64(F.lit(low), F.shiftrightunsigned(F.shiftleft("value", BITS - high), BITS - high + low))
            for low, high in zip(bounds, bounds[1:])
        )
    )
    keyed = fingerprints.select("value", F.explode(blocks).alias("block"))
    dealt = deal_groups(keyed, "block", GROUP_LIMIT, salt="value").select("group", "value")
    return dealt.mapInArrow(over_whole_groups(links, GROUP_LIMIT), "node long, other long")


def simhash_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Groups texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``, the smallest id in its group, ``group``, a number that no other group has,
    and ``text_hash``.  Null and blank texts have fingerprint zero and are grouped like any other;
    rows with a null id count as members but never name a group (a group without any id has a null
    ``component_id``); repeated rows stay repeated; where an id has several texts, each is in its
    own group; an empty table gives an empty result.  Other columns are not read.
    """
    text = F.col(text_column)
    rows = stored(docs.select(F.col(id_column).alias("id"), fingerprint(text, words_per_shingle).alias("value"), _text_hash(text).alias("text_hash")))
    values = rows.groupBy("value").agg(F.min("id").alias("least"))
    found = connected_components(fingerprint_links(values.select("value"), max_bits))
    member = values.join(found.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value")
    )
    named = name_components(member).select("value", "component", "name")
    return rows.join(named, "value").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        F.col("name").alias("component_id"),
        F.col("component").alias("group"),
        "text_hash",
    )


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for every group that ``simhash_groups`` found in them.

    It is the row with the smallest id; rows without an id come last.  Rows are told apart by id
    and text, so an id that is given to several texts loses none that has no near copy.
    """
    keys = lambda id, text_hash: (F.xxhash64(id).alias("id_hash"), text_hash.alias("text_hash"))
    order = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), "text_hash")
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select(*keys(F.col("first.id"), F.col("first.text_hash")))
    rows = docs.select(F.struct("*").alias("doc"), *keys(F.col(id_column), _text_hash(F.col(text_column))))
    # Repeated rows go before the join: each task sends one of them, however many there are.
    return rows.dropDuplicates(["id_hash", "text_hash"]).join(first, ["id_hash", "text_hash"], "left_semi").select("doc.*")
