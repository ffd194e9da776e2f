"""Near-duplicate embeddings by randomly rotated binary codes with exact rechecks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake.llm.components import connected_components, name_components
from weatherlake.llm.shared import deal_groups, merge_sets, over_whole_groups, stored

#: Vectors compared at once; larger groups are compared chunk by chunk.
GROUP_LIMIT = 4_096
#: Linked pairs whose shared bands are compared at once.
PAIRS_AT_ONCE = 1 << 16
#: Vectors that share a band key, on average, in the largest label.
BUCKET = 32
#: Chance that a pair at the very threshold shares no band; closer pairs are far less likely to.
MISS = 1e-6
#: Width of the confidence interval of an estimated inner product, in standard errors.
ERRORS = 5.0
SEED = 20240301


def rotation(dimension: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation; every task derives the same one."""
    normal = np.random.default_rng((SEED, dimension, number)).normal(size=(dimension, dimension))
    q, r = np.linalg.qr(normal)
    return q * np.sign(np.diag(r))


def band_plan(largest: int, cosine: float) -> tuple[int, int]:
    """Bits in a band and number of bands.

    A sign agrees with chance ``1 - angle / pi``.  Bands get longer with the logarithm of the
    largest label, so buckets keep their size, and their number follows from ``MISS``.
    """
    bits = min(32, max(4, math.ceil(math.log2(max(2, largest) / BUCKET))))
    shared = (1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-shared)) if shared < 1 else 1


def _by_length(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """The rows of each length of vector."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    for length in np.unique(lengths):
        yield int(length), rows.filter(pa.array(lengths == length))


def _units(table: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    vectors = table["embedding"]
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def band_keys(units: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """For each vector the sign pattern of every band, over as many rotations as the bands need."""
    dimension = units.shape[1]
    width = min(bits, dimension)
    each = dimension // width
    keys = np.zeros((len(units), bands), np.int64)
    weights = 1 << np.arange(width, dtype=np.int64)
    for number in range(-(-bands // each)):
        signs = units @ rotation(dimension, number + 1) > 0
        for band in range(number * each, min(bands, (number + 1) * each)):
            at = (band - number * each) * width
            keys[:, band] = signs[:, at : at + width] @ weights
    return keys


def codes_and_factors(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes of the rotated vectors, eight signs a byte, and correction factors.

    A code stands for the unit vector of equal parts with its signs.  A factor is the inner product
    of a vector and its own code; dividing by it makes the inner product of the code with another
    vector an unbiased estimate of that of the vector itself.
    """
    rotated = units @ rotation(units.shape[1], 0)
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / math.sqrt(units.shape[1])


def least_estimates(factor: np.ndarray, dimension: int, cosine: float) -> np.ndarray:
    """For each code, the least inner product with a rotated vector that may still mean this cosine.

    The estimate from a code has a known standard error; below this value the confidence interval
    doesn't reach the threshold.
    """
    spread = np.sqrt(np.maximum(0, 1 - factor**2) / max(1, dimension - 1)) / factor
    return ((cosine - ERRORS * spread) * factor).astype(np.float32) - 1e-5


def linked_pairs(
    units: np.ndarray, packed: np.ndarray, least: np.ndarray, turn: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``i < j`` with at least this cosine.

    ``turn`` is the rotation of the codes.  Only pairs whose estimate reaches ``least`` get their
    cosine computed in double precision.
    """
    rotated = (units @ turn).astype(np.float32)
    codes = np.unpackbits(packed, axis=1, count=units.shape[1]).astype(np.float32)
    codes = (codes * 2 - 1) * np.float32(1 / math.sqrt(units.shape[1]))
    found = []
    for at in range(0, len(units), 512):
        rows = slice(at, at + 512)
        i, j = np.nonzero(codes[rows] @ rotated[at:].T >= least[rows, None])
        i, j = i[i < j] + at, j[i < j] + at
        for part in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[part : part + PAIRS_AT_ONCE], j[part : part + PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _count_links(cosine: float, bits: int, bands: int):
    """Each vector's links in its groups: how many copies they reach, and the smallest node of its set."""

    def of_length(dimension: int, table: pa.Table) -> pa.RecordBatch:
        units = _units(table, dimension)
        column = {c: table[c].to_numpy() for c in ("group", "node", "members", "band", "chunk", "alone")}
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(len(units), -1)
        least = least_estimates(table["factor"].to_numpy(), dimension, cosine)
        order = np.lexsort((column["node"], column["group"]))
        units, codes, least = units[order], codes[order], least[order]
        column = {c: x[order] for c, x in column.items()}
        group, members = column["group"], column["members"]
        links, label = np.zeros(len(units), np.int64), np.arange(len(units))
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        turn, key_of = rotation(dimension, 0), np.zeros(len(units), np.int64)
        found, waiting = [], 0
        for start, end in zip(starts, np.r_[starts[1:], len(units)]):
            found.append([x + start for x in linked_pairs(units[start:end], codes[start:end], least[start:end], turn, cosine)])
            waiting += len(found[-1][0])
            if waiting < PAIRS_AT_ONCE and end < len(units):
                continue  # the pairs of small groups are counted together
            i, j = map(np.concatenate, zip(*found))
            found, waiting = [], 0
            if not len(i):
                continue
            # Linked vectors tell again which bands they share: rarer, and smaller, than sending the keys along.
            linked = np.unique(np.concatenate([i, j]))
            keys = band_keys(units[linked], bits, bands)
            key_of[linked] = np.arange(len(linked))
            for part in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[part : part + PAIRS_AT_ONCE], j[part : part + PAIRS_AT_ONCE]
                shared = keys[key_of[a]] == keys[key_of[b]]
                first = shared.argmax(1) == column["band"][a]  # a pair counts in one band only
                new = first & (column["alone"][a] | (column["chunk"][a] != column["chunk"][b]))
                a, b = a[new], b[new]
                np.add.at(links, a, members[b])
                np.add.at(links, b, members[a])
                label = merge_sets(label, a, b)
        some = links > 0
        return pa.record_batch(
            {"node": column["node"][some], "other": column["node"][label][some], "links": links[some]}
        )

    def work(table: pa.Table) -> pa.RecordBatch:
        found = [of_length(*rows) for rows in _by_length(table)]
        return pa.record_batch({c: pa.concat_arrays([x[c] for x in found]) for c in ("node", "other", "links")})

    return over_whole_groups(work, GROUP_LIMIT)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_groups(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Links vectors of one label at ``cosine`` or more and names the groups that links connect.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id in its group) and ``kept`` (whether the row gives its group
    its name).  Equal vectors are merged first and counted, so copies are never compared with each
    other, and only vectors of one length are.  The rest meet in buckets of equal sign patterns; ``MISS`` bounds the chance that a
    pair at the threshold meets in none.  No pair below the threshold is linked.

    Vectors that are null or zero or hold a null or non-finite component link with nothing, like those without a label: no links, and their own id as
    ``component_id``.  Rows with a null id count as members but never name a group.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("embedding")
    )
    usable = rows.where(F.col("label").isNotNull() & _usable(F.col("embedding")))
    groups = usable.groupBy("label", "embedding").agg(F.count("*").alias("members"), F.min("id").alias("least"))
    nodes = stored(groups.withColumn("node", F.monotonically_increasing_id()))
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits, bands = band_plan(largest, cosine)

    def keyed(batches):
        """Each vector's code, factor and band keys."""
        for batch in batches:
            for dimension, rows in _by_length(batch):
                units = _units(rows, dimension)
                keys = band_keys(units, bits, bands)
                codes, factors = codes_and_factors(units)
                lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.ravel())
                new = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors), lists]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, "code", "factor", "bands"])

    # A length that no label has twice gives no pair; a stray huge vector needs no rotation then.
    length = F.size("embedding").alias("length")
    lengths = nodes.groupBy("label", length).count().where("count > 1").select("length").distinct()
    full = nodes.join(F.broadcast(lengths), F.size("embedding") == F.col("length"), "left_semi").select("node", "members", "label", "embedding")
    fields = [("code", T.BinaryType()), ("factor", T.DoubleType()), ("bands", T.ArrayType(T.LongType()))]
    coded = stored(full.mapInArrow(keyed, T.StructType([*full.schema.fields, *(T.StructField(*f) for f in fields)])))
    # Only node numbers look for company in every band; vectors follow to where they have some.
    met = coded.select("node", "label", F.size("embedding").alias("length"), F.posexplode("bands").alias("band", "key")).select(
        "node", "band", F.xxhash64("label", "length", "band", "key").alias("bucket")
    )
    dealt = (
        deal_groups(met, "bucket", GROUP_LIMIT, salt="node")
        .drop("bucket")
        .join(coded.select("node", "members", "embedding", "code", "factor"), "node")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    found = stored(dealt.mapInArrow(_count_links(cosine, bits, bands), "node long, other long, links long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("node", "other"))
    named = name_components(nodes.select("node", "least").join(component, "node")).select("node", "name")
    grouped = (
        nodes.join(links, "node", "left")
        .join(named, "node", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
            F.coalesce("name", "least").alias("name"),
        )
    )
    component_id = F.coalesce("name", "id")
    return rows.join(grouped, ["label", "embedding"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
