"""Scores of texts under an n-gram language model learnt from the corpus by deleted interpolation.

The counts of all words and word pairs fit no single machine.  Texts are dealt to blocks of fixed
size, and each block asks for the counts of the different words and pairs it holds: its keys go to
buckets, which add up all blocks' counts and answer.  A text is scored where it lies, in one go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text whose keys are asked for together, and text whose keys share a bucket, in bytes.
BLOCK_BYTES = 12 << 20
BUCKET_BYTES = 1 << 24
#: Buckets of small inputs, as a power of two.
LEAST_BUCKETS = 7
#: One in this many training texts is held out to learn the mixture weights.
TUNING = 10
ROUNDS = 60
END = xxhash.xxh64_intdigest(b"\n")  # no word holds white space


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes first, then their second and so on, which compresses well."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(values.dtype.char.encode() + planes.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    raw = zstandard.decompress(data)
    kind = np.dtype(raw[:1].decode())
    planes = np.frombuffer(raw, np.uint8, offset=1).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Tokens:
    """The tokens of some texts with keys for each word, its context and the pair of both.

    Keys of words are even, those of pairs odd.  A text starts in the context of the last one's end.
    """

    def __init__(self, texts: list[bytes | None]) -> None:
        digest, words = xxhash.xxh64_intdigest, []
        for text in texts:
            found = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
            words.append(np.fromiter((*map(digest, found), END), np.uint64, len(found) + 1))
        lengths = np.array([len(w) for w in words], np.int64)
        word = np.concatenate([np.zeros(0, np.uint64), *words])
        self.text = np.repeat(np.arange(len(texts)), lengths)
        before = np.r_[np.uint64(END), word[:-1]][: len(word)]
        pair = (before * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xD6E8FEB86659FD93)
        pair ^= pair >> np.uint64(29)
        # Every context is a word of the same texts, so both find their counts under one key.
        self.keys, place = np.unique(np.r_[word & ~np.uint64(1), pair | np.uint64(1)], return_inverse=True)
        self.word, self.pair = place[: len(word)], place[len(word) :]
        self.context = np.searchsorted(self.keys, before & ~np.uint64(1))


def _asked(number: int, tokens: Tokens, total: np.ndarray, tuned: np.ndarray, bits: int) -> pa.Table:
    """One row for each bucket with the keys there and how often the block's own texts have them."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    cuts = [0, *np.searchsorted(tokens.keys, edges).tolist(), len(tokens.keys)]
    some = [(n, slice(a, b)) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    columns = [[_packed(x[part]) for _, part in some] for x in (tokens.keys, total.astype(np.uint32), tuned.astype(np.uint32))]
    binary = [pa.array(c, pa.binary()) for c in columns]
    return pa.table([pa.array([number] * len(some), pa.int64()), pa.array([n for n, _ in some], pa.int32()), *binary], ["part", "bucket", "keys", "total", "tuned"])


def _add_up(bucket: pa.Table) -> pa.Table:
    """Adds up the counts of a bucket and answers each part; the first row also counts different words and all tokens."""
    keys, total, tuned = ([_unpacked(x.as_py()) for x in bucket[c]] for c in ("keys", "total", "tuned"))
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(place, np.concatenate(x), len(every)).astype(np.int64) for x in (total, tuned)]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    answers = [[_packed(s[p]) for p in np.split(place, ends)] for s in sums]
    words = every & np.uint64(1) == 0
    first = lambda n: pa.array([int(n)] + [0] * (len(keys) - 1), pa.int64())
    counts = [first((sums[0][words] > 0).sum()), first(sums[0][words].sum()), first(sums[1][words].sum())]
    return pa.table([bucket["part"], bucket["bucket"], *(pa.array(a, pa.binary()) for a in answers), *counts], ["part", "bucket", "total", "tuned", "types", "tokens", "tuning"])


def _answered(texts: pa.Table, answers: pa.Table) -> tuple[pa.Table, Tokens, np.ndarray, np.ndarray]:
    """The texts in order, their tokens, and the counts of their keys in all training texts and the held-out ones."""
    texts, answers = texts.sort_by("number"), answers.sort_by("bucket")
    counts = [np.concatenate([_unpacked(x.as_py()) for x in answers[c]]) for c in ("total", "tuned")]
    return texts, Tokens(texts["text"].to_pylist()), *counts


def _bucket(context_count: np.ndarray) -> np.ndarray:
    return np.frexp(context_count.astype(np.float64))[1]  # bits of the count


def _steps(estimate: np.ndarray) -> np.ndarray:
    """Estimates to a quarter of a power of two; 0 stays 0."""
    return np.where(estimate > 0, 1 + np.round(-4 * np.log2(np.maximum(estimate, 1e-30))), 0).astype(np.int64)


def _count_cells(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """How often held-out tokens have which estimates, all made without the held-out texts."""
    _, found, total, tuned = _answered(texts, answers)
    tokens, tuning = answers["tokens"][0].as_py(), answers["tuning"][0].as_py()
    seen = total - tuned
    context = seen[found.context]
    low, high = seen[found.word] / max(1, tokens - tuning), seen[found.pair] / np.maximum(1, context)
    cell, n = np.unique((_bucket(context).astype(np.int64) << 40) | (_steps(low) << 20) | _steps(high), return_counts=True)
    return pa.table({"cell": cell, "n": n})


def mixture_weights(cells: np.ndarray, counts: np.ndarray, types: int) -> np.ndarray:
    """Weights of the uniform, word and pair estimates for each context bucket, by expectation-maximisation.

    A cell holds the bucket and both estimates of held-out pairs, ``counts`` how many there are.
    """
    value = lambda step: np.where(step > 0, 2.0 ** (-(step - 1) / 4), 0.0)
    estimates = np.column_stack(
        [np.full(len(cells), 1 / (types + 1)), value((cells >> 20) & 0xFFFFF), value(cells & 0xFFFFF)]
    )
    bucket = cells >> 40
    weights = np.full((65, 3), 1 / 3)
    weights[0] = (0.5, 0.5, 0.0)  # contexts never seen have no pair estimate
    for _ in range(ROUNDS):
        share = weights[bucket] * estimates
        share *= (counts / np.maximum(share.sum(1), 1e-300))[:, None]
        total = np.column_stack([np.bincount(bucket, share[:, n], minlength=65) for n in range(3)]) + weights
        weights = total / total.sum(1, keepdims=True)
    return weights


def _learn(cells: pa.Table) -> pa.Table:
    """The mixture weights from all cells, some thousand rows."""
    weights = mixture_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), cells["types"][0].as_py())
    return pa.table({"weights": [weights.tobytes()]})


def score_texts(
    docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text", weights: np.ndarray | None = None
) -> DataFrame:
    """Scores every text under a model learnt from those for which ``train`` is true.

    A token is a lower-cased word or the end of the text.  Its probability mixes three
    maximum-likelihood estimates: uniform, of the word, and of the word after the one before it.
    The weights depend on how frequent that one is and are learnt on held-out training texts, unless
    ``weights`` gives them (a row for each number of bits of that frequency).

    Returns one row per row of ``docs``: the id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``; scores
    are log10 probabilities of the whole text.  Null texts count as empty, with an end only; a
    null in ``train`` is false.  Texts may be of any length, rows and ids may repeat, and an empty
    table gives an empty result.  Words and pairs are told apart by 63-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bits = max(LEAST_BUCKETS, (size // BUCKET_BYTES).bit_length())
    held_out = F.pmod(F.xxhash64(F.col(id_column), F.lit("tuning")), F.lit(TUNING)) == 0
    learns = F.coalesce(train, F.lit(False))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("binary").alias("text"),
        learns.alias("train"),
        (learns & held_out).alias("tuning"),
        F.xxhash64(id_column, text_column).alias("number"),  # the same order and block whenever rows are read
    ).withColumn("part", 2 * F.pmod(F.xxhash64("number"), F.lit(size // BLOCK_BYTES + 1)))
    blocks = rows.repartition("part")  # texts are shuffled once: both uses are part of one plan

    def ask(table: pa.Table) -> pa.Table:
        """Asks for all texts of a block and, under the next number, once more for its held-out ones."""
        table, part = table.sort_by("number"), table["part"][0].as_py()
        texts, tuning = table["text"].to_pylist(), table["tuning"].to_numpy()
        tokens, asked = Tokens(texts), []
        for flags in (table["train"].to_numpy(), tuning):
            each = flags[tokens.text]
            asked.append(sum(np.bincount(at[each], minlength=len(tokens.keys)) for at in (tokens.word, tokens.pair)))
        own = Tokens([text for text, held in zip(texts, tuning) if held])
        nothing = np.zeros(len(own.keys))
        return pa.concat_tables([_asked(part, tokens, *asked, bits), _asked(part + 1, own, nothing, nothing, bits)])

    binary = lambda names: ", ".join(f"{name} binary" for name in names.split())
    asked = blocks.groupBy("part").applyInArrow(ask, f"part long, bucket int, {binary('keys total tuned')}")
    answers = asked.groupBy("bucket").applyInArrow(_add_up, f"part long, bucket int, {binary('total tuned')}, types long, tokens long, tuning long")
    figures = {c: answers.agg(F.sum(c)).scalar() for c in ("types", "tokens", "tuning")}
    replies = answers.select("part", "bucket", "total", "tuned")
    if weights is None:
        held = rows.where("tuning").withColumn("part", F.col("part") + 1).groupBy("part")
        given = replies.where("part % 2 = 1").withColumns({c: figures[c] for c in ("tokens", "tuning")})
        cells = held.cogroup(given.groupBy("part")).applyInArrow(_count_cells, "cell long, n long")
        cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).withColumn("types", figures["types"])
        learnt = cells.groupBy("types").applyInArrow(_learn, "weights binary").scalar()  # null without held-out texts
    else:
        learnt = F.lit(np.asarray(weights, np.float64).tobytes())

    def score(table: pa.Table, given: pa.Table) -> pa.Table:
        table, found, total, _ = _answered(table, given)
        types, tokens, mixture = (given[c][0].as_py() for c in ("types", "tokens", "weights"))
        nothing = np.zeros(0, np.int64)
        mixture = np.frombuffer(mixture).reshape(-1, 3) if mixture else mixture_weights(nothing, nothing, types)
        word, context = total[found.word], total[found.context]
        weight = mixture[_bucket(context)]
        estimates = (1 / (types + 1), word / max(1, tokens), total[found.pair] / np.maximum(1, context))
        log10 = np.log10(sum(weight[:, n] * estimate for n, estimate in enumerate(estimates)))
        sums = [np.bincount(found.text, x, table.num_rows) for x in (np.ones(len(word)), word > 0, np.log10((word + 1) / (tokens + types + 1)), log10)]
        whole = [*(s.astype(np.int64) for s in sums[:2]), np.full(table.num_rows, tokens)]
        return pa.table([table["id"], *map(pa.array, (*whole, *sums[2:]))], names)

    names = ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    fields = [T.StructField(c, T.DoubleType() if c.endswith("score") else T.LongType()) for c in names[1:]]
    given = replies.where("part % 2 = 0").withColumns({"types": figures["types"], "tokens": figures["tokens"], "weights": learnt})
    scored = blocks.groupBy("part").cogroup(given.groupBy("part")).applyInArrow(score, T.StructType([rows.schema["id"], *fields]))
    return scored.withColumnRenamed("id", id_column)
