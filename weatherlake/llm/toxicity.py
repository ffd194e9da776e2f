"""Toxicity categories of texts by a chain of linear classifiers."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most labelled rows that a chain is fitted on: those with the smallest hash of their id.
LABELLED_ROWS = 20_000
#: Dimensions of the hashed word vector.
WORD_FEATURES = 1 << 18
#: Words whose share of positive texts is fewer standard errors from the average keep weight zero.
LEAST_SCORE = 3.5
FOLDS = 4
EPOCHS = 12
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Link:
    """One category of a chain: a logistic model over words and earlier categories."""

    category: str
    words: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float


def word_features(text: str | None) -> np.ndarray:
    """The hashed, distinct lower-cased words of a text."""
    words = set(LETTERS.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode()) % WORD_FEATURES for w in words), np.int64, len(words)))


def _margins(rows: Sequence[np.ndarray], earlier: np.ndarray, link: Link) -> np.ndarray:
    words = np.array([link.words[r].sum() for r in rows], dtype=np.float64)
    return words + earlier @ link.earlier + link.bias


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _telling(rows: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Whether a word is clearly more, or less, frequent in positive texts than elsewhere."""
    words = np.concatenate([*rows, np.zeros(0, np.int64)])
    texts = np.bincount(words, minlength=WORD_FEATURES)
    hits = np.bincount(words, np.repeat(target, [len(r) for r in rows]), minlength=WORD_FEATURES)
    share = target.mean() if len(target) else 0.0
    return np.abs(hits - texts * share) > LEAST_SCORE * np.sqrt(texts * share * (1 - share) + 1e-9)


def _fit(rows: list[np.ndarray], earlier: np.ndarray, target: np.ndarray, category: str) -> Link:
    """Logistic regression by AdaGrad over small batches, with an L1 penalty."""
    telling = _telling(rows, target)
    extra = WORD_FEATURES + np.arange(earlier.shape[1] + 1)  # the earlier categories, then the bias
    rows = [np.r_[r[telling[r]], extra] for r in rows]
    values = [np.r_[np.ones(len(r) - len(extra)), x, 1.0] for r, x in zip(rows, earlier)]
    weight, squares = np.zeros(extra[-1] + 1), np.full(extra[-1] + 1, 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, len(order) // 64 + 1):
            if not len(batch):
                continue
            index, value = np.concatenate([rows[i] for i in batch]), np.concatenate([values[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            error = _probability(np.bincount(row, weight[index] * value)) - target[batch]
            used, at = np.unique(index, return_inverse=True)
            slope = np.bincount(at, error[row] * value) / len(batch)
            squares[used] += slope**2
            step = 0.3 / np.sqrt(squares[used])
            moved = weight[used] - step * slope
            weight[used] = np.sign(moved) * np.maximum(0, np.abs(moved) - 1e-4 * step)
    return Link(category, weight[:WORD_FEATURES].astype(np.float32), weight[extra[:-1]], float(weight[-1]), 0.5)


def _best_threshold(probability: np.ndarray, target: np.ndarray) -> float:
    """The threshold with the best F1, halfway to the next lower probability."""
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(target[order])
    last = np.r_[p[1:] != p[:-1], True] if len(p) else np.zeros(0, bool)
    if not len(p) or not hits[-1]:
        return 1.0
    score = np.where(last, 2 * hits / (np.arange(1, len(p) + 1) + hits[-1]), 0)
    best = int(score.argmax())
    return float((p[best] + (p[best + 1] if best + 1 < len(p) else 0)) / 2)


def fit_chain(
    texts: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id", text_column: str = "text"
) -> list[Link]:
    """Fits one linear model for each category, in order.

    Each model sees the words of a text and the probabilities of the earlier categories.  In
    training these are out-of-fold: they come from models fitted on the other folds, so later
    models learn from predictions as good as those they will get.  Thresholds have the best F1 on
    out-of-fold predictions.

    ``labels`` has the id and a 0/1 column for every category; rows with a null there are ignored
    and at most ``LABELLED_ROWS`` of the rest are used, which bounds what reaches the driver.
    Without a positive label nothing is found in a category.
    """
    known = labels.select(F.col(id_column).alias("id"), *(F.col(c).cast("double").alias(c) for c in categories))
    sample = known.dropna().orderBy(F.xxhash64("id"), "id", *categories).limit(LABELLED_ROWS)
    features = F.udf(lambda text: word_features(text).tolist(), T.ArrayType(T.IntegerType()), useArrow=True)
    found = (
        texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(sample), "id")  # at most LABELLED_ROWS short rows
        .select("id", features("text").alias("features"), *categories)
        .orderBy("id")
        .toArrow()
        .combine_chunks()
    )
    sizes = found["features"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    flat = found["features"].combine_chunks().flatten().to_numpy()
    rows = np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []
    fold = np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    chain = []
    for category in categories:
        target = found[category].to_numpy().astype(np.float64)
        predicted = np.zeros(len(rows))
        for number in range(FOLDS):
            own, others = np.flatnonzero(fold == number), np.flatnonzero(fold != number)
            model = _fit([rows[i] for i in others], earlier[others], target[others], category)
            predicted[own] = _probability(_margins([rows[i] for i in own], earlier[own], model))
        model = _fit(rows, earlier, target, category)
        threshold = _best_threshold(predicted, target)
        chain.append(Link(category, model.words, model.earlier, model.bias, threshold))
        earlier = np.column_stack([earlier, predicted])
    return chain


def chain_scores(text: Column, chain: Sequence[Link]) -> Column:
    """For each category of ``chain`` the probability and verdict for a text; null texts count as empty.

    The column is a struct of ``<category>`` (double) and ``is_<category>`` (boolean), never null.
    """
    shared = SparkSession.active().sparkContext.broadcast(list(chain))
    fields = ", ".join(f"`{x.category}` double, `is_{x.category}` boolean" for x in chain)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [word_features(text) for text in batch]
            earlier = np.zeros((len(rows), 0))
            columns: dict[str, np.ndarray] = {}
            for link in shared.value:
                probability = _probability(_margins(rows, earlier, link))
                columns |= {link.category: probability, f"is_{link.category}": probability >= link.threshold}
                earlier = np.column_stack([earlier, probability])
            yield pd.DataFrame(columns)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(score, fields)(text)


def score_texts(texts: DataFrame, chain: Sequence[Link], output: str = "toxicity", text_column: str = "text") -> DataFrame:
    """``texts`` with the column ``output``: the ``chain_scores`` of each text.

    A column of that name gives way to the new one.  No row is added, dropped or moved between
    machines.
    """
    return texts.withColumn(output, chain_scores(F.col(text_column), chain))
