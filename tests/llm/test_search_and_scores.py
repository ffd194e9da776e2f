"""Top-k search and language-model scores against direct computation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weatherlake.llm import language_model, top_products


@pytest.mark.parametrize(("block", "group"), [(2_048, 16_384), (20, 60), (7, 150)])
def test_top_products_match_brute_force_with_ties(spark, monkeypatch, block, group):
    monkeypatch.setattr(top_products, "BLOCK", block)
    monkeypatch.setattr(top_products, "GROUP", group)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (150, 20)) * rng.integers(1, 9, 150)[:, None]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    data = spark.createDataFrame([*rows, (None, rows[0][1])], "id long, vector array<long>")
    found = top_products.top_products(data.where("id % 10 = 0"), data, k=5)
    want = []
    for q in range(0, 150, 10):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(150) if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want
    assert top_products.top_products(data.limit(0), data.limit(0)).count() == 0
    assert top_products.top_products(data.where("id = 0"), data.where("id < 3")).count() == 2


def test_top_products_compare_vectors_of_one_dimension(spark):
    rows = [(1, [3, 4]), (2, [1, 0]), (3, [0, 2]), (4, [5]), (5, [2] * 3_000), (6, [1] * 3_000), (7, []), (8, None)]
    data = spark.createDataFrame(rows, "id long, vector array<long>")
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_products.top_products(data, data, k=1).collect())
    assert found == [(1, 1, 3, 8), (2, 1, 1, 3), (3, 1, 1, 8), (5, 1, 6, 6_000), (6, 1, 5, 6_000)]


def test_shorter_vectors_are_skipped_once_the_bound_is_high(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.array(sorted(rng.integers(-9, 10, (400, 8)) * rng.integers(1, 90, 400)[:, None], key=lambda v: -(v @ v)))
    rows = pa.record_batch({"id": np.arange(400), "vector": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    blocks = [block for block, _ in top_products._blocks(rows, 20, np.eye(8))]
    met = []
    scores = top_products.block_scores
    monkeypatch.setattr(top_products, "block_scores", lambda *given: met.append(1) or scores(*given))
    query, found, score = top_products.search(blocks[0], np.full(20, -np.inf), blocks, 3)
    assert len(met) < len(blocks)
    for q in range(20):
        want = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)[:3]
        assert sorted(zip(-score[query == q], found[query == q])) == want


@pytest.mark.parametrize("block", [1 << 24, 3_000])
def test_scores_use_exact_counts_and_beat_word_frequencies(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    rng = np.random.default_rng(4)
    follows = rng.integers(0, 60, (60, 2))

    def text() -> str:
        words = [int(rng.integers(60))]
        for _ in range(40):
            words.append(int(follows[words[-1]][rng.integers(2)]))
        return " ".join(f"W{w}" if w % 2 else f"w{w}" for w in words)

    texts = [text() for _ in range(200)] + [None, "", "new Words only", texts_repeat := text(), texts_repeat]
    docs = spark.createDataFrame([(i, t, -1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    train = F.col("doc_id") % 5 != 2
    found = {r.doc_id: r for r in language_model.score_texts(docs, train).collect()}
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total, types = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        r = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for i, r in found.items() if i % 5 == 2]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    assert language_model.score_texts(docs.limit(0), train).count() == 0


def test_rare_words_are_contexts_of_their_own(spark, monkeypatch):
    rng = np.random.default_rng(5)
    follows = rng.integers(0, 400, 400)

    def text() -> str:
        return " ".join(f"k{w} v{follows[w]}" for w in rng.integers(0, 400, 12))

    docs = spark.createDataFrame([(f"d{i}", text()) for i in range(400)], "doc_id string, text string")
    scores = []
    for block, buckets in ((1 << 24, 7), (5_000, 7), (900, 3)):  # however texts and counts are dealt out
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
        monkeypatch.setattr(language_model, "LEAST_BUCKETS", buckets)
        found = language_model.score_texts(docs, F.substring("doc_id", -1, 1) != "7").collect()
        scores.append({r.doc_id: r.score for r in found})
        held = [r for r in found if r.doc_id[-1] == "7"]
        assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    assert len(scores[0]) == 400 and scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_scores_equal_a_direct_computation(spark):
    """The mixture computed word by word, with given weights."""
    weights = np.random.default_rng(8).dirichlet((1, 2, 3), 65)
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{int(w)}" for w in rng.zipf(1.6, int(rng.integers(1, 40))) % 50) for _ in range(150)] + [None, "w1 unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 120, weights=weights).collect()}
    tokens = [["", *(t or "").split(), ""] for t in texts]  # an end is also where the next text starts
    words = Counter(w for t in tokens[:120] for w in t[1:])
    pairs = Counter(p for t in tokens[:120] for p in zip(t, t[1:]))
    total = sum(words.values())
    for i, text in enumerate(tokens):
        score = 0.0
        for before, word in zip(text, text[1:]):
            uniform, single, double = weights[words[before].bit_length()]
            score += math.log10(uniform / (len(words) + 1) + single * words[word] / total + double * pairs[before, word] / max(1, words[before]))
        assert found[i] == pytest.approx(score)
