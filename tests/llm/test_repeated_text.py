"""Removal of repeated strings against a search for every string."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from weatherlake.llm import repeated_text


def remaining(texts: list[str | None], length: int) -> list[bytes]:
    """What is left of each text once all repeated strings are gone, by counting every string."""
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    left = []
    for text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = True
        left.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return left


def test_every_distance_lies_in_the_covers():
    for period, cover in repeated_text.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(("length", "block"), [(200, 20_000), (200, 1 << 23), (21, 5_000), (1, 20_000)])
def test_removal_equals_a_search_for_every_string(spark, monkeypatch, length, block):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_text, "SLICE", 1 << 12)
    repeated_text._hashing.cache_clear()
    rng = np.random.default_rng(length)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    shared = letters(3_000)
    texts = ["a" * 500, None, "", shared, shared, "é" * 150]
    for _ in range(80):
        text = letters(int(rng.integers(0, 300)))
        for start in rng.integers(0, 2_900, 3):
            text += shared[start : start + int(rng.integers(length // 2, 2 * length + 5))] + chr(int(rng.integers(200, 900)))
        texts.append(text)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, kept string")
    found = {r.id: r for r in repeated_text.repeated_spans(docs, length, id_column="id").collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(remaining(texts, length)):
        text, row = (texts[i] or "").encode(), found[i]
        assert bytes(row.kept) == want and row.n_bytes == len(text)
        assert len(text) - sum(s.end - s.start for s in row.spans) == len(want)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
    repeated_text._hashing.cache_clear()


def test_odd_rows_have_defined_results(spark):
    long = " ".join(map(str, range(200_000)))
    docs = spark.createDataFrame([(None, long), (7, "short"), (7, "short"), (None, None)], "doc_id long, text string")
    found = sorted((r.n_bytes, len(r.kept), len(r.spans)) for r in repeated_text.repeated_spans(docs).collect())
    assert found == [(0, 0, 0), (5, 5, 0), (5, 5, 0), (len(long), len(long), 0)]
    assert repeated_text.repeated_spans(docs.limit(0)).count() == 0
