"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherlake.llm import hard_negatives

COLUMNS = "id long, label int, vector array<long>, low long"


def direct(rows, positives=5, negatives=3):
    found = []
    for anchor, label, vector, _ in rows:
        if anchor % 5:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, l) for i, l, v, _ in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            found += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize(("block", "anchors", "dimension"), [(2_048, 512, 16), (16, 7, 70)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, anchors, dimension):
    for name, value in (("BLOCK", block), ("ANCHOR_BLOCK", anchors), ("GROUP_BLOCKS", 2), ("ROWS", 5)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(dimension)
    centre = rng.normal(size=(6, dimension)) * 20
    vectors = np.floor(centre[rng.integers(0, 6, 200)] + rng.normal(size=(200, dimension)) * rng.choice([0, 2, 12], 200)[:, None])
    rows = [(i, int(rng.integers(3)), v, 0) for i, v in enumerate(vectors.astype(int).tolist())]
    rows += [(300, 1, [0] * dimension, 0), (305, 1, [3, 4], 0), (306, 1, [3, 5], 0), (307, 2, [3, 3], 0)]
    odd = [(None, 1, rows[0][2], 0), (400, None, rows[0][2], 0), (401, 1, None, 0), (402, 1, [None] * dimension, 0), rows[10]]
    data = spark.createDataFrame([*rows, *odd], COLUMNS)
    found = hard_negatives.hard_negatives(data, F.col("id") % 5 == 0)
    want = direct(rows)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0


def test_products_lie_in_their_intervals():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(40, 100)), rng.normal(size=(50, 100)) * 7
    estimate, off = hard_negatives.intervals(hard_negatives.encode(a), hard_negatives.encode(b), slice(0, 40), 100)
    assert (np.abs(a @ b.T - estimate) <= off).all()
    assert (off / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))).mean() < 0.4
