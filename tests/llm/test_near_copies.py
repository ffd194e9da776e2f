"""Near-copy groups of texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from weatherlake.llm import components, embeddings, shared, simhash
from weatherlake.llm.components import connected_components

TEXTS = "id string, text string, component_id string, value int"


def smallest_reachable(near: np.ndarray) -> np.ndarray:
    label = np.arange(len(near))
    while True:
        new = np.where(near, label, len(near)).min(1)
        if (new == label).all():
            return label
        label = new


def test_components_follow_long_chains(spark):
    links = spark.range(300).selectExpr("id + 1 as node", "id as other").union(spark.range(1000, 1003).selectExpr("id", "id"))
    found = connected_components(links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


@pytest.mark.parametrize("most_hubs", [10_000, 20, 0])
def test_components_around_hubs(spark, monkeypatch, most_hubs):
    monkeypatch.setattr(components, "MOST_HUBS", most_hubs)
    smallest = [(n, 5) for n in range(2_000, 2_300)]
    largest = [(9_999, n) for n in range(-300, 0)]
    rows = smallest + largest + [(2_001, 7), (7, 6), (2_001, 7), (None, 3), (4, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "node long, other long")).collect()}
    assert found == {n: 5 for n in (5, 6, 7, *range(2_000, 2_300))} | {n: -300 for n in (9_999, *range(-300, 0))}


@pytest.mark.parametrize("limit", [50_000, 7])
def test_trie_join_finds_what_all_pairs_find(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = centres[rng.integers(0, 40, 400)]
    for _ in range(3):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    values = np.unique(values)
    want = smallest_reachable(np.bitwise_count(values[:, None] ^ values) <= 2)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(rows, 2)).collect()}
    got = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    same = lambda labels: [[a == b for b in labels] for a in labels]
    assert same(got) == same(want.tolist())


def test_odd_texts_have_defined_groups(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [("b", None, "x", 1), ("a", " \n", "x", 2), ("c", long, None, 3), ("c", long, None, 3), (None, long, "x", 4), ("d", "One", "x", 5), ("e", "one", "x", 6)]
    docs = spark.createDataFrame(rows, TEXTS)
    groups = simhash.simhash_groups(docs, id_column="id")
    found = sorted((r.id or "", r.component_id) for r in groups.collect())
    assert found == [("", "c"), ("a", "a"), ("b", "a"), ("c", "c"), ("c", "c"), ("d", "d"), ("e", "d")]
    assert {r.fingerprint for r in groups.collect() if r.id in ("a", "b")} == {"0" * 16}
    kept = simhash.keep_one_per_group(docs, groups, id_column="id")
    assert kept.columns == docs.columns and sorted(r.id or "" for r in kept.collect()) == ["a", "c", "d"]
    assert simhash.simhash_groups(docs.limit(0), id_column="id").count() == 0


def test_one_row_stays_of_each_group_when_ids_repeat(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "xyz"]
    rows = [(3, texts[0], 1), (5, texts[0], 2), (5, texts[1], 3), (5, texts[2], 4), (5, texts[2], 5), (None, texts[2], 6), (None, "alone", 7), (None, "alone", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `id_hash` int")
    kept = simhash.keep_one_per_group(docs, simhash.simhash_groups(docs))
    found = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert kept.columns == docs.columns and found == [(0, "alone"), (3, texts[0]), (5, texts[1]), (5, texts[2])]


@pytest.mark.parametrize("limit", [4_096, 16])
def test_vector_links_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(embeddings, "GROUP_LIMIT", limit)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(12, 32))
    vectors = centre[rng.integers(0, 12, 250)] + rng.normal(size=(250, 32)) * rng.choice([0, 0.1, 0.25, 2], 250)[:, None]
    labels = rng.integers(0, 3, 250)
    rows = [(int(i), [float(x) for x in v], int(l), 0) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 31]
    rows += [(1000 + i, v, 0, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, 0), (rows[0][0], rows[0][1], rows[0][2], 0)]
    found = embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int"))
    got = sorted(tuple(r) for r in found.collect())

    ids = np.array([r[0] for r in rows])
    good = np.array([i < 250 or i == len(rows) - 1 for i in range(len(rows))])
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) if g else np.zeros(32) for r, g in zip(rows, good)])
    near = (unit @ unit.T >= 0.93) & (np.array([r[2] if r[2] is not None else -1 for r in rows])[:, None] == [r[2] for r in rows])
    links = near.sum(1) - np.diag(near)
    order = np.argsort(ids, kind="stable")
    label = smallest_reachable((near | np.eye(len(ids), dtype=bool))[np.ix_(order, order)])
    name = np.empty(len(ids), int)
    name[order] = ids[order][label]
    assert got == sorted(zip(ids.tolist(), links.tolist(), name.tolist(), (ids == name).tolist()))


@pytest.mark.parametrize("pairs_at_once", [1 << 16, 7])
def test_small_groups_share_their_rotations(monkeypatch, pairs_at_once):
    monkeypatch.setattr(embeddings, "PAIRS_AT_ONCE", pairs_at_once)
    asked, rotation = [], embeddings.rotation
    monkeypatch.setattr(embeddings, "rotation", lambda dimension, number: asked.append(number) or rotation(dimension, number))
    rng = np.random.default_rng(3)
    units = np.repeat(rng.normal(size=(200, 16)), 4, axis=0) * rng.uniform(1, 9, (800, 1))  # 200 groups of parallel vectors
    units[3::4] *= -1  # and one that points the other way
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, factors = embeddings.codes_and_factors(units)
    rows = {"group": np.repeat(np.arange(200), 4), "node": np.arange(800), "members": np.tile([1, 2, 5, 1], 200)}
    rows |= {"band": np.zeros(800, int), "chunk": np.zeros(800, int), "alone": np.ones(800, bool)}
    batch = pa.record_batch({**rows, "embedding": pa.array(list(units)), "code": [c.tobytes() for c in codes], "factor": factors})
    asked.clear()
    found = pa.Table.from_batches(embeddings._count_links(0.93, bits=4, bands=8)(iter([batch]))).to_pydict()
    assert found["node"] == [n for n in range(800) if n % 4 < 3]
    assert found["other"] == [n - n % 4 for n in found["node"]]
    assert found["links"] == [7, 6, 3] * 200
    assert asked.count(0) <= 2 and (pairs_at_once == 7 or len(asked) <= 6)  # two tables at most, with three rotations each


def test_no_vectors_give_no_rows(spark):
    assert embeddings.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_checkpoint_keeps_the_session_folder(spark):
    assert shared.stored(spark.range(3)).count() == 3 and spark.sparkContext.getCheckpointDir()


def test_vectors_are_compared_within_each_length(spark):
    near = [(1, 7, [1.0, 2.0, 3.0, 4.0]), (2, 7, [1.0, 2.0, 3.0, 4.1]), (3, 7, [1.0, 2.0, 3.0]), (4, 7, [1.0, 2.0, 3.1])]
    rows = [*near, (5, 7, [1.0] * 50_000)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.embedding_groups(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
