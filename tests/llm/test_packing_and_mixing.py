"""Packed sequences, source mixtures and the whole corpus pipeline."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from weatherlake.llm import mixing, packing

TEXTS = ["One two three.", None, "", "x " * 9_000, "It's İSTANBUL ΣΑΣ\x1cnot a space", "a<|endoftext|>b", "é ́e", "x " * 9_000]


def test_packed_pieces_restore_every_text(spark):
    docs = spark.createDataFrame([(None if i == 2 else i % 7, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int")
    rows = packing.pack_texts(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            want.append((-1 if i == 2 else i % 7, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for members in places.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:i]) for i in range(len(members))]
        assert sum(n for _, n in members) <= 4096
    assert packing.pack_texts(docs.limit(0)).count() == 0
    for name in ("piece", "number", "group"):
        renamed = packing.pack_texts(docs.drop("piece").withColumnRenamed("doc_id", name), id_column=name)
        assert renamed.columns == packing.pack_texts(docs).columns and renamed.where("doc_id = 3 and piece = 2").count() == 1


def test_local_search_empties_bins_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # 30 in bins of 10: best fit fills them
    assert len(set(packing.pack(lengths, 10).tolist())) == 3
    rng = np.random.default_rng(7)
    for _ in range(40):
        lengths = rng.integers(1, 60, 80)
        bins = packing.pack(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        assert len(set(bins.tolist())) <= -(-lengths.sum() // 100) + 1
    assert packing._exchange(np.array([5, 2]), np.array([4, 3]), 1) == ([5], [4])
    assert len(packing.pack(np.zeros(0, int), 10)) == 0


def test_mixture_meets_targets_and_repeats_nothing_too_often(spark):
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "w " * (i % 97), sources[min(i % 11, 4)], -1) for i in range(3_000)] + [(5, "w w", "a", 1), (None, None, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    found = mixing.mixture_report(docs).join(docs.select("doc_id", "source").dropDuplicates(["doc_id"]), "doc_id")
    assert mixing.mixture_report(docs).count() == len(rows) and found.where("taken > 2 * size").count() == 0
    totals = found.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert abs(sum(r.target for r in totals) - 1.5 * sum(r.size for r in totals)) < 1
    for r in totals:
        assert r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) <= 0.02 * r.target
    texts = mixing.mix_texts(docs)
    words = texts.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert texts.columns == docs.columns and words == mixing.mixture_report(docs).agg(F.sum("taken")).first()[0]
    assert mixing.mixture_report(docs.limit(0)).count() == 0


def test_each_stage_removes_what_it_should(spark, scratch):
    # Documents of invented words; the insult and the credential are made up for the test.
    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefghij"))
    prose = lambda: " ".join("".join(rng.choice(letters, 4)) for _ in range(60))
    rows = [(i, prose() + (" zorp" if i % 5 == 0 else ""), "ab"[i % 2], 1) for i in range(400)]
    key = "AKIA" + "Q7" * 8
    rows += [(400, rows[1][1], "a", 2), (401, rows[1][1].upper().replace(" ", "  "), "b", 3), (402, f"{prose()} {key} {prose()}", "a", 4)]
    rows += [(403, None, None, 5), (404, "", "b", 6), (None, prose(), "a", 7), (402, prose(), "a", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, is_toxic int")
    docs.where("doc_id < 300").selectExpr("doc_id", "1 as quality", "int(doc_id % 5 = 0) as toxic").write.parquet(f"{scratch}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    key_of = lambda r: (r.doc_id, r.text, r.source, r.is_toxic)

    clean = stages["toxicity"](spark, docs, scratch)
    assert clean.columns == docs.columns
    assert {key_of(r) for r in clean.collect()} == {r for r in rows if "zorp" not in (r[1] or "")}

    single = stages["near_copies"](spark, clean, scratch)
    gone = {key_of(r) for r in clean.collect()} - {key_of(r) for r in single.collect()}
    assert single.columns == docs.columns and {r[3] for r in gone} == {2, 3, 6}

    hidden = stages["secrets"](spark, single, scratch)
    before, after = ({(r.doc_id, r.is_toxic): r.text for r in d.collect()} for d in (single, hidden))
    assert hidden.columns == docs.columns and before.keys() == after.keys()
    assert {k for k in before if before[k] != after[k]} == {(402, 4)}
    assert after[402, 4] == before[402, 4].replace(key, "[SECRET]")

    mixed = stages["mixture"](spark, hidden, scratch)
    assert mixed.columns == docs.columns and {(r.doc_id, r.is_toxic) for r in mixed.collect()} <= after.keys()
    packed = stages["packing"](spark, mixed, scratch)
    assert packed.where("start = 0").count() == mixed.count()


def test_pipeline_runs_on_documents_with_odd_rows(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and "sequence_id" in packed.columns


def test_mixture_does_not_depend_on_how_rows_are_split(spark):
    rows = [(i, " ".join(["word"] * (i % 40)), f"s{i % 4}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (sorted(map(tuple, mixing.mixture_report(d).collect())) for d in (docs, docs.repartition(7, "text")))
    assert first == second


def test_shards_hold_the_whole_mixture(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 100)
    rows = [(i, " ".join(f"{'abc'[i % 3]}{i}_{n}" for n in range(i % 60)), "abc"[i % 3], 0) for i in range(900)] + [(900, None, None, 0), (901, "", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    found = mixing.mixed_shards(docs).collect()
    targets = {r.source: r.target for r in mixing.mixture_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()}
    known = {w for _, text, _, _ in rows for w in (text or "").split()}
    taken, shares = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for r in found:
        words = r.text.split(" ")
        assert known.issuperset(words) and all(w[0] == r.source for w in words)
        taken[r.source] += len(words)
        shares[r.shard][r.source] += 1
    assert all(abs(taken[s] - target) <= 0.02 * target for s, target in targets.items() if target)
    slots = len(found)
    assert len(shares) == -(-slots // 100)
    for source in "abc":  # counts vary from shard to shard as random draws do
        counts = np.array([shares[s][source] for s in shares])
        share = counts.sum() / slots
        deviation = (counts.mean() * (1 - share / len(shares))) ** 0.5
        assert np.abs(counts - counts.mean()).max() < 5 * deviation and counts.std() > 0.2 * deviation
    assert mixing.mixed_shards(docs.limit(0)).count() == 0
