"""Token alignment against a direct computation with the tokenizers' own libraries."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from weatherlake.llm import alignment

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def direct(texts: list[str | None]) -> list[tuple]:
    """Groups, links and counts, one token after another."""
    a_side, b_side = Tokenizer.from_file(A_PATH), sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    a_side.encode_special_tokens = True
    a_bytes = alignment.ByteTokenizer(A_PATH).token_bytes
    found = []
    for text in texts:
        want, groups = (" " + (text or "")).encode(), []
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        pieces = [b_side.id_to_piece(i) for i in b]
        b_parts = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if text and b"".join(a_bytes[i] for i in a) == want == b"".join(b_parts):
            a_ends, b_ends = np.cumsum([len(a_bytes[i]) for i in a]), np.cumsum([len(p) for p in b_parts])
            start = 0
            for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
                groups.append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
                start = end
        else:
            a = b = []
        found.append((len(a), len(b), groups, [(x, y) for xs, ys in groups for x in xs for y in ys]))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    text = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return [
        (n_a, n_b, len(groups), len(links), text(groups), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
        for n_a, n_b, groups, links in found
    ]


ODD = [
    None, "", " ", "   two  spaces ", "a▁b", "tabs\tand\r\nlines\n\n", "<|endoftext|> </s> <s>", "\u0000 zero", "café naïve 日本語 \U0001f600\U0001f680",
    "x" * 300, "12345 67,89.0", "ﬁne  space", "don't it's WE'LL", "é" * 20,
]


@pytest.mark.parametrize(("block", "small", "runs", "chunk"), [(1 << 23, 64, 64, 1 << 14), (2_000, 0, 2, 3)])
def test_alignment_equals_direct_computation(spark, monkeypatch, block, small, runs, chunk):
    for name, value in (("BLOCK_BYTES", block), ("SMALL_GROUP", small), ("RUNS_AT_ONCE", runs), ("CHUNK", chunk)):
        monkeypatch.setattr(alignment, name, value)
    rng = np.random.default_rng(6)
    words = "the cat sat on a mat while unbelievable winds blew 2024 times; cafés closed early, sadly!".split()
    texts = [*ODD, *(" ".join(rng.choice(words, int(rng.integers(1, 60)))) for _ in range(120)), "the cat sat", "the cat sat"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, block long").repartition(3)
    found = {r.id: r for r in alignment.aligned_tokens(docs, id_column="id").collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(direct(texts)):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == want, texts[i]


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(None, "word and " * 60_000)], "doc_id string, text string")
    assert alignment.aligned_tokens(docs.limit(0)).count() == 0
    assert alignment.aligned_tokens(docs, describe=lambda groups: str(len(groups))).first().n_a > 100_000


def test_merged_runs_add_up(monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 3)
    rng = np.random.default_rng(1)
    runs = [np.stack([np.unique(rng.integers(0, 60, n)), np.zeros(0)][:1] * 2).astype(np.int64) for n in (1, 30, 50, 7)]
    want = Counter()
    for keys, counts in runs:
        want.update(dict(zip(keys.tolist(), counts.tolist())))
    keys, counts = alignment.merge_runs([*runs, np.zeros((2, 0), np.int64)])
    assert keys.tolist() == sorted(want) and counts.tolist() == [want[k] for k in sorted(want)]
