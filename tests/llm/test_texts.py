"""Secrets, toxicity, token counts and page texts on small invented texts."""

from __future__ import annotations

import os
import random
import re
import time

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weatherlake.llm import secrets, toxicity
from weatherlake.llm.html_text import article_text, main_text
from weatherlake.llm.token_counts import count_tokens, token_count


def test_secrets_are_found_counted_and_masked(spark):
    # All credentials here are made up for the test.
    own, shared = "Zk3" + "xQ9v" * 5, "Ab1" + "Cd2e" * 5
    texts = [
        f"é😀 password = 'hunter22hunter' and {own}",
        f"see {shared}",
        f"copy {shared} AKIA{'Q7' * 8}",
        "token: token: abcdefghijk " + "0af" * 12,
        None,
        "",
        *(f"example {n}: {shared}" for n in range(8)),
    ]
    docs = spark.createDataFrame([(i, t, f"s{i}", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, spans int")
    found = secrets.find_secrets(docs)
    report = {r.doc_id: r for r in secrets.secret_report(found).collect()}
    assert report[0].spans == "assign:3:29,live:35:58" and report[0].n_assign == 1
    assert report[1].spans == "" and report[1].owners == 10
    assert report[2].n_access == 1 and report[3].n_assign == 0 and report[3].n_hex == 1
    assert report[4].spans == report[5].spans == ""
    masked = secrets.mask_secrets(docs, found)
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and rows[0] == "é😀 [SECRET]' and [SECRET]" and rows[1] == texts[1] and rows[4] is None
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_copies_and_few_owners_do_not_make_a_secret_an_example(spark):
    # All credentials here are made up for the test.
    copied, pair, one_owner = "Zk3" + "xQ9v" * 5, "Ab1" + "Cd2e" * 5, "Mn4" + "Op5q" * 5
    rows = [(f"key {copied}", f"s{i}") for i in range(12)]
    rows += [(f"first {pair}", "s1"), (f"second {pair}", "s2")]
    rows += [(f"file {i} {one_owner}", "s3") for i in range(12)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    found = secrets.find_secrets(docs)
    report = {r.doc_id: r for r in secrets.secret_report(found).collect()}
    assert all("live:" in r.spans for r in report.values())
    assert [(report[i].repositories, report[i].owners) for i in (0, 12, 14)] == [(1, 1), (2, 2), (12, 1)]
    assert all(r.text.endswith("[SECRET]") for r in secrets.mask_secrets(docs, found).collect())


def test_known_spans_equal_a_direct_search(spark):
    # Texts are put together at random from made-up parts of credentials.
    rng = random.Random(11)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", "=", ":", " ", "'", '"', "AKIA", "AKIAAKIA", "Q7" * 7, "0af1" * 9, "hunter22", "é😀", "\n", "Zk3xQ9v" * 3, "-", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i % 390, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    want = []
    for i, text in enumerate(texts):
        spans = []
        for kind, (_, pattern, group, least) in enumerate(secrets.KINDS[:3]):
            broad = {1: r"AKIA[A-Z0-9]+", 2: r"[0-9a-f]+"}.get(kind, pattern)
            spans += [(m.start(), kind, m.end()) for m in re.finditer(broad, text, re.ASCII) if len(m[group]) >= least]
        want.append((i % 390, sorted(spans)))
    found = secrets.find_secrets(docs).collect()
    assert sorted((r.doc_id, [(s.start, s.kind, s.end) for s in r.known]) for r in found) == sorted(want)
    hidden = {(r.doc_id, r.text) for r in secrets.mask_secrets(docs, secrets.find_secrets(docs)).collect()}
    spans = {(r.doc_id, r.text_hash): r.spans for r in found}
    for doc_id, text, text_hash in docs.select("doc_id", "text", F.xxhash64("text")).collect():
        left, at = "", 0
        for s in spans[doc_id, text_hash]:
            if s.start >= at:
                left += text[at : s.start] + "[SECRET]"
            at = max(at, s.end)
        assert (doc_id, left + text[at:]) in hidden


def test_lists_of_many_secrets_take_time_in_proportion(spark):
    # A made-up list of 40,000 hashes and keys.
    lines = [f"token={i:032x} Zk3xQ9v{i:020d}\n" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "".join(lines), "s")], "doc_id long, text string, source string")
    started = time.monotonic()
    found = secrets.find_secrets(docs)
    row = found.first()
    assert len(row.known) == 40_000 and len(row.spans) == 60_000
    assert secrets.mask_secrets(docs, found).first().text == "[SECRET] [SECRET]\n" * 20_000
    assert time.monotonic() - started < 60


def test_chain_learns_categories_and_uses_earlier_ones(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        rude, threat = i % 4 == 0, i % 8 == 0
        words = [f"w{rng.randrange(300)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(30)]
        words += ["Zorp!"] * rude + ["grumf"] * threat  # invented insults
        rows.append((i, " ".join(words), int(rude), int(threat), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int, toxicity int")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", "rude", "threat")
    chain = toxicity.fit_chain(docs, labels, ("rude", "threat"))
    assert len(chain[1].earlier) == 1
    scored = toxicity.score_texts(docs.where("doc_id % 3 = 0"), chain, output="found").collect()
    wrong = sum((r.found.is_rude != r.rude) + (r.found.is_threat != r.threat) for r in scored)
    assert len(scored) == 200 and wrong <= 4
    renamed = toxicity.score_texts(docs.where("doc_id = 0"), chain)  # its old column ``toxicity`` gives way
    assert renamed.columns == docs.columns and renamed.first().toxicity.is_rude
    none = toxicity.fit_chain(docs, labels.limit(0), ("rude",))
    odd = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [r.t.is_rude for r in toxicity.score_texts(odd, none, output="t").collect()] == [False, False]


def test_spliced_counts_equal_whole_encodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a", "the ", "  ", "é", "\n", "😀 ", "ing ", "한국", "▁", "x"]) for _ in range(900)) for _ in range(25)]
    for text in [*texts, "ab" * 2_000, " " * 3_000, "a b" * 900]:
        for chunk, overlap in ((200, 10), (333, 64)):
            assert count_tokens(text, path, chunk, overlap) == len(model.encode(text))
    rows = spark.createDataFrame([(None,), ("",), ("One two",), ("word " * 20_000,)], "t string")
    assert [r[0] for r in rows.select(token_count(F.col("t"))).collect()] == [0, 0, len(model.encode("One two")), len(model.encode("word " * 20_000))]


def test_page_text_is_the_article_only(spark):
    page = """<!doctype html><title>t</title><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We, use, cookies.</p></div>
    <div><article><h1>A &amp; B</h1><p>First,<br>one &lt;i&gt; <b>bold<p>second <a href="x>y">link</a></p><form>mail</form></article>
    <aside>More, more, more</aside></div><section id=comments><p>Nice, very nice, great, read.</p></section><footer>&copy;</footer>"""
    assert main_text(page) == "A & B\n\nFirst, one <i> bold\n\nsecond link"
    assert main_text("<div><p>One, two.</p><p>three</p></div><script>if (a<b) '</p>'") == "One, two.\n\nthree"
    rows = spark.createDataFrame([(None,), ("",), ("plain &lt; text",), ("<p" * 50_000,)], "h string")
    assert [r[0] for r in rows.select(article_text(F.col("h"))).collect()] == ["", "", "plain < text", ""]


def test_names_of_wrappers_do_not_hide_the_article():
    story = "<p>One, two, three words.</p><p>Then, at last, some more of them.</p>"
    text = "One, two, three words.\n\nThen, at last, some more of them."
    comments = "<div class=comments><p>Nice, very nice.</p></div>"
    assert main_text(f'<div class="content has-sidebar">{story}</div><p>Imprint</p>').startswith(text)
    assert main_text(f'<article class="post with-comments">{story}{comments}</article>') == text
    log = "<pre>" + "no commas here " * 60 + "</pre>"
    assert main_text(f'<main><div class="content has-sidebar">{story * 3}</div>{comments}{log}</main>').startswith(text)
    assert main_text('<div class="content has-sidebar">One, two.</div>Bye').startswith("One, two.")
    advert = "<div class=ad>Buy it, really, now, and tell all of your many friends about it.</div>"
    assert main_text(f"{advert}<article><h1>Short</h1><p>One, two, three words.</p></article>") == "Short\n\nOne, two, three words."


def test_long_texts_without_spaces_are_counted_exactly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, pick = SentencePieceProcessor(model_file=path), random.Random(7)
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "the", "▁", "é", "日本", "word", "1.5", "unbelievably"]
    for _ in range(400):
        text = "".join(pick.choices(parts, k=pick.randint(1, 150)))
        assert count_tokens(text, path, pick.choice([8, 20, 50]), pick.choice([2, 6, 20])) == len(model.encode(text)), text
    for text in ("List of words\n" + "alpha\nbeta\n" * 14_000, "a" * 300_000, "日本語" * 60_000):
        assert count_tokens(text, path) == len(model.encode(text))


def test_articles_come_without_their_comments():
    prose = "A short article, with commas, and enough words to count as prose."
    remarks = "<li><p>I disagree, strongly, with every part of this, and so should you, dear reader.</p></li>" * 20
    for name in ('id="comments"', 'class="comment-list open"'):
        comments = f"<section {name}><ul>{remarks}</ul></section>"
        assert main_text(f"<body><article><p>{prose}</p></article>{comments}</body>") == prose
        assert main_text(f"<body><article><p>{prose}</p>{comments}</article></body>") == prose
    assert main_text(f"<article class='with-comments'><svg/><p>{prose}</p><title-card>Card</title-card><p>{prose}</p></article>") == f"{prose}\n\nCard\n\n{prose}"
    assert main_text(f"<header>Site</header><article><header><h1>Title</h1></header><p>{prose}</p></article>") == f"Title\n\n{prose}"
    assert main_text("<div>" * 50_000 + f"<p>{prose}</p>" + "</div>" * 50_000) == prose
