"""Mixing the sources of a corpus to target weights, in blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
#: Words in a block; sources of fewer than ``LEAST_BLOCKS`` such blocks get shorter ones.
BLOCK_WORDS = 64
LEAST_BLOCKS = 256
#: Slots that an output shard holds on average.
SHARD_SLOTS = 65_536
#: Documents that are laid end to end in one window.
RUN_ROWS = 5_000
#: Primes; one that doesn't divide the number of blocks steps through all of them.
STEPS = (611_953, 746_773, 882_377, 1_020_379, 1_159_523, 1_299_709, 1_441_049, 1_583_539)


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has ``source``, ``source_size`` and ``rows``.  By code point, null last, sources
    weigh ``WEIGHTS``, repeating, and share ``SHARE`` of all words.  No target exceeds
    ``MOST_REPEATS`` times its source; what is over goes to the others by weight.

    With sources ordered by how soon they fill up, the words left per weight rise until the first
    source that doesn't fill, and fall from there: their maximum is the level that all others get.
    """
    cap = F.col("source_size") * float(MOST_REPEATS)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    named = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(weights, F.col("number") % len(WEIGHTS))
    )
    by_fill = Window.orderBy(cap / F.col("weight"), "number")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = F.max("per_weight").over(everything)
    block_words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    return (
        named.withColumn("per_weight", left / F.sum("weight").over(onwards))
        .withColumn("target", F.least(cap, F.col("weight") * level))
        .withColumn("block_words", block_words)
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
        .withColumn("slots", F.round(F.try_divide(F.col("target") * F.col("blocks"), "source_size")).cast("long"))
        .select("source", "number", "source_size", "rows", "target", "block_words", "blocks", "slots")
    )


def drawn_blocks(sources: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture: one row per slot with its output ``shard``, source ``number`` and ``block``.

    A source has as many slots as its target needs, each dealt to a shard at random, so the
    counts of the sources in a shard are multinomial while their totals stay on target.  The n-th
    slot of a source gets the n-th block of a pseudorandom permutation of its blocks, and every
    further round through them a permutation of its own.
    """
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS)
    ranges = sources.where("slots > 0").withColumn("shards", shards)
    # Slots are laid out in runs first, so that no source is spread by a single task.
    runs = ranges.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SHARD_SLOTS))))
    first = F.col("run") * SHARD_SLOTS
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows now, many once they are spread
    slots = runs.repartition(tasks, "number", "run").withColumn(
        "slot", F.explode(F.sequence(first, F.least(first + SHARD_SLOTS, "slots") - 1))
    )
    turn = F.floor(F.col("slot") / F.col("blocks"))
    key = lambda part: F.abs(F.xxhash64(F.lit(seed), F.lit(part), "number", turn) % 1_000_003)
    steps = F.filter(F.array(*(F.lit(p) for p in STEPS)), lambda p: F.col("blocks") % p != 0)
    step = F.get(steps, (key("step") % F.size(steps)).cast("int"))
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "number", "slot"), "shards").alias("shard"),
        "number",
        "slot",
        (((F.col("slot") % F.col("blocks")) * step + key("start")) % F.col("blocks")).alias("block"),
    )


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).drop(F.col("s.source"))


def block_parts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """The parts of documents that make up each block: ``row``, ``number``, ``block``, ``from`` and ``words``.

    The documents of a source are laid end to end in the order of their hashes and cut into blocks.
    """
    known = _with_sources(rows, sources).withColumn(
        "run", F.pmod(F.xxhash64("place"), F.ceil(F.col("rows") / RUN_ROWS).cast("long"))
    )
    # Where a document starts: the words of earlier runs and of earlier documents in its run.
    runs = known.groupBy("number", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    run_starts = runs.select("number", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("number", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        known.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(run_starts, ["number", "run"])
        .withColumn("start", F.col("start") + F.col("run_start"))
        .where("size > 0")
    )
    end, words = F.col("start") + F.col("size"), F.col("block_words")
    cut = placed.select(
        "row", "number", "start", end.alias("end"), "block_words",
        F.explode(F.sequence(F.floor(F.col("start") / words), F.floor((end - 1) / words))).alias("block"),
    )
    low = F.greatest("start", F.col("block") * words)
    high = F.least("end", (F.col("block") + 1) * words)
    return cut.select("row", "number", "block", (low - F.col("start")).cast("int").alias("from"), (high - low).cast("int").alias("words"))


def _stored_sources(rows: DataFrame) -> DataFrame:
    """Each source's target and number of blocks and slots."""
    return stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))))


def mixed_parts(rows: DataFrame) -> DataFrame:
    """How often the mixture takes each part of each document.

    ``rows`` has a unique ``row``, ``source``, ``size`` in words and ``place``, a hash of the
    document.  Blocks and slots are joined by index.  Adds the source's columns, ``taken`` (words,
    repeats counted) and ``parts``: ``from`` and ``words`` of each part in document order and the
    ``times`` it is taken.
    """
    sources = _stored_sources(rows)
    times = drawn_blocks(sources).groupBy("number", "block").agg(F.count("*").alias("times"))
    part = F.struct("from", "words", F.col("times").cast("int").alias("times"))
    taken = (
        block_parts(rows, sources)
        .join(times.hint("merge"), ["number", "block"])  # as many rows as blocks: nothing to broadcast
        .groupBy("row")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"), F.collect_list(part).alias("parts"))
    )
    return (
        _with_sources(rows, sources)
        .join(taken, "row", "left")
        .select("row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.sort_array("parts").alias("parts"))
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mixture_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What a mixture of the sources takes from each document; one row per row of ``docs``.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (words to take from its source)
    and ``taken`` (words the mixture takes, repeats counted, at most twice the size).  Null texts
    have no words, null is a source of its own, and repeated rows are documents of their own.  The
    same rows give the same mixture, however they are split.
    """
    place = F.xxhash64(id_column, text_column).alias("place")
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), place)
    numbered = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    parts = mixed_parts(numbered.select("row", "source", "size", "place")).drop("size", "parts")
    return numbered.join(parts, "row").select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def mix_texts(docs: DataFrame, text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixture itself: rows like those of ``docs`` with the words that it takes.

    A document comes once for each time any of its words are taken, with just these words and the
    white space after them; one that the mixture doesn't reach is left out.
    """
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    place = F.xxhash64(*hashed).alias("place")
    numbered = stored(docs.select(F.struct("*").alias("doc"), place, F.monotonically_increasing_id().alias("row")))
    rows = numbered.select(
        "row",
        F.col(f"doc.{source_column}").alias("source"),
        word_count(F.col(f"doc.{text_column}")).alias("size"),
        "place",
    )
    mixed = mixed_parts(rows).select("row", "size", "parts").where("parts is not null")
    copies = numbered.join(mixed, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.array_max("parts.times"))))
    words = F.regexp_extract_all(F.col(f"doc.{text_column}"), F.lit(WORD_AND_SPACE), F.lit(0))
    own = F.filter("parts", lambda p: p["times"] >= F.col("copy"))
    # As a lambda's argument the words are split off once, not again for every part.
    picked = F.transform(
        F.array(words),
        lambda w: F.array_join(F.flatten(F.transform(own, lambda p: F.slice(w, p["from"] + 1, p["words"]))), ""),
    )
    whole = F.aggregate(own, F.lit(0), lambda n, p: n + p["words"]) == F.col("size")
    text = F.when(whole, F.col(f"doc.{text_column}")).otherwise(F.get(picked, F.lit(0)))
    return copies.select(
        *(text.alias(c) if c == text_column else F.col(f"doc.`{c}`") for c in docs.columns)
    )


def mixed_shards(docs: DataFrame, text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixture as output shards: one row per slot with ``shard``, ``source``, ``slot`` and ``text``.

    Each text is a block of consecutive words of its source, documents end to end, so every shard
    is a random sample of the whole mixture: how many blocks of a source it gets is multinomial.
    """
    place = F.xxhash64(text_column).alias("place")
    text, source = F.col(text_column).alias("text"), F.col(source_column).alias("source")
    docs = stored(docs.select(F.monotonically_increasing_id().alias("row"), source, word_count(text).alias("size"), place, text))
    sources = _stored_sources(docs)
    parts = block_parts(docs.drop("text"), sources)
    by_row = parts.groupBy("row", "number").agg(F.sort_array(F.collect_list(F.struct("from", "words", "block"))).alias("parts"))
    # As a lambda's argument the words are split off once, not again for every part.
    words = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    cut = lambda w: F.transform("parts", lambda p: F.struct(p["block"].alias("block"), F.array_join(F.slice(w, p["from"] + 1, p["words"]), " ").alias("words")))
    pieces = docs.join(by_row, "row").select("number", "place", "row", F.inline(F.get(F.transform(words, cut), F.lit(0))))
    in_order = F.sort_array(F.collect_list(F.struct("place", "row", "words")))
    blocks = pieces.groupBy("number", "block").agg(F.array_join(F.transform(in_order, lambda p: p["words"]), " ").alias("text"))
    slots = drawn_blocks(sources).join(blocks.hint("merge"), ["number", "block"])
    return slots.join(sources.select("number", "source"), "number").select("shard", "source", "slot", "text")
