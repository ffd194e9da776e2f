"""Secrets in texts, told from copied examples by how many owners and repositories share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.llm.shared import stored

#: Kinds of spans: name, pattern, group that holds the secret, least length of that group.
#: The last kind only gives candidates, which have to look live to count.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("live", r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
)
#: Owners, and repositories, that may share a secret; a copied example has more of both.
MOST_OWNERS = 4
MOST_REPOSITORIES = 9
SPAN = "struct<start:int,kind:int,end:int,secret:bigint>"
MATCH = "struct<kind:int,gap:int,length:int,secret:bigint,good:boolean>"


def _matches(text: Column, kind: int) -> Column:
    """Matches of one kind, leftmost first and without overlaps.

    Each has the ``gap`` since the one before and its own ``length``, in code points.
    """
    name, pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def match(part: Column, secret: Column) -> Column:
        good = F.length(secret) >= least
        if name == "live":  # random keys mix all three; words, numbers and paths don't
            for needed in ("[a-z]", "[A-Z]", "[0-9]"):
                good &= secret.rlike(needed)
        return F.struct(F.lit(kind).alias("kind"), part["gap"].alias("gap"), part["length"].alias("length"), F.xxhash64(secret).alias("secret"), good.alias("good"))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(whole))
    parts = F.zip_with(gaps, whole, lambda g, w: F.struct(F.length(g).alias("gap"), F.length(w).alias("length")))
    return F.when(text.rlike(pattern), F.zip_with(parts, secret, match)).otherwise(F.array().cast(f"array<{MATCH}>"))


def _spans(rows: DataFrame) -> DataFrame:
    """One row per span of each ``row``: sums over its ``matches`` give the positions.

    Candidates that overlap a span of a known kind are left out.
    """
    by_kind = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda *order: Window.partitionBy("row").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("kind") < len(KINDS) - 1
    matches = rows.select("row", "text_hash", "repository", "owner", F.posexplode("matches").alias("pos", "match"))
    return (
        matches.select("row", "text_hash", "repository", "owner", "pos", "match.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(by_kind).cast("int"))
        .where("good")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("known_before", F.max(F.when(known, F.col("end"))).over(so_far("start")))
        .withColumn("known_after", F.min(F.when(known, F.col("start"))).over(so_far(F.desc("start"))))
        .where(known | (F.coalesce(F.col("known_before") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("known_after") >= F.col("end"), F.lit(True))))
        .select("row", "text_hash", "repository", "owner", F.struct("start", "kind", "end", "secret").alias("span"))
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    return F.concat_ws(
        ",",
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
) -> DataFrame:
    """Finds secrets in every text; one row per row of ``docs``.

    Spans of the known kinds (assignments, access keys, long hexadecimal strings) always count.
    Other random-looking strings are candidates: over the whole corpus, each one's distinct
    repositories and owners are counted.  Copies of a text count once, for the first of their
    owners, because copying a text doesn't make its secrets examples.  A candidate with more than
    ``MOST_OWNERS`` and more than ``MOST_REPOSITORIES`` is a copied example; any other looks live
    and adds a span of kind ``live``.

    Returns the id, ``text_hash``, ``spans`` (an array of start, kind, end and a hash of the
    secret; ends exclusive, in code points), ``known`` (the spans of known kinds), and for the
    secrets of the text the greatest number of ``repositories`` and ``owners`` that share one.
    Null texts count as empty, a null owner as one owner; repeated rows count once as repository.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.col(repository_column).cast("string").alias("repository"),
            F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
            F.concat(*(_matches(text, kind) for kind in range(len(KINDS)))).alias("matches"),
        )
    )
    spans = stored(_spans(rows))
    owners = (
        spans.groupBy(F.col("span.secret").alias("secret"), "text_hash")
        .agg(F.min(F.struct("owner", "repository")).alias("first"))
        .groupBy("secret", F.col("first.owner").alias("owner"), F.col("first.repository").alias("repository"))
        .agg(F.lit(1).alias("one"))
        .groupBy("secret", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("secret")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    example = (F.col("owners") > MOST_OWNERS) & (F.col("repositories") > MOST_REPOSITORIES)
    known = F.col("span.kind") < len(KINDS) - 1
    counted = (
        spans.withColumn("secret", F.col("span.secret"))
        .join(owners, "secret")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(known | ~example, F.col("span"))).alias("spans"),
            F.collect_list(F.when(known, F.col("span"))).alias("known"),
            F.max("repositories").alias("repositories"),
            F.max("owners").alias("owners"),
        )
    )
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(counted, "row", "left").select(
        F.col("id").alias(id_column),
        "text_hash",
        F.sort_array(F.coalesce("spans", none)).alias("spans"),
        F.sort_array(F.coalesce("known", none)).alias("known"),
        F.coalesce("repositories", F.lit(0)).alias("repositories"),
        F.coalesce("owners", F.lit(0)).alias("owners"),
    )


def secret_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per text the number of spans of each known kind, their digest and all spans as text."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_column,
        *(count(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(KINDS[:-1])),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        "repositories",
        "owners",
    )


def _stretches(found: DataFrame, id_column: str) -> DataFrame:
    """The spans of each text with those that overlap joined: ``stretches``, an array of start and end."""
    text = ("id", "text_hash")
    in_text = Window.partitionBy(*text).orderBy("start", "end")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    return (
        found.where(F.size("spans") > 0)
        .select(F.col(id_column).alias("id"), "text_hash", "spans")
        .dropDuplicates(text)
        .select(*text, F.inline("spans"))
        .withColumn("opens", F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*text, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*text)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("stretches"))
    )


def mask_secrets(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span that ``find_secrets`` found replaced by ``mask``; other rows unchanged.

    Spans that overlap are replaced together.
    """
    text = F.col(f"docs.{text_column}")
    stretches = F.col("found.stretches")
    cut = lambda characters, start, end: F.array_join(F.slice(characters, start + 1, end - start), "")

    def masked(characters: Column) -> Column:
        """Text between the stretches, joined by masks; each part is cut from the list of characters."""
        starts = F.concat(F.array(F.lit(0)), stretches["end"])
        ends = F.concat(stretches["start"], F.array(F.size(characters)))
        return F.array_join(F.zip_with(starts, ends, lambda start, end: cut(characters, start, end)), mask)

    # As a lambda's argument the characters are split off once, not again for every part.
    hidden = F.get(F.transform(F.array(F.split(text, "")), masked), F.lit(0))
    same = F.col(f"docs.{id_column}").eqNullSafe(F.col("found.id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("found.text_hash"))
    joined = docs.alias("docs").join(_stretches(found, id_column).alias("found"), same, "left")
    new = F.when(stretches.isNull(), text).otherwise(hidden)
    return joined.select(*(new.alias(c) if c == text_column else F.col(f"docs.`{c}`") for c in docs.columns))
