"""Landing snapshots: dated JSON exports of the document collection.

An export holds every document inserted before it was taken, so exports
overlap; readers take only the newest one.  A line of an export is one
document as a JSON object, or a JSON array of documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.functions import json_fields as jf
from weatherlake.functions.ids import OBJECT_ID_TEXT
from weatherlake.schemas import RAW_COLUMNS, STORED_DOC_SCHEMA
from weatherlake.sources import lake


def _with_id(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` with helper columns, and the id of the document in ``__doc`` as text."""
    with_id = docs.withColumn("__id", jf.field(F.col("__doc"), "_id"))
    with_id = with_id.withColumn("__id_kind", jf.kind(F.col("__id")))
    raw_id = (
        F.when(F.col("__id_kind").startswith("OBJECT"), F.to_json(F.col("__id")))
        .when(F.col("__id_kind") == F.lit("STRING"), F.try_variant_get(F.col("__id"), "$", "string"))
    )
    return with_id, raw_id


def typed_documents(docs: DataFrame, keep: tuple[str, ...] = ("snapshot_date",), only_objects: bool = True) -> DataFrame:
    """Typed raw columns of landing documents in ``__doc``; a mistyped value gives NULL in that field only.

    The columns in ``keep`` come first.  With ``only_objects=False`` rows without a document stay, with NULL fields.
    """
    with_id, raw_id = _with_id(docs)
    typed = jf.with_typed_fields(with_id, "__doc", {k: k for k in RAW_COLUMNS[1:]}, fence_input=False)
    # Array elements that are not objects give no document.
    objects = typed.where(F.col("__object")) if only_objects else typed
    return objects.select(*keep, raw_id.alias("_id"), *RAW_COLUMNS[1:])


def scan_lines(lines: DataFrame, name: str = "landing_scan") -> tuple[DataFrame, Observation]:
    """One typed row per document in landing lines ``(snapshot_date, line)``.

    A JSON object gives one row, an array one row per object element ([]
    gives none); text that is not JSON, or a scalar, gives no row and is
    counted as unreadable.  The count arrives in the returned
    ``Observation`` once an action has run, with no extra pass over the data.
    """
    observation = Observation(name)
    parsed = lines.select(
        "snapshot_date",
        jf.parse_json_text(F.col("line")).alias("__v"),
        jf.top_kind(F.col("line")).alias("__k"),
    )
    readable = F.col("__v").isNotNull() & F.col("__k").isin("{", "[")
    parsed = parsed.observe(
        observation,
        F.count_if(~readable).alias("unreadable_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    docs = (
        F.when(F.col("__k") == F.lit("{"), F.array(F.col("__v")))
        .when(F.col("__k") == F.lit("["), F.try_variant_get(F.col("__v"), "$", "array<variant>"))
    )
    exploded = parsed.where(readable).select("snapshot_date", F.explode(docs).alias("__doc"))
    return typed_documents(exploded), observation


def json_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of every document of every export (see ``scan_lines``)."""
    return scan_lines(lines)[0]


def _documents_and_rest(lines: DataFrame) -> DataFrame:
    """Every document of every line in ``__doc``.

    An unreadable line gives one row with its text in ``unreadable``; ``[]`` gives one empty row.
    """
    parsed = jf.fence(
        lines.select("snapshot_date", "line", jf.parse_json_text(F.col("line")).alias("__v"), jf.top_kind(F.col("line")).alias("__k"))
    )
    readable = F.col("__v").isNotNull() & F.col("__k").isin("{", "[")
    docs = F.when(F.col("__k") == "{", F.array("__v")).otherwise(F.try_variant_get("__v", "$", "array<variant>"))
    return parsed.select(
        "snapshot_date", F.when(~readable, F.col("line")).alias("unreadable"), F.explode_outer(F.when(readable, docs)).alias("__doc")
    )


def document_versions(lines: DataFrame) -> DataFrame:
    """Every exported document in ``__doc``, with a digest of its content in ``version``."""
    docs = _documents_and_rest(lines).where(jf.kind(F.col("__doc")).startswith("OBJECT"))
    return docs.select(F.sha2(F.to_json("__doc"), 256).alias("version"), "__doc")


def landing_copies(lines: DataFrame) -> DataFrame:
    """Every exported copy of every document with the stored columns, and what can't be restored.

    ``problem`` is NULL for a usable copy; ``unreadable`` lines and documents with ``no_id`` keep
    their text in ``text``.
    """
    rows, raw_id = _with_id(_documents_and_rest(lines))
    names = STORED_DOC_SCHEMA.fieldNames()[1:]
    typed = jf.with_typed_fields(rows.withColumn("_id", raw_id), "__doc", {k: k for k in names}, fence_input=False)
    # Times stay the exported text, also one that is no real time.
    created = F.when(F.col("__kind_created_at") == "STRING", F.try_variant_get("__fields.created_at", "$", "string"))
    problem = F.when(F.col("unreadable").isNotNull(), "unreadable").when(F.col("_id").isNull(), "no_id")
    return typed.where(F.col("__object") | F.col("unreadable").isNotNull()).select(
        "snapshot_date",
        problem.alias("problem"),
        F.when(problem.isNotNull(), F.coalesce("unreadable", F.to_json("__doc"))).alias("text"),
        "_id",
        created.alias("created_at"),
        *names[1:],
    )


def newest_copies(copies: DataFrame) -> DataFrame:
    """One document per ``_id``: its copy in the newest export that holds a usable one, as a whole."""
    names = STORED_DOC_SCHEMA.fieldNames()
    copy = F.struct("snapshot_date", *names[1:])
    newest = copies.where("problem IS NULL").groupBy("_id").agg(F.max(copy).alias("copy"))
    return newest.select("_id", *(F.col(f"copy.{c}") for c in names[1:]))


def export_audit(lines: DataFrame) -> DataFrame:
    """Per export its documents, those it ``added``, those ``lost`` since earlier ones and unreadable lines."""
    rows, raw_id = _with_id(_documents_and_rest(lines))
    held = rows.groupBy(raw_id.alias("_id"), "snapshot_date").agg(F.count("unreadable").alias("unreadable_lines"))
    first = F.min("snapshot_date").over(Window.partitionBy("_id"))  # a row per export that holds the document
    daily = held.withColumn("first", first).groupBy("snapshot_date").agg(
        F.count("_id").alias("documents"),
        F.count_if(F.col("_id").isNotNull() & (F.col("first") == F.col("snapshot_date"))).alias("added"),
        F.sum("unreadable_lines").alias("unreadable_lines"),
    )
    # All documents so far less those held are lost; one row per export.
    so_far = F.sum("added").over(Window.orderBy("snapshot_date"))
    return daily.select("snapshot_date", "documents", "added", (so_far - F.col("documents")).alias("lost"), "unreadable_lines")


def newest_lines(lines: DataFrame) -> DataFrame:
    """Lines of the newest export only, even when that export holds no document.

    The newest date is one value brought to the driver, so the filter on it
    reaches the Parquet scan as a literal and prunes the older exports.
    """
    newest = lines.agg(F.max("snapshot_date")).first()[0]
    if newest is None:
        raise ValueError("no landing export to read")
    return lines.where(F.col("snapshot_date") == F.lit(newest))


def latest_snapshot(lines: DataFrame) -> DataFrame:
    """Typed rows of the newest export only."""
    return json_scan(newest_lines(lines))


def _export_line(docs: DataFrame) -> Column:
    id_text = F.col("_id")
    id_value = F.when(id_text.rlike(OBJECT_ID_TEXT), F.try_parse_json(id_text)).otherwise(
        id_text.cast("variant")
    )
    fields = [id_value.alias("_id")] + [F.col(c) for c in STORED_DOC_SCHEMA.fieldNames()[1:]]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value")


def export_landing(docs: DataFrame, root: str, run_date: dt.date | str) -> str:
    """Writes the whole collection as a JSON Lines snapshot under ``landing/snapshot_date=<run_date>``.

    Object ids stored as ``{"$oid": ...}`` text are written as JSON objects,
    other ids as strings; every key is written, nulls included.  A snapshot
    of the same date is replaced, other dates are untouched, and a missing
    lake root is an error before anything is written.
    """
    spark = docs.sparkSession
    if not lake.exists(spark, root):
        raise FileNotFoundError(f"lake root {root} does not exist")
    path = lake.dated_path(root, "landing", run_date)
    docs.select(_export_line(docs)).write.mode("overwrite").text(path)
    return path


def read_landing_lines(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """Lines ``(snapshot_date, line)`` of one landing snapshot of the lake."""
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    text = spark.read.text(lake.dated_path(root, "landing", day))
    return text.select(F.lit(day).alias("snapshot_date"), F.col("value").alias("line"))


def read_exported_documents(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """An exported snapshot read back with every stored column, plus ``snapshot_date``.

    ``_id`` is the compact JSON text ``{"$oid":"<hex>"}`` for object ids and
    the stored string otherwise.
    """
    # The export wrote every field with its stored type, so one typed from_json
    # reads it back; a text field holding an object (the _id) comes back as
    # that object's compact JSON text.
    lines = read_landing_lines(spark, root, run_date)
    doc = F.from_json(F.col("line"), STORED_DOC_SCHEMA).alias("__doc")
    return lines.select("snapshot_date", doc).select("snapshot_date", "__doc.*")

