"""Typed access to JSON text through Spark's VARIANT type.

A document is parsed once with ``try_parse_json`` and cast once to a
struct of VARIANT fields.  The variant keeps what plain ``from_json``
loses: whether a key is missing (SQL NULL) or holds ``null`` (a variant
null), and the JSON kind of each value (``71`` is an integer, ``71.0`` and
``"71"`` are not).  The work is laid out as a few narrow projections, each
computing one thing per field once, so the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weatherlake.functions.clock import parse_clock
from weatherlake.schemas import FIELD_KINDS, FIELD_TYPES

_END_MARK = "end of text 5d0c6f0e"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a generator the optimizer does not look through.

    Catalyst substitutes column definitions into later filters and
    projections; for the wide JSON checks that copies the parse and every
    field check into each use, and the generated code outgrows the JVM's
    method limit.  Passing the row through ``inline`` of a one-element array
    keeps each check computed once, in one pass, with no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_json_text(text: Column) -> Column:
    """VARIANT of a JSON document, NULL when the text is not one whole JSON value.

    ``try_parse_json`` stops after the first value, so the text is parsed as
    the first element of an array that ends with a mark.  Text that goes on
    after its first value (``{"a": 1} junk``) then breaks the array or moves
    the mark.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    whole = lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == F.lit(_END_MARK), F.try_variant_get(v, "$[0]", "variant")
    )
    return F.get(F.transform(F.array(parsed), whole), F.lit(0))  # parsed once, used twice


def top_kind(text: Column) -> Column:
    """First significant character of JSON text: ``{`` object, ``[`` array, else scalar."""
    return F.regexp_extract(text, r"^\s*(.)", 1)


def field(v: Column, key: str) -> Column:
    """The VARIANT at ``$.key``: SQL NULL when missing, a variant null for JSON null."""
    return F.variant_get(v, f"$.{key}", "variant")


def kind(value: Column) -> Column:
    """Runtime JSON kind of a VARIANT, e.g. BIGINT, DECIMAL(5,2), STRING, VOID, OBJECT<...>."""
    return F.schema_of_variant(value)


def _kind_ok(k: Column, expected: str) -> Column:
    if expected == "integer":
        return k.isin(*_INTEGER_KINDS)
    if expected == "number":
        return k.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    if expected in ("string", "clock"):
        return k == F.lit("STRING")
    raise ValueError(f"unknown kind {expected}")


def typed_value(v: Column, path: str, expected: str, to: str) -> Column:
    """The value at ``$.path`` as type ``to``; NULL when missing, null or not of the ``expected`` kind."""
    found = field(v, path)
    return F.when(_kind_ok(kind(found), expected), F.try_variant_get(found, "$", to))


def _typed_schema(sources: dict[str, str]) -> StructType:
    """A ``from_json`` schema with each field at its path; clock fields are read as text."""
    tree: dict = {}
    for name, p in sources.items():
        *parents, leaf = p.split(".")
        node = tree
        for part in parents:
            node = node.setdefault(part, {})
        node[leaf] = StringType() if FIELD_KINDS[name] == "clock" else FIELD_TYPES[name]

    def build(node: dict) -> StructType:
        return StructType(
            [StructField(k, build(t) if isinstance(t, dict) else t) for k, t in node.items()]
        )

    return build(tree)


def with_typed_fields(
    df: DataFrame,
    v: str,
    sources: dict[str, str],
    prefix: str = "__",
    is_object: Column | None = None,
    fence_input: bool = True,
    text: str | None = None,
) -> DataFrame:
    """Adds typed observation fields read from the VARIANT column ``v``.

    ``sources`` maps each output field (a key of ``FIELD_KINDS``) to its
    JSON path below the root, e.g. ``{"temp": "main.temp"}``.  When paths
    are nested, ``is_object`` must tell whether ``v`` is a JSON object (for
    example from the first character of its text).  When the JSON ``text``
    column is given, values are read by ``from_json`` with a typed schema,
    which is cheaper than casting each variant; kinds still come from the
    variant, and a value is used only when its kind is right.  Added columns:

    * ``<prefix>object``: ``v`` is a JSON object;
    * ``<prefix>has_<f>``: the path is present (a null value counts);
    * ``<prefix>bad_<f>``: present, not null, and of the wrong kind;
    * ``<f>``: the typed value, NULL when missing, null or of the wrong kind.

    ``created_at`` (kind ``clock``) must be text of the form
    yyyy-MM-dd HH:mm:ss naming a real time.  ``fence_input=False`` skips the
    fence on the input, for a ``v`` that a generator (such as ``explode``)
    already produced.
    """
    names = list(sources)
    if is_object is not None:
        df = df.withColumn(f"{prefix}is_object", is_object)
        is_object = F.col(f"{prefix}is_object")
    if fence_input:
        df = fence(df)
    if is_object is None:
        # Only objects have a field at an empty-named path's parent: test with a one-field struct cast.
        is_object = F.try_variant_get(F.col(v), "$", "struct<`__`: variant>").isNotNull()
    as_struct = F.when(
        F.col(v).isNotNull() & is_object,
        F.struct(*[field(F.col(v), p).alias(n) for n, p in sources.items()]),
    )
    s = f"{prefix}fields"
    df = df.withColumn(s, as_struct)
    kinds = {f"{prefix}kind_{n}": kind(F.col(f"{s}.`{n}`")) for n in names}
    df = df.withColumns(kinds)
    if text is not None:
        parsed = f"{prefix}json"
        df = df.withColumn(parsed, F.from_json(F.col(text), _typed_schema(sources)))

        def value(n: str) -> Column:
            return F.col(".".join([parsed, *(f"`{p}`" for p in sources[n].split("."))]))
    else:

        def value(n: str) -> Column:
            if FIELD_KINDS[n] == "clock":
                return F.try_variant_get(F.col(f"{s}.`{n}`"), "$", "string")
            return F.col(f"{s}.`{n}`").try_cast(FIELD_TYPES[n])

    clock = [n for n in names if FIELD_KINDS[n] == "clock"]
    whole = [n for n in names if FIELD_KINDS[n] == "integer"]
    df = df.withColumns(
        {f"{prefix}clock_{n}": parse_clock(value(n)) for n in clock} | {f"{prefix}whole_{n}": value(n) for n in whole}
    )
    added: dict[str, Column] = {f"{prefix}object": F.col(s).isNotNull()}
    for n in names:
        k = F.col(f"{prefix}kind_{n}")
        ok = _kind_ok(k, FIELD_KINDS[n])
        if n in clock:
            ok = ok & F.col(f"{prefix}clock_{n}").isNotNull()
            read = F.col(f"{prefix}clock_{n}")
        elif n in whole:  # an integer that its column can't hold is of the wrong kind
            read = F.col(f"{prefix}whole_{n}")
            ok = ok & read.isNotNull()
        else:
            read = value(n)
        added[f"{prefix}has_{n}"] = F.col(f"{s}.`{n}`").isNotNull()
        added[f"{prefix}bad_{n}"] = k.isNotNull() & (k != F.lit("VOID")) & ~ok
        added[n] = F.when(ok, read)
    return fence(df.withColumns(added))
