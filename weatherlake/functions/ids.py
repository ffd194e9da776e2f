"""Document ids.

Stored ids come in three forms: an object text ``{"$oid": "<24 hex>"}``
(with or without spaces), a bare 24-digit hex id, or an older plain
string.  Only the first two carry an object id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_ID_TEXT = r'^\{\s*"\$oid"\s*:\s*"([0-9a-fA-F]{24})"\s*\}\z'
BARE_OBJECT_ID = r"^[0-9a-fA-F]{24}\z"


def extract_id(c: Column | str, keep_quotes: bool = False) -> Column:
    """The bare 24-hex object id inside a raw ``_id``, or NULL when there is none.

    ``keep_quotes=True`` returns the id wrapped in double quotes, the form
    older cleaned datasets hold.
    """
    col = F.col(c) if isinstance(c, str) else c
    bare = (
        F.when(col.rlike(OBJECT_ID_TEXT), F.regexp_extract(col, OBJECT_ID_TEXT, 1))
        .when(col.rlike(BARE_OBJECT_ID), col)
    )
    return F.concat(F.lit('"'), bare, F.lit('"')) if keep_quotes else bare


def replay_safe_id(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """First 24 hex digits of SHA-256 over ``topic:partition:offset``.

    A log position always maps to the same id, so writing a replayed
    message again cannot create a second document.
    """
    key = F.concat_ws(":", topic, F.col(partition).cast("string"), F.col(offset).cast("string"))
    return F.substring(F.sha2(key, 256), 1, 24)
