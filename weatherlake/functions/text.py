"""Message text and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_text(value: Column | str) -> Column:
    """A message value (bytes) decoded as UTF-8 text; JSON escapes stay as written."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def space_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between single U+0020 spaces, empty pieces included.

    Two adjacent spaces give an empty token and empty text gives one empty
    token; NULL text gives NULL (no tokens once exploded).
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, " ", -1)
