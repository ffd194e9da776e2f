"""Exact token counts of texts of any length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Longer texts are encoded in overlapping chunks of this many characters.
CHUNK = 1 << 16
OVERLAP = 256
SPACE_MARK = "▁"
#: Where a word begins: before a space that follows anything else, and before a line feed.
WORD_START = re.compile(r"(?<=[^ ▁])(?= )|(?=\n)")


@cache
def _model(path: str) -> tuple[SentencePieceProcessor, bool]:
    """The model, and whether its pieces have spaces at their start only and no line feeds."""
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model, not any(SPACE_MARK in piece.lstrip(SPACE_MARK) or "\n" in piece for piece in pieces)


def _starts(model: SentencePieceProcessor, text: str, begin: int, end: int) -> list[int]:
    """The position of every token from ``begin``, where a word starts, to ``end``.

    The model puts a space before what it encodes.  It stands for the space that a word starts
    with; before a line feed it is a token of its own, which doesn't count.
    """
    spaced = begin > 0 and text[begin] == " "
    offsets = model.encode(text[begin + spaced : end], return_type="offset_mapping")["offsets"]
    starts = [begin + spaced + start for start, _ in offsets]
    if spaced and starts:
        starts[0] = begin
    return starts[1:] if begin > 0 and text[begin] == "\n" else starts


def count_tokens(text: str, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of the whole text, found in overlapping chunks.

    No piece of the vocabulary spans the start of a word, so the tokens on either side of one
    don't depend on each other.  Neighbouring chunks are spliced at the last word start in their
    overlap at which both have a token boundary.  Without one the overlap is widened.  If no word
    starts in all of a chunk, the chunk grows to twice its length, so the work stays in proportion
    to the text.
    """
    model, splits_at_words = _model(path)
    if len(text) <= chunk or not splits_at_words:
        return len(model.encode(text))
    total, done, end = 0, 0, chunk  # tokens before ``done``, a word start, are counted
    starts = _starts(model, text, 0, end)
    while end < len(text):
        words = [m.start() for m in WORD_START.finditer(text, done + 1, end)]
        stable = None
        width = overlap
        while words and stable is None:
            # The later chunk begins at a word, too; the last word of the earlier one may be cut.
            begin = next((w for w in words if w >= end - width), words[-1])
            new_end = min(len(text), end + chunk)
            more = _starts(model, text, begin, new_end)
            common = set(starts) & set(more)
            stable = next((w for w in reversed(words) if w >= begin and w in common), None)
            if begin == words[0]:
                break
            width *= 2
        if stable is None:
            end = min(len(text), end + max(chunk, end - done))
            starts = _starts(model, text, done, end)
            continue
        total += sum(done <= s < stable for s in starts)
        done, end = stable, new_end
        starts = [s for s in more if s >= stable]
    return total + sum(s >= done for s in starts)


def token_count(text: Column, path: str | None = None) -> Column:
    """The number of tokens of a text column; null texts count as empty.

    ``path`` is a SentencePiece model, by default the 32,000-piece one in ``TOKENIZER_DIR``.
    Begin and end tokens aren't counted, and nothing is cut off.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("")
            counts = pd.Series(0, index=texts.index, dtype="int64")
            short = texts.str.len() <= CHUNK
            counts[short] = [len(ids) for ids in _model(path)[0].encode(texts[short].tolist(), num_threads=1, return_type="numpy")]
            for row in texts.index[~short]:
                counts[row] = count_tokens(texts[row], path)
            yield counts

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)
