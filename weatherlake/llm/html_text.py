"""The main text of web pages, found by scoring the tree of their elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments, elements whose content is no markup, declarations and tags; cut-off ones end with the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>"""
    r"""|<(script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements within a line of text; they neither end a block nor hold paragraphs.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that surround an article, and words in a class, id or role that hint at it.  Wrappers of
#: articles have such words, too ("has-sidebar"), so these only lower the score.
OUTSIDE = frozenset("nav header footer aside form button select menu dialog head".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: First words of the names that reader comments have; these never belong to the article.
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies respond".split())
WHOLE = frozenset("html body main".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
#: Share of the best container's score from which a sibling belongs to the text.
SIBLING = 0.2
#: What a listed word leaves of the points of the text inside.
HINTED = 0.2


@dataclass
class Element:
    tag: str
    parent: Element | None
    outside: bool
    hinted: bool = False
    in_article: bool = False
    weight: float = 1.0
    score: float = 0.0
    length: int = 0
    linked: int = 0
    prose: int = 0

    def density(self) -> float:
        return self.linked / self.length if self.length else 0.0


def _words_of_names(attributes: str) -> list[list[str]]:
    """The words of each class, id and role."""
    names = " ".join("".join(m) for m in NAMED.findall(attributes)).split()
    return [[w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)] for name in names]


def _is_outside(tag: str, attributes: str, in_article: bool, names: list[list[str]]) -> bool:
    if tag in WHOLE:
        return False
    if tag == "header" and in_article:  # an article's own header holds its title
        return False
    return tag in OUTSIDE or bool(HIDDEN.search(attributes)) or any(n and n[0] in COMMENT_WORDS for n in names)


def _blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The elements of a page and its blocks of text, each with the element that holds it."""
    node = Element("html", None, False)
    elements, blocks = [node], []
    open_tags = Counter(["html"])
    parts: list[str] = []
    links, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal links, in_link
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not node.outside:
            blocks.append((node, text))
            node.length += len(text)
            node.linked += min(links, len(text))
            node.prose += len(text) * (node.tag == "p")
        links, in_link = 0, False

    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            links += in_link * (found.start() - at)
        at = found.end()
        _, end, tag, attributes, end2, tag2, attributes2 = found.groups()
        tag, end, attributes = (tag or tag2 or "").lower(), end or end2, attributes or attributes2 or ""
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not end
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if tag in EMPTY:
            continue
        if end:
            while open_tags[tag] and node.parent:  # an end tag without an element closes nothing
                open_tags[node.tag] -= 1
                node, closed = node.parent, node.tag
                if closed == tag:
                    break
            continue
        if node.parent and (node.tag == "p" or node.tag == tag == "li"):  # closed by what follows
            open_tags[node.tag] -= 1
            node = node.parent
        names = _words_of_names(attributes) if attributes else []
        outside = node.outside or _is_outside(tag, attributes, node.in_article, names)
        hinted = tag not in WHOLE and not OUTSIDE_WORDS.isdisjoint(w for name in names for w in name)
        node = Element(tag, node, outside, hinted, node.in_article or tag == "article")
        open_tags[tag] += 1
        elements.append(node)
    parts.append(page[at:])
    end_block()
    for e in reversed(elements[1:]):  # from the leaves up
        e.parent.length += e.length
        e.parent.linked += e.linked
        e.parent.prose += e.prose
    return elements, blocks


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines.

    Every block passes points for its length and commas to its container, and half of them to the
    next one out; links reduce a container's score.  The text is what the best container, or the
    article around it, and its siblings with a fair share of the score hold.  Menus, page headers,
    footers, asides, forms and reader comments never count.  An element whose names hint at a sidebar, notice, advert
    or comments has a lower score and is left out, unless it holds the best container or most of the
    page's paragraph text.
    """
    elements, blocks = _blocks(page or "")
    held = lambda e: e.prose if elements[0].prose else e.length  # some pages have no paragraphs
    beside = {id(e) for e in elements if e.hinted and 2 * held(e) <= held(elements[0])}
    for e in elements[1:]:  # parents come first
        e.weight = e.parent.weight * (HINTED if id(e) in beside else 1)
    for node, text in blocks:
        points = node.weight * (1 + text.count(",") + min(len(text) / 100, 3))
        holder = node.parent if node.tag != "div" and node.parent else node
        holder.score += points
        if holder.parent:
            holder.parent.score += points / 2
    if not blocks:
        return ""
    worth = {id(e): e.score * (1 - e.density()) for e in elements}
    best = max(elements, key=lambda e: (worth[id(e)], e.length))
    up: Element | None = best
    while up:
        beside.discard(id(up))
        up = up.parent
    up = best
    while up:
        if up.tag in ("article", "main"):
            best = up
            break
        up = up.parent
    chosen = {id(best)} | {
        id(e)
        for e in elements
        if e.parent is best.parent and best.parent and id(e) not in beside and worth[id(e)] > 0 and worth[id(e)] >= SIBLING * worth[id(best)]
    }
    kept: set[int] = set()  # elements whose nearest chosen or left-out ancestor is a chosen one
    for e in elements:
        if id(e) in chosen or id(e) not in beside and id(e.parent) in kept:
            kept.add(id(e))
    return "\n\n".join(text for node, text in blocks if id(node) in kept)


def article_text(page: Column) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype="object")

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(extract, "string")(page)
