"""Main text of web pages by tag-path ratios.

Text that belongs together sits at the same kind of place in a page: all paragraphs of an article share the path from the root to
them, and so do all menu entries. So text length and punctuation are summed per tag path, not per node. The two ratios are smoothed
along the page, fused into one score, and paths above a threshold select content nodes. The article is what the page marks as
one, if that holds most of the selected text, or else the innermost element that holds all of it; everything in it counts, down to its one-word paragraphs, except for parts that name
themselves as something else (menus, adverts, comments).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table

#: Elements that run within a line of text; they neither end a block nor show in a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that hold a single block of text; a new block ends them even without an end tag.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li pre option figcaption caption td th".split())
#: Elements whose text is never part of an article.
OTHER_PARTS = frozenset(
    "aside button canvas datalist dialog footer form head iframe map menu nav noscript object script select style svg template"
    " textarea title video audio".split()
)
#: Words in a class, id or role by which page parts name themselves as something else than the article.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: The same, but only outside an article: within one, a header holds its title.
PAGE_HEADS = frozenset(["header", "masthead"])
ARTICLES = frozenset(["article", "main"])


@dataclass
class Element:
    tag: str
    parent: Element | None
    excluded: bool
    in_article: bool
    path: int
    selected: int = 0
    inside: bool = False


@dataclass
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join(unescape(_HUGE_REFERENCE.sub("\ufffd", "".join(self.pieces))).split())


#: Character references to numbers far beyond Unicode, too long for Python to read as numbers.
_HUGE_REFERENCE = re.compile("&#[0-9]{4000,};?")
#: A quoted attribute may hold a ``>``; where quotes don't match, the next ``>`` ends the tag.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*+"
#: Comments, elements whose content is no markup, declarations, and tags. No part gives back what it took, so broken pages take no longer.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea|title|noscript|template|iframe)\b(?:{_ATTRIBUTES})>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})>",
    re.DOTALL | re.IGNORECASE,
)
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def page_parts(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, parents first, and its blocks of text in page order, each with the element that holds it.

    Equal tag paths have equal numbers in ``Element.path``.
    """
    top = Element("", None, False, False, 0)
    elements, blocks, at = [top], [Block(top)], 0
    paths: dict[tuple[int, str], int] = {}
    still_open = Counter()
    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            blocks[-1].pieces.append(html[at : markup.start()])
        at = markup.end()
        _, closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        names = _names(attributes) if "=" in attributes else set()
        if closing:
            while still_open[tag]:
                ended, top = top.tag, top.parent
                still_open[ended] -= 1
                if ended == tag:
                    break
        elif tag in INLINE and not names & OTHER_NAMES:
            continue
        elif tag not in VOID:
            if _ends(top, tag):
                still_open[top.tag] -= 1
                top = top.parent
            top = _opened(tag, names, top, paths.setdefault((top.path, tag), len(paths) + 1))
            still_open[tag] += 1
            elements.append(top)
        if not closing or tag not in INLINE:
            blocks.append(Block(top))
    blocks[-1].pieces.append(html[at:])
    return elements, blocks


def _names(attributes: str) -> set[str]:
    told = " ".join("".join(found) for found in _NAMING.findall(attributes))
    return set(re.findall("[a-z]+", told.lower()))


def _ends(top: Element, tag: str) -> bool:
    """Whether a new ``tag`` ends the open element, as the page has left out the end of a paragraph or item."""
    # A list or table may stand in an open item or cell, but a paragraph holds no other block.
    return top.tag in LEAVES and (top.tag == tag or top.tag not in {"li", "td", "th", "dd"})


def _opened(tag: str, names: set[str], top: Element, path: int) -> Element:
    """A new element below ``top``."""
    other = tag in OTHER_PARTS or bool(names & OTHER_NAMES) or not top.in_article and bool((names | {tag}) & PAGE_HEADS)
    if tag in {"html", "body"} or tag in ARTICLES and not names & {"comment", "comments", "sidebar", "ad", "related"}:
        other = False  # these hold whole pages, whatever their classes say
    return Element(tag, top, top.excluded or other, top.in_article or tag in ARTICLES, path)


def content_scores(paths: list[int], texts: list[str]) -> np.ndarray:
    """One score per block: text length and punctuation per node of its path, smoothed along the page and fused."""
    nodes, chars, marks = Counter(paths), Counter(), Counter()
    for path, text in zip(paths, texts):
        chars[path] += len(text)
        marks[path] += sum(map(text.count, ".,;:!?。，،"))
    ratios = np.array([[chars[p] / nodes[p], marks[p] / nodes[p]] for p in paths])
    padded = np.vstack([ratios[:1], ratios, ratios[-1:]])
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    return np.sqrt(smooth[:, 0] * (1 + smooth[:, 1]))


def main_text(html: str | None, threshold: float = 0.5) -> str:
    """The article of a page as one line of text; empty for a null, empty or textless page.

    ``threshold`` is the share of the best score that a block's path needs to select it.
    """
    elements, blocks = page_parts(html or "")
    found = [(b.element, t) for b in blocks if not b.element.excluded and (t := b.text())]
    if not found:
        return ""
    scores = content_scores([e.path for e, _ in found], [t for _, t in found])
    for (element, text), score in zip(found, scores):
        if score >= threshold * scores.max():
            element.selected += len(text)
    for element in reversed(elements[1:]):
        element.parent.selected += element.selected
    selected = elements[0].selected
    # Elements with more than half of the selected text lie within each other; the innermost comes first.
    holders = [e for e in reversed(elements) if 2 * e.selected > selected]
    whole = next(e for e in holders if e.selected == selected and e.tag not in LEAVES)
    holder = next((e for e in holders if e.tag in ARTICLES), whole)
    for element in elements:
        element.inside = element is holder or element.parent is not None and element.parent.inside
    return " ".join(text for element, text in found if element.inside)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html, with ``text`` and ``n_chars``, its length in code points.

    Columns of ``pages`` with these names are replaced.
    """

    @F.arrow_udf("string")
    def extracted(html: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in html], pa.string())

    found = pages.withColumn("text", extracted(F.col(html_col))).drop(*({html_col} - {"text"}))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
