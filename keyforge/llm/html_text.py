"""The main text of web pages.

A page is read as a stream of parser events and cut into blocks, the lines of
its layout. A block's text-to-tag ratio, smoothed over its neighbours with a
Gaussian, tells running text from link lists and controls; a threshold splits
the blocks into two clusters. The main region is the article that holds the text
cluster or, on pages that mark none, the element around the whole cluster and
the paragraphs and headings next to it. Every block in it that isn't boilerplate
by its markup is kept, short ones too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyforge.llm.common import per_chunk, read_table

SMOOTHING = 1.0  # standard deviation, in blocks
APART = 2  # times the other cluster's ratio that running text has at least; else all blocks are text
ARTICLE_SHARE = 0.9  # of the clustered text that a marked article holds at least, to be the main region

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
_LEFT_OUT = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
# Class names and ids of boilerplate, and words that occur with them in a compound such as "site-footer-2".
_LEFT_OUT_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related"
    " share sharing sidebar social sponsor sponsored sponsors subscribe toolbar widget".split()
)
_BESIDE_NAMES = set(
    "area bar block bottom box buttons container form global inner left links list main page posts primary right secondary"
    " section signup site slot top unit wrapper".split()
)
_LEFT_OUT_ROLES = {"banner", "complementary", "contentinfo", "form", "navigation", "search", "alert", "dialog"}
_ARTICLE = {"article", "main"}
_CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end where the next of their kind begins, and the element around them in which that holds.
_KINDS = {
    ("li",): ("ul", "ol", "menu"),
    ("dt", "dd"): ("dl",),
    ("td", "th"): ("tr", "table"),
    ("tr",): ("tbody", "thead", "tfoot", "table"),
    ("tbody", "thead", "tfoot"): ("table",),
}
_ENDS_BEFORE = {tag: (kind, around) for kind, around in _KINDS.items() for tag in kind}


def _named_boilerplate(names: str) -> bool:
    """Whether one of the class names, as a whole, stands for boilerplate."""
    for name in names.lower().split():
        parts = [part for part in re.split("[-_]+", name) if part and not part.isdigit()]
        if not _LEFT_OUT_NAMES.isdisjoint(parts) and _LEFT_OUT_NAMES.union(_BESIDE_NAMES).issuperset(parts):
            return True
    return False


class _Page(HTMLParser):
    """Collects ``blocks``: text, tags inside, and the element around it.

    Elements are numbered as they open, so those inside element ``e`` are the
    numbers from ``e`` up to ``ends[e]``. Every step takes constant time on
    average, however deep elements nest.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.tags, self.parents, self.ends = [""], [0], [0]
        self.named: list[int] = []  # blocks that are boilerplate by their name
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, left out
        self._places = defaultdict(list, {"": [0], None: [0]})  # of open elements by tag; None: of all that aren't inline
        self._text: list[str] = []
        self._tags = 0

    def close(self) -> None:
        super().close()
        self.end_block()
        self._end_from(0)

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._tags, self._open[self._last(None)][1]))
        self._text, self._tags = [], 0

    def _last(self, *tags: str | None) -> int:
        """The place of the innermost open element with one of the tags, or -1."""
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=-1)

    def _end_from(self, place: int) -> None:
        while len(self._open) > place:
            tag, number, _ = self._open.pop()
            self.ends[number] = len(self.tags)
            self._places[tag].pop()
            if tag not in _INLINE:
                self._places[None].pop()

    def _is_left_out(self, tag: str, values: dict) -> bool:
        if tag in _LEFT_OUT or tag == "header" and self._last(*_ARTICLE) < 0:
            return True
        return values.get("role", "").lower() in _LEFT_OUT_ROLES or "hidden" in values or values.get("aria-hidden") == "true"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self.end_block()
            if self._open[block := self._last(None)][0] in _CLOSED_BY_BLOCK:
                self._end_from(block)  # a block ends an open paragraph, and what is inline in it
            if tag in _ENDS_BEFORE:
                kind, around = _ENDS_BEFORE[tag]
                if (before := self._last(*kind)) > self._last(*around):
                    self._end_from(before)
        values = {k: v or "" for k, v in attrs}
        left_out = self._open[-1][2] or self._is_left_out(tag, values)
        number = len(self.tags)
        if tag not in ("html", "body", *_ARTICLE) and _named_boilerplate(f"{values.get('class', '')} {values.get('id', '')}"):
            left_out = left_out or tag in _INLINE
            self.named.append(number)
        self.parents.append(self._open[self._last(None)][1])
        self.tags.append("" if left_out else tag)
        self.ends.append(0)
        self._places[tag].append(len(self._open))
        if tag not in _INLINE:
            self._places[None].append(len(self._open))
        self._open.append((tag, number, left_out))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        place = self._last(tag)
        if place < 0 or tag in _INLINE and place < self._last(None):
            return  # an inline end tag closes nothing beyond its block
        if tag not in _INLINE:
            self.end_block()
        self._end_from(place)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)

    def holds(self, element: int, other: int) -> bool:
        return element <= other < self.ends[element]

    def text_blocks(self) -> list[tuple[str, int, int]]:
        """The blocks outside boilerplate. An element around all articles of the
        page is none, whatever its name."""
        articles = [number for number, tag in enumerate(self.tags) if tag in _ARTICLE]
        left_out = set()
        for element in self.named:
            if not (articles and self.holds(element, articles[0]) and self.holds(element, articles[-1])):
                left_out.add(element)
        inside = [False] * len(self.tags)
        for element, parent in enumerate(self.parents):
            inside[element] = inside[parent] or element in left_out
        return [block for block in self.blocks if not inside[block[2]]]


def _text_cluster(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """Which blocks are running text, by their smoothed text-to-tag ratios."""
    ratios = np.array([len(text) / (tags + 1) for text, tags, _ in blocks])
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    ones = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    smooth = np.round(np.convolve(ratios, kernel)[reach:-reach] / ones, 6)
    threshold = smooth.mean()
    for _ in range(20):  # two means: the threshold halfway between the clusters
        above = smooth >= threshold - 1e-6
        if above.all() or not above.any():
            break
        means = smooth[above].mean(), smooth[~above].mean()
        if means[0] < APART * means[1]:
            return np.full(len(smooth), True)
        threshold = sum(means) / 2
    return smooth >= min(threshold, smooth.max()) - 1e-6


def _region_around(page: _Page, around: list[int], element: int) -> int:
    """``element``, widened while a paragraph or heading is next to it.
    ``around`` has the element of each block, in page order."""
    first, after = [len(around)] * len(page.tags), [0] * len(page.tags)  # blocks inside each element
    for at, e in enumerate(around):
        first[e], after[e] = min(first[e], at), at + 1
    for e in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[e]
        first[parent], after[parent] = min(first[parent], first[e]), max(after[parent], after[e])
    while element:
        if after[element] - first[element] == 1 and around[first[element]] == element:  # a single block of text
            element = page.parents[element]
            continue
        beside = [around[at] for at in (first[element] - 1, after[element]) if 0 <= at < len(around)]
        texts = [e for e in beside if page.tags[e] in _CLOSED_BY_BLOCK]
        if not texts:
            break
        while not all(page.holds(element, e) for e in texts):
            element = page.parents[element]
    return element


def main_text(html: str) -> str:
    """The main text, one line for each block; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    blocks = page.text_blocks()
    if not blocks:
        return ""
    inside = [0] * len(page.tags)  # clustered characters in each element
    for (text, _, element), is_text in zip(blocks, _text_cluster(blocks)):
        inside[element] += len(text) * bool(is_text)
    for element in range(len(inside) - 1, 0, -1):
        inside[page.parents[element]] += inside[element]
    articles = [e for e, n in enumerate(inside) if page.tags[e] in _ARTICLE and n >= ARTICLE_SHARE * inside[0]]
    if articles:
        region = max(articles)  # the innermost opens last
    else:
        whole = max(e for e, n in enumerate(inside) if n == inside[0])
        region = _region_around(page, [e for _, _, e in blocks], whole)
    return "\n".join(text for text, _, element in blocks if page.holds(region, element))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``; null html gives an empty text."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = pages.select(*kept, F.lit("").alias(text_col)).schema

    def work(rows: pa.RecordBatch) -> dict:
        texts = [main_text(html) for html in rows.column("_html").to_pylist()]
        return {c: rows.column(c) for c in kept} | {text_col: pa.array(texts, pa.string())}

    return per_chunk(pages.select(*kept, F.coalesce(html_col, F.lit("")).alias("_html")), "_html", work, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``, with its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
