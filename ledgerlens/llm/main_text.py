"""Main text of web pages by tag-path ratios.

A page's blocks of text lie at the end of paths from the root to a leaf, such as
``html/body/article/p``. Articles put much punctuated text on few paths, menus and notices
little text on many. For every path the text length and the punctuation of its blocks are
added up and divided by the number of blocks; a long block counts by the logarithm of its length, so that it
does not outweigh ordinary paragraphs. Both ratios are smoothed with those of the element
around the path, so that a headline shares in the paragraphs beside it, then multiplied, and
blocks on paths above a share of the best value are content. Headings, lists and tables that stand in
the same article or section as content are kept with it, however short they are.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import without

# Elements that belong to the text around them; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of these ends an open one of the same group.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# A list or table starts items of its own and leaves those around it open.
NESTING = frozenset("ul ol dl table select article section blockquote".split())
# Elements that never hold an article's text.
HIDDEN = frozenset(
    "head title script style noscript template button select textarea iframe svg canvas object audio video".split()
)
# Elements of the page as a whole, which nothing hides.
PAGE = frozenset("html body article main".split())
# Elements that stand around an article, and words in an element's class, id or role that say so. They hide the element,
# unless it also holds the article: layouts name a wrapper after the sidebar or banner inside it, and some servers
# put a form around the whole page.
FURNITURE = frozenset("nav header footer aside form dialog menu".split())
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widgets?|complementary|contentinfo|search|alert)(?=$|[\s_-])",
    re.IGNORECASE,
)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？«»\"“”„()-]")
SPACE = re.compile(r"\s+")

# Share of the best path's value from which a path counts as content.
CONTENT_SHARE = 0.1
# Characters of a short paragraph. What a block counts towards its path's value grows slowly beyond that.
PARAGRAPH = 300
# An article counts as the page's own if it has this share of the text that no mark hides; a teaser has less.
ARTICLE_SHARE = 0.25
# An element with this share of the page's text is a wrapper around the page.
WRAPPER_SHARE = 0.8
# Elements that hold content together with what belongs to it.
HOLDERS = frozenset("article main section div td".split())
# Elements around a path count from this depth on: above it html and body hold the whole page.
PAGE_DEPTH = 3


class Block(NamedTuple):
    """A run of text between two block tags, how much of it is linked, and the element around it."""

    text: str
    linked: int
    element: int


class Blocks(HTMLParser):
    """Collects the text blocks of a page and the tree of its elements.

    Elements are numbered in page order, so one above another has the smaller number and a single pass up or down
    settles what depends on the elements around or inside. Element 0 is the page. Elements with the same
    tags and classes around them share a path.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.nesting: list[int] = []
        self.tags, self.above, self.marks, self.path = [""], [0], [""], [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.path_above = [0]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.element = self.linked = self.links = self.hidden = 0

    def end_block(self) -> None:
        """Close the current run of text."""
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(Block(text, self.linked, self.element))
        self.parts, self.linked = [], 0

    def _push(self, tag: str, hides: bool) -> None:
        self.places[tag].append(len(self.open))
        if tag in NESTING:
            self.nesting.append(len(self.open))
        self.open.append((tag, hides, self.element))
        self.hidden += hides
        self.links += tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            if tag not in EMPTY:
                self._push(tag, tag in HIDDEN or bool(self._mark(tag, attrs)) or any(name == "hidden" for name, _ in attrs))
            return
        self.end_block()
        if tag in EMPTY:
            return
        for other in SIBLINGS.get(tag, ()):
            if self.places[other] and self.places[other][-1] >= max(self.nesting[-1:], default=-1):
                self.handle_endtag(other)
        classes = " ".join(value for name, value in attrs if name == "class" and value)
        step = self.path[self.element], f"{tag}.{classes}" if classes else tag
        if step not in self.paths:
            self.paths[step] = len(self.path_above)
            self.path_above.append(step[0])
        hides = tag not in PAGE and (tag in HIDDEN or any(name == "hidden" for name, _ in attrs))
        self._push(tag, hides)
        self.tags.append(tag)
        self.above.append(self.element)
        self.marks.append(self._mark(tag, attrs))
        self.path.append(self.paths[step])
        self.element = len(self.tags) - 1

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """What marks the element as standing around an article: its ``tag``, its ``name``, or nothing."""
        if tag in PAGE or tag == "header" and self.places["article"]:
            return ""
        if tag in FURNITURE:
            return "tag"
        named = any(name in ("class", "id", "role") and value and MARKS.search(value) for name, value in attrs)
        return "name" if named else ""

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.places[tag]:
            return
        while True:
            name, hides, self.element = self.open.pop()
            self.places[name].pop()
            if name in NESTING:
                self.nesting.pop()
            self.hidden -= hides
            self.links -= name == "a"
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if IE]>``, which browsers take for comments."""
        mark = "]]>" if self.rawdata.startswith("<![CDATA[", i) else ">"
        end = self.rawdata.find(mark, i)
        return end if end < 0 else end + len(mark)


def wrappers(page: Blocks) -> set[int]:
    """Marked elements that hold the page's article, its main element or nearly all of its text."""
    sizes, prose, covered = [0] * len(page.tags), [0] * len(page.tags), [""] * len(page.tags)
    for element in range(1, len(page.tags)):
        around = covered[page.above[element]]
        covered[element] = "tag" if "tag" in (around, page.marks[element]) else around or page.marks[element]
    plain = total = 0
    for block in page.blocks:
        size = len(block.text)
        sizes[block.element] += size
        prose[block.element] += size if page.tags[block.element] == "p" else 0
        plain += 0 if covered[block.element] else size
        total += 0 if covered[block.element] == "tag" else size
    for element in range(len(page.tags) - 1, 0, -1):
        sizes[page.above[element]] += sizes[element]
        prose[page.above[element]] += prose[element]
    holding = [element for element, tag in enumerate(page.tags) if tag == "main" and sizes[element]]
    longest = max((element for element, tag in enumerate(page.tags) if tag == "article"), key=sizes.__getitem__, default=0)
    found = longest and sizes[longest] and sizes[longest] >= ARTICLE_SHARE * plain
    if found:
        holding.append(longest)
    shown, seen = set(), {0}
    for element in holding:
        while element not in seen:
            seen.add(element)
            element = page.above[element]
            if page.marks[element]:
                shown.add(element)
    if found:
        return shown
    everything = sizes[0]
    return shown | {
        element
        for element, mark in enumerate(page.marks)
        if mark == "name" and sizes[element] >= WRAPPER_SHARE * total > 0
        or page.tags[element] == "form" and prose[element] >= WRAPPER_SHARE * everything > 0
    }


def parse(html: str) -> Blocks:
    """The page's elements and blocks in order without marked ones, white space collapsed and references decoded."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    if any(page.marks):
        shown = wrappers(page)
        hidden = [False] * len(page.tags)
        for element in range(1, len(page.tags)):
            hidden[element] = hidden[page.above[element]] or bool(page.marks[element]) and element not in shown
        page.blocks = [block for block in page.blocks if not hidden[block.element]]
    return page


def damped(size: int) -> float:
    """What a block of ``size`` characters counts: about its size up to a short paragraph, ever less beyond."""
    return PARAGRAPH * math.log1p(size / PARAGRAPH)


def path_values(page: Blocks, blocks: list[Block]) -> list[float]:
    """For every path the product of its smoothed text and punctuation ratios, less what is linked.

    A path is smoothed with the richest element around it, the page itself aside.
    """
    count = len(page.path_above)
    depth = [0] * count
    for path in range(1, count):
        depth[path] = depth[page.path_above[path]] + 1
    own, around = np.zeros((count, 4)), np.zeros((count, 4))
    for block in blocks:
        size = damped(len(block.text))
        marks = len(PUNCTUATION.findall(block.text)) * size / len(block.text)
        own[page.path[block.element]] += (size, marks, 1, max(0.0, 1 - block.linked / len(block.text)) * size)
    for path in range(count - 1, 0, -1):
        over = page.path_above[path]
        around[over] += own[path] + around[path] if depth[over] >= PAGE_DEPTH else own[path]
    near, values = [0] * count, [0.0] * count
    ratio = around[:, 0] / np.maximum(around[:, 2], 1)
    for path in range(1, count):
        over = page.path_above[path]
        near[path] = near[over] if depth[over] > PAGE_DEPTH and ratio[near[over]] >= ratio[over] else over
        if own[path][2]:
            beside = around[near[path]]
            ratios = (own[path][:2] / own[path][2] + beside[:2] / beside[2]) / 2
            values[path] = float(ratios[0] * (1 + ratios[1]) * own[path][3] / own[path][0])
    if own[0][2]:
        values[0] = float(own[0][0] / own[0][2] * (1 + own[0][1] / own[0][2]) * own[0][3] / own[0][0])
    return values


def extract(html: str | None) -> str:
    """The article's blocks, joined by one space; empty if there is none."""
    page = parse(html or "")
    count = len(page.tags)
    inside, article, holder = [False] * count, [0] * count, [0] * count
    for element in range(1, count):
        tag, above = page.tags[element], page.above[element]
        inside[element] = inside[above] or tag in ("article", "main")
        article[element] = element if tag == "article" else article[above]
        holder[element] = element if tag in HOLDERS else holder[above]
    chosen = [block._replace(linked=0) for block in page.blocks if inside[block.element]] or page.blocks
    if not chosen:
        return ""
    values = path_values(page, chosen)
    least = CONTENT_SHARE * max(values)
    rich = [values[page.path[block.element]] >= least for block in chosen]
    held = [False] * count
    for block, content in zip(chosen, rich):
        if content:
            held[article[block.element] or holder[block.element]] = True
    held[0] = False
    for element in range(1, count):
        held[element] |= held[page.above[element]]
    return " ".join(
        block.text
        for block, content in zip(chosen, rich)
        if content or 2 * block.linked <= len(block.text) and held[block.element]
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the article without menus, notices, adverts, forms, scripts and comments.

    Whole pages are read. Null and empty pages, and pages without text, have an empty main text. An existing column
    ``main_text`` is replaced.
    """

    @F.pandas_udf("string")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([extract(one) for one in texts], dtype=object)

    return pages.select(*without(pages, "main_text"), batch(F.col(html)).alias("main_text"))
