"""The main text of web pages, by the ratio of text to tags along the page."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose text never belongs to the article.
DROPPED = frozenset(
    "head title script style noscript template iframe object embed svg canvas audio video map nav header footer aside button select textarea dialog menu".split()
)
# Words in an element's class or id, and its roles, that mark the same kinds of parts.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal "
    "newsletter subscribe subscription signup login search sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer masthead copyright "
    "comment comments disqus respond replies share sharing social related recommended widget pagination pager toolbar".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
# Captions of a form's controls; its other text stays if the form encloses the main text.
CAPTIONS = frozenset("label legend".split())
# Elements that hold the whole article, whatever they are called.
NEVER_DROPPED = frozenset("html body main article".split())
# Elements without content or end tag; a line break counts as white space.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run inside a line of text; any other starts a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that can hold an article; a region never ends inside a smaller one.
CONTAINERS = frozenset("html body main article section div td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    text: str
    tags: int
    path: tuple[int, ...]  # numbers of the containers around it, outermost first
    article: int = 0  # number of the outermost article or main around it, or 0
    heading: bool = False
    links: int = 0
    linked: int = 0  # characters that stand in links
    form: int = 0  # number of the form around it, or 0


class Element(NamedTuple):
    tag: str
    dropped: bool = False
    container: int = 0  # its number if it is a container, or 0
    article: int = 0
    link: bool = False
    form: int = 0


PAGE = Element("")


class BlockParser(HTMLParser):
    """Collects the page's blocks of text while the parser streams its events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.tags = self.links = self.linked = 0
        self.containers = 0
        self.forms = 0
        self.enclosing: set[int] = set()  # forms around an article or main element

    def _close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(e.container for e in self.open if e.container)
            heading = any(e.tag in HEADINGS for e in self.open)
            self.blocks.append(Block(text, self.tags, path, self._inner().article, heading, self.links, self.linked, self._inner().form))
            self.tags = 0
        self.links = self.linked = 0
        self.parts.clear()

    def _inner(self) -> Element:
        return self.open[-1] if self.open else PAGE

    def _pop(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close_block()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag == tag:
                    self._pop(at)
                    break
                if self.open[at].container or self.open[at].tag in ("ul", "ol", "dl", "table"):
                    break
        around, named = self._inner(), dict(attrs)
        dropped = around.dropped or tag in DROPPED or tag in CAPTIONS and around.form > 0
        dropped = dropped or tag not in NEVER_DROPPED and _named_as_dropped(tag, named, around.article > 0)
        form = around.form
        if not form and (tag == "form" or (named.get("role") or "").lower() == "form"):
            self.forms += 1
            form = self.forms
        if tag in ("article", "main") and not dropped:
            self.enclosing.add(around.form)
        if tag in CONTAINERS:
            self.containers += 1
        link = tag == "a" and "href" in named
        self.links += link and not dropped
        article = around.article or (self.containers if tag in ("article", "main") else 0)
        self.open.append(Element(tag, dropped, self.containers if tag in CONTAINERS else 0, article, around.link or link, form))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._close_block()
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self._pop(at)
                break

    def handle_data(self, data: str) -> None:
        inner = self._inner()
        if not inner.dropped:
            self.parts.append(data)
            if inner.link:
                self.linked += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._close_block()
        # A form encloses the main text if it holds an article, or most of the page's text.
        held: dict[int, int] = {}
        for b in self.blocks:
            held[b.form] = held.get(b.form, 0) + len(b.text)
        self.blocks = [b for b in self.blocks if not b.form or b.form in self.enclosing or 2 * held[b.form] > sum(held.values())]


def _named_as_dropped(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in DROPPED_ROLES:
        return True
    if tag in HEADINGS:
        return False
    names, own = (attrs.get("class") or "").split(), attrs.get("id") or ""
    # Within an article an id is mostly the place a link leads to, made of a headline's
    # words: a section's says nothing of its kind, another element's only as a whole.
    if not in_article or tag != "section" and own.lower() in DROPPED_NAMES:
        names.append(own)
    for name in names:
        parts = re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", name).lower())
        # 'with-sidebar' says what stands beside the element.
        if DROPPED_NAMES.intersection(parts) and not {"with", "has", "no"}.intersection(parts):
            return True
    return False


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """``values`` weighted by a Gaussian around each place; the weights within the page sum to 1."""
    reach = int(np.ceil(3 * sigma))
    weight = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, weight)[middle] / np.convolve(np.ones(len(values)), weight)[middle]


def main_blocks(blocks: list[Block], sigma: float = 1.0, mass: float = 0.8) -> list[Block]:
    """The page's blocks without its menus.

    Blocks whose smoothed text-to-tag ratio reaches one standard deviation form
    the dense cluster. The innermost container that holds at least ``mass`` of
    that cluster's text, or the article or main element around it, is the
    article: all its blocks stay. Headlines and further sections can stand
    outside it, so there only menus go: successive blocks, other than
    headings, that consist mostly of links and hold more than one.
    """
    if not blocks:
        return []
    length = np.array([len(b.text) for b in blocks], float)
    ratio = smoothed(length / np.array([max(1, b.tags) for b in blocks]), sigma)
    dense = ratio >= min(ratio.std(), ratio.max())
    held: dict[int, float] = {}
    for b, n in zip(blocks, length * dense):
        for c in b.path:
            held[c] = held.get(c, 0) + n
    enough = [c for c, n in held.items() if n >= mass * (length * dense).sum()]
    if not enough:
        return blocks
    # Containers are numbered as they open, so the innermost of those that hold the text is the last.
    inner = max(enough)
    articles = {b.article for b in blocks if inner in b.path} - {0}

    def like_menu(b: Block) -> bool:
        return inner not in b.path and b.article not in articles and not b.heading and 2 * b.linked > len(b.text)

    runs = [(menu, list(run)) for menu, run in groupby(blocks, like_menu)]
    return [b for menu, run in runs if not menu or sum(b.links for b in run) < 2 for b in run]


def page_text(html: str | None) -> str:
    """The main text of one page; blocks are parted by an empty line."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return "\n\n".join(b.text for b in main_blocks(parser.blocks))


@F.pandas_udf(T.StringType())
def _page_texts(html: pd.Series) -> pd.Series:
    return html.map(page_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html; other columns are ignored).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out. Of a form that encloses the main text, only the
    controls and their captions are. Character references are decoded and white space
    within a block is one space. Returns page_id, url, text (empty for a page
    that is NULL, empty or without content), n_chars (code points). Repeated
    rows give repeated results.
    """
    found = pages.select("page_id", "url", _page_texts(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
