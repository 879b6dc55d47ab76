"""Main text of web pages: the article without the page around it.

A standard-library parser streams over the page and cuts it into lines, one for each block element
that holds text. Lines of an article have much text for each tag; menus, teasers and link lists have
little. The ratio is smoothed over neighbouring lines with a Gaussian window, a threshold between its
two clusters tells text from page furniture, and every region with a line above it is kept whole, so
that a short paragraph between long ones stays. So does what lies between two such regions side by side,
as short cells of a table do, and on pages without an article the short blocks right before and after them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol optgroup option"
    " p pre section select summary table tbody td template textarea tfoot th thead title tr ul".split()
)

#: Elements whose text is never part of an article.
FURNITURE = frozenset(
    "aside button dialog footer form head iframe menu nav noscript script select style svg template textarea".split()
)

#: Words in a class, id or role that mark menus, page headers, sidebars, notices, adverts and reader comments.
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer masthead menu menubar modal nav navbar navigation"
    " newsletter notice notices popup promo promoted promotion related reply replies respond share sharing sidebar"
    " signup sitenav social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)

#: Of these, the names of reader comments; an article inside them is a comment as well.
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond".split())

#: Words that tell of a page with or without something, as in `has-sidebar`; what follows them names no element.
TELLING = frozenset("has have hide is no not with without".split())

#: How surely an element is no part of the main text: it is, its name speaks against it, it never is.
TEXT, NAMED, NEVER = range(3)

#: Elements that hold a region of the page; text belongs to the outermost article, or else to the innermost of these.
REGIONS = frozenset("article main section div td body".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end an open one of the same kind, as their end tags may be left out.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())

NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: The Gaussian window over neighbouring lines.
WINDOW = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class Line(NamedTuple):
    text: str
    ratio: float
    region: int
    furniture: int
    linked: bool
    in_article: bool


class PageLines(HTMLParser):
    """Collects the lines of a page outside its furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, int]] = []  # of each open element: name, how surely furniture, region
        self.parents = [0]  # of each region: the one around it
        self.in_article = 0
        self._start_line()

    def _start_line(self) -> None:
        self.parts: list[str] = []
        self.tags = self.link_chars = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, furniture, region = self.open[-1] if self.open else ("", TEXT, 0)
            ratio = max(len(text) - self.link_chars, 0) / max(self.tags, 1)
            self.lines.append(Line(text, ratio, region, furniture, 2 * self.link_chars > len(text), self.in_article > 0))
        self._start_line()

    def _furniture(self, tag: str, attrs: list[tuple[str, str | None]], around: int) -> int:
        """How surely an element is furniture, inside one for which that is `around`."""
        if around == NEVER or tag in FURNITURE or (tag == "header" and not self.in_article):
            return NEVER
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        words = {word for name in named.split() for word in self._names(name)}
        if words & COMMENT_NAMES and tag not in ("html", "body", "main"):
            return NEVER
        if tag in ("html", "body", "article", "main"):
            return TEXT
        return max(around, NAMED if words & FURNITURE_NAMES else TEXT)

    @staticmethod
    def _names(name: str) -> Iterator[str]:
        """The words of a class name, up to one that tells of something else."""
        for word in NAME.findall(name):
            if word.lower() in TELLING:
                return
            yield word.lower()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            for name, _, _ in reversed(self.open):
                if name == tag:
                    self._close(tag)
                    break
                if name in BLOCKS and not (tag == "tr" and name in ("td", "th")):  # a new row ends the last one's open cell
                    break
        _, furniture, region = self.open[-1] if self.open else ("", TEXT, 0)
        furniture = self._furniture(tag, attrs, furniture)
        if tag in REGIONS and not self.in_article:
            self.parents.append(region)
            region = len(self.parents) - 1
        self.in_article += tag == "article"
        self.open.append((tag, furniture, region))

    def is_inside(self, line: int, region: int) -> bool:
        """Whether a line stands in a region or in one inside it."""
        at = self.lines[line].region
        while at > region:  # regions are numbered as they open, so inner ones have higher numbers
            at = self.parents[at]
        return at == region

    def _close(self, tag: str) -> None:
        while self.open:
            name, _, _ = self.open.pop()
            self.in_article -= name == "article"
            if name == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if any(name == tag for name, _, _ in self.open):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if any(name == "a" for name, _, _ in self.open[-4:]):
            self.link_chars += len(data)


def content_threshold(ratios: np.ndarray) -> float:
    """The border between the low and the high cluster of the values, or the value that they all have."""
    border = ratios.mean()
    for _ in range(20):
        high = ratios >= border
        if high.all():
            return float(ratios.min())
        moved = (ratios[high].mean() + ratios[~high].mean()) / 2
        if moved == border:
            break
        border = moved
    return float(min(border, ratios.max()))


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line; empty if the page has none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    chars = [sum(len(line.text) for line in page.lines if line.furniture == kind) for kind in (TEXT, NAMED)]
    in_articles = sum(len(line.text) for line in page.lines if line.furniture == TEXT and line.in_article)
    has_article = 2 * in_articles > chars[TEXT]
    # Names alone don't take most of a page's text away, unless an article is left.
    limit = NAMED if chars[NAMED] > chars[TEXT] and not has_article else TEXT
    visible = np.array([line.furniture <= limit and line.in_article >= has_article for line in page.lines], dtype=bool)
    if not visible.any():
        return ""
    ratios = np.array([line.ratio for line in page.lines]) * visible
    weight = np.convolve(np.ones(len(ratios)), WINDOW)[2:-2]
    smooth = np.convolve(ratios, WINDOW)[2:-2] / weight
    above = visible & (smooth >= content_threshold(smooth[visible]))
    regions = {line.region for line, high in zip(page.lines, above, strict=True) if high}
    ends: dict[int, tuple[int, int]] = {}  # of each parent: first and last line of its chosen regions
    for i, line in enumerate(page.lines):
        if line.region in regions and (has_article or not line.linked):
            parent = page.parents[line.region]
            ends[parent] = ends.get(parent, (i, i))[0], i
    inside = np.zeros(len(page.lines), dtype=bool)
    for parent, (first, last) in ends.items():
        if not has_article:  # short blocks around the long ones, such as a heading, belong to them if they are no links
            beside = lambda i, parent=parent: visible[i] and not page.lines[i].linked and page.is_inside(i, parent)
            while first and beside(first - 1):
                first -= 1
            while last + 1 < len(page.lines) and beside(last + 1):
                last += 1
        inside[first : last + 1] = True
    return "\n".join(line.text for line, chosen in zip(page.lines, inside & visible, strict=True) if chosen)


@F.pandas_udf(StringType())
def main_text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pd.Series([main_text(html) for html in pages], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (with an `html` column) plus the page's main `text`.

    Every row is kept; a null, empty or text-free page has empty text. White space inside a block is
    one space. An existing `text` column is replaced.
    """
    return pages.withColumn("text", main_text_of("html"))
