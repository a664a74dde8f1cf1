"""Main text of web pages, by the density of text against markup.

The standard library's parser streams a page as events. They are folded into
lines, one per block element, each with its text and its number of tags. The
text-to-tag ratio of the lines is smoothed with a Gaussian, and lines above a
threshold form the content clusters. The element that holds the clusters is the
article; its lines are returned, short ones too, except for parts that their
markup names as menus, forms, adverts, comments and the like. Where a name only
hints at such a part, the clusters decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import read_table

#: Width of the smoothing over lines.
SIGMA = 1.5
#: A line belongs to a cluster from this share of the page's mean smoothed ratio.
THRESHOLD = 0.5
#: Share of the clusters' text that the article element has to hold.
HOLDS = 0.8

#: Share of its own text that a part with a doubtful name needs in clusters to stay.
DENSE = 0.5

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never read.
SILENT = frozenset("script style noscript template head title svg iframe object canvas audio video".split())
#: What a page's head can hold; anything else ends it, as its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements around the article, never part of it.
AROUND = frozenset("nav aside button select textarea menu dialog".split())
#: Around the article too, but may also open or close the article itself.
EDGES = frozenset(("header", "footer"))
HOLDERS = frozenset("article main section div td body".split())
BLOCKS = HOLDERS | EDGES | AROUND | frozenset(
    "html form th caption center legend p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr blockquote pre figure figcaption address hr fieldset details summary".split()
)
#: Words in class, id and role attributes that mark parts other than the article.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget "
    "header masthead footer cookie cookies consent gdpr notice notices notification alert popup modal overlay "
    "newsletter subscribe subscription signup login search share sharing social related recommended "
    "comment comments disqus respond reply replies".split()
)
#: Words that say nothing more in such a name, as in ``comment-list``.
PLACES = frozenset("area bar block box container inner item items left links list outer right top bottom wrap wrapper".split())
#: Elements that a name can mark for certain; ids of sections, headings and paragraphs come from their titles.
BOXES = EDGES | frozenset("section div td ul ol dl table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORD = re.compile(r"[a-z]+")


def names_other_part(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool | None:
    """Whether an element is named as no part of the article: True for certain, False perhaps, else None.

    ``inside`` an article or main element, only whole names count, and headers and footers belong to it.
    """
    found = None
    if tag in HEADINGS:
        return found
    for attribute, value in attrs:
        if not value or attribute not in ("class", "id", "role"):
            continue
        if attribute == "id" and (tag == "section" or tag not in BOXES):
            continue
        for name in value.lower().split():
            words = set(_WORD.findall(name))
            if NAMES.isdisjoint(words - {"header", "footer", "masthead"} if inside else words):
                continue
            whole = words <= NAMES | PLACES
            if whole and tag in BOXES:
                return True
            if whole or not inside:
                found = False
    return found


class Page(HTMLParser):
    """Folds parser events into lines of text with the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number, outside the article
        self.n_open: Counter[str] = Counter()
        self.tag_of: list[str] = []
        self.parent: list[int] = []  # -1 at the top; always smaller than the element's own number
        self.text: list[str] = []
        self.tags = 0
        self.silent = 0
        self.named: dict[int, bool] = {}  # elements named as other parts: for certain, or perhaps
        self.lines: list[tuple[str, int, int]] = []  # text, tags, innermost element

    def _end_line(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text and not (self.open and self.open[-1][2]):
                self.lines.append((text, self.tags, self.open[-1][1] if self.open else -1))
            self.text = []
        self.tags = 0

    def held(self, lines: list[tuple[str, int, int]], amounts: np.ndarray) -> list[float]:
        """The amounts of the lines in each element, inner elements included."""
        total = [0.0] * (len(self.tag_of) + 1)  # the last is for lines outside any element
        for (_, _, element), amount in zip(lines, amounts.tolist()):
            total[element] += amount
        for element in range(len(self.tag_of) - 1, -1, -1):
            total[self.parent[element]] += total[element]
        return total

    def within(self, elements: set[int]) -> list[bool]:
        """For every element, whether it is or lies in one of ``elements``."""
        found = [False] * (len(self.tag_of) + 1)
        for element, parent in enumerate(self.parent):
            found[element] = element in elements or found[parent]
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent and tag not in HEAD:
            self._close_head(tag)
        if tag in BLOCKS:
            self._end_line()
            self._close_implied(tag)
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        outside = bool(self.open) and self.open[-1][2]
        if not outside and tag not in ("html", "body", "article", "main"):
            inside = self.n_open["article"] + self.n_open["main"] > 0
            outside = tag in AROUND or (tag in EDGES and not inside)
            named = names_other_part(tag, attrs, inside)
            if tag == "form":
                named = True  # unless it wraps the whole page
            if named is not None:
                self.named[len(self.tag_of)] = named
        self.parent.append(self.open[-1][1] if self.open else -1)
        self.open.append((tag, len(self.tag_of), outside))
        self.n_open[tag] += 1
        self.tag_of.append(tag)
        self.silent += tag in SILENT

    def _close_head(self, tag: str) -> None:
        """The body, or anything that a head cannot hold, ends an open head."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "head":
                self._close_from(i)
                return
            if tag != "body":
                return

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, a new list item an open one."""
        ends = {"p"} | ({tag} if tag in ("li", "dt", "dd", "tr") else set())
        if not any(self.n_open[t] for t in ends):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ends:
                self._close_from(i)
                return
            if self.open[i][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        if not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close_from(i)
                return

    def _close_from(self, i: int) -> None:
        for tag, _, _ in self.open[i:]:
            self.silent -= tag in SILENT
            self.n_open[tag] -= 1
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.silent and not data.isspace():
            self._close_head("")
        if not self.silent:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """The ratios weighted by a Gaussian over neighbouring lines."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(ratios, weights)[reach : reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]


def clusters(lines: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Every line's length, and whether it lies in a cluster of dense text."""
    size = np.array([len(line[0]) for line in lines], float)
    ratio = smoothed(size / np.array([line[1] + 1 for line in lines]))
    return size, ratio >= THRESHOLD * ratio.mean()


def without_other_parts(page: Page) -> list[tuple]:
    """The page's lines but those of elements named as other parts.

    An element stays if it holds the clusters, so that its name speaks of the whole
    page, or if its name is doubtful and most of its own text lies in clusters.
    """
    if not page.named or not page.lines:
        return page.lines
    size, content = clusters(page.lines)
    total, dense = page.held(page.lines, size), page.held(page.lines, size * content)
    most = HOLDS * size[content].sum()
    gone = {e for e, sure in page.named.items() if dense[e] < most and (sure or dense[e] < DENSE * total[e])}
    lost = page.within(gone)
    return [line for line in page.lines if not lost[line[2]]]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by line breaks; empty if there is none."""
    if not html:
        return ""
    page = Page()
    page.feed(html)
    page.close()
    lines = without_other_parts(page)
    if not lines:
        return ""
    size, content = clusters(lines)
    held = page.held(lines, size * content)
    most = HOLDS * size[content].sum()
    article = max((e for e, tag in enumerate(page.tag_of) if tag in HOLDERS and held[e] >= most), default=None)
    if article is None:
        return "\n".join(text for text, _, _ in lines)
    element = article
    while element >= 0:  # the outermost article element around it, if there is one
        if page.tag_of[element] in ("article", "main"):
            article = element
        element = page.parent[element]
    inside = page.within({article})
    return "\n".join(text for text, _, element in lines if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page's whole HTML.

    Needs page_id, url and html; other columns are ignored. Returns page_id, url,
    text and n_chars. NULL, empty and text-free pages give an empty text; broken
    or cut-off markup is read as far as it goes; repeated rows are kept.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [main_text(html) for html in part.column(2).to_pylist()]
                yield pa.record_batch(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms, comments and markup."""
    return extract_main_text(read_table(spark, root, "pages"))
