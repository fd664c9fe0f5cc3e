"""The main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page's events.  Block elements cut the page into
lines; each line's ratio of characters to tags is smoothed with a Gaussian over its
neighbours and compared with a threshold that follows from the spread over the page.  The
lines above the threshold form the clusters that mark the content: the smallest container
around all of them is the content block, and is returned whole but for its lists of links,
so short paragraphs between long ones are kept.

Markup only gives hints.  Menus, notices, adverts, comments and the like, known by element or
class, are left out unless they turn out to enclose the content.  Articles that hold at least
half of the marked text are the content block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_TAGS = frozenset("title script style noscript template svg math iframe object button select textarea".split())
ASIDE_TAGS = frozenset("nav footer aside menu dialog".split())
CONTAINERS = frozenset("body main article section div form table tbody tr td center fieldset".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a start tag ends when they were left open, and the elements that the search for them stops at.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
#: Names (class, id or role) of reader comments, of page headers, and of other parts beside the content.
COMMENT_NAMES = re.compile(r"(?:comments?|disqus|replies|respond)(?:$|[-_])", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(?:(?:site|main|top|global)[-_])?(?:header|masthead|banner)$", re.IGNORECASE)
SIDE_NAMES = re.compile(
    r"(?:(?:site|main|top|global)[-_])?(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|"
    r"search|pagination|pager|widget|toolbar|complementary|contentinfo)(?:$|[-_])",
    re.IGNORECASE,
)
#: Sections such as ``<![if IE]>``, which browsers pass over as comments.
_SECTIONS = re.compile(r"<!\[[^>]*(?:>|$)")
#: Width of the Gaussian in lines, and the share of the smoothed ratios' deviation that content reaches.
SMOOTHING, THRESHOLD = 1.0, 0.5
#: Lines in a row that hold nothing but links and lie below the threshold are a menu from this number on.
MENU_LINES = 3

_PLAIN, _SIDE, _ASIDE, _HIDDEN = range(4)


class _Page(HTMLParser):
    """Collects a page's lines (element, text, tags, characters in links) and its tree of elements.

    Elements are numbered as they start, so parents come before their children.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, int]] = []
        self.tag, self.parent, self.kind = ["html"], [0], [_PLAIN]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.count: Counter[str] = Counter()
        self.hidden = self.tags = self.linked = 0
        self.parts: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.open[-1][1], text, self.tags, self.linked))
            self.tags = 0
        self.parts, self.linked = [], 0

    def _kind(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        if tag in HIDDEN_TAGS:
            return _HIDDEN
        if tag in ("html", "body", "main"):
            return _PLAIN
        names = [name for key, value in attributes if value and key in ("class", "id", "role") for name in value.split()]
        if tag in ASIDE_TAGS or any(map(COMMENT_NAMES.match, names)):
            return _ASIDE
        if tag == "article":
            return _PLAIN
        heads = not (self.count["article"] or self.count["main"]) and (tag == "header" or any(map(HEADER_NAMES.match, names)))
        return _SIDE if heads or tag == "form" or any(map(SIDE_NAMES.match, names)) else _PLAIN

    def _end(self, tags: set[str], stops: set[str] | frozenset[str]) -> None:
        """Ends the innermost open element of ``tags``, and all in it, unless one of ``stops`` lies between."""
        if not any(self.count[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                if any(name in BLOCKS for name, _ in self.open[at:]):
                    self._end_line()
                for name, _ in self.open[at:]:
                    self.count[name] -= 1
                    self.hidden -= name in HIDDEN_TAGS
                del self.open[at:]
                return
            if tag in stops:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end({"p", "title"}, BLOCKS - {"p"})
            if tag in IMPLIED_ENDS:
                ended, stops = IMPLIED_ENDS[tag]
                self._end(ended, stops | {"article", "main"})
            self._end_line()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        kind, node = self._kind(tag, attributes), self.open[-1][1]
        if kind or tag in BLOCKS:
            if kind:
                self._end_line()
            self.tag.append(tag)
            self.parent.append(node)
            self.kind.append(kind)
            node = len(self.tag) - 1
        self.open.append((tag, node))
        self.count[tag] += 1
        self.hidden += kind == _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open[-1][1] != (self.open[-2][1] if len(self.open) > 1 else 0):
            self._end_line()
        self._end({tag}, frozenset(("article", "main")) if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_line()

    def above(self, marks: list[int]) -> list[int]:
        """For every element the sum of ``marks`` over itself and all in it."""
        total = list(marks)
        for node in range(len(total) - 1, 0, -1):
            total[self.parent[node]] += total[node]
        return total

    def below(self, marks: list[int]) -> list[int]:
        """For every element the outermost element around it, or itself, that is marked; 0 if none is."""
        found = [0] * len(marks)
        for node in range(1, len(marks)):
            found[node] = found[self.parent[node]] or (node if marks[node] else 0)
        return found


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    """Gaussian average of each value and its neighbours; the ends repeat."""
    reach = max(1, round(3 * width))
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * width**2))
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def content_lines(ratios: np.ndarray) -> list[bool]:
    """Whether each line is in a cluster of lines whose smoothed ratios reach the threshold.

    Smoothing draws in the neighbours of long lines, so clusters start and end with a line
    that reaches the threshold by itself.
    """
    smooth = smoothed(ratios)
    limit = min(THRESHOLD * smooth.std(), smooth.max())
    marked = np.zeros(len(ratios), bool)
    ends = np.flatnonzero(np.diff(np.concatenate(([False], smooth >= limit, [False]))))
    for start, end in zip(ends[::2], ends[1::2]):
        strong = start + np.flatnonzero(ratios[start:end] >= limit)
        if len(strong):
            marked[strong[0] : strong[-1] + 1] = True
    return marked.tolist()


def _left_out(page: _Page, size: list[int]) -> list[int]:
    """For every element the outermost one around it that lies beside the content; 0 if none does.

    ``size`` is the marked text of each element.  An element that only looks like a side part
    is none if it holds an article, or, on pages without articles, a form with most of the text.
    """
    aside = page.below([kind >= _ASIDE for kind in page.kind])
    articles = page.above([tag in ("article", "main") and not out for tag, out in zip(page.tag, aside)])
    encloses = lambda i: articles[i] or not articles[0] and page.tag[i] == "form" and 2 * size[i] > size[0]
    return page.below([kind >= _ASIDE or kind == _SIDE and not encloses(i) for i, kind in enumerate(page.kind)])


def _by_element(page: _Page, lines: list[tuple[int, str, int, int]], marked: list[bool]) -> list[int]:
    size = [0] * len(page.tag)
    for (node, text, *_), good in zip(lines, marked):
        size[node] += len(text) if good else 0
    return page.above(size)


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty for null, empty and unreadable pages."""
    source = _SECTIONS.sub(" ", html or "")
    cut = source.rfind("<")
    if cut >= 0 and re.match(r"</?[A-Za-z!?]", source[cut : cut + 3]) and ">" not in source[cut:]:
        source = source[:cut]  # a page may end inside a tag
    page = _Page()
    page.feed(source)
    page.close()
    if not page.lines:
        return ""
    marked = content_lines(np.array([len(text) / max(tags, 1) for _, text, tags, _ in page.lines]))
    out = _left_out(page, _by_element(page, page.lines, marked))
    kept = [(line, good) for line, good in zip(page.lines, marked) if not out[line[0]]]
    if not kept:
        return ""
    lines, marked = map(list, zip(*kept))
    if not any(marked):
        marked = [True] * len(lines)
    size = _by_element(page, lines, marked)

    article = page.below([tag == "article" for tag in page.tag])
    sizes = {node: size[node] for node in set(article) if node}
    if 2 * sum(sizes.values()) >= size[0]:
        inside = [3 * sizes.get(article[line[0]], -1) >= max(sizes.values()) for line in lines]
    else:
        block = 0
        for node, tag in enumerate(page.tag):
            if page.parent[node] == block and size[node] == size[0] and tag in CONTAINERS:
                block = node
        within = page.below([node == block for node in range(len(page.tag))])
        inside = [not block or within[line[0]] == block for line in lines]
        at = 0
        for menu, run in groupby(not good and line[3] >= len(line[1].replace(" ", "")) for line, good in zip(lines, marked)):
            length = len(list(run))
            if menu and length >= MENU_LINES:
                inside[at : at + length] = [False] * length
            at += length
    titles = [i for i, line in enumerate(lines) if page.tag[line[0]] == "h1"]
    first = inside.index(True)
    if titles and titles[0] < first and not any(inside[i] for i in titles):
        inside[max(i for i in titles if i < first)] = True  # a headline may stand before its block
    return " ".join(line[1] for line, good in zip(lines, inside) if good)


def extract(html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return column(html)
