"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one per block element. Text in menus, headers, footers, sidebars,
forms, notices, adverts and reader comments is left out. Text lengths are then summed over windows of
lines that slide down the page. Where the sums surge, text begins, and where they dive, it ends; the
stretch with most text in between holds the main text. If it lies in article or main elements, these
are returned. Otherwise the main text reaches from the first to the last line that is no item of a
menu, and nothing in between is dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 40
"""A window of lines with less text outside of links than this holds no running text."""
LEAST_SHARE = 0.2
"""Lists of links at either end of a page are menus if they have less than this share of the other text."""

_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
_FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>")
_NAMED = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAMES = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu"
    r"|nav|navigation|navbar|breadcrumbs?|footer|comments?|replies|disqus|related|share|sharing|social)"
)
_FURNITURE_NAME = re.compile(
    rf"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile)[_-]+)*{_NAMES}(?:[_-]+(?:{_NAMES}"
    r"|links?|list|bar|box|buttons?|icons?|section|area|form|widget|posts?|articles?|stories|slot|unit|left|right|top"
    r"|bottom|\d+))*",
    re.I,
)
"""Whole names only: ``share-buttons`` is furniture, ``has-sidebar`` and ``related-work`` are not."""
_COMMENTS = re.compile("comment|replies|disqus", re.I)

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CELLS = {"table", "caption", "td", "th"}
_ENDS_PARAGRAPH = _HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "summary", "table", "ul",
}
_ROWS = {"thead", "tbody", "tfoot"}
_BLOCKS = _ENDS_PARAGRAPH | _CELLS | _ROWS | {
    "tr", "html", "head", "body", "link", "meta", "base", "button", "object", "video", "audio", "canvas", "frameset", "legend",
    "optgroup", "option", "colgroup", "col", "input",
}
"""Elements whose tags end a line. All others, unknown ones too, stand within a line."""
_ENDS_BEFORE = {
    "li": ({"li"}, {"ul", "ol", "menu"} | _CELLS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | _CELLS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_ROWS, (_ROWS, {"table"})),
}
"""Start tags that end an open element of the first names, unless one of the second lies between."""


@dataclass
class _Block:
    """A block marked as page furniture (the first one stands for the page itself)."""

    parent: int
    may_wrap: bool
    """Forms and blocks with a furniture name may still be wrapped around the article."""
    has_main: bool = False
    has_title: bool = False


@dataclass
class _Line:
    text: str
    in_article: bool
    block: int
    is_link: bool
    """An item of a list with no text outside of links."""


class _Page:
    """The lines of a page, one for each block element, and its blocks of furniture."""

    def __init__(self, page: str):
        self.lines: list[_Line] = []
        self.blocks = [_Block(0, False)]
        self._parts: list[str] = []
        self._open: list[tuple[str, int, bool]] = []
        self._names: Counter[str] = Counter()
        self._in_link = self._has_plain = False
        self._read(page)
        self._end_line()

    def _place(self) -> tuple[int, bool]:
        """(innermost furniture block, inside an article) at this point."""
        return self._open[-1][1:] if self._open else (0, False)

    def _end_line(self) -> None:
        if self._parts:
            block, in_article = self._place()
            text = " ".join(html.unescape("".join(self._parts)).split())
            self.lines.append(_Line(text, in_article, block, self._names["li"] > 0 and not self._has_plain))
            self._parts = []
        self._in_link = self._has_plain = False

    def _end(self, names: set[str], within: set[str]) -> None:
        """End the innermost open element of ``names``, unless one of ``within`` lies between."""
        if not any(self._names[n] for n in names):
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in names:
                self._names.subtract(name for name, _, _ in self._open[i:])
                del self._open[i:]
                return
            if self._open[i][0] in within:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name in _ENDS_PARAGRAPH:
            self._end({"p"}, _CELLS)
        if name in _ENDS_BEFORE:
            self._end(*_ENDS_BEFORE[name])
        block, in_article = self._place()
        if name == "main":
            self.blocks[block].has_main = True
        elif name in ("article", "h1"):
            self.blocks[block].has_title = True
        if name in _VOID:
            return
        named = ""
        if attributes and name not in _HEADINGS and name not in ("html", "body", "main"):
            for kind, *values in _NAMED.findall(attributes):
                value = "".join(values).strip()
                tokens = [value] if kind.lower() == "aria-label" else value.split()
                named = named or next((t for t in tokens if _FURNITURE_NAME.fullmatch(t)), "")
        # The header of an article holds its title.
        marked = name in _FURNITURE and not (name == "header" and in_article)
        if named or marked:
            may_wrap = name == "form" or not marked and not _COMMENTS.search(named)
            self.blocks.append(_Block(block, may_wrap, has_title=name == "article"))
            block = len(self.blocks) - 1
        self._open.append((name, block, in_article or name in ("article", "main")))
        self._names[name] += 1

    def _read(self, page: str) -> None:
        at, size = 0, len(page)
        while at < size:
            tag_at = page.find("<", at)
            if tag_at < 0:
                tag_at = size
            if tag_at > at:
                self._parts.append(page[at:tag_at])
                self._has_plain |= not self._in_link and not page[at:tag_at].isspace()
            if tag_at == size:
                break
            if page.startswith("<!--", tag_at):
                end = page.find("-->", tag_at + 4)
                at = size if end < 0 else end + 3
                continue
            if page[tag_at + 1 : tag_at + 2] in ("!", "?"):
                end = page.find(">", tag_at)
                at = size if end < 0 else end + 1
                continue
            tag = _TAG.match(page, tag_at)
            if not tag:
                self._parts.append("<")
                at = tag_at + 1
                continue
            at = tag.end()
            closing, name = bool(tag[1]), tag[2].lower()
            if name in _RAW and not closing:
                end = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
                continue
            if name not in _BLOCKS:
                if name == "br":
                    self._parts.append(" ")
                elif name == "a":
                    self._in_link = not closing
                continue
            self._end_line()
            if closing:
                self._end({name}, set() if name in _CELLS | _ROWS | {"tr"} else _CELLS)
            else:
                self._start(name, tag[3])

    def shown(self) -> list[_Line]:
        """Lines outside page furniture. A block that holds the article is none, whatever its name:
        one with a main element, or, if no article stands outside of furniture, one with a title or
        an article and more text than all that is shown without it."""
        blocks, own = self.blocks, [0] * len(self.blocks)
        for line in self.lines:
            own[line.block] += len(line.text)
        held = list(own)
        for i in range(len(blocks) - 1, 0, -1):
            above = blocks[blocks[i].parent]
            above.has_main |= blocks[i].has_main
            above.has_title |= blocks[i].has_title
            if blocks[i].has_main or blocks[i].may_wrap and blocks[i].has_title:
                held[blocks[i].parent] += held[i]
        has_article = any(line.in_article and line.text and not line.block for line in self.lines)
        visible, shown = own[0], [True]
        for i, block in enumerate(blocks[1:], 1):
            wraps = block.may_wrap and block.has_title and not has_article and held[i] > visible
            shown.append(shown[block.parent] and (block.has_main or wraps))
        return [line for line in self.lines if shown[line.block]]


def _without_menus(lines: list[_Line]) -> list[_Line]:
    """Without the lists of links that a page begins or ends with. A list at the end stays if the
    line before it is no full sentence, as it then introduces the list."""
    texts = [i for i, line in enumerate(lines) if not line.is_link]
    if not texts:
        return lines
    begin, end = texts[0], texts[-1] + 1
    size = lambda part: sum(len(line.text) for line in part)
    least = LEAST_SHARE * size(lines[begin:end])
    if size(lines[:begin]) >= least:
        begin = 0
    if size(lines[end:]) >= least or lines[end - 1].text[-1] not in ".!?\u2026":
        end = len(lines)
    return lines[begin:end]


def _in_articles(lines: list[_Line]) -> bool:
    """Whether most of the largest stretch of text, from a surge of the sliding sums to their next dive,
    stands in articles. Without any stretch, whether any text does."""
    sizes = [0 if line.is_link else len(line.text) for line in lines]
    reach = WINDOW_LINES // 2
    best, total, inside = (0, any(line.in_article for line in lines)), 0, 0
    for i, (line, size) in enumerate(zip(lines, sizes)):
        if sum(sizes[max(i - reach, 0) : i + reach + 1]) < SURGE_CHARS:
            total = inside = 0
            continue
        total += size
        inside += size if line.in_article else 0
        if total > best[0]:
            best = total, 2 * inside >= total
    return best[1]


def extract(page: str | None) -> str:
    """The main text of one page, a line per block; empty for null, empty or textless pages."""
    if not page:
        return ""
    lines = [line for line in _Page(page).shown() if line.text]
    chosen = [line for line in lines if line.in_article] if _in_articles(lines) else _without_menus(lines)
    return "\n".join(line.text for line in chosen)


def main_text(page: Column) -> Column:
    """Main text of a column of HTML pages; never null."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return extracted(F.coalesce(page, F.lit("")))
