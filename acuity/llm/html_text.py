"""Visible text of web pages, laid out roughly as a browser shows it.

Tags are read in one pass that keeps the stack of open elements, closes those
that a new tag implies closed (a row ends the cell before it) and skips what is
not displayed. Text flows into blocks; list items get their marker, and the
cells of a table line up in columns, spanning ones included. The work grows in
proportion to the page, whatever its markup. Very wide or deeply nested layouts
lose some of their alignment for that, never text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.sources.tables import read_table

# A quote opens a value only after "="; elsewhere it is part of a name.
_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
# A tag without an end matches up to the end of the page, so that no later search reads it again.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
                     rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+)*+)(>|\Z)", re.S)
_ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+({_VALUE}))?+")
_NUMBER = re.compile(r"\s*([-+]?\d{1,9})")

ALIGNED = 200  # characters of a line within which table columns line up; further cells follow two blanks
SPANNED = 100  # columns in which a cell can reach into the rows below
DEEPEST = 20  # levels of tables laid out in columns, and of lists set further in

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
NOT_SHOWN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes",
             "datalist", "audio", "video", "canvas", "object", "svg"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "table", "dl", "ul", "ol"}
BLOCKS = APART | {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt",
                  "fieldset", "figcaption", "footer", "form", "header", "hr", "html", "legend", "li", "main",
                  "nav", "option", "search", "section", "summary", "caption"}
# A new element closes an open one of the named kinds, up to the element that bounds the search.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})),
    "body": ({"head"}, {"html"}),
}
_P_SCOPE = {"td", "th", "table", "button", "caption", "object"}


def _attributes(tag: str) -> dict[str, str]:
    """Names, lower-cased, and values of a tag's attributes; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(tag):
        if value[:1] in ("'", '"') and value[-1] == value[0] and len(value) > 1:
            value = value[1:-1]
        found.setdefault(name.lower(), unescape(value))
    return found


def _number(attributes: dict[str, str], name: str, otherwise: int) -> int:
    found = _NUMBER.match(attributes.get(name, ""))
    return int(found[1]) if found else otherwise


def _style(attributes: dict[str, str]) -> dict[str, str]:
    """The element's own ``display`` and ``visibility``, if set."""
    style: dict[str, tuple[bool, str]] = {}
    for rule in attributes.get("style", "").lower().split(";"):
        name, _, value = rule.partition(":")
        value, mark, _ = value.partition("!")
        name, new = name.strip(), (bool(mark), value.strip())
        if new[0] >= style.get(name, new)[0]:  # the last one counts, unless one before is important
            style[name] = new
    own = {name: style[name][1] for name in ("display", "visibility") if name in style}
    if "hidden" in attributes:
        own.setdefault("display", "none")
    return own


class _Flow:
    """Text with pending line breaks, collapsed as a browser does."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.marked = False  # the line holds a list marker whose text is still to come

    def feed(self, text: str, keep: bool = False) -> None:
        if keep:
            body = text
        else:
            words = text.split()
            if not words:
                self.space = self.space or bool(text)
                return
            body = " ".join(words)
            self.space = self.space or text[0].isspace()
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " if self.space else "")
        self.breaks, self.space, self.marked = 0, not keep and text[-1].isspace(), False
        self.parts.append(body)

    def block(self, lines: int) -> None:
        if not self.marked:  # a block that opens a list item starts beside the marker
            self.breaks, self.space = max(self.breaks, lines), False

    def text(self) -> str:
        return "".join(self.parts)


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of (text, columns, rows) cells, with the columns lined up; a cell's own lines stay in its column."""
    placed: list[tuple[int, int, int, list[str]]] = []
    free = [0] * SPANNED  # the first row in which no cell from above fills the column
    for r, row in enumerate(rows):
        column = 0
        for text, across, down in row:
            while column < SPANNED and free[column] > r:
                column += 1
            for c in range(column, min(column + across, SPANNED)):
                free[c] = r + down
            placed.append((r, column, column + across, text.split("\n")))
            column += across
    # A column starts two blanks after the longest line of the cells that end before it.
    start: dict[int, int] = {}
    ended, edge = iter(sorted((end, column, max(map(len, lines))) for _, column, end, lines in placed)), 0
    cell = next(ended, None)
    for column in sorted({c for _, c, _, _ in placed}):
        while cell and cell[0] <= column:
            edge = max(edge, start[cell[1]] + cell[2] + 2)
            cell = next(ended, None)
        start[column] = min(edge, ALIGNED)
    out: list[list[str]] = []
    length: list[int] = []
    first, current = 0, -1
    for r, column, _, lines in placed:
        if r != current:
            first, current = len(out), r
        for k, line in enumerate(lines, first):
            if k == len(out):
                out.append([])
                length.append(0)
            gap = max(start[column] - length[k], 2 if length[k] else 0)
            out[k] += " " * gap, line
            length[k] += gap + len(line)
    return "\n".join("".join(parts).rstrip() for parts in out)


class _Page:
    """The open elements of a page and the text shown so far."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements
        self.visible = [True]  # for the page and every open element; a child can be visible in a hidden one
        self.flows = [_Flow()]
        self.spans: list[tuple[int, int]] = []  # columns and rows of the open cells
        self.tables: list[list[list[tuple[str, int, int]]] | None] = []  # None: not laid out in columns
        self.lists: list[int | None] = []  # the next number, None for bullets
        self.hidden_from: int | None = None
        self.pre = 0

    def text(self, text: str) -> None:
        if self.hidden_from is None and self.visible[-1] and text:
            self.flows[-1].feed(unescape(text), self.pre > 0)

    def _close_one(self) -> None:
        tag = self.open.pop()
        self.places[tag].pop()
        self.visible.pop()
        if self.hidden_from is not None:
            if len(self.open) == self.hidden_from:
                self.hidden_from = None
            return
        if tag in ("td", "th") and self.tables and self.tables[-1] is not None:
            cell = (self.flows.pop().text(), *self.spans.pop())
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
        elif tag == "table":
            rows = self.tables.pop()
            self.flows[-1].block(2)
            if rows and any(rows):
                self.flows[-1].feed(_table(rows), keep=True)
            self.flows[-1].block(2)
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "li":
            self.flows[-1].marked = False
        elif tag == "pre":
            self.pre -= 1
        if tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.lists
            self.flows[-1].block(2 if tag in APART and not nested else 1)

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost of ``tags`` and all inside it, if no bound is in between."""
        place = self._innermost(tags)
        if place >= 0 and place >= self._innermost(bounds):
            while len(self.open) > place:
                self._close_one()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, _P_SCOPE)
        style = _style(attributes)
        visible = self.visible[-1]
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            visible = style["visibility"] == "visible"
        if self.hidden_from is None:
            if tag == "br":
                self.flows[-1].breaks += 1
            elif tag in NOT_SHOWN or style.get("display") == "none":
                if tag not in VOID:
                    self.hidden_from = len(self.open)
            else:
                self._show(tag, attributes, visible)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(tag)
            self.visible.append(visible)

    def _show(self, tag: str, attributes: dict[str, str], visible: bool) -> None:
        flow = self.flows[-1]
        if tag == "li":
            flow.marked = False
        if tag in BLOCKS:
            flow.block(2 if tag in APART and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag == "table":
            self.tables.append([] if len(self.tables) < DEEPEST else None)
        elif tag in ("tr", "td", "th") and self.tables and self.tables[-1] is None:
            flow.block(1)
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(_Flow())
            # No rows means all rows below.
            self.spans.append((min(max(_number(attributes, "colspan", 1), 1), 1000),
                               max(_number(attributes, "rowspan", 1), 0) or 65534))
        elif tag in ("ul", "ol"):
            self.lists.append(None if tag == "ul" else _number(attributes, "start", 1))
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                number = _number(attributes, "value", number)
                self.lists[-1] = number + 1
            if visible:
                indent = "  " * min(len(self.lists) - 1, DEEPEST)
                flow.feed(f"{indent}- " if number is None else f"{indent}{number}. ", keep=True)
                flow.marked = True
        elif tag == "pre":
            self.pre += 1

    def end(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag not in ("table", "body", "html") else set())


def visible_text(html: str | None) -> str:
    """The text a reader of the page sees; empty for NULL or a page without any.

    A tag that the page ends in is shown as it is written.
    """
    page, at, html = _Page(), 0, html or ""
    while m := _MARKUP.search(html, at):
        if m[2] and not m[4]:
            break
        page.text(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            page.end(tag)
            continue
        page.start(tag, _attributes(m[3]))
        if tag in RAW:
            close = re.compile(rf"</{tag}(?![^\s/>])[^>]*+", re.I).search(html, at)
            page.text(html[at:close.start() if close else len(html)])
            page.end(tag)
            at = close.end() + 1 if close else len(html)
    page.text(html[at:])
    while page.open:
        page._close_one()
    return "\n".join(line.rstrip() for line in page.flows[0].text().split("\n")).strip("\n")


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``; a NULL page has an empty text."""
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]).alias("row")
    inner = pages.select(row, "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = pa.array([visible_text(h.as_py()) for h in part["html"]], pa.string())
                yield pa.record_batch({"row": part["row"], "text": texts})

    kind = inner.schema["row"].dataType.simpleString()
    return inner.mapInArrow(run, f"row {kind}, text string").select("row.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
