"""The visible text of web pages, laid out as a reader sees it.

A tree builder closes the tags that HTML lets authors leave open and keeps out what a browser does not
show. Paragraphs keep a blank line between them, list items their bullet or number, and the cells of a
table stand below each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Never shown.
_HIDDEN = {"head", "script", "style", "noscript", "template", "datalist", "iframe", "object", "svg", "title"}
#: Elements without content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Start on a new line.
_BLOCKS = {"address", "article", "aside", "body", "dd", "details", "div", "dt", "fieldset", "figcaption",
           "footer", "form", "header", "legend", "main", "nav", "option", "section", "summary", "caption"}
#: Have a blank line before and after them.
_SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul"}
#: What a start tag closes, and the elements at which the search for it stops.
_CLOSES = {
    "li": ({"li"}, {"ol", "ul", "td", "th"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: May stand in a head; any other element, and any text, begins the body.
_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style",
         "template", "title"}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
#: Any other < is text.
_TAG = re.compile("<[A-Za-z/!?]")
_WIDEST = 40


class _Flow:
    """Text that fills lines. White space collapses, and of several breaks the largest counts."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.space = False

    def write(self, text: str) -> None:
        words = text.split()
        if words:
            if self.line and (self.space or text[0].isspace()):
                self.line.append(" ")
            if not self.line:
                self.lines += [""] * (self.gap - 1) if self.lines else []
                self.gap = 0
            self.line.append(" ".join(words))
            self.space = text[-1].isspace()
        else:
            self.space |= bool(text)

    def end(self, gap: int = 1) -> None:
        """Ends the line; the next one starts below it, or after a blank line with a gap of 2."""
        if self.line:
            self.lines.append("".join(self.line))
            self.line = []
        self.gap, self.space = max(self.gap, gap), False

    def add(self, lines: list[str]) -> None:
        """Finished lines, as they are."""
        self.end()
        if lines:
            self.lines += [""] * (self.gap - 1) if self.lines else []
            self.lines += lines
            self.gap = 1

    def done(self) -> list[str]:
        self.end()
        return self.lines


class _Preformatted(_Flow):
    """Text that keeps its white space, also inside further elements."""

    def write(self, text: str) -> None:
        if self.gap and text:
            self.line.append("\n")
            self.gap = 0
        self.line.append(text)

    def end(self, gap: int = 1) -> None:
        if "".join(self.line[-1:])[-1:] not in ("", "\n"):
            self.gap = 1

    def add(self, lines: list[str]) -> None:
        self.end()
        self.write("\n".join(lines))
        self.end()

    def done(self) -> list[str]:
        return "".join(self.line).strip("\n").split("\n")


@dataclass
class _Element:
    tag: str
    hidden: bool
    flow: _Flow
    number: int | None = None
    rows: list[list[tuple[list[str], int]]] = field(default_factory=list)  # lines and columns of each cell
    closed: bool = False
    columns: int = 1


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, _Flow())]
        self.places: dict[str, list[int]] = {}  # where the open elements of each tag are

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # a browser takes <![if ...]> for a comment

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD and self.open[-1].tag == "head":
            self._close({"head"}, set())
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        elif tag in _BLOCKS or tag in _SPACED:
            self._close({"p"}, {"table", "td", "th", "li", "button"})
        top = self.open[-1]
        given = dict(attrs)
        hidden = (top.hidden or tag in _HIDDEN or "hidden" in given or (top.closed and tag != "summary")
                  or (tag == "dialog" and "open" not in given)
                  or bool(_INVISIBLE.search(given.get("style") or "")))
        if tag in _VOID:
            if not hidden and tag == "br" and isinstance(top.flow, _Preformatted):
                top.flow.write("\n")
            elif not hidden and tag in ("br", "hr"):
                top.flow.end(2 if tag == "hr" else 1)
            return
        if not hidden:
            self._break(tag, top.flow)
        own = hidden or tag in ("li", "td", "th", "table", "pre", "caption")
        element = _Element(tag, hidden, _Preformatted() if tag == "pre" else _Flow() if own else top.flow,
                           closed=tag == "details" and "open" not in given)
        if tag == "ol":
            start = given.get("start") or ""
            element.number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        elif tag in ("td", "th") and re.fullmatch("[0-9]{1,4}", given.get("colspan") or ""):
            element.columns = min(max(int(given["colspan"] or 1), 1), 1000)
        elif tag == "tr":
            table = self._innermost("table")
            if table is not None and not hidden:
                table.rows.append([])
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements can close themselves

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot")
                    else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\f\r"):
            self._close({"head"}, set())
        top = self.open[-1]
        if not top.hidden and not top.closed:
            top.flow.write(data)

    def _break(self, tag: str, flow: _Flow) -> None:
        if tag in ("ol", "ul") and any(e.tag == "li" for e in self.open[-2:]):
            flow.end()
        elif tag in _SPACED:
            flow.end(2)
        elif tag in _BLOCKS:
            flow.end()

    def _place(self, tags: Iterable[str]) -> int:
        """Where the innermost open element with one of these tags is, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _innermost(self, *tags: str) -> _Element | None:
        place = self._place(tags)
        return self.open[place] if place else None

    def _close(self, tags: set[str], stop: set[str]) -> None:
        """Closes the innermost open element with one of these tags, and all inside it, unless one of ``stop`` is
        further inside."""
        place = self._place(tags)
        if place > self._place(stop):
            while len(self.open) > place:
                self._end_innermost()

    def _end_innermost(self) -> None:
        element = self.open.pop()
        self.places[element.tag].pop()
        self._finish(element)

    def _finish(self, element: _Element) -> None:
        if element.hidden:
            return
        around = self.open[-1].flow
        if element.tag == "pre":
            around.add(element.flow.done())
        elif element.tag == "li":
            lists = self._innermost("ol", "ul")
            mark = "- "
            if lists is not None and lists.number is not None:
                mark = f"{lists.number}. "
                lists.number += 1
            lines = element.flow.done() or [""]
            around.add([(mark + lines[0]).rstrip(), *[" " * len(mark) * bool(x) + x for x in lines[1:]]])
        elif element.tag in ("td", "th", "caption"):
            table = self._innermost("table")
            if table is None or element.tag == "caption":
                around.add(element.flow.done())
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append((element.flow.done(), element.columns))
        elif element.tag == "table":
            around.add([*element.flow.done(), *_aligned(element.rows)])
        self._break(element.tag, around)

    def text(self) -> str:
        while len(self.open) > 1:
            self._end_innermost()
        return "\n".join(self.open[0].flow.done())


def _aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """The rows of a table with their cells in columns. Long cells do not widen a column, nor do cells that
    span several."""
    widths: list[int] = []
    for row in rows:
        at = 0
        for cell, columns in row:
            widths += [0] * (at + columns - len(widths))
            if columns == 1:
                widths[at] = max(widths[at], min(_WIDEST, max(map(len, cell), default=0)))
            at += columns
    lines = []
    for row in rows:
        for k in range(max((len(cell) for cell, _ in row), default=0)):
            cells, at = [], 0
            for cell, columns in row:
                width = sum(widths[at:at + columns]) + 2 * (columns - 1)
                cells.append((cell[k] if k < len(cell) else "").ljust(width))
                at += columns
            lines.append("  ".join(cells).rstrip())
    return lines


def visible_text(html: str | None) -> str | None:
    if html is None:
        return None
    page = _Page()
    unended = _TAG.search(html, html.rfind(">") + 1)
    page.feed(html[:unended.start()] if unended else html)  # a tag that never ends shows nothing
    page.close()
    return page.text()


def rendered(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of the column ``html`` in the column ``text``. Null stays null;
    a page that shows nothing has an empty text; a broken page is read as far as it makes sense."""
    @F.pandas_udf("string")
    def render(column: pd.Series) -> pd.Series:
        return column.map(visible_text, na_action="ignore")

    return pages.withColumn(text, render(html))
