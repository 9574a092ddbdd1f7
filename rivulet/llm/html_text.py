"""Visible text of web pages, laid out as a reader sees it.

The tree builder closes elements that HTML closes by itself and leaves out
what a browser doesn't show.  A closed element is rendered at once into its
parent, so deeply nested pages need no recursion.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "audio", "video",
          "canvas"}
#: What may stand in a head; anything else ends it, as authors may omit its end tag and that of the body.
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address",
                   "li", "dt", "dd", "form", "fieldset", "figcaption", "details", "summary", "tr", "td", "th", "caption",
                   "thead", "tbody", "tfoot", "center", "legend"}
#: Form controls whose text stands on lines of its own, though they don't end a paragraph.
CONTROLS = {"select", "optgroup", "option", "textarea"}
#: Drawings show only the text of these elements, and nothing of those that are merely defined.
DRAWN = {"text", "foreignobject"}
UNDRAWN = {"defs", "symbol", "desc", "metadata", "clippath", "mask", "pattern", "marker"}
#: Start tags that end a drawing.
UNDRAWABLE = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2",
              "h3", "h4", "h5", "h6", "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre",
              "ruby", "s", "small", "span", "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"}
#: What a start tag ends if it is open: the tags, and those that the search doesn't go beyond.
_CELLS, _ROWS = {"td", "th"}, {"thead", "tbody", "tfoot"}
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
        **{t: (_ROWS | {"tr", "caption"}, {"table"}) for t in _ROWS}, "body": ({"head"}, set()),
        "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"})}
_P_SCOPE = {"td", "th", "table", "caption", "button", "object"}
#: Limits that keep the text in proportion to its page: columns of indent, tables within
#: tables that are laid out (cells of deeper ones stand below each other), and columns that
#: a cell can push its neighbours aside.
MOST_INDENT, MOST_TABLES, MOST_WIDTH = 60, 6, 120


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _number(text: str | None, default: int) -> int:
    text = (text or "").strip()
    return int(text) if text.isdecimal() and len(text) < 10 else default


class _Box:
    """An element on its way: finished lines, and text not yet broken into lines.

    Its indent is known from the start, so that a line is indented once."""

    def __init__(self, tag: str, box: _Box | None = None, attributes: dict | None = None):
        self.tag, self.lines, self.inline, self.lead, self.gap = tag, [], [], False, False
        self.rows: list[list[_Cell]] = []
        self.attributes = attributes or {}
        self.keep = tag in ("pre", "textarea") or box is not None and box.keep
        self.number, self.mark = _number(self.attributes.get("start"), 1), ""
        self.tables = (box.tables if box else 0) + (tag == "table")
        self.laid_out = tag in ("td", "th") and box is not None and box.tag == "tr" and self.tables <= MOST_TABLES
        self.indent = 0 if box is None or self.laid_out else box.indent
        if tag == "li":
            self.mark = f"{box.number}. " if box.tag == "ol" else "- "
            box.number += 1
        more = len(self.mark) or 2 * (tag in ("dd", "blockquote"))
        self.indent = min(self.indent + more, max(MOST_INDENT, len(self.mark)))

    def indented(self, lines: list[str]) -> list[str]:
        return [" " * self.indent + line if line else line for line in lines] if self.indent else lines

    def flush(self) -> None:
        if self.inline:
            text = "".join(self.inline)
            self.inline = []
            lines = text.strip("\n").split("\n") if self.keep else [" ".join(x.split()) for x in text.split("\v")]
            while lines and not lines[-1]:
                lines.pop()
            self.put(self.indented(lines))

    def put(self, lines: list[str], lead: bool = False, gap: bool = False) -> None:
        """Add finished lines; ``lead`` and ``gap`` ask for an empty line before and after."""
        if not lines:
            return
        if not self.lines:
            self.lead = lead
        elif lead or self.gap:
            self.lines.append("")
        self.gap = gap
        if self.lines:
            self.lines.extend(lines)
        else:
            self.lines = lines


def _placed(rows: list[list[_Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells with their first column and the one after their last,
    counting only columns where a cell starts."""
    reaching: list[tuple[int, int, int]] = []
    out = []
    for r, row in enumerate(rows):
        # Cells of earlier rows that reach into this one, by their columns.
        reaching = sorted(span for span in reaching if span[2] > r)
        column, passed, placed = 0, 0, []
        for cell in row:
            while passed < len(reaching) and reaching[passed][0] <= column:
                column = max(column, reaching[passed][1])
                passed += 1
            placed.append((column, column + cell.columns, cell.lines))
            column += cell.columns
        out.append(placed)
        reaching += [(first, end, r + cell.rows) for (first, end, _), cell in zip(placed, row) if cell.rows > 1]
    starts = sorted({first for placed in out for first, _, _ in placed})
    return [[(bisect_left(starts, first), bisect_left(starts, end), lines) for first, end, lines in placed] for placed in out]


def _aligned(rows: list[list[_Cell]]) -> list[str]:
    """The lines of a table whose columns are two spaces apart."""
    placed = _placed(rows)
    widths = [0] * max((end for row in placed for _, end, _ in row), default=0)
    for row in placed:
        for first, end, lines in row[:-1]:
            if end == first + 1:
                widths[first] = max(widths[first], min(max(map(len, lines), default=0), MOST_WIDTH))
    for row in placed:
        for first, end, lines in row[:-1]:
            if end > first + 1:
                lacking = min(max(map(len, lines), default=0), MOST_WIDTH) - sum(widths[first:end]) - 2 * (end - first - 1)
                widths[end - 1] += max(lacking, 0)
    places = [0]
    for width in widths:
        places.append(places[-1] + width + 2)
    out = []
    for row in placed:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for first, _, lines in row:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line else "").ljust(places[first]) + lines[k]
            out.append(line.rstrip())
    return out


class _Page(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Box("#page")
        #: Open elements: tag, box, whether it takes no part in the page, and whether its text is invisible.
        self.stack: list[tuple[str, _Box | None, bool, bool]] = [("#page", self.root, False, False)]
        self.boxes, self.open, self.hidden = [self.root], Counter(), 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head") and self.stack[-1][0] not in ("#page", "html"):
            return
        if self.stack[-1][0] == "head" and tag not in HEAD:
            self.close_to(len(self.stack) - 1)
        if self.open["svg"] and tag in UNDRAWABLE:
            self.end_first({"svg"}, {"foreignobject", "desc", "title"})
        if tag in ENDS:
            self.end_first(*ENDS[tag])
        if tag in BLOCKS and self.open["p"]:
            self.end_first({"p"}, _P_SCOPE)
        if tag in VOID:
            if not self.hidden:
                if tag == "br":
                    self.boxes[-1].inline.append("\n" if self.boxes[-1].keep else "\v")
                elif tag == "hr":
                    self.boxes[-1].flush()
                    self.boxes[-1].gap = True
            return
        attributes = dict(attrs)
        style = (attributes.get("style") or "").replace(" ", "").lower()
        unseen = tag in UNSEEN or "hidden" in attributes or "display:none" in style \
            or tag == "dialog" and "open" not in attributes or tag in UNDRAWN and self.open["svg"] > 0
        # Unlike the above, an invisible element can hold visible ones.
        veiled = "visibility:hidden" in style or "visibility:collapse" in style \
            or self.stack[-1][3] and "visibility:visible" not in style
        box = None
        if (tag in BLOCKS or tag in CONTROLS or tag in DRAWN and self.open["svg"]) and not self.hidden and not unseen:
            self.boxes[-1].flush()
            box = _Box(tag, self.boxes[-1], attributes)
            self.boxes.append(box)
            if tag in ("option", "optgroup") and attributes.get("label"):
                box.inline.append(attributes["label"])
                # An option's label stands in place of its text.
                unseen = tag == "option"
        self.stack.append((tag, box, unseen, veiled))
        self.open[tag] += 1
        self.hidden += unseen

    def end_first(self, tags: set[str], scope: set[str]) -> None:
        """End the outermost open element of ``tags`` within ``scope``."""
        if not any(self.open[t] for t in tags):
            return
        found = None
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in scope:
                break
            if self.stack[i][0] in tags:
                found = i
        if found:
            self.close_to(found)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                return self.close_to(i)
            if self.stack[i][0] in ("td", "th", "caption") and tag not in ("table", "tr", "thead", "tbody", "tfoot", "body", "html"):
                return None
        return None

    def close_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, box, unseen, _ = self.stack.pop()
            self.open[tag] -= 1
            self.hidden -= unseen
            if box is not None:
                self.boxes.pop()
                box.flush()
                self.join(self.boxes[-1], box)

    def join(self, parent: _Box, box: _Box) -> None:
        lines = box.lines
        if box.tag in ("td", "th"):
            if not box.laid_out:
                return parent.put(lines)
            if not parent.rows:
                parent.rows.append([])
            columns, rows = (max(_number(box.attributes.get(a), 1), 1) for a in ("colspan", "rowspan"))
            return parent.rows[0].append(_Cell(lines, min(columns, 1000), min(rows, 65534)))
        if box.rows:
            if box.tag != "table" and parent.tag in ("table", *_ROWS):
                parent.rows += box.rows
                return parent.put(lines)
            lines = lines + box.indented(_aligned(box.rows))
        if box.mark and lines and lines[0]:
            # The room before the first line holds nothing but marks of inner lists.
            at = box.indent - len(box.mark)
            lines[0] = lines[0][:at] + box.mark + lines[0][box.indent:]
        if box.tag in ("ul", "ol") and parent.tag == "li":
            return parent.put(lines)
        spaced = box.tag in SPACED
        return parent.put(lines, spaced or box.lead, spaced or box.gap)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem == "textarea":
            data = unescape(data)
        if self.stack[-1][0] == "head" and data.strip(" \t\n\f\r"):
            self.close_to(len(self.stack) - 1)
        if not self.hidden and not self.stack[-1][3] and (not self.open["svg"] or any(self.open[t] for t in DRAWN)):
            self.boxes[-1].inline.append(data)

    def whole(self, end: int) -> int:
        """What the page's end leaves open takes the rest of the page, as in browsers."""
        return end if end >= 0 or self.cdata_elem else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        """A tag whose quotes stay open ends at the next ``>``, so that the text after it is kept."""
        end = super().parse_starttag(i)
        return end if end >= 0 else self.whole(self.rawdata.find(">", i) + 1 or -1)

    def parse_endtag(self, i: int) -> int:
        return self.whole(super().parse_endtag(i))

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self.whole(super().parse_comment(i, report))

    def parse_html_declaration(self, i: int) -> int:
        return self.whole(super().parse_html_declaration(i))

    def parse_pi(self, i: int) -> int:
        return self.whole(super().parse_pi(i))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over ``<![...>`` as a comment; in drawings, CDATA is text."""
        text = self.open["svg"] and self.rawdata.startswith("<![CDATA[", i)
        first, close = (i + 9, "]]>") if text else (i + 3, ">")
        end = self.rawdata.find(close, first)
        if text:
            self.handle_data(self.rawdata[first:end if end >= 0 else None])
        return end + len(close) if end >= 0 else len(self.rawdata)

    def close(self) -> None:
        super().close()
        if self.cdata_elem == "textarea":
            self.handle_data(self.rawdata)


def visible_text(html: str | None) -> str:
    """The text that a reader of ``html`` sees; nothing for null."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.close_to(1)
    page.root.flush()
    return "\n".join(page.root.lines)


def with_visible_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html) with ``text`` in place of ``html``.

    Blocks stand on lines of their own, paragraphs, headings, lists and tables
    after an empty line; list items have marks, table cells are aligned.
    """
    rest = [c for c in pages.columns if c not in ("html", "text")]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = pa.array([visible_text(x) for x in part.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*rest, "text"])

    schema = pages.select(*rest, F.col("html").cast("string").alias("text")).schema
    return pages.select(*rest, F.col("html").cast("string")).mapInArrow(render, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return with_visible_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
