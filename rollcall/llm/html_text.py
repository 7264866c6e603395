"""Extract the visible text from HTML pages, preserving its layout.

Block elements start new lines and blank lines separate paragraphs. List items get bullets or
numbers and a hanging indent, table cells are aligned in columns, and preformatted text keeps its
whitespace. Scripts, templates, closed dialogs and content hidden by attributes or inline styles
are omitted. Style sheets are not applied, and boilerplate is not removed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollcall.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
)
from rollcall.llm.tasks import map_texts

# Cap padding so that no page can produce excessive whitespace. These limits never truncate text.
_MAX_COLUMN_WIDTH = 60
_MAX_GAP_WIDTH = 400
_MAX_CELL_SPAN = 32
_MAX_INDENT = 40
_MAX_TABLE_DEPTH = 8

_COLUMN_GAP = "  "
_PREFORMATTED_TAGS = {"listing", "plaintext", "pre", "textarea", "xmp"}
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | {"caption", "optgroup", "option", "textarea", "tr"}
)
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# An element's layout generator yields those of its children. The caller runs them on an explicit
# stack, so deep nesting needs no recursion.
Layout = Iterator["Layout"]


def extract_text(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return the ``keep`` columns and the visible ``text`` of each row's full ``html``.

    Null and empty pages produce empty text. Malformed markup is repaired and never raises, invalid
    UTF-8 bytes become U+FFFD, and duplicate rows are preserved. No shuffle is required.
    """

    def render_chunk(sources: list[bytes]) -> list[list[str]]:
        return [
            [render_text(source.decode("utf-8-sig", "replace")) for source in sources]
        ]

    return map_texts(pages, keep, "html", render_chunk, "text STRING")


def render_text(html: str) -> str:
    """Return the visible text of a single HTML page."""
    body = parse(html.replace("\r\n", "\n").replace("\0", ""))
    flow = _TextFlow()
    stack = [_layout_children(body, flow, _LayoutContext())]
    while stack:
        if (child_layout := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_layout)
    return "\n".join(flow.lines())


class _LayoutContext(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    tables: int = 0
    numbering: _ListNumbering | None = None


class _ListNumbering:
    """Generates the bullet or number markers for the items of one list."""

    def __init__(self, element: Element):
        self.ordered = element.tag == "ol"
        self.step = -1 if "reversed" in element.attributes else 1
        default_start = (
            len(_get_displayed_children(element, {"li"})) if self.step < 0 else 1
        )
        self.upcoming = _get_int_attribute(element, "start", default_start)

    def marker(self, item: Element) -> str:
        if not self.ordered:
            return "* "
        number = _get_int_attribute(item, "value", self.upcoming)
        self.upcoming = number + self.step
        return f"{number}. "


class _TextFlow:
    """Output line buffer. Line breaks, spaces and markers are deferred until text is written."""

    def __init__(self) -> None:
        self.indent, self.lead = 0, ""
        self._lines: list[list[str]] = []
        self._breaks, self._space = 1, False

    def lines(self) -> list[str]:
        return ["".join(line).rstrip(" ").replace("\xa0", " ") for line in self._lines]

    def set_apart(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for line_idx, line in enumerate(text.split("\n")):
            self._breaks += line_idx > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks:
            if self._lines:
                self._lines += [[]] * (self._breaks - 1)
            self._lines.append([self.lead.ljust(self.indent)])
            self.lead = ""
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False


def _layout_children(
    element: Element, flow: _TextFlow, context: _LayoutContext
) -> Layout:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = _get_displayed_children(element, {"summary"})[:1]
    for child in children:
        if isinstance(child, str):
            if context.visible:
                (flow.verbatim if context.preformatted else flow.words)(child)
        elif child.is_displayed():
            yield _layout_element(child, flow, _derive_context(child, context))


def _derive_context(element: Element, context: _LayoutContext) -> _LayoutContext:
    if element.tag in _PREFORMATTED_TAGS:
        context = context._replace(preformatted=True)
    if white_space := element.style.get("white-space"):
        context = context._replace(
            preformatted=white_space.startswith(("pre", "break"))
        )
    if (visibility := element.style.get("visibility")) in (
        "visible",
        "hidden",
        "collapse",
    ):
        context = context._replace(visible=visibility == "visible")
    return context


def _layout_element(
    element: Element, flow: _TextFlow, context: _LayoutContext
) -> Layout:
    tag = element.tag
    parent_indent = flow.indent
    n_breaks = _count_line_breaks(element, context)
    flow.set_apart(n_breaks)
    if tag == "br":
        flow.line_break()
    elif tag in LIST_TAGS:
        context = context._replace(numbering=_ListNumbering(element))
    elif tag == "li" and n_breaks:
        marker = context.numbering.marker(element) if context.numbering else "* "
        flow.lead = (
            flow.lead.ljust(parent_indent)[: min(parent_indent, _MAX_INDENT)] + marker
        )
        flow.indent = len(flow.lead)
    elif tag in ("blockquote", "dd") and parent_indent < _MAX_INDENT:
        flow.indent += 2
    if tag == "table" and context.tables < _MAX_TABLE_DEPTH:
        yield from _layout_table(
            element, flow, context._replace(tables=context.tables + 1)
        )
    else:
        yield from _layout_children(element, flow, context)
    flow.indent, flow.lead = parent_indent, flow.lead[:parent_indent]
    flow.set_apart(n_breaks)


def _count_line_breaks(element: Element, context: _LayoutContext) -> int:
    """Return 0 for an inline element, 1 for a block, or 2 for a block surrounded by blank lines."""
    tag = element.tag
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if tag in _PARAGRAPH_TAGS or tag in LIST_TAGS and not context.numbering:
        return 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _layout_table(table: Element, flow: _TextFlow, context: _LayoutContext) -> Layout:
    for caption in _get_displayed_children(table, {"caption"}):
        yield _layout_element(caption, flow, _derive_context(caption, context))
    rows: list[list[_Cell]] = []
    for group_tag in ("thead", "tbody", "tfoot"):
        for group in _get_displayed_children(table, {group_tag}):
            yield _layout_row_group(group, rows, _derive_context(group, context))
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    for row in rows:
        for cell_texts in zip_longest(*(cell.lines for cell in row)):
            flow.verbatim(_align_row(row, cell_texts, offsets))
            flow.set_apart(1)


def _layout_row_group(
    group: Element, rows: list[list[_Cell]], context: _LayoutContext
) -> Layout:
    """Lay out each cell separately and add it to ``rows``, skipping columns under a rowspan."""
    rowspan_ends: dict[int, int] = {}
    for row_idx, row in enumerate(_get_displayed_children(group, {"tr"})):
        rows.append([])
        column = 0
        for cell in _get_displayed_children(row, CELL_TAGS):
            while rowspan_ends.get(column, 0) > row_idx:
                column += 1
            cell_flow = _TextFlow()
            yield _layout_children(
                cell, cell_flow, _derive_context(cell, _derive_context(row, context))
            )
            colspan = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            rows[-1].append(_Cell(column, colspan, cell_flow.lines()))
            end_row = row_idx + (
                _get_int_attribute(cell, "rowspan", 1) or len(group.children)
            )
            rowspan_ends |= dict.fromkeys(
                range(column, min(column + colspan, _MAX_CELL_SPAN)), end_row
            )
            column += colspan


def _compute_column_offsets(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset. A spanning cell widens its last column if needed."""
    offsets = [0] * (max((cell.column + cell.span for cell in cells), default=0) + 1)
    prev_end = 0
    for cell in sorted(cells, key=lambda cell: cell.column + cell.span):
        end = cell.column + cell.span
        offsets[prev_end + 1 : end + 1] = [offsets[prev_end]] * (end - prev_end)
        if width := min(
            max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH
        ):
            offsets[end] = max(
                offsets[end], offsets[cell.column] + width + len(_COLUMN_GAP)
            )
        prev_end = end
    return offsets


def _align_row(
    row: list[_Cell], cell_texts: Sequence[str | None], offsets: list[int]
) -> str:
    line, cursor = [], 0
    for cell, cell_text in zip(row, cell_texts):
        if cell_text:
            padding = max(
                offsets[cell.column] - cursor, len(_COLUMN_GAP) if line else 0
            )
            line.append(" " * min(padding, _MAX_GAP_WIDTH) + cell_text)
            cursor += padding + _display_width(cell_text)
    return "".join(line)


def _display_width(text: str) -> int:
    """Return the terminal width: wide East Asian characters count as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _get_displayed_children(
    parent: Element, tags: set[str] | frozenset[str]
) -> list[Element]:
    elements = (child for child in parent.children if not isinstance(child, str))
    return [
        element
        for element in elements
        if element.tag in tags and element.is_displayed()
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    int_match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(int_match[1]) if int_match else default
