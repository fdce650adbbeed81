"""Visible text extraction from HTML, with text-browser layout: block spacing, list markers and aligned tables."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reelshelf.llm.css import Cascade
from reelshelf.llm.frames import with_computed_columns
from reelshelf.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

_CELL_GAP = 2
_MAX_COLUMN_SPAN, _MAX_ROW_SPAN = 1000, 65534

# Elements that browsers hide, surround with blank lines, or render with whitespace preserved, respectively.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_MARGIN_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "xmp",
}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option"}

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_ZERO_OPACITY_PATTERN = re.compile(r"-.*|[0.]+%?")

# A rendering task yields subtasks that must finish before it resumes. This trampoline avoids recursion on deep pages.
_Task = Iterator["_Task"]


@dataclass(frozen=True)
class LayoutLimits:
    """Padding limits that keep the output size proportional to the input. They never drop or hide content."""

    # Longer lines overflow their column, so one long cell does not pad every row of the table.
    column_width: int = 80
    # Cells that would start beyond this width are appended without alignment.
    table_width: int = 240
    # List items, block quotes and cells nested deeper than this are neither indented nor aligned.
    n_levels: int = 16


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _width(text: str) -> int:
    """Return the display width of ``text`` in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in text
    )


class _LineBuilder:
    """Accumulates output lines. Line breaks are deferred until the next write, so adjacent block margins collapse."""

    def __init__(self):
        self._pieces: list[str] = []
        self._n_breaks, self._space = 0, False

    def separate(self, n_breaks: int) -> None:
        self._n_breaks = max(self._n_breaks, n_breaks)

    def break_line(self) -> None:
        self._n_breaks += 1

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write_as_is(stripped)
            self._space = text.endswith(" ")

    def write_as_is(self, text: str) -> None:
        if stripped := text.rstrip("\n"):
            if self._pieces:
                self._pieces.append("\n" * self._n_breaks or " " * self._space)
            self._pieces.append(stripped)
            self._n_breaks, self._space = 0, False
        self._n_breaks += len(text) - len(stripped)

    def write_block(self, text: str, n_breaks: int, marker: str = "") -> None:
        """Append a rendered block, prefixing the first line with ``marker`` and indenting the rest to match."""
        first, *rest = text.split("\n")
        self.separate(n_breaks)
        self.write_as_is(
            text
            and "\n".join(
                [marker + first, *(line and " " * len(marker) + line for line in rest)]
            )
        )
        self.separate(n_breaks)

    def text(self) -> str:
        return "".join(self._pieces)


class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, parent: Element):
        self._ordered = parent.tag == "ol"
        self._step = -1 if "reversed" in parent.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in parent.children
        )
        self._last = (
            _get_int_attribute(parent, "start", 1 if self._step > 0 else n_items)
            - self._step
        )

    def of(self, item: Element) -> str:
        if not self._ordered:
            return "* "
        self._last = _get_int_attribute(item, "value", self._last + self._step)
        return f"{self._last}. "


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None
    level: int = 0


class _TableCell(NamedTuple):
    column: int
    n_columns: int
    lines: list[str]


def _align_columns(rows: list[list[_TableCell]], layout: LayoutLimits) -> str:
    """Format table rows as text, padding cells so that each column is left-aligned."""
    cells = [cell for row in rows for cell in row]
    widths = [0] * max((cell.column + cell.n_columns for cell in cells), default=0)
    for column, n_columns, lines in sorted(cells, key=lambda cell: cell.n_columns):
        required_width = min(max(map(_width, lines)), layout.column_width) + _CELL_GAP
        widths[column + n_columns - 1] += max(
            required_width - sum(widths[column : column + n_columns]), 0
        )
    column_offsets = [0, *accumulate(widths)]
    output_lines = []
    for row in filter(None, rows):
        height = max(len(cell.lines) for cell in row)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for i, line in enumerate(cell.lines):
                if line:
                    padding = max(
                        min(column_offsets[cell.column], layout.table_width)
                        - line_widths[i],
                        _CELL_GAP if line_parts[i] else 0,
                    )
                    line_parts[i].append(" " * padding + line)
                    line_widths[i] += padding + _width(line)
        output_lines += map("".join, line_parts)
    return "\n".join(output_lines)


class _Renderer:
    def __init__(self, cascade: Cascade, layout: LayoutLimits):
        self._cascade, self._layout = cascade, layout

    def _enter(
        self, element: Element, context: _RenderContext
    ) -> tuple[str, _RenderContext]:
        """Return the element's ``display`` value (empty if unspecified) and the context for its children."""
        tag = element.tag
        style = self._cascade.style(element)
        if (
            tag in _HIDDEN_TAGS
            or "opacity" in style
            and _ZERO_OPACITY_PATTERN.fullmatch(style["opacity"])
        ):
            return "none", context
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if tag in _PREFORMATTED_TAGS or "white-space" in style:
            context = context._replace(
                preformatted=style.get("white-space", "pre").startswith(
                    ("pre", "break")
                )
            )
        is_hidden = (
            "hidden" in element.attributes
            or tag == "dialog"
            and "open" not in element.attributes
        )
        return style.get("display", "none" if is_hidden else ""), context

    def _render_apart(
        self, element: Element, context: _RenderContext, builder: _LineBuilder
    ) -> _Task:
        return self.render(
            element.children, context._replace(level=context.level + 1), builder
        )

    def render(
        self,
        nodes: list[Element | str],
        parent_context: _RenderContext,
        builder: _LineBuilder,
    ) -> _Task:
        for node in nodes:
            if isinstance(node, str):
                if parent_context.visible:
                    (
                        builder.write_as_is
                        if parent_context.preformatted
                        else builder.write
                    )(node)
                continue
            tag, (display, context) = node.tag, self._enter(node, parent_context)
            if display == "none":
                continue
            if tag == "br":
                builder.break_line()
            elif (
                tag not in ("blockquote", "dd", "li", "table")
                or context.level >= self._layout.n_levels
            ):
                yield from self._render_box(node, display, context, builder)
            elif tag == "table":
                yield from self._render_table(node, context, builder)
            else:
                marker = (
                    "  "
                    if tag != "li"
                    else context.markers.of(node) if context.markers else "* "
                )
                yield self._render_apart(node, context, content := _LineBuilder())
                builder.write_block(content.text(), 1 + (tag in _MARGIN_TAGS), marker)

    def _render_box(
        self,
        element: Element,
        display: str,
        context: _RenderContext,
        builder: _LineBuilder,
    ) -> _Task:
        tag, children = element.tag, element.children
        is_block = (
            not display.startswith(("inline", "contents"))
            if display
            else tag in _LINE_BREAK_TAGS
        )
        n_breaks = is_block * (
            2 if tag in _MARGIN_TAGS or tag in _LIST_TAGS and not context.markers else 1
        )
        if tag in _LIST_TAGS:
            context = context._replace(markers=_ListMarkers(element))
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        elif tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        builder.separate(n_breaks)
        yield self.render(children, context, builder)
        builder.separate(n_breaks)

    def _list_parts(
        self,
        parent: Element,
        parent_context: _RenderContext,
        tags: set,
        builder: _LineBuilder,
        parts: list,
    ) -> _Task:
        """Append displayed rows or cells to ``parts`` with their contexts. Render other content before the table."""
        for node in parent.children:
            if isinstance(node, str) or node.tag not in tags:
                yield self.render([node], parent_context, builder)
                continue
            display, context = self._enter(node, parent_context)
            if display != "none" and node.tag in ROW_GROUP_TAGS:
                yield self._list_parts(node, context, tags, builder, parts)
            elif display != "none":
                parts.append((node, context))

    def _render_table(
        self, table: Element, context: _RenderContext, builder: _LineBuilder
    ) -> _Task:
        """Render a table, placing each cell in the next column not occupied by a ``rowspan`` from an earlier row."""
        builder.separate(2)
        yield self._list_parts(
            table, context, ROW_GROUP_TAGS | {"tr"}, builder, rows := []
        )
        grid = []
        occupied_until = {}
        last_column = self._layout.table_width
        for row_index, (row, row_context) in enumerate(rows):
            yield self._list_parts(row, row_context, CELL_TAGS, builder, cells := [])
            grid.append([])
            column = 0
            for cell, cell_context in cells:
                while (
                    column < last_column and occupied_until.get(column, 0) > row_index
                ):
                    column += 1
                n_columns = min(
                    max(_get_int_attribute(cell, "colspan", 1), 1),
                    _MAX_COLUMN_SPAN,
                    last_column + 1 - column,
                )
                if (
                    n_rows := min(
                        _get_int_attribute(cell, "rowspan", 1) or _MAX_ROW_SPAN,
                        _MAX_ROW_SPAN,
                    )
                ) > 1:
                    occupied_until |= dict.fromkeys(
                        range(column, column + n_columns), row_index + n_rows
                    )
                yield self._render_apart(cell, cell_context, content := _LineBuilder())
                if text := content.text():
                    grid[-1].append(_TableCell(column, n_columns, text.split("\n")))
                column = min(column + n_columns, last_column)
        builder.write_block(_align_columns(grid, self._layout), 1)
        builder.separate(2)


def render(html: str, layout: LayoutLimits = LayoutLimits()) -> str:
    """Return the visible text of one HTML page."""
    root, stylesheets = parse(html)
    stack = [
        _Renderer(Cascade(root, stylesheets), layout).render(
            [root], _RenderContext(), builder := _LineBuilder()
        )
    ]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)
    return builder.text()


def extract_text(pages: DataFrame, layout: LayoutLimits = LayoutLimits()) -> DataFrame:
    """Add a ``text`` column with all visible text in ``html``, including navigation and footers, at any nesting depth.

    Excludes comments, scripts and similar elements, closed dialogs and details, and content hidden by ``hidden``,
    ``display``, ``visibility`` or ``opacity``, whether set inline or by the page's stylesheets (see ``css.py``).
    Images and input fields produce no text. Null input returns null, a page with no visible content returns an empty
    string, and malformed markup never raises an error. Rows are rendered one at a time. An existing ``text`` column
    is replaced, and all other columns pass through.
    """

    def extract_batch(html_column: pa.Array) -> dict:
        html_values = html_column.cast(pa.binary()).to_pylist()
        return {
            "text": [
                None if html is None else render(html.decode(errors="replace"), layout)
                for html in html_values
            ]
        }

    return with_computed_columns(pages, ["html"], extract_batch, "text string")
