"""Convert HTML to plain text, preserving paragraphs, lists and table alignment."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.frames import make_text_udf, sanitize_text
from halfstar.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_visible_tree,
)

CELL_SEPARATOR = " | "
# Alignment and indentation padding can grow quadratically with page size. A page that exceeds this
# limit (64 MB) could exhaust worker memory, so it is rendered in full but without padding.
MAX_PADDING_CHARS = 1 << 26

_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# A generator-based rendering task. It yields subtasks that must complete before it resumes.
RenderTask = Iterator["Work"]


def extract_text(pages: DataFrame, max_filler: int = MAX_PADDING_CHARS) -> DataFrame:
    """Add a ``text`` column with the visible text of each row's ``html``, without a shuffle.

    Paragraphs are separated by a blank line and other blocks by a line break. List items are
    prefixed with a dash or number, nested lists and blockquotes are indented, ``pre`` preserves
    whitespace, and table cells are padded into columns. Scripts, comments and the title are
    dropped, as is content hidden by the ``hidden`` attribute, a closed ``details`` element or the
    page's own CSS.

    Null or empty markup produces an empty string. Malformed markup is repaired, and pages of any
    length or depth are rendered in full. All rows, including duplicates, and all columns are
    preserved; an existing ``text`` column is overwritten. Empty input produces empty output.
    """

    def render_batch(markup: pa.Array) -> pa.Array:
        return pa.array(
            (render_page(html, max_filler) for html in markup.to_pylist()), pa.string()
        )

    render_udf = make_text_udf(pages.sparkSession, render_batch, "string")
    return pages.withColumn("text", render_udf(sanitize_text("html")))


def render_page(html: str, max_filler: int = MAX_PADDING_CHARS) -> str:
    """Return the visible text of a single page."""
    root = parse_visible_tree(html)
    try:
        return _render_tree(root, _PaddingBudget(max_filler))
    except OverflowError:
        return _render_tree(root, None)


def _render_tree(root: Element, padding_budget: _PaddingBudget | None) -> str:
    buffer = _TextBuffer(padding_budget)
    task_stack = [buffer.fill(root)]
    while task_stack:
        if (subtask := next(task_stack[-1], None)) is None:
            task_stack.pop()
        else:
            task_stack.append(subtask)
    return "\n".join(buffer.lines)


class _PaddingBudget:
    """Tracks how many more characters a page may use for indentation and alignment."""

    def __init__(self, max_chars: int):
        self.allowed = max_chars

    def spend(self, n_chars: int) -> None:
        self.allowed -= n_chars
        if self.allowed < 0:
            raise OverflowError("the layout needs too much white space")


class _Cell(NamedTuple):
    start: int
    end: int
    lines: list[str]


class _TextBuffer:
    """Accumulates the rendered lines and pending inline text of a page or table cell."""

    def __init__(self, padding_budget: _PaddingBudget | None):
        self.filler = padding_budget
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0  # blank lines to insert before the next text
        self.indent = 0
        self.markers: list[str] = (
            []
        )  # pending markers of open list items with no output yet
        self.preformatted = False
        self.numbers: list[Iterator[int] | None] = (
            []
        )  # counter per open list; None if unordered

    def fill(self, element: Element) -> RenderTask:
        yield self._lay_out(element.children)
        self._end_block(0)

    def _lay_out(self, nodes: list[Element | str]) -> RenderTask:
        for node in nodes:
            if isinstance(node, str):
                self.inline.append(node)
            elif node.tag == "br":
                if self.preformatted:
                    self.inline.append("\n")
                elif not self._end_block(0):
                    self.gap = 1
            elif node.tag in BLOCK_TAGS or node.tag == "option":
                gap = int(
                    node.tag in PARAGRAPH_TAGS
                    and not (node.tag in LIST_TAGS and self.numbers)
                )
                self._end_block(gap)
                yield self._block(node)
                self._end_block(gap)
            else:
                yield self._lay_out(node.children)

    def _end_block(self, gap: int) -> bool:
        """Flush the current line and return whether it contained any text."""
        text = "".join(self.inline)
        self.inline.clear()
        if has_text := bool(text) and not text.isspace():
            lines = (
                text.strip("\n").split("\n")
                if self.preformatted
                else [" ".join(text.split())]
            )
            self._write([line.rstrip() for line in lines])
        self.gap = max(self.gap, gap)
        return has_text

    def _write(self, lines: list[str]) -> None:
        if not lines:
            return
        if self.gap and self.lines:
            self.lines.append("")
        if self.indent:
            if self.filler:
                self.filler.spend(self.indent * len(lines))
            margin = " " * self.indent if self.filler else ""
            first_line = "".join(self.markers).rjust(len(margin)) + lines[0]
            lines = [
                first_line.rstrip(),
                *(line and margin + line for line in lines[1:]),
            ]
        self.lines += lines
        self.gap, self.markers = 0, []

    def _block(self, node: Element) -> RenderTask:
        if node.tag in LIST_TAGS:
            self.numbers.append(
                count(_get_int_attribute(node, "start", 1))
                if node.tag == "ol"
                else None
            )
            yield self._lay_out(node.children)
            self.numbers.pop()
        elif node.tag in ("li", "blockquote", "dd"):
            self.markers.append(
                marker := self._marker(node) if node.tag == "li" else "  "
            )
            self.indent += len(marker)
            yield self.fill(node)
            self.indent -= len(marker)
            del self.markers[-1:]
        elif node.tag == "pre":
            was_preformatted, self.preformatted = self.preformatted, True
            yield self.fill(node)
            self.preformatted = was_preformatted
        elif node.tag == "table":
            yield self._table(node)
        else:
            yield self._lay_out(node.children)

    def _marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return "- "
        number = _get_int_attribute(item, "value", next(self.numbers[-1]))
        self.numbers[-1] = count(number + 1)
        return f"{number}. "

    def _table(self, table: Element) -> RenderTask:
        """Render a table. As in a browser, the caption and non-cell content precede the rows."""
        non_cell_nodes: list[Element | str] = []

        def partition_children(parent: Element, tags: frozenset[str]) -> list[Element]:
            matched: list[Element] = []
            for node in parent.children:
                (
                    matched
                    if isinstance(node, Element) and node.tag in tags
                    else non_cell_nodes
                ).append(node)
            return matched

        row_groups = partition_children(table, ROW_GROUP_TAGS)
        row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
        sections = [
            partition_children(group, frozenset({"tr"})) for group in row_groups
        ]
        grid = []
        for rows in sections:
            for row in _assign_cell_columns(
                [partition_children(row, CELL_TAGS) for row in rows]
            ):
                grid.append([])
                for start, end, cell in row:
                    yield (cell_buffer := _TextBuffer(self.filler)).fill(cell)
                    grid[-1].append(_Cell(start, end, cell_buffer.lines))
        yield self.fill(Element("caption", {}, non_cell_nodes))
        unaligned_lines = (line for row in grid for cell in row for line in cell.lines)
        self._write(
            _format_table(grid, self.filler) if self.filler else list(unaligned_lines)
        )


def _assign_cell_columns(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, Element]]]:
    """Yield each row of a row group as a list of (start column, end column, cell) tuples.

    Columns occupied by cells from earlier rows are tracked as sorted interval boundaries, so the
    cost is independent of span size. A ``rowspan`` of 0 extends to the end of the group.
    """
    boundaries: list[int] = []
    toggles_by_row: dict[int, list[int]] = defaultdict(list)
    for row_index, cells in enumerate(rows):
        for boundary in toggles_by_row.pop(row_index, ()):
            left = bisect_left(boundaries, boundary)
            right = bisect_right(boundaries, boundary)
            boundaries[left:right] = [boundary] * (left == right)
        column, row = 0, []
        for cell in cells:
            if (next_index := bisect_right(boundaries, column)) % 2:
                column = boundaries[next_index]
                next_index = next_index + 1
            colspan = max(_get_int_attribute(cell, "colspan", 1), 1)
            rowspan = _get_int_attribute(cell, "rowspan", 1)
            interval = column, min(
                [column + colspan, *boundaries[next_index : next_index + 1]]
            )
            if rowspan == 0 or rowspan > 1:
                toggles_by_row[row_index + 1] += interval
                toggles_by_row[
                    row_index + rowspan if rowspan else len(rows)
                ] += interval
            row.append((*interval, cell))
            column += colspan
        yield row


def _format_table(grid: list[list[_Cell]], padding_budget: _PaddingBudget) -> list[str]:
    """Format a table as lines of text, sizing each column to fit its cells."""
    cells_by_end: dict[int, list[_Cell]] = defaultdict(list)
    for cell in (cell for row in grid for cell in row):
        cells_by_end[cell.end].append(cell)
    boundaries = sorted(
        {0, *cells_by_end, *(cell.start for row in grid for cell in row)}
    )
    offsets, empty_cells = {0: 0}, []
    for previous, boundary in pairwise(boundaries[:-1]):
        non_empty_cells = (cell for cell in cells_by_end[boundary] if cell.lines)
        end_offsets = (
            offsets[cell.start] + max(map(_display_width, cell.lines))
            for cell in non_empty_cells
        )
        offsets[boundary] = max([offsets[previous], *end_offsets]) + len(CELL_SEPARATOR)
        empty_cells.append(CELL_SEPARATOR.rjust(offsets[boundary] - offsets[previous]))
    empty_row, lines = "".join(empty_cells), []

    for row in grid:
        for line_index in count():
            row = [cell for cell in row if line_index < len(cell.lines)]
            if not any(cell.start for cell in row):
                lines += row[0].lines[line_index:] if row else []
                break
            segments = [empty_row[: offsets[row[0].start]]]
            for cell, next_cell in pairwise(row):
                pad_width = (
                    offsets[cell.end]
                    - offsets[cell.start]
                    - _display_width(cell.lines[line_index])
                )
                empty_columns = empty_row[offsets[cell.end] : offsets[next_cell.start]]
                segments += (
                    cell.lines[line_index],
                    CELL_SEPARATOR.rjust(pad_width) + empty_columns,
                )
            padding_budget.spend(sum(map(len, segments[::2])))
            lines.append("".join([*segments, row[-1].lines[line_index]]).rstrip())
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in text
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
