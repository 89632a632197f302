"""Extract all visible text from web pages, laid out as in a text-mode browser."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from cartloom.llm.frames import to_valid_utf8, with_arrow_columns
from cartloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse_visible_tree,
)

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"option", "tr"}
_COLUMN_GAP = 2
# Wider cells overflow their column, so one long cell can't inflate every other row with padding.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, including navigation and footers.

    Whitespace is collapsed outside ``pre``. Block elements start a new line, and paragraphs,
    headings, lists and tables are surrounded by blank lines. List items get a bullet or number and
    a hanging indent, and table cells are aligned in columns. Scripts, styles, comments, the head,
    and content hidden by an attribute, inline style or embedded style sheet are excluded. External
    style sheets aren't fetched.

    Each row is rendered independently and in full, without a shuffle, so duplicate rows get the
    same result. Malformed markup is repaired, never rejected. A page that is null or has no visible
    text yields an empty string.
    """
    return with_arrow_columns(
        pages,
        lambda chunk: [list(map(render, chunk.to_pylist()))],
        "text string",
        to_valid_utf8(html),
    )


def render(html: str) -> str:
    return "\n".join(_render_lines(parse_visible_tree(html).children))


class _TextFlow:
    """A line buffer that accumulates inline text and collapses adjacent block margins."""

    def __init__(self):
        self._lines: list[list[str]] = [[]]
        self._n_breaks = 0

    def margin(self, n_breaks: int) -> None:
        self._n_breaks = max(self._n_breaks, n_breaks)

    def line_break(self) -> None:
        self._n_breaks += 1

    def write(self, text: str) -> None:
        if text:
            self._lines += ([] for _ in range(self._n_breaks if self._lines[-1] else 0))
            self._lines[-1].append(text)
            self._n_breaks = 0

    def write_collapsed(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        line = self._lines[-1]
        self.write(
            text.lstrip(" ")
            if self._n_breaks or not line or line[-1][-1] == " "
            else text
        )

    def write_lines(self, lines: list[str], marker: str = "") -> None:
        for index, line in enumerate(lines):
            self._n_breaks += index > 0
            self.write(line and (" " * len(marker) if index else marker) + line)

    def lines(self) -> list[str]:
        return (
            ["".join(line).rstrip(" ") for line in self._lines]
            if self._lines[0]
            else []
        )


def _render_lines(
    nodes: list, preformatted: bool = False, in_item: bool = False
) -> list[str]:
    flow = _TextFlow()
    _render_children(flow, Element("", {}, nodes), preformatted, in_item)
    return flow.lines()


def _render_children(
    flow: _TextFlow, parent: Element, preformatted: bool, in_item: bool
) -> None:
    item_number = _get_int_attribute(parent, "start", 1) - 1
    for node in parent.children:
        if isinstance(node, str):
            if preformatted:
                flow.write_lines(node.split("\n"))
            else:
                flow.write_collapsed(node)
            continue
        is_spaced = node.tag in SPACED_BLOCKS and not (in_item and node.tag in LISTS)
        margin = is_spaced + (node.tag in _LINE_BREAKING_TAGS or node.styled_as_block)
        flow.margin(margin)
        if node.tag == "br":
            flow.line_break()
        elif node.tag == "li":
            item_number = _get_int_attribute(node, "value", item_number + 1)
            marker = f"{item_number}. " if parent.tag == "ol" else "* "
            flow.write_lines(
                _render_lines(node.children, preformatted, in_item=True), marker
            )
        elif node.tag in ("blockquote", "dd"):
            flow.write_lines(_render_lines(node.children, preformatted), "  ")
        elif node.tag == "table":
            flow.write_lines(_render_table(node, preformatted))
        else:
            _render_children(
                flow,
                node,
                preformatted or node.tag in ("pre", "textarea", "xmp"),
                in_item,
            )
        flow.margin(margin)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute)
    return int(value) if value and re.fullmatch(r" *-?[0-9]{1,9} *", value) else default


def _render_table(table: Element, preformatted: bool) -> list[str]:
    """Render the caption and any other non-cell content, followed by the aligned rows."""
    non_cell_nodes, rows, rowspan_ends = [], [], {}
    for row_index, cells in enumerate(_iter_table_rows(table, non_cell_nodes)):
        column, rendered_cells = 0, []
        for cell in cells:
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            end = min(
                column + max(_get_int_attribute(cell, "colspan", 1), 1),
                _MAX_ALIGNED_COLUMNS,
            )
            rowspan_end = row_index + _get_int_attribute(cell, "rowspan", 1)
            rowspan_ends |= dict.fromkeys(range(column, end), rowspan_end)
            rendered_cells.append(
                (column, end, _render_lines(cell.children, preformatted))
            )
            column = end
        rows.append(rendered_cells)

    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = _render_lines(non_cell_nodes, preformatted)
    for row in rows:
        row_lines = [""] * max((len(cell_lines) for _, _, cell_lines in row), default=0)
        for column, _, cell_lines in row:
            for index, line in enumerate(cell_lines):
                prefix = row_lines[index] and row_lines[index] + " " * _COLUMN_GAP
                row_lines[index] = (prefix.ljust(offsets[column]) + line).rstrip(" ")
        lines += row_lines
    return lines


def _iter_table_rows(parent: Element, non_cell_nodes: list) -> Iterator[list[Element]]:
    """Yield the cells of each row, appending nodes outside any cell to ``non_cell_nodes``."""
    cells = []
    for node in parent.children:
        tag = "" if isinstance(node, str) else node.tag
        if tag == "tr" or tag in ROW_GROUPS:
            yield from _iter_table_rows(node, non_cell_nodes)
        else:
            (cells if tag in CELLS else non_cell_nodes).append(node)
    if cells or parent.tag == "tr":
        yield cells


def _compute_column_offsets(cells: list[tuple[int, int, list[str]]]) -> list[int]:
    """Compute each column's start offset so that every cell fits within the columns it spans."""
    widths = {
        (end, start, max(map(len, lines))) for start, end, lines in cells if lines
    }
    offsets = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for end, start, width in sorted(widths):
        min_offset = offsets[start] + min(width, _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        if start < end and min_offset > offsets[end]:
            offsets[end:] = [min_offset] * (len(offsets) - end)
    return offsets
