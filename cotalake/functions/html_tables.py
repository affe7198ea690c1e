"""Parse HTML tables into nested arrays. This is the only page processing step that runs in Python.

Nested tables and HTML entity decoding rule out a native expression. This module only extracts rows
and cells. Validation, column naming and casting are left to Spark.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, islice, repeat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+"""
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Matches one markup token and its trailing text. Listings are mostly runs of plain <td> cells, so
# consuming each run in a single match halves the parse time per page.
_TOKEN_PATTERN = re.compile(
    rf"""<(?:
        (?P<bare_cells>td>[^<&]*+(?:</td><td>[^<&]*+)*)</td>
      | !--.*?(?:-->|\Z)
      | (?i:(?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z))
      | (?P<tag>/?[a-zA-Z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>
      | /?[a-zA-Z].*+     # a tag that the end of the page cut off
      | [!?/][^>]*+>?     # a declaration
    )(?P<text>[^<]*+(?:<(?![a-zA-Z!?/])[^<]*+)*+)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)

_CELL_FIELDS = [("text", pa.string()), ("classes", pa.string())]

# Cells use far more memory as Python objects than as markup, so buffered rows are flushed to Arrow
# arrays at this many cells, and buffered tables at this many rows.
ELEMENTS_PER_BATCH = 2**10

# Eager tokenization is faster, and uses little memory for pages up to this length.
CHARACTERS_PER_BATCH = 2**16

_Tokens = Iterator[tuple[str, ...]]
_Row = list[Sequence]


@dataclass(slots=True)
class _Table:
    """Parser state for one table. Each cell is a ``(text, classes, is_header)`` triple."""

    rows: list[_Row] = field(default_factory=list)
    open_row: _Row | None = None
    open_cell: list | None = None


def data_rows(html: Column, table_id: str) -> Column:
    """Return the data rows of the first table with ``table_id``, or null if there is none.

    Data rows are ``tr`` elements containing a ``td``, excluding the table's first ``tr``. Each is
    an array of ``(text, classes)``, with the class tokens joined by single spaces.
    """

    def read_page(page: str | None) -> Iterator[list] | None:
        tokens = _tokenize(page)
        if table_id not in _iter_table_starts(tokens):
            return None
        rows = (
            [
                (text.strip(), classes)
                for text, classes, is_header in row
                if not is_header
            ]
            for row in islice(_iter_table_rows(tokens), 1, None)
        )
        return filter(None, rows)

    @F.arrow_udf("array<array<struct<text: string, classes: string>>>")
    def html_data_rows(pages: pa.Array) -> pa.Array:
        return _read_pages(pages, read_page, pa.list_(pa.struct(_CELL_FIELDS)))

    # Mark as nondeterministic so Catalyst never inlines the UDF into a filter and parses twice.
    return html_data_rows.asNondeterministic()(html)


def all_tables(html: Column) -> Column:
    """Extract every table in a page, with each row an array of ``(text, classes, is_header)``."""

    def read_page(page: str | None) -> list:
        return [
            [[(text.strip(), *rest) for text, *rest in row] for row in rows]
            for rows in _scan(page)
        ]

    @F.arrow_udf(
        "array<array<array<struct<text: string, classes: string, is_header: boolean>>>>"
    )
    def html_tables(pages: pa.Array) -> pa.Array:
        cell_type = pa.struct([*_CELL_FIELDS, ("is_header", pa.bool_())])
        return _read_pages(pages, read_page, pa.list_(pa.list_(cell_type)))

    return html_tables.asNondeterministic()(html)


def _read_pages(
    pages: pa.Array,
    read_page: Callable[[str | None], Iterable[list] | None],
    kind: pa.DataType,
) -> pa.Array:
    """Apply ``read_page`` to each page and return an Arrow list array with element type ``kind``.

    A ``None`` result becomes null. Items are converted in chunks to limit the number of live Python
    objects, regardless of page or batch size.
    """
    chunks, buffer, n_elements = [], [], 0
    sizes, null_mask = [], []
    for page in pages:
        items = read_page(page.as_py())
        sizes.append(0)
        null_mask.append(items is None)
        for item in items or ():
            buffer.append(item)
            sizes[-1] += 1
            n_elements += len(item) or 1
            if n_elements >= ELEMENTS_PER_BATCH:
                chunks.append(pa.array(buffer, kind))
                buffer, n_elements = [], 0
    values = pa.concat_arrays([*chunks, pa.array(buffer, kind)])
    # Spark keeps idle Python workers alive, so they would otherwise retain their peak memory.
    del chunks, buffer
    pa.default_memory_pool().release_unused()
    offsets = pa.array(accumulate(sizes, initial=0), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array(null_mask, pa.bool_())
    )


def _tokenize(page: str | None) -> _Tokens:
    """Iterate over the groups of each ``_TOKEN_PATTERN`` match, lazily for large pages."""
    if page and len(page) > CHARACTERS_PER_BATCH:
        return (token.groups("") for token in _TOKEN_PATTERN.finditer(page))
    return iter(_TOKEN_PATTERN.findall(page or ""))


def _iter_table_starts(tokens: _Tokens) -> Iterator[str]:
    """Yield each table's id, leaving ``tokens`` positioned just after its start tag."""
    for _, _, tag, attributes, _ in tokens:
        if tag.lower() == "table":
            yield _get_attribute(attributes, "id")


def _scan(page: str | None) -> list[list[_Row]]:
    """Return the rows of each table in document order, ignoring comments, scripts and styles."""
    tokens, tables = _tokenize(page), []
    for _ in _iter_table_starts(tokens):
        nested: list[list[_Row]] = []
        tables.append(list(_iter_table_rows(tokens, nested)))
        tables += nested
    return tables


def _iter_table_rows(
    tokens: _Tokens, nested: list[list[_Row]] | None = None
) -> Iterator[_Row]:
    """Yield the rows of the table just opened, flushing the buffer at each new top-level row.

    A nested table's rows, cells and text are also added to the enclosing open elements, and its own
    row list is appended to ``nested``. As in a browser, a new row or cell implicitly closes the
    previous one, and the end of the page closes all open elements.
    """
    root = _Table()
    stack = [root]
    for bare_cells, _, tag, attributes, text in tokens:
        tag = tag.lower()
        if tag == "table":
            stack.append(_Table())
            if nested is not None:
                nested.append(stack[-1].rows)
        elif tag in ("/td", "/th"):
            stack[-1].open_cell = None
        elif tag in ("td", "th"):
            classes = (
                " ".join(_get_attribute(attributes, "class").split())
                if attributes
                else ""
            )
            stack[-1].open_cell = ["", classes, tag == "th"]
            _add_cells(stack, [stack[-1].open_cell])
        elif bare_cells:
            cell_texts = bare_cells.removeprefix("td>").split("</td><td>")
            stack[-1].open_cell = None
            _add_cells(stack, list(zip(cell_texts, repeat(""), repeat(False))))
            text = "".join(cell_texts) + text
        elif tag == "tr":
            if stack[-1] is root:
                yield from root.rows
                root.rows.clear()
            stack[-1].open_row, stack[-1].open_cell = [], None
            for table in stack:
                table.rows.append(stack[-1].open_row)
        elif tag == "/tr":
            stack[-1].open_row = stack[-1].open_cell = None
        elif tag == "/table":
            stack.pop()
            if not stack:
                break
        if text:
            for table in stack:
                if table.open_cell is not None:
                    table.open_cell[0] += unescape(text)
    yield from root.rows


def _add_cells(stack: list[_Table], cells: list[Sequence]) -> None:
    for table in stack:
        if table.open_row is not None:
            table.open_row += cells


def _get_attribute(attributes: str, wanted: str) -> str:
    if wanted not in attributes.lower():
        return ""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    return unescape(values.get(wanted, ""))
