"""Tables out of stored HTML documents, as Column expressions.

A fetched page is one row holding the whole document, so parsing is a projection
over the pages table: no shuffle, and every page is parsed in parallel. Comments
and scripts are removed first so that ``<tr>`` text inside them is never taken
for data. Elements can lie inside one another, which regular expressions cannot
follow, so the table tags of each document are walked in an Arrow-batched
function. Closing ``</tr>``, ``</td>`` and ``</th>`` tags may be omitted.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.pieces import text_pieces
from panelkit.functions.text import TAG, coerce_int, strip_skipped_markup

_ROW = T.StructType().add("header", T.ArrayType(T.StringType())).add("cells", T.ArrayType(T.StringType()))
_ROWS = pa.list_(pa.struct({"header": pa.list_(pa.string()), "cells": pa.list_(pa.string())}))
#: Bytes of documents whose rows are held at a time; one larger document is taken by itself.
_PIECE = 1 << 20
_TABLE_TAG = re.compile(r"<(/?)(table|tr|t[dh])\b[^>]*>", re.IGNORECASE)
# From the first element whose class attribute holds the class token
# page-numbers to the end of the document.
PAGE_NUMBERS = (
    r"(?is)<[a-z][a-z0-9]*\b[^>]*?\sclass\s*=\s*"
    r"(?:\"(?:[^\"]*\s)?page-numbers(?:\s[^\"]*)?\""
    r"|'(?:[^']*\s)?page-numbers(?:\s[^']*)?'"
    r"|page-numbers(?=[\s/>]))"
    r"[^>]*>.*"
)


def _text(markup: str) -> str:
    return entities.unescape(re.sub(TAG, "", markup))


def _table_rows(doc: str) -> list[list[str]]:
    """The cell texts of every ``tr``, in document order. A cell belongs to the
    nearest row around it, and its text includes that of tables inside it."""
    rows: list[list[str]] = []
    # Per open table its current row and where its current cell starts; the
    # first entry takes rows outside any table.
    tables: list[tuple[list[str] | None, int | None]] = [(None, None)]
    for tag in _TABLE_TAG.finditer(doc):
        closing, name = tag[1], tag[2].lower()
        if name == "table" and not closing:
            tables.append((None, None))
            continue
        row, start = tables[-1]
        if start is not None:
            row.append(_text(doc[start:tag.start()]))
        if name == "table" and len(tables) > 1:
            tables.pop()
        elif name == "tr" and not closing:
            rows.append([])
            tables[-1] = rows[-1], None
        elif name in ("td", "th"):
            tables[-1] = row, None if closing or row is None else tag.end()
        else:
            tables[-1] = None, None
    for row, start in tables:
        if start is not None:
            row.append(_text(doc[start:]))
    return rows


@F.arrow_udf(T.ArrayType(_ROW))
def _rows_with_header(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Rows are returned piece by piece: as Python objects they take several times the
    memory of their documents, of which a batch holds thousands."""
    for batch in batches:
        for piece in text_pieces(batch, _PIECE):
            tables = (_table_rows(doc) if doc is not None else [] for doc in batch.slice(*piece).to_pylist())
            yield pa.array([[{"header": rows[0], "cells": row} for row in rows] for rows in tables], _ROWS)


def _element_text(markup: str | None) -> str | None:
    """The text of the element that ``markup`` starts with, up to its own closing tag."""
    if not markup:
        return None
    name, depth = re.match(r"<(\w+)", markup)[1], 0
    for tag in re.finditer(rf"<(/?){name}\b[^>]*>", markup, re.IGNORECASE):
        depth += -1 if tag[1] else 1
        if depth == 0:
            return _text(markup[:tag.start()])
    return _text(markup)


@F.pandas_udf(T.StringType())
def _leading_element_text(markup: pd.Series) -> pd.Series:
    return markup.map(_element_text, na_action="ignore")


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def document_rows(html: Column | str) -> Column:
    """``array<struct<header, cells>>``: for every ``tr`` of the document, in
    document order across all its tables, the text of its cells and of the
    first row's cells. Cell text has tags removed and character references
    decoded, and is not trimmed. A null document has no rows."""
    return _rows_with_header(strip_skipped_markup(_c(html)))


def has_table_row(html: Column | str) -> Column:
    """True when the document has a ``tr`` outside scripts and comments."""
    return strip_skipped_markup(_c(html)).rlike(r"(?is)<tr\b")


def page_count(html: Column | str) -> Column:
    """The listing's page count: the integer after the last ``of`` in the text of
    the first ``page-numbers`` element, spaces trimmed. Null when there is no
    such element or the text is not a whole number."""
    found = F.regexp_extract(strip_skipped_markup(_c(html)), PAGE_NUMBERS, 0)
    after = F.regexp_replace(_leading_element_text(found), r"(?s)^.*of", "")
    digits = F.regexp_replace(after, r"^[\s\u00a0]+|[\s\u00a0]+$", "")
    return F.when(digits.rlike("^[+-]?[0-9]+$"), digits.try_cast("int"))


def table_cells(pages: DataFrame, keys: list[str], html_col: str = "html") -> DataFrame:
    """One row per cell of every document: ``keys``, ``row_idx``, ``col_idx``,
    ``header`` (the cell at ``col_idx`` in row 0, null if row 0 is shorter),
    ``value`` and ``value_int`` (whole numbers only, never in column 0)."""
    rows = pages.select(*keys, F.posexplode(document_rows(html_col)).alias("row_idx", "_r"))
    rows = rows.select(*keys, "row_idx", F.col("_r.header").alias("_header"), F.col("_r.cells").alias("_cells"))
    cells = rows.select(
        *keys, "row_idx", "_header", F.posexplode("_cells").alias("col_idx", "value")
    )
    return cells.select(
        *keys,
        F.col("row_idx").cast("int").alias("row_idx"),
        F.col("col_idx").cast("int").alias("col_idx"),
        F.get("_header", F.col("col_idx")).alias("header"),
        "value",
        F.when(F.col("col_idx") > 0, coerce_int("value")).alias("value_int"),
    )


def table_records(
    pages: DataFrame, keys: list[str], columns: dict[str, str], html_col: str = "html"
) -> DataFrame:
    """Rows of the document tables as records.

    Row 0 names the columns; ``columns`` maps a header text to an output
    column name, and each cell is matched to the header by position (the last
    header cell wins if a name repeats). Short rows get null for missing cells
    and extra cells are ignored; both set ``ragged``. Output: ``keys``,
    ``row_no`` (the ``tr`` position in the document, 0 being the header),
    ``n_cells``, ``n_header``, ``ragged`` and one string column per mapping."""
    rows = pages.select(*keys, F.posexplode(document_rows(html_col)).alias("row_no", "_r"))
    rows = rows.select(*keys, "row_no", F.col("_r.header").alias("_header"), F.col("_r.cells").alias("_cells"))
    picked = {}
    for header_text, out_name in columns.items():
        pos = F.array_position(F.reverse("_header"), F.lit(header_text))
        idx = F.size("_header") - pos
        picked[out_name] = F.when(pos > 0, F.get("_cells", idx.cast("int")))
    return rows.select(
        *keys,
        F.col("row_no").cast("int").alias("row_no"),
        F.size("_cells").alias("n_cells"),
        F.size("_header").alias("n_header"),
        (F.size("_cells") != F.size("_header")).alias("ragged"),
        *[v.alias(k) for k, v in picked.items()],
    )


def extract_html_table(pages: DataFrame, html_col: str = "html", keys: list[str] | None = None) -> DataFrame:
    """Every table cell of every stored page as a long row: ``keys``,
    ``row_idx``, ``col_idx``, ``header`` (row 0's cell at that position) and
    ``value``, plus ``value_int`` for whole numbers outside column 0."""
    return table_cells(pages, list(keys or []), html_col)


def extract_page_count(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with the listing's page count read from each document."""
    return pages.withColumn("page_count", page_count(html_col))
