"""Write report tabs as CSV for end users and downstream systems.

Each tab is partitioned into pages, ``tab=<tab>/page=<n>``. A page is a single sorted file with a header row. Pages
are written in parallel, and each can be opened in a spreadsheet application.

A row's cells are packed into one string before the shuffle. Most cells are smaller than Spark's per-column row
overhead, so one column per cell would make every shuffle and sort much larger.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthroll.functions.cells import format_cell
from hearthroll.functions.sql import with_columns, literal, union_all
from hearthroll.functions.text import or_empty
from hearthroll.scale.joins import lookup_join
from hearthroll.schema import LAYOUTS, Field, layout_fields
from hearthroll.sinks.publication import Dataset, Publication

ROWS_PER_PAGE = 250_000

# Standard CSV quoting that preserves whitespace and line breaks inside fields.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Delimiter for packed cells, and the escapes that keep it out of cell values. Unescaping runs in reverse order.
_SEPARATOR = "\x1f"
_ESCAPES = (("\x1b", "\x1b0"), (_SEPARATOR, "\x1b1"))


def pack_cells(layout: str, absent_columns: Collection[str]) -> str:
    """Return a SQL expression that packs a report row's formatted cells for this layout into one delimited string."""
    cell_exprs = (
        _escape(field, format_cell(field))
        for field in layout_fields(layout, absent_columns)
    )
    return f"concat_ws({literal(_SEPARATOR)}, {', '.join(cell_exprs)})"


def build_csv_dataset(
    numbered_df: DataFrame,
    manifest_df: DataFrame,
    layout: str,
    absent_columns: Collection[str],
    rows_per_page: int,
) -> Dataset:
    """Build one layout's paginated CSV dataset from rows with ``tab``, ``row_no`` and ``packed`` (see `pack_cells`).

    Headers are written as ordinary rows, so an empty tab still produces a file.
    """
    fields = layout_fields(layout, absent_columns)
    headers_df = manifest_df.filter(f"layout = {literal(layout)}").selectExpr(
        "tab",
        f"explode(sequence(0L, greatest(row_count - 1, 0) div {rows_per_page})) AS page",
        "0L AS row_no",
        f"{literal(_SEPARATOR.join(field.header for field in fields))} AS packed",
    )
    records_df = numbered_df.selectExpr(
        "tab", f"(row_no - 1) div {rows_per_page} AS page", "row_no", "packed"
    )
    pages_df = (
        headers_df.unionByName(records_df)
        .repartition("tab", "page")
        .sortWithinPartitions("tab", "page", "row_no")
    )
    cell_exprs = (
        f"{_unescape(field, f'cells[{index}]')} AS {field.name}"
        for index, field in enumerate(fields)
    )
    unpacked_df = with_columns(
        pages_df, cells=f"split(packed, {literal(_SEPARATOR)})"
    ).selectExpr("tab", "page", *cell_exprs)
    return Dataset(
        unpacked_df, partition_by=["tab", "page"], format="csv", options=CSV_OPTIONS
    )


def read_csv_tabs(publication: Publication) -> DataFrame:
    """Read the published CSV records as ``tab_name``, ``row_no`` and ``cells``. Row 0 of each tab is its header."""

    def read_layout(layout: str) -> DataFrame:
        csv_df = publication.read(f"{layout}_csv")
        cells_sql = ", ".join(map(or_empty, csv_df.drop("tab", "page").columns))
        return csv_df.selectExpr("tab", "page", f"array({cells_sql}) AS cells")

    lines_df = _with_line_numbers(union_all(*map(read_layout, LAYOUTS))).filter(
        "line > 0 OR page = 0"
    )
    joined_df = lookup_join(
        lines_df,
        publication.read("manifest").select("tab", "tab_name"),
        ["tab"],
        ["page"],
    )
    return joined_df.selectExpr(
        "tab_name",
        f"page * {publication.notes['rows_per_page']} + line AS row_no",
        "cells",
    )


def _with_line_numbers(records_df: DataFrame) -> DataFrame:
    """Add ``line``, each record's zero-based index within its page. The input must come directly from the file scan.

    Spark never splits a multi-line CSV file, so a single task reads a page's records consecutively and in order.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_page, next_line = None, 0
        for batch in batches:
            page_runs = pc.run_end_encode(batch["page_key"])
            start = 0
            for page, end in zip(
                page_runs.values.to_pylist(),
                page_runs.run_ends.to_pylist(),
                strict=True,
            ):
                first_line = next_line if page == current_page else 0
                current_page = page
                next_line = first_line + end - start
                yield batch[start:end].append_column(
                    "line", pa.array(np.arange(first_line, next_line), pa.int64())
                )
                start = end

    keyed_df = with_columns(records_df, page_key="concat(tab, '/', page)")
    return keyed_df.mapInArrow(
        add_line_numbers, with_columns(keyed_df, line="0L").schema
    ).drop("page_key")


def _escape(field: Field, expr: str) -> str:
    for raw, escaped in _ESCAPES if field.type == "string" else ():
        expr = f"replace({expr}, {literal(raw)}, {literal(escaped)})"
    return expr


def _unescape(field: Field, expr: str) -> str:
    for raw, escaped in reversed(_ESCAPES) if field.type == "string" else ():
        expr = f"replace({expr}, {literal(escaped)}, {literal(raw)})"
    return expr
