"""Write one XLSX workbook per drop, with one sheet per tab.

Spark renders each row's XML and sorts the fragments by drop, sheet and row; tasks only stream them to files.
Each drop originates from a single sheet, so none of its tabs can exceed the sheet row limit.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from hearthroll.config import ReportConfig
from hearthroll.functions.cells import format_cell
from hearthroll.functions.indicators import is_overdue
from hearthroll.functions.sql import with_columns, literal, union_all
from hearthroll.operators.routing import TAB_ENTRY, lines_of
from hearthroll.operators.tabs import TAB_SORT_COLUMNS, with_column_widths, is_shown
from hearthroll.scale.parallel import task_count
from hearthroll.schema import LOCATION_FIELD, LOCATION_INDEX, REPORT_FIELDS, Field
from hearthroll.sinks import xlsx_package
from hearthroll.sinks.xlsx_package import (
    CENTERED_STYLE,
    DATE_STYLE,
    HEADER_STYLE,
    OVERDUE_STYLE,
)
from hearthroll.sources import decoding, xlsx
from hearthroll.sources.decoding import FileReader
from hearthroll.sources.xlsx import read_sheets
from hearthroll.storage import Location

# Pickle the writer and reader modules by value so executors don't need this package installed.
for module in (xlsx_package, decoding, xlsx):
    cloudpickle.register_pickle_by_value(module)

_WRITE_RESULT_SCHEMA = "drop_id bigint, sheet_no bigint, row_count bigint, overdue_cells bigint, file string"
_READ_BACK_SCHEMA = pa.schema(
    {
        "drop_id": "int64",
        "sheet_no": "int32",
        "row_no": "int64",
        "cells": pa.list_(pa.string()),
    }
)
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def write_workbooks(
    routed_df: DataFrame,
    catalog_df: DataFrame,
    folder: str,
    file_name: str,
    config: ReportConfig,
    folder_per_drop: bool = True,
) -> DataFrame:
    """Return one row per written sheet. Evaluating the result writes ``<folder>/drop_id=<id>/<file_name>`` per drop.

    ``routed_df`` is the output of `with_tab_entries`. It is scanned twice, to compute column widths and to render
    rows, and shuffled once. For a single drop, ``folder_per_drop=False`` omits the ``drop_id`` folder.
    """
    spark = routed_df.sparkSession
    headers_df = _build_sheet_headers(
        with_column_widths(catalog_df, lines_of(routed_df))
    )
    partitioned_df = union_all(headers_df, routed_df).repartition(
        task_count(spark), "drop_id"
    )
    fragments_df = with_columns(lines_of(partitioned_df), is_line="head IS NULL")
    sheet_keys = ["drop_id", "sheet_no"]
    sort_order = [asc_nulls_last(column) for column in ("is_line", *TAB_SORT_COLUMNS)]
    numbered_df = fragments_df.withColumn(
        "sheet_row",
        row_number().over(Window.partitionBy(*sheet_keys).orderBy(*sort_order)),
    )
    rendered_df = numbered_df.sortWithinPartitions(*sheet_keys, *sort_order).selectExpr(
        *sheet_keys,
        "head",
        f"IF(is_line, {_data_row_xml(config)}, NULL) AS xml",
        f"{is_overdue(config)} AS highlighted",
    )
    write_partition = partial(
        xlsx_package.write_files,
        Location(spark, folder).uri(),
        file_name,
        folder_per_drop,
    )
    return with_columns(
        rendered_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA),
        file=f"concat({literal(folder)}, '/', file)",
    )


def read_workbooks(sheets_df: DataFrame, folder: str) -> DataFrame:
    """Read back the workbooks in a folder, returning each row of the given sheets with its displayed ``cells``.

    ``row_no`` 0 is the header. Empty cells are returned as ''.
    """
    spark = sheets_df.sparkSession
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FileReader()
        for drop_id, path in (
            file.values() for batch in batches for file in batch.to_pylist()
        ):
            content = reader.read(uri + quote(path.removeprefix(folder)))
            rows = (
                (
                    drop_id,
                    sheet_no,
                    sheet_row - 1,
                    [
                        cells.get(index + 1, "")
                        for index in range(max(cells, default=0))
                    ],
                )
                for sheet_no, sheet in enumerate(
                    read_sheets(content, lambda day: f"{day:%m/%d}/{day.year:04d}"), 1
                )
                for sheet_row, cells in sheet
            )
            while chunk := list(islice(rows, 2000)):
                yield pa.record_batch(
                    list(zip(*chunk, strict=True)), schema=_READ_BACK_SCHEMA
                )

    files_df = (
        sheets_df.where("sheet_no = 1")
        .select("drop_id", "file")
        .repartition(task_count(spark), "drop_id")
    )
    rows_df = files_df.mapInArrow(
        read_partition, from_arrow_schema(_READ_BACK_SCHEMA)
    ).join(sheets_df, ["drop_id", "sheet_no"])
    padded_cells = (
        "concat(cells, array_repeat('', size(headers) - size(cells))) AS cells"
    )
    return rows_df.selectExpr("drop_id", "sheet_no", "tab_name", "row_no", padded_cells)


def _build_sheet_headers(widths_df: DataFrame) -> DataFrame:
    column_xml = """format_string('<col min="%d" max="%d" width="%d" customWidth="1"/>', i + 1, i + 1, entry.width)"""
    header_cells = (
        f"transform(headers, header -> {_text_cell_xml('header', HEADER_STYLE)})"
    )
    columns_xml = f"array_join(transform(widths, (entry, i) -> {column_xml}), '')"
    xml = f"concat('<cols>', {columns_xml}, '</cols><sheetData>', {_row_xml(header_cells, '1')})"
    # An escaped character takes up to 7 bytes, and a cell's markup up to 100.
    row_bytes = (
        "aggregate(widths, 0L, (total, entry) -> total + 7L * entry.longest + 100)"
    )
    max_bytes = f"(coalesce(row_count, 0) + 1) * {row_bytes}"
    header = f"struct(tab_name, {xml} AS xml, {_column_letter('size(columns) - 1')} AS last_column, {max_bytes} AS most_bytes)"
    return widths_df.selectExpr(
        "drop_id", f"array({TAB_ENTRY}) AS tabs", f"{header} AS head"
    )


def _data_row_xml(config: ReportConfig) -> str:
    def render_if_shown(field: Field) -> str:
        return f"IF({is_shown(field.name)}, coalesce({_cell_xml(field, config)}, '/>'), '')"

    report_cells = (
        f"array_remove(array({', '.join(map(render_if_shown, REPORT_FIELDS))}), '')"
    )
    cells = f"array_insert({report_cells}, {LOCATION_INDEX + 1}, {render_if_shown(LOCATION_FIELD)})"
    return _row_xml(f"filter({cells}, cell -> cell != '')", "sheet_row")


def _column_letter(index: str) -> str:
    return f"char(ascii('A') + {index})"


def _row_xml(cells: str, row_no: str) -> str:
    """Return a SQL expression for a row's XML. Each element of ``cells`` is the XML after the cell reference."""
    cells_xml = f"""transform({cells}, (cell, i) -> concat('<c r="', {_column_letter("i")}, {row_no}, '"', cell))"""
    return (
        f"""concat('<row r="', {row_no}, '">', array_join({cells_xml}, ''), '</row>')"""
    )


def _cell_xml(field: Field, config: ReportConfig) -> str:
    if field.type == "string":
        return _text_cell_xml(f"nullif({field.name}, '')")
    if field.type == "date":
        serial_date_xml = _number_cell_xml(
            f"datediff({field.name}, DATE '1899-12-30')", DATE_STYLE
        )
        return f"IF({field.name} < DATE '1900-03-01', {_text_cell_xml(format_cell(field))}, {serial_date_xml})"
    styles = {
        "days_no_contact": f"IF({is_overdue(config)}, {OVERDUE_STYLE}, 0)",
        "family_members": CENTERED_STYLE,
    }
    return _number_cell_xml(
        f"nullif({format_cell(field)}, '')", styles.get(field.name, 0)
    )


def _number_cell_xml(number: str, style: int | str) -> str:
    return f"""concat(' s="', {style}, '"><v>', {number}, '</v></c>')"""


def _text_cell_xml(text: str, style: int = 0) -> str:
    escaped = text
    for character, entity in _XML_ESCAPES.items():
        escaped = f"replace({escaped}, {literal(character)}, '{entity}')"
    return f"""concat(' s="{style}" t="inlineStr"><is><t xml:space="preserve">', {escaped}, '</t></is></c>')"""
