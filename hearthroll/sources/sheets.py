"""Decode workbooks and CSV files in parallel, in batch or streaming mode.

Each file produces one metadata row with ``sheet_row`` 1. It holds the file-level columns, the stripped non-blank
``headers`` with their ``header_columns``, the counts, and an ``error`` if the file is unreadable. The remaining rows
depend on the function. Workbooks are not splittable, but the format limits a sheet to about a million rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hearthroll.sources import decoding, xlsx
from hearthroll.sources.decoding import HEADER_ROW, ColumnBatches, Sheet

# Pickle the decoder modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(xlsx)

IS_FILE_ROW = f"sheet_row = {HEADER_ROW}"
CELL_COLUMNS = ("file_id", "sheet_row", "column_no", "header", "cell_text")


def decode_headers(files: DataFrame) -> DataFrame:
    """Return only the file metadata rows. Each file is still read in full to detect corruption."""
    return _decode(files, lambda sheet, folder: (), [], [])


def decode_cells(files: DataFrame) -> DataFrame:
    """Return the file metadata rows, plus one row of `CELL_COLUMNS` per non-empty cell."""
    cell_types = {
        "column_no": IntegerType(),
        "header": StringType(),
        "cell_text": StringType(),
    }
    cell_fields = [
        StructField(name, data_type) for name, data_type in cell_types.items()
    ]
    return _decode(files, lambda sheet, folder: sheet.cells(), cell_fields, ["file_id"])


def decode_records(
    files: DataFrame,
    expected_headers: Mapping[str, Mapping[str, str | None]],
    required_headers: Mapping[str, set[str]],
) -> DataFrame:
    """Return the file metadata rows, plus data rows with one ``cell_<n>`` column per header expected in the folder.

    For each folder, ``expected_headers`` maps every header to the default used when it is missing. A file that lacks
    any of its ``required_headers`` produces no data rows.
    """

    def extract_records(sheet: Sheet, folder: str) -> ColumnBatches:
        return (
            sheet.records(expected_headers[folder])
            if required_headers[folder].issubset(sheet.headers.values())
            else ()
        )

    cell_fields = [
        StructField(f"cell_{position}", StringType())
        for position in range(max(map(len, expected_headers.values())))
    ]
    return _decode(
        files, extract_records, cell_fields, ["drop_id", "folder", "file_name"]
    )


def _decode(
    files: DataFrame,
    extract_rows: Callable[[Sheet, str], ColumnBatches],
    extra_fields: Sequence[StructField],
    repeated_columns: Sequence[str],
) -> DataFrame:
    input_df = files.drop("modified_at", "size_bytes")
    file_schema = input_df.drop("file_bytes", "file_uri").schema
    schema = StructType(
        [*file_schema, *from_arrow_schema(decoding.FILE_METADATA_SCHEMA), *extra_fields]
    ).toNullable()
    return input_df.mapInArrow(
        partial(
            decoding.decode_batches,
            to_arrow_schema(schema),
            extract_rows,
            repeated_columns,
        ),
        schema,
    )


def select_cell_rows(sheets: DataFrame) -> DataFrame:
    """Select the cell rows from the output of `decode_cells`."""
    return sheets.where(f"NOT {IS_FILE_ROW}").select(*CELL_COLUMNS)


def get_unreadable_files(sheets: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with their ``error`` type."""
    return sheets.where("error IS NOT NULL").select(
        "file_id", "drop_id", "folder", "file_name", "error"
    )
