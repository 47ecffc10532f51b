"""Decode input files into Arrow record batches of string cells. This module runs on executors.

Sheets are stored sparsely, so memory use scales with the number of populated cells and distinct strings,
regardless of their position on the sheet. Rows are emitted in batches of bounded size.
"""

import csv
import io
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from hearthroll.functions.text import WHITE_SPACE
from hearthroll.sources.xlsx import read_first_sheet

# Strings that spreadsheet exports use to represent null.
NULL_TOKENS = frozenset(
    {
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)

HEADER_ROW = 1
BATCH_BYTES = 4 << 20

FILE_METADATA_SCHEMA = pa.schema(
    {
        "headers": pa.list_(pa.string()),
        "header_columns": pa.list_(pa.int32()),
        "error": pa.string(),
        "data_rows": pa.int64(),
        "cell_count": pa.int64(),
        "sheet_row": pa.int32(),
    }
)

ColumnBatches = Iterator[dict[str, pa.Array]]


class Sheet:
    """A sparse, dictionary-encoded sheet: headers by column, plus a (row, column, text id) triple per data cell."""

    def __init__(self, name: str, content: bytes):
        is_csv = name.endswith(".csv")
        null_tokens = frozenset() if is_csv else NULL_TOKENS
        text_ids = {}
        cell_buffer = array("i")
        self.headers: dict[int, str] = {}
        for row_no, cells in (
            _read_csv(content) if is_csv else read_first_sheet(content)
        ):
            for column_no, text in cells.items():
                if row_no != HEADER_ROW and text not in null_tokens:
                    cell_buffer.extend(
                        (row_no, column_no, text_ids.setdefault(text, len(text_ids)))
                    )
                elif row_no == HEADER_ROW and (
                    header := text if is_csv else text.strip(WHITE_SPACE)
                ):
                    self.headers[column_no] = header
        self.headers = dict(sorted(self.headers.items()))
        self._cells = np.frombuffer(cell_buffer, np.int32).reshape(-1, 3)
        self._texts = pa.array(list(text_ids), pa.large_string())
        self._lengths = np.fromiter(map(len, text_ids), np.int64)

    def facts(self) -> dict[str, object]:
        """Return the `FILE_METADATA_SCHEMA` values for a successfully decoded file."""
        counts = {
            "data_rows": len(np.unique(self._cells[:, 0])),
            "cell_count": len(self._cells),
        }
        return {
            "headers": list(self.headers.values()),
            "header_columns": list(self.headers),
            **counts,
        }

    def cells(self) -> ColumnBatches:
        """Yield batches with one row per cell: ``sheet_row``, ``column_no``, ``header`` and ``cell_text``."""
        used_columns, header_indices = np.unique(self._cells[:, 1], return_inverse=True)
        headers = [
            self.headers.get(column_no, "") for column_no in used_columns.tolist()
        ]
        sizes = (
            self._lengths[self._cells[:, 2]]
            + np.fromiter(map(len, headers), np.int64)[header_indices]
        )
        for batch_slice in _batch_slices(sizes):
            rows, columns, text_ids = map(pa.array, self._cells[batch_slice].T)
            header = pa.array(headers, pa.large_string()).take(
                header_indices[batch_slice]
            )
            yield {
                "sheet_row": rows,
                "column_no": columns,
                "header": header,
                "cell_text": self._texts.take(text_ids),
            }

    def records(self, defaults: Mapping[str, str | None]) -> ColumnBatches:
        """Yield batches with one record per data row, where ``cell_<n>`` holds the value for the nth header in ``defaults``.

        Duplicate headers resolve to the leftmost column. A missing column is filled with its default value.
        """
        column_by_header = {
            header: column_no for column_no, header in reversed(self.headers.items())
        }
        rows, row_indices = np.unique(self._cells[:, 0], return_inverse=True)
        texts = pa.concat_arrays(
            [self._texts, pa.array([*defaults.values(), None], pa.large_string())]
        )
        text_ids = np.full((len(defaults), len(rows)), len(texts) - 1, np.int32)
        for position, header in enumerate(defaults):
            if header in column_by_header:
                column_mask = self._cells[:, 1] == column_by_header[header]
                text_ids[position, row_indices[column_mask]] = self._cells[
                    column_mask, 2
                ]
            else:
                text_ids[position] = len(self._texts) + position
        lengths = np.pad(self._lengths, (0, len(defaults) + 1))
        for batch_slice in _batch_slices(sum(lengths[column] for column in text_ids)):
            cells = {
                f"cell_{position}": texts.take(column[batch_slice])
                for position, column in enumerate(text_ids)
            }
            yield {"sheet_row": pa.array(rows[batch_slice]), **cells}


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    batch_ids = np.cumsum(sizes + 100) // BATCH_BYTES
    bounds = np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(bounds))


def _read_csv(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    records = filter(None, csv.reader(io.StringIO(content.decode("utf-8"), newline="")))
    return enumerate((dict(enumerate(record, 1)) for record in records), HEADER_ROW)


class FileReader:
    """Reads whole files by URI, caching one connection per filesystem."""

    def __init__(self):
        self._systems: dict[str, tuple[FileSystem, str]] = {}

    def read(self, uri: str) -> bytes:
        """Return the file's contents, or empty bytes if it was deleted after being listed."""
        scheme, authority, path, *_ = urlsplit(uri)
        if (fs_uri := f"{scheme}://{authority}/") not in self._systems:
            self._systems[fs_uri] = FileSystem.from_uri(fs_uri)
        fs, root = self._systems[fs_uri]
        try:
            with fs.open_input_file(root.rstrip("/") + unquote(path)) as source:
                return source.readall()
        except FileNotFoundError:
            return b""


def decode_batches(
    schema: pa.Schema,
    body: Callable[[Sheet, str], ColumnBatches],
    repeated: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decode each file into one metadata row followed by the data rows from ``body(sheet, folder)``.

    The metadata row holds the file's input columns and `FILE_METADATA_SCHEMA` fields; data rows inherit only the
    ``repeated`` columns. Each file is fully parsed before any row is emitted, so a corrupt file yields no data rows.
    """
    reader = FileReader()
    buffer = []
    buffered_bytes = 0
    for file in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        content = (
            reader.read(file["file_uri"])
            if file.get("file_uri")
            else file["file_bytes"]
        )
        for decoded_batch in _decode_file(file, content, schema, body, repeated):
            buffer.append(decoded_batch)
            buffered_bytes += decoded_batch.get_total_buffer_size()
            if buffered_bytes >= BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_file(
    file: dict,
    content: bytes,
    schema: pa.Schema,
    body: Callable[[Sheet, str], ColumnBatches],
    repeated: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    try:
        sheet = Sheet(file["file_name"], content)
        metadata, column_batches = sheet.facts(), body(sheet, file["folder"])
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise almost any exception. Record only its type, since the message could leak cell values.
        metadata, column_batches = {
            "headers": [],
            "header_columns": [],
            "error": type(error).__name__,
        }, ()
    file_values = {**file, **metadata, "sheet_row": HEADER_ROW}
    metadata_row = pa.RecordBatch.from_struct_array(
        pa.array([file_values], pa.struct(schema))
    )
    yield metadata_row
    for columns in column_batches:
        row_count = len(columns["sheet_row"])
        columns |= {
            name: pa.repeat(metadata_row[name][0], row_count) for name in repeated
        }
        arrays = [
            (
                columns[f.name].cast(f.type)
                if f.name in columns
                else pa.nulls(row_count, f.type)
            )
            for f in schema
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
