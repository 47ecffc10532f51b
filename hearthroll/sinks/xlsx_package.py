"""Package rendered worksheet XML into XLSX files. This module runs on executors."""

import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

MAX_TITLE_LENGTH = 31
_INVALID_TITLE_CHARS = re.compile(r"[\[\]:*?/\\']|[^ -\ud7ff]")

# Characters that are invalid in XML are escaped as _xHHHH_, as is the leading underscore of literal text in that form.
_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)"
)

# Indices into the cell formats (cellXfs) below.
HEADER_STYLE = 1
DATE_STYLE = 2
OVERDUE_STYLE = 3
CENTERED_STYLE = 4

_STYLES = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<numFmts count="1"><numFmt numFmtId="164" formatCode="mm/dd/yyyy"/></numFmts>
<fonts count="3">
<font><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><color rgb="FF8A1C12"/><name val="Calibri"/></font>
</fonts>
<fills count="4">
<fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF2F5D50"/></patternFill></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFFAD4CF"/></patternFill></fill>
</fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="5">
<xf/>
<xf fontId="1" fillId="2" applyFont="1" applyFill="1" applyAlignment="1"><alignment horizontal="center"/></xf>
<xf numFmtId="164" applyNumberFormat="1"/>
<xf fontId="2" fillId="3" applyFont="1" applyFill="1"/>
<xf applyAlignment="1"><alignment horizontal="center"/></xf>
</cellXfs>
</styleSheet>"""

# Every sheet has a frozen header row with an autofilter.
_SHEET_START = f"""<worksheet xmlns="{_SPREADSHEET_NS}"><sheetViews><sheetView workbookViewId="0">
<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>"""
_SHEET_END = """</sheetData><autoFilter ref="A1:{last_cell}"/></worksheet>"""


def write_files(
    uri: str, file_name: str, folder_per_drop: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one workbook per drop from XML fragments sorted by drop, sheet and row, and yield per-sheet metadata.

    Each file is written to a temporary path and then renamed, so retries and reruns replace the entire file.
    """
    fs, root = FileSystem.from_uri(uri)
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for drop_id, drop_fragments in groupby(fragments, itemgetter("drop_id")):
        subdir = f"drop_id={drop_id}/" if folder_per_drop else ""
        temp_path = f"{root}/{subdir}.{uuid.uuid4().hex}.draft"
        fs.create_dir(f"{root}/{subdir}")
        with fs.open_output_stream(temp_path) as output:
            workbook = _WorkbookWriter(output)
            sheets = [
                {
                    "drop_id": drop_id,
                    "sheet_no": sheet_no,
                    **workbook.add_sheet(sheet_fragments),
                    "file": f"{subdir}{file_name}",
                }
                for sheet_no, sheet_fragments in groupby(
                    drop_fragments, itemgetter("sheet_no")
                )
            ]
            workbook.close()
        fs.move(temp_path, f"{root}/{subdir}{file_name}")
        yield pa.RecordBatch.from_pylist(sheets)


class _WorkbookWriter:
    """Streams sheets to an XLSX file sequentially without buffering them in memory."""

    def __init__(self, output: BinaryIO):
        self._package = zipfile.ZipFile(
            output, "w", zipfile.ZIP_DEFLATED, compresslevel=3
        )
        self._titles: list[str] = []

    def add_sheet(self, fragments: Iterator[dict]) -> dict[str, int]:
        """Append a sheet from its header and row fragments, and return the row and overdue cell counts."""
        header = next(fragments)["head"]
        self._titles.append(self._free_title(header["tab_name"]))
        row_count = overdue_cells = 0
        # Some spreadsheet applications reject ZIP64 entries, so use them only for sheets that may exceed the size limit.
        use_zip64 = header["most_bytes"] > zipfile.ZIP64_LIMIT
        with self._package.open(
            f"xl/worksheets/sheet{len(self._titles)}.xml", "w", force_zip64=use_zip64
        ) as part:
            part.write((_SHEET_START + header["xml"]).encode())
            for row in fragments:
                part.write(_escape_control_chars(row["xml"]).encode())
                row_count += 1
                overdue_cells += row["highlighted"]
            part.write(
                _SHEET_END.format(
                    last_cell=f"{header['last_column']}{row_count + 1}"
                ).encode()
            )
        return {"row_count": row_count, "overdue_cells": overdue_cells}

    def close(self) -> None:
        """Write the content types, relationships, styles and workbook parts, then close the archive."""
        parts = [
            ("worksheet", f"worksheets/sheet{n}.xml")
            for n in range(1, len(self._titles) + 1)
        ]
        parts.append(("styles", "styles.xml"))
        sheets = "".join(
            f'<sheet name={quoteattr(title)} sheetId="{n}" r:id="rId{n}"/>'
            for n, title in enumerate(self._titles, 1)
        )
        part_types = "".join(
            f'<Override PartName="/xl/{path}" ContentType="{_MEDIA_TYPE}.{kind}+xml"/>'
            for kind, path in [("sheet.main", "workbook.xml"), *parts]
        )
        rels_type = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        with self._package as package:
            package.writestr(
                "[Content_Types].xml",
                f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_type}{part_types}</Types>',
            )
            package.writestr(
                "_rels/.rels", _links([("officeDocument", "xl/workbook.xml")])
            )
            package.writestr("xl/_rels/workbook.xml.rels", _links(parts))
            package.writestr("xl/styles.xml", _STYLES)
            package.writestr(
                "xl/workbook.xml",
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
            )

    def _free_title(self, name: str) -> str:
        """Sanitize, truncate and deduplicate a tab name to produce a valid XLSX sheet title."""
        existing_titles = {title.casefold() for title in self._titles}
        title = stem = _INVALID_TITLE_CHARS.sub("_", name)[:MAX_TITLE_LENGTH]
        suffix = 1
        while title.casefold() in existing_titles:
            suffix += 1
            title = stem[: MAX_TITLE_LENGTH - len(f" ({suffix})")] + f" ({suffix})"
        return title


def _escape_control_chars(xml: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", xml).replace(
        "\r", "&#13;"
    )


def _links(targets: list[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{path}"/>'
        for n, (kind, path) in enumerate(targets, 1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'
    )
