"""Builders for small test inputs. All people, programs and files are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthroll import ReportConfig, Tables
from hearthroll.sources.tables import TABLE_FIELDS

CONFIG = ReportConfig(report_date=date(2026, 6, 1))

REPORT_TABS = [
    ("All", 1, "full"),
    ("Ash", 2, "full"),
    ("Line", 3, "reduced"),
    ("Pond", 4, "location"),
    ("Idle", 5, "full"),
]
DEFAULT_ROUTES = [
    (1, "Ash", "prefix", "Ash", True),
    (2, "Ash", "exclude_contains", "Night", True),
    (3, "Line", "prefix", "Line", True),
    (4, "Pond", "location_contains", "pond", False),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

Records = Iterable[Mapping | Sequence]


def make_arrow_table(table: str, records: Records) -> pa.Table:
    """Build an input table from tuples or dicts. The first column defaults to the 1-based row number."""
    schema = pa.schema(
        {field.name: _ARROW_TYPES[field.type] for field in TABLE_FIELDS[table]}
    )
    record_dicts = (
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=False))
        for r in records
    )
    return pa.Table.from_pylist(
        [{schema.names[0]: n, **record} for n, record in enumerate(record_dicts, 1)],
        schema,
    )


def frame(spark: SparkSession, table: str, records: Records) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, records))


def write_tables(folder: Path, **overrides: Records) -> str:
    """Write every input table as Parquet. Omitted tables are empty, except for the standard tabs and default routes."""
    folder.mkdir(parents=True, exist_ok=True)
    contents = {
        "report_tabs": REPORT_TABS,
        "default_routes": DEFAULT_ROUTES,
        **overrides,
    }
    for table in TABLE_FIELDS:
        pq.write_table(
            make_arrow_table(table, contents.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def tables(spark: SparkSession, **overrides: Records) -> Tables:
    """Build in-memory input tables with the same defaults as `write_tables`."""
    contents = {
        "report_tabs": REPORT_TABS,
        "default_routes": DEFAULT_ROUTES,
        "legal_referrals": [],
        **overrides,
    }
    return Tables(
        spark,
        **{table: frame(spark, table, records) for table, records in contents.items()},
    )


def make_enrollment(
    client_id: int | None,
    program_name: str | None,
    event_label: str | None = "At Entry",
    **fields,
) -> dict:
    """Build an enrollment export row."""
    return {
        "client_id": client_id,
        "program_name": program_name,
        "event_label": event_label,
        **fields,
    }


def make_archived_enrollment(
    day: int,
    export_no: int,
    client_id: int | None,
    program_name: str = "Ash RRH",
    **fields,
) -> dict:
    """Build an archived export row for a day in May 2026. ``received_at`` defaults to 07:00 on that day."""
    export = {
        "export_date": date(2026, 5, day),
        "export_no": export_no,
        "received_at": datetime(2026, 5, day, 7),
    }
    return {**export, **make_enrollment(client_id, program_name), **fields}


class RawCell(str):
    """Raw XML inserted after a cell's address, for cells that plain values cannot express."""


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NUMBER_FORMATS = ["yyyy\\-mm\\-dd", "0.0 &quot;days&quot;", "[Red]0.00"]


def make_workbook(
    *sheet_rows: Sequence,
    shared: Sequence[str] = (),
    from_1904: bool = False,
    cut: int = 0,
) -> bytes:
    """Build an XLSX file whose first sheet is stored as ``sheet2.xml``.

    Style 1 is a built-in date format, 2 is a custom date format, and 3 and 4 are number formats containing letters.
    ``cut`` truncates the sheet's XML by that many characters.
    """

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def to_column_letters(index: int) -> str:
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            65 + index % 26
        )

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for n, (k, t) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    rows_xml = "".join(
        f'<row r="{n}">{"".join(render_cell(f"{to_column_letters(i)}{n}", value) for i, value in enumerate(values))}</row>'
        for n, values in enumerate(sheet_rows, 1)
        if values
    )
    sheet = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    formats = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for n, code in enumerate(_NUMBER_FORMATS, 164)
    )
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 22, 164, 165, 166))
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/><sheets>'
        '<sheet name="Data" sheetId="2" r:id="r0"/><sheet name="About" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("worksheet", "worksheets/sheet1.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet {_MAIN_XMLNS}><sheetData><row r="2">{render_cell("A2", 1)}</row></sheetData>'
        "</worksheet>",
        "xl/worksheets/sheet2.xml": sheet[: len(sheet) - cut],
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


EXPORT_HEADERS = [
    "Event",
    "Client ID",
    "Program Name",
    "Move-In Date",
    "Case Manager",
    "Last Case Note Date Per Prog",
]
REFERRAL_HEADERS = ["CW Client ID", "Referral Status"]
ROSTER_HEADERS = ["Login Name", "Last Name", "First Name"]


def drop(drop_id: int, files: Mapping[str, bytes | None] | None = None) -> list[dict]:
    """Build the records of a valid file drop. ``files`` adds or overrides contents by 'folder/name'; None omits a file."""
    contents = {
        "enrollments/export.xlsx": make_workbook(
            EXPORT_HEADERS, ["At Entry", 1, "Ash RRH", None, "kim", "2026-04-01"]
        ),
        "referrals/legal.xlsx": make_workbook(REFERRAL_HEADERS, [1, "Approved"]),
        **(files or {}),
    }
    return [
        dict(zip(("folder", "file_name"), path.split("/"), strict=True))
        | {
            "drop_id": drop_id,
            "file_bytes": content,
            "modified_at": datetime(2026, 6, 1),
        }
        for path, content in contents.items()
        if content is not None
    ]
