"""Naive reference implementation of the workbook jobs, processing one drop at a time in plain Python and DuckDB."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow.parquet as pq

from hearthroll.queries.sql import equivalent_sql
from tests.builders import make_arrow_table
from tests.comparing import connect
from tests.plain_layouts import FILE_COLUMNS, MISSING_TOKENS, get_display_columns
from tests.plain_values import number, strip_whitespace, parse_timestamp, whole

ENROLLMENT_FIELDS = FILE_COLUMNS["enrollments"]


def read_sheets(content: bytes) -> dict[str, dict[tuple[int, int], str]]:
    """Return the non-empty cells of every sheet, keyed by sheet name and then by (row, column)."""
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part in package.namelist()
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_codes = {
        f.getAttribute("numFmtId"): f.getAttribute("formatCode")
        for f in find_elements("xl/styles.xml", "numFmt")
    }
    styles = find_elements("xl/styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    format_ids = [style.getAttribute("numFmtId") for style in styles]
    epoch = (
        datetime(1904, 1, 1)
        if b'date1904="1"' in package.read("xl/workbook.xml")
        else datetime(1899, 12, 30)
    )
    parts = {
        r.getAttribute("Id"): r.getAttribute("Target")
        for r in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }

    def decode_cell(cell: minidom.Element) -> str:
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type or not value:
            return {
                "inlineStr": get_text(cell, "t"),
                "b": str(value == "1"),
                "str": value,
            }.get(cell_type, "")
        format_id = format_ids[int(cell.getAttribute("s") or 0)]
        if format_id in ("14", "22") or "yy" in format_codes.get(format_id, ""):
            return str(epoch + timedelta(seconds=round(number(value) * 86400)))
        return str(number(value)) if number(value).denominator == 1 else value

    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = find_elements(
            "xl/" + parts[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        )
        values = {
            (
                int(c.getAttribute("r")[1:]),
                ord(c.getAttribute("r")[0]) - 64,
            ): decode_cell(c)
            for c in cells
        }
        sheets[sheet.getAttribute("name")] = {
            coord: text for coord, text in values.items() if text
        }
    return sheets


class DecodedFile:
    """The headers and cells decoded from one input workbook or CSV file."""

    def __init__(self, file: dict):
        self.fields = FILE_COLUMNS[file["folder"]]
        self.name = file["file_name"]
        self.has_rivals = False
        self.readable = True
        self.headers = {}
        self.cells = {}
        try:
            if file["folder"] == "routes":
                records = [
                    r
                    for r in csv.reader(
                        io.StringIO(file["file_bytes"].decode(), newline="")
                    )
                    if r
                ]
                self.headers = dict(enumerate(records[0] if records else [], 1))
                self.cells = {
                    (n, c): text
                    for n, r in enumerate(records[1:], 2)
                    for c, text in enumerate(r, 1)
                }
                self.readable = not self.cells or self.is_complete
            else:
                cells = next(iter(read_sheets(file["file_bytes"]).values()))
                self.headers = {
                    column: strip_whitespace(text)
                    for (row, column), text in cells.items()
                    if row == 1
                }
                self.cells = {
                    coord: text
                    for coord, text in cells.items()
                    if coord[0] > 1 and text not in MISSING_TOKENS
                }
        except (zipfile.BadZipFile, ExpatError, UnicodeDecodeError):
            self.readable = False

    def column_of(self, header: str) -> int | None:
        return min(
            (column for column, text in self.headers.items() if text == header),
            default=None,
        )

    @property
    def is_complete(self) -> bool:
        return all(
            self.column_of(field.header) for field in self.fields if field.required
        )

    @property
    def rows(self) -> dict[int, dict]:
        row_numbers = sorted({row for row, _ in self.cells}) if self.is_complete else []
        return {
            n: {
                f.name: self.cells.get((n, self.column_of(f.header)))
                for f in self.fields
            }
            for n in row_numbers
        }


def expected_from_files(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of every query over the export_files table, keyed by query name."""
    results = defaultdict(list)
    files_by_drop = defaultdict(list)
    for file in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist():
        files_by_drop[file["drop_id"]].append(file)
    for drop_id, files in files_by_drop.items():
        selected_files = _choose_files(files, results)
        with connect(data_dir, ["default_routes", "report_tabs"]) as connection:
            drop_results = _run_drop(selected_files, connection)
        required_files = {
            folder: file
            for folder, file in selected_files.items()
            if folder in ("enrollments", "referrals")
        }
        with connect(data_dir, ["default_routes", "report_tabs"]) as connection:
            required_only_results = (
                drop_results
                if required_files == selected_files
                else _run_drop(required_files, connection)
            )
        for name, records in (
            drop_results
            | {"report_from_two_workbooks": required_only_results.get("sheet_rows", [])}
        ).items():
            results[name] += [{"drop_id": drop_id, **record} for record in records]
    return results


def _is_candidate(file: dict) -> bool:
    name = file["file_name"]
    if file["folder"] in ("enrollments", "referrals", "roster"):
        return name.endswith(".xlsx") and not name.startswith(("~$", "."))
    return (file["folder"], name) in (("masks", "rules.xlsx"), ("routes", "rules.csv"))


def _choose_files(
    files: list[dict], results: dict[str, list]
) -> dict[str, DecodedFile]:
    selected_files = {}
    for file in files:
        file_id, folder = file["file_id"], file["folder"]
        metadata = {"file_id": file_id, "drop_id": file["drop_id"], "folder": folder}
        candidates = sorted(
            other["file_name"]
            for other in files
            if other["folder"] == folder and _is_candidate(other)
        )
        is_selected = candidates[:1] == [file["file_name"]] and (
            len(candidates) == 1 or folder == "roster"
        )
        results["select_exports"].append(
            metadata
            | {
                "file_name": file["file_name"],
                "size_bytes": len(file["file_bytes"]),
                "candidate": _is_candidate(file),
            }
            | {"candidates_in_folder": len(candidates), "chosen": is_selected}
        )
        if not _is_candidate(file):
            continue
        decoded = DecodedFile(file)
        if is_selected:
            selected_files[folder], decoded.has_rivals = decoded, len(candidates) > 1
        if folder == "routes":
            continue
        results["scan_workbooks"] += [
            {
                "file_id": file_id,
                "sheet_row": r,
                "column_no": c,
                "header": decoded.headers.get(c, ""),
                "cell_text": text,
            }
            for (r, c), text in decoded.cells.items()
        ]
        counts = {
            "data_rows": len({row for row, _ in decoded.cells}),
            "cell_count": len(decoded.cells),
        }
        results["stream_workbook_intake"].append(
            metadata
            | {"readable": decoded.readable}
            | (counts if decoded.readable else dict.fromkeys(counts))
        )
        for field in decoded.fields if is_selected and decoded.readable else ():
            column = decoded.column_of(field.header)
            on_missing_required = (
                "fail" if folder in ("enrollments", "referrals") else "ignore_source"
            )
            results["require_columns"].append(
                {
                    "drop_id": file["drop_id"],
                    "folder": folder,
                    "header": field.header,
                    "file_id": file_id,
                }
                | {"present": bool(column), "column_no": column}
                | {"if_absent": on_missing_required if field.required else "continue"}
            )
    return selected_files


def _parse_enrollment(raw_row: dict) -> dict:
    parsers = {
        "bigint": whole,
        "int": lambda text: whole(text, 32),
        "double": lambda text: None if number(text) is None else float(number(text)),
        "date": lambda text: parse_timestamp(text) and parse_timestamp(text).date(),
        "string": lambda text: text,
    }
    return {
        field.name: parsers[field.type](raw_row[field.name])
        for field in ENROLLMENT_FIELDS
    }


def _is_valid_regex(text: str) -> bool:
    try:
        return bool(re.compile(text))
    except re.error:
        return False


def _make_message(
    kind: str, subject: str | None, level="warning", rows=None, columns=None
) -> dict:
    counts = {"row_count": rows, "column_count": columns}
    return {"kind": kind, "subject": subject, "level": level, **counts, "message": True}


def _format_cell(value: object) -> str:
    if isinstance(value, date):
        return f"{value:%m/%d}/{value.year:04d}"
    if isinstance(value, float):
        return f"{Decimal(repr(value + 0.0)).normalize():f}"
    return "" if value is None else str(value)


def _run_drop(
    selected_files: dict[str, DecodedFile], connection: duckdb.DuckDBPyConnection
) -> dict[str, list[dict]]:
    def run_query(name: str) -> list[dict]:
        return connection.sql(equivalent_sql(name)).to_arrow_table().to_pylist()

    raw_rows = {
        folder: selected_files[folder].rows if folder in selected_files else {}
        for folder in FILE_COLUMNS
    }
    export = selected_files.get("enrollments")
    missing_columns = [
        field.name
        for field in ENROLLMENT_FIELDS
        if export and not export.column_of(field.header)
    ]
    office_default = (
        {"office_location": ""} if "office_location" in missing_columns else {}
    )
    has_invalid_id = any(
        row["client_id"] and whole(row["client_id"]) is None
        for row in raw_rows["enrollments"].values()
    )
    enrollments = [
        {
            "sheet_row": n,
            **_parse_enrollment(row),
            **office_default,
            "has_move_in": row["move_in_date"] is not None,
        }
        for n, row in raw_rows["enrollments"].items()
        if not has_invalid_id
    ]
    routes = [
        {"rule_no": n - 1, **{k: v or "" for k, v in row.items()}}
        for n, row in raw_rows["routes"].items()
    ]
    masks = [
        {"sheet_row": n, "program_pattern": strip_whitespace(row["program_pattern"])}
        | {"match_type": strip_whitespace(row["match_type"]).lower() or "exact"}
        | {
            k: strip_whitespace(v).lower() not in ("no", "n", "false", "0")
            for k, v in row.items()
            if k.startswith("show_")
        }
        for n, row in raw_rows["masks"].items()
        if strip_whitespace(row["program_pattern"])
    ]
    for table, records in {
        "enrollments": enrollments,
        "enrollment_archive": [],
        "legal_referrals": raw_rows["referrals"].values(),
        "staff_roster": raw_rows["roster"].values(),
        "mask_rules": raw_rows["masks"].values(),
        "routing_rules": routes,
    }.items():
        connection.from_arrow(make_arrow_table(table, records)).create(table)

    roster = run_query("roster_last_wins")
    approved_clients = {
        row["client_id"]
        for row in run_query("triage_referrals")
        if row["outcome"] == "received"
    }
    patterns = [
        rule["program_pattern"] for rule in masks if rule["match_type"] == "contains"
    ] + [
        rule["match_value"]
        for rule in routes
        if re.fullmatch("(location_|exclude_|require_)?contains", rule["match_type"])
        and strip_whitespace(rule["tab_name"])
        and rule["tab_name"] != "All"
    ]
    required_files = [
        selected_files.get("enrollments"),
        selected_files.get("referrals"),
    ]
    error_flags = {
        "file_count": not all(required_files),
        "unreadable": not all(file.readable for file in selected_files.values()),
        "missing_columns": not all(
            file and file.is_complete for file in required_files
        ),
        "bad_client_id": has_invalid_id,
        "bad_pattern": not all(map(_is_valid_regex, patterns)),
    }
    error = next((name for name, failed in error_flags.items() if failed), None)
    source_flags = {
        "uses_roster": bool(roster),
        "uses_masks": bool(masks),
        "uses_routes": bool(routes),
    }
    parsed_rows = {
        n: _parse_enrollment(row) for n, row in raw_rows["enrollments"].items()
    }
    parse_failures = {
        field.header: [
            n
            for n, row in raw_rows["enrollments"].items()
            if row[field.name] and parsed_rows[n][field.name] is None
        ]
        for field in ENROLLMENT_FIELDS
        if not has_invalid_id
    }
    results = {
        "unparsed_cells": [
            {"header": h, "cells": len(row_nos), "first_row": min(row_nos)}
            for h, row_nos in parse_failures.items()
            if row_nos
        ],
        "load_enrollments": enrollments,
        "load_referrals": [
            {"client_id": client, "legal_assistance": "Received"}
            for client in approved_clients
        ],
        "load_roster": roster,
        "load_mask_rules": masks,
        "load_routing_rules": routes,
        "check_drops": [
            {
                "runnable": not error,
                "problem": error,
                **(dict.fromkeys(source_flags) if error else source_flags),
            }
        ],
    }
    if error:
        return results | {"run_warnings": [_make_message("refused", error, "error")]}

    # src_row is positional here. Map deduplicated rows back to the loaded rows, as only those flag an unparseable move-in date.
    deduplicated = {
        (r["client_id"], r["program_name"]): enrollments[r["src_row"] - 1]
        for r in run_query("dedup_enrollments")
    }
    report_rows = run_query("site_reports")
    for row in report_rows:
        row.update(dict.fromkeys(set(missing_columns) - {"office_location"}))
        if (
            row["housed_status"]
            and deduplicated[row["client_id"], row["program_name"]]["has_move_in"]
        ):
            row["housed_status"] = "Housed"
    sheets, sheet_rows = [], []
    for sheet_no, tab in enumerate(
        sorted(run_query("tab_catalog"), key=lambda tab: tab["tab_order"]), 1
    ):
        tab_rows = [row for row in report_rows if row["tab_name"] == tab["tab_name"]]
        sheet, headers = {
            "sheet_no": sheet_no,
            "tab_name": tab["tab_name"],
        }, get_display_columns(tab["layout"], missing_columns)
        overdue_count = sum((row["days_no_contact"] or 0) > 30 for row in tab_rows)
        sheets.append(
            sheet
            | {
                "headers": list(headers.values()),
                "row_count": len(tab_rows),
                "overdue_cells": overdue_count,
            }
        )
        for row in [headers | {"row_no": 0}, *tab_rows]:
            sheet_rows.append(
                sheet
                | {
                    "row_no": row["row_no"],
                    "cells": [_format_cell(row[name]) for name in headers],
                }
            )
    tab_counts = Counter((row["client_id"], row["program_name"]) for row in report_rows)
    unrouted_counts = Counter(
        program for (_, program), count in tab_counts.items() if count == 1
    )
    messages = [
        *(
            _make_message(
                "tab_size",
                tab["tab_name"],
                "info",
                tab["row_count"],
                len(tab["headers"]),
            )
            for tab in sheets
        ),
        *(
            _make_message("uncovered_program", p["program_name"], rows=p["survivors"])
            for p in run_query("uncovered_programs")
        ),
        *(
            _make_message("unrouted_program", program, rows=count)
            for program, count in unrouted_counts.items()
        ),
        *(
            _make_message("absent_column", field.header)
            for field in ENROLLMENT_FIELDS
            if field.name in missing_columns
        ),
        *(
            _make_message("several_rosters", file.name)
            for file in selected_files.values()
            if file.has_rivals
        ),
        *(
            _make_message("ignored_source", folder)
            for folder, file in selected_files.items()
            if folder != "routes" and not file.is_complete
        ),
    ]
    return results | {
        "site_reports_from_workbooks": report_rows,
        "write_report_workbooks": sheets,
        "sheet_rows": sheet_rows,
        "run_warnings": messages,
        "audit_drops": [
            {
                "enrollment_columns": sum(map(bool, export.headers.values())),
                **run_query("run_audit")[0],
            }
        ],
    }
