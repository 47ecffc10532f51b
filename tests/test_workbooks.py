"""Tests for reading and writing workbooks. All files are synthetic, and some are deliberately corrupted."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pytest

from hearthroll import Tables
from hearthroll.operators.drop_checks import (
    get_drop_status,
    explode_findings,
    unparsed_cells,
)
from hearthroll.plans.agencies import (
    deliver_workbooks,
    publish_agency_reports,
    read_drop_tab,
)
from hearthroll.schema import TAB_FIELDS
from hearthroll.sinks.publication import Publication
from hearthroll.sinks.xlsx_package import write_files
from hearthroll.sources.drops import Drops
from hearthroll.sources.files import (
    get_candidate_workbooks,
    get_chosen_files,
    build_file_manifest,
    read_drop_folders,
)
from hearthroll.sources.sheets import decode_cells, decode_headers
from hearthroll.sources.xlsx import read_first_sheet
from tests.builders import (
    CONFIG,
    EXPORT_HEADERS,
    RawCell,
    drop,
    frame,
    tables,
    make_workbook,
)
from tests.plain_drops import expected_from_files, read_sheets


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('t="s"><v>0</v>', " two runs"),
        ('t="s"><v>1</v>', "a\rb _x000D_"),
        ('t="b"><v>1</v>', "True"),
        ('t="e"><v>#REF!</v>', None),
        ('t="str"><f>A1</f><v>cached</v>', "cached"),
        ("><f>A1</f>", None),
        ("><v>12.0</v>", "12"),
        ("><v>1.5E+20</v>", "150000000000000000000"),
        ("><v>0.10000000000000001</v>", "0.10000000000000001"),
        ('s="1"><v>46174.999999</v>', "2026-06-02 00:00:00"),
        ('s="2"><v>59</v>', "1900-02-28 00:00:00"),
        ('s="2"><v>61</v>', "1900-03-01 00:00:00"),
        ('s="2"><v>1e12</v>', "1000000000000"),
        ('s="3"><v>39.5</v>', "39.5"),
        ('s="4"><v>40</v>', "40"),
        ('t="d"><v>2026-06-01T08:30:00Z</v>', "2026-06-01 08:30:00"),
    ],
)
def test_decodes_cell_values_as_text(cell, text):
    shared_strings = [
        "<r><t> two</t></r><r><t> runs</t></r><rPh><t>reading aid</t></rPh>",
        "<t>a_x000D_b _x005F_x000D_</t>",
    ]
    ((_, cells),) = read_first_sheet(
        make_workbook([None, RawCell(cell)], shared=shared_strings)
    )
    assert cells.get(2) == text


def test_dates_use_workbook_date_system():
    content = make_workbook([RawCell('s="1"><v>1.5</v>')], from_1904=True)
    assert list(read_first_sheet(content)) == [(1, {1: "1904-01-02 12:00:00"})]


def test_findings_identify_files_headers_and_rows_without_exposing_values(
    spark, odd_dir
):
    findings = explode_findings(
        get_drop_status(Drops(Tables(spark, odd_dir).export_files))
    ).collect()
    details = {
        (row.drop_id, row.folder, row.finding): f"{row.file_name} {row.detail}"
        for row in findings
    }
    assert (
        details[1, "roster", "several_files"]
        == "B.xlsx is the first by name of 2 files"
    )
    assert details[3, "enrollments", "absent_optional"].endswith(
        "Last Name, Begin Date, PQI Review"
    )
    assert (
        details[6, "roster", "ignored_source"]
        == "users.xlsx lacks the required headers Last Name, First Name"
    )
    assert details[13, "referrals", "missing_columns"].endswith(
        "CW Client ID, Referral Status"
    )
    assert details[14, "enrollments", "bad_client_id"].endswith(
        "in 2 rows, first in row 3"
    )
    assert (
        details[16, "routes", "bad_pattern"]
        == "rules.csv rule 3 holds an invalid regular expression"
    )
    assert not [
        detail for detail in details.values() if "12.5" in detail or "kim" in detail
    ]


def test_publishes_from_drop_folders_with_file_overrides(spark, odd_dir, tmp_path):
    extra_files = {
        "enrollments/~$export.xlsx": b"lock",
        "enrollments/copy (2).xlsx": b"old",
    }
    for file in [*drop(1), *drop(2, extra_files), *drop(3, extra_files)]:
        path = (
            tmp_path / "in" / str(file["drop_id"]) / file["folder"] / file["file_name"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    files_df = read_drop_folders(spark, str(tmp_path / "in"))
    manifest_df = build_file_manifest(files_df).filter(
        "drop_id = 2 AND folder = 'enrollments'"
    )
    assert sorted(manifest_df.select("file_name", "candidate", "chosen").collect()) == [
        ("copy (2).xlsx", True, False),
        ("export.xlsx", True, False),
        ("~$export.xlsx", False, False),
    ]

    (tmp_path / "picked.bin").write_bytes(
        make_workbook(EXPORT_HEADERS, ["At Entry", 77, "Line"])
    )
    inputs = Tables(spark, odd_dir, export_files=files_df)
    overrides = {(2, "enrollments"): str(tmp_path / "picked.bin")}
    publication = publish_agency_reports(
        inputs, str(tmp_path / "out"), CONFIG, overrides, output_name="weekly"
    )
    assert publication.folder == f"{tmp_path}/out/weekly/report_date=2026-06-01"
    assert dict(publication.read("status").select("drop_id", "problem").collect()) == {
        1: None,
        2: None,
        3: "file_count",
    }
    assert sorted(
        publication.read("audit").select("drop_id", "legal_matched").collect()
    ) == [(1, 1), (2, 0)]
    assert publication.read("manifest").filter("row_count = 0").count() == 6
    line_tab_df = read_drop_tab(publication, 2, "Line")
    assert [(row.row_no, row.client_id) for row in line_tab_df.collect()] == [(1, 77)]
    assert not {"first_name", "pqi_review", "housed_status"} & set(line_tab_df.columns)
    assert [
        partition_dir.name
        for partition_dir in Path(publication.path("tabs")).glob("*=*")
    ] == ["part=0"]
    assert publication.read("log").filter("level = 'error'").select(
        "drop_id", "subject"
    ).collect() == [(3, "file_count")]


def test_decoded_size_scales_with_non_empty_cells(spark):
    records = [["At Entry", client_id, "Ash"] for client_id in range(10_000)]
    sparse_workbook = make_workbook(
        [*EXPORT_HEADERS, *[None] * 16_377, "stray"], *records
    )
    long_header_workbook = make_workbook(
        [*EXPORT_HEADERS, *(letter * 32_000 for letter in "abcdefg")], *records
    )
    export_path = "enrollments/export.xlsx"
    drops = [
        drop(1, {export_path: sparse_workbook}),
        drop(2, {export_path: long_header_workbook}),
        drop(3),
    ]
    files_df = frame(
        spark, "export_files", [file for drop_files in drops for file in drop_files]
    )
    assert dict(Drops(files_df).enrollments.groupBy("drop_id").count().collect()) == {
        1: 10_000,
        2: 10_000,
        3: 1,
    }
    assert decode_cells(get_candidate_workbooks(files_df)).toArrow().nbytes < 10_000_000
    assert decode_headers(get_chosen_files(files_df)).count() == 6


def test_file_bytes_are_shuffled_once_and_never_sorted(spark, odd_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "37")
    plan = (
        decode_headers(get_chosen_files(Tables(spark, odd_dir).export_files))
        ._jdf.queryExecution()
        .executedPlan()
    )
    nodes, nodes_with_bytes = [plan], []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes_with_bytes += [node.nodeName()] * (
            "file_bytes" in node.output().toString()
        )
    assert nodes_with_bytes.count("Exchange") == 1 and "Sort" not in nodes_with_bytes


def test_rerun_reports_stale_workbook(spark, tmp_path):
    deliver_workbooks(
        tables(spark, export_files=drop(1) + drop(2)), str(tmp_path), CONFIG
    )
    incomplete_drop = drop(2, {"referrals/legal.xlsx": None})
    deliver_workbooks(
        tables(spark, export_files=drop(1) + incomplete_drop), str(tmp_path), CONFIG
    )
    findings_df = Publication.of_date(
        spark, f"{tmp_path}/log", CONFIG.report_date
    ).read("findings")
    stale_df = findings_df.filter("finding = 'stale_workbook'").select(
        "drop_id", "folder", "file_name"
    )
    assert stale_df.collect() == [(2, "drop_id=2", "enrollment_report_2026-06-01.xlsx")]


def test_writes_sheet_larger_than_zip64_threshold(tmp_path, monkeypatch):
    monkeypatch.setattr("zipfile.ZIP64_LIMIT", 20_000)
    sheet_header = {
        "tab_name": "All",
        "xml": "<sheetData>",
        "last_column": "A",
        "most_bytes": 100_000,
    }
    fragment = {
        "drop_id": 1,
        "sheet_no": 1,
        "head": sheet_header,
        "xml": "<row><c><v>1</v></c></row>",
        "highlighted": False,
    }
    list(
        write_files(
            tmp_path.as_uri(),
            "big.xlsx",
            False,
            [pa.RecordBatch.from_pylist([fragment] * 2001)],
        )
    )
    assert len(list(read_first_sheet((tmp_path / "big.xlsx").read_bytes()))) == 2000


def test_unparsed_cell_counts_exclude_rejected_workbooks(spark):
    def make_export(client_id):
        return {
            "enrollments/export.xlsx": make_workbook(
                EXPORT_HEADERS, ["At Entry", client_id, "Ash", "TBD"]
            )
        }

    drops = Drops(
        frame(
            spark, "export_files", drop(1, make_export(12)) + drop(2, make_export(12.5))
        )
    )
    assert unparsed_cells(drops).collect() == [(1, "Move-In Date", 1, 2)]


def test_written_workbooks_match_report_cell_by_cell(spark, odd_dir, tmp_path):
    def to_cell_text(value):
        if isinstance(value, date):
            return (
                f"{value} 00:00:00"
                if value.year > 1900
                else f"{value:%m/%d}/{value.year:04d}"
            )
        return str(value).removesuffix(".0") if isinstance(value, float) else str(value)

    expected_rows = expected_from_files(odd_dir)["site_reports_from_workbooks"]
    column_by_header = {field.header: field.name for field in TAB_FIELDS}
    for sheet in deliver_workbooks(
        Tables(spark, odd_dir), str(tmp_path), CONFIG
    ).collect():
        expected_cells = {
            (1, col_no): header for col_no, header in enumerate(sheet.headers, 1)
        }
        for row in expected_rows:
            if (row["drop_id"], row["tab_name"]) == (sheet.drop_id, sheet.tab_name):
                values = enumerate(
                    (row[column_by_header[header]] for header in sheet.headers), 1
                )
                expected_cells |= {
                    (row["row_no"] + 1, col_no): to_cell_text(value)
                    for col_no, value in values
                    if value not in (None, "")
                }
        assert (
            list(read_sheets(Path(sheet.file).read_bytes()).values())[
                sheet.sheet_no - 1
            ]
            == expected_cells
        )


def test_workbooks_are_formatted_and_overwritten_on_rerun(spark, tmp_path):
    routes_csv = "tab_name,match_type,match_value\n" + "".join(
        f"{tab},prefix,A\n" for tab in ("ash", "a/b", "x" * 40)
    )
    inputs = tables(
        spark, export_files=drop(5, {"routes/rules.csv": routes_csv.encode()})
    )
    output_dir = tmp_path / "with space"
    deliver_workbooks(inputs, str(output_dir), replace(CONFIG, overdue_after_days=90))
    deliver_workbooks(inputs, str(output_dir), CONFIG)

    (file,) = output_dir.glob("drop_id=*/*")
    assert file == output_dir / "drop_id=5" / "enrollment_report_2026-06-01.xlsx"
    assert list(read_sheets(file.read_bytes())) == [
        "All",
        "Ash",
        "Line",
        "Pond",
        "Idle",
        "a_b",
        "ash (2)",
        "x" * 31,
    ]
    with ZipFile(file) as package:
        sheet, styles = (
            package.read(part).decode()
            for part in ("xl/worksheets/sheet1.xml", "xl/styles.xml")
        )
    assert (
        '<col min="1" max="1" width="11"' in sheet
        and '<col min="2" max="2" width="42"' in sheet
    )
    assert (
        's="3"><v>61</v>' in sheet
        and 'state="frozen"' in sheet
        and '<autoFilter ref="A1:I2"/>' in sheet
    )
    assert 'formatCode="mm/dd/yyyy"' in styles


def test_xml_special_and_control_characters_round_trip(spark, tmp_path):
    escaped_cell = RawCell(
        't="inlineStr"><is><t>&lt;a&gt; &amp; _x0007__x000D_ _x005F_x000A_</t></is>'
    )
    export = make_workbook(EXPORT_HEADERS, ["At Entry", 1, escaped_cell])
    inputs = tables(spark, export_files=drop(1, {"enrollments/export.xlsx": export}))
    output_bytes = Path(
        deliver_workbooks(inputs, str(tmp_path), CONFIG).first().file
    ).read_bytes()
    assert dict(read_first_sheet(output_bytes))[2][2] == "<a> & \x07\r _x000A_"
