"""Tests for ingestion from directories and individual paths. All files are synthetic; some are deliberately corrupt."""

import logging
from pathlib import Path

import pytest

from hearthroll.cli import main
from hearthroll.errors import InputError
from hearthroll.operators.drop_checks import get_drop_status
from hearthroll.plans.agencies import report_from_workbooks
from hearthroll.sinks.publication import Publication
from hearthroll.sinks.tabs import read_tabs
from hearthroll.sources.drops import Drops
from hearthroll.sources.files import build_file_manifest, read_drop_folders
from hearthroll.sources.tables import Tables
from hearthroll.streaming.inputs import read_drop_folders_stream
from hearthroll.streaming.intake import WorkbookIntake
from tests.builders import (
    CONFIG,
    EXPORT_HEADERS,
    REFERRAL_HEADERS,
    drop,
    frame,
    make_workbook,
)
from tests.comparing import assert_same_rows
from tests.plain_drops import read_sheets

EXPORT = make_workbook(
    EXPORT_HEADERS, ["At Entry", 7, "Corvane-RRH", "TBD"], ["At Entry", 8, "Elsewhere"]
)
EDGE_CASE_FILES = [
    *drop(1, {"enrollments/_new.xlsx": EXPORT}),
    *drop(2, {"enrollments/new.xlsx": b""}),
    *drop(3, {"masks/rules.xlsx": b""}),
    *drop(4, {"enrollments/.hidden.xlsx": EXPORT}),
    {
        "drop_id": 4,
        "folder": "backup/5/enrollments",
        "file_name": "old.xlsx",
        "file_bytes": EXPORT,
    },
    *drop(
        5, {"enrollments/export.xlsx": None, "enrollments/_50% [é] #1?.xlsx": EXPORT}
    ),
]


@pytest.fixture
def inbox(tmp_path) -> str:
    for file in EDGE_CASE_FILES:
        path = (
            tmp_path
            / "in box"
            / str(file["drop_id"])
            / file["folder"]
            / file["file_name"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return str(tmp_path / "in box")


@pytest.fixture
def pair(tmp_path) -> list[str]:
    (tmp_path / "_export.xlsx").write_bytes(EXPORT)
    (tmp_path / "legal aid.xlsx").write_bytes(
        make_workbook(REFERRAL_HEADERS, [7, "Approved"])
    )
    return [str(tmp_path / "_export.xlsx"), str(tmp_path / "legal aid.xlsx")]


def test_drop_folders_match_export_files_table(spark, inbox):
    folder_df = read_drop_folders(spark, inbox)
    table_df = frame(spark, "export_files", EDGE_CASE_FILES)
    assert folder_df.filter("file_bytes IS NOT NULL").isEmpty()
    assert_same_rows(
        build_file_manifest(folder_df).drop("file_id"),
        build_file_manifest(table_df).drop("file_id"),
    )
    problems = dict(
        get_drop_status(Drops(folder_df)).select("drop_id", "problem").collect()
    )
    assert problems == {
        1: "file_count",
        2: "file_count",
        3: "unreadable",
        4: None,
        5: None,
    }


def test_intake_logs_every_candidate_file(spark, inbox, tmp_path):
    job = WorkbookIntake(
        read_drop_folders_stream(spark, inbox, str(tmp_path / "arrivals")),
        str(tmp_path / "out"),
    )
    assert dict(job.catch_up().groupBy("readable").count().collect()) == {
        True: 11,
        False: 2,
    }


def test_cli_builds_report_from_two_workbook_paths(
    spark, pair, tmp_path, capsys, caplog
):
    with caplog.at_level(logging.INFO, "hearthroll"):
        main(
            ["report", *pair, "--output", str(tmp_path / "out"), "--date", "2026-06-01"]
        )
    report_path = Path(capsys.readouterr().out.strip())
    assert (
        list((tmp_path / "out").iterdir()) == [report_path]
        and report_path.name == "enrollment_report_2026-06-01.xlsx"
    )
    sheets = read_sheets(report_path.read_bytes())
    assert len(sheets) == 17
    cell_values = [text for (row, _), text in sheets["Corvane"].items() if row > 1]
    assert cell_values == ["7", "Corvane-RRH", "Received", "Housed"]
    assert {
        'Tab "All" has 2 rows and 9 columns',
        '"Elsewhere" has 1 rows on no site tab',
    } <= set(caplog.messages)


def test_invalid_workbook_raises_with_file_name_before_writing(spark, pair, tmp_path):
    with pytest.raises(
        InputError,
        match="_export.xlsx: lacks the required headers CW Client ID, Referral Status$",
    ):
        report_from_workbooks(spark, pair[0], pair[0], str(tmp_path / "out"), CONFIG)
    assert not (tmp_path / "out").exists()


def test_daily_job_reads_workbooks_without_input_tables(spark, pair, tmp_path):
    table_args = [
        "--table",
        f"enrollments={pair[0]}",
        "--table",
        f"legal_referrals={pair[1]}",
    ]
    main(
        [
            "daily",
            *table_args,
            "--output",
            str(tmp_path / "out"),
            "--date",
            "2026-06-01",
        ]
    )
    tabs_df = read_tabs(
        Publication.of_date(spark, str(tmp_path / "out"), CONFIG.report_date).read
    )
    actual_df = tabs_df.select("tab_name", "client_id", "housed_status")
    assert sorted(actual_df.collect()) == [
        ("All", 7, "Housed"),
        ("All", 8, ""),
        ("Corvane", 7, "Housed"),
    ]


def test_built_in_tabs_and_routes_match_sample_data(spark, data_dir):
    assert_same_rows(Tables(spark).report_tabs, Tables(spark, data_dir).report_tabs)
    assert_same_rows(
        Tables(spark).default_routes, Tables(spark, data_dir).default_routes
    )
