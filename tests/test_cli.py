"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthroll.cli import main
from hearthroll.sinks.publication import Publication
from hearthroll.sinks.tabs import read_tabs
from hearthroll.streaming.upserts import UpsertTable
from tests.builders import (
    ROSTER_HEADERS,
    make_arrow_table,
    drop,
    make_enrollment,
    make_workbook,
    write_tables,
)


def test_query_uses_date_option(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "in", enrollments=[make_enrollment(1, "Ash", days_since_recert=10.0)]
    )
    main(
        [
            "query",
            "recert_date",
            "--input",
            input_dir,
            "--date",
            "2030-01-11",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_table = pq.read_table(capsys.readouterr().out.strip(), partitioning=None)
    assert output_table.to_pylist() == [
        {"src_row": 1, "last_recert_date": date(2030, 1, 1)}
    ]


def test_daily_job_falls_back_to_defaults_when_table_is_disabled(
    spark, odd_dir, tmp_path
):
    main(
        [
            "daily",
            "--input",
            odd_dir,
            "--date",
            "2030-01-11",
            "--output",
            str(tmp_path),
            "--table",
            "mask_rules=",
        ]
    )
    assert Publication.of_date(spark, str(tmp_path), date(2030, 1, 11)).notes == {
        "fallbacks": ["default_masks"]
    }


def test_daily_job_reads_xlsx_and_csv_table_overrides(spark, tmp_path):
    override_files = {
        "staff_roster.xlsx": make_workbook(ROSTER_HEADERS, ["kim", "Kim", "Bo"]),
        "mask_rules.xlsx": make_workbook(
            ["Program Name", "Connection With SOAR"], ["Ash", "No"]
        ),
        "routing_rules.csv": b"tab_name,match_type,match_value\nTrees,prefix,Ash\n",
    }
    input_dir = write_tables(
        tmp_path / "in", enrollments=[make_enrollment(1, "Ash", assigned_staff="kim")]
    )
    args = [
        "daily",
        "--input",
        input_dir,
        "--date",
        "2030-01-11",
        "--output",
        str(tmp_path / "out"),
    ]
    for name, content in override_files.items():
        (tmp_path / name).write_bytes(content)
        args += ["--table", f"{name.partition('.')[0]}={tmp_path / name}"]
    main(args)
    tabs_df = read_tabs(
        Publication.of_date(spark, str(tmp_path / "out"), date(2030, 1, 11)).read
    )
    actual_df = tabs_df.select("tab_name", "assigned_staff", "soar_connection")
    assert sorted(actual_df.collect()) == [
        ("All", "Kim, Bo", ""),
        ("Trees", "Kim, Bo", ""),
    ]

    (tmp_path / "mask_rules.xlsx").write_bytes(b"a made-up file that is no workbook")
    with pytest.raises(SystemExit, match="mask_rules.xlsx cannot be decoded"):
        main(args)


def test_stream_ingests_drops_from_landing_directory(spark, odd_dir, tmp_path):
    roster_dir = tmp_path / "drops" / "3" / "roster"
    roster_dir.mkdir(parents=True)
    (roster_dir / "users.xlsx").write_bytes(make_workbook(ROSTER_HEADERS, ["kim"]))
    path_args = [
        "--input",
        odd_dir,
        "--landing",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    main(["stream", "stream_workbook_intake", *path_args])
    assert pq.read_table(tmp_path / "out" / "rows" / "part=cells")[
        "cell_text"
    ].to_pylist() == ["kim"]


def test_resumed_stream_preserves_report_date(spark, odd_dir, tmp_path):
    (tmp_path / "enrollments").mkdir()
    args = [
        "stream",
        "stream_enrollment_report",
        "--input",
        odd_dir,
        "--landing",
        str(tmp_path),
    ]
    args += ["--output", str(tmp_path / "out")]
    for client_id, options in enumerate([["--date", "2020-01-11"], []]):
        enrollments = make_arrow_table(
            "enrollments", [make_enrollment(client_id, "Ash", last_note="2020-01-01")]
        )
        pq.write_table(enrollments, tmp_path / "enrollments" / f"{client_id}.parquet")
        main([*args, *options])
    actual_df = UpsertTable(spark, str(tmp_path / "out"), ["client_id"]).read()
    assert [row.days_no_contact for row in actual_df.collect()] == [10, 10]
    with pytest.raises(SystemExit, match="reports on 2020-01-11"):
        main([*args, "--date", "2020-01-30"])


def test_workbooks_from_explicit_files(spark, tmp_path):
    args = [
        "workbooks",
        "--input",
        write_tables(tmp_path / "in"),
        "--date",
        "2030-01-11",
        "--name",
        "weekly",
    ]
    for file in drop(1):
        (tmp_path / file["file_name"]).write_bytes(file["file_bytes"])
        args += ["--file", f"1/{file['folder']}={tmp_path / file['file_name']}"]
    main([*args, "--output", str(tmp_path / "out")])
    assert (tmp_path / "out" / "drop_id=1" / "weekly_2030-01-11.xlsx").exists()


def test_invalid_input_exits_with_error_message(spark, tmp_path):
    input_dir = write_tables(tmp_path, mask_rules=[(4, "(", "contains")])
    with pytest.raises(SystemExit, match="Invalid regular expression in mask rule 4"):
        main(["query", "mask_fields", "--input", input_dir])


def test_list_prints_description_for_every_query(capsys):
    main(["list"])
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
