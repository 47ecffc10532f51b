"""Tests for batch job output, reruns and recovery from interruptions."""

import csv
import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthroll import Tables
from hearthroll.errors import MissingColumnsError
from hearthroll.plans.backfill import backfill, compute_control_totals
from hearthroll.plans.daily import publish_csv_tabs, publish_site_reports
from hearthroll.plans.enrollment_state import EnrollmentState, update_enrollment_state
from hearthroll.plans.retention import (
    folders_to_expire,
    build_inventory,
    purge_departed,
    read_stored_tables,
)
from hearthroll.queries.quality import quarantine_enrollments
from hearthroll.sinks.csv_tabs import read_csv_tabs
from hearthroll.sinks.publication import Publication, publish, published_dates
from hearthroll.sinks.tabs import read_tabs
from tests.builders import (
    CONFIG,
    make_archived_enrollment,
    make_enrollment,
    frame,
    tables,
    write_tables,
)
from tests.comparing import assert_same_rows, query_expected_rows, rows


def test_failed_run_preserves_previous_publication(spark, tmp_path):
    first_run = publish(str(tmp_path), kept=spark.range(2), other=spark.range(1))
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        publish(str(tmp_path), kept=spark.range(5), other=failing_df)
    assert Publication(spark, str(tmp_path)).read("kept").count() == 2

    third_run = publish(str(tmp_path), kept=spark.range(3))
    assert Publication(spark, str(tmp_path)).names == ["kept"]
    assert (
        len(third_run.superseded_runs()) == 2 and Path(first_run.path("kept")).exists()
    )


def test_rerun_overwrites_only_its_report_date(spark, tmp_path):
    def read_tab_names(report_date):
        return {
            row.tab_name
            for row in read_tabs(
                Publication.of_date(spark, str(tmp_path), report_date).read
            ).collect()
        }

    export = [make_enrollment(1, "Ash RRH")]
    original_inputs = tables(
        spark, enrollments=export, routing_rules=[(1, "Stale", "prefix", "Ash")]
    )
    yesterday_config = replace(CONFIG, report_date=date(2026, 5, 31))
    publish_site_reports(original_inputs, str(tmp_path), yesterday_config)
    publish_site_reports(original_inputs, str(tmp_path), CONFIG)
    updated_inputs = tables(spark, enrollments=export, routing_rules=[], mask_rules=[])
    rerun = publish_site_reports(updated_inputs, str(tmp_path), CONFIG)
    assert rerun.notes["fallbacks"] == ["raw_logins", "default_masks", "default_routes"]
    assert read_tab_names(CONFIG.report_date) == {"All", "Ash"}
    assert read_tab_names(yesterday_config.report_date) == {"All", "Stale"}


def test_nothing_is_written_if_a_required_column_is_missing(spark, odd_dir, tmp_path):
    referrals = frame(spark, "legal_referrals", []).drop("referral_status")
    with pytest.raises(MissingColumnsError, match="referral_status"):
        publish_site_reports(
            Tables(spark, odd_dir, legal_referrals=referrals), str(tmp_path), CONFIG
        )
    assert not list(tmp_path.iterdir())


def test_csv_pages_are_ordered_and_readable_by_standard_parser(
    spark, odd_dir, tmp_path
):
    publication = publish_csv_tabs(
        Tables(spark, odd_dir), str(tmp_path), CONFIG, rows_per_page=20
    )
    expected = query_expected_rows(odd_dir, "export_tabs_csv")
    assert_same_rows(read_csv_tabs(publication), expected)
    expected.sort(key=lambda record: record["row_no"])
    for tab in publication.read("manifest").collect():
        header, *records = (
            record["cells"] for record in expected if record["tab_name"] == tab.tab_name
        )
        for page, start in enumerate(range(0, max(len(records), 1), 20)):
            (file,) = Path(
                publication.path(f"{tab.layout}_csv"), f"tab={tab.tab}", f"page={page}"
            ).glob("*.csv")
            with file.open(encoding="utf-8", newline="") as lines:
                assert list(csv.reader(lines)) == [header, *records[start : start + 20]]


def test_tabs_omit_columns_missing_from_export(spark, odd_dir, tmp_path):
    export = Tables(spark, odd_dir).enrollments.drop("first_name", "days_since_recert")
    publication = publish_site_reports(
        Tables(spark, odd_dir, enrollments=export), str(tmp_path), CONFIG
    )
    output_columns = publication.read("location_tabs").drop("tab", "row_no").columns
    assert (
        len(output_columns) == 19
        and output_columns[9] == "office_location"
        and "last_recert_date" in output_columns
    )
    assert (
        publication.read("manifest").filter("layout = 'location'").first().columns
        == output_columns
    )


def test_quarantine_puts_every_row_in_exactly_one_output(
    spark, odd_dir, data_dir, tmp_path
):
    quarantine_enrollments(spark, data_dir, str(tmp_path))
    quarantine_enrollments(spark, odd_dir, str(tmp_path))
    output_dir = Publication(spark, str(tmp_path)).path("enrollments")
    accepted_df, rejected_df = (
        spark.read.parquet(f"{output_dir}/outcome={outcome}")
        for outcome in ("accepted", "rejected")
    )
    assert_same_rows(
        accepted_df.unionByName(rejected_df).drop("reasons"),
        Tables(spark, odd_dir).enrollments,
    )
    assert rejected_df.count() == len(
        query_expected_rows(odd_dir, "quarantine_enrollments")
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Make the job fail just before its nth commit, with its data already written."""

    def inject_failure(commit_number):
        original_commit = Publication._commit
        call_counter = iter(range(1, 1000))

        def commit_or_fail(*args):
            if next(call_counter) == commit_number:
                raise InterruptedError
            original_commit(*args)

        monkeypatch.setattr(Publication, "_commit", commit_or_fail)

    return inject_failure


def test_backfill_resumes_and_reprocesses_revised_exports(
    spark, tmp_path, stop_at_commit
):
    output_dir = str(tmp_path / "out")
    archive = [
        make_archived_enrollment(day, 1, client)
        for day in (4, 11, 18)
        for client in (1, 2)
    ]
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        backfill(
            tables(spark, enrollment_archive=archive),
            output_dir,
            CONFIG,
            dates_per_pass=2,
        )
    assert [day.day for day in published_dates(spark, output_dir)] == [4]
    assert [
        day.day
        for day in backfill(
            tables(spark, enrollment_archive=archive), output_dir, CONFIG
        )
    ] == [11, 18]

    revised_inputs = tables(
        spark, enrollment_archive=[*archive, make_archived_enrollment(11, 2, 3, "Line")]
    )
    assert [day.day for day in backfill(revised_inputs, output_dir, CONFIG)] == [11]
    assert backfill(revised_inputs, output_dir, CONFIG) == []
    totals = (
        compute_control_totals(spark, output_dir, CONFIG)
        .filter("row_count > 0")
        .collect()
    )
    assert sorted(
        (row.export_date.day, row.tab_name, row.row_count) for row in totals
    ) == [
        *[(4, "All", 2), (4, "Ash", 2)],
        *[(11, "All", 1), (11, "Line", 1)],
        *[(18, "All", 2), (18, "Ash", 2)],
    ]


def test_state_handles_interruptions_and_late_or_revised_exports(
    spark, tmp_path, stop_at_commit
):
    def update_state(archive):
        return update_enrollment_state(
            frame(spark, "enrollment_archive", archive), str(tmp_path / "state")
        )

    def update_and_verify(archive, label):
        expected = query_expected_rows(
            write_tables(tmp_path / label, enrollment_archive=archive),
            "upsert_enrollment_state",
        )
        assert_same_rows(update_state(archive).read(), expected)

    late_export = [
        make_archived_enrollment(11, 1, client, received_at=datetime(2026, 5, 30))
        for client in (1, 2)
    ]
    archive = [
        make_archived_enrollment(4, 1, 1),
        make_archived_enrollment(18, 1, 1, assigned_staff="new"),
        *late_export,
    ]
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        update_state(archive)
    interrupted_state = EnrollmentState(spark, str(tmp_path / "state"))
    assert list(interrupted_state.merged) == ["2026-05-04", "2026-05-18"]
    assert [row["exports_seen"] for row in rows(interrupted_state.read())] == [2]

    update_and_verify(archive, "resumed")
    update_and_verify(archive, "repeated")
    update_and_verify(
        [
            *archive,
            make_archived_enrollment(11, 2, 3),
            make_archived_enrollment(25, 1, None),
        ],
        "retaken",
    )


def test_upsert_writes_only_incoming_enrollments(spark, tmp_path):
    archive = [make_archived_enrollment(4, 1, client) for client in range(50)] + [
        make_archived_enrollment(11, 1, 1),
        make_archived_enrollment(18, 1, 2),
    ]
    state = update_enrollment_state(
        frame(spark, "enrollment_archive", archive), str(tmp_path)
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 52
    )
    assert [row.client_id for row in state.read().filter("active").collect()] == [2]


def test_daily_job_logs_tab_sizes_and_programs_without_rules(spark, tmp_path, caplog):
    export = [make_enrollment(71234, "Ash SSVF"), make_enrollment(71235, "Pilot")]
    with caplog.at_level(logging.INFO, "hearthroll"):
        publish_site_reports(
            tables(spark, enrollments=export, mask_rules=[(1, "Ash SSVF")]),
            str(tmp_path),
            CONFIG,
        )
    assert (
        'Tab "Line" has 0 rows and 13 columns' in caplog.messages
        and "7123" not in caplog.text
    )
    assert [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ][1:] == [
        'No mask rule covers "Pilot" (1 rows)',
        '"Pilot" has 1 rows on no site tab',
    ]


def test_purge_removes_departed_clients_from_all_files(spark, tmp_path, stop_at_commit):
    archive = [
        make_archived_enrollment(4, 1, client) for client in (1, 1, 2, 3, None)
    ] + [make_archived_enrollment(11, 1, 2)]
    referrals = frame(
        spark, "legal_referrals", [(1, "1.0"), (2, "1.5"), (3, "9")]
    ).selectExpr("*", "'' AS remarks")
    source_tables = {
        "enrollment_archive": frame(spark, "enrollment_archive", archive),
        "legal_referrals": referrals,
    }
    current_export = frame(spark, "enrollments", [make_enrollment(3, "Ash")])

    def purge(sources, store_name, cutoff_day):
        return purge_departed(
            Tables(spark, enrollments=current_export, **sources),
            str(tmp_path / store_name),
            date(2026, 5, cutoff_day),
        )

    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        purge(source_tables, "store", 11)
    purge(source_tables, "store", 11)
    store = purge(source_tables, "store", 11)
    assert sorted(store.read("removed").collect()) == [
        ("enrollment_archive", 2, 1),
        ("legal_referrals", 1, 1),
    ]
    assert_same_rows(store.read("legal_referrals"), referrals.filter("src_row > 1"))
    rows_on_disk = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert not [
        row
        for row in rows_on_disk
        if row.get("client_id") == 1 or row.get("client_ref") == "1.0"
    ]

    assert (
        purge(read_stored_tables(store), "later", 18).read("enrollment_archive").count()
        == 2
    )


def test_later_cutoff_purges_existing_store(
    spark, data_dir, tmp_path, stop_at_commit, caplog
):
    first_run = purge_departed(Tables(spark, data_dir), str(tmp_path), date(2026, 4, 1))
    first_run_dir = str(Path(first_run.path("removed")).parent)
    current_inputs = Tables(spark, enrollments=f"{data_dir}/enrollments.parquet")
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        purge_departed(current_inputs, str(tmp_path), date(2026, 5, 4))
    assert Publication(spark, str(tmp_path)).notes == first_run.notes

    store = purge_departed(current_inputs, str(tmp_path), date(2026, 5, 4))
    assert_same_rows(
        build_inventory(store), query_expected_rows(data_dir, "purge_departed_clients")
    )
    ledger = rows(store.read("ledger"))
    assert {
        (entry["purge_no"], entry["cutoff"].month)
        for entry in ledger
        if entry["removed_rows"]
    } == {(1, 4), (2, 5)}
    for name, retained_df in read_stored_tables(store).items():
        removed_count = sum(
            entry["removed_rows"] for entry in ledger if entry["table_name"] == name
        )
        assert (
            retained_df.count() + removed_count
            == pq.read_metadata(f"{data_dir}/{name}.parquet").num_rows
        )

    stale_run_dirs = {str(run) for run in tmp_path.glob("run=*")} - {
        str(Path(store.path("removed")).parent)
    }
    assert (
        set(folders_to_expire(store)) == stale_run_dirs
        and first_run_dir in stale_run_dirs
        and first_run_dir in caplog.text
    )
