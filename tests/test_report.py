"""Tests for the main report, covering a synthetic example with hand-computed results and incomplete input."""

import logging
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthroll import ReportConfig, Tables
from hearthroll.errors import InputError, MissingColumnsError
from hearthroll.functions.sql import with_columns
from hearthroll.operators.audit import audit_counts
from hearthroll.operators.dedup import survivors
from hearthroll.operators.report import Lookups, build_report
from hearthroll.queries.report import enrollment_report
from hearthroll.schema import ENROLLMENT_FIELDS
from tests.builders import (
    CONFIG,
    make_arrow_table,
    make_enrollment,
    frame,
    tables,
    write_tables,
)
from tests.comparing import assert_same_rows, rows

APRIL_FIRST = ReportConfig(report_date=date(2026, 4, 1))

COLUMNS = "event_label client_id program_name assigned_staff move_in_date days_since_recert last_note".split()
EXPORT = [
    ("At Exit", 1, "Ash-SSVF-RRH", "alee", date(2026, 1, 5), 10, "2026-03-30"),
    ("At Entry", 1, "Ash-SSVF-RRH", " alee ", None, 90, "2026-03-01"),
    ("At Exit", 2, "Birch-PSH", "bkim", date(2026, 2, 1), 12.9, "2026-03-01 10:00:00"),
    ("At Entry", 3, "Cedar-Levy-RRH", " ghost", date(2026, 2, 10), 5, "pending"),
    ("At Entry", 4, "Line", None, None, 7, "2026-04-01 10:00:00"),
    ("During Program", 5, "Ash Night", "cdoe", None, None, None),
    (None, 6, "Pilot", "alee", None, 1, "2026-03-31"),
    ("At Exit", 6, "Pilot", "ALEE", None, 0, "2026-04-01"),
    ("At Entry", 7, "Elm-Rehab", "alee", None, 3, "2026-03-02"),
    ("At Entry", 7, "Elm-Rehab", "bkim", None, 4, "2026-01-01"),
    ("At Exit", 5, "Ash Night", "alee", None, 2, "2026-03-15"),
]


@pytest.fixture(scope="module")
def worked_case(spark):
    referrals = [
        ("2", "approved"),
        *((client_ref, "Approved") for client_ref in ("1", "1", "4.0", "x", "99")),
    ]
    return tables(
        spark,
        enrollments=[
            dict(zip(COLUMNS, row, strict=True), soar_connection="Yes")
            for row in EXPORT
        ],
        legal_referrals=[(n, *referral) for n, referral in enumerate(referrals)],
        staff_roster=[
            (1, "alee", "Old", "Ann", "Intern"),
            (2, "alee ", "Lee", "Ann", "Case Manager"),
            (3, "bkim", "Kim", "Bo", None),
            (4, "cdoe", None, "Cy", "Peer"),
            (5, None, "Nobody", "Nil", "Peer"),
        ],
        mask_rules=[
            (1, "Line", "exact", *["No"] * 6),
            (2, "Cedar-Levy-RRH", "exact", *["No"] * 4),
            (3, "EHA", "contains", *["No"] * 4),
        ],
    )


def collect_report(inputs, config, *columns):
    report = build_report(inputs.enrollments, Lookups.of(inputs, config), config)
    return {
        row[0]: tuple(row[1:]) for row in report.select("src_row", *columns).collect()
    }


def test_report_matches_hand_computed_results(worked_case):
    columns = (
        "assigned_staff",
        "staff_job_type",
        "last_recert_date",
        "soar_connection",
        "legal_assistance",
    )
    assert collect_report(
        worked_case, APRIL_FIRST, *columns, "days_no_contact", "housed_status"
    ) == {
        2: (
            "Lee, Ann",
            "Case Manager",
            date(2026, 1, 1),
            "Yes",
            "Received",
            31,
            "Not Housed",
        ),
        3: ("Kim, Bo", "", date(2026, 3, 20), "Yes", "", 30, ""),
        4: (" ghost", "", None, "", "", None, "Housed"),
        5: (None, "", None, "", "Received", -1, ""),
        6: ("cdoe", "Peer", None, "Yes", "", None, ""),
        8: ("ALEE", "", date(2026, 4, 1), "Yes", "", 0, ""),
        9: ("Lee, Ann", "Case Manager", None, "", "", 30, ""),
    }


@pytest.mark.parametrize("mask_derived", [False, True])
def test_audit_counts_are_computed_before_masking(worked_case, mask_derived):
    config = replace(APRIL_FIRST, mask_derived=mask_derived)
    lookups = Lookups.of(worked_case, config)
    report = build_report(worked_case.enrollments, lookups, config)
    inputs = (worked_case.enrollments, worked_case.referrals, worked_case.routing_rules)
    (counts,) = rows(audit_counts(*inputs, lookups, report))
    assert list(counts.values()) == [11, 6, 0, 3, 3, 3, 6, 7, 4, 2, 5, 5, 2, 3, 12]


def test_derived_fields_are_masked_only_when_enabled(worked_case):
    masked = collect_report(
        worked_case, replace(APRIL_FIRST, mask_derived=True), "legal_assistance"
    )
    assert (masked[2], masked[5]) == (("Received",), ("",))


def test_deduplication_is_idempotent_and_ignores_partitioning(spark, odd_dir):
    export = Tables(spark, odd_dir).enrollments
    deduplicated_df = survivors(export)
    assert_same_rows(survivors(deduplicated_df), deduplicated_df)
    assert_same_rows(
        survivors(export.orderBy(export.src_row.desc()).repartition(7)), deduplicated_df
    )


def test_error_lists_missing_required_columns(spark):
    export = frame(spark, "enrollments", []).drop("event_label", "move_in_date")
    with pytest.raises(
        MissingColumnsError,
        match="enrollments lacks required columns: event_label, move_in_date",
    ):
        Tables(spark, enrollments=export).read("enrollments")


def test_missing_optional_columns_use_defaults_and_log_warning(spark, caplog):
    export = frame(spark, "enrollments", [make_enrollment(1, "Ash")]).drop(
        "first_name", "office_location"
    )
    with caplog.at_level(logging.WARNING):
        (row,) = rows(Tables(spark, enrollments=export).enrollments)
    assert (row["first_name"], row["office_location"]) == (None, "")
    assert "lacks optional columns: first_name, office_location" in caplog.text


def test_report_preserves_schema_and_does_not_mask_missing_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    export = make_arrow_table(
        "enrollments", [make_enrollment(1, "Alderwyn-Levy-RRH 4725")]
    ).drop_columns("soar_connection")
    pq.write_table(export, tmp_path / "enrollments.parquet")
    (row,) = rows(enrollment_report(spark, input_dir))
    assert len(row) == 20 and (row["soar_connection"], row["shallow_subsidy"]) == (
        None,
        "",
    )


def test_accepts_padded_spreadsheet_headers_as_column_names(spark, odd_dir):
    export = Tables(spark, odd_dir).enrollments
    renamed_df = export.withColumnsRenamed(
        {field.name: f" {field.header}\xa0" for field in ENROLLMENT_FIELDS}
    )
    assert_same_rows(Tables(spark, enrollments=renamed_df).enrollments, export)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coerces_column_types_without_rounding_ids(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    export = frame(
        spark,
        "enrollments",
        [
            make_enrollment(1, "Ash RRH"),
            make_enrollment(2, "Ash RRH"),
            make_enrollment(3, "Ash RRH"),
        ],
    )
    string_typed_df = with_columns(
        export,
        client_id="elt(int(src_row), '104211.0', ' 7 ', 'N/A')",
        move_in_date="elt(int(src_row), 'TBD', '1/5/2026', '')",
    )
    inputs = Tables(
        spark,
        enrollments=string_typed_df,
        legal_referrals=frame(spark, "legal_referrals", []),
    )
    assert collect_report(
        inputs, CONFIG, "client_id", "move_in_date", "housed_status"
    ) == {
        1: (104211, None, "Housed"),
        2: (7, date(2026, 1, 5), "Housed"),
        3: (None, None, "Not Housed"),
    }
    with pytest.raises(
        InputError,
        match="^enrollments: client_id is not a whole number in 1 rows, first in row 2$",
    ):
        Tables(
            spark,
            enrollments=with_columns(export, client_id="IF(src_row = 2, 12.5D, 12D)"),
        ).read("enrollments")


def test_invalid_roster_and_mask_rules_are_ignored(spark, worked_case):
    export = [
        make_enrollment(1, "Alderwyn-Levy-RRH 4725", assigned_staff=" alee"),
        make_enrollment(1, "Line"),
    ]
    inputs = Tables(
        spark,
        enrollments=frame(spark, "enrollments", export),
        legal_referrals=worked_case.referrals,
        staff_roster=worked_case.roster.drop("last_name"),
        mask_rules=worked_case.mask_rules.drop("program_pattern"),
    )
    assert collect_report(inputs, CONFIG, "assigned_staff", "soar_connection") == {
        1: (" alee", ""),
        2: (None, None),
    }
