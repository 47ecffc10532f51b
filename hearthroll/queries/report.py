"""Queries for the main report and its individual transformation steps."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import NOTE_TIME, is_overdue
from hearthroll.operators import referrals, staff
from hearthroll.operators.audit import audit_counts
from hearthroll.operators.dedup import survivors
from hearthroll.operators.report import (
    Lookups,
    build_report,
    normalize_reviews,
    with_contact_gap,
    with_housed_status,
    with_recert_date,
)
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.schema import REPORT_FIELDS, select_exprs_with_nulls
from hearthroll.sources.tables import Tables


def enrollment_report(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return one row per client and program, with staff, legal aid, recertification, contact, housing and reviews."""
    tables = Tables(spark, data_dir)
    report = build_report(tables.enrollments, Lookups.of(tables, config), config)
    return report.selectExpr(
        *select_exprs_with_nulls(REPORT_FIELDS, tables.absent_columns())
    )


def run_audit(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Compute a run's audit counts: rows loaded, duplicates removed, lookup matches and mask coverage."""
    tables = Tables(spark, data_dir)
    lookups = Lookups.of(tables, config)
    deduplicated_df = with_contact_gap(survivors(tables.enrollments), config)
    deduplicated_df = referrals.mark_legal_assistance(
        deduplicated_df, lookups.approved, tables.enrollments
    )
    return audit_counts(
        tables.enrollments,
        tables.referrals,
        tables.routing_rules,
        lookups,
        deduplicated_df,
    )


def dedup_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export to one row per client and program, preferring non-exit events."""
    return survivors(Tables(spark, data_dir).enrollments)


def triage_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legal referral's parsed client id and the reason it is included or excluded."""
    return referrals.classify_referrals(Tables(spark, data_dir).referrals).select(
        "src_row", "client_id", "outcome"
    )


def distinct_referral_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of clients with an approved legal referral, whether or not they are enrolled."""
    return referrals.approved_clients(Tables(spark, data_dir).referrals)


def join_legal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every enrollment, flagged if its client has an approved legal referral."""
    tables = Tables(spark, data_dir)
    approved_df = referrals.approved_clients(tables.referrals)
    flagged_df = referrals.mark_legal_assistance(
        survivors(tables.enrollments), approved_df, tables.enrollments
    )
    return flagged_df.select("src_row", "client_id", "program_name", "legal_assistance")


def roster_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roster by login, keeping the name and job type from each login's last row."""
    return staff.build_staff_directory(Tables(spark, data_dir).roster)


def resolve_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each export row's case manager login to a full name and job type, where the roster has a match."""
    tables = Tables(spark, data_dir)
    resolved_df = staff.resolve_staff(
        tables.enrollments, staff.build_staff_directory(tables.roster)
    )
    return resolved_df.select(
        "src_row", "assigned_staff", "staff_job_type", "in_roster"
    )


def days_without_contact(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return each export row's last case note timestamp, the full days elapsed since, and an overdue flag."""
    df = with_contact_gap(Tables(spark, data_dir).enrollments, config)
    return df.selectExpr(
        "src_row",
        f"{NOTE_TIME} AS note_at",
        "days_no_contact",
        f"{is_overdue(config)} AS overdue",
    )


def recert_date(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Convert each export row's days since recertification to a date."""
    return with_recert_date(Tables(spark, data_dir).enrollments, config).select(
        "src_row", "last_recert_date"
    )


def housing_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's housed status, with its two free-text reviews normalized to Yes, No or blank."""
    df = normalize_reviews(with_housed_status(Tables(spark, data_dir).enrollments))
    return df.select("src_row", "housed_status", "pqi_review", "peer_review")
