"""Streaming job entry points. Each job runs until it has processed all available input.

With ``live`` folders, a job resumes from its checkpoint and reads the data that has landed since its last run.
Otherwise it starts with empty state and replays the stored table in several micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.operators.report import Lookups
from hearthroll.operators.routing import build_routing_rule_set
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.schema import ENROLLMENT_KEY
from hearthroll.sources.tables import Tables
from hearthroll.streaming.alerts import ALERT_COLUMNS, build_overdue_alerts_job
from hearthroll.streaming.inputs import StreamIO, LiveFolders
from hearthroll.streaming.intake import WorkbookIntake
from hearthroll.streaming.referrals import (
    build_legal_assistance_job,
    build_weekly_referrals_job,
    build_referral_notices_job,
)
from hearthroll.streaming.reports import DatedReportsJob, TabCountsJob, build_report_job


def stream_enrollment_report(
    spark: SparkSession,
    data_dir: str,
    live: LiveFolders | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Incrementally update the main report as export rows arrive."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    return build_report_job(
        stream_io.stream("enrollments"),
        Lookups.of(stream_io.tables, config),
        config,
        stream_io.output_dir,
    ).catch_up()


def stream_tab_counts(
    spark: SparkSession,
    data_dir: str,
    live: LiveFolders | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain row and overdue counts per tab, adjusting them when a higher-priority duplicate supersedes a row."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    routing_rules = build_routing_rule_set(stream_io.tables.routing_rules)
    enrollments = stream_io.stream("enrollments", TabCountsJob.COLUMNS)
    return TabCountsJob(
        enrollments, routing_rules, config, stream_io.output_dir, buckets
    ).catch_up()


def stream_dated_reports(
    spark: SparkSession,
    data_dir: str,
    live: LiveFolders | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Maintain report rows per export date, handling late, duplicate, partial and corrected exports."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    lookups = Lookups.of(stream_io.tables, config)
    return DatedReportsJob(
        stream_io.stream("enrollment_archive"), lookups, config, stream_io.output_dir
    ).catch_up()


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    live: LiveFolders | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Emit one alert per lapse in contact as exports arrive, rather than repeating it in every weekly report."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    return build_overdue_alerts_job(
        stream_io.stream("enrollment_archive", ALERT_COLUMNS),
        config,
        stream_io.output_dir,
    ).catch_up()


def stream_legal_assistance(
    spark: SparkSession, data_dir: str, live: LiveFolders | None = None
) -> DataFrame:
    """Maintain the lookup table of clients with approved legal aid as referrals arrive."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    return build_legal_assistance_job(
        stream_io.stream("legal_referrals"), stream_io.output_dir
    ).catch_up()


def stream_weekly_referrals(
    spark: SparkSession, data_dir: str, live: LiveFolders | None = None
) -> DataFrame:
    """Maintain weekly legal aid referral counts by case type, including late records and ignoring duplicates."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    return build_weekly_referrals_job(
        stream_io.stream("legal_referrals"), stream_io.output_dir
    ).catch_up()


def stream_referral_matches(
    spark: SparkSession, data_dir: str, live: LiveFolders | None = None
) -> DataFrame:
    """Emit one notice per program and client with approved legal aid, regardless of record arrival order."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    enrollments = stream_io.stream("enrollments", ENROLLMENT_KEY)
    referrals = stream_io.stream("legal_referrals")
    return build_referral_notices_job(
        enrollments, referrals, stream_io.output_dir
    ).catch_up()


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, live: LiveFolders | None = None
) -> DataFrame:
    """Decode each new workbook exactly once and return the intake log."""
    stream_io = StreamIO(Tables(spark, data_dir), live)
    return WorkbookIntake(
        stream_io.stream("export_files"), stream_io.output_dir
    ).catch_up()
