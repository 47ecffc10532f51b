"""Worklists and summaries for case managers and their supervisors."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.analytics import reviews, sites, staffing
from hearthroll.analytics.rebalancing import propose_reassignments
from hearthroll.config import ReportConfig
from hearthroll.learning import staff_segments
from hearthroll.operators.dedup import survivors
from hearthroll.operators.masking import build_mask_rule_set, get_effective_masks
from hearthroll.operators.staff import build_staff_directory
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.sources.tables import Tables


def staff_workload(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return each case manager's caseload and overdue contacts, ranked within their job type."""
    tables = Tables(spark, data_dir)
    return staffing.staff_workload(
        survivors(tables.enrollments), build_staff_directory(tables.roster), config
    )


def overdue_worklist(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return each case manager's top ten enrollments by time since last contact."""
    return staffing.build_overdue_worklist(
        survivors(Tables(spark, data_dir).enrollments), config
    )


def contact_aging(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Summarize enrollments by program, office and time since last contact."""
    return sites.summarize_contact_aging(
        survivors(Tables(spark, data_dir).enrollments), config
    )


def recerts_due(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return enrollments whose 90-day recertification is overdue or due within two weeks, with the assigned staff."""
    tables = Tables(spark, data_dir)
    masks = get_effective_masks(build_mask_rule_set(tables.mask_rules), config)
    return staffing.find_recerts_due(
        survivors(tables.enrollments),
        build_staff_directory(tables.roster),
        masks,
        config,
    )


def review_completion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quality and peer review completion by program and job type, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return reviews.summarize_review_completion(
        survivors(tables.enrollments), build_staff_directory(tables.roster)
    )


def peer_review_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic 10% sample of each case manager's unreviewed cases for peer review."""
    return reviews.peer_review_draw(survivors(Tables(spark, data_dir).enrollments))


def unknown_staff_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assigned logins missing from the roster, suggesting a case-insensitive match where one exists."""
    tables = Tables(spark, data_dir)
    return staffing.find_unknown_logins(
        survivors(tables.enrollments), build_staff_directory(tables.roster)
    )


def staff_teams(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Group case managers who share clients into teams, for coverage planning and cross-team peer review."""
    return staffing.staff_teams(Tables(spark, data_dir).enrollments, config)


def rebalance_staff_load(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Propose reassignments within each program to balance caseloads and assign queued or orphaned enrollments."""
    tables = Tables(spark, data_dir)
    return propose_reassignments(
        survivors(tables.enrollments), build_staff_directory(tables.roster), config
    )


def segment_staff(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Cluster case managers into four segments by contact and review features, for targeted coaching."""
    features = staff_segments.build_staff_features(
        survivors(Tables(spark, data_dir).enrollments), config
    )
    return staff_segments.segment_staff(features)
