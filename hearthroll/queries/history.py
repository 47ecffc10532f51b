"""Queries over the archive of historical exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthroll.analytics import estimates, history
from hearthroll.analytics.service_history import extract_service_events
from hearthroll.config import ReportConfig
from hearthroll.learning.forecasts import predict_contact_lapse_risk
from hearthroll.operators.archive import ExportTimeline
from hearthroll.operators.masking import build_mask_rule_set, get_effective_masks
from hearthroll.operators.routing import build_routing_rule_set
from hearthroll.plans.enrollment_state import update_enrollment_state
from hearthroll.plans.retention import build_inventory, purge_departed
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.scale.scratch import new_scratch_path
from hearthroll.sinks.publication import publish
from hearthroll.sources.tables import Tables


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrollments added, removed or updated (staff, office, move-in or reviews) between consecutive exports."""
    return history.build_change_log(ExportTimeline(Tables(spark, data_dir).archive))


def upsert_enrollment_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert exports into the state table in order of arrival and return each enrollment's latest known state."""
    output_dir = output_dir or new_scratch_path(spark, "enrollment-state")
    return update_enrollment_state(Tables(spark, data_dir).archive, output_dir).read()


def staff_assignment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the case manager assignment periods of each enrollment."""
    periods = history.build_assignment_periods(
        ExportTimeline(Tables(spark, data_dir).archive)
    )
    return publish(output_dir, periods=periods).read("periods")


def rebuild_service_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Rebuild and publish the contact and recertification history that each export overwrites, flagging late events."""
    tables = Tables(spark, data_dir)
    events = extract_service_events(
        tables.archive,
        get_effective_masks(build_mask_rule_set(tables.mask_rules), config),
        config,
    )
    return publish(output_dir, events=events).read("events")


def overdue_trend(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Compute the overdue contact rate per tab and export."""
    tables = Tables(spark, data_dir)
    return history.compute_overdue_trend(
        ExportTimeline(tables.archive),
        build_routing_rule_set(tables.routing_rules),
        config,
    )


def overdue_streaks(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Find enrollments that were overdue for contact in three or more consecutive reports."""
    return history.find_overdue_streaks(
        ExportTimeline(Tables(spark, data_dir).archive), config
    )


def export_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tab's row count with its recent baseline to detect incomplete exports before they are used."""
    tables = Tables(spark, data_dir)
    return history.detect_volume_anomalies(
        ExportTimeline(tables.archive), build_routing_rule_set(tables.routing_rules)
    )


def approx_unduplicated_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-export ``sketches`` and use them to estimate distinct clients per tab, monthly and overall."""
    tables = Tables(spark, data_dir)
    sketches = estimates.build_client_sketches(
        ExportTimeline(tables.archive).survivors,
        build_routing_rule_set(tables.routing_rules),
    )
    return estimates.estimate_distinct_clients(
        publish(output_dir, sketches=sketches).read("sketches")
    )


def predict_contact_lapse(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = SNAPSHOT_CONFIG,
    score_from: date = date(2026, 4, 27),
) -> DataFrame:
    """Score enrollments in recent exports for the risk of being overdue four weeks later, training on earlier ones."""
    return predict_contact_lapse_risk(
        ExportTimeline(Tables(spark, data_dir).archive), config, score_from
    )


def exit_outcomes(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Summarize the exits hidden by deduplication, per program and month: length of stay, move-ins and returns."""
    tables = Tables(spark, data_dir)
    return history.summarize_exit_outcomes(tables.archive, tables.enrollments, config)


def purge_departed_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 5, 4),
) -> DataFrame:
    """Purge clients who left before the cutoff from the stored archive and referrals, and list the retained rows."""
    return build_inventory(
        purge_departed(
            Tables(spark, data_dir),
            output_dir or new_scratch_path(spark, "store"),
            cutoff,
        )
    )
