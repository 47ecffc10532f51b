"""Queries that run a publishing job and return its output."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.plans.backfill import backfill, compute_control_totals
from hearthroll.plans.daily import publish_csv_tabs, publish_site_reports
from hearthroll.plans.extract import MIN_CLIENTS, publish_extract
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.scale.scratch import new_scratch_path
from hearthroll.sinks.csv_tabs import read_csv_tabs
from hearthroll.sinks.tabs import read_tabs
from hearthroll.sources.tables import Tables


def site_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Run the full daily job: build the report, route it to site tabs, publish them and audit the run."""
    output_dir = output_dir or new_scratch_path(spark, "site-reports")
    return read_tabs(
        publish_site_reports(Tables(spark, data_dir), output_dir, config).read
    )


def site_reports_without_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Run the daily job without a roster, mask rules or routing rules, so that every built-in fallback applies."""
    tables = Tables(
        spark, data_dir, staff_roster=None, mask_rules=None, routing_rules=None
    )
    return read_tabs(
        publish_site_reports(
            tables, output_dir or new_scratch_path(spark, "site-reports"), config
        ).read
    )


def export_tabs_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Export each tab as CSV in its own layout, with display headers, sorted rows and month/day/year dates."""
    output_dir = output_dir or new_scratch_path(spark, "csv-tabs")
    return read_csv_tabs(publish_csv_tabs(Tables(spark, data_dir), output_dir, config))


def backfill_dated_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Run a resumable backfill of every archived export's report and return control totals per date and tab."""
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    backfill(Tables(spark, data_dir), output_dir, config)
    return compute_control_totals(spark, output_dir, config)


def pseudonymous_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
    secret: bytes | None = None,
    min_clients: int = MIN_CLIENTS,
) -> DataFrame:
    """Publish the extract for external analysts, with ids tokenized and rare quasi-identifiers suppressed.

    If no secret is given, a random one is used and discarded, so the tokens cannot be linked to any other extract.
    """
    output_dir = output_dir or new_scratch_path(spark, "extract")
    secret = secrets.token_bytes() if secret is None else secret
    return publish_extract(
        Tables(spark, data_dir), output_dir, config, secret, min_clients
    ).read("extract")
