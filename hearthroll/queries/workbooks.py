"""Ingest raw files from multiple agencies into validated tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.functions.sql import literals
from hearthroll.operators import drop_checks
from hearthroll.operators.masking import FLAGS, normalize_mask_rules
from hearthroll.operators.referrals import approved_clients
from hearthroll.operators.routing import lines_of
from hearthroll.operators.staff import build_staff_directory
from hearthroll.plans.agencies import (
    AgencyReports,
    deliver_workbooks,
    build_log_dataset,
    publish_agency_reports,
)
from hearthroll.plans.findings import log_findings
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.scale.scratch import new_scratch_path, materialize
from hearthroll.schema import TAB_FIELDS, names
from hearthroll.sinks.publication import publish
from hearthroll.sinks.workbooks import read_workbooks
from hearthroll.sources.drops import Drops
from hearthroll.sources.files import (
    REQUIRED_FOLDERS,
    IS_WORKBOOK,
    get_candidate_workbooks,
    get_chosen_files,
    build_file_manifest,
    read_drop_folders,
)
from hearthroll.sources.sheets import decode_cells, decode_headers, select_cell_rows
from hearthroll.sources.tables import Tables


def select_exports(
    spark: SparkSession, data_dir: str, real_folders: bool = False
) -> DataFrame:
    """Build a manifest of the valid exports in each input folder and the one selected for reading.

    If ``real_folders`` is set, ``data_dir`` contains the raw files, laid out as ``<drop>/<folder>/<file>``.
    """
    return build_file_manifest(
        read_drop_folders(spark, data_dir)
        if real_folders
        else Tables(spark, data_dir).export_files
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each workbook's first sheet into one table of text cells. Publish unreadable workbooks as ``findings``."""
    decoded = decode_cells(
        get_candidate_workbooks(Tables(spark, data_dir).export_files)
    )
    sheets = materialize(
        decoded.drop("headers", "header_columns", "data_rows", "cell_count"), "sheets"
    )
    log_findings(publish(output_dir, findings=drop_checks.unreadable_findings(sheets)))
    return select_cell_rows(sheets)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each selected workbook's headers against the expected schema and report the impact of missing ones."""
    workbooks = get_chosen_files(Tables(spark, data_dir).export_files).filter(
        IS_WORKBOOK
    )
    return drop_checks.check_headers(decode_headers(workbooks))


def load_enrollments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all drops' enrollment workbooks as one typed table, with workbook rejection reasons in ``findings``."""
    drops = Drops(Tables(spark, data_dir).export_files, ["enrollments"])
    findings = drop_checks.file_findings(drops).unionByName(
        drop_checks.client_id_findings(drops)
    )
    enrollments = drops.enrollments.withColumnRenamed("src_row", "sheet_row")
    published = publish(output_dir, enrollments=enrollments, findings=findings)
    log_findings(published)
    return published.read("enrollments")


def unparsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric and date cells in enrollment workbooks that fail to parse and are loaded as null."""
    return drop_checks.unparsed_cells(
        Drops(Tables(spark, data_dir).export_files, ["enrollments"])
    )


def load_referrals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all drops' referral workbooks and return one row per client with an approved referral."""
    return approved_clients(
        _decode_and_check_folder(spark, data_dir, "referrals", output_dir).referrals
    )


def load_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all drops' roster workbooks and return the name and job type per login. Invalid rosters are skipped."""
    return build_staff_directory(
        _decode_and_check_folder(spark, data_dir, "roster", output_dir).roster
    )


def load_mask_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all drops' manually maintained mask rule workbooks as normalized rules with boolean flags."""
    rules = normalize_mask_rules(
        _decode_and_check_folder(spark, data_dir, "masks", output_dir).mask_rules
    )
    return rules.selectExpr(
        "drop_id", "rule_no AS sheet_row", "program_pattern", "match_type", *FLAGS
    )


def load_routing_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all drops' routing rule CSV files without normalizing them."""
    return _decode_and_check_folder(spark, data_dir, "routes", output_dir).routing_rules


def check_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each drop's readiness to run, failure reasons and optional inputs. Publish details as ``findings``."""
    status = materialize(
        drop_checks.get_drop_status(Drops(Tables(spark, data_dir).export_files)),
        "status",
    )
    log_findings(publish(output_dir, findings=drop_checks.explode_findings(status)))
    return status.drop("findings")


def audit_drops(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Build a combined run audit for all agencies from their raw files."""
    reports = AgencyReports(Tables(spark, data_dir), config)
    return reports.audit(reports.report)


def site_reports_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Run the end-to-end pipeline from raw files for all agencies, each with its own roster and rules."""
    published = publish_agency_reports(
        Tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "agencies"),
        config,
    )
    return published.read("tabs").selectExpr(
        "drop_id", "tab_name", "tab_order", "row_no", *names(TAB_FIELDS)
    )


def write_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Write each agency's report as a workbook with one sheet per tab, and return the sheet metadata."""
    sheets = deliver_workbooks(
        Tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "workbooks"),
        config,
    )
    return sheets.drop("file")


def report_from_two_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Write each agency's report workbook using only the two required exports, and read back its contents."""
    output_dir = output_dir or new_scratch_path(spark, "workbooks")
    required_exports = Tables(spark, data_dir).export_files.filter(
        f"folder IN ({literals(REQUIRED_FOLDERS)})"
    )
    sheets = deliver_workbooks(
        Tables(spark, data_dir, export_files=required_exports), output_dir, config
    )
    return read_workbooks(sheets, output_dir)


def run_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Publish and return each agency's run ``log``: tab sizes, programs without rules and missing input data."""
    reports = AgencyReports(Tables(spark, data_dir), config)
    routed = materialize(
        reports.placed.select("drop_id", "program_name", "site_tabs", "tabs"), "placed"
    )
    messages = reports.messages(reports.summaries(lines_of(routed)))
    return publish(output_dir, log=build_log_dataset(messages)).read("log")


def _decode_and_check_folder(
    spark: SparkSession, data_dir: str, folder: str, output_dir: str | None
) -> Drops:
    """Decode the given folder of every drop, then publish and log its file-level ``findings``."""
    drops = Drops(Tables(spark, data_dir).export_files, [folder])
    log_findings(publish(output_dir, findings=drop_checks.file_findings(drops)))
    return drops
