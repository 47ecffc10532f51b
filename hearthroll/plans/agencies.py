"""End-to-end job that builds reports from every agency's raw file drop at once.

There is no loop over drops: ``drop_id`` is part of every key, so thousands of small reports run as one Spark job.
Large drops are deduplicated, sorted and numbered in parallel. A single task holds all of a drop's rows only when
reading or writing a workbook, and the source worksheet limits them to about a million.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.errors import InputError
from hearthroll.functions.sql import with_columns, literal, literals, aggregate_by
from hearthroll.operators.audit import audit_counts
from hearthroll.operators.drop_checks import (
    PROBLEMS,
    get_drop_status,
    explode_findings,
    stale_findings,
)
from hearthroll.operators.masking import uncovered_programs
from hearthroll.operators.report import Lookups, build_report
from hearthroll.operators.routing import (
    lines_of,
    with_tab_entries,
    build_routing_rule_set,
    unrouted_programs,
    with_site_tabs,
)
from hearthroll.operators.rules import RuleSet
from hearthroll.operators.run_log import input_messages, report_messages
from hearthroll.operators.tabs import (
    TAB_SORT_COLUMNS,
    is_shown,
    tab_catalog,
    build_tab_manifest,
    with_shown_columns,
)
from hearthroll.plans.findings import log_findings, log_messages
from hearthroll.scale.ranking import with_row_numbers_from_slices, sort_into_slices
from hearthroll.scale.scratch import materialize, scratch_scope
from hearthroll.schema import ALL_TAB, TAB_FIELDS, names
from hearthroll.sinks.publication import Dataset, Publication
from hearthroll.sinks.workbooks import write_workbooks
from hearthroll.sources.drops import Drops
from hearthroll.sources.files import with_file_overrides
from hearthroll.sources.listing import list_files
from hearthroll.sources.tables import Tables
from hearthroll.storage import Location

ExplicitFiles = Mapping[tuple[int, str], str]

WORKBOOK_NAME = "enrollment_report"

_TAB_KEYS = ["drop_id", "sheet_no"]


class AgencyReports:
    """Reports for all runnable drops. Each drop uses its own roster and rules, or the built-in fallbacks.

    Attributes:
        status: Whether each drop is runnable, with the reason if it was rejected.
        findings: Validation errors and warnings for every drop.
        lookups: Each drop's prepared referrals, roster and mask rules.
        report: Report rows for the runnable drops.
    """

    def __init__(
        self,
        tables: Tables,
        config: ReportConfig,
        explicit_files: ExplicitFiles | None = None,
    ):
        self._tables = tables
        self._config = config
        files = (
            tables.read_if_present("export_files")
            if explicit_files
            else tables.export_files
        )
        self._drops = drops = Drops(with_file_overrides(files, explicit_files or {}))
        drop_status = materialize(
            get_drop_status(drops).join(drops.export_shapes, "drop_id", "left"),
            "status",
        )
        self.status = drop_status.drop("findings", "enrollment_columns", "absent")
        self.findings = explode_findings(drop_status)
        self._runnable = drop_status.filter("runnable")
        self._enrollments = drops.unchecked_enrollments.join(
            self._runnable, "drop_id", "left_semi"
        )
        self.lookups = Lookups.prepare(
            drops.referrals, drops.roster, drops.mask_rules, config
        )
        self.report = build_report(self._enrollments, self.lookups, config)

    @cached_property
    def routes(self) -> RuleSet:
        """Each drop's routing rules, falling back to the default routes."""
        return build_routing_rule_set(self._drops.routing_rules).or_else(
            build_routing_rule_set(self._tables.default_routes)
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """Each drop's tab catalog, materialized on first access."""
        drops = self._runnable.select("drop_id", "absent")
        return materialize(
            tab_catalog(self._tables.report_tabs, self.routes, drops=drops), "catalog"
        )

    @cached_property
    def placed(self) -> DataFrame:
        """The report rows, each with a ``tabs`` array of the catalog entries it is routed to."""
        routed = with_site_tabs(self.report, self.routes, export=self._enrollments)
        projected = routed.select(
            "drop_id", "event_key", "site_tabs", "has_legal_aid", *names(TAB_FIELDS)
        )
        return with_tab_entries(projected, self.catalog)

    def summaries(self, tab_rows: DataFrame) -> dict[str, DataFrame]:
        """Build each drop's ``manifest``, ``uncovered_programs`` and ``unrouted_programs`` from its tab rows."""
        report_rows = tab_rows.filter(f"tab_name = {literal(ALL_TAB)}")
        return {
            "manifest": build_tab_manifest(self.catalog, tab_rows),
            "uncovered_programs": uncovered_programs(
                report_rows, self.lookups.supplied_masks, self._config
            ),
            "unrouted_programs": unrouted_programs(report_rows),
        }

    def messages(self, summaries: Mapping[str, DataFrame]) -> DataFrame:
        """Build each drop's log messages from its input validation results and `summaries`."""
        input_log = input_messages(self.status, self._drops.opened)
        return input_log.unionByName(report_messages(*summaries.values()))

    def audit(self, report_rows: DataFrame) -> DataFrame:
        """Compute each runnable drop's audit counts, given its `report` rows."""
        drops = self._drops
        counts = audit_counts(
            self._enrollments,
            drops.referrals,
            drops.routing_rules,
            self.lookups,
            report_rows,
        )
        return (
            self._runnable.select("drop_id", "enrollment_columns")
            .join(counts, "drop_id", "left")
            .fillna(0)
        )


@scratch_scope()
def publish_agency_reports(
    tables: Tables,
    output_dir: str,
    config: ReportConfig,
    explicit_files: ExplicitFiles | None = None,
    output_name: str = "site_reports",
) -> Publication:
    """Process every drop and publish to ``<output_dir>/<output_name>/report_date=<date>``, overwriting that partition.

    ``explicit_files`` maps a drop id and folder to a file that overrides the folder's contents.

    ``tabs`` is Parquet sorted by drop, tab and row number, and split by size into ``part=<n>`` partitions.
    ``manifest`` lists each tab's ``parts`` and ``columns``; columns that a tab does not show are null, and
    `read_drop_tab` omits them. ``audit``, ``uncovered_programs``, ``unrouted_programs`` and ``log`` (JSON Lines) have
    rows per drop. Rejected drops are recorded in ``status`` and ``findings`` and do not fail the job.
    """
    reports = AgencyReports(tables, config, explicit_files)
    tab_rows = with_columns(
        sort_into_slices(reports.placed, _TAB_KEYS, TAB_SORT_COLUMNS, fan_out=lines_of),
        part="_slice",
    )
    column_exprs = (
        f"IF({is_shown(name)}, {name}, NULL) AS {name}" for name in names(TAB_FIELDS)
    )
    tabs = with_row_numbers_from_slices(tab_rows, _TAB_KEYS).selectExpr(
        "part", "drop_id", "tab_name", "tab_order", "row_no", *column_exprs
    )
    summaries = reports.summaries(tab_rows)
    partitions_by_tab = aggregate_by(
        tab_rows, ["drop_id", "tab_name"], parts="sort_array(collect_set(part))"
    )
    datasets = {
        "tabs": Dataset(
            tabs.sortWithinPartitions("part", "drop_id", "tab_order", "row_no"),
            partition_by=["part"],
        ),
        **summaries,
        "manifest": summaries["manifest"].join(
            partitions_by_tab, ["drop_id", "tab_name"], "left"
        ),
        "audit": reports.audit(tab_rows.filter(f"tab_name = {literal(ALL_TAB)}")),
        "log": build_log_dataset(reports.messages(summaries)),
        "status": reports.status,
        "findings": reports.findings,
    }
    publication = Publication.of_date(
        tables.spark, f"{output_dir}/{output_name}", config.report_date
    )
    publication.publish(datasets)
    log_findings(publication)
    return publication


def build_log_dataset(messages: DataFrame) -> Dataset:
    """Build a JSON Lines dataset of messages, clustered by drop, with ``drop_id`` as the first field."""
    return Dataset(
        messages.repartition("drop_id").sortWithinPartitions(
            "drop_id", "kind", "subject"
        ),
        format="json",
    )


def read_drop_tab(publication: Publication, drop_id: int, tab_name: str) -> DataFrame:
    """Read ``row_no`` and the visible columns of one published tab, scanning only the partitions that contain it."""
    tab_filter = f"drop_id = {drop_id:d}L AND tab_name = {literal(tab_name)}"
    tab = publication.read("manifest").filter(tab_filter).first()
    if tab is None:
        raise InputError(f"Drop {drop_id} has no tab {tab_name}")
    partition_filter = f"part IN ({literals(tab.parts)})" if tab.parts else "false"
    return (
        publication.read("tabs")
        .filter(f"{partition_filter} AND {tab_filter}")
        .select("row_no", *tab.columns)
    )


@scratch_scope()
def deliver_workbooks(
    tables: Tables,
    output_dir: str,
    config: ReportConfig,
    explicit_files: ExplicitFiles | None = None,
    output_name: str = WORKBOOK_NAME,
) -> DataFrame:
    """Write ``<output_dir>/drop_id=<id>/<output_name>_<date>.xlsx`` for each runnable drop.

    A rerun overwrites that date's files. An existing file whose drop is no longer runnable is reported as a
    ``stale_workbook``. Returns one row per written sheet, with its file, tab, headers and counts. These ``sheets``
    and the ``findings`` for all drops are also published under ``<output_dir>/log``.
    """
    reports = AgencyReports(tables, config, explicit_files)
    file_name = f"{output_name}_{config.report_date.isoformat()}.xlsx"
    findings = reports.findings
    if Location(tables.spark, output_dir).exists():
        existing_files = list_files(tables.spark, output_dir).filter(
            f"file_name = {literal(file_name)}"
        )
        findings = findings.unionByName(
            stale_findings(materialize(existing_files, "earlier"), reports.status)
        )
    written_sheets = write_workbooks(
        materialize(reports.placed, "placed"),
        reports.catalog,
        output_dir,
        file_name,
        config,
    )
    sheet_metadata = (
        with_shown_columns(reports.catalog)
        .select(*_TAB_KEYS, "tab_name", "headers")
        .join(written_sheets, _TAB_KEYS)
    )
    publication = Publication.of_date(
        tables.spark, f"{output_dir}/log", config.report_date
    )
    publication.publish({"sheets": sheet_metadata, "findings": findings})
    log_findings(publication)
    return publication.read("sheets")


@scratch_scope()
def report_from_workbooks(
    spark: SparkSession,
    enrollments: str,
    referrals: str,
    output_dir: str,
    config: ReportConfig,
    file_name: str | None = None,
) -> str:
    """Build the report workbook from an enrollment workbook and a referral workbook, and return its path.

    Uses the built-in tabs, routes and masks, so no input tables are needed. The default file name includes the
    report date, and a rerun overwrites the file. Invalid inputs raise `InputError` before anything is written.
    """
    paths = {"enrollments": enrollments, "referrals": referrals}
    reports = AgencyReports(
        Tables(spark), config, {(0, folder): path for folder, path in paths.items()}
    )
    errors = reports.findings.filter(f"finding IN ({literals(PROBLEMS)})").collect()
    if errors:
        raise InputError(
            "; ".join(
                sorted(f"{paths[error.folder]}: {error.detail}" for error in errors)
            )
        )
    routed = materialize(reports.placed, "placed")
    file_name = file_name or f"{WORKBOOK_NAME}_{config.report_date.isoformat()}.xlsx"
    sheets = write_workbooks(
        routed, reports.catalog, output_dir, file_name, config, folder_per_drop=False
    ).collect()
    log_messages(
        materialize(reports.messages(reports.summaries(lines_of(routed))), "messages")
    )
    return sheets[0].file
