"""The daily job: build the report, route it to site tabs, apply their layouts, publish them and audit the run.

Each report row is computed once and materialized, and each tab row is written once, directly to its output file. All
counts and warnings are derived from one small aggregate of the materialized rows.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.functions.sql import with_columns, literal, literals
from hearthroll.operators.audit import audit_counts, census
from hearthroll.operators.masking import uncovered_programs
from hearthroll.operators.report import Lookups, build_report
from hearthroll.operators.routing import (
    ALL_TABS,
    fan_out,
    build_routing_rule_set,
    unrouted_programs,
    with_site_tabs,
)
from hearthroll.operators.rules import RuleSet
from hearthroll.operators.run_log import report_messages
from hearthroll.operators.tabs import TAB_SORT_COLUMNS, tab_catalog, build_tab_manifest
from hearthroll.plans.findings import log_messages
from hearthroll.scale.parallel import run_concurrently
from hearthroll.scale.scratch import materialize, scratch_scope
from hearthroll.scale.slices import SLICE_BYTES, SlicedTable
from hearthroll.schema import ALL_TAB, LAYOUTS, TAB_FIELDS, names, get_scope_columns
from hearthroll.sinks.csv_tabs import ROWS_PER_PAGE, build_csv_dataset, pack_cells
from hearthroll.sinks.publication import Dataset, Publication
from hearthroll.sinks.tabs import TAB_FOLDER, build_tab_dataset
from hearthroll.sources.tables import Tables

log = logging.getLogger(__name__)

# CSV pagination is independent of slice boundaries, so slices can be small enough for a task to sort in memory.
CSV_SLICE_BYTES = 8 << 20


class SiteReport:
    """The report for one export, or several archived exports, with its rows routed to site tabs.

    The constructor loads and validates every input, so a missing column or invalid pattern fails before any write.

    Attributes:
        lookups: The prepared referrals, roster and mask rules. Large ones are materialized for the report and audit.
        catalog: The report's tabs, each with its folder name as ``tab``.
        routed: One row per deduplicated enrollment, with its ``site_tabs``.
    """

    def __init__(
        self,
        enrollments: DataFrame,
        tables: Tables,
        config: ReportConfig,
        absent_columns: Collection[str] = (),
    ):
        def load_routing() -> tuple[bool, RuleSet, DataFrame]:
            supplied_routes = build_routing_rule_set(tables.routing_rules)
            routes = (
                build_routing_rule_set(tables.default_routes)
                if supplied_routes.is_empty
                else supplied_routes
            )
            return (
                supplied_routes.is_empty,
                routes,
                with_columns(
                    tab_catalog(tables.report_tabs, routes, absent_columns),
                    tab=TAB_FOLDER,
                ),
            )

        self.absent = absent_columns
        lookups, routing = run_concurrently(
            tables.spark, [partial(Lookups.of, tables, config), load_routing]
        )
        self.lookups = lookups.for_reuse()
        self._uses_default_routes, routes, self.catalog = routing
        self.routed = with_site_tabs(
            build_report(enrollments, self.lookups, config), routes, export=enrollments
        )

    @classmethod
    def of_today(cls, tables: Tables, config: ReportConfig) -> "SiteReport":
        """Build the report for the current export."""
        return cls(tables.enrollments, tables, config, tables.absent_columns())

    @property
    def lines(self) -> DataFrame:
        """The report exploded to one row per deduplicated enrollment and tab it appears on."""
        return fan_out(self.routed)

    def fallbacks(self) -> list[str]:
        """Return the names of the built-in fallbacks used for missing or empty configuration."""
        fallback_flags = {
            "raw_logins": self.lookups.directory.isEmpty(),
            "default_masks": self.lookups.supplied_masks.is_empty,
            "default_routes": self._uses_default_routes,
        }
        return [name for name, is_used in fallback_flags.items() if is_used]


class MaterializedReport:
    """A report materialized to storage, ready to be written in any output format.

    A tab gets one file for each slice of the report in which it has rows. A slice is at most about ``slice_bytes`` of
    Parquet, so a small report has one file per tab.

    Attributes:
        census: Deduplicated enrollment counts by slice, program and set of site tabs.
    """

    def __init__(self, report: SiteReport, slice_bytes: int = SLICE_BYTES):
        self._report = report
        # Safe to collect: the catalog is configuration, so its size depends on the rule file, not the export.
        self._tabs = report.catalog.select("tab_name", "layout", "tab").collect()
        self._layout_of_all = next(
            tab.layout for tab in self._tabs if tab.tab_name == ALL_TAB
        )

        # Cluster the few rows used by other layouts so that reading them can skip the remaining data.
        scope_columns = get_scope_columns(report.routed)
        other_layout_tabs = (
            tab for tab in self._tabs if tab.layout != self._layout_of_all
        )
        projected_df = report.routed.select(
            *scope_columns,
            "event_key",
            "site_tabs",
            "has_legal_aid",
            *names(TAB_FIELDS),
        )
        projected_df = with_columns(
            projected_df,
            in_other_layout=f"arrays_overlap(site_tabs, {literal(tab.tab_name for tab in other_layout_tabs)})",
        )
        materialized_df = materialize(
            projected_df.sortWithinPartitions("in_other_layout"), "report"
        )
        self._slices = SlicedTable(
            materialized_df, scope_columns, TAB_SORT_COLUMNS, slice_bytes
        )
        self.census = materialize(
            census(self._slices.rows, ["_slice", "program_name", "site_tabs"]), "census"
        )

    def numbered(self, layout: str, **derived_columns: str) -> DataFrame:
        """Return one layout's tab rows with ``tab`` and ``row_no``, adding ``derived_columns`` before the shuffle."""
        layout_folders = [tab.tab for tab in self._tabs if tab.layout == layout]
        folder_map_expr = f"map({literals(part for tab in self._tabs for part in (tab.tab_name, tab.tab))})"
        groups_expr = f"array_intersect(transform({ALL_TABS}, name -> {folder_map_expr}[name]), {literal(layout_folders)})"
        counts_df = with_columns(self.census, groups=groups_expr, size="survivors")
        predicate = "true" if layout == self._layout_of_all else "in_other_layout"
        return self._slices.numbered(
            counts_df, ["site_tabs"], layout_folders, predicate, **derived_columns
        ).withColumnRenamed("group", "tab")

    def manifest(self, export_dates: Collection[date] = ()) -> DataFrame:
        """Return the catalog with each tab's row count, per export date for archived exports."""
        catalog = self._report.catalog
        if export_dates:
            catalog = with_columns(
                catalog, export_date=f"explode({literal(export_dates)})"
            )
        return build_tab_manifest(catalog, fan_out(self.census), weight="survivors")

    def datasets(
        self, **others: Callable[[], DataFrame]
    ) -> dict[str, Dataset | DataFrame]:
        """Build the tab datasets to publish, plus one dataset for each builder in ``others``."""

        def build_layout_dataset(layout: str) -> Dataset:
            return build_tab_dataset(self.numbered(layout), layout, self._report.absent)

        builders = {
            f"{layout}_tabs": partial(build_layout_dataset, layout)
            for layout in LAYOUTS
        }
        return _build_concurrently(self.census.sparkSession, builders | others)


@scratch_scope()
def publish_site_reports(
    tables: Tables,
    output_dir: str,
    config: ReportConfig,
    slice_bytes: int = SLICE_BYTES,
) -> Publication:
    """Run the daily job and publish to ``<output_dir>/report_date=<date>``, replacing the entire partition.

    The datasets are the tabs by layout, their ``manifest``, the ``audit`` counts, ``uncovered_programs`` and
    ``unrouted_programs``. The publication's notes list the ``fallbacks`` that were used. Tab row counts, uncovered
    programs and unrouted programs are also logged. ``slice_bytes`` is the approximate maximum file size.
    """
    report = SiteReport.of_today(tables, config)
    materialized, fallbacks = run_concurrently(
        tables.spark,
        [partial(MaterializedReport, report, slice_bytes), report.fallbacks],
    )
    if fallbacks:
        log.warning(
            "Configuration is absent or empty; falling back to %s", ", ".join(fallbacks)
        )
    sources = (tables.enrollments, tables.referrals, tables.routing_rules)
    masks = report.lookups.supplied_masks
    datasets = materialized.datasets(
        manifest=materialized.manifest,
        audit=partial(audit_counts, *sources, report.lookups, materialized.census),
        uncovered_programs=partial(
            uncovered_programs, materialized.census, masks, config, weight="survivors"
        ),
        unrouted_programs=partial(
            unrouted_programs, materialized.census, weight="survivors"
        ),
    )
    publication = Publication.of_date(tables.spark, output_dir, config.report_date)
    publication.publish(datasets, fallbacks=fallbacks)
    log_messages(
        report_messages(
            *map(
                publication.read,
                ("manifest", "uncovered_programs", "unrouted_programs"),
            )
        )
    )
    return publication


@scratch_scope()
def publish_csv_tabs(
    tables: Tables,
    output_dir: str,
    config: ReportConfig,
    rows_per_page: int = ROWS_PER_PAGE,
) -> Publication:
    """Publish every tab as CSV to ``<output_dir>/report_date=<date>``, replacing the entire partition."""
    report = SiteReport.of_today(tables, config)
    materialized = MaterializedReport(report, CSV_SLICE_BYTES)
    manifest = materialized.manifest()

    def build_layout_dataset(layout: str) -> Dataset:
        numbered_df = materialized.numbered(
            layout, packed=pack_cells(layout, report.absent)
        )
        return build_csv_dataset(
            numbered_df, manifest, layout, report.absent, rows_per_page
        )

    datasets = _build_concurrently(
        tables.spark,
        {f"{layout}_csv": partial(build_layout_dataset, layout) for layout in LAYOUTS},
    )
    publication = Publication.of_date(tables.spark, output_dir, config.report_date)
    publication.publish({**datasets, "manifest": manifest}, rows_per_page=rows_per_page)
    return publication


def _build_concurrently(
    spark: SparkSession, builders: Mapping[str, Callable]
) -> dict[str, Dataset | DataFrame]:
    """Build independent datasets concurrently, since the cluster is idle during query plan analysis."""
    return dict(
        zip(builders, run_concurrently(spark, list(builders.values())), strict=True)
    )
