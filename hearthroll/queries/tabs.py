"""Tab routing, routing rule audits and per-tab summaries."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.analytics import estimates, rule_audits, sites
from hearthroll.config import ReportConfig
from hearthroll.learning import tab_suggestions
from hearthroll.operators import routing
from hearthroll.operators.dedup import survivors
from hearthroll.operators.referrals import approved_clients
from hearthroll.operators.routing import (
    route,
    build_routing_rule_set,
    count_by_program_and_office,
)
from hearthroll.operators.tabs import (
    TAB_SORT_COLUMNS,
    with_column_widths,
    tab_catalog,
    build_tab_manifest,
)
from hearthroll.plans.daily import SiteReport
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.scale.ranking import with_row_numbers_from_slices, sort_into_slices
from hearthroll.sources.tables import Tables

_TAB_MEMBERSHIP_COLUMNS = (
    "tab_name",
    "src_row",
    "client_id",
    "program_name",
    "office_location",
)


def route_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each enrollment to the All tab and every site tab whose include, exclude and require rules it satisfies."""
    tables = Tables(spark, data_dir)
    return route(
        survivors(tables.enrollments), build_routing_rule_set(tables.routing_rules)
    ).select(*_TAB_MEMBERSHIP_COLUMNS)


def route_by_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each enrollment to the All tab and its default site tabs, as in a run without routing rules."""
    tables = Tables(spark, data_dir)
    return route(
        survivors(tables.enrollments), build_routing_rule_set(tables.default_routes)
    ).select(*_TAB_MEMBERSHIP_COLUMNS)


def tab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, layout, row count and column count of every report tab, including empty tabs."""
    tables = Tables(spark, data_dir)
    routing_rules = build_routing_rule_set(tables.routing_rules)
    routed_counts = route(
        count_by_program_and_office(survivors(tables.enrollments)), routing_rules
    )
    manifest = build_tab_manifest(
        tab_catalog(tables.report_tabs, routing_rules),
        routed_counts,
        weight="survivors",
    )
    return manifest.select(
        "tab_name", "tab_order", "layout", "row_count", "column_count"
    )


def sort_within_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the enrollments in each tab, ordered by program, event and client."""
    tables = Tables(spark, data_dir)
    routed = routing.with_site_tabs(
        survivors(tables.enrollments), build_routing_rule_set(tables.routing_rules)
    )
    projected = routed.select("site_tabs", "src_row", *TAB_SORT_COLUMNS)
    sorted_rows = sort_into_slices(
        projected, ["tab_name"], TAB_SORT_COLUMNS, fan_out=routing.fan_out
    )
    return with_row_numbers_from_slices(sorted_rows, ["tab_name"]).select(
        "tab_name", "row_no", "src_row", *TAB_SORT_COLUMNS
    )


def unrouted_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs with enrollments that match no site tab and so are not visible to any site."""
    tables = Tables(spark, data_dir)
    program_office_counts = count_by_program_and_office(survivors(tables.enrollments))
    routed_counts = routing.with_site_tabs(
        program_office_counts, build_routing_rule_set(tables.routing_rules)
    )
    return routing.unrouted_programs(routed_counts, weight="survivors")


def routing_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's matches and whether it affects routing, to find unused, redundant and mistyped rules."""
    tables = Tables(spark, data_dir)
    return rule_audits.routing_rule_hits(
        survivors(tables.enrollments), build_routing_rule_set(tables.routing_rules)
    )


def routing_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments that would be added to or removed from a tab if the rule file replaced the default routes."""
    tables = Tables(spark, data_dir)
    default_rules = build_routing_rule_set(tables.default_routes)
    custom_rules = build_routing_rule_set(tables.routing_rules)
    return rule_audits.diff_routing_rules(
        survivors(tables.enrollments), default_rules, custom_rules
    )


def tab_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrollment and client overlap between site tabs, to avoid double counting when summing site totals."""
    tables = Tables(spark, data_dir)
    return sites.tab_overlap(
        survivors(tables.enrollments), build_routing_rule_set(tables.routing_rules)
    )


def column_length_profile(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return the maximum display length and resulting column width for each tab and column."""
    report = SiteReport.of_today(Tables(spark, data_dir), config)
    return with_column_widths(report.catalog, report.lines).selectExpr(
        "tab_name", "inline(widths)"
    )


def site_scorecard(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return one row of management metrics per tab: size, contact gaps, housing, legal aid and review completion."""
    tables = Tables(spark, data_dir)
    approved = approved_clients(tables.referrals)
    routing_rules = build_routing_rule_set(tables.routing_rules)
    return sites.build_site_scorecard(
        survivors(tables.enrollments),
        approved,
        routing_rules,
        config,
        tables.enrollments,
    )


def approx_contact_quantiles(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Estimate the median and upper quantiles of days without contact for each tab."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_contact_gap_quantiles(
        survivors(tables.enrollments),
        build_routing_rule_set(tables.routing_rules),
        config,
    )


def suggest_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely site tab for each unrouted program, using routed enrollments as training data."""
    tables = Tables(spark, data_dir)
    return tab_suggestions.suggest_tabs(
        survivors(tables.enrollments), build_routing_rule_set(tables.routing_rules)
    )
