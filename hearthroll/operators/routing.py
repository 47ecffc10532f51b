"""Route enrollments to site tabs."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row

from hearthroll.functions.sql import (
    all_of,
    with_columns,
    labels_where,
    literal,
    aggregate_by,
)
from hearthroll.functions.text import is_blank, or_empty
from hearthroll.operators.rules import (
    IGNORE_CASE,
    RuleSet,
    meets,
    matches_any_rule,
    matches_attached_rule,
)
from hearthroll.schema import ALL_TAB, get_scope_columns

# Maps each match type in the rule file to its (effect, test) pair.
MATCH_TYPES = {
    "prefix": ("include", "prefix"),
    "contains": ("include", "program_pattern"),
    "location_contains": ("include", "office_pattern"),
    "exclude_contains": ("exclude", "program_pattern"),
    "require_contains": ("require", "program_pattern"),
}

# Routing depends only on these columns. Pre-aggregating by them leaves few rows to route.
ROUTING_COLUMNS = ("program_name", "office_location")

IS_UNROUTED = "size(site_tabs) = 0"
ALL_TABS = f"concat(array({literal(ALL_TAB)}), site_tabs)"
TAB_ENTRY = "struct(tab_name, tab_order, layout, sheet_no)"


def build_routing_rule_set(raw_rules: DataFrame) -> RuleSet:
    """Build the routing rule set without trimming or normalizing rule values.

    Each rule gets an ``effect``: 'include', 'exclude', 'require', or 'ignored' for unknown match types, blank tabs
    and the All tab. Patterns are case-insensitive unless overridden by the optional ``case_sensitive`` column.
    """
    when_clauses = " ".join(
        f"WHEN {literal(match_type)} THEN {literal({'effect': effect, 'test': test})}"
        for match_type, (effect, test) in MATCH_TYPES.items()
    )
    is_site_tab = f"NOT {is_blank('tab_name')} AND tab_name != {literal(ALL_TAB)}"
    is_case_sensitive = "meaning.test = 'prefix'" + (
        " OR case_sensitive" if "case_sensitive" in raw_rules.columns else ""
    )
    rules = with_columns(
        raw_rules,
        meaning=f"IF({is_site_tab}, CASE match_type {when_clauses} END, NULL)",
    ).selectExpr(
        *get_scope_columns(raw_rules),
        "rule_no",
        "tab_name",
        "coalesce(meaning.effect, 'ignored') AS effect",
        "meaning.test AS test",
        f"concat(IF({is_case_sensitive}, '', {IGNORE_CASE}), {or_empty('match_value')}) AS operand",
    )
    return RuleSet.load(rules, "routing")


def count_by_program_and_office(enrollments: DataFrame) -> DataFrame:
    """Count deduplicated enrollments per program and office, in the ``survivors`` column."""
    return aggregate_by(enrollments, ROUTING_COLUMNS, survivors="count(*)")


def with_site_tabs(
    rows: DataFrame,
    routes: RuleSet,
    output_column: str = "site_tabs",
    export: DataFrame | None = None,
) -> DataFrame:
    """Add a sorted array of the site tabs for which the row matches any include, no exclude and every require rule.

    Pass the source of ``rows`` as ``export`` if it is cheaper to compute.
    """
    if routes.inline is not None:
        return with_columns(
            rows, **{output_column: labels_where(_tab_conditions(routes.inline))}
        )

    def evaluate_routes(routing_keys: DataFrame) -> DataFrame:
        # Include and exclude rules trigger on a match; require rules trigger on a mismatch.
        is_triggered = (
            f"{matches_attached_rule(routing_keys)} != (rule.effect = 'require')"
        )
        triggered = with_columns(
            routing_keys, rules=f"filter(rules, rule -> {is_triggered})"
        )
        included_tabs = "filter(rules, rule -> rule.effect = 'include').tab_name"
        excluded_tabs = "filter(rules, rule -> rule.effect != 'include').tab_name"
        return with_columns(
            triggered,
            **{
                output_column: f"sort_array(array_except({included_tabs}, {excluded_tabs}))"
            },
        )

    return routes.decide(rows, ROUTING_COLUMNS, evaluate_routes, export)


def _tab_conditions(rules: list[Row]) -> dict[str, str]:
    grouped_rules = defaultdict(list)
    for rule in rules:
        grouped_rules[rule.tab_name, rule.effect].append(rule)
    return {
        tab: all_of(
            [
                matches_any_rule(grouped_rules[tab, "include"]),
                f"NOT {matches_any_rule(grouped_rules[tab, 'exclude'])}",
                *map(meets, grouped_rules[tab, "require"]),
            ]
        )
        for tab in sorted({rule.tab_name for rule in rules if rule.effect == "include"})
    }


def with_tab_entries(routed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the drop's ``absent`` column list and the matching catalog entries (``tabs``) to `with_site_tabs` output."""
    tabs_by_drop = aggregate_by(
        catalog, ["drop_id", "absent"], tabs=f"collect_list({TAB_ENTRY})"
    )
    is_on_tab = (
        f"tab.tab_name = {literal(ALL_TAB)} OR array_contains(site_tabs, tab.tab_name)"
    )
    return with_columns(
        routed.join(tabs_by_drop, "drop_id"), tabs=f"filter(tabs, tab -> {is_on_tab})"
    )


def lines_of(placed: DataFrame) -> DataFrame:
    """Explode each row from `with_tab_entries` into one row per tab, with that tab's catalog columns."""
    return placed.selectExpr("*", "inline(tabs)").drop("tabs")


def fan_out(routed: DataFrame) -> DataFrame:
    """Explode each row from `with_site_tabs` into one row per ``tab_name``, including the All tab."""
    return with_columns(routed, tab_name=f"explode({ALL_TABS})")


def route(rows: DataFrame, routes: RuleSet) -> DataFrame:
    """Return one row per input row and matching ``tab_name``, in a single pass regardless of the number of tabs."""
    return fan_out(with_site_tabs(rows, routes)).drop("site_tabs")


def unrouted_programs(routed: DataFrame, weight: str = "1L") -> DataFrame:
    """Return programs with enrollments that match no site tab. Each input row represents ``weight`` enrollments."""
    counts = aggregate_by(
        routed,
        [*get_scope_columns(routed), "program_name"],
        unrouted=f"sum(IF({IS_UNROUTED}, {weight}, 0))",
        survivors=f"sum({weight})",
    )
    return counts.filter("unrouted > 0")
