"""Tests that inline and table-driven rule evaluation agree and that errors identify invalid rules."""

from dataclasses import replace

import pytest

from hearthroll import Tables
from hearthroll.analytics.rule_audits import mask_rule_impact, routing_rule_hits
from hearthroll.errors import InputError, InvalidPatternError
from hearthroll.functions.sql import with_columns
from hearthroll.operators import rules
from hearthroll.operators.masking import apply_masks, build_mask_rule_set
from hearthroll.operators.report import with_recert_date
from hearthroll.operators.routing import route, build_routing_rule_set
from hearthroll.operators.tabs import tab_catalog
from tests.builders import CONFIG, make_enrollment, frame
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.mark.parametrize("step", [apply_masks, mask_rule_impact])
def test_inline_and_table_driven_masking_match(odd, step):
    export = with_recert_date(odd.enrollments, CONFIG)
    masks = build_mask_rule_set(odd.mask_rules)
    assert_same_rows(step(export, replace(masks, inline=None)), step(export, masks))


@pytest.mark.parametrize("step", [route, routing_rule_hits])
def test_inline_and_table_driven_routing_match(odd, step):
    routes = build_routing_rule_set(odd.routing_rules)
    assert_same_rows(
        step(odd.enrollments, replace(routes, inline=None)),
        step(odd.enrollments, routes),
    )


def test_routing_ignores_rule_order_and_duplicates(odd):
    duplicated_rules_df = (
        with_columns(odd.routing_rules, rule_no="-rule_no")
        .union(odd.routing_rules)
        .orderBy("rule_no")
    )
    expected_df = route(odd.enrollments, build_routing_rule_set(odd.routing_rules))
    assert_same_rows(
        route(odd.enrollments, build_routing_rule_set(duplicated_rules_df)), expected_df
    )


@pytest.mark.parametrize("count", [rules.MAX_INLINE_RULES, rules.MAX_INLINE_RULES + 1])
def test_routing_at_and_above_inline_rule_limit(spark, odd, count):
    rule_rows = [(n, f"T{n % 2}", "contains", f"^p{n}$") for n in range(count)]
    routes = build_routing_rule_set(frame(spark, "routing_rules", rule_rows))
    export = frame(
        spark, "enrollments", [make_enrollment(1, "P7"), make_enrollment(2, "P")]
    ).repartition(2)
    assert (routes.inline is None) == (count > rules.MAX_INLINE_RULES)
    routed_df = route(export, routes).select("client_id", "tab_name")
    assert sorted(routed_df.collect()) == [(1, "All"), (1, "T1"), (2, "All")]
    assert tab_catalog(odd.report_tabs, routes).count() == odd.report_tabs.count() + 2


def test_large_rule_set_is_fully_validated(spark):
    rules_df = spark.range(60_000).selectExpr(
        "id AS rule_no", "'Ash' AS tab_name", "'contains' AS match_type"
    )
    assert (
        build_routing_rule_set(
            with_columns(rules_df, match_value="string(rule_no)")
        ).inline
        is None
    )
    with pytest.raises(InvalidPatternError, match="routing rule 59999$"):
        build_routing_rule_set(
            with_columns(rules_df, match_value="IF(rule_no = 59999, '[', 'a')")
        )


def test_table_driven_rules_are_evaluated_once_per_distinct_key(odd):
    evaluated_counts = []

    def evaluate_rules(keys_df):
        evaluated_counts.append(keys_df.count())
        return with_columns(keys_df, rule_count="size(rules)")

    routes = replace(build_routing_rule_set(odd.routing_rules), inline=None)
    evaluated_df = routes.decide(
        odd.enrollments, ["program_name"], evaluate_rules, None
    )
    assert evaluated_counts == [
        odd.enrollments.select("program_name").distinct().count()
    ]
    assert evaluated_df.filter("rule_count > 0").count() == odd.enrollments.count()


def test_invalid_pattern_error_includes_rule_number(spark):
    with pytest.raises(InvalidPatternError, match="mask rule 8$"):
        build_mask_rule_set(
            frame(spark, "mask_rules", [(7, "(", "exact"), (8, "(", "contains")])
        )
    rule_rows = [
        (1, "Ash", "prefix", "["),
        (2, "All", "contains", "["),
        (3, "Ash", "require_contains", "["),
    ]
    with pytest.raises(InvalidPatternError, match="routing rule 3$"):
        build_routing_rule_set(frame(spark, "routing_rules", rule_rows))


def test_rejects_catalog_without_the_all_tab(odd):
    with pytest.raises(InputError, match="must include All"):
        tab_catalog(
            odd.report_tabs.filter("tab_name != 'All'"),
            build_routing_rule_set(odd.routing_rules),
        )
