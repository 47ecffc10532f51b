"""Audits of the masking and routing rules. Enrollments are pre-aggregated by program to keep rule evaluation cheap."""

from pyspark.sql import DataFrame

from hearthroll.functions.sql import (
    with_columns,
    labels_where,
    literal,
    over,
    aggregate_by,
)
from hearthroll.functions.text import or_empty
from hearthroll.operators.masking import (
    EXPORT_FLAGS,
    MASKED_FIELD_COUNT,
    FLAGS,
    count_by_program,
)
from hearthroll.operators.routing import (
    ROUTING_COLUMNS,
    count_by_program_and_office,
    with_site_tabs,
)
from hearthroll.operators.rules import IGNORE_CASE, RuleSet, matches_attached_rule

_PLAIN_WORDS_PATTERN = r"\A\p{L}+([ -]\p{L}+)*\z"
_NO_LETTER_BEFORE = r"(?<!\p{L})"
_NO_LETTER_AFTER = r"(?!\p{L})"


def matching_mask_rules(enrollments: DataFrame, masks: RuleSet) -> DataFrame:
    """Return one row per program and matching mask rule, with the rule's flags."""
    programs = enrollments.selectExpr(
        f"{or_empty('program_name')} AS program_name"
    ).distinct()
    return (
        masks.matches(programs)
        .filter("rule_no IS NOT NULL")
        .select("program_name", "rule_no", *FLAGS)
    )


def mask_rule_impact(survivors: DataFrame, masks: RuleSet) -> DataFrame:
    """Count each mask rule's matched programs and survivors, masked cells, and cells that no other rule masks."""
    program_window = over(["program_name"])
    exclusive_field_count = " + ".join(
        f"int(NOT {flag} AND count_if(NOT {flag}) {program_window} = 1)"
        for flag in EXPORT_FLAGS
    )
    rule_stats = aggregate_by(
        with_columns(
            masks.matches(count_by_program(survivors)),
            sole_fields=exclusive_field_count,
        ),
        ["rule_no"],
        programs="count(*)",
        survivors="sum(survivors)",
        masked_cells=f"sum(survivors * {MASKED_FIELD_COUNT})",
        sole_cells="sum(survivors * sole_fields)",
    )
    return masks.frame.select("rule_no").join(rule_stats, "rule_no", "left").fillna(0)


def find_mask_rule_conflicts(survivors: DataFrame, masks: RuleSet) -> DataFrame:
    """Find programs and flags whose matching rules conflict, listing the rules on each side. 'No' takes precedence."""
    rule_matches = masks.matches(count_by_program(survivors))
    rules_by_flag = aggregate_by(
        rule_matches.unpivot(
            ["program_name", "survivors", "rule_no"], list(FLAGS), "flag_name", "shown"
        ),
        ["program_name", "flag_name"],
        no_rules="sort_array(collect_list(IF(NOT shown, rule_no, NULL)))",
        yes_rules="sort_array(collect_list(IF(shown, rule_no, NULL)))",
        survivors="max(survivors)",
    )
    return rules_by_flag.filter("size(no_rules) > 0 AND size(yes_rules) > 0")


def routing_rule_hits(survivors: DataFrame, routes: RuleSet) -> DataFrame:
    """Count the survivors that match each routing rule, and those that would enter or leave its tab without it.

    An include rule is decisive if it is the only one to include a row that no rule blocks. An exclude or require
    rule is decisive if it is the only one to block an otherwise included row.
    """
    group_counts = count_by_program_and_office(survivors)
    result_expr = f"struct(rule.rule_no, rule.tab_name, rule.effect, {matches_attached_rule(group_counts)} AS passed)"
    evaluated = routes.attach(group_counts).selectExpr(
        *group_counts.columns, f"inline(transform(rules, rule -> {result_expr}))"
    )
    applicable = with_columns(
        evaluated.filter("passed OR effect = 'require'"),
        admits="effect = 'include'",
        blocks="effect = 'exclude' OR NOT passed",
    )
    tab_window = over([*ROUTING_COLUMNS, "tab_name"])
    with_counts = with_columns(
        applicable,
        admitting=f"count_if(admits) {tab_window}",
        blocking=f"count_if(blocks) {tab_window}",
    )
    is_decisive = "(admits AND admitting = 1 AND blocking = 0) OR (blocks AND blocking = 1 AND admitting > 0)"
    rule_stats = aggregate_by(
        with_counts,
        ["rule_no"],
        matched="sum(IF(passed, survivors, 0))",
        decisive=f"sum(IF({is_decisive}, survivors, 0))",
    )
    return (
        routes.frame.select("rule_no", "effect")
        .join(rule_stats, "rule_no", "left")
        .fillna(0)
    )


def diff_routing_rules(
    survivors: DataFrame, before: RuleSet, after: RuleSet
) -> DataFrame:
    """Return the survivor-to-tab assignments that a routing rule change would add ('gained') or remove ('lost')."""
    routed = with_site_tabs(
        with_site_tabs(survivors, before, "tabs_before"), after, "tabs_after"
    )
    symmetric_diff = "concat(array_except(tabs_after, tabs_before), array_except(tabs_before, tabs_after))"
    changes = with_columns(routed, tab_name=f"explode({symmetric_diff})")
    movement_expr = (
        "IF(array_contains(tabs_after, tab_name), 'gained', 'lost') AS movement"
    )
    return changes.selectExpr(
        "tab_name", "src_row", "client_id", "program_name", movement_expr
    )


def summarize_mask_coverage(survivors: DataFrame, masks: RuleSet) -> DataFrame:
    """Return the survivor count, matching mask rules and flags that resolve to 'No' for each matched program."""
    return aggregate_by(
        masks.matches(count_by_program(survivors)).filter("rule_no IS NOT NULL"),
        ["program_name", "survivors"],
        rules="sort_array(collect_list(rule_no))",
        hidden_flags=labels_where({flag: f"bool_or(NOT {flag})" for flag in FLAGS}),
    )


def diff_mask_rules(survivors: DataFrame, before: RuleSet, after: RuleSet) -> DataFrame:
    """Return each program and flag whose field a mask rule change would 'hide' or 'reveal', with its survivor count."""
    programs = count_by_program(survivors)

    def is_masked(rules_col: str, flag: str) -> str:
        return f"exists({rules_col}, rule -> NOT rule.{flag} AND {matches_attached_rule(programs)})"

    flag_structs = (
        f"struct('{flag}', {is_masked('old_rules', flag)}, {is_masked('new_rules', flag)})"
        for flag in EXPORT_FLAGS
    )
    with_rules = after.attach(before.attach(programs, "old_rules"), "new_rules")
    compared = with_rules.selectExpr(
        *programs.columns,
        f"inline(array({', '.join(flag_structs)})) AS (flag_name, hid, hides)",
    )
    changes = with_columns(
        compared.filter("hid != hides"), movement="IF(hides, 'hide', 'reveal')"
    )
    return changes.select("program_name", "flag_name", "movement", "survivors")


def audit_mask_patterns(survivors: DataFrame, masks: RuleSet) -> DataFrame:
    """Find programs that are likely false positives or false negatives of a 'contains' mask rule.

    Authors tend to write literal words, but rules are evaluated as unanchored regexes. ``surprise`` is 'inside_word'
    if a plain word matches only within a longer one, as 'CES' does in 'Services', and 'literal_missed' if the
    program name contains the literal pattern text but the regex does not match, as with 'Trust (Trial)'.
    """
    programs = count_by_program(survivors)
    raw_pattern = f"substr(rule.operand, length({IGNORE_CASE}) + 1)"
    whole_word_pattern = f"concat({IGNORE_CASE}, {literal(_NO_LETTER_BEFORE)}, {raw_pattern}, {literal(_NO_LETTER_AFTER)})"
    issue_expr = f"""CASE
        WHEN rule.test != 'program_pattern' THEN NULL
        WHEN NOT {matches_attached_rule(programs)}
            THEN IF(contains(lower(program_name), lower({raw_pattern})), 'literal_missed', NULL)
        WHEN {raw_pattern} RLIKE {literal(_PLAIN_WORDS_PATTERN)} THEN IF(program_name RLIKE {whole_word_pattern}, NULL, 'inside_word')
    END"""
    results_expr = f"inline(transform(rules, rule -> struct(rule.rule_no, {issue_expr} AS surprise)))"
    issues = (
        masks.attach(programs)
        .selectExpr(results_expr, *programs.columns)
        .filter("surprise IS NOT NULL")
    )
    return issues.select("rule_no", "program_name", "surprise", "survivors")
