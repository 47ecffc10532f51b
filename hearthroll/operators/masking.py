"""Mask report fields that do not apply to a program."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.functions.sql import any_of, with_columns, literal, aggregate_by
from hearthroll.functions.text import (
    clean_text,
    normalize_text,
    is_blank,
    matches_any_word,
    or_empty,
)
from hearthroll.operators.rules import (
    IGNORE_CASE,
    RuleSet,
    matches_any_rule,
    matches_attached_rule,
)
from hearthroll.schema import REPORT_FIELDS, get_scope_columns

# Report columns controlled by each mask rule flag.
MASKED_COLUMNS_BY_FLAG = {
    "show_soar": ("soar_connection",),
    "show_subsidy": ("shallow_subsidy",),
    "show_hudvash": ("referred_hudvash",),
    "show_recert": ("last_recert_date", "days_since_recert"),
    "show_legal": ("legal_assistance",),
    "show_housed": ("housed_status",),
}
FLAGS = tuple(MASKED_COLUMNS_BY_FLAG)
DERIVED_FLAGS = ("show_legal", "show_housed")
EXPORT_FLAGS = tuple(flag for flag in FLAGS if flag not in DERIVED_FLAGS)

# Flag values parsed as false. Any other value, including a blank, is true.
FALSE_VALUES = ("no", "n", "false", "0")

# SQL expression for the number of export fields that a rule masks.
MASKED_FIELD_COUNT = "(" + " + ".join(f"int(NOT {flag})" for flag in EXPORT_FLAGS) + ")"

_MASK_VALUES = {
    field.name: "''" if field.type == "string" else "NULL" for field in REPORT_FIELDS
}


def _parse_mask_flags(raw_rules: DataFrame) -> DataFrame:
    flags = {flag: f"NOT {matches_any_word(flag, *FALSE_VALUES)}" for flag in FLAGS}
    return with_columns(
        raw_rules, program_pattern=clean_text("program_pattern"), **flags
    ).filter("program_pattern != ''")


def normalize_mask_rules(raw_rules: DataFrame) -> DataFrame:
    """Normalize hand-edited rules: drop rows without a program, default the match type, and parse flags as booleans."""
    return with_columns(
        _parse_mask_flags(raw_rules),
        match_type=f"IF({is_blank('match_type')}, 'exact', {normalize_text('match_type')})",
    )


def build_mask_rule_set(raw_rules: DataFrame) -> RuleSet:
    """Build the mask rule set. 'contains' is a case-insensitive regex search; any other match type is an exact match."""
    is_pattern = matches_any_word("match_type", "contains")
    rules = _parse_mask_flags(raw_rules).selectExpr(
        *get_scope_columns(raw_rules),
        "rule_no",
        f"IF({is_pattern}, 'program_pattern', 'equals') AS test",
        f"concat(IF({is_pattern}, {IGNORE_CASE}, ''), program_pattern) AS operand",
        *FLAGS,
    )
    return RuleSet.load(rules, "mask")


def default_masks(spark: SparkSession, config: ReportConfig) -> RuleSet:
    """Return the fallback rules, which mask the benefit and recertification fields of unfunded programs."""
    flags = {flag: flag in DERIVED_FLAGS for flag in FLAGS}
    rules = spark.range(1).selectExpr(
        "0L AS rule_no",
        "'equals' AS test",
        f"explode(CAST({literal(config.unfunded_programs)} AS array<string>)) AS operand",
        *(f"{is_visible} AS {flag}" for flag, is_visible in flags.items()),
    )
    return RuleSet(
        rules,
        [
            Row(rule_no=0, test="equals", operand=name, **flags)
            for name in config.unfunded_programs
        ],
    )


def get_effective_masks(supplied_masks: RuleSet, config: ReportConfig) -> RuleSet:
    """Return the supplied mask rules, falling back to the defaults wherever none were supplied."""
    return (
        supplied_masks.or_else(default_masks(supplied_masks.frame.sparkSession, config))
        if supplied_masks.needs_fallback
        else supplied_masks
    )


def apply_masks(
    rows: DataFrame,
    masks: RuleSet,
    flags: Sequence[str] = EXPORT_FLAGS,
    export: DataFrame | None = None,
) -> DataFrame:
    """Mask each column whose flag is false in any matching rule. A true flag never unmasks, so rule order is irrelevant.

    Pass the source of ``rows`` as ``export`` if it is cheaper to compute.
    """
    mask_conditions = {flag: f"_not_{flag}" for flag in flags}
    temp_columns = list(mask_conditions.values())

    def evaluate_mask_flags(programs: DataFrame) -> DataFrame:
        matched = with_columns(
            programs, rules=f"filter(rules, rule -> {matches_attached_rule(programs)})"
        )
        return with_columns(
            matched,
            **{
                mask_conditions[flag]: f"array_contains(rules.{flag}, false)"
                for flag in flags
            },
        )

    if masks.inline is None:
        rows = masks.decide(rows, ["program_name"], evaluate_mask_flags, export)
    else:
        mask_conditions = {
            flag: matches_any_rule(rule for rule in masks.inline if not rule[flag])
            for flag in flags
        }
    masked_columns = {
        column: f"IF({mask_conditions[flag]}, {_MASK_VALUES[column]}, {column})"
        for flag in flags
        for column in MASKED_COLUMNS_BY_FLAG[flag]
    }
    return with_columns(rows, **masked_columns).drop(*temp_columns)


def count_by_program(survivors: DataFrame, weight: str = "1L") -> DataFrame:
    """Count deduplicated enrollments per program, treating a null program as '' like the mask rules do."""
    normalized = with_columns(survivors, program_name=or_empty("program_name"))
    return aggregate_by(
        normalized,
        [*get_scope_columns(survivors), "program_name"],
        survivors=f"sum({weight})",
    )


def uncovered_programs(
    survivors: DataFrame, masks: RuleSet, config: ReportConfig, weight: str = "1L"
) -> DataFrame:
    """Return programs that need a rule review: they match no supplied rule and their name has no funding keyword.

    Coverage is only checked where rules were supplied. Each input row represents ``weight`` enrollments.
    """
    is_funded = any_of(
        f"contains(program_name, {literal(keyword)})"
        for keyword in config.funding_keywords
    )
    programs = count_by_program(survivors, weight).filter(f"NOT {is_funded}")
    is_uncovered = f"size(rules) > 0 AND NOT exists(rules, rule -> {matches_attached_rule(programs)})"
    return masks.attach(programs).filter(is_uncovered).drop("rules")
