"""Queries that mask fields by program and audit the mask rules."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.analytics import rule_audits
from hearthroll.config import ReportConfig
from hearthroll.operators import masking
from hearthroll.operators.dedup import enrollment_keys, survivors
from hearthroll.operators.masking import (
    DERIVED_FLAGS,
    EXPORT_FLAGS,
    MASKED_COLUMNS_BY_FLAG,
    build_mask_rule_set,
)
from hearthroll.operators.referrals import approved_clients, mark_legal_assistance
from hearthroll.operators.report import with_housed_status, with_recert_date
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.sources.tables import Tables


def mask_fields(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return each enrollment's benefit and recertification fields, masked where they do not apply to its program."""
    tables = Tables(spark, data_dir)
    return _select_masked_columns(
        with_recert_date(survivors(tables.enrollments), config),
        tables,
        config,
        EXPORT_FLAGS,
    )


def mask_default_programs(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return the `mask_fields` columns using the default masks, which cover only the configured unfunded programs."""
    tables = Tables(spark, data_dir, mask_rules=None)
    return _select_masked_columns(
        with_recert_date(survivors(tables.enrollments), config),
        tables,
        config,
        EXPORT_FLAGS,
    )


def mask_derived_fields(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return each enrollment's legal assistance and housed status, with their optional masks applied."""
    tables = Tables(spark, data_dir)
    rows = with_housed_status(survivors(tables.enrollments))
    rows = mark_legal_assistance(
        rows, approved_clients(tables.referrals), tables.enrollments
    )
    return _select_masked_columns(rows, tables, config, DERIVED_FLAGS)


def match_mask_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mask rules that match each program, with each rule's flags as booleans."""
    tables = Tables(spark, data_dir)
    return rule_audits.matching_mask_rules(
        tables.enrollments, build_mask_rule_set(tables.mask_rules)
    )


def covered_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the combined effect of the mask rules on each program matched by at least one rule."""
    tables = Tables(spark, data_dir)
    return rule_audits.summarize_mask_coverage(
        enrollment_keys(tables.enrollments), build_mask_rule_set(tables.mask_rules)
    )


def uncovered_programs(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Find programs that match neither a mask rule nor a known funding keyword, and so may need a rule."""
    tables = Tables(spark, data_dir)
    return masking.uncovered_programs(
        enrollment_keys(tables.enrollments),
        build_mask_rule_set(tables.mask_rules),
        config,
    )


def mask_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each mask rule's impact to identify unused, redundant or overly broad rules."""
    tables = Tables(spark, data_dir)
    return rule_audits.mask_rule_impact(
        enrollment_keys(tables.enrollments), build_mask_rule_set(tables.mask_rules)
    )


def mask_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs where one rule marks a field as visible and another silently masks it."""
    tables = Tables(spark, data_dir)
    return rule_audits.find_mask_rule_conflicts(
        enrollment_keys(tables.enrollments), build_mask_rule_set(tables.mask_rules)
    )


def mask_change_impact(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """List the fields per program that switching from the default masks to the rule table would mask or unmask."""
    tables = Tables(spark, data_dir)
    default_rules = masking.default_masks(spark, config)
    supplied_rules = build_mask_rule_set(tables.mask_rules)
    return rule_audits.diff_mask_rules(
        enrollment_keys(tables.enrollments),
        default_rules,
        supplied_rules.or_else(default_rules),
    )


def mask_pattern_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs that a 'contains' rule matches only inside a longer word, or misses despite a literal match."""
    tables = Tables(spark, data_dir)
    return rule_audits.audit_mask_patterns(
        enrollment_keys(tables.enrollments), build_mask_rule_set(tables.mask_rules)
    )


def _select_masked_columns(
    rows: DataFrame, tables: Tables, config: ReportConfig, flags: tuple[str, ...]
) -> DataFrame:
    masks = masking.get_effective_masks(build_mask_rule_set(tables.mask_rules), config)
    masked_columns = (
        column for flag in flags for column in MASKED_COLUMNS_BY_FLAG[flag]
    )
    return masking.apply_masks(rows, masks, flags).select(
        "src_row", "client_id", "program_name", *masked_columns
    )
