"""Audit counts recorded for each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, aggregate_by, union_all
from hearthroll.functions.text import or_empty
from hearthroll.operators.masking import MASKED_FIELD_COUNT
from hearthroll.operators.report import Lookups
from hearthroll.operators.staff import resolve_staff
from hearthroll.schema import get_scope_columns

# Audit counts in output order. Derived counts map to their SQL formula, and directly measured counts to None.
_COUNTS = {
    "enrollment_rows": None,
    "referral_rows": None,
    "routing_rule_count": None,
    "mask_rule_count": None,
    "approved_clients": None,
    "roster_entries": None,
    "rows_with_job_type": None,
    "survivors": None,
    "duplicates_removed": "enrollment_rows - survivors",
    "legal_matched": None,
    "legal_unmatched": "survivors - legal_matched",
    "notes_present": None,
    "notes_blank": "survivors - notes_present",
    "covered_programs": None,
    "masked_cells": None,
}

# One report row's contribution to each count in `census`.
_ROW_COUNTS = {
    "survivors": "1L",
    "legal_matched": "bigint(has_legal_aid)",
    "notes_present": "bigint(days_no_contact IS NOT NULL)",
}


def census(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's deduplicated rows (``survivors``), rows with legal aid, and rows with a case note.

    Accepts either report rows or a finer-grained `census` result to roll up.
    """
    row_counts = (
        report if "survivors" in report.columns else with_columns(report, **_ROW_COUNTS)
    )
    return aggregate_by(
        row_counts,
        [*get_scope_columns(report), *by],
        **{name: f"sum({name})" for name in _ROW_COUNTS},
    )


def audit_counts(
    enrollments: DataFrame,
    referrals: DataFrame,
    routing_rules: DataFrame,
    lookups: Lookups,
    report: DataFrame,
) -> DataFrame:
    """Return one row per run, or per drop, counting rows loaded, duplicates removed, lookup matches and mask coverage.

    ``report`` is the result of `build_report` for the same inputs, or its `census` by program. Built-in fallbacks are
    never counted as rules. Each source contributes its own columns to a union, which is summed in a single aggregation.
    """
    scope_columns = get_scope_columns(enrollments)
    counts_by_login = aggregate_by(
        enrollments, [*scope_columns, "assigned_staff"], enrollment_rows="count(*)"
    )
    row_count_sources = {
        "referral_rows": referrals,
        "routing_rule_count": routing_rules,
        "mask_rule_count": lookups.supplied_masks.frame,
        "approved_clients": lookups.approved,
        "roster_entries": lookups.directory,
    }
    partial_counts = [
        *(
            df.selectExpr(*scope_columns, f"1L AS {name}")
            for name, df in row_count_sources.items()
        ),
        with_columns(
            resolve_staff(counts_by_login, lookups.directory, ["assigned_staff"]),
            rows_with_job_type="IF(staff_job_type != '', enrollment_rows, 0)",
        ),
        _counts_by_program(report, lookups),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name, formula in _COUNTS.items()
        if not formula
    }
    output_exprs = (f"{formula or name} AS {name}" for name, formula in _COUNTS.items())
    return aggregate_by(
        union_all(*partial_counts), scope_columns, **sum_exprs
    ).selectExpr(*scope_columns, *output_exprs)


def _counts_by_program(report: DataFrame, lookups: Lookups) -> DataFrame:
    program_counts = census(
        with_columns(report, program_name=or_empty("program_name")), ["program_name"]
    )
    return aggregate_by(
        lookups.supplied_masks.matches(program_counts),
        program_counts.columns,
        covered_programs="least(count(rule_no), 1)",
        masked_cells=f"sum(survivors * {MASKED_FIELD_COUNT})",
    )
