"""Deduplication audits: which rows are dropped and what information is lost."""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import (
    EVENT_KEY,
    EXIT_EVENT,
    IS_RAPID_REHOUSING,
    is_overdue,
)
from hearthroll.functions.sql import with_columns, aggregate_by
from hearthroll.operators.dedup import DEDUP_ORDER, survivors
from hearthroll.operators.report import with_contact_gap
from hearthroll.scale.joins import lookup_join
from hearthroll.schema import ENROLLMENT_FIELDS, ENROLLMENT_KEY, names

_DETAIL_COLUMNS = [
    name
    for name in names(ENROLLMENT_FIELDS)
    if name not in ("event_label", *ENROLLMENT_KEY)
]


def dropped_duplicates(enrollments: DataFrame) -> DataFrame:
    """Return each dropped row with its surviving ``kept_row`` and the reason: 'identical', 'later_row' or 'event_order'."""
    content_expr = f"struct(event_label, {', '.join(_DETAIL_COLUMNS)})"
    survivor_rows = survivors(enrollments).selectExpr(
        *ENROLLMENT_KEY, "src_row AS kept_row", "event_key", f"{content_expr} AS kept"
    )
    reason_expr = f"""CASE
        WHEN {content_expr} = kept THEN 'identical'
        WHEN {EVENT_KEY} <=> event_key THEN 'later_row'
        ELSE 'event_order'
    END"""
    dropped_rows = lookup_join(enrollments, survivor_rows, ENROLLMENT_KEY).filter(
        "src_row != kept_row"
    )
    return dropped_rows.selectExpr("src_row", "kept_row", f"{reason_expr} AS reason")


def count_duplicate_conflicts(enrollments: DataFrame) -> DataFrame:
    """Per program and column, count enrollments with conflicting duplicates and those where the survivor's value is null.

    Duplicates conflict if their min and max differ or only some are null, which avoids collecting the values.
    """

    def has_conflict(name: str) -> str:
        return f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) != max({name}))"

    groups = aggregate_by(
        enrollments,
        ENROLLMENT_KEY,
        conflicts=f"array({', '.join(map(has_conflict, _DETAIL_COLUMNS))})",
        kept_nulls=f"min_by(array({', '.join(f'{name} IS NULL' for name in _DETAIL_COLUMNS)}), {DEDUP_ORDER})",
    )
    stack_args = ", ".join(
        f"'{name}', conflicts[{i}], kept_nulls[{i}]"
        for i, name in enumerate(_DETAIL_COLUMNS)
    )
    stack_expr = (
        f"stack({len(_DETAIL_COLUMNS)}, {stack_args}) AS (column_name, conflict, lost)"
    )
    conflicts = groups.selectExpr("program_name", stack_expr).filter("conflict")
    return aggregate_by(
        conflicts,
        ["program_name", "column_name"],
        conflicting="count(*)",
        lost_values="count_if(lost)",
    )


def find_contradicted_records(
    enrollments: DataFrame, config: ReportConfig
) -> DataFrame:
    """Find survivors contradicted by a dropped duplicate that records an exit, a move-in or a recent contact."""
    enriched = with_columns(
        with_contact_gap(enrollments, config),
        exited=f"event_label <=> {EXIT_EVENT}",
        moved_in="move_in_date IS NOT NULL",
    )
    groups = aggregate_by(
        enriched,
        ENROLLMENT_KEY,
        kept=f"min_by(struct(src_row, exited, moved_in, days_no_contact), {DEDUP_ORDER})",
        any_exit="bool_or(exited)",
        any_move_in="bool_or(moved_in)",
        shortest_gap="min(days_no_contact)",
    )
    flagged = groups.selectExpr(
        "kept.src_row AS src_row",
        *ENROLLMENT_KEY,
        "any_exit AND NOT kept.exited AS hides_exit",
        f"any_move_in AND NOT kept.moved_in AND {IS_RAPID_REHOUSING} AS hides_move_in",
        f"{is_overdue(config, 'kept.days_no_contact')} AND NOT {is_overdue(config, 'shortest_gap')} AS hides_contact",
    )
    return flagged.filter("hides_exit OR hides_move_in OR hides_contact")
