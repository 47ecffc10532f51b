"""Data quality checks and profiling for the raw export."""

from datetime import timedelta

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import NOTE_TIME
from hearthroll.functions.sql import with_columns, labels_where, literal, aggregate_by
from hearthroll.functions.text import clean_text, normalize_text, is_blank, strip
from hearthroll.scale.joins import lookup_join, materialize_for_broadcast
from hearthroll.schema import ENROLLMENT_FIELDS, Field

_WORD_PATTERN = r"\p{L}+"


def with_rejection_reasons(enrollments: DataFrame, config: ReportConfig) -> DataFrame:
    """Add ``reasons``, the failed validation checks that need manual correction. It is empty for valid rows."""
    day_after_report = literal(config.report_date + timedelta(days=1))
    checks = {
        "no_client": "client_id IS NULL",
        "no_program": is_blank("program_name"),
        "bad_note": f"_note_at IS NULL AND NOT {is_blank('last_note')}",
        "future_note": f"CAST(_note_at AS DATE) >= {day_after_report}",
        "future_begin": f"begin_date >= {day_after_report}",
        "move_in_before_begin": "move_in_date < begin_date",
    }
    return with_columns(
        with_columns(enrollments, _note_at=NOTE_TIME), reasons=labels_where(checks)
    ).drop("_note_at")


def profile_columns(enrollments: DataFrame) -> DataFrame:
    """Compute row, null, blank, padded and exact distinct counts per program and column.

    Aggregating by value first spreads a large program across partitions and strips each distinct string only once.
    """
    fields = [field for field in ENROLLMENT_FIELDS if field.name != "program_name"]
    stack_args = ", ".join(
        f"{i}, {_as_text_or_number(field)}" for i, field in enumerate(fields)
    )
    unpivoted = enrollments.selectExpr(
        "program_name",
        f"stack({len(fields)}, {stack_args}) AS (number, value, whole, real)",
    )
    value_counts = aggregate_by(unpivoted, unpivoted.columns, times="count(*)")
    annotated = with_columns(
        value_counts,
        column_name=f"{literal(field.name for field in fields)}[number]",
        is_null="value IS NULL AND whole IS NULL AND real IS NULL",
        stripped=strip("value"),
    )
    return aggregate_by(
        annotated,
        ["program_name", "column_name"],
        row_count="sum(times)",
        null_count="sum(IF(is_null, times, 0))",
        blank_count="sum(IF(stripped = '', times, 0))",
        padded_count="sum(IF(stripped NOT IN ('', value), times, 0))",
        distinct_count="count_if(NOT is_null)",
    )


def _as_text_or_number(field: Field) -> str:
    """Return string, bigint and double expressions for the field, two of them null, to avoid casting numbers to strings."""
    string_expr = field.name if field.type == "string" else "string(NULL)"
    integer_expr = {
        "int": field.name,
        "bigint": field.name,
        "date": f"unix_date({field.name})",
    }.get(field.type, "NULL")
    return f"{string_expr}, bigint({integer_expr}), double({field.name if field.type == 'double' else 'NULL'})"


def profile_note_formats(enrollments: DataFrame) -> DataFrame:
    """Profile case note timestamp formats, counting total and parseable rows per format mask (``shape``).

    The mask replaces every digit with 9 and every word with w, so no note text leaks into the result. Notes without
    digits are labeled 'text' or 'blank'.
    """
    cleaned_note = clean_text("last_note")
    format_mask = f"regexp_replace(translate({cleaned_note}, '012345678', '999999999'), {literal(_WORD_PATTERN)}, 'w')"
    shape_expr = f"CASE WHEN last_note RLIKE '[0-9]' THEN {format_mask} WHEN {cleaned_note} = '' THEN 'blank' ELSE 'text' END"
    return aggregate_by(
        with_columns(enrollments, shape=shape_expr),
        ["shape"],
        row_count="count(*)",
        readable=f"count({NOTE_TIME})",
        first_row="min(src_row)",
    )


def program_name_variants(enrollments: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Find rare program names within one edit, ignoring case and padding, of a name at least ``min_ratio`` times as frequent.

    Blocking keys avoid pairwise comparison. Each name gets a key for every way of inserting a wildcard or replacing
    a character with one; two names share a key if and only if their edit distance is at most 1.
    Only the most frequent name per key can be a best match.
    """
    name_counts = materialize_for_broadcast(
        aggregate_by(enrollments, ["program_name"], variant_rows="count(*)")
    )
    programs = with_columns(name_counts, folded=normalize_text("program_name")).filter(
        "folded != ''"
    )

    # Slot -1 is the unmodified name, even slots are insertions and odd slots are substitutions.
    slots = with_columns(programs, slot="explode(sequence(-1, 2 * length(folded)))")
    wildcard_key = "concat(slot div 2, ':', left(folded, slot div 2), substr(folded, (slot + 1) div 2 + 1))"
    keyed_names = with_columns(
        slots, key=f"unhex(sha1(IF(slot < 0, concat(':', folded), {wildcard_key})))"
    )
    top_names = aggregate_by(
        keyed_names,
        ["key"],
        leader="min(struct(-variant_rows AS negated_rows, program_name, folded))",
    )

    meets_min_ratio = f"-leader.negated_rows >= {min_ratio:d} * variant_rows"
    candidates = lookup_join(keyed_names, top_names, ["key"], ["program_name"]).filter(
        meets_min_ratio
    )
    best_matches = aggregate_by(
        candidates,
        name_counts.columns,
        best="min(struct(int(leader.folded != folded) AS distance, leader))",
    )
    return best_matches.selectExpr(
        *name_counts.columns,
        "best.leader.program_name AS likely_name",
        "-best.leader.negated_rows AS likely_rows",
        "best.distance AS distance",
    )
