"""Build run log messages for operators. Messages reference files, headers, tabs and programs, never client data.

Each message has a ``kind``, a ``subject``, a ``level``, optional counts, and the message text.
"""

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, literal, union_all
from hearthroll.schema import get_scope_columns

LOG_LEVEL_BY_KIND = {"refused": "error", "tab_size": "info"}


def report_messages(
    manifest: DataFrame, uncovered: DataFrame, unrouted: DataFrame
) -> DataFrame:
    """Build log messages for tab sizes, programs without a mask rule, and programs with unrouted rows."""
    return union_all(
        _to_messages(
            manifest,
            "tab_size",
            "tab_name",
            'Tab "%s" has %d rows and %d columns',
            "row_count",
            "column_count",
        ),
        _to_messages(
            uncovered,
            "uncovered_program",
            "program_name",
            'No mask rule covers "%s" (%d rows)',
            "survivors",
        ),
        _to_messages(
            unrouted,
            "unrouted_program",
            "program_name",
            '"%s" has %d rows on no site tab',
            "unrouted",
        ),
    )


def input_messages(status: DataFrame, opened_files: DataFrame) -> DataFrame:
    """Build error messages for rejected drops and input file warnings for runnable drops."""
    runnable_files = opened_files.join(
        status.filter("runnable"), "drop_id", "left_semi"
    )
    missing_columns = with_columns(
        runnable_files.filter("folder = 'enrollments'"),
        header="explode(missing_optional)",
    )
    ambiguous_files = runnable_files.filter("candidates_in_folder > 1")
    ignored_files = runnable_files.filter(
        "folder IN ('roster', 'masks') AND size(missing_required) > 0"
    )
    return union_all(
        _to_messages(
            status.filter("NOT runnable"),
            "refused",
            "problem",
            "Refused for %s; the findings name the file",
        ),
        _to_messages(
            missing_columns,
            "absent_column",
            "header",
            'The enrollment export has no column "%s"',
        ),
        _to_messages(
            ambiguous_files,
            "several_rosters",
            "file_name",
            'Of several rosters, "%s" is the first by name and is used',
        ),
        _to_messages(
            ignored_files,
            "ignored_source",
            "folder",
            "The %s workbook lacks a required header and is ignored",
        ),
    )


def _to_messages(
    rows: DataFrame,
    kind: str,
    subject: str,
    template: str,
    row_count: str = "NULL",
    column_count: str = "NULL",
) -> DataFrame:
    return rows.selectExpr(
        *get_scope_columns(rows),
        f"'{kind}' AS kind",
        f"{subject} AS subject",
        f"'{LOG_LEVEL_BY_KIND.get(kind, 'warning')}' AS level",
        f"bigint({row_count}) AS row_count",
        f"int({column_count}) AS column_count",
        f"format_string({literal(template)}, {subject}, {row_count}, {column_count}) AS message",
    )
