"""Resolve case manager logins to names and job types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll.functions.indicators import LOGIN
from hearthroll.functions.sql import with_columns, aggregate_by
from hearthroll.functions.text import clean_text, or_empty
from hearthroll.scale.joins import lookup_join
from hearthroll.schema import ROSTER_FIELDS, get_scope_columns


def build_staff_directory(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster by trimmed ``login_name``, taking both ``full_name`` and ``job_type`` from the last row.

    The name is formatted as 'Last, First', falling back to the login when either part is blank.
    """
    scope_columns = get_scope_columns(roster)
    cleaned = with_columns(
        roster, **{field.name: clean_text(field.name) for field in ROSTER_FIELDS}
    ).filter("login_name != ''")
    full_name = "IF(last_name = '' OR first_name = '', login_name, concat(last_name, ', ', first_name))"
    last_entry = f"max_by(struct({full_name} AS full_name, job_type), src_row)"
    deduplicated = aggregate_by(
        cleaned, [*scope_columns, "login_name"], entry=last_entry
    )
    return deduplicated.selectExpr(*scope_columns, "login_name", "entry.*")


def resolve_staff(
    rows: DataFrame,
    directory: DataFrame,
    salt_columns: Sequence[str] = ("src_row",),
    export: DataFrame | None = None,
) -> DataFrame:
    """Replace known logins in ``assigned_staff`` with names, and add ``staff_job_type`` and ``in_roster``.

    Unmatched logins are left unchanged. `lookup_join` is used because the roster grows with the organisation and a
    shared queue login can heavily skew the join. If the raw ``export`` is given, hot keys are detected there to
    avoid deduplicating twice.
    """
    join_keys = [*get_scope_columns(directory), "login_name"]
    raw_logins = None if export is None else with_columns(export, login_name=LOGIN)
    joined = lookup_join(
        with_columns(rows, login_name=LOGIN),
        directory,
        join_keys,
        salt_columns,
        raw_logins,
    )
    return with_columns(
        joined,
        assigned_staff="coalesce(full_name, assigned_staff)",
        staff_job_type=or_empty("job_type"),
        in_roster="full_name IS NOT NULL",
    ).drop("login_name", "full_name", "job_type")
