"""Deduplicate an export to one row (the survivor) per client and program."""

from pyspark.sql import DataFrame

from hearthroll.functions.indicators import EVENT_KEY
from hearthroll.functions.sql import with_columns, over
from hearthroll.schema import ENROLLMENT_KEY, get_scope_columns

# Sort key for use with min_by and in comparisons. Deduplication keeps the row with the lowest value.
DEDUP_ORDER = f"named_struct('unlabelled', event_label IS NULL, 'event_key', {EVENT_KEY}, 'src_row', src_row)"


def survivors(enrollments: DataFrame) -> DataFrame:
    """Deduplicate enrollments, keeping the row with the alphabetically first event and breaking ties by export order.

    Exit events sort late and unlabelled rows last; null clients and programs are treated as ordinary keys. Adds
    ``event_key``, the label's sort key. Spark applies a top-1 window limit on the map side, so each task shuffles at
    most one row per enrollment, regardless of the number of duplicates.
    """
    window = over(
        [*get_scope_columns(enrollments), *ENROLLMENT_KEY],
        "event_key NULLS LAST, src_row",
    )
    ranked = with_columns(
        with_columns(enrollments, event_key=EVENT_KEY), _rank=f"row_number() {window}"
    )
    return ranked.filter("_rank = 1").drop("_rank")


def enrollment_keys(enrollments: DataFrame) -> DataFrame:
    """Return the distinct client and program keys, without the sort that `survivors` requires."""
    return enrollments.select(
        *get_scope_columns(enrollments), *ENROLLMENT_KEY
    ).distinct()
