"""Select the latest version of each archived export and order the exports by date."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthroll.errors import InputError
from hearthroll.functions.sql import (
    any_of,
    with_columns,
    literal,
    literals,
    aggregate_by,
)
from hearthroll.operators.dedup import survivors

# Enough for over fifty years of daily exports.
MAX_EXPORT_DATES = 20_000


class ExportVersion(NamedTuple):
    """One version of a date's export, with the arrival time of its first row."""

    export_date: date
    export_no: int
    received_at: datetime


def get_latest_exports(archive: DataFrame) -> list[ExportVersion]:
    """Return the latest version of each date's export, sorted by date. It fully supersedes earlier versions."""
    latest_version_expr = "min(struct(-bigint(export_no) AS negated_no, received_at))"
    rows = aggregate_by(archive, ["export_date"], take=latest_version_expr).take(
        MAX_EXPORT_DATES + 1
    )
    if len(rows) > MAX_EXPORT_DATES:
        raise InputError(f"The archive has more than {MAX_EXPORT_DATES} export dates")
    return sorted(
        ExportVersion(row.export_date, -row.take.negated_no, row.take.received_at)
        for row in rows
    )


def filter_by_exports(
    archive: DataFrame, exports: Sequence[ExportVersion]
) -> DataFrame:
    """Filter the archive to the given exports. Predicate pushdown skips other dates where the file layout allows."""
    dates_by_version = defaultdict(list)
    for export in exports:
        dates_by_version[export.export_no].append(export.export_date)
    predicates = (
        f"(export_no = {version} AND export_date IN ({literals(dates)}))"
        for version, dates in dates_by_version.items()
    )
    return archive.filter(any_of(predicates))


class ExportTimeline:
    """The deduplicated rows of each date's latest export, for analysing changes over time.

    Attributes:
        survivors: One row per export date, client and program. ``step`` numbers the dates from 1, so an
            enrollment is in consecutive exports if and only if its steps are consecutive.
        steps: The number of export dates. It bounds the row count per enrollment, which makes windows over an
            enrollment's history safe at any scale.
    """

    def __init__(self, archive: DataFrame):
        exports = get_latest_exports(archive)
        self.steps = len(exports)
        self._dates = (
            f"CAST({literal(export.export_date for export in exports)} AS array<date>)"
        )
        step_expr = f"int(array_position({self._dates}, export_date))"
        self.survivors = with_columns(
            survivors(filter_by_exports(archive, exports)), step=step_expr
        )

    def date_of(self, step_expr: str) -> str:
        """Return a SQL expression for a step's export date, which is null after the last step."""
        return f"get({self._dates}, {step_expr} - 1)"
