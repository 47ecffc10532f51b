"""A persisted table of each enrollment's latest known state, updated incrementally as exports arrive."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthroll.errors import InputError
from hearthroll.functions.sql import with_columns, literal, over
from hearthroll.operators.archive import (
    ExportVersion,
    filter_by_exports,
    get_latest_exports,
)
from hearthroll.operators.dedup import survivors
from hearthroll.scale.scratch import materialize, scratch_scope
from hearthroll.schema import ENROLLMENT_FIELDS, ENROLLMENT_KEY, names
from hearthroll.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)

_EXPORT_COLUMNS = ("src_row", *names(ENROLLMENT_FIELDS))


class EnrollmentState:
    """A merge-on-read state table in a folder. Each upsert writes only the enrollments in its own export."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, ENROLLMENT_KEY, merge=_merge_histories)

    @property
    def merged(self) -> dict[str, int]:
        """The merged version (``export_no``) of each export date in the table."""
        return self._table.publication.notes.get("merged", {})

    def read(self) -> DataFrame:
        """Return one row per enrollment ever merged. Only those in the latest export are marked ``active``."""
        latest_date = max(map(date.fromisoformat, self.merged), default=None)
        return with_columns(
            self._table.read(), active=f"last_seen <=> {literal(latest_date)}"
        )

    def merge(
        self,
        deduplicated_df: DataFrame,
        exports: Sequence[ExportVersion],
        replace: bool = False,
    ) -> None:
        """Upsert the deduplicated rows of unmerged exports, or overwrite the table if ``replace`` is set."""
        history_exprs = (
            "export_date AS first_seen",
            "export_date AS last_seen",
            "1L AS exports_seen",
        )
        history_df = deduplicated_df.selectExpr(*_EXPORT_COLUMNS, *history_exprs)
        new_versions = {
            export.export_date.isoformat(): export.export_no for export in exports
        }
        merged_versions = new_versions if replace else self.merged | new_versions
        updates_df = _merge_histories(history_df) if len(exports) > 1 else history_df
        self._table.upsert(
            updates_df, self._table.last_batch + 1, replace, merged=merged_versions
        )


def _merge_histories(sightings: DataFrame) -> DataFrame:
    """Return the latest record per enrollment, with ``first_seen`` and ``exports_seen`` aggregated over its history.

    Values come from the latest export date, so a late-arriving export never overwrites newer values. An enrollment has
    at most one row per export, which bounds the size of each window partition.
    """
    enrollment_window = over(ENROLLMENT_KEY)
    merged_df = with_columns(
        sightings,
        first_seen=f"min(first_seen) {enrollment_window}",
        exports_seen=f"sum(exports_seen) {enrollment_window}",
        is_newest=f"last_seen = max(last_seen) {enrollment_window}",
    )
    return merged_df.filter("is_newest").drop("is_newest")


@scratch_scope()
def update_enrollment_state(archive: DataFrame, output_dir: str) -> EnrollmentState:
    """Merge the archive's unmerged exports into the state table, one at a time in order of arrival.

    Each merge is committed atomically with the list of merged exports, so an interrupted run leaves the previous table
    readable and a restart resumes from the next export. A merged version cannot be rolled back: when a re-export
    supersedes one, all merged dates are recomputed from the archive in one step.
    """
    state = EnrollmentState(archive.sparkSession, output_dir)
    exports = sorted(
        get_latest_exports(archive),
        key=lambda export: (export.received_at, export.export_date),
    )
    merged_exports = [
        export for export in exports if export.export_date.isoformat() in state.merged
    ]

    if any(
        export.export_no > state.merged[export.export_date.isoformat()]
        for export in merged_exports
    ):
        if len(merged_exports) < len(state.merged):
            raise InputError(
                "A merged export was retaken, but the archive no longer holds every merged date"
            )
        log.info(
            "A merged export was retaken; recomputing %d dates", len(merged_exports)
        )
        state.merge(
            survivors(filter_by_exports(archive, merged_exports)),
            merged_exports,
            replace=True,
        )

    # Stage all pending exports in one pass over the archive so that each merge reads only its own partition.
    pending_exports = [export for export in exports if export not in merged_exports]
    staged_df = materialize(
        survivors(filter_by_exports(archive, pending_exports)),
        "pending",
        partition_by=["export_date"],
    )
    for export in pending_exports:
        state.merge(filter_by_exports(staged_df, [export]), [export])
    if not state.merged:
        state.merge(staged_df, [], replace=True)
    return state
