"""Backfill the daily report from archived exports."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import is_overdue
from hearthroll.functions.sql import aggregate_by
from hearthroll.operators.archive import (
    ExportVersion,
    filter_by_exports,
    get_latest_exports,
)
from hearthroll.operators.referrals import RECEIVED
from hearthroll.plans.daily import SiteReport, MaterializedReport
from hearthroll.scale.scratch import scratch_scope
from hearthroll.sinks.publication import publish_dates, published_dates, read_dates
from hearthroll.sinks.tabs import read_tabs
from hearthroll.sources.tables import Tables

log = logging.getLogger(__name__)

DATES_PER_BATCH = 16

_TOTALS_SCHEMA = (
    "export_date date, tab_name string, row_count bigint, overdue_count bigint, legal_count bigint, "
    "latest_recert_date date"
)


def backfill(
    tables: Tables,
    output_dir: str,
    config: ReportConfig,
    dates_per_pass: int = DATES_PER_BATCH,
) -> list[date]:
    """Publish the tabs for the latest export of each date, and return the dates that were (re)built.

    Each date's commit records its ``export_no``. Dates that are already up to date are skipped, so a restart
    resumes where the last run stopped, and a newer export version overwrites its entire date. Dates are processed
    in batches, one pass over the data each; ``dates_per_pass`` limits the work lost if a run is interrupted.
    """
    published_versions = {
        day: publication.notes.get("export_no")
        for day, publication in published_dates(tables.spark, output_dir).items()
    }
    pending = [
        export
        for export in get_latest_exports(tables.archive)
        if published_versions.get(export.export_date) is None
        or published_versions[export.export_date] < export.export_no
    ]
    for start in range(0, len(pending), dates_per_pass):
        _publish_exports(
            tables, pending[start : start + dates_per_pass], output_dir, config
        )
    return [export.export_date for export in pending]


@scratch_scope()
def _publish_exports(
    tables: Tables,
    exports: Sequence[ExportVersion],
    output_dir: str,
    config: ReportConfig,
) -> None:
    metadata_by_date = {
        export.export_date: {"export_no": export.export_no} for export in exports
    }
    report = SiteReport(
        filter_by_exports(tables.archive, exports),
        tables,
        config,
        tables.absent_columns("enrollment_archive"),
    )
    materialized = MaterializedReport(report)
    publish_dates(
        tables.spark,
        output_dir,
        materialized.datasets(
            manifest=partial(materialized.manifest, list(metadata_by_date))
        ),
        metadata_by_date,
    )
    log.info(
        "Published the exports from %s to %s",
        min(metadata_by_date),
        max(metadata_by_date),
    )


def compute_control_totals(
    spark: SparkSession, output_dir: str, config: ReportConfig
) -> DataFrame:
    """Compute control totals from the published files: one row per date and tab, including empty tabs."""
    publications = published_dates(spark, output_dir)
    if not publications:
        return spark.createDataFrame([], _TOTALS_SCHEMA)
    read_dataset = partial(read_dates, output_dir, publications)
    join_keys = ["export_date", "tab_name"]
    totals = aggregate_by(
        read_tabs(read_dataset),
        join_keys,
        row_count="count(*)",
        overdue_count=f"count_if({is_overdue(config)})",
        legal_count=f"count_if(legal_assistance = {RECEIVED})",
        latest_recert_date="max(last_recert_date)",
    )
    return (
        read_dataset("manifest")
        .select(*join_keys)
        .join(totals, join_keys, "left")
        .fillna(0)
    )
