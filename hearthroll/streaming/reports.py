"""Streaming jobs that incrementally update reports from out-of-order export rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthroll.config import ReportConfig
from hearthroll.errors import InputError
from hearthroll.functions.indicators import is_overdue
from hearthroll.functions.sql import with_columns, aggregate_by
from hearthroll.operators.archive import filter_by_exports, get_latest_exports
from hearthroll.operators.dedup import DEDUP_ORDER, survivors
from hearthroll.operators.report import (
    Lookups,
    build_report,
    enrich_enrollments,
    normalize_reviews,
    with_contact_gap,
)
from hearthroll.operators.routing import ROUTING_COLUMNS, route
from hearthroll.operators.rules import RuleSet
from hearthroll.scale.joins import fits_broadcast
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize, scratch_scope
from hearthroll.schema import ENROLLMENT_KEY, REPORT_FIELDS, names
from hearthroll.sinks.publication import (
    Publication,
    publish_dates,
    published_dates,
    read_dates,
)
from hearthroll.storage import Location
from hearthroll.streaming.displacement import build_dedup_changelog
from hearthroll.streaming.jobs import StreamJob, UpsertJob

BUCKETS_PER_TASK = 32


def read_stored_report_date(spark: SparkSession, output_dir: str) -> date | None:
    """Return the report date pinned in ``output_dir``, or None if there is none."""
    file = Location(spark, f"{output_dir}/_report_date")
    return date.fromisoformat(file.read_text()) if file.exists() else None


def _pin_report_date(
    spark: SparkSession, output_dir: str, config: ReportConfig
) -> None:
    """Persist the report date on the first run and reject later changes, since stored contact gaps are not recomputed."""
    stored_date = read_stored_report_date(spark, output_dir)
    if stored_date is None:
        Location(spark, f"{output_dir}/_report_date").create_text(
            config.report_date.isoformat()
        )
    elif stored_date != config.report_date:
        raise InputError(
            f"{output_dir} reports on {stored_date}; use a new output folder for {config.report_date}"
        )


def _pin_bucket_count(
    spark: SparkSession, output_dir: str, requested_count: int | None
) -> int:
    """Pin and return the bucket count. State is keyed by bucket, so the count must not change, even on another cluster."""
    file = Location(spark, f"{output_dir}/_state_buckets")
    if not file.exists():
        if Location(spark, f"{output_dir}/_checkpoint").exists():
            raise InputError(
                f"{output_dir} holds state of another layout; use a new output folder"
            )
        file.create_text(str(requested_count or BUCKETS_PER_TASK * task_count(spark)))
    stored_count = int(file.read_text())
    if requested_count not in (None, stored_count):
        raise InputError(
            f"{output_dir} keeps its state in {stored_count} buckets; use a new output folder for {requested_count}"
        )
    return stored_count


def build_report_job(
    enrollments: DataFrame, lookups: Lookups, config: ReportConfig, output_dir: str
) -> StreamJob:
    """Build a job that upserts the main report, keeping each enrollment's top-ranked row so far in state."""
    _pin_report_date(enrollments.sparkSession, output_dir, config)
    lookups = lookups.for_reuse()
    normalized = normalize_reviews(enrollments)
    value_columns = ", ".join(
        column for column in normalized.columns if column not in ENROLLMENT_KEY
    )
    deduplicated = aggregate_by(
        normalized,
        ENROLLMENT_KEY,
        kept=f"min_by(struct({value_columns}), {DEDUP_ORDER})",
    )

    def build_report_rows(updates: DataFrame) -> DataFrame:
        if lookups.masks.inline is None or not fits_broadcast(lookups.directory):
            # These joins scan the fact side twice, so materialize it to run the aggregation only once per batch.
            updates = materialize(updates, "changed")
        return enrich_enrollments(
            updates.select(*ENROLLMENT_KEY, "kept.*"), lookups, config
        ).selectExpr(*names(REPORT_FIELDS))

    return UpsertJob(deduplicated, ENROLLMENT_KEY, output_dir, build_report_rows)


class TabCountsJob(StreamJob):
    """Publishes total and overdue row counts per tab after each micro-batch.

    When a higher-ranked row arrives for an enrollment, the old row is retracted from its tabs and the new row is added
    to the tabs it routes to. A batch reads only its own rows, the state of their buckets and the previous counts. For
    a large export, size ``buckets`` at about one per few thousand expected enrollments.
    """

    COLUMNS = ("src_row", "event_label", "client_id", "last_note", *ROUTING_COLUMNS)

    def __init__(
        self,
        enrollments: DataFrame,
        routes: RuleSet,
        config: ReportConfig,
        output_dir: str,
        buckets: int | None = None,
    ):
        _pin_report_date(enrollments.sparkSession, output_dir, config)
        buckets = _pin_bucket_count(enrollments.sparkSession, output_dir, buckets)
        rows = with_columns(
            with_contact_gap(enrollments.select(*self.COLUMNS), config),
            is_overdue=is_overdue(config),
        )
        super().__init__(
            build_dedup_changelog(rows, [*ROUTING_COLUMNS, "is_overdue"], buckets),
            output_dir,
        )
        self._routes = routes

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the latest counts, with columns ``tab_name``, ``survivors`` and ``overdue``."""
        publication = Publication(self.spark, self.output_dir)
        if not publication.names:
            return self.spark.sql(
                "SELECT '' AS tab_name, 0L AS survivors, 0L AS overdue WHERE false"
            )
        return publication.read("counts")

    @scratch_scope()
    def _store(self, changes: DataFrame, batch_id: int) -> None:
        # State is updated only when the batch is executed, so compute it even if it was already counted.
        deltas = aggregate_by(
            changes,
            ROUTING_COLUMNS,
            survivors="sum(change)",
            overdue="sum(IF(is_overdue, change, 0))",
        )
        deltas = materialize(deltas, "changes")
        publication = Publication(self.spark, self.output_dir)
        if batch_id > publication.notes.get("batch_id", -1):
            counts = (
                route(deltas, self._routes)
                .select("tab_name", "survivors", "overdue")
                .unionByName(self.result())
            )
            totals = aggregate_by(
                counts, ["tab_name"], survivors="sum(survivors)", overdue="sum(overdue)"
            )
            publication.publish(
                {"counts": totals.filter("survivors > 0")}, batch_id=batch_id
            )


class DatedReportsJob(StreamJob):
    """Maintains a report per export date, handling late, duplicate, partial and reissued exports.

    A batch republishes only the dates it affects. Rows with a date's stored ``export_no`` are merged into its report,
    a higher ``export_no`` overwrites the report, and a lower one is ignored. Batch writes are idempotent.
    """

    def __init__(
        self,
        archive: DataFrame,
        lookups: Lookups,
        config: ReportConfig,
        output_dir: str,
    ):
        super().__init__(archive, output_dir)
        self._lookups = lookups.for_reuse()
        self._config = config

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(
            lambda batch_df, _: self._store(batch_df)
        )

    def result(self) -> DataFrame:
        """Return the report rows for all dates, with their ``export_date`` and ``export_no``."""
        publications = published_dates(self.spark, self.output_dir)
        rows = (
            read_dates(self.output_dir, publications, "report")
            if publications
            else self._report(self._no_rows())
        )
        return rows.selectExpr("export_date", "export_no", *names(REPORT_FIELDS))

    def _report(self, rows: DataFrame) -> DataFrame:
        report = build_report(rows, self._lookups, self._config)
        return report.selectExpr(
            "export_date", "export_no", "src_row", "event_label", *names(REPORT_FIELDS)
        )

    def _store(self, batch_df: DataFrame) -> None:
        accepted_exports, publications_to_merge = [], {}
        for export in get_latest_exports(batch_df):
            publication = Publication.of_date(
                self.spark, self.output_dir, export.export_date
            )
            stored_export_no = publication.notes.get("export_no")
            if stored_export_no is None or stored_export_no <= export.export_no:
                accepted_exports.append(export)
            if stored_export_no == export.export_no:
                publications_to_merge[export.export_date] = publication
        if not accepted_exports:
            return

        report = self._report(filter_by_exports(batch_df, accepted_exports))
        if publications_to_merge:
            report = survivors(
                report.unionByName(
                    read_dates(self.output_dir, publications_to_merge, "report")
                )
            ).drop("event_key")
        metadata = {
            export.export_date: {"export_no": export.export_no}
            for export in accepted_exports
        }
        publish_dates(self.spark, self.output_dir, {"report": report}, metadata)
