"""Streaming alerts for overdue client contact."""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import NOTE_TIME
from hearthroll.functions.sql import with_columns
from hearthroll.functions.times import next_midnight
from hearthroll.schema import ENROLLMENT_KEY
from hearthroll.streaming.jobs import AppendJob, StreamJob, deduplicate_stream

ALERT_COLUMNS = ("export_date", *ENROLLMENT_KEY, "last_note")


def build_overdue_alerts_job(
    archive: DataFrame, config: ReportConfig, output_dir: str
) -> StreamJob:
    """Build a job that emits one alert per enrollment and overdue last note, deduplicated across exports."""
    overdue_from = (
        f"date_add({next_midnight('note_at')}, {config.overdue_after_days + 1:d})"
    )
    overdue_df = with_columns(
        with_columns(archive, note_at=NOTE_TIME), overdue_from=overdue_from
    ).filter("overdue_from <= export_date")
    return AppendJob(
        deduplicate_stream(
            overdue_df.select(*ENROLLMENT_KEY, "note_at", "overdue_from")
        ),
        output_dir,
    )
