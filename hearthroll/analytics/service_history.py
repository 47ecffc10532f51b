"""Reconstruct each enrollment's contact and recertification history from exports that show only the latest of each."""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import LOGIN
from hearthroll.functions.sql import with_columns, over
from hearthroll.functions.times import parse_date
from hearthroll.operators.archive import ExportTimeline
from hearthroll.operators.masking import apply_masks
from hearthroll.operators.report import with_recert_date
from hearthroll.operators.rules import RuleSet
from hearthroll.schema import ENROLLMENT_KEY


def extract_service_events(
    archive: DataFrame, masks: RuleSet, config: ReportConfig
) -> DataFrame:
    """Return one row per enrollment, ``kind`` ('contact' or 'recert') and ``event_date`` in the effective exports.

    ``first_seen`` is the date of the first export containing the event, and ``login_name`` is the login assigned at
    that time. ``gap_days`` is the number of days since the previous event of the same kind, and ``late`` flags gaps
    over the configured limit. Dates after their export or before the enrollment began are dropped as invalid, as are
    masked recertifications and rows without a client ID. Window partitions are bounded because an enrollment has at
    most one observation per kind and export.
    """
    snapshots = with_recert_date(
        ExportTimeline(archive).survivors.filter("client_id IS NOT NULL"), config
    )
    snapshots = apply_masks(snapshots, masks, ["show_recert"], export=archive)
    observations = snapshots.selectExpr(
        *ENROLLMENT_KEY,
        f"stack(2, 'contact', {parse_date('last_note')}, 'recert', last_recert_date) AS (kind, event_date)",
        "export_date AS first_seen",
        f"{LOGIN} AS login_name",
        "begin_date",
    )
    valid_observations = observations.filter(
        "event_date BETWEEN coalesce(begin_date, event_date) AND first_seen"
    ).drop("begin_date")
    # This ordering gives repeat observations of an event a zero gap, so deduplication keeps the earliest one.
    prev_event_date = (
        f"lag(event_date) {over([*ENROLLMENT_KEY, 'kind'], 'event_date, first_seen')}"
    )
    events = with_columns(
        valid_observations, gap_days=f"datediff(event_date, {prev_event_date})"
    ).filter("gap_days IS DISTINCT FROM 0")
    max_gap_days = f"IF(kind = 'contact', {config.overdue_after_days:d}, {config.recert_period_days:d})"
    return with_columns(events, late=f"coalesce(gap_days > {max_gap_days}, false)")
