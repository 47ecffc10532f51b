"""Report indicators derived from the enrollment export columns."""

from hearthroll.config import ReportConfig
from hearthroll.functions.text import (
    clean_text,
    matches_any_word,
    or_empty,
    full_match_pattern,
)
from hearthroll.functions.times import subtract_days, full_days_before, parse_time

# Events sort alphabetically; the 'Z' prefix makes exits sort after the other standard labels.
EXIT_EVENT = "'At Exit'"
EVENT_KEY = f"IF(event_label = {EXIT_EVENT}, 'ZAT Exit', event_label)"

LOGIN = clean_text("assigned_staff")
NOTE_TIME = parse_time("last_note")
IS_RAPID_REHOUSING = f"({or_empty('program_name')} RLIKE '(?i)RRH')"


def contact_gap(report_date: str) -> str:
    """Count full days from the last case note to the start of the report date; null without a valid note time."""
    return full_days_before(NOTE_TIME, report_date)


def is_overdue(config: ReportConfig, gap_expr: str = "days_no_contact") -> str:
    """Check whether the contact gap exceeds the configured limit; a null gap is not overdue."""
    return f"coalesce({gap_expr} > {config.overdue_after_days:d}, false)"


def last_recert_date(report_date: str) -> str:
    """Return the date on which eligibility was last certified."""
    return subtract_days(report_date, "days_since_recert")


def housed_status(has_moved_in: str = "move_in_date IS NOT NULL") -> str:
    """Return 'Housed' or 'Not Housed' for rapid rehousing programs, and '' for all others."""
    return f"CASE WHEN NOT {IS_RAPID_REHOUSING} THEN '' WHEN {has_moved_in} THEN 'Housed' ELSE 'Not Housed' END"


def review_answer(text: str) -> str:
    """Normalize a review entry: '' if blank, 'No' for a plain no, else 'Yes', as any other remark implies a review."""
    return f"CASE WHEN {or_empty(text)} RLIKE {full_match_pattern('')} THEN '' WHEN {matches_any_word(text, 'no')} THEN 'No' ELSE 'Yes' END"
