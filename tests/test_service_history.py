"""Tests for rebuilding contact and recertification history from the archive."""

from datetime import date

from hearthroll.config import UNFUNDED_PROGRAMS
from hearthroll.queries.history import rebuild_service_history
from tests.builders import make_archived_enrollment, write_tables


def test_computes_gaps_and_lateness_for_original_and_revised_exports(spark, tmp_path):
    def collect_history(archive, label):
        input_dir = write_tables(tmp_path / label, enrollment_archive=archive)
        events = rebuild_service_history(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
        return sorted(
            (row.kind, str(row.event_date)[5:], row.first_seen.day, *row[5:])
            for row in events
        )

    archive = [
        make_archived_enrollment(
            4,
            1,
            1,
            last_note="4/1/2026 9:30 AM",
            days_since_recert=88.9,
            assigned_staff=" ann ",
        ),
        make_archived_enrollment(
            11, 1, 1, last_note="2026-04-01", days_since_recert=4.0, assigned_staff="bo"
        ),
        make_archived_enrollment(
            25, 1, 1, last_note="2026-05-01", days_since_recert=-1.0
        ),
        make_archived_enrollment(
            18, 1, 2, last_note="2026-05-02", begin_date=date(2026, 5, 3)
        ),
        make_archived_enrollment(
            18,
            1,
            3,
            UNFUNDED_PROGRAMS[0],
            last_note="2026-05-19",
            days_since_recert=1.0,
        ),
        make_archived_enrollment(18, 1, None, last_note="2026-05-02"),
    ]
    first_contact = ("contact", "04-01", 4, "ann", None, False)
    recerts = [
        ("recert", "02-05", 4, "ann", None, False),
        ("recert", "05-07", 11, "bo", 91, True),
    ]
    assert collect_history(archive, "first") == [
        first_contact,
        ("contact", "05-01", 25, "", 30, False),
        *recerts,
    ]
    revised_archive = [
        *archive,
        make_archived_enrollment(25, 2, 1, last_note="2026-05-02"),
    ]
    assert collect_history(revised_archive, "retaken") == [
        first_contact,
        ("contact", "05-02", 25, "", 31, True),
        *recerts,
    ]
