"""Streaming jobs for legal aid referrals."""

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, aggregate_by
from hearthroll.operators.referrals import (
    RECEIVED,
    approved_referrals,
    classify_referrals,
)
from hearthroll.schema import ENROLLMENT_KEY
from hearthroll.streaming.jobs import (
    AppendJob,
    StreamJob,
    UpsertJob,
    deduplicate_stream,
)


def build_legal_assistance_job(referrals: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts the approval count and first referral date of each client with approved legal aid."""
    clients = aggregate_by(
        approved_referrals(referrals),
        ["client_id"],
        legal_assistance=RECEIVED,
        approvals="count(*)",
        first_referral_date="min(referral_date)",
    )
    return UpsertJob(clients, ["client_id"], output_dir)


def build_weekly_referrals_job(referrals: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts distinct referrals and approvals per week and case type. Late rows update their own week."""
    dated_referrals = referrals.filter("referral_date IS NOT NULL")
    entries = dated_referrals.select(
        "client_ref", "referral_status", "referral_date", "matter"
    )
    classified = with_columns(
        classify_referrals(deduplicate_stream(entries)),
        week_start="trunc(referral_date, 'WEEK')",
    )
    key = ["week_start", "matter"]
    counts = aggregate_by(
        classified, key, referrals="count(*)", approved="count_if(outcome = 'received')"
    )
    return UpsertJob(counts, key, output_dir)


def build_referral_notices_job(
    enrollments: DataFrame, referrals: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that emits one notice per client and program once both an enrollment and an approved referral arrive.

    Both sides are deduplicated first, so the stream-stream join keeps one state row per client and program and emits
    each match once.
    """
    enrolled = deduplicate_stream(
        enrollments.select(*ENROLLMENT_KEY).filter("client_id IS NOT NULL")
    )
    approved = deduplicate_stream(approved_referrals(referrals).select("client_id"))
    return AppendJob(enrolled.join(approved, "client_id"), output_dir)
