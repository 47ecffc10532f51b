"""Identify clients who have received legal aid."""

from pyspark.sql import DataFrame

from hearthroll.functions.numbers import parse_id
from hearthroll.functions.sql import with_columns
from hearthroll.functions.text import or_empty
from hearthroll.scale.joins import lookup_join
from hearthroll.schema import get_scope_columns

REFERRAL_CLIENT_ID = parse_id("client_ref")
HAS_APPROVED_STATUS = "(referral_status <=> 'Approved')"
RECEIVED = "'Received'"


def classify_referrals(referrals: DataFrame) -> DataFrame:
    """Add each referral's ``client_id`` and its ``outcome``: 'bad_id', 'received' or 'not_approved'."""
    outcome = f"""CASE
        WHEN client_id IS NULL THEN 'bad_id'
        WHEN {HAS_APPROVED_STATUS} THEN 'received'
        ELSE 'not_approved'
    END"""
    return with_columns(
        with_columns(referrals, client_id=REFERRAL_CLIENT_ID), outcome=outcome
    )


def approved_referrals(referrals: DataFrame) -> DataFrame:
    """Return referrals whose status is exactly 'Approved' and whose id is valid, adding the parsed ``client_id``."""
    return with_columns(
        referrals.filter(HAS_APPROVED_STATUS), client_id=REFERRAL_CLIENT_ID
    ).filter("client_id IS NOT NULL")


def approved_clients(referrals: DataFrame) -> DataFrame:
    """Return one row per client with an approved referral, with ``legal_assistance`` set to 'Received'."""
    clients = (
        approved_referrals(referrals)
        .select(*get_scope_columns(referrals), "client_id")
        .distinct()
    )
    return with_columns(clients, legal_assistance=RECEIVED)


def mark_legal_assistance(
    enrollments: DataFrame, approved: DataFrame, export: DataFrame | None = None
) -> DataFrame:
    """Add the ``has_legal_aid`` flag and its display value, ``legal_assistance`` ('Received' or ''), to each enrollment.

    A placeholder id keeps one row per spelling of each program after deduplication, so `lookup_join` is used to
    handle the skew. If the raw ``export`` is given, hot keys are detected there to avoid deduplicating twice.
    Per-drop data is bounded by the worksheet row limit and uses a plain join.
    """
    if get_scope_columns(approved):
        joined = enrollments.join(
            approved, [*get_scope_columns(approved), "client_id"], "left"
        )
    else:
        joined = lookup_join(
            enrollments, approved, ["client_id"], ["program_name"], export
        )
    return with_columns(
        joined,
        has_legal_aid="legal_assistance IS NOT NULL",
        legal_assistance=or_empty("legal_assistance"),
    )
