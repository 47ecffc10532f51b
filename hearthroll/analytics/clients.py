"""Client-level analytics across programs.

Client ids can be heavily skewed: a placeholder id may cover much of the export, with one survivor per spelling of each
program. A client's rows are therefore pre-aggregated before the shuffle, or reduced to a few per day, so that the
number of distinct dates bounds the input to a single task.
"""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import is_overdue
from hearthroll.functions.sql import with_columns, over, aggregate_by, union_all
from hearthroll.functions.text import (
    normalize_text,
    matches_any_word,
    full_match_pattern,
)
from hearthroll.operators.dedup import enrollment_keys
from hearthroll.operators.referrals import (
    HAS_APPROVED_STATUS,
    REFERRAL_CLIENT_ID,
    approved_referrals,
    classify_referrals,
)
from hearthroll.operators.report import with_contact_gap, with_housed_status
from hearthroll.operators.routing import with_site_tabs
from hearthroll.operators.rules import RuleSet
from hearthroll.scale.components import label_components
from hearthroll.scale.joins import lookup_join, materialize_for_broadcast

_PREFIXED_ID_PATTERN = r"[A-Za-z]*[-#: ]*(\d{1,18})"


def summarize_clients(
    survivors: DataFrame, approved: DataFrame, routes: RuleSet, config: ReportConfig
) -> DataFrame:
    """Return one row per client across all programs and sites, flagging clients overdue for contact in all of them."""
    enriched = with_housed_status(
        with_contact_gap(survivors.filter("client_id IS NOT NULL"), config)
    )
    clients = aggregate_by(
        with_site_tabs(enriched, routes),
        ["client_id"],
        programs="count(*)",
        first_begin_date="min(begin_date)",
        days_no_contact="min(days_no_contact)",
        overdue_everywhere=is_overdue(config, "min(days_no_contact)"),
        housed="bool_or(housed_status = 'Housed')",
        site_tabs="sort_array(array_distinct(flatten(collect_set(site_tabs))))",
    )
    with_approvals = clients.join(approved, "client_id", "left")
    return with_approvals.selectExpr(
        *clients.drop("site_tabs").columns,
        "legal_assistance IS NOT NULL AS legal",
        "site_tabs",
    )


def summarize_program_transfers(survivors: DataFrame) -> DataFrame:
    """Return the transfer count, mean days between begin dates and share of departures for each pair of programs.

    Same-day transfers are computed per client and day. Only each day's first and last program enter the per-client window.
    """
    dated_enrollments = survivors.selectExpr(
        "client_id", "begin_date", "program_name AS from_program"
    ).dropna()
    day_window = over(["client_id", "begin_date"], "from_program")
    same_day = with_columns(
        dated_enrollments,
        place=f"row_number() {day_window}",
        to_program=f"lead(from_program) {day_window}",
        days="0",
    )
    client_window = over(["client_id"], "begin_date, place")
    cross_day = with_columns(
        same_day.filter("place = 1 OR to_program IS NULL"),
        to_program=f"lead(from_program) {client_window}",
        days=f"datediff(lead(begin_date) {client_window}, begin_date)",
    )
    transfers = union_all(
        same_day.filter("to_program IS NOT NULL"), cross_day.filter("days > 0")
    )
    transfer_stats = aggregate_by(
        transfers,
        ["from_program", "to_program"],
        transfers="count(*)",
        mean_days="avg(days)",
    )
    return with_columns(
        transfer_stats, share=f"transfers / sum(transfers) {over(['from_program'])}"
    )


def referral_attribution(survivors: DataFrame, referrals: DataFrame) -> DataFrame:
    """Attribute each approved referral to the client's most recent enrollment as of the referral date.

    This is an as-of join. Each client's begin dates and referral dates are combined into a timeline of one row per
    day, and the latest enrollment is forward-filled. Referrals are then joined to the timeline on client and date.
    """
    approved = approved_referrals(referrals).selectExpr(
        "src_row AS referral_row", "client_id", "referral_date"
    )
    join_keys = ["client_id", "referral_date"]
    enrollment_starts = survivors.dropna(subset=["client_id", "begin_date"]).selectExpr(
        "client_id",
        "begin_date AS referral_date",
        "struct(src_row, program_name, begin_date) AS begun",
    )
    events = union_all(approved.select(*join_keys).dropna(), enrollment_starts)
    timeline = aggregate_by(
        events,
        join_keys,
        is_referred="bool_or(begun IS NULL)",
        first_begun="min(begun)",
    )
    running_window = over(["client_id"], "referral_date", "ROWS UNBOUNDED PRECEDING")
    attributed = with_columns(
        timeline, latest=f"last(first_begun) IGNORE NULLS {running_window}"
    ).filter("is_referred")
    return lookup_join(
        approved, attributed.select(*join_keys, "latest"), join_keys, ["referral_row"]
    ).selectExpr(
        *approved.columns,
        "latest.src_row AS enrollment_row",
        "latest.program_name AS program_name",
        "datediff(referral_date, latest.begin_date) AS days_after_begin",
    )


def reconcile_referrals(enrollments: DataFrame, referrals: DataFrame) -> DataFrame:
    """Count programs, referrals and approvals for each client in either export, and derive a ``finding`` from them."""
    enrolled = enrollment_keys(enrollments).selectExpr(
        "client_id", "'enrolled' AS outcome"
    )
    clients = aggregate_by(
        enrolled.unionByName(
            classify_referrals(referrals).select("client_id", "outcome")
        ),
        ["client_id"],
        programs="count_if(outcome = 'enrolled')",
        referrals="count_if(outcome != 'enrolled')",
        approved="count_if(outcome = 'received')",
    )
    finding_expr = """CASE
        WHEN programs = 0 THEN 'not_enrolled'
        WHEN referrals = 0 THEN 'never_referred'
        WHEN approved = 0 THEN 'not_approved'
        ELSE 'received'
    END"""
    return with_columns(clients.filter("client_id IS NOT NULL"), finding=finding_expr)


def find_missed_approvals(enrollments: DataFrame, referrals: DataFrame) -> DataFrame:
    """Find enrolled clients reported as having no legal aid only because their approved referrals are misformatted.

    ``sloppy_status`` counts approvals with nonstandard case or padding, and ``sloppy_id`` counts those with an id
    like 'ID-104211' or '104,211'. ``first_row`` is the first referral to correct.
    """
    id_digits = f"regexp_extract(replace(client_ref, ',', ''), {full_match_pattern(_PREFIXED_ID_PATTERN)}, 1)"
    candidate_approvals = with_columns(
        referrals.filter(matches_any_word("referral_status", "approved")),
        exact_id=REFERRAL_CLIENT_ID,
    )
    clients = aggregate_by(
        with_columns(
            candidate_approvals,
            client_id=f"coalesce(exact_id, bigint(nullif({id_digits}, '')))",
        ),
        ["client_id"],
        counted=f"bool_or({HAS_APPROVED_STATUS} AND exact_id IS NOT NULL)",
        sloppy_status=f"count_if(NOT {HAS_APPROVED_STATUS})",
        sloppy_id="count_if(exact_id IS NULL)",
        first_row="min(src_row)",
    )
    enrolled = enrollments.select("client_id").distinct()
    return clients.filter("NOT counted").drop("counted").join(enrolled, "client_id")


def link_duplicate_clients(enrollments: DataFrame) -> DataFrame:
    """Group client ids by person, using connected components over ids that share a full name and begin date.

    Each id is linked only to the smallest id with the same match key, not pairwise, so the edge count stays linear
    in the row count even for a placeholder name.
    """
    match_keys = ["first_name", "last_name", "begin_date"]
    identified = enrollments.filter("client_id IS NOT NULL")
    normalized = with_columns(
        identified,
        first_name=normalize_text("first_name"),
        last_name=normalize_text("last_name"),
        a="client_id",
    )
    matchable = normalized.filter(
        "first_name != '' AND last_name != '' AND begin_date IS NOT NULL"
    )
    duplicate_groups = (
        aggregate_by(matchable, match_keys, b="min(a)", largest="max(a)")
        .filter("b < largest")
        .drop("largest")
    )
    edges = lookup_join(
        matchable, materialize_for_broadcast(duplicate_groups), match_keys
    ).filter("a != b")
    nodes = identified.selectExpr("client_id AS node").distinct()
    return label_components(nodes, edges).toDF("client_id", "person_id", "person_ids")
