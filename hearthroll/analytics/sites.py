"""Summaries by site tab, program and office."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import is_overdue
from hearthroll.functions.sql import with_columns, aggregate_by
from hearthroll.operators.referrals import mark_legal_assistance
from hearthroll.operators.report import (
    normalize_reviews,
    with_contact_gap,
    with_housed_status,
)
from hearthroll.operators.routing import route, with_site_tabs
from hearthroll.operators.rules import RuleSet

# Maps each aging bucket to its predicate on days without contact.
AGING_BUCKETS = {
    "no_note": "IS NULL",
    "under_0": "< 0",
    "days_0_30": "BETWEEN 0 AND 30",
    "days_31_60": "BETWEEN 31 AND 60",
    "days_61_90": "BETWEEN 61 AND 90",
    "over_90": "> 90",
}


def build_site_scorecard(
    survivors: DataFrame,
    approved: DataFrame,
    routes: RuleSet,
    config: ReportConfig,
    export: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-empty tab with size, contact gap, housing, legal aid and review completion metrics.

    ``export`` is the source of ``survivors``; hot client keys are cheaper to detect there.
    """
    enriched = normalize_reviews(
        with_housed_status(with_contact_gap(survivors, config))
    )
    return aggregate_by(
        route(mark_legal_assistance(enriched, approved, export), routes),
        ["tab_name"],
        survivors="count(*)",
        distinct_clients="count(DISTINCT client_id)",
        overdue=f"count_if({is_overdue(config)})",
        no_note="count_if(days_no_contact IS NULL)",
        mean_days_no_contact="avg(days_no_contact)",
        housed="count_if(housed_status = 'Housed')",
        not_housed="count_if(housed_status = 'Not Housed')",
        legal="count_if(has_legal_aid)",
        pqi_done="count_if(pqi_review = 'Yes')",
        peer_done="count_if(peer_review = 'Yes')",
    )


def tab_overlap(survivors: DataFrame, routes: RuleSet) -> DataFrame:
    """Count the survivors and clients shared by each pair of site tabs.

    Counts are pre-aggregated by tab combination, so only the few distinct combinations are exploded
    into pairs.
    """
    routed = with_columns(with_site_tabs(survivors, routes), own_tabs="site_tabs")
    groups = routed.groupingSets(
        [["client_id"], ["own_tabs"]], "client_id", "own_tabs"
    ).agg(
        expr("sort_array(array_distinct(flatten(collect_set(site_tabs)))) AS tabs"),
        expr("IF(own_tabs IS NULL, 0, count(*)) AS survivors"),
    )
    multi_tab_groups = groups.filter(
        "size(tabs) > 1 AND (survivors > 0 OR client_id IS NOT NULL)"
    )
    combinations = aggregate_by(
        multi_tab_groups,
        ["tabs"],
        survivors="sum(survivors)",
        clients="count(client_id)",
    )
    pairs = with_columns(
        with_columns(combinations, tab_a="explode(tabs)"),
        tab_b="explode(filter(tabs, tab -> tab > tab_a))",
    )
    return aggregate_by(
        pairs,
        ["tab_a", "tab_b"],
        shared_survivors="sum(survivors)",
        shared_clients="sum(clients)",
    )


def summarize_contact_aging(survivors: DataFrame, config: ReportConfig) -> DataFrame:
    """Count survivors by program and office, with one column per contact aging bucket."""
    bucket_aggs = {
        bucket: f"count_if(days_no_contact {condition})"
        for bucket, condition in AGING_BUCKETS.items()
    }
    return aggregate_by(
        with_contact_gap(survivors, config),
        ["program_name", "office_location"],
        **bucket_aggs,
    )
