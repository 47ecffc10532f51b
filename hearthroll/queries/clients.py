"""Queries on clients' program transfers, housing placements and legal aid."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthroll.analytics import clients, housing
from hearthroll.config import ReportConfig
from hearthroll.learning.forecasts import predict_move_in_probability
from hearthroll.operators.dedup import survivors
from hearthroll.operators.referrals import approved_clients
from hearthroll.operators.routing import build_routing_rule_set
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.sources.tables import Tables


def client_summary(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Return one row per client across all programs and sites, identifying those with no contact in any of them."""
    tables = Tables(spark, data_dir)
    routes = build_routing_rule_set(tables.routing_rules)
    return clients.summarize_clients(
        survivors(tables.enrollments),
        approved_clients(tables.referrals),
        routes,
        config,
    )


def program_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize client transfers between programs and how long they take."""
    return clients.summarize_program_transfers(
        survivors(Tables(spark, data_dir).enrollments)
    )


def referral_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each approved legal referral to the program the client had most recently entered."""
    tables = Tables(spark, data_dir)
    return clients.referral_attribution(survivors(tables.enrollments), tables.referrals)


def referral_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile referrals with enrollments per client: received legal aid, not approved, or not enrolled."""
    tables = Tables(spark, data_dir)
    return clients.reconcile_referrals(tables.enrollments, tables.referrals)


def missed_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolled clients whose legal aid is unreported because a referral's status or client id is malformed."""
    tables = Tables(spark, data_dir)
    return clients.find_missed_approvals(tables.enrollments, tables.referrals)


def link_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link client ids that belong to the same person, including transitive matches, to avoid double counting."""
    return clients.link_duplicate_clients(Tables(spark, data_dir).enrollments)


def housing_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placement rate and typical wait by rapid rehousing program and enrollment quarter."""
    return housing.summarize_housing_placement(
        survivors(Tables(spark, data_dir).enrollments)
    )


def time_to_housing_curve(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Estimate the share housed by days since enrollment per rapid rehousing program, censoring those still waiting."""
    return housing.estimate_time_to_housing(
        survivors(Tables(spark, data_dir).enrollments), config
    )


def predict_move_in(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = SNAPSHOT_CONFIG,
    score_from: date = date(2025, 12, 1),
) -> DataFrame:
    """Predict the 90-day move-in probability of recent rapid rehousing enrollments, training on earlier ones."""
    return predict_move_in_probability(
        survivors(Tables(spark, data_dir).enrollments), config, score_from
    )
