"""Build the main report: one row per client and program, with staff, legal aid, contact and housing indicators."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions import indicators
from hearthroll.functions.sql import with_columns, literal
from hearthroll.operators.dedup import survivors
from hearthroll.operators.masking import (
    EXPORT_FLAGS,
    FLAGS,
    apply_masks,
    build_mask_rule_set,
    get_effective_masks,
)
from hearthroll.operators.referrals import approved_clients, mark_legal_assistance
from hearthroll.operators.rules import RuleSet
from hearthroll.operators.staff import resolve_staff, build_staff_directory
from hearthroll.scale.joins import materialize_for_broadcast
from hearthroll.sources.tables import Tables


@dataclass(frozen=True)
class Lookups:
    """Lookup tables and rules used to enrich enrollments.

    Attributes:
        approved: Clients with an approved legal aid referral.
        directory: Staff names and job types by login.
        supplied_masks: The mask rules as supplied, used for audits.
        masks: The effective mask rules: the supplied rules, falling back to the defaults.
    """

    approved: DataFrame
    directory: DataFrame
    supplied_masks: RuleSet
    masks: RuleSet

    @classmethod
    def prepare(
        cls,
        referrals: DataFrame,
        roster: DataFrame,
        mask_rules: DataFrame,
        config: ReportConfig,
    ) -> "Lookups":
        """Build the lookups from the raw inputs."""
        supplied_masks = build_mask_rule_set(mask_rules)
        return cls(
            approved_clients(referrals),
            build_staff_directory(roster),
            supplied_masks,
            get_effective_masks(supplied_masks, config),
        )

    @classmethod
    def of(cls, tables: Tables, config: ReportConfig) -> "Lookups":
        """Build the lookups from a run's input tables."""
        return cls.prepare(tables.referrals, tables.roster, tables.mask_rules, config)

    def for_reuse(self) -> "Lookups":
        """Return a copy with the large lookups materialized, for jobs that read them several times."""
        return replace(
            self,
            approved=materialize_for_broadcast(self.approved),
            directory=materialize_for_broadcast(self.directory),
        )


def report_date_expr(rows: DataFrame, config: ReportConfig) -> str:
    """Return a SQL expression for the report date: ``export_date`` for archived exports, else the configured date."""
    return (
        "export_date" if "export_date" in rows.columns else literal(config.report_date)
    )


def normalize_reviews(rows: DataFrame) -> DataFrame:
    """Normalize the two free-text review columns to 'Yes', 'No' or ''."""
    return with_columns(
        rows,
        **{
            column: indicators.review_answer(column)
            for column in ("pqi_review", "peer_review")
        }
    )


def with_contact_gap(rows: DataFrame, config: ReportConfig) -> DataFrame:
    """Add ``days_no_contact``."""
    return with_columns(
        rows, days_no_contact=indicators.contact_gap(report_date_expr(rows, config))
    )


def with_recert_date(rows: DataFrame, config: ReportConfig) -> DataFrame:
    """Add ``last_recert_date``."""
    return with_columns(
        rows,
        last_recert_date=indicators.last_recert_date(report_date_expr(rows, config)),
    )


def with_housed_status(rows: DataFrame) -> DataFrame:
    """Add ``housed_status``. For workbook input, any Move-In Date value counts as a move-in (see ``has_move_in``)."""
    has_moved_in = (
        "has_move_in" if "has_move_in" in rows.columns else "move_in_date IS NOT NULL"
    )
    return with_columns(rows, housed_status=indicators.housed_status(has_moved_in))


def enrich_enrollments(
    deduplicated: DataFrame,
    lookups: Lookups,
    config: ReportConfig,
    export: DataFrame | None = None,
) -> DataFrame:
    """Add lookup and derived columns to deduplicated enrollments, then apply masks. No rows are added or removed."""
    enriched = mark_legal_assistance(
        resolve_staff(deduplicated, lookups.directory, export=export),
        lookups.approved,
        export,
    )
    enriched = with_housed_status(
        with_contact_gap(with_recert_date(enriched, config), config)
    )
    return apply_masks(
        enriched, lookups.masks, FLAGS if config.mask_derived else EXPORT_FLAGS, export
    )


def build_report(
    enrollments: DataFrame, lookups: Lookups, config: ReportConfig
) -> DataFrame:
    """Deduplicate and enrich enrollments, keeping the export columns needed for routing and sorting.

    Review text can be thousands of characters long, so it is normalized before any shuffle.
    """
    return enrich_enrollments(
        survivors(normalize_reviews(enrollments)), lookups, config, export=enrollments
    )
