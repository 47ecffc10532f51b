"""Case manager analytics: workload, due and overdue work, and team inference."""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import LOGIN, is_overdue
from hearthroll.functions.sql import with_columns, literal, literals, over, aggregate_by
from hearthroll.functions.text import or_empty
from hearthroll.operators.masking import apply_masks
from hearthroll.operators.report import with_contact_gap, with_recert_date
from hearthroll.operators.rules import RuleSet
from hearthroll.operators.staff import resolve_staff
from hearthroll.scale.components import label_components
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize


def staff_workload(
    survivors: DataFrame, directory: DataFrame, config: ReportConfig
) -> DataFrame:
    """Return each login's caseload and overdue contact count, ranked by caseload within its job type.

    One job type may cover half of all staff, so ranks are computed from a caseload histogram to avoid a skewed window.
    """
    caseloads = aggregate_by(
        with_columns(with_contact_gap(survivors, config), login_name=LOGIN),
        ["login_name"],
        survivors="count(*)",
        distinct_clients="count(DISTINCT client_id)",
        programs="count(DISTINCT program_name)",
        overdue=f"count_if({is_overdue(config)})",
    )
    enriched = caseloads.join(directory, "login_name", "left")
    enriched = with_columns(
        enriched,
        staff_name="coalesce(full_name, login_name)",
        job_type=or_empty("job_type"),
    )
    staff = materialize(enriched, "staff")
    histogram = aggregate_by(staff, ["job_type", "survivors"], logins="count(*)")
    ranks = with_columns(
        histogram,
        load_rank=f"sum(logins) {over(['job_type'], 'survivors DESC')} - logins + 1",
    )
    ranked = lookup_join(staff, ranks, ["job_type", "survivors"], ["login_name"])
    return ranked.select(
        "login_name", "staff_name", "job_type", *caseloads.columns[1:], "load_rank"
    )


def build_overdue_worklist(
    survivors: DataFrame, config: ReportConfig, top_n: int = 10
) -> DataFrame:
    """Return each login's ``top_n`` overdue enrollments with the most days without contact."""
    overdue = with_columns(
        with_contact_gap(survivors, config), login_name=LOGIN
    ).filter(is_overdue(config))
    ranked = with_columns(
        overdue,
        place=f"row_number() {over(['login_name'], 'days_no_contact DESC, src_row')}",
    )
    worklist = ranked.filter(f"place <= {top_n:d}")
    return worklist.select(
        "login_name", "place", "src_row", "client_id", "program_name", "days_no_contact"
    )


def find_recerts_due(
    survivors: DataFrame,
    directory: DataFrame,
    masks: RuleSet,
    config: ReportConfig,
    notice_days: int = 14,
) -> DataFrame:
    """Find enrollments whose recertification is overdue or due within ``notice_days``. Masked programs are exempt."""
    masked = apply_masks(with_recert_date(survivors, config), masks, ["show_recert"])
    due_date = f"date_add(last_recert_date, {config.recert_period_days:d})"
    with_due_date = with_columns(
        masked,
        due_date=due_date,
        days_left=f"datediff({due_date}, {literal(config.report_date)})",
    )
    with_staff = resolve_staff(
        with_due_date.filter(f"days_left <= {notice_days:d}"), directory
    )
    return with_staff.select(
        "client_id",
        "program_name",
        "assigned_staff",
        "last_recert_date",
        "due_date",
        "days_left",
    )


def find_unknown_logins(survivors: DataFrame, directory: DataFrame) -> DataFrame:
    """Find assigned logins that are missing from the roster, suggesting a case-insensitive match if one exists."""
    assigned = with_columns(survivors, login_name=LOGIN).filter("login_name != ''")
    logins = aggregate_by(
        assigned,
        ["login_name"],
        survivors="count(*)",
        programs="count(DISTINCT program_name)",
    )
    unknown = with_columns(
        logins.join(directory, "login_name", "left_anti"), lowered="lower(login_name)"
    )
    known = with_columns(directory, lowered="lower(login_name)")
    suggestions = aggregate_by(known, ["lowered"], suggested_login="min(login_name)")
    return unknown.join(suggestions, "lowered", "left").drop("lowered")


def staff_teams(
    enrollments: DataFrame,
    config: ReportConfig,
    min_shared_clients: int = 3,
    max_staff_per_client: int = 20,
) -> DataFrame:
    """Infer teams as connected components of logins that share at least ``min_shared_clients`` clients.

    A client ID with more than ``max_staff_per_client`` logins is treated as a placeholder and creates no edges.
    One login over the limit is enough to detect it, so a top-k window drops the rest on the map side.
    """
    assignments = enrollments.selectExpr("client_id", f"{LOGIN} AS node")
    assignments = assignments.filter(
        f"node NOT IN ({literals(['', *config.shared_logins])})"
    )
    client_logins = assignments.filter("client_id IS NOT NULL").distinct()
    ranked = with_columns(
        client_logins, nth=f"row_number() {over(['client_id'], 'node')}"
    )
    capped = ranked.filter(f"nth <= {max_staff_per_client + 1:d}")
    clients = aggregate_by(capped, ["client_id"], staff="collect_list(node)")
    shared_clients = clients.filter(
        f"size(staff) BETWEEN 2 AND {max_staff_per_client:d}"
    )
    staff_pairs = with_columns(
        with_columns(shared_clients, a="explode(staff)"), b="explode(staff)"
    ).filter("a < b")
    edges = aggregate_by(staff_pairs, ["a", "b"], shared="count(*)").filter(
        f"shared >= {min_shared_clients:d}"
    )
    return label_components(assignments.select("node").distinct(), edges).toDF(
        "login_name", "team", "team_size"
    )
