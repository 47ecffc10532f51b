"""Change tracking and trends across successive exports."""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import EXIT_EVENT, LOGIN, is_overdue
from hearthroll.functions.sql import (
    with_columns,
    labels_where,
    literal,
    over,
    aggregate_by,
)
from hearthroll.operators.archive import (
    ExportTimeline,
    filter_by_exports,
    get_latest_exports,
)
from hearthroll.operators.report import with_contact_gap
from hearthroll.operators.routing import ROUTING_COLUMNS, route
from hearthroll.operators.rules import RuleSet
from hearthroll.scale.joins import lookup_join
from hearthroll.schema import ENROLLMENT_KEY

TRACKED_COLUMNS = (
    "assigned_staff",
    "office_location",
    "move_in_date",
    "pqi_review",
    "peer_review",
)

_ENROLLMENT_HISTORY_WINDOW = over(ENROLLMENT_KEY, "step")


def build_change_log(timeline: ExportTimeline) -> DataFrame:
    """List enrollments 'added', 'removed', or 'changed' in a tracked column since the previous export."""
    change_conditions = {
        name: f"{name} IS DISTINCT FROM lag({name}) {_ENROLLMENT_HISTORY_WINDOW}"
        for name in TRACKED_COLUMNS
    }
    compared = with_columns(
        timeline.survivors,
        was_there=f"lag(step) {_ENROLLMENT_HISTORY_WINDOW} <=> step - 1",
        stays=f"lead(step) {_ENROLLMENT_HISTORY_WINDOW} <=> step + 1",
        differences=labels_where(change_conditions),
    )
    added_or_changed_expr = """CASE
        WHEN step = 1 THEN NULL
        WHEN NOT was_there THEN 'added'
        WHEN size(differences) > 0 THEN 'changed'
    END"""
    removed_expr = f"IF(stays OR step = {timeline.steps}, NULL, 'removed')"
    events = compared.selectExpr(
        "*",
        f"posexplode(array({added_or_changed_expr}, {removed_expr})) AS (steps_later, movement)",
    )
    return events.filter("movement IS NOT NULL").selectExpr(
        f"{timeline.date_of('step + steps_later')} AS export_date",
        *ENROLLMENT_KEY,
        "movement",
        "IF(movement = 'changed', differences, array()) AS changed_columns",
    )


def build_assignment_periods(timeline: ExportTimeline) -> DataFrame:
    """Build each enrollment's login assignment history (SCD Type 2). A period is open or ends as 'reassigned' or 'absent'."""
    assignments = with_columns(
        timeline.survivors,
        login_name=LOGIN,
        stays=f"lead(step) {_ENROLLMENT_HISTORY_WINDOW} <=> step + 1",
    )
    runs = with_columns(
        assignments,
        run=f"step - row_number() {over([*ENROLLMENT_KEY, 'login_name'], 'step')}",
    )
    periods = aggregate_by(
        runs,
        [*ENROLLMENT_KEY, "login_name", "run"],
        first_step="min(step)",
        last_step="max(step)",
        stays="bool_and(stays)",
    )
    return periods.selectExpr(
        *ENROLLMENT_KEY,
        f"{timeline.date_of('first_step')} AS valid_from",
        f"{timeline.date_of('last_step + 1')} AS valid_to",
        "login_name",
        f"CASE WHEN stays THEN 'reassigned' WHEN last_step < {timeline.steps} THEN 'absent' END AS ended_by",
    )


def find_overdue_streaks(
    timeline: ExportTimeline, config: ReportConfig, min_exports: int = 3
) -> DataFrame:
    """Find enrollments that were overdue for contact in at least ``min_exports`` consecutive exports."""
    overdue = with_contact_gap(timeline.survivors, config).filter(is_overdue(config))
    streaks = aggregate_by(
        with_columns(overdue, run=f"step - row_number() {_ENROLLMENT_HISTORY_WINDOW}"),
        [*ENROLLMENT_KEY, "run"],
        first_date="min(export_date)",
        last_date="max(export_date)",
        exports="count(*)",
        longest_gap="max(days_no_contact)",
        ongoing=f"max(step) = {timeline.steps}",
    )
    return streaks.filter(f"exports >= {min_exports:d}").drop("run")


def _aggregate_by_tab(df: DataFrame, routes: RuleSet, **count_exprs: str) -> DataFrame:
    partial_counts = aggregate_by(
        df, ["export_date", "step", *ROUTING_COLUMNS], **count_exprs
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    return aggregate_by(
        route(partial_counts, routes), ["tab_name", "export_date", "step"], **sum_exprs
    )


def compute_overdue_trend(
    timeline: ExportTimeline,
    routes: RuleSet,
    config: ReportConfig,
    rolling_exports: int = 4,
) -> DataFrame:
    """Compute the overdue share, change in overdue count and rolling overdue share per tab and export."""
    with_gaps = with_contact_gap(timeline.survivors, config)
    totals = _aggregate_by_tab(
        with_gaps,
        routes,
        survivors="count(*)",
        overdue=f"count_if({is_overdue(config)})",
    )
    rolling_window = over(
        ["tab_name"], "step", f"ROWS {rolling_exports - 1:d} PRECEDING"
    )
    return with_columns(
        totals,
        overdue_share="overdue / survivors",
        overdue_change=f"overdue - lag(overdue) {over(['tab_name'], 'step')}",
        rolling_share=f"sum(overdue) {rolling_window} / sum(survivors) {rolling_window}",
    ).drop("step")


def detect_volume_anomalies(
    timeline: ExportTimeline,
    routes: RuleSet,
    baseline_exports: int = 4,
    min_baseline: int = 10,
) -> DataFrame:
    """Compare each tab's row count per export with its trailing median; less than half suggests an incomplete export."""
    totals = _aggregate_by_tab(timeline.survivors, routes, survivors="count(*)")
    series = aggregate_by(
        totals,
        ["tab_name"],
        sizes="map_from_entries(collect_list(struct(step, survivors)))",
    )
    all_steps = with_columns(series, step=f"explode(sequence(1, {timeline.steps}))")
    baseline_window = over(
        ["tab_name"],
        "step",
        f"ROWS BETWEEN {baseline_exports:d} PRECEDING AND 1 PRECEDING",
    )
    zero_filled = with_columns(all_steps, survivors="coalesce(sizes[step], 0)")
    with_baseline = with_columns(
        zero_filled, usual=f"percentile(survivors, 0.5) {baseline_window}"
    )
    return with_baseline.selectExpr(
        f"{timeline.date_of('step')} AS export_date",
        "tab_name",
        "survivors",
        "usual",
        f"coalesce(usual >= {min_baseline:d} AND survivors < usual / 2, false) AS alert",
    )


def summarize_exit_outcomes(
    archive: DataFrame, enrollments: DataFrame, config: ReportConfig
) -> DataFrame:
    """Summarize ``exits`` per program and month, with move-in counts, median days enrolled and return counts.

    An exit is dated by the first export with an exit row for the enrollment. Exits in the earliest export may predate it
    and are excluded. A client has returned if any of their enrollments began after the exit and by the report date.
    """
    exports = get_latest_exports(archive)
    exit_rows = filter_by_exports(archive, exports).filter(
        f"event_label = {EXIT_EVENT} AND client_id IS NOT NULL"
    )
    ranked = with_columns(
        exit_rows, nth=f"row_number() {over(ENROLLMENT_KEY, 'export_date, src_row')}"
    )
    exits = ranked.filter(
        f"nth = 1 AND export_date > {literal(exports[0].export_date if exports else None)}"
    )
    started_enrollments = enrollments.filter(
        f"begin_date <= {literal(config.report_date)}"
    )
    latest_begin_dates = aggregate_by(
        started_enrollments, ["client_id"], last_begin="max(begin_date)"
    )
    enriched_exits = lookup_join(
        exits, latest_begin_dates, ["client_id"], key_source=exit_rows
    )
    duration_counts = aggregate_by(
        with_columns(
            enriched_exits,
            exit_month="trunc(export_date, 'month')",
            days="IF(days_enrolled >= 0, days_enrolled, NULL)",
        ),
        ["program_name", "exit_month", "days"],
        cases="count(*)",
        housed="count(move_in_date)",
        back="count_if(last_begin > export_date)",
    )
    return aggregate_by(
        duration_counts,
        ["program_name", "exit_month"],
        exits="sum(cases)",
        moved_in="sum(housed)",
        median_days_enrolled="percentile(days, 0.5, cases)",
        returned="sum(back)",
    )
