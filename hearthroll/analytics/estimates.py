"""Approximate aggregations using fixed-size sketches, for when exact results would require a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.sql import with_columns, literals, over, aggregate_by
from hearthroll.operators.report import with_contact_gap
from hearthroll.operators.routing import route
from hearthroll.operators.rules import RuleSet

# 2^14 registers: at most 16 KB per sketch, and a standard error under 1%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_client_sketches(archived_survivors: DataFrame, routes: RuleSet) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of client ids per tab and export date."""
    routed = route(archived_survivors, routes)
    return aggregate_by(
        routed,
        ["tab_name", "export_date"],
        sketch=f"hll_sketch_agg(client_id, {SKETCH_PRECISION})",
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per tab for each month and for 'all', using only the output of `build_client_sketches`."""
    periods = with_columns(
        sketches, period="explode(array(date_format(export_date, 'yyyy-MM'), 'all'))"
    )
    return aggregate_by(
        periods,
        ["tab_name", "period"],
        clients_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_contact_gap_quantiles(
    survivors: DataFrame, routes: RuleSet, config: ReportConfig
) -> DataFrame:
    """Return the count of non-null contact gaps per tab and their approximate median, 90th and 99th percentiles."""
    tab_stats = aggregate_by(
        route(with_contact_gap(survivors, config), routes),
        ["tab_name"],
        gaps="count(days_no_contact)",
        cuts=f"percentile_approx(days_no_contact, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return tab_stats.filter("gaps > 0").selectExpr(
        "tab_name", "gaps", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
    )


def find_heavy_hitters(
    enrollments: DataFrame,
    columns: Sequence[str] = ("client_id", "assigned_staff", "program_name"),
    one_in: int = 200,
) -> DataFrame:
    """Find column values that occur in at least 1 / ``one_in`` of the rows, such as placeholder ids and shared queues.

    The first pass finds a superset of candidates with a fixed number of counters; the second counts only those.
    """
    candidates = enrollments.freqItems(list(columns), 0.5 / one_in).first()
    candidate_exprs = {
        column: f"CAST(IF({column} IN ({literals([*values, None])}), {column}, NULL) AS STRING)"
        for column, values in zip(columns, candidates, strict=True)
    }
    unpivoted = with_columns(enrollments, **candidate_exprs).unpivot(
        [], list(columns), "column_name", "key_value"
    )
    counts = aggregate_by(
        unpivoted, ["column_name", "key_value"], rows_estimate="count(*)"
    )
    with_total = with_columns(
        counts, total=f"sum(rows_estimate) {over(['column_name'])}"
    )
    return with_total.filter(
        f"key_value IS NOT NULL AND rows_estimate * {one_in:d} >= total"
    ).drop("total")
