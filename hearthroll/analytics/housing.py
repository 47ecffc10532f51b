"""Placement rates and time to housing for rapid rehousing programs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import IS_RAPID_REHOUSING
from hearthroll.functions.sql import with_columns, literal, over, aggregate_by


def summarize_housing_placement(survivors: DataFrame) -> DataFrame:
    """Return the share housed and the median wait per rapid rehousing program and enrollment quarter.

    The exact median keeps one counter per distinct wait in days, regardless of the number of rows.
    """
    cohorts = with_columns(
        survivors.filter(IS_RAPID_REHOUSING),
        begin_quarter="trunc(begin_date, 'QUARTER')",
    )
    return aggregate_by(
        cohorts,
        ["program_name", "begin_quarter"],
        survivors="count(*)",
        housed="count(move_in_date)",
        housed_share="count(move_in_date) / count(*)",
        median_wait="median(IF(move_in_date >= begin_date, datediff(move_in_date, begin_date), NULL))",
    )


def estimate_time_to_housing(survivors: DataFrame, config: ReportConfig) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share housed by each day since enrollment, per rapid rehousing program.

    Clients still waiting are right-censored at the report date. The window functions run over daily counts rather
    than individual clients.
    """
    report_date = literal(config.report_date)
    has_valid_dates = (
        f"begin_date <= {report_date} AND coalesce(move_in_date >= begin_date, true)"
    )
    wait_times = with_columns(
        survivors.filter(IS_RAPID_REHOUSING).filter(has_valid_dates),
        wait_days=f"datediff(least(move_in_date, {report_date}), begin_date)",
        is_housed=f"move_in_date <= {report_date}",
    )
    daily_counts = aggregate_by(
        wait_times,
        ["program_name", "wait_days"],
        ended="count(*)",
        housed="count_if(is_housed)",
    )
    event_table = with_columns(
        daily_counts, at_risk=f"sum(ended) {over(['program_name'], 'wait_days DESC')}"
    ).filter("housed > 0")
    running_window = Window.partitionBy("program_name").orderBy("wait_days")
    survival_prob = product(expr("1 - housed / at_risk")).over(running_window)
    return event_table.select(
        "program_name",
        "wait_days",
        "at_risk",
        "housed",
        (1 - survival_prob).alias("housed_share"),
    )
