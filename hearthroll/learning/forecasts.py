"""Contact lapse and move-in predictions for prioritizing early intervention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import IS_RAPID_REHOUSING, LOGIN
from hearthroll.functions.sql import with_columns, literal, over
from hearthroll.functions.text import normalize_text
from hearthroll.learning.scorecard import Scorecard
from hearthroll.operators.archive import ExportTimeline
from hearthroll.operators.report import with_contact_gap
from hearthroll.schema import ENROLLMENT_KEY

MOVE_IN_FEATURES = {
    "program": normalize_text("program_name"),
    "office": normalize_text("office_location"),
    "household": "IF(family_members BETWEEN 1 AND 20, least(family_members, 6), NULL)",
    "subsidy": normalize_text("shallow_subsidy"),
    "hudvash": normalize_text("referred_hudvash"),
    "soar": normalize_text("soar_connection"),
}


def predict_contact_lapse_risk(
    timeline: ExportTimeline,
    config: ReportConfig,
    score_from: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Predict each enrollment's ``risk`` of being overdue ``horizon_days`` later, for exports from ``score_from`` on.

    Features are the current contact gap and the case manager. To avoid data leakage from later exports, training uses
    only outcomes known as of ``score_from``. ``lapsed`` is the observed outcome, or null if unknown.
    """
    horizon_frame = (
        f"RANGE BETWEEN {horizon_days:d} FOLLOWING AND {horizon_days:d} FOLLOWING"
    )
    horizon_window = over(ENROLLMENT_KEY, "unix_date(export_date)", horizon_frame)
    with_gap = with_contact_gap(timeline.survivors, config)
    examples = with_columns(
        with_gap,
        lapsed=f"max(days_no_contact) {horizon_window} > {config.overdue_after_days:d}",
    )
    examples = examples.filter("days_no_contact IS NOT NULL")

    cannot_lapse_yet = (
        f"days_no_contact + {horizon_days:d} <= {config.overdue_after_days:d}"
    )
    features = {
        "gap": f"IF({cannot_lapse_yet}, -1, floor(log2(greatest(days_no_contact, 0) + 1)))",
        "login": LOGIN,
    }
    training_set = examples.filter(
        f"export_date <= {literal(score_from - timedelta(days=horizon_days))}"
    )
    scoring_set = examples.filter(f"export_date >= {literal(score_from)}")
    scored = Scorecard.fit(training_set, features, "lapsed").score(scoring_set, "risk")
    return scored.select("export_date", *ENROLLMENT_KEY, "lapsed", "risk")


def predict_move_in_probability(
    survivors: DataFrame, config: ReportConfig, score_from: date
) -> DataFrame:
    """Predict the 90-day move-in probability (``chance``) of rapid rehousing enrollments begun from ``score_from`` on.

    The model is trained on earlier enrollments, using only features available at intake. ``housed_in_90`` is the
    observed outcome, or null until 90 days have passed.
    """
    is_label_mature = f"datediff({literal(config.report_date)}, begin_date) >= 90"
    label_expr = f"IF({is_label_mature}, coalesce(datediff(move_in_date, begin_date) <= 90, false), NULL)"
    examples = with_columns(
        survivors.filter(IS_RAPID_REHOUSING), housed_in_90=label_expr
    )
    model = Scorecard.fit(
        examples.filter(f"begin_date < {literal(score_from)}"),
        MOVE_IN_FEATURES,
        "housed_in_90",
    )
    scored = model.score(
        examples.filter(f"begin_date >= {literal(score_from)}"), "chance"
    )
    return scored.select("src_row", *ENROLLMENT_KEY, "housed_in_90", "chance")
