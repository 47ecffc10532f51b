"""Quality and peer review of case files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthroll.functions.indicators import LOGIN, review_answer
from hearthroll.functions.sql import aggregate_by
from hearthroll.operators.report import normalize_reviews
from hearthroll.operators.staff import resolve_staff
from hearthroll.scale.ranking import with_group_row_numbers

_REVIEW_COUNTS = {
    "survivors": "count(*)",
    "pqi_yes": "count_if(pqi_review = 'Yes')",
    "pqi_no": "count_if(pqi_review = 'No')",
    "peer_yes": "count_if(peer_review = 'Yes')",
    "peer_no": "count_if(peer_review = 'No')",
    "both_yes": "count_if(pqi_review = 'Yes' AND peer_review = 'Yes')",
}


def summarize_review_completion(
    survivors: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count reviews by program and job type, with subtotals and a grand total; ``grain`` gives the aggregation level."""
    group_keys = ["program_name", "staff_job_type"]
    base_counts = aggregate_by(
        resolve_staff(normalize_reviews(survivors), directory),
        group_keys,
        **_REVIEW_COUNTS,
    )
    totals = base_counts.cube(*group_keys).agg(
        expr(
            "elt(int(grouping_id()) + 1, 'program_job', 'program', 'job', 'total') AS grain"
        ),
        *(expr(f"sum({name}) AS {name}") for name in _REVIEW_COUNTS),
    )
    return totals.select("grain", *group_keys, *_REVIEW_COUNTS)


def peer_review_draw(
    survivors: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of case files without a peer review: 1 / ``one_in`` per case manager, rounded up.

    Files are ordered by a hash of the seed and ``src_row``, so sampling is uniform and reproducible.
    A different seed gives a different sample.
    """
    unreviewed = survivors.filter(f"{review_answer('peer_review')} != 'Yes'")
    candidates = unreviewed.selectExpr(
        f"{LOGIN} AS login_name", f"xxhash64({seed:d}L, src_row) AS ticket", "src_row"
    )
    ranked = with_group_row_numbers(
        candidates.filter("login_name != ''"), ["login_name"], ["ticket", "src_row"]
    )
    sampled = ranked.filter(f"(row_no - 1) * {one_in:d} < group_size")
    return sampled.selectExpr(
        "login_name", "row_no AS draw_no", "group_size AS pool_size", "src_row"
    )
