"""Site tab suggestions for programs that match no routing rule."""

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, aggregate_by
from hearthroll.functions.text import normalize_text, is_blank
from hearthroll.operators.routing import (
    IS_UNROUTED,
    count_by_program_and_office,
    unrouted_programs,
    with_site_tabs,
)
from hearthroll.operators.rules import RuleSet
from hearthroll.scale.scratch import materialize

# Feature type -> (SQL expression for a row's feature values, voting weight). The weights sum to one.
_FEATURE_SPECS = {
    "name": ("array(name)", 0.70),
    "site": ("slice(words, 1, 1)", 0.10),
    "word": ("array_distinct(words)", 0.12),
    "office": (f"array({normalize_text('office_location')})", 0.07),
    "any": ("array('')", 0.01),
}


def suggest_tabs(survivors: DataFrame, routes: RuleSet) -> DataFrame:
    """Return the most likely ``suggested_tab`` and its ``confidence`` per named program with ``unrouted`` survivors.

    Each feature of an unrouted row (normalized program name, its first word, its distinct words, and the office) casts
    a weighted vote for the tabs of routed rows that share that feature. Confidence is the top tab's share of the
    maximum possible vote. All steps run on counts pre-aggregated by program and office.
    """
    counts_df = materialize(
        with_site_tabs(count_by_program_and_office(survivors), routes), "places"
    )
    features_df = _extract_features(counts_df)

    routed_df = features_df.filter(f"NOT {IS_UNROUTED}")
    exploded_df = with_columns(routed_df, tab_name="explode(site_tabs)")
    tab_counts_df = aggregate_by(
        exploded_df, ["kind", "clue", "tab_name"], on_tab="sum(survivors)"
    )
    feature_stats_df = tab_counts_df.join(
        aggregate_by(routed_df, ["kind", "clue"], seen="sum(survivors)"),
        ["kind", "clue"],
    )

    # Sum votes as decimals so the result does not depend on row order.
    unrouted_df = aggregate_by(
        features_df.filter(IS_UNROUTED),
        ["program_name", "kind", "clue", "weight"],
        voters="sum(survivors)",
    )
    vote_expr = "sum(CAST(weight * voters * on_tab / seen AS DECIMAL(28, 9)))"
    votes_df = aggregate_by(
        unrouted_df.join(feature_stats_df, ["kind", "clue"]),
        ["program_name", "tab_name"],
        votes=vote_expr,
    )
    top_tab_expr = "min(struct(-votes, tab_name)).tab_name"
    suggestions_df = aggregate_by(
        votes_df, ["program_name"], suggested_tab=top_tab_expr, votes="max(votes)"
    )

    programs_df = unrouted_programs(counts_df, "survivors").filter(
        f"NOT {is_blank('program_name')}"
    )
    return programs_df.join(suggestions_df, "program_name", "left").selectExpr(
        "program_name",
        "unrouted",
        "suggested_tab",
        "round(double(votes) / unrouted, 4) AS confidence",
    )


def _extract_features(counts_df: DataFrame) -> DataFrame:
    words_expr = r"regexp_extract_all(name, '[\\p{L}\\p{N}]+', 0)"
    feature_structs = ", ".join(
        f"struct('{kind}', {values_expr}, {weight}D)"
        for kind, (values_expr, weight) in _FEATURE_SPECS.items()
    )
    tokenized_df = with_columns(
        with_columns(counts_df, name=normalize_text("program_name")), words=words_expr
    )
    features_df = tokenized_df.selectExpr(
        *counts_df.columns, f"inline(array({feature_structs})) AS (kind, clues, share)"
    )
    return with_columns(
        with_columns(features_df, clue="explode(clues)"), weight="share / size(clues)"
    )
