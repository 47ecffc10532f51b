"""Mix sources to target weights by upsampling and downsampling their documents.

A document's size is its word count, split on ASCII whitespace; null or empty text has size 0. A null source is treated
like any other. Sources with no words or zero weight contribute no rows. Sampling of a document's fractional copy
depends only on the seed, its id (possibly null) and its text, so runs are deterministic and duplicate rows get the same
result. Empty input produces no rows. Each text is read in full by one task, using memory linear in its length.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from hearthroll.functions.sql import with_columns, literal, aggregate_by
from hearthroll.llm.frames import distilled, repartition_small_input
from hearthroll.scale.joins import lookup_join, null_safe_join
from hearthroll.scale.ranking import with_group_row_numbers
from hearthroll.scale.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@distilled
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` size and sampling ``rate``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources
    in code point order, nulls last. A budget of ``budget_share`` times the corpus size is allocated by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, budget_share, max_epochs]
    ):
        raise ValueError(
            "Weights, budget and epochs must be given, finite and not negative"
        )
    sources_df = materialize(
        aggregate_by(_with_doc_size(docs), ["source"], source_size="sum(size)"),
        "sources",
    )
    weighted_df = with_columns(
        _assign_source_weights(sources_df, weights),
        room=f"source_size * {literal(float(max_epochs))}",
    )
    weighted_df = materialize(weighted_df, "weights")
    water_level = _solve_water_filling(weighted_df, budget_share)
    plan_df = with_columns(
        weighted_df, target=f"least(room, weight * {literal(water_level)})"
    ).drop("room")
    return with_columns(plan_df, rate="coalesce(try_divide(target, source_size), 0D)")


def count_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each input row as ``doc``, with its ``size``, its source's plan and its number of ``copies`` in the mix.

    The rate is rounded stochastically: its integer part, plus one with probability equal to its fractional part.
    """
    uniform_draw = f"shiftrightunsigned(xxhash64({int(seed)}L, bigint(doc.doc_id), string(doc.text)), 11) / {2.0**53}D"
    joined_df = lookup_join(
        with_columns(_with_doc_size(docs), draw=uniform_draw),
        plan,
        ["source"],
        ["draw"],
    )
    return with_columns(
        joined_df, copies="coalesce(floor(rate) + int(draw < rate - floor(rate)), 0)"
    ).drop("draw")


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, one row per copy. ``copy_no`` is one-based and overwrites any column of that name."""
    sampled_df = count_copies(docs, plan, seed).filter("copies > 0")
    exploded_df = sampled_df.select(
        "doc", explode(sequence(lit(1), "copies")).alias("copy_no")
    )
    return exploded_df.select(
        col("doc").withField("copy_no", col("copy_no")).alias("doc")
    ).select("doc.*")


def _with_doc_size(docs: DataFrame) -> DataFrame:
    word_count = (
        f"bigint(coalesce(regexp_count(string(text), {literal(WORD_PATTERN)}), 0))"
    )
    return repartition_small_input(docs).selectExpr(
        "struct(*) AS doc", "string(source) AS source", f"{word_count} AS size"
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weights_array = literal([float(weight) for weight in weights])
    ranked_df = with_group_row_numbers(
        with_columns(sources, corpus="0"), ["corpus"], ["source"]
    )
    return ranked_df.selectExpr(
        "source",
        "source_size",
        f"{weights_array}[int((row_no - 1) % {len(weights)})] AS weight",
    )


def _solve_water_filling(sources: DataFrame, budget_share: float) -> float:
    """Return the words per unit of weight at which the budget is exhausted or every source reaches its cap.

    Each iteration runs one aggregation, regardless of the number of sources, and caps at least one more source.
    """
    level = 0.0
    while True:
        is_capped = f"room <= weight * {literal(level)}"
        total_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, room, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        next_level = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
