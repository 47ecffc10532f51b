"""Weight-of-evidence (WoE) scorecard: naive Bayes over categorical features, expressed in log-odds points.

Training takes one aggregation and scoring takes one lookup join per feature, so feature cardinality is unrestricted.
The points are stored in a plain table that a program manager can read to see why someone was flagged.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, literal, aggregate_by
from hearthroll.scale.joins import lookup_join, materialize_for_broadcast
from hearthroll.scale.scratch import materialize

# Smooth each feature value with this many pseudo-examples at the base rate, shrinking rare values toward zero points.
PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class Scorecard:
    """A fitted weight-of-evidence model.

    Attributes:
        features: SQL expression for each feature, keyed by name. Null is treated as its own category.
        base_points: Prior log-odds of the outcome.
        points: Log-odds contribution of each ``feature`` and ``value`` pair.
    """

    features: Mapping[str, str]
    base_points: float
    points: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Mapping[str, str], outcome: str
    ) -> "Scorecard":
        """Fit a scorecard on the rows whose boolean outcome is not null."""
        feature_exprs = (
            f"CAST({expression} AS STRING) AS {name}"
            for name, expression in features.items()
        )
        labelled_df = train_df.filter(f"{outcome} IS NOT NULL").selectExpr(
            f"{outcome} AS outcome", *feature_exprs
        )
        unpivoted_df = labelled_df.unpivot(
            "outcome", list(features), "feature", "value"
        )
        aggregated_df = aggregate_by(
            unpivoted_df,
            ["feature", "value"],
            seen="count(*)",
            hits="count_if(outcome)",
        )
        counts_df = materialize(aggregated_df, "counts")

        totals = counts_df.selectExpr(
            "coalesce(sum(hits), 0)", "coalesce(sum(seen), 0)"
        ).first()
        n_positives, n_examples = (total // len(features) for total in totals)
        base_rate = (n_positives + 1) / (n_examples + 2)
        base_points = math.log(base_rate / (1 - base_rate))
        odds = f"(hits + {literal(PRIOR_EXAMPLES * base_rate)}) / (seen - hits + {literal(PRIOR_EXAMPLES * (1 - base_rate))})"
        return cls(
            features,
            base_points,
            with_columns(counts_df, points=f"ln({odds}) - {literal(base_points)}"),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Values unseen in training contribute zero points."""
        df = with_columns(df, _total=literal(self.base_points))
        for name, expression in self.features.items():
            points_df = self.points.filter(f"feature = {literal(name)}").selectExpr(
                "value AS _value", "points AS _points"
            )
            keyed_df = with_columns(df, _value=f"CAST({expression} AS STRING)")
            joined_df = lookup_join(
                keyed_df, materialize_for_broadcast(points_df), ["_value"]
            )
            df = with_columns(joined_df, _total="_total + coalesce(_points, 0)").drop(
                "_value", "_points"
            )
        return with_columns(df, **{output_col: "1 / (1 + exp(-_total))"}).drop("_total")
