"""K-means segmentation of case managers by their contact and review metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import LOGIN, is_overdue
from hearthroll.functions.sql import with_columns, literal, aggregate_by
from hearthroll.operators.report import normalize_reviews, with_contact_gap
from hearthroll.scale.scratch import materialize

FEATURE_COLUMNS = ["overdue_share", "no_note_share", "pqi_share", "peer_share"]
PROFILES_PER_TASK = 250_000


def build_staff_features(
    survivors: DataFrame, config: ReportConfig, min_survivors: int = 10
) -> DataFrame:
    """Compute the share of each login's enrollments that are overdue, lack a note, or had each type of review.

    Logins with fewer than ``min_survivors`` enrollments are excluded.
    """
    df = with_columns(
        normalize_reviews(with_contact_gap(survivors, config)), login_name=LOGIN
    ).filter("login_name != ''")
    conditions = [
        is_overdue(config),
        "days_no_contact IS NULL",
        "pqi_review = 'Yes'",
        "peer_review = 'Yes'",
    ]
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in zip(FEATURE_COLUMNS, conditions, strict=True)
    }
    return (
        aggregate_by(df, ["login_name"], load="count(*)", **share_exprs)
        .filter(f"load >= {min_survivors:d}")
        .drop("load")
    )


def segment_staff(features_df: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add a k-means ``segment`` to the output of `build_staff_features`, numbered from 1 by ascending overdue share."""
    features_df = materialize(features_df, "habits")
    centroids = _fit_centroids(
        aggregate_by(features_df, FEATURE_COLUMNS, logins="count(*)"), n_segments
    )
    distance_exprs = (
        " + ".join(
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    distances_df = with_columns(
        features_df, distances=f"array({', '.join(distance_exprs)})"
    )
    return with_columns(
        distances_df, segment="int(array_position(distances, array_min(distances)))"
    ).drop("distances")


def _fit_centroids(profiles_df: DataFrame, n_segments: int) -> list[list[float]]:
    """Fit weighted k-means and return the sorted centroids.

    K-means initialization samples per partition, so the input is partitioned and sorted deterministically.
    """
    n_profiles = profiles_df.count()
    if not n_profiles:
        return [[0.0] * len(FEATURE_COLUMNS)]
    partitioned_df = profiles_df.repartition(
        1 + n_profiles // PROFILES_PER_TASK, *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    assembled_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(partitioned_df)
    model = KMeans(k=n_segments, weightCol="logins", seed=1, tol=1e-3).fit(assembled_df)
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())
