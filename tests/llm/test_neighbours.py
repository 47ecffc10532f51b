import numpy as np
import pytest

from hearthroll.llm.neighbours import build_index, search


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(2)
    return df.selectExpr("*", "0 AS vector", "0 AS score", "0 AS lists")


def make_synthetic_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16))
    if kind == "clustered":
        vectors = 0.2 * vectors + rng.standard_normal((30, 16))[np.arange(3000) // 100]
    if kind == "uneven":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize("kind", ["uniform", "clustered", "uneven"])
def test_recall_against_brute_force(spark, kind):
    vectors = make_synthetic_vectors(kind)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, list_size=32, boundary=1.1, shard_size=800)
    n_scored = spark.sparkContext.accumulator(0)
    results = search(
        index,
        embeddings_df.where("vec_id % 10 = 0"),
        k=10,
        tuning_queries=80,
        scored=n_scored,
    ).toPandas()

    hits = 0
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert neighbours["rank"].tolist() == list(range(1, 11)) and np.allclose(
            neighbours.score, scores[neighbours.vec_id], 1e-12
        )
        assert neighbours.vec_id.tolist() == sorted(
            set(neighbours.vec_id) - {query_id}, key=exact_ranking.index
        )
        hits += len(set(neighbours.vec_id) & set(exact_ranking[:10]))
    assert len(results) == 3000 and hits >= 0.9 * 3000
    assert (
        index.rows.count() == 3000 and index.rows.where("size(lists) > 1").count() > 100
    )
    assert 0 < n_scored.value < (0.1 if kind == "clustered" else 0.6) * 300 * 3000
    assert (
        index.rows.groupBy("shard").count().selectExpr("max(count)").first()[0]
        < 1.2 * 800
    )


def test_inverted_lists_stay_near_target_size_when_table_exceeds_sample(spark):
    embeddings_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "transform(sequence(1, 8), d -> hash(id, d)) AS embedding"
    )
    index = build_index(embeddings_df, list_size=32, sample_size=32, shard_size=2000)
    list_sizes = (
        index.rows.selectExpr("shard", "explode(lists) AS list")
        .toPandas()
        .value_counts()
    )
    assert (
        len(index.regions.sizes) == 2
        and 32 <= list_sizes.mean() < 40
        and list_sizes.max() < 3 * 32
    )


def test_search_handles_edge_cases_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (9, [3.0]),
        (2, [1.0, 1.0]),
        (2, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, rows + [(10 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    )
    result_df = search(
        build_index(embeddings_df), embeddings_df.where("vec_id % 10 = 0"), k=5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 3.0),
        (0, 2, 9, 3.0),
        (0, 3, 2, -1.0),
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1.0, 2.0])])
    assert search(build_index(empty_df), single_row_df).count() == 0
    assert search(build_index(single_row_df), empty_df).count() == 0
