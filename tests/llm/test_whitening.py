import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from hearthroll.llm import queries
from hearthroll.llm.bit_slices import moments
from hearthroll.llm.whitening import (
    MAX_DIMENSIONS,
    QuantizationGrid,
    compute_exact_moments,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import collect_multiset

GRID = QuantizationGrid(1024, 100_000)


def make_embeddings_df(spark, rows, partitions=3):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        partitions
    )
    return df.selectExpr(
        "*", "0 AS vector", "0 AS whitened", "0 AS deviation", "0 AS cell"
    )


def reference_whitening(vectors, grid=GRID):
    """Return deviations, whitened rows and explained variance ratios, computed by mean-centring followed by SVD."""
    n_dims = max(map(len, vectors))
    padded = [[*vector, *[0] * (n_dims - len(vector))] for vector in vectors]
    quantized = np.array(
        [
            [math.floor(grid.scale * value) + grid.offset for value in row]
            for row in padded
        ],
        object,
    )
    centred = len(quantized) * quantized - quantized.sum(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        (centred / len(quantized)).astype(float), full_matrices=False
    )
    return (
        (centred**2).sum(axis=1).tolist(),
        left_vectors * math.sqrt(len(quantized)),
        singular_values**2 / (singular_values**2).sum(),
    )


def assert_equal_up_to_signs(actual, expected):
    assert np.allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, rtol=0, atol=1e-8
    )


@settings(deadline=None)
@given(
    st.sampled_from([1, 1000, 2**60]),
    array_shapes(min_dims=2, max_dims=2, max_side=70),
    st.data(),
)
def test_popcount_moments_are_exact(max_value, shape, data):
    values = data.draw(
        arrays(
            np.int64,
            (shape[0], shape[1] % 5),
            elements=st.integers(-max_value, max_value),
        )
    )
    rows = np.column_stack([np.ones(len(values), object), values.astype(object) - 7])
    assert (moments(values, origin=7) == rows.T @ rows).all()


def test_query_matches_reference_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    deviations, whitened, explained = reference_whitening(
        table["embedding"].to_pylist()
    )
    result_df = queries.whitened_embeddings(spark, data_dir)
    assert result_df.schema.simpleString().startswith(
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,identity_error:d"
    )
    actual = result_df.toPandas().sort_values(["vec_id", "component"])
    assert (
        actual.vec_id[::8].tolist() == table["vec_id"].to_pylist()
        and actual.deviation[::8].tolist() == deviations
    )
    assert actual.component[:8].tolist() == list(range(1, 9)) and set(actual.n) == {
        len(table)
    }
    assert_equal_up_to_signs(actual.whitened.to_numpy().reshape(-1, 8), whitened[:, :8])
    assert np.allclose(actual.explained[:8], explained[:8], rtol=1e-12)
    assert (
        actual.identity_error.nunique() == 1 and 0 < actual.identity_error.max() < 1e-12
    )


def test_fit_keeps_precision_with_large_mean_and_is_partition_invariant(
    spark, set_conf
):
    vectors = (
        1e12 + np.random.default_rng(0).standard_normal((300, 5)) * [1, 2, 3, 4, 1e4]
    ).tolist()
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)), partitions=1)
    model = fit_whitening(embeddings_df, grid=GRID)
    deviations, whitened, _ = reference_whitening(vectors)
    actual = sorted(whiten(embeddings_df, model).collect())
    assert [row.deviation for row in actual] == deviations and max(deviations) > 2**63
    assert np.allclose(
        np.abs([row.whitened for row in actual]), np.abs(whitened), rtol=0, atol=1e-5
    )

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    refit_model = fit_whitening(embeddings_df.repartition(5), grid=GRID)
    assert (
        refit_model.components == model.components
    ).all() and refit_model.sums == model.sums


def test_pads_short_vectors_and_drops_invalid_rows(spark):
    valid_rows = [(1, [0.5, -2.0, 1.0])] * 2 + [
        (None, [3.0]),
        (2, []),
        (2, [0.0, 0.0, 7.0]),
        (3, [1.0, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [1.0, 2.0, 3.0, -math.inf]),
    ]
    embeddings_df = make_embeddings_df(spark, valid_rows + invalid_rows, partitions=8)
    model = fit_whitening(embeddings_df, grid=GRID)
    deviations, whitened, explained = reference_whitening(
        [vector for _, vector in valid_rows]
    )
    actual = whiten(embeddings_df, model).collect()
    assert [(row.vec_id, row.deviation) for row in actual] == [
        (row[0], deviation) for row, deviation in zip(valid_rows, deviations)
    ]
    assert_equal_up_to_signs(np.array([row.whitened for row in actual]), whitened)
    assert model.n == 6 and np.allclose(model.explained, explained)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[], []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [4.0, 8.0, 5.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["no rows", "no entries", "one point", "a line", "tied axes"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    whitened_df = whiten(embeddings_df, fit_whitening(embeddings_df, 8, GRID))
    assert collect_multiset(whitened_df, "size(whitened)") == Counter(
        [(components,)] * len(vectors)
    )
    assert identity_error(whitened_df) < 1e-12


def test_identity_error_detects_data_drift(spark):
    train_rows, drifted_rows = (
        [(0, [-spread]), (1, [spread, 9.0][:n_dims])]
        for spread, n_dims in [(1.0, 1), (3.0, 2)]
    )
    assert (
        identity_error(
            whiten(
                make_embeddings_df(spark, drifted_rows),
                fit_whitening(make_embeddings_df(spark, train_rows)),
            )
        )
        == 8
    )


@pytest.mark.parametrize(
    ("vector", "message"),
    [([1e30], "too large"), ([0.0] * (MAX_DIMENSIONS + 1), "at most")],
)
def test_rejects_vectors_exceeding_value_or_dimension_limits(spark, vector, message):
    with pytest.raises(Exception, match=message):
        compute_exact_moments(
            make_embeddings_df(spark, [(0, vector)], partitions=1), GRID
        )
