"""Tests for embedding whitening, checked against an in-memory NumPy reference."""

import math

import numpy as np
import pytest

from arborline.llm import whitening
from arborline.llm.whitening import (
    DistinctVectors,
    Whitening,
    whiten_embeddings,
    whitened_components,
)
from tests.builders import rows_frame
from tests.comparing import assert_same_rows, rows_of, read_table_rows, without
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, -math.inf]),
]


def fit_reference_whitener(train_matrix, n_components):
    """Return a reference whitening function and the explained variance ratios, from the SVD of the centred matrix."""
    mean = train_matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(train_matrix - mean, full_matrices=False)
    axes = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes[:n_components]]
    )
    std_devs = singular_values[:n_components] / math.sqrt(len(train_matrix))
    return (
        lambda vector: (axes @ (vector - mean) / std_devs).tolist(),
        singular_values**2 / (singular_values**2).sum(),
    )


def compute_whitened_components(spark, data_dir, rows):
    with_conflicting_columns(rows_frame(spark, rows, EMBEDDINGS_SCHEMA)).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return whitened_components(spark, str(data_dir))


def test_query_matches_numpy_reference_on_edge_cases(spark, tiny_dir, tmp_path):
    base_rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(tiny_dir, "embeddings")
    ]
    repeated_vector = base_rows[0][1]
    outlier = [50.0] * 64
    valid_rows = [
        *base_rows,
        *((10_000 + n, repeated_vector) for n in range(300)),
        (None, outlier),
        (1, outlier),
        (-5, [0.5, -0.0]),
        (-6, []),
    ]

    result = compute_whitened_components(
        spark, tmp_path, valid_rows + INVALID_EMBEDDINGS
    )

    def zero_pad(vector):
        return np.array([*vector, *[0] * (64 - len(vector))])

    quantised = [
        (vec_id, tuple(math.floor(256 * c) for c in vector))
        for vec_id, vector in valid_rows
    ]
    train_matrix = np.array(
        [zero_pad(vector) for vector in {vector for _, vector in quantised}]
    )
    (transform, explained), n = fit_reference_whitener(train_matrix, 4), len(
        train_matrix
    )
    expected = [
        {
            "vec_id": vec_id,
            "component": index + 1,
            "n": n,
            "deviation": int(
                ((n * zero_pad(vector) - train_matrix.sum(axis=0)) ** 2).sum()
            ),
            "whitened": value,
            "explained": float(explained[index]),
        }
        for vec_id, vector in quantised
        for index, value in enumerate(transform(zero_pad(vector)))
    ]
    rows = rows_of(result)
    assert [sql_type for _, sql_type in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    assert_same_rows(without(rows, "identity_error"), expected, 1e-7)
    (error,) = {row["identity_error"] for row in rows}
    assert 0 <= error < 1e-9


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_tree_merge_matches_reference_with_and_without_duplicate_weighting(
    spark, many_tasks, monkeypatch, weigh_copies
):
    monkeypatch.setattr(whitening, "MERGE_BYTES", 1)
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 20)
    rng = np.random.default_rng(3)
    # Use a large offset, where products of uncentred values would lose the variance to catastrophic cancellation.
    distinct = rng.normal(size=(80, 5)) @ rng.normal(size=(5, 5)) + 1e7
    vectors = np.repeat(distinct, [200, *rng.integers(1, 4, 79)], axis=0)
    embeddings_df = rows_frame(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )

    result = whiten_embeddings(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS copies"),
        weigh_copies=weigh_copies,
    )

    transform, _ = fit_reference_whitener(vectors if weigh_copies else distinct, 5)
    assert_same_rows(
        result,
        [
            {"vec_id": n, "whitened": transform(vector)}
            for n, vector in enumerate(vectors)
        ],
        1e-5,
    )


def test_model_whitens_new_vectors_and_drops_zero_variance_components(spark):
    train_vectors = DistinctVectors.of(
        rows_frame(
            spark, [(1, [1.0, 1.0, 1e30]), (2, [3.0, 3.0, 1e30])], EMBEDDINGS_SCHEMA
        )
    )
    new_vectors = DistinctVectors.of(
        rows_frame(spark, [(3, [5.0, 5.0, 1e30])], EMBEDDINGS_SCHEMA)
    )

    model = Whitening.fit(train_vectors)

    assert model.explained.tolist() == pytest.approx([1.0])
    assert model.apply(new_vectors).first().whitened == pytest.approx([3.0])


@pytest.mark.parametrize("strays", [[1e9], [1e10, 1e5]])
def test_extreme_outliers_do_not_mask_smaller_components(spark, strays):
    rng = np.random.default_rng(5)
    inliers = rng.normal(size=(200, 6)) * [6, 5, 4, 3, 2, 1]
    vectors = (
        np.vstack([inliers, *(scale * rng.normal(size=6) for scale in strays)])
        .astype(np.float32)
        .astype(float)
    )

    result = whiten_embeddings(
        rows_frame(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )

    actual, (transform, _) = np.array(
        [row.whitened for row in sorted(result.collect())]
    ), fit_reference_whitener(vectors, 6)
    assert actual.shape == vectors.shape
    assert np.cov(actual.T, bias=True) == pytest.approx(np.eye(6), abs=1e-5)
    assert actual == pytest.approx(np.array(list(map(transform, vectors))), abs=1e-4)


def test_float_rounding_error_does_not_add_a_component(spark):
    vectors = np.random.default_rng(6).normal(size=(100, 5))
    zero_sum_vectors = vectors - vectors.mean(axis=1, keepdims=True)

    model = Whitening.fit(
        DistinctVectors.of(
            rows_frame(spark, enumerate(zero_sum_vectors.tolist()), EMBEDDINGS_SCHEMA)
        )
    )

    assert len(model.variances) == 4


def test_whitens_equal_variances_and_returns_null_deviation_on_int64_overflow(
    spark, tmp_path
):
    points = [
        (n, [x * 1e10, y * 1e10])
        for n, (x, y) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1), (0, 0)])
    ]

    rows = compute_whitened_components(spark, tmp_path, points).collect()

    assert {(row.vec_id, row.deviation) for row in rows} == {
        (0, None),
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    }
    assert len(rows) == 10 and all(
        row.identity_error < 1e-9 and row.explained == pytest.approx(0.5)
        for row in rows
    )


@pytest.mark.parametrize("rows", [[], [*INVALID_EMBEDDINGS, (1, [2.0]), (2, [2.0])]])
def test_fewer_than_two_distinct_vectors_return_no_components(spark, tmp_path, rows):
    assert compute_whitened_components(spark, tmp_path, rows).isEmpty()
