"""Test the eigensolver and distributed whitening against NumPy's dense routines."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_size, lit

from forgelens.llm import queries, whitening
from forgelens.llm.eigen import leading_eigenpairs, tridiagonalize
from forgelens.llm.whitening import fit_whitening, compute_moments, whiten
from tests.comparing import collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
    [1e300, 0.0, 0.0],
]


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def wilkinson(size):
    """Build a tridiagonal Wilkinson matrix, whose largest eigenvalues come in nearly equal pairs."""
    return (
        np.diag(np.abs(np.arange(size) - size // 2))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "single entry": np.array([[3.0]]),
    "two by two": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(40),
    "diagonal with ties": np.diag([1.0, 5, 5, 0, 2, 5, 1]),
    "rank one": np.ones((30, 30)),
    "spread": make_matrix_with_spectrum(np.linspace(-3, 9, 100)),
    "multiple": make_matrix_with_spectrum([7.0] * 20 + [2.0] * 20 + [0.0] * 24),
    "all equal": make_matrix_with_spectrum([1.0] * 64),
    "tight cluster": make_matrix_with_spectrum(1 + 1e-14 * np.arange(50)),
    "graded": make_matrix_with_spectrum(0.3 ** np.arange(40)),
    "huge": make_matrix_with_spectrum(1e200 * np.arange(10)),
    "wilkinson": wilkinson(41),
    "glued": np.kron(np.eye(4), wilkinson(21))
    + 1e-13 * (np.eye(84, k=1) + np.eye(84, k=-1)),
}


def embeddings(spark, vectors, partitions=3):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = dict.fromkeys(
        ["vector", "line", "values", "whitened"], lit("extra")
    )
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(partitions)
        .withColumns(conflicting_columns)
    )


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-13 * (np.abs(expected).max() or 1)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    assert eigenvalues == pytest.approx(expected[:32], rel=0, abs=tolerance)
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_counts():
    tridiagonal, _ = tridiagonalize(make_matrix_with_spectrum(np.arange(12.0)))
    assert tridiagonal.count_below(np.arange(13) - 0.5).tolist() == list(range(13))


def test_fit_is_stable_with_large_offset_and_skips_invalid_vectors(spark):
    samples = np.random.default_rng(1).standard_normal((200, 3)) @ [
        [3, 1, 0],
        [0, 1, 0],
        [0, 1, 0.1],
    ]
    valid_vectors = np.vstack([samples, np.repeat(samples[:1], 100, axis=0)]) + 1e9
    embeddings_df = embeddings(spark, [*valid_vectors.tolist(), *INVALID_VECTORS])
    model = fit_whitening(embeddings_df)
    assert model.moments.count == 300
    assert model.moments.covariance == pytest.approx(
        np.cov((valid_vectors - 1e9).T, bias=True), abs=1e-9
    )
    whitened_df = whiten(embeddings_df, model)
    assert whitened_df.columns == embeddings_df.columns
    assert collect_sorted_rows(
        whitened_df.filter("whitened IS NULL").select("vec_id")
    ) == [(300 + n,) for n in range(len(INVALID_VECTORS))]
    assert compute_moments(whitened_df, "whitened").identity_error() < 1e-8


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[1.0, 2.0]], 0),
        ([[0.1, 0.7]] * 1000, 0),
        ([[n, 2.0 * n, 5.0] for n in range(9)], 1),
    ],
    ids=["no rows", "no vectors", "one vector", "equal vectors", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    embeddings_df = embeddings(spark, vectors)
    sizes_df = whiten(embeddings_df, fit_whitening(embeddings_df)).select(
        array_size("whitened")
    )
    assert collect_sorted_rows(sizes_df) == [
        (vector and components,) for vector in vectors
    ]


def test_saved_model_round_trips_and_supports_incremental_updates(spark, tmp_path):
    samples = (
        np.random.default_rng(2).standard_normal((90, 3)) * [5, 2, 1]
        + np.arange(90)[:, None] / 30
    )
    vectors = samples + 1e6
    model = fit_whitening(embeddings(spark, vectors[:30].tolist()), components=2)
    empty_model = whitening.fit_whitening_from_moments(
        whitening.Moments(0, np.zeros(0), np.zeros((0, 0)))
    )
    for name, original_model in {"empty": empty_model, "fit": model}.items():
        whitening.write_whitening(spark, original_model, str(tmp_path / name))
        loaded_model = whitening.read_whitening(spark, str(tmp_path / name))
        np.testing.assert_equal(loaded_model, original_model)

    new_moments = compute_moments(
        embeddings(spark, [*vectors[30:].tolist(), *INVALID_VECTORS])
    )
    updated_model = whitening.fit_whitening_from_moments(
        empty_model.moments.merged(loaded_model.moments)
        .merged(new_moments)
        .merged(empty_model.moments)
    )
    assert (
        updated_model.moments.count == 90
        and updated_model.moments.mean - 1e6
        == pytest.approx(samples.mean(axis=0), abs=1e-8)
    )
    assert updated_model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(samples.T, bias=True))[::-1], abs=1e-8
    )
    with pytest.raises(ValueError, match="no common fit"):
        new_moments.merged(whitening.Moments(1, np.zeros(1), np.zeros((1, 1))))


def test_rejects_dimensions_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 dimensions"):
        fit_whitening(embeddings(spark, [[1.0, 2.0, 3.0]]))


def test_whitening_query_handles_invalid_vectors_and_empty_input(spark, tmp_path):
    for name, vectors, expected_count in [
        ("odd", [[0.0, 0, 1], [1.0, 0, 0], [0.0, 3, 0], *INVALID_VECTORS], 6),
        ("none", [], 0),
    ]:
        embeddings(spark, vectors).write.parquet(
            str(tmp_path / name / "embeddings.parquet")
        )
        assert (
            len(
                collect_sorted_rows(
                    queries.whitened_embeddings(spark, str(tmp_path / name))
                )
            )
            == expected_count
        )


def test_whitening_matches_dense_decomposition_on_sample_embeddings(spark, sample_dir):
    input_table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(input_table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(quantized))
    expected = centred @ eigenvectors[:, :-33:-1] / np.sqrt(eigenvalues[:-33:-1])

    result_table = queries.whitened_embeddings(spark, sample_dir).toArrow()
    result_table = result_table.sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: result_table[name].to_numpy().reshape(len(quantized), 32)
        for name in result_table.column_names
    }
    assert np.all(actual["component"] == np.arange(1, 33)) and np.all(
        actual["n"] == len(quantized)
    )
    assert np.all(
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert (
        np.abs(
            actual["whitened"] - expected * np.sign(expected[0] * actual["whitened"][0])
        ).max()
        < 1e-9
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
