"""Test the bidiagonal SVD against LAPACK and exact values, and whitening against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfspark.llm import bidiagonal, queries, whitening
from shelfspark.llm.blockwise_qr import ScatterFactor, compute_scatter_factor
from tests.llm.support import CLASHING_NAMES, read_stored_rows, with_clashing_columns
from tests.support import assert_scalable_plan, make_df, physical_plan, save

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_embeddings_df(spark, rows):
    records = ({"embedding": None if row is None else list(row)} for row in rows)
    return make_df(spark, "embedding array<double>", records)


def make_matrix_with_spectrum(
    seed: int, values: np.ndarray, rows: int | None = None
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    size = len(values)
    left, right = (
        np.linalg.qr(rng.standard_normal((n, size)))[0] for n in (rows or size, size)
    )
    return left * values @ right.T


def assert_valid_svd(diagonal: np.ndarray, superdiagonal: np.ndarray) -> None:
    matrix = np.diag(diagonal) + np.diag(superdiagonal, 1)
    values = bidiagonal.singular_values(diagonal, superdiagonal)
    assert values == pytest.approx(np.linalg.svd(matrix)[1], abs=1e-13 * values[0])
    significant = values[values > 1e-9 * values[0]]
    v = bidiagonal.right_singular_vectors(diagonal, superdiagonal, significant)
    assert v.T @ v == pytest.approx(np.eye(len(significant)), abs=1e-13)
    assert matrix.T @ matrix @ v == pytest.approx(
        v * significant**2, abs=1e-12 * values[0] ** 2
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.lists(
        st.sampled_from([0, 1e-7, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-9, 1.1, 3]),
        min_size=1,
    ),
)
def test_clustered_and_repeated_singular_values_have_orthogonal_vectors(seed, values):
    matrix = make_matrix_with_spectrum(seed, np.array(values))
    diagonal, superdiagonal, basis = bidiagonal.bidiagonalize(matrix)
    reconstructed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ basis.T
    assert reconstructed.T @ reconstructed == pytest.approx(
        matrix.T @ matrix, abs=1e-12
    )
    assert_valid_svd(diagonal, superdiagonal)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1e-17, 1e-8, -1, 1, 2])] * 2), min_size=1)
)
def test_svd_handles_zeros_and_weakly_coupled_blocks(entries):
    diagonal, superdiagonal = np.array(entries, np.float64).T
    assert_valid_svd(diagonal, superdiagonal[:-1])


@pytest.mark.parametrize("scale", [1e-200, 1, 1e200])
def test_singular_values_have_high_relative_accuracy(scale):
    expected = [2 * math.cos(k * math.pi / 61) for k in range(1, 31)]
    actual = bidiagonal.singular_values(np.full(30, scale), np.full(29, scale))
    assert actual / scale == pytest.approx(expected, rel=1e-14, abs=0)
    # The product of the singular values equals the determinant, regardless of the condition number.
    graded = np.random.default_rng(1).permutation(10.0 ** -np.arange(0, 24, 3))
    actual = bidiagonal.singular_values(graded * scale, np.full(7, scale))
    assert np.prod(actual / scale) == pytest.approx(np.prod(graded), rel=1e-13, abs=0)


def test_scatter_factor_is_accurate_across_batches_and_partitions_with_large_mean(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = np.random.default_rng(2).integers(-50, 50, (200, 5)) + 1e9
    scatter = compute_scatter_factor(
        make_embeddings_df(spark, rows).repartition(40), col("embedding"), 5
    )
    assert scatter.rows == 200 and np.array_equal(scatter.total, rows.sum(axis=0))
    covariance = np.cov((rows - 1e9).T, bias=True)
    assert scatter.triangle.T @ scatter.triangle / 200 == pytest.approx(
        covariance, abs=1e-4
    )


def test_whitens_vectors_with_ill_conditioned_covariance():
    rows = make_matrix_with_spectrum(3, 10.0 ** -np.arange(11), rows=400)
    model = whitening.WhiteningModel.of(
        ScatterFactor.of(rows[:150]).merge(ScatterFactor.of(rows[150:]))
    )
    whitened = (rows - rows.mean(axis=0)) @ model.directions / np.sqrt(model.variances)
    assert whitened.T @ whitened / 400 == pytest.approx(np.eye(11), abs=1e-5)


def assert_query_matches_reference_whitening(spark, data_dir: str) -> None:
    valid_rows = [
        (row["vec_id"], tuple(math.floor(256 * entry) for entry in row["embedding"]))
        for row in read_stored_rows(data_dir, "embeddings")
        if row["embedding"]
        and all(c is not None and math.isfinite(c) for c in row["embedding"])
    ]
    ids, x = map(np.array, zip(*sorted(valid_rows)))
    distinct = np.unique(x, axis=0)
    n, variances, eigenvectors = len(distinct), *np.linalg.eigh(
        np.cov(distinct.T, bias=True)
    )
    top = slice(-1, -5, -1)
    expected = (
        (x - distinct.mean(axis=0)) @ eigenvectors[:, top] / np.sqrt(variances[top])
    )

    result = queries.whitened_embeddings(spark, data_dir)
    assert_scalable_plan(result)
    assert "Exchange" not in physical_plan(result)
    table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(-1, 4) for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    assert (
        actual["deviation"].T == ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == n).all() and (actual["identity_error"] < 1e-12).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-10)
    assert np.allclose(
        actual["explained"], variances[top] / variances.sum(), rtol=1e-12, atol=0
    )


def test_query_matches_reference_whitening(spark, small):
    assert_query_matches_reference_whitening(spark, small)


def test_query_counts_duplicates_once_and_drops_invalid_vectors(spark, tmp_path):
    valid = np.random.default_rng(4).standard_normal((30, 6)).tolist()
    invalid = [
        None,
        [],
        *([1, 2, 3, 4, 5, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors = [*valid, *[valid[0]] * 20, *invalid, [None] * 6]
    rows = ({"vec_id": vec_id, "embedding": vec} for vec_id, vec in enumerate(vectors))
    save(tmp_path / "embeddings.parquet", EMBEDDINGS_SCHEMA, rows)
    assert_query_matches_reference_whitening(spark, str(tmp_path))


def test_preserves_invalid_rows_and_drops_zero_variance_components(spark, tmp_path):
    square = [[0, 0, 7], [2, 0, 7], [0, 2, 7], [2, 2, 7]]
    invalid = [None, [], [1, None, 7], [1, math.nan, 7], [1, 2], list(range(100_000))]
    df = with_clashing_columns(make_embeddings_df(spark, square + invalid))
    model = whitening.fit_whitening(df)
    assert model.rows == 4 and model.explained == pytest.approx([0.5, 0.5])
    model.save(spark, str(tmp_path / "whitening.json"))
    loaded = whitening.WhiteningModel.load(spark, str(tmp_path / "whitening.json"))

    result = whitening.apply_whitening(df, loaded)
    assert result.columns == ["embedding", *CLASHING_NAMES, "whitened"]
    whitened = [row.whitened for row in result.select("whitened").collect()]
    assert whitened[4:] == [None] * len(invalid)
    assert np.cov(np.transpose(whitened[:4]), bias=True) == pytest.approx(np.eye(2))
    assert whitening.identity_error(df, loaded) < 1e-14
    doubled_df = make_embeddings_df(spark, np.array(square) * 2.0)
    assert whitening.identity_error(doubled_df, loaded) == pytest.approx(3)


@pytest.mark.parametrize("listed", [[], [None], [[0.1, 0.2]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, listed):
    save(
        tmp_path / "embeddings.parquet",
        EMBEDDINGS_SCHEMA,
        ({"embedding": vec} for vec in listed),
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
