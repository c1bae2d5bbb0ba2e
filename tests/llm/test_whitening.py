import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from airskill.llm import queries, whitening
from airskill.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalize,
)
from airskill.llm.execution import read_table
from airskill.llm.whitening import (
    Centroid,
    compute_covariance,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    scaled_deviation,
    whiten,
)
from tests.building import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan"), 1.0]),
    (93, [1.0, float("-inf")]),
]
CLOSE_VALUES_STRATEGY = st.sampled_from([0, 1e-6, 1, 1 + 1e-13, 1 + 1e-9, 1.0005, 2])
SPECTRUM_STRATEGY = st.lists(
    CLOSE_VALUES_STRATEGY | st.floats(0.01, 9), min_size=1, max_size=40
)


def assert_top_eigenpairs(matrix: np.ndarray, k: int) -> None:
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, k)
    expected = np.linalg.eigvalsh(matrix)[::-1][:k]
    tolerance = 1e-12 * expected[0]
    assert_allclose(
        eigenvalues, expected[expected > 1e-9 * expected[0]], rtol=0, atol=tolerance
    )
    assert_allclose(
        eigenvectors @ matrix,
        eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=tolerance,
    )
    assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), rtol=0, atol=1e-11
    )


@settings(deadline=None, max_examples=300)
@given(
    SPECTRUM_STRATEGY,
    st.integers(1, 45),
    st.booleans(),
    st.sampled_from([1e-120, 1, 1e120]),
    st.integers(0, 2**32),
)
def test_eigenpairs_are_accurate_for_clustered_repeated_and_zero_eigenvalues(
    spectrum, k, rotated, scale, seed
):
    size = len(spectrum)
    basis = (
        np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        if rotated
        else np.eye(size)
    )
    assert_top_eigenpairs(basis * spectrum @ basis.T * scale, k)


def test_numerically_equal_eigenvalues_have_orthogonal_eigenvectors():
    wilkinson = (
        np.diag(np.abs(np.arange(-20.0, 21)) + 2) + np.eye(41, k=1) + np.eye(41, k=-1)
    )
    assert_top_eigenpairs(wilkinson, 41)
    assert_top_eigenpairs(np.kron(np.eye(3), wilkinson), 60)


def test_tridiagonalization_preserves_eigenvalues_and_sturm_counts_match():
    matrix = np.random.default_rng(0).normal(size=(12, 12))
    diagonal, off_diagonal, _ = tridiagonalize(matrix + matrix.T)
    expected = np.linalg.eigvalsh(matrix + matrix.T)
    thresholds = np.linspace(-12, 12, 99)
    assert_allclose(
        np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off_diagonal, -1)), expected
    )
    assert (
        count_eigenvalues_below(diagonal, off_diagonal, thresholds).tolist()
        == expected.searchsorted(thresholds).tolist()
    )


def test_covariance_is_accurate_with_large_offset_regardless_of_partitioning(spark):
    base_vectors = np.random.default_rng(1).integers(-3, 4, (500, 4))
    vectors_df = table(
        spark,
        "vec_id bigint, embedding array<bigint>",
        enumerate((base_vectors + 2**61).tolist()),
    )
    for n_partitions in (1, 13):
        centroid, covariance = compute_covariance(vectors_df.repartition(n_partitions))
        assert centroid == Centroid(
            500,
            tuple(500 * 2**61 + total for total in base_vectors.sum(axis=0).tolist()),
        )
        assert_allclose(
            covariance, np.cov(base_vectors.T, bias=True), rtol=0, atol=1e-13
        )


def test_whitening_report_matches_dense_eigendecomposition(spark, sample_dir):
    ids, embeddings = zip(
        *collect_sorted_rows(
            read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    x = np.floor(64 * np.array(embeddings)).astype(np.int64)
    n, covariance = len(x), np.cov(x.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., ::-1][..., :32] for part in np.linalg.eigh(covariance)
    )
    expected = (x - x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)

    report_df = queries.embedding_whitening(spark, sample_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = dict(
        zip(
            report_df.columns,
            (
                np.reshape(column, (n, 32))
                for column in zip(*collect_sorted_rows(report_df))
            ),
        )
    )
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == n).all() and (
        actual["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert_allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        atol=1e-9,
    )
    assert_allclose(
        actual["explained"],
        np.tile(eigenvalues / covariance.trace(), (n, 1)),
        rtol=1e-12,
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_handles_invalid_ragged_and_duplicate_vectors_and_conflicting_columns(spark):
    valid_rows = [
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (None, [-4.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, []),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, valid_rows + INVALID_VECTOR_ROWS),
        "Whitened",
        "vector",
        "position",
    )
    model = fit_whitening(vectors_df, 5)
    assert_allclose(model.variances, [4, 1 / 3])
    assert_allclose(model.components, np.eye(2), atol=1e-15)
    whitened_df = whiten(vectors_df, model)
    assert whitened_df.columns == [
        *(name for name in vectors_df.columns if name != "Whitened"),
        "whitened",
    ]
    actual = collect_sorted_rows(whitened_df, "vec_id", "whitened")
    assert_allclose(
        [vector for _, vector in actual[:4]],
        [[-2, 0], [1, 0], [1, 0], [0, 3**0.5]],
        atol=1e-14,
    )
    assert actual[6:] == [(vec_id, None) for vec_id, _ in INVALID_VECTOR_ROWS]
    assert identity_error(whitened_df) < 1e-14 and identity_error(
        vectors_df, "embedding"
    ) == pytest.approx(3)
    assert "Exchange" not in whitened_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[]], 0),
        ([[0.5, 0.25]] * 3, 0),
        ([[0.0, 1.0, 2.0], [1.0, 2.0, 4.0], [3.0, 4.0, 8.0]], 1),
    ],
)
def test_whitening_report_omits_zero_variance_components(
    spark, tmp_path, vectors, n_components
):
    table(
        spark, VECTOR_SCHEMA, [*enumerate(vectors), *INVALID_VECTOR_ROWS]
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_sorted_rows(
        queries.embedding_whitening(spark, str(tmp_path)), "explained", "identity_error"
    )
    assert actual == [pytest.approx((1, 0), abs=1e-12)] * n_components * len(vectors)


@pytest.mark.parametrize(
    ("kind", "vectors"),
    [
        ("bigint", [[2**62, 1], [2**62 + 1, 5], [2**62, 2]]),
        ("double", [[0.1, 1.0], [0.7, -2.0]]),
        ("double", []),
    ],
)
def test_saved_model_round_trips_exactly_and_is_not_overwritten(
    spark, tmp_path, kind, vectors
):
    model = fit_whitening(
        table(spark, f"vec_id bigint, embedding array<{kind}>", enumerate(vectors)), 2
    )
    save_whitening(spark, model, path := f"{tmp_path}/model")
    loaded = load_whitening(spark, path)
    assert (loaded.centre, loaded.total_variance) == (
        model.centre,
        model.total_variance,
    )
    assert np.array_equal(loaded.projection, model.projection)
    with pytest.raises(PySparkException, match="already exists"):
        save_whitening(spark, model, path)


def test_handles_overflow_and_rejects_invalid_arguments(spark, tmp_path, monkeypatch):
    overflow_col, in_range_col = (
        scaled_deviation(lit([2**31] * 2), Centroid(1, (0, total)))
        for total in (0, 2**31)
    )
    assert tuple(spark.range(1).select(overflow_col, in_range_col).first()) == (
        None,
        2**62,
    )
    table(spark, VECTOR_SCHEMA, [(1, [1e30])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with pytest.raises(PySparkException, match="too large"):
        queries.embedding_whitening(spark, str(tmp_path))
    monkeypatch.setattr(whitening, "MAX_DIMENSION", 2)
    with pytest.raises(ValueError, match="at most 2"):
        fit_whitening(table(spark, VECTOR_SCHEMA, [(1, [1.0] * 3), (2, [])]), 1)
    with pytest.raises(ValueError, match="positive"):
        fit_whitening(table(spark, VECTOR_SCHEMA), 0)
