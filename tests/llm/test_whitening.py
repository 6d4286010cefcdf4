import math

import numpy as np
import pytest

from matchframe.llm import jobs
from matchframe.llm.lanczos import leading_singular_pairs
from matchframe.llm.whitening import (
    fit_whitening,
    quantize_vectors,
    scaled_square_distance,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, table


def make_embeddings(spark, vectors):
    rows = vectors.items() if isinstance(vectors, dict) else enumerate(vectors)
    return table(spark, list(rows), "vec_id long, embedding array<double>")


def make_matrix_with_spectrum(singular_values, width, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(size, len(singular_values))))[0]
        for size in (3 * width, width)
    )
    return left * singular_values @ right.T


def decompose(matrix, n_components):
    left_vectors = []

    def compute_products(right, coefficients):
        left_vectors.append(left := matrix @ right - matrix @ coefficients)
        return left @ left, matrix.T @ left

    return *leading_singular_pairs(
        compute_products, matrix.shape[1], np.square(matrix).sum(), n_components
    ), len(left_vectors)


@pytest.mark.parametrize(
    "values, width",
    [
        (np.linspace(1, 0.99, 64), 64),
        (np.linspace(1, 0.9, 50), 64),
        (0.5 ** np.arange(40), 300),
        ([3, 3, 3, 2, 2, *0.8 ** np.arange(100)], 200),
        ([1] * 12, 12),
        ([5, 1e-3], 30),
        ([2], 1),
    ],
)
def test_singular_pairs_are_exact_for_flat_tied_and_rank_deficient_spectra(
    values, width
):
    matrix = make_matrix_with_spectrum(values, width)
    squared_values, vectors, _ = decompose(matrix, 4)
    assert squared_values[: len(values)] == pytest.approx(
        np.square(values[:4]), abs=1e-12
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(vectors)), abs=1e-13)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        squared_values[:, None] * vectors, abs=1e-12
    )


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    assert decompose(make_matrix_with_spectrum(1 / np.arange(1, 513), 512), 4)[2] < 50


def brute_force(vectors):
    """Return the expected job output for each valid vector and component, excluding the last column."""
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector and all(c is not None and math.isfinite(c) for c in vector)
    }
    quantized = {
        vec_id: tuple(math.floor(256 * entry) for entry in vector)
        for vec_id, vector in valid_vectors.items()
    }
    points = np.array(list(set(quantized.values())))
    n, sums = len(points), points.sum(axis=0).tolist()
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance := np.cov(points.T, bias=True)
    )
    rows = []
    for vec_id, point in sorted(quantized.items()):
        scaled_sq_distance = sum(
            (n * entry - total) ** 2 for entry, total in zip(point, sums)
        )
        for component in range(1, 5):
            eigenvalue = eigenvalues[-component]
            eigenvector = eigenvectors[:, -component]
            whitened = (
                (point - points.mean(axis=0))
                @ eigenvector
                * np.sign(max(eigenvector, key=abs))
                / math.sqrt(eigenvalue)
            )
            rows.append(
                (
                    vec_id,
                    component,
                    n,
                    scaled_sq_distance,
                    whitened,
                    eigenvalue / np.trace(covariance),
                )
            )
    return rows


def assert_job_matches_brute_force(spark, data_dir, vectors):
    rows = collect_sorted_tuples(jobs.whitened_embeddings(spark, data_dir))
    expected = brute_force(vectors)
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    assert np.array(rows)[:, 4:6] == pytest.approx(np.array(expected)[:, 4:], abs=1e-10)
    assert len({row[6] for row in rows}) == 1 and rows[0][6] < 1e-12


def test_whitened_sample_embeddings_match_dense_eigendecomposition(spark, sample_dir):
    vectors = dict(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_job_matches_brute_force(spark, sample_dir, vectors)


def test_duplicates_count_once_and_invalid_vectors_are_excluded(spark, tmp_path):
    valid_vectors = (np.random.default_rng(1).normal(size=(60, 6)) + 10_000).tolist()
    invalid_vectors = [
        None,
        *(
            [bad_value, 1.0, 1.0, 1.0, 1.0, 1.0]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    vectors = dict(
        enumerate(valid_vectors + invalid_vectors + [valid_vectors[0]] * 100)
    )
    extra_columns = [
        f"1 AS {name}"
        for name in [*CONFLICTING_COLUMNS, "whitened", "place", "entry", "n"]
    ]
    make_embeddings(spark, vectors).selectExpr("*", *extra_columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_job_matches_brute_force(spark, str(tmp_path), vectors)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    make_embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert fit_whitening(make_embeddings(spark, vectors)).explained() == []
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_zero_pads_short_vectors_and_finds_all_tied_components(spark):
    df = make_embeddings(
        spark, [[1.0], [-1.0], [0.0, 1.0, 0.0], [0.0, -1.0], []]
    ).selectExpr("*", "1 AS vector")
    model = fit_whitening(df)
    assert (
        model.explained() == pytest.approx([0.5, 0.5])
        and model.identity_error(df) < 1e-12
    )
    whitened = collect_by_id(model.transform(df), "vec_id")
    assert [math.hypot(*whitened[n].whitened) ** 2 for n in range(5)] == pytest.approx(
        [2.5] * 4 + [0]
    )


def test_identity_error_is_computed_on_given_vectors(spark):
    model = fit_whitening(make_embeddings(spark, [[1.0], [-1.0]]))
    assert model.identity_error(
        make_embeddings(spark, [[7.0], [3.0]])
    ) == pytest.approx(3)


def test_distances_are_exact_and_null_on_int64_overflow(spark):
    def compute_distances(entries):
        quantized_df = quantize_vectors(
            make_embeddings(spark, [[entry] for entry in entries]), steps=1
        )
        return [
            row[1]
            for row in collect_sorted_tuples(
                quantized_df.selectExpr("vec_id", scaled_square_distance(quantized_df))
            )
        ]

    assert compute_distances([2.0**62, 2.0**62 + 2**31]) == [2**62] * 2
    assert compute_distances([-3.0, 0.0, 2.0**31]) == [
        (2**31 + 6) ** 2,
        (2**31 - 3) ** 2,
        None,
    ]
