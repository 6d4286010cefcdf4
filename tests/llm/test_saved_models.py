"""Tests that saved models round-trip exactly and let later runs skip fitting. The HTML page is synthetic."""

import numpy as np
import pytest

from matchframe.llm import jobs
from matchframe.llm.html_extraction import load_labeller
from matchframe.llm.saved_models import model_exists, load_arrays, save_arrays
from tests.helpers import stop, collect_sorted_tuples
from tests.llm.corpora import table


def test_arrays_of_any_shape_round_trip_and_wrong_model_kind_is_rejected(
    spark, tmp_path
):
    arrays = {
        "count": 2**62 + 1,
        "none": np.empty((0, 3)),
        "turned": np.arange(6, dtype=np.float32).reshape(2, 3).T,
    }
    model_dir = f"{tmp_path}/model"
    assert not model_exists(spark, model_dir)
    save_arrays(spark, model_dir, "toy", {"replaced": 1})
    save_arrays(spark, model_dir, "toy", arrays)
    loaded = load_arrays(spark, model_dir, "toy")
    assert model_exists(spark, model_dir) and loaded.keys() == arrays.keys()
    for name, array in arrays.items():
        np.testing.assert_array_equal(loaded[name], array, strict=True)
    with pytest.raises(ValueError, match="holds no block labeller"):
        load_labeller(spark, model_dir)


def test_saved_whitening_model_transforms_new_vectors_without_refitting(
    spark, tmp_path, monkeypatch
):
    train_vectors, new_vectors = np.split(
        np.random.default_rng(0).normal(size=(60, 3)) * [5, 1, 3] + 7, [50]
    )

    def run_whitening(name, vectors):
        df = table(
            spark,
            [*enumerate(vectors.tolist()), (-1, None)],
            "vec_id long, embedding array<double>",
        )
        df.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        result = jobs.whitened_vectors(
            spark, f"{tmp_path}/{name}", 2, f"{tmp_path}/model"
        )
        return np.array([vector for _, vector in sorted(result.collect())])

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(train_vectors.T, bias=True))
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(3)])
    projection = (eigenvectors / np.sqrt(eigenvalues))[:, :0:-1]
    assert run_whitening("first", train_vectors) == pytest.approx(
        (train_vectors - train_vectors.mean(axis=0)) @ projection
    )
    monkeypatch.setattr(jobs, "fit_whitening", stop)
    assert run_whitening("later", new_vectors) == pytest.approx(
        (new_vectors - train_vectors.mean(axis=0)) @ projection
    )


def test_saved_labeller_extracts_text_without_refitting(spark, tmp_path, monkeypatch):
    article_text = "The ferry will run twice an hour from May, and the last boat of the evening will leave an hour later."
    html = f"<nav><a href='/'>Home</a></nav><article><p>{article_text}</p></article><footer>Imprint</footer>"
    pages = table(
        spark, [(1, "a", html), (2, "b", None)], "page_id long, url string, html string"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    first_run_rows = collect_sorted_tuples(
        jobs.page_texts(spark, str(tmp_path), model_dir=f"{tmp_path}/model")
    )
    assert [row[2] for row in first_run_rows] == [article_text, ""]
    monkeypatch.setattr(jobs, "fit_block_labeller", stop)
    assert (
        collect_sorted_tuples(
            jobs.page_texts(spark, str(tmp_path), model_dir=f"{tmp_path}/model")
        )
        == first_run_rows
    )
