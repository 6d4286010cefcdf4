"""Tests for the network regressor and feature scaling as `pyspark.ml` pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from matchframe.models import regressor, stages
from matchframe.models.regressor import (
    StatModel,
    fit_model,
    fit_pipeline,
    save_pipeline,
)
from matchframe.models.stages import AssembleFeatures, NetworkRegressor, Standardize
from matchframe.models.training import Objective, TrainingOptions
from matchframe.operators.splits import train_test_split
from matchframe.sources.tables import materialize
from tests.helpers import SimulatedCrash, stop, collect_sorted_tuples

GOAL = Objective(["a", "b"], "y")
OPTIONS = TrainingOptions(epochs=3, hidden_units=8, learning_rate=0.02)


@pytest.fixture(scope="module")
def rows(spark):
    df = (
        spark.range(2000)
        .selectExpr("id", "sin(id) AS a", "cos(7 * id) AS b")
        .selectExpr("*", "abs(a) - b AS y")
    )
    return materialize(train_test_split(df, ["id"]))


@pytest.fixture(scope="module")
def pipeline(rows):
    return fit_pipeline(rows, ["id"], GOAL, options=OPTIONS, fill_missing=True)


def collect_predictions(model, rows):
    return collect_sorted_tuples(model.transform(rows).select("id", "prediction"))


def test_fit_pipeline_matches_fit_model(rows, pipeline):
    expected = fit_model(rows, ["id"], GOAL, options=OPTIONS)
    actual = StatModel.of_pipeline(pipeline)
    assert actual.network.weights == pytest.approx(expected.network.weights, abs=1e-9)
    assert (
        actual.epoch_losses == pytest.approx(expected.epoch_losses)
        and actual.options == OPTIONS
    )


def test_pipeline_save_and_load_preserves_predictions(spark, rows, pipeline, tmp_path):
    df_with_nulls = rows.selectExpr("id", "IF(id % 5 = 0, NULL, a) AS a", "b")
    expected = collect_predictions(pipeline, df_with_nulls)
    save_pipeline(spark, pipeline, str(tmp_path / "pipeline"))
    assert (
        collect_predictions(
            PipelineModel.load(str(tmp_path / "pipeline")), df_with_nulls
        )
        == expected
    )
    StatModel.load(spark, str(tmp_path / "pipeline")).save(
        spark, str(tmp_path / "model")
    )
    assert (
        collect_predictions(
            StatModel.load(spark, str(tmp_path / "model")), df_with_nulls
        )
        == expected
    )
    assert np.isfinite(expected).all()


def test_failed_save_preserves_previous_model(
    spark, rows, pipeline, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    original_write = regressor.write_table
    StatModel.of_pipeline(pipeline).save(spark, model_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            regressor,
            "write_table",
            lambda *args: (stop if "weights" in args[1] else original_write)(*args),
        )
        fit_model(
            rows, ["id"], Objective(["y"], "a"), options=TrainingOptions(epochs=0)
        ).save(spark, model_dir)
    assert collect_predictions(
        StatModel.load(spark, model_dir), rows
    ) == collect_predictions(pipeline, rows)


def test_unfitted_pipeline_save_and_load_preserves_params(tmp_path, spark):
    stages.build_stat_pipeline(["id"], GOAL, "is_test", OPTIONS).save(
        str(tmp_path / "plan")
    )
    scaler, _, estimator = Pipeline.load(str(tmp_path / "plan")).getStages()
    assert (scaler.getInputCols(), scaler.getValidationIndicatorCol()) == (
        ["a", "b"],
        "is_test",
    )
    assert estimator.options == OPTIONS and "hiddenUnits" in estimator.explainParams()


def test_standardize_fit_ignores_validation_rows_and_nulls(spark):
    df = spark.sql(
        "FROM VALUES (1D, 5D, false), (3D, 5D, NULL), (NULL, 5D, false), (9D, 7D, true) t(x, c, out)"
    )
    model = Standardize(inputCols=["x", "c"], validationIndicatorCol="out").fit(df)
    assert collect_sorted_tuples(model.transform(df).drop("out")) == [
        (None, 0),
        (-1, 0),
        (1, 0),
        (7, 0),
    ]
    assert [
        row[0]
        for row in collect_sorted_tuples(model.transform(df, {model.fillMissing: True}))
    ] == [-1, 0, 1, 7]


def test_grid_fit_shares_training_runs_and_matches_individual_fits(rows, monkeypatch):
    features_df = AssembleFeatures(
        inputCols=["a", "b"], outputCol="features"
    ).transform(rows)
    estimator = NetworkRegressor(labelCol="y", maxIter=1)
    models_per_run = []
    train = stages.train_networks
    grid = [
        {estimator.hiddenUnits: 4},
        {estimator.maxIter: 2},
        {estimator.hiddenUnits: 6, estimator.stepSize: 0.1},
    ]
    expected_weights = [
        estimator.fit(features_df, param_map).network.weights.tolist()
        for param_map in grid
    ]
    monkeypatch.setattr(
        stages,
        "train_networks",
        lambda *args: models_per_run.append(len(args[2])) or train(*args),
    )
    assert [
        model.network.weights.tolist() for model in estimator.fit(features_df, grid)
    ] == expected_weights
    assert models_per_run == [2, 1]


def test_cross_validator_tunes_network_on_mllib_vectors(rows):
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        rows
    )
    estimator = NetworkRegressor(labelCol="y", keyCols=["id"], maxIter=2)
    grid = ParamGridBuilder().addGrid(estimator.stepSize, [1e-6, 0.02]).build()
    cross_validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="y"),
        numFolds=2,
    )
    assert cross_validator.fit(features_df).bestModel.getStepSize() == 0.02
