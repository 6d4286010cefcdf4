"""Tune a network's hidden layer size and learning rate with cross-validated grid search."""

import logging
import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import double, quoted
from matchframe.models.regressor import StatModel, fit_model, fit_models
from matchframe.models.scoring import error_summary
from matchframe.models.training import Objective
from matchframe.operators.columns import derive, union_sources, unpivot
from matchframe.operators.splits import assign_folds
from matchframe.plans.training.holdout import (
    NON_POINTS_FEATURES,
    load_normalized_columns,
)
from matchframe.session import run_concurrently
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import materialize, write_table

log = logging.getLogger(__name__)

_ROW_KEYS = ["row_no"]


def tune_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = NON_POINTS_FEATURES,
    target: str = "pts",
    hidden_units: Sequence[int] = (64, 32),
    learning_rates: Sequence[float] = (0.001, 0.01),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate each combination of hidden units and learning rate, then refit, save and test the best.

    Candidates are numbered from 1, with `hidden_units` as the outer loop. 20% of the rows are held out for
    testing and the rest are assigned to folds. Each candidate scores every fold after training on the others,
    and `cv_mse` is its error over all folds. The candidate with the lowest error (the first, on ties) is
    refitted on all folds, saved as `model` and reloaded to score the test rows, whose `fold` is null.
    The errors per candidate and fold are logged and written to `metrics`.

    Candidates within a fold share all passes over the data, and the folds run concurrently.
    """
    output_path = resolve_output_folder(spark, output_dir, "tune_regressor")
    df = assign_folds(
        load_normalized_columns(spark, data_dir, [*features, target]), _ROW_KEYS, folds
    )
    candidates = {
        str(candidate_id): Objective(features, target, units, learning_rate)
        for candidate_id, (units, learning_rate) in enumerate(
            product(hidden_units, learning_rates), start=1
        )
    }

    def assign_split(train_condition: str) -> DataFrame:
        return derive(df, {"split": f"IF({train_condition}, 'train', 'test')"})

    def predict_out_of_fold(fold: int) -> DataFrame:
        models = fit_models(assign_split(f"fold != {fold}"), _ROW_KEYS, candidates)
        return _predict_candidates(df.filter(f"fold = {fold}"), models, target)

    cv_predictions = materialize(
        union_sources(run_concurrently(spark, predict_out_of_fold, range(folds)))
    )
    cv_errors = {
        row.candidate: row.mse
        for row in error_summary(cv_predictions, ["candidate"]).collect()
    }
    best_candidate = min(
        candidates, key=lambda name: cv_errors.get(int(name), math.inf)
    )

    fit_model(
        assign_split("fold IS NOT NULL"), _ROW_KEYS, candidates[best_candidate]
    ).save(spark, f"{output_path}/model")
    test_predictions = _predict_candidates(
        df.filter("fold IS NULL"),
        {best_candidate: StatModel.load(spark, f"{output_path}/model")},
        target,
    )
    predictions = cv_predictions.union(materialize(test_predictions))
    metrics = write_table(
        error_summary(predictions, ["candidate", "fold"]), f"{output_path}/metrics"
    )
    for row in metrics.orderBy("candidate", "fold").collect():
        log.info(
            "Candidate %d, fold %s: error %.6g",
            row.candidate,
            "test" if row.fold is None else row.fold,
            row.mse,
        )
    mse_literals = ", ".join(double(cv_errors.get(int(name))) for name in candidates)
    return predictions.selectExpr(
        "*", f"array({mse_literals})[candidate - 1] AS cv_mse"
    )


def _predict_candidates(
    df: DataFrame, models: dict[str, StatModel], target: str
) -> DataFrame:
    for name, model in models.items():
        df = model.transform(df, f"predicted_{name}")
    scored = unpivot(
        df,
        [*_ROW_KEYS, "fold", target],
        "name",
        models,
        lambda name: {"prediction": f"predicted_{name}"},
    )
    return scored.selectExpr(
        "int(name) AS candidate",
        *_ROW_KEYS,
        "fold",
        f"{quoted(target)} AS target",
        "prediction",
    )
