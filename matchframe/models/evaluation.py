"""Evaluate fitted models on a train/test split and write their predictions and metrics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from matchframe.models.regressor import StatModel
from matchframe.models.scoring import error_summary
from matchframe.operators.columns import unpivot
from matchframe.session import run_concurrently
from matchframe.sources.tables import create_small_dataframe, write_table

log = logging.getLogger(__name__)

_EPOCH_LOSS_SCHEMA = {"statistic": "string", "epoch": "int", "loss": "double"}


def evaluate(
    df: DataFrame,
    keys: Sequence[str],
    models: Mapping[str, StatModel],
    output_folder: str,
) -> tuple[DataFrame, dict[str, float]]:
    """Score `df` with each statistic's model and return the predictions and the test MSE per statistic.

    Requires a `split` column. Writes `predictions`, `epoch_losses` and `metrics` to `output_folder`
    and logs the test errors.
    """
    for statistic, model in models.items():
        df = model.transform(df, f"predicted_{statistic}")
    scored_df = unpivot(
        df,
        [*keys, "split"],
        "statistic",
        models,
        lambda name: {"target": f"double({name})", "prediction": f"predicted_{name}"},
    )
    losses = [
        (statistic, epoch, loss)
        for statistic, model in models.items()
        for epoch, loss in enumerate(model.epoch_losses, start=1)
    ]
    tables = {
        "predictions": scored_df.select(
            "statistic", *keys, "split", "target", "prediction"
        ),
        "epoch_losses": create_small_dataframe(
            df.sparkSession, losses, _EPOCH_LOSS_SCHEMA
        ),
    }
    predictions_df, _ = run_concurrently(
        df.sparkSession,
        lambda name: write_table(tables[name], f"{output_folder}/{name}"),
        tables,
    )
    summary_df = error_summary(predictions_df.filter("split = 'test'"), ["statistic"])
    metrics = write_table(summary_df, f"{output_folder}/metrics").take(len(models))
    for row in metrics:
        log.info(
            "%s: test error %.6g, against %.6g for the mean",
            row.statistic,
            row.mse,
            row.baseline_mse,
        )
    return predictions_df, {row.statistic: row.mse for row in metrics}
