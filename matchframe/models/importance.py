"""Feature importance for a network, measured by masking each input with its mean."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.functions.sql import quoted
from matchframe.models.network import BIAS_SLOT, Network
from matchframe.models.regressor import StatModel
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import materialize, create_small_dataframe

_METRICS = ("mse", "masked_mse", "mean_shift")
# Small enough for a batch's hidden activations to fit in the CPU cache.
_MAX_BATCH_ROWS = 512


def compute_masking_effects(df: DataFrame, model: StatModel) -> DataFrame:
    """Return one row per feature: `column_name`, `mean_value`, and the effect of masking it with that mean.

    `mse` is the unmasked error, `masked_mse` the error with the feature masked, and `mean_shift` the mean
    absolute change in the prediction. All are null for empty input. One pass computes the means and a second
    evaluates every feature, since the masked hidden layer is cheap to derive from the unmasked one.
    """
    means_df = materialize(
        aggregate(df, [], {name: f"avg({quoted(name)})" for name in model.inputs})
    )
    masks = np.array(means_df.selectExpr(*model.network_inputs()).first(), float)
    exprs = [*model.network_inputs(), quoted(model.target)]
    partial_sums = df.selectExpr(
        *(f"double({expr}) AS value_{index}" for index, expr in enumerate(exprs))
    ).mapInArrow(
        partial(_sum_effects, model.network, masks),
        f"slot long, rows long, {' double, '.join(_METRICS)} double",
    )
    metrics_df = aggregate(
        partial_sums,
        ["slot"],
        {name: f"try_divide(sum({name}), sum(rows))" for name in _METRICS},
    )
    effects = {slot: metrics for slot, *metrics in metrics_df.collect()}
    rows = [
        (name, mean, *effects.get(slot, [None] * len(_METRICS)))
        for slot, (name, mean) in enumerate(zip(model.inputs, means_df.first()))
    ]
    schema = {
        "column_name": "string",
        **dict.fromkeys(["mean_value", *_METRICS], "double"),
    }
    return create_small_dataframe(df.sparkSession, rows, schema)


def _sum_effects(
    network: Network, masks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (hidden, output), sums, n_rows = (
        network.layers(),
        np.zeros((len(_METRICS), network.width)),
        0,
    )
    for batch in batches:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for chunk in np.split(
            matrix, range(_MAX_BATCH_ROWS, len(matrix), _MAX_BATCH_ROWS)
        ):
            inputs = chunk[:, :-1]
            targets = chunk[:, -1] - output[BIAS_SLOT]
            preactivations = inputs @ hidden[:BIAS_SLOT] + hidden[BIAS_SLOT]
            errors = np.maximum(preactivations, 0) @ output[:BIAS_SLOT] - targets
            for slot, mask in enumerate(masks):
                masked_preactivations = preactivations + np.outer(
                    mask - inputs[:, slot], hidden[slot]
                )
                masked_errors = (
                    np.maximum(masked_preactivations, 0) @ output[:BIAS_SLOT] - targets
                )
                sums[:, slot] += (
                    errors @ errors,
                    masked_errors @ masked_errors,
                    np.abs(masked_errors - errors).sum(),
                )
        n_rows += len(matrix)
    slot_columns = {
        "slot": np.arange(network.width),
        "rows": np.full(network.width, n_rows),
    }
    yield pa.record_batch(slot_columns | dict(zip(_METRICS, sums)))
