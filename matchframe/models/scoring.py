"""Batch inference and error metrics for networks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.models.network import Network
from matchframe.operators.grouping import aggregate

SQUARED_ERROR = "pow(prediction - target, 2)"


def with_prediction(
    df: DataFrame,
    network: Network,
    input_exprs: Sequence[str],
    output_column: str = "prediction",
) -> DataFrame:
    """Add a column with the network's prediction for the input expressions; null if any input is missing."""
    if len(input_exprs) != network.width:
        raise ValueError(
            f"The network takes {network.width} inputs, not {len(input_exprs)}"
        )

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.array(network.predict(matrix), from_pandas=True)

    return df.withColumn(output_column, predict(*map(F.expr, input_exprs)))


def error_summary(predictions_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count`, `mse` and `baseline_mse` (the MSE of predicting the mean) for each group."""
    metrics = {"mse": f"avg({SQUARED_ERROR})", "baseline_mse": "var_pop(target)"}
    return aggregate(predictions_df, group_by, {"row_count": "count(*)", **metrics})
