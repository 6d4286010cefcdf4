"""Save and load fitted models as small Parquet tables of named arrays, for reuse across runs."""

from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from matchframe.operators.columns import require_columns
from matchframe.sources.folders import exists
from matchframe.sources.staging import resolve_readable_path
from matchframe.sources.tables import create_small_dataframe, write_table

_MODEL_SCHEMA = {
    "kind": "string",
    "name": "string",
    "dtype": "string",
    "shape": "array<bigint>",
    "entries": "binary",
}


def save_arrays(
    spark: SparkSession, folder: str, model_type: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Save the arrays losslessly. Any existing model remains readable until the write completes."""
    named_arrays = ((name, np.asarray(array)) for name, array in arrays.items())
    rows = [
        (model_type, name, array.dtype.str, array.shape, array.tobytes())
        for name, array in named_arrays
    ]
    write_table(create_small_dataframe(spark, rows, _MODEL_SCHEMA), folder)


def load_arrays(
    spark: SparkSession, folder: str, model_type: str
) -> dict[str, np.ndarray]:
    """Load the saved arrays, keyed by name. Raises `ValueError` if `folder` does not contain a model of this type."""
    model_df = spark.read.parquet(resolve_readable_path(spark, folder))
    require_columns(model_df, _MODEL_SCHEMA, folder)
    rows = model_df.filter(model_df.kind == model_type).collect()
    if not rows:
        raise ValueError(f"{folder} holds no {model_type}")
    return {
        row.name: np.frombuffer(row.entries, row.dtype).reshape(row.shape)
        for row in rows
    }


def model_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a fully written model, based on its `_SUCCESS` marker."""
    return exists(spark, f"{resolve_readable_path(spark, folder)}/_SUCCESS")
