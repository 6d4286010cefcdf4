"""Continue training the network in `net_weights` on all box scores.

The inputs are the 19 features, normalized per export, and the target is normalized points. Both
jobs write the updated weights to `net_weights.parquet`, in the schema the scoring jobs expect, and
the training losses to `losses`.
"""

from pyspark.sql import DataFrame, SparkSession

from matchframe.models.checkpoints import Checkpoints
from matchframe.models.network import TrainingState
from matchframe.models.training import (
    POINTS_OBJECTIVE,
    TrainingOptions,
    train_full_batch,
    train_networks,
)
from matchframe.models.weights import network_to_table, load_network
from matchframe.operators.scaling import normalize
from matchframe.operators.splits import EPOCHS, SHARD_ROWS
from matchframe.schemas import FEATURES
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import read_table, create_small_dataframe, write_table


def train_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Run distributed training on reshuffled mini-batches and return the weights.

    The training state is saved to `checkpoints` after every epoch. A rerun with the same `output_dir`
    resumes from the last checkpoint and produces the same weights as an uninterrupted run. If the box
    scores have changed, training restarts from the beginning.
    """
    output_path = resolve_output_folder(spark, output_dir, "train_regressor")
    states = train_networks(
        normalize(read_table(spark, data_dir, "box_scores"), FEATURES),
        ["row_no"],
        {POINTS_OBJECTIVE.target: POINTS_OBJECTIVE},
        TrainingOptions(epochs=epochs, shard_rows=shard_rows),
        start={
            POINTS_OBJECTIVE.target: TrainingState.starting_from(
                load_network(spark, data_dir)
            )
        },
        checkpoints=Checkpoints(spark, f"{output_path}/checkpoints"),
    )
    return _write_weights(spark, states[POINTS_OBJECTIVE.target], output_path)


def train_regressor_full_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 10,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train with full-batch gradient steps, which produce the same weights on any cluster."""
    df = normalize(read_table(spark, data_dir, "box_scores"), FEATURES)
    options = TrainingOptions(shard_rows=shard_rows)
    state = train_full_batch(
        df, ["row_no"], POINTS_OBJECTIVE, load_network(spark, data_dir), steps, options
    )
    return _write_weights(
        spark,
        state,
        resolve_output_folder(spark, output_dir, "train_regressor_full_batch"),
    )


def _write_weights(
    spark: SparkSession, state: TrainingState, output_path: str
) -> DataFrame:
    losses = create_small_dataframe(
        spark, enumerate(state.losses, start=1), {"epoch": "int", "loss": "double"}
    )
    write_table(losses, f"{output_path}/losses")
    return write_table(
        network_to_table(spark, state.network), f"{output_path}/net_weights.parquet"
    )
