"""Streaming inference and training of the stored network on box-score pages.

Inputs are the 19 features, zero-filled and min-max scaled over all of `box_scores`. The scaler
is fitted on the first run and persisted in `ranges`, so scaling is stable across restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from matchframe.models.checkpoints import Checkpoints
from matchframe.models.network import TrainingState
from matchframe.models.scoring import with_prediction
from matchframe.models.training import POINTS_OBJECTIVE, train_networks
from matchframe.models.weights import network_to_table, load_network
from matchframe.operators.cleaning import fill_zero
from matchframe.operators.scaling import MinMaxScaler
from matchframe.schemas import FEATURES
from matchframe.sources import folders
from matchframe.sources.pages import box_score_records
from matchframe.sources.tables import read_table, stream_table, write_table
from matchframe.streaming.sinks import append_stream, update_table

_RECORD_KEY = ["fetch_id", "pos"]


def stream_score_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the stored network's prediction for each incoming box score to `predictions`."""
    output_path = folders.resolve_output_folder(spark, output_dir, "stream_score_pages")
    scored_df = with_prediction(
        _read_scaled_stream(spark, data_dir, output_path),
        load_network(spark, data_dir),
        FEATURES,
    )
    predictions_df = scored_df.selectExpr(
        *_RECORD_KEY,
        "id",
        "game_id",
        "player_id",
        f"{POINTS_OBJECTIVE.target} AS target",
        "prediction",
    )
    return append_stream(predictions_df, output_path, "predictions")


def stream_train_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the stored network for ten epochs on each incoming batch and return the weights.

    A batch contains all new data since the last run, so no setting affects the weights. The state
    is checkpointed to `training` by batch ID, so no batch is trained on twice. The latest
    weights are also written to `net_weights.parquet`.
    """
    output_path = folders.resolve_output_folder(
        spark, output_dir, "stream_train_regressor"
    )
    checkpoints = Checkpoints(spark, f"{output_path}/training")

    def load_or_init_states() -> dict[str, TrainingState]:
        saved_states = checkpoints.load()
        return saved_states or {
            POINTS_OBJECTIVE.target: TrainingState.starting_from(
                load_network(spark, data_dir)
            )
        }

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        states = train_networks(
            batch_df,
            _RECORD_KEY,
            {POINTS_OBJECTIVE.target: POINTS_OBJECTIVE},
            start=load_or_init_states(),
        )
        checkpoints.save(states, batch_id)

    stream_df = _read_scaled_stream(
        spark, data_dir, output_path, split_backlog=False
    ).select(*_RECORD_KEY, *FEATURES)
    update_table(stream_df, checkpoints.table, output_path, train_batch)
    network = load_or_init_states()[POINTS_OBJECTIVE.target].network
    return write_table(
        network_to_table(spark, network), f"{output_path}/net_weights.parquet"
    )


def _read_scaled_stream(
    spark: SparkSession, data_dir: str, output_path: str, split_backlog: bool = True
) -> DataFrame:
    historical_df = fill_zero(read_table(spark, data_dir, "box_scores"), FEATURES)
    scaler = MinMaxScaler.fit_once(historical_df, FEATURES, f"{output_path}/ranges")
    stream_df = box_score_records(
        stream_table(spark, data_dir, "stat_pages", split_backlog), keep=["fetch_id"]
    )
    return scaler.transform(fill_zero(stream_df, FEATURES))
