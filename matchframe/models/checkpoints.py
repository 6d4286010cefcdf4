"""Training checkpoints for resuming interrupted runs."""

import hashlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from matchframe.models.network import Network, TrainingState
from matchframe.sources.tables import compute_content_digest, create_small_dataframe
from matchframe.sources.versioned import VersionedTable

_CHECKPOINT_SCHEMA = {
    "model": "string",
    "width": "int",
    "weights": "array<double>",
    "first_moment": "array<double>",
    "second_moment": "array<double>",
    "steps": "bigint",
    "losses": "array<double>",
}


class Checkpoints:
    """Checkpoint store for networks trained together. All states are saved at once, one row per network."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_digest: str | None = None
    ):
        """`rows_digest` is an optional precomputed digest of the training data."""
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/states", _CHECKPOINT_SCHEMA)
        self._rows_digest = rows_digest

    def of_run(self, df: DataFrame, config: object) -> "Checkpoints":
        """Return checkpoints in a subfolder keyed by a hash of the data and config, so no other run resumes them."""
        rows_digest = self._rows_digest or compute_content_digest(df)
        run_hash = hashlib.sha256(repr((rows_digest, config)).encode()).hexdigest()[:16]
        return Checkpoints(self.table.spark, f"{self.folder}/{run_hash}", rows_digest)

    def save(
        self, states: Mapping[str, TrainingState], version: int | None = None
    ) -> None:
        rows = [
            (
                name,
                state.network.width,
                state.network.weights,
                state.first_moment,
                state.second_moment,
                state.steps,
                state.losses,
            )
            for name, state in states.items()
        ]
        self.table.replace(
            create_small_dataframe(self.table.spark, rows, _CHECKPOINT_SCHEMA), version
        )

    def load(self, version: int | None = None) -> dict[str, TrainingState]:
        """Load the states at `version` (latest by default). Return an empty dict if nothing has been saved."""
        return {
            row.model: TrainingState(
                Network(row.width, np.array(row.weights)),
                np.array(row.first_moment),
                np.array(row.second_moment),
                row.steps,
                tuple(row.losses),
            )
            for row in self.table.read(version).collect()
        }
