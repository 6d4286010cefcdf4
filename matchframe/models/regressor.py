"""A fitted network together with its input standardization."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import quoted
from matchframe.models.checkpoints import Checkpoints
from matchframe.models.network import Network
from matchframe.models.scoring import with_prediction
from matchframe.models.stages import build_stat_pipeline
from matchframe.models.training import Objective, TrainingOptions, train_networks
from matchframe.models.weights import network_from_table, network_to_table
from matchframe.operators.columns import alias_exprs
from matchframe.operators.joins import join_summary
from matchframe.operators.lookups import first_row_per_name
from matchframe.operators.scaling import Standardizer
from matchframe.schemas import PLAYER_NAME_COLUMNS, WEIGHT_SCHEMA, to_ddl
from matchframe.session import run_concurrently
from matchframe.sources import folders
from matchframe.sources.staging import resolve_readable_path, staged
from matchframe.sources.tables import create_small_dataframe, write_table

ScalerFitScope = Literal["train", "all", "none"]

# The dataset types that a model can be trained on.
NORMALIZED_BOX_SCORES = "normalized box scores"
CRAWLED_RECORDS = "records normalized over a whole crawl"
PLAYER_GAME_PAIRS = "pairs of players and home games"

_METADATA_SCHEMA = {
    "inputs": "array<string>",
    "target": "string",
    "trained_on": "string",
    "hidden_units": "int",
    "is_standardized": "boolean",
    "epoch_losses": "array<double>",
    "fills_missing": "boolean",
    "options": "string",
}


@dataclass(frozen=True)
class StatModel:
    """Predicts the `target` statistic from the `inputs` columns, scaled exactly as they were in training.

    With `fills_missing`, missing inputs are imputed with the standardizer's mean; otherwise the prediction is null.
    """

    inputs: Sequence[str]
    target: str
    network: Network
    standardizer: Standardizer | None = None
    epoch_losses: Sequence[float] = ()
    options: TrainingOptions = TrainingOptions()
    fills_missing: bool = False
    trained_on: str = NORMALIZED_BOX_SCORES

    @classmethod
    def of_pipeline(cls, pipeline: PipelineModel) -> Self:
        """Create an equivalent model from a fitted `stages.build_stat_pipeline` pipeline."""
        scaler, _, network_model = pipeline.stages
        return cls(
            scaler.getInputCols(),
            network_model.getLabelCol(),
            network_model.network,
            scaler.standardizer,
            network_model.getOrDefault("losses"),
            network_model.options,
            scaler.getOrDefault("fillMissing"),
        )

    def network_inputs(self) -> list[str]:
        """Return the SQL expressions for the network's inputs."""
        if not self.standardizer:
            return list(map(quoted, self.inputs))
        return list(
            map(
                (
                    self.standardizer.filled
                    if self.fills_missing
                    else self.standardizer.scaled
                ),
                self.inputs,
            )
        )

    def transform(
        self, rows: DataFrame, name: str = "prediction", scale_inputs: bool = True
    ) -> DataFrame:
        """Add the prediction column. `scale_inputs=False` passes the inputs to the network unchanged."""
        input_exprs = (
            self.network_inputs() if scale_inputs else list(map(quoted, self.inputs))
        )
        return with_prediction(rows, self.network, input_exprs, name)

    def predict_players(
        self,
        rows: DataFrame,
        lookups_df: DataFrame,
        order: Sequence[str] = ("row_no",),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Score the first row of each player requested by `lookups.get_player_lookups`.

        Each result includes that row's `order`, `keep` and input columns. Unmatched names are dropped.
        """
        candidates_df = rows.select(*PLAYER_NAME_COLUMNS, *order, *keep, *self.inputs)
        predictions_df = self.transform(
            first_row_per_name(candidates_df, lookups_df, order)
        )
        return join_summary(lookups_df, predictions_df, PLAYER_NAME_COLUMNS)

    def save(
        self, spark: SparkSession, folder: str, trained_on: str | None = None
    ) -> None:
        """Save the model and its training dataset type as the tables `description`, `weights` and `standardizer`.

        The tables replace an existing model as a unit, so weights are never paired with another model's scaling.
        """
        metadata = (
            self.inputs,
            self.target,
            trained_on or self.trained_on,
            self.network.layers()[0].shape[1],
            self.standardizer is not None,
            self.epoch_losses,
            self.fills_missing,
            json.dumps(asdict(self.options)),
        )
        tables = {
            "description": create_small_dataframe(spark, [metadata], _METADATA_SCHEMA),
            "weights": network_to_table(spark, self.network),
            **(
                {"standardizer": self.standardizer.as_table(spark)}
                if self.standardizer
                else {}
            ),
        }
        with staged(spark, folder) as staging_path:
            folders.write_metadata(spark, staging_path, "model")
            run_concurrently(
                spark,
                lambda name: write_table(tables[name], f"{staging_path}/{name}"),
                tables,
            )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        trained_on: str | None = NORMALIZED_BOX_SCORES,
    ) -> Self:
        """Load a model written by `save` or `save_pipeline`.

        Raises a `ValueError` if the model's dataset type differs from `trained_on`; None skips the check.
        """
        folder = resolve_readable_path(spark, folder)
        is_pipeline = folders.read_metadata(spark, folder) == "pipeline"
        model = (
            cls.of_pipeline(PipelineModel.load(folder))
            if is_pipeline
            else cls._from_tables(spark, folder)
        )
        if trained_on not in (None, model.trained_on):
            raise ValueError(
                f"The model in {folder} was trained on {model.trained_on}, not on {trained_on}"
            )
        return model

    @classmethod
    def _from_tables(cls, spark: SparkSession, folder: str) -> Self:
        metadata = (
            spark.read.schema(to_ddl(_METADATA_SCHEMA))
            .parquet(f"{folder}/description")
            .first()
        )
        weights_df = spark.read.schema(to_ddl(WEIGHT_SCHEMA)).parquet(
            f"{folder}/weights"
        )
        return cls(
            metadata.inputs,
            metadata.target,
            network_from_table(weights_df, len(metadata.inputs), metadata.hidden_units),
            (
                Standardizer.load(spark, f"{folder}/standardizer")
                if metadata.is_standardized
                else None
            ),
            metadata.epoch_losses,
            TrainingOptions(**json.loads(metadata.options or "{}")),
            bool(metadata.fills_missing),
            metadata.trained_on,
        )


def fit_pipeline(
    rows: DataFrame, keys: Sequence[str], objective: Objective, **kwargs
) -> PipelineModel:
    """Fit a `stages.build_stat_pipeline` pipeline on the rows whose `split` is 'train'."""
    flagged_df = rows.selectExpr("*", "split != 'train' AS _is_held_out")
    return build_stat_pipeline(keys, objective, "_is_held_out", **kwargs).fit(
        flagged_df
    )


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, folder: str) -> None:
    """Save in MLlib's native format. An existing pipeline stays loadable until the new one is fully written."""
    with staged(spark, folder) as staging_path:
        folders.write_metadata(spark, staging_path, "pipeline")
        pipeline.save(staging_path)


def fit_models(
    rows: DataFrame,
    keys: Sequence[str],
    objectives: Mapping[str, Objective],
    fit_scaler_on: ScalerFitScope = "train",
    options: TrainingOptions = TrainingOptions(),
    checkpoints: Checkpoints | None = None,
) -> dict[str, StatModel]:
    """Fit one model per objective on the rows whose `split` is 'train'.

    `fit_scaler_on` fits the input standardizer on the 'train' rows or on 'all' rows; 'none'
    disables scaling. Targets are never scaled, even when a target is also an input.
    """
    train_df = rows.filter("split = 'train'")
    inputs = list(
        dict.fromkeys(name for obj in objectives.values() for name in obj.inputs)
    )
    scaler_df = {"train": train_df, "all": rows, "none": None}[fit_scaler_on]
    if checkpoints:
        required_columns = dict.fromkeys(
            [*keys, "split", *inputs, *(obj.target for obj in objectives.values())]
        )
        checkpoints = checkpoints.of_run(
            rows.selectExpr(*map(quoted, required_columns)), (inputs, fit_scaler_on)
        )
    if scaler_df is None:
        standardizer = None
    elif checkpoints:
        standardizer = Standardizer.fit_once(
            scaler_df, inputs, f"{checkpoints.folder}/standardizer"
        )
    else:
        standardizer = Standardizer.fit(scaler_df, inputs)
    input_expr = standardizer.scaled if standardizer else quoted
    prepared_df = train_df.selectExpr(
        *alias_exprs(
            {
                **{key: quoted(key) for key in keys},
                **{f"input_{name}": input_expr(name) for name in inputs},
                **{
                    f"target_{obj.target}": quoted(obj.target)
                    for obj in objectives.values()
                },
            }
        )
    )
    aliased_objectives = {
        name: replace(
            obj,
            inputs=[f"input_{column}" for column in obj.inputs],
            target=f"target_{obj.target}",
        )
        for name, obj in objectives.items()
    }
    states = train_networks(
        prepared_df, keys, aliased_objectives, options, checkpoints=checkpoints
    )
    return {
        name: StatModel(
            obj.inputs,
            obj.target,
            state.network,
            standardizer,
            state.losses,
            options.of(obj),
        )
        for (name, obj), state in zip(objectives.items(), map(states.get, objectives))
    }


def fit_model(
    rows: DataFrame, keys: Sequence[str], objective: Objective, **kwargs
) -> StatModel:
    """Fit a model for a single objective. See `fit_models`."""
    return fit_models(rows, keys, {objective.target: objective}, **kwargs)[
        objective.target
    ]
