"""`pyspark.ml` stages for standardization, feature assembly and network regression.

They can be combined with MLlib stages in a `Pipeline`, tuned with `CrossValidator`, and saved and
loaded with a `PipelineModel`. Each stage's fitted state is small and is stored entirely in its params.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.sql import quoted
from matchframe.models.network import Network
from matchframe.models.scoring import with_prediction
from matchframe.models.training import Objective, TrainingOptions, train_networks
from matchframe.operators.columns import alias_exprs, derive
from matchframe.operators.scaling import Standardizer

# Maps each `TrainingOptions` field to its ML param name.
_OPTION_TO_PARAM = {
    "epochs": "maxIter",
    "batch_size": "batchSize",
    "learning_rate": "stepSize",
    "hidden_units": "hiddenUnits",
    "seed": "seed",
    "shard_rows": "shardRows",
}


def build_stat_pipeline(
    keys: Sequence[str],
    objective: Objective,
    validation_column: str,
    options: TrainingOptions = TrainingOptions(),
    scaler_sees_all: bool = False,
    fill_missing: bool = False,
) -> Pipeline:
    """Build a scaler, assembler and regressor pipeline. Rows where `validation_column` is true are held out."""
    scaled_columns = [f"{name}_standardized" for name in objective.inputs]
    scaler = Standardize(
        inputCols=objective.inputs, outputCols=scaled_columns, fillMissing=fill_missing
    )
    regressor = NetworkRegressor(
        **{name: getattr(options, option) for option, name in _OPTION_TO_PARAM.items()}
    )
    return Pipeline(
        stages=[
            (
                scaler
                if scaler_sees_all
                else scaler.setParams(validationIndicatorCol=validation_column)
            ),
            AssembleFeatures(inputCols=scaled_columns, outputCol="features"),
            regressor.setParams(
                keyCols=keys,
                labelCol=objective.target,
                validationIndicatorCol=validation_column,
            ),
        ]
    )


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and are persisted as their param values."""

    _defaults = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self._defaults)
        self.setParams(**values)

    def setParams(self, **values):
        return self._set(**values)


class _TrainingRowsMixin(shared.HasValidationIndicatorCol):
    def _training_rows(self, rows: DataFrame) -> DataFrame:
        if not self.isDefined(self.validationIndicatorCol):
            return rows
        return rows.filter(f"{quoted(self.getValidationIndicatorCol())} IS NOT TRUE")


class _StandardizeParams(
    _Stage, _TrainingRowsMixin, shared.HasInputCols, shared.HasOutputCols
):
    fillMissing = _param(
        "fillMissing",
        "whether a missing value counts as the mean",
        TypeConverters.toBoolean,
    )
    _defaults = {"fillMissing": False}


class Standardize(_StandardizeParams, Estimator):
    """Fits each input's mean and population stddev, ignoring nulls and rows flagged by `validationIndicatorCol`."""

    def _fit(self, rows: DataFrame) -> "StandardizeModel":
        moments = Standardizer.fit(
            self._training_rows(rows), self.getInputCols()
        ).fitted
        return self._copyValues(
            StandardizeModel(
                moments=[list(moments[name]) for name in self.getInputCols()]
            )
        )


class StandardizeModel(_StandardizeParams, Model):
    """Writes the scaled inputs to `outputCols`, or overwrites the input columns if it is unset."""

    moments = _param(
        "moments", "the mean and the deviation of each input", TypeConverters.toList
    )

    @property
    def standardizer(self) -> Standardizer:
        return Standardizer(
            dict(zip(self.getInputCols(), map(tuple, self.getOrDefault(self.moments))))
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        scale_expr = (
            self.standardizer.filled
            if self.getOrDefault(self.fillMissing)
            else self.standardizer.scaled
        )
        output_columns = (
            self.getOutputCols()
            if self.isDefined(self.outputCols)
            else self.getInputCols()
        )
        return derive(
            rows,
            dict(
                zip(output_columns, map(scale_expr, self.getInputCols()), strict=True)
            ),
        )


class AssembleFeatures(_Stage, shared.HasInputCols, shared.HasOutputCol, Transformer):
    """Assembles columns into an array of doubles. Unlike MLlib vectors, arrays keep nulls and need no conversion."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        features = F.expr(
            f"array({', '.join(f'double({quoted(name)})' for name in self.getInputCols())})"
        )
        metadata = {"ml_attr": {"num_attrs": len(self.getInputCols())}}
        return rows.withColumn(self.getOutputCol(), features).withMetadata(
            self.getOutputCol(), metadata
        )


class _NetworkParams(
    _Stage,
    _TrainingRowsMixin,
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasPredictionCol,
    shared.HasMaxIter,
    shared.HasStepSize,
    shared.HasSeed,
):
    keyCols = _param(
        "keyCols",
        "the columns that identify a row and seed its shuffle",
        TypeConverters.toListString,
    )
    hiddenUnits = _param(
        "hiddenUnits", "the number of hidden ReLU units", TypeConverters.toInt
    )
    batchSize = _param("batchSize", "the rows per Adam step", TypeConverters.toInt)
    shardRows = _param(
        "shardRows",
        "the rows that one task trains on in sequence",
        TypeConverters.toInt,
    )
    _defaults = {
        "keyCols": [],
        **{
            name: getattr(TrainingOptions, option)
            for option, name in _OPTION_TO_PARAM.items()
        },
    }

    @property
    def options(self) -> TrainingOptions:
        return TrainingOptions(
            **{
                option: self.getOrDefault(name)
                for option, name in _OPTION_TO_PARAM.items()
            }
        )

    def _with_inputs(self, rows: DataFrame) -> DataFrame:
        """Add the features as the array column `_inputs`, converting from an MLlib vector if needed."""
        features = F.col(quoted(self.getFeaturesCol()))
        is_vector = isinstance(rows.schema[self.getFeaturesCol()].dataType, VectorUDT)
        return rows.withColumn(
            "_inputs", vector_to_array(features) if is_vector else features
        )


class NetworkRegressor(_NetworkParams, Estimator):
    """Trains a network with `models.training` for `maxIter` epochs at learning rate `stepSize`.

    Without `keyCols`, the shuffle is keyed on row values, so duplicate rows end up adjacent.
    """

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, "NetworkModel"]]:
        """Fit a model per param map. Those differing only in `hiddenUnits` and `stepSize` share shards and passes."""
        candidate_groups, models = defaultdict(dict), {}
        for index, candidate in enumerate(map(self.copy, paramMaps)):
            values = {
                param.name: value
                for param, value in candidate.extractParamMap().items()
            }
            candidate_groups[
                repr(sorted((values | {"hiddenUnits": 0, "stepSize": 0}).items()))
            ][index] = candidate
        for group in candidate_groups.values():
            models |= zip(group, self._fit_together(dataset, list(group.values())))
        return iter(sorted(models.items()))

    def _fit(self, rows: DataFrame) -> "NetworkModel":
        return self._fit_together(rows, [self])[0]

    @staticmethod
    def _fit_together(
        rows: DataFrame, candidates: Sequence["NetworkRegressor"]
    ) -> list["NetworkModel"]:
        first = candidates[0]
        inputs = {
            f"input_{i}": f"double(_inputs[{i}])" for i in range(first._width_of(rows))
        }
        keys = {
            f"key_{i}": quoted(name)
            for i, name in enumerate(first.getOrDefault(first.keyCols))
        }
        select_exprs = alias_exprs(
            {**keys, **inputs, "label": quoted(first.getLabelCol())}
        )
        objectives = {
            f"{first.getLabelCol()} ({i})": Objective(
                list(inputs), "label", options.hidden_units, options.learning_rate
            )
            for i, options in enumerate(
                (candidate.options for candidate in candidates), start=1
            )
        }
        prepared_df = first._with_inputs(first._training_rows(rows)).selectExpr(
            *select_exprs
        )
        states = train_networks(
            prepared_df, list(keys) or prepared_df.columns, objectives, first.options
        )
        return [
            candidate._copyValues(
                NetworkModel(
                    width=len(inputs),
                    weights=state.network.weights,
                    losses=state.losses,
                )
            )
            for candidate, state in zip(candidates, map(states.get, objectives))
        ]

    def _width_of(self, rows: DataFrame) -> int:
        num_attrs = (
            rows.schema[self.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("num_attrs")
        )
        if (
            num_features := num_attrs
            or self._with_inputs(rows).selectExpr("max(array_size(_inputs))").first()[0]
        ):
            return num_features
        raise ValueError(f"The column {self.getFeaturesCol()} holds no features")


class NetworkModel(_NetworkParams, Model):
    """Adds the network's output as `predictionCol`; null if any feature is missing."""

    width = _param("width", "the number of features", TypeConverters.toInt)
    weights = _param(
        "weights", "all weights, as in `Network`", TypeConverters.toListFloat
    )
    losses = _param(
        "losses", "the mean batch loss of each epoch", TypeConverters.toListFloat
    )

    @property
    def network(self) -> Network:
        return Network(
            self.getOrDefault(self.width), np.array(self.getOrDefault(self.weights))
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        inputs = [
            f"double(get(_inputs, {i}))" for i in range(self.getOrDefault(self.width))
        ]
        return with_prediction(
            self._with_inputs(rows), self.network, inputs, self.getPredictionCol()
        ).drop("_inputs")
