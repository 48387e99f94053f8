"""Adapters for external models: ``pyspark.ml`` stages and fitted Python objects with ``predict_proba``.

Wrapped models can be scored, saved, tuned and ensembled like the built-in ones.
"""

import pickle
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, lit, struct

from riskloom.functions.numeric import quoted
from riskloom.functions.vectors import map_vectors
from riskloom.models.base import FEATURES, VECTOR, Examples, Model, Spec
from riskloom.sources import files
from riskloom.sources.schemas import get_missing_columns, require_columns

STAGE_MANIFEST = "stage.json"
OBJECT_MANIFEST = "object.json"
ORIGINAL_COLUMNS = "_given_columns"


@dataclass(frozen=True)
class StageScorer:
    """Wraps a fitted ``pyspark.ml`` stage or pipeline that reads the unscaled input columns directly.

    The stage must output a probability, as a scalar or a vector over the two classes, and a 0/1 prediction. Any other
    columns it adds and any changes to the input columns are discarded.
    """

    stage: Transformer
    probability_column: str = "probability"
    prediction_column: str = "prediction"

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the 0/1 ``prediction``."""
        output_cols = self.probability_column, self.prediction_column
        scored_df = self.stage.transform(
            df.withColumn(ORIGINAL_COLUMNS, struct("*")).drop(*output_cols)
        )
        if missing_cols := get_missing_columns(scored_df, output_cols):
            raise ValueError(
                f"{self.stage.uid} adds no column {' and no '.join(missing_cols)}"
            )
        probability, prediction = (col(quoted(name)) for name in output_cols)
        if isinstance(scored_df.schema[self.probability_column].dataType, VectorUDT):
            probability = coalesce(get(vector_to_array(probability), 1), lit(0.0))
        outputs = {
            "probability": probability.cast("double"),
            "prediction": prediction.cast("int"),
        }
        columns = {name: col(ORIGINAL_COLUMNS)[name] for name in df.columns} | outputs
        return scored_df.select(
            *[column.alias(name) for name, column in columns.items()]
        )

    def save(self, spark: SparkSession, folder: str) -> Self:
        """Save the stage to a new ``folder`` in Spark's native format and return the reloaded scorer."""
        pipeline_model = (
            self.stage
            if isinstance(self.stage, PipelineModel)
            else PipelineModel([self.stage])
        )
        pipeline_model.write().session(spark).save(f"{folder}/mllib")
        files.write_json(
            spark,
            f"{folder}/{STAGE_MANIFEST}",
            [self.probability_column, self.prediction_column],
        )
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a scorer written by :meth:`save`."""
        output_cols = files.read_json(spark, f"{folder}/{STAGE_MANIFEST}")
        return cls(
            PipelineModel.read().session(spark).load(f"{folder}/mllib"), *output_cols
        )


@dataclass(frozen=True)
class ObjectScorer:
    """Wraps a fitted Python model whose ``predict_proba`` and ``predict`` take a matrix of the input ``columns``.

    The model scores Arrow batches on the executors, where its class must be importable. It is saved as a pickle.
    Unpickling can execute arbitrary code, so load it only from a trusted source.
    """

    model: object
    columns: Sequence[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the 0/1 ``prediction``. Raise an error if an input column is missing."""
        require_columns(df, self.columns)
        features = array(*map(quoted, self.columns)).cast("array<double>")
        scored_df = df.withColumn(
            "_verdict",
            map_vectors(self._judge, features, "probability double, prediction int"),
        )
        outputs = {
            name: col("_verdict")[name] for name in ("probability", "prediction")
        }
        return scored_df.withColumns(outputs).drop("_verdict")

    def checked(self, name: str) -> Self:
        """Check that the model is fitted by scoring a dummy row. Return ``self``, or raise ``ValueError`` on failure."""
        try:
            self._judge(np.zeros((1, len(self.columns))))
        except Exception as error:
            raise ValueError(f"{name} is not a fitted model: {error!r}") from error
        return self

    def _judge(self, features: np.ndarray) -> pa.StructArray:
        probability = np.asarray(self.model.predict_proba(features), float).reshape(
            len(features), -1
        )[:, -1]
        prediction = np.asarray(self.model.predict(features), np.int32)
        return pa.StructArray.from_arrays(
            [probability, prediction], ["probability", "prediction"]
        )

    def save(self, spark: SparkSession, folder: str) -> Self:
        """Pickle the model to a new ``folder`` and return the reloaded scorer."""
        files.write_bytes(
            spark, f"{folder}/model.pickle", cloudpickle.dumps(self.model)
        )
        files.write_json(spark, f"{folder}/{OBJECT_MANIFEST}", list(self.columns))
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a scorer written by :meth:`save`."""
        columns = files.read_json(spark, f"{folder}/{OBJECT_MANIFEST}")
        return cls(
            pickle.loads(files.read_bytes(spark, f"{folder}/model.pickle")), columns
        )


@dataclass(frozen=True)
class StageModel(Model):
    """The model fitted by :class:`StageSpec`: a stage that reads the scaled inputs from the ``features`` vector."""

    scorer: StageScorer

    def transform(self, df: DataFrame) -> DataFrame:
        vectors_df = df.withColumns(
            {"_array": col(FEATURES), FEATURES: array_to_vector(col(FEATURES))}
        )
        return (
            self.scorer.score(vectors_df)
            .withColumn(FEATURES, col("_array"))
            .drop("_array")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scorer.save(spark, f"{folder}/stage")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(StageScorer.load(spark, f"{folder}/stage"))


@dataclass(frozen=True)
class StageSpec(Spec):
    """Wraps a ``pyspark.ml`` estimator or pipeline that trains on ``features``, ``label`` and optionally ``weight``.

    Settings are keyed by param name. Pipeline params are prefixed with the stage index, such as ``1.regParam``.
    """

    estimator: Estimator

    def settings(self) -> dict[str, object]:
        values = {}
        for prefix, stage in _stages_by_prefix(self.estimator).items():
            # Skip default seeds: they vary between processes, so a restart would not recognise completed trials.
            params = [
                param
                for param in stage.extractParamMap()
                if param.name != "seed" or stage.isSet(param)
            ]
            stage_values = {"class": type(stage).__name__} | {
                param.name: stage.getOrDefault(param) for param in params
            }
            values |= {
                prefix + name: _to_primitive(value)
                for name, value in stage_values.items()
            }
        return values

    def changed(self, overrides: Mapping[str, object]) -> Self:
        params = self._params()
        if unknown := [name for name in overrides if name not in params]:
            raise ValueError(f"unknown settings {unknown}; choose from {list(params)}")
        return type(self)(
            self.estimator.copy(
                {params[name]: value for name, value in overrides.items()}
            )
        )

    def fit(self, examples: Examples) -> StageModel:
        """Fit a copy of the estimator, using ``examples.seed`` for any stage without an explicit seed."""
        df = examples.laid_out().selectExpr(
            "double(label) label", "double(weight) weight", f"{VECTOR} {FEATURES}"
        )
        stages = _stages_by_prefix(self.estimator).values()
        seeds = {
            stage.seed: examples.seed
            for stage in stages
            if stage.hasParam("seed") and not stage.isSet("seed")
        }
        return StageModel(StageScorer(self.estimator.copy(seeds).fit(df)))

    def _params(self) -> dict[str, Param]:
        stages = _stages_by_prefix(self.estimator)
        return {
            prefix + param.name: param
            for prefix, stage in stages.items()
            for param in stage.params
        }


def _stages_by_prefix(stage: Params, prefix: str = "") -> dict[str, Params]:
    """Map each param prefix to its stage, flattening pipelines recursively."""
    if not isinstance(stage, Pipeline):
        return {prefix: stage}
    nested = [
        _stages_by_prefix(child, f"{prefix}{i}.")
        for i, child in enumerate(stage.getStages())
    ]
    return {
        child_prefix: child
        for stages in nested
        for child_prefix, child in stages.items()
    }


def _to_primitive(value: object) -> object:
    if isinstance(value, list):
        return list(map(_to_primitive, value))
    return value if isinstance(value, int | float | str | None) else str(value)
