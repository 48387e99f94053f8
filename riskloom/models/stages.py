"""``pyspark.ml`` wrappers for the library's models and exact metrics, for use in custom pipelines and validators."""

import threading
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct

from riskloom.functions.numeric import is_finite, quoted
from riskloom.models.dataset import Dataset
from riskloom.models.kinds import spec_of
from riskloom.models.pipeline import ScoringPipeline
from riskloom.operators.evaluation import (
    MODEL,
    check_metric,
    model_metrics,
    filter_valid_scores,
)
from riskloom.operators.sampling import SEED, with_row_key
from riskloom.runtime import materialize
from riskloom.sources.schemas import require_columns


class _HasOutputCols(
    HasProbabilityCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Mixin for persistable stages with probability and prediction column params."""


class RiskModel(Model, _HasOutputCols):
    """A fitted scaler and model that adds the probability of label 1 and a prediction of 0.0 or 1.0.

    Both outputs are null for rows with a null or non-finite input. Local outlier factor models require a unique
    ``row_key`` column.
    """

    def __init__(self, pipeline: ScoringPipeline | None = None):
        super().__init__()
        self.pipeline = pipeline

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = [
            name
            for name in self.pipeline.scaler.columns
            if name not in self.pipeline.formulas
        ]
        require_columns(dataset, inputs)
        flagged_df = dataset.withColumns(
            {"_given": struct("*"), "_complete": is_finite(*inputs)}
        )
        imputed_df = flagged_df.withColumns(
            {name: F.expr(f"if(_complete, {quoted(name)}, 0)") for name in inputs}
        )
        outputs = {
            self.getProbabilityCol(): "probability",
            self.getPredictionCol(): "double(prediction)",
        }
        output_cols = [
            F.expr(f"if(_complete, {expr}, NULL)").alias(name)
            for name, expr in outputs.items()
        ]
        return self.pipeline.score(imputed_df).select("_given.*", *output_cols)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.pipeline.save(self.sparkSession, f"{path}/pipeline")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> RiskModel:
        model = super().load(path)
        model.pipeline = ScoringPipeline.load(self.sparkSession, f"{path}/pipeline")
        return model


def _prepare_dataset(
    dataset: DataFrame, inputs: Sequence[str], label: str, scaling: str, seed: int
) -> Dataset:
    """Filter to labelled rows with finite inputs, add a row key, then materialize and scale them."""
    require_columns(dataset, [*inputs, label])
    valid_df = dataset.filter(is_finite(*inputs) & col(label).isin(0, 1))
    valid_df = with_row_key(
        valid_df.select(*map(quoted, inputs), col(label).cast("int"))
    )
    return Dataset.prepare(
        valid_df, "row_key", label, dict(zip(inputs, inputs)), 0, scaling, seed
    )


class RiskEstimator(Estimator, HasInputCols, HasLabelCol, HasSeed, _HasOutputCols):
    """Scales ``inputCols`` and fits one of the library's models on the labelled rows with finite inputs."""

    kind = Param(
        Params._dummy(),
        "kind",
        "the model, such as random_forest or kmeans",
        TypeConverters.toString,
    )
    settings = Param(
        Params._dummy(), "settings", "a dictionary of the model's changed settings"
    )
    scaling = Param(
        Params._dummy(), "scaling", "robust or standard", TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(kind="random_forest", settings={}, scaling="robust", seed=SEED)
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, RiskModel]]:
        """Fit one model per param map (thread-safe). Prepared data is cached by inputs, label, scaling and seed."""
        lock = threading.Lock()
        prepare = cache(partial(_prepare_dataset, dataset))
        estimators = list(map(self.copy, paramMaps))

        def prepare_once(*args: object) -> Dataset:
            with lock:
                return prepare(*args)

        return map(
            lambda i: (i, estimators[i]._fit_on(prepare_once)), range(len(estimators))
        )

    def _fit(self, dataset: DataFrame) -> RiskModel:
        return self._fit_on(partial(_prepare_dataset, dataset))

    def _fit_on(self, prepare: Callable[..., Dataset]) -> RiskModel:
        spec = spec_of(self.getOrDefault(self.kind)).changed(
            self.getOrDefault(self.settings)
        )
        spec.check()
        inputs = tuple(self.getInputCols())
        label = self.getLabelCol()
        scaling = self.getOrDefault(self.scaling)
        prepared = prepare(inputs, label, scaling, self.getSeed())
        return self._copyValues(RiskModel(prepared.pipeline(spec)))


class RiskEvaluator(Evaluator, HasLabelCol, _HasOutputCols):
    """Computes exact average precision, ROC-AUC, F1, precision or recall, returning 0 if the metric is undefined.

    The probability may be a scalar or a two-class MLlib vector. Rows that cannot be evaluated are excluded.
    """

    metricName = Param(
        Params._dummy(),
        "metricName",
        "the metric, such as average_precision",
        TypeConverters.toString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(metricName="average_precision")
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.getOrDefault(self.metricName)
        score = col(self.getProbabilityCol())
        check_metric(metric)
        if isinstance(dataset.schema[self.getProbabilityCol()].dataType, VectorUDT):
            score = get(vector_to_array(score), 1)
        scores_df = dataset.select(
            lit(self.uid), score, self.getLabelCol(), self.getPredictionCol()
        )
        # Materialize first, or the filter would be pushed down below the model and every pass would rescore the rows.
        valid_df = filter_valid_scores(
            materialize(scores_df.toDF(MODEL, "score", "true_label", "prediction"))
        )
        metrics_row = model_metrics(
            valid_df.withColumn("true_label", col("true_label").cast("int"))
        ).first()
        return float(metrics_row[metric] or 0) if metrics_row else 0.0
