"""Base classes and helpers for model inputs, output columns and persistence."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from functools import cached_property
from numbers import Integral
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unwrap_udt

from riskloom.functions.numeric import to_indicator, min_max_scale
from riskloom.operators.evaluation import DEFAULT_THRESHOLD
from riskloom.operators.quantiles import column_quantiles
from riskloom.operators.sampling import SEED
from riskloom.operators.scaling import Scaler
from riskloom.runtime import MAX_CONCURRENT_JOBS, cached, materialize, parallelism
from riskloom.sources import files

FEATURES = "features"
VECTOR = "_vector"
MOST_ROWS_PER_TASK = 500_000
# This many tasks divide evenly across 2, 3, 4 or 6 cores.
PARTITIONS_PER_WAVE = 12
TYPICAL_PASSES = 100


def partition_count(n_rows: int) -> int:
    """Return the number of partitions for the training rows.

    Random sampling is done per partition, so the count must not depend on the cluster. It grows with the square root
    of the row count, balancing per-task work against overhead, until partitions reach ``MOST_ROWS_PER_TASK``.
    """
    return max(
        2, math.ceil(math.sqrt(n_rows / 1000)), math.ceil(n_rows / MOST_ROWS_PER_TASK)
    )


def learner_partitions(n_rows: int) -> int:
    """Return :func:`partition_count` for MLlib, capped at the fewest task waves that can hold the rows.

    In every pass, each partition computes and shuffles statistics for all open tree nodes, regardless of its size.
    """
    n_waves = max(1, math.ceil(n_rows / (PARTITIONS_PER_WAVE * MOST_ROWS_PER_TASK)))
    return min(partition_count(n_rows), n_waves * PARTITIONS_PER_WAVE)


def with_features(
    rows: DataFrame, scaler: Scaler, sources: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the scaled ``features``. With many categories, also add the sparse vector they are derived from."""
    if scaler.is_sparse:
        return _with_dense_view(rows.withColumn(VECTOR, scaler.sparse_vector(sources)))
    return rows.withColumn(FEATURES, scaler.vector(sources)).drop(VECTOR)


def with_vector(rows: DataFrame) -> DataFrame:
    """Add an MLlib vector column built from ``features``, unless it already exists."""
    return (
        rows
        if VECTOR in rows.columns
        else rows.withColumn(VECTOR, array_to_vector(col(FEATURES)))
    )


def materialize_features(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, storing the sparse vector instead of the dense ``features`` if there is one."""
    return (
        _with_dense_view(materialize(rows.drop(FEATURES)))
        if VECTOR in rows.columns
        else materialize(rows)
    )


def _with_dense_view(rows: DataFrame) -> DataFrame:
    """Add the dense ``features`` array. The optimizer prunes it if unused; tree and linear models read the vector."""
    return rows.withColumn(FEATURES, vector_to_array(col(VECTOR)))


@dataclass(frozen=True)
class Examples:
    """Training rows with ``row_key``, a ``label`` of 0 or 1 and a ``features`` array, plus class and feature counts.

    If the rows have a ``weight`` column, classifiers multiply their class weights by it. ``seed`` controls all
    randomness during fitting.
    """

    rows: DataFrame
    negatives: int
    positives: int
    width: int
    seed: int = SEED
    _layout_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, rows: DataFrame, seed: int = SEED) -> Self:
        """Create an instance by computing the class and feature counts of ``rows``, which must not be empty."""
        width = (
            unwrap_udt(VECTOR)["size"] if VECTOR in rows.columns else F.size(FEATURES)
        )
        stats = rows.agg(
            expr("count_if(label = 0)"), expr("count_if(label = 1)"), F.max(width)
        ).first()
        if not stats[2]:
            raise ValueError("there are no usable rows or no features to train on")
        return cls(rows, *stats, seed)

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.negatives + self.positives

    @property
    def class_ratio(self) -> float | None:
        """The ratio of negatives to positives, or ``None`` if there are no positives."""
        return self.negatives / self.positives if self.positives else None

    @property
    def is_weighted(self) -> bool:
        """Whether the rows have a ``weight`` column."""
        return "weight" in self.rows.columns

    @property
    def concurrent_fits(self) -> int:
        """The number of concurrent fits. Each caches its own copy of the rows, so large tables are fitted serially.

        A single fit leaves all cores idle between passes, so at least two run if the rows fit in one wave of tasks.
        """
        n_copies = parallelism(self.spark) * MOST_ROWS_PER_TASK // self.size
        return min(MAX_CONCURRENT_JOBS, max(2, n_copies)) if n_copies else 1

    @property
    def spark(self) -> SparkSession:
        """The session that the rows belong to."""
        return self.rows.sparkSession

    def normal(self) -> Self:
        """Return only the rows labelled 0, which anomaly detectors are trained on."""
        if not self.negatives:
            raise ValueError("there are no normal rows to train on")
        return replace(self, rows=self.rows.filter("label = 0"), positives=0)

    def laid_out(self) -> DataFrame:
        """Return ``label``, ``weight`` and an MLlib vector, partitioned and sorted by key and materialized once."""
        with self._layout_lock:
            return self._layout

    @cached_property
    def _layout(self) -> DataFrame:
        weight = "weight" if self.is_weighted else lit(1).alias("weight")
        input_vector = col(VECTOR).alias(
            FEATURES, metadata={"ml_attr": {"num_attrs": self.width}}
        )
        rows = with_vector(self.rows).select("row_key", "label", weight, input_vector)
        # VectorAssembler makes mostly-zero vectors sparse, so the zeros are neither shuffled nor stored.
        rows = (
            VectorAssembler(inputCols=[FEATURES], outputCol=VECTOR)
            .transform(rows)
            .drop(FEATURES)
        )
        sorted_rows = rows.repartition(
            learner_partitions(self.size), "row_key"
        ).sortWithinPartitions("row_key")
        return materialize(sorted_rows.withMetadata(VECTOR, {}).drop("row_key"))


class Model(ABC):
    """A fitted model. By default it is saved by serializing its dataclass fields to JSON."""

    @abstractmethod
    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and the 0/1 ``prediction`` to rows that have ``features``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``."""
        files.write_json(
            spark,
            f"{folder}/model.json",
            {f.name: getattr(self, f.name) for f in fields(self)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{folder}/model.json"))


class Spec(ABC):
    """Base class for dataclasses that hold a model's hyperparameters and fit it."""

    @abstractmethod
    def fit(self, examples: Examples) -> Model:
        """Train on ``examples``."""

    @property
    def passes(self) -> int:
        """The estimated number of passes over the rows per fit, used to schedule fits in a hyperparameter search."""
        return TYPICAL_PASSES

    def check(self) -> None:
        """Raise ``ValueError`` for invalid hyperparameters. The estimator may raise further errors at fit time."""

    def shortened(self, reduction_factor: int) -> Self:
        """Return a spec that is about ``reduction_factor`` times cheaper to fit, or this spec if unsupported."""
        return self

    def settings(self) -> dict[str, object]:
        """Return the hyperparameters as a dict of plain values."""
        return asdict(self)

    def changed(self, overrides: Mapping[str, object]) -> Self:
        """Return a copy with ``overrides`` applied. Raise ``ValueError`` for unknown hyperparameters."""
        if unknown := [name for name in overrides if name not in self.settings()]:
            raise ValueError(
                f"unknown settings {unknown}; choose from {list(self.settings())}"
            )
        return replace(self, **overrides)

    def _require(
        self, kind: type, minimum: float, *names: str, strictly: bool = False
    ) -> None:
        for name in names:
            value = getattr(self, name)
            if not (
                isinstance(value, kind)
                and (value > minimum if strictly else value >= minimum)
            ):
                type_desc = "a whole number" if kind is Integral else "a number"
                bound_desc = "above" if strictly else "from"
                raise ValueError(
                    f"{name} must be {type_desc} {bound_desc} {minimum}, not {value}"
                )


class Classifier(Model):
    """A supervised model that predicts 1 when the probability is at least 0.5."""

    @abstractmethod
    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1."""

    @abstractmethod
    def importances(self) -> list[float]:
        """Return the feature importances, in feature order."""

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.with_probability(rows).withColumn(
            "prediction", to_indicator(col("probability") >= DEFAULT_THRESHOLD)
        )


@dataclass(frozen=True, kw_only=True)
class Detector(Model):
    """An anomaly detector that flags raw scores above ``cutoff``.

    The probability is the raw score min-max scaled by the training range, ``low`` to ``high``, so a row's score does
    not depend on the other rows being scored.
    """

    cutoff: float = 0.0
    low: float = 0.0
    high: float = 0.0

    @abstractmethod
    def with_raw_score(self, rows: DataFrame) -> DataFrame:
        """Add ``raw_score``; higher is more anomalous."""

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.decide(self.with_raw_score(rows))

    def decide(self, scored: DataFrame) -> DataFrame:
        """Add ``cutoff``, ``probability`` and ``prediction`` to rows that already have a ``raw_score``."""
        raw_score = col("raw_score")
        return scored.withColumns(
            {
                "cutoff": lit(self.cutoff),
                "probability": min_max_scale(raw_score, self.low, self.high),
                "prediction": to_indicator(raw_score > self.cutoff),
            }
        )

    def calibrated(self, training_rows: DataFrame, quantile: float) -> Self:
        """Return a copy with the score range and the ``quantile`` cutoff set from the training rows' raw scores."""
        scored = (
            training_rows
            if "raw_score" in training_rows.columns
            else self.with_raw_score(training_rows)
        )
        with cached(scored.select("raw_score")) as scores:
            low, cutoff, high = column_quantiles(
                scores, ["raw_score"], [0, quantile, 1]
            )["raw_score"]
        return replace(self, cutoff=cutoff, low=low, high=high)
