"""Scoring pipeline that bundles a scaler and a model so they are saved, loaded and applied together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import Formatter
from typing import Protocol, Self, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from riskloom.functions.numeric import quoted
from riskloom.models.autoencoder import Autoencoder
from riskloom.models.base import FEATURES, VECTOR, Model, with_features
from riskloom.models.classifiers import BoostedTrees, Forest, MllibClassifier
from riskloom.models.external import StageModel
from riskloom.models.isolation import IsolationForest
from riskloom.models.kmeans import KMeansDetector
from riskloom.models.lof import LocalOutlierFactor
from riskloom.models.mllib_trees import load_trees_into_jvm
from riskloom.operators.scaling import Scaler
from riskloom.sources import files
from riskloom.sources.schemas import require_columns

PIPELINE_MANIFEST = "pipeline.json"
CLASSIFIERS = (MllibClassifier, Forest, BoostedTrees)
DETECTORS = (IsolationForest, KMeansDetector, LocalOutlierFactor, Autoencoder)
MODEL_KINDS = {kind.__name__: kind for kind in (*CLASSIFIERS, *DETECTORS, StageModel)}


@runtime_checkable
class Scorer(Protocol):
    """Interface that scoring jobs require of a pipeline, an ensemble or a custom model."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add at least ``probability`` and a 0/1 ``prediction`` to a DataFrame of unscaled inputs."""


@dataclass(frozen=True)
class ScoringPipeline:
    """Scales the scaler's columns, in order, and passes them to the model. ``details`` holds training metadata.

    ``formulas`` defines model-specific derived features, with fitted values inlined and source columns named in
    braces. They are saved with the pipeline, so it can score the same input rows as any other model.
    """

    scaler: Scaler
    model: Model
    details: Mapping[str, object] = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns. Raise an error if an input column is missing."""
        refs = [
            name
            for formula in self.formulas.values()
            for _, name, _, _ in Formatter().parse(formula)
            if name
        ]
        require_columns(
            df,
            [
                name
                for name in dict.fromkeys(self.scaler.inputs + refs)
                if name not in self.formulas
            ],
        )
        exprs = {
            name: formula.format_map({c: quoted(c) for c in refs})
            for name, formula in self.formulas.items()
        }
        return self.model.transform(with_features(df, self.scaler, exprs)).drop(
            FEATURES, VECTOR
        )

    def save(self, spark: SparkSession, folder: str) -> Self:
        """Save the pipeline to a new ``folder`` and return the reloaded copy."""
        self.scaler.save(spark, folder)
        self.model.save(spark, folder)
        manifest = {
            "kind": type(self.model).__name__,
            "details": self.details,
            "formulas": self.formulas,
        }
        files.write_json(spark, f"{folder}/{PIPELINE_MANIFEST}", manifest)
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved pipeline. Raise ``FileNotFoundError`` if a file is missing, ``ValueError`` if one is corrupt."""
        try:
            manifest = files.read_json(spark, f"{folder}/{PIPELINE_MANIFEST}")
            model = MODEL_KINDS[manifest["kind"]].load(spark, folder)
            return cls(
                Scaler.load(spark, folder),
                model,
                manifest["details"],
                manifest.get("formulas", {}),
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError(f"damaged model in {folder}: {error!r}") from error


def score_with_each(
    df: DataFrame,
    pipelines: Mapping[str, Scorer],
    *keep_cols: str,
    outputs: Sequence[str] = ("probability AS score", "prediction"),
) -> DataFrame:
    """Return ``keep_cols``, ``model_name`` and ``outputs`` for each input row and pipeline, in a single scan."""
    load_trees_into_jvm(
        df.sparkSession,
        [p.model for p in pipelines.values() if isinstance(p, ScoringPipeline)],
    )
    result_cols = [f"_verdict_{i}" for i in range(len(pipelines))]
    for column, (name, pipeline) in zip(result_cols, pipelines.items()):
        result = struct(lit(name).alias("model_name"), *map(expr, outputs))
        df = pipeline.score(df).select(*map(quoted, df.columns), result.alias(column))
    return df.select(*keep_cols, inline(array(*result_cols)))
