"""Logistic regression, random forests and gradient-boosted trees, trained with MLlib and weighted for class imbalance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from numbers import Integral, Real
from typing import Self

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, get, lit

from riskloom.models.base import VECTOR, Classifier, Examples, Spec, with_vector
from riskloom.models.mllib_trees import (
    BoostingLearner,
    ForestLearner,
    FittedTree,
    SummedTrees,
)
from riskloom.models.trees import Tree
from riskloom.runtime import cache_bytes, named_jobs

MLLIB_COLUMNS = {
    "featuresCol": VECTOR,
    "weightCol": "_weight",
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "",
    "predictionCol": "",
}
# Without this metadata, a forest trained only on label 0 would output no probability for label 1.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
FOREST_WEIGHTS = ("balanced", "balanced_per_tree", "none")
TREES_PER_PASS = 10
# For each active node and feature, a task aggregates three statistics in each of MLlib's 32 bins.
BYTES_PER_HISTOGRAM = 3 * 32 * 8
# The minimum is roughly one core's CPU cache. Above the maximum, batching does not justify the extra passes.
MIN_MB_PER_BATCH = 2
MAX_MB_PER_BATCH = 16
MIN_NODES_PER_BATCH = 8
# A pass needs about this many histogram updates to amortise the job startup overhead.
MIN_UPDATES_PER_PASS = 50_000_000
LEAST_ROWS_FOR_BATCHES = 200_000
MIN_ROWS_FOR_NODE_CACHE = 200_000
MIN_DEPTH_FOR_NODE_CACHE = 8
# Per row and tree, MLlib caches the bootstrap count and the node ID from each of the last three passes.
NODE_CACHE_BYTES_PER_TREE = 4 * 4
BYTES_PER_BINNED_FEATURE = 4
BYTES_PER_CACHED_ROW = 160
# Exceeds the maximum tree depth, so the node ID cache is checkpointed only when levels take several passes each.
PASSES_PER_CHECKPOINT = 32
# The curvature of MLlib's log loss is at most 2, so a learning rate up to this value cannot overshoot.
MAX_STABLE_LEARNING_RATE = 0.5


def balanced_weights(negatives: int, positives: int) -> tuple[float, float]:
    """Return weights for labels 0 and 1 that give both classes the same total weight."""
    return tuple(
        (negatives + positives) / (2 * max(count, 1))
        for count in (negatives, positives)
    )


def train(
    estimator: Estimator, examples: Examples, class_weights: Sequence[float]
) -> Transformer:
    """Fit an MLlib classifier, adding sample weights as a projection over the training data that all models share."""
    is_forest = isinstance(estimator, ForestLearner)
    train_df = examples.laid_out().select(
        col("label")
        .cast("double")
        .alias("label", metadata=BINARY_LABEL if is_forest else None),
        (
            get(lit([float(weight) for weight in class_weights]), "label")
            * col("weight")
        ).alias("_weight"),
        VECTOR,
    )
    for name, column in MLLIB_COLUMNS.items():
        estimator.set(estimator.getParam(name), column)
    with named_jobs(examples.spark, type(estimator).__name__):
        return estimator.fit(train_df)


def _to_proportions(values: np.ndarray) -> np.ndarray:
    """Normalise values to sum to 1 along the last axis. All-zero slices stay zero."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals == 0, 1, totals)


@dataclass(frozen=True)
class MllibClassifier(Classifier):
    """A fitted MLlib classifier, scored in the JVM and saved in MLlib's native format."""

    fitted: Transformer

    def with_probability(self, rows: DataFrame) -> DataFrame:
        scored_df = self.fitted.transform(with_vector(rows))
        probability = vector_to_array(col("_probabilities"))[1]
        return scored_df.withColumn("probability", probability).drop(
            VECTOR, "_probabilities"
        )

    def importances(self) -> list[float]:
        if isinstance(self.fitted, LogisticRegressionModel):
            return np.abs(self.fitted.coefficients.toArray()).tolist()
        return self.fitted.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        PipelineModel([self.fitted]).write().session(spark).save(f"{folder}/mllib")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            PipelineModel.read().session(spark).load(f"{folder}/mllib").stages[0]
        )


@dataclass(frozen=True)
class Forest(SummedTrees, Classifier):
    """A forest whose mean tree output is the probability of label 1. ``gains`` are normalised feature importances."""

    trees: Sequence[Tree]
    gains: Sequence[float]

    def with_probability(self, rows: DataFrame) -> DataFrame:
        return self.with_leaf_sum(
            rows, "probability", lambda total: total / len(self.trees)
        )

    def importances(self) -> list[float]:
        return list(self.gains)


@dataclass(frozen=True)
class BoostedTrees(SummedTrees, Classifier):
    """Boosted trees whose outputs sum to the log-odds of label 1. Imported models have no ``gains``."""

    trees: Sequence[Tree]
    gains: Sequence[float] = ()

    def with_probability(self, rows: DataFrame) -> DataFrame:
        return self.with_leaf_sum(
            rows, "probability", lambda log_odds: 1 / (1 + exp(-log_odds))
        )

    def importances(self) -> list[float]:
        return list(self.gains)


@dataclass(frozen=True)
class LogisticSpec(Spec):
    """Logistic regression minimising half the squared L2 norm plus ``loss_weight`` times the class-balanced log loss."""

    loss_weight: float = 1.0
    max_iterations: int = 1000

    @property
    def passes(self) -> int:
        return self.max_iterations

    def check(self) -> None:
        self._require(Real, 0, "loss_weight", strictly=True)
        self._require(Integral, 0, "max_iterations")

    def fit(self, examples: Examples) -> MllibClassifier:
        """Train with MLlib. Its loss is a mean rather than a sum, so ``regParam`` is divided by the row count."""
        estimator = LogisticRegression(
            regParam=1 / (self.loss_weight * examples.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-12,
        )
        return MllibClassifier(
            train(
                estimator,
                examples,
                balanced_weights(examples.negatives, examples.positives),
            )
        )


@dataclass(frozen=True)
class ForestSpec(Spec):
    """Random forest hyperparameters. ``features`` is the feature subset strategy: sqrt, log2 or all.

    ``weights`` is balanced, balanced_per_tree or none. With balanced_per_tree, splits use the balanced class weights,
    and each tree's leaves are then reweighted by the class distribution of its bootstrap sample. ``min_split`` and
    ``min_leaf`` count a row once for each time it appears in that sample.
    """

    trees: int = 100
    depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    features: str = "sqrt"
    weights: str = "balanced"

    @property
    def passes(self) -> int:
        """Estimated cost in passes. All trees share one pass per level, whose cost grows with the number of trees."""
        return self.depth * (1 + self.trees // TREES_PER_PASS)

    def check(self) -> None:
        self._require(Integral, 1, "trees", "min_split", "min_leaf")
        self._require(Integral, 0, "depth")
        if self.weights not in FOREST_WEIGHTS:
            raise ValueError(
                f"unknown weights {self.weights!r}; choose from {list(FOREST_WEIGHTS)}"
            )

    def shortened(self, factor: int) -> Self:
        """Return a copy with the tree count divided by ``factor``, without reducing it below ``TREES_PER_PASS``."""
        return replace(
            self,
            trees=max(math.ceil(self.trees / factor), min(self.trees, TREES_PER_PASS)),
        )

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.trees

    @property
    def growth(self) -> Self:
        """The hyperparameters that affect how each tree is fitted. Specs that match on these can share trees."""
        return replace(self, trees=0, min_split=2)

    def class_weights(self, negatives: int, positives: int) -> tuple[float, float]:
        """Return the class weights for labels 0 and 1."""
        return (
            (1.0, 1.0)
            if self.weights == "none"
            else balanced_weights(negatives, positives)
        )

    def estimator(self, seed: int) -> ForestLearner:
        """Build the MLlib estimator."""
        return ForestLearner(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.features,
            seed=seed,
        )

    def batch_megabytes(self, examples: Examples) -> int:
        """Return the smallest histogram memory budget per batch, in MB, that amortises the overhead of a pass."""
        rows_per_node = examples.size * max(self.depth, 1) / 2**self.depth
        n_histograms = max(
            MIN_UPDATES_PER_PASS / rows_per_node, MIN_NODES_PER_BATCH * examples.width
        )
        return max(
            MIN_MB_PER_BATCH, math.ceil(n_histograms * BYTES_PER_HISTOGRAM / 1024**2)
        )

    def grows_in_batches(self, examples: Examples) -> bool:
        """Return whether to train trees in small batches so that their histograms stay in the CPU cache.

        The extra passes pay off only when nodes have many rows. Forests that subsample features at each split are
        never batched, because the node order determines which features are sampled.
        """
        is_large = examples.size >= LEAST_ROWS_FOR_BATCHES
        return (
            self.features == "all"
            and is_large
            and self.batch_megabytes(examples) <= MAX_MB_PER_BATCH
        )

    def tracks_nodes(self, examples: Examples) -> bool:
        """Return whether to cache each row's node ID per tree instead of traversing from the root on every pass.

        Caching does not change the fitted trees. It helps deep trees that consider few features per split, where
        traversal is a significant cost. It is disabled if the cache would exceed executor memory and spill to disk.
        """
        if (
            self.features == "all"
            or self.depth < MIN_DEPTH_FOR_NODE_CACHE
            or examples.size < MIN_ROWS_FOR_NODE_CACHE
        ):
            return False
        row_bytes = (
            BYTES_PER_CACHED_ROW
            + BYTES_PER_BINNED_FEATURE * examples.width
            + NODE_CACHE_BYTES_PER_TREE * self.trees
        )
        return examples.size * row_bytes <= cache_bytes(examples.spark)

    def assemble(self, fitted_trees: Sequence[FittedTree], width: int) -> Forest:
        """Build a forest from the first ``trees`` fitted trees, pruning to ``min_split`` as MLlib has no such param."""
        trees, gains = [], np.zeros(width)
        for tree in fitted_trees[: self.trees]:
            class_totals = (
                np.where(tree.stats[0] > 0, tree.stats[0], 1)
                if self.weights == "balanced_per_tree"
                else 1
            )
            trees.append(
                tree.flattened(
                    _to_proportions(tree.stats.clip(min=0) / class_totals)[:, 1],
                    self.min_split,
                )
            )
            gains += _to_proportions(
                tree.gains(tree.stats.sum(axis=1), width, self.min_split)
            )
        return Forest(trees, _to_proportions(gains).tolist())

    def fit(self, examples: Examples) -> Forest:
        """Train with MLlib."""
        return self.assemble(fit_trees(self, examples), examples.width)


@dataclass(frozen=True)
class BoostingSpec(Spec):
    """Gradient-boosted trees with log loss. ``positive_weight`` defaults to the ratio of negatives to positives."""

    rounds: int = 100
    depth: int = 5
    rate: float = 0.1
    row_sample: float = 1.0
    column_sample: float = 1.0
    positive_weight: float | None = None
    min_leaf: int = 20

    @property
    def passes(self) -> int:
        """The number of passes over the data: one per level of each tree."""
        return self.rounds * self.depth

    def check(self) -> None:
        self._require(Integral, 1, "rounds", "min_leaf")
        self._require(Integral, 0, "depth")
        self._require(Real, 0, "rate", "row_sample", "column_sample", strictly=True)
        if self.positive_weight is not None:
            self._require(Real, 0, "positive_weight")

    def shortened(self, factor: int) -> Self:
        """Return a copy with fewer rounds and a higher learning rate, so a short run does not penalise low rates."""
        rate = max(self.rate, min(self.rate * factor, MAX_STABLE_LEARNING_RATE))
        return replace(self, rounds=math.ceil(self.rounds / factor), rate=rate)

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.rounds

    @property
    def growth(self) -> Self:
        """The hyperparameters that affect how each tree is fitted. Specs that match on these can share trees."""
        return replace(self, rounds=0)

    def class_weights(self, negatives: int, positives: int) -> tuple[float, float]:
        """Return the class weights for labels 0 and 1."""
        return 1.0, self.positive_weight or max(negatives, 1) / max(positives, 1)

    def estimator(self, seed: int) -> BoostingLearner:
        """Build the MLlib estimator, which resamples the features at every split."""
        return BoostingLearner(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=str(float(self.column_sample)),
            minInstancesPerNode=self.min_leaf,
            seed=seed,
        )

    def assemble(self, fitted_trees: Sequence[FittedTree], width: int) -> BoostedTrees:
        """Build a model from the first ``rounds`` fitted trees.

        MLlib does not apply the learning rate to the first tree, and its margin is half the log-odds.
        """
        selected = fitted_trees[: self.rounds]
        trees = [
            tree.flattened(2 * (self.rate if i else 1) * tree.prediction)
            for i, tree in enumerate(selected)
        ]
        return BoostedTrees(
            trees,
            _to_proportions(
                sum(tree.gains(tree.stats[:, 0], width) for tree in selected)
            ).tolist(),
        )

    def fit(self, examples: Examples) -> BoostedTrees:
        """Train with MLlib."""
        return self.assemble(fit_trees(self, examples), examples.width)


TreeSpec = ForestSpec | BoostingSpec


def fit_trees(spec: TreeSpec, examples: Examples) -> list[FittedTree]:
    """Train the ensemble described by ``spec`` with MLlib and return its trees."""
    spec.check()
    estimator = spec.estimator(examples.seed)
    weights = spec.class_weights(examples.negatives, examples.positives)
    if isinstance(spec, ForestSpec) and spec.grows_in_batches(examples):
        estimator.set(estimator.maxMemoryInMB, spec.batch_megabytes(examples))
    if isinstance(spec, ForestSpec) and spec.tracks_nodes(examples):
        estimator.setCacheNodeIds(True).setCheckpointInterval(PASSES_PER_CHECKPOINT)
    return FittedTree.all_of(examples.spark, train(estimator, examples, weights))
