"""Convert trees between MLlib models, used for training and scoring, and flat arrays, used for pruning and saving."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.vectors import to_list_array, to_matrix
from riskloom.models.base import VECTOR, Model, with_vector
from riskloom.models.trees import LEAF, Tree
from riskloom.runtime import run_concurrently, new_scratch_dir
from riskloom.sources import files

LEAF_SUM = "_leaf_sum"
REGRESSORS = "org.apache.spark.ml.regression"
SAVED_NODE_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""


class _SkipTreeWrappersMixin:
    """Stops PySpark from creating a Python wrapper for each tree, which costs hundreds of JVM calls per tree."""

    trees = ()


class _ForestModel(_SkipTreeWrappersMixin, RandomForestClassificationModel):
    pass


class _BoostedModel(_SkipTreeWrappersMixin, GBTClassificationModel):
    pass


class _AdditiveModel(_SkipTreeWrappersMixin, GBTRegressionModel):
    pass


class ForestLearner(RandomForestClassifier):
    """An MLlib random forest estimator that keeps its fitted trees in the JVM."""

    _create_model = _ForestModel


class BoostingLearner(GBTClassifier):
    """An MLlib gradient boosting estimator that keeps its fitted trees in the JVM."""

    _create_model = _BoostedModel


@dataclass(frozen=True)
class FittedTree:
    """A tree as arrays indexed by MLlib node ID. ``stats`` holds weighted class counts (forest) or moments (boosting)."""

    prediction: np.ndarray
    n_rows: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    stats: np.ndarray

    @classmethod
    def all_of(
        cls,
        spark: SparkSession,
        model: GBTClassificationModel | RandomForestClassificationModel,
    ) -> list[Self]:
        """Extract the model's trees in order. MLlib exposes node data only in its saved format."""
        folder = new_scratch_dir(spark, "trees")
        model.write().session(spark).save(folder)
        nodes_df = (
            spark.read.schema(SAVED_NODE_SCHEMA)
            .parquet(f"{folder}/data")
            .select("treeID", "nodeData.*")
        )
        split_exprs = [
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        ]
        table = (
            nodes_df.selectExpr("*", *split_exprs)
            .toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
        )
        names = (
            "prediction",
            "rawCount",
            "gain",
            "leftChild",
            "rightChild",
            "feature",
            "threshold",
        )
        columns = [
            *(table[name].to_numpy() for name in names),
            to_matrix(table["impurityStats"]),
        ]
        root_indices = np.flatnonzero(table["id"].to_numpy() == 0)
        return [
            cls(*arrays)
            for arrays in zip(
                *(np.split(column, root_indices[1:]) for column in columns)
            )
        ]

    def splits(self, min_split: int) -> np.ndarray:
        """Return a mask of the internal nodes that have at least ``min_split`` rows."""
        return (self.left >= 0) & (self.n_rows >= min_split)

    def kept_nodes(self, min_split: int) -> np.ndarray:
        """Return the node IDs that remain after pruning: the root, then both children of each split node."""
        return np.append(
            0, np.column_stack([self.left, self.right])[self.splits(min_split)]
        )

    def flattened(self, node_values: np.ndarray, min_split: int = 2) -> Tree:
        """Return a flat tree pruned to ``min_split``, with leaf values taken from ``node_values``."""
        is_split = self.splits(min_split)
        node_ids = self.kept_nodes(min_split)
        # MLlib routes values equal to the threshold to the left child.
        value = np.where(is_split, np.nextafter(self.threshold, np.inf), node_values)
        left = np.where(is_split, 2 * np.cumsum(is_split) - 1, 0)
        return Tree(
            *(
                column[node_ids].tolist()
                for column in (np.where(is_split, self.feature, LEAF), value, left)
            )
        )

    def gains(
        self, node_weights: np.ndarray, width: int, min_split: int = 2
    ) -> np.ndarray:
        """Return the total weighted impurity decrease for each feature."""
        is_split = self.splits(min_split)
        return np.bincount(
            self.feature[is_split], (self.gain * node_weights)[is_split], width
        )


class SummedTrees:
    """Mixin that scores a model's ``trees`` in the JVM.

    MLlib traverses the trees, so the query plan size is independent of the number of nodes.
    """

    trees: Sequence[Tree]

    def with_leaf_sum(
        self, df: DataFrame, output_col: str, transform_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``output_col`` by applying ``transform_fn`` to the sum of the tree outputs for each row's ``features``."""
        scored_df = self._regressor.transform(with_vector(df))
        return scored_df.withColumn(output_col, transform_fn(col(LEAF_SUM))).drop(
            VECTOR, LEAF_SUM
        )

    @cached_property
    def _regressor(self) -> GBTRegressionModel:
        """An MLlib model that sums the tree outputs. MLlib accepts node data only in its saved format."""
        spark = SparkSession.active()
        n_trees = len(self.trees)
        folder = new_scratch_dir(spark, "trees")
        n_features = 1 + max(0, *(max(features) for features, _, _ in self.trees))
        column_params = {"featuresCol": VECTOR, "predictionCol": LEAF_SUM}
        model_meta = _metadata(
            spark,
            "GBTRegressionModel",
            column_params,
            numFeatures=n_features,
            numTrees=n_trees,
        )
        tree_meta = _metadata(spark, "DecisionTreeRegressionModel", {})
        weights = pa.table(
            {
                "_1": np.arange(n_trees, dtype=np.int32),
                "_2": [tree_meta] * n_trees,
                "_3": np.ones(n_trees),
            }
        )
        files.write_bytes(spark, f"{folder}/metadata", model_meta.encode())
        for name, table in {
            "treesMetadata": weights,
            "data": _build_node_table(self.trees),
        }.items():
            pq.write_table(table, buffer := pa.BufferOutputStream())
            files.write_bytes(spark, f"{folder}/{name}", buffer.getvalue().to_pybytes())
        reader = (
            getattr(spark._jvm, f"{REGRESSORS}.GBTRegressionModel")
            .read()
            .session(spark._jsparkSession)
        )
        return _AdditiveModel(reader.load(folder))


def load_trees_into_jvm(spark: SparkSession, models: Iterable[Model]) -> None:
    """Preload the models' trees into the JVM concurrently, instead of sequentially on first use."""
    run_concurrently(
        spark,
        [
            lambda m=model: m._regressor
            for model in models
            if isinstance(model, SummedTrees)
        ],
    )


def _metadata(
    spark: SparkSession, class_name: str, params: dict[str, str], **sizes: int
) -> str:
    header = {
        "class": f"{REGRESSORS}.{class_name}",
        "uid": class_name,
        "sparkVersion": spark.version,
    }
    settings = {
        "timestamp": 0,
        "paramMap": params,
        "defaultParamMap": {"impurity": "variance"},
    }
    return json.dumps(header | settings | sizes)


def _build_node_table(trees: Sequence[Tree]) -> pa.Table:
    def build_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    node_counts = [len(features) for features, _, _ in trees]
    feature, value, left = (
        np.concatenate(arrays).astype(dtype)
        for arrays, dtype in zip(zip(*trees), ("i4", "f8", "i4"))
    )
    is_leaf = feature == LEAF
    zeros = np.zeros(len(feature))
    # MLlib routes values equal to the threshold to the left child.
    thresholds = to_list_array(np.nextafter(value, -np.inf)[~is_leaf], ~is_leaf)
    nodes = build_struct(
        id=np.concatenate(
            [np.arange(n_nodes, dtype=np.int32) for n_nodes in node_counts]
        ),
        prediction=value,
        impurity=zeros,
        impurityStats=to_list_array(np.tile(zeros, 3), np.full(len(zeros), 3)),
        rawCount=zeros.astype(np.int64),
        gain=zeros,
        leftChild=np.where(is_leaf, -1, left),
        rightChild=np.where(is_leaf, -1, left + 1),
        split=build_struct(
            featureIndex=feature,
            leftCategoriesOrThreshold=thresholds,
            numCategories=np.full_like(left, -1),
        ),
    )
    return pa.table(
        {
            "treeID": np.repeat(np.arange(len(trees), dtype=np.int32), node_counts),
            "nodeData": nodes,
        }
    )
