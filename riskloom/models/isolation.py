"""Isolation forest (Liu et al. 2008): anomalies take fewer random splits to isolate than normal rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from riskloom.functions.vectors import to_matrix
from riskloom.models.base import FEATURES, Detector, Examples, Spec
from riskloom.models.mllib_trees import SummedTrees
from riskloom.models.trees import LEAF, TREE_SCHEMA, Tree
from riskloom.operators.detector_scores import CUTOFF_QUANTILES
from riskloom.operators.sampling import uniform
from riskloom.runtime import ship_package_for, parallelism

# The sampling pool holds this many times the rows needed by all trees combined, which limits overlap between trees.
POOL_FACTOR = 10


def expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one row out of ``n_rows``."""
    if n_rows <= 2:
        return float(max(n_rows - 1, 0))
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True)
class IsolationForest(SummedTrees, Detector):
    """A fitted forest whose leaves hold path lengths. The raw score is ``2 ** (-mean_length / expected_length)``."""

    trees: Sequence[Tree]
    expected_length: float

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        expected_sum = len(self.trees) * self.expected_length
        return self.with_leaf_sum(
            df, "raw_score", lambda total: F.pow(2.0, -total / expected_sum)
        )


@dataclass(frozen=True)
class IsolationSpec(Spec):
    """Fits each tree on its own sample of ``sample_size`` normal rows. The algorithm uses small samples by design."""

    trees: int = 100
    sample_size: int = 256
    quantile: float = CUTOFF_QUANTILES["isolation_forest"]

    def fit(self, examples: Examples) -> IsolationForest:
        """Draw all samples in one scan, fit the trees in parallel, and calibrate on all normal rows."""
        normal_examples = examples.normal()
        seed = examples.seed
        tree_rows = (
            self._candidates(normal_examples)
            .repartition(min(self.trees, parallelism(examples.spark)), "tree_no")
            .groupBy("tree_no")
            .applyInArrow(
                ship_package_for(lambda table: self._grow(table, seed)),
                f"tree_no bigint, {TREE_SCHEMA}",
            )
            .collect()
        )
        trees = [Tree(row.feature, row.value, row.left) for row in sorted(tree_rows)]
        forest = IsolationForest(
            trees,
            expected_path_length(min(self.sample_size, normal_examples.size)) or 1.0,
        )
        return forest.calibrated(normal_examples.rows, self.quantile)

    def _candidates(self, examples: Examples) -> DataFrame:
        """Sample candidate rows for each ``tree_no`` from a bounded pool, with a random sort key in ``draw``."""
        # Each tree uses the rows with the lowest draws. Oversampling by ten standard deviations makes it safe to
        # filter out the rest before the shuffle.
        n_candidates = self.sample_size + 10 * math.sqrt(self.sample_size) + 50
        pool_size = min(examples.size, POOL_FACTOR * self.trees * n_candidates)
        return (
            examples.rows.filter(
                uniform("isolation pool", examples.seed, "row_key")
                < pool_size / examples.size
            )
            .withColumn("tree_no", explode(sequence(lit(0), lit(self.trees - 1))))
            .select(
                "tree_no",
                uniform("isolation", examples.seed, "row_key", "tree_no").alias("draw"),
                FEATURES,
            )
            .filter(col("draw") < n_candidates / pool_size)
        )

    def _grow(self, candidates: pa.Table, seed: int) -> pa.Table:
        tree_no = candidates["tree_no"][0].as_py()
        rng = np.random.default_rng([seed, tree_no])
        sample = to_matrix(
            candidates.sort_by("draw").slice(0, self.sample_size)[FEATURES]
        )
        max_depth = math.ceil(math.log2(max(len(sample), 2)))
        queue, nodes = [(sample, 0)], []
        while len(nodes) < len(queue):
            points, depth = queue[len(nodes)]
            splittable = (
                np.flatnonzero(np.ptp(points, axis=0))
                if len(points) > 1 and depth < max_depth
                else []
            )
            if len(splittable):
                feature = int(rng.choice(splittable))
                threshold = rng.uniform(
                    points[:, feature].min(), points[:, feature].max()
                )
                left_mask = points[:, feature] < threshold
                nodes.append((feature, threshold, len(queue)))
                queue += [
                    (points[left_mask], depth + 1),
                    (points[~left_mask], depth + 1),
                ]
            else:
                nodes.append((LEAF, depth + expected_path_length(len(points)), 0))
        return pa.Table.from_pylist(
            [{"tree_no": tree_no, **Tree(*zip(*nodes))._asdict()}]
        )
