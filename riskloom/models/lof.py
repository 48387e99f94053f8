"""Local outlier factor (Breunig et al. 2000): the mean local density of a row's neighbours divided by its own."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.models.base import FEATURES, Detector, Examples, Spec
from riskloom.operators.neighbours import NeighbourIndex
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources import files

# Larger than a near-exact search normally needs, because an outlier's neighbours all lie in one direction.
DEFAULT_REACH = 0.45
DENSITY = "1 / (avg(greatest(distance, k_distance)) + 1e-10) AS density"
NEIGHBOUR_DENSITY = "avg(density) AS around"


def _points(df: DataFrame) -> DataFrame:
    return df.select(col("row_key").alias("id"), col(FEATURES).alias("vector"))


def _with_outlier_factor(df: DataFrame, density_df: DataFrame) -> DataFrame:
    return df.join(
        density_df.selectExpr("id AS row_key", "around / density AS raw_score"),
        "row_key",
    )


@dataclass(frozen=True)
class LocalOutlierFactor(Detector):
    """A fitted LOF model, saved with the ``index`` of normal rows and their ``id``, ``k_distance`` and ``density``.

    Rows to score need a unique ``row_key``. They are treated as unseen data, so self-matches are not excluded.
    """

    index: NeighbourIndex
    known: DataFrame
    reach: float

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        knn_result = self.index.search_by_cell(
            _points(df), self.reach, exclude_self=False
        )
        edges_df = self.index.join_neighbours(knn_result, self.known)
        return _with_outlier_factor(
            df, edges_df.groupBy("id").agg(expr(NEIGHBOUR_DENSITY), expr(DENSITY))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        writes = partial(self.index.save, f"{folder}/index"), partial(
            self.known.write.parquet, f"{folder}/known"
        )
        run_concurrently(spark, writes)
        params = {
            name: value
            for name, value in vars(self).items()
            if name not in ("index", "known")
        }
        files.write_json(spark, f"{folder}/model.json", params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        tables = NeighbourIndex.load(spark, f"{folder}/index"), spark.read.parquet(
            f"{folder}/known"
        )
        return cls(*tables, **files.read_json(spark, f"{folder}/model.json"))


@dataclass(frozen=True)
class LocalOutlierSpec(Spec):
    """Scores a row against its nearest normal neighbours. A ``reach`` of 1 makes the neighbour search exact."""

    neighbours: int = 20
    quantile: float = 0.999
    reach: float = DEFAULT_REACH

    def fit(self, examples: Examples) -> LocalOutlierFactor:
        """Fit the model by computing the local reachability density of each normal row."""
        return self.fit_transform(examples)[0]

    def fit_transform(self, examples: Examples) -> tuple[LocalOutlierFactor, DataFrame]:
        """Fit the model and score the training examples in a single neighbour search, excluding self-matches."""
        if examples.negatives <= self.neighbours:
            raise ValueError(
                f"the local outlier factor needs over {self.neighbours} normal rows"
            )
        normal_df = _points(examples.normal().rows)
        index = NeighbourIndex.build(normal_df, self.neighbours)
        knn_result = index.search_by_cell(
            _points(examples.rows), self.reach, has_points=True
        )
        k_distance_df = knn_result.pairs.groupBy("id").agg(
            F.max("distance").alias("k_distance")
        )
        edges_df = index.join_neighbours(knn_result, k_distance_df)
        density_df = materialize(
            edges_df.groupBy("id").agg(
                F.max("distance").alias("k_distance"), expr(DENSITY)
            )
        )
        reference_df = materialize(density_df.join(normal_df, "id", "left_semi"))
        neighbours_df = index.join_neighbours(
            knn_result, reference_df.select("id", "density")
        )
        neighbour_density_df = neighbours_df.groupBy("id").agg(expr(NEIGHBOUR_DENSITY))
        scored_df = materialize(
            _with_outlier_factor(
                examples.rows.drop(FEATURES),
                density_df.join(neighbour_density_df, "id"),
            )
        )
        model = LocalOutlierFactor(index, reference_df, self.reach)
        model = model.calibrated(scored_df.filter("label = 0"), self.quantile)
        return model, model.decide(scored_df)
