"""A labelled dataset that is split and scaled once, so every model is trained and evaluated on the same rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.models.base import (
    FEATURES,
    VECTOR,
    Detector,
    Examples,
    Model,
    Spec,
    with_features,
)
from riskloom.models.pipeline import Scorer, ScoringPipeline, score_with_each
from riskloom.operators import evaluation
from riskloom.operators.sampling import SEED, TEST_SHARE, stratified_split
from riskloom.operators.scaling import Scaler
from riskloom.operators.shares import CategoryDictionary
from riskloom.runtime import materialize


@dataclass(frozen=True)
class Dataset:
    """A train/test split. ``rows`` holds the unscaled columns plus ``row_key``, ``label`` and ``data_split``."""

    rows: DataFrame
    feature_names: list[str]
    scaler: Scaler
    train: Examples
    formulas: Mapping[str, str]

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        features: Mapping[str, str],
        test_fraction: float = TEST_SHARE,
        scaling: str = "robust",
        seed: int = SEED,
        formulas: Mapping[str, str] | None = None,
        normal_only: bool = False,
        categories: Sequence[str] = (),
    ) -> Self:
        """Create a stratified split and fit a scaler on the training set, using only label 0 if ``normal_only``.

        ``features`` maps feature names to columns. ``formulas`` defines the derived columns that a saved model must
        compute itself. ``categories`` lists additional features, read from each row's map of category shares.
        """
        split_df = stratified_split(
            materialize(df), key, label, test_fraction, seed=seed
        )
        split_df = split_df.withColumns({"row_key": col(key), "label": col(label)})
        train_df = split_df.filter(
            "data_split = 'train' AND label = 0"
            if normal_only
            else "data_split = 'train'"
        )
        scaler = Scaler.fit(train_df, list(features.values()), scaling)
        if categories:
            scaler = replace(
                scaler, categories=CategoryDictionary.fit(train_df, categories)
            )
        scaled_df = with_features(train_df, scaler)
        feature_cols = [
            name for name in (FEATURES, VECTOR) if name in scaled_df.columns
        ]
        examples = Examples.of(
            scaled_df.select("row_key", "label", *feature_cols), seed
        )
        return cls(split_df, [*features, *categories], scaler, examples, formulas or {})

    def pipeline(self, spec: Spec, model: Model | None = None) -> ScoringPipeline:
        """Build a scoring pipeline from the scaler and ``model``, fitting ``spec`` if no model is given."""
        model = model or spec.fit(self.train)
        threshold = (
            model.cutoff
            if isinstance(model, Detector)
            else evaluation.DEFAULT_THRESHOLD
        )
        metadata = {
            "features": self.feature_names,
            "params": spec.settings(),
            "cutoff": threshold,
        }
        return ScoringPipeline(self.scaler, model, metadata, self.formulas)

    def test_scores(
        self, pipelines: Mapping[str, Scorer], score_col: str = "probability"
    ) -> DataFrame:
        """Score the test set with each pipeline, returning the schema that the evaluation operators expect."""
        test_df = self.rows.filter("data_split = 'test'")
        passthrough_cols = [
            name for name in ("row_key", "label", "amount") if name in test_df.columns
        ]
        scores_df = score_with_each(
            test_df,
            pipelines,
            *passthrough_cols,
            outputs=[f"{score_col} AS score", "prediction"],
        )
        return materialize(
            scores_df.withColumnsRenamed({"row_key": "case_id", "label": "true_label"})
        )

    def comparison(
        self, scores_df: DataFrame, rank_by: str = "average_precision"
    ) -> DataFrame:
        """Summarise :meth:`test_scores` as one ranked row per model, with split sizes, confusion counts and metrics."""
        return materialize(
            evaluation.model_metrics(scores_df).select(
                evaluation.MODEL,
                lit(self.train.size).cast("bigint").alias("n_train"),
                col("n_cases").alias("n_test"),
                *evaluation.CONFUSION_CELLS,
                *evaluation.METRICS,
                evaluation.model_rank(rank_by).alias("model_rank"),
            )
        )
