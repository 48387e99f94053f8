"""Queries that run the card modelling jobs, each writing to its own scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import card_detection, card_training
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import table_path

CUSTOM_PARAM_GRIDS = {
    "random_forest": {"trees": [50, 100], "depth": [5, 10], "min_split": [2, 5]},
    "boosted_trees": {"rounds": [25, 50], "depth": [3, 5], "rate": [0.1, 0.2]},
}


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "card_txn"), new_scratch_dir(spark, "card-models")


def card_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four fraud models on the same split and rank them on the holdout set."""
    return card_training.train_card_models(spark, *_get_job_paths(spark, data_dir))


def card_rebalanced_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three classifiers with fraud oversampling, add a classifier-detector hybrid and rank all by F1."""
    return card_training.train_rebalanced(spark, *_get_job_paths(spark, data_dir))


def card_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five fraud models, including a tuned autoencoder, on an extended feature set."""
    return card_training.study_card_models(spark, *_get_job_paths(spark, data_dir))


def card_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced, regularised logistic regression fraud model and return its coefficients."""
    return card_training.fit_logistic(spark, *_get_job_paths(spark, data_dir))


def card_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid transaction's fraud probability with a class-balanced random forest."""
    return card_training.train_and_score(
        spark, *_get_job_paths(spark, data_dir), "random_forest"
    )


def card_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the random forest fraud model."""
    return card_training.explain_card_model(spark, *_get_job_paths(spark, data_dir))


def card_boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid transaction's fraud probability with gradient-boosted trees."""
    return card_training.train_and_score(
        spark, *_get_job_paths(spark, data_dir), "boosted_trees"
    )


def card_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid transaction's anomaly score with an isolation forest fitted on normal transactions."""
    return card_training.train_and_score(
        spark, *_get_job_paths(spark, data_dir), "isolation_forest"
    )


def card_kmeans_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid transaction's k-means cluster and its distance to the centroid."""
    scores_df = card_training.train_and_score(
        spark, *_get_job_paths(spark, data_dir), "kmeans"
    )
    return scores_df.withColumnRenamed("raw_score", "distance")


def card_lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid transaction's local outlier factor relative to normal transactions."""
    return card_training.score_local_outliers(spark, *_get_job_paths(spark, data_dir))


def card_unlabelled_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each eligible transaction with unsupervised isolation forest and k-means models."""
    return card_detection.detect_unlabelled(spark, *_get_job_paths(spark, data_dir))


def card_detector_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three anomaly detectors on normal transactions and rank them on the same holdout set."""
    return card_detection.study_detectors(spark, *_get_job_paths(spark, data_dir))


def card_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each classifier on the same five folds and return the metrics."""
    return card_training.cross_validate_cards(spark, *_get_job_paths(spark, data_dir))


def card_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation score of each candidate in the random forest and boosting parameter grids."""
    results_df = card_training.search_card_grids(
        spark, *_get_job_paths(spark, data_dir)
    )
    return results_df.select(
        "model_name", "params", "n_train", "fold_scores", "cv_score", "is_best"
    )


def card_own_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the smaller :data:`CUSTOM_PARAM_GRIDS` and return each candidate's status and cross-validation score."""
    return card_training.search_card_grids(
        spark, *_get_job_paths(spark, data_dir), grids=CUSTOM_PARAM_GRIDS
    ).drop("seconds")


def card_pruned_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search :data:`CUSTOM_PARAM_GRIDS`, pruning candidates after a preliminary round.

    Return the rank of each pruned candidate and the cross-validation score of each remaining one.
    """
    results_df = card_training.search_card_grids(
        spark, *_get_job_paths(spark, data_dir), grids=CUSTOM_PARAM_GRIDS, prune_by=4
    )
    return results_df.drop("seconds")


def card_autoencoder_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twenty autoencoder tuning trials, scored by reconstruction error on normal transactions."""
    return card_training.search_card_autoencoder(
        spark, *_get_job_paths(spark, data_dir)
    )
