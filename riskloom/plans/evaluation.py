"""Queries that evaluate and ensemble models using their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.numeric import is_finite
from riskloom.jobs.model_evaluation import evaluate_models
from riskloom.operators import detector_scores, ensembles, evaluation
from riskloom.runtime import materialize, new_scratch_dir
from riskloom.sources.runs import new_run
from riskloom.sources.tables import read_table, table_path

ENSEMBLE_WEIGHTS = {
    "boosted_trees_tuned": 2,
    "random_forest_tuned": 1,
    "autoencoder_tuned": 1,
}
MEMBER_SCORE_NAMES = {
    "boosted_trees_tuned": "boosted_score",
    "random_forest_tuned": "forest_score",
    "autoencoder_tuned": "autoencoder_score",
}


def _read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all evaluation tables and return each model's rank, optimal threshold and costs."""
    return evaluate_models(
        spark,
        table_path(data_dir, "model_scores"),
        new_scratch_dir(spark, "evaluation"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on classification and ranking metrics, and also write the result as CSV."""
    comparison_df = materialize(
        evaluation.model_comparison(_read_model_scores(spark, data_dir))
    )
    with new_run(spark, new_scratch_dir(spark, "comparison")) as run:
        run.write_report("model_comparison", comparison_df, "model_rank")
    return comparison_df


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model for each of accuracy, precision, recall, F1, ROC-AUC and average precision."""
    return evaluation.best_models(
        evaluation.model_metrics(_read_model_scores(spark, data_dir))
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision without sorting its scores."""
    return evaluation.approximate_ranking_metrics(_read_model_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix."""
    return evaluation.confusion_matrix(_read_model_scores(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class."""
    return evaluation.per_class_report(_read_model_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return evaluation.roc_points(_read_model_scores(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return evaluation.precision_recall_points(_read_model_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at 17 thresholds."""
    return evaluation.threshold_sweep(_read_model_scores(spark, data_dir))


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's optimal thresholds for F1, precision and recall."""
    return evaluation.optimal_threshold(_read_model_scores(spark, data_dir))


def business_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's detections and misclassification costs."""
    return evaluation.business_cost(_read_model_scores(spark, data_dir))


def tuning_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain in average precision from tuning for each model family."""
    return evaluation.tuning_uplift(_read_model_scores(spark, data_dir))


def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted average of the three tuned models' scores and the resulting prediction for each case."""
    ensemble_df = ensembles.ensemble_average(
        read_table(spark, data_dir, "model_scores"), ENSEMBLE_WEIGHTS
    )
    return ensemble_df.withColumnsRenamed(MEMBER_SCORE_NAMES)


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each case by a weighted vote of the three tuned models."""
    return ensembles.ensemble_vote(
        read_table(spark, data_dir, "model_scores"), ENSEMBLE_WEIGHTS
    )


def hybrid_blend(
    spark: SparkSession,
    data_dir: str,
    classifier: str = "boosted_trees_tuned",
    detector: str = "isolation_forest",
) -> DataFrame:
    """Blend a classifier's probability with a detector's normalised score for each test case scored by both."""
    raw_scores_df = read_table(spark, data_dir, "detector_scores").filter(
        col("detector") == detector
    )
    anomaly_scores_df = detector_scores.batch_normalised(raw_scores_df).selectExpr(
        "case_id", "batch_score AS anomaly_score"
    )
    model_scores_df = read_table(spark, data_dir, "model_scores").filter(
        (col("model_name") == classifier) & is_finite("score")
    )
    return ensembles.hybrid_blend(
        model_scores_df.selectExpr("case_id", "score AS supervised_score").join(
            anomaly_scores_df, "case_id"
        )
    )


def detector_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's test scores normalised to [0, 1], with anomaly flags."""
    return detector_scores.detector_flags(
        read_table(spark, data_dir, "detector_scores")
    )


def detector_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each detector's raw scores per data split."""
    return detector_scores.score_distribution(
        read_table(spark, data_dir, "detector_scores")
    )


def percentile_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector's candidate percentile cutoffs and identify the one with the best validation F1."""
    return detector_scores.percentile_cutoff_search(
        read_table(spark, data_dir, "detector_scores")
    )
