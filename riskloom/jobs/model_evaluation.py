"""Evaluate models and anomaly detectors from their logged scores. ``source`` is a score log stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import detector_scores, evaluation
from riskloom.operators.evaluation import FALSE_ALERT_COST, MISSED_CASE_COST, MODEL
from riskloom.sources.runs import new_run
from riskloom.sources.schemas import require_columns
from riskloom.sources.tables import read_parquet


def _build_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    f1_thresholds = tables["best_thresholds"].filter("metric = 'f1'")
    return (
        tables["model_comparison"]
        .select(MODEL, "model_rank", "n_cases", "average_precision", "roc_auc", "f1")
        .join(
            f1_thresholds.selectExpr(
                MODEL,
                "threshold AS best_threshold",
                "best_value AS f1_at_best_threshold",
            ),
            MODEL,
        )
        .join(
            tables["business_cost"].select(
                MODEL, "false_alerts", "missed_cases", "amount_cost", "flat_cost"
            ),
            MODEL,
        )
    )


def evaluate_models(
    spark: SparkSession,
    source: str,
    output: str,
    false_alert_cost: float = FALSE_ALERT_COST,
    missed_case_cost: float = MISSED_CASE_COST,
) -> DataFrame:
    """Write all evaluation tables for a model score log, and return a per-model scorecard built from them."""
    score_log = read_parquet(spark, source)
    require_columns(score_log, [MODEL, "true_label", "score", "prediction", "amount"])
    valid_scores = evaluation.filter_valid_scores(score_log)
    with new_run(spark, output) as run:
        tables = run.build_tables(
            {
                "model_comparison": lambda: evaluation.model_comparison(valid_scores),
                "roc_points": lambda: evaluation.roc_points(valid_scores),
                "precision_recall_points": lambda: evaluation.precision_recall_points(
                    valid_scores
                ),
                "confusion_matrix": lambda: evaluation.confusion_matrix(valid_scores),
                "per_class_report": lambda: evaluation.per_class_report(valid_scores),
                "threshold_sweep": lambda: evaluation.threshold_sweep(valid_scores),
                "best_thresholds": lambda: evaluation.optimal_threshold(valid_scores),
                "business_cost": lambda: evaluation.business_cost(
                    valid_scores, false_alert_cost, missed_case_cost
                ),
            }
        )
        scorecard = run.write_table("scorecard", _build_scorecard(tables))
        run.write_report("scorecard", scorecard, "model_rank")
        run.write_report(
            "best_models", evaluation.best_models(tables["model_comparison"])
        )
    return scorecard


def calibrate_detectors(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Summarise, normalise and flag a log of raw anomaly scores, and return each detector's best alert cutoff."""
    score_log = read_parquet(spark, source)
    require_columns(
        score_log,
        [detector_scores.DETECTOR, "case_id", "data_split", "true_label", "raw_score"],
    )
    with new_run(spark, output) as run:
        tables = run.build_tables(
            {
                "cutoff_search": lambda: detector_scores.percentile_cutoff_search(
                    score_log
                ),
                "score_distribution": lambda: detector_scores.score_distribution(
                    score_log
                ),
                "flags": lambda: detector_scores.detector_flags(score_log),
            }
        )
    return tables["cutoff_search"].filter("chosen").drop("chosen")
