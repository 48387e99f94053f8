"""Cutoffs and normalised scores from a log of raw anomaly scores.

The log has the columns ``detector``, ``case_id``, ``data_split``, ``true_label`` and ``raw_score``. Higher scores are
more anomalous, and non-finite scores are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    desc,
    expr,
    row_number,
    stddev_pop,
    when,
)

from riskloom.functions.numeric import is_finite, min_max_scale
from riskloom.operators.evaluation import DECISION_METRICS
from riskloom.operators.quantiles import grouped_quantiles
from riskloom.operators.series import filter_labelled
from riskloom.runtime import broadcast_if_small, prepare_lookup, materialize

DETECTOR = "detector"
# The training score quantile above which each detector raises an alert.
CUTOFF_QUANTILES = {"isolation_forest": 0.998, "kmeans": 0.99}
DEFAULT_CUTOFF_QUANTILE = 0.95
CANDIDATE_PERCENTS = (90, 92, 94, 95, 96, 97, 98, 99)
FALLBACK_PERCENT = 95
# Round cutoffs so that floating-point error in interpolation cannot put one just below a score it should equal.
CUTOFF_DECIMALS = 9


def _split(scores_df: DataFrame, split_name: str) -> DataFrame:
    return scores_df.filter(
        is_finite("raw_score") & (F.col("data_split") == split_name)
    )


def batch_normalised(scores_df: DataFrame) -> DataFrame:
    """Return the test rows with ``batch_score``, the raw score min-max scaled over each detector's test scores."""
    test_df = _split(scores_df, "test")
    ranges_df = test_df.groupBy(DETECTOR).agg(
        F.min("raw_score").alias("low"), F.max("raw_score").alias("high")
    )
    batch_score = min_max_scale(F.col("raw_score"), F.col("low"), F.col("high"))
    return (
        test_df.join(prepare_lookup(ranges_df), DETECTOR)
        .withColumn("batch_score", batch_score)
        .drop("low", "high")
    )


def detector_flags(
    scores_df: DataFrame, cutoff_quantiles: Mapping[str, float] = CUTOFF_QUANTILES
) -> DataFrame:
    """Return each test case's scores scaled to [0, 1] and its anomaly flag.

    ``fitted_score``, ``cutoff`` and ``prediction`` use the detector's training scores and are null if it has none.
    """
    overrides = {
        f"cutoff_{i}": quantile for i, quantile in enumerate(cutoff_quantiles.values())
    }
    probabilities = {
        "low": 0.0,
        "high": 1.0,
        "usual_cutoff": DEFAULT_CUTOFF_QUANTILE,
        **overrides,
    }
    override_exprs = [
        when(F.col(DETECTOR) == name, F.col(col))
        for name, col in zip(cutoff_quantiles, overrides)
    ]
    train_stats_df = grouped_quantiles(
        _split(scores_df, "train"), [DETECTOR], "raw_score", probabilities
    ).select(
        DETECTOR,
        "low",
        "high",
        F.round(coalesce(*override_exprs, "usual_cutoff"), CUTOFF_DECIMALS).alias(
            "cutoff"
        ),
    )
    return (
        batch_normalised(scores_df)
        .join(prepare_lookup(train_stats_df), DETECTOR, "left")
        .select(
            DETECTOR,
            "case_id",
            "batch_score",
            min_max_scale(F.col("raw_score"), F.col("low"), F.col("high")).alias(
                "fitted_score"
            ),
            "cutoff",
            (F.col("raw_score") > F.col("cutoff")).cast("int").alias("prediction"),
        )
    )


def score_distribution(scores_df: DataFrame) -> DataFrame:
    """Summarise scores per detector and data split, with the 95th percentile of the training scores as ``cutoff``."""
    finite_df = scores_df.filter(is_finite("raw_score"))
    keys = [DETECTOR, "data_split"]
    quantiles_df = grouped_quantiles(
        finite_df, keys, "raw_score", {"median": 0.5, "tail": DEFAULT_CUTOFF_QUANTILE}
    )
    stats_df = finite_df.groupBy(*keys).agg(
        count("*").alias("n"),
        avg("raw_score").alias("mean"),
        stddev_pop("raw_score").alias("std"),
        F.min("raw_score").alias("min_value"),
        F.max("raw_score").alias("max_value"),
    )
    cutoff = F.max(when(F.col("data_split") == "train", F.col("tail"))).over(
        Window.partitionBy(DETECTOR)
    )
    return stats_df.join(quantiles_df, keys).select(
        *keys,
        "n",
        "mean",
        "std",
        "min_value",
        "median",
        "max_value",
        cutoff.alias("cutoff"),
    )


def percentile_cutoff_search(
    scores_df: DataFrame, percentiles: Sequence[int] = CANDIDATE_PERCENTS
) -> DataFrame:
    """Evaluate percentiles of each detector's training scores as cutoffs on its validation rows.

    Marks the lowest percentile with the best F1 as ``chosen``, falling back to the 95th if none has a true positive.
    """
    probabilities = {f"p{pct}": pct / 100 for pct in percentiles}
    quantiles_df = grouped_quantiles(
        _split(scores_df, "train"), [DETECTOR], "raw_score", probabilities
    )
    cutoff_df = materialize(
        quantiles_df.withColumns(
            {name: F.round(name, CUTOFF_DECIMALS) for name in probabilities}
        )
    )
    val_df = filter_labelled(_split(scores_df, "validation"), "true_label").join(
        broadcast_if_small(cutoff_df), DETECTOR
    )
    stack_args = ", ".join(f"{pct}, p{pct}" for pct in percentiles)
    # Union the cutoffs in as placeholder rows so that detectors without validation rows are still reported.
    metrics_df = (
        val_df.unionByName(cutoff_df, allowMissingColumns=True)
        .selectExpr(
            DETECTOR,
            "true_label",
            "raw_score",
            f"stack({len(percentiles)}, {stack_args}) AS (pct, cutoff)",
        )
        .groupBy(DETECTOR, "pct", "cutoff")
        .agg(
            expr("count_if(true_label = 1 AND raw_score > cutoff)").alias("tp"),
            expr("count_if(true_label = 0 AND raw_score > cutoff)").alias("fp"),
            expr("count_if(true_label = 1 AND raw_score <= cutoff)").alias("fn"),
        )
        .withColumn("f1", expr(DECISION_METRICS["f1"]))
    )
    is_fallback = expr(f"f1 = 0 AND pct = {FALLBACK_PERCENT}")
    rank_window = Window.partitionBy(DETECTOR).orderBy(
        desc("f1"), is_fallback.desc(), "pct"
    )
    return metrics_df.withColumn("chosen", row_number().over(rank_window) == 1)
