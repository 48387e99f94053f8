"""Ensembles of model scores and predictions, from a long-format table with ``case_id`` and ``model_name``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskloom.functions.numeric import to_indicator, is_finite, quoted
from riskloom.operators.evaluation import DEFAULT_THRESHOLD, MODEL

SUPERVISED_WEIGHT = 0.7
ANOMALY_WEIGHT = 0.3
HYBRID_WEIGHTS = {
    "boosted_trees": SUPERVISED_WEIGHT,
    "isolation_forest": ANOMALY_WEIGHT,
}


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the named columns. The weights need not sum to 1."""
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            "an ensemble needs at least one member, and weights that are not negative and not all 0"
        )
    return sum(
        float(weight) * col(quoted(name)) for name, weight in weights.items()
    ) / sum(weights.values())


def _pivot_members(
    scores: DataFrame, weights: Mapping[str, float], value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Pivot ``value_col`` to one column per member in a single shuffle, dropping cases that lack any member."""
    member_aggs = [
        F.max(when(col(MODEL) == name, col(value_col))).alias(name) for name in weights
    ]
    wide_df = scores.filter(col(MODEL).isin(*weights)).groupBy(*keys).agg(*member_aggs)
    return wide_df.dropna(subset=[quoted(name) for name in weights])


def ensemble_average(
    scores: DataFrame,
    weights: Mapping[str, float],
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = ("case_id",),
) -> DataFrame:
    """Return each case's member scores, their weighted mean as ``ensemble_score``, and the thresholded prediction."""
    score = weighted_mean(weights)
    wide_df = _pivot_members(scores.filter(is_finite("score")), weights, "score", keys)
    # Round so that floating-point error cannot push a score equal to the threshold just below it.
    return wide_df.withColumns(
        {
            "ensemble_score": score,
            "prediction": to_indicator(F.round(score, 9) >= threshold),
        }
    )


def ensemble_vote(
    scores: DataFrame,
    weights: Mapping[str, float],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Combine the members' predictions for each case by weighted hard voting; ties go to the positive class."""
    vote_share = weighted_mean(weights)
    return _pivot_members(
        scores.filter(col("prediction").isin(0, 1)), weights, "prediction", ["case_id"]
    ).select(
        "case_id",
        sum(col(quoted(name)) for name in weights).alias("n_flagging"),
        vote_share.alias("vote_share"),
        to_indicator(vote_share >= threshold).alias("prediction"),
    )


def hybrid_blend(
    cases_df: DataFrame,
    supervised_weight: float = SUPERVISED_WEIGHT,
    anomaly_weight: float = ANOMALY_WEIGHT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Blend ``supervised_score`` and ``anomaly_score`` into ``combined_score`` and add the thresholded prediction."""
    score = weighted_mean(
        {"supervised_score": supervised_weight, "anomaly_score": anomaly_weight}
    )
    return cases_df.withColumns(
        {"combined_score": score, "prediction": to_indicator(score >= threshold)}
    )
