"""Evaluate all models in a single job from a long-format table of scores.

``scored`` has ``model_name``, ``true_label``, ``score`` and ``prediction`` columns, plus ``amount`` for cost metrics.
Ranking metrics are exact. MLlib's evaluator bins the scores, and its area under the precision-recall curve is not
average precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    percentile_approx,
    regexp_replace,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.functions.bands import CARD_RISK_LEVELS, assign_band
from riskloom.functions.numeric import (
    double_array_literal,
    finite_or_null,
    to_indicator,
    is_finite,
    percent,
    ratio_or_zero,
)
from riskloom.operators.ordering import cumulative_counts
from riskloom.runtime import prepare_lookup, materialize

MODEL = "model_name"
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
DECISION_METRICS = {
    "precision": "coalesce(try_divide(tp, tp + fp), 0)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
}
METRICS = (*DECISION_METRICS, "roc_auc", "average_precision")
THRESHOLD_PERCENTS = tuple(range(10, 91, 5))
# High-recall, balanced and high-precision thresholds, respectively.
RECOMMENDED_PERCENTS = (30, 50, 70)
DEFAULT_THRESHOLD = 0.5
FALSE_ALERT_COST = 10.0
MISSED_CASE_COST = 100.0


def check_metric(metric: str) -> None:
    """Raise ``ValueError`` unless ``metric`` is one of :data:`METRICS`."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {list(METRICS)}")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows that have a finite score and whose label and prediction are each 0 or 1."""
    return scores.filter(
        is_finite("score") & col("true_label").isin(0, 1) & col("prediction").isin(0, 1)
    )


def _in_confusion_cell(name: str) -> Column:
    label, prediction = CONFUSION_CELLS[name]
    return expr(f"true_label = {label} AND prediction = {prediction}")


def _confusion_counts() -> list[Column]:
    return [count_if(_in_confusion_cell(name)).alias(name) for name in CONFUSION_CELLS]


def with_decision_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 computed from ``tp``, ``fp`` and ``fn``. Undefined metrics are set to 0."""
    return counts.withColumns(
        {name: expr(formula) for name, formula in DECISION_METRICS.items()}
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return each model's confusion matrix as counts and percentages, with error rates and specificity."""
    counts = scored.groupBy(MODEL).agg(*_confusion_counts())
    cells = ("tn", "fp", "fn", "tp")
    return counts.select(
        MODEL,
        *cells,
        *[
            percent(cell, expr(" + ".join(cells))).alias(f"{cell}_pct")
            for cell in cells
        ],
        ratio_or_zero("fp", expr("fp + tn")).alias("false_positive_rate"),
        ratio_or_zero("fn", expr("fn + tp")).alias("false_negative_rate"),
        ratio_or_zero("tn", expr("tn + fp")).alias("specificity"),
    )


def per_class_report(scored: DataFrame) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, with macro and support-weighted averages."""
    counts = scored.groupBy(MODEL).agg(*_confusion_counts())
    class_counts = counts.selectExpr(
        MODEL, "stack(2, '0', tn, fn, fp, '1', tp, fp, fn) AS (class_name, tp, fp, fn)"
    )
    class_metrics = with_decision_metrics(class_counts).selectExpr(
        "*",
        "stack(3, class_name, 1L, 'macro', 1L, 'weighted', tp + fn) AS (row_kind, weight)",
    )
    return class_metrics.groupBy(MODEL, "row_kind").agg(
        *[
            expr(f"sum(weight * {name}) / sum(weight)").alias(name)
            for name in DECISION_METRICS
        ],
        expr("sum(tp + fn)").alias("support"),
    )


def business_cost(
    scored: DataFrame,
    false_alert_cost: float = FALSE_ALERT_COST,
    missed_case_cost: float = MISSED_CASE_COST,
    missed_amount_factor: float = 1.0,
) -> DataFrame:
    """Return each model's detection rates (by count and amount) and misclassification costs (amount-based and flat)."""
    amount_cells = {"detected_amount": "tp", "missed_amount": "fn"}
    totals = scored.groupBy(MODEL).agg(
        *_confusion_counts(),
        *[
            coalesce(
                F.sum(when(_in_confusion_cell(c), finite_or_null("amount"))), lit(0.0)
            ).alias(n)
            for n, c in amount_cells.items()
        ],
    )
    total_amount = expr("detected_amount + missed_amount")
    alerts_cost = float(false_alert_cost) * col("fp")
    rate_by_value = when(
        total_amount > 0, col("detected_amount") / total_amount
    ).otherwise(0.0)
    return totals.select(
        MODEL,
        col("fp").alias("false_alerts"),
        col("fn").alias("missed_cases"),
        ratio_or_zero("tp", expr("tp + fn")).alias("detection_rate"),
        ratio_or_zero("fn", expr("tp + fn")).alias("miss_rate"),
        *amount_cells,
        total_amount.alias("total_amount"),
        rate_by_value.alias("detection_rate_by_value"),
        (alerts_cost + missed_amount_factor * col("missed_amount")).alias(
            "amount_cost"
        ),
        (alerts_cost + missed_case_cost * col("fn")).alias("flat_cost"),
    )


def risk_level_totals(scores: DataFrame) -> DataFrame:
    """Aggregate raw scores into counts, positive rate and flat cost per model and risk level. Supports streaming."""
    n_evaluated = expr(" + ".join(CONFUSION_CELLS))
    return (
        scores.filter(is_finite("score"))
        .groupBy(MODEL, assign_band("score", CARD_RISK_LEVELS).alias("risk_level"))
        .agg(count("*").alias("n_scored"), *_confusion_counts())
        .select(
            "*",
            (col("n_scored") - n_evaluated).alias("n_unjudged"),
            try_divide(expr("tp + fn"), n_evaluated).alias("positive_rate"),
            (FALSE_ALERT_COST * col("fp") + MISSED_CASE_COST * col("fn")).alias(
                "flat_cost"
            ),
        )
    )


def threshold_sweep(
    scored: DataFrame, threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Return each model's confusion counts and decision metrics at each threshold, given as a percentage."""
    count_exprs = [
        f"""named_struct('threshold_pct', {pct}, 'tp', count_if(true_label = 1 AND score >= {pct / 100}D),
                                                 'fp', count_if(true_label = 0 AND score >= {pct / 100}D))"""
        for pct in threshold_pcts
    ]
    counts = scored.groupBy(MODEL).agg(
        expr("count_if(true_label = 1)").alias("positives"),
        expr(f"array({', '.join(count_exprs)})").alias("flagged"),
    )
    sweep = counts.select(MODEL, "positives", inline("flagged")).withColumn(
        "fn", expr("positives - tp")
    )
    return with_decision_metrics(sweep.drop("positives"))


def optimal_threshold(
    scored: DataFrame, metrics: Sequence[str] = tuple(DECISION_METRICS)
) -> DataFrame:
    """Return the lowest swept threshold that maximises each metric per model, or 0.5 if the metric is always 0."""
    if unknown := [name for name in metrics if name not in DECISION_METRICS]:
        raise ValueError(
            f"unknown metrics {unknown}; choose from {list(DECISION_METRICS)}"
        )
    sweep = threshold_sweep(scored).unpivot(
        [MODEL, "threshold_pct"], list(metrics), "metric", "value"
    )
    best_pct = max_by("threshold_pct", struct("value", -col("threshold_pct")))
    return sweep.groupBy(MODEL, "metric").agg(
        when(F.max("value") > 0, best_pct / 100)
        .otherwise(DEFAULT_THRESHOLD)
        .alias("threshold"),
        F.max("value").alias("best_value"),
    )


def _score_levels(
    scored: DataFrame, keys: Sequence[str] = (MODEL,), **weights: Column
) -> DataFrame:
    """Count positives and negatives per group and distinct score (descending), with running and group totals."""
    label = col("true_label")
    return cumulative_counts(
        scored,
        keys,
        "score",
        {"pos": label, "neg": 1 - label, **weights},
        descending=True,
    )


def _roc_auc() -> Column:
    return expr(
        "try_divide(sum(neg * (pos_so_far - pos / 2)), double(sum(pos)) * sum(neg))"
    ).alias("roc_auc")


def model_metrics(scored: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Compute confusion counts, ``n_cases``, ``accuracy`` and all :data:`METRICS` per group."""
    score_counts = _score_levels(
        scored,
        keys,
        tp=_in_confusion_cell("tp").cast("int"),
        fp=_in_confusion_cell("fp").cast("int"),
    )
    totals = score_counts.groupBy(*keys).agg(
        expr("sum(pos + neg)").alias("n_cases"),
        F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"),
        expr("sum(pos - tp)").alias("fn"),
        expr("sum(neg - fp)").alias("tn"),
        _roc_auc(),
        expr(
            "try_divide(sum(pos * (pos_so_far / (pos_so_far + neg_so_far))), sum(pos))"
        ).alias("average_precision"),
    )
    return with_decision_metrics(totals).withColumn(
        "accuracy", expr("(tp + tn) / n_cases")
    )


def model_rank(metric: str = "average_precision") -> Column:
    """Return a 1-based rank by descending ``metric``, breaking ties by model name. Expects one row per model."""
    return row_number().over(Window.orderBy(col(metric).desc_nulls_last(), MODEL))


def model_comparison(scored: DataFrame) -> DataFrame:
    """Return one row of metrics per model, ranked by average precision, with a flag for the best F1."""
    rank_cols = model_rank().alias("model_rank"), (model_rank("f1") == 1).alias(
        "best_f1"
    )
    return model_metrics(scored).select(
        MODEL, "n_cases", "accuracy", *METRICS, *rank_cols
    )


def backtest(
    scored: DataFrame, threshold_pcts: Sequence[int] = RECOMMENDED_PERCENTS
) -> DataFrame:
    """Return metrics and costs per model and threshold. Ranking metrics use scores rounded to six decimal places."""
    ranking = model_metrics(scored.withColumn("score", F.round("score", 6)))
    ranking = ranking.select(
        MODEL, "roc_auc", "average_precision", model_rank().alias("model_rank")
    )
    missed_amount = coalesce(
        F.sum(when(_in_confusion_cell("fn"), finite_or_null("amount"))), lit(0.0)
    )
    counts = (
        scored.withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .withColumn(
            "prediction", to_indicator(col("score") >= col("threshold_pct") / 100)
        )
        .groupBy(MODEL, "threshold_pct")
        .agg(
            count("*").alias("n_cases"),
            *_confusion_counts(),
            missed_amount.alias("missed_amount"),
        )
    )
    alerts_cost = FALSE_ALERT_COST * col("fp")
    return (
        with_decision_metrics(counts)
        .join(ranking, MODEL)
        .select(
            MODEL,
            "threshold_pct",
            "n_cases",
            *CONFUSION_CELLS,
            *METRICS,
            "model_rank",
            "missed_amount",
        )
        .withColumn("amount_cost", alerts_cost + col("missed_amount"))
        .withColumn("flat_cost", alerts_cost + MISSED_CASE_COST * col("fn"))
    )


def best_models(metrics: DataFrame) -> DataFrame:
    """Return the best model for each metric from :func:`model_metrics`, ignoring nulls and breaking ties by name."""
    values = metrics.unpivot(MODEL, ["accuracy", *METRICS], "metric", "value").filter(
        "value IS NOT NULL"
    )
    # Round so that mathematically equal values tie despite floating-point error.
    best = F.min(struct(-F.round("value", 12), MODEL, "value"))
    return values.groupBy("metric").agg(
        best[MODEL].alias(MODEL), best["value"].alias("best_value")
    )


def tuning_uplift(scored: DataFrame) -> DataFrame:
    """Return the average precision gain, in percentage points, for each FAMILY_baseline/FAMILY_tuned model pair."""
    variants = {name: col(MODEL).endswith(f"_{name}") for name in ("baseline", "tuned")}
    metrics = model_metrics(scored.filter(variants["baseline"] | variants["tuned"]))
    families = metrics.groupBy(
        regexp_replace(MODEL, r"_(baseline|tuned)\z", "").alias("family")
    ).agg(
        *[
            F.max(when(cond, col("average_precision"))).alias(f"{name}_ap")
            for name, cond in variants.items()
        ],
        count("*").alias("n_models"),
    )
    paired_families = families.filter("n_models = 2").drop("n_models")
    return paired_families.withColumn("uplift", expr("100 * (tuned_ap - baseline_ap)"))


def _with_origin(score_counts: DataFrame) -> DataFrame:
    """Build curve points with cumulative ``tp`` and ``fp``, adding point 0 (no predicted positives) per model."""
    points = score_counts.withColumn(
        "point_no", explode(expr("if(level_no = 1, array(0L, 1L), array(level_no))"))
    )
    has_threshold = col("point_no") > 0
    return points.withColumns(
        {
            "threshold": when(has_threshold, col("score")),
            "tp": when(has_threshold, col("pos_so_far")).otherwise(0),
            "fp": when(has_threshold, col("neg_so_far")).otherwise(0),
        }
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Return each model's ROC curve: the origin and one point per distinct score."""
    rates = try_divide("tp", "pos_total").alias("tpr"), try_divide(
        "fp", "neg_total"
    ).alias("fpr")
    return _with_origin(_score_levels(scored)).select(
        MODEL, "point_no", "threshold", "tp", "fp", *rates
    )


def precision_recall_points(scored: DataFrame) -> DataFrame:
    """Return the precision-recall curve, base rate and trapezoidal AUC of each model with a positive label."""
    score_counts = materialize(_score_levels(scored).filter("pos_total > 0"))
    precision = "pos_so_far / (pos_so_far + neg_so_far)"
    prev_precision = (
        "coalesce(try_divide(pos_so_far - pos, pos_so_far - pos + neg_so_far - neg), 1)"
    )
    area = expr(f"sum(pos / pos_total * ({precision} + {prev_precision}) / 2)").alias(
        "trapezoid_area"
    )
    return (
        _with_origin(score_counts)
        .join(prepare_lookup(score_counts.groupBy(MODEL).agg(area)), MODEL)
        .selectExpr(
            MODEL,
            "point_no",
            "threshold",
            "coalesce(try_divide(tp, tp + fp), 1) AS precision",
            "tp / pos_total AS recall",
            "pos_total / (pos_total + neg_total) AS base_rate",
            "trapezoid_area",
        )
    )


def approximate_ranking_metrics(
    scored: DataFrame, resolution_bits: int = 11
) -> DataFrame:
    """Estimate ROC-AUC and average precision in two scans that shuffle only sketches and histograms.

    Scores are binned at ``2 ** resolution_bits`` quantiles of the model's positive-class scores, with a separate bin
    for each boundary value. Ordering is lost only within the open intervals between boundaries, each of which holds at
    most a few ten-thousandths of the positives, regardless of class imbalance. The result is exact when there are
    fewer positives than boundaries.
    """
    n_bounds = 2**resolution_bits - 1
    probabilities = double_array_literal((i + 0.5) / n_bounds for i in range(n_bounds))
    sketch = percentile_approx("score", probabilities, 8 * n_bounds).alias("bounds")
    bounds = prepare_lookup(scored.filter("true_label = 1").groupBy(MODEL).agg(sketch))
    binned = scored.join(bounds, MODEL, "left").withColumn("reached", lit(0))
    for step in (2**bit for bit in reversed(range(resolution_bits))):
        bisect_expr = (
            f"if(get(bounds, reached + {step - 1}) <= score, reached + {step}, reached)"
        )
        binned = binned.withColumn("reached", expr(bisect_expr))
    descending_window = Window.partitionBy(MODEL).orderBy(desc("reached"), "on_bound")
    bins = (
        binned.groupBy(
            MODEL,
            "reached",
            expr("get(bounds, reached - 1) <=> score").alias("on_bound"),
        )
        .agg(
            F.sum("true_label").alias("pos"), F.sum(1 - col("true_label")).alias("neg")
        )
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(descending_window)
                for name in ("pos", "neg")
            }
        )
    )
    # Tied scores on a boundary share a threshold. In an open interval, use the midpoint as a positive's expected rank.
    precision = """if(on_bound, pos_so_far / (pos_so_far + neg_so_far),
                      (pos_so_far - (pos - 1) / 2) / (pos_so_far + neg_so_far - (pos + neg - 1) / 2))"""
    return bins.groupBy(MODEL).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        _roc_auc(),
        expr(f"try_divide(sum(pos * {precision}), sum(pos))").alias(
            "average_precision"
        ),
    )
