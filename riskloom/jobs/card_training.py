"""Train, tune and compare card-fraud models. ``source`` is a Parquet table or CSV exports of payments."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from riskloom.functions.numeric import add_derived_columns
from riskloom.jobs.card_sampling import report_class_counts
from riskloom.jobs.ingest import load_cards
from riskloom.jobs.training import (
    Params,
    choose,
    importances,
    save_model,
    save_models,
    save_winners,
    apply_param_overrides,
    write_comparison,
    write_curves,
    write_trials,
)
from riskloom.models import tuning
from riskloom.models.base import FEATURES, Examples, Spec
from riskloom.models.classifiers import LogisticSpec
from riskloom.models.cross_validation import cross_validate
from riskloom.models.dataset import Dataset
from riskloom.models.ensemble import Ensemble
from riskloom.models.kinds import KINDS
from riskloom.models.lof import LocalOutlierSpec
from riskloom.models.pipeline import ScoringPipeline
from riskloom.models.pruning import KEEP_ALL, check_pruning, pruned_search
from riskloom.models.spaces import GRIDS, expand
from riskloom.operators import ensembles, evaluation, rebalancing
from riskloom.operators.card_features import (
    MODEL_INPUTS,
    fit_extended_features,
    filter_valid_payments,
    with_model_inputs,
)
from riskloom.operators.evaluation import MODEL
from riskloom.operators.quality import card_summary
from riskloom.operators.sampling import SEED, TEST_SHARE
from riskloom.operators.scaling import Scaler
from riskloom.operators.series import series_name
from riskloom.runtime import run_concurrently, materialize, create_local_df
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import Run, new_run
from riskloom.sources.schemas import CARD_MEASURES, FRAUD_LABEL
from riskloom.sources.tables import spread

log = logging.getLogger(__name__)

CLASSIFIERS = ("logistic_regression", "random_forest", "boosted_trees")
DEFAULT_MODELS = ("boosted_trees", "random_forest", "isolation_forest", "kmeans")
STUDY_INPUTS = ("v14_squared", "amount_zscore")
# Display names for some hyperparameters in grid search reports.
GRID_PARAM_ALIASES = {"rounds": "trees", "min_split": "split"}


def _select_model_inputs(cards: DataFrame) -> DataFrame:
    payments = with_model_inputs(
        spread(filter_valid_payments(cards)), all_scorable=True
    )
    return payments.select("txn_id", FRAUD_LABEL, *MODEL_INPUTS)


def build_card_dataset(
    cards: DataFrame,
    test_share: float = TEST_SHARE,
    formulas: Mapping[str, str] | None = None,
    scaling: str = "robust",
    seed: int = SEED,
    normal_only: bool = False,
) -> Dataset:
    """Build a scaled train/test dataset from the valid payments. ``formulas`` adds or overrides features."""
    features_df = add_derived_columns(_select_model_inputs(cards), formulas or {})
    feature_exprs = {name: name for name in (*MODEL_INPUTS, *(formulas or ()))}
    return Dataset.prepare(
        features_df,
        "txn_id",
        FRAUD_LABEL,
        feature_exprs,
        test_share,
        scaling,
        seed,
        formulas,
        normal_only,
    )


def _report_summary(run: Run, cards: DataFrame) -> None:
    summary = card_summary(cards).first().asDict()
    summary["n_unusable"] = summary["n_rows"] - filter_valid_payments(cards).count()
    run.write_json("data_summary", summary)
    log.info(
        "%(n_rows)d payments, %(n_fraud)d frauds, %(n_unusable)d unusable", summary
    )


def train_card_models(
    spark: SparkSession,
    source: str,
    output: str,
    models: Collection[str] = DEFAULT_MODELS,
    test_share: float = TEST_SHARE,
    scaling: str = "robust",
    params: Params | None = None,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Train the selected card-fraud models on the same split, save them, and rank them on the holdout set."""
    specs = apply_param_overrides(
        {name: KINDS[name] for name in choose(KINDS, models)}, params
    )
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        dataset, _ = run_concurrently(
            spark,
            [
                lambda: build_card_dataset(
                    cards, test_share, scaling=scaling, seed=seed
                ),
                lambda: _report_summary(run, cards),
            ],
        )
        return write_comparison(
            run, dataset, dataset.test_scores(save_models(run, dataset, specs))
        )


def train_and_score(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Train and save one model, then score all valid payments, tagging each with its ``data_split``."""
    (name,) = choose(KINDS, [model])
    with new_run(spark, output) as run:
        dataset = build_card_dataset(load_cards(run, source, csv_options), seed=seed)
        scores = save_model(run, dataset, name, KINDS[name]).score(dataset.rows)
        return run.write_table("scores", scores.drop("row_key", "label", *MODEL_INPUTS))


def explain_card_model(
    spark: SparkSession,
    source: str,
    output: str,
    model: str = "random_forest",
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Train and save one card classifier, and return its ranked feature importances."""
    (name,) = choose(CLASSIFIERS, [model])
    with new_run(spark, output) as run:
        dataset = build_card_dataset(load_cards(run, source, csv_options), seed=seed)
        return importances(run, save_model(run, dataset, name, KINDS[name]))


def fit_logistic(
    spark: SparkSession,
    source: str,
    output: str,
    max_iterations: int = 1000,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Fit and save a logistic regression on all valid payments and return its coefficients, if both classes occur."""
    spec = LogisticSpec(max_iterations=max_iterations)
    schema = "feature string, coefficient double, importance double"
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        if not all(rebalancing.class_counts(filter_valid_payments(cards), FRAUD_LABEL)):
            return create_local_df(spark, [], schema)
        dataset = build_card_dataset(cards, test_share=0)
        model = spec.fit(dataset.train)
        iterations = model.fitted.summary.totalIterations
        run.write_json(
            "fit",
            {"iterations": iterations, "converged": iterations < spec.max_iterations},
        )
        save_model(run, dataset, "logistic_regression", spec, model)
    coefficients = zip(
        MODEL_INPUTS, model.fitted.coefficients.toArray().tolist(), model.importances()
    )
    return create_local_df(
        spark, [*coefficients, ("intercept", model.fitted.intercept, None)], schema
    )


def score_local_outliers(
    spark: SparkSession,
    source: str,
    output: str,
    neighbours: int = 20,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Compute each valid payment's local outlier factor relative to the non-fraud payments, and save the model."""
    spec = LocalOutlierSpec(neighbours)
    with new_run(spark, output) as run:
        payments = filter_valid_payments(load_cards(run, source, csv_options))
        class_counts = rebalancing.class_counts(payments, FRAUD_LABEL)
        if class_counts[0] <= neighbours:
            return create_local_df(
                spark,
                [],
                "txn_id bigint, fraud_label int, lof double, cutoff double, prediction int",
            )
        scaler = Scaler.standard(payments.filter(col(FRAUD_LABEL) == 0), CARD_MEASURES)
        features_df = materialize(
            payments.select("txn_id", FRAUD_LABEL, scaler.vector()).toDF(
                "row_key", "label", FEATURES
            )
        )
        model, scored = spec.fit_transform(
            Examples(features_df, *class_counts, len(CARD_MEASURES))
        )
        metadata = {
            "features": scaler.columns,
            "params": spec.settings(),
            "cutoff": model.cutoff,
        }
        ScoringPipeline(scaler, model, metadata).save(spark, run.path("models/lof"))
    return scored.selectExpr(
        "row_key AS txn_id",
        f"label AS {FRAUD_LABEL}",
        "raw_score AS lof",
        "cutoff",
        "prediction",
    )


def _rebalance_dataset(
    run: Run, dataset: Dataset, method: str, min_recall: float | None
) -> tuple[Dataset, int]:
    """Rebalance the training split on the scaled features and return the new dataset and the synthetic row count."""
    train_df = dataset.scaler.transform(dataset.rows.filter("data_split = 'train'"))
    seed = dataset.train.seed
    rebalanced_df = rebalancing.rebalance(
        train_df,
        "row_key",
        "label",
        MODEL_INPUTS,
        method,
        seed=seed,
        min_recall=min_recall,
    )
    rebalanced_df = materialize(
        rebalanced_df.select(
            "row_key", "label", "is_synthetic", array(*MODEL_INPUTS).alias(FEATURES)
        )
    )
    before = dataset.train
    after = Examples.of(rebalanced_df, seed)
    report_class_counts(
        run, (before.negatives, before.positives), (after.negatives, after.positives)
    )
    return replace(dataset, train=after), rebalanced_df.filter("is_synthetic").count()


def train_rebalanced(
    spark: SparkSession,
    source: str,
    output: str,
    method: str = "smote",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
    min_recall: float | None = None,
) -> DataFrame:
    """Rebalance the training split, fit three classifiers and an ensemble with an anomaly detector, and rank by F1.

    For millions of fraud rows, ``min_recall`` enables a faster approximate nearest-neighbour search with that recall.
    """
    rebalancing.check_method(method)
    with new_run(spark, output) as run:
        dataset = build_card_dataset(
            load_cards(run, source, csv_options), test_share, seed=seed
        )
        (rebalanced_dataset, n_synthetic), detector = run_concurrently(
            spark,
            [
                lambda: _rebalance_dataset(run, dataset, method, min_recall),
                lambda: save_models(
                    run, dataset, {"isolation_forest": KINDS["isolation_forest"]}
                ),
            ],
        )
        classifiers = save_models(
            run, rebalanced_dataset, {name: KINDS[name] for name in CLASSIFIERS}
        )
        hybrid = Ensemble(classifiers | detector, ensembles.HYBRID_WEIGHTS).save(
            spark, run.path("models/hybrid")
        )
        scores = dataset.test_scores(classifiers | {"hybrid": hybrid})
        comparison, *_ = run_concurrently(
            spark,
            [
                lambda: write_comparison(run, dataset, scores, rank_by="f1"),
                lambda: run.write_report(
                    "best_thresholds", evaluation.optimal_threshold(scores, ["f1"])
                ),
                lambda: run.write_report(
                    "business_cost", evaluation.business_cost(scores)
                ),
            ],
        )
    return comparison.select(
        MODEL,
        lit(n_synthetic).cast("bigint").alias("n_synthetic"),
        *comparison.columns[1:],
    )


def _tune_autoencoder(
    run: Run, dataset: Dataset, trials: int
) -> tuple[DataFrame, ScoringPipeline]:
    search_result = tuning.search_by_reconstruction(
        dataset.train, run.trials_folder, trials
    )
    run.write_json("autoencoder_params", search_result.best_spec.settings())
    model = search_result.best_model.calibrated(
        search_result.rows, search_result.best_spec.quantile
    )
    pipeline = save_model(run, dataset, "autoencoder", search_result.best_spec, model)
    return run.write_table("autoencoder_trials", search_result.history), pipeline


def search_card_autoencoder(
    spark: SparkSession,
    source: str,
    output: str,
    trials: int = 20,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Tune an autoencoder by reconstruction error on non-fraud payments, save it, and return the trial history."""
    with new_run(spark, output) as run:
        return _tune_autoencoder(
            run,
            build_card_dataset(load_cards(run, source, csv_options), seed=seed),
            trials,
        )[0]


def study_card_models(
    spark: SparkSession,
    source: str,
    output: str,
    trials: int = 20,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Compare the four default models and a tuned autoencoder on an extended feature set, and report the best model."""
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        extended_exprs = fit_extended_features(cards)
        # The z-score is null when the amount has zero variance.
        dataset = build_card_dataset(
            cards,
            formulas={n: f"coalesce({extended_exprs[n]}, 0)" for n in STUDY_INPUTS},
            seed=seed,
        )
        pipelines, (_, autoencoder) = run_concurrently(
            spark,
            [
                lambda: save_models(
                    run, dataset, {name: KINDS[name] for name in DEFAULT_MODELS}
                ),
                lambda: _tune_autoencoder(run, dataset, trials),
            ],
        )
        scores = dataset.test_scores(pipelines | {"autoencoder": autoencoder})
        comparison, _ = run_concurrently(
            spark,
            [
                lambda: write_comparison(run, dataset, scores),
                lambda: write_curves(run, scores),
            ],
        )
        run.write_json(
            "best_model", comparison.filter("model_rank = 1").first().asDict()
        )
    return comparison


def cross_validate_cards(
    spark: SparkSession,
    source: str,
    output: str,
    models: Collection[str] = CLASSIFIERS,
    folds: int = 5,
    metric: str = "roc_auc",
    params: Params | None = None,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Cross-validate card classifiers on shared folds, reporting the mean and standard deviation of ``metric``."""
    evaluation.check_metric(metric)
    specs = apply_param_overrides(
        {name: KINDS[name] for name in choose(CLASSIFIERS, models)}, params
    )
    with new_run(spark, output) as run:
        features_df = _select_model_inputs(load_cards(run, source, csv_options)).select(
            "txn_id", FRAUD_LABEL, array(*MODEL_INPUTS)
        )
        examples = Examples.of(features_df.toDF("row_key", "label", FEATURES), seed)
        model_window = Window.partitionBy("trial_no")
        report = cross_validate(
            examples, list(specs.values()), folds, run.trials_folder
        ).select(
            series_name(list(specs), "trial_no").alias(MODEL),
            "fold_no",
            lit(examples.size).cast("bigint").alias("n_usable"),
            col("n_cases").alias("n_rows"),
            expr("tp + fn").alias("n_fraud"),
            "roc_auc",
            "average_precision",
            "f1",
            avg(metric).over(model_window).alias(f"mean_{metric}"),
            stddev_pop(metric).over(model_window).alias(f"std_{metric}"),
        )
        return run.write_table("cross_validation", report)


def search_card_grids(
    spark: SparkSession,
    source: str,
    output: str,
    models: Collection[str] = tuple(GRIDS),
    grids: Params | None = None,
    folds: int = 3,
    metric: str = "average_precision",
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
    prune_by: int = KEEP_ALL,
) -> DataFrame:
    """Run a cross-validated grid search for each model, then refit and save each model's best candidate.

    ``grids`` replaces a model's default grid with the values to try per hyperparameter. Ties go to the first ``params``
    in sort order. With ``prune_by``, low-budget trials select the few candidates to cross-validate in full.
    """
    evaluation.check_metric(metric)
    check_pruning(prune_by)
    choose(choose(KINDS, models), grids)
    grids = {name: (GRIDS | dict(grids or {})).get(name, {}) for name in models}

    def format_params(name: str, spec: Spec) -> str:
        return ",".join(
            f"{GRID_PARAM_ALIASES.get(param, param)}={spec.settings()[param]}"
            for param in grids[name]
        )

    candidates = {
        name: sorted(expand(KINDS[name], grid), key=partial(format_params, name))
        for name, grid in grids.items()
    }
    with new_run(spark, output) as run:
        dataset = build_card_dataset(load_cards(run, source, csv_options), seed=seed)
        search_result = pruned_search(
            dataset.train, candidates, folds, metric, run.trials_folder, prune_by
        )
        history = search_result.history(spark, format_params).withColumn(
            "n_train", lit(dataset.train.size).cast("bigint")
        )
        report_tasks = [
            partial(
                write_trials, run, f"{name}_trials", history.filter(col(MODEL) == name)
            )
            for name in grids
        ]
        run_concurrently(
            spark, [partial(save_winners, run, dataset, search_result), *report_tasks]
        )
    return history
