"""Steps shared by the card and loan training jobs."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from riskloom.models.base import Classifier, Model, Spec
from riskloom.models.dataset import Dataset
from riskloom.models.pipeline import ScoringPipeline
from riskloom.models.search import Search
from riskloom.operators import evaluation
from riskloom.operators.importance import ranked_importances
from riskloom.runtime import run_concurrently
from riskloom.sources.runs import Run

# Hyperparameter overrides by model name, such as {"random_forest": {"trees": 200}}.
Params = Mapping[str, Mapping[str, object]]


def choose(available: Collection[str], names: Collection[str] | None) -> list[str]:
    """Return the requested model names, defaulting to all available models. Raise ValueError for unknown names."""
    if unknown := [name for name in names or () if name not in available]:
        raise ValueError(f"unknown models {unknown}; choose from {list(available)}")
    return list(names or available)


def apply_param_overrides(
    specs: Mapping[str, Spec], params: Params | None
) -> dict[str, Spec]:
    """Return the specs with the ``params`` overrides applied. Unknown models and invalid settings raise an error."""
    choose(specs, params)
    updated_specs = {
        name: spec.changed((params or {}).get(name, {})) for name, spec in specs.items()
    }
    for spec in updated_specs.values():
        spec.check()
    return updated_specs


def importances(run: Run, pipeline: ScoringPipeline) -> DataFrame:
    """Return the ranked feature importances of a classifier pipeline."""
    return ranked_importances(
        run.spark, pipeline.details["features"], pipeline.model.importances()
    )


def save_model(
    run: Run, dataset: Dataset, name: str, spec: Spec, model: Model | None = None
) -> ScoringPipeline:
    """Train a model unless one is provided, and save it with its scaler and, for a classifier, feature importances.

    Returns the reloaded pipeline, so every score a job reports comes from the saved model.
    """
    pipeline = dataset.pipeline(spec, model).save(run.spark, run.path(f"models/{name}"))
    if isinstance(pipeline.model, Classifier):
        run.write_report(
            f"{name}_importances", importances(run, pipeline), "importance_rank"
        )
    return pipeline


def save_models(
    run: Run, dataset: Dataset, specs: Mapping[str, Spec]
) -> dict[str, ScoringPipeline]:
    """Run :func:`save_model` concurrently for several models."""
    tasks = [
        partial(save_model, run, dataset, name, spec) for name, spec in specs.items()
    ]
    return dict(
        zip(specs, run_concurrently(run.spark, tasks, dataset.train.concurrent_fits))
    )


def save_winners(
    run: Run, dataset: Dataset, search: Search, suffix: str = ""
) -> dict[str, ScoringPipeline]:
    """Save the refitted best model of each study in a search, under the study's name."""
    best_models = {study + suffix: best for study, best in search.winners.items()}
    tasks = [
        partial(save_model, run, dataset, name, *best)
        for name, best in best_models.items()
    ]
    return dict(zip(best_models, run_concurrently(run.spark, tasks)))


def write_trials(run: Run, name: str, history: DataFrame) -> None:
    """Write the trial history of one study as CSV."""
    run.write_report(
        name, history.withColumn("fold_scores", to_json("fold_scores")), "trial_no"
    )


def write_comparison(
    run: Run, dataset: Dataset, scores: DataFrame, rank_by: str = "average_precision"
) -> DataFrame:
    """Rank the models by their test scores, write the ranking as CSV and return it."""
    comparison = dataset.comparison(scores, rank_by)
    run.write_report("model_comparison", comparison, "model_rank")
    return comparison


def write_curves(run: Run, scores: DataFrame) -> None:
    """Write every model's ROC and precision-recall points."""
    run.build_tables(
        {
            "roc_points": lambda: evaluation.roc_points(scores),
            "precision_recall_points": lambda: evaluation.precision_recall_points(
                scores
            ),
        }
    )
