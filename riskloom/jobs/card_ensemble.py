"""Combine deployed, newly trained and custom card models into a single saved ensemble."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from riskloom.functions.numeric import quoted
from riskloom.jobs.card_training import build_card_dataset
from riskloom.jobs.ingest import load_cards
from riskloom.jobs.training import Params, apply_param_overrides, write_comparison
from riskloom.models.ensemble import Ensemble, as_scorer, check_combination
from riskloom.models.external import ObjectScorer
from riskloom.models.kinds import spec_of
from riskloom.models.pipeline import Scorer
from riskloom.models.store import load_pipelines, list_saved_models
from riskloom.operators.card_features import MODEL_INPUTS
from riskloom.operators.ensembles import HYBRID_WEIGHTS
from riskloom.operators.evaluation import DEFAULT_THRESHOLD, MODEL
from riskloom.operators.sampling import SEED, TEST_SHARE
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import new_run
from riskloom.sources.schemas import FRAUD_LABEL

# Maps each name to a fitted pyspark.ml stage, a saved PipelineModel path, or an object with predict_proba and predict.
CustomModels = Mapping[str, object]
ENSEMBLE = "ensemble"


def build_ensemble(
    spark: SparkSession,
    source: str,
    output: str,
    weights: Mapping[str, float] = HYBRID_WEIGHTS,
    store: str | None = None,
    own: CustomModels | None = None,
    combination: str = "weighted_average",
    threshold: float = DEFAULT_THRESHOLD,
    test_share: float = TEST_SHARE,
    params: Params | None = None,
    seed: int = SEED,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Build and save an ensemble of card models, score all usable payments, and evaluate it against its members.

    The keys of ``weights`` name the members. Each is looked up first in the custom models (``own``), then in ``store``,
    from which it is loaded unchanged. Any other name is treated as a model type and fitted on the training split.
    Custom models receive the 34 unscaled input features. The full ensemble is saved as the model ``ensemble``, and all
    scores are computed with the reloaded copy.
    """
    check_combination(weights, combination)
    if ENSEMBLE in weights:
        raise ValueError(f"a member cannot be called {ENSEMBLE}")
    fitted_models = {
        name: _build_custom_scorer(spark, name, model)
        for name, model in (own or {}).items()
        if name in weights
    }
    if store and (
        saved_names := (weights.keys() - fitted_models)
        & set(list_saved_models(spark, store))
    ):
        fitted_models |= load_pipelines(spark, store, saved_names)
    specs = apply_param_overrides(
        {name: spec_of(name) for name in weights if name not in fitted_models}, params
    )

    with new_run(spark, output) as run:
        dataset = build_card_dataset(
            load_cards(run, source, csv_options), test_share, seed=seed
        )
        fit_tasks = [
            lambda spec=spec: dataset.pipeline(spec) for spec in specs.values()
        ]
        fitted_models |= dict(
            zip(
                specs, run_concurrently(spark, fit_tasks, dataset.train.concurrent_fits)
            )
        )
        ensemble = Ensemble(fitted_models, weights, combination, threshold).save(
            spark, run.path(f"models/{ENSEMBLE}")
        )

        predictions_df = ensemble.score(dataset.rows).drop(
            "row_key", "label", *MODEL_INPUTS
        )
        weight_columns = {
            f"{name}_weight": lit(float(weight)) for name, weight in weights.items()
        }
        scores_df = run.write_table(
            "scores", predictions_df.withColumns(weight_columns)
        )
        write_comparison(
            run,
            dataset,
            _unpivot_model_scores(scores_df.filter("data_split = 'test'"), weights),
        )
    return scores_df


def _build_custom_scorer(spark: SparkSession, name: str, model: object) -> Scorer:
    if isinstance(model, str):
        model = (
            PipelineModel.read().session(spark).load(files.require_path(spark, model))
        )
    if hasattr(model, "predict_proba"):
        return ObjectScorer(model, MODEL_INPUTS).checked(name)
    return as_scorer(name, model)


def _unpivot_model_scores(
    scores_df: DataFrame, members: Mapping[str, float]
) -> DataFrame:
    member_columns = {name: (f"{name}_score", f"{name}_prediction") for name in members}
    score_structs = [
        struct(lit(name), col(quoted(score_col)), col(quoted(prediction_col))).cast(
            f"struct<{MODEL} string, score double, prediction int>"
        )
        for name, (score_col, prediction_col) in (
            member_columns | {ENSEMBLE: ("probability", "prediction")}
        ).items()
    ]
    return scores_df.select(
        col(FRAUD_LABEL).alias("true_label"), inline(array(*score_structs))
    )
