"""Jobs that train anomaly detectors on unlabelled card payments and compare them on labelled data."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, map_from_arrays

from riskloom.functions.numeric import double_array_literal
from riskloom.jobs.card_training import build_card_dataset
from riskloom.jobs.ingest import load_cards
from riskloom.jobs.training import choose, save_models
from riskloom.models.isolation import IsolationSpec
from riskloom.models.kmeans import KMeansSpec
from riskloom.models.lof import LocalOutlierSpec
from riskloom.models.pipeline import score_with_each
from riskloom.operators.card_features import KEY_COMPONENTS, is_scorable, magnitude_of
from riskloom.operators.evaluation import MODEL
from riskloom.operators.sampling import SEED, TEST_SHARE
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import new_run
from riskloom.sources.schemas import CARD_MEASURES, FRAUD_LABEL, require_columns

log = logging.getLogger(__name__)

UNLABELLED_SPECS = {"isolation_forest": IsolationSpec(), "kmeans": KMeansSpec()}
STUDY_SPECS = {
    "lof": LocalOutlierSpec(),
    "isolation_forest": IsolationSpec(quantile=0.999),
    "kmeans": KMeansSpec(),
}
DETECTOR_OUTPUTS = ("raw_score", "cutoff", "probability", "prediction")


def detect_unlabelled(
    spark: SparkSession,
    source: str,
    output: str,
    models: Collection[str] = tuple(UNLABELLED_SPECS),
    seed: int = SEED,
    components: Sequence[str] = KEY_COMPONENTS,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Train and save unsupervised anomaly detectors, then score all scorable payments and flag anomalies.

    ``components`` lists the columns used to compute ``pca_magnitude`` and is persisted with the detectors.
    """
    specs = {name: UNLABELLED_SPECS[name] for name in choose(UNLABELLED_SPECS, models)}
    formulas = {"pca_magnitude": magnitude_of(components)}
    with new_run(spark, output) as run:
        cards_df = load_cards(run, source, csv_options, labelled=False)
        require_columns(cards_df, ["txn_id", *CARD_MEASURES])
        n_rows, n_scorable = cards_df.agg(count("*"), count_if(is_scorable())).first()
        run.write_json(
            "data_summary", {"n_rows": n_rows, "n_unscorable": n_rows - n_scorable}
        )
        log.info(
            "%d payments, %d of which cannot be scored", n_rows, n_rows - n_scorable
        )

        assumed_normal_df = cards_df.withColumn(FRAUD_LABEL, lit(0))
        dataset = build_card_dataset(
            assumed_normal_df, test_share=0, formulas=formulas, seed=seed
        )
        scores_df = score_with_each(
            dataset.rows,
            save_models(run, dataset, specs),
            "txn_id",
            outputs=DETECTOR_OUTPUTS,
        )
        return run.write_table(
            "scored_payments", scores_df.withColumnRenamed(MODEL, "detector")
        )


def study_detectors(
    spark: SparkSession,
    source: str,
    output: str,
    models: Collection[str] = tuple(STUDY_SPECS),
    seed: int = SEED,
    test_share: float = TEST_SHARE,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Fit anomaly detectors on non-fraud training payments only, save them, and rank them on a shared holdout set."""
    specs = {name: STUDY_SPECS[name] for name in choose(STUDY_SPECS, models)}
    with new_run(spark, output) as run:
        cards_df = load_cards(run, source, csv_options)
        dataset = build_card_dataset(
            cards_df, test_share, scaling="standard", seed=seed, normal_only=True
        )
        detectors = save_models(run, dataset, specs)
        ranked_df = dataset.comparison(
            dataset.test_scores(detectors, score="raw_score")
        )
        cutoffs = map_from_arrays(
            lit(list(detectors)),
            double_array_literal(
                detector.model.cutoff for detector in detectors.values()
            ),
        )
        comparison_df = ranked_df.select(
            MODEL,
            lit(dataset.rows.filter("data_split = 'train'").count())
            .cast("bigint")
            .alias("n_train"),
            col("n_train").alias("n_fitted"),
            "n_test",
            cutoffs[col(MODEL)].alias("cutoff"),
            *ranked_df.columns[3:],
        )
        run.write_report("model_comparison", comparison_df, "model_rank")
    return comparison_df
