"""Exploratory data analysis of card payments in a single run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.jobs.ingest import load_cards
from riskloom.operators import correlation, describe, discrimination, quality, timeline
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import new_run
from riskloom.sources.schemas import CARD_COLUMNS, CARD_MEASURES, FRAUD_LABEL

BOX_PLOT_COLUMNS = ("amount", "v14", "v12", "v10", "v17", "v3")


def fraud_box_stats(cards: DataFrame) -> DataFrame:
    """Compute per-class box plot statistics for the amount and the key components."""
    return describe.box_stats(cards, BOX_PLOT_COLUMNS, col(FRAUD_LABEL), ["0", "1"])


def correlations_with_label(cards: DataFrame) -> DataFrame:
    """Compute the correlation matrix of all card columns and the label, treating labels other than 0 or 1 as null."""
    label = when(col(FRAUD_LABEL).isin(0, 1), col(FRAUD_LABEL))
    return correlation.correlation_matrix(
        cards.withColumn(FRAUD_LABEL, label), [*CARD_COLUMNS, FRAUD_LABEL]
    )


def explained_variance(cards: DataFrame) -> DataFrame:
    """Fit PCA on the component and amount columns and return the explained variance ratios."""
    return correlation.PrincipalComponents.fit(cards, CARD_MEASURES).explained_variance(
        cards.sparkSession
    )


TABLES = {
    "discrimination": partial(
        discrimination.fraud_discrimination, columns=CARD_COLUMNS, label=FRAUD_LABEL
    ),
    "column_statistics": partial(describe.describe, columns=CARD_COLUMNS),
    "outliers": partial(
        describe.outlier_enrichment, columns=CARD_MEASURES, label=FRAUD_LABEL
    ),
    "class_histograms": partial(
        describe.class_histograms, columns=CARD_COLUMNS, label=FRAUD_LABEL
    ),
    "box_statistics": fraud_box_stats,
    "data_quality": partial(quality.column_quality, surrogate_keys=["txn_id"]),
    "class_balance": quality.card_summary,
    "correlations": correlations_with_label,
    "explained_variance": explained_variance,
    "hourly_fraud_rate": timeline.hourly_fraud_rate,
    "time_bucket_rate": timeline.time_bucket_rate,
}


def _build_feature_summary(tables: dict[str, DataFrame]) -> DataFrame:
    missing_counts = tables["data_quality"].selectExpr(
        "column_name AS feature", "n_missing + n_infinite AS n_missing"
    )
    is_significant = (
        (col("ks_p") < discrimination.SIGNIFICANCE)
        .eqNullSafe(True)
        .alias("significant")
    )
    effect_sizes = tables["discrimination"].select(
        "feature", "cohens_d", "effect_size", "ks_stat", "d_rank", is_significant
    )
    label_correlations = tables["correlations"].filter(col("feature_b") == FRAUD_LABEL)
    return (
        missing_counts.join(
            tables["column_statistics"].select("feature", "mean", "std", "median"),
            "feature",
        )
        .join(effect_sizes, "feature")
        .join(
            label_correlations.selectExpr("feature_a AS feature", "r AS label_r"),
            "feature",
        )
        .join(
            tables["outliers"].select("feature", "outlier_pct", "enrichment"),
            "feature",
            "left",
        )
    )


def explore_cards(
    spark: SparkSession,
    source: str,
    output: str,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Write all exploration tables and return a summary, built from them, of how well each feature separates fraud."""
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        tables = run.build_tables(
            {name: partial(builder, cards) for name, builder in TABLES.items()}
        )
        derived_tables = {
            "digest": _build_feature_summary(tables),
            "effect_sizes": discrimination.effect_size_summary(
                tables["discrimination"]
            ),
            "collinear_pairs": correlation.collinear_pairs(
                cards, tables["discrimination"]
            ),
        }
        return run.write_tables(derived_tables)[0]
