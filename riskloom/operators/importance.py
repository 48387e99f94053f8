"""Rank, select and group features by model feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from riskloom.operators.accounts import BEHAVIOUR_FEATURES
from riskloom.operators.loan_features import TERM_FEATURES
from riskloom.runtime import create_local_df

TOP_FEATURES = 20
MIN_IMPORTANCE = 0.01


def ranked_importances(
    spark: SparkSession,
    names: Sequence[str],
    importances: Sequence[float],
    min_importance: float = MIN_IMPORTANCE,
) -> DataFrame:
    """Return one row per feature with its rank and flags for being in the top 20 and meeting ``min_importance``."""
    ranked = sorted(
        zip(names, importances, strict=True),
        key=lambda feature: (-feature[1], feature[0]),
    )
    return create_local_df(
        spark,
        [
            (name, importance, rank, rank <= TOP_FEATURES, importance >= min_importance)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ],
        "feature string, importance double, importance_rank int, in_top_20 boolean, selected boolean",
    )


def importance_by_family(importances: DataFrame) -> DataFrame:
    """Aggregate loan feature importances by family: loan terms (KYC), account behaviour (KYT), base or interaction."""
    feature = col("feature")
    family = (
        when(feature.isin(*TERM_FEATURES), "KYC")
        .when(feature.isin(*BEHAVIOUR_FEATURES), "KYT")
        .when(feature.rlike("amount|duration|payment"), "KYC (base)")
        .when(feature.rlike("balance|transaction|tx"), "KYT (base)")
        .otherwise("Interaction")
    )
    families = importances.groupBy(family.alias("family")).agg(
        count("*").alias("n_features"),
        F.sum("importance").alias("importance_sum"),
        avg("importance").alias("importance_mean"),
    )
    return families.withColumn(
        "family_rank",
        row_number().over(Window.orderBy(desc("importance_sum"), "family")),
    )
