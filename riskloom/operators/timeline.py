"""Fraud metrics over time. Only transactions with a finite time and a label of 0 or 1 are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from riskloom.functions.numeric import double_sql, is_finite, percent
from riskloom.operators.ordering import running_totals
from riskloom.operators.series import filter_labelled
from riskloom.sources.schemas import FRAUD_LABEL


def _filter_labelled_with_time(cards: DataFrame) -> DataFrame:
    return filter_labelled(cards, FRAUD_LABEL).filter(is_finite("time_s"))


def _count_frauds_by(cards: DataFrame, group_key: str) -> DataFrame:
    return cards.groupBy(group_key).agg(
        count(FRAUD_LABEL).alias("n_rows"),
        count_if(col(FRAUD_LABEL) == 1).alias("n_fraud"),
    )


def hourly_fraud_rate(cards: DataFrame) -> DataFrame:
    """Compute transaction volume and fraud rate by hour of day across all days, along with the overall rate."""
    hour_of_day = expr("int(pmod(floor(time_s / 3600), 24))")
    global_window = Window.partitionBy()
    return _count_frauds_by(
        _filter_labelled_with_time(cards).withColumn("hour_of_day", hour_of_day),
        "hour_of_day",
    ).withColumns(
        {
            "fraud_pct": percent("n_fraud", "n_rows"),
            "overall_pct": percent(
                F.sum("n_fraud").over(global_window),
                F.sum("n_rows").over(global_window),
            ),
        }
    )


def time_bucket_rate(cards: DataFrame, buckets: int = 48) -> DataFrame:
    """Compute volume and fraud rate in equal-width buckets over the observed time range.

    Buckets are right-closed, and empty buckets are included.
    """
    valid_df = _filter_labelled_with_time(cards)
    min_time, max_time = valid_df.agg(F.min("time_s"), F.max("time_s")).first()
    min_sql = double_sql(min_time)
    max_sql = double_sql(max_time)
    position_sql = (
        f"try_divide({buckets} * (time_s - {min_sql}), {max_sql} - {min_sql})"
    )
    bucket_sql = f"int(least(greatest(ceil({position_sql}), 1), {buckets})) - 1"
    placeholder_df = cards.sparkSession.range(
        0, 0 if min_time is None else buckets, 1, 1
    ).selectExpr("int(id) AS bucket_no")
    bucketed_df = valid_df.selectExpr(
        f"{bucket_sql} AS bucket_no", FRAUD_LABEL
    ).unionByName(placeholder_df, allowMissingColumns=True)
    return _count_frauds_by(bucketed_df, "bucket_no").selectExpr(
        "bucket_no",
        f"{min_sql} + bucket_no * ({max_sql} - {min_sql}) / {buckets} AS start_s",
        f"if(bucket_no = {buckets - 1}, {max_sql}, {min_sql} + (bucket_no + 1) * ({max_sql} - {min_sql}) / {buckets}) AS end_s",
        "n_rows",
        "n_fraud",
        "try_divide(n_fraud, n_rows) AS fraud_rate",
    )


def cumulative_frauds(cards: DataFrame) -> DataFrame:
    """Return each transaction's row number and inclusive running fraud count, ordering by time and then by ID."""
    transactions_df = _filter_labelled_with_time(cards).select(
        "txn_id", "time_s", FRAUD_LABEL
    )
    totals_df = running_totals(
        transactions_df,
        "time_s",
        "txn_id",
        {"rows": lit(1), "frauds": col(FRAUD_LABEL)},
    )
    return totals_df.select(
        "txn_id", "time_s", col("rows_so_far").alias("seq_no"), "frauds_so_far"
    )
