"""Score card payments from a table or JSON requests using saved models. No models are fitted here."""

import logging
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    expr,
    left,
    lit,
    md5,
    when,
    xxhash64,
)

from riskloom.functions.bands import CARD_RISK_LEVELS, assign_band
from riskloom.jobs.ingest import load_cards
from riskloom.models.ensemble import Ensemble
from riskloom.models.pipeline import Scorer, score_with_each
from riskloom.models.store import load_pipelines
from riskloom.operators.card_features import (
    is_scorable,
    unscorable_reason,
    filter_valid_payments,
    with_model_inputs,
)
from riskloom.operators.ensembles import HYBRID_WEIGHTS
from riskloom.operators.evaluation import DEFAULT_THRESHOLD, backtest
from riskloom.runtime import cached, run_concurrently, materialize
from riskloom.sources import requests
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import new_run
from riskloom.sources.schemas import CARD_MEASURES, FRAUD_LABEL, require_columns
from riskloom.sources.tables import is_parquet, read_parquet, spread

log = logging.getLogger(__name__)

DEFAULT_MODEL = "boosted_trees"
RESPONSE_SCHEMA = (
    "request_id bigint, item_no int, transaction_id string, is_fraud boolean, probability double, "
    "risk_level string, model_used string, scored_at timestamp"
)
REJECTION_SCHEMA = (
    "request_id bigint, received_at timestamp, model_used string, payload string, reason string, "
    "faults array<struct<item_no int, field_name string, problem string>>"
)


def _verdict(score_col: str, threshold: Column | float) -> list[Column]:
    """Build the prediction columns. The probability is rounded; the fraud flag and risk level use the exact score."""
    return [
        F.round(score_col, 6).alias("probability"),
        (col(score_col) >= threshold).alias("is_fraud"),
        assign_band(score_col, CARD_RISK_LEVELS).alias("risk_level"),
    ]


def _get_scorable_payments(cards: DataFrame) -> DataFrame:
    require_columns(cards, ["txn_id", *CARD_MEASURES])
    payments = with_model_inputs(spread(cards.filter(is_scorable())), all_scorable=True)
    return payments.withColumn("row_key", col("txn_id"))


def _get_unscorable_payments(cards: DataFrame) -> DataFrame:
    return cards.filter(~is_scorable().eqNullSafe(True)).withColumn(
        "reason", unscorable_reason()
    )


def score_with_ensemble(cards: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return the member predictions, ensemble prediction and risk level for each scorable payment."""
    payments = _get_scorable_payments(cards)
    scored = ensemble.score(payments).drop(
        *[name for name in payments.columns if name != "txn_id"]
    )
    return scored.withColumn("risk_level", assign_band("probability", CARD_RISK_LEVELS))


def score_cards(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    models: Collection[str] | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Score a table or CSV export of payments with the selected saved models, and quarantine the unscorable rows."""
    pipelines = load_pipelines(spark, store, models)
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        scores = score_with_each(_get_scorable_payments(cards), pipelines, "txn_id")
        tables = {
            "predictions": scores.select(
                "txn_id", "model_name", *_verdict("score", threshold)
            ),
            "quarantine": _get_unscorable_payments(cards),
        }
        return run.write_tables(tables)[0]


def backtest_cards(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    models: Collection[str] | None = None,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Backtest and rank saved models on labelled payments, reporting their errors and costs at three thresholds."""
    pipelines = load_pipelines(spark, store, models)
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        valid_payments = filter_valid_payments(cards)
        n_rows, n_labelled = cards.agg(count("*"), count(FRAUD_LABEL)).first()
        # A CSV export without a class field is loaded with null labels.
        if n_rows and not n_labelled and not is_parquet(spark, source):
            raise ValueError(f"missing input columns: {FRAUD_LABEL}")
        n_invalid = n_rows - valid_payments.count()
        run.write_json("data_summary", {"n_rows": n_rows, "n_unusable": n_invalid})
        log.info("%d payments, %d unusable", n_rows, n_invalid)

        scores = score_with_each(
            _get_scorable_payments(valid_payments), pipelines, FRAUD_LABEL, "amount"
        )
        report = materialize(
            backtest(materialize(scores.withColumnRenamed(FRAUD_LABEL, "true_label")))
        )
        run.write_report("backtest", report, "model_rank", "threshold_pct")
    return report


def blend_cards(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    weights: Mapping[str, float] = HYBRID_WEIGHTS,
    combination: str = "weighted_average",
    threshold: float = DEFAULT_THRESHOLD,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Score payments with a weighted average or vote of saved models, including each member's prediction."""
    ensemble = Ensemble(
        load_pipelines(spark, store, weights), weights, combination, threshold
    )
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        tables = {
            "predictions": score_with_ensemble(cards, ensemble),
            "quarantine": _get_unscorable_payments(cards),
        }
        return run.write_tables(tables)[0]


def classify_requests(
    deduplicated_requests: DataFrame,
    known_models: Collection[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Decode requests and resolve ``model_used``, ``threshold`` and ``outcome`` for each.

    The outcome is invalid, unknown_model or scored. Only rejected requests keep their payload.
    """
    model_used = coalesce("model_name", lit(DEFAULT_MODEL))
    reject_reason = when(~col("is_valid"), "invalid").when(
        ~model_used.isin(*known_models), "unknown_model"
    )
    return requests.decode(deduplicated_requests).select(
        "request_id",
        "received_at",
        "records",
        *passthrough_cols,
        model_used.alias("model_used"),
        expr(f"coalesce(nanvl(threshold, NULL), {DEFAULT_THRESHOLD})").alias(
            "threshold"
        ),
        reject_reason.otherwise("scored").alias("outcome"),
        when(reject_reason.isNotNull(), col("payload")).alias("payload"),
    )


def replies(
    classified_requests: DataFrame, pipelines: Mapping[str, Scorer]
) -> DataFrame:
    """Return one :data:`RESPONSE_SCHEMA` row, plus ``received_at`` and ``amount``, per record of each accepted request.

    Each model scores only its own requests, so ``classified_requests`` is scanned once per model and should be cached.
    """
    record_hash = md5(concat_ws(":", "request_id", "item_no"))

    def score_requests(model_name: str) -> DataFrame:
        accepted = classified_requests.filter(
            (col("outcome") == "scored") & (col("model_used") == model_name)
        )
        records = requests.get_valid_records(
            accepted, "received_at", "model_used", "threshold"
        )
        payments = with_model_inputs(records, all_scorable=True)
        return (
            pipelines[model_name]
            .score(payments.withColumn("row_key", xxhash64("request_id", "item_no")))
            .select(
                "request_id",
                "item_no",
                concat(lit("txn_"), left(record_hash, lit(12))).alias("transaction_id"),
                *_verdict("probability", col("threshold")),
                "model_used",
                current_timestamp().alias("scored_at"),
                "received_at",
                "amount",
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            classified_requests.sparkSession,
            [partial(score_requests, n) for n in pipelines],
        ),
    )


def get_rejected_requests(classified_requests: DataFrame) -> DataFrame:
    """Return one :data:`REJECTION_SCHEMA` row per rejected request."""
    return classified_requests.filter("outcome != 'scored'").select(
        "request_id",
        "received_at",
        "model_used",
        "payload",
        col("outcome").alias("reason"),
        requests.get_validation_errors().alias("faults"),
    )


def score_batch_requests(
    spark: SparkSession, source: str, store: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Score the batch requests in a request log, then write and return the responses and the rejected requests."""
    requests.allow_duplicate_json_keys(spark)
    pipelines = load_pipelines(spark, store)
    batch_requests = requests.deduplicate_requests(
        read_parquet(spark, source).filter("endpoint = 'batch'")
    )
    with new_run(spark, output) as run, cached(
        classify_requests(batch_requests, pipelines)
    ) as classified_requests:
        return tuple(
            run.write_tables(
                {
                    "replies": replies(classified_requests, pipelines),
                    "quarantine": get_rejected_requests(classified_requests),
                }
            )
        )


def summarise_batch_requests(
    spark: SparkSession, source: str, store: str, output: str
) -> DataFrame:
    """Score the batch requests in a request log and return the outcome, payment count and alert count per request."""
    responses, rejected = score_batch_requests(spark, source, store, output)
    scored_summary = responses.groupBy("request_id").agg(
        lit("scored").alias("outcome"),
        count("*").alias("total_count"),
        count_if("is_fraud").alias("fraud_count"),
    )
    return scored_summary.union(rejected.select("request_id", "reason", lit(0), lit(0)))


def decode_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the valid records in a request log as typed payments, and quarantine requests that fail validation."""
    requests.allow_duplicate_json_keys(spark)
    decoded = requests.decode(
        requests.deduplicate_requests(read_parquet(spark, source))
    )
    payload_if_invalid = when(~col("is_valid"), col("payload"))
    with new_run(spark, output) as run, cached(
        decoded.withColumn("payload", payload_if_invalid)
    ) as decoded:
        invalid_requests = decoded.filter("NOT is_valid")
        tables = {
            "payments": requests.get_valid_records(decoded, "received_at"),
            "quarantine": invalid_requests.select(
                "request_id",
                "received_at",
                "payload",
                requests.get_validation_errors().alias("faults"),
            ),
        }
        return run.write_tables(tables)[0]
