"""Monitor deployed models by streaming their logged scores."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.evaluation import MODEL, risk_level_totals
from riskloom.sources.batches import UpsertTable
from riskloom.sources.schemas import MODEL_SCORE_SCHEMA
from riskloom.sources.tables import read_stream
from riskloom.streaming.runner import start

MONITOR_SCHEMA = (
    "model_name string, risk_level string, n_scored bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "n_unjudged bigint, positive_rate double, flat_cost double"
)


def monitor_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the metrics table maintained by :func:`monitor_models`."""
    return UpsertTable(
        spark, f"{output}/model_monitor", MONITOR_SCHEMA, [MODEL, "risk_level"]
    )


def monitor_models(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain scoring volume, positive rate and confusion matrix counts per model and risk level."""
    metrics = risk_level_totals(read_stream(spark, source, MODEL_SCORE_SCHEMA))
    table = monitor_table(spark, output)
    return start(metrics, table, table.upsert, checkpoint, every)
