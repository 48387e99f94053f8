"""Score requests as they arrive.

Requests may be redelivered and may arrive arbitrarily late. Streaming state holds only recent request IDs, and all
processed IDs are also stored in a table bucketed by request hour. A request is looked up in its hour's bucket only if
it is old enough to have expired from the state, so neither the state nor the work per batch grows with the history.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    current_timestamp,
    explode,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from riskloom.jobs.card_scoring import (
    REJECTION_SCHEMA,
    RESPONSE_SCHEMA,
    get_rejected_requests,
    replies,
    classify_requests,
)
from riskloom.models.pipeline import Scorer
from riskloom.models.store import load_pipelines
from riskloom.runtime import cached, run_concurrently, ship_package_for
from riskloom.sources.batches import (
    AppendTable,
    BucketedTable,
    UpsertTable,
    get_or_store_setting,
)
from riskloom.sources.requests import allow_duplicate_json_keys
from riskloom.sources.schemas import REQUEST_SCHEMA
from riskloom.sources.tables import read_stream
from riskloom.streaming.runner import BatchWriter, start, write_coalesced

HOUR_MICROS = 3_600_000_000
DEDUP_TTL_SECONDS = 24 * 3600
# Hour buckets wrap around after a year. An extra bucket holds requests timestamped well ahead of processing time.
HOUR_BUCKETS, AHEAD_BUCKET = 365 * 24, -1
ALERT_KEYS = ("hour_start", "model_used")
ALERT_TOTALS = {
    "n_requests": "count_if(item_no = 1)",
    "total_count": "count(*)",
    "fraud_count": "count_if(is_fraud)",
    "high_risk_count": "count_if(risk_level = 'HIGH')",
    "flagged_amount": "sum(if(is_fraud, amount, 0))",
}
ALERT_SCHEMA = (
    "hour_start timestamp, model_used string, n_requests bigint, total_count bigint, fraud_count bigint, "
    "high_risk_count bigint, flagged_amount double"
)


def reply_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of responses written by :func:`score_requests`."""
    return AppendTable(spark, f"{output}/replies", RESPONSE_SCHEMA)


def rejected_request_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of requests rejected by :func:`score_requests`."""
    return AppendTable(spark, f"{output}/quarantine", REJECTION_SCHEMA)


def alert_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of hourly totals maintained by :func:`track_hourly_alerts`."""
    return UpsertTable(spark, f"{output}/hourly_alerts", ALERT_SCHEMA, ALERT_KEYS)


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by request ID to limit skew, since streaming deduplication has no map-side step."""
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def _start_deduplicated_stream(
    spark: SparkSession,
    source: str,
    pipelines: Mapping[str, Scorer],
    table: AppendTable | UpsertTable,
    write_batch: BatchWriter,
    checkpoint: str,
    every: str | None,
    memory_seconds: int,
) -> StreamingQuery:
    """Start a query that classifies each request and passes it to ``write_batch`` only on its first arrival.

    An ID stays in the state for ``memory_seconds`` (the TTL) after it first arrives. A duplicate less than half the TTL
    old is therefore guaranteed to match the state, unless the original arrived more than half the TTL before its
    ``received_at``.
    """
    if (
        get_or_store_setting(spark, f"{checkpoint}/memory_seconds.json", memory_seconds)
        != memory_seconds
    ):
        raise ValueError(
            f"the checkpoint {checkpoint} was started with another memory_seconds"
        )
    allow_duplicate_json_keys(spark)
    dedup_table = BucketedTable(
        spark, f"{checkpoint}/answered", "request_id bigint", "request_id"
    )
    source_df = read_stream(spark, source, REQUEST_SCHEMA)
    source_df = source_df.mapInArrow(
        ship_package_for(_deduplicate_map_side), REQUEST_SCHEMA
    )
    # The watermark uses processing time, so it expires state without ever dropping late requests.
    timestamped_df = source_df.withColumn("arrived_at", current_timestamp())
    timestamped_df = timestamped_df.withWatermark(
        "arrived_at", f"{memory_seconds} seconds"
    )
    deduplicated_df = timestamped_df.dropDuplicatesWithinWatermark(["request_id"])
    age_seconds = (unix_micros("arrived_at") - unix_micros("received_at")) / 1e6
    hour_bucket = pmod(floor(unix_micros("received_at") / HOUR_MICROS), HOUR_BUCKETS)
    write_bucket = when(age_seconds >= -memory_seconds / 2, hour_bucket).otherwise(
        AHEAD_BUCKET
    )
    read_buckets = array_compact(
        array(when(age_seconds >= memory_seconds / 2, hour_bucket), lit(AHEAD_BUCKET))
    )

    def write_new_requests(batch_df: DataFrame, batch_no: int) -> None:
        seen = dedup_table.around(
            batch_df.select("request_id", explode(read_buckets).alias("bucket")),
            batch_no - 1,
        )
        with cached(batch_df.join(seen, "request_id", "left_anti")) as new_df:
            ids = new_df.select("request_id", write_bucket.alias("bucket"))
            run_concurrently(
                spark,
                [
                    lambda: dedup_table.append(ids, batch_no),
                    lambda: write_batch(new_df, batch_no),
                ],
            )

    requests = classify_requests(deduplicated_df, pipelines, "arrived_at")
    return start(
        requests, table, write_new_requests, checkpoint, every, merge_tasks=False
    )


def score_requests(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    memory_seconds: int = DEDUP_TTL_SECONDS,
) -> StreamingQuery:
    """Write exactly one response per payment in each request, and quarantine rejected requests."""
    pipelines = load_pipelines(spark, store)
    table = reply_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        write_tasks = [
            lambda: write_coalesced(
                table.append, replies(batch_df, pipelines), batch_no
            ),
            lambda: write_coalesced(
                rejected_request_table(spark, output).append,
                get_rejected_requests(batch_df),
                batch_no,
            ),
        ]
        run_concurrently(spark, write_tasks)

    return _start_deduplicated_stream(
        spark, source, pipelines, table, write_batch, checkpoint, every, memory_seconds
    )


def track_hourly_alerts(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    memory_seconds: int = DEDUP_TTL_SECONDS,
) -> StreamingQuery:
    """Maintain scored payment and alert totals per UTC hour and model. Late requests count in their event-time hour."""
    pipelines = load_pipelines(spark, store)
    table = alert_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        received_micros = unix_micros("received_at")
        batch_totals = (
            replies(batch_df, pipelines)
            .withColumn(
                "hour_start",
                timestamp_micros(received_micros - pmod(received_micros, HOUR_MICROS)),
            )
            .groupBy(*ALERT_KEYS)
            .agg(
                *[F.expr(expr).alias(name) for name, expr in ALERT_TOTALS.items()],
                lit(True).alias("changed"),
            )
        )
        running_totals = (
            batch_totals.unionByName(
                table.read(as_of=batch_no - 1), allowMissingColumns=True
            )
            .groupBy(*ALERT_KEYS)
            .agg(
                *[F.sum(name).alias(name) for name in ALERT_TOTALS],
                F.max("changed").alias("changed"),
            )
        )
        write_coalesced(table.upsert, running_totals.filter("changed"), batch_no)

    return _start_deduplicated_stream(
        spark, source, pipelines, table, write_batch, checkpoint, every, memory_seconds
    )
