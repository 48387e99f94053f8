"""Tests that streaming state and work scale with each micro-batch's changes rather than the full history."""

import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from riskloom.sources.batches import BucketedTable
from riskloom.sources.tables import read_table
from riskloom.streaming import accounts, loans, scoring
from tests.support import to_pandas, get_query, read, roc_auc


def test_bucketed_table_lookup_prunes_buckets_and_reads_few_runs(spark, tmp_path):
    def open_table() -> BucketedTable:
        return BucketedTable(spark, str(tmp_path), "key bigint, batch int", "key")

    table = open_table()
    batch_numbers = [*range(9), *range(12, 21)]
    for batch_no in batch_numbers:
        table = open_table() if batch_no % 7 == 0 else table
        for _ in range(2):
            table.append(
                spark.range(6).selectExpr(
                    "id AS key", f"{batch_no} AS batch", "id % 3 AS bucket"
                ),
                batch_no,
            )
    keys_df = spark.sql("SELECT 4L AS key, 1 AS bucket")
    for reader, as_of, n_runs in (
        (table, 20, 3),
        (open_table(), 20, 3),
        (open_table(), 10, 3),
        (table, 18, 1),
    ):
        matched_df = reader.around(keys_df, as_of)
        assert sorted(matched_df.collect()) == [
            (4, batch_no) for batch_no in batch_numbers if batch_no <= as_of
        ]
        assert len(matched_df.inputFiles()) == n_runs and all(
            "bucket=1" in path for path in matched_df.inputFiles()
        )
    assert table.around(keys_df.limit(0), 20).isEmpty()


class RequestService:
    """Test harness that feeds the scoring stream copies of one valid request with synthetic IDs and timestamps."""

    def __init__(self, spark, store: str, folder: Path, memory_seconds: int):
        self.spark = spark
        self.store = store
        self.folder = folder
        self.memory_seconds = memory_seconds
        self.schema = pq.read_schema(f"{store}/score_requests.parquet")
        (folder / "inbox").mkdir()

    def deliver(self, timestamps_by_id: dict[int, datetime]) -> int:
        """Process a batch of requests and return the number of IDs in the state store."""
        payload = "{" + ", ".join(f'"V{i}": 0' for i in range(1, 29)) + ', "Amount": 1}'
        request = {"endpoint": "single", "payload": payload}
        rows = [
            request | {"request_id": request_id, "received_at": ts}
            for request_id, ts in timestamps_by_id.items()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, self.schema),
            self.folder / "inbox" / f"{time.time_ns()}.parquet",
        )
        input_dir, output_dir, state_dir = (
            str(self.folder / name) for name in ("inbox", "out", "state")
        )
        query = scoring.score_requests(
            self.spark,
            input_dir,
            self.store,
            output_dir,
            state_dir,
            None,
            self.memory_seconds,
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    def answered(self) -> list[int]:
        return sorted(
            to_pandas(
                scoring.reply_table(self.spark, str(self.folder / "out")).read()
            ).request_id
        )


def test_request_state_is_bounded_and_late_duplicates_are_dropped(
    spark, tiny_dir, tmp_path
):
    service = RequestService(spark, tiny_dir, tmp_path, memory_seconds=1)
    now = datetime.now(UTC)
    first_batch = {
        request_id: now + timedelta(days=(-400, 0, 400)[request_id % 3])
        for request_id in range(30)
    }
    state_sizes = [service.deliver(first_batch)]
    for start in range(30, 150, 30):
        time.sleep(1)
        state_sizes.append(
            service.deliver(dict.fromkeys(range(start, start + 30), datetime.now(UTC)))
        )
    assert max(state_sizes) <= 60
    service.deliver(first_batch | {150: now - timedelta(days=400)})
    assert service.answered() == list(range(151))
    service.memory_seconds = 60
    with pytest.raises(ValueError, match="another memory_seconds"):
        service.deliver(first_batch)


def test_recent_duplicates_are_dropped_without_reading_processed_id_files(
    spark, tiny_dir, tmp_path, monkeypatch
):
    service = RequestService(spark, tiny_dir, tmp_path, 3600)
    now = datetime.now(UTC)
    lookups = []
    original_around = BucketedTable.around
    monkeypatch.setattr(
        BucketedTable,
        "around",
        lambda *args: lookups.append(original_around(*args)) or lookups[-1],
    )
    for ids in (range(5), range(8)):
        service.deliver(dict.fromkeys(ids, now))
    assert service.answered() == list(range(8)) and [
        df.inputFiles() for df in lookups
    ] == [[], []]


def test_overdraft_batches_are_processed_incrementally(spark, tmp_path):
    input_dir, loans_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "loans", "out")
    )

    def run_batch() -> tuple[int, int, int]:
        query = accounts.flag_overdrawn_loans(
            spark, input_dir, loans_dir, output_dir, f"{output_dir}/state"
        )
        query.awaitTermination()
        progress = query.lastProgress
        n_written = spark.read.parquet(
            f"{output_dir}/overdrawn_loans/batch_no={progress.batchId}"
        ).count()
        return (
            progress.numInputRows,
            progress.stateOperators[0].numRowsUpdated,
            n_written,
        )

    spark.range(3000).selectExpr(
        "id AS loan_id", "greatest(id - 1000, 0) AS account_id"
    ).write.parquet(loans_dir)
    spark.range(2500).selectExpr("id AS account_id", "-5D AS balance").write.parquet(
        input_dir
    )
    assert run_batch()[2] == 3000
    spark.sql("SELECT 7L AS account_id, -9D AS balance").write.parquet(
        input_dir, mode="append"
    )
    assert run_batch() == (1, accounts.LANES, 1)
    spark.sql("SELECT 9000L AS loan_id, 2400L AS account_id").write.parquet(
        loans_dir, mode="append"
    )
    assert run_batch() == (1, 1, 1)
    flagged = to_pandas(accounts.overdrawn_table(spark, output_dir).read()).set_index(
        "loan_id"
    )
    assert len(flagged) == 3001 and flagged.n_overdrafts[[1007, 9000]].tolist() == [
        2,
        1,
    ]


def test_streaming_scores_rank_defaulted_loans_higher(spark, data_dir):
    accepted = to_pandas(
        get_query("loan_csv_ingest")(spark, data_dir).where("reject_reason IS NULL")
    )
    scored = to_pandas(get_query("stream_loan_scoring")(spark, data_dir))
    assert sorted(scored.line_id) == sorted(accepted.line_id)
    scored = scored.merge(accepted[["line_id", "account_id", "status"]])
    assert roc_auc((scored.status == "D").astype(int), scored.probability) > 0.8

    new_transactions = to_pandas(
        get_query("ledger_csv_ingest")(spark, data_dir).where("reject_reason IS NULL")
    )
    counts = (
        pd.concat([read(data_dir, "ledger"), new_transactions])
        .groupby("account_id")
        .trans_id.count()
    )
    assert (
        scored.n_transactions.tolist()
        == scored.account_id.map(counts).fillna(0).tolist()
    )
