"""Incremental tables, profile refreshes and streams match a single clean run across batches, replays and crashes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.jobs import profile_refresh
from riskloom.jobs.profile_refresh import ProfileStore
from riskloom.operators.accounts import account_profiles
from riskloom.runtime import materialize
from riskloom.sources import files
from riskloom.sources.batches import AppendTable, UpsertTable
from riskloom.sources.runs import get_latest_run, new_run
from riskloom.sources.tables import read_table
from riskloom.streaming import accounts, monitoring, runner, scoring
from tests.support import assert_same_rows, to_pandas, get_query

# Query name -> (source table, job, extra input path suffixes, output table).
STREAMS = {
    "stream_request_scoring": (
        "score_requests",
        scoring.score_requests,
        [""],
        scoring.reply_table,
    ),
    "stream_hourly_alerts": (
        "score_requests",
        scoring.track_hourly_alerts,
        [""],
        scoring.alert_table,
    ),
    "stream_account_profile": (
        "ledger",
        accounts.track_profiles,
        [],
        accounts.profile_table,
    ),
    "stream_overdrawn_loans": (
        "ledger",
        accounts.flag_overdrawn_loans,
        ["/loans.parquet"],
        accounts.overdrawn_table,
    ),
    "stream_model_monitor": (
        "model_scores",
        monitoring.monitor_models,
        [],
        monitoring.monitor_table,
    ),
}


def test_get_latest_run_ignores_failed_runs(spark, tmp_path):
    with new_run(spark, str(tmp_path)) as completed_run:
        completed_run.write_json("note", 1)
    with pytest.raises(RuntimeError), new_run(spark, str(tmp_path)) as failed_run:
        failed_run.write_json("note", 2)
        raise RuntimeError
    assert get_latest_run(spark, str(tmp_path)).folder.endswith(completed_run.folder)
    assert get_latest_run(spark, completed_run.folder).folder.endswith(
        completed_run.folder
    )


def test_append_is_idempotent_and_ignores_failed_attempts(spark, tmp_path: Path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    (committed,) = tmp_path.glob("batch_no=0/*")
    shutil.copytree(
        committed,
        tmp_path / "batch_no=1" / "attempt=failed",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert table.read().count() == 2
    table.append(spark.range(7, 8), 1)
    assert sorted(table.read().collect()) == [(0, 0), (1, 0), (7, 1)]


def test_upsert_keeps_latest_row_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, value int", ["key"], snapshot_every=3
    )
    expected = {}
    for batch_no in range(5, 13):
        table.upsert(
            spark.range(batch_no % 5, batch_no % 5 + 2).selectExpr(
                f"{batch_no} AS value", "id AS key"
            ),
            batch_no,
        )
        expected |= {batch_no % 5: batch_no, batch_no % 5 + 1: batch_no}
        assert dict(table.read().collect()) == expected
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_writer_lists_table_once_for_consecutive_batches(spark, tmp_path, monkeypatch):
    writer, other_writer = (
        UpsertTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=2)
        for _ in range(2)
    )
    list_calls, original_names_in = [], files.names_in
    monkeypatch.setattr(
        files,
        "names_in",
        lambda *args: list_calls.append(args) or original_names_in(*args),
    )
    for batch_no in range(3):
        writer.upsert(spark.range(batch_no, batch_no + 1), batch_no)
        assert writer.read(as_of=batch_no).count() == batch_no + 1
    assert len(list_calls) == 1

    other_writer.upsert(spark.range(3, 4), 3)
    writer.upsert(spark.range(4, 5), 4)
    assert (writer.read().count(), writer.read(as_of=1).count()) == (5, 2)


def test_write_coalesced_preserves_upstream_parallelism(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "task int")
    runner.write_coalesced(
        table.append,
        spark.range(0, 40, 1, 4).selectExpr("spark_partition_id() AS task"),
        0,
    )
    assert (
        table.read().select("task").distinct().count() == 4
        and len(table.read().inputFiles()) == 1
    )


def crash_after(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch a write method to raise after it succeeds, simulating a job crash right after the write."""
    original = getattr(target_class, method_name)

    def write_and_crash(*args):
        original(*args)
        raise RuntimeError("crash made up for the test")

    monkeypatch.setattr(target_class, method_name, write_and_crash)


def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, dirty_dir, tmp_path, monkeypatch
):
    ledger_df = read_table(spark, dirty_dir, "ledger")
    store = ProfileStore(spark, str(tmp_path))
    history_df = ledger_df.where("trans_id % 50 > 0")
    batch_df = ledger_df.where("trans_id % 50 = 0")
    store.apply(history_df, 1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        crash_after(patch, AppendTable, "append")
        store.apply(batch_df, 2)
    assert_same_rows(
        to_pandas(store.profiles().drop("change_kind")),
        to_pandas(account_profiles(history_df)),
    )
    with pytest.raises(ValueError, match="rerun first"):
        store.apply(batch_df, 3)

    for _ in range(2):
        store.apply(batch_df, 2)
        assert_same_rows(
            to_pandas(store.profiles().drop("change_kind")),
            to_pandas(account_profiles(ledger_df)),
        )
    rewritten_df = spark.read.parquet(str(tmp_path / "profiles" / "batch_no=2"))
    assert (
        rewritten_df.count()
        == batch_df.select("account_id").dropna().distinct().count()
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_restarts_and_crash(
    spark, dirty_dir, tmp_path: Path, monkeypatch, name
):
    source_table, job, extra_inputs, output_table = STREAMS[name]
    rows = pq.read_table(f"{dirty_dir}/{source_table}.parquet")
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    input_dir.mkdir()

    def write_part_and_run(part: int | None) -> None:
        if part is not None:
            pq.write_table(
                rows.take(list(range(part % 3, len(rows), 3))[::-1]),
                input_dir / f"part-{part}.parquet",
            )
        job(
            spark,
            str(input_dir),
            *[dirty_dir + path for path in extra_inputs],
            output,
            str(tmp_path / "state"),
        ).awaitTermination()

    write_part_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, AppendTable, "append")
        write_part_and_run(1)
    write_part_and_run(None)
    write_part_and_run(2)
    if source_table == "score_requests":
        write_part_and_run(3)

    expected_df = get_query(name)(spark, dirty_dir)
    assert_same_rows(
        to_pandas(output_table(spark, output).read().select(expected_df.columns)),
        to_pandas(expected_df),
    )
    if name == "stream_request_scoring":
        n_processed = (
            scoring.rejected_request_table(spark, output).read().count()
            + expected_df.where("item_no = 1").count()
        )
        assert n_processed == len(rows["request_id"].unique())


def test_late_arriving_loan_is_flagged_without_new_overdraft(spark, tmp_path):
    input_dir, loans_dir, output = (
        str(tmp_path / name) for name in ("inbox", "loans", "out")
    )
    for loan_id, txn_account_id in ((1, 7), (2, 8)):
        spark.sql(f"SELECT {loan_id}L AS loan_id, 7L AS account_id").write.parquet(
            loans_dir, mode="append"
        )
        spark.sql(
            f"SELECT {txn_account_id}L AS account_id, -5D AS balance"
        ).write.parquet(input_dir, mode="append")
        accounts.flag_overdrawn_loans(
            spark, input_dir, loans_dir, output, f"{output}/state"
        ).awaitTermination()
    flagged_df = (
        accounts.overdrawn_table(spark, output).read().select("loan_id", "n_overdrafts")
    )
    assert sorted(flagged_df.collect()) == [(1, 1), (2, 1)]


def test_refresh_pushes_down_account_filter_to_history_scan(
    spark, tiny_dir, tmp_path, monkeypatch, capsys
):
    ledger_df = read_table(spark, tiny_dir, "ledger")
    store = ProfileStore(spark, str(tmp_path))
    store.apply(ledger_df, 1)
    monkeypatch.setattr(
        profile_refresh,
        "materialize",
        lambda df: df.explain("formatted") or materialize(df),
    )
    store.apply(ledger_df.where("account_id = 7001"), 2)
    assert "EqualTo(account_id,7001)" in capsys.readouterr().out


def test_stream_fails_to_start_without_models(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        scoring.score_requests(
            spark,
            f"{tiny_dir}/score_requests.parquet",
            *[str(tmp_path / name) for name in "abc"],
        )


def test_stream_rejects_output_from_different_checkpoint(spark, tiny_dir, tmp_path):
    source = f"{tiny_dir}/model_scores.parquet"
    output = str(tmp_path)
    monitoring.monitor_models(
        spark, source, output, f"{output}/first"
    ).awaitTermination()
    with pytest.raises(ValueError, match="does not know"):
        monitoring.monitor_models(spark, source, output, f"{output}/second")
