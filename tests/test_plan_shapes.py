"""Tests that physical plans keep the properties needed to scale to large, skewed inputs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from riskloom import runtime
from riskloom.operators import accounts
from riskloom.operators.card_features import filter_valid_payments, with_model_inputs
from riskloom.operators.loan_features import fit_loan_features
from riskloom.operators.ordering import cumulative_counts, running_totals
from riskloom.sources.tables import read_bank_tables, read_table
from tests.support import assert_same_rows, to_pandas, get_query


@pytest.fixture
def explained(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@contextmanager
def settings(spark, **adaptive: str) -> Iterator[None]:
    overrides = {
        f"spark.sql.adaptive.{name.replace('_', '.')}": value
        for name, value in adaptive.items()
    }
    overrides["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def largest_task_share(df) -> float:
    sizes = [
        row["count"]
        for row in runtime.materialize(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(
    spark, explained, monkeypatch
):
    facts_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = facts_df.groupBy("key").count()
    with settings(
        spark,
        skewJoin_skewedPartitionThresholdInBytes="100k",
        skewJoin_skewedPartitionFactor="2",
        advisoryPartitionSizeInBytes="100k",
        forceOptimizeSkewedJoin="false",
    ):
        assert "BroadcastHashJoin" in explained(
            facts_df.join(runtime.prepare_lookup(lookup_df), "key", "left")
        )
        monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 8000)
        joined_df = facts_df.join(runtime.prepare_lookup(lookup_df), "key", "left")
        assert len(joined_df.toArrow()) == 200_000 and "skew=true" in explained(
            joined_df
        )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', n)",
        "sequence(1, n)",
        "map('key', sequence(1, n))",
        "array(struct(repeat('x', n) AS `a.b`))",
    ],
)
def test_lookup_with_few_but_large_rows_is_not_broadcast(
    spark, explained, monkeypatch, value
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 8000)

    def is_broadcast(n: int) -> bool:
        lookup_df = (
            spark.range(3)
            .withColumn("n", lit(n))
            .selectExpr("id", f"if(id = 0, NULL, {value}) AS value")
        )
        return "BroadcastHashJoin" in explained(
            spark.range(100).join(runtime.prepare_lookup(lookup_df), "id")
        )

    with settings(spark):
        assert is_broadcast(5) and not is_broadcast(5000)


def test_cumulative_counts_distribute_single_partition_group_across_tasks(spark):
    df = (
        spark.range(100_000)
        .selectExpr("string(id < 0) AS key", "sin(id) AS value")
        .repartition(4, "key")
    )
    with settings(spark, coalescePartitions_enabled="false"):
        assert (
            largest_task_share(cumulative_counts(df, ["key"], "value", {"n": lit(1)}))
            < 0.5
        )


def test_running_totals_distribute_tied_rows_across_tasks(spark):
    df = spark.range(100_000).selectExpr("id", "double(id < 0) + 7 AS time")
    with settings(spark, coalescePartitions_enabled="false"):
        assert largest_task_share(running_totals(df, "time", "id", {"n": lit(1)})) < 0.5


@pytest.mark.parametrize(
    "name",
    [
        "card_iqr_outliers",
        "card_pca_projection",
    ],
)
def test_per_payment_queries_do_not_shuffle(spark, tiny_dir, explained, name):
    assert "Exchange" not in explained(get_query(name)(spark, tiny_dir))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, explained):
    profile = explained(get_query("account_profile")(spark, tiny_dir), "formatted")
    assert (
        "IsNotNull(account_id)" in profile
        and "k_symbol" not in profile
        and profile.count(") Exchange") == 1
    )
    vote = explained(get_query("ensemble_vote")(spark, tiny_dir), "formatted")
    assert "In(model_name" in vote and "amount" not in vote and "Join" not in vote


@pytest.mark.parametrize(("hot_account_rows", "scans"), [(10**6, 2), (100, 3)])
def test_loan_features_scan_ledger_at_most_three_times(
    spark, tiny_dir, monkeypatch, hot_account_rows, scans
):
    loans, ledger = read_bank_tables(spark, tiny_dir)
    expected = to_pandas(fit_loan_features(loans, ledger)[0].drop("category_shares"))
    instrumented_ledger, rows_read = with_read_counter(ledger)
    monkeypatch.setattr(accounts, "HOT_ACCOUNT_ROWS", hot_account_rows)
    features_df, _ = fit_loan_features(loans, instrumented_ledger)
    assert_same_rows(to_pandas(features_df.drop("category_shares")), expected)
    assert rows_read.value == scans * ledger.count()


@pytest.mark.parametrize("n_types", [3, 10_001])
def test_category_shares_support_low_and_high_cardinality(spark, n_types):
    ledger = spark.range(n_types).selectExpr(
        "id AS trans_id", "least(id, 1) AS account_id", "string(id) AS trans_type"
    )
    shares = to_pandas(accounts.category_shares(ledger))
    assert len(shares) == 2 * n_types and shares.groupby(
        "account_id"
    ).share.sum().tolist() == pytest.approx([1, 1])
    features_df, state = fit_loan_features(spark.range(2).toDF("account_id"), ledger)
    assert (
        state.categories.count()
        == n_types
        == sum(len(row.category_shares) for row in features_df.collect())
    )


def test_json_payload_is_parsed_once(spark, tiny_dir, explained):
    assert (
        explained(get_query("request_validation")(spark, tiny_dir)).count("parseJson")
        == 1
    )


def test_model_input_codegen_stays_below_jit_method_size_limit(
    spark, tiny_dir, explained
):
    inputs_df = with_model_inputs(
        filter_valid_payments(read_table(spark, tiny_dir, "card_txn")),
        all_scorable=True,
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explained(inputs_df, "codegen")),
            )
        )
        < 8000
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert runtime.new_scratch_dir(spark, "trial").startswith(
        checkpoint_dir.rstrip("/")
    )


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(fake_spark)
