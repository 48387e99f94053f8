"""Streaming ledger aggregations. State is only a few values per account, so late transactions are never dropped."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.accounts import ACCOUNT, account_moments, overdrafts
from riskloom.sources.batches import UpsertTable, get_or_store_setting
from riskloom.sources.schemas import LEDGER_SCHEMA
from riskloom.sources.tables import read_stream
from riskloom.streaming.runner import start

PROFILE_SCHEMA = (
    "account_id bigint, n_transactions bigint, amount_sum double, amount_mean double, amount_std double, "
    "amount_min double, amount_max double, balance_mean double, balance_std double, balance_min double, "
    "balance_max double"
)
OVERDRAWN_SCHEMA = (
    "loan_id bigint, account_id bigint, n_overdrafts bigint, negative_balance_depth double, first_overdraft date, "
    "last_overdraft date"
)
LANES = 8


def profile_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the account profile table maintained by :func:`track_profiles`."""
    return UpsertTable(spark, f"{output}/live_profiles", PROFILE_SCHEMA, [ACCOUNT])


def overdrawn_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of loans flagged by :func:`flag_overdrawn_loans`."""
    return UpsertTable(
        spark, f"{output}/overdrawn_loans", OVERDRAWN_SCHEMA, ["loan_id", ACCOUNT]
    )


def track_profiles(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain amount and balance statistics per account, upserting only the accounts that changed."""
    profiles = account_moments(read_stream(spark, source, LEDGER_SCHEMA))
    table = profile_table(spark, output)
    return start(profiles, table, table.upsert, checkpoint, every)


def flag_overdrawn_loans(
    spark: SparkSession,
    source: str,
    loans: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    lanes: int = LANES,
) -> StreamingQuery:
    """Flag loans on overdrawn accounts with the overdraft count, largest overdraft, and first and last dates.

    ``loans`` is streamed like the transactions, and both feed one stateful aggregation keyed by account. A batch
    therefore reads and writes only the accounts it changes, and a loan that arrives after the overdraft is flagged.
    Each account's loans are hashed into ``lanes`` salt buckets, and its totals are replicated in each bucket. The
    bucket count is fixed when the checkpoint is created.
    """
    lanes = get_or_store_setting(spark, f"{checkpoint}/lanes.json", lanes)
    table = overdrawn_table(spark, output)
    loans_df = read_stream(spark, loans, f"loan_id bigint, {ACCOUNT} bigint").dropna(
        subset=ACCOUNT
    )
    overdrafts_df = overdrafts(read_stream(spark, source, LEDGER_SCHEMA))
    flagged_loans = (
        loans_df.withColumn("lane", pmod(F.hash("loan_id"), lanes))
        .unionByName(
            overdrafts_df.withColumn("lane", explode(lit(list(range(lanes))))),
            allowMissingColumns=True,
        )
        .groupBy(ACCOUNT, "lane")
        .agg(
            collect_set("loan_id").alias("loan_id"),
            count("balance").alias("n_overdrafts"),
            (-F.min("balance")).alias("negative_balance_depth"),
            F.min("trans_date").alias("first_overdraft"),
            F.max("trans_date").alias("last_overdraft"),
        )
        .filter("n_overdrafts > 0")
        .withColumn("loan_id", explode("loan_id"))
    )
    return start(flagged_loans, table, table.upsert, checkpoint, every)
