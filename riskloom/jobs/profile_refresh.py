"""Incrementally refresh a stored table of account profiles as ledger batches arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom.operators.accounts import ACCOUNT, PROFILE_COLUMNS, account_profiles
from riskloom.runtime import prepare_lookup, materialize
from riskloom.sources.batches import (
    BATCH_NO,
    AppendTable,
    UpsertTable,
    build_pushdown_filter,
)
from riskloom.sources.tables import read_parquet

LEDGER_ENTRY_SCHEMA = (
    f"{ACCOUNT} bigint, trans_id bigint, amount double, balance double"
)
PROFILE_SCHEMA = (
    f"{ACCOUNT} bigint, first_delivery bigint, last_delivery bigint, "
    + ", ".join(
        f"{name} {'bigint' if name == 'n_transactions' else 'double'}"
        for name in PROFILE_COLUMNS
    )
)


class ProfileStore:
    """Stores account profiles along with the ledger columns needed to recompute exact medians.

    Ledger entries are clustered by account, so a refresh can skip data that cannot contain the affected accounts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._bookings = AppendTable(spark, f"{folder}/bookings", LEDGER_ENTRY_SCHEMA)
        self._profiles = UpsertTable(
            spark, f"{folder}/profiles", PROFILE_SCHEMA, [ACCOUNT]
        )

    def apply(self, batch_df: DataFrame, delivery_no: int) -> None:
        """Append a ledger batch and upsert the profiles of only the affected accounts.

        Batch numbers must increase. Idempotent: reapplying a batch is a no-op, or completes it if it was interrupted.
        """
        applied_batches = self._profiles.batch_numbers()
        if delivery_no in applied_batches:
            return
        if incomplete_batches := set(self._bookings.batch_numbers()) - {
            *applied_batches,
            delivery_no,
        }:
            raise ValueError(
                f"delivery {min(incomplete_batches)} stopped midway and must be rerun first"
            )
        if delivery_no < max(applied_batches, default=delivery_no):
            raise ValueError(
                f"delivery {delivery_no} is numbered below delivery {max(applied_batches)}, which is applied"
            )

        clustered_df = batch_df.filter(col(ACCOUNT).isNotNull()).repartitionByRange(
            ACCOUNT, "trans_id"
        )
        self._bookings.append(clustered_df.sortWithinPartitions(ACCOUNT), delivery_no)
        ledger = self._bookings.read()
        existing_profiles = self._profiles.read().select(ACCOUNT, "first_delivery")
        if applied_batches:
            affected_accounts = prepare_lookup(
                ledger.filter(col(BATCH_NO) == delivery_no).select(ACCOUNT).distinct()
            )
            pushdown_filter = build_pushdown_filter(affected_accounts, ACCOUNT)
            ledger = materialize(
                ledger.filter(pushdown_filter).join(
                    affected_accounts, ACCOUNT, "left_semi"
                )
            )
            existing_profiles = existing_profiles.filter(pushdown_filter).join(
                affected_accounts, ACCOUNT, "left_semi"
            )
        batch_no_col = lit(delivery_no)
        audit_cols = {
            "first_delivery": coalesce("first_delivery", batch_no_col),
            "last_delivery": batch_no_col,
        }
        self._profiles.upsert(
            account_profiles(ledger)
            .join(existing_profiles, ACCOUNT, "left")
            .withColumns(audit_cols),
            delivery_no,
        )

    def profiles(self) -> DataFrame:
        """Return the stored profiles, with ``change_kind`` indicating how the latest batch changed each one."""
        latest_batch_no = max(self._profiles.batch_numbers(), default=0)
        change_kind = (
            when(col("first_delivery") == latest_batch_no, "inserted")
            .when(col("last_delivery") == latest_batch_no, "updated")
            .otherwise("unchanged")
        )
        return self._profiles.read().select(
            ACCOUNT, change_kind.alias("change_kind"), *PROFILE_COLUMNS
        )


def refresh_profiles(
    spark: SparkSession, source: str, output: str, delivery_no: int
) -> DataFrame:
    """Apply a numbered ledger batch to the stored account profiles and return them."""
    store = ProfileStore(spark, output)
    store.apply(read_parquet(spark, source), delivery_no)
    return store.profiles()
