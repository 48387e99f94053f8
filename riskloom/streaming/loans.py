"""Score loans as bank exports arrive, and rescore them whenever their account has new transactions.

An exact median needs an account's full transaction history, which is too large for streaming state. Loans and
transactions are therefore stored in tables bucketed by account, and each batch prunes its reads to the data that can
contain the affected accounts.
"""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.jobs.ingest import BANK_FILE_PATTERNS, LAYOUTS
from riskloom.jobs.loan_scoring import LoanModel
from riskloom.operators.accounts import ACCOUNT
from riskloom.runtime import (
    run_concurrently,
    prepare_lookup,
    materialize,
    get_shuffle_partitions,
    create_local_df,
)
from riskloom.sources import delimited, files
from riskloom.sources.batches import (
    AppendTable,
    BucketedTable,
    UpsertTable,
    get_or_store_setting,
)
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.schemas import require_columns
from riskloom.sources.tables import is_parquet, read_parquet, read_stream
from riskloom.streaming.runner import start, write_coalesced

# Prefixes of export filenames, also used as the file_kind of stored export lines.
FILE_KINDS = {"loans": "loan", "ledger": "trans"}
MAX_FILES_PER_BATCH = 10_000
LINES_PER_BATCH = 2**38
LINE_SCHEMA = (
    "line_id bigint, file_id bigint, file_kind string, line_no int, raw_line string"
)
LINEAGE_SCHEMA = "line_id bigint, file_id string, line_no bigint"
LOAN_SCHEMA = f"{LINEAGE_SCHEMA}, loan_id bigint, account_id bigint, amount double, duration int, payments double"
BOOKING_SCHEMA = "account_id bigint, trans_id bigint, trans_type string, operation string, amount double, balance double"
SCORE_SCHEMA = (
    f"{LINEAGE_SCHEMA}, loan_id bigint, account_id bigint, n_transactions bigint, balance_median double, "
    "loan_to_balance double, risk_flag_count int, probability double, prediction int, risk_level string"
)
QUARANTINE_SCHEMA = (
    f"{LINEAGE_SCHEMA}, file_kind string, raw_line string, reject_reason string"
)


def score_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table with the latest score of each loan line accepted by :func:`score_arriving_loans`."""
    return UpsertTable(spark, f"{output}/loan_scores", SCORE_SCHEMA, ["line_id"])


def quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of lines rejected by :func:`score_arriving_loans`."""
    return AppendTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)


def score_arriving_loans(
    spark: SparkSession,
    source: str,
    ledger: str,
    store: str,
    output: str,
    checkpoint: str,
    model: str = "random_forest",
    every: str | None = None,
    csv_options: ReaderOptions | None = None,
) -> StreamingQuery:
    """Score each incoming loan with a saved model, and update the score when its account has new transactions.

    ``source`` is a landing directory for ``loan*.csv`` and ``trans*.csv`` exports, or a Parquet table of their lines.
    ``ledger`` holds the historical transactions and is ingested once, when the stream first starts. Nothing is fitted,
    so scores are independent of other loans and of batch boundaries. Rejected lines are quarantined. A file whose
    header is missing a column fails the stream until the file is fixed.
    """
    scorer = LoanModel.load(spark, store, model)
    scores = score_table(spark, output)
    bucket = pmod(
        xxhash64(ACCOUNT),
        get_or_store_setting(
            spark, f"{output}/buckets.json", get_shuffle_partitions(spark)
        ),
    )
    ledger_table, txn_table, loan_table = (
        BucketedTable(spark, f"{output}/{name}", schema, ACCOUNT)
        for name, schema in (
            ("ledger", BOOKING_SCHEMA),
            ("bookings", BOOKING_SCHEMA),
            ("loans", LOAN_SCHEMA),
        )
    )

    def add_bucket(df: DataFrame) -> DataFrame:
        return df.dropna(subset=ACCOUNT).withColumn("bucket", bucket)

    def get_loans_to_score(
        new_loans: DataFrame, new_txns: DataFrame, batch_no: int
    ) -> DataFrame:
        updated_accounts = prepare_lookup(
            add_bucket(new_txns.select(ACCOUNT).distinct())
        )
        stale_loans = loan_table.around(updated_accounts, batch_no - 1).join(
            updated_accounts, ACCOUNT, "left_semi"
        )
        return materialize(
            new_loans.to(StructType.fromDDL(LOAN_SCHEMA)).unionByName(stale_loans)
        )

    def write_batch(arrived: DataFrame, batch_no: int) -> None:
        parse_tasks = [
            partial(_parse_batch, arrived, kind, batch_no, csv_options)
            for kind in FILE_KINDS
        ]
        parsed_dfs = run_concurrently(spark, parse_tasks)
        new_loans, new_txns = (
            lines.filter("reject_reason IS NULL") for lines in parsed_dfs
        )
        all_lines = DataFrame.union(
            *(lines.to(StructType.fromDDL(QUARANTINE_SCHEMA)) for lines in parsed_dfs)
        )
        loans_to_score, *_ = run_concurrently(
            spark,
            [
                partial(get_loans_to_score, new_loans, new_txns, batch_no),
                partial(loan_table.append, add_bucket(new_loans), batch_no),
                partial(txn_table.append, add_bucket(new_txns), batch_no),
                partial(
                    quarantine_table(spark, output).append,
                    all_lines.dropna(subset="reject_reason"),
                    batch_no,
                ),
            ],
        )
        if not loans_to_score.isEmpty():
            accounts = materialize(
                add_bucket(loans_to_score.select(ACCOUNT).distinct())
            )
            history = ledger_table.around(accounts, 0).union(
                txn_table.around(accounts, batch_no)
            )
            write_coalesced(
                scores.upsert, scorer.score(loans_to_score, history), batch_no
            )

    ledger_df = read_parquet(spark, ledger)
    require_columns(ledger_df, StructType.fromDDL(BOOKING_SCHEMA).names)
    ledger_table.append(add_bucket(ledger_df.to(StructType.fromDDL(BOOKING_SCHEMA))), 0)
    return start(
        _read_source_stream(spark, source),
        loan_table,
        write_batch,
        checkpoint,
        every,
        merge_tasks=False,
    )


def _read_source_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream stored export lines, or only the paths of export files, which are read later with their headers."""
    if is_parquet(spark, files.require_path(spark, source)):
        return read_stream(spark, source, LINE_SCHEMA)
    glob_pattern = f"{{{','.join(BANK_FILE_PATTERNS.values())}}}"
    reader = spark.readStream.options(
        pathGlobFilter=glob_pattern, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.load(source, "binaryFile", schema)
        .filter("length > 0")
        .select("_metadata.file_path")
    )


def _parse_batch(
    arrived: DataFrame, kind: str, batch_no: int, options: ReaderOptions | None
) -> DataFrame:
    """Parse the batch's lines of the given ``kind``. IDs of lines read from files are offset past earlier batches."""
    spark = arrived.sparkSession
    layout = LAYOUTS[kind].with_options(options)
    if "raw_line" in arrived.columns:
        lines = arrived.filter(col("file_kind") == FILE_KINDS[kind])
    elif paths := [
        unquote(path)
        for (path,) in arrived.collect()
        if path.split("/")[-1].startswith(FILE_KINDS[kind])
    ]:
        lines = delimited.read_lines(spark, paths, layout, options)
        lines = lines.withColumn("line_id", col("line_id") + batch_no * LINES_PER_BATCH)
    else:
        lines = create_local_df(spark, [], LINE_SCHEMA)
    lineage_columns = {
        "file_kind": lit(FILE_KINDS[kind]),
        "file_id": col("file_id").cast("string"),
    }
    return materialize(
        delimited.parse_lines(lines, layout).withColumns(lineage_columns)
    )
