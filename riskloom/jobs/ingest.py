"""Ingest CSV exports into typed tables, and load job inputs from either format."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import cached, run_concurrently
from riskloom.sources import delimited, files
from riskloom.sources.delimited import (
    CARD_LAYOUT,
    LEDGER_LAYOUT,
    LOAN_LAYOUT,
    Layout,
    ReaderOptions,
)
from riskloom.sources.runs import Run, new_run
from riskloom.sources.tables import (
    is_parquet,
    read_bank_tables,
    read_parquet,
    table_path,
)

LAYOUTS = {"cards": CARD_LAYOUT, "loans": LOAN_LAYOUT, "ledger": LEDGER_LAYOUT}
BANK_FILE_PATTERNS = {"loans": "loan*.csv*", "ledger": "trans*.csv*"}


def ingest_lines(
    run: Run, kind: str, lines: DataFrame, layout: Layout | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse lines in one of the :data:`LAYOUTS`, then write and return the ``kind`` table and its quarantine table."""
    with cached(delimited.parse_lines(lines, layout or LAYOUTS[kind])) as parsed:
        tables = {
            kind: delimited.get_accepted_rows(parsed),
            f"{kind}_quarantine": delimited.get_rejected_lines(parsed),
        }
        return tuple(run.write_tables(tables))


def _ingest_files(
    run: Run, kind: str, paths: list[str], layout: Layout, options: ReaderOptions | None
) -> tuple[DataFrame, DataFrame]:
    layout = layout.with_options(options)
    return ingest_lines(
        run, kind, delimited.read_lines(run.spark, paths, layout, options), layout
    )


def count_rejected_lines(run: Run) -> dict[str, int]:
    """Return the number of quarantined lines for each export type ingested by the run."""
    paths = {kind: run.path(f"{kind}_quarantine") for kind in LAYOUTS}
    return {
        kind: run.spark.read.parquet(path).count()
        for kind, path in paths.items()
        if files.exists(run.spark, path)
    }


def ingest_exports(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Load a CSV export, or a directory of exports, into a typed table and quarantine the invalid lines.

    Returns the number of rejected lines per reason.
    """
    with new_run(spark, output) as run:
        _, rejected = _ingest_files(run, kind, [source], LAYOUTS[kind], csv_options)
    return rejected.groupBy("reject_reason").count()


def load_cards(
    run: Run,
    source: str,
    csv_options: ReaderOptions | None = None,
    labelled: bool = True,
) -> DataFrame:
    """Load card payments from a Parquet table, or ingest CSV exports into the run using ``line_id`` as ``txn_id``.

    If ``labelled`` is false, the CSV class field is ignored, so it cannot cause a line to be rejected.
    """
    if is_parquet(run.spark, files.require_path(run.spark, source)):
        return read_parquet(run.spark, source)
    layout = CARD_LAYOUT if labelled else delimited.UNLABELLED_CARD_LAYOUT
    accepted, _ = _ingest_files(run, "cards", [source], layout, csv_options)
    return accepted.withColumnRenamed("line_id", "txn_id")


def ingest_bank_lines(
    run: Run, loan_lines: DataFrame, ledger_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Ingest loan and ledger lines into the run and return both tables. Only the loans keep ``line_id``."""
    (loans, _), (ledger, _) = run_concurrently(
        run.spark,
        [
            lambda: ingest_lines(run, "loans", loan_lines),
            lambda: ingest_lines(run, "ledger", ledger_lines),
        ],
    )
    return loans, ledger.drop("line_id")


def load_bank(
    run: Run, source: str, csv_options: ReaderOptions | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the loans and ledger from a directory of Parquet tables or of ``loan*.csv`` and ``trans*.csv`` exports."""
    spark = run.spark
    if files.exists(spark, table_path(source, "loans")):
        return read_bank_tables(spark, source)
    export_paths = {
        kind: _list_export_files(spark, source, pattern)
        for kind, pattern in BANK_FILE_PATTERNS.items()
    }
    ingest_tasks = [
        partial(_ingest_files, run, kind, paths, LAYOUTS[kind], csv_options)
        for kind, paths in export_paths.items()
    ]
    (loans, _), (ledger, _) = run_concurrently(spark, ingest_tasks)
    return loans, ledger.drop("line_id")


def _list_export_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    paths = files.find(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"no {pattern} in {folder}")
    return paths
