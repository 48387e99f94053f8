"""Data quality validation for source tables. Failed checks are reported, and raise an error only with ``strict``.

For CSV exports, checks run on the lines that loaded successfully. Rejected lines count as a separate failure.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.ingest import count_rejected_lines, load_bank, load_cards
from riskloom.operators import quality
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import Run, new_run

log = logging.getLogger(__name__)


def _report_validation_result(
    run: Run, source: str, failed_checks: list[str], strict: bool
) -> None:
    rejected = [
        f"rejected lines of {kind} ({n})"
        for kind, n in count_rejected_lines(run).items()
        if n
    ]
    if failures := sorted(failed_checks) + rejected:
        message = f"{source} failed validation: {', '.join(failures)}"
        if strict:
            raise ValueError(message)
        log.warning(message)


def validate_cards(
    spark: SparkSession,
    source: str,
    output: str,
    for_training: bool = True,
    strict: bool = False,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Validate card payments, and write the check results and the field-level errors that prevent scoring.

    The label is checked only if ``for_training`` is set. With ``strict``, an invalid table raises an error after the
    reports are written, which stops a scheduled pipeline.
    """
    with new_run(spark, output) as run:
        cards = load_cards(run, source, csv_options)
        tables = {"checks": quality.validate_cards(cards, for_training)}
        if "txn_id" in cards.columns:
            tables["row_faults"] = quality.card_row_faults(cards)
        checks = run.write_tables(tables)[0]
    failed_checks = [
        row.check_name
        for row in checks.filter("severity = 'error' AND NOT passed").collect()
    ]
    _report_validation_result(run, source, failed_checks, strict)
    return checks


def validate_bank(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Validate the loan and ledger tables, audit their account coverage, and write both reports.

    With ``strict``, a failed check or audit raises an error after the reports are written.
    """
    with new_run(spark, output) as run:
        checks, coverage = quality.audit_bank(*load_bank(run, source, csv_options))
        checks, coverage = run.write_tables({"checks": checks, "coverage": coverage})
    failed_checks = [
        f"{row.table_name} {row.check_name}"
        for row in checks.filter("NOT passed").collect()
    ]
    _report_validation_result(
        run,
        source,
        (
            failed_checks
            if coverage.first().is_valid
            else [*failed_checks, "account coverage"]
        ),
        strict,
    )
    return checks
