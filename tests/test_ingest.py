"""Test CSV ingestion against Python's CSV reader and on deliberately malformed lines."""

import csv
import math

import pandas as pd
import pytest

from riskloom.jobs.ingest import LAYOUTS, ingest_exports
from riskloom.plans import sql
from riskloom.sources import delimited, files
from riskloom.sources.runs import get_latest_run
from tests.support import to_pandas, get_query, read

LOAN_HEADER = '"loan_id";"account_id";"date";"amount";"duration";"payments";"status"'
# One type code per field: i = integer, f = float, d = date, t = text.
FIELD_TYPES = {"cards": "f" * 31, "loans": "iidfift", "ledger": "iidttffttt"}


def read_field(text: str, kind: str):
    if kind == "d":
        return text or None
    if kind == "t":
        return text.strip().replace('"', "") if text else "nan"
    number = (int if kind == "i" else float)(text) if text.strip() else None
    if number is not None and not math.isfinite(number):
        raise ValueError(text)
    return number


def reference_parse_line(line: str, kind: str) -> list:
    """Return [reject_reason] for an invalid line, or [None, *values] for a valid one."""
    (fields,) = csv.reader([line], delimiter=LAYOUTS[kind].separator)
    if len(fields) != len(FIELD_TYPES[kind]):
        return ["field_count"]
    if kind == "cards" and not all(field.strip() for field in fields[1:30]):
        return ["missing"]
    try:
        values = list(map(read_field, fields, FIELD_TYPES[kind]))
    except ValueError:
        return ["not_numeric"]
    if kind == "cards" and (values[29] < 0 or values[30] not in (None, 0, 1)):
        return ["negative_amount" if values[29] < 0 else "bad_label"]
    return [None, *values]


def read_export_lines(data_dir: str, kind: str) -> pd.DataFrame:
    if kind == "cards":
        return read(data_dir, "card_csv_lines")
    lines = read(data_dir, "bank_csv_lines")
    return lines[lines.file_kind == ("loan" if kind == "loans" else "trans")]


def parse(spark, kind: str, lines: list[str]) -> list:
    rows = [(line_id, 1, line_id + 2, line) for line_id, line in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rows, "line_id bigint, file_id bigint, line_no int, raw_line string"
    )
    return sorted(delimited.parse_lines(lines_df, LAYOUTS[kind]).collect())


@pytest.mark.parametrize(
    ("name", "kind"), [("card", "cards"), ("loan", "loans"), ("ledger", "ledger")]
)
def test_parsed_exports_match_python_csv_reader(spark, data_dir, name, kind):
    actual = {
        row.line_id: list(row[1:])
        for row in get_query(f"{name}_csv_ingest")(spark, data_dir).collect()
    }
    lines = [
        line
        for line in read_export_lines(data_dir, kind).itertuples()
        if line.line_no > 1 and line.raw_line.strip()
    ]
    n_cols = len(FIELD_TYPES[kind]) + 1
    assert actual == {
        line.line_id: (reference_parse_line(line.raw_line, kind) + [None] * n_cols)[
            :n_cols
        ]
        for line in lines
    }


def test_loan_parser_handles_edge_cases_and_malformed_lines(spark):
    cases = {
        '1;2;200101;5;12;1;"A;B ""x"""': (None, "A;B x"),
        '1;2;;5.;+12;.5e1; "A" ': (None, "A"),
        '1;2;;5;12;1;"\N{NO-BREAK SPACE}""D""\N{IDEOGRAPHIC SPACE}"': (None, "D"),
        '1;2;;5;12;1;""" D"""': (None, " D"),
        '1;2;;5;12;1;" "': (None, ""),
        ";;; ;;;": (None, "nan"),
        '1;2;;5;12;1;"A': ("field_count", None),
        '1;2;;5;12;1;"A"B': ("field_count", None),
        '1;2;;5;12;1;A;"': ("field_count", None),
        "1;2;;5;12;1;A;": ("field_count", None),
        "1;2;;5;2147483648;1;A": ("not_numeric", None),
        "9223372036854775808;2;;5;12;1;A": ("not_numeric", None),
        "1;2;;5;12.0;1;A": ("not_numeric", None),
        "1;2;;5d;12;1;A": ("not_numeric", None),
        "1;2;;1e999;12;1;A": ("not_numeric", None),
        '1;2;;5;12;1;"' + 'x""' * 50_000 + '"': (None, "x" * 50_000),
    }
    parsed = parse(spark, "loans", [*cases, "", " \t"])
    assert [(row.reject_reason, row.status) for row in parsed] == list(cases.values())


def test_card_parser_reports_first_matching_reject_reason(spark):
    def make_line(time="0", v1="1", amount="2", label="0"):
        return ",".join([time, v1, *["1"] * 27, amount, label])

    lines = [
        make_line("", label=""),
        make_line(label="1.0"),
        make_line("x", v1=" "),
        make_line(v1="NaN", amount="-1"),
        make_line(amount="-1", label="2"),
    ]
    parsed = parse(
        spark, "cards", [*lines, make_line(label="1e30"), make_line(amount='"1,5"')]
    )
    expected_reasons = [
        None,
        None,
        "missing",
        "not_numeric",
        "negative_amount",
        "bad_label",
        "not_numeric",
    ]
    assert [row.reject_reason for row in parsed] == expected_reasons
    assert (parsed[0].time_s, parsed[0].fraud_label, parsed[1].fraud_label) == (
        None,
        None,
        1,
    )


def test_ingest_numbers_lines_across_splits_and_is_idempotent(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output = str(tmp_path / "output")
    exports_dir.mkdir()
    lines = [
        f'{line_no};7;200101;{"oops" if line_no % 100 == 0 else 5};12;1;"A"'
        for line_no in range(2, 1001)
    ]
    (exports_dir / "a.csv").write_text("\r\n".join([LOAN_HEADER, *lines]))
    (exports_dir / "b.csv").write_text(
        '\N{BYTE ORDER MARK}" status ";loan_id;account_id;date;amount;duration;payments;note\nD;0;7;;5;12;1;x'
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        for _ in range(2):
            assert ingest_exports(
                spark, "loans", str(exports_dir), output
            ).collect() == [("not_numeric", 10)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    loans, quarantine = (
        to_pandas(spark.read.parquet(get_latest_run(spark, output).path(t)))
        for t in ("loans", "loans_quarantine")
    )
    assert len(loans) == loans.line_id.nunique() == 990
    assert loans.status[loans.loan_id == 0].tolist() == ["D"]
    assert sorted(quarantine.line_no) == list(range(100, 1001, 100))
    assert all(
        row.raw_line.startswith(f"{row.line_no};") and row.file_id.endswith("a.csv")
        for row in quarantine.itertuples()
    )
