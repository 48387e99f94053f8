"""Parse the card and bank CSV exports into typed tables.

Spark's CSV reader reports neither a reject reason nor a line number, and it accepts ``NaN`` and malformed quoting.
Exports are therefore read as text and parsed against a declared layout with built-in string functions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    decode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
)

from riskloom.functions.numeric import finite_sql
from riskloom.functions.text import clean_text, strip
from riskloom.runtime import prepare_lookup, pin_scan
from riskloom.sources import files
from riskloom.sources.schemas import CARD_FIELD_NAMES, CARD_MEASURES, FRAUD_LABEL

LINE_COLUMNS = ("line_id", "file_id", "line_no")
# Accepts ``sep``, ``encoding`` and any Spark text reader option, such as ``lineSep`` or ``recursiveFileLookup``.
ReaderOptions = Mapping[str, str]
NUMBER_PATTERNS = {
    "int": r"^[+-]?\d+\z",
    "bigint": r"^[+-]?\d+\z",
    "double": r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z",
}


@dataclass(frozen=True)
class Field:
    """A CSV field definition: source header, output column and kind (a numeric type, ``text`` or ``verbatim``)."""

    header: str
    column: str
    kind: str
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema and validation rules of a CSV export.

    ``filled`` lists the columns that must not be empty, ``rules`` maps additional reject reasons to SQL predicates on
    the parsed values, and ``casts`` narrows column types after validation.
    """

    separator: str
    fields: tuple[Field, ...]
    filled: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The output column names, in order."""
        return [spec.column for spec in self.fields]

    @property
    def kinds(self) -> list[str]:
        """The distinct field kinds, sorted."""
        return sorted({spec.kind for spec in self.fields})

    def with_options(self, options: ReaderOptions | None) -> Self:
        """Return a copy of this layout that uses the ``sep`` option as its separator, if set."""
        separator = (options or {}).get("sep", self.separator)
        if len(separator.encode()) != 1 or separator in '" ':
            raise ValueError(
                f"the separator must be one ASCII character, neither quote nor space: {separator!r}"
            )
        return replace(self, separator=separator)


CARD_LAYOUT = Layout(
    separator=",",
    fields=(
        *[
            Field(header, column, "double", optional=column == "time_s")
            for column, header in CARD_FIELD_NAMES.items()
        ],
        Field("Class", FRAUD_LABEL, "double", optional=True),
    ),
    filled=CARD_MEASURES,
    rules={
        "negative_amount": "amount < 0",
        "bad_label": f"{FRAUD_LABEL} != 0 AND {FRAUD_LABEL} != 1",
    },
    casts={FRAUD_LABEL: "int"},
)
UNLABELLED_CARD_LAYOUT = Layout(
    ",", CARD_LAYOUT.fields[:-1], CARD_MEASURES, {"negative_amount": "amount < 0"}
)
LOAN_LAYOUT = Layout(
    separator=";",
    fields=(
        Field("loan_id", "loan_id", "bigint"),
        Field("account_id", "account_id", "bigint"),
        Field("date", "loan_date", "verbatim"),
        Field("amount", "amount", "double"),
        Field("duration", "duration", "int"),
        Field("payments", "payments", "double"),
        Field("status", "status", "text"),
    ),
)
LEDGER_LAYOUT = Layout(
    separator=";",
    fields=(
        Field("trans_id", "trans_id", "bigint"),
        Field("account_id", "account_id", "bigint"),
        Field("date", "trans_date", "verbatim", optional=True),
        Field("type", "trans_type", "text", optional=True),
        Field("operation", "operation", "text", optional=True),
        Field("amount", "amount", "double"),
        Field("balance", "balance", "double"),
        Field("k_symbol", "k_symbol", "text", optional=True),
        Field("bank", "bank", "text", optional=True),
        Field("account", "other_account", "text", optional=True),
    ),
)


def _split_fields(separator: str) -> Column:
    """Split ``raw_line`` into fields, preserving quotes. Matching stops at the first malformed quote."""
    pattern = rf'\G( *+"(?:[^"]++|"")*+" *+|[^"{re.escape(separator)}]*+){re.escape(separator)}'
    return regexp_extract_all(concat("raw_line", lit(separator)), lit(pattern))


def _read_text(
    spark: SparkSession, paths: list[str], options: ReaderOptions
) -> tuple[DataFrame, Column]:
    """Return the lines and a column that decodes them. Spark's text reader uses the encoding only to split lines."""
    encoding = options.get("encoding", "UTF-8").upper()
    if encoding in ("UTF-16", "UTF-32"):
        raise ValueError(f"name the byte order of {encoding}, as in UTF-16LE")
    reader = spark.read.options(
        **({"lineSep": "\n"} if encoding.startswith("UTF-16") else {}) | dict(options)
    )
    lines_df = reader.format("text").load(
        [files.escape_glob(files.require_path(spark, path)) for path in paths]
    )
    if encoding == "UTF-8":
        return lines_df, col("value")
    return lines_df, regexp_replace(
        decode(col("value").cast("binary"), encoding), r"^\uFEFF|\r\z", ""
    )


def read_lines(
    spark: SparkSession,
    paths: list[str],
    layout: Layout,
    options: ReaderOptions | None = None,
) -> DataFrame:
    """Read export files as numbered lines for :func:`parse_lines`, matching each file's header to the layout.

    Columns may appear in any order. A missing file or required column raises an error. The files are scanned twice,
    the first time only to count lines, and are never copied.
    """
    text_df, decoded_line = _read_text(spark, paths, options or {})
    lines_df = pin_scan(
        text_df.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            decoded_line.alias("raw_line"),
        )
    )
    # ``serial`` is consecutive within a file split, so one offset per split is enough to number every line.
    file_window = Window.partitionBy("file_id").orderBy("split")
    offset = 1 - col("n_lines") - col("first_serial")
    headers = transform(
        _split_fields(layout.separator), lambda name: strip(clean_text(name))
    )
    expected = lit([spec.header for spec in layout.fields])
    splits_df = prepare_lookup(
        lines_df.groupBy("file_id", "split")
        .agg(
            count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            min_by("raw_line", "serial").alias("first_line"),
        )
        .select(
            "file_id",
            "split",
            (F.sum("n_lines").over(file_window) + offset).alias("line_no_base"),
            (F.sum("n_lines").over(Window.orderBy("file_id", "split")) + offset).alias(
                "line_id_base"
            ),
            first("first_line").over(file_window).alias("raw_line"),
        )
        .withColumn("headers", headers)
        .withColumn("width", size("headers"))
        .withColumn(
            "positions",
            transform(
                expected, lambda name: array_position("headers", name).cast("int") - 1
            ),
        )
        .drop("raw_line", "headers")
    )
    _check_headers(splits_df, layout, paths)
    return lines_df.join(splits_df, ["file_id", "split"]).select(
        (col("line_id_base") + col("serial")).alias("line_id"),
        "file_id",
        (col("line_no_base") + col("serial")).alias("line_no"),
        "raw_line",
        "width",
        "positions",
    )


def _check_headers(splits_df: DataFrame, layout: Layout, paths: list[str]) -> None:
    header_checks = {
        spec.header: F.expr(f"min(if(positions[{i}] < 0, file_id, NULL))")
        for i, spec in enumerate(layout.fields)
        if not spec.optional
    }
    n_splits, *invalid_files = splits_df.agg(
        count("*"), *header_checks.values()
    ).first()
    if not n_splits:
        raise FileNotFoundError(f"no export with a header in {', '.join(paths)}")
    if errors := [
        f"{header} in {file}"
        for header, file in zip(header_checks, invalid_files)
        if file
    ]:
        raise ValueError(f"missing required columns: {', '.join(errors)}")


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines without a shuffle, skipping headers and blank lines.

    ``lines_df`` must have :data:`LINE_COLUMNS` and ``raw_line``; unless it comes from :func:`read_lines`, fields are
    assumed to be in layout order. Accepted lines get typed values. Rejected lines keep ``raw_line`` and get the first
    matching ``reject_reason``, in this order: field_count, missing, not_numeric, then the layout's own rules.
    """
    if "positions" not in lines_df.columns:
        default_positions = list(range(len(layout.fields)))
        lines_df = lines_df.withColumns(
            {"width": lit(len(default_positions)), "positions": lit(default_positions)}
        )
    # Process fields of the same kind as one array. Per-field expressions would generate a method too large for the
    # JVM to compile.
    indices = {
        kind: [i for i, spec in enumerate(layout.fields) if spec.kind == kind]
        for kind in layout.kinds
    }
    slots = {
        layout.columns[i]: (kind, pos)
        for kind in indices
        for pos, i in enumerate(indices[kind])
    }
    typed_df = (
        lines_df.filter((col("line_no") > 1) & (strip("raw_line") != ""))
        .withColumn("parts", _split_fields(layout.separator))
        .withColumns(
            {f"{kind}_texts": _unquote_fields(kind, indices[kind]) for kind in indices}
        )
        .withColumns({f"{kind}_values": _cast_fields(kind) for kind in indices})
        .selectExpr(
            "*",
            *[
                f"{kind}_values[{pos}] AS {column}"
                for column, (kind, pos) in slots.items()
            ],
        )
    )
    cast_failed_sql = "size(array_compact({0}_values)) < size(array_compact({0}_texts))"
    reject_rules = {
        "field_count": "size(parts) != width OR octet_length(array_join(parts, ' ')) != octet_length(raw_line)",
        "missing": " OR ".join(
            [
                "false",
                *[
                    "{}_texts[{}] IS NULL".format(*slots[name])
                    for name in layout.filled
                ],
            ]
        ),
        "not_numeric": " OR ".join(
            cast_failed_sql.format(kind) for kind in indices if kind in NUMBER_PATTERNS
        ),
        **layout.rules,
    }
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{reason}'" for reason, rule in reject_rules.items()
    )
    column_exprs = {
        c: f"CAST({c} AS {layout.casts[c]})" if c in layout.casts else c
        for c in layout.columns
    }
    return typed_df.withColumn(
        "reject_reason", F.expr(f"CASE {when_clauses} END")
    ).selectExpr(
        *LINE_COLUMNS,
        "if(reject_reason IS NULL, NULL, raw_line) AS raw_line",
        "reject_reason",
        *[
            f"if(reject_reason IS NULL, {expr}, NULL) AS {column}"
            for column, expr in column_exprs.items()
        ],
    )


def _unquote_fields(kind: str, field_indices: list[int]) -> Column:
    """Return the given fields as unquoted strings. Empty fields and blank numeric fields become null."""
    unquoted_sql = (
        """replace(substr(trim(part), 2, length(trim(part)) - 2), '""', '"')"""
    )
    text_sql = f"""if(contains(part, '"'), {unquoted_sql}, part)"""
    text_sql = f"trim({text_sql})" if kind in NUMBER_PATTERNS else text_sql
    parts_sql = f"transform(array({', '.join(map(str, field_indices))}), number -> get(parts, positions[number]))"
    return F.expr(
        f"transform(transform({parts_sql}, part -> {text_sql}), text -> if(text = '', NULL, text))"
    )


def _cast_fields(kind: str) -> Column:
    """Convert the fields of one kind to typed values. Unparseable or out-of-range numbers become null."""
    texts_col = f"{kind}_texts"
    if kind not in NUMBER_PATTERNS:
        return transform(texts_col, clean_text) if kind == "text" else col(texts_col)
    cast_sql = f"transform({texts_col}, text -> if(text RLIKE r'{NUMBER_PATTERNS[kind]}', try_cast(text AS {kind}), NULL))"
    return F.expr(
        f"transform({cast_sql}, number -> if({finite_sql('number')}, number, NULL))"
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed columns of each accepted line."""
    return parsed_df.filter("reject_reason IS NULL").drop(
        "file_id", "line_no", "raw_line", "reject_reason"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, raw text and reject reason."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        *LINE_COLUMNS, "raw_line", "reject_reason"
    )
