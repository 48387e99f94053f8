"""Shared column expressions for text and ids. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}]"
HOLDOUT_FOLDS = 5


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, replacing any with the same names."""
    temp_col = make_unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            name: col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def is_held_out(column: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 20% holdout set. Rows with a null id are always held out."""
    return coalesce(
        crc32(col(column).cast("string").cast("binary")) % HOLDOUT_FOLDS == 0, lit(True)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in an array lambda, it is re-evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITESPACE_PATTERN) -> Column:
    """Split ``text`` on the ``separators`` regex and drop empty tokens."""
    return array_remove(split(text, separators), "")


def split_normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, ignoring case, whitespace and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    # The outer range is much cheaper to test than all the inner ones, and rules out most other scripts.
    spaced = regexp_replace(
        lower(text), rf"[\u0E00-\x{{323AF}}&&{UNSPACED_SCRIPT_PATTERN}]", " $0 "
    )
    return split_words(replace(spaced, lit("ß"), lit("ss")), NON_ALPHANUMERIC_PATTERN)


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``. Empty if ``last < first``, where ``sequence`` counts down."""
    return when(last >= first, sequence(lit(first), last)).otherwise(
        array().cast("array<int>")
    )


def shingles(
    words: Column, width: int, digest: Callable[[Column], Column] = xxhash64
) -> Column:
    """Return the ``digest`` of each n-gram of ``width`` words, in order. Empty if there are fewer words."""
    return bind_once(
        words,
        lambda tokens: transform(
            inclusive_range(1, size(tokens) - width + 1),
            lambda pos: digest(F.slice(tokens, pos, width)),
        ),
    )
