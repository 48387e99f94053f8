"""Synthetic text for the tests."""

from collections import Counter
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.runtime import create_local_df

SYLLABLES = {
    "ka": "ka ki ku ta to na mi shi ra".split(),
    "ol": "ol ber gre wen dor fel vy ez".split(),
    "ру": "ру да но ли ст ка ве".split(),
}


def prose(n_words: int, seed: int, language: str = "ka") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


COMMON_TEXT = prose(30, 1)
LONG_TEXT = prose(60_000, 2) + "\n" + "x" * 50_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, COMMON_TEXT),
    (4, COMMON_TEXT),
    (5, COMMON_TEXT),
    (6, COMMON_TEXT),
    (None, COMMON_TEXT),
    (None, None),
    (7, "1234 ... 😀 \x00"),
]


def documents(
    spark: SparkSession, rows: Mapping | Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return create_local_df(
        spark, rows, f"doc_id bigint, text string{schema_suffix}"
    ).repartition(3)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
