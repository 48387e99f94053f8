"""Fixtures for small test corpora. All text is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score fields dropped leaked near item place block batch key size fingerprint line_hash text_hash row_key label "
    "weight n_words labels hits spans offset n_lines component_id wanted"
).split()


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return documents with null IDs, null, empty and very long texts, duplicate rows and conflicting column names."""
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, LONG_TEXT)])
    return docs.withColumns(
        {name: lit("given") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
