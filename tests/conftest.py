"""Shared fixtures for the local Spark session and the test data directories."""

import os
import shutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from riskloom.runtime import build_session
from tests.support import to_pandas, make_synthetic_cards, get_query

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
DIRTY_TABLES = {
    "ledger": (["trans_id"], True),
    "loans": (["loan_id"], True),
    "card_txn": (["txn_id"], False),
    "model_scores": (["case_id", "model_name"], False),
    "detector_scores": (["case_id", "detector", "data_split"], False),
}
COPIED_TABLES = (
    "saved_models",
    "saved_trees",
    "score_requests",
    "card_csv_lines",
    "bank_csv_lines",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def started_queries(request, spark) -> Iterator[dict[str, Future]]:
    """Run the queries of a module's selected tests concurrently, since one small query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    tests = [test for test in tests if not test.get_closest_marker("skip")]
    input_dirs = [
        request.getfixturevalue(test.callspec.params.get("tables", "data_dir"))
        for test in tests
    ]
    queries = [get_query(test.callspec.params["name"]) for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {
        test.nodeid: pool.submit(
            lambda query, input_dir: to_pandas(query(spark, input_dir)),
            query,
            input_dir,
        )
        for test, query, input_dir in zip(tests, queries, input_dirs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries) -> pd.DataFrame:
    """Return the result of the query in the test's ``name`` parameter, run on its ``tables`` directory if given."""
    return started_queries[request.node.nodeid].result()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the smallest dataset and inject extra nulls, NaNs, infinities and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("dirty")
    rng = np.random.default_rng(7)
    for name, (non_nullable_columns, allow_duplicates) in DIRTY_TABLES.items():
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        rows = table.to_pylist()
        for field in (
            field for field in table.schema if field.name not in non_nullable_columns
        ):
            values = (
                [None, float("nan"), float("inf"), float("-inf"), 0.0]
                if field.type == pa.float64()
                else [None]
            )
            for i in rng.choice(len(rows), len(rows) // 30 + 1):
                rows[i][field.name] = values[rng.integers(len(values))]
        rows += rows[:3] * (len(rows) // 10) if allow_duplicates else []
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    for name in COPIED_TABLES:
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Create a dataset in which every table is empty except for the saved models."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in (*DIRTY_TABLES, *COPIED_TABLES):
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        pq.write_table(
            table if name.startswith("saved") else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def cards_path(tmp_path_factory) -> str:
    """Write 1,000 synthetic payments, including 100 easily detected frauds. The last three rows are invalid."""
    cards = make_synthetic_cards(1000, 100)
    cards.loc[997, "v3"], cards.loc[998, "amount"], cards.loc[999, "fraud_label"] = (
        np.inf,
        -1.0,
        2,
    )
    path = tmp_path_factory.mktemp("cards") / "cards.parquet"
    cards.to_parquet(path)
    return str(path)
