"""Shared test helpers."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom import catalogue
from riskloom.sources.runs import get_latest_run
from riskloom.sources.schemas import CARD_MEASURES, COMPONENTS


def get_query(name: str) -> Callable:
    """Look up a built-in query by name."""
    return catalogue.find_query(name)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` into pandas."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def get_latest_run_dir(spark: SparkSession, output_dir: Path) -> Path:
    """Return the directory of the latest completed run in ``output_dir``."""
    return output_dir / get_latest_run(spark, str(output_dir)).folder.rpartition("/")[2]


def read_report(run_dir: Path, name: str) -> pd.DataFrame:
    """Read a run's CSV report, which must consist of a single part file."""
    (path,) = run_dir.glob(f"{name}.csv/*.csv")
    return pd.read_csv(path)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that two DataFrames are equal within a float tolerance, ignoring row and column order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    float_cols = [name for name in actual.columns if actual[name].dtype.kind == "f"]
    sort_cols = [name for name in actual.columns if name not in float_cols] + float_cols

    def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[sort_cols].astype(dict.fromkeys(float_cols, float))
        return pdf.sort_values(
            sort_cols,
            key=lambda c: c.round(6) if c.name in float_cols else c,
            ignore_index=True,
        )

    pd.testing.assert_frame_equal(
        normalize(actual),
        normalize(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def filter_trainable_cards(cards: pd.DataFrame) -> pd.DataFrame:
    """Return the card transactions that are valid for training, sorted by ``txn_id``."""
    all_finite = np.isfinite(cards[list(CARD_MEASURES)]).all(axis=1)
    return cards[
        all_finite & (cards.amount >= 0) & cards.fraud_label.isin([0, 1])
    ].sort_values("txn_id", ignore_index=True)


def compute_model_inputs(cards: pd.DataFrame) -> pd.DataFrame:
    """Compute the 34 model input features in pandas."""
    angle = 2 * np.pi * cards.time_s.where(np.isfinite(cards.time_s)) / 86400
    return cards[list(CARD_MEASURES)].assign(
        hour_sin=np.sin(angle).fillna(0),
        hour_cos=np.cos(angle).fillna(0),
        amount_log=np.log1p(cards.amount),
        pca_magnitude=np.linalg.norm(
            cards[["v3", "v7", "v10", "v11", "v12", "v14", "v16", "v17"]], axis=1
        ),
        v14_v12=cards.v14 * cards.v12,
    )


def make_synthetic_cards(n_rows: int, n_fraud: int, seed: int = 0) -> pd.DataFrame:
    """Generate card transactions whose first ``n_fraud`` rows are fraudulent, with a few components shifted."""
    rng = np.random.default_rng(seed)
    labels = (np.arange(n_rows) < n_fraud).astype("int32")
    components = rng.normal(size=(n_rows, len(COMPONENTS)))
    components[:, [9, 11, 13, 16]] -= rng.uniform(2, 8, (n_rows, 4)) * labels[:, None]
    base_cols = {
        "txn_id": np.arange(1, n_rows + 1),
        "time_s": rng.uniform(0, 172_800, n_rows).round(),
    }
    amounts = rng.lognormal(3, 1, n_rows).round(2)
    return pd.DataFrame(
        {
            **base_cols,
            **dict(zip(COMPONENTS, components.T)),
            "amount": amounts,
            "fraud_label": labels,
        }
    )


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, k: int, among: np.ndarray | None = None
) -> pd.DataFrame:
    """Find each vector's ``k`` nearest neighbours by brute force, breaking ties by ID. ``among`` masks candidates."""
    rows = []
    for query_id, vector in zip(ids, vectors):
        is_candidate = (ids != query_id) if among is None else (ids != query_id) & among
        distances, candidate_ids = (
            np.sqrt(((vectors[is_candidate] - vector) ** 2).sum(axis=1)),
            ids[is_candidate],
        )
        nearest = np.lexsort((candidate_ids, distances))[:k]
        rows += [
            (query_id, rank, candidate_ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, start=1)
        ]
    return pd.DataFrame(
        rows, columns=["id", "neighbour_rank", "neighbour_id", "distance"]
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC, the probability that a random positive scores higher than a random negative."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def average_precision(labels: pd.Series, scores: pd.Series) -> float:
    """Compute average precision, using each positive example's score as a threshold."""
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
