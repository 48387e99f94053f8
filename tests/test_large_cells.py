"""Test nearest-neighbour search on cells large enough to be subpartitioned within a task."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions import distances
from riskloom.functions.vectors import to_list_array
from riskloom.operators import neighbours
from riskloom.operators.neighbours import NeighbourIndex
from tests.support import assert_same_rows, to_pandas, brute_force_neighbours


def points(spark, vectors: np.ndarray):
    list_array = to_list_array(vectors.ravel(), np.full(*vectors.shape))
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list_array})
    )


def make_edge_case_vectors() -> np.ndarray:
    rng = np.random.default_rng(5)
    grid_points = rng.integers(0, 4, (250, 4)).astype(float)
    duplicates = np.full((40, 4), 1.5)
    return np.vstack(
        [
            grid_points,
            duplicates,
            rng.standard_t(2, (300, 4)),
            1e6 + rng.normal(size=(8, 4)) / 1000,
        ]
    )


@pytest.mark.parametrize("scale", [1, 1e-25, 1e25])
def test_partitioned_search_is_exact_at_any_scale(monkeypatch, scale):
    monkeypatch.setattr(distances, "POINTS_PER_PART", 40)
    monkeypatch.setattr(distances, "VECTORS_PER_SWEEP", 280)
    vectors = make_edge_case_vectors() * scale
    ids = np.random.default_rng(1).permutation(len(vectors))
    bounds = np.resize([np.inf, 0, scale], len(vectors))
    actual_ids, actual_dists, counts, _ = distances.find_nearest_neighbours_partitioned(
        vectors, ids, vectors, bounds, 6, neighbours.EXACT
    )
    for vector, bound, end, count in zip(vectors, bounds, np.cumsum(counts), counts):
        expected_dists = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        nearest_indices = [
            i
            for i in np.lexsort((ids, expected_dists))[:6]
            if expected_dists[i] <= bound
        ]
        assert actual_ids[end - count : end].tolist() == ids[nearest_indices].tolist()
        assert (
            actual_dists[end - count : end].tolist()
            == expected_dists[nearest_indices].tolist()
        )


def test_join_neighbours_matches_brute_force_across_blocks_and_lanes(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_LANE_QUERIES", 50)
    vectors = make_edge_case_vectors()
    df = points(spark, vectors)
    index = NeighbourIndex.build(df.where("id % 4 = 0"), 5, 40, 50).including(
        df.where("id % 4 > 0")
    )
    joined_df = index.join_neighbours(
        index.search_by_cell(df), df.selectExpr("id", "id / 2 AS half")
    )
    expected = brute_force_neighbours(np.arange(len(vectors)), vectors, 5).drop(
        columns="neighbour_rank"
    )
    assert_same_rows(
        to_pandas(joined_df), expected.assign(half=expected.neighbour_id / 2)
    )


def test_large_table_has_bounded_cell_count_and_exact_search(spark):
    vectors = np.random.default_rng(2).normal(size=(250_000, 3))
    df = points(spark, vectors).checkpoint()
    index = NeighbourIndex.build(df, 5)
    assert len(index.top_centres) <= 50
    actual = to_pandas(index.search(df.where("id < 20"))).sort_values(
        ["id", "neighbour_rank"]
    )
    expected_ids = [
        np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:6]
        for vector in vectors[:20]
    ]
    assert actual.neighbour_id.tolist() == np.concatenate(expected_ids).tolist()
