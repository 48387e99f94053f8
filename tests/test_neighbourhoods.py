"""Test nearest-neighbour searches whose results stay partitioned by query cell."""

import numpy as np
import pytest

from riskloom.models.base import Examples
from riskloom.models.lof import LocalOutlierSpec
from riskloom.operators import neighbourhoods, neighbours
from riskloom.operators.neighbours import NeighbourIndex
from tests.support import assert_same_rows, to_pandas
from tests.test_large_cells import make_edge_case_vectors, points


def get_shuffle_write_bytes(spark, job_group: str) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    return sum(attempt.shuffleWriteBytes() for attempt in attempts)


def test_lof_fit_on_separated_clusters_shuffles_vectors_about_once(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(100, 40)) * 100, 40, axis=0) + rng.normal(
        size=(4000, 40)
    )
    df = points(spark, vectors).selectExpr(
        "id AS row_key", "0 AS label", "vector AS features"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "outlier fit")
    try:
        model = LocalOutlierSpec().fit(Examples.of(df))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.known.count() == len(vectors)
    assert 0.9 < get_shuffle_write_bytes(spark, "outlier fit") / vectors.nbytes < 2.5


@pytest.mark.parametrize(
    ("reach", "has_points"), [(0.45, True), (neighbours.EXACT, False)]
)
def test_search_by_cell_matches_standard_search(spark, monkeypatch, reach, has_points):
    monkeypatch.setattr(neighbours, "MAX_PARTS", 4)
    df = points(spark, make_edge_case_vectors()).selectExpr(
        "(id - 300) * 1024 AS id", "vector"
    )
    index = NeighbourIndex.build(df.where("id % 3 != 0"), 5, 40, 80)
    assert index.further_centres
    expected = to_pandas(
        index.search(df, reach, exclude_self=has_points).drop("neighbour_rank")
    )
    monkeypatch.setattr(neighbours, "MAX_LANE_QUERIES", 60)
    monkeypatch.setattr(neighbourhoods, "VISITING_LANES_PER_SLOT", 1)
    search_result = index.search_by_cell(
        df, reach, exclude_self=has_points, has_points=has_points
    )
    assert_same_rows(to_pandas(search_result.pairs), expected)
    joined_df = index.join_neighbours(
        search_result, df.where("id > 0").selectExpr("id", "id / 2 AS half")
    )
    assert_same_rows(
        to_pandas(joined_df),
        expected.assign(half=expected.neighbour_id / 2).query("half > 0"),
    )


def test_search_by_cell_handles_fewer_than_k_points_and_empty_queries(spark):
    df = points(spark, np.arange(6.0).reshape(3, 2))
    index = NeighbourIndex.build(df, 5)
    assert index.search_by_cell(df, has_points=True).pairs.count() == 6
    assert index.join_neighbours(
        index.search_by_cell(df.limit(0)), df.selectExpr("id", "1 AS one")
    ).isEmpty()
