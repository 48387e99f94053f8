"""Tests for nearest-neighbour search and the oversampling and LOF built on it, against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from riskloom.jobs.card_scoring import score_cards
from riskloom.jobs.card_training import score_local_outliers
from riskloom.models.base import Examples
from riskloom.models.lof import LocalOutlierFactor, LocalOutlierSpec
from riskloom.operators import neighbours
from riskloom.operators.neighbours import NeighbourIndex
from riskloom.sources.schemas import CARD_MEASURES
from tests.support import (
    assert_same_rows,
    to_pandas,
    make_synthetic_cards,
    get_query,
    read,
    roc_auc,
    brute_force_neighbours,
    filter_trainable_cards,
)


def points(spark, ids: np.ndarray, vectors: np.ndarray):
    return spark.createDataFrame(
        zip(ids.tolist(), vectors.tolist()), "id bigint, vector array<double>"
    )


@pytest.mark.parametrize(
    ("points_per_cell", "block_points", "parts"),
    [(10_000, 10_000, 1024), (40, 25, 6), (4, 100, 1024)],
)
def test_search_is_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, points_per_cell, block_points, parts
):
    monkeypatch.setattr(neighbours, "MAX_PARTS", parts)
    monkeypatch.setattr(neighbours, "MAX_LANE_QUERIES", 150)
    rng = np.random.default_rng(5)
    lattice = rng.integers(0, 4, (250, 4)).astype(float)
    duplicates = np.full((300, 4), 1.5)
    vectors = np.vstack(
        [
            lattice,
            duplicates,
            rng.standard_t(2, (300, 4)),
            1e6 + rng.normal(size=(8, 4)) / 1000,
        ]
    )
    ids = rng.permutation(len(vectors)) - 100
    points_df = points(spark, ids, vectors)
    actual_df = NeighbourIndex.build(
        points_df, 5, points_per_cell, block_points
    ).search(points_df)
    assert_same_rows(to_pandas(actual_df), brute_force_neighbours(ids, vectors, 5))


@pytest.mark.parametrize("n_points", [1, 3])
def test_search_returns_all_other_points_when_fewer_than_k(spark, n_points):
    points_df = points(spark, np.arange(n_points), np.eye(3)[:n_points])
    assert neighbours.nearest_neighbours(points_df, 5).count() == n_points * (
        n_points - 1
    )


def test_exact_search_prunes_most_pairs_on_clustered_data(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 3, (40, 28))[rng.integers(40, size=8000)] + rng.normal(
        size=(8000, 28)
    )
    points_df = points(spark, np.arange(8000), vectors)
    index = NeighbourIndex.build(points_df, 5)
    assert len(index.top_centres) > 5 and index.comparisons(points_df) < 0.1 * 8000**2


def compute_recall(pairs_df, vectors: np.ndarray, k: int) -> float:
    """Return recall@k over a sample of up to 400 points. Point ids must be row indices into `vectors`."""
    pairs = to_pandas(pairs_df).sort_values(["id", "neighbour_rank"])
    hits = []
    assert len(
        pairs.query("id != neighbour_id").drop_duplicates(["id", "neighbour_id"])
    ) == k * len(vectors)
    assert pairs.equals(pairs.sort_values(["id", "distance", "neighbour_id"]))
    np.testing.assert_allclose(
        pairs.distance,
        np.linalg.norm(vectors[pairs.id] - vectors[pairs.neighbour_id], axis=1),
    )
    distances = pairs.distance.to_numpy().reshape(-1, k)
    for i in range(0, len(vectors), -(-len(vectors) // 400)):
        hits.append(
            distances[i]
            <= np.sort(np.linalg.norm(vectors - vectors[i], axis=1))[k] + 1e-9
        )
    return np.mean(hits)


def test_range_join_finds_nearest_neighbours_within_inclusive_radius(spark):
    rng = np.random.default_rng(11)
    ids = np.arange(900)
    vectors = rng.integers(0, 8, (900, 4)).astype(float)
    points_df = points(spark, ids, vectors)
    index = NeighbourIndex.build(points_df.where("id % 2 = 0"), 3, 40, 25).including(
        points_df.where("id % 2 = 1")
    )
    expected = brute_force_neighbours(ids, vectors, 3).query("distance <= id % 3")
    assert_same_rows(
        to_pandas(index.search(points_df.selectExpr("*", "double(id % 3) AS radius"))),
        expected,
    )


def test_multi_level_index_is_exact_after_save_and_load(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "MAX_PARTS", 6)
    ids = np.arange(500)
    vectors = np.random.default_rng(12).normal(size=(500, 3))
    points_df = points(spark, ids, vectors)
    NeighbourIndex.build(points_df, 4, 20, 50).save(str(tmp_path))
    index = NeighbourIndex.load(spark, str(tmp_path))
    assert index.further_centres
    assert_same_rows(
        to_pandas(index.search(points_df)), brute_force_neighbours(ids, vectors, 4)
    )


def test_saved_lof_model_scores_without_rebuilding_index(spark, monkeypatch, tmp_path):
    df = spark.range(700).selectExpr(
        "id AS row_key", "0 AS label", "array(sin(id), cos(3 * id)) AS features"
    )
    model = LocalOutlierSpec(5).fit(Examples.of(df.where("row_key < 600")))
    new_df = df.where("row_key >= 600")
    model.save(spark, str(tmp_path))
    monkeypatch.delattr(NeighbourIndex, "build")
    reloaded = LocalOutlierFactor.load(spark, str(tmp_path))
    assert_same_rows(
        *(
            to_pandas(lof.transform(new_df).drop("features"))
            for lof in (reloaded, model)
        )
    )


def test_local_outlier_factors(spark, data_dir):
    cards = filter_trainable_cards(read(data_dir, "card_txn"))
    is_normal = (cards.fraud_label == 0).to_numpy()
    values = cards[list(CARD_MEASURES)].to_numpy()
    scaled = (values - values[is_normal].mean(axis=0)) / values[is_normal].std(axis=0)
    edges = brute_force_neighbours(cards.txn_id.to_numpy(), scaled, 20, among=is_normal)
    reachability = np.maximum(
        edges.distance, edges.neighbour_id.map(edges.groupby("id").distance.max())
    )
    density = 1 / (reachability.groupby(edges.id).mean() + 1e-10)
    expected_lof = edges.neighbour_id.map(density).groupby(edges.id).mean() / density

    rows = zip(
        cards.txn_id.tolist(), cards.fraud_label.astype(int).tolist(), scaled.tolist()
    )
    examples = Examples.of(
        spark.createDataFrame(rows, "row_key bigint, label int, features array<double>")
    )
    exact = to_pandas(
        LocalOutlierSpec(reach=neighbours.EXACT).fit_transform(examples)[1]
    ).sort_values("row_key")
    np.testing.assert_allclose(exact.raw_score, expected_lof)
    np.testing.assert_allclose(
        exact.cutoff, np.quantile(expected_lof[is_normal], 0.999)
    )

    actual = to_pandas(get_query("card_lof_scores")(spark, data_dir)).sort_values(
        "txn_id"
    )
    is_close = np.isclose(actual.lof, expected_lof, rtol=0.05)
    assert is_close[is_normal].mean() >= 0.95 and is_close[~is_normal].mean() >= 0.75
    np.testing.assert_allclose(actual.cutoff, np.quantile(actual.lof[is_normal], 0.999))
    assert (actual.prediction == (actual.lof > actual.cutoff)).all()


def test_saved_lof_model_scores_new_payments(spark, cards_path, tmp_path):
    cards = make_synthetic_cards(200, 40, seed=1)
    store = str(tmp_path / "store")
    cards.to_parquet(tmp_path / "new.parquet")
    score_local_outliers(spark, cards_path, store)
    scored = to_pandas(
        score_cards(spark, str(tmp_path / "new.parquet"), store, str(tmp_path / "out"))
    ).merge(cards)
    assert len(scored) == 200 and roc_auc(scored.fraud_label, scored.probability) > 0.95
