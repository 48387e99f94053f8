"""Test models for synthetic signal recovery, reproducibility across cluster sizes, hyperparameters and persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from riskloom.jobs.card_training import build_card_dataset
from riskloom.models import autoencoder, base, classifiers, network
from riskloom.models.autoencoder import AutoencoderSpec, mirrored_widths
from riskloom.models.base import Classifier, Examples
from riskloom.models.classifiers import (
    BoostedTrees,
    BoostingSpec,
    ForestSpec,
    LogisticSpec,
    MllibClassifier,
)
from riskloom.models.isolation import IsolationSpec, expected_path_length
from riskloom.models.kmeans import KMeansDetector, KMeansSpec
from riskloom.models.mllib_trees import FittedTree
from riskloom.models.store import EXPORTED_PATH_LENGTH, load_pipelines
from riskloom.models.trees import LEAF, Tree
from riskloom.operators.sampling import hold_out
from tests.support import (
    assert_same_rows,
    to_pandas,
    compute_model_inputs,
    get_query,
    read,
    roc_auc,
    filter_trainable_cards,
)

SPECS = [
    LogisticSpec(),
    ForestSpec(trees=10, depth=4),
    BoostingSpec(rounds=10, depth=3, row_sample=0.9, column_sample=0.7),
    IsolationSpec(),
    KMeansSpec(clusters=3, starts=2),
    AutoencoderSpec((16, 8, 16), dropout=0.1, l2=1e-5, learning_rate=0.01, epochs=8),
]


@pytest.fixture(scope="module")
def dataset(spark, cards_path):
    return build_card_dataset(spark.read.parquet(cards_path))


@pytest.mark.parametrize("spec", SPECS, ids=lambda spec: type(spec).__name__)
def test_scores_are_unchanged_after_saving_and_refitting(
    spark, dataset, tmp_path, spec
):
    pipeline = dataset.pipeline(spec)
    scored_df = to_pandas(pipeline.score(dataset.rows))
    assert scored_df.probability.between(0, 1).all()
    assert_same_rows(
        to_pandas(pipeline.save(spark, str(tmp_path / "model")).score(dataset.rows)),
        scored_df,
        tolerance=0,
    )
    repartitioned = replace(
        dataset, train=replace(dataset.train, rows=dataset.train.rows.repartition(3))
    )
    assert_same_rows(
        to_pandas(repartitioned.pipeline(spec).score(dataset.rows)), scored_df
    )
    with pytest.raises(ValueError, match="v7"):
        pipeline.score(dataset.rows.drop("v7"))
    if isinstance(pipeline.model, Classifier):
        top_feature = dataset.feature_names[np.argmax(pipeline.model.importances())]
        assert top_feature in ("v10", "v12", "v14", "v17", "pca_magnitude", "v14_v12")


@pytest.mark.parametrize("spec", SPECS, ids=lambda spec: type(spec).__name__)
def test_model_handles_two_identical_rows_of_single_class(spark, spec):
    df = spark.range(2).selectExpr(
        "id AS row_key", "0 AS label", "array(1D, 2D) AS features"
    )
    scored_df = to_pandas(spec.fit(Examples.of(df)).transform(df))
    assert (
        scored_df.probability.between(0, 0.5).all() and not scored_df.prediction.any()
    )


@pytest.mark.parametrize("spec", SPECS[:3], ids=lambda spec: type(spec).__name__)
def test_sample_weights_resolve_conflicting_labels(spark, spec):
    df = spark.range(200).selectExpr(
        "id AS row_key",
        "id % 2 AS label",
        "array(double(id < 100)) AS features",
        "if(label = features[0], 9, 1) AS weight",
    )
    assert (
        spec.fit(Examples.of(df))
        .transform(df)
        .where("prediction != features[0]")
        .isEmpty()
    )


@pytest.mark.parametrize("spec", SPECS[1:], ids=lambda spec: type(spec).__name__)
def test_model_depends_on_seed_but_not_parallelism(spark, monkeypatch, spec):
    noise_sql = ", ".join(f"hash(id, {n}) / 2e9 + (id % 9 = 0)::int" for n in range(6))
    df = spark.range(12_000).selectExpr(
        "id AS row_key", "(id % 9 = 0)::int AS label", f"array({noise_sql}) AS features"
    )
    assert base.partition_count(12_000) == 4

    def fit_and_score(n_cores: int, seed: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        model = spec.fit(Examples.of(df.repartition(n_cores), seed))
        return (
            to_pandas(model.transform(df.where("row_key < 500")))
            .sort_values("row_key")
            .probability.to_numpy()
        )

    baseline_scores = fit_and_score(2, seed=1)
    np.testing.assert_allclose(fit_and_score(8, seed=1), baseline_scores, atol=1e-9)
    assert not np.allclose(fit_and_score(2, seed=5), baseline_scores)


def test_training_data_is_materialized_once_for_all_models(dataset, monkeypatch):
    materialize_calls = []
    original_materialize = base.materialize
    monkeypatch.setattr(
        base,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    examples = replace(dataset.train)
    for spec in (
        LogisticSpec(max_iterations=2),
        ForestSpec(2, 2),
        BoostingSpec(2, 2),
        KMeansSpec(2, 2),
    ):
        spec.fit(examples)
    assert len(materialize_calls) == 1


@pytest.mark.parametrize("spec", SPECS[1:3], ids=lambda spec: type(spec).__name__)
def test_flattened_trees_match_mllib_model(spark, dataset, spec):
    examples = dataset.train
    fitted = classifiers.train(
        spec.estimator(7),
        examples,
        spec.class_weights(examples.negatives, examples.positives),
    )
    flattened = spec.assemble(FittedTree.all_of(spark, fitted), examples.width)
    original = MllibClassifier(fitted)
    assert_same_rows(
        *(
            to_pandas(model.transform(examples.rows).drop("features"))
            for model in (flattened, original)
        )
    )
    np.testing.assert_allclose(
        flattened.importances(), original.importances(), atol=1e-12
    )


@pytest.mark.parametrize("spec", SPECS[:5], ids=lambda spec: type(spec).__name__)
def test_scoring_plan_has_no_python_udfs_or_exchanges(dataset, capsys, spec):
    dataset.pipeline(spec).score(dataset.rows).explain()
    physical_plan = capsys.readouterr().out
    assert (
        "Python" not in physical_plan
        and "Arrow" not in physical_plan
        and "Exchange" not in physical_plan
    )


def test_jvm_tree_traversal_matches_python_reference(spark):
    rng = np.random.default_rng(3)

    def make_random_tree(n_splits: int) -> Tree:
        nodes = [[LEAF, rng.normal(), 0]]
        for _ in range(n_splits):
            leaf = rng.choice(
                [i for i, node in enumerate(nodes) if node[0] == LEAF][-3:]
            )
            nodes[leaf] = [int(rng.integers(3)), float(rng.integers(-2, 3)), len(nodes)]
            nodes += [[LEAF, rng.normal(), 0] for _ in range(2)]
        return Tree(*zip(*nodes))

    def traverse(tree: Tree, vector: list[float], node: int = 0) -> float:
        if tree.feature[node] == LEAF:
            return tree.value[node]
        return traverse(
            tree,
            vector,
            tree.left[node] + (vector[tree.feature[node]] >= tree.value[node]),
        )

    trees = [make_random_tree(n_splits) for n_splits in (0, 1, 7, 60, 60)]
    # Test values at, just below and just above the split thresholds.
    thresholds = rng.integers(-2, 3, (500, 3)) * 1.0
    vectors = np.nextafter(thresholds, thresholds + rng.integers(-1, 2, (500, 3)))
    scored_df = BoostedTrees(trees).transform(
        spark.createDataFrame(zip(vectors.tolist()), "features array<double>")
    )
    for row in scored_df.collect():
        assert row.probability == pytest.approx(
            1 / (1 + np.exp(-sum(traverse(tree, row.features) for tree in trees)))
        )


def test_kmeans_assigns_nearest_centre_and_breaks_ties_by_index(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-2, 3, (6, 70)) * 1.0
    vectors = rng.integers(-2, 3, (300, 70)) * 1.0
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "no int, features array<double>"
    )
    scored_df = to_pandas(
        KMeansDetector([*centres.tolist(), centres[0].tolist()]).transform(df)
    ).sort_values("no")
    distances = np.linalg.norm(vectors[:, None] - centres, axis=2)
    assert scored_df.cluster_no.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(scored_df.raw_score, distances.min(axis=1))


def test_min_split_and_min_leaf_are_enforced_independently(spark):
    columns = (
        "id AS row_key",
        "pmod(hash(id), 2) AS label",
        "array(sin(id), cos(id)) AS features",
    )
    df = spark.range(600).selectExpr(*columns)
    spec = ForestSpec(trees=5, depth=15, min_split=30, min_leaf=2, features="all")
    fitted_trees = classifiers.fit_trees(spec, Examples.of(df))
    node_sizes = np.concatenate(
        [tree.n_rows[tree.kept_nodes(spec.min_split)] for tree in fitted_trees]
    )
    is_leaf = (
        np.concatenate([tree.feature for tree in spec.assemble(fitted_trees, 2).trees])
        == LEAF
    )
    assert node_sizes[~is_leaf].min() >= 30 and node_sizes[is_leaf].min() == 2
    assert node_sizes[is_leaf].sum() == sum(tree.n_rows[0] for tree in fitted_trees)


def test_per_tree_class_weights_balance_each_bootstrap_sample(dataset):
    def get_root_probabilities(weights: str) -> set[float]:
        return {
            tree.value[0]
            for tree in ForestSpec(trees=8, depth=0, weights=weights)
            .fit(dataset.train)
            .trees
        }

    assert (
        get_root_probabilities("balanced_per_tree")
        == {0.5}
        != get_root_probabilities("balanced")
    )


@pytest.mark.parametrize("n_rows", [100, 300_000])
def test_isolation_trees_use_full_sample_size_for_any_row_count(spark, n_rows):
    duplicates_df = spark.range(n_rows).selectExpr(
        "id AS row_key", "0 AS label", "array(1D) AS features"
    )
    forest = IsolationSpec(trees=20, sample_size=64).fit(Examples.of(duplicates_df))
    # Identical rows cannot be split, so each tree is a single leaf whose value reflects its sample size.
    assert [list(tree.value) for tree in forest.trees] == [
        [expected_path_length(64)]
    ] * 20


def test_isolation_samples_span_table_larger_than_sample_pool(spark):
    df = spark.range(200_000).selectExpr(
        "id AS row_key", "0 AS label", "array(double(id)) AS features"
    )
    forest = IsolationSpec(trees=20, sample_size=64).fit(Examples.of(df))
    splits = [
        value
        for tree in forest.trees
        for feature, value in zip(tree.feature, tree.value)
        if feature != LEAF
    ]
    assert np.histogram(splits, 4, (0, 200_000))[0].min() > len(splits) / 6


def test_logistic_coefficients_minimise_regularised_loss(spark, data_dir):
    cards = filter_trainable_cards(read(data_dir, "card_txn"))
    inputs = compute_model_inputs(cards)
    labels = cards.fraud_label.to_numpy()
    scaled = (
        (inputs - inputs.median()) / (inputs.quantile(0.75) - inputs.quantile(0.25))
    ).assign(intercept=1.0)
    x = scaled.to_numpy()
    is_penalised = scaled.columns != "intercept"
    weights = len(x) / (2 * np.where(labels, labels.sum(), (1 - labels).sum()))
    coefs = np.zeros(x.shape[1])
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -x @ coefs))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(is_penalised)
        coefs -= (
            np.linalg.solve(
                hessian, x.T @ (weights * (p - labels)) + coefs * is_penalised
            )
            / 2
        )
    actual = (
        to_pandas(get_query("card_logistic_fit")(spark, data_dir))
        .set_index("feature")
        .loc[scaled.columns]
    )
    np.testing.assert_allclose(actual.coefficient, coefs, atol=2e-4)
    np.testing.assert_array_equal(
        actual.importance, actual.coefficient.abs().where(is_penalised)
    )


def test_expected_path_lengths():
    assert [expected_path_length(n) for n in (1, 2, 256)] == [
        0,
        1,
        pytest.approx(EXPORTED_PATH_LENGTH),
    ]


def test_mirrored_widths_never_fall_below_bottleneck():
    assert mirrored_widths(59, 1, 8) == (29, 8, 29)
    assert mirrored_widths(59, 3, 12) == (29, 14, 12, 12, 12, 14, 29)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(8)
    sizes = (4, 5, 3, 5, 4)
    weights = network.initial_weights(sizes, rng)
    weights += rng.normal(0, 0.1, len(weights))
    batch = rng.normal(size=(6, 4))
    gradient = network.Trainer(sizes, np.stack([weights] * 3), 0, 0, 0.01).gradient(
        batch, rng
    )
    deltas = np.eye(len(weights)) * 1e-6
    loss_plus, loss_minus = (
        [
            network.reconstruction_errors(sizes, weights + sign * d, batch).mean()
            for d in deltas
        ]
        for sign in (1, -1)
    )
    np.testing.assert_allclose(
        gradient, np.subtract(loss_plus, loss_minus) / 2e-6, atol=1e-7
    )


@pytest.mark.parametrize("parts_per_sum", [200, 2])
def test_shard_averaging_learns_low_dimensional_structure(
    spark, monkeypatch, parts_per_sum
):
    monkeypatch.setattr(base, "MOST_ROWS_PER_TASK", 500)
    monkeypatch.setattr(autoencoder, "MAX_PARTS_PER_SUM", parts_per_sum)
    rng = np.random.default_rng(9)
    vectors = np.vstack(
        [
            rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 12)),
            rng.normal(0, 1.7, (100, 12)),
        ]
    )
    pdf = pd.DataFrame(
        {
            "row_key": range(2100),
            "label": np.arange(2100) // 2000,
            "features": vectors.tolist(),
        }
    )
    examples = Examples.of(spark.createDataFrame(pdf))
    model = AutoencoderSpec((16, 8, 16), learning_rate=0.01, epochs=25).fit(examples)
    scored_df = to_pandas(model.transform(examples.rows))
    assert (
        model.loss < 0.05 * vectors.var()
        and roc_auc(scored_df.label, scored_df.raw_score) > 0.99
    )
    assert scored_df.prediction[scored_df.label == 0].mean() == 0.05
    held_out = hold_out(
        examples.normal().rows, "row_key", "label", autoencoder.VALIDATION_FRACTION
    ).where("held_out")
    assert to_pandas(model.transform(held_out)).raw_score.mean() == pytest.approx(
        model.loss
    )


def test_loads_small_model_from_large_table(spark, tiny_dir, tmp_path):
    trees_df = spark.read.parquet(f"{tiny_dir}/saved_trees.parquet")
    other_trees_df = trees_df.join(spark.range(300)).selectExpr(
        "string(id) AS model_name", "tree_no", "nodes"
    )
    writer = trees_df.union(other_trees_df).write.option(
        "parquet.enable.dictionary", "false"
    )
    writer.parquet(str(tmp_path / "saved_trees.parquet"), compression="none")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/saved_models.parquet"),
        tmp_path / "saved_models.parquet",
    )
    assert (
        sum(
            part.stat().st_size for part in (tmp_path / "saved_trees.parquet").iterdir()
        )
        > 64 * 1024**2
    )
    assert load_pipelines(spark, str(tmp_path), ["boosted_trees"]) == load_pipelines(
        spark, tiny_dir, ["boosted_trees"]
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda nodes: nodes[:-1],
        lambda nodes: [{**nodes[0], "feature": "v99"}, *nodes[1:]],
    ],
)
def test_load_raises_for_missing_unknown_or_corrupt_model(
    spark, tiny_dir, tmp_path, damage
):
    with pytest.raises(FileNotFoundError):
        load_pipelines(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unknown models"):
        load_pipelines(spark, tiny_dir, ["Boosted_Trees"])
    # Deliberately corrupt the first tree.
    trees = pq.read_table(f"{tiny_dir}/saved_trees.parquet")
    first_tree, *other_trees = trees.to_pylist()
    corrupted = pa.Table.from_pylist(
        [{**first_tree, "nodes": damage(first_tree["nodes"])}, *other_trees],
        trees.schema,
    )
    pq.write_table(corrupted, tmp_path / "saved_trees.parquet")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/saved_models.parquet"),
        tmp_path / "saved_models.parquet",
    )
    with pytest.raises(ValueError, match="damaged model"):
        load_pipelines(spark, str(tmp_path))
