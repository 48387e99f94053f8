"""Tests that splits, folds and samples have exact sizes and are independent of row order and partitioning."""

import math

import pytest
from pyspark.sql.functions import desc, expr
from riskloom.operators import sampling
from riskloom.sources import files
from tests.support import to_pandas, read


def make_labelled_rows(spark, negatives: int, positives: int):
    """Create a DataFrame with the given class counts, plus two rows with invalid labels (2 and null)."""
    label_expr = f"CASE WHEN id >= {negatives} THEN 1 WHEN id >= 0 THEN 0 WHEN id = -1 THEN 2 END"
    return spark.range(-2, negatives + positives).withColumn("label", expr(label_expr))


def sizes(df, group_col: str) -> dict:
    return {
        (group, label): n
        for group, label, n in df.groupBy(group_col, "label").count().collect()
    }


@pytest.mark.parametrize(
    ("counts", "share", "quotas"),
    [
        ((90, 10), 0.2, [18, 2]),
        ((12, 3), 0.2, [2, 1]),
        ((29, 1), 0.1, [3, 0]),
        ((1, 0), 0.2, [1, 0]),
        ((0, 0), 0.2, [0, 0]),
    ],
)
def test_class_quotas_use_largest_remainder_method(counts, share, quotas):
    assert sampling.class_quotas(counts, share) == quotas


def test_split_sizes_are_exact(spark):
    split_df = sampling.stratified_split(
        make_labelled_rows(spark, 983, 20), "id", "label", validation_share=0.1
    )
    expected = {"test": (197, 4), "validation": (79, 2), "train": (707, 14)}
    assert sizes(split_df, "data_split") == {
        (split, c): n[c] for split, n in expected.items() for c in (0, 1)
    }


@pytest.mark.parametrize(("negatives", "positives"), [(103, 13), (104, 3), (7, 0)])
def test_fold_sizes_differ_by_at_most_one(spark, negatives, positives):
    counts = sizes(
        sampling.stratified_folds(
            make_labelled_rows(spark, negatives, positives), "id", "label"
        ),
        "fold_no",
    )
    assert sum(counts.values()) == negatives + positives
    for labels in ([0], [1], [0, 1]):
        fold_sizes = [
            sum(counts.get((fold, label), 0) for label in labels) for fold in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    ("negatives", "positives", "kept"), [(500, 30, 60), (40, 30, 40), (40, 0, 0)]
)
def test_undersampling_keeps_two_negatives_per_positive(
    spark, negatives, positives, kept
):
    counts = sizes(
        sampling.undersample(
            make_labelled_rows(spark, negatives, positives), "id", "label"
        ),
        "kept",
    )
    assert (counts.get((True, 0), 0), counts.get((True, 1), 0)) == (kept, positives)


@pytest.mark.parametrize(
    ("negatives", "positives", "large", "small"),
    [(9000, 100, 5000, 2900), (50, 3100, 50, 0), (70, 5, 70, 70)],
)
def test_inspection_samples_include_all_positives(
    spark, negatives, positives, large, small
):
    actual = to_pandas(
        sampling.inspection_sample(
            make_labelled_rows(spark, negatives, positives), "id", "label"
        )
    )
    sample_counts = actual.groupby("label")[["in_sample", "in_small_sample"]].sum()
    assert sample_counts.values.tolist() == [[large, small], [positives] * 2]
    assert actual.in_sample[actual.in_small_sample].all()


@pytest.mark.parametrize(
    "choose",
    [sampling.stratified_split, sampling.stratified_folds, sampling.undersample],
)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, choose):
    df = make_labelled_rows(spark, 2000, 200)
    baseline = sorted(choose(df, "id", "label").collect())
    assert baseline == sorted(
        choose(df.orderBy(desc("id")).repartition(7), "id", "label").collect()
    )
    assert baseline != sorted(choose(df, "id", "label", seed=1).collect())


def test_split_is_independent_of_id_order(spark):
    split = to_pandas(
        sampling.stratified_split(make_labelled_rows(spark, 20_000, 0), "id", "label")
    )
    assert (
        (split.data_split == "test")
        .groupby(split.id // 2000)
        .mean()
        .between(0.16, 0.24)
        .all()
    )


def test_duplicate_rows_get_unique_deterministic_keys(spark):
    n_duplicates = 2 * sampling.COPIES_PER_CHUNK + 5
    df = spark.createDataFrame([(1, None), (None, 1), (None, None)], "a int, b int")
    df = df.union(spark.range(n_duplicates).selectExpr("7", "7"))
    keyed = to_pandas(sampling.with_row_key(df))
    assert keyed.row_key.nunique() == len(keyed) == n_duplicates + 3
    assert set(keyed.row_key) == set(
        to_pandas(sampling.with_row_key(df.repartition(5))).row_key
    )
