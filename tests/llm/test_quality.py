"""Test the quality classifier's update rule, feature extraction and accuracy on synthetic low-quality text."""

import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.quality import (
    BIAS_INDEX,
    FtrlOptimizer,
    fit_quality_model,
    score_quality,
    extract_sparse_features,
)
from riskloom.runtime import create_local_df
from tests.llm.corpora import collect_by_id, documents, prose, count_rows_by

LABELS = "doc_id bigint, quality int"


def make_text(seed: int, language: str) -> str:
    """Return clean prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    text = prose(60, seed, language)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{prose(2, seed)} " * 30,
    ]
    return low_quality_texts[seed % 3] if seed % 2 else text


def test_updates_match_published_ftrl_rule():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 3))
    z = 0.0
    n = 0.0
    for value, label in [(1.0, 1), (2.0, 1), (0.5, 0), (1.5, 1)]:
        weight = (
            0
            if abs(z) <= 0.1
            else -(z - math.copysign(0.1, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.2)
        )
        assert optimizer.weights(state).tolist() == [0, pytest.approx(weight), 0]
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        z = z + gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n = n + gradient**2
        optimizer.update(state, np.array([1]), np.array([value]), label, 1.0)


def test_features_have_unit_norm_and_are_independent_of_other_texts_in_batch():
    text_idx, features, values = extract_sparse_features(
        pa.array(["a b a", "", "a a b c"])
    )
    _, single_features, single_values = extract_sparse_features(pa.array(["a a b c"]))
    np.testing.assert_allclose(
        np.bincount(text_idx, values**2 * (features != BIAS_INDEX)), [1, 0, 1], atol=0.1
    )
    assert (features[text_idx == 2].tolist(), values[text_idx == 2].tolist()) == (
        single_features.tolist(),
        single_values.tolist(),
    )


def test_detects_low_quality_text_in_unseen_language_regardless_of_partitioning(spark):
    docs = documents(spark, {n: make_text(n, "ka") for n in range(120)})
    labels_df = create_local_df(spark, [(n, 1 - n % 2) for n in range(120)], LABELS)
    model, repartitioned_model = (
        fit_quality_model(docs.repartition(n), labels_df, per_class=40) for n in (1, 5)
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-6)
    rows = collect_by_id(
        score_quality(
            documents(spark, {n: make_text(n, "ol") for n in range(500, 560)}), model
        )
    )
    assert all((row.score > 0.5) == (n % 2 == 0) for n, row in rows.items())


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    labels_df = create_local_df(
        spark,
        [(1, 0), (2, 0), (4, 1), (4, 1), (5, None), (None, 0), (9, 1), (99, 1)],
        LABELS,
    )
    scored_df = score_quality(
        odd_docs, fit_quality_model(odd_docs, labels_df, rounds=1)
    )
    rows = collect_by_id(scored_df)
    assert count_rows_by(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id", "label"
    ) == count_rows_by(odd_docs, "doc_id", "label")
    assert rows[1].score == rows[2].score == rows[3].score < rows[4].score
    untrained_model = fit_quality_model(no_docs, labels_df)
    assert set(count_rows_by(score_quality(odd_docs, untrained_model), "score")) == {
        (0.5,)
    }
    assert score_quality(no_docs, untrained_model).isEmpty()
