"""Test language identification on three synthetic languages, two of which share a script."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    viterbi,
)
from tests.llm.corpora import SYLLABLES, collect_by_id, documents, prose, count_rows_by


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(60, 1000 + n, language), language)
        for n, language in enumerate(list(SYLLABLES) * 30)
    ]
    invalid_rows = [
        (200, None, "ka"),
        (201, prose(9, 0), None),
        (None, prose(9, 0), "zz"),
    ]
    return fit_language_model(
        documents(spark, rows + invalid_rows, ", lang string"), per_language=20
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 7, 1, 7, 2])
    penalty = 0.8
    scores = rng.normal(size=(3, lengths.sum()))
    offsets = np.cumsum(lengths)[:-1]
    for doc_scores, path in zip(
        np.split(scores, offsets, axis=1),
        np.split(viterbi(scores, lengths, penalty), offsets),
    ):

        def score_path(states) -> float:
            return sum(
                doc_scores[s, pos] for pos, s in enumerate(states)
            ) - penalty * sum(a != b for a, b in pairwise(states))

        assert score_path(path) == pytest.approx(
            max(map(score_path, product(range(3), repeat=len(path))))
        )


def test_spans_track_language_switches_but_ignore_isolated_same_script_word(
    spark, model
):
    texts = {
        1: f"{prose(30, 1)} 42 {prose(20, 2, 'ol')} {prose(1, 3, 'ру')} {prose(9, 4)}",
        2: f"{prose(20, 1, 'ol')} {prose(1, 2)} {prose(20, 3, 'ol')}",
        3: "αβγ δεζ",
    }
    rows = collect_by_id(identify_languages(documents(spark, texts), model))
    assert model.languages == sorted(SYLLABLES)
    assert rows[1].spans == [
        ("ka", 0, 30),
        ("ol", 31, 20),
        ("ру", 51, 1),
        ("ka", 52, 9),
    ]
    assert (rows[1].lang_pred, rows[1].score) == ("ka", pytest.approx(39 / 60))
    assert (rows[2].spans, rows[2].score) == ([("ol", 0, 41)], pytest.approx(1))
    assert (rows[3].lang_pred, rows[3].score) == ("ka", 0)
    assert count_rows_by(
        filter_by_language(documents(spark, texts), model, languages=["ol"]), "doc_id"
    ) == {(2,): 1}


def test_model_learns_rarest_of_many_languages(spark):
    rows = [(n, prose(9, n), f"tag{n // 2}") for n in range(410)] + [
        (999, "αβγ δεζ ηθι", "el")
    ]
    docs = documents(spark, rows, ", lang string")
    model = fit_language_model(docs)
    assert (
        len(model.languages) == 206
        and filter_by_language(docs.filter("lang = 'el'"), model).count() == 1
    )


def test_word_count_ties_are_broken_by_language_name(spark, model):
    (row,) = identify_languages(
        documents(spark, {1: f"{prose(20, 1, 'ру')} {prose(20, 2)}"}), model
    ).collect()
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.5))


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    result_df = identify_languages(odd_docs, model)
    rows = collect_by_id(result_df)
    assert count_rows_by(result_df, "doc_id", "text", "fields") == count_rows_by(
        odd_docs, "doc_id", "text", "fields"
    )
    assert all(
        (rows[n].lang_pred, rows[n].score, rows[n].spans) == ("und", 0, [])
        for n in (1, 2, 3, 7)
    )
    assert rows[9].spans == [("ka", 0, 60_001)]
    assert count_rows_by(filter_by_language(odd_docs, model), "doc_id") == {
        (4,): 2,
        (5,): 1,
        (6,): 1,
        (9,): 1,
        (None,): 1,
    }
    assert identify_languages(no_docs, model).isEmpty()


def test_model_without_labels_predicts_undetermined(odd_docs):
    model = fit_language_model(odd_docs.withColumn("lang", lit(None)))
    assert set(
        count_rows_by(identify_languages(odd_docs, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert filter_by_language(odd_docs, model).count() == 6
