"""Tests for substring deduplication against a brute-force reference across block sizes."""

from random import Random

import pytest

from riskloom.llm.substrings import compute_window_lengths, remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    COMMON_TEXT,
    collect_by_id,
    documents,
    prose,
    count_rows_by,
)


def test_window_lengths_double_up_to_target_length():
    assert [compute_window_lengths(n) for n in (1, 20, 50)] == [
        [1],
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes", "max_fan_out"),
    [(20, 2**22, 1024), (13, 4000, 3), (1, 9000, 1024)],
)
def test_removes_duplicate_windows_and_keeps_first_occurrence(
    spark, window, block_bytes, max_fan_out
):
    rng = Random(window)
    passages = [
        prose(n_words, 100 + n_words) for n_words in (9, 12, 13, 19, 20, 21, 60)
    ] + ["la " * 45, "a b " * 15]
    texts = {
        doc_id: rng.choice(" \n\t").join(
            rng.choice([*passages, prose(15, doc_id)]) for _ in range(3)
        )
        for doc_id in rng.sample(range(-50, 10**12), 60)
    }
    actual = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, texts), window, False, block_bytes, max_fan_out
        )
    )
    assert len(actual) == len(texts)
    for doc_id, expected in brute_force.without_repeats(texts, window).items():
        row, words = actual[doc_id], brute_force.words(texts[doc_id])
        assert (row.text, row.n_words, row.n_removed) == (
            " ".join(expected),
            len(words),
            len(words) - len(expected),
        )
        removed_positions = {
            pos for start, count in row.removed for pos in range(start, start + count)
        }
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == expected


def test_dedup_preserves_whitespace_and_is_case_sensitive(spark):
    texts = {
        1: COMMON_TEXT,
        2: f" before\n\n{COMMON_TEXT}  after\tall\n",
        3: COMMON_TEXT.upper(),
        4: "",
    }
    actual = collect_by_id(remove_duplicate_substrings(documents(spark, texts)))
    assert [actual[doc_id].text for doc_id in texts] == [
        COMMON_TEXT,
        " before\n\nafter\tall\n",
        COMMON_TEXT.upper(),
        "",
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    unchanged = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 30),
        (None, 30),
        (None, 0),
        (7, 3),
        (9, 60_001),
    ]
    expected = [(*row, 0) for row in unchanged] + [
        (doc_id, 30, 30) for doc_id in (4, 5, 6)
    ]
    assert count_rows_by(
        remove_duplicate_substrings(odd_docs), "doc_id", "n_words", "n_removed"
    ) == dict.fromkeys(expected, 1)
    assert remove_duplicate_substrings(no_docs).isEmpty()
