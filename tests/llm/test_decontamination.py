"""Test decontamination against a brute-force sliding window scan, using synthetic benchmark items."""

from random import Random

import pytest
from pyspark.sql.functions import lit, xxhash64

from riskloom.llm import decontamination
from riskloom.llm.bloom import apply_bloom_filter
from riskloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    compute_hamming_radius,
    shingle_similarity,
)
from riskloom.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import COMMON_TEXT, LONG_TEXT, documents, prose, count_rows_by


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def test_repeated_shingles_are_weighted_by_frequency(spark):
    similarity = shingle_similarity(lit(list("aaabc")), lit(list("abbda")), width=1)
    assert spark.range(1).select(similarity).first()[0] == 3 / 7


def test_similarity_counts_only_words_in_shared_shingles(spark):
    variants = "abcdeXghijk", "abXdefghijk", "kjihgfedcba"
    result_df = spark.range(1).select(
        *[shingle_similarity(lit(list("abcdefghijk")), lit(list(v))) for v in variants]
    )
    assert result_df.first() == (10 / 12, 8 / 14, 0)


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(spark):
    keys_df, probe_df = (
        spark.range(n).select("id", xxhash64("id").alias("slot"))
        for n in (20_000, 220_000)
    )
    for max_slots, max_false_positives in ((2**20, 1500), (500, 200_000)):
        counts = count_rows_by(
            apply_bloom_filter(probe_df, keys_df, "slot", max_slots).selectExpr(
                "id < 20000 AS is_key"
            ),
            "is_key",
        )
        assert counts[True,] == 20_000 and 0 < counts[False,] < max_false_positives


def test_contamination_matches_brute_force(spark, monkeypatch):
    rng = Random(4)
    items = [prose(n, 50 + n) for n in (5, 12, 13, 49, 50, 90)] + ["la di " * 12]

    def sample_perturbed_item() -> str:
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 2)] = ["changed"] * rng.randint(0, 1)
        return " ".join(words)

    texts = {
        n: f"{prose(n % 3 * 20, n, 'ol')} {sample_perturbed_item()} {prose(n % 2 * 9, -n, 'ol')}"
        for n in range(120)
    }
    best_scores = {
        (n, k): brute_force.best_window_similarity(texts[n], item)
        for n in texts
        for k, item in enumerate(items)
    }
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items))
    ).collect()
    assert {row[:2]: row.similarity for row in matches} == {
        pair: score for pair, score in best_scores.items() if score >= 0.8
    }
    assert any(row.similarity < 0.85 for row in matches)
    jaccard_pairs = {
        (n, k)
        for n, k in best_scores
        if brute_force.best_window_jaccard(texts[n], items[k]) >= 0.8
    }
    assert jaccard_pairs < {row[:2] for row in matches}

    with monkeypatch.context() as large_input_patch:
        large_input_patch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
        large_input_patch.setattr(decontamination, "STRETCH_WORDS", 7)
        large_input_matches = find_contamination(
            documents(spark, texts), benchmark(spark, enumerate(items))
        ).collect()
    assert sorted(large_input_matches) == sorted(matches)

    small_radius_matches = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items)), radius=9
    ).collect()
    assert {row[:2] for row in matches if row.distance <= 9} <= {
        row[:2] for row in small_radius_matches
    }
    assert max(row.distance for row in small_radius_matches) <= 9


def test_hamming_radius_increases_as_min_similarity_decreases():
    assert [
        compute_hamming_radius(similarity) for similarity in (1, 0.97, 0.8, 0.5)
    ] == [7, 15, 23, 31]


@pytest.mark.parametrize(("n_words", "similarity"), [(45, 0.8), (21, 0.5)])
def test_finds_all_matches_at_exact_similarity_threshold(spark, n_words, similarity):
    items = {n: prose(n_words, 1000 + n).split() for n in range(200)}
    n_replaced = round(n_words * (1 - similarity) / (1 + similarity))
    texts = {
        n: " ".join([*words[:9], prose(n_replaced, n, "ol"), *words[9 + n_replaced :]])
        for n, words in items.items()
    }
    docs = documents(spark, texts)
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    matches = find_contamination(
        docs, benchmark_df, min_similarity=similarity
    ).collect()
    assert sorted(row[:3] for row in matches) == [(n, n, similarity) for n in items]
    assert max(row.distance for row in matches) > 15


def test_short_items_match_after_single_word_edit_but_not_when_halved(spark):
    items = {n: prose(n, n).split() for n in range(11, 40)}
    texts = {}
    for n, words in items.items():
        before, (middle, *after) = words[: n // 2], words[n // 2 :]
        for variant, suffix in enumerate(
            [["changed", *after], ["added", middle, *after], after, []]
        ):
            texts[100 * variant + n] = " ".join(
                [prose(9, n, "ol"), *before, *suffix, prose(30, -n, "ol")]
            )
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    match_counts = count_rows_by(
        find_contamination(documents(spark, texts), benchmark_df), "doc_id", "item_id"
    )
    assert set(match_counts) == {
        (100 * variant + n, n) for n in items for variant in range(3)
    }


def test_matches_reformatted_items_and_unique_lines_but_not_shared_instructions(spark):
    instruction = prose(10, 1)
    question = prose(12, 2)
    answer = prose(15, 3)
    benchmark_df = benchmark(
        spark,
        [
            (1, f"{instruction}\n{question}\n{answer}"),
            (2, f"{instruction}\n{prose(20, 4)}"),
        ],
    )
    reformatted = f"{instruction} {question} {answer}".upper().replace(" ", "!! | ")
    docs = documents(
        spark, {1: f"two words {reformatted}", 2: f"({question})", 3: instruction}
    )
    assert sorted(find_contamination(docs, benchmark_df).collect()) == [
        (1, 1, 1.0, 0, 2, 37),
        (2, 1, 1.0, 0, 0, 12),
    ]


def test_matches_short_and_cjk_items_and_breaks_ties_by_first_window(spark):
    benchmark_df = benchmark(
        spark, [(1, "Who wrote Moby Dick?"), (2, "谁写了这本关于𩸽鲸的小说？")]
    )
    repeated_text = "so who wrote Moby Dick, who wrote Moby Dick"
    docs = documents(
        spark,
        {
            1: repeated_text,
            2: "请问谁写了这本关于𩸽鲸的小说呢",
            3: "Who wrote Moby? 谁写了这本书",
        },
    )
    assert sorted(find_contamination(docs, benchmark_df).collect()) == [
        (1, 1, 1.0, 0, 1, 4),
        (2, 2, 1.0, 0, 2, 12),
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs, capsys):
    suffix = " ".join(LONG_TEXT.split()[-21:-1])
    benchmark_df = benchmark(
        spark,
        [
            (1, COMMON_TEXT),
            (1, COMMON_TEXT),
            (None, suffix),
            (3, None),
            (4, ""),
            (5, "1234"),
        ],
    )
    matches_df = find_contamination(odd_docs, benchmark_df)
    expected_pairs = [(4, 1), (5, 1), (6, 1), (None, 1), (7, 5), (9, None)]
    assert count_rows_by(matches_df, "doc_id", "item_id") == dict.fromkeys(
        expected_pairs, 1
    )
    matches_df.explain()
    assert "Python" not in capsys.readouterr().out
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns and set(
        count_rows_by(clean_df, "doc_id")
    ) == {(1,), (2,), (3,), (None,)}
    assert find_contamination(no_docs, benchmark_df).isEmpty()
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == odd_docs.count()
