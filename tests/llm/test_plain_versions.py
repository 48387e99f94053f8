"""Test operators end to end against pure Python reference implementations. All texts and insults are synthetic."""

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskloom.llm import language, quality
from riskloom.llm.fingerprints import fingerprint
from riskloom.llm.lexicon import Term
from riskloom.llm.license_rules import RULES
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.packing import pack
from riskloom.llm.toxicity import ToxicityModel, score_toxicity
from riskloom.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, prose

NOTICES = [
    "Licensed under the Apache License, Version 2.0",
    "GNU Lesser General Public License version 2.1 or later",
    "GNU General Public License as published by the Free Software Foundation, either version 3",
    "SPDX-License-Identifier: MPL-2.0",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/",
    "Creative Commons Attribution-ShareAlike 3.0",
    "CC BY-SA 4.0",
    "GPLv2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "Copyright 2020. All rights reserved.",
    "dual licensed under the MIT license",
    "We run the Apache 2 web server",
]


def test_weighted_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        "a",
        "b a",
        "Été ÉTÉ été",
        "x" * 40 + " sixteen-letters! " + "la " * 70,
        prose(400, 1, "ру"),
    ]
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(col("text"))
    )
    assert dict(result_df.collect()) == dict(
        enumerate(map(brute_force.weighted_simhash, texts))
    )


def test_single_group_packing_matches_reference_best_fit(spark):
    lengths = Random(3).choices(range(20, 101), k=300)
    chunks_df = create_local_df(
        spark,
        [(n, 0, length) for n, length in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )
    sequence_lengths = (
        pack(chunks_df, capacity=100).groupBy("sequence_id").sum("length").collect()
    )
    assert sorted(
        length for _, length in sequence_lengths
    ) == brute_force.best_fit_fills(lengths, 100)


def test_keyword_prefilter_preserves_all_license_detections(spark):
    rng = Random(5)
    literal_patterns = [
        rule.pattern for rule in RULES if rule.pattern.replace(" ", "").isalnum()
    ]
    texts = literal_patterns + [
        " ".join(rng.choices([*NOTICES, prose(9, n)], k=3)) for n in range(60)
    ]
    for n, row in collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)))
    ).items():
        assert sorted(
            detection[:3] for detection in row.detections
        ) == brute_force.detect_licenses(texts[n], RULES)


def test_toxicity_scores_match_reference(spark):
    def get_context_weight(before: list[str], word: str, after: list[str]) -> float:
        quote_tokens = [token for token in before if '"' in token]
        if (
            quote_tokens
            and quote_tokens[-1].startswith('"')
            and any(token.endswith('"') for token in [word, *after])
        ):
            return 0.1
        return (
            1.5 if "you" in before + after else 0.4 if "said" in before + after else 1
        )

    def compute_score(words: list[str]) -> float:
        distances = [
            brute_force.edit_distance(word.lower().strip('!"'), "nitwit")
            for word in words
        ]
        match_positions = [i for i, distance in enumerate(distances) if distance <= 1]
        weighted_hits = sum(
            0.8 ** distances[i]
            * get_context_weight(words[:i][-8:], words[i], words[i + 1 :][:8])
            for i in match_positions
        )
        return 1 / (
            1
            + math.exp(
                4
                - 2 * math.log1p(weighted_hits)
                - 3 * math.sqrt(min(1, weighted_hits / len(words) / 0.02))
            )
        )

    rng = Random(6)
    vocabulary = [
        "nitwit",
        "Nitwt!",
        "natwat",
        "you",
        "said",
        '"so',
        'so"',
        *["fine"] * 25,
    ]
    texts = {n: rng.choices(vocabulary, k=rng.randint(1, 90)) for n in range(200)}
    docs = documents(spark, {n: " ".join(words) for n, words in texts.items()})
    rows = collect_by_id(
        score_toxicity(docs, ToxicityModel((Term("nitwit", max_edits=1),)))
    )
    assert [rows[n].score for n in texts] == pytest.approx(
        [compute_score(words) for words in texts.values()]
    )


def test_quality_training_matches_reference(spark):
    texts = {n: prose(12, n).upper() if n % 3 else prose(12, n) for n in range(24)}
    docs = documents(spark, texts)
    labels = {n: int(n % 3 == 0) for n in texts}
    shard_assignments = docs.selectExpr(
        "doc_id", "pmod(hash(doc_id), 2)", "xxhash64(doc_id, 0)", "xxhash64(doc_id, 1)"
    ).collect()

    def compute_weight(z: float, n: float) -> float:
        return (
            0
            if abs(z) <= 0.02
            else (math.copysign(0.02, z) - z) / ((0.5 + math.sqrt(n)) / 2 + 0.01)
        )

    def train_shard(state: defaultdict, doc_ids: list[int]) -> defaultdict:
        for doc_id in doc_ids:
            vector = dict(
                zip(*quality.extract_sparse_features(pa.array([texts[doc_id]]))[1:])
            )
            margin = sum(
                compute_weight(*state[feature]) * value
                for feature, value in vector.items()
            )
            for feature, value in vector.items():
                (z, n), grad = (
                    state[feature],
                    (1 / (1 + math.exp(-margin)) - labels[doc_id]) * value,
                )
                state[feature] = (
                    z
                    + grad
                    - (math.sqrt(n + grad**2) - math.sqrt(n))
                    / 2
                    * compute_weight(z, n),
                    n + grad**2,
                )
        return state

    merged_state = defaultdict(lambda: (0.0, 0.0))
    for round_no in range(2):
        ordered = sorted(shard_assignments, key=lambda row: row[2 + round_no])
        state_a, state_b = (
            train_shard(
                merged_state.copy(), [row[0] for row in ordered if row[1] == shard] * 3
            )
            for shard in (0, 1)
        )
        merged_state.update(
            {
                feature: np.add(state_a[feature], state_b[feature]) / 2
                for feature in {*state_a, *state_b}
            }
        )
    labels_df = create_local_df(spark, labels.items(), "doc_id bigint, quality int")
    weights = quality.fit_quality_model(docs, labels_df, rounds=2, passes=3).weights
    assert set(np.flatnonzero(weights)) <= set(merged_state)
    np.testing.assert_allclose(
        weights[list(merged_state)],
        [compute_weight(*state) for state in merged_state.values()],
        atol=1e-6,
    )


def test_language_spans_match_reference_and_ties_break_by_name(spark):
    def extract_ngrams(word: str) -> list[str]:
        ngrams = [
            f" {word} "[pos : pos + n]
            for n in range(1, 5)
            for pos in range(len(word) + 3 - n)
        ]
        return [ngram for ngram in ngrams if ngram != " "]

    corpus = {lang: prose(400, 1, lang) for lang in ("ka", "ol")}
    counts = {
        lang: Counter(ngram for word in text.split() for ngram in extract_ngrams(word))
        for lang, text in corpus.items()
    }
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def score_word(word: str) -> dict[str, float]:
        ngram_freqs = [
            {lang: counts[lang][ngram] / totals[lang] for lang in corpus}
            for ngram in extract_ngrams(word)
        ]
        observed_freqs = [freqs for freqs in ngram_freqs if any(freqs.values())]
        log_probs = {
            lang: sum(
                math.log(0.98 * freqs[lang] + 0.01 * sum(freqs.values()))
                for freqs in observed_freqs
            )
            for lang in corpus
        }
        return {
            lang: max(-6, (log_prob - max(log_probs.values())) / 4)
            for lang, log_prob in log_probs.items()
        }

    def find_spans(text: str) -> list[tuple[str, int]]:
        def score_path(path: tuple[str, ...]) -> float:
            return sum(
                word_scores[lang] for word_scores, lang in zip(scores, path)
            ) - 7 * sum(a != b for a, b in pairwise(path))

        scores = [score_word(word) for word in text.split()]
        return [
            (lang, len(list(run)))
            for lang, run in groupby(
                max(product(corpus, repeat=len(scores)), key=score_path)
            )
        ]

    span_lengths = [(4, 4, 0), (1, 8, 1), (2, 7, 0), (4, 2, 4), (3, 3, 3), (9, 0, 0)]
    texts = [
        " ".join(map(prose, lengths, (n + 2, n + 20, n + 40), ("ol", "ka", "ol")))
        for n, lengths in enumerate(span_lengths)
    ]
    train_df = documents(
        spark,
        [(n, corpus[lang], lang) for n, lang in enumerate(corpus)],
        ", lang string",
    )
    model = language.fit_language_model(train_df)
    rows = collect_by_id(
        language.identify_languages(
            documents(spark, enumerate(texts)), model, switch_penalty=7
        )
    )
    assert [
        [(span.lang, span.n_words) for span in rows[n].spans] for n in sorted(rows)
    ] == list(map(find_spans, texts))
    assert rows[0].lang_pred == "ka" and rows[0].score == pytest.approx(0.5)
