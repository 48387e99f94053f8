"""Test the source audit against a brute-force sum over all source pairs and terms, using synthetic text."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import divergence, queries, sql
from riskloom.llm.divergence import PatternTree, audit_sources
from tests.llm.corpora import documents
from tests.support import assert_same_rows, to_pandas, run_sql


def reference_audit(rows, min_documents: int = 3, top_terms: int = 200) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_freqs(
        counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    result = []
    for lang, source_counts in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        baseline = compute_smoothed_freqs(
            sum(source_counts.values(), Counter()), vocabulary
        )
        source_freqs = {
            source: compute_smoothed_freqs(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in source_freqs.items():
            pairs = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for name, q in source_freqs.items()
                if q is not p
            }
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocabulary
                if source_counts[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(result)


def run_audit(spark, rows, **settings) -> list[tuple]:
    docs = documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        ", lang string, source string",
    )
    return sorted(map(tuple, audit_sources(docs, **settings).collect()))


def make_skewed_rows() -> list[tuple]:
    rng = Random(3)
    words = ["".join(rng.choices("abZéÉ😀￯", k=rng.randint(1, 4))) for _ in range(400)]
    sources = ["hot"] * 4 + ["a", "B", "é", "😀", "￯", "", None]
    zipf_weights = [1 / rank for rank in range(1, 401)]
    return [
        (
            rng.choice(" ,7_\n").join(
                rng.choices(words, zipf_weights, k=rng.randint(0, 40))
            ),
            rng.choice(["ka", "ka", "ol", None]),
            rng.choice(sources),
        )
        for _ in range(300)
    ]


@pytest.mark.parametrize("settings", [{}, {"min_documents": 1, "top_terms": 4}])
def test_audit_matches_brute_force(spark, settings):
    empty_source_rows = [(None, "ka", "silent"), ("1 2", "ka", "digits")]
    empty_vocab_rows = [("", "zz", "a"), ("once", "zz", "b")]
    rows = [
        *make_skewed_rows(),
        *empty_source_rows,
        *empty_vocab_rows,
        *[("x y", "lonely", "a")] * 3,
    ]
    assert run_audit(spark, rows, **settings) == reference_audit(rows, **settings)


def test_audit_matches_hand_computed_example(spark):
    # Smoothed frequencies are 3/4 and 1/4 for source "one", 1/3 and 2/3 for "two", and 3/5 and 2/5 for the language.
    actual = run_audit(
        spark, [("a A", "ka", "one"), ("b", "ka", "two")], min_documents=1
    )
    assert [row[1:5] for row in actual] == [
        (
            "one",
            "pair",
            "two",
            416_666_667**2 // 333_333_334 + 416_666_666**2 // 666_666_667,
        ),
        ("one", "term", "a", 150_000_000**2 // 600_000_001),
        (
            "two",
            "pair",
            "one",
            416_666_667**2 // 750_000_001 + 416_666_666**2 // 250_000_001,
        ),
        ("two", "term", "b", 266_666_666**2 // 400_000_001),
    ]


def test_pattern_tree_shares_nodes_for_common_prefixes():
    rows = [[0, 1, 2], [0, 1, 3], [0, 1], [1, 2]]
    multiplicities = np.array([5, 1, 2, 7])
    items = np.concatenate(rows)
    tree = PatternTree.of(items, np.array([len(row) for row in rows]), multiplicities)
    actual, expected = Counter(), Counter()
    for descendant, ancestor, weight in (
        entry for batch in tree.combinations() for entry in zip(*batch)
    ):
        actual[items[ancestor], items[descendant]] += weight
    for row, multiplicity in zip(rows, multiplicities):
        expected.update(dict.fromkeys(combinations(row, 2), multiplicity))
    assert actual == expected and len(tree.parent) == 6
    assert sum(len(weights) for *_, weights in tree.combinations()) == 6


def test_term_counts_are_independent_of_flush_frequency(monkeypatch):
    columns = zip(("text", "lang", "source"), zip(*make_skewed_rows()))
    batch = pa.record_batch(
        {name: [value or "" for value in values] for name, values in columns}
    )

    def aggregate_counts() -> tuple[int, dict]:
        partial_counts = pa.Table.from_batches(
            divergence._count_terms([batch])
        ).to_pandas()
        exploded = partial_counts.explode(["source", "n", "n_documents"])
        return (
            len(partial_counts),
            exploded.groupby(["lang", "term", "source"]).sum().to_dict(),
        )

    n_rows, single_flush_counts = aggregate_counts()
    monkeypatch.setattr(divergence, "SLICE_BYTES", 2000)
    monkeypatch.setattr(divergence, "MAX_PENDING_COUNTS", 200)
    assert (
        aggregate_counts()[0] > n_rows and aggregate_counts()[1] == single_flush_counts
    )


def test_smoothed_frequency_is_exact_for_counts_in_the_trillions(spark):
    count, total = 7 * 10**12 - 2, 21 * 10**12
    assert (
        spark.range(1)
        .select(divergence._smoothed_frequency(f"{count}L", f"{total}L"))
        .first()[0]
        == 333_333_334
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    docs = odd_docs.withColumns(
        {
            "lang": lit(None),
            "source": (col("doc_id") % 3).cast("string"),
            "term": lit(1),
        }
    )
    expected = reference_audit(docs.select("text", "lang", "source").collect())
    assert sorted(map(tuple, audit_sources(docs).collect())) == expected
    assert audit_sources(docs.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = to_pandas(run_sql(sql.SOURCE_DIVERGENCE, data_dir))
    assert_same_rows(
        to_pandas(queries.source_divergence(spark, data_dir)), expected, tolerance=0
    )
