"""Test line deduplication against brute force, and the run-based index that backs it."""

from random import Random

import pytest

from riskloom.llm.lines import LineIndex, dedup_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    COMMON_TEXT,
    LONG_TEXT,
    collect_by_id,
    documents,
    prose,
    count_rows_by,
)


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_common_lines_only_in_last_document(spark, batches):
    rng = Random(7)
    shared_lines = [prose(5, seed) for seed in range(40)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " " + "y" * 19,
    ]
    formatters = [str, str.upper, lambda line: f" \t{line}\r"]
    texts = {
        doc_id: "\n".join(
            rng.choice(formatters)(rng.choice(shared_lines + shared_lines[-5:] * 3))
            for _ in range(5)
        )
        for doc_id in rng.sample(range(-20, 2**60), 40)
    }
    rows = collect_by_id(dedup_lines(documents(spark, texts), batches=batches))
    expected = brute_force.remove_common_lines(texts)
    assert {n: row[1:] for n, row in rows.items()} == {
        n: ("\n".join(lines), 5, 5 - len(lines)) for n, lines in expected.items()
    }


def test_runs_are_compacted_by_level_and_joined_without_being_shuffled(
    spark, tmp_path, capsys
):
    def make_batch(batch_id: int):
        return spark.range(batch_id, batch_id + 3).selectExpr(
            "unhex(md5(string(id))) AS line_hash", f"{batch_id}L AS doc_id"
        )

    for batch_id in range(5):
        LineIndex(spark, str(tmp_path), runs_per_level=2).add(make_batch(batch_id))
    index = LineIndex(spark, str(tmp_path), runs_per_level=2)
    assert [(run.first, run.last, run.level) for run in index.runs()] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert sorted(row.doc_id for row in index.owners().collect()) == [
        0,
        0,
        0,
        1,
        2,
        3,
        4,
    ]
    assert index.unseen(make_batch(4)).isEmpty()
    index.unseen(make_batch(6)).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1


def test_incremental_batch_drops_already_indexed_lines(spark, tmp_path):
    def ingest_batch(texts: dict) -> dict:
        index = LineIndex(spark, str(tmp_path))
        deduped_df = dedup_lines(
            documents(spark, texts), min_documents=2, batches=1, index=index
        )
        return dict(deduped_df.select("doc_id", "text").collect())

    new_line = prose(9, 8)
    assert ingest_batch({1: COMMON_TEXT}) == {1: COMMON_TEXT}
    for _ in range(2):
        assert ingest_batch({2: f"{COMMON_TEXT}\n{new_line}"}) == {2: new_line}


@pytest.mark.parametrize("min_documents", [3, 4])
def test_document_frequency_accumulates_across_batches(spark, tmp_path, min_documents):
    def ingest_and_count_dropped(doc_id: int) -> int:
        docs = documents(spark, {doc_id: COMMON_TEXT})
        index = LineIndex(spark, str(tmp_path))
        return (
            dedup_lines(docs, min_documents=min_documents, batches=1, index=index)
            .first()
            .n_dropped
        )

    assert [
        ingest_and_count_dropped(doc_id)
        for doc_id in (1, 2, *range(2, min_documents + 1))
    ] == [0] * min_documents + [1]


def test_owner_lookup_does_not_shuffle_index_runs(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path))
    lines_df = spark.range(9).selectExpr("binary(string(id)) line_hash", "id doc_id")
    for predicate in ("doc_id < 4", "doc_id >= 4"):
        index.add(lines_df.filter(predicate))
    owners_df = index.owners(lines_df.filter("doc_id IN (3, 4)"))
    owners_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin")
        == plan.count("Bucketed: true")
        == plan.count("Exchange")
        == 2
    )
    assert sorted(row.doc_id for row in owners_df.collect()) == [3, 4]


def test_handles_edge_case_rows(odd_docs, no_docs):
    deduped_df = dedup_lines(odd_docs)
    assert deduped_df.columns == [*odd_docs.columns, "n_dropped"]
    assert count_rows_by(
        deduped_df.filter("dropped = 'given'"), "doc_id", "text", "n_lines", "n_dropped"
    ) == {
        (1, None, 1, 0): 1,
        (2, "", 1, 0): 1,
        (3, " \t\r\n", 2, 0): 1,
        (4, "", 1, 1): 2,
        (5, "", 1, 1): 1,
        (6, COMMON_TEXT, 1, 0): 1,
        (None, COMMON_TEXT, 1, 0): 1,
        (None, None, 1, 0): 1,
        (7, "1234 ... 😀 \x00", 1, 0): 1,
        (9, LONG_TEXT, 2, 0): 1,
    }
    assert dedup_lines(no_docs).isEmpty()
