"""Tests for each pipeline stage in isolation, covering edge-case rows and the shuffle joins used on large corpora."""

from functools import partial

from pyspark.sql.functions import col, desc, when

import corpus_pipeline
from riskloom import runtime
from riskloom.llm import decontamination
from riskloom.sources.tables import read_table
from tests.llm.corpora import COMMON_TEXT, LONG_TEXT, documents, count_rows_by
from tests.support import assert_same_rows, to_pandas


def run_each_stage(spark, docs, data_dir: str) -> dict:
    stages = dict(corpus_pipeline.STAGES)
    tasks = [
        partial(lambda stage: to_pandas(stage(spark, docs, data_dir)), stage)
        for stage in stages.values()
    ]
    return dict(zip(stages, runtime.run_concurrently(spark, tasks)))


def test_each_stage_handles_edge_case_rows(spark, odd_docs, tiny_dir):
    outputs = run_each_stage(
        spark, odd_docs.withColumn("lang", when(col("doc_id") != 5, "ka")), tiny_dir
    )
    packed = outputs.pop("best_fit_packing")
    assert {name: sorted(pdf.doc_id.fillna(0)) for name, pdf in outputs.items()} == {
        "language_id": [0, 4, 4, 5, 6, 9],
        "line_dedup": [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 9],
        "simhash_near_dedup": [0, 0, 1, 4, 7, 9],
        "benchmark_decontamination": [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 9],
    }
    for pdf in outputs.values():
        assert list(pdf.columns) == [*odd_docs.columns, "lang"] and LONG_TEXT in set(
            pdf.text
        )
    assert (packed.piece == 0).sum() == odd_docs.count() and set(
        packed.length[packed.doc_id.isin([1, 2])]
    ) == {1}


def test_retained_duplicate_is_independent_of_row_order(spark, tiny_dir):
    docs = documents(
        spark, [(1, COMMON_TEXT, source) for source in "cab"], ", source string"
    )
    sorted_docs = docs.coalesce(1).sortWithinPartitions(desc("source"))
    assert count_rows_by(
        corpus_pipeline.drop_near_copies(spark, sorted_docs, tiny_dir), "source"
    ) == {("a",): 1}


def test_shuffle_joins_match_broadcast_joins(spark, tiny_dir, monkeypatch):
    docs = read_table(spark, tiny_dir, "documents")
    expected = run_each_stage(spark, docs, tiny_dir)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        actual = run_each_stage(spark, docs, tiny_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(expected["benchmark_decontamination"]) < docs.count()
    for name, pdf in actual.items():
        assert_same_rows(pdf, expected[name])
