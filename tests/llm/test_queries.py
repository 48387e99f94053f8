"""End-to-end tests for the built-in queries and the corpus pipeline on a full data directory."""

import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import queries, sql
from riskloom.llm.tokens import END_ID, default_tokenizer_file
from riskloom.runtime import run_concurrently
from riskloom.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import count_rows_by
from tests.losses import losing_executor_state
from tests.support import assert_same_rows, to_pandas, read, roc_auc, run_sql

QUERIES = (
    queries.substring_dedup,
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.best_fit_packing,
    queries.benchmark_decontamination,
    queries.language_id,
    queries.toxicity_scores,
    queries.license_scan,
    queries.quality_scores,
)


def run_queries(spark, data_dir: str, query_fns) -> dict:
    tasks = [
        partial(lambda query: to_pandas(query(spark, data_dir)), query)
        for query in query_fns
    ]
    return {
        query: pdf.set_index("doc_id").sort_index()
        for query, pdf in zip(query_fns, run_concurrently(spark, tasks))
    }


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    return run_queries(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return read(data_dir, "documents").set_index("doc_id").text.to_dict()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.line_dedup, sql.LINE_DEDUP),
    ],
    ids=["substrings", "lines"],
)
def test_query_matches_reference_sql(results, data_dir, query, statement):
    assert_same_rows(
        results[query].reset_index(), to_pandas(run_sql(statement, data_dir))
    )


def test_substring_dedup(results, texts):
    deduplicated = brute_force.without_repeats(texts, 20)
    expected = {
        doc_id: brute_force.sha256(" ".join(words))
        for doc_id, words in deduplicated.items()
    }
    assert results[queries.substring_dedup].kept_sha256.to_dict() == expected


def test_simhash_near_dedup(results, texts):
    fingerprints = {
        doc_id: brute_force.shingle_simhash(text) for doc_id, text in texts.items()
    }
    expected = brute_force.components(
        fingerprints, brute_force.find_pairs_within_radius(fingerprints, 3)
    )
    assert results[queries.simhash_near_dedup].component_id.to_dict() == expected


def test_line_dedup(results, texts):
    deduplicated = brute_force.remove_common_lines(texts)
    expected = {
        doc_id: brute_force.sha256("\n".join(lines))
        for doc_id, lines in deduplicated.items()
    }
    assert results[queries.line_dedup].kept_sha256.to_dict() == expected


def test_best_fit_packing(results, texts):
    packed = results[queries.best_fit_packing]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encoded = dict(
        zip(
            texts,
            tokenizer.encode_batch(list(texts.values()), add_special_tokens=False),
        )
    )
    for piece in packed.itertuples():
        token_ids = np.array([*encoded[piece.Index].ids, END_ID], "<u4")[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(token_ids.tobytes())
    assert packed.length.sum() == sum(
        len(encoding) + 1 for encoding in encoded.values()
    )
    assert packed.sequence_id.nunique() < 1.01 * packed.length.sum() / 1024


def test_benchmark_decontamination(results, texts, data_dir):
    benchmark_texts = read(data_dir, "benchmark").text.str.lower()
    contaminated = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.lower() for item in benchmark_texts)
    }
    assert (
        contaminated
        and set(results[queries.benchmark_decontamination].index) == contaminated
    )


def test_license_scan(results, texts):
    expected = {
        doc_id: brute_force.find_base_phrases(text) for doc_id, text in texts.items()
    }
    actual = {
        row.Index: (row.n_words, row.n_base)
        for row in results[queries.license_scan].itertuples()
    }
    assert actual == {
        doc_id: (n_words, len(matches))
        for doc_id, (n_words, matches) in expected.items()
    }


def test_language_id_on_held_out_documents(results, data_dir):
    predictions = results[queries.language_id].join(
        read(data_dir, "documents").set_index("doc_id")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, results, data_dir, tmp_path, query, label
):
    labels = read(data_dir, "labels").set_index("doc_id")
    held_out = results[query].join(labels, how="inner").query("held_out")
    assert (
        roc_auc(held_out[label], held_out.score) > 0.95
        and (held_out.predicted == held_out[label]).mean() > 0.95
    )

    labels.loc[held_out.index, label] = 1 - held_out[label]
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    read(data_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    np.testing.assert_allclose(
        run_queries(spark, str(tmp_path), [query])[query].score,
        results[query].score,
        atol=1e-6,
    )


def test_results_are_unchanged_after_executor_state_loss(spark, results, data_dir):
    with losing_executor_state(spark) as eviction_counts:
        recovered_results = run_queries(spark, data_dir, QUERIES[:5])
    assert eviction_counts
    for query, pdf in recovered_results.items():
        assert_same_rows(pdf.reset_index(), results[query].reset_index())


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    tables = [to_pandas(docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        tables.append(to_pandas(docs))
    assert all(table.dtypes.equals(tables[0].dtypes) for table in tables[:-1])
    raw, identified, cleaned, deduped, decontaminated = (
        table.set_index("doc_id").text.to_dict() for table in tables[:-1]
    )

    assert identified.items() <= raw.items() and len(identified) > 0.99 * len(raw)
    assert cleaned == {
        doc_id: "\n".join(lines)
        for doc_id, lines in brute_force.remove_common_lines(identified).items()
    }
    assert (tables[2].n_chars == tables[2].text.str.len()).all()
    fingerprints = {
        doc_id: brute_force.shingle_simhash(text) for doc_id, text in cleaned.items()
    }
    assert set(deduped) == set(
        brute_force.components(
            fingerprints, brute_force.find_pairs_within_radius(fingerprints, 3)
        ).values()
    )
    benchmark_texts = read(data_dir, "benchmark").text
    assert 0.9 * len(deduped) < len(decontaminated) < len(deduped)
    assert not any(
        item in text for text in decontaminated.values() for item in benchmark_texts
    )
    assert set(tables[-1].doc_id) == set(decontaminated)


def test_pipeline_handles_edge_case_rows(spark, odd_docs, tiny_dir):
    docs = odd_docs.withColumn("lang", when(col("doc_id") != 5, "ka"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir).checkpoint()
        assert docs.columns == [*odd_docs.columns, "lang"]
    packed = corpus_pipeline.pack_sequences(spark, docs, tiny_dir)
    assert count_rows_by(packed.where("piece = 0"), "doc_id") == {
        (4,): 1,
        (6,): 1,
        (9,): 1,
        (None,): 1,
    }


def test_pipeline_handles_empty_input(spark, tiny_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    packed = to_pandas(corpus_pipeline.run(spark, str(tmp_path)))
    assert packed.empty and "sequence_id" in packed.columns
