"""Pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's output from shared storage, so losing an executor recomputes at most part of one
stage. The data directory must contain ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last
preserves its input columns, regardless of their names, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskloom.llm import decontamination, language, lines, near_duplicates, packing
from riskloom.llm.columns import is_held_out
from riskloom.runtime import build_session, new_scratch_dir
from riskloom.sources.runs import Run, new_run
from riskloom.sources.tables import read_table, spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the corpus's ``lang`` tags.

    Rows whose text is null or has no letters are dropped. The tag and id may be null, and duplicate rows get the same
    result. Long texts are classified without truncation, and ties are broken by language name.
    """
    docs = spread(docs)
    return language.filter_by_language(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate boilerplate lines across documents and update ``n_chars``.

    A line of at least 20 characters that appears in three or more documents is kept only in the last of them. No rows
    are dropped, even if their text becomes empty. Rows with a null text or id are unchanged, and duplicate rows count
    as one document. Long texts and lines are compared without truncation.
    """
    deduped_df = lines.dedup_lines(docs, counts=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping one row with the smallest id per cluster.

    Clusters are the connected components of SimHash fingerprints within a Hamming distance of 3. Null and empty texts
    form one cluster, and long texts are fingerprinted from all their shingles. Rows with a null id are kept. Among
    duplicate rows that differ in other columns, the row whose JSON representation sorts first is kept.
    """
    return near_duplicates.drop_near_duplicates(
        spread(docs), shingle_words=3, max_distance=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark passage, including rows with a null id.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a 1,024-token sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    Long texts are split into as many chunks as needed, and equal-length chunks are ordered by a hash of their ids.
    """
    packed_df = packing.pack_documents(spread(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    return _run_stages(Run(spark, new_scratch_dir(spark, "corpus")), sf_dir)


def main() -> None:
    """Run the pipeline, writing each stage's table and the assembled sequences to a new run directory."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    with new_run(build_session(), args.output) as pipeline_run:
        pipeline_run.write_table(
            "sequences",
            packing.assemble_sequences(_run_stages(pipeline_run, args.data_dir)),
        )


def _run_stages(pipeline_run: Run, data_dir: str) -> DataFrame:
    docs = read_table(pipeline_run.spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = pipeline_run.write_table(name, stage(pipeline_run.spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    main()
