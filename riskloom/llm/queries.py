"""Predefined queries that take ``(spark, data_dir)`` and apply each corpus operator to the ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from riskloom.llm import (
    decontamination,
    divergence,
    language,
    licenses,
    lines,
    near_duplicates,
    quality,
    secret_scans,
    substrings,
    toxicity,
)
from riskloom.llm.columns import is_held_out, text_or_empty
from riskloom.llm.packing import pack
from riskloom.llm.tokens import tokenize_documents
from riskloom.sources.tables import read_table, spread

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is too small for Spark to split."""
    return spread(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 20-word windows and hash the remaining words."""
    result = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), keep_spacing=False
    )
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the minimum id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    return near_duplicates.find_near_duplicate_groups(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines and hash the remaining text."""
    result = lines.dedup_lines(read_table(spark, data_dir, "documents"))
    return result.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences, returning each piece's position and token id checksum."""
    pieces = tokenize_documents(read_documents(spark, data_dir))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a ``benchmark`` item, with the matched item and its position."""
    return decontamination.find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on ``labels``, excluding the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        *_verdict(TOXICITY_THRESHOLD), size("hits").alias("n_hits")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase count, word range and labels, plus the labels and score across all rules."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    base_detections = F.filter("detections", lambda detection: detection.is_base)
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on ``labels``, excluding the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, _read_training_labels(spark, data_dir))
    return quality.score_quality(docs, model).select(*_verdict(QUALITY_THRESHOLD))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, rank other sources by vocabulary divergence and list the top 200 overused terms."""
    return divergence.audit_sources(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of secrets matching known patterns, plus the spans of all secrets."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return secret_scans.scan_secrets(
        read_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scans.SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*secret_scans.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _verdict(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
