"""Corpus processing jobs. ``source`` is a Parquet table with ``doc_id`` and ``text``; each job writes a new run."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskloom.llm import (
    decontamination,
    divergence,
    fingerprints,
    language,
    licenses,
    lines,
    near_duplicates,
    packing,
    prefix_trie,
    quality,
    secret_scans,
    substrings,
    tokens,
    toxicity,
)
from riskloom.llm.lexicon import Term
from riskloom.runtime import create_local_df
from riskloom.sources import files
from riskloom.sources.runs import get_latest_run, new_run
from riskloom.sources.tables import read_parquet, spread


def fingerprint(
    spark: SparkSession,
    source: str,
    output: str,
    radius: int = fingerprints.HAMMING_RADIUS,
) -> DataFrame:
    """Write each document's fingerprint, with the neighbour count and smallest ``doc_id`` within the Hamming radius."""
    doc_fingerprints = _load_documents(spark, source).select(
        "doc_id", fingerprints.fingerprint(col("text")).alias("fingerprint")
    )
    return _write(
        output, "fingerprints", fingerprints.with_neighbours(doc_fingerprints, radius)
    )


def dedup_substrings(
    spark: SparkSession, source: str, output: str, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove substrings that already occur earlier in the corpus and write the cleaned documents."""
    return _write(
        output,
        "documents",
        substrings.remove_duplicate_substrings(read_parquet(spark, source), window),
    )


def dedup_lines(
    spark: SparkSession,
    source: str,
    output: str,
    min_chars: int = lines.MIN_CHARS,
    min_documents: int = lines.MIN_DOCUMENTS,
    index: str | None = None,
) -> DataFrame:
    """Remove boilerplate lines and write the cleaned documents.

    If an ``index`` directory is given, lines are also deduplicated against previously indexed batches, and the index
    is updated.
    """
    line_index = lines.LineIndex(spark, index) if index else None
    cleaned = lines.dedup_lines(
        read_parquet(spark, source), min_chars, min_documents, index=line_index
    )
    return _write(output, "documents", cleaned)


def dedup_near(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = near_duplicates.SHINGLE_WORDS,
    max_distance: int = near_duplicates.MAX_DISTANCE,
) -> DataFrame:
    """Write one document from each group of near-duplicates."""
    deduplicated = near_duplicates.drop_near_duplicates(
        _load_documents(spark, source), shingle_words, max_distance
    )
    return _write(output, "documents", deduplicated)


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    min_similarity: float = decontamination.MIN_SIMILARITY,
    report: bool = False,
) -> DataFrame:
    """Write the documents that contain no benchmark item or, if ``report`` is set, the matches and their locations."""
    tables = _load_documents(spark, source), read_parquet(spark, benchmark)
    if report:
        return _write(
            output,
            "leaks",
            decontamination.find_contamination(*tables, min_similarity=min_similarity),
        )
    return _write(
        output,
        "documents",
        decontamination.drop_contaminated(*tables, min_similarity=min_similarity),
    )


def scan_licenses(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each document's license detections, labels and score."""
    return _write(
        output,
        "licenses",
        licenses.scan_licenses(_load_documents(spark, source)).drop("text"),
    )


def scan_secrets(
    spark: SparkSession,
    source: str,
    output: str,
    vocabulary_file: str | None = None,
    max_chars_per_token: float = secret_scans.MAX_CHARS_PER_TOKEN,
    redact: bool = False,
) -> DataFrame:
    """Write the locations of credentials in each document or, if ``redact`` is set, the redacted documents."""
    scan_args = _load_documents(spark, source), vocabulary_file, max_chars_per_token
    if redact:
        return _write(output, "documents", secret_scans.redact_secrets(*scan_args))
    return _write(output, "secrets", secret_scans.scan_secrets(*scan_args).drop("text"))


def audit_sources(
    spark: SparkSession,
    source: str,
    output: str,
    min_documents: int = divergence.MIN_DOCUMENTS,
    top_terms: int = divergence.TOP_TERMS,
) -> DataFrame:
    """Write the pairwise divergence between sources of each language, and each source's overrepresented terms."""
    return _write(
        output,
        "divergence",
        divergence.audit_sources(
            _load_documents(spark, source), min_documents, top_terms
        ),
    )


def share_prefixes(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the prefix trie for a table with ``conv_id``, ``turn``, ``role`` and ``text``, and return its root node."""
    with new_run(spark, output) as run:
        nodes, _ = run.write_tables(
            prefix_trie.prefix_trie(read_parquet(spark, source))._asdict()
        )
    return nodes.filter("depth = 0")


def train_filters(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Train and save the language, toxicity and quality models.

    Labels come from the documents' ``lang`` column and a ``labels`` table with ``doc_id``, ``toxic`` and ``quality``.
    """
    docs = _load_documents(spark, source)
    doc_labels = read_parquet(spark, labels)
    language_model = language.fit_language_model(docs)
    toxicity_model = toxicity.fit_toxicity_model(docs, doc_labels)
    with new_run(spark, output) as run:
        run.write_json("language", asdict(language_model))
        run.write_json("toxicity", asdict(toxicity_model))
        run.write_json("quality", asdict(quality.fit_quality_model(docs, doc_labels)))
    return create_local_df(
        spark,
        [(language_model.languages, len(toxicity_model.terms))],
        "languages array<string>, n_terms int",
    )


def annotate(spark: SparkSession, source: str, store: str, output: str) -> DataFrame:
    """Apply the saved models in a single scan and write each document's language, toxicity and quality."""
    training_run = get_latest_run(spark, store)
    model_params = {
        name: files.read_json(spark, training_run.path(f"{name}.json"))
        for name in ("language", "toxicity", "quality")
    }
    languages, *language_params = model_params["language"].values()
    language_model = language.LanguageModel(languages, *map(np.array, language_params))
    terms, curve = model_params["toxicity"].values()
    toxicity_model = toxicity.ToxicityModel(
        tuple(Term(*term) for term in terms), tuple(curve)
    )
    text = col("text")
    annotations = _load_documents(spark, source).select(
        "doc_id",
        language_model.identify(text).alias("language"),
        toxicity_model.probability(toxicity_model.scan(text)).alias("toxicity"),
        quality.QualityModel(np.array(model_params["quality"]["weights"]))
        .probability(text)
        .alias("quality"),
    )
    return _write(output, "annotations", annotations)


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer_file: str | None = None,
    capacity: int = tokens.SEQUENCE_TOKENS,
    end_id: int = tokens.END_ID,
) -> DataFrame:
    """Tokenize the documents and write them packed into training sequences."""
    packed = packing.pack_documents(
        _load_documents(spark, source), tokenizer_file, capacity, end_id
    )
    return _write(output, "sequences", packing.assemble_sequences(packed))


def _load_documents(spark: SparkSession, source: str) -> DataFrame:
    return spread(read_parquet(spark, source))


def _write(output: str, table_name: str, df: DataFrame) -> DataFrame:
    """Write a table to a new run and return its path and row count."""
    with new_run(df.sparkSession, output) as run:
        return run.write_table(table_name, df).agg(
            lit(run.path(table_name)).alias("table"), count("*").alias("n_rows")
        )


JOBS = {
    "fingerprint": fingerprint,
    "dedup-substrings": dedup_substrings,
    "dedup-lines": dedup_lines,
    "dedup-near": dedup_near,
    "decontaminate": decontaminate,
    "scan-licenses": scan_licenses,
    "scan-secrets": scan_secrets,
    "audit-sources": audit_sources,
    "share-prefixes": share_prefixes,
    "train-filters": train_filters,
    "annotate": annotate,
    "pack": pack,
}
