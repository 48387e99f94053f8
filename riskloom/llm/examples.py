"""Deterministic, size-bounded sampling of labelled documents for classifier training."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from riskloom.llm.columns import select_id_and_text
from riskloom.runtime import prepare_lookup, materialize, create_local_df

SAMPLING_BUCKETS = 2**40


def sample_classes(df: DataFrame, class_counts: Mapping, per_class: int) -> DataFrame:
    """Take a stratified sample of about ``per_class`` rows for each ``label`` in ``class_counts``.

    Rows are selected by a hash of ``doc_id``, and smaller classes are kept in full. ``weight`` is the inverse sampling
    rate: the number of input rows that each sampled row represents.
    """
    schema = f"label {df.schema['label'].dataType.simpleString()}, weight double"
    weights = create_local_df(
        df.sparkSession,
        [(label, max(1.0, n / per_class)) for label, n in class_counts.items()],
        schema,
    )
    return df.join(broadcast(weights), "label").filter(
        pmod(xxhash64("doc_id"), SAMPLING_BUCKETS) < SAMPLING_BUCKETS / col("weight")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, per_class: int
) -> DataFrame:
    """Return a materialized sample with columns ``doc_id``, ``text``, ``label`` and ``weight``.

    The sample is stratified by ``label_column`` of ``labels``. Labels other than 0 or 1 and rows with a null id are
    ignored. Rows are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = materialize(
        labels.select(
            col("doc_id").cast("bigint"),
            col(label_column).try_cast("int").alias("label"),
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = sample_classes(
        valid_labels, dict(valid_labels.groupBy("label").count().collect()), per_class
    )
    return materialize(
        select_id_and_text(docs)
        .join(prepare_lookup(sampled_labels), "doc_id")
        .distinct()
    )
