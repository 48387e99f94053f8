"""Measure the vocabulary divergence between sources of the same language.

The divergence of two sources is a chi-square sum over all terms, and most terms occur in few sources. Each pair
therefore starts from a baseline that assumes disjoint vocabularies, which needs only the term count histograms.
Corrections for shared terms come from a frequent-pattern tree (FP-tree, Han et al. 2000). Each term's row of non-zero
counts, sorted by source, is a path in the tree. Rows with a common prefix share nodes, so a correction is computed
once per (node, ancestor) pair, regardless of how many terms pass through them.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline_outer,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
)

from riskloom.llm import kernels
from riskloom.llm.columns import text_or_empty
from riskloom.runtime import (
    broadcast_if_small,
    prepare_lookup,
    materialize,
    ship_package_for,
    new_scratch_dir,
    get_shuffle_partitions,
)
from riskloom.sources.runs import Run

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Frequencies are fixed-point integers (parts per billion), so sums are exact regardless of aggregation order.
FREQUENCY_SCALE = 10**9
GROUP_COLUMNS = ["lang", "source"]
# Lowercases ASCII letters, maps all other ASCII bytes to spaces and leaves non-ASCII bytes unchanged.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
).lower()
SLICE_BYTES = 4 * 1024**2
MAX_PENDING_COUNTS = 1_000_000
ITEMS_PER_TREE = 250_000
PARTIAL_COUNTS_SCHEMA = "lang string, term string, source array<string>, n array<bigint>, n_documents array<bigint>"
PAIR_SUMS_SCHEMA = "lang string, source string, item string, value bigint"


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return the divergence from every other source and the most overrepresented terms, per ``lang`` and ``source``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary consists
    of the terms found in at least ``min_documents`` of its documents. A term's smoothed frequency ``p`` in a source is
    ``(count + 1) / (total count + vocabulary size)`` in parts per billion, rounded down, plus 1. Its chi-square
    contribution against a reference frequency ``q`` is ``(p - q) ** 2 // q``.

    - ``part = 'pair'``: ``item`` is another source of the same language, and ``value`` is the sum of the chi-square
      contributions against that source's frequencies.
    - ``part = 'term'``: ``item`` is one of the source's ``top_terms`` most overrepresented terms relative to the whole
      language, and ``value`` is its chi-square contribution.

    ``rank`` starts at 1 within each source and part, by descending value; ties are broken by the item's UTF-8 bytes.
    A null text, language or source is treated as an empty string, and texts are never truncated. Duplicate rows count
    as separate documents. A source with no terms still gets pair rows, whose values are 0 if the language's vocabulary
    is empty. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    docs = docs.select(
        *[
            make_valid_utf8(text_or_empty(name)).alias(name)
            for name in (*GROUP_COLUMNS, "text")
        ]
    )
    counts = Run(spark, new_scratch_dir(spark, "divergence")).write_table(
        "counts", _count_frequent_terms(docs, min_documents)
    )
    histogram = materialize(
        counts.groupBy(*GROUP_COLUMNS, "n").agg(
            count("*").alias("n_terms"), count_if("is_first").alias("n_first")
        )
    )
    group_totals = materialize(_compute_group_totals(docs, histogram))
    totals_lookup = broadcast_if_small(group_totals)
    frequencies = counts.join(totals_lookup, GROUP_COLUMNS).withColumn(
        "share", _smoothed_frequency("n", "whole")
    )

    levels = histogram.join(totals_lookup, GROUP_COLUMNS).select(
        *GROUP_COLUMNS,
        "unseen",
        "n_terms",
        _smoothed_frequency("n", "whole").alias("share"),
    )
    levels = levels.union(
        group_totals.select(*GROUP_COLUMNS, "unseen", "n_unseen", "unseen")
    )
    partial_sums = _compute_disjoint_baseline(levels, totals_lookup).union(
        _compute_overlap_corrections(frequencies)
    )
    pair_scores = partial_sums.groupBy(*GROUP_COLUMNS, "item").agg(
        F.expr("bigint(sum(CAST(value AS decimal(38))))").alias("value")
    )
    overrepresented = frequencies.withColumn(
        "usual", _smoothed_frequency("n_in_language", "language_whole")
    ).filter("share > usual")
    term_scores = overrepresented.selectExpr(
        *GROUP_COLUMNS,
        "term AS item",
        f"{_chi_square_term_sql('share', 'usual')} AS value",
    )
    return _rank_items(pair_scores, "pair").union(
        _rank_items(term_scores, "term").filter(col("rank") <= top_terms)
    )


def _smoothed_frequency(count_expr: str, total_expr: str) -> Column:
    return F.expr(
        f"1 + (CAST({count_expr} + 1 AS decimal(20)) * {FREQUENCY_SCALE}) DIV greatest({total_expr}, 1)"
    )


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_items(values: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return values.select(
        *GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the count ``n`` of each vocabulary term per source. Shuffles once, by term, to avoid skew on source."""
    term_window = Window.partitionBy("lang", "term")
    return (
        docs.mapInArrow(ship_package_for(_count_terms), PARTIAL_COUNTS_SCHEMA)
        .repartition("lang", "term")
        .select("lang", "term", inline_outer(arrays_zip("source", "n", "n_documents")))
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
        .withColumns(
            {
                "n_documents": F.sum("n_documents").over(term_window),
                "n_in_language": F.sum("n").over(term_window),
                "is_first": col("source") == F.min("source").over(term_window),
            }
        )
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _compute_group_totals(docs: DataFrame, histogram: DataFrame) -> DataFrame:
    """Compute, per source, the source and language denominators and the number and frequency of unseen terms."""
    sum_exprs = {"n_uses": "n * n_terms", "n_seen": "n_terms", "n_first": "n_first"}
    with_empty_sources = histogram.unionByName(
        docs.select(*GROUP_COLUMNS), allowMissingColumns=True
    )
    source_totals = with_empty_sources.groupBy(*GROUP_COLUMNS).agg(
        *[
            F.expr(f"coalesce(sum({expr}), 0)").alias(name)
            for name, expr in sum_exprs.items()
        ]
    )
    source_totals = materialize(source_totals)
    language_totals = source_totals.groupBy("lang").agg(
        F.sum("n_first").alias("n_kept"), F.sum("n_uses").alias("language_uses")
    )
    denominators = (
        "n_uses + n_kept AS whole",
        "language_uses + n_kept AS language_whole",
    )
    totals = source_totals.join(prepare_lookup(language_totals), "lang").selectExpr(
        *GROUP_COLUMNS, *denominators, "n_kept - n_seen AS n_unseen"
    )
    return totals.withColumn("unseen", _smoothed_frequency("0", "whole"))


def _compute_disjoint_baseline(levels: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each frequency level's contribution to the pair sums, assuming the other source lacks its terms."""
    other_sources = totals.selectExpr("lang", "source AS other", "unseen AS absent")
    forward_expr = f"n_terms * {_chi_square_term_sql('share', 'absent')}"
    reverse_expr = f"n_terms * ({_chi_square_term_sql('absent', 'share')} - {_chi_square_term_sql('absent', 'unseen')})"
    stack_expr = f"stack(2, source, other, {forward_expr}, other, source, {reverse_expr}) AS (source, item, value)"
    by_source = levels.repartition(
        get_shuffle_partitions(levels.sparkSession), *GROUP_COLUMNS
    )
    return (
        by_source.join(other_sources, "lang")
        .filter("source != other")
        .selectExpr("lang", stack_expr)
    )


def _compute_overlap_corrections(frequencies: DataFrame) -> DataFrame:
    """Compute baseline corrections for terms shared by two sources. Rows hold smoothed frequencies, not raw counts."""
    sorted_items = sort_array(collect_list(struct("source", "share", "unseen"))).alias(
        "items"
    )
    rows = (
        frequencies.groupBy("lang", "term")
        .agg(sorted_items)
        .groupBy("lang", "items")
        .agg(count("*").alias("multiplicity"))
    )
    return rows.sortWithinPartitions("lang", "items").mapInArrow(
        ship_package_for(_compute_partition_corrections), PAIR_SUMS_SCHEMA
    )


class PatternTree(NamedTuple):
    """An FP-tree stored as parallel arrays with one entry per node.

    ``parent`` is the parent's index (-1 for top-level nodes), ``item`` is the input position of one occurrence of the
    node's item, and ``weight`` is the total multiplicity of the rows that pass through the node.
    """

    parent: np.ndarray
    item: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> "PatternTree":
        """Build a tree from flattened, non-empty rows of item ids, inserting all rows one level at a time."""
        positions, row_ends, n_item_ids = (
            kernels.counts_to_offsets(lengths)[:-1],
            np.cumsum(lengths),
            items.max() + 1,
        )
        node, levels, n_nodes = np.full(len(positions), -1), [], 0
        while len(positions):
            _, first_idx, child = np.unique(
                node * n_item_ids + items[positions],
                return_index=True,
                return_inverse=True,
            )
            weight = np.zeros(len(first_idx), np.int64)
            np.add.at(weight, child, multiplicities)
            levels.append((node[first_idx], positions[first_idx], weight))
            has_next = positions + 1 < row_ends
            positions, row_ends, node, multiplicities = (
                arr[has_next]
                for arr in (positions + 1, row_ends, n_nodes + child, multiplicities)
            )
            n_nodes += len(first_idx)
        return cls(*map(np.concatenate, zip(*levels)))

    def combinations(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (node item, ancestor item, node weight) arrays for all node-ancestor pairs, nearest ancestors first."""
        node = np.arange(len(self.parent))
        ancestor = self.parent
        while (has_ancestor := ancestor >= 0).any():
            node = node[has_ancestor]
            ancestor = ancestor[has_ancestor]
            yield self.item[node], self.item[ancestor], self.weight[node]
            ancestor = self.parent[ancestor]


def _compute_partition_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute corrections by splitting sorted rows into single-language trees of bounded size.

    Corrections are additive, so the split points do not affect the result.
    """
    for batch in batches:
        language_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        tree_ids = (
            kernels.counts_to_offsets(batch["items"].value_lengths().to_numpy())[:-1]
            // ITEMS_PER_TREE
        )
        starts = np.flatnonzero(
            kernels.mark_run_starts(language_ids, tree_ids)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield from _compute_tree_corrections(batch[start:stop])


def _compute_tree_corrections(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    items = rows["items"].flatten()
    encoded_sources = items.field("source").dictionary_encode()
    source_ids = encoded_sources.indices.to_numpy().astype(np.int64)
    n_sources = len(encoded_sources.dictionary)
    freqs = items.field("share").to_numpy()
    unseen_freqs = items.field("unseen").to_numpy()
    item_ids = np.unique(freqs * n_sources + source_ids, return_inverse=True)[1]
    tree = PatternTree.of(
        item_ids,
        rows["items"].value_lengths().to_numpy(),
        rows["multiplicity"].to_numpy(),
    )

    for node_items, ancestor_items, weight in tree.combinations():
        left = np.append(node_items, ancestor_items)
        right = np.append(ancestor_items, node_items)
        p = freqs[left]
        p_unseen = unseen_freqs[left]
        q = freqs[right]
        q_unseen = unseen_freqs[right]
        delta = (
            _chi_square_term(p, q)
            - _chi_square_term(p, q_unseen)
            - _chi_square_term(p_unseen, q)
            + _chi_square_term(p_unseen, q_unseen)
        )
        corrections = pa.table(
            {
                "pair": source_ids[left] * n_sources + source_ids[right],
                "value": np.tile(weight, 2) * delta,
            }
        )
        sums = _aggregate_by_key(corrections, ["pair"], "sum")
        left_source_ids, right_source_ids = np.divmod(
            sums["pair"].to_numpy(), n_sources
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(rows["lang"][0], len(sums)),
                "source": encoded_sources.dictionary.take(left_source_ids),
                "item": encoded_sources.dictionary.take(right_source_ids),
                "value": sums["value"].to_numpy(),
            }
        )


def _aggregate_by_key(table: pa.Table, keys: list[str], agg_func: str) -> pa.Table:
    """Group by ``keys`` and apply ``agg_func`` to every other column, preserving column names."""
    value_columns = [name for name in table.column_names if name not in keys]
    grouped = table.group_by(keys, use_threads=False).aggregate(
        [(name, agg_func) for name in value_columns]
    )
    return grouped.rename_columns([*keys, *value_columns])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's term counts in a bounded buffer. Each flush emits one row per language and term."""

    def aggregate_by_term(tables: Iterable[pa.Table]) -> list[pa.RecordBatch]:
        summed = _aggregate_by_key(
            pa.concat_tables(tables), ["lang", "term", "source"], "sum"
        )
        return _aggregate_by_key(summed, ["lang", "term"], "list").to_batches(
            max_chunksize=50_000
        )

    pending = []
    for batch in batches:
        for row_slice in kernels.slice_by_bytes(batch["text"], SLICE_BYTES):
            pending.append(_count_terms_in_slice(batch[row_slice]))
            if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
                yield from aggregate_by_term(pending)
                pending = []
    if pending:
        yield from aggregate_by_term(pending)


def _count_terms_in_slice(docs: pa.RecordBatch) -> pa.Table:
    normalized = [
        text.translate(TERM_TRANSLATION_TABLE)
        for text in docs["text"].cast(pa.binary()).to_numpy(False)
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    terms = words.flatten().dictionary_encode()
    n_terms = len(terms.dictionary)
    doc_term_keys = (
        pc.list_parent_indices(words).to_numpy().astype(np.int64) * n_terms
        + terms.indices.to_numpy()
    )
    unique_keys, term_counts = np.unique(doc_term_keys, return_counts=True)
    doc_idx, term_ids = np.divmod(unique_keys, n_terms)

    language_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_COLUMNS
    )
    _, first_doc_idx, group_ids = np.unique(
        language_ids * len(docs) + source_ids, return_index=True, return_inverse=True
    )
    by_document = pa.table(
        {
            "cell": group_ids[doc_idx] * n_terms + term_ids,
            "n": term_counts,
            "n_documents": np.ones_like(term_counts),
        }
    )
    sums = _aggregate_by_key(by_document, ["cell"], "sum")
    group_ids, term_ids = np.divmod(sums["cell"].to_numpy(), n_terms)
    key_columns = {
        name: docs[name].take(first_doc_idx[group_ids]) for name in GROUP_COLUMNS
    } | {"term": terms.dictionary.take(term_ids)}
    counts = pa.table(
        key_columns | {"n": sums["n"], "n_documents": sums["n_documents"]}
    )
    return counts.filter(pc.not_equal(counts["term"], ""))
