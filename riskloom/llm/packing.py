"""Hierarchical best-fit packing of token pieces into training sequences (Ding et al. 2024).

Pieces are split into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full bins are
final. Underfilled bins become single items in the next round, where they are repacked in fewer groups, until one
group remains or no more bins can be combined.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from riskloom.llm.columns import make_unique_column_name
from riskloom.llm.tokens import END_ID, SEQUENCE_TOKENS, tokenize_documents
from riskloom.runtime import prepare_lookup, materialize, ship_package_for

GROUP_ITEMS = 50_000
MIN_FILL_RATIO = 0.99
PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, fill bigint, tie_break bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and assign the pieces to sequences with :func:`pack`.

    See :func:`~riskloom.llm.tokens.tokenize_documents` for edge cases.
    """
    return pack(tokenize_documents(docs, tokenizer_file, capacity, end_id), capacity)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = GROUP_ITEMS,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that sequences are contiguous and within ``capacity``.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. The new columns replace any of the
    same names; all others are preserved, but only the lengths go through the packing rounds. Every row is placed
    exactly once, including duplicates and rows with a null id. Ties are broken by a hash of the id, so which pieces
    share a sequence does not depend on the partitioning, though ``sequence_id`` does. Empty input produces empty output.
    """
    item_col_name = make_unique_column_name(pieces, "item")
    placement_col_name = make_unique_column_name(pieces, "place")
    # Materialize the generated ids before use so they stay stable if an executor is lost.
    pieces_with_ids = materialize(
        pieces.withColumn(item_col_name, monotonically_increasing_id())
    )
    items = pieces_with_ids.filter(col("length") < capacity).select(
        col(item_col_name).alias("item"),
        col("length").cast("bigint").alias("size"),
        xxhash64(coalesce("doc_id", item_col_name), "piece").alias("tie_break"),
    )
    rounds = _run_packing_rounds(
        materialize(items), capacity, group_items, math.ceil(min_fill_ratio * capacity)
    )

    placements = rounds.pop().select("item", "bin", "offset")
    for previous_round in reversed(rounds):
        placements = previous_round.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
        )
    # A bin's id is the id of its first item, so only items at a nonzero offset need a lookup.
    placement_lookup = prepare_lookup(
        placements.filter("offset > 0").select(struct("*").alias(placement_col_name))
    )
    placement = col(placement_col_name)
    output_columns = {
        "sequence_id": coalesce(placement["bin"], item_col_name),
        "offset": coalesce(placement["offset"], lit(0)),
    }
    return (
        pieces_with_ids.join(
            placement_lookup, col(item_col_name) == placement["item"], "left"
        )
        .withColumns(output_columns)
        .drop(item_col_name, placement_col_name)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``n_tokens``, ``doc_ids`` and ``lengths``."""
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, into the fullest bin that fits it.

    Return each item's offset and bin id, where a bin's id is the index of its first item.
    """
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    offsets = []
    bin_ids = []
    for item_idx, size in enumerate(sizes):
        if (best_fit_idx := bisect_left(free_spaces, size)) == len(free_spaces):
            free_space, bin_id = capacity, item_idx
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        offsets.append(capacity - free_space)
        bin_ids.append(bin_id)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return offsets, bin_ids


def _run_packing_rounds(
    items: DataFrame, capacity: int, group_items: int, min_fill: int
) -> list[DataFrame]:
    """Return the placements from each packing round. Each round repacks the previous round's underfilled bins."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("size", "descending"), ("tie_break", "ascending"), ("item", "ascending")]
        )
        sizes = group["size"].to_numpy()
        offsets, bin_ids = pack_best_fit(sizes.tolist(), capacity)
        fill = np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]
        placements = {
            "item": group["item"],
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
            "fill": fill,
        }
        return pa.table({**placements, "tie_break": group["tie_break"]})

    rounds, n_items = [], items.count()
    while True:
        n_groups = max(1, math.ceil(n_items / group_items))
        grouped = items.withColumn(
            "group", pmod(xxhash64("tie_break", lit(len(rounds))), lit(n_groups))
        )
        rounds.append(
            materialize(
                grouped.groupBy("group").applyInArrow(
                    ship_package_for(pack_group), PLACEMENT_SCHEMA
                )
            )
        )
        if n_groups == 1:
            return rounds
        bins = (
            rounds[-1]
            .filter("offset = 0")
            .select("item", col("fill").alias("size"), "tie_break")
        )
        n_bins, min_size = bins.agg(count("*"), F.min("size")).first()
        if n_bins == n_items or 2 * min_size > capacity:
            return rounds
        # A bin with no space for even the smallest bin cannot be filled further, so it is final too.
        items = bins.filter(col("size") < min(min_fill, capacity - min_size + 1))
        n_items = items.count()
