"""SimHash fingerprints (Charikar 2002) and near-duplicate search with permuted block tables (Manku et al. 2007)."""

import math
from collections.abc import Callable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    conv,
    count,
    lit,
    lower,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riskloom.llm import kernels
from riskloom.llm.buckets import SEGMENT_ROWS, Pairs, compare_in_buckets
from riskloom.llm.columns import make_unique_column_name
from riskloom.runtime import prepare_lookup, materialize

FINGERPRINT_BITS = 128
HEX_DIGITS = FINGERPRINT_BITS // 4
HAMMING_RADIUS = 6
MAX_WEIGHTED_WORD_LENGTH = 16

Matches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def fingerprint(text: Column) -> Column:
    """Return the 128-bit SimHash of the full text as 32 lowercase hex digits.

    Terms are lowercased word unigrams and bigrams, weighted by ``length * (1 + log(count))``. Length is a proxy for
    rarity that keeps the result independent of the corpus. Tied bits resolve to 0, so a null or empty text has an
    all-zero fingerprint.
    """
    return lower(F.hex(kernels.map_texts(_simhash, text, "binary")))


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""

    def parse_hex_chunk(hex_digits: Column, start: int) -> Column:
        return conv(substring(hex_digits, start, 8), 16, 10).cast("bigint")

    return sum(
        bit_count(
            parse_hex_chunk(left, start).bitwiseXOR(parse_hex_chunk(right, start))
        )
        for start in range(1, HEX_DIGITS, 8)
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, just over 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Find all pairs of distinct fingerprints within Hamming distance ``radius``.

    The input needs ``doc_id`` and ``fingerprint`` columns; rows with a null in either are ignored. Each fingerprint is
    represented by its smallest id. Each pair is returned once, as ``doc_id``, a larger ``other_id`` and ``distance``.
    """

    def emit_pairs(batch: pa.RecordBatch, matches: Matches) -> Iterator[pa.RecordBatch]:
        ids = batch["class_id"].to_numpy()
        for left, right, distances in matches:
            min_ids = np.minimum(ids[left], ids[right])
            max_ids = np.maximum(ids[left], ids[right])
            yield pa.record_batch(
                {"doc_id": min_ids, "other_id": max_ids, "distance": distances}
            )

    return _search(
        _group_by_fingerprint(fingerprints),
        radius,
        segment_rows,
        emit_pairs,
        "doc_id bigint, other_id bigint, distance int",
    )


def with_neighbours(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add statistics on each row's neighbours within Hamming distance ``radius`` of its ``fingerprint``.

    ``n_near`` is the number of other rows within the radius, including duplicates. ``first_near_id`` is the smallest
    ``doc_id`` among them and the row itself. Existing columns with these names are overwritten; all others are kept.
    A row with a null id or fingerprint is excluded from matching and gets 0 and its own id. Empty input returns an
    empty DataFrame.
    """

    def emit_neighbour_stats(
        batch: pa.RecordBatch, matches: Matches
    ) -> Iterator[pa.RecordBatch]:
        ids = batch["class_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        min_ids = ids.copy()
        neighbour_counts = np.zeros_like(sizes)
        for left, right, _ in matches:
            for row_idx, neighbour_idx in ((left, right), (right, left)):
                np.add.at(neighbour_counts, row_idx, sizes[neighbour_idx])
                np.minimum.at(min_ids, row_idx, ids[neighbour_idx])
        yield pa.record_batch(
            {
                "fingerprint": batch["fingerprint"],
                "class_id": min_ids,
                "size": neighbour_counts,
            }
        ).filter(neighbour_counts > 0)

    fingerprints, temp_column = materialize(fingerprints), make_unique_column_name(
        fingerprints, "near"
    )
    groups = _group_by_fingerprint(fingerprints)
    totals = (
        groups.union(
            _search(
                groups,
                radius,
                segment_rows,
                emit_neighbour_stats,
                "fingerprint binary, class_id long, size long",
            )
        )
        .groupBy("fingerprint")
        .agg((F.sum("size") - 1).alias("n_near"), F.min("class_id").alias("first_id"))
        .filter("n_near > 0")
        .select(struct("*").alias(temp_column))
    )
    stats = col(temp_column)
    join_condition = (unhex("fingerprint") == stats["fingerprint"]) & col(
        "doc_id"
    ).isNotNull()
    new_columns = {
        "n_near": coalesce(stats["n_near"], lit(0)),
        "first_near_id": coalesce(stats["first_id"], "doc_id"),
    }
    return (
        fingerprints.join(prepare_lookup(totals), join_condition, "left")
        .withColumns(new_columns)
        .drop(temp_column)
    )


def plan_block_tables(radius: int, n_fingerprints: int) -> list[tuple[range, ...]]:
    """Return the blocks of hex digits that form the key (the permuted prefix) of each table.

    With ``radius + k`` blocks, two fingerprints within the radius match on at least ``k`` blocks, so one table per
    combination of ``k`` blocks finds every pair. ``k`` grows until the key space is about as large as the number of
    fingerprints.
    """
    if not 0 <= radius < HEX_DIGITS:
        raise ValueError(f"the radius must be from 0 to {HEX_DIGITS - 1}")
    n_key_blocks = 1
    while (
        FINGERPRINT_BITS * n_key_blocks / (radius + n_key_blocks)
        < math.log2(n_fingerprints + 1) - 2
        and radius + n_key_blocks < HEX_DIGITS
    ):
        n_key_blocks += 1
    boundaries = [
        HEX_DIGITS * block // (radius + n_key_blocks)
        for block in range(radius + n_key_blocks + 1)
    ]
    return list(
        combinations(
            [range(start, stop) for start, stop in pairwise(boundaries)], n_key_blocks
        )
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct fingerprint so that duplicates are searched only once."""
    non_null = fingerprints.select(
        col("doc_id").cast("bigint"), unhex("fingerprint").alias("fingerprint")
    ).dropna()
    return materialize(
        non_null.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("size")
        )
    )


def _search(
    groups: DataFrame,
    radius: int,
    segment_rows: int,
    emit_results: Callable[[pa.RecordBatch, Matches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    tables = plan_block_tables(radius, groups.count())
    hex_digits = F.hex("fingerprint")
    bucket_keys = [
        xxhash64(
            *[substring(hex_digits, block.start + 1, len(block)) for block in table]
        )
        for table in tables
    ]
    mask_digits = [
        "f" if any(position in block for block in table) else "0"
        for table in tables
        for position in range(HEX_DIGITS)
    ]
    masks = _to_uint64_lanes(bytes.fromhex("".join(mask_digits)))

    def find_matches(batch: pa.RecordBatch, pairs: Pairs) -> Matches:
        bits = _to_uint64_lanes(b"".join(batch["fingerprint"].to_numpy(False)))
        table_idx = batch["key_no"].to_numpy()
        for left, right in pairs:
            distances = np.bitwise_count(bits[:, left] ^ bits[:, right]).sum(
                axis=0, dtype=np.int32
            )
            left, right, distances = (
                values[distances <= radius] for values in (left, right, distances)
            )
            # A pair may collide in several tables; emit it only from the first to avoid duplicates.
            diff_bits = bits[:, left] ^ bits[:, right]
            pair_table_idx = table_idx[left]
            is_first = np.ones(len(left), bool)
            for earlier_idx in range(len(tables) - 1):
                is_first &= (pair_table_idx <= earlier_idx) | (
                    diff_bits & masks[:, [earlier_idx]]
                ).any(axis=0)
            yield left[is_first], right[is_first], distances[is_first]

    def compare(batch: pa.RecordBatch, pairs: Pairs) -> Iterator[pa.RecordBatch]:
        return emit_results(batch, find_matches(batch, pairs))

    return compare_in_buckets(groups, bucket_keys, compare, schema, segment_rows)


def _to_uint64_lanes(fingerprints: bytes) -> np.ndarray:
    """Convert packed fingerprints to a uint64 matrix with one column per fingerprint."""
    return np.ascontiguousarray(
        np.frombuffer(fingerprints, np.uint64).reshape(-1, FINGERPRINT_BITS // 64).T
    )


def _simhash(texts: pa.Array) -> pa.Array:
    words = kernels.WordBatch(pc.utf8_lower(texts))
    lengths = np.minimum(words.byte_lengths, MAX_WEIGHTED_WORD_LENGTH)
    has_next = words.remaining > 1
    term_hashes = np.concatenate(
        [words.hashes, kernels.hash_pairs(words.hashes, 1)[has_next]]
    )
    lengths = np.concatenate([lengths, (lengths + np.roll(lengths, -1))[has_next]])
    text_idx = np.concatenate([words.text_no, words.text_no[has_next]])

    order = np.argsort(term_hashes + kernels.splitmix64(text_idx.astype(np.uint64)))
    run_starts = np.flatnonzero(
        kernels.mark_run_starts(term_hashes[order], text_idx[order])
    )
    counts = np.diff(run_starts, append=len(order))
    unique_idx = order[run_starts]
    # Integer weights sum exactly in any order, so batching cannot change a text's fingerprint.
    weights = np.rint(16 * lengths[unique_idx] * (1 + np.log(counts)))
    hashes = term_hashes[unique_idx]
    text_idx = text_idx[unique_idx]
    lanes = []
    for _ in range(FINGERPRINT_BITS // 64):
        hashes = kernels.splitmix64(hashes)
        lanes.append(kernels.compute_simhash(hashes, text_idx, words.n_texts, weights))
    return pa.array([row.tobytes() for row in np.stack(lanes, axis=1)], pa.binary())
