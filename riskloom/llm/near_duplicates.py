"""Near-duplicate detection with 64-bit SimHash, using an inverted index of fingerprint bytes by position.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` of their eight bytes, so they share at least
``8 - d`` postings (position, byte). A single posting list holds 1/256 of the corpus, far too much to compare pairwise.
The lists are therefore first intersected a few positions at a time, using position sets chosen so that any ``d``
differing bytes leave at least one set unaffected. Within each intersection, pairs with enough shared postings become
candidates, and their Hamming distance is then verified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
    when,
)

from riskloom.llm import kernels
from riskloom.llm.buckets import SEGMENT_ROWS, Pairs, compare_in_buckets
from riskloom.llm.columns import select_id_and_text
from riskloom.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from riskloom.runtime import broadcast_if_small, prepare_lookup, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
POSITIONS = 8
N_INTERSECTED_LISTS = 4


def shingle_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including repeats. ASCII letters are
    lowercased. A text with too few words forms one shingle; null text or text with no words has fingerprint 0.
    """
    return kernels.map_texts(
        partial(_simhash, width=shingle_words), text, "bigint", kernels.SLICE_BYTES // 8
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Matches are transitive. Null and empty texts share fingerprint 0 and are matched like any other; long texts are
    never truncated. Duplicate rows each produce an output row. A row with a null id matches nothing and has a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", shingle_simhash(col("text"), shingle_words).alias("fingerprint")
    )
    groups = group_fingerprints(fingerprints, max_distance)
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 2 * POSITIONS, "0")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id and text, the one whose JSON sorts first is kept. Rows with a null id are all kept.
    """
    dedup_decisions = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            bool_or(col("component_id") == col("doc_id")).alias("stays"),
            count("*").alias("n_rows"),
        )
        .filter("NOT stays OR n_rows > 1")
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id")).alias("listed")
        return docs.alias("docs").join(
            ids, col("docs.doc_id") == col("listed.doc_id"), how
        )

    unique_docs = filter_docs_by_id(dedup_decisions, "left_anti")
    repeated_ids = dedup_decisions.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    duplicate_groups = (
        filter_docs_by_id(repeated_ids, "left_semi")
        .select(struct("*").alias("copy"))
        .groupBy("copy.doc_id", "copy.text")
    )
    return unique_docs.union(
        duplicate_groups.agg(min_by("copy", to_json("copy")).alias("copy")).select(
            "copy.*"
        )
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and a 64-bit ``fingerprint``.

    Fingerprints are deduplicated before the search, and each task emits a spanning forest instead of every matching
    pair, so the edge count of a dense near-duplicate group is linear in its size.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("size"))
    )
    bucket_keys = [
        col("fingerprint").bitwiseAND(lit(_byte_mask(positions)))
        for positions in find_covering_positions(max_distance)
    ]
    compare = partial(_build_spanning_forest, max_distance=max_distance)
    roots = find_connected_components(
        compare_in_buckets(
            distinct_fingerprints.drop("size"),
            bucket_keys,
            compare,
            EDGE_SCHEMA,
            segment_rows,
        )
    )
    root_lookup = (
        distinct_fingerprints.join(
            broadcast_if_small(roots), col("class_id") == col("child"), "left"
        )
        .filter("size > 1 OR parent IS NOT NULL")
        .select("fingerprint", coalesce("parent", "class_id").alias("root"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id")).alias(
        "component_id"
    )
    return fingerprints.join(prepare_lookup(root_lookup), "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def find_covering_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily select byte position sets so that any ``max_distance`` differing bytes leave some set unaffected."""
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"the distance must be from 0 to {POSITIONS - 1}, or no shared byte is guaranteed"
        )
    candidates = list(
        combinations(
            range(POSITIONS), min(N_INTERSECTED_LISTS, POSITIONS - max_distance)
        )
    )
    uncovered, selected = [
        set(differing) for differing in combinations(range(POSITIONS), max_distance)
    ], []
    while uncovered:
        selected.append(
            max(
                candidates,
                key=lambda positions: sum(
                    diff_set.isdisjoint(positions) for diff_set in uncovered
                ),
            )
        )
        uncovered = [
            diff_set for diff_set in uncovered if not diff_set.isdisjoint(selected[-1])
        ]
    return selected


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in range(POSITIONS)),
        signed=True,
    )


def _build_spanning_forest(
    rows: pa.RecordBatch, pairs: Pairs, max_distance: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    forest = UnionFind(rows["class_id"].to_numpy())
    for left, right in pairs:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        shared_postings = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_postings >= POSITIONS - max_distance)
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        forest.join(left[matches], right[matches])
    yield forest.links()


def _simhash(texts: pa.Array, width: int) -> pa.Array:
    words = kernels.WordBatch(pc.ascii_lower(texts))
    joined_words = b" ".join(
        filter(
            None,
            words.spaced(np.ones(words.n_words, bool))
            .view(pa.binary())
            .to_numpy(False),
        )
    )
    word_offsets = kernels.counts_to_offsets(words.byte_lengths + 1)
    first_word_idx = np.flatnonzero((words.remaining >= width) | (words.position == 0))
    starts = word_offsets[first_word_idx]
    stops = (
        word_offsets[
            first_word_idx + np.minimum(words.remaining[first_word_idx], width)
        ]
        - 1
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = [
        hash_fn(joined_words[start:stop], HASH_SEED)
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.array(
        kernels.compute_simhash(
            np.array(hashes, np.uint64), words.text_no[first_word_idx], words.n_texts
        ).view(np.int64)
    )
