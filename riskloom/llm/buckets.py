"""Pairwise comparison of fingerprints that share an index key, avoiding self-joins and task skew from hot keys.

Rows are shuffled once per key and compared within the task, which emits only the output of the caller's callback.
A skewed bucket is split into segments, and each pair of segments is assigned its own tile. This preserves every
comparison while limiting a task to two segments of a bucket at a time.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from riskloom.llm.kernels import counts_to_offsets, mark_run_starts
from riskloom.runtime import prepare_lookup, ship_package_for

SEGMENT_ROWS = 4096
# Bucket sizes are estimated by sampling about this many rows per full segment.
SAMPLES_PER_SEGMENT = 64
PAIRS_PER_BATCH = 500_000
# A row's side in its tile: ALONE if its segment is compared with itself, otherwise LEFT or RIGHT.
ALONE, LEFT, RIGHT = 0, 1, 2
TILE_KEY_COLUMNS = ("key_no", "key", "tile")

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def compare_in_buckets(
    fingerprints: DataFrame,
    keys: Sequence[Column],
    compare: Callable[[pa.RecordBatch, Pairs], Iterator[pa.RecordBatch]],
    schema: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Bucket the materialized ``fingerprints`` (one row per distinct ``fingerprint``) by each key and run ``compare``.

    ``compare`` receives a batch of rows, each with the ``key_no`` of its bucket, and bounded chunks of the row index
    pairs that share that key. Two rows are compared exactly once per shared key. The sampling used to detect skewed
    buckets affects only load balancing.
    """
    bucketed = fingerprints.select("*", posexplode(array(*keys)).alias("key_no", "key"))
    sample_interval = max(1, segment_rows // SAMPLES_PER_SEGMENT)
    skewed_buckets = (
        bucketed.filter(pmod(F.hash("fingerprint"), sample_interval) == 0)
        .groupBy("key_no", "key")
        .agg(ceil(count("*") * sample_interval / segment_rows).alias("segments"))
        .filter("segments > 1")
    )
    n_segments = coalesce("segments", lit(1))
    other_segment = col("other")
    segment = pmod(xxhash64("fingerprint"), n_segments)
    tiled = (
        bucketed.join(prepare_lookup(skewed_buckets), ["key_no", "key"], "left")
        .withColumn("other", explode(sequence(lit(0), n_segments - 1)))
        .withColumn(
            "tile",
            least(segment, other_segment) * n_segments
            + greatest(segment, other_segment),
        )
        .withColumn(
            "side",
            when(segment == other_segment, ALONE)
            .when(segment < other_segment, LEFT)
            .otherwise(RIGHT),
        )
        .drop("segments", "other")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from compare(batch, _pairs(batch))

    return (
        tiled.repartition(*TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS, "side")
        .mapInArrow(ship_package_for(compare_partition), schema)
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        mark_run_starts(*(batch[name].to_numpy() for name in TILE_KEY_COLUMNS))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile crosses a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        if last_tile_start := _find_tile_starts(combined)[-1]:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _pairs(batch: pa.RecordBatch) -> Pairs:
    """Yield chunks of row index pairs within each tile: ALONE rows with later rows, and LEFT rows with RIGHT rows."""
    tile_starts = _find_tile_starts(batch)
    side = batch["side"].to_numpy()
    tile_sizes = np.diff(tile_starts, append=len(batch))
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    right_counts = np.repeat(
        np.add.reduceat(side == RIGHT, tile_starts, dtype=np.int64), tile_sizes
    )
    pair_counts = np.select(
        [side == ALONE, side == LEFT],
        [tile_ends - np.arange(len(batch)) - 1, right_counts],
        0,
    )
    left_rows = np.flatnonzero(pair_counts)
    for chunk in np.split(
        left_rows,
        np.flatnonzero(np.diff(np.cumsum(pair_counts[left_rows]) // PAIRS_PER_BATCH))
        + 1,
    ):
        offsets = counts_to_offsets(pair_counts[chunk])
        right_rows = np.arange(offsets[-1]) + np.repeat(
            tile_ends[chunk] - offsets[1:], pair_counts[chunk]
        )
        yield np.repeat(chunk, pair_counts[chunk]), right_rows
