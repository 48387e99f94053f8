"""Keep Arrow tables in fixed RDD partitions (slots) across multiple transformations.

A DataFrame loses its partitioning after every Python transformation, forcing another shuffle in the next step. An RDD
keyed by slot preserves its partitioner, so only the tables explicitly sent to a slot are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import ship_package_for

ROWS_PER_TABLE = 100_000

# Pairs of (target slot, table).
AddressedTables = Iterator[tuple[int, pa.Table]]


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def rebatch_tables(tables: Iterable[pa.Table], target_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into batches of at least ``target_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += len(table)
        if buffered_rows >= target_rows:
            yield pa.concat_tables(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_tables(buffer)


def group_indices_by_value(
    values: np.ndarray | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    distinct, counts = np.unique(values := np.asarray(values), return_counts=True)
    return zip(
        distinct.tolist(),
        np.split(np.argsort(values, kind="stable"), np.cumsum(counts)),
    )


def to_tables(df: DataFrame) -> RDD:
    """Convert a DataFrame to an RDD of non-empty Arrow tables of bounded size."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_tables(map(pa.table, batches), ROWS_PER_TABLE):
            yield pa.record_batch({"packed": [_serialize_table(table)]})

    return df.mapInArrow(ship_package_for(serialize_batches), "packed binary").rdd.map(
        lambda row: _deserialize_table(row.packed)
    )


def to_rows(spark: SparkSession, tables_rdd: RDD, schema: str) -> DataFrame:
    """Convert an RDD of Arrow tables matching ``schema`` to a DataFrame."""

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for payload in chain.from_iterable(batch["packed"] for batch in batches):
            yield from _deserialize_table(payload.as_py()).to_batches()

    serialized_df = spark.createDataFrame(
        tables_rdd.map(lambda table: (_serialize_table(table),)), "packed binary"
    )
    return serialized_df.mapInArrow(ship_package_for(deserialize_batches), schema)


def send(addressed: RDD, n_slots: int) -> RDD:
    """Serialize ``(slot, table)`` pairs and shuffle them to their target partitions."""
    return addressed.map(
        lambda pair: (int(pair[0]), _serialize_table(pair[1]))
    ).partitionBy(n_slots)


def keep(addressed: RDD) -> RDD:
    """Serialize ``(slot, table)`` pairs without a shuffle. Each must already be in its target partition."""
    return addressed.mapValues(_serialize_table)


def map_slots(
    tables_rdd: RDD, partition_fn: Callable[[int, Iterator[pa.Table]], Iterable]
) -> RDD:
    """Apply ``partition_fn`` to each partition's index and tables, preserving the partitioning."""
    return tables_rdd.mapPartitionsWithIndex(
        lambda slot, records: partition_fn(
            slot, (_deserialize_table(payload) for _, payload in records)
        ),
        True,
    )


def meet(
    buffered_rdd: RDD,
    streamed_rdd: RDD,
    partition_fn: Callable[[int, list[pa.Table], Iterator[pa.Table]], Iterable],
) -> RDD:
    """Cogroup two RDDs by slot and apply ``partition_fn`` to each partition that has tables in ``streamed_rdd``.

    The tables in ``buffered_rdd`` are passed as a list and those in ``streamed_rdd`` as an iterator. No shuffle is
    needed, because a union of co-partitioned RDDs concatenates their corresponding partitions in order.
    """

    def process_partition(
        slot: int, records: Iterator[tuple[int, tuple[bool, bytes]]]
    ) -> Iterator:
        buffer = []
        tagged_tables = (
            (is_buffered, _deserialize_table(payload))
            for _, (is_buffered, payload) in records
        )
        for is_buffered, table in tagged_tables:
            if not is_buffered:
                yield from partition_fn(
                    slot,
                    buffer,
                    chain([table], (next_table for _, next_table in tagged_tables)),
                )
                return
            buffer.append(table)

    tagged_rdd = buffered_rdd.mapValues(lambda payload: (True, payload)).union(
        streamed_rdd.mapValues(lambda payload: (False, payload))
    )
    return tagged_rdd.mapPartitionsWithIndex(process_partition, True)
