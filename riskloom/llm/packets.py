"""Shuffle billions of small records as compressed packets, costing a few bytes per record instead of a Spark row."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from riskloom.llm.kernels import mark_run_starts
from riskloom.runtime import ship_package_for

PACKET_SCHEMA = "block bigint, packet binary"
# A record's destination block is its first field shifted right by this many bits.
BLOCK_SHIFT = 32
MAX_FAN_OUT = 1024


@dataclass(frozen=True)
class Exchange:
    """Routes records among ``n_blocks`` numbered blocks. Records are columnar: one row of 64-bit integers per field.

    An all-to-all shuffle of a large table would shrink packets to single records. Instead, each block writes to at most
    ``max_fan_out`` others, and records reach their destination over several shuffles, as in a radix sort.
    """

    n_blocks: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def _spans(self) -> list[int]:
        """The number of adjacent destination blocks that are routed together at each hop."""
        n_hops = max(1, math.ceil(math.log(self.n_blocks, self.max_fan_out)))
        return [
            math.ceil(self.n_blocks ** (1 / n_hops)) ** remaining_hops
            for remaining_hops in reversed(range(n_hops))
        ]

    def send(self, source_block: int, records: np.ndarray, hop: int = 0) -> pa.Table:
        """Partition the records of ``source_block`` by next-hop block and compress each partition into a packet."""
        span = self._spans[hop]
        next_blocks = (records[0] >> BLOCK_SHIFT) // span * span + source_block % span
        order = np.argsort(next_blocks, kind="stable")
        records = records.take(order, axis=1)
        next_blocks = next_blocks[order]
        offsets = np.append(
            np.flatnonzero(mark_run_starts(next_blocks)), len(next_blocks)
        )
        # Group bytes by significance: the high-order bytes rarely vary, so they compress very well.
        byte_planes = np.ascontiguousarray(
            records[..., None].view(np.uint8).swapaxes(1, 2)
        )
        compressor = zstandard.ZstdCompressor(level=1)
        packets = [
            compressor.compress(byte_planes[..., start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ]
        return pa.table(
            {
                "block": next_blocks[offsets[:-1]],
                "packet": pa.array(packets, pa.binary()),
            }
        )

    def deliver(self, packets: DataFrame, n_fields: int) -> DataFrame:
        """Route packets through the remaining hops until ``block`` is the destination of all their records."""
        for hop in range(1, len(self._spans)):
            packets = packets.groupBy("block").applyInArrow(
                ship_package_for(self._relay(hop, n_fields)), PACKET_SCHEMA
            )
        return packets

    def _relay(self, hop: int, n_fields: int) -> Callable:
        return lambda key, packets: self.send(
            key[0].as_py(), unpack(packets, n_fields), hop
        )


def unpack(packets: pa.Table, n_fields: int) -> np.ndarray:
    """Decompress packets into an array of records with one row per field."""
    payloads = map(
        zstandard.ZstdDecompressor().decompress, packets["packet"].to_numpy()
    )
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(n_fields, 8, -1)
        for payload in payloads
    ]
    byte_planes = np.concatenate(
        [np.empty((n_fields, 8, 0), np.uint8), *chunks], axis=2
    )
    return np.stack(list(byte_planes.swapaxes(0, 1)), axis=2).view(np.int64)[..., 0]
