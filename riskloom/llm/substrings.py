"""Deduplicate substrings by doubling the window length at each level.

A word window can only be a duplicate if both its halves are. Short windows are counted across the corpus, then only
the duplicates are extended to twice their length and recounted, up to the target length. Longer duplicates need no
extra level because they are unions of duplicates of that length. All levels form a single query plan so that they
reuse one shuffle of the texts; once no candidates remain, later levels run with nothing to send or count.

The texts are shuffled once, into blocks of a few megabytes. At each level, a block sends its candidate hashes to the
reducer blocks that count them, and receives the duplicates in response. Each block first aggregates its duplicates
locally to limit skew, so even a passage shared by a third of the corpus costs its reducer only two records per block.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from riskloom.llm import kernels
from riskloom.llm.columns import select_id_and_text
from riskloom.llm.packets import (
    BLOCK_SHIFT,
    MAX_FAN_OUT,
    PACKET_SCHEMA,
    Exchange,
    unpack,
)
from riskloom.runtime import ship_package_for, parallelism

WINDOW_WORDS = 20
# Nearly every shorter window is duplicated somewhere, so counting them would not prune any candidates.
MIN_LEVEL_LENGTH = 4
BLOCK_BYTES = 3 * 1024**2
RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, n_words: bigint>>"
)
# Number of low key bits that index a block's bitmap of duplicate keys. A false positive only adds a candidate.
MARKED_BITS = 22


def remove_duplicate_substrings(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` consecutive words that occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII whitespace and compared
    without normalisation, using a hash of over 96 bits at the last level. Each input row produces one output row with
    ``doc_id``, the remaining ``text`` (single-spaced unless ``keep_spacing`` is set), ``n_words``, ``n_removed`` and
    the ``removed`` word spans.

    Null texts are treated as empty, and texts are never truncated. Rows that share an id are ordered by text, so a
    duplicate row counts as a later occurrence. Rows with a null id are excluded from deduplication and keep their text.
    Other columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(
            F.sum(octet_length("text").cast("bigint") + kernels.ROW_BYTES)
        ).first()[0]
        or 0
    )
    exchange = Exchange(
        max(math.ceil(total_bytes / block_bytes), parallelism(docs.sparkSession)),
        max_fan_out,
    )
    partition_key = coalesce("doc_id", xxhash64("text"))
    texts = texts.withColumn(
        "block", pmod(xxhash64(partition_key), lit(exchange.n_blocks))
    )

    def map_blocks(
        block_fn: Callable[[_Block], pa.Table], responses: DataFrame | None, schema: str
    ) -> DataFrame:
        def process_block(key, rows, packets):
            duplicates = (
                None
                if packets is None
                else unpack(packets, 1)[0] - (key[0].as_py() << BLOCK_SHIFT)
            )
            return block_fn(_Block(key[0].as_py(), rows, duplicates, exchange))

        blocks = texts.toDF(*texts.columns).groupBy("block")
        process_block = ship_package_for(process_block)
        if responses is None:
            return blocks.applyInArrow(
                lambda key, rows: process_block(key, rows, None), schema
            )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def reduce_requests(
        requests: DataFrame,
        n_fields: int,
        find_duplicates: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        def reduce_block(key, packets):
            return exchange.send(
                key[0].as_py(), find_duplicates(unpack(packets, n_fields))[None]
            )

        return exchange.deliver(
            exchange.deliver(requests, n_fields)
            .groupBy("block")
            .applyInArrow(reduce_block, PACKET_SCHEMA),
            1,
        )

    responses = None
    for half, length in pairwise([None, *compute_window_lengths(window_size)]):
        build_requests, n_fields, find_duplicates = (
            (_Block.sightings, 2, _find_duplicate_keys)
            if length < window_size
            else (_Block.claims, 5, _find_duplicate_window_starts)
        )
        responses = reduce_requests(
            map_blocks(
                partial(build_requests, half=half, length=length),
                responses,
                PACKET_SCHEMA,
            ),
            n_fields,
            find_duplicates,
        )
    return map_blocks(
        partial(_Block.without_repeats, length=window_size, keep_spacing=keep_spacing),
        responses,
        RESULT_SCHEMA,
    )


def compute_window_lengths(window_size: int) -> list[int]:
    """Return each level's window length, such as 5, 10 and 20. Two windows at one level cover one at the next."""
    half = math.ceil(window_size / 2)
    return (
        [*compute_window_lengths(half), window_size]
        if half >= MIN_LEVEL_LENGTH
        else [window_size]
    )


def _find_duplicate_keys(sightings: np.ndarray) -> np.ndarray:
    """Return the low bits of keys that occur more than once, addressed to their source blocks."""
    key, source_block = np.divmod(
        np.sort((sightings[0] << BLOCK_SHIFT) + sightings[1]), 1 << BLOCK_SHIFT
    )
    is_first = kernels.mark_run_starts(key)
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    return (source_block[is_duplicate] << BLOCK_SHIFT) + key[is_duplicate] % (
        1 << MARKED_BITS
    )


def _find_duplicate_window_starts(claims: np.ndarray) -> np.ndarray:
    """Return the block and start of each window that also occurs under a smaller document id or earlier in its block."""
    key, check_hash, doc_id, address, is_local_duplicate = claims
    return address[
        _has_lower_ranked_duplicate(key, check_hash, doc_id) | (is_local_duplicate == 1)
    ]


def _has_lower_ranked_duplicate(
    key: np.ndarray, check_hash: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that have a duplicate with a lower rank."""
    order = np.argsort(key + check_hash)
    group_starts = np.flatnonzero(
        kernels.mark_run_starts(key[order], check_hash[order])
    )
    min_rank = np.empty_like(rank)
    min_rank[order] = np.repeat(
        np.minimum.reduceat(rank[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    return rank > min_rank


class _Block:
    """One block's documents in deterministic order, with the duplicates reported by the previous level (``heard``)."""

    def __init__(
        self,
        number: int,
        rows: pa.Table,
        duplicates: np.ndarray | None,
        exchange: Exchange,
    ):
        kernels.keep_freed_memory()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = number
        self.heard = duplicates
        self.exchange = exchange
        self.ids = rows["doc_id"].combine_chunks()
        self.words = kernels.WordBatch(rows["text"].combine_chunks())

    def sightings(self, half: int | None, length: int) -> pa.Table:
        """Emit each candidate key, at most twice, to the reducer block that counts it."""
        keys = np.sort(self._candidates(half, length)[1])
        keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
        return self.exchange.send(
            self.number, np.stack([keys, np.full_like(keys, self.number)])
        )

    def claims(self, half: int | None, length: int) -> pa.Table:
        """Emit one record per candidate to resolve first occurrences. Local duplicates are routed to this block."""
        starts, key = self._candidates(half, length)
        check_hash = _window_hashes(kernels.splitmix64(self.words.hashes), length)[
            starts
        ].view(np.int64)
        doc_id = self.ids.fill_null(0).to_numpy()[self.words.text_no[starts]]
        block_address = self.number << BLOCK_SHIFT
        is_local_duplicate = _has_lower_ranked_duplicate(key, check_hash, starts)
        records = np.where(
            is_local_duplicate, [[block_address], [0], [0]], [key, check_hash, doc_id]
        )
        return self.exchange.send(
            self.number,
            np.vstack([records, block_address + starts, is_local_duplicate]),
        )

    def without_repeats(self, length: int, keep_spacing: bool) -> pa.Table:
        """Return the documents with all but the first occurrence of each window removed."""
        words = self.words
        window_ends = np.zeros(self.words.n_words, np.int64)
        window_ends[self.heard] = self.heard + length
        is_removed = np.maximum.accumulate(window_ends) > np.arange(words.n_words)
        run_starts = np.flatnonzero(kernels.mark_run_starts(is_removed, words.text_no))
        starts = run_starts[is_removed[run_starts]]
        lengths = np.diff(run_starts, append=words.n_words)[is_removed[run_starts]]
        spans = kernels.to_struct_array(
            first_word=words.position[starts], n_words=lengths
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "text": (
                    words.cut(~is_removed)
                    if keep_spacing
                    else words.spaced(~is_removed)
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.text_no[is_removed], minlength=words.n_texts
                ),
                "removed": kernels.group_values_by_text(
                    spans, words.text_no[starts], words.n_texts
                ),
            }
        )

    def _candidates(
        self, half: int | None, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and keys of windows whose halves are both duplicated, or of all windows at the first level.

        A key combines the reducer block's number with 32 hash bits. A rare collision only adds a candidate.
        """
        is_valid_start = (self.words.remaining >= length) & np.repeat(
            self.ids.is_valid().to_numpy(False), self.words.counts
        )
        if half is None:
            starts = np.flatnonzero(is_valid_start)
            hashes = _window_hashes(self.words.hashes, length)[starts]
        else:
            bitmap = np.zeros(1 << MARKED_BITS, bool)
            half_hashes = _window_hashes(self.words.hashes, half)
            bitmap[self.heard] = True
            is_duplicate = bitmap[half_hashes.view(np.int64) & (len(bitmap) - 1)]
            starts = np.flatnonzero(
                is_valid_start & is_duplicate & np.roll(is_duplicate, half - length)
            )
            hashes = _combine_hashes(
                half_hashes[starts], half_hashes[starts + length - half], length
            )
        reducer_block = (hashes >> BLOCK_SHIFT) * np.uint64(
            self.exchange.n_blocks
        ) >> BLOCK_SHIFT
        return starts, ((reducer_block << BLOCK_SHIFT) + hashes.astype(np.uint32)).view(
            np.int64
        )


def _window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    if length == 1:
        return word_hashes
    half_hashes = _window_hashes(word_hashes, math.ceil(length / 2))
    return _combine_hashes(half_hashes, np.roll(half_hashes, -(length // 2)), length)


def _combine_hashes(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Combine two half-window hashes into a window hash. They are already well distributed, so need little mixing."""
    mixed = left * (kernels.GOLDEN_RATIO + np.uint64(2 * length))
    mixed ^= mixed >> 29
    mixed += right
    return mixed
