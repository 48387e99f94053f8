"""Arrow and NumPy building blocks for the work that operators do inside a task, on a megabyte of text at a time."""

from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from riskloom.runtime import ship_package_for

SLICE_BYTES = 1024**2
# Counted for every text beside its own bytes, so that a slice of empty texts is bounded too.
ROW_BYTES = 256
# For each byte value, +1 or -1 by each of its bits, lowest first.
BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)
# For 0 to 8 bytes, the mask that keeps so many of a little-endian 64-bit word.
LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@cache
def keep_freed_memory() -> None:
    """Have this process reuse its working arrays instead of asking the system for fresh pages for each.

    The GNU allocator keeps blocks up to the size of the largest one freed so far, at most 32 MB. This frees such a one.
    """
    np.empty(31 * 1024**2, np.uint8)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``max_bytes``, however large the session's Arrow batches are."""
    keep_freed_memory()
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """A column of what ``kernel`` makes of each text. It gets bounded slices of valid UTF-8, with nulls made empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[part]) for part in slice_by_bytes(texts, max_bytes)]
        )

    valid = make_valid_utf8(coalesce(text.cast("string"), lit("")))
    return arrow_udf(ship_package_for(run), result_type)(valid)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs of the given lengths starts, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def group_values_by_text(
    values: pa.Array, text_no: np.ndarray, n_texts: int
) -> pa.ListArray:
    """One list for each text from values that stand in text order."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(text_no, minlength=n_texts)).astype(np.int32),
        values,
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values in which every bit depends on all."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_pairs(hashes: np.ndarray, distance: int) -> np.ndarray:
    """Hash each value together with the one ``distance`` places on. The last ``distance`` results mean nothing."""
    return splitmix64(hashes * GOLDEN_RATIO + np.roll(hashes, -distance))


def compute_simhash(
    hashes: np.ndarray,
    text_no: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of its hashes, by weight, have it set."""
    hash_bytes = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    first_cell = text_no * 256
    winners = np.empty((n_texts, 8), np.uint8)
    for place in range(8):
        tally = np.bincount(
            first_cell + hash_bytes[:, place], weights, n_texts * 256
        ).reshape(n_texts, 256)
        winners[:, place] = np.packbits(
            tally @ BIT_SIGNS > 0, axis=1, bitorder="little"
        )[:, 0]
    return winners.view("<u8")[:, 0]


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings end to end, and the offsets of the strings among them."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), counts_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


class WordBatch:
    """The words of several texts end to end, split at ASCII white space. ``counts`` has the number in each text."""

    def __init__(self, texts: pa.Array):
        led_by_space = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        text_starts = counts_to_offsets(pc.binary_length(led_by_space).to_numpy())
        # The padding ends the last word and lets 16 bytes be read from wherever a word starts.
        self._bytes = np.full(text_starts[-1] + 16, ord(" "), np.uint8)
        self._bytes[:-16] = np.frombuffer(
            led_by_space.buffers()[2] or b"", np.uint8, text_starts[-1]
        )
        is_space = (self._bytes == ord(" ")) | (
            self._bytes - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]).astype(np.int32) + 1
        self._starts = self._edges[::2].astype(np.int64)
        self._text_starts = text_starts
        self.byte_lengths = self._edges[1::2] - self._starts
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.n_texts, self.n_words = len(texts), len(self._starts)

    @cached_property
    def text_no(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """For each word, how many words of its text come before it."""
        return np.arange(self.n_words) - np.repeat(
            counts_to_offsets(self.counts)[:-1], self.counts
        )

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(self.n_words)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Up to 16 bytes, which is nearly always, a word is read as two integers."""
        from_each_byte = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        starts, lengths = self._starts, self.byte_lengths
        heads = from_each_byte[starts] & LEADING_BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO)
        longer = np.flatnonzero(lengths > 8)
        tails = from_each_byte[starts[longer] + 8] & LEADING_BYTE_MASKS.take(
            lengths[longer] - 8, mode="clip"
        )
        hashes[longer], longest = (
            splitmix64(hashes[longer] + tails),
            longer[lengths[longer] > 16],
        )
        hashes[longest] = list(
            map(xxhash.xxh64_intdigest, self._spell(longest).to_numpy(False))
        )
        return hashes

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's place in the ``vocabulary``, so that work per spelling is done once."""
        return pa.array(self.hashes).dictionary_encode().indices.to_numpy()

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        first_uses = np.flatnonzero(
            np.diff(np.maximum.accumulate(self.ids), prepend=-1)
        )
        return self._spell(first_uses).view(pa.string())

    def spaced(self, kept: np.ndarray) -> pa.Array:
        """Each text as its ``kept`` words with single spaces between them."""
        at = np.flatnonzero(kept)
        return pc.binary_join(
            group_values_by_text(self._spell(at), self.text_no[at], self.n_texts), b" "
        ).view(pa.string())

    def cut(self, kept: np.ndarray) -> pa.Array:
        """Each text less the words that are not ``kept`` and the white space after them."""
        first_words = counts_to_offsets(self.counts)
        # A text's stretches are the space put before it, its own leading space, and each word with what follows it.
        before = np.repeat(first_words[:-1], 2)
        edges = np.insert(
            self._starts, before, (self._text_starts[:-1, None] + [0, 1]).ravel()
        )
        stays = np.insert(kept, before, np.tile([False, True], self.n_texts))
        sizes = np.diff(edges, append=self._text_starts[-1])
        offsets = counts_to_offsets(sizes * stays)[
            first_words + 2 * np.arange(self.n_texts + 1)
        ]
        return _to_binary_array(
            offsets, self._bytes[:-16][np.repeat(stays, sizes)]
        ).view(pa.string())

    def _spell(self, words: np.ndarray) -> pa.Array:
        return _to_binary_array(
            np.append(self._edges, len(self._bytes)), self._bytes
        ).take(2 * words)


def _to_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
