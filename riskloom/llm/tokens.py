"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from riskloom.llm import kernels
from riskloom.llm.columns import select_id_and_text
from riskloom.runtime import ship_package_for

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Byte-level pre-tokenization regex. The atomic group is only a performance optimization.
BYTE_LEVEL_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken's encoding time is quadratic in the length of a word or whitespace run.
LONGEST_RUN = 2048
# Whitespace lookup table by code point, extending one past the last whitespace character.
IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id``, and split only documents that exceed ``max_tokens``.

    Only a document's first piece can be shorter than ``max_tokens``. Each row has ``doc_id``, a zero-based ``piece``
    index, ``start`` (the token offset in the document), ``length`` and ``ids`` as little-endian uint32 values.
    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver; it is broadcast to the executors.

    Null or empty texts produce only the EOS token. Duplicate rows and rows with a null id are tokenized as usual.
    Other columns are ignored, and empty input produces empty output.
    """
    with open(tokenizer_file or default_tokenizer_file(), "rb") as source:
        definition_broadcast = docs.sparkSession.sparkContext.broadcast(
            zlib.compress(source.read(), 1)
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _load_encoder(definition_broadcast.value)
            for batch_slice in kernels.slice_by_bytes(batch["text"]):
                encoded_docs = [
                    encoder.encode(text)
                    for text in batch["text"][batch_slice].to_pylist()
                ]
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice], encoded_docs, max_tokens, eos_token_id
                )

    return (
        select_id_and_text(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(ship_package_for(tokenize_batches), PIECE_SCHEMA)
    )


class Encoder:
    """Text encoder that produces the same token ids as the ``tokenizers`` library.

    For a plain byte-level BPE whose ids follow its merge order, ``tiktoken`` computes the same ids from the same
    vocabulary about 20 times faster. It is used as a fast path for texts where both libraries are guaranteed to agree
    and it performs well. Other texts, including any that it rejects, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_rank = _build_tiktoken_encoding(json.loads(definition))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` without adding special tokens."""
        if not text:
            return np.empty(0, np.uint32)
        if self._by_rank is not None and _is_tiktoken_safe(text):
            with suppress(ValueError):
                return self._by_rank.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


@lru_cache(maxsize=1)
def _load_encoder(compressed_definition: bytes) -> Encoder:
    return Encoder(zlib.decompress(compressed_definition).decode())


def _is_tiktoken_safe(text: str) -> bool:
    """Check that ``text`` has no overlong runs and no unassigned code points, which libraries may classify differently."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(code_points) > LONGEST_RUN:
        is_space = IS_SPACE.take(code_points, mode="clip")
        run_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        if (
            np.diff(run_boundaries, prepend=0, append=len(code_points)).max()
            > LONGEST_RUN
        ):
            return False
    non_latin = set(code_points[code_points > 0x36F].tolist())
    return all(
        unicodedata.category(chr(code_point)) != "Cn" for code_point in non_latin
    )


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or definition["normalizer"]
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        != ("ByteLevel", 0, 1)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != list(
        range(256, len(model["vocab"].keys() - special_tokens.keys()))
    ):
        return None
    non_printable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable_bytes, 256))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    encoded_docs: list[np.ndarray],
    max_tokens: int,
    eos_token_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.array([len(token_ids) + 1 for token_ids in encoded_docs], np.int64)
    eos = np.array([eos_token_id], np.uint32)
    token_ids = np.concatenate(
        [eos[:0], *(part for doc_tokens in encoded_docs for part in (doc_tokens, eos))]
    ).astype("<u4", copy=False)
    n_pieces = -(-doc_lengths // max_tokens)
    row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = np.arange(len(row_idx)) - kernels.counts_to_offsets(n_pieces)[row_idx]
    stop = doc_lengths[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    byte_offsets = (
        kernels.counts_to_offsets(stop - start) * token_ids.itemsize
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_idx),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            ),
        }
    )
