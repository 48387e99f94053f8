"""Test that tokenization and packing round-trip exactly and use a near-minimal number of sequences."""

import math
import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import tokens
from riskloom.llm.packing import assemble_sequences, pack_best_fit, pack, pack_documents
from riskloom.llm.tokens import (
    END_ID,
    Encoder,
    default_tokenizer_file,
    tokenize_documents,
)
from riskloom.runtime import create_local_df
from tests.llm.corpora import documents, prose
from tests.support import to_pandas


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(default_tokenizer_file()).read_text())


def assert_contiguous_packing(packed, capacity: int) -> None:
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed.length == packed.offset
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from([*" \n\t\x1c\x85\xa0", "'s", "'LL", "<|endoftext|>", "12"])
    )
)
def test_fast_encoder_matches_reference_tokenizer(tokenizer, encoder, parts):
    text = "".join(parts)
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encodes_very_long_run_of_mixed_whitespace(tokenizer, encoder, monkeypatch):
    text = "a" + "\x20\xa0" * 500_001 + "b"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        not tokens._is_tiktoken_safe(text) and encoder.encode(text).tolist() == expected
    )
    monkeypatch.setattr(tokens, "LONGEST_RUN", len(text))
    assert encoder.encode(text).tolist() == expected


def test_supports_other_tokenizer_types(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS, twice: some words"
    (chunk,) = tokenize_documents(documents(spark, {1: text}), path).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [*expected, END_ID]


def test_best_fit_selects_tightest_bin():
    assert pack_best_fit([6, 7, 3, 4, 1], 10) == ([0, 0, 7, 6, 0], [0, 1, 1, 0, 4])


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = {n: prose(n, n) for n in range(40)} | {
        100: "a" + " a" * 30,
        101: "a" + " a" * 62,
    }
    packed_df = pack_documents(documents(spark, texts), capacity=32)
    chunks = to_pandas(packed_df).sort_values(["doc_id", "piece"])
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous_packing(chunks, 32)
    assert (chunks.length[chunks.piece > 0] == 32).all()
    assert (
        chunks.start == chunks.groupby("doc_id").length.cumsum() - chunks.length
    ).all()
    for doc_id, text in texts.items():
        token_slices = [
            sequences[c.sequence_id][c.offset :][: c.length]
            for c in chunks[chunks.doc_id == doc_id].itertuples()
        ]
        assert np.concatenate(token_slices).tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            END_ID,
        ]


def test_merges_underfilled_bins_across_groups(spark):
    rng = Random(2)
    rows = [(n, 0, rng.randint(1, 30)) for n in range(1500)]
    chunks_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    packed, repacked = (
        to_pandas(pack(chunks_df.repartition(n), 1000, group_items=25)) for n in (2, 5)
    )
    assert_contiguous_packing(packed, 1000)
    assert sorted(packed.doc_id) == list(range(1500))
    assert packed.sequence_id.nunique() <= 1.15 * math.ceil(packed.length.sum() / 1000)
    assert (
        len(
            {
                frozenset(result.groupby("sequence_id").doc_id.agg(frozenset))
                for result in (packed, repacked)
            }
        )
        == 1
    )


def test_packing_terminates_when_no_chunks_fit_together(spark):
    chunks_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "600L AS length", "1 AS item", "2 AS place"
    )
    packed = to_pandas(pack(chunks_df, group_items=20))
    assert (
        packed.sequence_id.nunique() == 300
        and (packed["item"] + packed.place == 3).all()
    )


def test_handles_edge_case_rows(odd_docs, no_docs, tokenizer):
    packed = to_pandas(pack_documents(odd_docs))
    assert_contiguous_packing(packed, 1024)
    token_counts = [
        len(tokenizer.encode(row.text or "", add_special_tokens=False)) + 1
        for row in odd_docs.collect()
    ]
    assert (packed.length.sum(), (packed.piece == 0).sum()) == (
        sum(token_counts),
        len(token_counts),
    )
    assert packed.ids[packed.doc_id == 1].tolist() == [b"\x02\0\0\0"]
    assert pack_documents(no_docs).isEmpty()
