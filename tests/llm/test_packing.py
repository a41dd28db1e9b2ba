"""Tests for tokenization, bin-packing local search and round-tripping of packed sequences."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    random_words,
    table,
    add_conflicting_columns,
)
from tieout.llm import tokens
from tieout.llm.bin_search import (
    best_fit_decreasing,
    improve_packing,
    bin_count_lower_bound,
)
from tieout.llm.packing import assemble_sequences, pack_pieces
from tieout.llm.tokens import CachingEncoder, tokenize_into_pieces


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(0)
    fragments = [
        *"aZ1.,×'éà語😀\0   \n\n\t\r\x85\xa0\u2003\u3000",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@given(st.lists(st.integers(0, 30), min_size=1, max_size=40))
@settings(deadline=None)
def test_local_search_never_exceeds_capacity_or_reduces_squared_load(items):
    sizes = np.array(items)
    for initial_bins in (best_fit_decreasing(sizes, 30), np.arange(len(sizes))):
        loads_before = np.bincount(initial_bins, sizes)
        loads_after = np.bincount(improve_packing(sizes, initial_bins, 30, 5), sizes)
        assert (
            loads_after.max() <= 30
            and loads_after @ loads_after >= loads_before @ loads_before
        )
        assert (
            bin_count_lower_bound(sizes, 30)
            <= np.count_nonzero(loads_after)
            <= np.count_nonzero(loads_before)
        )


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.random.default_rng(0).integers(250, 500, 600)
    initial_bins = best_fit_decreasing(sizes, 1000)
    assert (
        len(set(improve_packing(sizes, initial_bins, 1000, 3)))
        <= len(set(initial_bins)) - 5
    )


def test_packed_sequences_round_trip_to_documents(spark):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " a" * 63, " a" * 64, " a" * 127, " a" * 50_000]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, enumerate(texts)), get_tokenizer_path(), 64, 0
    )
    packed_df = pack_pieces(pieces_df, 64, group_pieces=500)
    sequences = assemble_sequences(packed_df).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.tokens, "<u4").tolist()
        next_offset = 0
        for offset, length, doc_id, piece_idx in sequence.pieces:
            assert offset == next_offset and (length == 64 or piece_idx == 0)
            pieces_by_doc[doc_id][piece_idx], next_offset = (
                ids[offset : offset + length],
                offset + length,
            )
        assert next_offset == len(ids) <= 64
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in enumerate(texts):
        ids = [
            token_id
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token_id in piece
        ]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for row in packed_df.collect():
        assert row.start == (
            row.piece and len(pieces_by_doc[row.doc_id][0]) + 64 * (row.piece - 1)
        )
    assert len(sequences) <= 1.02 * sum(sequence.length for sequence in sequences) / 64


def test_invalid_lengths_and_duplicate_rows(spark):
    pieces_df = add_conflicting_columns(
        table(spark, [(5,), (5,), (None,), (-1,), (10,)], length=pa.int64())
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert len(packed_rows) == 5 and conflicting_columns_preserved(packed_rows)
    assert len({row.sequence_id for row in packed_rows}) == 2
    with pytest.raises(ValueError):
        pack_pieces(pieces_df, 9)


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), get_tokenizer_path(), 64, 0
    )
    assert pack_pieces(pieces_df, 64).collect() == []
