"""Tests that pieces match the reference tokenizer and that packing is close to optimal."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_rows, make_df, group_by_key, collect_rows
from tickloom.llm import patterns
from tickloom.llm.packing import assemble_sequences, pack_pieces
from tickloom.llm.queries import TOKENIZER_NAME, packed_sequences, sequence_layout
from tickloom.llm.tokens import Encoder, tokenize_pieces


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_valid_layout(layout, rows: list[tuple]) -> None:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_token_ids(piece_tokens)),
                )
            )
    actual = collect_rows(layout)
    assert Counter(row[:5] for row in actual) == Counter(expected)
    sequences = group_by_key(
        sorted((row[5], row[6], row[3]) for row in actual), lambda row: row[0]
    )
    for pieces in sequences.values():
        *offsets, total = accumulate((length for *_, length in pieces), initial=0)
        assert [offset for _, offset, _ in pieces] == offsets and total <= 4096
    assert len(sequences) <= math.ceil(1.005 * sum(row[3] for row in expected) / 4096)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(1)
    encoder = Encoder(tokenizer.to_str())
    parts = [
        *" \t\n\v\x1c\x85\xa0\u2003\u0301\x00'sΣİé.1😀한",
        "the",
        "<|endoftext|>",
        "  ",
    ]
    parts += ["Qx", "ZZ", ",", "..", "!", "&)", "<|ENDOFTEXT|>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == pack_token_ids(expected), repr(text)
    letters = [*filter(str.isalpha, map(chr, range(0x600))), *" " * 300, *".," * 20]
    text = "".join(rng.choices(letters, k=100_000))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == pack_token_ids(expected)


@pytest.mark.parametrize("capacity, depth", [(1, 1), (7, 2), (64, 3), (200, 4)])
def test_plan_assigns_every_piece_exactly_once(capacity, depth):
    rng = np.random.default_rng(capacity)
    for upper_bound in (1, 2, 50, 10**9):
        histogram = rng.integers(0, upper_bound, capacity + 1) * (
            np.arange(capacity + 1) > 0
        )
        planned = np.zeros_like(histogram)
        for runs, repeats in patterns.plan_sequences(histogram, depth):
            assert 0 < sum(length * count for length, count in runs) <= capacity
            for length, count in runs:
                planned[length] += count * repeats
        assert planned.tolist() == histogram.tolist()


def test_fitted_patterns_are_optimal_where_best_fit_is_not():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(batch.repeats for batch in patterns.pack_best_fit(histogram)) == 1100
    assert sum(batch.repeats for batch in patterns.plan_sequences(histogram, 4)) == 900


def test_packs_sample_efficiently(spark, sample_dir):
    assert_valid_layout(
        packed_sequences(spark, sample_dir), read_rows(sample_dir, "documents")
    )


def test_packs_edge_case_rows_and_skewed_lengths_efficiently(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(i, "the same few words") for i in range(3000)
    ]
    assert_valid_layout(sequence_layout(table(spark, "documents", rows)), rows)


def test_packing_is_partition_independent_and_preserves_token_ids(spark):
    documents = table(
        spark, "documents", [make_document(i, generate_text(i, i)) for i in range(60)]
    )
    pieces = tokenize_pieces(documents, get_tokenizer_path(), 64, end_id=1)
    pieces = pieces.selectExpr(
        "*", "0 AS rank", "0 AS block", "0 AS row", "0 AS offset"
    )
    packed = pack_pieces(pieces, 64)
    assert_rows(pack_pieces(pieces.repartition(7), 64), collect_rows(packed))
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in collect_rows(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    pieces = make_df(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint")
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 10)
