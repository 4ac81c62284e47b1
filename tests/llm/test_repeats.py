"""Test BWT merging against a naive suffix sort and repeat removal against brute-force counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import assert_rows
from tickloom.llm import bwt
from tickloom.llm.queries import repeated_passages
from tickloom.llm.repeats import remove_repeats


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        hash(t[i : i + min_bytes]) for t in texts for i in range(len(t) - min_bytes + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        deduped_text = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        results.append((row[0], len(text), spans, deduped_text))
    return results


def brute_force_shared_word_spans(
    rows: list[tuple], min_words: int
) -> list[list[dict]]:
    tokenized_docs = [(row[1] or "").encode().split() for row in rows]
    ngrams_by_doc = [
        [hash((*t[i : i + min_words],)) for i in range(len(t) - min_words + 1)]
        for t in tokenized_docs
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    results = []
    for words, ngrams in zip(tokenized_docs, ngrams_by_doc):
        mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if doc_frequency[ngram] > 1:
                mask[i : i + min_words] = b"x" * min_words
        matches = re.finditer(b"x+", mask)
        results.append(
            [{"start": match.start(), "end": match.end()} for match in matches]
        )
    return results


def assert_repeats_and_shared_words(spark, rows: list[tuple], min_words: int) -> None:
    expected = zip(
        brute_force_remove_repeats(rows, 400),
        brute_force_shared_word_spans(rows, min_words),
    )
    actual_df = remove_repeats(table(spark, "documents", rows), min_words=min_words)
    assert_rows(
        actual_df,
        [(*deduped_row, shared_spans) for deduped_row, shared_spans in expected],
    )


@pytest.mark.parametrize("depth", [1, 2, 7, 8, 13, 25, 100])
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(depth):
    rng = random.Random(depth)
    for _ in range(40):
        base_text = bytes(
            rng.choices(rng.choice([b"a", b"ab", b"\x00\x01\xff"]), k=150)
        )
        shards = [
            [
                base_text[rng.randrange(40) : rng.randrange(150)]
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randint(1, 4))
        ]
        transforms, suffixes = [bwt.transform(shard) for shard in shards], []
        for shard, transform in zip(shards, transforms):
            shard_suffixes = [
                string[i : i + depth]
                for string in shard
                for i in range(len(string) + 1)
            ]
            suffixes += [shard_suffixes[position] for position in transform.positions]

        merged = bwt.merge([t.symbols for t in transforms], depth)

        merged_suffixes = [suffixes[row] for row in merged.interleave]
        assert merged_suffixes == sorted(suffixes)
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in pairwise(merged_suffixes)
        ]
        assert merged.common.tolist() == [0, *lcp_lengths]


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared = generate_text("shared", 200)[:400]
    short = generate_text("short", 200)[:399]
    texts = [
        f"<{shared}>",
        f"({shared})",
        f"<{short}>",
        f"({short})",
        shared[:200],
        shared[200:],
    ]
    actual_df = remove_repeats(
        table(spark, "documents", [make_document(*row) for row in enumerate(texts)])
    )
    expected_texts = [b"<>", b"()", *(text.encode() for text in texts[2:])]
    assert_rows(actual_df.select("doc_id", "kept"), enumerate(expected_texts))


def test_removes_exact_duplicates_and_passages_quoted_from_them(spark):
    quoted = generate_text("quoted", 600)
    other = generate_text("other", 600)
    texts = [quoted, quoted, f"<{quoted[1000:1400]}>", other, other, other]
    actual_df = remove_repeats(
        table(spark, "documents", [make_document(*row) for row in enumerate(texts)])
    )
    assert_rows(
        actual_df.select("doc_id", "kept"), enumerate([b"", b"", b"<>", b"", b"", b""])
    )


def test_handles_edge_cases_overlaps_and_split_multibyte_characters(spark):
    passage = generate_text("inner", 120)
    texts = ["a" * 400, "b" * 401, "cd" * 150_000, f"{passage}|{passage}"]
    texts += [f"é{passage}è", f"©{passage}ê"]
    rows = [*EDGE_CASE_DOCUMENTS, *(make_document(*row) for row in enumerate(texts))]
    assert_rows(
        remove_repeats(table(spark, "documents", rows)),
        brute_force_remove_repeats(rows, 400),
    )


@pytest.mark.parametrize("size", [1, 12, 50])
def test_splitting_skewed_anchors_finds_all_repeats(spark, size):
    rng = random.Random(size)
    common = generate_text("common", 30)
    noise = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    rows = [
        make_document(i, noise[i] + common[: rng.randrange(80)] + noise[-i])
        for i in range(100)
    ]
    actual_df = remove_repeats(table(spark, "documents", rows), size, crowd_limit=2)
    assert_rows(actual_df, brute_force_remove_repeats(rows, size))


def test_reports_shared_passage_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    long, short, unshared = (
        generate_text(*args) for args in [("long", 51), ("short", 50), ("own", 51)]
    )
    texts = [
        f"a {long} b",
        long.replace(" ", "\r\n"),
        f"a {short} b",
        short,
        f"{unshared} | {unshared}",
    ]
    corpus_dir = write_corpus(
        tmp_path, {"documents": [make_document(*row) for row in enumerate(texts)]}
    )
    actual_df = repeated_passages(spark, corpus_dir)
    assert_rows(
        actual_df.select(
            "doc_id", "n_removed", "n_shared_words", "has_repeated_passage"
        ),
        [
            (0, 0, 51, True),
            (1, 0, 51, True),
            *((doc_id, 0, 0, False) for doc_id in (2, 3, 4)),
        ],
    )


def test_shared_word_spans_in_edge_case_long_and_periodic_texts(spark):
    passage = generate_text("inner", 60)
    texts = [
        "ab " * 200_000 + passage,
        f"\t{passage}\x0b\x0c",
        passage.replace(" ", "\u00a0"),
    ]
    texts += ["ab " * 51, "ba " * 60, "cd " * 500]
    rows = [*EDGE_CASE_DOCUMENTS, *(make_document(*row) for row in enumerate(texts))]
    assert_repeats_and_shared_words(
        spark, [*rows, make_document(None, passage), make_document(906, passage)], 51
    )


@pytest.mark.parametrize("size", [1, 7, 51])
def test_shared_word_spans_are_complete_and_respect_document_boundaries(spark, size):
    rng = random.Random(size)
    base_words = rng.choices(["ab", "ba", "c", "é"], k=6000)
    rows = []
    for doc_id in range(150):
        start = rng.randrange(len(base_words))
        words = base_words[start : start + rng.randrange(160)]
        words.insert(rng.randrange(160), f"own{doc_id}")
        rows.append(
            make_document(
                doc_id, "".join(rng.choice([" ", " ", "\n\t"]) + word for word in words)
            )
        )
    assert_repeats_and_shared_words(spark, rows, size)


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    deduped_rows = brute_force_remove_repeats(rows, 400)
    shared_word_counts = [
        sum(span["end"] - span["start"] for span in spans)
        for spans in brute_force_shared_word_spans(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
            n,
            n > 0,
        )
        for (doc_id, size, spans, deduped_text), n in zip(
            deduped_rows, shared_word_counts
        )
    ]
    assert sum(row[3] for row in expected) > 50
    assert_rows(repeated_passages(spark, sample_dir), expected)
