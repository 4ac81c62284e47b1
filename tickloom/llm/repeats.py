"""Exact substring deduplication: remove every long byte string that repeats in a corpus.

Repeats are the intervals of a merged Burrows-Wheeler index whose suffixes share a long prefix. An
index of the whole corpus would not fit in one task, so the corpus is first partitioned by content:

1. Every window of the repeat length has an *anchor* (minimizer), the minimum hash of its shorter
   substrings. Equal windows have equal anchors. Consecutive windows with the same anchor form a
   *passage*.
2. Passages whose anchor occurs only once cannot contain a repeat. The rest are deduplicated and
   fetched once with their occurrence count, so a large group of duplicates becomes one row.
3. Each task takes the passages for a batch of anchors, computes the BWT in shards, merges the
   shards and extracts the repeated intervals. An anchor whose passages all have duplicates needs
   no index, since each passage is repeated in full.
4. A skewed anchor, one with too many distinct passages, is repartitioned by longer substrings and
   finally by the whole window. This bounds the size of every index without missing any repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    batch_by_size,
    chain_hashes,
    rolling_reduce,
    iter_rows,
    to_utf8,
)
from tickloom.llm.bloom import with_bloom_match
from tickloom.llm.bwt import find_repeat_starts
from tickloom.llm.rows import ROW_KEY, row_key
from tickloom.llm.shared_words import find_shared_word_spans
from tickloom.llm.text import merge_spans, or_empty
from tickloom.sources.folders import materialize

MIN_BYTES = 400

# Maximum number of distinct passages per anchor that are indexed together.
MAX_PASSAGES_PER_ANCHOR = 1000

# Approximate passage bytes per index, and the number of shards per index.
_INDEX_BYTES, _SHARDS = 2**15, 2

_WINDOWS_PER_CHUNK = 2**18
_PASSAGES_PER_BATCH = 2**16

# The first 128 bits of a passage's SHA-256.
_DIGEST = ["digest_high", "digest_low"]
_PASSAGE_COLUMNS = [
    *ROW_KEY,
    "copies",
    "start",
    "size",
    "anchor",
    *_DIGEST,
    "anchor_count",
]
_SPAN_COLUMNS = [*_DIGEST, "first", "last"]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd_limit: int = MAX_PASSAGES_PER_ANCHOR,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across texts, including overlapping ones. Substrings
    never cross text boundaries and are matched against the input, not what remains after removal.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets,
    and the remaining bytes as ``kept``. That column is binary because a span boundary may split a
    character. Null text is treated as empty. A duplicate row counts as a second occurrence, and
    ids may be null or non-unique.

    A copied paragraph of short words can stay under ``min_bytes``. Setting ``min_words`` adds a
    ``shared_spans`` column with the word offsets where a text shares that many consecutive words
    with another text. It does not affect what is removed.
    """
    texts = documents.select(*row_key(), "doc_id", to_utf8("text").alias("data"))
    anchor_sizes = sorted(
        {max(min_bytes // 5, 1), min_bytes - min_bytes // 25, min_bytes}
    )
    weighted = texts.select(*ROW_KEY, F.lit(1).alias("copies"), "data")
    spans = materialize(
        merge_spans(
            _find_repeated_spans(weighted, min_bytes, anchor_sizes, crowd_limit)
        )
    )
    extra_columns = []
    if min_words is not None:
        shared_spans = find_shared_word_spans(texts, min_words).withColumnRenamed(
            "spans", "shared_spans"
        )
        spans = materialize(spans.join(shared_spans, ROW_KEY, "full"))
        extra_columns = ["shared_spans"]
    probed = with_bloom_match(texts, spans, "row_check")
    joined = (
        probed.filter("may_match")
        .join(spans, ROW_KEY, "left")
        .unionByName(probed.filter("NOT may_match"), allowMissingColumns=True)
        .select("doc_id", "data", or_empty("spans"), *map(or_empty, extra_columns))
    )
    n_bytes = F.length("data").cast("bigint").alias("n_bytes")
    return joined.select(
        "doc_id", n_bytes, "spans", _text_outside_spans().alias("kept"), *extra_columns
    )


def _text_outside_spans() -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("data"))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring("data", start + 1, end - start)
    )
    # array_join only accepts strings. The casts preserve the underlying bytes.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], crowd_limit: int
) -> DataFrame:
    """Find the repeated spans in each row key's ``data``, which occurs ``copies`` times."""
    locations = _find_candidate_passages(texts, window, anchor_sizes[0])
    distinct_passages = _deduplicate_passages(locations)
    full_spans = distinct_passages.filter("all_copied").select(
        *_DIGEST, F.lit(0), "size"
    )
    passages = _fetch_passage_bytes(distinct_passages.filter("NOT all_copied"), texts)
    is_skewed = (F.col("crowd") > crowd_limit) & F.lit(len(anchor_sizes) > 1)
    spans = (
        passages.filter(~is_skewed)
        .select("anchor", *_DIGEST, "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_passages, window=window), _bigint_schema(_SPAN_COLUMNS)
        )
    )
    skewed = (
        passages.filter(is_skewed)
        .select(*_DIGEST, "copies", "data")
        .toDF(*texts.columns)
    )
    if not skewed.isEmpty():
        spans = spans.union(
            _find_repeated_spans(skewed, window, anchor_sizes[1:], crowd_limit)
        )
    return locations.join(materialize(spans.union(full_spans)), _DIGEST).select(
        *ROW_KEY,
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("end"),
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_size: int
) -> DataFrame:
    """Return the locations of passages whose anchor may belong to a repeat."""
    split_batches = partial(_split_text_batches, window=window, anchor_size=anchor_size)
    locations = materialize(
        texts.mapInArrow(split_batches, _bigint_schema(_PASSAGE_COLUMNS))
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.expr("sum(copies * anchor_count) AS uses")
    )
    repeated_anchors = materialize(anchor_counts.filter("uses > 1").select("anchor"))
    return materialize(locations.join(repeated_anchors, "anchor", "left_semi"))


def _deduplicate_passages(locations: DataFrame) -> DataFrame:
    """Return one location per distinct passage.

    ``copies`` counts its occurrences and ``crowd`` counts the distinct passages with its anchor.
    """
    distinct_passages = materialize(
        locations.groupBy(*_DIGEST, "anchor")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*ROW_KEY, "start", "size")).alias("place"),
        )
        .select(*_DIGEST, "anchor", "copies", "place.*")
    )
    anchor_stats = distinct_passages.groupBy("anchor").agg(
        F.count("*").alias("crowd"), F.expr("min(copies) > 1 AS all_copied")
    )
    return materialize(distinct_passages.join(materialize(anchor_stats), "anchor"))


def _fetch_passage_bytes(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each distinct passage's location with its bytes from the source text."""
    request = F.struct(*_DIGEST, "anchor", "copies", "crowd", "start", "size")
    requests = passages.groupBy(*ROW_KEY).agg(F.collect_list(request).alias("wanted"))
    candidate_texts = with_bloom_match(texts, passages, "row_check").filter("may_match")
    joined = candidate_texts.join(requests, ROW_KEY).select("data", F.inline("wanted"))
    data = F.substring(
        "data", (F.col("start") + 1).cast("int"), F.col("size").cast("int")
    )
    return materialize(
        joined.select(*_DIGEST, "anchor", "copies", "crowd", data.alias("data"))
    )


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _split_passages(text: bytes, window: int, anchor_size: int) -> np.ndarray:
    """Return a row per passage: start, size, anchor, digest and the anchor's count in the text."""
    hashes_per_window = window - anchor_size + 1
    hashes = rolling_reduce(
        np.frombuffer(text, np.uint8).astype(np.uint64), anchor_size, chain_hashes
    )
    anchors = rolling_reduce(
        hashes, hashes_per_window, lambda left, right, _: np.minimum(left, right)
    )
    boundaries = [
        0,
        *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
        len(anchors),
    ]
    # Periodic text keeps producing the same anchor, so split long runs to bound passage size.
    runs = [
        (start, min(start + hashes_per_window, run_end))
        for run_start, run_end in zip(boundaries, boundaries[1:])
        for start in range(run_start, run_end, hashes_per_window)
    ]
    passages = [text[start : end + window - 1] for start, end in runs]
    digests = b"".join([hashlib.sha256(passage).digest()[:16] for passage in passages])
    starts, ends = np.array(runs).T
    # If a passage contains two equal windows, its anchor occurs at least twice.
    passage_anchors = anchors[starts]
    sorted_hashes = np.sort(hashes[hashes <= passage_anchors.max()])
    counts = np.searchsorted(sorted_hashes, passage_anchors, "right") - np.searchsorted(
        sorted_hashes, passage_anchors
    )
    return np.column_stack(
        [
            starts,
            ends - starts + window - 1,
            passage_anchors.view(np.int64),
            np.frombuffer(digests, np.int64).reshape(-1, 2),
            counts,
        ]
    )


def _split_text_batches(
    batches: Iterable[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    def iter_passage_chunks() -> Iterator[tuple[list[int], np.ndarray]]:
        for *metadata, text in iter_rows(batches):
            for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
                end = offset + _WINDOWS_PER_CHUNK + window - 1
                passages = _split_passages(text[offset:end], window, anchor_size)
                passages[:, 0] += offset
                yield metadata, passages

    for batch in batch_by_size(
        iter_passage_chunks(), lambda chunk: len(chunk[1]), _PASSAGES_PER_BATCH
    ):
        chunk_metadata, passages = zip(*batch)
        metadata_rows = np.repeat(
            chunk_metadata, [len(chunk) for chunk in passages], axis=0
        )
        columns = [*metadata_rows.T, *np.concatenate(passages).T]
        yield pa.record_batch(columns, names=_PASSAGE_COLUMNS)


def _search_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans within passages. The input must be sorted by anchor."""
    by_anchor = (
        list(set(rows)) for _, rows in groupby(iter_rows(batches), itemgetter(0))
    )
    for batch in batch_by_size(
        by_anchor, lambda rows: sum(len(row[-1]) for row in rows), _INDEX_BYTES
    ):
        passages = [row for rows in batch for row in rows]
        # Adjacent passages are very similar. Shard round-robin so only the merge compares them.
        shards = [
            passages[index::_SHARDS] for index in range(min(_SHARDS, len(passages)))
        ]
        _, digest_high, digest_low, copies, _ = zip(
            *(row for shard in shards for row in shard)
        )
        strings = [[row[-1] for row in shard] for shard in shards]
        passage_ids, starts = find_repeat_starts(strings, copies, window)
        is_span_start = (np.diff(passage_ids, prepend=-1) != 0) | (
            np.diff(starts, prepend=0) > window
        )
        digests = [
            np.array(half)[passage_ids[is_span_start]]
            for half in (digest_high, digest_low)
        ]
        ends = starts[np.roll(is_span_start, -1)] + window
        yield pa.record_batch(
            [*digests, starts[is_span_start], ends], names=_SPAN_COLUMNS
        )
