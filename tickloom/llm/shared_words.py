"""Find word sequences shared between texts, regardless of their length in bytes.

1. Every window of words has an *anchor* (minimizer), the minimum hash of its shorter n-grams.
   Equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*.
2. Passages whose anchor occurs in only one text cannot contain a match.
3. A passage that appears in multiple texts is a full match. Its duplicates collapse to one row.
4. The remaining passages are compared, window by window, with all distinct passages that have the
   same anchor. This groups by window hash, so a frequent anchor causes no pairwise explosion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    batch_by_size,
    chain_hashes,
    map_texts,
    rolling_reduce,
    iter_chunks,
    iter_rows,
)
from tickloom.llm.bloom import with_bloom_match
from tickloom.llm.rows import ROW_KEY
from tickloom.llm.text import merge_spans
from tickloom.sources.folders import materialize

MIN_WORDS = 51

_BYTES_PER_BATCH = 2**18

_PASSAGE_KEY = ["anchor", "digest"]
_WINDOW_KEY = ["anchor", "window_hash"]
_LOCATION_COLUMNS = [
    *ROW_KEY,
    "owner",
    "first_word",
    "n_words",
    "start",
    "size",
    *_PASSAGE_KEY,
]


def find_shared_word_spans(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find where each row key's ``data`` shares ``min_words`` consecutive words with another row.

    Words are runs of bytes separated by any kind or amount of ASCII whitespace. Returns the
    maximal ``spans`` as zero-based word offsets, only for row keys with a match. Repeats within a
    single text are ignored, but a duplicate row counts as a separate text.
    """
    locations = _find_candidate_passages(texts, min_words)
    first_location = F.min(F.struct(*ROW_KEY, "start", "size", "n_words")).alias(
        "place"
    )
    passages = materialize(
        locations.groupBy(*_PASSAGE_KEY).agg(_sole_owner(), first_location)
    )
    full_spans = passages.filter("owner IS NULL").select(
        *_PASSAGE_KEY, F.lit(0).alias("first"), F.col("place.n_words").alias("last")
    )
    windows = _build_candidate_windows(passages, texts, min_words)
    # All windows of a passage overlap, so its shared windows form a single span.
    partial_spans = (
        windows.filter("owner IS NOT NULL")
        .join(_find_shared_keys(windows, _WINDOW_KEY), _WINDOW_KEY, "left_semi")
        .groupBy(*_PASSAGE_KEY)
        .agg(F.min("first").alias("first"), (F.max("first") + min_words).alias("last"))
    )
    spans = locations.join(
        materialize(full_spans.union(partial_spans)), _PASSAGE_KEY
    ).select(
        *ROW_KEY,
        (F.col("first_word") + F.col("first")).alias("start"),
        (F.col("first_word") + F.col("last")).alias("end"),
    )
    return merge_spans(spans)


def _sole_owner() -> Column:
    """Aggregate a group to its only ``owner`` (text id), or null if it covers multiple texts."""
    has_single_owner = F.every(F.col("owner").isNotNull()) & (
        F.min("owner") == F.max("owner")
    )
    return F.when(has_single_owner, F.min("owner")).alias("owner")


def _find_shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        df.groupBy(*keys).agg(_sole_owner()).filter("owner IS NULL").select(*keys)
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the locations of passages whose anchor occurs in multiple texts."""
    # These ids distinguish duplicate rows. They are materialized immediately and never recomputed.
    texts_with_ids = texts.select(
        *ROW_KEY, F.monotonically_increasing_id().alias("owner"), "data"
    )
    schema = ", ".join(f"{name} bigint" for name in _LOCATION_COLUMNS)
    locations = materialize(
        texts_with_ids.mapInArrow(partial(_split_text_batches, window=window), schema)
    )
    return materialize(
        locations.join(_find_shared_keys(locations, ["anchor"]), "anchor", "left_semi")
    )


def _build_candidate_windows(
    passages: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return all window hashes for anchors with at least one passage that is not a full match."""
    pending_anchors = materialize(
        passages.filter("owner IS NOT NULL").select("anchor").distinct()
    )
    candidates = passages.join(pending_anchors, "anchor", "left_semi").select(
        *_PASSAGE_KEY, "owner", "place.*"
    )
    request = F.struct(*_PASSAGE_KEY, "owner", "start", "size")
    requests = materialize(
        candidates.groupBy(*ROW_KEY).agg(F.collect_list(request).alias("wanted"))
    )
    candidate_texts = with_bloom_match(texts, requests, "row_check").filter("may_match")
    joined = candidate_texts.join(requests, ROW_KEY).select("data", F.inline("wanted"))
    data = F.substring(
        "data", (F.col("start") + 1).cast("int"), F.col("size").cast("int")
    )
    hash_windows = partial(_hash_windows, window=window)
    # A Python UDF buffers its input rows, so they must not carry the full text for each passage.
    fetched = materialize(
        joined.select(*_PASSAGE_KEY, "owner", data.cast("string").alias("passage"))
    )
    hashes = F.posexplode(map_texts(hash_windows, "array<bigint>", "passage"))
    return materialize(
        fetched.select(*_PASSAGE_KEY, "owner", hashes.alias("first", "window_hash"))
    )


def _hash_ranges(data: bytes, starts: Iterable[int], ends: Iterable[int]) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_digest(data[start:end]) for start, end in zip(starts, ends)
    ]
    return np.frombuffer(b"".join(digests), np.int64)


def _hash_windows(passage: bytes, window: int) -> np.ndarray:
    words = passage.split()
    offsets = [0, *accumulate([len(word) + 1 for word in words])]
    return _hash_ranges(b" ".join(words) + b" ", offsets, offsets[window:])


def _find_words(text: bytes) -> np.ndarray:
    """Return three rows: word start offsets, end offsets and hashes used only to choose anchors."""
    byte_hashes = _hash_ranges(bytes(range(256)), range(256), range(1, 257)).copy()
    byte_hashes[[*range(0x09, 0x0E), 0x20]] = 0
    chunk_results, offset = [], 0
    for chunk in iter_chunks(text):
        values = byte_hashes.take(np.frombuffer(chunk, np.uint8))
        boundaries = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = np.diff(values.cumsum(out=values)[ends - 1], prepend=0)
        chunk_results.append([starts + offset, ends + offset, hashes])
        offset += len(chunk)
    return np.hstack(chunk_results)


def _choose_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is a third of the window size."""
    ngram_size = max(window // 3, 1)
    ngram_hashes = rolling_reduce(
        hashes.view(np.uint64), ngram_size, chain_hashes
    ).view(np.int64)
    return rolling_reduce(
        ngram_hashes,
        window - ngram_size + 1,
        lambda left, right, _: np.minimum(left, right),
    )


def _find_passage_boundaries(
    anchors: np.ndarray, first_words: np.ndarray, window: int
) -> np.ndarray:
    """Return the window indices where the anchor changes, a text starts or its end is overrun."""
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.union1d(
        changes, [first_words, np.maximum(first_words - window + 1, 0)]
    )
    # Periodic text keeps producing the same anchor, so split long runs to bound passage size.
    long_runs = np.flatnonzero(np.diff(boundaries) > window)
    split_points = [
        np.arange(boundaries[i] + window, boundaries[i + 1], window) for i in long_runs
    ]
    return np.sort(np.concatenate([boundaries, *split_points]))


def _split_passages(texts: Sequence[bytes], window: int) -> list[np.ndarray]:
    """Return each passage's text index, first word, word count, start, size, anchor and digest."""
    joined = b" ".join(texts)
    word_starts, word_ends, hashes = _find_words(joined)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first_words = np.searchsorted(word_starts, text_starts)
    anchors = _choose_anchors(hashes, window)
    boundaries = _find_passage_boundaries(anchors, first_words, window)
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] + window - 2
    text_indices = np.searchsorted(first_words, first_indices, "right") - 1
    in_bounds = last_indices < first_words[text_indices + 1]
    first_indices = first_indices[in_bounds]
    last_indices = last_indices[in_bounds]
    text_indices = text_indices[in_bounds]
    starts = word_starts[first_indices]
    ends = word_ends[last_indices]
    return [
        text_indices,
        first_indices - first_words[text_indices],
        last_indices - first_indices + 1,
        starts - text_starts[text_indices],
        ends - starts,
        anchors[first_indices],
        _hash_ranges(joined, starts.tolist(), ends.tolist()),
    ]


def _split_text_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(
        iter_rows(batches), lambda row: len(row[-1]) + 1, _BYTES_PER_BATCH
    ):
        *id_columns, texts = zip(*batch)
        text_indices, *passages = _split_passages(texts, window)
        yield pa.record_batch(
            [*np.array(id_columns)[:, text_indices], *passages], names=_LOCATION_COLUMNS
        )
