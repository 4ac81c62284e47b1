"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position gets a non-zero code of ``radius + 1`` bits. There is one hash table per non-zero
vector of that length, and its mask keeps the positions whose code has an odd dot product with the
vector. For any ``radius`` codes, some vector has an even dot product with all of them, so two
fingerprints within the Hamming radius are equal under that table's mask. There are no false
negatives.

Exact duplicates share a fingerprint and are indexed once. An oversized bucket is split by applying
the same scheme recursively to its unmasked bits, which loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, iter_words
from tickloom.llm.components import connected_components, relabel
from tickloom.llm.rows import ROW_KEY, create_literal_df, wrap_with_row_key, row_key
from tickloom.sources.folders import materialize

SHINGLE_WORDS, RADIUS, HASH_SEED = 3, 2, 42

# The number of tables doubles with each additional bit of radius.
MAX_RADIUS = 5

# Maximum number of distinct fingerprints compared within one bucket.
BUCKET_LIMIT = 128

_BITS = 64
_SHINGLES_PER_CHUNK = 2**15
_BUCKET_KEY = ["mask", "masked"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half of the shingles. ASCII letters are
    lowercased, and words are joined by one space. Repeated shingles count each time. A text with
    too few words is a single shingle, and a text with no words returns zero.
    """
    words = iter_words(text.lower())
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    shingles = zip(
        *(
            islice(word_iter, offset, None)
            for offset, word_iter in enumerate(word_iters)
        )
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are
    null. Null texts and texts with no words have fingerprint zero and are matched like any other.
    Duplicate rows are preserved.
    """
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _assign_duplicate_groups(documents, shingle_words, radius).select(
        "doc_id",
        hex_digits.alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    is_canonical = F.struct(*ROW_KEY, "doc_id") == F.col("leader")
    canonical_keys = (
        _assign_duplicate_groups(documents, shingle_words, radius)
        .filter(is_canonical)
        .select(*ROW_KEY)
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    canonical_rows = wrap_with_row_key(documents).join(
        canonical_keys.distinct(), ROW_KEY
    )
    return (
        canonical_rows.withColumn("repeat_no", row_number)
        .filter("repeat_no = 1")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return (``left``, ``right``) edges connecting all distinct fingerprints within the radius.

    Each bucket emits a spanning forest of its matches, so it has fewer edges than members.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    # A bucket above this size has more free bits than the radius, so every split masks more bits.
    bucket_limit = max(bucket_limit, 2**radius)
    members = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks_to_split, final_entries = [0], None
    while masks_to_split:
        entries = _assign_buckets(members, masks_to_split, radius)
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > bucket_limit).drop("count")
        )
        within_limit = entries.join(oversized, _BUCKET_KEY, "left_anti")
        final_entries = (
            within_limit if final_entries is None else final_entries.union(within_limit)
        )
        masks_to_split = oversized.agg(F.collect_set("mask")).first()[0]
        if masks_to_split:
            members = materialize(
                entries.join(oversized, _BUCKET_KEY, "left_semi").distinct()
            )
    buckets = final_entries.repartition(*_BUCKET_KEY).sortWithinPartitions(*_BUCKET_KEY)
    return buckets.mapInArrow(
        partial(_link_buckets, radius=radius), "left bigint, right bigint"
    )


def covering_masks(base_mask: int, radius: int) -> set[int]:
    """Return the covering extensions of a signed 64-bit mask.

    For any ``radius`` bits outside ``base_mask``, at least one extension excludes them all.
    """
    free_bits = [position for position in range(_BITS) if not base_mask >> position & 1]
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit codes first, so no vector has an even dot product with every code in use.
    codes = sorted(vectors, key=int.bit_count)
    masks = set()
    for vector in vectors:
        mask = base_mask % 2**_BITS
        for index, position in enumerate(free_bits):
            mask |= (codes[index % len(codes)] & vector).bit_count() % 2 << position
        masks.add(int.from_bytes(mask.to_bytes(8), signed=True))
    return masks


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and ``leader``.

    ``leader`` holds the key and id of the group's canonical row.
    """
    simhash = map_texts(
        partial(fingerprint, shingle_words=shingle_words), "bigint", "text"
    )
    df = materialize(
        documents.select(*row_key(), "doc_id", simhash.alias("fingerprint"))
    )
    edges = link_fingerprints(materialize(df.select("fingerprint").distinct()), radius)
    labels = connected_components(edges)
    df = materialize(
        relabel(df.withColumn("component", F.col("fingerprint")), "component", labels)
    )
    row_ref = F.struct(*ROW_KEY, "doc_id")
    groups = df.groupBy("component").agg(
        F.min(row_ref).alias("leader"), F.count("*").alias("n")
    )
    canonical_keys = materialize(groups.filter("n > 1").drop("n"))
    joined = df.join(canonical_keys, "component", "left")
    return joined.withColumn("leader", F.coalesce("leader", row_ref))


def _assign_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each member to one bucket per covering extension of its mask."""
    extensions = create_literal_df(
        members.sparkSession,
        [
            {"mask": mask, "wider": sorted(covering_masks(mask, radius))}
            for mask in masks
        ],
        "mask:bigint,wider:array<bigint>",
    )
    entries = members.join(F.broadcast(extensions), "mask")
    entries = entries.select("fingerprint", F.explode("wider").alias("mask"))
    return entries.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from entries sorted by bucket.

    A bucket may span batches, so the last bucket of each batch is reprocessed with the next one.
    """
    carryover = np.empty((0, 3), np.int64)
    for batch in batches:
        new_entries = np.column_stack(
            [batch[name].to_numpy() for name in (*_BUCKET_KEY, "fingerprint")]
        )
        entries = np.concatenate([carryover, new_entries])
        buckets = np.diff(entries[:, :2], axis=0, prepend=0).any(axis=1).cumsum()
        fingerprints = entries[:, 2].copy()
        roots = _find_component_roots(fingerprints.view(np.uint64), buckets, radius)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"left": fingerprints[non_roots], "right": fingerprints[roots[non_roots]]}
        )
        carryover = entries[buckets == buckets[-1]]


def _find_component_roots(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> np.ndarray:
    """Return, for each entry, the lowest index in its connected component within its bucket."""
    roots = np.arange(len(fingerprints))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    indices, offset = roots.copy(), 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
            <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            root_pair = roots[matches], roots[matches + offset]
            np.minimum.at(roots, np.maximum(*root_pair), np.minimum(*root_pair))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        offset += 1
    return roots
