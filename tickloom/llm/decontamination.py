"""Detect benchmark passages in training documents, allowing a few word substitutions.

A spaced seed is the hash of the words selected by a fixed mask at a given position. The masks
guarantee that, wherever substitutions occur in a window, at least one mask fits in the window and
skips them all. Both sides are joined on seed, and each hit is verified against the surrounding words.

Document seeds are prefiltered with a Bloom filter of the benchmark seeds. The filter has a bounded
size, so it can always be broadcast, and only the few seeds that pass it are shuffled.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bloom import with_bloom_match
from tickloom.llm.rows import ROW_KEY, wrap_with_row_key, row_key
from tickloom.llm.text import merge_spans, or_empty, extract_words
from tickloom.operators.lookups import prepare_lookup_table
from tickloom.sources.folders import materialize


def _hashed_positions(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks that detect every ``window``-word match with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed word and 0 an ignored word. Raises ``ValueError`` if the masks do
    not cover every combination of substitution positions.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        alignments = [
            {shift + offset for offset in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                alignment.isdisjoint(mismatch_positions) for alignment in alignments
            ):
                raise ValueError(f"no mask ignores the words at {mismatch_positions}")

    @property
    def shortest(self) -> int:
        """The minimum number of words needed to generate a seed."""
        return min(map(len, self.masks))

    @property
    def margin(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - self.shortest


def scan_contamination(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Report each document row's overlap with the ``text`` of the benchmark items.

    Words are sequences of letters and digits; case, punctuation and layout are ignored. A leak is
    a window of words that matches an item within the substitution limit of ``family``. Items
    shorter than the window must match exactly and in full. Items shorter than every mask are too
    short to indicate contamination and are ignored.

    Returns ``doc_id``, ``contaminated``, ``n_leaked_words``, the matched ``item_ids``, and the
    leaked ``spans`` as zero-based word offsets. Null and empty texts never match on either side.
    Duplicate items count once. Items with a null ID still flag a document but are omitted from
    ``item_ids``. Document IDs may be null or duplicated.
    """
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    leaks_df = merge_spans(
        _find_leaked_windows(documents, benchmark, family), item_ids.alias("item_ids")
    )
    joined_df = documents.select(*row_key(), "doc_id").join(leaks_df, ROW_KEY, "left")
    joined_df = joined_df.select("doc_id", or_empty("item_ids"), or_empty("spans"))
    n_leaked_words = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return joined_df.select(
        "doc_id",
        (F.size("spans") > 0).alias("contaminated"),
        n_leaked_words.alias("n_leaked_words"),
        "item_ids",
        "spans",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that :func:`scan_contamination` flags as contaminated, keeping all columns."""
    contaminated_df = (
        _find_leaked_windows(documents, benchmark, family).select(*ROW_KEY).distinct()
    )
    return (
        wrap_with_row_key(documents)
        .join(prepare_lookup_table(contaminated_df), ROW_KEY, "left_anti")
        .select("row.*")
    )


def _generate_seeds(texts_df: DataFrame, family: SeedFamily) -> DataFrame:
    """Generate one seed row per ``position`` and mask. ``words`` holds the null-padded word hashes."""
    padding = F.array_repeat(F.lit(None).cast("bigint"), family.margin)
    word_hashes = F.transform(extract_words("text"), lambda word: F.xxhash64(word))
    hashed_df = texts_df.withColumn(
        "words", F.concat(padding, word_hashes, padding)
    ).drop("text")
    hashed_df = hashed_df.withColumn("n_words", F.size("words") - 2 * family.margin)
    last_pos = F.col("n_words") - family.shortest
    positions_df = hashed_df.withColumn(
        "position", F.explode(F.when(last_pos >= 0, F.sequence(F.lit(0), last_pos)))
    )

    def get_word_hash(offset: int) -> Column:
        return F.get("words", F.col("position") + (family.margin + offset))

    seeds = [
        F.xxhash64(F.lit(mask_index), *map(get_word_hash, _hashed_positions(mask)))
        for mask_index, mask in enumerate(family.masks)
    ]
    return positions_df.withColumn("seed", F.explode(F.array(*seeds)))


def _find_leaked_windows(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return verified windows (row key, ``start``, ``end``, ``item_ids``), including duplicates."""
    context = F.slice("words", F.col("position") + 1, family.margin + family.window)
    width = F.least("n_words", F.lit(family.window))
    # Group items that share a phrase, such as a common prompt, into one row to avoid join fan-out.
    item_seeds_df = materialize(
        _generate_seeds(benchmark.select("item_id", "text"), family)
        .groupBy("seed", context.alias("expected"), width.alias("width"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    document_seeds_df = _generate_seeds(documents.select(*row_key(), "text"), family)
    hits_df = (
        with_bloom_match(document_seeds_df, item_seeds_df, "seed")
        .filter("may_match")
        .select(*ROW_KEY, "position", "seed", context.alias("found"))
        .join(item_seeds_df, "seed")
    )
    # Comparisons with padding yield null, which filters out windows that extend past either text.
    mismatches = F.zip_with(
        "found", "expected", lambda left, right: (left != right).cast("int")
    )
    windows_df = hits_df.withColumn("differing", mismatches).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(family.margin)))
    )
    window_mismatches = F.slice("differing", F.col("shift") + 1, "width")
    n_substitutions = F.aggregate(window_mismatches, F.lit(0), operator.add)
    max_substitutions = F.when(
        F.col("width") == family.window, family.substitutions
    ).otherwise(0)
    start = F.col("position") + F.col("shift") - family.margin
    return windows_df.filter(n_substitutions <= max_substitutions).select(
        *ROW_KEY,
        start.alias("start"),
        (start + F.col("width")).alias("end"),
        "item_ids",
    )
