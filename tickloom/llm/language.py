"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's character n-grams by descending frequency. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own. N-grams have one to three
characters, come from a lower-cased run of letters, and may include the word boundary on either side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    CHUNK_BYTES,
    batch_by_size,
    map_texts,
    broadcast_model,
    iter_chunks,
    iter_rows,
    to_utf8,
)

UNDETERMINED = "und"

# More distinct labels than this indicates bad input, and the profiles would be too large to broadcast.
MAX_LANGUAGES = 1000

# Bits per code point when packing an n-gram into a single integer.
_CODE_BITS = 21

# A task flushes its partial counts once it buffers more than this many entries.
_MAX_BUFFERED_COUNTS = 2**20

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Profile entries for all languages, sorted by n-gram, with at most ``size`` per language."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def closest(self, text: bytes, document_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max possible distance``."""
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_size, self.size)]
        ]
        starts = np.searchsorted(self.ngrams, top_ngrams)
        match_counts = np.searchsorted(self.ngrams, top_ngrams, "right") - starts
        doc_ranks = np.repeat(np.arange(len(top_ngrams)), match_counts)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (starts + match_counts - match_counts.cumsum())[doc_ranks]
        )
        # A missing n-gram incurs the maximum penalty, ``size``. A match scores the penalty it avoids.
        match_scores = self.size - np.abs(self.ranks[entry_indices] - doc_ranks)
        scores = np.bincount(
            self.owners[entry_indices], match_scores, len(self.languages)
        )
        return self.languages[scores.argmax()], float(scores.max()) / (
            len(top_ngrams) * self.size
        )


def learn_profiles(examples: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking the n-grams in its examples' full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by shorter n-gram first, then by lower code points.
    """
    texts = examples.filter(F.col("lang").isNotNull()).select("lang", to_utf8("text"))
    partial_counts = texts.mapInArrow(
        _count_by_language, "lang string, ngram bigint, count bigint"
    )
    totals = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    ranked = totals.select(
        "lang", "ngram", F.row_number().over(rank_window).alias("rank")
    )
    entries = (
        ranked.filter(F.col("rank") <= size).limit(MAX_LANGUAGES * size + 1).toArrow()
    )
    entries = entries.sort_by("ngram")
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    ngrams = entries["ngram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), size, ngrams, language_indices, ranks)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Predict each row's language from its text. Return ``doc_id``, ``lang_pred`` and ``score``.

    Compares the ``document_size`` most frequent n-grams of the full text. Scores range from 0 to 1,
    and ties are broken by language name. The result is ``und`` with score 0 if the text is null or
    has no letters, or if ``profiles`` is empty.
    """
    broadcast_profiles = broadcast_model(documents.sparkSession, profiles)
    prediction = map_texts(
        lambda text: broadcast_profiles.value.closest(text, document_size),
        "lang_pred string, score double",
        "text",
    )
    return documents.select("doc_id", prediction.alias("closest")).select(
        "doc_id", "closest.*"
    )


def _extract_ngrams(chunk: bytes) -> np.ndarray:
    text = f" {chunk.decode(errors='replace').lower()} "
    characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    unigrams = np.where(is_letter, characters.view("<u4"), ord(" ")).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
    return np.concatenate(
        [
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


def _count_ngrams(text: bytes) -> NgramCounts:
    """Return the distinct n-grams of a text in ascending order, and their counts."""
    chunk_counts = (
        np.unique(_extract_ngrams(chunk), return_counts=True)
        for chunk in iter_chunks(text)
    )
    return reduce(_merge_counts, chunk_counts)


def _merge_counts(left: NgramCounts, right: NgramCounts) -> NgramCounts:
    ngrams, inverse = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    return ngrams, np.bincount(inverse, np.concatenate([left[1], right[1]])).astype(
        np.int64
    )


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, NgramCounts] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, (ngrams, counts) = totals.popitem()
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "ngram": ngrams, "count": counts})

    for row_batch in batch_by_size(
        iter_rows(batches), lambda row: len(row[1]) + 1, 8 * CHUNK_BYTES
    ):
        texts_by_language = defaultdict(list)
        for language, text in row_batch:
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            batch_counts = _count_ngrams(b" ".join(texts))
            totals[language] = (
                _merge_counts(totals[language], batch_counts)
                if language in totals
                else batch_counts
            )
        if sum(len(ngrams) for ngrams, _ in totals.values()) > _MAX_BUFFERED_COUNTS:
            yield from flush_counts()
    yield from flush_counts()
