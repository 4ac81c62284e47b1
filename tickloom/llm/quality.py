"""Quality filtering with heuristic base rules and a likelihood ratio of hashed n-grams.

Two multinomials over hashed token unigrams and bigrams are estimated, one on trusted documents and
one on the whole corpus. A document's score is the mean log ratio of the two over its n-grams: near
or above zero if it resembles the trusted set, and far below if its n-grams are rare in that set.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    map_texts,
    broadcast_model,
    iter_chunks,
    iter_rows,
    to_utf8,
    iter_words,
)
from tickloom.llm.calibration import Calibration, calibrate
from tickloom.llm.rows import hash_fraction
from tickloom.operators.lookups import prepare_lookup_table

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# A token is a run of letters and digits, or a run of ASCII punctuation.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _BASE_COUNTS), "score double"]
)


@dataclass(frozen=True)
class BaseRules:
    """Word count and repetition thresholds that a document must meet regardless of its score."""

    min_words: int = 50
    max_repeat_percent: int = 50


@dataclass(frozen=True)
class QualityModel:
    """Trusted-to-raw log probability ratios per hash bucket, and the calibrated score threshold."""

    log_ratios: np.ndarray
    calibration: Calibration


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    buckets: int = 2**16,
    held_out_fraction: float = 0.3,
) -> QualityModel:
    """Estimate both multinomials from all documents and calibrate the threshold on held-out labels.

    ``labels`` has ``doc_id`` and ``quality``, 1 for a trusted document and 0 for a bad one. Null
    labels are ignored, and conflicts resolve to the lowest label. ``held_out_fraction`` of the
    labels are excluded from the trusted counts. The threshold is the score at which a held-out
    document that passes ``rules`` is equally likely to be good or bad. Unless those documents
    include both classes, every score is accepted.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    doc_labels = doc_labels.withColumn(
        "held_out", hash_fraction("doc_id") < held_out_fraction
    )
    texts = documents.select("doc_id", "text").join(
        prepare_lookup_table(doc_labels), "doc_id", "left"
    )
    log_ratios = _compute_log_ratios(texts, buckets)
    held_out = _with_quality_verdicts(
        texts.filter("held_out"), QualityModel(log_ratios, Calibration()), rules
    )
    label = F.when(~F.col("base_failed"), F.col("row.good")).alias("good")
    return QualityModel(log_ratios, calibrate(held_out.select("measures.score", label)))


def evaluate_quality(
    documents: DataFrame, model: QualityModel, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Compute quality metrics and filter flags for each row independently, regardless of its id.

    Words are split on ASCII whitespace. Returns ``doc_id`` and

    - ``n_words``, and ``word_chars``, the number of code points in those words;
    - ``n_symbols``, the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by repeated word trigrams;
    - ``score``, and ``good_probability``, its calibrated form;
    - ``base_failed``, and ``kept``, true if the row passes the rules and meets the score threshold.

    A null or empty text has all-zero metrics and fails the base rules.
    """
    return _with_quality_verdicts(
        documents.select("doc_id", "text"), model, rules
    ).select(
        "row.doc_id",
        *(f"measures.{name}" for name in _BASE_COUNTS),
        "base_failed",
        "kept",
        "measures.score",
        model.calibration.probability(F.col("measures.score")).alias(
            "good_probability"
        ),
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns and without a shuffle."""
    return (
        _with_quality_verdicts(documents, model, rules).filter("kept").select("row.*")
    )


def _with_quality_verdicts(
    documents: DataFrame, model: QualityModel, rules: BaseRules
) -> DataFrame:
    broadcast_ratios = broadcast_model(documents.sparkSession, model.log_ratios)
    metrics = map_texts(
        lambda text: (
            *_compute_base_counts(text),
            _score_text(text, broadcast_ratios.value),
        ),
        _METRICS_SCHEMA,
        "text",
    )
    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    fails_rules = (n_words < rules.min_words) | is_repetitive
    is_accepted = ~fails_rules & model.calibration.accepts(F.col("measures.score"))
    scored = documents.select(F.struct("*").alias("row"), metrics.alias("measures"))
    return scored.withColumns({"base_failed": fails_rules, "kept": is_accepted})


def _compute_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    flagged_texts = texts.select(to_utf8("text"), F.col("good") & ~F.col("held_out"))
    partial_counts = flagged_texts.mapInArrow(
        partial(_count_buckets, buckets=buckets),
        "bucket bigint, raw bigint, trusted bigint",
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "trusted").toArrow()
    bucket_ids, raw_counts, trusted_counts = (
        column.to_numpy() for column in totals.columns
    )
    raw = np.zeros(buckets)
    trusted = np.zeros(buckets)
    raw[bucket_ids], trusted[bucket_ids] = raw_counts, trusted_counts
    # Scale raw counts to the trusted total so that add-one smoothing affects both models equally,
    # and buckets too rare to distinguish them get a log ratio near zero.
    return np.log1p(trusted) - np.log1p(raw * trusted.sum() / max(raw.sum(), 1))


def _count_buckets(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    raw = np.zeros(buckets, np.int64)
    trusted = np.zeros(buckets, np.int64)
    for text, is_trusted in iter_rows(batches):
        bucket_ids = _ngram_buckets(text, buckets)
        np.add.at(raw, bucket_ids, 1)
        if is_trusted:
            np.add.at(trusted, bucket_ids, 1)
    nonzero_ids = np.flatnonzero(raw)
    yield pa.record_batch(
        {
            "bucket": nonzero_ids,
            "raw": raw[nonzero_ids],
            "trusted": trusted[nonzero_ids],
        }
    )


def _hash_tokens(tokens: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)


def _ngram_buckets(text: bytes, buckets: int) -> np.ndarray:
    unigrams = _hash_tokens(chain.from_iterable(map(_TOKEN.findall, iter_chunks(text))))
    bigrams = unigrams[:-1] * _HASH_FACTOR + unigrams[1:]
    return (np.concatenate([unigrams, bigrams]) >> 32).view(np.int64) % buckets


def _score_text(text: bytes, log_ratios: np.ndarray) -> float:
    bucket_ids = _ngram_buckets(text, len(log_ratios))
    return float(log_ratios[bucket_ids].sum()) / max(len(bucket_ids), 1)


def _compute_base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    word_hashes = _hash_tokens(iter_words(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(word_hashes),
        len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(word_hashes),
    )


def _count_repeat_words(word_hashes: np.ndarray) -> int:
    trigrams = (
        word_hashes[:-2] * _HASH_FACTOR + word_hashes[1:-1]
    ) * _HASH_FACTOR + word_hashes[2:]
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return np.count_nonzero(is_repeated)
