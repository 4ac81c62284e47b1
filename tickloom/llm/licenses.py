"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression over binary word unigram and bigram features predicts each
paragraph's licence family, or unknown. The families are trained on augmented templates, and the
unknown class on hard negatives and corpus paragraphs. A temperature and an unknown-class offset
are then calibrated on held-out examples. A prediction is confirmed only if the paragraph also
contains most of the bigrams in one of that family's templates.

The vocabulary comes only from the reference texts, so the model stays small for any corpus.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.license_texts import (
    HARD_NEGATIVES,
    RIGHTS_RESERVED_NOTICE,
    CONTEXT_TEXTS,
    TEMPLATES,
)
from tickloom.llm.rows import (
    ROW_KEY,
    typed_literal,
    create_literal_df,
    hash_fraction,
    row_key,
)
from tickloom.llm.text import or_empty, extract_words
from tickloom.sources.folders import materialize

UNKNOWN = "unknown"

# Minimum fraction of a template's bigrams that must match to confirm a prediction.
MIN_SIMILARITY = 0.6

# A paragraph ends at a blank line, or at the end of a line that ends a sentence.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"

# Augmented examples per reference text, and their word dropout rate.
_VARIANTS, _DROPPED_SHARE = 42, 0.05
_HELD_OUT_SHARE = 0.2

# N-grams found in more than both this fraction and this count of negative samples are uninformative.
_COMMON_SHARE, _COMMON_COUNT = 0.02, 20

_PENALTY = 3e-5
_LEARNING_RATE = 0.15
_DESCENT_STEPS = 150

_TEMPERATURES = [0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier. ``families`` lists its classes, starting with unknown.

    ``weights`` holds an array of per-class weights for each ``ngram``. Each entry in ``templates``
    has a ``family``, its ``text``, and its word bigrams in ``pairs``.
    """

    families: list[str]
    weights: DataFrame
    intercepts: list[float]
    templates: list[dict]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def fit_license_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_paragraphs: int = 2000,
) -> LicenseModel:
    """Train on each family's ``templates`` and up to ``sample_paragraphs`` corpus paragraphs.

    Sampling is hash-based. Sampled paragraphs that resemble a template are excluded, and the
    rest are labelled unknown. The corpus may be empty.
    """
    families = [UNKNOWN, *templates]
    reference_texts = [
        {"family": family, "text": text}
        for family, texts in {**templates, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    references = create_literal_df(
        documents.sparkSession, reference_texts, "family:string,text:string"
    )
    references = _with_ngrams(references, _words("text"))
    reference_rows = references.collect()
    ngrams = {ngram for row in reference_rows for ngram in row["ngrams"]}

    negatives = _sample_negative_paragraphs(
        documents, _build_templates(reference_rows, ngrams), sample_paragraphs
    )
    vocabulary = ngrams - _find_common_ngrams(negatives, ngrams)
    examples = _build_training_examples(references, negatives, families)
    weights, intercepts = _fit_classifier(
        examples.filter("NOT held_out"), sorted(vocabulary), families
    )
    model = LicenseModel(
        families, weights, intercepts, _build_templates(reference_rows, vocabulary)
    )
    return _calibrate_model(model, examples.filter("held_out"))


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Classify every paragraph and summarise the licences detected in each row.

    Returns ``doc_id`` and

    - ``findings``: one entry per paragraph with a predicted family, holding the zero-based
      ``paragraph_no``, ``family``, calibrated ``probability``, nearest ``template``, its
      ``similarity`` and a ``confirmed`` flag set when that reaches ``min_similarity``;
    - ``licenses``: the confirmed families, sorted;
    - ``license``: the most probable confirmed family (earliest on ties), or ``unknown``.

    Null and empty texts have no findings. Duplicate rows and null or duplicate ids are allowed.
    """
    paragraphs = _with_ngrams(_split_paragraphs(documents), _words("paragraph")).drop(
        "paragraph"
    )
    scored = _with_probabilities(
        _compute_logits(paragraphs, model),
        F.lit(model.temperature),
        F.lit(model.unknown_offset),
    ).withColumn("probability", F.array_max("probabilities"))
    best_position = F.array_position("probabilities", F.col("probability")).cast("int")
    family = F.element_at(typed_literal(model.families, "array<string>"), best_position)
    predictions = scored.withColumn("family", family).filter(F.col("family") != UNKNOWN)

    family_templates = F.filter(
        _template_array(model.templates),
        lambda template: template.family == F.col("family"),
    )
    matches = predictions.withColumn("nearest", _nearest_template(family_templates))
    finding = F.struct(
        "paragraph_no",
        "family",
        "probability",
        "nearest.template",
        "nearest.similarity",
        (F.col("nearest.similarity") >= min_similarity).alias("confirmed"),
    )
    findings = matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    document_findings = documents.select(*row_key(), "doc_id").join(
        findings, ROW_KEY, "left"
    )
    return _summarize_findings(document_findings.select("doc_id", or_empty("findings")))


def _summarize_findings(df: DataFrame) -> DataFrame:
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    sort_keys = F.transform(
        confirmed,
        lambda finding: F.struct(
            -finding.probability, finding.paragraph_no, finding.family.alias("family")
        ),
    )
    return df.select(
        "doc_id",
        F.coalesce(F.array_min(sort_keys).family, F.lit(UNKNOWN)).alias("license"),
        F.sort_array(F.array_distinct(confirmed.family)).alias("licenses"),
        "findings",
    )


def _words(text: Column | str) -> Column:
    """Extract words without digits, since versions and years do not identify the family."""
    return extract_words(text, digits=False)


def _with_ngrams(df: DataFrame, words: Column) -> DataFrame:
    """Add an ``ngrams`` column with the unigrams and space-joined bigrams of ``words``."""
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    ngrams = F.concat("words", F.array_compact(bigrams))
    return df.withColumn("words", words).withColumn("ngrams", ngrams).drop("words")


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph_no", "paragraph"
    )
    return documents.select(*row_key(), "text").select(*ROW_KEY, paragraphs)


def _build_templates(reference_rows: Sequence, vocabulary: set[str]) -> list[dict]:
    return [
        {
            "family": row["family"],
            "text": row["text"],
            "pairs": sorted(
                ngram for ngram in vocabulary & set(row["ngrams"]) if " " in ngram
            ),
        }
        for row in reference_rows
        if row["family"] != UNKNOWN
    ]


def _template_array(templates: list[dict]) -> Column:
    return typed_literal(
        templates, "array<struct<family:string,text:string,pairs:array<string>>>"
    )


def _nearest_template(templates: Column) -> Column:
    """Return the best template by the fraction, then the count, of its bigrams in ``ngrams``."""

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template.pairs, "ngrams"))
        similarity = overlap / F.greatest(F.size(template.pairs), F.lit(1))
        return F.struct(
            similarity.alias("similarity"), overlap, template.text.alias("template")
        )

    return F.array_max(F.transform(templates, score_template))


def _sample_negative_paragraphs(
    documents: DataFrame, templates: list[dict], limit: int
) -> DataFrame:
    sampled_docs = documents.filter(
        hash_fraction("doc_id", "text") * documents.count() < limit
    )
    example_id = F.xxhash64(*ROW_KEY, "paragraph_no").alias("example")
    paragraphs = (
        _split_paragraphs(sampled_docs)
        .select(example_id, "paragraph")
        .orderBy("example")
        .limit(limit)
    )
    sample = materialize(
        _with_ngrams(materialize(paragraphs), _words("paragraph")).drop("paragraph")
    )
    return materialize(
        sample.filter(_nearest_template(_template_array(templates)).similarity < 0.5)
    )


def _find_common_ngrams(negatives: DataFrame, candidates: set[str]) -> set[str]:
    matched_ngrams = F.array_intersect(
        typed_literal(sorted(candidates), "array<string>"), "ngrams"
    )
    counts = (
        negatives.select(F.explode(matched_ngrams).alias("ngram"))
        .groupBy("ngram")
        .count()
    )
    threshold = max(_COMMON_COUNT, _COMMON_SHARE * negatives.count())
    return {row["ngram"] for row in counts.filter(F.col("count") > threshold).collect()}


def _build_training_examples(
    references: DataFrame, negatives: DataFrame, families: list[str]
) -> DataFrame:
    """Build labelled ``ngrams`` from negatives and references augmented with dropout and context."""
    variant = F.col("variant")
    retained_words = F.filter(
        _words("text"), lambda _, i: hash_fraction("text", variant, i) >= _DROPPED_SHARE
    )
    context = F.get(
        typed_literal(CONTEXT_TEXTS, "array<string>"),
        variant % (len(CONTEXT_TEXTS) + 1),
    )
    context = F.coalesce(
        context, F.when(F.col("family") != UNKNOWN, RIGHTS_RESERVED_NOTICE), F.lit("")
    )
    variants = references.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS)))
    )
    variants = _with_ngrams(variants, F.concat(_words(context), retained_words))
    corpus_context = negatives.groupBy(
        F.pmod("example", F.lit(_VARIANTS // 2)).alias("variant")
    ).agg(F.min_by("ngrams", "example").alias("prose"))
    # Hold out all variants of a hard negative together, so that calibration uses unseen ones.
    split_key = F.xxhash64("text", F.when(F.col("family") != UNKNOWN, variant))
    augmented = variants.join(F.broadcast(corpus_context), "variant", "left").select(
        F.xxhash64("text", variant).alias("example"),
        F.concat("ngrams", or_empty("prose")).alias("ngrams"),
        "family",
        split_key.alias("fold"),
    )
    examples = augmented.union(
        negatives.select("example", "ngrams", F.lit(UNKNOWN), "example")
    )
    label = (
        F.array_position(typed_literal(families, "array<string>"), F.col("family")) - 1
    )
    is_held_out = hash_fraction("fold") < _HELD_OUT_SHARE
    return materialize(
        examples.withColumns({"label": label.cast("int"), "held_out": is_held_out})
    )


def _fit_classifier(
    examples: DataFrame, vocabulary: list[str], families: list[str]
) -> tuple[DataFrame, list[float]]:
    """Fit the weights and intercepts on the driver, as there are only a few thousand examples."""
    matched_ngrams = F.array_intersect(
        typed_literal(vocabulary, "array<string>"), "ngrams"
    )
    rows = sorted(examples.select("example", "label", matched_ngrams).collect())
    ngram_to_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    features = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
    for row_index, (*_, ngrams) in enumerate(rows):
        features[row_index, [*map(ngram_to_index.get, ngrams), -1]] = 1
    targets = np.eye(len(families), dtype=np.float32)[[row["label"] for row in rows]]
    *weights, intercepts = (
        _softmax_regression(features, targets).astype(float).round(3).tolist()
    )
    weights_df = create_literal_df(
        examples.sparkSession,
        [
            {"ngram": ngram, "weights": ngram_weights}
            for ngram, ngram_weights in zip(vocabulary, weights)
        ],
        "ngram:string,weights:array<double>",
    )
    return materialize(weights_df), intercepts


def _softmax_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised log loss using Adam with linear learning rate decay."""
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], targets.shape[1]), np.float32
    )
    for step in range(_DESCENT_STEPS):
        logits = features @ weights
        exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        gradient = features.T @ errors / len(features) + _PENALTY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * (1 - step / _DESCENT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return weights


def _compute_logits(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Compute ``logits`` and in-vocabulary ``ngrams``, grouped by all other columns.

    Paragraphs with no in-vocabulary n-grams are implicitly unknown and are dropped. The rest are
    shuffled once, as one compact row each.
    """
    group_keys = paragraphs.drop("ngrams").columns

    def join_weights(df: DataFrame) -> DataFrame:
        # With a plain explode, Spark would infer a size filter that recomputes the n-grams.
        ngrams = df.select(*group_keys, F.explode_outer("ngrams").alias("ngram"))
        return ngrams.join(F.broadcast(model.weights), "ngram")

    matched_ngrams = (
        join_weights(paragraphs)
        .groupBy(*group_keys)
        .agg(F.collect_set("ngram").alias("ngrams"))
    )
    logits = [
        F.sum(F.col("weights")[i]) + bias for i, bias in enumerate(model.intercepts)
    ]
    by_paragraph = join_weights(
        matched_ngrams.withColumn("ngrams", F.sort_array("ngrams"))
    ).groupBy(*group_keys)
    return by_paragraph.agg(
        F.array(*logits).alias("logits"), F.collect_list("ngram").alias("ngrams")
    )


def _with_probabilities(
    df: DataFrame, temperature: Column, unknown_offset: Column
) -> DataFrame:
    """Add a ``probabilities`` column with the calibrated softmax of ``logits``."""

    def exponentiate_logit(logit: Column, class_index: Column) -> Column:
        shifted = (
            logit + F.when(class_index == 0, unknown_offset).otherwise(0) - F.col("top")
        )
        return F.exp(shifted / temperature)

    steps = {
        "top": F.array_max("logits"),
        "odds": F.transform("logits", exponentiate_logit),
        "total": F.aggregate("odds", F.lit(0.0), operator.add),
        "probabilities": F.transform(
            "odds", lambda exp_logit: exp_logit / F.col("total")
        ),
    }
    # A generator evaluates each step once. Spark would inline a plain column into the next lambda.
    for name, expr in steps.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Return the model with the temperature and unknown offset that minimise held-out log loss."""
    grid = [
        {"temperature": temperature, "unknown_offset": offset}
        for temperature in _TEMPERATURES
        for offset in _UNKNOWN_OFFSETS
    ]
    params = F.inline(
        typed_literal(grid, "array<struct<temperature:double,unknown_offset:double>>")
    )
    trials = _compute_logits(
        held_out.select("example", "label", "ngrams"), model
    ).select("*", params)
    trials = _with_probabilities(trials, F.col("temperature"), F.col("unknown_offset"))
    loss = -F.avg(F.log(F.get("probabilities", "label")))
    losses = trials.groupBy("temperature", "unknown_offset").agg(loss.alias("loss"))
    best_params = (
        losses.orderBy("loss", "temperature", "unknown_offset").drop("loss").first()
    )
    return replace(model, **best_params.asDict())
