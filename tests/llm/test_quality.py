"""Test base quality metrics against a reference and the quality model against held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    index_by_id,
    make_document,
    generate_text,
    read_rows,
    table,
    with_extra_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan
from tickloom.llm.calibration import Calibration, calibrate
from tickloom.llm.quality import drop_low_quality, fit_quality_model, evaluate_quality
from tickloom.llm.queries import quality_verdicts, read_corpus_table


def base_measures(row: tuple) -> tuple:
    text = row[1] or ""
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        row[0],
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_metrics_match_reference_on_sample_data(spark, sample_dir):
    actual_df = quality_verdicts(spark, sample_dir)
    expected = map(base_measures, read_rows(sample_dir, "documents"))
    assert_rows(actual_df.select(actual_df.columns[:7]), expected)


def test_falls_back_to_base_rules_without_labels(spark):
    repeated_text = f"{generate_text('twice', 15)} " * 2
    texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        repeated_text + generate_text(3, 30),
        repeated_text + generate_text(4, 29),
        "a a a a",
    ]
    texts += ["<b>#\n \n \n<b>#\n<b># \x1c\x85"]
    rows = [*EDGE_CASE_DOCUMENTS, *(make_document(*row) for row in enumerate(texts))]
    documents_df = table(spark, "documents", rows)
    labels_df = table(spark, "labels", [(None, 1, 0), (1, None, None)])
    model = fit_quality_model(documents_df, labels_df)

    expected = [(*metrics, not metrics[-1]) for metrics in map(base_measures, rows)]
    assert_rows(
        evaluate_quality(documents_df, model).drop("score", "good_probability"),
        expected,
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_rows(
        filtered_df,
        with_extra_columns(
            row for row, evaluation in zip(rows, expected) if evaluation[-1]
        ),
    )


def test_model_classifies_held_out_documents(spark, large_sample_dir):
    documents_df = read_corpus_table(spark, large_sample_dir, "documents")
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    model = fit_quality_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    predictions = index_by_id(evaluate_quality(documents_df, model))
    confusion_matrix = Counter(
        (quality, predictions[doc_id]["kept"])
        for doc_id, quality, _ in read_rows(large_sample_dir, "labels")
        if doc_id % 2 and not predictions[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_calibration_recovers_logistic_parameters(spark):
    rng = random.Random(1)
    scores = [rng.uniform(-2, 2) for _ in range(20_000)]
    rows = [
        (score, int(rng.random() < 1 / (1 + math.exp(1 - 3 * score))))
        for score in scores
    ]
    examples_df = make_df(spark, rows, "score double, y int").selectExpr(
        "score", "y = 1 AS good"
    )
    fitted = calibrate(examples_df)
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.15)
    assert calibrate(examples_df.filter("good")) == Calibration()
    assert calibrate(examples_df.selectExpr("-score AS score", "good")) == Calibration()
