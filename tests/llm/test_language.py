"""Tests for out-of-place distances against a reference implementation, and held-out accuracy."""

from __future__ import annotations

import zlib
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    index_by_id,
    make_document,
    read_rows,
    table,
    write_corpus,
)
from tests.support import assert_rows, group_by_key
from tickloom.llm.language import identify_languages, learn_profiles
from tickloom.llm.queries import predicted_languages

EXAMPLES = [
    make_document(1, "The weather there is rather warm, they think.", "en"),
    make_document(2, "Schöne Grüße aus der schönen Schweiz!", "de"),
    make_document(3, "Привет, как проходит праздник?", "ru"),
    make_document(4, "12 34", "xx"),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def build_ngram_profile(text: str, size: int) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    counts = Counter()
    for word, frequency in Counter(words).items():
        for n in (1, 2, 3):
            for start in range(len(word) + 3 - n):
                counts[f" {word} "[start : start + n]] += frequency
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predictions_match_reference_out_of_place_distance(spark):
    rows = EXAMPLES + EDGE_CASE_DOCUMENTS
    lang_profiles = {
        lang: profile
        for lang, lang_rows in group_by_key(rows, lambda row: row[2]).items()
        if lang
        and (
            profile := build_ngram_profile(
                " ".join(row[1] or "" for row in lang_rows), 200
            )
        )
    }

    def predict_language(text: str | None) -> tuple[str, float]:
        doc_profile = build_ngram_profile(text or "", 60)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 200
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in lang_profiles.items()
        )
        return (
            (lang, 1 - distance / (200 * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )

    documents = table(spark, "documents", rows)
    result = identify_languages(documents, learn_profiles(documents, 200), 60)
    assert_rows(result, [(row[0], *predict_language(row[1])) for row in rows])


def test_language_is_undetermined_without_labelled_examples(spark):
    profiles = learn_profiles(
        table(spark, "documents", [make_document(1, "unlabelled", None)])
    )
    result = identify_languages(table(spark, "documents", EXAMPLES[:1]), profiles)
    assert_rows(result, [(1, "und", 0.0)])


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        make_document(i, *(("zzz", "zz") if is_held_out(i) else ("aaa", "aa")))
        for i in range(20)
    ]
    result = predicted_languages(spark, write_corpus(tmp_path, {"documents": rows}))
    assert_rows(result.drop("score"), [(i, is_held_out(i), "aa") for i in range(20)])


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = index_by_id(predicted_languages(spark, sample_dir))
    held_out = [
        row for row in read_rows(sample_dir, "documents") if is_held_out(row[0])
    ]
    assert sum(
        predictions[row[0]]["lang_pred"] == row[2] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
