"""Tests that spaced-seed matching finds the same windows as a brute-force comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    index_by_id,
    make_document,
    generate_text,
    read_rows,
    table,
    with_extra_columns,
)
from tests.support import assert_rows
from tickloom.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    scan_contamination,
)
from tickloom.llm.queries import benchmark_leaks

BENCHMARK_ITEM = generate_text("item", 13)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def run_contamination_scan(spark, texts, items):
    documents = table(
        spark, "documents", [make_document(*row) for row in enumerate(texts)]
    )
    return scan_contamination(documents, table(spark, "benchmark", items))


def test_rejects_masks_that_can_miss_a_window():
    with pytest.raises(ValueError, match="no mask ignores"):
        SeedFamily(masks=("1111111",))


def test_tolerates_at_most_two_substitutions_at_any_position(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    result = run_contamination_scan(
        spark,
        [replace_words(BENCHMARK_ITEM, positions) for positions in cases],
        [(1, BENCHMARK_ITEM)],
    )
    expected = [(i, len(positions) <= 2) for i, positions in enumerate(cases)]
    assert_rows(result.select("doc_id", "contaminated"), expected)


def test_scan_matches_brute_force_comparison(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(110)]
    texts, items = texts[:90], list(enumerate(texts[90:]))
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hits = [
            (item_id, range(doc_start, doc_start + width))
            for item_id, item_words in (
                (item_id, words_of(text)) for item_id, text in items
            )
            if (width := min(len(item_words), 13)) >= 7
            for doc_start in range(len(words) - width + 1)
            for item_start in range(len(item_words) - width + 1)
            if sum(
                map(
                    str.__ne__,
                    words[doc_start : doc_start + width],
                    item_words[item_start:],
                )
            )
            <= 2 * (width == 13)
        ]
        leaked_positions = {position for _, window in hits for position in window}
        expected.append(
            (
                doc_id,
                bool(hits),
                len(leaked_positions),
                sorted({hit[0] for hit in hits}),
            )
        )
    assert 10 < sum(row[1] for row in expected) < 80
    assert_rows(run_contamination_scan(spark, texts, items).drop("spans"), expected)


def test_ignores_formatting_and_requires_exact_match_for_short_items(spark):
    short_item = generate_text("short", 8)
    too_short_item = generate_text("tiny", 6)
    texts = [
        "Two words: " + BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        short_item,
        replace_words(short_item, [7]),
        too_short_item,
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, short_item),
        (3, too_short_item),
        (4, None),
        (5, ""),
    ]
    assert_rows(
        run_contamination_scan(spark, texts, items),
        [
            (0, True, 13, [1], [{"start": 2, "end": 15}]),
            (1, True, 8, [], [{"start": 0, "end": 8}]),
            (2, False, 0, [], []),
            (3, False, 0, [], []),
        ],
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    contaminated_rows = [
        make_document(906, BENCHMARK_ITEM),
        make_document(None, BENCHMARK_ITEM),
        *[make_document(1, f"{LONG_TEXT} {BENCHMARK_ITEM}")] * 2,
    ]
    documents = table(spark, "documents", EDGE_CASE_DOCUMENTS + contaminated_rows)
    result = drop_contaminated(
        documents, table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    )
    assert_rows(result, with_extra_columns(EDGE_CASE_DOCUMENTS))


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [" ".join(words_of(text)) for _, text in read_rows(sample_dir, "benchmark")]
    texts = {
        row[0]: " ".join(words_of(row[1])) for row in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = index_by_id(benchmark_leaks(spark, sample_dir))
    assert any(expected.values())
    assert {doc_id: row["contaminated"] for doc_id, row in result.items()} == expected
