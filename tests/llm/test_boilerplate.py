"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from __future__ import annotations

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    run_sql,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_rows
from tickloom.llm.boilerplate import clean_lines, find_boilerplate, remove_boilerplate
from tickloom.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [
        make_document(1, "menu\nown\n\nown\nmenu", source="a"),
        make_document(2, "own\n  menu\r\n", source="a"),
        make_document(3, "menu", source="b"),
        make_document(4, "\nmenu\nown", source=None),
        make_document(5, "own", source=None),
    ]
    assert_rows(
        clean_lines(table(spark, "documents", rows), min_sites=3),
        [
            (1, "own\n\nown", 5, 2, [0, 4]),
            (2, "own\n", 3, 1, [1]),
            (3, "", 1, 1, [0]),
            (4, "\nown", 3, 1, [1]),
            (5, "own", 1, 0, []),
        ],
    )


def test_preserves_reprint_body_and_removes_shared_footer(spark):
    article = f"{generate_text('lead')}\n{generate_text('body')}"
    bodies = [
        article,
        article,
        f"{article}\nthanks",
        generate_text("a"),
        generate_text("b"),
        generate_text("c"),
    ]
    rows = [
        make_document(i, f"{body}\nfooter", source="abc"[i % 3])
        for i, body in enumerate(bodies)
    ]
    docs = table(spark, "documents", rows)
    preserved_df = clean_lines(docs, min_sites=3, reprint_share=0.5)
    assert_rows(preserved_df.select("doc_id", "text"), list(enumerate(bodies)))
    stripped_df = clean_lines(docs, min_sites=3)
    assert_rows(
        stripped_df.select("doc_id", "text"),
        list(enumerate(["", "", "thanks", *bodies[3:]])),
    )


def test_duplicate_rows_at_exact_share_threshold_are_not_reprints(spark):
    rows = [
        make_document(i, f"own{i}\nmenus", source=f"site {i}") for i in range(3)
    ] * 4
    result = clean_lines(
        table(spark, "documents", rows), min_sites=3, reprint_share=0.5
    )
    assert_rows(result.select("text"), [(f"own{i}",) for i in range(3)] * 4)


def test_low_precision_sketches_use_exact_counts_near_threshold(spark):
    site_counts = [5, *range(190, 211), 900]
    rows = [
        make_document(
            site,
            "\n".join(f"line {n}" for n in site_counts if site < n),
            source=f"site {site}",
        )
        for site in range(900)
    ]
    result = collect_rows(
        find_boilerplate(table(spark, "documents", rows), "source", 200, sketch_bits=7)
    )
    assert sorted(n_sites for _, n_sites, exact in result if exact) == list(
        range(200, 211)
    )
    assert [abs(n_sites - 900) < 300 for _, n_sites, exact in result if not exact] == [
        True
    ]


def test_preserves_other_columns_for_edge_case_rows(spark):
    texts = {"a": f"footer\n{LONG_TEXT}\nfooter", "b": "footer"}
    footer_rows = [
        make_document(906, text, source=site) for site, text in texts.items()
    ] * 2
    cleaned_rows = [
        (906, LONG_TEXT if row[3] == "a" else "", *row[2:]) for row in footer_rows
    ]
    edge_case_rows = [row for row in EDGE_CASE_DOCUMENTS if row[1] != LONG_TEXT]
    result = remove_boilerplate(
        table(spark, "documents", edge_case_rows + footer_rows), min_sites=2
    )
    assert_rows(result, with_extra_columns(edge_case_rows + cleaned_rows))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    footer_rows = [
        make_document(i, f"own {i}\n footer", source=f"site {i}") for i in range(10)
    ]
    for data_dir in sample_dir, write_corpus(
        tmp_path, {"documents": EDGE_CASE_DOCUMENTS + footer_rows}
    ):
        expected = run_sql(TEXTS_WITHOUT_BOILERPLATE_SQL, data_dir)
        assert any(expected["n_removed"].to_pylist())
        assert_rows(texts_without_boilerplate(spark, data_dir), expected)
