"""Tests for the end-to-end corpus pipeline and for every query's handling of empty tables."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_OPERATOR_PATTERN,
    index_by_id,
    make_document,
    generate_text,
    table,
    write_corpus,
)
from tests.support import assert_rows, get_physical_plan
from tickloom.llm import queries
from tickloom.sources.folders import materialize

NATIVE_QUERIES = [
    queries.license_scan,
    queries.benchmark_leaks,
    queries.url_verdicts,
    queries.texts_without_boilerplate,
]
PYTHON_UDF_QUERIES = [
    queries.quality_verdicts,
    queries.archived_pages,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.near_duplicates,
    queries.predicted_languages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert_rows(query(spark, write_corpus(tmp_path, {})), [])


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search(f"{PYTHON_OPERATOR_PATTERN}|Cartesian|NestedLoop", plan)


def test_each_stage_removes_expected_content(spark, tmp_path):
    benchmark_item = generate_text("item", 20)
    clean_rows = [
        make_document(i, f"{generate_text(i, 150)}\nfooter", source=f"site {i}")
        for i in range(60)
    ]
    # Simulate spam with uppercase text and exclamation marks.
    spam_rows = [
        make_document(i, generate_text(i).upper().replace(" ", "!! "))
        for i in range(100, 130)
    ]
    short_row = make_document(200, "too short")
    duplicate_row = make_document(201, generate_text(3, 150).capitalize())
    contaminated_row = make_document(
        202, f"{generate_text('before')} {benchmark_item} {generate_text('after')}"
    )
    labels = [
        (row[0], int(row in clean_rows), 0) for row in clean_rows[10:] + spam_rows[10:]
    ]
    tables = {
        "documents": [
            *clean_rows,
            *spam_rows,
            short_row,
            duplicate_row,
            contaminated_row,
        ],
        "labels": labels,
    }
    data_dir = write_corpus(tmp_path, tables | {"benchmark": [(1, benchmark_item)]})

    docs = queries.read_corpus_table(spark, data_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        dropped_ids.append(set(index_by_id(docs)) - set(index_by_id(result)))
        docs = result

    assert dropped_ids == [{*range(100, 130), 200}, set(), {201}, {202}]
    assert_rows(
        docs,
        [
            make_document(i, generate_text(i, 150), source=f"site {i}")
            for i in range(60)
        ],
    )
    assert set(index_by_id(corpus_pipeline.run(spark, data_dir))) == set(range(60))


def test_keeps_one_intact_copy_of_widely_reprinted_text(spark, tmp_path):
    article = "\n".join(generate_text(("article", line), 30) for line in range(4))
    copies = [make_document(i, article, source=f"site {i}") for i in range(12)]
    data_dir = write_corpus(tmp_path, {"documents": copies})
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs = materialize(stage(spark, docs, data_dir))
    assert_rows(docs, copies[:1])


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        tmp_path, {"documents": [make_document(i, generate_text(i)) for i in range(3)]}
    )
    target = str(tmp_path / "stages")

    def failing_stage(spark, docs, sf_dir):
        raise OSError("the storage is away")

    def make_drop_stage(doc_id):
        return lambda spark, docs, sf_dir: docs.filter(docs.doc_id != doc_id)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(0)), ("second", failing_stage)],
    )
    with pytest.raises(OSError):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, target)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_drop_stage(1))],
    )
    assert_rows(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, target),
        [make_document(2, generate_text(2))],
    )


@pytest.mark.parametrize("number, rows", [(0, 7), (1, 12), (2, 8), (3, 12)])
def test_filter_stages_handle_edge_case_rows_and_preserve_schema(
    spark, tmp_path, number, rows
):
    (_, stage), docs = corpus_pipeline.STAGES[number], table(
        spark, "documents", EDGE_CASE_DOCUMENTS
    )
    result = stage(spark, docs, write_corpus(tmp_path, {}))
    assert (result.dtypes, result.toArrow().num_rows) == (docs.dtypes, rows)
