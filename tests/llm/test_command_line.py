"""Tests for the corpus operators' command-line interface."""

from __future__ import annotations

from tests.llm.corpus import write_corpus
from tests.support import assert_rows
from tickloom.llm.__main__ import main
from tickloom.llm.warc import read_archives


def test_query_accepts_target_dir_and_writes_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, {"pages": [(7, "https://example.org/", "<p>hello</p>")]}
    )
    archive_dir = str(tmp_path / "archives")
    output_dir = str(tmp_path / "result")
    main(
        ["archived_pages", data_dir, "--target", archive_dir, "--output", output_dir],
        spark,
    )
    assert_rows(
        spark.read.parquet(output_dir).select("page_id", "payload_bytes"), [(7, 12)]
    )
    assert_rows(
        read_archives(spark, archive_dir).select("payload"), [(b"<p>hello</p>",)]
    )
