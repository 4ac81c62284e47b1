"""Test that WARC archives round-trip, are reproducible and commit safely. Pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from tests.llm.corpus import LONG_TEXT, generate_text, read_rows, table, write_corpus
from tests.support import assert_rows, group_by_key
from tickloom.llm.queries import archived_pages
from tickloom.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tickloom.llm.warc_records import parse_page_records

SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=8_000)
PAGES = [
    (i * 7 % 200, f"https://example.org/{i}", generate_text(i % 150))
    for i in range(200)
]
EDGE_CASE_PAGES = [
    *(
        (i, None, html)
        for i, html in enumerate([None, "", "x" * 99, "x" * 99, "é" * 50])
    ),
    (-5, "https://example.org/é b\r\nWARC-Type: forged", "é" * 50),
    (7, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (8, "https://example.org/long", LONG_TEXT),
]


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(directory.iterdir())
        if file.is_file()
    }


def build_expected_records(pages: list[tuple]) -> list[tuple]:
    rows = []
    for payload, group in group_by_key(
        pages, lambda page: (page[2] or "").encode()
    ).items():
        canonical_id = min(page[0] for page in group)
        digest = hashlib.sha256(payload).hexdigest()
        for page_id, *_ in group:
            is_revisit = len(payload) >= 100 and page_id != canonical_id
            type_and_reference = (
                ("revisit", canonical_id) if is_revisit else ("response", None)
            )
            rows.append((page_id, len(payload), digest, *type_and_reference))
    return rows


def test_archived_pages_returns_metadata_for_every_page(spark, sample_dir, tmp_path):
    for corpus_dir in sample_dir, write_corpus(tmp_path, {"pages": EDGE_CASE_PAGES}):
        actual_df = archived_pages(spark, corpus_dir).drop("file_name")
        assert_rows(actual_df, build_expected_records(read_rows(corpus_dir, "pages")))


def test_payloads_round_trip_with_duplicate_rows_and_null_ids(spark, tmp_path):
    pages = [
        *PAGES,
        *EDGE_CASE_PAGES,
        *EDGE_CASE_PAGES,
        (None, None, None),
        (None, "u", generate_text(3)),
    ]
    archive_dir = str(tmp_path / "a folder é")
    write_archives(table(spark, "pages", pages), archive_dir, SMALL_LAYOUT)
    records_df = resolve_revisits(read_archives(spark, archive_dir), "payload").cache()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert_rows(records_df.select("page_id", "payload"), expected)
    assert records_df.select("record_id").distinct().count() == len(pages)
    responses_df = records_df.filter(
        "record_type = 'response' AND length(payload) >= 100"
    )
    assert responses_df.count() == len(
        {payload for _, payload in expected if len(payload) >= 100}
    )


def test_files_are_sorted_size_limited_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest_df = write_archives(
        table(spark, "pages", PAGES), str(tmp_path / "a"), SMALL_LAYOUT
    )
    write_archives(
        table(spark, "pages", PAGES[::-1]).repartition(5),
        str(tmp_path / "b"),
        SMALL_LAYOUT,
    )
    files = read_files(tmp_path / "a")
    assert files == read_files(tmp_path / "b")
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert 1 < manifest_df.select("shard").distinct().count() < len(files)

    ids_by_file = {}
    for name in files:
        with gzip.open(tmp_path / "a" / name) as stream:
            ids_by_file[name] = [
                record.page_id for record in parse_page_records(stream)
            ]
    assert sum(ids_by_file.values(), []) == list(range(200))
    expected_manifest = [
        (
            name,
            len(ids),
            len(files[name]),
            hashlib.sha256(files[name]).hexdigest(),
            ids[0],
            ids[-1],
        )
        for name, ids in ids_by_file.items()
    ]
    assert_rows(manifest_df.drop("shard"), expected_manifest)


def test_failed_write_can_be_retried_but_committed_output_is_not_overwritten(
    spark, tmp_path
):
    pages_df = table(spark, "pages", PAGES)
    retry_dir = tmp_path / "retried"
    write_archives(pages_df, str(tmp_path / "whole"), SMALL_LAYOUT)
    complete_output = read_files(tmp_path / "whole")
    partial_output = {
        **dict(list(complete_output.items())[:3]),
        "_pages-00000-00003-1.open": b"cut off",
    }
    retry_dir.mkdir()
    for name, content in partial_output.items():
        (retry_dir / name).write_bytes(content)

    write_archives(pages_df, str(retry_dir), SMALL_LAYOUT)

    assert read_files(retry_dir) == complete_output | partial_output
    assert read_archives(spark, str(retry_dir)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(retry_dir), SMALL_LAYOUT)


def test_detects_corrupted_payload(spark, tmp_path):
    write_archives(table(spark, "pages", [(1, "u", "original")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    # Simulate corruption by modifying the stored payload.
    corrupted = gzip.decompress(file.read_bytes()).replace(b"original", b"tampered")
    file.write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(tmp_path)).collect()
