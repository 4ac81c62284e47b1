"""Read and write pages as sharded WARC archives.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning.
Shard boundaries come from a hash-based sample, record ids are derived from the content, and the
system clock is never read.

Each file is written under a temporary name and then renamed to one that includes its digest, so
retried and speculative tasks are idempotent. The manifest is published last, in a single rename,
and readers open only the files that it lists. Tasks access the folder through Arrow file systems:
a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import make_batch_builder, batch_by_size, iter_rows, to_utf8
from tickloom.llm.rows import ROW_KEY, typed_literal, hash_fraction, row_key
from tickloom.llm.warc_records import (
    Capture,
    Record,
    build_warcinfo_record,
    build_page_record,
    parse_page_records,
)
from tickloom.sources.folders import HadoopPath, materialize

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "shard int, file_name string, n_records bigint, n_bytes bigint, sha256 string, "
    "first_page_id bigint, last_page_id bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, "
    "refers_to_record string, payload binary, file_name string"
)

# Bounds the sample used to compute shard boundaries. Past this limit, shards get larger instead.
MAX_SHARDS = 2**15
_SAMPLES_PER_SHARD = 32

_HEADER_BYTES = 500
_READ_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for archives.

    A shard is a range of page ids with about ``shard_bytes`` of payload, written by one task. It
    rolls over to a new file before the compressed size would exceed ``file_bytes``. Payloads of at
    least ``min_revisit_bytes`` are deduplicated. ``date`` is the WARC-Date of every record.
    """

    shard_bytes: int = 2**24
    file_bytes: int = 10**9
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row, ordered by ``page_id``, and return the manifest.

    The payload is ``html`` encoded as UTF-8, or empty if null. Among duplicate payloads that meet
    the size threshold, the row with the smallest id is written as a response and the rest as
    revisits. Null ids sort last, ties are broken by row hash, and duplicate rows each get a record.
    A null or empty URL is written as ``about:blank``. Empty input produces an empty manifest and
    no archive files.

    Raises ``FileExistsError`` if the folder has a manifest. A failed run's folder can be reused.
    """
    spark = pages.sparkSession
    output_dir = HadoopPath(pages.sparkSession, folder)
    if output_dir.has(MANIFEST):
        raise FileExistsError(f"{folder} already holds finished archives")
    key = row_key("page_id", ["url", "html"])
    rows = pages.select(*key, "page_id", "url", to_utf8("html").alias("payload"))
    digest = F.unhex(F.sha2("payload", 256))
    size = F.length("payload").cast("bigint")
    page_metadata = materialize(
        rows.withColumns({"digest": digest, "size": size}).drop("payload")
    )
    boundaries = _compute_shard_boundaries(page_metadata, layout.shard_bytes)

    # Each reference to an original sorts just before its page, so payloads are shuffled only once.
    original_refs = _find_payload_originals(page_metadata, layout.min_revisit_bytes)
    sorted_rows = (
        rows.unionByName(original_refs, allowMissingColumns=True)
        .select(_shard(boundaries).alias("shard"), "*")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(*ROW_KEY, F.col("payload").isNotNull())
    )
    folder_uri = output_dir.uri()
    to_batch = make_batch_builder(MANIFEST_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
            yield to_batch(
                list(
                    _write_shard(
                        folder_uri,
                        shard,
                        _encode_records(shard_rows, layout.date),
                        layout,
                    )
                )
            )

    staging_dir = output_dir.new_folder(f"_{MANIFEST}")
    sorted_rows.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(
        staging_dir.path
    )
    staging_dir.publish_as(MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the list of committed archive files, with schema ``MANIFEST_SCHEMA``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records, with schema ``RECORD_SCHEMA``.

    Files are streamed. The read fails if a record's digest does not match or a file's record count
    differs from the manifest.
    """
    manifest = read_manifest(spark, folder)
    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    folder_uri = HadoopPath(spark, folder).uri()
    to_batch = make_batch_builder(RECORD_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, expected_count in iter_rows(batches):
            records = _read_file(folder_uri, file_name, expected_count)
            for chunk in batch_by_size(
                records, _estimate_record_size, _READ_BATCH_BYTES
            ):
                yield to_batch([(*record, file_name) for record in chunk])

    files = manifest.repartitionById(n_shards, "shard").select("file_name", "n_records")
    return files.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, adding that page id as ``refers_to``."""
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.filter(F.col("record_type") == "revisit").drop(*columns)
    resolved = revisits.join(originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_payload_originals(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Map each row with a duplicated payload to the ``original`` row that stores it."""
    first_row = F.min(F.struct(*ROW_KEY, "page_id", "url"))
    digest_groups = page_metadata.filter(F.col("size") >= min_bytes).groupBy("digest")
    digest_groups = digest_groups.agg(
        first_row.alias("original"), F.count("*").alias("members")
    )
    duplicates = materialize(digest_groups.filter("members > 1").drop("members"))
    return page_metadata.join(duplicates, "digest").select(*ROW_KEY, "original")


def _compute_shard_boundaries(page_metadata: DataFrame, shard_bytes: int) -> list[int]:
    """Return the starting id of each shard after the first, using a size-weighted sample."""
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = page_metadata.agg(F.sum(record_bytes)).first()[0] or 1
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    is_sampled = hash_fraction("row_check") < record_bytes * (
        _SAMPLES_PER_SHARD * n_shards / total_bytes
    )
    ids = sorted(
        row[0]
        for row in page_metadata.filter(is_sampled)
        .select("row_id")
        .distinct()
        .collect()
    )
    return sorted(
        {ids[len(ids) * shard // n_shards] for shard in range(1, n_shards) if ids}
    )


def _shard(boundaries: list[int]) -> Column:
    """Binary search for a row's shard index: the number of boundaries at or below its id."""
    boundary_array = typed_literal(boundaries, "array<bigint>")
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(boundary_array, index + stride - 1) <= F.col("row_id")
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(typed_literal(strides, "array<int>"), F.lit(0), advance)


def _encode_records(
    rows: Iterable[tuple], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and compressed record from a shard's sorted page and reference rows."""

    def make_capture(
        row_id: int, row_check: int, page_id: int, url: str, occurrence: int = 0
    ) -> Capture:
        return Capture(f"{date}/{row_id}/{row_check}/{occurrence}", page_id, url)

    for key, key_rows in groupby(rows, itemgetter(1, 2)):
        original, occurrence = None, 0
        for *_, page_id, url, payload, original_ref in key_rows:
            if original_ref:
                original = make_capture(**original_ref)
                continue
            capture = make_capture(*key, page_id, url, occurrence)
            yield page_id, build_page_record(
                capture, date, payload, None if original == capture else original
            )
            occurrence += 1


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _TempArchiveFile:
    """A temporary archive file that is deleted on context exit unless it was committed."""

    def __init__(self, folder_uri: str, shard: int, file_index: int) -> None:
        self._files, self._folder = _resolve_filesystem(folder_uri)
        self._shard = shard
        self._stem = f"pages-{shard:05d}-{file_index:05d}"
        self._path = f"{self._folder}/_{self._stem}-{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._path, None, buffer_size=2**20
        )
        self._hash = hashlib.sha256()
        self._committed = False
        self._first_id = self._last_id = None
        self.n_records = self.n_bytes = 0

    def __enter__(self) -> _TempArchiveFile:
        return self

    def __exit__(self, *_) -> None:
        if not self._committed:
            self._stream.close()
            self._files.delete_file(self._path)

    def write(self, record: bytes) -> None:
        self._stream.write(record)
        self._hash.update(record)
        self.n_bytes += len(record)

    def add_page(self, page_id: int | None, record: bytes) -> None:
        self.write(record)
        self._first_id = self._first_id if self.n_records else page_id
        self._last_id = page_id
        self.n_records += 1

    def commit(self) -> tuple:
        """Move the file to its final path and return its manifest row.

        The move is skipped if another task attempt has already committed the same file.
        """
        self._stream.close()
        digest = self._hash.hexdigest()
        file_name = f"{self._stem}-{digest[:16]}.warc.gz"
        if (
            self._files.get_file_info(f"{self._folder}/{file_name}").type
            == FileType.NotFound
        ):
            self._files.move(self._path, f"{self._folder}/{file_name}")
            self._committed = True
        counts = self.n_records, self.n_bytes
        return self._shard, file_name, *counts, digest, self._first_id, self._last_id


def _write_shard(
    folder_uri: str,
    shard: int,
    pages: Iterator[tuple[int | None, bytes]],
    layout: ArchiveLayout,
) -> Iterator[tuple]:
    """Write records to rolling files of at least one page each and yield their manifest rows."""
    page, file_index = next(pages, None), 0
    while page:
        with _TempArchiveFile(folder_uri, shard, file_index) as temp_file:
            temp_file.write(
                build_warcinfo_record(hashlib.sha256(page[1]).hexdigest(), layout.date)
            )
            temp_file.add_page(*page)
            while (page := next(pages, None)) and temp_file.n_bytes + len(
                page[1]
            ) <= layout.file_bytes:
                temp_file.add_page(*page)
            yield temp_file.commit()
        file_index += 1


def _read_file(
    folder_uri: str, file_name: str, expected_count: int
) -> Iterator[Record]:
    fs, folder = _resolve_filesystem(folder_uri)
    actual_count = 0
    with fs.open_input_stream(f"{folder}/{file_name}", None) as raw, gzip.open(
        raw
    ) as stream:
        for record in parse_page_records(stream):
            actual_count += 1
            yield record
    if actual_count != expected_count:
        raise ValueError(
            f"{file_name} has {actual_count} records, but the manifest lists {expected_count}"
        )


def _estimate_record_size(record: Record) -> int:
    return _HEADER_BYTES + len(record.payload or b"")
