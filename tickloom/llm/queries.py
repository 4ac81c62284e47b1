"""Predefined queries that apply each corpus operator to a full exported table.

Each query takes ``(spark, data_dir)``. Where a result, or its model-independent part, can be
expressed in plain SQL, the constant after the function holds the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.boilerplate import MIN_SITES, clean_lines
from tickloom.llm.decontamination import scan_contamination
from tickloom.llm.language import identify_languages, learn_profiles
from tickloom.llm.licenses import fit_license_model, scan_licenses
from tickloom.llm.packing import pack_pieces
from tickloom.llm.quality import fit_quality_model, evaluate_quality
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.shared_words import MIN_WORDS
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.tokens import tokenize_pieces
from tickloom.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from tickloom.llm.warc import read_archives, resolve_revisits, write_archives
from tickloom.sources.folders import create_scratch_folder, materialize
from tickloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families mentioned in each document and the matching paragraphs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(documents, fit_license_model(documents))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate each document's 13-gram benchmark overlaps, allowing two mismatched words."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or the character models trained from them."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


URL_RULE_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str((*r,)) for r in URL_RULES)}),
rests AS (
    SELECT row_number() OVER () AS row_no, page_id,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(url[strpos(url, '://') + 3:], '?', 1), '#', 1)
                ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT row_no, page_id, rest[length(split_part(rest, '/', 1)) + 1:] AS path,
           translate(split_part(rest, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents"))


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT row_no, source, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
          FROM numbered)
), boilerplate AS (
    SELECT trimmed FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed <> '')
    GROUP BY trimmed HAVING count(*) >= {MIN_SITES}
), cleaned AS (
    SELECT row_no, string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed) AS rest,
           list(line_no ORDER BY line_no) FILTER (removed) AS gone
    FROM (SELECT *, trimmed IN (FROM boilerplate) AS removed FROM lines) GROUP BY row_no
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(len(parts), 0) AS n_lines, coalesce(len(gone), 0) AS n_removed,
       coalesce(gone, []) AS removed_lines
FROM numbered LEFT JOIN cleaned USING (row_no)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and keep decision. Good labels define the trusted set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return evaluate_quality(documents, fit_quality_model(documents, labels))


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = target or create_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    metrics = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        read_archives(spark, archive_dir).withColumns(metrics).drop("payload", "url")
    )
    return resolve_revisits(records, *metrics).select(
        "page_id", *metrics, "record_type", "refers_to", "file_name"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in 400-byte repeats, with a digest of the remainder.

    The last two columns report passages of over 50 words shared with another document, whether
    or not they are long enough to be removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    n_shared = F.aggregate(
        "shared_spans", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return remove_repeats(documents, min_words=MIN_WORDS).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_shared.cast("bigint").alias("n_shared_words"),
        (F.size("shared_spans") > 0).alias("has_repeated_passage"),
    )


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the 4096-token sequence layout for the full documents table."""
    return sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group (Hamming distance <= 2)."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from a two-thirds training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
