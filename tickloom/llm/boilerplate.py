"""Removing lines that are spread over many sites, such as menus, notices and footers.

A line that one site repeats may be that site's content, so what counts is the number of distinct
sites. Every line gets a HyperLogLog sketch of its sites. Sketches merge before the shuffle, so a
line on a third of all pages costs one small row per task. Only lines whose estimate is too near
the threshold to trust are counted exactly.

An article that many sites reprint is as widespread as a footer. What tells them apart is that the
footer stands beside other text, so reprints can be left out of the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.rows import ROW_KEY, wrap_with_row_key, row_key
from tickloom.llm.text import or_empty
from tickloom.sources.folders import materialize

MIN_SITES = 10

# A sketch has two to the power of this many registers.
SKETCH_BITS = 12

# An estimate within this many standard errors of the threshold, plus one, is counted exactly.
_STANDARD_ERRORS = 5

_TRIM_CHARS = " \t\r\v\f"


def find_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """The lines on at least ``min_sites`` distinct values of the column ``site``.

    Returns ``line_hash`` (``xxhash64`` of the trimmed line), ``n_sites``, and ``exact``, which
    says whether that is a count or an estimate.
    """
    return _find_frequent_lines(
        _build_line_index(documents, site), min_sites, sketch_bits
    )


def clean_lines(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    reprint_share: float | None = None,
) -> DataFrame:
    """For every row: ``doc_id``, its ``text`` without boilerplate, and what was taken out.

    ``n_lines`` counts the lines of the input, and ``n_removed`` those listed, from 0, in
    ``removed_lines``.

    Lines end at line feeds and are compared by a 64-bit hash, without the white space around
    them. Blank lines always stay. A null text stays null and has no lines. All rows without a site
    count as one site, and repeated rows add none. Ids may be null or repeated.

    Boilerplate goes everywhere, so a text that is copied whole to enough sites becomes empty. To
    spare it, give a ``reprint_share``: a text with more than that share of its bytes in widespread
    lines is a reprint, and the sites are counted again without reprints. They then lose only the
    lines that other texts show to be boilerplate.
    """
    return _clean_documents(
        documents, site, min_sites, sketch_bits, reprint_share
    ).select(
        "row.doc_id",
        "text",
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    reprint_share: float | None = None,
) -> DataFrame:
    """All rows with all their columns, and the text that :func:`clean_lines` gives them."""
    cleaned = _clean_documents(documents, site, min_sites, sketch_bits, reprint_share)
    rows = cleaned.select(F.col("row").withField("text", F.col("text")).alias("row"))
    return rows.select("row.*")


def _build_line_index(documents: DataFrame, site: str) -> DataFrame:
    """A narrow row for each line that is not blank."""

    def described(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS))).alias("line_hash"),
            F.octet_length(line).alias("line_bytes"),
        )

    texts = documents.select(
        *row_key(),
        F.xxhash64(site).alias("site"),
        F.octet_length("text").alias("text_bytes"),
        "text",
    )
    parts = F.inline(F.transform(F.split("text", "\n"), described))
    lines = texts.select(*ROW_KEY, "site", "text_bytes", parts)
    return materialize(lines.filter(F.col("line_hash") != F.xxhash64(F.lit(""))))


def _find_frequent_lines(
    index: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    n_sites = F.col("n_sites")
    margin = 1 + _STANDARD_ERRORS * min_sites * 1.04 / 2 ** (sketch_bits / 2)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = index.groupBy("line_hash").agg(estimate.alias("n_sites"))
    possible = materialize(estimates.filter(n_sites >= min_sites - margin))
    certain = possible.filter(n_sites > min_sites + margin)
    doubtful = possible.filter(n_sites <= min_sites + margin).select("line_hash")
    # Stored on its own, the join is free to split a line that a few sites have very often.
    sightings = materialize(
        index.join(doubtful, "line_hash", "left_semi").select("line_hash", "site")
    )
    counted = sightings.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    counted = counted.filter(n_sites >= min_sites)
    return certain.withColumn("exact", F.lit(False)).union(
        counted.withColumn("exact", F.lit(True))
    )


def _filter_line_index(index: DataFrame, lines: DataFrame) -> DataFrame:
    return index.join(materialize(lines.select("line_hash")), "line_hash", "left_semi")


def _exclude_reprints(entries: DataFrame, reprint_share: float) -> DataFrame:
    """The entries of those texts in which they make up at most that share."""
    sizes = entries.select(*ROW_KEY, "text_bytes", "line_no", "line_bytes").distinct()
    shared = sizes.groupBy(*ROW_KEY, "text_bytes").agg(
        F.sum("line_bytes").alias("shared_bytes")
    )
    reprints = shared.filter(
        F.col("shared_bytes") > reprint_share * F.col("text_bytes")
    )
    return materialize(entries.join(reprints, ROW_KEY, "left_anti"))


def _clean_documents(
    documents: DataFrame,
    site: str,
    min_sites: int,
    sketch_bits: int,
    reprint_share: float | None,
) -> DataFrame:
    index = _build_line_index(documents, site)
    entries = _filter_line_index(
        index, _find_frequent_lines(index, min_sites, sketch_bits)
    )
    if reprint_share is not None:
        entries = materialize(entries)
        evidence = _exclude_reprints(entries, reprint_share)
        entries = _filter_line_index(
            entries, _find_frequent_lines(evidence, min_sites, sketch_bits)
        )
    removed_lines = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    removals = entries.groupBy(*ROW_KEY).agg(removed_lines)
    rows = wrap_with_row_key(documents).join(removals, ROW_KEY, "left")
    rows = rows.select(
        "row", or_empty("removed_lines"), F.split("row.text", "\n").alias("lines")
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines")
    rejoined = F.array_join(
        F.transform(staying, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.size("removed_lines") > 0, rejoined).otherwise(F.col("row.text"))
    return rows.withColumn("text", text)
