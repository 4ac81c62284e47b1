"""Builders for test corpora. All texts, sites and ids are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df
from tickloom.llm.queries import SCHEMAS
from tickloom.sources.tables import table_path

PYTHON_OPERATOR_PATTERN = "EvalPython|InPandas|InArrow"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_id",
        "row_check",
        "words",
        "lines",
        "spans",
        "start",
        "end",
        "score",
        "kept",
    ),
    *(
        "fingerprint",
        "seed",
        "position",
        "site",
        "count",
        "rank",
        "block",
        "payload",
        "a.b",
    ),
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate a line of random words. Lines from different seeds share no phrases."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="site"
) -> tuple:
    """Build a row for the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


LONG_TEXT = "\n".join(generate_text(("long", line), 400) for line in range(300))

# Covers nulls in every column, texts without words, a very long text, and duplicate or null ids.
EDGE_CASE_DOCUMENTS = [
    make_document(900, None),
    make_document(901, ""),
    make_document(902, " \t\n\n\r"),
    make_document(903, "Één woord\u00a0ẞ 😀 \x00", None, None),
    make_document(904, LONG_TEXT),
    *[make_document(905, generate_text("repeated row", 120))] * 2,
    make_document(906, generate_text("shared id")),
    make_document(906, generate_text("other text")),
    make_document(None, generate_text("no id")),
    make_document(-(2**63), generate_text("least id")),
    (None, None, None, None, None),
]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus DataFrame with extra columns that collide with internal column names."""
    return make_df(spark, rows, SCHEMAS[name]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x"))
    )


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that :func:`table` adds."""
    return [(*row, *"x" * len(CONFLICTING_COLUMN_NAMES)) for row in rows]


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read an exported table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def write_corpus(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every corpus table to Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def index_by_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect rows into a dict keyed by the first column."""
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}
