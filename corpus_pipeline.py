"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``. It takes the full output of the previous
stage and reads the ``labels`` and ``benchmark`` tables from ``sf_dir`` as needed. Every stage
except the last preserves the input schema. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.boilerplate import remove_boilerplate
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.quality import drop_low_quality, fit_quality_model
from tickloom.llm.queries import read_corpus_table, sequence_layout
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import build_session
from tickloom.sources.folders import HadoopPath, IterationStore

# A document counts as a reprint if more than this fraction of its bytes is in widely shared lines.
REPRINT_SHARE = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or rejected by the quality model.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicate rows that
    pass are all kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``.

    The body of a widely reprinted document is preserved so that the next stage can keep one
    copy. No rows are dropped, even if their text ends up empty. Null text gives a null length.
    """
    cleaned = remove_boilerplate(docs, reprint_share=REPRINT_SHARE)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Exact duplicate rows also form a group, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows and pack them into sequences. Null or empty text yields only the end token."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage.

    Each output is deleted once the next is written, so at most two copies of the texts are stored.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = IterationStore()
    for _, stage in STAGES:
        docs = store.stage(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output to ``<target>/<stage name>``.

    Checkpoints are committed with a single rename and completed stages are skipped, so rerunning
    resumes a failed run. Use a new target for different input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = HadoopPath(spark, target)
    for name, stage in STAGES:
        if not checkpoint_dir.has(name):
            staging_dir = checkpoint_dir.new_folder(f"_{name}")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.publish_as(name)
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument(
        "target", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session(args.local)
    run_with_checkpoints(spark, args.data_dir, args.target)
    for name, _ in STAGES:
        result = spark.read.parquet(f"{args.target}/{name}")
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
