"""From raw documents to training shards: drop toxic text, near copies and benchmark leaks, then mix and shard.

Each stage takes the previous stage's output and the input table directory. Stages pass all columns
through unchanged (including extra ones), never truncate text, and return an empty DataFrame for
empty input.

    python corpus_pipeline.py /data/corpus /results/run1
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabfit.llm import jobs
from tabfit.llm.decontamination import decontaminate
from tabfit.llm.minhash import MinHash
from tabfit.llm.mixing import resample
from tabfit.llm.near_duplicates import drop_near_duplicates
from tabfit.llm.sharding import assign_shards, write_shards
from tabfit.llm.texts import SMALL_BATCH_CONF, configure_small_batches
from tabfit.llm.toxicity import drop_toxic
from tabfit.session import build_session, default_settings
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import releasing_tables
from tabfit.sources.tables import read_table

# A missed duplicate costs more than a false positive, so the pipeline matches more aggressively than the report.
# At 80% similarity, 40 bands give a false negative rate of about one in eight million.
NEAR_DUPLICATE_MINHASH = MinHash(min_percent=80, bands=40)
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity filter chain on the labelled input documents and drop the documents it rejects.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    configure_small_batches(spark)
    chain = jobs.fit_toxicity_chain(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, chain)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no id or no words are kept."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs, NEAR_DUPLICATE_MINHASH)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    configure_small_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights (null counts as a source), using each row at most twice. Drop rows with no words."""
    return resample(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_BUDGET, jobs.MAX_COPIES)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `curve_index`, `shard` and `slot` columns for every row, including duplicates."""
    return assign_shards(docs, SHARD_DIMENSIONS, jobs.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result under the stage name and reading it back.

    Intermediate tables are cleaned up after each stage, and the session configuration is restored on exit.
    """
    output = OutputFolder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    with default_settings(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            with releasing_tables(spark):
                docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, write one directory per shard and show the file manifest."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder to write to; a rerun replaces its tables"
    )
    args = parser.parse_args()
    write_shards(
        run(build_session(), args.input, args.output), SHARD_DIMENSIONS, args.output
    ).show()


if __name__ == "__main__":
    main()
