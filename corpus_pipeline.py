"""Prepare the ``documents`` table for language-model training.

Five stages, each over all that the one before it kept: toxic documents go,
repeated passages are cut out, near-duplicate groups are reduced to one
document each, documents that contain benchmark items go, and what is left is
encoded to token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import bpe, decontaminate, line_dedup, near_dedup, toxicity
from daybook.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted toxic by a model learned from the ``labels`` table."""
    return toxicity.remove_toxic(docs, toxicity.train_on_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(docs, run_folder(spark, "line-dedup"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is similar in its five-word shingles."""
    return near_dedup.remove_near_duplicates(docs, run_folder(spark, "near-dedup"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``; each result is stored before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
