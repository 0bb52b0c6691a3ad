"""From raw documents to token ids for training: five stages, each on what the last one kept.

Every stage is written as Parquet and read again, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import bpe, decontamination, language_id, near_duplicates, quality
from paddock.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on ``labels``."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def clear_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_identified(docs)


def one_per_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_class(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``lang``, ``source`` and ``tokens``."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks)


STAGES = [
    ("quality rules", good_quality),
    ("language ID", clear_language),
    ("near duplicates", one_per_class),
    ("benchmark decontamination", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay in a new shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
