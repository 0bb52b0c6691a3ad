"""Benchmark decontamination: test items that leaked into training documents.

A document leaks an item when it holds at least 80 % of the item's five-word shingles,
wherever they stand. Case is ignored. ``paddock.llm.containment`` does the search, so
short items are found inside documents of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.containment import PassageIndex
from paddock.llm.tables import small_batches

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Characters of benchmark text that one pass over the documents searches for. A larger
# benchmark is searched block by block, so what is sent to the tasks stays bounded.
BLOCK_CHARS = 20_000_000


def benchmark_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Split the benchmark into blocks of about ``BLOCK_CHARS`` characters."""
    texts = benchmark.where(F.col("text").isNotNull()).groupBy("text") \
        .agg(F.collect_set("item_id").alias("item_ids"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + int(total) // BLOCK_CHARS
    return [texts.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block) for block in range(count)]


def _searches(spark: SparkSession, benchmark: DataFrame) -> Iterator[Broadcast]:
    """For each block of the benchmark its index and the item ids of each of its texts."""
    for block in benchmark_blocks(benchmark):
        items = block.collect()
        index = PassageIndex({i: item["text"].lower() for i, item in enumerate(items)},
                             SHINGLE_WORDS, THRESHOLD)
        yield spark.sparkContext.broadcast((index, [item["item_ids"] for item in items]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every benchmark item that a document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Null
    and empty texts hold nothing. Items of fewer than five words are too short to prove a
    leak and match nothing. Items with equal texts are all reported; a repeated document
    row is reported as often as it occurs. Empty tables give an empty result.
    """
    schema = "doc_id long, item_ids array<long>, containment double"
    rows = docs.where(F.col("text").isNotNull()) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    found = None
    for shared in _searches(docs.sparkSession, benchmark):
        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index, item_ids = shared.value
            for batch in batches:
                doc_ids = batch["doc_id"].astype("Int64")
                leaks = [(doc_ids[row], item_ids[item], index.share(item, shingles))
                         for row, item, shingles in index.search(batch["text"])]
                yield pd.DataFrame(leaks, columns=["doc_id", "item_ids", "containment"]) \
                    .astype({"doc_id": "Int64"})

        leaks = rows.mapInPandas(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found.select("doc_id", F.explode("item_ids").alias("item_id"), "containment")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row is judged on its own text where it is read, so nothing is shuffled.
    """
    small_batches(docs.sparkSession)
    for shared in _searches(docs.sparkSession, benchmark):
        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, _ = shared.value
            for batch in batches:
                texts = ((text.as_py() or "").lower() for text in batch.column("text"))
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in index.search(texts)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Leaked items of ``benchmark`` over the whole ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
