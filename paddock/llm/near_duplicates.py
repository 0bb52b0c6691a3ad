"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
at least 0.8. The search splits the texts recursively on tokens they share:

* Every distinct text gets a fixed number of tokens, its MinHash values. A few of them
  put it into buckets, so each bucket holds texts that share a token.
* A bucket of more than ``BUCKET_TEXTS`` texts is split again on tokens sampled for that
  bucket; a text follows 1 / threshold of its tokens on average, so a similar pair stays
  together with a known probability. The number of first buckets is chosen so that such
  a pair meets with ``TARGET_RECALL`` at the deepest level.
* Small buckets are compared in full. What is still large at the deepest level consists
  of texts that are mostly alike; it is compared in blocks, so every pair still meets.
* Texts that look alike form candidate clusters. Inside each, the whole shingle sets are
  compared, again in blocks, which decides every link exactly.

Pairs never leave a task: each one sends back how many links every text has and a
spanning star of each linked group, so a group of n copies costs n rows, not n * n.
Equal texts are one node from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.shingles import hash_functions, minhash, mix, shingle_hashes
from paddock.plans.graph import connected_components
from paddock.session import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.99
TOKENS = 64
LEVELS = 3
BUCKET_TEXTS = 256
BLOCK_SHINGLES = 1_000_000
# Four standard deviations of a similarity estimated from TOKENS values.
CANDIDATE_MARGIN = 4 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / TOKENS)

KEY_BYTES = 16
_FUNCTIONS = hash_functions(TOKENS, seed=7)


def first_buckets(threshold: float = THRESHOLD, recall: float = TARGET_RECALL,
                  levels: int = LEVELS) -> int:
    """Buckets each text needs so that a pair at the threshold meets with that recall.

    Below the first level a pair shares one followed token on average, so it survives a
    split with probability 1 - exp(-survival of the next level).
    """
    survival = 1.0
    for _ in range(levels - 1):
        survival = 1 - math.exp(-survival)
    return min(TOKENS, math.ceil(math.log(1 - recall) / math.log(1 - threshold * survival)))


def _text_key(text: str) -> F.Column:
    return F.unhex(F.md5(F.col(text)))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    roots = first_buckets()
    salts = np.arange(roots, dtype=np.uint64)
    for batch in batches:
        rows = []
        for key, doc_id, text in zip(batch["key"], batch["doc_id"], batch["text"]):
            shingles = shingle_hashes(text, SHINGLE_WORDS)
            if len(shingles):
                values = minhash(shingles, _FUNCTIONS)
                paths = mix(values[:roots] + salts).view(np.int64)
                rows.append((key, doc_id, (values >> np.uint64(32)).astype("<u4").tobytes(), paths))
        yield pd.DataFrame(rows, columns=["key", "doc_id", "tokens", "paths"]) \
            .astype({"doc_id": "Int64"})


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text with words: its smallest id, its copies, its tokens."""
    rows = docs.select(_text_key("text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                       "text").where(F.col("text").isNotNull())
    signed = rows.mapInPandas(_signatures, "key binary, doc_id long, tokens binary, paths array<long>")
    return signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                     F.first("tokens").alias("tokens"), F.first("paths").alias("paths"))


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send each text of a bucket on to the sub-buckets of its sampled tokens."""
    limit = np.uint64(int(2 ** 64 / (THRESHOLD * TOKENS)))
    for batch in batches:
        if not len(batch):
            continue
        path = batch["path"].to_numpy(np.int64).view(np.uint64)[:, None]
        tokens = np.frombuffer(b"".join(batch["tokens"]), "<u4").reshape(-1, TOKENS)
        draws = mix(mix(path + np.arange(1, TOKENS + 1, dtype=np.uint64)) + np.uint64(11))
        row, token = np.nonzero(draws < limit)
        child = mix(draws[row, token] + tokens[row, token].astype(np.uint64))
        yield pd.DataFrame({"path": child.view(np.int64), "key": batch["key"].to_numpy()[row]})


def _stars(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric boolean matrix, the smallest row it is connected to."""
    label = np.arange(len(linked))
    while True:
        spread = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, spread)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges that connect the texts of each bucket that look alike by their tokens.

    Two different blocks only add edges between groups that each block has by itself.
    """
    width = KEY_BYTES + 4 * TOKENS + 1
    needed = (THRESHOLD - CANDIDATE_MARGIN) * TOKENS
    for batch in batches:
        src, dst = [], []
        for blob in batch["texts"]:
            raw = np.frombuffer(blob, np.uint8).reshape(-1, width)
            tokens = np.ascontiguousarray(raw[:, KEY_BYTES:-1]).view("<u4")
            side = raw[:, -1]
            alike = np.empty((len(raw), len(raw)), bool)
            for i, row in enumerate(tokens):
                alike[i] = np.count_nonzero(tokens == row, axis=1) >= needed
            hubs = _stars(alike)
            known = np.arange(len(raw)) if (side == side[0]).all() else _stars(alike & (side[:, None] == side))
            for i in np.unique(known):
                if i != hubs[i]:
                    src.append(raw[i, :KEY_BYTES].tobytes())
                    dst.append(raw[hubs[i], :KEY_BYTES].tobytes())
        yield pd.DataFrame({"src": src, "dst": dst})


def _block_pairs(rows: DataFrame, blocks: str) -> DataFrame:
    """Repeat each row once per pair of blocks that its own block takes part in."""
    own = F.pmod(F.xxhash64("key"), F.col(blocks)).cast("int")
    return (rows.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other"))


def candidate_edges(texts: DataFrame) -> DataFrame:
    """Edges between texts that look alike, found by recursive splitting."""
    tokens = texts.select("key", "tokens")
    members = texts.select(F.explode("paths").alias("path"), "key")
    side = F.when(F.col("own") == F.col("high"), F.lit(b"\x01")).otherwise(F.lit(b"\x00"))
    buckets = None
    for level in range(1, LEVELS + 1):
        sizes = members.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        sized = members.join(sizes, "path").join(tokens, "key")
        last = level == LEVELS
        small = sized if last else sized.where(F.col("size") <= BUCKET_TEXTS)
        blocks = F.ceil(F.col("size") / (BUCKET_TEXTS / 2)) if last else F.lit(1)
        blocks = F.when(F.col("size") <= BUCKET_TEXTS, 1).otherwise(blocks)
        rows = _block_pairs(small.withColumn("blocks", blocks), "blocks") \
            .select("path", "low", "high", F.concat("key", "tokens", side).alias("text"))
        buckets = rows if buckets is None else buckets.unionByName(rows)
        if last:
            break
        members = stored(sized.where(F.col("size") > BUCKET_TEXTS).select("path", "key", "tokens")
                         .mapInPandas(_split, "path long, key binary"), "buckets")
        if members.isEmpty():
            break
    # Paths are hashes over all levels, so one grouping serves the buckets of all of them.
    return (buckets.groupBy("path", "low", "high").agg(F.listagg("text").alias("texts"))
            .select("texts").mapInPandas(_compare_tokens, "src binary, dst binary"))


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(text, SHINGLE_WORDS)) for text in batch["text"]]
        yield batch.drop(columns="text").assign(shingles=[s.tobytes() for s in sets],
                                                n_shingles=[len(s) for s in sets])


def _compare_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact links of each block pair.

    Per text a row with its number of links and no ``dst``, and edges without a number that
    connect what is linked. Two different blocks only add edges between groups that each
    block has by itself.
    """
    for batch in batches:
        out = []
        for low, high, texts in zip(batch["low"], batch["high"], batch["texts"]):
            texts = {t["key"]: t for t in texts}  # a repeated row counts once
            keys = list(texts)
            own = np.array([texts[k]["own"] for k in keys])
            copies = np.array([texts[k]["copies"] for k in keys], np.int64)
            sets = [np.frombuffer(texts[k]["shingles"], np.uint64) for k in keys]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            values, ids = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(values), np.int32)
            linked = np.zeros((len(keys), len(keys)), bool)
            for i in range(len(keys)):
                mine = ids[starts[i]:starts[i] + sizes[i]]
                marked[mine] = 1
                shared = np.add.reduceat(marked[ids], starts)
                marked[mine] = 0
                linked[i] = shared >= THRESHOLD * (sizes + sizes[i] - shared) - 1e-9
            np.fill_diagonal(linked, False)
            hubs, known = _stars(linked), np.arange(len(keys))
            if low != high:
                same = own[:, None] == own[None, :]
                known = _stars(linked & same)
                linked &= ~same  # the rest is counted elsewhere
            out += [(keys[i], keys[hubs[i]], None) for i in np.unique(known) if i != hubs[i]]
            out += [(keys[i], None, int(copies[linked[i]].sum())) for i in np.nonzero(linked.any(axis=1))[0]]
        yield pd.DataFrame(out, columns=["src", "dst", "links"]).astype({"links": "Int64"})


def exact_links(docs: DataFrame, texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """(src, dst, links) of all block pairs, as ``_compare_sets`` finds them."""
    members = clusters.join(texts.select("key", "doc_id", "copies"), clusters["v"] == texts["key"]) \
        .select("key", "doc_id", "copies", F.col("label").alias("cluster"))
    rows = docs.select(_text_key("text").alias("key"), F.col("doc_id").cast("long").alias("own_id"), "text")
    sets = stored(rows.join(members, "key").where(F.col("own_id").eqNullSafe(F.col("doc_id")))
                  .select("cluster", "key", "copies", "text")
                  .mapInPandas(_shingle_sets, "cluster binary, key binary, copies long, shingles binary, "
                                              "n_shingles long"), "shingles")
    blocks = sets.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BUCKET_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return (_block_pairs(sets.join(blocks, "cluster"), "blocks")
            .groupBy("cluster", "low", "high")
            .agg(F.collect_list(F.struct("key", "own", "copies", "shingles")).alias("texts"))
            .select("low", "high", "texts")
            .mapInPandas(_compare_sets, "src binary, dst binary, links long"))


def text_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per distinct text with words: its key, smallest doc_id, class and links."""
    texts = stored(distinct_texts(docs), "texts")
    clusters = connected_components(spark, candidate_edges(texts))
    links = stored(exact_links(docs, texts, clusters), "links")
    counts = links.where("dst IS NULL").groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    labels = connected_components(spark, links.where("dst IS NOT NULL").select("src", "dst"))
    labelled = texts.select("key", "doc_id", "copies") \
        .join(labels.select(F.col("v").alias("key"), "label"), "key", "left") \
        .join(counts, "key", "left") \
        .withColumn("label", F.coalesce("label", "key"))
    classes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(classes, "label").select(
        "key", "doc_id", "label", "class_id", F.col("copies").alias("n_copies"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Class and links of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``class_id`` (the smallest doc_id among all documents that it
    is linked to, directly or through others), ``n_links`` (other documents with a
    similarity of at least 0.8, equal texts included) and ``n_copies`` (rows with an
    equal text, itself included). A null text, or one without words, is linked to
    nothing and is its own class. Ids may repeat or be null; texts decide.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key("text").alias("key"))
    return rows.join(text_classes(spark, docs).drop("doc_id"), "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of every class, that with the smallest doc_id, with all its columns.

    Texts that are null or without words belong to no class and all stay.
    """
    classes = text_classes(spark, docs).select(
        F.col("key").alias("_key"), F.col("label").alias("_label"), F.col("doc_id").alias("_doc_id"),
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("_first"))
    joined = docs.join(classes, _text_key("text") == F.col("_key"), "left")
    firsts = joined.where(F.col("_key").isNull() | F.col("_first") & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    # Rows may repeat in full or share an id, so those of a class are counted. Texts without a
    # class are spread by their id and stay whatever their number.
    place = F.row_number().over(Window.partitionBy("_label", F.when(F.col("_key").isNull(), F.xxhash64("doc_id")))
                                .orderBy("_doc_id"))
    return firsts.withColumn("_place", place).where("_key IS NULL OR _place = 1") \
        .select(*[docs[name] for name in docs.columns])


def run_near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of near-duplicate texts over the whole ``documents`` table."""
    return near_duplicate_classes(spark, spark.read.parquet(f"{tables}/documents.parquet"))
