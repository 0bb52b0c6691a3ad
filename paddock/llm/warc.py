"""WARC archives: written by Spark, read in splits, checked by their chain of lengths.

An archive is one long file, so several tasks read it, each starting somewhere inside.
A record begins with ``WARC/1.0``, but so may a line in a saved page. Each task therefore
reports every place that looks like a beginning, with the place where its length says the
next record starts. The file's own start is a record for certain, and so is whatever it
leads to. Pointer jumping follows that chain in a logarithmic number of joins: each round
doubles the length of every jump and the part of the chain known. Places that the chain
never reaches are payload.

Pages with equal payloads are stored once; the others are revisit records that refer to
the stored one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import new_run_dir, shared_dir, stored

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
LINKS_PER_PARTITION = 1_000_000
MIN_REVISIT_BYTES = 1000  # smaller payloads are stored again: a revisit saves nothing


def plan_records(pages: DataFrame) -> DataFrame:
    """One row per page with its record type, digest and the record it refers to.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload. Of
    equal payloads of ``MIN_REVISIT_BYTES`` or more, the largest page_id is stored. If
    that page is repeated, every repeat is stored.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", payload.alias("payload"),
                           F.sha1(payload.cast("binary")).alias("digest"),
                           F.octet_length(payload).alias("length"))
    shared = (pages.select(F.col("page_id").cast("long").alias("page_id"), payload.alias("payload"))
              .where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
              .groupBy(F.sha1(F.col("payload").cast("binary")).alias("digest"))
              .agg(F.max("page_id").cast("string").alias("stored_id"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    shared = stored(shared, "shared-payloads")  # if there are few, the pages need not move
    revisits = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    return records.join(shared, "digest", "left").withColumn(
        "type", F.when(revisits, "revisit").otherwise("response"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages as WARC files under ``path``, one record each.

    Every record is a row of a text file whose line separator is the end of a record, so
    Spark's own writer commits the files, on any file system. Line breaks in a url are
    percent-encoded.
    """
    def name(page_id: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id, F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))

    def header(field: str, value: F.Column) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{field}: "), value, F.lit("\r\n")), F.lit(""))

    revisit = F.col("type") == "revisit"
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    records = plan_records(pages).select(F.concat(
        F.lit(MAGIC), header("WARC-Type", F.col("type")), header("WARC-Record-ID", name("page_id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Refers-To", name("stored_id"))).otherwise(""),
        header("Content-Type", F.lit("text/html")),
        header("Content-Length", F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload"))))
    records.write.option("lineSep", RECORD_END).text(path)


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add where each piece's magic stands, counted from its split's first piece."""
    split, at = None, 0
    for batch in batches:
        starts = []
        for file, block, length in zip(*[batch.column(i).to_pylist() for i in range(3)]):
            if (file, block) != split:
                split, at = (file, block), 0
            starts.append(at - len(MAGIC))
            at += length + len(MAGIC)
        columns = [*batch.columns[:2], pa.array(starts, pa.int64()), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["file", "block", "start", "length", "value"])


def located_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, value) of every place that looks like a record; files are numbered.

    The files are read once and the pieces stored. Another read may split the files
    elsewhere, since Spark sizes splits by the cores it has at that time, and offsets
    counted in one read say nothing about the splits of another.
    """
    # Splits of a file with a custom line separator: a piece belongs to the split
    # that it starts in, or right behind.
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.octet_length("value").cast("long").alias("length"), F.col("value").cast("binary").alias("value"))
    pieces = stored(lines.mapInArrow(_offsets, "file string, block long, start long, length long, value binary"),
                    "archive-pieces", compression="zstd")
    sizes = pieces.groupBy("file", "block").agg(F.sum(F.col("length") + len(MAGIC)).alias("size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored(sizes.select(
        "file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
        F.dense_rank().over(Window.orderBy("file")).alias("file_id")), "archive-splits")
    return (pieces.join(splits, ["file", "block"])
            .select(F.col("file_id").alias("file"), (F.col("before") + F.col("start")).alias("offset"), "value")
            .where("offset >= 0"))


def follow_chain(links: DataFrame) -> DataFrame:
    """(file, offset) of the records that each file's start leads to.

    ``links`` has ``file``, ``offset`` and ``next``, with one row per candidate.
    """
    longest, total = links.groupBy("file").count().agg(F.max("count"), F.sum("count")).first()
    parts = 1 + (total or 0) // LINKS_PER_PARTITION  # a link is three numbers: few files hold them all
    jumps = links.coalesce(parts).checkpoint()
    reached = jumps.where("offset = 0").select("file", "offset")
    for _ in range((longest or 0).bit_length()):
        further = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        reached = reached.unionByName(further).coalesce(parts).checkpoint()
        target = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(target, ["file", "next"]).select("file", "offset", F.col("after").alias("next")) \
            .coalesce(parts).checkpoint()
    # The last record of a file leads to its end, where none begins.
    return reached.join(links, ["file", "offset"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``.

    Returns ``type``, ``record_id``, ``url``, ``digest``, ``refers_to`` and the ``payload``
    in bytes. Headers that a record lacks are null. An empty folder gives no rows.
    """
    shared_dir(spark)
    pieces = located_pieces(spark, path)
    length = F.try_to_number(F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1), F.lit("9" * 18))
    heads = pieces.select("file", "offset", F.substring_index(F.col("value").cast("string"), RECORD_END, 1).alias("head"))
    candidates = heads.select("file", "offset", (
        F.col("offset") + len(MAGIC) + F.octet_length("head") + len(RECORD_END) + length
        + len(RECORD_END)).cast("long").alias("next")).checkpoint()
    records = follow_chain(candidates).select("file", "offset", F.col("offset").alias("record"))
    # A place off the chain belongs to the payload of the record before it. Only records
    # cut up that way are put together again; all others are whole where they were read.
    by_file = Window.partitionBy("file").orderBy("offset")
    owned = (candidates.select("file", "offset").join(records, ["file", "offset"], "left")
             .withColumn("owner", F.last("record", ignorenulls=True).over(by_file))
             .withColumn("following", F.lead("offset").over(by_file))
             .withColumn("following_record", F.lead("record").over(by_file)))
    is_cut = F.col("record").isNull() | F.col("following").isNotNull() & F.col("following_record").isNull()
    cut = stored(owned.where(is_cut).select("file", "offset", "owner", F.lit(True).alias("cut")), "cut-records")
    pieces = pieces.join(cut, ["file", "offset"], "left")
    joined = pieces.where("cut AND owner IS NOT NULL").groupBy("file", "owner").agg(
        F.expr(f"listagg(value, X'{MAGIC.encode().hex()}') WITHIN GROUP (ORDER BY offset)").alias("content"))
    whole = pieces.where("cut IS NULL").select(F.col("value").alias("content")).unionByName(joined.select("content"))
    head = F.substring_index(F.col("content").cast("string"), RECORD_END, 1)

    def header(name: str) -> F.Column:
        return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r]*)", 1), F.lit(""))

    return whole.withColumn("head", head).select(
        header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"), header("WARC-Payload-Digest").alias("digest"),
        header("WARC-Refers-To").alias("refers_to"),
        F.substring("content", F.octet_length("head") + len(RECORD_END) + 1,
                    header("Content-Length").cast("int")).alias("payload"))


def page_records(archived: DataFrame) -> DataFrame:
    """One row per archived page, revisits with the payload size and digest of what they refer to."""
    def page(name: str) -> F.Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*):", 1), F.lit("")).cast("long")

    records = archived.select("type", "record_id", "url", "refers_to", F.octet_length("payload").alias("bytes"),
                              F.sha1("payload").alias("sha1"))
    stored = records.where("type = 'response'").groupBy(F.col("record_id").alias("refers_to")) \
        .agg(F.max("bytes").alias("stored_bytes"), F.max("sha1").alias("stored_sha1"))
    return records.join(stored, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("stored_bytes", "bytes").cast("long").alias("payload_bytes"),
        F.coalesce("stored_sha1", "sha1").alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), "url")


def run_archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared folder and read it back."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return page_records(read_archives(spark, path))
