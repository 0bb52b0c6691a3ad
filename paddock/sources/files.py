"""Readers for landed feed files, in batch or as a stream.

Both modes share one plan so that a stream and a batch read of the same files
give the same rows. Every row carries the name of its landing file and the
file's modification time, which is when it landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.sources.feeds import (CSV_HEADER, CSV_POSITIONAL, JSON_ARRAY, JSON_LINES,
                                   FeedSpec)
from paddock.sources.rescue import (CORRUPT, type_json_records, type_text_columns,
                                    with_csv_surplus)

SOURCE_FILE_COL = "_source_file"
LANDED_AT_COL = "_landed_at"

# CSV as the feed writes it: RFC 4180 quoting, text kept exactly as delivered,
# unquoted empty fields are missing values.
CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _lineage() -> list[Column]:
    return [F.col("_metadata.file_name").alias(SOURCE_FILE_COL),
            F.col("_metadata.file_modification_time").alias(LANDED_AT_COL)]


# Landing times of a feed can span decades (late and re-sent files), so the
# file source must not ignore files by age; the checkpoint already records
# every file taken.
MAX_FILE_AGE = "36500d"

# Every micro-batch has a fixed cost, so its size is bounded by bytes: a feed of many tiny
# files takes few batches, one of large files as many as its data needs.
MAX_BATCH_BYTES = 4 * 1024 ** 3


def _reader(spark: SparkSession, streaming: bool, max_files: int | None):
    if streaming:
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if max_files:
            return reader.option("maxFilesPerTrigger", str(max_files))
        return reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return spark.read


def string_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_json_records(spark: SparkSession, path: str, multiline: bool, *,
                      streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """One row per JSON record: ``record`` text plus lineage columns.

    JSON lines give one record per non-blank line. A multi-line file holds one
    array (one record per element) or a single object. Such a file is read whole
    by one task, so one landing file must fit in a task's memory.
    """
    reader = _reader(spark, streaming, max_files).format("text")
    if multiline:
        reader = reader.option("wholetext", "true")
    raw = reader.load(path).select(F.col("value"), *_lineage())
    if multiline:
        elements = F.from_json("value", "array<string>")
        single = F.when(F.ltrim("value").startswith("{"), F.array(F.col("value")))
        records = F.coalesce(elements, single, F.array(F.col("value")))
        return raw.select(F.explode(records).alias("record"), SOURCE_FILE_COL, LANDED_AT_COL)
    return (raw.where(F.trim("value") != "")
            .select(F.col("value").alias("record"), SOURCE_FILE_COL, LANDED_AT_COL))


def read_json_feed(spark: SparkSession, path: str, schema: StructType, multiline: bool, *,
                   streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Typed rows of a JSON feed with ``_rescued_data`` and lineage columns."""
    records = read_json_records(spark, path, multiline, streaming=streaming, max_files=max_files)
    return type_json_records(records, "record", schema)


def read_csv_feed(spark: SparkSession, path: str, schema: StructType, header: bool, *,
                  streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Typed rows of a CSV feed with ``_rescued_data`` and lineage columns.

    Every field is read as text and converted by the same rules as JSON, so a
    value that does not fit is rescued rather than failing the batch. Fields
    beyond the schema's width go to ``_rescued_data`` as ``_c<position>``.
    """
    text_schema = string_schema(schema).add(StructField(CORRUPT, StringType(), True))
    reader = _reader(spark, streaming, max_files).format("csv").schema(text_schema)
    reader = reader.options(**CSV_OPTIONS).option("header", "true" if header else "false")
    # Headed feeds are small dimension files whose text may span lines when
    # quoted; positional feeds stay splittable.
    reader = reader.option("multiLine", "true" if header else "false")
    raw = reader.load(path).select("*", *_lineage())
    staged, surplus = with_csv_surplus(raw, CORRUPT, len(schema.fields))
    return type_text_columns(staged, schema, extra=surplus).drop(CORRUPT)


def read_feed(spark: SparkSession, spec: FeedSpec, path: str, schema: StructType, *,
              streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Typed rows of any feed, in the source's own field names."""
    if spec.fmt in (JSON_LINES, JSON_ARRAY):
        return read_json_feed(spark, path, schema, spec.fmt == JSON_ARRAY,
                              streaming=streaming, max_files=max_files)
    if spec.fmt in (CSV_HEADER, CSV_POSITIONAL):
        return read_csv_feed(spark, path, schema, spec.fmt == CSV_HEADER,
                             streaming=streaming, max_files=max_files)
    raise ValueError(f"unknown feed format {spec.fmt}")


def read_raw_feed(spark: SparkSession, spec: FeedSpec, path: str, *,
                  streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Rows of a feed exactly as delivered, typed by the feed's declared layout.

    Used by jobs that work on the feed itself (de-duplication, running totals,
    arrival tracking) rather than on the bronze table.
    """
    return read_feed(spark, spec, path, spec.raw_struct, streaming=streaming,
                     max_files=max_files).drop("_rescued_data")
