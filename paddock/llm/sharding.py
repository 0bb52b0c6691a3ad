"""Training shards that all hold the same mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank,
its rank divided by the size of its source, spreads every source evenly over 0 to 1.
Sorting all rows by it interleaves the sources in proportion, and cutting that order into
equal runs gives shards whose row counts differ by one at most and whose share of every
source is that of the whole.

Ranks come from a distributed sort: each sorted partition numbers its own rows, and only
the partitions' row counts are summed up. No source or shard has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir

SHARDS = 40
SEED = 17
ROW_BYTES = 16  # stored per row besides its text


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Number all rows from 0 in this order, gapless, without one task seeing them all.

    The sorted rows are checkpointed, so the numbers stay put if a task is run again.
    """
    in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_partition", F.spark_partition_id()).withColumn("_row", in_partition).checkpoint())
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_partition").agg(F.count("*").alias("rows"))
               .select("_partition", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before")))
    # One row per partition of the sort, however large the table.
    return (ordered.join(F.broadcast(offsets), "_partition")
            .withColumn(name, F.col("_before") + F.col("_row")).drop("_partition", "_row", "_before"))


def assign_shards(rows: DataFrame, source: str = "source", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless position in the shard) to every row.

    All columns stay and are sorted along, so pass only those worth moving. A null source
    is a source of its own. Equal rows may swap places; nothing else depends on the order
    of the input.
    """
    shared_dir(rows.sparkSession)
    shuffled = number_rows(rows.withColumn("_draw", F.xxhash64(F.lit(seed), *rows.columns)),
                           [source, "_draw"], "_rank")
    sizes = shuffled.groupBy(F.col(source).alias("_source")) \
        .agg(F.min("_rank").alias("_first"), F.count("*").alias("_size"))
    spread = (shuffled.join(sizes, F.col(source).eqNullSafe(F.col("_source")))
              .withColumn("_fraction", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_size"))
              .drop("_source", "_first", "_size", "_rank"))
    total = rows.count()
    placed = number_rows(spread, ["_fraction", "_draw"], "_place")
    shard = F.floor(F.col("_place") * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards).cast("long")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first)
            .drop("_place", "_draw", "_fraction"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order; large shards take several files."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def run_shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size it takes up."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
