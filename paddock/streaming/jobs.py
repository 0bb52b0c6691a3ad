"""Stateful Structured Streaming jobs over the landed feeds.

Every job reads landing folders as file streams (files in landing order, a
bounded number per micro-batch), keeps its state in the checkpoint, and runs
with an available-now trigger, so it can be stopped and resumed without losing
or double-counting a file.

Sinks are written by ``foreachBatch`` into one folder per micro-batch,
``batch_id=<n>``, replaced whole when a batch is replayed after a failure, so
each batch lands exactly once:

* results that change (running totals, per-window counts, first arrivals) hold
  the rows a batch updated; readers take the newest row per key
  (``read_upserts``);
* de-duplicated records are append-only: each batch holds only the records first
  seen in it;
* routed lap rows go to the bronze lap table or to quarantine, each row to one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.latest import latest_per_key
from paddock.operators.tables import STREAM_LOG, Warehouse, path_exists, write_text
from paddock.plans.profile import lateness_days, race_dates
from paddock.sources.feeds import FEEDS, LANDED_AT, SOURCE_FILE
from paddock.sources.files import LANDED_AT_COL, MAX_BATCH_BYTES, SOURCE_FILE_COL, read_feed, read_raw_feed
from paddock.sources.rescue import RESCUED
from paddock.streaming.ingest import BATCHES, BRONZE, to_bronze

STREAMS = "streams"
BATCH = "batch_id"


def feed_stream(spark: SparkSession, feed: str, landing_path: str,
                max_files: int | None = None) -> DataFrame:
    """A feed's landed files as a stream of rows with ``src_file`` and ``landed_at``."""
    df = read_raw_feed(spark, FEEDS[feed], landing_path, streaming=True, max_files=max_files)
    return df.withColumnsRenamed({SOURCE_FILE_COL: SOURCE_FILE, LANDED_AT_COL: LANDED_AT})


def _await(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


def run_changes(wh: Warehouse, name: str, stream: DataFrame, mode: str) -> str:
    """Run a stateful stream to completion, one folder of changed rows per batch."""
    path = f"{wh.table_dir(STREAMS, name)}/changes"
    q = (stream.writeStream.outputMode(mode).queryName(f"{name}_changes")
         .option("checkpointLocation", wh.checkpoint_dir(STREAMS, name, "changes"))
         .foreachBatch(_batch_writer(path)).trigger(availableNow=True).start())
    _await(q)
    return path


def read_upserts(spark: SparkSession, path: str, keys: list[str], ddl: str) -> DataFrame:
    """Current rows of an upsert log: per key, the row of the newest batch."""
    schema = StructType.fromDDL(ddl)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return latest_per_key(df, keys, BATCH).select(*[f.name for f in schema.fields])


# -- lap rows per landing day ---------------------------------------------------------

LAP_COUNTS = "window_start timestamp, window_end timestamp, race string, rows bigint"


def lap_counts_by_landing_day(spark: SparkSession, wh: Warehouse, landing_path: str) -> DataFrame:
    """Lap rows and distinct races landing per UTC day (tumbling windows on landed_at).

    The state is one count per day and race, however many laps land. There is no
    watermark: a file copied or restored later may carry an older landing time, and its
    rows still count.
    """
    laps = feed_stream(spark, "lap_times", landing_path)
    counts = (laps.groupBy(F.window(LANDED_AT, "1 day").alias("w"),
                           F.coalesce(F.col("raceId").cast("string"), F.lit("")).alias("race"))
              .agg(F.count("*").alias("rows"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "race", "rows"))
    path = run_changes(wh, "lap_counts_by_landing_day", counts, "update")
    by_race = read_upserts(spark, path, ["window_start", "race"], LAP_COUNTS)
    return by_race.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("race") != "").alias("races"))


# -- de-duplicated result records ----------------------------------------------------

RESULT_FIELDS = FEEDS["results"].feed_columns
RECORDS = FEEDS["results"].raw_schema + ", first_landed_at timestamp, src_file string"


def dedupe_results(spark: SparkSession, wh: Warehouse, landing_path: str) -> DataFrame:
    """Each distinct result record once, from its first delivery.

    A record is all feed columns (NULL equal to NULL). A streaming aggregation
    keyed by the record keeps, in the state store, its earliest copy
    (``min`` of landing time, then file name) and the first and latest
    micro-batch time it was seen (``current_timestamp()`` is fixed within a
    micro-batch). Each micro-batch appends only the records first seen in it,
    so every record is appended once, with the earliest of its copies; copies in
    later files or after a restart only touch the state. Everything stays in the
    JVM, with one state entry per distinct record.
    """
    stream = feed_stream(spark, "results", landing_path).withColumn(
        "__batch_time", F.current_timestamp())
    seen = (stream.groupBy(*RESULT_FIELDS)
            .agg(F.min(F.struct(LANDED_AT, SOURCE_FILE)).alias("__first"),
                 F.min("__batch_time").alias("__seen_first"),
                 F.max("__batch_time").alias("__seen_last")))
    out_path = wh.table_dir(STREAMS, "result_records")
    cols = [F.col(c) for c in RESULT_FIELDS]

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("__seen_first") == F.col("__seen_last"))
               .select(*cols, F.col("__first").getField(LANDED_AT).alias("first_landed_at"),
                       F.col("__first").getField(SOURCE_FILE).alias("src_file")))
        new.write.mode("overwrite").parquet(f"{out_path}/{BATCH}={batch_id}")

    q = (seen.writeStream.outputMode("update").queryName("result_records")
         .option("checkpointLocation", wh.checkpoint_dir(STREAMS, "result_records", "state"))
         .foreachBatch(append_new).trigger(availableNow=True).start())
    _await(q)
    schema = StructType.fromDDL(RECORDS)
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_path).select(*[f.name for f in schema.fields])


TOTALS = "driverId bigint, results bigint, points double"


def running_driver_points(spark: SparkSession, wh: Warehouse, landing_path: str) -> DataFrame:
    """Running results and points per driver over de-duplicated result records.

    Two chained streams: de-duplication appends records, and a second stream over
    that sink keeps one total per driver, writing the drivers it updated after
    each micro-batch.
    """
    dedupe_results(spark, wh, landing_path)
    records = (spark.readStream.schema(StructType.fromDDL(RECORDS))
               .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
               .option("recursiveFileLookup", "true")
               .parquet(wh.table_dir(STREAMS, "result_records")))
    totals = (records.where(F.col("driverId").isNotNull()).groupBy("driverId")
              .agg(F.count("*").alias("results"),
                   F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points")))
    path = run_changes(wh, "running_driver_points", totals, "update")
    return read_upserts(spark, path, ["driverId"], TOTALS)


# -- first delivery per race and feed ---------------------------------------------------

COMPLETENESS = ("raceId bigint, results_at timestamp, pit_stops_at timestamp, "
                "lap_times_at timestamp, qualifying_at timestamp")
EVENT_FEEDS = ["results", "pit_stops", "lap_times", "qualifying"]


def race_feed_completeness(spark: SparkSession, wh: Warehouse, landing_root: str) -> DataFrame:
    """Per race, when each of the four event feeds first delivered a row for it."""
    parts = [feed_stream(spark, f, f"{landing_root}/{f}")
             .select(F.col("raceId").cast("bigint").alias("raceId"), F.lit(f).alias("feed"),
                     LANDED_AT)
             for f in EVENT_FEEDS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    firsts = (union.where(F.col("raceId").isNotNull()).groupBy("raceId")
              .agg(*[F.min(F.when(F.col("feed") == f, F.col(LANDED_AT))).alias(f"{f}_at")
                     for f in EVENT_FEEDS]))
    path = run_changes(wh, "race_feed_completeness", firsts, "update")
    cur = read_upserts(spark, path, ["raceId"], COMPLETENESS)
    feeds = sum((F.col(f"{f}_at").isNotNull().cast("int") for f in EVENT_FEEDS), F.lit(0))
    return cur.withColumn("feeds", feeds.cast("int"))


# -- routing late lap rows ---------------------------------------------------------------

LATE_LAPS = FEEDS["lap_times"].raw_schema + ", src_file string, landed_at timestamp, lateness_days int"


def route_late_laps(spark: SparkSession, wh: Warehouse, landing_path: str, races: DataFrame,
                    max_days: int = 30) -> DataFrame:
    """Keep late lap rows out of the bronze lap table.

    Rows landing over ``max_days`` after their race, or for an unknown race date, go to the
    quarantine table, which is returned; all others go to bronze ``lap_times`` in its usual
    layout. This job then fills that table in place of the plain ingestion.

    ``races`` is a static table. Its race dates (one row per race) are written
    once as a small table before the stream starts, so micro-batches join to
    that table instead of aggregating the races again. Each micro-batch is computed once and
    written to both tables under its batch id, so a replayed batch replaces its own files
    and every row lands in exactly one table.
    """
    wh.overwrite(race_dates(races), STREAMS, "race_dates")
    dates = wh.read(STREAMS, "race_dates")
    bronze = wh.latest_version(BRONZE, "lap_times") or wh.new_version(BRONZE, "lap_times")
    if path_exists(spark, f"{bronze}/{STREAM_LOG}"):
        raise ValueError("bronze lap_times is filled by the plain ingestion")
    write_text(spark, f"{bronze}/{BATCHES}", "")
    spec = FEEDS["lap_times"]
    laps = read_feed(spark, spec, landing_path, spec.raw_struct, streaming=True)
    scored = laps.join(dates, "raceId", "left_outer").withColumn(
        "lateness_days", lateness_days(LANDED_AT_COL).cast("int"))
    quarantine = f"{wh.table_dir(STREAMS, 'late_laps')}"
    schema = StructType.fromDDL(LATE_LAPS)
    cols = [f.name for f in schema.fields]
    typed = StructType.fromDDL(spec.fixed_schema)
    on_time_rows = to_bronze(spark.createDataFrame([], laps.schema).select(*_as_bronze(typed)), spec)

    def route(batch: DataFrame, batch_id: int) -> None:
        late = F.col("lateness_days").isNull() | (F.col("lateness_days") > max_days)
        batch = batch.persist()
        try:
            batch.where(late).withColumnsRenamed({SOURCE_FILE_COL: SOURCE_FILE, LANDED_AT_COL: LANDED_AT}) \
                .select(*cols).write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch_id}")
            to_bronze(batch.where(~late).select(*_as_bronze(typed)), spec) \
                .write.mode("overwrite").parquet(f"{bronze}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    q = (scored.writeStream.queryName("lap_routing")
         .option("checkpointLocation", wh.checkpoint_dir(STREAMS, "lap_routing", "sink"))
         .foreachBatch(route).trigger(availableNow=True).start())
    _await(q)
    if not path_exists(spark, quarantine):
        return spark.createDataFrame([], schema)
    wh.publish(bronze, on_time_rows.schema)
    return spark.read.schema(schema).parquet(quarantine).select(*cols)


def _as_bronze(typed: StructType) -> list[Column]:
    """Lap rows in the bronze table's types; an id too large for them is rescued as text."""
    lost = F.to_json(F.struct(*[F.when(F.col(f.name).try_cast(f.dataType).isNull(), F.col(f.name).cast("string"))
                                .alias(f.name) for f in typed.fields]))
    return [*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in typed.fields],
            F.coalesce(F.col(RESCUED), F.nullif(lost, F.lit("{}"))).alias(RESCUED), SOURCE_FILE_COL, LANDED_AT_COL]
