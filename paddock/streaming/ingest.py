"""Incremental ingestion of landed feed files into bronze tables.

Each feed runs as a Structured Streaming query over its landing folder with an
available-now trigger: it takes the files present at start (in modification-time
order, a bounded number per micro-batch), appends them to the bronze table and
stops. The checkpoint records which files were taken, so a later run appends
only files that landed since. The stream, its checkpoint and its stored schema
belong to one version of the bronze table; a full reload drops the table and
starts a new version with a new checkpoint and a fresh inference, so nothing
that was ingested before can hide or double the reloaded rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paddock.operators.layout import LayoutResult, compact_table
from paddock.operators.tables import Warehouse, has_files, path_exists, write_text
from paddock.sources.feeds import FEEDS, FeedSpec
from paddock.sources.files import LANDED_AT_COL, SOURCE_FILE_COL, read_feed
from paddock.sources.rescue import RESCUED
from paddock.sources.schema import apply_hints, load_or_infer_schema

BRONZE = "bronze"
COMPACTED = "bronze_compacted"
BATCHES = "_BATCHES"  # marks a bronze version that a routing job fills instead of a stream sink
INGESTION_DATE = "ingestion_date"


def to_bronze(typed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Shape typed feed rows into the bronze layout.

    Applies the feed's explicit casts and derived columns, renames to snake case,
    drops unwanted columns and stamps ``ingestion_date`` with the run's clock.
    The landing file and landing time ride along as lineage columns.
    """
    df = typed
    if spec.casts:
        df = df.withColumns({c: F.col(c).try_cast(t) for c, t in spec.casts.items()
                             if c in df.columns})
    feed_cols = [c for c in df.columns if c not in (RESCUED, SOURCE_FILE_COL, LANDED_AT_COL)]
    derived = []
    if spec.name == "races" and {"date", "time"} <= set(feed_cols):
        # Race start: date and time read as one UTC timestamp; a missing or
        # unparseable part gives NULL.
        df = df.withColumn("race_timestamp", F.try_to_timestamp(
            F.concat(F.col("date").cast("string"), F.lit(" "), F.col("time")),
            F.lit("yyyy-MM-dd HH:mm:ss")))
        derived.append("race_timestamp")
    df = df.withColumn(INGESTION_DATE, F.current_timestamp())
    ordered = [c for c in feed_cols if c not in spec.drops] + derived + \
        [RESCUED, INGESTION_DATE, SOURCE_FILE_COL, LANDED_AT_COL]
    df = df.select(*ordered)
    return df.withColumnsRenamed({k: v for k, v in spec.renames.items() if k in df.columns})


def bronze_columns(df: DataFrame) -> list[str]:
    """The bronze columns a reader sees, without the lineage columns."""
    return [c for c in df.columns if c not in (SOURCE_FILE_COL, LANDED_AT_COL)]


@dataclass
class FeedRun:
    feed: str
    version_dir: str
    checkpoint: str
    schema: StructType
    inferred_now: bool
    bronze_schema: StructType | None = None
    query: StreamingQuery | None = None


def prepare_feed(spark: SparkSession, wh: Warehouse, spec: FeedSpec,
                 landing_path: str) -> FeedRun | None:
    """Resolve a feed's table version, checkpoint and schema (inferring it on a first run).

    Returns None for a feed with no landed file yet: no stream runs and no
    schema is stored, so the schema is inferred from real files at its first
    non-empty run.
    """
    vdir = wh.latest_version(BRONZE, spec.name) or wh.new_version(BRONZE, spec.name)
    if not has_files(spark, landing_path):
        return None
    if path_exists(spark, f"{vdir}/{BATCHES}"):
        raise ValueError(f"bronze table {spec.name} is filled by a routing job")
    version = vdir.rsplit("/", 1)[1]
    checkpoint = wh.claim(wh.checkpoint_dir(BRONZE, spec.name, version))
    schema_dir = wh.claim(f"{wh.schema_dir(spec.name)}/{version}")
    schema, inferred = load_or_infer_schema(spark, spec, landing_path, schema_dir)
    return FeedRun(spec.name, vdir, checkpoint, schema, inferred)


def launch(spark: SparkSession, spec: FeedSpec, run: FeedRun, landing_path: str, *,
           max_files: int | None = None) -> FeedRun:
    """Start the available-now ingestion stream of a prepared feed; returns at once."""
    typed = read_feed(spark, spec, landing_path, run.schema, streaming=True, max_files=max_files)
    bronze = to_bronze(typed, spec)
    version = run.version_dir.rsplit("/", 1)[1]
    run.bronze_schema = bronze.schema
    run.query = (bronze.writeStream.format("parquet")
                 .queryName(f"ingest_{spec.name}_{version}")
                 .option("checkpointLocation", run.checkpoint)
                 .option("path", run.version_dir)
                 .outputMode("append")
                 .trigger(availableNow=True)
                 .start())
    return run


def start_feed(spark: SparkSession, wh: Warehouse, spec: FeedSpec, landing_path: str, *,
               max_files: int | None = None) -> FeedRun | None:
    """Prepare and start one feed's ingestion stream; None if nothing has landed."""
    run = prepare_feed(spark, wh, spec, landing_path)
    return None if run is None else launch(spark, spec, run, landing_path, max_files=max_files)


def await_runs(wh: Warehouse, runs: list[FeedRun]) -> None:
    """Wait for every stream; publish each finished table; raise the first error."""
    errors = []
    for run in runs:
        if run is None or run.query is None:
            continue
        try:
            run.query.awaitTermination()
            exc = run.query.exception()
            if exc is not None:
                raise RuntimeError(f"ingestion of {run.feed} failed: {exc}")
            wh.publish(run.version_dir, run.bronze_schema)
        except Exception as err:  # collect, then stop the others and raise
            errors.append(err)
    if errors:
        for run in runs:
            if run is not None and run.query is not None and run.query.isActive:
                run.query.stop()
        raise errors[0]


def ingest_feeds(spark: SparkSession, wh: Warehouse, landing_root: str,
                 feeds: list[str] | None = None, *,
                 max_files: int | None = None) -> list[FeedRun]:
    """Run the ingestion of several feeds together and wait for all of them.

    ``landing_root`` holds one folder per feed, named as the feed.
    """
    names = feeds or list(FEEDS)
    # Schemas first (a first run infers them; the feeds' inference jobs run side
    # by side), then all streams run together.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = [(n, pool.submit(prepare_feed, spark, wh, FEEDS[n], f"{landing_root}/{n}"))
                   for n in names]
        prepared = [(n, f.result()) for n, f in futures]
    runs = [run for _, run in prepared if run is not None]
    try:
        for run in runs:
            launch(spark, FEEDS[run.feed], run, f"{landing_root}/{run.feed}", max_files=max_files)
    except Exception:
        for run in runs:
            if run.query is not None:
                run.query.stop()
        raise
    await_runs(wh, runs)
    return runs


def full_reload(spark: SparkSession, wh: Warehouse, feed: str, landing_path: str, *,
                max_files: int | None = None) -> FeedRun:
    """Forget a feed's ingestion and ingest every landed file again.

    The bronze table is dropped and written to a new location with a new
    checkpoint and a freshly inferred schema. The old checkpoint and schema are deleted if
    ``wh`` has written them; those of an earlier run stay behind unused, as do the old
    version's files.
    """
    old = wh.latest_version(BRONZE, feed)
    if old is not None:
        version = old.rsplit("/", 1)[1]
        wh.remove(wh.checkpoint_dir(BRONZE, feed, version))
        wh.remove(f"{wh.schema_dir(feed)}/{version}")
    wh.drop(BRONZE, feed)
    vdir = wh.new_version(BRONZE, feed)
    write_text(spark, f"{vdir}/_STARTED", "")
    run = start_feed(spark, wh, FEEDS[feed], landing_path, max_files=max_files)
    await_runs(wh, [run])
    return run


def read_bronze(wh: Warehouse, feed: str, lineage: bool = False, compacted: bool = False) -> DataFrame:
    """The bronze table of a feed; with ``lineage`` also its source file and landing time.

    With ``compacted`` its rows come from the compacted copy, and only those ingested since
    from the stream's small files.
    """
    vdir = wh.current_version(BRONZE, feed)
    if vdir is None:
        raise FileNotFoundError(f"bronze table {feed} does not exist")
    df = wh.read_version(vdir)
    covered = wh.covered(COMPACTED, feed) if compacted else None
    if covered is not None and covered["version"] == vdir.rsplit("/", 1)[1]:
        since = df.where(F.unix_micros(INGESTION_DATE) > covered["ingested"])
        both = wh.read(COMPACTED, feed).unionByName(since, allowMissingColumns=True)
        df = wh.corrected(both, vdir).select(*df.columns)
    return df if lineage else df.select(*bronze_columns(df))


def bronze_or_empty(wh: Warehouse, feed: str, lineage: bool = False) -> DataFrame:
    """The bronze table, or one without rows for a feed of which nothing has landed yet."""
    if wh.exists(BRONZE, feed):
        return read_bronze(wh, feed, lineage)
    spec = FEEDS[feed]
    fields = apply_hints(spec.raw_struct, spec.hints).fields + StructType.fromDDL(
        f"{RESCUED} string, {SOURCE_FILE_COL} string, {LANDED_AT_COL} timestamp").fields
    df = to_bronze(wh.spark.createDataFrame([], StructType(fields)), spec)
    return df if lineage else df.select(*bronze_columns(df))


def compact_bronze(wh: Warehouse, feed: str) -> LayoutResult:
    """Copy a feed's bronze table into few large files, as a new version of ``bronze_compacted``.

    The live sink and its checkpoint are only read, so ingestion goes on as before. Rows of
    withdrawn files are left out.
    """
    version = (wh.current_version(BRONZE, feed) or "").rsplit("/", 1)[-1]
    return compact_table(wh, BRONZE, feed, into=COMPACTED, covers=lambda rows: {
        "version": version, "ingested": rows.agg(F.max(F.unix_micros(INGESTION_DATE))).first()[0] or 0})


def stored_schema(wh: Warehouse, feed: str) -> StructType | None:
    """The schema the current bronze version of ``feed`` was ingested with."""
    from paddock.sources.schema import load_schema
    vdir = wh.current_version(BRONZE, feed) or wh.latest_version(BRONZE, feed)
    if vdir is None:
        return None
    return load_schema(wh.spark, f"{wh.schema_dir(feed)}/{vdir.rsplit('/', 1)[1]}")
