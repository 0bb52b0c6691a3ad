"""Session settings and the shared working folder.

The library never picks a machine-local folder on its own. Streaming checkpoints,
stored schemas and written tables live under a warehouse root that the caller
passes in, or under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every paddock job relies on: UTC wall clock for audit columns and
# landing-day windows, adaptive execution for partition sizing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Landing zones hold many small files: a small per-file open cost packs
    # several files into one read task instead of one task per file, and a
    # micro-batch's file list is checked by a bounded number of listing tasks.
    # Neither changes anything for tables of large files.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings paddock expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            # The provider of an existing checkpoint cannot change; only set it
            # when the session has not chosen one.
            if spark.conf.get(key, None):
                continue
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "paddock",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with paddock's settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: jobs must not fall back to a folder that
    only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; paddock needs a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/paddock-{prefix}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write the rows to a new shared folder and read them from there.

    That cuts the lineage, and unlike a checkpoint it tells the planner the table's true
    size, so a small one is broadcast and a large one is not.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
