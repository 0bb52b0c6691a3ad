"""Feed tables stored as Parquet: one table per feed, rows as delivered.

Each row carries the feed's own columns plus ``src_file`` (its landing file)
and ``landed_at`` (when that file landed). Report jobs read these directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_feed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The feed table ``name`` from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
