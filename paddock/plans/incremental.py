"""Incremental refresh of gold driver performance.

After new files land, only the seasons they touch are recomputed. A season is
touched when a newly ingested result belongs to one of its races, or when a
newly ingested race row moves a race into or out of it (the old and new season
of every such race both count).

Next to each version of the table stands how far it has read each feed: the newest
``ingestion_date`` it covers. Whatever was ingested later is new, no matter which job
ingested it or whether a run stopped before this step. A version without that mark, as
the full gold refresh writes it, is recomputed as a whole. The result is a complete new
version, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.tables import Warehouse
from paddock.plans import gold as G
from paddock.plans import silver as S
from paddock.streaming.ingest import INGESTION_DATE, ingest_feeds, read_bronze

TABLE = "driver_performance"


def touched_seasons(results_new, races_new, races_all):
    """Seasons whose driver performance can change because of the new rows."""
    ids = (results_new.select(F.col("race_id").cast("bigint").alias("race_id"))
           .unionByName(races_new.select(F.col("race_id").cast("bigint").alias("race_id")))
           .where(F.col("race_id").isNotNull()).distinct())
    seasons = (races_all.select(F.col("race_id").cast("bigint").alias("race_id"),
                                F.col("race_year").alias("season"))
               .join(ids, "race_id", "left_semi").select("season")
               .where(F.col("season").isNotNull()).distinct())
    return seasons


def _newest(bronze: DataFrame) -> int:
    """Newest ingestion time of a bronze table in microseconds; 0 if it is empty."""
    return bronze.agg(F.max(F.unix_micros(INGESTION_DATE))).first()[0] or 0


def refresh_driver_performance(spark: SparkSession, wh: Warehouse, landing_root: str) -> list[int]:
    """Ingest new result and race files, rebuild their silver snapshots and refresh gold.

    Returns the seasons recomputed (all seasons if the table does not say what it covers).
    """
    ingest_feeds(spark, wh, landing_root, ["results", "races"])
    bronze = {feed: read_bronze(wh, feed) for feed in ("results", "races")}
    newest = {feed: _newest(rows) for feed, rows in bronze.items()}
    current = wh.current_version(G.GOLD, TABLE)
    covered = wh.covered(G.GOLD, TABLE)
    if covered == newest:
        return []
    for feed, rows in bronze.items():
        S.write_snapshot(wh, feed, rows)
    results, races = wh.read(S.SILVER, "results"), wh.read(S.SILVER, "races")
    if covered is None:
        table = G.driver_performance(results, races)
    else:
        new = {feed: rows.where(F.unix_micros(INGESTION_DATE) > covered[feed]) for feed, rows in bronze.items()}
        seasons = [r[0] for r in touched_seasons(new["results"], new["races"], bronze["races"]).collect()]
        kept = wh.read_version(current).where(~F.col("season").isin(seasons))
        table = kept.unionByName(G.driver_performance(results, races.where(F.col("race_year").isin(seasons))))
    version = wh.overwrite(table, G.GOLD, TABLE, covers=newest)
    if covered is None:
        seasons = [r[0] for r in wh.read_version(version).select("season").distinct().collect()]
    return seasons
