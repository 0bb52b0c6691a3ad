"""End-to-end runs of the warehouse: raw -> bronze -> silver -> gold -> maintenance.

Each stage waits for the previous one and any failure stops the run. Every
stage is repeatable: ingestion takes only files not yet ingested, snapshots are
recomputed from all of bronze, histories take what is new to them, and gold tables are
recomputed from silver, so a second run with no new files leaves every table's
rows unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock.operators.layout import cluster_table, compact_table
from paddock.operators.tables import Warehouse
from paddock.plans import gold as G
from paddock.plans import silver as S
from paddock.sources.feeds import FEEDS
from paddock.streaming.ingest import BRONZE, bronze_or_empty, ingest_feeds

COUNTS = StructType([StructField("table_name", StringType(), False),
                     StructField("rows", LongType(), False)])


SILVER_TABLES = (*S.SNAPSHOTS, *S.DIMENSIONS)


def feed_of(table: str) -> str:
    """The feed from which a cleaned table is made."""
    return S.SNAPSHOTS[table][0] if table in S.SNAPSHOTS else S.DIMENSIONS[table].feed


def refresh_silver(wh: Warehouse, bronze: Warehouse | None = None,
                   tables: Iterable[str] = SILVER_TABLES) -> dict[str, int]:
    """Rebuild the five snapshots and merge new deliveries into the three histories.

    Tables of feeds that have not landed yet are written empty. ``tables`` names those to
    refresh, by default all.

    ``bronze`` is the warehouse holding the bronze tables, by default ``wh``.
    """
    src = bronze or wh

    def snapshot(name: str) -> int:
        return S.write_snapshot(wh, name, bronze_or_empty(src, feed_of(name))).count()

    def history(name: str) -> int:
        dim = S.DIMENSIONS[name]
        S.merge_new_deliveries(wh, dim, bronze_or_empty(src, dim.feed, lineage=True))
        return wh.read(S.SILVER, name).count()

    # The tables are independent: their jobs are submitted side by side.
    return run_side_by_side([(name, snapshot if name in S.SNAPSHOTS else history) for name in tables])


def run_side_by_side(tasks) -> dict[str, int]:
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn, name) for name, fn in tasks}
        return {name: f.result() for name, f in futures.items()}


# What each report is computed from.
GOLD_SOURCES = {
    "consolidated_race_data": (G.consolidated_race_data, ("pitstop", "laptimes", "qualifying")),
    "driver_performance": (G.driver_performance, ("results", "races")),
    "constructor_standings": (G.constructor_standings, ("results", "races")),
    "circuit_insights": (G.circuit_insights, ("pitstop", "laptimes", "results", "races")),
}


def build_gold(wh: Warehouse, tables: Iterable[str] = tuple(GOLD_SOURCES)) -> dict[str, DataFrame]:
    """Report DataFrames, by default all four, computed from the current silver tables."""
    return {name: GOLD_SOURCES[name][0](*[wh.read(S.SILVER, source) for source in GOLD_SOURCES[name][1]])
            for name in tables}


def refresh_gold(wh: Warehouse, maintain: bool = True,
                 tables: Iterable[str] = tuple(GOLD_SOURCES)) -> dict[str, int]:
    """Rebuild the consolidated table and gold tables, then compact and cluster gold."""
    frames = build_gold(wh, tables)

    def write(name: str) -> int:
        wh.overwrite(frames[name], layer_of(name), name)
        return wh.read(layer_of(name), name).count()

    counts = run_side_by_side([(n, write) for n in frames])
    if maintain:
        def maintain_table(name: str) -> int:
            compacted = compact_table(wh, G.GOLD, name)
            clustered = cluster_table(wh, G.GOLD, name, G.GOLD_TABLES[name])
            if not (compacted.rows == clustered.rows == counts[name]):
                raise RuntimeError(f"maintenance changed the row count of {name}")
            return clustered.rows
        run_side_by_side([(n, maintain_table) for n in G.GOLD_TABLES if n in frames])
    return counts


def layer_of(table: str) -> str:
    """The layer in which a refresh stores a table."""
    return G.GOLD if table in G.GOLD_TABLES else S.SILVER


def expire_old_versions(wh: Warehouse, keep: int = 2) -> dict[str, list[str]]:
    """Delete old versions of all cleaned and report tables; per table, those that had to stay.

    See ``Warehouse.expire_versions`` for which these are.
    """
    return {name: wh.expire_versions(layer_of(name), name, keep)
            for name in [*S.SNAPSHOTS, *S.DIMENSIONS, *GOLD_SOURCES]}


def run_warehouse(spark: SparkSession, wh: Warehouse, landing_root: str) -> DataFrame:
    """Land-to-gold run: ingest all feeds, clean, build histories, write and maintain gold.

    Returns one row per written table, qualified by layer, with its row count.
    """
    ingest_feeds(spark, wh, landing_root)
    counts = {f"{BRONZE}.{feed}": bronze_or_empty(wh, feed).count() for feed in FEEDS}
    counts.update({f"{S.SILVER}.{k}": v for k, v in refresh_silver(wh).items()})
    gold_counts = refresh_gold(wh)
    for name, n in gold_counts.items():
        counts[f"{layer_of(name)}.{name}"] = n
    return spark.createDataFrame(sorted(counts.items()), COUNTS)
