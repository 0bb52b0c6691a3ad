"""Silver layer: cleaned snapshots of the event feeds and the dimension histories.

Snapshots are rebuilt in full from bronze on every run and published as a new
table version. Audit columns never decide whether two rows are the same record:
repeats are rows equal in every column but ``ingestion_date``, and the earliest
stamp is kept, so a record delivered again in a later file counts once.

Dimensions (drivers, circuits, constructors) keep type-2 history. Each run merges the
deliveries that are new since the last one into the stored history
(``merge_new_deliveries``), which equals replaying every delivery in landing order. The
original first-run merge (close matched current rows, insert the rest) is kept as
``dimension_merge`` for comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.cleaning import (distinct_keep_earliest, drop_null_all, drop_null_any,
                                        replace_marker)
from paddock.operators.merge import scd2_expire_or_insert, scd2_extend, scd2_history
from paddock.operators.tables import Warehouse
from paddock.sources.files import LANDED_AT_COL
from paddock.sources.rescue import RESCUED
from paddock.streaming.ingest import INGESTION_DATE

SILVER = "silver"
STAMP = INGESTION_DATE


def _without(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def clean_pit_stops(bronze: DataFrame) -> DataFrame:
    """Bronze pit stops without the rescue column, repeats and empty rows."""
    df = _without(bronze, RESCUED)
    return drop_null_all(distinct_keep_earliest(df, STAMP), ignore=[STAMP])


def clean_lap_times(bronze: DataFrame) -> DataFrame:
    """Bronze lap times without the rescue column, repeats and empty rows."""
    df = _without(bronze, RESCUED)
    return drop_null_all(distinct_keep_earliest(df, STAMP), ignore=[STAMP])


def clean_qualifying(bronze: DataFrame) -> DataFrame:
    """Markers to NULL, incomplete rows dropped (all three sessions needed), repeats out."""
    df = replace_marker(_without(bronze, RESCUED))
    return distinct_keep_earliest(drop_null_any(df, ignore=[STAMP]), STAMP)


def clean_races(bronze: DataFrame) -> DataFrame:
    """Races without raw date and time; rows with any NULL (no start time) dropped."""
    df = _without(bronze, RESCUED, "date", "time")
    return distinct_keep_earliest(drop_null_any(df, ignore=[STAMP]), STAMP)


def clean_results(bronze: DataFrame) -> DataFrame:
    """Markers to NULL, position as an integer, repeats out, incomplete rows dropped.

    Dropping every row with a NULL removes results that were not classified,
    finished off the lead lap or predate fastest-lap timing, with their points.
    """
    df = replace_marker(_without(bronze, RESCUED))
    df = df.withColumn("position", F.col("position").try_cast("int"))
    return drop_null_any(distinct_keep_earliest(df, STAMP), ignore=[STAMP])


# Snapshot tables: silver name, bronze feed, cleaning rule, layout.
SNAPSHOTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], dict]] = {
    "pitstop": ("pit_stops", clean_pit_stops, {}),
    "laptimes": ("lap_times", clean_lap_times, {}),
    "qualifying": ("qualifying", clean_qualifying, {}),
    # Seasons are few and bounded: one folder per season.
    "races": ("races", clean_races, {"partition_by": ["race_year"]}),
    # Races grow with the data: range-clustered files by race_id rather than a
    # folder per race, so readers still skip by race_id through file statistics.
    "results": ("results", clean_results, {"cluster_by": ["race_id"]}),
}


# -- dimensions ---------------------------------------------------------------

DRIVER_SCD2 = (
    "driver_id bigint, driver_ref string, name string, dob string, nationality string, "
    "number bigint, ingestion_date timestamp, is_current boolean, start_date timestamp, "
    "end_date timestamp")
CIRCUIT_SCD2 = (
    "circuit_id bigint, circuit_ref string, name string, location string, country string, "
    "latitude double, longitude double, altitude double, ingestion_date timestamp, "
    "is_current boolean, start_date timestamp, end_date timestamp")
CONSTRUCTOR_SCD2 = (
    "constructor_id bigint, constructor_ref string, name string, nationality string, "
    "ingestion_date timestamp, is_current boolean, start_date timestamp, end_date timestamp")


def driver_source(bronze: DataFrame) -> DataFrame:
    """Drivers ready to merge: full name as text, code and rescue dropped, complete rows."""
    df = bronze.withColumn("name", F.concat_ws(" ", F.col("name.forename"), F.col("name.surname")))
    df = _without(df, "code", RESCUED).withColumn("number", F.col("number").cast("bigint"))
    cols = ["driver_id", "driver_ref", "name", "dob", "nationality", "number", STAMP]
    df = df.select(*cols, *[c for c in df.columns if c == LANDED_AT_COL])
    return drop_null_any(distinct_keep_earliest(df, STAMP), ignore=[STAMP])


def circuit_source(bronze: DataFrame) -> DataFrame:
    df = _without(bronze, RESCUED)
    cols = ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
            "longitude", "altitude", STAMP]
    df = df.select(*cols, *[c for c in df.columns if c == LANDED_AT_COL])
    return drop_null_all(distinct_keep_earliest(df, STAMP), ignore=[STAMP, LANDED_AT_COL])


def constructor_source(bronze: DataFrame) -> DataFrame:
    df = _without(bronze, RESCUED)
    cols = ["constructor_id", "constructor_ref", "name", "nationality", STAMP]
    df = df.select(*cols, *[c for c in df.columns if c == LANDED_AT_COL])
    return drop_null_all(distinct_keep_earliest(df, STAMP), ignore=[STAMP, LANDED_AT_COL])


@dataclass(frozen=True)
class Dimension:
    table: str
    feed: str
    key: str
    tracked: tuple[str, ...]
    ddl: str
    source: Callable[[DataFrame], DataFrame]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


DIMENSIONS: dict[str, Dimension] = {
    "driver_scd2": Dimension("driver_scd2", "drivers", "driver_id",
                             ("driver_ref", "name", "dob", "nationality", "number"),
                             DRIVER_SCD2, driver_source),
    "circuit_scd2": Dimension("circuit_scd2", "circuits", "circuit_id",
                              ("circuit_ref", "name", "location", "country", "latitude",
                               "longitude", "altitude"),
                              CIRCUIT_SCD2, circuit_source),
    "constructor_scd2": Dimension("constructor_scd2", "constructors", "constructor_id",
                                  ("constructor_ref", "name", "nationality"),
                                  CONSTRUCTOR_SCD2, constructor_source),
}


def _shape(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dimension_merge(wh: Warehouse, dim: Dimension, bronze: DataFrame, as_of,
                    recreate: bool = False) -> DataFrame:
    """One run of the original merge into the dimension's history table.

    Creates the table empty if absent, merges the cleaned bronze rows at
    ``as_of`` and publishes the result as the table's next version. ``recreate`` drops a
    table that is there, so the merge starts from an empty one.
    """
    if recreate:
        wh.drop(SILVER, dim.table)
    wh.create_if_absent(SILVER, dim.table, dim.schema)
    target = wh.read(SILVER, dim.table)
    source = dim.source(bronze).drop(LANDED_AT_COL)
    merged = scd2_expire_or_insert(target, _shape_source(source, dim), [dim.key], as_of)
    wh.overwrite(_shape(merged, dim.schema), SILVER, dim.table)
    return wh.read(SILVER, dim.table)


def _shape_source(source: DataFrame, dim: Dimension) -> DataFrame:
    fields = [f for f in dim.schema.fields if f.name in source.columns]
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def dimension_history(dim: Dimension, bronze_with_lineage: DataFrame,
                      delivered_at: str = LANDED_AT_COL) -> DataFrame:
    """Full type-2 history of a dimension from every delivery of its feed.

    ``bronze_with_lineage`` must carry the delivery time of each row (by default
    the landing time of its file).
    """
    hist = scd2_history(_deliveries(dim, bronze_with_lineage), [dim.key], list(dim.tracked), delivered_at,
                        carried=[STAMP])
    return _shape(hist, dim.schema)


def _deliveries(dim: Dimension, bronze: DataFrame) -> DataFrame:
    """Cleaned rows of a dimension's feed in the types of its history table."""
    source = dim.source(bronze)
    return source.withColumns({f.name: F.col(f.name).cast(f.dataType)
                               for f in dim.schema.fields if f.name in source.columns})


@dataclass(frozen=True)
class MergeRun:
    """What one run changed: versions opened and closed by its files, and those now current."""

    opened: int
    closed: int
    current_versions: int


def merge_new_deliveries(wh: Warehouse, dim: Dimension, bronze: DataFrame) -> MergeRun:
    """Merge what was ingested since the last run into a dimension's stored history.

    ``bronze`` is the feed's raw table with its landing times. The history says how far it
    has read it. New deliveries continue the current versions of their keys only. A file
    may turn up late, with a landing time that the history has passed: its keys are
    replayed from all their deliveries, so the order of arrival does not matter. Nothing
    is published if there is nothing new.
    """
    newest = bronze.agg(F.max(F.unix_micros(STAMP)), F.max(F.unix_micros(LANDED_AT_COL))).first()
    covers = {"ingested": newest[0] or 0, "landed": newest[1] or 0}
    covered = wh.covered(SILVER, dim.table)
    new = bronze.where(F.unix_micros(STAMP) > covered["ingested"]) if covered else bronze
    if covered is None:
        wh.overwrite(dimension_history(dim, bronze), SILVER, dim.table, covers=covers)
    elif covers["ingested"] > covered["ingested"]:
        history, source = wh.read(SILVER, dim.table), _deliveries(dim, new)
        late = source.where(F.unix_micros(LANDED_AT_COL) <= covered["landed"]).select(dim.key).distinct()
        replayed = None
        if not late.isEmpty():
            replayed = dimension_history(dim, bronze.join(late, dim.key, "left_semi"))
            history, source = (df.join(late, dim.key, "left_anti").select(*df.columns) for df in (history, source))
        merged = _shape(scd2_extend(history, source, [dim.key], list(dim.tracked), LANDED_AT_COL, [STAMP]), dim.schema)
        wh.overwrite(merged if replayed is None else merged.unionByName(replayed), SILVER, dim.table,
                     covers={name: max(covers[name], covered[name]) for name in covers})
    landings = new.select(F.col(LANDED_AT_COL).alias("at")).distinct()
    history = wh.read(SILVER, dim.table)
    return MergeRun(history.join(landings, F.col("start_date") == F.col("at"), "left_semi").count(),
                    history.join(landings, F.col("end_date") == F.col("at"), "left_semi").count(),
                    history.where("is_current").count())


def replay_keys(wh: Warehouse, dim: Dimension, bronze: DataFrame, keys: DataFrame) -> None:
    """Replace the stored history of some keys by one from the deliveries in ``bronze``."""
    history = wh.read(SILVER, dim.table)
    keys = keys.select(dim.key).distinct()
    kept = history.join(keys, dim.key, "left_anti").select(*history.columns)
    replayed = dimension_history(dim, bronze.join(keys, dim.key, "left_semi"))
    wh.overwrite(kept.unionByName(replayed), SILVER, dim.table, covers=wh.covered(SILVER, dim.table))


def write_snapshot(wh: Warehouse, name: str, bronze: DataFrame) -> DataFrame:
    """Rebuild one silver snapshot from its bronze table and publish it."""
    _, rule, layout = SNAPSHOTS[name]
    wh.overwrite(rule(bronze), SILVER, name, **layout)
    return wh.read(SILVER, name)
