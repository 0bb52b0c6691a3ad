"""Master record per driver: the last known value of every field.

A delivery may lack what an earlier one knew. Each run reduces its new deliveries to one
row per driver and merges it into the stored records: a known value replaces the stored
one, a missing one leaves it as it is, and unknown drivers are inserted. The table says how
far it has read the feed, so running again without a new delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.merge import When, merge_when
from paddock.operators.tables import Warehouse
from paddock.plans.silver import SILVER
from paddock.session import new_run_dir
from paddock.sources.feeds import LANDED_AT, MISSING_MARKER
from paddock.sources.tables import read_feed_table

TABLE = "driver_master"
KEY = "driverId"
FIELDS = {"driverRef": "driverRef", "number": "number", "code": "code", "forename": "name.forename",
          "surname": "name.surname", "dob": "dob", "nationality": "nationality", "url": "url"}
SCHEMA = (f"{KEY} bigint, " + ", ".join(f"{name} string" for name in FIELDS)
          + ", first_seen timestamp, last_seen timestamp, last_changed timestamp, deliveries bigint")


def _known(value: Column) -> Column:
    """The value, or NULL if it is missing, the marker, empty or only spaces."""
    return F.when((value != MISSING_MARKER) & (F.trim(value) != ""), value)


def fold_deliveries(drivers: DataFrame) -> DataFrame:
    """One row per driver that stands for all its deliveries in ``drivers``.

    For each field the last known value, and as ``<field>_first`` the first one with its
    delivery, which a stored record has to be compared with. ``last_changed`` is the last
    delivery that changed a value known within these deliveries.
    """
    per_delivery = drivers.where(F.col(KEY).isNotNull()).groupBy(KEY, LANDED_AT).agg(
        *[F.max(_known(F.col(path))).alias(name) for name, path in FIELDS.items()])
    before = Window.partitionBy(KEY).orderBy(LANDED_AT).rowsBetween(Window.unboundedPreceding, -1)
    changed = F.lit(False)
    for name in FIELDS:
        earlier = F.last(name, ignorenulls=True).over(before)
        changed = changed | F.coalesce(F.col(name) != earlier, F.lit(False))
    known = {name: F.when(F.col(name).isNotNull(), F.struct(F.col(LANDED_AT).alias("at"), F.col(name).alias("value")))
             for name in FIELDS}
    return per_delivery.withColumn("_changed", changed).groupBy(KEY).agg(
        *[F.max(pair)["value"].alias(name) for name, pair in known.items()],
        *[F.min(pair).alias(f"{name}_first") for name, pair in known.items()],
        F.min(LANDED_AT).alias("first_seen"), F.max(LANDED_AT).alias("last_seen"),
        F.max(F.when(F.col("_changed"), F.col(LANDED_AT))).alias("last_changed"),
        F.count("*").alias("deliveries"))


def merge_into_master(master: DataFrame, drivers: DataFrame) -> DataFrame:
    """Stored records after new deliveries, which must all be later than those merged before."""
    def stored_changed(name: str) -> Column:
        first = F.col(f"s.{name}_first")
        return F.when(~first["value"].eqNullSafe(F.col(f"t.{name}")), first["at"])

    update = {name: F.coalesce(F.col(f"s.{name}"), F.col(f"t.{name}")) for name in FIELDS} | {
        "last_seen": F.col("s.last_seen"),
        "last_changed": F.greatest("t.last_changed", "s.last_changed", *map(stored_changed, FIELDS)),
        "deliveries": F.col("t.deliveries") + F.col("s.deliveries")}
    # A field that is first known after the driver's first delivery changes the record then.
    filled = [F.col(f"s.{name}_first.at") for name in FIELDS]
    insert = {name: F.col(f"s.{name}") for name in (KEY, *FIELDS, "first_seen", "last_seen", "deliveries")} | {
        "last_changed": F.greatest("s.first_seen", "s.last_changed", *filled)}
    return merge_when(master, fold_deliveries(drivers), [KEY], matched=[When(update)], not_matched=[When(insert)])


def update_driver_master(wh: Warehouse, drivers: DataFrame) -> DataFrame:
    """Merge the deliveries that landed since the last run; returns the current records."""
    wh.create_if_absent(SILVER, TABLE, wh.spark.createDataFrame([], SCHEMA).schema)
    covered = (wh.covered(SILVER, TABLE) or {}).get("landed")
    new = drivers if covered is None else drivers.where(F.unix_micros(LANDED_AT) > covered)
    newest = new.agg(F.max(F.unix_micros(LANDED_AT))).first()[0]
    if newest is not None:
        wh.overwrite(merge_into_master(wh.read(SILVER, TABLE), new), SILVER, TABLE, covers={"landed": newest})
    return wh.read(SILVER, TABLE)


def run_driver_master_record(spark: SparkSession, tables: str) -> DataFrame:
    """Master records from all deliveries, merged in two runs: those before 2015, then the rest."""
    wh = Warehouse(spark, new_run_dir(spark, "master"))
    drivers = read_feed_table(spark, tables, "drivers")
    update_driver_master(wh, drivers.where(F.col(LANDED_AT) < F.lit("2015-01-01").cast("timestamp")))
    return update_driver_master(wh, drivers)


DRIVER_MASTER_RECORD_SQL = r"""
WITH d AS (
  SELECT driverId, landed_at, unnest([
    {'f': 'driverRef', 'v': driverRef}, {'f': 'number', 'v': number}, {'f': 'code', 'v': code},
    {'f': 'forename', 'v': name.forename}, {'f': 'surname', 'v': name.surname}, {'f': 'dob', 'v': dob},
    {'f': 'nationality', 'v': nationality}, {'f': 'url', 'v': url}]) AS p
  FROM drivers WHERE driverId IS NOT NULL),
known AS (
  SELECT driverId, landed_at, p.f AS f, max(p.v) AS v FROM d
  WHERE p.v IS NOT NULL AND p.v <> '\N' AND trim(p.v) <> '' GROUP BY ALL),
steps AS (SELECT *, lag(v) OVER (PARTITION BY driverId, f ORDER BY landed_at) AS old FROM known),
changed AS (SELECT driverId, max(landed_at) AS at FROM steps WHERE old IS DISTINCT FROM v GROUP BY 1),
last AS (
  SELECT driverId, max(v) FILTER (f = 'driverRef') AS driverRef, max(v) FILTER (f = 'number') AS number,
    max(v) FILTER (f = 'code') AS code, max(v) FILTER (f = 'forename') AS forename,
    max(v) FILTER (f = 'surname') AS surname, max(v) FILTER (f = 'dob') AS dob,
    max(v) FILTER (f = 'nationality') AS nationality, max(v) FILTER (f = 'url') AS url
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, f ORDER BY landed_at DESC) AS rn FROM known)
  WHERE rn = 1 GROUP BY 1),
seen AS (SELECT driverId, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
                count(DISTINCT landed_at) AS deliveries
         FROM drivers WHERE driverId IS NOT NULL GROUP BY 1)
SELECT s.driverId, driverRef, number, code, forename, surname, dob, nationality, url, first_seen, last_seen,
       coalesce(c.at, first_seen) AS last_changed, deliveries
FROM seen s LEFT JOIN last USING (driverId) LEFT JOIN changed c USING (driverId)
"""
