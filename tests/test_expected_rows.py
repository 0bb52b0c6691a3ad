"""Rows written out by hand for typed feeds, merged dimensions and the wide results.

All records here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from paddock.operators.tables import Warehouse
from paddock.plans import gold as G
from paddock.plans import silver as S
from paddock.streaming.ingest import ingest_feeds, read_bronze
from test_corrections import driver, land_json, land_season
from test_ingest import _write as land

AS_OF = "2021-01-01 00:00:00"


def bronze(spark, workdir, feed):
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, f"{workdir}/landing", [feed])
    return read_bronze(wh, feed)


def rows(df, *order):
    return [tuple(r) for r in df.drop("ingestion_date").orderBy(*order).collect()]


def test_drivers_feed(spark, workdir):
    odd = driver(2, None) | {"number": "\\N", "code": "\\N"}
    land_json(f"{workdir}/landing", "drivers", "a.json", [driver(1, "Bo"), odd, {}])
    df = bronze(spark, workdir, "drivers")
    assert df.columns == ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", "_rescued_data",
                          "ingestion_date"]
    assert rows(df, "driver_id") == [
        (None,) * 8,
        (1, "d1", 1, "AAA", ("Ann", "Bo"), "1990-01-01", "Dutch", None),
        (2, "d2", None, "\\N", ("Ann", None), "1990-01-01", "Dutch", json.dumps({"number": "\\N"}, separators=(",", ":")))]


def test_lap_times_feed(spark, workdir):
    land(f"{workdir}/landing", "lap_times", "a.csv", "1,5,1,2,1:30.000,90000.0\n1,5,2,,1:31.5,\n1,5,x,3,,1\n")
    df = bronze(spark, workdir, "lap_times")
    assert df.columns == ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "_rescued_data", "ingestion_date"]
    assert rows(df, "time") == [
        (1, 5, None, 3, None, 1.0, '{"lap":"x"}'),
        (1, 5, 1, 2, "1:30.000", 90000.0, None),
        (1, 5, 2, None, "1:31.5", None, None)]


def test_qualifying_feed(spark, workdir):
    records = [{"qualifyId": 1, "raceId": 10, "driverId": 5, "constructorId": 3, "number": 7, "position": 2,
                "q1": "1:30.1", "q2": "\\N", "q3": ""},
               {"qualifyId": 2, "raceId": 10, "driverId": 6, "constructorId": 3, "position": 3, "q1": "1:31.0"}]
    land(f"{workdir}/landing", "qualifying", "a.json", json.dumps(records))
    assert rows(bronze(spark, workdir, "qualifying"), "qualifying_id") == [
        (1, 10, 5, 3, 7, 2, "1:30.1", "\\N", "", None), (2, 10, 6, 3, None, 3, "1:31.0", None, None, None)]


def test_a_first_merge_of_each_dimension(spark, workdir):
    """Repeats count once; a driver without all fields is left out, other dimensions keep gaps."""
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    land_json(root, "drivers", "a.json", [driver(1, "Bo"), driver(1, "Bo"), driver(2, "Cy") | {"number": "\\N"}])
    maker = {"constructorId": 3, "constructorRef": "t", "name": "Team", "nationality": None, "url": "u"}
    other = maker | {"constructorId": 4, "nationality": "Swiss"}
    land_json(root, "constructors", "a.json", [maker, maker, other, {}])
    land(root, "circuits", "a.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
         "1,r,Ring,Town,NL,52.5,,\\N,u\n1,r,Ring,Town,NL,52.5,,\\N,u\n2,s,Street,City,BE,50.25,4.5,12,u\n")
    ingest_feeds(spark, wh, root, ["drivers", "constructors", "circuits"])
    opened = (True, dt.datetime(2021, 1, 1), None)
    expected = {
        "driver_scd2": [(1, "d1", "Ann Bo", "1990-01-01", "Dutch", 1, *opened)],
        "constructor_scd2": [(3, "t", "Team", None, *opened), (4, "t", "Team", "Swiss", *opened)],
        "circuit_scd2": [(1, "r", "Ring", "Town", "NL", 52.5, None, None, *opened),
                         (2, "s", "Street", "City", "BE", 50.25, 4.5, 12.0, *opened)]}
    for name, found in expected.items():
        dim = S.DIMENSIONS[name]
        merged = S.dimension_merge(wh, dim, read_bronze(wh, dim.feed), AS_OF)
        assert [r for r in rows(merged, dim.key) if r[0] is not None] == found


def test_wide_results_hold_race_driver_and_team(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    land_season(root, faulty=False)
    land_json(root, "constructors", "a.json",
              [{"constructorId": 3, "constructorRef": "t", "name": "Team", "nationality": "Swiss", "url": "u"}])
    ingest_feeds(spark, wh, root, ["races", "results", "drivers", "constructors"])
    results, races = (S.write_snapshot(wh, n, read_bronze(wh, n)) for n in ("results", "races"))
    drivers, teams = (S.dimension_history(S.DIMENSIONS[n], read_bronze(wh, S.DIMENSIONS[n].feed, lineage=True))
                      for n in ("driver_scd2", "constructor_scd2"))
    columns = ["result_id", "race_year", "driver_name", "constructor_name", "points"]
    now = G.race_results_wide(results, races, drivers.where("is_current"), teams.where("is_current"))
    assert [tuple(r) for r in now.select(*columns).orderBy("result_id").collect()] == [
        (1, 2020, "Ann New", "Team", 25.0), (2, 2020, "Ann Same", "Team", 18.0)]
    ever = G.race_results_wide(results, races, drivers, teams)
    assert [tuple(r) for r in ever.select("result_id", "driver_name").orderBy("result_id", "driver_name").collect()] == [
        (1, "Ann New"), (1, "Ann Old"), (2, "Ann Same")]


def test_a_table_is_created_only_if_absent(spark, workdir):
    wh, schema = Warehouse(spark, workdir), spark.range(1).schema
    first = wh.create_if_absent("silver", "t", schema)
    assert wh.read("silver", "t").count() == 0 and wh.read("silver", "t").columns == ["id"]
    wh.overwrite(spark.range(3), "silver", "t")
    assert wh.create_if_absent("silver", "t", schema) == wh.current_version("silver", "t") != first
    assert wh.read("silver", "t").count() == 3
    wh.drop("silver", "t")
    wh.create_if_absent("silver", "t", schema)
    assert wh.read("silver", "t").count() == 0
