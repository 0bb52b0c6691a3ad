"""Withdrawn files, promoted fields, and the order of discovered fields.

All records here are invented for the tests.
"""

from __future__ import annotations

import json

import pytest

from compare import rows_of_spark
from paddock.operators.tables import Warehouse
from paddock.plans import silver as S
from paddock.plans.warehouse import GOLD_SOURCES, layer_of
from paddock.sources.schema import infer_json_schema
from paddock.streaming.ingest import compact_bronze, ingest_feeds, read_bronze, stored_schema
from paddock.streaming.widening import promote_rescued_fields
from test_ingest import _write as land

DAY = 86_400
START = 1_600_000_000


def driver(number, surname):
    return {"driverId": number, "driverRef": f"d{number}", "number": str(number), "code": "AAA",
            "name": {"forename": "Ann", "surname": surname}, "dob": "1990-01-01", "nationality": "Dutch", "url": "u"}


def result(number, race, who, points):
    return {"resultId": number, "raceId": race, "driverId": who, "constructorId": 3, "number": "7", "grid": 2,
            "position": "1", "positionText": "1", "positionOrder": 1, "points": points, "laps": 58, "time": "1:30:00.1",
            "milliseconds": "5400100", "fastestLap": "40", "rank": "1", "fastestLapTime": "1:20.1",
            "fastestLapSpeed": "210.5", "statusId": 1}


def land_json(root, feed, name, records, day=0):
    land(root, feed, name, "".join(json.dumps(r) + "\n" for r in records), START + day * DAY)


FAULTY = {"drivers": ["d2.json"], "results": ["r2.json"]}


def land_season(root, faulty):
    """Two races; the faulty files rename driver 1, add driver 9 and repeat, change and add results."""
    land(root, "races", "races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
         "10,2020,1,1,Opening,2020-03-01,14:00:00,u\n11,2020,2,1,Second,2020-03-15,14:00:00,u\n", START)
    land_json(root, "drivers", "d1.json", [driver(1, "Old"), driver(2, "Same")])
    land_json(root, "drivers", "d3.json", [driver(1, "New")], day=2)
    land_json(root, "results", "r1.json", [result(1, 10, 1, 25.0), result(2, 10, 2, 18.0)])
    if faulty:
        land_json(root, "drivers", "d2.json", [driver(1, "Wrong"), driver(9, "Nobody")], day=1)
        land_json(root, "results", "r2.json", [result(1, 10, 1, 25.0), result(2, 10, 2, 99.0), result(3, 11, 9, 25.0)], day=1)


def contents(wh):
    tables = [(S.SILVER, n) for n in [*S.SNAPSHOTS, *S.DIMENSIONS]] + [(layer_of(n), n) for n in GOLD_SOURCES]
    found = {name: rows_of_spark(wh.read(layer, name).drop("ingestion_date")) for layer, name in tables}
    return found | {f: rows_of_spark(read_bronze(wh, f, lineage=True).drop("ingestion_date"))
                    for f in ("races", "drivers", "results")}


def test_rescued_fields_become_columns_of_the_live_table(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    def run(name, day, **fields):
        land(root, "qualifying", name, json.dumps([{"qualifyId": day, "raceId": 1, "q1": "1:30.0"} | fields]), START + day * DAY)
        ingest_feeds(spark, wh, root, ["qualifying"])
    run("a.json", 0)
    run("b.json", 1, q2="\\N", q3="", wind="7", rain=2)
    run("c.json", 2, wind="strong")
    compact_bronze(wh, "qualifying")
    stamps = {r["qualifying_id"]: r["ingestion_date"] for r in read_bronze(wh, "qualifying").collect()}
    assert promote_rescued_fields(wh, "qualifying", {"q2": "string", "q3": "string", "wind": "int"}) == ["q2", "q3", "wind"]
    assert promote_rescued_fields(wh, "qualifying", {"q2": "string"}) == []
    run("d.json", 3, q2="1:29.0", wind="none")
    rows = {r["qualifying_id"]: r for r in read_bronze(wh, "qualifying").collect()}
    assert read_bronze(wh, "qualifying").columns[-6:] == ["q1", "q2", "q3", "wind", "_rescued_data", "ingestion_date"]
    assert [tuple(rows[i])[-5:-1] for i in range(4)] == [
        (None, None, None, None), ("\\N", "", 7, '{"rain":"2"}'),
        (None, None, None, '{"wind":"strong"}'), ("1:29.0", None, None, '{"wind":"none"}')]
    assert {i: rows[i]["ingestion_date"] for i in stamps} == stamps and len(rows) == 4
    assert "wind" in stored_schema(wh, "qualifying").names
    assert rows_of_spark(read_bronze(wh, "qualifying", compacted=True)) == rows_of_spark(read_bronze(wh, "qualifying"))
    land(root, "lap_times", "a.csv", "1,5,1,1,1:30.000,90000.0\n")
    ingest_feeds(spark, wh, root, ["lap_times"])
    with pytest.raises(ValueError, match="JSON"):
        promote_rescued_fields(wh, "lap_times", {"x": "int"})


@pytest.mark.parametrize("records, names", [
    ([{"z": 1, "b": 2}, {"z": 1, "m": "x", "b": 2}, {"b": 3}], ["z", "m", "b"]),
    ([{"z": 1, "m": "x"}, {"z": 1, "m": "x", "b": 1, "a": None}], ["z", "m", "b", "a"]),
    ([{"z": 1, "m": "x", "b": 1}, {"z": 1, "m": "x", "b": 1, "a": 1}, {"m": 2, "b": 1, "a": 2, "c": 3}], ["z", "m", "b", "a", "c"]),
])
def test_discovered_fields_keep_the_order_of_the_source(spark, workdir, records, names):
    """In the last case no record holds all fields."""
    land_json(workdir, "f", "a.json", records)
    found = infer_json_schema(spark, f"{workdir}/f", multiline=False).names
    assert found == names


def test_discovery_without_any_record(spark, workdir):
    land(workdir, "f", "a.json", "not json\n")
    assert infer_json_schema(spark, f"{workdir}/f", multiline=False).names == []
