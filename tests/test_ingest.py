"""Ingestion of small landed files: typing, rescue, restart and full reload."""

from __future__ import annotations

import json
import os

from pyspark.sql.types import StructType

from paddock.operators.tables import Warehouse
from paddock.sources.feeds import FEEDS
from paddock.sources.rescue import type_json_records
from paddock.sources.schema import infer_csv_schema
from paddock.streaming.ingest import full_reload, ingest_feeds, read_bronze, stored_schema


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(root: str, feed: str, name: str, text: str, mtime: int = 1_000_000_000) -> None:
    folder = os.path.join(_plain(root), feed)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


# Invented result records, made up for the test: the second carries markers, the
# third an extra field and padded or unparseable values, the fourth is empty and
# the last line is not JSON.
RESULTS_FILE = "\n".join([
    json.dumps({"resultId": 1, "raceId": 10, "driverId": 5, "constructorId": 3, "number": "7",
                "grid": 2, "position": "1", "positionText": "1", "positionOrder": 1,
                "points": 25.0, "laps": 58, "time": "1:30:00.1", "milliseconds": "5400100",
                "fastestLap": "40", "rank": "1", "fastestLapTime": "1:20.1",
                "fastestLapSpeed": "210.5", "statusId": 1}),
    json.dumps({"resultId": 2, "raceId": 10, "driverId": 6, "constructorId": 3, "number": "8",
                "grid": 0, "position": "\\N", "positionText": "R", "positionOrder": 20,
                "points": 0.0, "laps": 3, "time": "\\N", "milliseconds": "\\N",
                "fastestLap": "\\N", "rank": "\\N", "fastestLapTime": "\\N",
                "fastestLapSpeed": "\\N", "statusId": 4}),
    json.dumps({"resultId": 3, "raceId": 10, "driverId": 7, "constructorId": 4,
                "milliseconds": " 5400200 ", "fastestLapSpeed": "fast", "weather": "rain"}),
    "{}",
    "{not json",
]) + "\n"


def test_maps_are_built_only_for_rows_with_fields_outside_the_schema(spark):
    schema = StructType.fromDDL("a int, b double, c string")
    # Records made up for the test.
    records = [('{"a": 1, "b": 2.5, "c": "x"}', None), ('{"a": "\\\\N", "b": "fast", "c": null}', {"a": "\\N", "b": "fast"}),
               ('{"a": "one", "d": 4}', {"a": "one", "d": "4"}), ('{"a": 1, "d": null}', None), ("{}", None),
               ("{broken", {"_corrupt_record": "{broken"})]
    typed = type_json_records(spark.createDataFrame([r for r, _ in records], "string").toDF("record"), "record", schema)
    assert [json.loads(r["_rescued_data"] or "null") for r in typed.collect()] == [want for _, want in records]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CASE WHEN (size(map_concat(") == plan.count("THEN CASE WHEN (size(map_concat(")


def test_json_lines_typing_and_rescue(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "results", "results_1.json", RESULTS_FILE)
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, root, ["results"])
    df = read_bronze(wh, "results")
    assert df.columns[:4] == ["result_id", "race_id", "driver_id", "constructor_id"]
    assert df.columns[-2:] == ["_rescued_data", "ingestion_date"]
    assert "statusId" not in df.columns
    rows = {r["result_id"]: r for r in df.collect()}
    assert df.count() == 5                      # empty record and bad line are kept
    assert rows[1]["milliseconds"] == 5400100 and rows[1]["_rescued_data"] is None
    assert rows[1]["fastest_lap_speed"] == 210.5
    r2 = json.loads(rows[2]["_rescued_data"])
    assert r2 == {"milliseconds": "\\N", "fastestLap": "\\N", "rank": "\\N",
                  "fastestLapSpeed": "\\N"}
    assert rows[2]["position"] == "\\N"         # unhinted text keeps the marker
    r3 = json.loads(rows[3]["_rescued_data"])
    assert rows[3]["milliseconds"] == 5400200   # surrounding white space ignored
    assert r3 == {"fastestLapSpeed": "fast"}
    assert rows[3]["weather"] == "rain"         # present at first inference: a column
    bad = [r for r in df.collect() if r["result_id"] is None]
    assert len(bad) == 2
    assert any(r["_rescued_data"] and "_corrupt_record" in r["_rescued_data"] for r in bad)
    schema = dict((f.name, f.dataType.simpleString()) for f in stored_schema(wh, "results").fields)
    assert schema["milliseconds"] == "int" and schema["grid"] == "bigint"
    assert schema["points"] == "double" and schema["fastestLapTime"] == "string"


def test_multiline_json_array_and_single_object(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "pit_stops", "p1.json",
           '[{"raceId": 1, "driverId": 2, "stop": 1, "lap": 10, "time": "13:24:07",\n'
           '  "duration": "23.417", "milliseconds": 23417},\n'
           ' {"raceId": 1, "driverId": 3, "stop": 1, "lap": 12, "time": "13:30:00",\n'
           '  "duration": "1:02.5", "milliseconds": 62500}]')
    _write(root, "pit_stops", "p2.json",
           '{"raceId": 2, "driverId": 2, "stop": 1, "lap": 5, "time": "14:00:00", '
           '"duration": "", "milliseconds": 20000}')
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, root, ["pit_stops"])
    rows = sorted(read_bronze(wh, "pit_stops").collect(), key=lambda r: (r["race_id"], r["driver_id"]))
    assert len(rows) == 3
    assert rows[0]["duration"] == 23.417 and rows[0]["_rescued_data"] is None
    assert str(rows[0]["time"]) == "1970-01-01 13:24:07"
    assert rows[1]["duration"] is None and json.loads(rows[1]["_rescued_data"]) == {"duration": "1:02.5"}
    assert json.loads(rows[2]["_rescued_data"]) == {"duration": ""}


def test_csv_names_are_known_before_all_files_are_read(spark, workdir, monkeypatch):
    root = f"{workdir}/landing"
    _write(root, "races", "r1.csv", '\n"race, id",year\n1,2020\n', 1_600_000_000)
    reader, given = type(spark.read), []
    monkeypatch.setattr(reader, "schema", lambda self, s, f=reader.schema: given.append(s) or f(self, s))
    assert infer_csv_schema(spark, f"{root}/races").simpleString() == "struct<race, id:int,year:int>"
    assert [s.names for s in given] == [["race, id", "year"]]


def test_csv_header_inference_casts_and_surplus_fields(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "circuits", "c1.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           '1,elka," Elka Circuit ",Elka,Koriis,18.5,,\\N,"http://x/a,b"\n'
           "2,sari,Sari,Sari,Elssa,-33.7,-7.0,585,http://x/s,extra\n"
           "3,many,M,M,M,1.0,1.0,5,http://x/m," + ",".join(f'"f,""{i}"""' for i in range(80)) + "\n")
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, root, ["circuits"])
    df = read_bronze(wh, "circuits")
    assert df.columns == ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                          "longitude", "altitude", "_rescued_data", "ingestion_date"]
    rows = {r["circuit_id"]: r for r in df.collect()}
    assert rows[1]["name"] == " Elka Circuit "      # text kept exactly
    assert rows[1]["longitude"] is None and rows[1]["altitude"] is None
    assert rows[2]["altitude"] == 585
    assert json.loads(rows[2]["_rescued_data"]) == {"_c9": "extra"}
    assert json.loads(rows[3]["_rescued_data"]) == {f"_c{9 + i}": f'f,"{i}"' for i in range(80)}
    types = dict((f.name, f.dataType.simpleString()) for f in stored_schema(wh, "circuits").fields)
    assert types["circuitId"] == "int" and types["lat"] == "double" and types["alt"] == "string"


def test_races_timestamp_and_date(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "races", "r1.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           "1,2020,1,10,A GP,2020-07-05,13:10:00,u\n"
           "2,1999,2,30,B GP,1999-05-02,\\N,u\n")
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, root, ["races"])
    rows = {r["race_id"]: r for r in read_bronze(wh, "races").collect()}
    assert str(rows[1]["race_timestamp"]) == "2020-07-05 13:10:00"
    assert rows[2]["race_timestamp"] is None and rows[2]["time"] == "\\N"
    assert str(rows[1]["date"]) == "2020-07-05"


def test_restart_takes_only_new_files_and_reuses_schema(spark, workdir):
    root = f"{workdir}/landing"
    line = json.dumps({"constructorId": 1, "constructorRef": "a", "name": "A",
                       "nationality": "X", "url": "u"})
    _write(root, "constructors", "c1.json", line + "\n", mtime=1_000_000_000)
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, root, ["constructors"])
    ingest_feeds(spark, wh, root, ["constructors"])          # nothing new
    assert read_bronze(wh, "constructors").count() == 1
    # A later file with a new field: the stored schema stays, the field is rescued.
    _write(root, "constructors", "c2.json",
           json.dumps({"constructorId": 2, "constructorRef": "b", "name": "B",
                       "nationality": "Y", "url": "u", "founded": 1950}) + "\n" + line + "\n",
           mtime=1_000_100_000)
    ingest_feeds(spark, wh, root, ["constructors"])
    df = read_bronze(wh, "constructors")
    assert df.count() == 3
    new = [r for r in df.collect() if r["constructor_id"] == 2][0]
    assert json.loads(new["_rescued_data"]) == {"founded": "1950"}
    assert "founded" not in df.columns


def test_full_reload_equals_first_load(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "results", "results_1.json", RESULTS_FILE)
    wh = Warehouse(spark, f"{workdir}/wh")
    ingest_feeds(spark, wh, root, ["results"])
    before = sorted(repr(tuple(r)[:-1]) for r in read_bronze(wh, "results").collect())
    full_reload(spark, wh, "results", f"{root}/results")
    after = sorted(repr(tuple(r)[:-1]) for r in read_bronze(wh, "results").collect())
    assert before == after and len(after) == 5


def test_every_feed_spec_names_its_columns():
    for spec in FEEDS.values():
        assert spec.feed_columns and len(spec.feed_columns) == len(set(spec.feed_columns))
