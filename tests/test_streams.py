"""Stateful streams over small landed files: dedupe, running totals, windows, routing."""

from __future__ import annotations

import datetime as dt
import json
import os

from paddock.operators.tables import Warehouse
from paddock.streaming.jobs import (dedupe_results, lap_counts_by_landing_day,
                                    race_feed_completeness, route_late_laps,
                                    running_driver_points)

DAY = 86400
BASE = 1_600_000_000  # 2020-09-13 12:26:40 UTC


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(root, feed, name, text, mtime):
    folder = os.path.join(_plain(root), feed)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def _result(rid, driver, points):
    # Made-up result record for the test.
    return json.dumps({"resultId": rid, "raceId": 10, "driverId": driver, "constructorId": 1,
                       "position": "1", "positionOrder": 1, "points": points, "statusId": 1})


def _land_results(root):
    _write(root, "results", "r_a.json", "\n".join([_result(1, 5, 25.0), _result(1, 5, 25.0),
                                                   _result(2, 6, 18.0), "{}"]) + "\n", BASE)
    _write(root, "results", "r_b.json", "\n".join([_result(1, 5, 25.0), _result(3, 5, 15.0),
                                                   "{}"]) + "\n", BASE + DAY)


def test_dedupe_keeps_first_delivery(spark, workdir):
    root = f"{workdir}/landing"
    _land_results(root)
    wh = Warehouse(spark, f"{workdir}/wh")
    out = dedupe_results(spark, wh, f"{root}/results")
    rows = sorted(((r["resultId"] or 0), r["src_file"]) for r in out.collect())
    assert rows == [(0, "r_a.json"), (1, "r_a.json"), (2, "r_a.json"), (3, "r_b.json")]
    first = {r["resultId"]: r["first_landed_at"] for r in out.collect()}
    assert first[1] == dt.datetime.utcfromtimestamp(BASE)


def test_dedupe_restart_appends_each_record_once(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "results", "r_a.json", _result(1, 5, 25.0) + "\n", BASE)
    wh = Warehouse(spark, f"{workdir}/wh")
    dedupe_results(spark, wh, f"{root}/results")
    _write(root, "results", "r_b.json", _result(1, 5, 25.0) + "\n" + _result(2, 6, 1.0) + "\n",
           BASE + DAY)
    out = dedupe_results(spark, wh, f"{root}/results")
    assert sorted(r["resultId"] for r in out.collect()) == [1, 2]


def test_running_points_recover_after_stop(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "results", "r_a.json", _result(1, 5, 25.0) + "\n" + _result(2, 6, 18.0) + "\n",
           BASE)
    wh = Warehouse(spark, f"{workdir}/wh")
    first = {r["driverId"]: (r["results"], r["points"])
             for r in running_driver_points(spark, wh, f"{root}/results").collect()}
    assert first == {5: (1, 25.0), 6: (1, 18.0)}
    _write(root, "results", "r_b.json", _result(1, 5, 25.0) + "\n" + _result(3, 5, 15.0) + "\n",
           BASE + DAY)
    second = {r["driverId"]: (r["results"], r["points"])
              for r in running_driver_points(spark, wh, f"{root}/results").collect()}
    assert second == {5: (2, 40.0), 6: (1, 18.0)}


def test_lap_counts_and_late_routing(spark, workdir):
    root = f"{workdir}/landing"
    _write(root, "lap_times", "l1.csv", "1,5,1,1,1:30.000,90000.0\n1,5,1,1,1:30.000,90000.0\n",
           BASE)
    _write(root, "lap_times", "l2.csv", "2,5,1,1,1:31.000,91000.0\n9,5,1,1,1:31.000,91000.0\n",
           BASE + 40 * DAY)
    wh = Warehouse(spark, f"{workdir}/wh")
    counts = sorted((r["rows"], r["races"]) for r in
                    lap_counts_by_landing_day(spark, wh, f"{root}/lap_times").collect())
    assert counts == [(2, 1), (2, 2)]
    # A file restored later, with an older landing time, still counts.
    _write(root, "lap_times", "l0.csv", "3,5,1,1,1:30.000,90000.0\n", BASE - 90 * DAY)
    again = lap_counts_by_landing_day(spark, wh, f"{root}/lap_times").collect()
    assert sorted((r["rows"], r["races"]) for r in again) == [(1, 1), (2, 1), (2, 2)]
    races = spark.createDataFrame([(1, "2020-09-13"), (2, "2020-09-13")], "raceId bigint, date string")
    late = route_late_laps(spark, Warehouse(spark, f"{workdir}/wh2"), f"{root}/lap_times", races)
    got = sorted((r["raceId"], r["lateness_days"]) for r in late.collect())
    assert got == [(2, 40), (3, None), (9, None)]


def test_race_feed_completeness(spark, workdir):
    root = f"{workdir}/landing"
    _land_results(root)
    _write(root, "lap_times", "l1.csv", "10,5,1,1,1:30.000,90000.0\n", BASE + 2 * DAY)
    _write(root, "pit_stops", "p1.json", "[]", BASE)
    _write(root, "qualifying", "q1.json", "[]", BASE)
    out = race_feed_completeness(spark, Warehouse(spark, f"{workdir}/wh"), root).collect()
    assert len(out) == 1 and out[0]["raceId"] == 10 and out[0]["feeds"] == 2
    assert out[0]["results_at"] == dt.datetime.utcfromtimestamp(BASE)


def test_many_small_files_take_one_micro_batch(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    for i in range(120):
        _write(root, "results", f"r_{i:03d}.json", _result(i, i % 7, 1.0) + "\n", BASE + i)
    assert sum(r["results"] for r in running_driver_points(spark, wh, f"{root}/results").collect()) == 120
    for sink in ("result_records", "running_driver_points/changes"):
        assert os.listdir(_plain(f"{workdir}/wh/streams/{sink}")) == ["batch_id=0"]
