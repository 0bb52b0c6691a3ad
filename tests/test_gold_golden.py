"""Silver cleaning and gold reports on a small fixture with known answers.

All rows are made up for the test. Unlisted columns hold non-null constants.
"""

from __future__ import annotations

import datetime as dt

from paddock.plans import gold as G
from paddock.plans import silver as S

NOW = dt.datetime(2024, 1, 1)
M = "\\N"


def _races(spark):
    rows = [(1, 2020, 10, "2020-07-05", "13:10:00"), (2, 2020, 20, "2020-07-19", "13:10:00"),
            (3, 2021, 10, "2021-07-04", "13:00:00"), (4, 1999, 30, "1999-05-02", M)]
    data = [(rid, yr, 1, cid, f"GP {rid}", dt.date.fromisoformat(d), t,
             None if t == M else dt.datetime.fromisoformat(f"{d} {t}"), None, NOW)
            for rid, yr, cid, d, t in rows]
    return spark.createDataFrame(data, "race_id int, race_year int, round int, circuit_id int, "
                                 "name string, date date, time string, race_timestamp timestamp, "
                                 "_rescued_data string, ingestion_date timestamp")


def _results(spark):
    rows = [(1, 1, 1, 100, "1", 25, 5400000), (1, 1, 1, 100, "1", 25, 5400000),
            (2, 1, 2, 200, "2", 18, 5403000), (3, 2, 1, 100, "10", 1, 5500000),
            (4, 2, 2, 200, "1", 25, 5450000), (5, 3, 1, 100, "3", 15, 5300000),
            (6, 3, 2, 200, M, 0, None), (7, 3, 3, 100, "8", 4, None),
            (8, 4, 1, 100, "1", 10, 5600000)]
    data = [(rid, race, drv, con, "7", 1, pos, pos, 1, float(pts), 50, "1:00:00", ms, 10, 1,
             "1:20.000", 200.0, None, NOW) for rid, race, drv, con, pos, pts, ms in rows]
    return spark.createDataFrame(
        data, "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
        "number string, grid bigint, position string, position_text string, "
        "position_order bigint, points double, laps bigint, time string, milliseconds int, "
        "fastest_lap int, rank int, fastest_lap_time string, fastest_lap_speed double, "
        "_rescued_data string, ingestion_date timestamp")


def _pits(spark):
    rows = [(1, 1, 1, 21.0), (1, 1, 2, 23.0), (1, 2, 1, None), (3, 1, 1, 20.0)]
    data = [(r, d, s, 5, dt.datetime(1970, 1, 1, 13), dur, 20000,
             None if dur is not None else '{"duration":"1:02.5"}', NOW) for r, d, s, dur in rows]
    return spark.createDataFrame(data, "race_id bigint, driver_id bigint, stop bigint, lap bigint, "
                                 "time timestamp, duration double, milliseconds bigint, "
                                 "_rescued_data string, ingestion_date timestamp")


def _laps(spark):
    rows = [(1, 1, 1, 90000.0), (1, 1, 2, 92000.0), (2, 2, 1, 80000.0), (3, 1, 1, 97000.0)]
    data = [(r, d, lap, 1, "1:30.000", ms, None, NOW) for r, d, lap, ms in rows]
    return spark.createDataFrame(data, "race_id int, driver_id int, lap int, position int, "
                                 "time string, milliseconds double, _rescued_data string, "
                                 "ingestion_date timestamp")


def _quali(spark):
    rows = [(1, 1, 1, 100, 1, "1:20.100"), (2, 1, 2, 200, 12, M), (3, 2, 1, 100, 4, "1:15.300")]
    data = [(q, r, d, c, 7, p, t, t, t, None, NOW) for q, r, d, c, p, t in rows]
    return spark.createDataFrame(data, "qualifying_id int, race_id int, driver_id int, "
                                 "constructor_id int, number int, position int, q1 string, "
                                 "q2 string, q3 string, _rescued_data string, "
                                 "ingestion_date timestamp")


def _silver(spark):
    return (S.clean_results(_results(spark)), S.clean_races(_races(spark)),
            S.clean_pit_stops(_pits(spark)), S.clean_lap_times(_laps(spark)),
            S.clean_qualifying(_quali(spark)))


def test_cleaning_counts(spark):
    results, races, pits, laps, quali = _silver(spark)
    assert results.count() == 6 and races.count() == 3
    assert pits.count() == 4 and laps.count() == 4 and quali.count() == 2


def test_consolidated(spark):
    results, races, pits, laps, quali = _silver(spark)
    got = sorted(tuple(r) for r in G.consolidated_race_data(pits, laps, quali).collect())
    assert got == [(1, 1, 2, 22.0, 91000.0, 2, 100, 1), (1, 2, 1, None, None, None, None, None),
                   (2, 1, None, None, None, None, 100, 4),
                   (2, 2, None, None, 80000.0, 1, None, None),
                   (3, 1, 1, 20.0, 97000.0, 1, None, None)]


def test_driver_performance_and_standings(spark):
    results, races, *_ = _silver(spark)
    perf = sorted(tuple(r) for r in G.driver_performance(results, races).collect())
    assert perf == [(1, 2020, 26.0, 1, 1, 5.5), (1, 2021, 15.0, 0, 1, 3.0),
                    (2, 2020, 43.0, 1, 2, 1.5)]
    cons = sorted(tuple(r) for r in G.constructor_standings(results, races).collect())
    assert cons == [(100, 2020, 26.0, 1), (100, 2021, 15.0, 0), (200, 2020, 43.0, 1)]


def test_circuit_insights(spark):
    results, races, pits, laps, _ = _silver(spark)
    got = [tuple(r) for r in G.circuit_insights(pits, laps, results, races).collect()]
    assert got == [(10, 4, 93000.0, 2.0)]


def test_as_of_joins_pick_the_version_valid_at_the_start(spark):
    """Brute force: for every race, scan all versions in Python and compare."""
    races = _races(spark).where("race_timestamp IS NOT NULL").drop("date", "time")
    t = dt.datetime
    versions = [(10, "Old", t(2019, 1, 1), t(2020, 7, 10)), (10, "New", t(2020, 7, 10), None),
                (20, "Late", t(2021, 1, 1), None)]
    hist = spark.createDataFrame(
        [(c, "ref", n, "loc", "X", 1.0, 2.0, 3.0, NOW, e is None, s, e) for c, n, s, e in versions],
        S.CIRCUIT_SCD2)
    got = {r["race_id"]: r["circuit_name"]
           for r in G.races_as_of_circuit_version(races, hist).collect()}
    want = {}
    for r in races.collect():
        names = [n for c, n, s, e in versions if c == r["circuit_id"]
                 and s <= r["race_timestamp"] and (e is None or e > r["race_timestamp"])]
        want[r["race_id"]] = names[0] if names else None
    assert got == want == {1: "Old", 2: None, 3: "New"}
