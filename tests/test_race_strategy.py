"""Form before races, deciding races and undercuts against SQL and small cases by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same, duck
from paddock.plans import form, title, undercuts
from paddock.sources.feeds import FEEDS

CASES = [
    (form.run_driver_form_before_race, form.DRIVER_FORM_BEFORE_RACE_SQL),
    (title.run_title_deciding_race, title.TITLE_DECIDING_RACE_SQL),
    (undercuts.run_pit_stop_undercuts, undercuts.PIT_STOP_UNDERCUTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_dir, tables, job, sql):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {tables}")
    assert_same(job(spark, folder), duck(folder), sql, job.__name__)


def feed(spark, name, rows):
    """Rows given as dicts, with every other field of the feed NULL."""
    schema = FEEDS[name].raw_struct
    values = [[row.get(field.name) for field in schema] for row in rows]
    return spark.createDataFrame(values, schema).selectExpr("*", "TIMESTAMP '2001-01-01' AS landed_at")


def test_form_ignores_the_same_day(spark):
    races = [{"raceId": i, "circuitId": 1 + i % 2, "year": 2000, "date": date} for i, date in
             enumerate(["2000-01-01", "2000-01-08", "2000-01-08", "2001-01-07", "not a date"])]
    orders = [1, 4, None, 7, 9]
    results = [{"resultId": 10 + i, "raceId": i, "driverId": 1, "constructorId": 5 if i else None,
                "positionOrder": order, "points": 2.5} for i, order in enumerate(orders)]
    found = form.driver_form_before_race(feed(spark, "results", results), feed(spark, "races", races))
    day = [dt.date(2000, 1, 1), dt.date(2000, 1, 8), dt.date(2000, 1, 8), dt.date(2001, 1, 7)]
    assert sorted(map(tuple, found.collect())) == [
        (10, 0, 1, day[0], 0, None, None, None, 0.0),
        (11, 1, 1, day[1], 1, 7, 1.0, None, 0.0),
        (12, 2, 1, day[2], 1, 7, 1.0, 1.0, 0.0),
        (13, 3, 1, day[3], 3, 365, 2.5, 4.0, 5.0)]


def test_title_needs_a_lead_that_cannot_be_caught(spark):
    races = [{"raceId": 10 * year + i, "year": 2000 + year, "date": f"200{year}-0{i + 1}-01"}
             for year in (1, 2) for i in range(3)]
    points = {1: {1: [10, 10, 0], 2: [0, 0, 9]}, 2: {1: [10, 0, 5], 2: [0, 10, 5]}}  # the second ends level
    results = [{"resultId": 100 * year + 10 * driver + i, "raceId": 10 * year + i, "driverId": driver, "points": float(p)}
               for year, drivers in points.items() for driver, scored in drivers.items() for i, p in enumerate(scored)]
    found = title.title_deciding_race(feed(spark, "results", results), feed(spark, "races", races)).collect()
    assert [tuple(r) for r in found] == [(2001, 11, dt.date(2001, 2, 1), 1, 20.0, 1)]


@pytest.mark.parametrize("stops,expected", [
    ([(2, 2), (1, 3)], [(1, 2, 1, 2, 3, 1000.0, -500.0, True)]),
    ([(2, 2), (2, 2), (1, 3), (1, 4)], []),  # the rival stops again
    ([(2, 2), (1, 2)], []),                  # both stop together
    ([(1, 2), (2, 3)], []),                  # the car ahead stops first
    ([(2, 2), (1, 4)], [])])                 # the trace ends before the gap is known
def test_undercut_counts_only_clean_attempts(spark, stops, expected):
    times = {1: [90_000.0, 90_000.0, 110_000.0, 92_000.0], 2: [91_000.0, 109_500.0, 90_000.0, 91_000.0]}
    laps = [(1, driver, lap, None, None, ms) for driver, driven in times.items() for lap, ms in enumerate(driven, 1)]
    found = undercuts.pit_stop_undercuts(
        spark.createDataFrame(laps, "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds double"),
        spark.createDataFrame([(1, *stop) for stop in stops], "raceId bigint, driverId bigint, lap int"))
    assert [tuple(r) for r in found.collect()] == expected
