"""Traces, passes, standings over time and driver skill against brute force and SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from paddock.plans import skill, trace
from paddock.sources.feeds import FEEDS
from paddock.sources.tables import read_feed_table


LAPS = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds double"


def test_trace_ends_at_the_first_gap(spark):
    laps = spark.createDataFrame([
        (1, 1, 1, 1, None, 90_000.0), (1, 1, 1, 1, None, 91_000.0), (1, 1, 2, 1, "1:30.500", None),
        (1, 2, 1, 2, None, 90_000.0), (1, 2, 3, 2, None, 90_000.0), (1, 3, 2, 3, None, 80_000.0),
        (1, 4, 1, 3, None, 95_000.0), (1, 4, 2, 3, None, 80_000.0), (1, 4, 0, 3, None, 1.0)], LAPS)
    assert sorted(map(tuple, trace.race_trace(laps).collect())) == [
        (1, 1, 1, 90_000.0, 1, 0.0, None), (1, 1, 2, 180_500.0, 2, 5_500.0, 5_500.0),
        (1, 2, 1, 90_000.0, 2, 0.0, 0.0),
        (1, 4, 1, 95_000.0, 3, 5_000.0, 5_000.0), (1, 4, 2, 175_000.0, 1, 0.0, None)]


def test_passes_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    laps, stops = {}, set()
    for race in (1, 2):
        for driver in range(12):
            for lap in range(1, 15):
                if rng.random() < 0.9:
                    laps[race, driver, lap] = rng.randrange(1, 12)  # two cars may share a place
                if race == 1 and rng.random() < 0.1:
                    stops.add((race, driver, lap))
    expected = Counter()
    for (race, one, lap), place in laps.items():
        for other in range(12):
            known = [(race, one, lap - 1), (race, other, lap - 1), (race, other, lap)]
            if all(k in laps for k in known) and laps[known[0]] > laps[known[1]] and place < laps[known[2]]:
                pit = (race, one, lap) in stops or (race, other, lap) in stops
                for driver, name in ((one, "passes"), (other, "losses")):
                    expected[race, driver, name] += 1
                    expected[race, driver, f"pit_{name}"] += pit
    rows = [(*k, place, None, None) for k, place in laps.items()]
    found = trace.passes_by_driver(spark.createDataFrame(rows + rows[:50], LAPS),
                                   spark.createDataFrame(list(stops) * 2, "raceId bigint, driverId bigint, lap int")).collect()
    assert len(found) == 24
    for r in found:
        for name in ("passes", "losses", "pit_passes", "pit_losses"):
            known = r["raceId"] == 1 or not name.startswith("pit")
            assert r[name] == (expected[r["raceId"], r["driverId"], name] if known else None)


def test_skill_equals_a_direct_solve(spark, sf001):
    results, races = read_feed_table(spark, sf001, "results"), read_feed_table(spark, sf001, "races")
    entries = skill.entry_shares(results, races).collect()
    drivers = {d: i for i, d in enumerate(sorted({e["driverId"] for e in entries}))}
    teams = {t: i for i, t in enumerate({(e["constructorId"], e["season"]) for e in entries})}
    design = np.zeros((len(entries), 1 + len(drivers) + len(teams)))
    design[:, 0] = 1
    for row, e in enumerate(entries):
        design[row, 1 + drivers[e["driverId"]]] = 1
        design[row, 1 + len(drivers) + teams[e["constructorId"], e["season"]]] = 1
    penalty = np.diag([0.0] + [skill.PENALTY] * (len(drivers) + len(teams)))
    solved = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([e["share"] for e in entries]))
    found = {r["driverId"]: r for r in skill.driver_skill(results, races).collect()}
    assert found.keys() == drivers.keys() and sum(r["entries"] for r in found.values()) == len(entries)
    for driver, at in drivers.items():
        assert abs(found[driver]["expected_share"] - solved[0] - solved[1 + at]) < 2e-4


def test_skill_size_estimates_do_not_grow_with_the_steps(spark, sf001):
    results, races = (read_feed_table(spark, sf001, name) for name in ("results", "races"))
    plan = skill.driver_skill(results, races)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes() < 2 ** 200


def test_shares_count_half_of_equal_places(spark):
    results = spark.createDataFrame([(i, 1, i, 1, order) for i, order in enumerate([1, 2, 2, 5, None])],
                                    "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, positionOrder int")
    races = spark.createDataFrame([(1, 2000)], "raceId bigint, year int")
    landed = dt.datetime(2001, 1, 1)
    for df, feed in ((results, "results"), (races, "races")):
        for field in FEEDS[feed].raw_struct:
            if field.name not in df.columns:
                df = df.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")
        df = df.selectExpr("*", f"TIMESTAMP '{landed}' AS landed_at")
        results, races = (df, races) if feed == "results" else (results, df)
    found = {r["driverId"]: r["share"] for r in skill.entry_shares(results, races).collect()}
    assert found == {0: 1.0, 1: 0.5, 2: 0.5, 3: 0.0}
