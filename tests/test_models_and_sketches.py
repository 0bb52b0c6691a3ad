"""Approximate, sampled and learned queries against their stated bounds at sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from paddock.plans import laps as L
from paddock.plans import reports as R
from paddock.sources.tables import read_feed_table


def _laps_by_circuit(spark, d):
    laps = L.clean_laps(read_feed_table(spark, d, "lap_times"))
    return laps.join(L.race_circuits(read_feed_table(spark, d, "races")), "raceId", "inner")


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    sample = L.run_stratified_lap_sample(spark, sf001)
    laps = _laps_by_circuit(spark, sf001)
    assert sample.count() == sample.select("raceId", "driverId", "lap").distinct().count()
    assert sample.join(laps, ["raceId", "driverId", "lap"], "left_anti").count() == 0
    n = {r["circuitId"]: r["count"] for r in laps.groupBy("circuitId").count().collect()}
    kept = {r["circuitId"]: r["count"] for r in sample.groupBy("circuitId").count().collect()}
    for c, total in n.items():
        k = kept.get(c, 0)
        assert abs(k - total / 100) <= 4 * math.sqrt(total * 0.0099) + 1, (c, k, total)
    again = L.run_stratified_lap_sample(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["season"]: r["drivers_estimate"]
           for r in R.run_approx_distinct_drivers_by_season(spark, sf001).collect()}
    exact = R.results_with_season(read_feed_table(spark, sf001, "results"),
                                  read_feed_table(spark, sf001, "races"))
    truth = {r["season"]: r["n"] for r in
             exact.groupBy("season").agg(F.count_distinct("driverId").alias("n")).collect()}
    for season, n in truth.items():
        assert abs(est[season] - n) <= max(1, 0.05 * n), (season, est[season], n)


def test_approx_quantiles_are_actual_laps_near_their_rank(spark, sf001):
    q = {r["circuitId"]: r for r in L.run_approx_lap_time_quantiles_by_circuit(spark, sf001).collect()}
    laps = _laps_by_circuit(spark, sf001).select("circuitId", "milliseconds").toPandas()
    for c, grp in laps.groupby("circuitId"):
        values = np.sort(grp["milliseconds"].to_numpy())
        n = len(values)
        assert q[c]["laps"] == n
        for col, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * n)
            lo = np.searchsorted(values, q[c][col], side="left") + 1
            hi = np.searchsorted(values, q[c][col], side="right")
            tol = max(1, 0.01 * n)
            assert lo <= hi, "not an actual lap value"
            assert lo - tol <= target <= hi + tol, (c, col, lo, hi, target)


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
