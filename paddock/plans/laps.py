"""Lap-by-lap analytics.

Lap rows are first reduced to one per (race, driver, lap): when copies of a lap
disagree, the smallest time wins, then the smallest known position. Pit stops
are reduced to one per (race, driver, stop) with the smallest lap.

Per-race work is done per race before anything is joined to the races table
(fastest laps, top-k candidates), so only a handful of rows per race cross a
join; everything else is grouped by (race, driver), a group bounded by the
length of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import digits_as_bigint, uniform_hash
from paddock.plans.reports import latest_races, latest_results
from paddock.sources.tables import read_feed_table

LAP_KEYS = ["raceId", "driverId", "lap"]


def clean_laps(lap_times: DataFrame) -> DataFrame:
    """One row per (raceId, driverId, lap) with milliseconds and position."""
    present = F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & \
        F.col("lap").isNotNull() & F.col("milliseconds").isNotNull()
    best = (lap_times.where(present).groupBy(*LAP_KEYS)
            .agg(F.min(F.struct(F.col("milliseconds").alias("ms"),
                                F.col("position").isNull().alias("nopos"),
                                F.col("position").alias("pos"))).alias("b")))
    return best.select(*LAP_KEYS, F.col("b.ms").alias("milliseconds"),
                       F.col("b.pos").alias("position"))


def clean_stops(pit_stops: DataFrame) -> DataFrame:
    """One row per (raceId, driverId, stop) with its lap."""
    present = F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & \
        F.col("stop").isNotNull() & F.col("lap").isNotNull()
    return (pit_stops.where(present).groupBy("raceId", "driverId", "stop")
            .agg(F.min("lap").alias("lap")))


def race_circuits(races: DataFrame) -> DataFrame:
    return latest_races(races).select("raceId", "circuitId", F.col("year").alias("season"))


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    best = (clean_laps(lap_times).groupBy("raceId")
            .agg(F.min(F.struct("milliseconds", "driverId", "lap")).alias("b")))
    return best.select("raceId", "b.driverId", "b.lap", "b.milliseconds")


def circuit_lap_record(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    per_race = fastest_lap_per_race(lap_times)
    j = per_race.join(race_circuits(races), "raceId", "inner")
    best = j.groupBy("circuitId").agg(
        F.min(F.struct("milliseconds", "season", "raceId", "driverId", "lap")).alias("b"))
    return best.select("circuitId", "b.season", "b.raceId", "b.driverId", "b.lap",
                       "b.milliseconds")


def top_k_per_group(df: DataFrame, group: str, order: list[str], k: int,
                    spread_by: list[str], buckets: int = 64) -> DataFrame:
    """First ``k`` rows of each ``group`` by ``order``, ranked 1..k in ``place``.

    A group that holds a large share of the rows is first cut per
    (group, hash bucket of ``spread_by``) in parallel, so the final ranking of
    one group sees at most ``k * buckets`` rows.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    w1 = Window.partitionBy(group, "__b").orderBy(*order)
    cut = (df.withColumn("__b", bucket).withColumn("__r", F.row_number().over(w1))
           .where(F.col("__r") <= k).drop("__b", "__r"))
    w2 = Window.partitionBy(group).orderBy(*order)
    return cut.withColumn("place", F.row_number().over(w2)).where(F.col("place") <= k)


def top_fastest_laps_per_circuit(lap_times: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest laps of each circuit, ranked by time then race, driver, lap.

    A circuit's top ``k`` can only hold laps in the top ``k`` of their own race,
    so each race is cut to ``k`` candidates before the join (in hash buckets of
    laps, in case one race is very large); a busy circuit is then ranked in hash
    buckets of races before the final ranking.
    """
    laps = clean_laps(lap_times)
    cand = top_k_per_group(laps, "raceId", ["milliseconds", "driverId", "lap"], k,
                           spread_by=["driverId", "lap"]).drop("place")
    j = cand.join(race_circuits(races), "raceId", "inner")
    top = top_k_per_group(j, "circuitId", ["milliseconds", "raceId", "driverId", "lap"], k,
                          spread_by=["raceId"])
    return top.select("circuitId", F.col("place").cast("int"), "raceId", "driverId", "lap",
                      "milliseconds")


def lap_time_outliers(lap_times: DataFrame, z_limit: float = 3.0) -> DataFrame:
    laps = clean_laps(lap_times)
    stats = laps.groupBy("raceId").agg(F.avg("milliseconds").alias("mu"),
                                       F.stddev_pop("milliseconds").alias("sd"))
    j = laps.join(stats, "raceId", "inner").where(F.col("sd") > 0)
    z = (F.col("milliseconds") - F.col("mu")) / F.col("sd")
    return (j.withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
            .select("raceId", "driverId", "lap", "milliseconds", "z"))


def stint_summary(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops per (race, driver): bounds, laps present, mean time.

    Stint k+1 starts the lap after the k-th distinct stop lap; the last stint
    ends at the driver's last lap. Each lap finds its stint by an equi-join on
    (race, driver) with the stint bounds as a range condition.
    """
    laps = clean_laps(lap_times)
    keys = ["raceId", "driverId"]
    last = laps.groupBy(*keys).agg(F.max("lap").alias("last"))
    stop_laps = clean_stops(pit_stops).select(*keys, "lap").distinct()
    w = Window.partitionBy(*keys).orderBy("lap")
    ends = stop_laps.withColumn("k", F.row_number().over(w))
    bounds = ends.select(*keys, F.col("k").alias("stint"),
                         (F.coalesce(F.lag("lap").over(w), F.lit(0)) + 1).alias("first_lap"),
                         F.col("lap").alias("last_lap"))
    tail = ends.groupBy(*keys).agg(F.max("k").alias("k"), F.max("lap").alias("prev"))
    final = (last.join(tail, keys, "left_outer")
             .select(*keys, (F.coalesce("k", F.lit(0)) + 1).alias("stint"),
                     (F.coalesce("prev", F.lit(0)) + 1).alias("first_lap"),
                     F.col("last").alias("last_lap")))
    stints = bounds.join(last.select(*keys), keys, "left_semi").unionByName(final)
    s = stints.withColumnsRenamed({"raceId": "s_race", "driverId": "s_driver"})
    cond = ((laps["raceId"] == s["s_race"]) & (laps["driverId"] == s["s_driver"])
            & (laps["lap"] >= s["first_lap"]) & (laps["lap"] <= s["last_lap"]))
    j = laps.join(s, cond, "inner")
    return (j.groupBy("raceId", "driverId", "stint", "first_lap", "last_lap")
            .agg(F.count("*").alias("laps"), F.avg("milliseconds").alias("avg_ms"))
            .select("raceId", "driverId", F.col("stint").cast("int"),
                    F.col("first_lap").cast("int"), F.col("last_lap").cast("int"), "laps",
                    "avg_ms"))


def pit_lap_time_loss(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    laps = clean_laps(lap_times)
    stops = clean_stops(pit_stops)
    keys = ["raceId", "driverId"]
    stop_laps = stops.select(*keys, "lap").distinct()
    normal = laps.join(stop_laps, keys + ["lap"], "left_anti")
    typical = normal.groupBy(*keys).agg(F.median("milliseconds").alias("typical"))
    j = (stops.join(laps.select(*keys, "lap", "milliseconds"), keys + ["lap"], "inner")
         .join(typical, keys, "inner"))
    return j.select("raceId", "driverId", F.col("stop").cast("int"), F.col("lap").cast("int"),
                    (F.col("milliseconds") - F.col("typical")).alias("loss_ms"))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    laps = clean_laps(lap_times)
    per = laps.groupBy("raceId", "driverId").agg(
        F.max("lap").alias("last_lap"),
        F.max(F.when(F.col("lap") == 1, F.col("position"))).alias("start_position"),
        F.max(F.struct("lap", "position")).alias("__end"))
    return per.select("raceId", "driverId", "last_lap", "start_position",
                      F.col("__end.position").alias("end_position"),
                      (F.col("start_position") - F.col("__end.position")).alias("gained"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    laps = clean_laps(lap_times).where(F.col("position") == 1)
    return laps.groupBy("raceId", "driverId").agg(F.count("*").alias("laps_led"))


def results_laps_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    keys = ["raceId", "driverId"]
    per = clean_laps(lap_times).groupBy(*keys).agg(
        F.count("*").alias("lap_rows"), F.max("lap").alias("max_lap"),
        F.sum("milliseconds").alias("lap_ms_sum"))
    r = latest_results(results)
    j = r.join(per, keys, "inner")
    result_ms = digits_as_bigint("milliseconds")
    return j.select("resultId", "raceId", "driverId", F.col("laps").alias("result_laps"),
                    "lap_rows", "max_lap", "lap_ms_sum", result_ms.alias("result_ms"),
                    (F.col("laps") == F.col("max_lap")).alias("laps_match"))


def approx_lap_time_quantiles_by_circuit(lap_times: DataFrame, races: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile lap time per circuit by a mergeable sketch.

    ``percentile_approx`` returns actual lap values whose rank is within
    ``n / accuracy`` of the exact rank and aggregates partially before the shuffle.
    """
    j = clean_laps(lap_times).join(race_circuits(races), "raceId", "inner")
    q = j.groupBy("circuitId").agg(
        F.count("*").alias("laps"),
        F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("circuitId", "laps", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def stratified_lap_sample(lap_times: DataFrame, races: DataFrame, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Keep each lap independently with probability ``fraction`` (Bernoulli per lap).

    The decision is a hash of the lap's key and ``seed``, so the same seed gives
    the same sample however the data is partitioned or retried.
    """
    j = clean_laps(lap_times).join(race_circuits(races), "raceId", "inner")
    return (j.where(uniform_hash(LAP_KEYS, seed) < fraction)
            .select("circuitId", "raceId", "driverId", "lap", "milliseconds"))


# -- jobs over a folder of feed tables ------------------------------------------

def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_feed_table(spark, d, name)


def run_fastest_lap_per_race(spark, d):
    return fastest_lap_per_race(_t(spark, d, "lap_times"))


def run_circuit_lap_record(spark, d):
    return circuit_lap_record(_t(spark, d, "lap_times"), _t(spark, d, "races"))


def run_top_fastest_laps_per_circuit(spark, d):
    return top_fastest_laps_per_circuit(_t(spark, d, "lap_times"), _t(spark, d, "races"))


def run_lap_time_outliers(spark, d):
    return lap_time_outliers(_t(spark, d, "lap_times"))


def run_stint_summary(spark, d):
    return stint_summary(_t(spark, d, "lap_times"), _t(spark, d, "pit_stops"))


def run_pit_lap_time_loss(spark, d):
    return pit_lap_time_loss(_t(spark, d, "lap_times"), _t(spark, d, "pit_stops"))


def run_lap_position_changes(spark, d):
    return lap_position_changes(_t(spark, d, "lap_times"))


def run_laps_led(spark, d):
    return laps_led(_t(spark, d, "lap_times"))


def run_results_laps_reconciliation(spark, d):
    return results_laps_reconciliation(_t(spark, d, "results"), _t(spark, d, "lap_times"))


def run_approx_lap_time_quantiles_by_circuit(spark, d):
    return approx_lap_time_quantiles_by_circuit(_t(spark, d, "lap_times"), _t(spark, d, "races"))


def run_stratified_lap_sample(spark, d):
    return stratified_lap_sample(_t(spark, d, "lap_times"), _t(spark, d, "races"))


# -- the same results stated in SQL (DuckDB, feed tables registered as views) --
# Independent statements of what each job returns; tests compare them with Spark.

_LAPS_CTES = r"""
laps AS (
  SELECT raceId, driverId, lap, milliseconds, position FROM (
    SELECT raceId, driverId, lap, milliseconds, position,
           row_number() OVER (PARTITION BY raceId, driverId, lap
                              ORDER BY milliseconds, position NULLS LAST) AS rn
    FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
      AND milliseconds IS NOT NULL) WHERE rn = 1),
stops AS (
  SELECT raceId, driverId, stop, min(lap) AS lap FROM pit_stops
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL AND lap IS NOT NULL
  GROUP BY ALL),
races_latest AS (
  SELECT raceId, circuitId, year AS season FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY landed_at DESC, year DESC,
      round DESC, circuitId DESC, name DESC, date DESC, time DESC, url DESC) AS rn
    FROM races WHERE raceId IS NOT NULL) WHERE rn = 1)
"""
_LAPS_SQL = "WITH " + _LAPS_CTES

FASTEST_LAP_PER_RACE_SQL = _LAPS_SQL + r"""
SELECT raceId, driverId, lap, milliseconds FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, driverId, lap) AS rn
  FROM laps) WHERE rn = 1
"""

CIRCUIT_LAP_RECORD_SQL = _LAPS_SQL + r"""
SELECT circuitId, season, raceId, driverId, lap, milliseconds FROM (
  SELECT l.*, r.circuitId, r.season,
         row_number() OVER (PARTITION BY r.circuitId
                            ORDER BY l.milliseconds, r.season, l.raceId, l.driverId, l.lap) AS rn
  FROM laps l JOIN races_latest r ON l.raceId = r.raceId) WHERE rn = 1
"""

TOP_FASTEST_LAPS_PER_CIRCUIT_SQL = _LAPS_SQL + r"""
SELECT circuitId, CAST(place AS INTEGER) AS place, raceId, driverId, lap, milliseconds FROM (
  SELECT l.*, r.circuitId,
         row_number() OVER (PARTITION BY r.circuitId
                            ORDER BY l.milliseconds, l.raceId, l.driverId, l.lap) AS place
  FROM laps l JOIN races_latest r ON l.raceId = r.raceId) WHERE place <= 10
"""

LAP_TIME_OUTLIERS_SQL = _LAPS_SQL + r"""
, s AS (SELECT raceId, avg(milliseconds) AS mu, stddev_pop(milliseconds) AS sd FROM laps GROUP BY 1)
SELECT l.raceId, l.driverId, l.lap, l.milliseconds, (l.milliseconds - s.mu) / s.sd AS z
FROM laps l JOIN s USING (raceId)
WHERE s.sd > 0 AND abs((l.milliseconds - s.mu) / s.sd) > 3
"""

STINT_SUMMARY_SQL = _LAPS_SQL + r"""
, stop_laps AS (SELECT DISTINCT raceId, driverId, lap FROM stops),
with_stint AS (
  SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
         1 + (SELECT count(*) FROM stop_laps s
              WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint
  FROM laps l),
bounds AS (
  SELECT w.raceId, w.driverId, w.stint,
         coalesce((SELECT max(s.lap) FROM stop_laps s WHERE s.raceId = w.raceId
                   AND s.driverId = w.driverId AND s.lap < min(w.lap)), 0) + 1 AS first_lap,
         coalesce((SELECT min(s.lap) FROM stop_laps s WHERE s.raceId = w.raceId
                   AND s.driverId = w.driverId AND s.lap >= max(w.lap)),
                  (SELECT max(l2.lap) FROM laps l2 WHERE l2.raceId = w.raceId
                   AND l2.driverId = w.driverId)) AS last_lap,
         count(*) AS laps, avg(w.milliseconds) AS avg_ms
  FROM with_stint w GROUP BY w.raceId, w.driverId, w.stint)
SELECT raceId, driverId, CAST(stint AS INTEGER) AS stint, CAST(first_lap AS INTEGER) AS first_lap,
       CAST(last_lap AS INTEGER) AS last_lap, laps, avg_ms FROM bounds
"""

PIT_LAP_TIME_LOSS_SQL = _LAPS_SQL + r"""
, typical AS (
  SELECT l.raceId, l.driverId, median(l.milliseconds) AS typical FROM laps l
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = l.raceId
                    AND s.driverId = l.driverId AND s.lap = l.lap)
  GROUP BY 1, 2)
SELECT s.raceId, s.driverId, CAST(s.stop AS INTEGER) AS stop, CAST(s.lap AS INTEGER) AS lap,
       l.milliseconds - t.typical AS loss_ms
FROM stops s JOIN laps l ON s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap
JOIN typical t ON s.raceId = t.raceId AND s.driverId = t.driverId
"""

LAP_POSITION_CHANGES_SQL = _LAPS_SQL + r"""
, per AS (SELECT raceId, driverId, max(lap) AS last_lap FROM laps GROUP BY 1, 2)
SELECT p.raceId, p.driverId, p.last_lap, f.position AS start_position, e.position AS end_position,
       f.position - e.position AS gained
FROM per p
LEFT JOIN laps f ON f.raceId = p.raceId AND f.driverId = p.driverId AND f.lap = 1
LEFT JOIN laps e ON e.raceId = p.raceId AND e.driverId = p.driverId AND e.lap = p.last_lap
"""

LAPS_LED_SQL = _LAPS_SQL + r"""
SELECT raceId, driverId, count(*) AS laps_led FROM laps WHERE position = 1 GROUP BY 1, 2
"""

RESULTS_LAPS_RECONCILIATION_SQL = r"""
WITH latest_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY landed_at DESC) AS rn
    FROM results WHERE resultId IS NOT NULL) WHERE rn = 1),
""" + _LAPS_CTES + r"""
, per AS (SELECT raceId, driverId, count(*) AS lap_rows, max(lap) AS max_lap,
                 sum(milliseconds) AS lap_ms_sum FROM laps GROUP BY 1, 2)
SELECT r.resultId, r.raceId, r.driverId, r.laps AS result_laps, p.lap_rows, p.max_lap,
       p.lap_ms_sum,
       CASE WHEN regexp_full_match(r.milliseconds, '\d+') THEN TRY_CAST(r.milliseconds AS BIGINT)
       END AS result_ms,
       r.laps = p.max_lap AS laps_match
FROM latest_results r JOIN per p ON r.raceId = p.raceId AND r.driverId = p.driverId
"""
