"""How races unfolded, lap by lap: elapsed times, running order and passes.

Both jobs reduce the delivered rows to one per race, driver and lap first. What follows
works within single races, so the rows are dealt by race once and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.sources.tables import read_feed_table

LAP = ["raceId", "driverId", "lap"]


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Elapsed time, running order, gap and interval of every driver after every lap.

    A lap's time is its milliseconds or, without them, its time text; of differing copies the
    shortest counts. From a driver's first missing lap on the elapsed time is unknown, so
    those laps are left out: numbered in order, laps keep step with their own number
    until one is missing.
    """
    time = F.coalesce("milliseconds", lap_time_ms("time").cast("double"))
    laps = (lap_times.withColumn("ms", time).where("raceId IS NOT NULL AND driverId IS NOT NULL AND lap >= 1 "
                                                   "AND ms IS NOT NULL")
            .groupBy(*LAP).agg(F.min("ms").alias("ms")).repartition("raceId"))
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap")
    driven = laps.withColumns({"place": F.row_number().over(so_far), "elapsed_ms": F.sum("ms").over(so_far)}) \
        .where(F.col("place") == F.col("lap"))
    field = Window.partitionBy("raceId", "lap").orderBy("elapsed_ms", "driverId")
    return driven.select(
        *LAP, "elapsed_ms", F.row_number().over(field).alias("running_order"),
        (F.col("elapsed_ms") - F.first("elapsed_ms").over(field)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - F.lag("elapsed_ms").over(field)).alias("interval_ms"))


def passes_by_driver(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Passes made and suffered per race and driver, and those on a pit-stop lap of either.

    Two cars that both drove a lap and the one before have changed order if their positions
    have. The cars of one lap of one race stand together in an array, and each is compared
    with the others there; no pair becomes a row.
    """
    stops = pit_stops.select(*[F.col(name).alias(f"s_{name}") for name in LAP])
    laps = lap_times.dropna(subset=[*LAP, "position"]).groupBy(*LAP).agg(F.min("position").alias("position"))
    stopped = [F.col(name) == F.col(f"s_{name}") for name in LAP]
    laps = laps.join(stops.dropna().distinct(), stopped, "left").withColumn("pit", F.col("s_lap").isNotNull()) \
        .select(*LAP, "position", "pit").repartition("raceId")
    before = F.lag(F.struct("lap", "position")).over(Window.partitionBy("raceId", "driverId").orderBy("lap"))
    moves = laps.withColumn("before", before).withColumn(
        "old", F.when(F.col("before.lap") == F.col("lap") - 1, F.col("before.position")))
    cars = F.collect_list(F.when(F.col("old").isNotNull(), F.struct("old", "position", "pit")))
    field = moves.withColumn("cars", cars.over(Window.partitionBy("raceId", "lap")))

    def others(which: Column, pit: bool = False) -> Column:
        return F.size(F.filter("cars", which if not pit else lambda car: which(car) & (car["pit"] | F.col("pit"))))

    def passed(car: Column) -> Column:
        return (car["old"] < F.col("old")) & (car["position"] > F.col("position"))

    def lost_to(car: Column) -> Column:
        return (car["old"] > F.col("old")) & (car["position"] < F.col("position"))

    counts = {"passes": others(passed), "losses": others(lost_to),
              "pit_passes": others(passed, True), "pit_losses": others(lost_to, True)}
    totals = field.groupBy("raceId", "driverId").agg(*[F.sum(count).alias(name) for name, count in counts.items()])
    known = stops.select(F.col("s_raceId").alias("raceId")).distinct().withColumn("known", F.lit(True))
    return totals.join(known, "raceId", "left").select(
        "raceId", "driverId", "passes", "losses",
        *[F.when(F.col("known"), F.col(name)).alias(name) for name in ("pit_passes", "pit_losses")])


def run_race_trace(spark: SparkSession, d: str) -> DataFrame:
    return race_trace(read_feed_table(spark, d, "lap_times"))


def run_passes_by_driver(spark: SparkSession, d: str) -> DataFrame:
    return passes_by_driver(read_feed_table(spark, d, "lap_times"), read_feed_table(spark, d, "pit_stops"))


RACE_TRACE_SQL = r"""
WITH RECURSIVE laps AS (
  SELECT raceId, driverId, lap, min(ms) AS ms FROM (
    SELECT *, coalesce(milliseconds, CASE WHEN regexp_full_match(time, '\d+:\d{2}\.\d{3}') THEN
        CAST(split_part(time, ':', 1) AS DOUBLE) * 60000
        + round(CAST(split_part(time, ':', 2) AS DOUBLE) * 1000) END) AS ms
    FROM lap_times)
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap >= 1 AND ms IS NOT NULL GROUP BY ALL),
trace AS (
  SELECT raceId, driverId, lap, ms AS elapsed_ms FROM laps WHERE lap = 1
  UNION ALL
  SELECT t.raceId, t.driverId, l.lap, t.elapsed_ms + l.ms
  FROM trace t JOIN laps l ON l.raceId = t.raceId AND l.driverId = t.driverId AND l.lap = t.lap + 1)
SELECT raceId, driverId, lap, elapsed_ms, row_number() OVER w AS running_order,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_to_leader_ms,
       elapsed_ms - lag(elapsed_ms) OVER w AS interval_ms
FROM trace WINDOW w AS (PARTITION BY raceId, lap ORDER BY elapsed_ms, driverId)
"""

PASSES_BY_DRIVER_SQL = r"""
WITH laps AS (
  SELECT raceId, driverId, lap, min(position) AS p FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL GROUP BY ALL),
moves AS (
  SELECT n.*, o.p AS old, EXISTS (SELECT 1 FROM pit_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId
                                  AND s.lap = n.lap) AS pit
  FROM laps n JOIN laps o ON o.raceId = n.raceId AND o.driverId = n.driverId AND o.lap = n.lap - 1),
passes AS (
  SELECT a.raceId, a.driverId AS winner, b.driverId AS loser, a.pit OR b.pit AS pit
  FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap AND a.old > b.old AND a.p < b.p),
won AS (SELECT raceId, winner AS driverId, count(*) AS n, count(*) FILTER (pit) AS np FROM passes GROUP BY ALL),
lost AS (SELECT raceId, loser AS driverId, count(*) AS n, count(*) FILTER (pit) AS np FROM passes GROUP BY ALL)
SELECT d.raceId, d.driverId, coalesce(w.n, 0) AS passes, coalesce(l.n, 0) AS losses,
       CASE WHEN d.raceId IN (SELECT raceId FROM pit_stops WHERE raceId IS NOT NULL) THEN coalesce(w.np, 0) END,
       CASE WHEN d.raceId IN (SELECT raceId FROM pit_stops WHERE raceId IS NOT NULL) THEN coalesce(l.np, 0) END
FROM (SELECT DISTINCT raceId, driverId FROM laps) d
LEFT JOIN won w ON w.raceId = d.raceId AND w.driverId = d.driverId
LEFT JOIN lost l ON l.raceId = d.raceId AND l.driverId = d.driverId
"""
