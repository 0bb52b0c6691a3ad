"""Undercuts: stopping before the car just ahead in order to pass it while it stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.trace import LAP, RACE_TRACE_SQL, race_trace
from paddock.sources.tables import read_feed_table


def pit_stop_undercuts(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every undercut attempt with the gap before and after, and whether it gained the place.

    An attempt is a stop on the lap after running right behind a rival who stops on a later
    lap. The gap afterwards is read one lap after the rival's stop, so attempts during which
    either car stops once more, or leaves the trace, do not count.
    """
    trace = race_trace(lap_times)
    ahead = F.lag("driverId").over(Window.partitionBy("raceId", "lap").orderBy("running_order"))
    chasing = trace.select("raceId", "driverId", ahead.alias("rivalId"), (F.col("lap") + 1).alias("lap"),
                           F.col("interval_ms").alias("gap_before_ms")).where("rivalId IS NOT NULL")
    stops = pit_stops.select(*LAP).dropna().distinct()
    own = stops.withColumn("next_stop", F.lead("lap").over(Window.partitionBy("raceId", "driverId").orderBy("lap")))
    rival = stops.groupBy("raceId", F.col("driverId").alias("rivalId")).agg(F.collect_list("lap").alias("rival_stops"))
    later = F.array_min(F.filter("rival_stops", lambda lap: lap > F.col("lap")))
    attempts = chasing.join(own, LAP).join(rival, ["raceId", "rivalId"]).withColumn("rival_lap", later).where(
        "rival_lap IS NOT NULL AND NOT array_contains(rival_stops, lap) "
        "AND NOT array_contains(rival_stops, rival_lap + 1) AND (next_stop IS NULL OR next_stop > rival_lap + 1)") \
        .select("raceId", "driverId", "rivalId", F.col("lap").alias("stop_lap"), "rival_lap", "gap_before_ms",
                (F.col("rival_lap") + 1).alias("lap"))
    after = trace.select(*LAP, "elapsed_ms", "running_order")
    theirs = after.withColumnsRenamed({"driverId": "rivalId", "elapsed_ms": "rival_ms", "running_order": "rival_order"})
    return attempts.join(after, LAP).join(theirs, ["raceId", "rivalId", "lap"]).select(
        "raceId", "driverId", "rivalId", F.col("stop_lap").cast("int").alias("stop_lap"),
        F.col("rival_lap").cast("int").alias("rival_stop_lap"), "gap_before_ms",
        (F.col("elapsed_ms") - F.col("rival_ms")).alias("gap_after_ms"),
        (F.col("running_order") < F.col("rival_order")).alias("gained"))


def run_pit_stop_undercuts(spark: SparkSession, d: str) -> DataFrame:
    return pit_stop_undercuts(read_feed_table(spark, d, "lap_times"), read_feed_table(spark, d, "pit_stops"))


PIT_STOP_UNDERCUTS_SQL = f"""
WITH trace AS MATERIALIZED (SELECT * FROM ({RACE_TRACE_SQL})),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops
          WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
attempts AS (
  SELECT s.raceId, s.driverId, r.driverId AS rivalId, s.lap AS s, d.elapsed_ms - r.elapsed_ms AS gap_before_ms,
         (SELECT min(n.lap) FROM stops n WHERE n.raceId = s.raceId AND n.driverId = r.driverId AND n.lap > s.lap) AS t
  FROM stops s JOIN trace d ON d.raceId = s.raceId AND d.driverId = s.driverId AND d.lap = s.lap - 1
  JOIN trace r ON r.raceId = s.raceId AND r.lap = d.lap AND r.running_order = d.running_order - 1
  WHERE NOT EXISTS (SELECT 1 FROM stops n WHERE n.raceId = s.raceId AND n.driverId = r.driverId AND n.lap = s.lap))
SELECT a.raceId, a.driverId, a.rivalId, a.s AS stop_lap, a.t AS rival_stop_lap, a.gap_before_ms,
       d.elapsed_ms - r.elapsed_ms AS gap_after_ms, d.running_order < r.running_order AS gained
FROM attempts a JOIN trace d ON d.raceId = a.raceId AND d.driverId = a.driverId AND d.lap = a.t + 1
JOIN trace r ON r.raceId = a.raceId AND r.driverId = a.rivalId AND r.lap = a.t + 1
WHERE NOT EXISTS (SELECT 1 FROM stops n WHERE n.raceId = a.raceId AND n.driverId = a.driverId AND n.lap > a.s AND n.lap <= a.t + 1)
  AND NOT EXISTS (SELECT 1 FROM stops n WHERE n.raceId = a.raceId AND n.driverId = a.rivalId AND n.lap = a.t + 1)
"""
