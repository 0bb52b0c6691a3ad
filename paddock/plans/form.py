"""Training rows for race forecasts: what was known of driver and team before each race.

Every measure looks back over strictly earlier days, so no entry learns from its own race or
from another of the same day. Running windows compute them in two shuffles, one by driver and
one by team; entries without a team or circuit are spread out instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import race_date
from paddock.plans.reports import LATEST_RACES_SQL, RESULTS_UPSERT_LATEST_SQL, latest_races, latest_results
from paddock.sources.tables import read_feed_table

RECENT_ENTRIES = 5
TEAM_DAYS = 365


def dated_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Latest results that have a driver, with their race's season, circuit and date."""
    dated = latest_races(races).select("raceId", F.col("year").alias("season"), "circuitId",
                                       race_date().alias("race_date")).where("race_date IS NOT NULL")
    return latest_results(results).where("driverId IS NOT NULL").join(dated, "raceId")


def _alone_if_null(name: str) -> Column:
    return F.when(F.col(name).isNull(), F.col("resultId"))


def driver_form_before_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per entry the driver's starts, rest, recent and circuit order, and the team's points.

    ``recent_order`` averages the last five entries; one without an order takes its place but
    adds nothing. Counts and points are 0 without earlier entries, the rest is NULL.
    """
    entries = dated_entries(results, races).select(
        "resultId", "raceId", "driverId", "constructorId", "circuitId", "race_date", "positionOrder",
        F.coalesce("points", F.lit(0)).cast("decimal(18,6)").alias("points"), F.unix_date("race_date").alias("day"))
    driver = Window.partitionBy("driverId")
    earlier = driver.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    in_order = driver.orderBy("day", "raceId", "resultId")
    at_circuit = Window.partitionBy("driverId", "circuitId").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    team = Window.partitionBy("constructorId", _alone_if_null("constructorId")).orderBy("day")

    def team_points_until(days_before: int) -> Column:
        past = team.rangeBetween(Window.unboundedPreceding, -days_before)
        return F.coalesce(F.sum("points").over(past), F.lit(0))

    with_driver = entries.withColumns({
        "starts": F.count("*").over(earlier),
        "last_day": F.max("day").over(earlier),
        "last_orders": F.avg("positionOrder").over(in_order.rowsBetween(-RECENT_ENTRIES, -1)),
        "circuit_order": F.when(F.col("circuitId").isNotNull(), F.avg("positionOrder").over(at_circuit)),
    })
    # What precedes the first entry of a day holds for all entries of that day.
    same_day = Window.partitionBy("driverId", "day").orderBy("raceId", "resultId")
    with_team = with_driver.withColumn("recent_order", F.first("last_orders").over(same_day)).withColumn(
        "team_points", F.when(F.col("constructorId").isNull(), 0).otherwise(
            team_points_until(1) - team_points_until(TEAM_DAYS + 1)))
    return with_team.select(
        "resultId", "raceId", "driverId", "race_date", "starts", (F.col("day") - F.col("last_day")).alias("days_since_last"),
        "recent_order", "circuit_order", F.col("team_points").cast("double").alias("team_points"))


def run_driver_form_before_race(spark: SparkSession, d: str) -> DataFrame:
    return driver_form_before_race(read_feed_table(spark, d, "results"), read_feed_table(spark, d, "races"))


DATED_ENTRIES_SQL = f"""
SELECT r.*, ra.year AS season, ra.circuitId, CAST(ra.date AS DATE) AS race_date
FROM ({RESULTS_UPSERT_LATEST_SQL}) r JOIN ({LATEST_RACES_SQL}) ra ON ra.raceId = r.raceId
WHERE r.driverId IS NOT NULL AND regexp_full_match(ra.date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
  AND TRY_CAST(ra.date AS DATE) IS NOT NULL
"""

DRIVER_FORM_BEFORE_RACE_SQL = f"""
WITH entries AS MATERIALIZED ({DATED_ENTRIES_SQL}),
pairs AS (
  SELECT e.resultId, o.race_date, o.positionOrder, o.circuitId = e.circuitId AS same_circuit,
         row_number() OVER (PARTITION BY e.resultId ORDER BY o.race_date DESC, o.raceId DESC, o.resultId DESC) AS back
  FROM entries e JOIN entries o ON o.driverId = e.driverId AND o.race_date < e.race_date),
own AS (
  SELECT resultId, count(*) AS starts, max(race_date) AS last_date, avg(positionOrder) FILTER (back <= 5) AS recent_order,
         avg(positionOrder) FILTER (same_circuit) AS circuit_order
  FROM pairs GROUP BY 1),
team AS (
  SELECT e.resultId, sum(coalesce(o.points, 0)) AS team_points
  FROM entries e JOIN entries o ON o.constructorId = e.constructorId AND o.race_date < e.race_date
    AND o.race_date >= e.race_date - 365 GROUP BY 1)
SELECT e.resultId, e.raceId, e.driverId, e.race_date, coalesce(starts, 0) AS starts,
       e.race_date - last_date AS days_since_last, recent_order, circuit_order,
       CAST(coalesce(team_points, 0) AS DOUBLE) AS team_points
FROM entries e LEFT JOIN own ON own.resultId = e.resultId LEFT JOIN team ON team.resultId = e.resultId
"""
