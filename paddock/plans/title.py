"""When each season's drivers' title was decided.

Whoever is out of reach after a race still leads at the end, so only the final leader has to
be followed. Totals never fall, so the best rival's total after a race is the greatest that
any rival has reached by then. Both need one row per race, not one per driver and race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.form import DATED_ENTRIES_SQL, dated_entries
from paddock.sources.tables import read_feed_table

RACE = ["season", "race_date", "raceId"]


def title_deciding_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per decided season the first race after which no rival could catch the leader.

    A rival can gain at most the most points that any driver took in one race of the season.
    Negative and missing points count as 0; a season tied to its end gives no row.
    """
    points = F.greatest(F.coalesce("points", F.lit(0)), F.lit(0)).cast("decimal(18,6)")
    scored = dated_entries(results, races).where("season IS NOT NULL") \
        .groupBy(*RACE, "driverId").agg(F.sum(points).alias("points"))
    totals = scored.withColumn("total", F.sum("points").over(
        Window.partitionBy("season", "driverId").orderBy("race_date", "raceId")))
    leaders = totals.groupBy("season").agg(F.max(F.struct("total", "driverId"))["driverId"].alias("leader"),
                                           F.max("points").alias("most"))
    leads = F.col("driverId") == F.col("leader")
    after = totals.join(leaders, "season").groupBy(*RACE, "leader", "most").agg(
        F.max(F.when(leads, F.col("total"))).alias("own"), F.max(F.when(~leads, F.col("total"))).alias("rival"))
    season = Window.partitionBy("season").orderBy("race_date", "raceId")
    lead = F.coalesce(F.max("own").over(season), F.lit(0)) - F.coalesce(F.max("rival").over(season), F.lit(0))
    decided = after.withColumns({
        "lead": lead, "races_left": F.count("*").over(Window.partitionBy("season")) - F.row_number().over(season)}) \
        .where(F.col("lead") > F.col("most") * F.col("races_left"))
    first = decided.groupBy("season").agg(F.min(F.struct("race_date", "raceId", "leader", "lead", "races_left")).alias("r"))
    return first.select("season", "r.raceId", "r.race_date", F.col("r.leader").alias("driverId"),
                        F.col("r.lead").cast("double").alias("lead_points"),
                        F.col("r.races_left").cast("int").alias("races_left"))


def run_title_deciding_race(spark: SparkSession, d: str) -> DataFrame:
    return title_deciding_race(read_feed_table(spark, d, "results"), read_feed_table(spark, d, "races"))


TITLE_DECIDING_RACE_SQL = f"""
WITH entries AS MATERIALIZED (
  SELECT season, race_date, raceId, driverId,
         sum(CAST(greatest(coalesce(points, 0), 0) AS DECIMAL(18, 6))) AS points
  FROM ({DATED_ENTRIES_SQL}) WHERE season IS NOT NULL GROUP BY ALL),
races_run AS (SELECT *, count(*) OVER (PARTITION BY season) - row_number() OVER (
                PARTITION BY season ORDER BY race_date, raceId) AS races_left
              FROM (SELECT DISTINCT season, race_date, raceId FROM entries)),
standings AS (
  SELECT r.season, r.race_date, r.raceId, r.races_left, d.driverId, coalesce(sum(e.points), 0) AS total
  FROM races_run r JOIN (SELECT DISTINCT season, driverId FROM entries) d ON d.season = r.season
  LEFT JOIN entries e ON e.season = r.season AND e.driverId = d.driverId
    AND (e.race_date, e.raceId) <= (r.race_date, r.raceId)
  GROUP BY ALL),
leads AS (
  SELECT *, total - coalesce(lead(total) OVER w, 0) AS gap, row_number() OVER w AS place
  FROM standings WINDOW w AS (PARTITION BY raceId ORDER BY total DESC)),
decided AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.season ORDER BY race_date, raceId) AS nth
  FROM leads l JOIN (SELECT season, max(points) AS most FROM entries GROUP BY 1) m ON m.season = l.season
  WHERE place = 1 AND gap > most * races_left)
SELECT season, raceId, race_date, driverId, CAST(gap AS DOUBLE) AS lead_points, races_left FROM decided WHERE nth = 1
"""
