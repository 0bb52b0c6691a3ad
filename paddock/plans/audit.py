"""What cleaning costs: results and points of each season that never reach the reports.

The audit is one SQL statement over the raw, cleaned and report tables, which
``Warehouse.register_views`` makes available under ``<layer>_<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.operators.tables import Warehouse
from paddock.plans.gold import GOLD
from paddock.plans.silver import SILVER
from paddock.streaming.ingest import BRONZE

# Raw rows may be delivered repeatedly; the stamp and the rescued text do not tell them apart.
POINTS_LOST_IN_CLEANING = """
WITH seasons AS (SELECT race_id, max(race_year) AS season FROM bronze_races GROUP BY race_id),
delivered AS (
  SELECT season, count(*) AS results_delivered, sum(coalesce(points, 0)) AS points_delivered
  FROM (SELECT DISTINCT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
               position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time,
               fastest_lap_speed FROM bronze_results)
  LEFT JOIN seasons USING (race_id) GROUP BY season),
clean AS (
  SELECT season, count(*) AS results_clean, sum(points) AS points_clean
  FROM silver_results LEFT JOIN seasons USING (race_id) GROUP BY season),
reported AS (
  SELECT season, sum(total_points) AS points_reported FROM gold_driver_performance GROUP BY season)
SELECT d.season, results_delivered, CAST(points_delivered AS DOUBLE) AS points_delivered,
       coalesce(results_clean, 0) AS results_clean, CAST(coalesce(points_clean, 0) AS DOUBLE) AS points_clean,
       CAST(coalesce(points_reported, 0) AS DOUBLE) AS points_reported
FROM delivered d LEFT JOIN clean c ON d.season <=> c.season LEFT JOIN reported r ON d.season <=> r.season
"""


def points_lost_in_cleaning(wh: Warehouse) -> DataFrame:
    wh.register_views({BRONZE: ["results", "races"], SILVER: ["results"], GOLD: ["driver_performance"]})
    return wh.spark.sql(POINTS_LOST_IN_CLEANING)
