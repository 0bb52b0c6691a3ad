"""Season and career reports over the latest delivered results and races.

Results and races are re-delivered; these reports read the latest delivered
version of each record: results replayed as upserts by ``resultId`` in landing
order, races reduced to the latest row per ``raceId``. A result is *classified*
when its position is neither NULL nor the missing-value marker.

Each report has a DataFrame function and a ``run_*`` job that reads the feed
tables from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import classified, lap_time_ms, race_date
from paddock.operators.latest import conflicting_rows, latest_per_key, upsert_latest
from paddock.operators.tables import Warehouse
from paddock.session import new_run_dir
from paddock.sources.feeds import FEEDS, LANDED_AT
from paddock.sources.tables import read_feed_table


# -- latest versions ------------------------------------------------------------

def latest_results(results: DataFrame) -> DataFrame:
    """One row per non-NULL resultId from its latest delivery (feed columns + landed_at)."""
    cols = FEEDS["results"].feed_columns
    return upsert_latest(results.select(*cols, LANDED_AT), "resultId", LANDED_AT,
                         [c for c in cols if c != "resultId"])


def conflicting_results(results: DataFrame) -> DataFrame:
    """resultIds that one delivery holds with different rows, and how many."""
    cols = FEEDS["results"].feed_columns
    return conflicting_rows(results, "resultId", LANDED_AT, [c for c in cols if c != "resultId"])


def latest_races(races: DataFrame) -> DataFrame:
    """One row per non-NULL raceId: latest landed_at, ties to the greatest values."""
    cols = FEEDS["races"].feed_columns
    return latest_per_key(races.select(*cols, LANDED_AT), ["raceId"], LANDED_AT,
                          [c for c in cols if c != "raceId"])


def latest_rows(df: DataFrame, feed: str, key: str) -> DataFrame:
    """Latest row per non-NULL ``key`` of any feed (ties: greatest feed values)."""
    cols = FEEDS[feed].feed_columns
    return latest_per_key(df.select(*cols, LANDED_AT), [key], LANDED_AT,
                          [c for c in cols if c != key])


def results_with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Latest results inner-joined to latest races, with ``season`` (the race year)."""
    ra = latest_races(races).select("raceId", F.col("year").alias("season"), "round",
                                    F.col("name").alias("race_name"),
                                    F.col("date").alias("race_date_text"))
    return latest_results(results).join(ra, "raceId", "inner")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def competition_rank(df: DataFrame, partition: str, value: str, out: str) -> DataFrame:
    """``1 + number of rows in the partition with a strictly greater value``.

    Ranks are computed over the distinct values of each partition (how many
    rows hold each value, then a running total), which is far smaller than the
    rows themselves, and joined back, so no partition of rows has to be sorted
    in one task.
    """
    counts = df.groupBy(partition, value).agg(F.count("*").alias("__n"))
    w = (Window.partitionBy(partition).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.withColumn(out, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int"))
    return _null_safe_join(df, ranks.drop("__n"), [partition, value])


# -- reports --------------------------------------------------------------------

def results_upsert_latest(results: DataFrame) -> DataFrame:
    return latest_results(results)


def exact_points():
    """Sum of the points, the same whatever order they are added in.

    Shared points have fractions that doubles only approximate; ranks compare the sums.
    """
    return F.sum(F.coalesce(F.col("points"), F.lit(0.0)).cast("decimal(18,6)")).cast("double")


def driver_season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    j = results_with_season(results, races)
    per = j.groupBy("season", "driverId").agg(
        exact_points().alias("points"),
        F.count_if(classified() & (F.col("positionOrder") == 1)).alias("wins"))
    return competition_rank(per, "season", "points", "standing").select(
        "season", "driverId", "points", "wins", "standing")


def constructor_season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    j = results_with_season(results, races)
    per = j.groupBy("season", "constructorId").agg(
        exact_points().alias("points"),
        F.count_if(classified() & (F.col("positionOrder") == 1)).alias("wins"))
    return competition_rank(per, "season", "points", "standing").select(
        "season", "constructorId", "points", "wins", "standing")


def race_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    j = results_with_season(results, races)
    return (j.where(classified() & (F.col("positionOrder") == 1))
            .select("raceId", "season", "round", "race_name", "driverId", "constructorId",
                    F.col("time").alias("winning_time"), "points"))


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    j = results_with_season(results, races)
    return j.groupBy("driverId").agg(
        F.count_distinct("raceId").alias("starts"),
        F.count_if(classified() & (F.col("positionOrder") == 1)).alias("wins"),
        F.count_if(classified() & (F.col("positionOrder") <= 3)).alias("podiums"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
        F.count_if(F.col("positionText") == "R").alias("retirements"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running points of each driver through each season, race by race.

    The running total is a window over one driver's races of one season, a
    partition bounded by the length of a season.
    """
    j = results_with_season(results, races).withColumn("race_date", race_date("race_date_text"))
    per = (j.where(F.col("race_date").isNotNull())
           .groupBy("season", "driverId", "raceId", "race_date")
           .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("p")))
    w = (Window.partitionBy("season", "driverId").orderBy("race_date", "raceId")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("season", "driverId", "raceId", "race_date",
                      F.sum("p").over(w).alias("cumulative_points"))


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    j = results_with_season(results, races)
    considered = j.where(classified() & (F.col("grid") >= 1))
    return considered.groupBy("season", "driverId").agg(
        F.count("*").alias("results"),
        F.avg(F.col("grid") - F.col("positionOrder")).alias("avg_gain"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, constructor and pair of team-mates: shared races and who finished ahead.

    A team's entries of one race, a few cars, are gathered and paired among themselves.
    """
    entries = (results_with_season(results, races)
               .where(F.col("constructorId").isNotNull() & F.col("driverId").isNotNull())
               .groupBy("season", "raceId", "constructorId")
               .agg(F.collect_list(F.struct("driverId", "positionOrder")).alias("team")))
    pairs = (entries.where(F.size("team") > 1)
             .select("*", F.explode("team").alias("a"))
             .select("season", "raceId", "constructorId", "a",
                     F.explode(F.filter("team", lambda b: b["driverId"] > F.col("a.driverId"))).alias("b")))
    return (pairs.groupBy("season", "constructorId", F.col("a.driverId").alias("driver_a"),
                          F.col("b.driverId").alias("driver_b"))
            .agg(F.count_distinct("raceId").alias("races"),
                 F.count_if(F.col("a.positionOrder") < F.col("b.positionOrder")).alias("a_ahead"),
                 F.count_if(F.col("b.positionOrder") < F.col("a.positionOrder")).alias("b_ahead")))


def finish_position_histogram(results: DataFrame) -> DataFrame:
    r = latest_results(results).where(F.col("driverId").isNotNull())
    places = [F.count_if(classified() & (F.col("positionOrder") == k)).alias(f"p{k}")
              for k in range(1, 11)]
    other = F.count_if(classified() & (F.col("positionOrder") > 10)).alias("p_other")
    per = r.groupBy("driverId").agg(*places, other, F.count("*").alias("__all"))
    rest = F.col("__all") - sum((F.col(f"p{k}") for k in range(1, 11)), F.col("p_other"))
    return per.withColumn("unclassified", rest).drop("__all")


def constructor_points_rollup(results: DataFrame, races: DataFrame,
                              constructors: DataFrame) -> DataFrame:
    """Points by season and constructor nationality, with season subtotals and a total."""
    nat = latest_rows(constructors, "constructors", "constructorId").select(
        "constructorId", "nationality")
    j = results_with_season(results, races).join(nat, "constructorId", "left_outer")
    rolled = (j.rollup("season", "nationality")
              .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
                   F.grouping_id().alias("__g")))
    level = (F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "season")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "season", "nationality", "points")


def nationality_points_by_season(results: DataFrame, races: DataFrame,
                                 drivers: DataFrame) -> DataFrame:
    nat = latest_rows(drivers, "drivers", "driverId").select("driverId", "nationality")
    j = results_with_season(results, races).join(nat, "driverId", "left_outer")
    return j.groupBy("season", "nationality").agg(
        F.count_distinct("driverId").alias("drivers"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"))


def dnf_rate_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    j = results_with_season(results, races)
    per = j.groupBy("season", "constructorId").agg(
        F.count("*").alias("entries"), F.count_if(F.col("positionText") == "R").alias("dnfs"))
    return per.withColumn("dnf_rate", F.col("dnfs") / F.col("entries"))


def season_calendar(races: DataFrame) -> DataFrame:
    r = latest_races(races).withColumn("d", race_date())
    return r.groupBy(F.col("year").alias("season")).agg(
        F.count("*").alias("races"), F.count_distinct("circuitId").alias("circuits"),
        F.min("d").alias("first_date"), F.max("d").alias("last_date"))


def approx_distinct_drivers_by_season(results: DataFrame, races: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """Distinct drivers per season by HyperLogLog++ (relative standard error ``rsd``)."""
    j = results_with_season(results, races)
    return j.groupBy("season").agg(
        F.approx_count_distinct("driverId", rsd).alias("drivers_estimate"),
        F.count("*").alias("results"))


def qualifying_times(qualifying: DataFrame) -> DataFrame:
    """Latest row per qualifyId with each session time in milliseconds and the best one."""
    q = latest_rows(qualifying, "qualifying", "qualifyId")

    q = q.withColumns({"q1_ms": lap_time_ms("q1"), "q2_ms": lap_time_ms("q2"),
                       "q3_ms": lap_time_ms("q3")})
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    session = (F.when(F.col("q3_ms") == best, "q3").when(F.col("q2_ms") == best, "q2")
               .when(F.col("q1_ms") == best, "q1"))
    return q.withColumns({"best_ms": best, "session": session})


def qualifying_best_time(qualifying: DataFrame) -> DataFrame:
    return qualifying_times(qualifying).select("qualifyId", "raceId", "driverId", "best_ms",
                                               "session")


def qualifying_finish_correlation(qualifying: DataFrame, results: DataFrame,
                                  races: DataFrame) -> DataFrame:
    q = latest_rows(qualifying, "qualifying", "qualifyId").select(
        "raceId", "driverId", F.col("position").alias("q_pos"))
    r = results_with_season(results, races).select("raceId", "driverId", "season",
                                                    "positionOrder")
    pairs = (r.join(q, ["raceId", "driverId"], "inner")
             .where(F.col("q_pos").isNotNull() & F.col("positionOrder").isNotNull()))
    per = pairs.groupBy("season").agg(
        F.count("*").alias("pairs"),
        F.corr(F.col("q_pos").cast("double"), F.col("positionOrder").cast("double")).alias("c"),
        F.stddev_pop("q_pos").alias("sx"), F.stddev_pop("positionOrder").alias("sy"))
    pearson = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("c"))
    return per.where(F.col("pairs") >= 3).select("season", "pairs", pearson.alias("pearson"))


# -- jobs over a folder of feed tables ------------------------------------------

def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_feed_table(spark, d, name)


def run_results_upsert_latest(spark, d):
    return results_upsert_latest(_t(spark, d, "results"))


def run_conflicting_results(spark, d):
    return conflicting_results(_t(spark, d, "results"))


def run_driver_season_standings(spark, d):
    return driver_season_standings(_t(spark, d, "results"), _t(spark, d, "races"))


def run_constructor_season_standings(spark, d):
    return constructor_season_standings(_t(spark, d, "results"), _t(spark, d, "races"))


def run_race_winners(spark, d):
    return race_winners(_t(spark, d, "results"), _t(spark, d, "races"))


def run_driver_career_summary(spark, d):
    return driver_career_summary(_t(spark, d, "results"), _t(spark, d, "races"))


def run_points_progression(spark, d):
    return points_progression(_t(spark, d, "results"), _t(spark, d, "races"))


def run_grid_to_finish_gain(spark, d):
    return grid_to_finish_gain(_t(spark, d, "results"), _t(spark, d, "races"))


def run_teammate_head_to_head(spark, d):
    return teammate_head_to_head(_t(spark, d, "results"), _t(spark, d, "races"))


def run_finish_position_histogram(spark, d):
    return finish_position_histogram(_t(spark, d, "results"))


def run_constructor_points_rollup(spark, d):
    return constructor_points_rollup(_t(spark, d, "results"), _t(spark, d, "races"),
                                     _t(spark, d, "constructors"))


def run_nationality_points_by_season(spark, d):
    return nationality_points_by_season(_t(spark, d, "results"), _t(spark, d, "races"),
                                        _t(spark, d, "drivers"))


def run_dnf_rate_by_constructor(spark, d):
    return dnf_rate_by_constructor(_t(spark, d, "results"), _t(spark, d, "races"))


def run_season_calendar(spark, d):
    return season_calendar(_t(spark, d, "races"))


def run_approx_distinct_drivers_by_season(spark, d):
    return approx_distinct_drivers_by_season(_t(spark, d, "results"), _t(spark, d, "races"))


def run_qualifying_best_time(spark, d):
    return qualifying_best_time(_t(spark, d, "qualifying"))


def run_qualifying_finish_correlation(spark, d):
    return qualifying_finish_correlation(_t(spark, d, "qualifying"), _t(spark, d, "results"),
                                         _t(spark, d, "races"))


# -- the same results stated in SQL (DuckDB, feed tables registered as views) --
# Independent statements of what each report returns; tests compare them with the
# Spark jobs.

_LATEST_CTES = r"""
latest_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT resultId, raceId, driverId, constructorId, number, grid, position, positionText,
           positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
           fastestLapSpeed, statusId, landed_at,
           row_number() OVER (PARTITION BY resultId ORDER BY landed_at DESC, raceId DESC,
             driverId DESC, constructorId DESC, number DESC, grid DESC, position DESC,
             positionText DESC, positionOrder DESC, points DESC, laps DESC, time DESC,
             milliseconds DESC, fastestLap DESC, rank DESC, fastestLapTime DESC,
             fastestLapSpeed DESC, statusId DESC) AS rn
    FROM results WHERE resultId IS NOT NULL) WHERE rn = 1),
latest_races AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT raceId, year, round, circuitId, name, date, time, url, landed_at,
           row_number() OVER (PARTITION BY raceId ORDER BY landed_at DESC, year DESC,
             round DESC, circuitId DESC, name DESC, date DESC, time DESC, url DESC) AS rn
    FROM races WHERE raceId IS NOT NULL) WHERE rn = 1),
rs AS (
  SELECT r.*, ra.year AS season, ra.round AS race_round, ra.name AS race_name,
         ra.date AS race_date_text,
         (r.position IS NOT NULL AND r.position <> '\N') AS classified
  FROM latest_results r JOIN latest_races ra ON r.raceId = ra.raceId)
"""
_LATEST_SQL = "WITH " + _LATEST_CTES

RESULTS_UPSERT_LATEST_SQL = _LATEST_SQL + "SELECT * FROM latest_results"
LATEST_RACES_SQL = _LATEST_SQL + "SELECT * FROM latest_races"

CONFLICTING_RESULTS_SQL = """
SELECT resultId, landed_at, count(*) AS versions
FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM results WHERE resultId IS NOT NULL)
GROUP BY resultId, landed_at HAVING count(*) > 1
"""

DRIVER_SEASON_STANDINGS_SQL = _LATEST_SQL + r"""
, per AS (SELECT season, driverId, sum(coalesce(points, 0.0)) AS points,
                 count(*) FILTER (WHERE classified AND positionOrder = 1) AS wins
          FROM rs GROUP BY season, driverId)
SELECT season, driverId, points, wins,
       CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS standing
FROM per
"""

CONSTRUCTOR_SEASON_STANDINGS_SQL = _LATEST_SQL + r"""
, per AS (SELECT season, constructorId, sum(coalesce(points, 0.0)) AS points,
                 count(*) FILTER (WHERE classified AND positionOrder = 1) AS wins
          FROM rs GROUP BY season, constructorId)
SELECT season, constructorId, points, wins,
       CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS standing
FROM per
"""

RACE_WINNERS_SQL = _LATEST_SQL + r"""
SELECT raceId, season, race_round AS round, race_name, driverId, constructorId,
       time AS winning_time, points
FROM rs WHERE classified AND positionOrder = 1
"""

DRIVER_CAREER_SUMMARY_SQL = _LATEST_SQL + r"""
SELECT driverId, count(DISTINCT raceId) AS starts,
       count(*) FILTER (WHERE classified AND positionOrder = 1) AS wins,
       count(*) FILTER (WHERE classified AND positionOrder <= 3) AS podiums,
       sum(coalesce(points, 0.0)) AS points,
       count(*) FILTER (WHERE positionText = 'R') AS retirements,
       min(season) AS first_season, max(season) AS last_season
FROM rs GROUP BY driverId
"""

POINTS_PROGRESSION_SQL = _LATEST_SQL + r"""
, per AS (
  SELECT season, driverId, raceId,
         CASE WHEN regexp_full_match(race_date_text, '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(race_date_text AS DATE) END AS race_date,
         sum(coalesce(points, 0.0)) AS p
  FROM rs GROUP BY ALL)
SELECT season, driverId, raceId, race_date,
       sum(p) OVER (PARTITION BY season, driverId ORDER BY race_date, raceId
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per WHERE race_date IS NOT NULL
"""

GRID_TO_FINISH_GAIN_SQL = _LATEST_SQL + r"""
SELECT season, driverId, count(*) AS results, avg(grid - positionOrder) AS avg_gain
FROM rs WHERE classified AND grid >= 1 GROUP BY season, driverId
"""

TEAMMATE_HEAD_TO_HEAD_SQL = _LATEST_SQL + r"""
SELECT a.season, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b,
       count(DISTINCT a.raceId) AS races,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead,
       count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS b_ahead
FROM rs a JOIN rs b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                   AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
"""

FINISH_POSITION_HISTOGRAM_SQL = _LATEST_SQL + r"""
, c AS (SELECT *, (position IS NOT NULL AND position <> '\N') AS cl FROM latest_results
        WHERE driverId IS NOT NULL)
SELECT driverId,
  count(*) FILTER (WHERE cl AND positionOrder = 1) AS p1,
  count(*) FILTER (WHERE cl AND positionOrder = 2) AS p2,
  count(*) FILTER (WHERE cl AND positionOrder = 3) AS p3,
  count(*) FILTER (WHERE cl AND positionOrder = 4) AS p4,
  count(*) FILTER (WHERE cl AND positionOrder = 5) AS p5,
  count(*) FILTER (WHERE cl AND positionOrder = 6) AS p6,
  count(*) FILTER (WHERE cl AND positionOrder = 7) AS p7,
  count(*) FILTER (WHERE cl AND positionOrder = 8) AS p8,
  count(*) FILTER (WHERE cl AND positionOrder = 9) AS p9,
  count(*) FILTER (WHERE cl AND positionOrder = 10) AS p10,
  count(*) FILTER (WHERE cl AND positionOrder > 10) AS p_other,
  count(*) FILTER (WHERE NOT cl OR positionOrder IS NULL OR positionOrder < 1) AS unclassified
FROM c GROUP BY driverId
"""

CONSTRUCTOR_POINTS_ROLLUP_SQL = _LATEST_SQL + r"""
, nat AS (SELECT constructorId, nationality FROM (
    SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY landed_at DESC,
      constructorRef DESC, name DESC, nationality DESC, url DESC) AS rn
    FROM constructors WHERE constructorId IS NOT NULL) WHERE rn = 1),
j AS (SELECT rs.season, nat.nationality, coalesce(rs.points, 0.0) AS pts
      FROM rs LEFT JOIN nat ON rs.constructorId = nat.constructorId)
SELECT 'detail' AS level, season, nationality, sum(pts) AS points FROM j GROUP BY 2, 3
UNION ALL SELECT 'season', season, NULL, sum(pts) FROM j GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, sum(pts) FROM j
"""

NATIONALITY_POINTS_BY_SEASON_SQL = _LATEST_SQL + r"""
, nat AS (SELECT driverId, nationality FROM (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY landed_at DESC,
      driverRef DESC, number DESC, code DESC, name DESC, dob DESC, nationality DESC,
      url DESC) AS rn
    FROM drivers WHERE driverId IS NOT NULL) WHERE rn = 1)
SELECT rs.season, nat.nationality, count(DISTINCT rs.driverId) AS drivers,
       sum(coalesce(rs.points, 0.0)) AS points
FROM rs LEFT JOIN nat ON rs.driverId = nat.driverId GROUP BY 1, 2
"""

DNF_RATE_BY_CONSTRUCTOR_SQL = _LATEST_SQL + r"""
SELECT season, constructorId, count(*) AS entries,
       count(*) FILTER (WHERE positionText = 'R') AS dnfs,
       (count(*) FILTER (WHERE positionText = 'R')) / count(*) AS dnf_rate
FROM rs GROUP BY 1, 2
"""

SEASON_CALENDAR_SQL = _LATEST_SQL + r"""
SELECT year AS season, count(*) AS races, count(DISTINCT circuitId) AS circuits,
       min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END)
         AS first_date,
       max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END)
         AS last_date
FROM latest_races GROUP BY 1
"""

_QUALI_CTES = r"""
q AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY qualifyId ORDER BY landed_at DESC, raceId DESC,
      driverId DESC, constructorId DESC, number DESC, position DESC, q1 DESC, q2 DESC,
      q3 DESC) AS rn
    FROM qualifying WHERE qualifyId IS NOT NULL) WHERE rn = 1),
t AS (SELECT *,
  CASE WHEN regexp_full_match(q1, '\d+:\d{2}\.\d{3}') THEN
    CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
    + CAST(split_part(split_part(q1, ':', 2), '.', 1) AS BIGINT) * 1000
    + CAST(split_part(q1, '.', 2) AS BIGINT) END AS q1_ms,
  CASE WHEN regexp_full_match(q2, '\d+:\d{2}\.\d{3}') THEN
    CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
    + CAST(split_part(split_part(q2, ':', 2), '.', 1) AS BIGINT) * 1000
    + CAST(split_part(q2, '.', 2) AS BIGINT) END AS q2_ms,
  CASE WHEN regexp_full_match(q3, '\d+:\d{2}\.\d{3}') THEN
    CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
    + CAST(split_part(split_part(q3, ':', 2), '.', 1) AS BIGINT) * 1000
    + CAST(split_part(q3, '.', 2) AS BIGINT) END AS q3_ms
  FROM q)
"""
_QUALI_SQL = "WITH " + _QUALI_CTES

QUALIFYING_BEST_TIME_SQL = _QUALI_SQL + r"""
SELECT qualifyId, raceId, driverId, least(q1_ms, q2_ms, q3_ms) AS best_ms,
  CASE WHEN q3_ms = least(q1_ms, q2_ms, q3_ms) THEN 'q3'
       WHEN q2_ms = least(q1_ms, q2_ms, q3_ms) THEN 'q2'
       WHEN q1_ms = least(q1_ms, q2_ms, q3_ms) THEN 'q1' END AS session
FROM t
"""

QUALIFYING_FINISH_CORRELATION_SQL = "WITH " + _QUALI_CTES + "," + _LATEST_CTES + r"""
, pairs AS (SELECT rs.season, CAST(q.position AS DOUBLE) AS x, CAST(rs.positionOrder AS DOUBLE) AS y
            FROM rs JOIN q ON rs.raceId = q.raceId AND rs.driverId = q.driverId
            WHERE q.position IS NOT NULL AND rs.positionOrder IS NOT NULL)
SELECT season, count(*) AS pairs,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson
FROM pairs GROUP BY season HAVING count(*) >= 3
"""


# -- export for outside readers -------------------------------------------------------

def results_for_export(results: DataFrame, races: DataFrame) -> DataFrame:
    """Latest results with the season of their latest race (NULL for unknown races)."""
    seasons = latest_races(races).select("raceId", F.col("year").alias("season"))
    cols = FEEDS["results"].feed_columns
    return latest_results(results).join(seasons, "raceId", "left_outer").select(*cols, "season")


def export_results_by_season(results: DataFrame, races: DataFrame, wh: Warehouse) -> DataFrame:
    """Write latest results as Parquet files to ``<root>/export/results_by_season``.

    Outside readers find one subfolder per season there, and results of unknown races in
    that of the null season. A further export with the same ``wh`` replaces the whole
    content. A folder that another run has written is left alone: the export then fails.
    Returns the rows read back.
    """
    path = wh.claim(wh.table_dir("export", "results_by_season"))
    if not wh.wrote(path):
        raise FileExistsError(f"{path} was written by another run; move it away first")
    rows = results_for_export(results, races)
    # Rebalancing lets a season that is larger than others take several tasks.
    (rows.hint("rebalance", F.col("season")).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("season").parquet(path))
    return results.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def run_export_results_by_season(spark, d, warehouse_root: str | None = None):
    wh = Warehouse(spark, warehouse_root or new_run_dir(spark, "export"))
    return export_results_by_season(_t(spark, d, "results"), _t(spark, d, "races"), wh)


EXPORT_RESULTS_BY_SEASON_SQL = _LATEST_SQL + r"""
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.number, r.grid, r.position,
       r.positionText, r.positionOrder, r.points, r.laps, r.time, r.milliseconds, r.fastestLap,
       r.rank, r.fastestLapTime, r.fastestLapSpeed, r.statusId, ra.year AS season
FROM latest_results r LEFT JOIN latest_races ra ON r.raceId = ra.raceId
"""


def results_incremental_upsert(results: DataFrame, cutoff: str) -> DataFrame:
    """The results table as of ``cutoff``, then every later delivery upserted into it.

    The table before ``cutoff`` is the latest delivery of each resultId landed
    before it; the later deliveries are reduced to their latest row per
    resultId and merged with ``merge_upsert`` (matched rows replaced, new ones
    inserted, the rest kept). The result equals replaying every delivery.
    """
    from paddock.operators.merge import merge_upsert
    cols = FEEDS["results"].feed_columns + [LANDED_AT]
    before = results.where(F.col(LANDED_AT) < F.lit(cutoff).cast("timestamp"))
    after = results.where(F.col(LANDED_AT) >= F.lit(cutoff).cast("timestamp"))
    target = latest_results(before).select(*cols)
    source = latest_results(after).select(*cols)
    return merge_upsert(target, source, ["resultId"])


def run_results_incremental_upsert(spark, d):
    return results_incremental_upsert(_t(spark, d, "results"), "2015-01-01 00:00:00")
