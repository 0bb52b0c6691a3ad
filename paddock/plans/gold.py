"""Gold layer: the consolidated race table and the three report tables.

All are recomputed in full from silver. Where a fact table is much larger than
the dimension it is joined to (laps and stops against races), the facts are
aggregated per race first, so only one partial row per race crosses the join
and the shuffle; averages are carried as sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLD = "gold"


def consolidated_race_data(pit_stops: DataFrame, lap_times: DataFrame,
                           qualifying: DataFrame) -> DataFrame:
    """Per race and driver: stops, mean stop duration, mean lap time, laps, qualifying.

    Qualifying rows are projected, not aggregated, so a pair with two qualifying
    rows appears twice. Full outer joins keep pairs present in any input; a
    missing side gives NULL, and NULL keys never match.
    """
    keys = ["race_id", "driver_id"]
    stops = pit_stops.groupBy(*keys).agg(F.count("stop").alias("total_pitstops"),
                                         F.avg("duration").alias("avg_pitstop_duration"))
    laps = (lap_times.withColumns({k: F.col(k).cast("bigint") for k in keys})
            .groupBy(*keys).agg(F.avg("milliseconds").alias("avg_lap_time"),
                                F.count("lap").alias("total_laps")))
    quali = qualifying.select(F.col("race_id").cast("bigint").alias("race_id"),
                              F.col("driver_id").cast("bigint").alias("driver_id"),
                              "constructor_id", "position")
    out = stops.join(laps, keys, "full_outer").join(quali, keys, "full_outer")
    return out.select("race_id", "driver_id", "total_pitstops", "avg_pitstop_duration",
                      "avg_lap_time", "total_laps", "constructor_id", "position")


def _results_with_season(results: DataFrame, races: DataFrame, *cols: str) -> DataFrame:
    r = results.select(F.col("race_id").cast("bigint").alias("race_id"), *cols)
    s = races.select(F.col("race_id").cast("bigint").alias("race_id"),
                     F.col("race_year").alias("season"))
    return r.join(s, "race_id", "inner")


def driver_performance(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and season: points, wins, podiums and mean finishing position."""
    j = _results_with_season(results, races, "driver_id", "points", "position")
    return (j.groupBy("driver_id", "season")
            .agg(F.sum("points").alias("total_points"),
                 F.count(F.when(F.col("position") == 1, True)).alias("wins"),
                 F.count(F.when(F.col("position") <= 3, True)).alias("podiums"),
                 F.avg("position").alias("avg_position")))


def constructor_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per constructor and season: points of all its cars and wins (unranked)."""
    j = _results_with_season(results, races, "constructor_id", "points", "position")
    return (j.groupBy("constructor_id", "season")
            .agg(F.sum("points").alias("total_points"),
                 F.count(F.when(F.col("position") == 1, True)).alias("wins")))


def circuit_insights(pit_stops: DataFrame, lap_times: DataFrame, results: DataFrame,
                     races: DataFrame) -> DataFrame:
    """Per circuit over all seasons: pit stops, mean lap time, mean finishing position.

    A circuit missing any of the three measures is dropped. Each fact table is
    reduced to one row per race before it meets the races table.
    """
    circuits = races.select(F.col("race_id").cast("bigint").alias("race_id"), "circuit_id")

    def per_circuit(per_race: DataFrame, aggs: list) -> DataFrame:
        return per_race.join(circuits, "race_id", "inner").groupBy("circuit_id").agg(*aggs)

    rid = F.col("race_id").cast("bigint").alias("race_id")
    stops = pit_stops.groupBy(rid).agg(F.count("stop").alias("n"))
    laps = lap_times.groupBy(rid).agg(F.sum("milliseconds").alias("s"),
                                      F.count("milliseconds").alias("c"))
    places = results.groupBy(rid).agg(F.sum("position").alias("s"),
                                      F.count("position").alias("c"))
    a = per_circuit(stops, [F.sum("n").alias("total_pitstops")])
    b = per_circuit(laps, [F.try_divide(F.sum("s"), F.sum("c")).alias("avg_lap_time")])
    c = per_circuit(places, [F.try_divide(F.sum("s").cast("double"), F.sum("c"))
                             .alias("avg_position")])
    out = a.join(b, "circuit_id", "inner").join(c, "circuit_id", "inner")
    return out.select("circuit_id", "total_pitstops", "avg_lap_time", "avg_position").dropna()


RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                  "position", "position_text", "position_order", "points", "laps", "time",
                  "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                  "fastest_lap_speed"]


def race_results_wide(results: DataFrame, races: DataFrame, drivers: DataFrame,
                      constructors: DataFrame) -> DataFrame:
    """Star join of results with their race, driver and constructor rows.

    Inner joins: a result without a match is dropped, one with several matches
    repeats. Pass current dimension versions for browsing, or all stored
    versions to reproduce the unfiltered join. Clashing names get a prefix.
    """
    r = results.select(*RESULT_COLUMNS)
    ra = races.select(F.col("race_id").cast("bigint").alias("race_id"), "race_year", "round",
                      "circuit_id", F.col("name").alias("race_name"), "race_timestamp")
    d = drivers.select("driver_id", "driver_ref", F.col("name").alias("driver_name"), "dob",
                       F.col("nationality").alias("driver_nationality"),
                       F.col("number").alias("driver_number"))
    c = constructors.select("constructor_id", "constructor_ref",
                            F.col("name").alias("constructor_name"),
                            F.col("nationality").alias("constructor_nationality"))
    return (r.join(ra, "race_id", "inner").join(d, "driver_id", "inner")
            .join(c, "constructor_id", "inner")
            .select(*RESULT_COLUMNS, "race_year", "round", "circuit_id", "race_name",
                    "race_timestamp", "driver_ref", "driver_name", "dob", "driver_nationality",
                    "driver_number", "constructor_ref", "constructor_name",
                    "constructor_nationality"))


# Gold tables, with the entity key each is clustered by.
GOLD_TABLES = {
    "driver_performance": "driver_id",
    "constructor_standings": "constructor_id",
    "circuit_insights": "circuit_id",
}


def results_as_of_driver_version(results: DataFrame, races: DataFrame,
                                 driver_history: DataFrame) -> DataFrame:
    """Each result with the driver version valid when its race started.

    The version whose half-open period ``[start_date, end_date)`` holds the
    race start is attached; a result with no such version keeps NULL driver
    columns. The join is an equi-join on driver_id with the period as an extra
    condition, so each result meets only its own driver's few versions.
    """
    r = results.select("result_id", F.col("race_id").cast("bigint").alias("race_id"),
                       "driver_id", "points")
    ra = races.select(F.col("race_id").cast("bigint").alias("race_id"), "race_timestamp")
    v = driver_history.select(F.col("driver_id").alias("v_driver_id"),
                              F.col("start_date").alias("version_start"),
                              F.col("end_date").alias("v_end"),
                              F.col("name").alias("driver_name"),
                              F.col("nationality").alias("driver_nationality"),
                              F.col("number").alias("driver_number"))
    j = r.join(ra, "race_id", "inner")
    cond = ((F.col("driver_id") == F.col("v_driver_id"))
            & (F.col("version_start") <= F.col("race_timestamp"))
            & (F.col("v_end").isNull() | (F.col("v_end") > F.col("race_timestamp"))))
    out = j.join(v, cond, "left_outer")
    return out.select("result_id", "race_id", "driver_id", "race_timestamp", "version_start",
                      "driver_name", "driver_nationality", "driver_number", "points")


def races_as_of_circuit_version(races: DataFrame, circuit_history: DataFrame) -> DataFrame:
    """Each clean race with the circuit version valid at its start time.

    Same half-open period rule as the driver join; a race whose circuit had no
    version yet keeps NULL circuit columns.
    """
    ra = races.select(F.col("race_id").cast("bigint").alias("race_id"), "race_year",
                      F.col("circuit_id").cast("bigint").alias("circuit_id"),
                      F.col("name").alias("race_name"), "race_timestamp")
    v = circuit_history.select(F.col("circuit_id").alias("v_circuit_id"),
                               F.col("start_date").alias("version_start"),
                               F.col("end_date").alias("v_end"),
                               F.col("name").alias("circuit_name"), "location", "country",
                               "latitude", "longitude", "altitude")
    cond = ((F.col("circuit_id") == F.col("v_circuit_id"))
            & (F.col("version_start") <= F.col("race_timestamp"))
            & (F.col("v_end").isNull() | (F.col("v_end") > F.col("race_timestamp"))))
    return (ra.join(v, cond, "left_outer")
            .select("race_id", "race_year", "circuit_id", "race_name", "race_timestamp",
                    "version_start", "circuit_name", "location", "country", "latitude",
                    "longitude", "altitude"))
