"""Season reports and lap analytics against independent DuckDB statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from paddock.plans import laps as L
from paddock.plans import reports as R

CASES = [
    (R.run_results_upsert_latest, R.RESULTS_UPSERT_LATEST_SQL),
    (R.run_conflicting_results, R.CONFLICTING_RESULTS_SQL),
    (R.run_driver_season_standings, R.DRIVER_SEASON_STANDINGS_SQL),
    (R.run_constructor_season_standings, R.CONSTRUCTOR_SEASON_STANDINGS_SQL),
    (R.run_race_winners, R.RACE_WINNERS_SQL),
    (R.run_driver_career_summary, R.DRIVER_CAREER_SUMMARY_SQL),
    (R.run_points_progression, R.POINTS_PROGRESSION_SQL),
    (R.run_grid_to_finish_gain, R.GRID_TO_FINISH_GAIN_SQL),
    (R.run_teammate_head_to_head, R.TEAMMATE_HEAD_TO_HEAD_SQL),
    (R.run_finish_position_histogram, R.FINISH_POSITION_HISTOGRAM_SQL),
    (R.run_constructor_points_rollup, R.CONSTRUCTOR_POINTS_ROLLUP_SQL),
    (R.run_nationality_points_by_season, R.NATIONALITY_POINTS_BY_SEASON_SQL),
    (R.run_dnf_rate_by_constructor, R.DNF_RATE_BY_CONSTRUCTOR_SQL),
    (R.run_season_calendar, R.SEASON_CALENDAR_SQL),
    (R.run_qualifying_best_time, R.QUALIFYING_BEST_TIME_SQL),
    (R.run_qualifying_finish_correlation, R.QUALIFYING_FINISH_CORRELATION_SQL),
    (R.run_export_results_by_season, R.EXPORT_RESULTS_BY_SEASON_SQL),
    (R.run_results_incremental_upsert, R.RESULTS_UPSERT_LATEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    """Conflicting deliveries, nulls and repeated keys."""
    odd = f"{data_dir}/odd"
    if not os.path.exists(odd):
        pytest.skip("no odd tables beside the others")
    assert_same(job(spark, odd), duck(odd), sql, job.__name__)


LAP_CASES = [
    (L.run_fastest_lap_per_race, L.FASTEST_LAP_PER_RACE_SQL),
    (L.run_circuit_lap_record, L.CIRCUIT_LAP_RECORD_SQL),
    (L.run_top_fastest_laps_per_circuit, L.TOP_FASTEST_LAPS_PER_CIRCUIT_SQL),
    (L.run_lap_time_outliers, L.LAP_TIME_OUTLIERS_SQL),
    (L.run_stint_summary, L.STINT_SUMMARY_SQL),
    (L.run_pit_lap_time_loss, L.PIT_LAP_TIME_LOSS_SQL),
    (L.run_lap_position_changes, L.LAP_POSITION_CHANGES_SQL),
    (L.run_laps_led, L.LAPS_LED_SQL),
    (L.run_results_laps_reconciliation, L.RESULTS_LAPS_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", LAP_CASES, ids=[c[0].__name__ for c in LAP_CASES])
def test_lap_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, job.__name__)


def test_teammate_components_match_transitive_closure(spark, sf001):
    from paddock.plans import graph as GR
    assert_same(GR.run_teammate_network_components(spark, sf001), duck(sf001),
                GR.TEAMMATE_NETWORK_COMPONENTS_SQL, "teammate_network_components")


def test_components_on_a_built_graph(spark):
    from paddock.plans.graph import connected_components
    # Two chains and a singleton: 1-2-3-4, 10-11, 20.
    pairs = [(1, 2), (2, 3), (3, 4), (10, 11)]
    rows = [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs] + \
        [(v, v) for v in (1, 2, 3, 4, 10, 11, 20)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    got = dict((r["v"], r["label"]) for r in connected_components(spark, edges).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20}


def test_components_of_a_long_chain_given_in_one_direction(spark):
    from paddock.plans.graph import connected_components
    ids = [i * 37 % 101 for i in range(1, 101)]  # 1 to 100, shuffled
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (200, 200), (301, 300)], "src bigint, dst bigint")
    got = dict((r["v"], r["label"]) for r in connected_components(spark, edges).collect())
    assert got == dict.fromkeys(ids, 1) | {200: 200, 300: 300, 301: 300}


def test_export_folders_hold_only_their_season(spark, sf001):
    from paddock.operators.tables import data_files
    out = R.run_export_results_by_season(spark, sf001)
    paths = out.select(F.col("_metadata.file_path").alias("p"), "season").distinct().collect()
    for row in paths:
        folder = "season=__HIVE_DEFAULT_PARTITION__" if row["season"] is None \
            else f"season={row['season']}"
        assert f"/{folder}/" in row["p"]
    assert data_files


def test_export_twice_replaces_the_folder(spark, sf001, workdir):
    from paddock.operators.tables import Warehouse
    wh, results, races = Warehouse(spark, workdir), R._t(spark, sf001, "results"), R._t(spark, sf001, "races")
    first = R.export_results_by_season(results, races, wh).count()
    second = R.export_results_by_season(results, races, wh)
    assert second.count() == first
    assert second.select("resultId").distinct().count() == first
