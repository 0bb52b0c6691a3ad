"""Old versions, compaction beside live streams, exports, reloads and routed laps."""

from __future__ import annotations

import os

import pytest

from compare import rows_of_spark
from paddock.operators.tables import Warehouse, data_files, path_exists
from paddock.plans import silver as S
from paddock.plans.reports import export_results_by_season
from paddock.plans.warehouse import run_warehouse
from paddock.sources.tables import read_feed_table
from paddock.streaming.ingest import (BRONZE, COMPACTED, compact_bronze, full_reload, ingest_feeds, read_bronze)
from paddock.streaming.jobs import route_late_laps
from test_ingest import _write as write_landed

LAP = "{race},5,{lap},1,1:30.000,90000.0\n"
DAY = 86_400
START = 1_600_000_000  # 2020-09-13


def land_laps(root, name, races, day=0):
    write_landed(root, "lap_times", name, "".join(LAP.format(race=r, lap=i) for i, r in enumerate(races)), START + day * DAY)


def files_below(path):
    path = path.removeprefix("file:")
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names}


def test_only_the_last_versions_stay(spark, workdir):
    wh = Warehouse(spark, workdir)
    for rows in (1, 2, 3, 4):
        wh.overwrite(spark.range(rows), "silver", "t")
    before, current = wh.published_versions("silver", "t")[-2:]
    assert wh.expire_versions("silver", "t", keep=2) == []
    assert wh.published_versions("silver", "t") == [before, current]
    assert (wh.read_version(before).count(), wh.read("silver", "t").count()) == (3, 4)
    assert len(wh._versions("silver", "t")) == 2  # the files are gone too
    assert wh.expire_versions("silver", "t", keep=5) == [] and wh.read("silver", "t").count() == 4
    with pytest.raises(ValueError):
        wh.expire_versions("silver", "t", keep=0)


def test_versions_of_another_run_are_reported_and_stay(spark, workdir):
    for rows in (1, 2, 3):
        Warehouse(spark, workdir).overwrite(spark.range(rows), "silver", "t")
    wh = Warehouse(spark, workdir)
    first = wh.published_versions("silver", "t")[0]
    assert wh.expire_versions("silver", "t", keep=2) == [first]
    assert wh.read_version(first).count() == 1


def test_compaction_beside_a_live_stream(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    for i in range(3):
        land_laps(root, f"a{i}.csv", [1] * 5)
    ingest_feeds(spark, wh, root, ["lap_times"], max_files=1)
    sink = files_below(f"{workdir}/wh/{BRONZE}") | files_below(f"{workdir}/wh/_checkpoints")
    done = compact_bronze(wh, "lap_times")
    assert (done.rows, done.files_before, done.files_after) == (15, 3, 1)
    assert files_below(f"{workdir}/wh/{BRONZE}") | files_below(f"{workdir}/wh/_checkpoints") == sink
    land_laps(root, "b.csv", [2] * 4, day=1)
    ingest_feeds(spark, wh, root, ["lap_times"])
    assert rows_of_spark(read_bronze(wh, "lap_times", compacted=True)) == rows_of_spark(read_bronze(wh, "lap_times"))
    assert compact_bronze(wh, "lap_times").rows == 19
    assert rows_of_spark(wh.read(COMPACTED, "lap_times")) == rows_of_spark(read_bronze(wh, "lap_times", lineage=True))


def test_an_export_replaces_the_whole_folder(spark, sf001, workdir):
    results, races = read_feed_table(spark, sf001, "results"), read_feed_table(spark, sf001, "races")
    wh = Warehouse(spark, workdir)
    export_results_by_season(results, races, wh)
    late = results.where("landed_at >= '2015-01-01'")
    rows = export_results_by_season(late, races, wh)
    outside = spark.read.parquet(f"{workdir}/export/results_by_season")
    assert outside.count() == rows.count() == late.where("resultId IS NOT NULL").select("resultId").distinct().count()
    seasons = {name for name in os.listdir(f"{workdir}/export/results_by_season".removeprefix("file:")) if "=" in name}
    assert seasons == {f"season={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in rows.select("season").distinct().collect()}
    with pytest.raises(FileExistsError):
        export_results_by_season(late, races, Warehouse(spark, workdir))


def test_a_full_reload_deletes_checkpoint_and_schema(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    land_laps(root, "a.csv", [1, 1, 2])
    old = ingest_feeds(spark, wh, root, ["lap_times"])[0]
    new = full_reload(spark, wh, "lap_times", f"{root}/lap_times")
    assert not path_exists(spark, old.checkpoint) and path_exists(spark, new.checkpoint)
    assert len(os.listdir(wh.schema_dir("lap_times").removeprefix("file:"))) == 1
    assert new.version_dir != old.version_dir and read_bronze(wh, "lap_times").count() == 3


def test_laps_in_time_go_to_the_bronze_table(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    land_laps(root, "a.csv", [1, 1, 9])
    land_laps(root, "b.csv", [1], day=40)
    races = spark.createDataFrame([(1, "2020-09-13")], "raceId bigint, date string")
    late = route_late_laps(spark, wh, f"{root}/lap_times", races)
    assert sorted((r["raceId"], r["lateness_days"]) for r in late.collect()) == [(1, 40), (9, None)]
    plain = Warehouse(spark, f"{workdir}/plain")
    ingest_feeds(spark, plain, root, ["lap_times"])
    assert read_bronze(wh, "lap_times").dtypes == read_bronze(plain, "lap_times").dtypes
    assert [tuple(r)[:3] for r in read_bronze(wh, "lap_times").collect()] == [(1, 5, 0), (1, 5, 1)]
    with pytest.raises(ValueError, match="routing"):
        ingest_feeds(spark, wh, root, ["lap_times"])


def test_constructor_merge_starts_from_an_empty_table(spark, workdir):
    wh, dim = Warehouse(spark, f"{workdir}/wh"), S.DIMENSIONS["constructor_scd2"]
    write_landed(f"{workdir}/landing", "constructors", "c.json",
                 '{"constructorId": 1, "constructorRef": "a", "name": "A", "nationality": "Dutch", "url": "u"}\n')
    ingest_feeds(spark, wh, f"{workdir}/landing", ["constructors"])
    bronze = read_bronze(wh, "constructors")
    S.dimension_merge(wh, dim, bronze, "2020-01-01 00:00:00", recreate=True)
    again = S.dimension_merge(wh, dim, bronze, "2021-01-01 00:00:00", recreate=True)
    assert [(r["start_date"].year, r["is_current"]) for r in again.collect()] == [(2021, True)]
    closed = S.dimension_merge(wh, dim, bronze, "2022-01-01 00:00:00")
    assert [(r["end_date"].year, r["is_current"]) for r in closed.collect()] == [(2022, False)]


def test_a_full_run_before_all_feeds_have_landed(spark, workdir):
    land_laps(f"{workdir}/landing", "a.csv", [1, 1])
    counts = {r["table_name"]: r["rows"] for r in
              run_warehouse(spark, Warehouse(spark, f"{workdir}/wh"), f"{workdir}/landing").collect()}
    assert counts.pop("bronze.lap_times") == counts.pop("silver.laptimes") == 2
    assert counts.pop("silver.consolidated_race_data") == 1 and set(counts.values()) == {0}
