"""The incremental gold refresh equals a full recompute, whatever ran before it."""

import json

from paddock.operators.tables import Warehouse
from paddock.plans import gold as G
from paddock.plans import silver as S
from paddock.plans.incremental import refresh_driver_performance
from paddock.plans.reports import driver_season_standings
from paddock.streaming.ingest import ingest_feeds
from test_ingest import _write as write_landed


def land(root, season, points, at):
    race = season  # one race per season
    write_landed(root, "races", f"r{season}.csv", "raceId,year,round,circuitId,name,date,time,url\n"
                 f"{race},{season},1,10,GP,{season}-07-05,13:10:00,u\n", at)
    rows = [{"resultId": race * 10 + i, "raceId": race, "driverId": i, "constructorId": 1, "number": str(i),
             "grid": i, "position": str(i), "positionText": str(i), "positionOrder": i, "points": points,
             "laps": 5, "time": "1:00", "milliseconds": "60000", "fastestLap": "1", "rank": "1",
             "fastestLapTime": "1:00", "fastestLapSpeed": "200", "statusId": 1} for i in (1, 2)]
    write_landed(root, "results", f"s{season}.json", "\n".join(map(json.dumps, rows)) + "\n", at)


def expected(wh):
    return G.driver_performance(wh.read(S.SILVER, "results"), wh.read(S.SILVER, "races"))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_refresh_after_other_jobs(spark, workdir):
    root, wh = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh")
    land(root, 2001, 10.0, 1_600_000_000)
    refresh_driver_performance(spark, wh, root)
    land(root, 2002, 6.0, 1_600_100_000)
    ingest_feeds(spark, wh, root, ["results", "races"])  # another job, or a run that stopped here
    assert refresh_driver_performance(spark, wh, root) == [2002]
    assert rows(wh.read(G.GOLD, "driver_performance")) == rows(expected(wh))
    wh.overwrite(expected(wh), G.GOLD, "driver_performance", cluster_by=["driver_id"])  # a full refresh
    land(root, 2003, 4.0, 1_600_200_000)
    refresh_driver_performance(spark, wh, root)
    got = rows(wh.read(G.GOLD, "driver_performance"))
    assert got == rows(expected(wh)) and len(got) == 6
    assert refresh_driver_performance(spark, wh, root) == []


def test_every_driver_keeps_a_row_with_fractional_points(spark, sf001):
    results = spark.read.parquet(f"{sf001}/results.parquet")
    races = spark.read.parquet(f"{sf001}/races.parquet")
    shared = results.withColumn("points", results["resultId"] % 7 / 7 + 0.14)
    standings = driver_season_standings(shared, races)
    assert standings.count() == driver_season_standings(results, races).count()
    assert standings.where("standing IS NULL").count() == 0
