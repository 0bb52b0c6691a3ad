"""Conditional merges, driver master records and scheduled merges into stored histories."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from paddock.operators.merge import When, merge_when
from paddock.operators.tables import Warehouse
from paddock.plans import master
from paddock.plans import silver as S
from paddock.streaming.ingest import ingest_feeds, read_bronze
from test_ingest import _write as write_landed

DAYS = [dt.datetime(2020, 1, day) for day in range(1, 9)]


def test_merge_clauses(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30), (None, "n", 0)], "k int, v string, n int")
    source = spark.createDataFrame([(1, "A", 5), (2, "B", 50), (4, "D", 1), (5, "E", -1), (None, "N", 9)],
                                   "k int, v string, plus int")
    merged = merge_when(
        table, source, ["k"],
        matched=[When(delete=True, condition=F.col("s.plus") > 40),
                 When({"n": F.col("t.n") + F.col("s.plus")}, F.col("t.v") == "a")],
        not_matched=[When({"k": F.col("s.k"), "v": F.lower("s.v")}, F.col("s.plus") > 0)])
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        [(1, "a", 15), (3, "c", 30), (4, "d", None), (None, "n", 0), (None, "n", None)], key=repr)
    with pytest.raises(ValueError, match="ambiguous"):
        merge_when(table, source.unionByName(source), ["k"], matched=[When({"n": F.lit(0)})])


DRIVERS = ("driverId bigint, driverRef string, number string, code string, "
           "name struct<forename:string,surname:string>, dob string, nationality string, url string, landed_at timestamp")


def test_master_record_by_hand(spark, workdir):
    rows = [
        (1, "ann", "7", "\\N", ("Ann", None), None, "", "u", DAYS[0]),
        (1, "ann", "7", "ANN", None, "  ", "Dutch", "u", DAYS[1]),       # fills three fields
        (1, None, "\\N", None, None, None, None, None, DAYS[3]),         # knows nothing
        (1, "ann", "7", "ANN", ("Ann", " Lee"), "d", "Dutch", "u", DAYS[3]),
        (2, None, None, None, None, None, None, None, DAYS[2]),
        (None, "x", "x", "x", ("x", "x"), "x", "x", "x", DAYS[5]),
    ]
    random.Random(1).shuffle(rows)
    drivers = spark.createDataFrame(rows + rows[:3], DRIVERS)
    wh = Warehouse(spark, workdir)
    for day in (0, 1, 2, 3, 5):
        master.update_driver_master(wh, drivers.where(F.col("landed_at") <= F.lit(DAYS[day])))
    versions = wh.published_versions(S.SILVER, master.TABLE)
    found = {r[0]: tuple(r)[1:] for r in master.update_driver_master(wh, drivers).collect()}
    assert found == {1: ("ann", "7", "ANN", "Ann", " Lee", "d", "Dutch", "u", DAYS[0], DAYS[3], DAYS[3], 3),
                     2: (None,) * 8 + (DAYS[2], DAYS[2], DAYS[2], 1)}
    assert wh.published_versions(S.SILVER, master.TABLE) == versions  # nothing new, nothing written


def test_master_record_matches_sql(spark, sf001):
    assert_same(master.run_driver_master_record(spark, sf001), duck(sf001), master.DRIVER_MASTER_RECORD_SQL)


def land_constructors(root, day, rows):
    text = "\n".join(json.dumps({"constructorId": k, "constructorRef": f"c{k}", "name": name, "nationality": "Dutch",
                                 "url": "u"}) for k, name in rows)
    write_landed(root, "constructors", f"c{day}.json", text + "\n", 1_600_000_000 + day * 86_400)


def test_scheduled_merges_equal_a_full_replay(spark, workdir):
    """New versions, a value that returns, unchanged deliveries, and files that turn up late."""
    root, wh, dim = f"{workdir}/landing", Warehouse(spark, f"{workdir}/wh"), S.DIMENSIONS["constructor_scd2"]

    def merge():
        ingest_feeds(spark, wh, root, ["constructors"])
        return S.merge_new_deliveries(wh, dim, read_bronze(wh, "constructors", lineage=True))

    def history(df):
        return rows_of_spark(df.drop("ingestion_date"))

    land_constructors(root, 0, [(1, "a"), (2, "b")])
    assert merge() == S.MergeRun(2, 0, 2)
    land_constructors(root, 10, [(1, "x"), (2, "b"), (None, "nobody")])
    land_constructors(root, 20, [(1, "a"), (3, "c")])
    assert merge() == S.MergeRun(3, 2, 3)  # one version was opened and closed in this run
    land_constructors(root, 5, [(2, "late"), (3, "early")])
    land_constructors(root, 30, [(1, "a"), (3, "d")])
    merge()
    replay = S.dimension_history(dim, read_bronze(wh, "constructors", lineage=True))
    assert history(wh.read(S.SILVER, dim.table)) == history(replay)
    versions = wh.published_versions(S.SILVER, dim.table)
    assert merge() == S.MergeRun(0, 0, 3)
    assert wh.published_versions(S.SILVER, dim.table) == versions
