"""File layout laws and latest-version operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.operators.latest import conflicting_rows, latest_per_key, upsert_latest
from paddock.operators.tables import Warehouse, data_files


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_readers_see_only_published_versions(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.overwrite(spark.range(3), "silver", "t")
    spark.range(10).write.parquet(wh.new_version("silver", "t"))     # never published
    assert wh.read("silver", "t").count() == 3
    wh.drop("silver", "t")
    assert not wh.exists("silver", "t")


T = [dt.datetime(2020, 1, d) for d in range(1, 4)]


def test_latest_per_key_and_ties(spark):
    rows = [(1, "a", T[0]), (1, "b", T[1]), (2, "x", T[1]), (2, "y", T[1]), (None, "n", T[2])]
    df = spark.createDataFrame(rows, "k bigint, v string, at timestamp")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "at").collect())
    assert got == [(1, "b", T[1]), (2, "y", T[1])]


def test_greatest_row_of_a_delivery_wins_whole(spark):
    rows = [(1, "a", 9, T[0]), (1, "b", 1, T[1]), (1, "b", None, T[1]), (1, "B", 7, T[1]), (2, None, 5, T[0]),
            (2, " x", 1, T[0]), (None, "n", 1, T[2])]
    df = spark.createDataFrame(rows + rows[:2], "k bigint, v string, n int, at timestamp")
    assert sorted(tuple(r) for r in upsert_latest(df, "k", "at").collect()) == [(1, "b", 1, T[1]), (2, " x", 1, T[0])]
    conflicts = sorted(tuple(r) for r in conflicting_rows(df, "k", "at").collect())
    assert conflicts == [(1, T[1], 3), (2, T[0], 2)]
