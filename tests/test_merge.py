"""Merges and type-2 history: the three-run sequence, and replay against step-by-step merges."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paddock.operators.merge import (merge_upsert, scd2_apply, scd2_expire_or_insert,
                                     scd2_history)

TARGET = ("k bigint, v string, ingestion_date timestamp, is_current boolean, "
          "start_date timestamp, end_date timestamp")
T1, T2, T3 = (dt.datetime(2020, 1, d) for d in (1, 2, 3))
STAMP = dt.datetime(2019, 12, 31)


def _src(spark, rows):
    return spark.createDataFrame([(k, v, STAMP) for k, v in rows],
                                 "k bigint, v string, ingestion_date timestamp")


def _state(df):
    rows = [(r["k"], r["v"], r["start_date"], r["end_date"]) for r in df.collect()]
    return sorted(rows, key=repr)


def _fix(df):
    """Materialise a small intermediate state so the next step starts from plain rows."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def test_expire_or_insert_sequence(spark):
    target = spark.createDataFrame([], TARGET)
    s1 = _src(spark, [(1, "a"), (2, "b")])
    s2 = _src(spark, [(1, "a"), (2, "c"), (3, "d")])
    after1 = _fix(scd2_expire_or_insert(target, s1, ["k"], T1))
    assert _state(after1) == [(1, "a", T1, None), (2, "b", T1, None)]
    after2 = _fix(scd2_expire_or_insert(after1, s2, ["k"], T2))
    assert _state(after2) == [(1, "a", T1, T2), (2, "b", T1, T2), (3, "d", T2, None)]
    after3 = scd2_expire_or_insert(after2, s2, ["k"], T3)
    assert _state(after3) == sorted([(1, "a", T1, T2), (2, "b", T1, T2), (3, "d", T2, T3),
                                     (1, "a", T3, None), (2, "c", T3, None)], key=repr)


def test_apply_sequence(spark):
    target = spark.createDataFrame([], TARGET)
    s1 = _src(spark, [(1, "a"), (2, "b")])
    s2 = _src(spark, [(1, "a"), (2, "c"), (3, "d")])
    after1 = _fix(scd2_apply(target, s1, ["k"], ["v"], T1, carried=["ingestion_date"]))
    after2 = _fix(scd2_apply(after1, s2, ["k"], ["v"], T2, carried=["ingestion_date"]))
    expected = sorted([(1, "a", T1, None), (2, "b", T1, T2), (2, "c", T2, None),
                       (3, "d", T2, None)], key=repr)
    assert _state(after2) == expected
    after3 = scd2_apply(after2, s2, ["k"], ["v"], T3, carried=["ingestion_date"])
    assert _state(after3) == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_equals_step_by_step(spark, seed):
    """Replaying all deliveries at once equals merging them one at a time."""
    rnd = random.Random(seed)
    deliveries = []
    for d in range(6):
        at = dt.datetime(2021, 1, 1) + dt.timedelta(days=d)
        rows = []
        for k in rnd.sample(range(1, 8), rnd.randint(1, 6)):
            v = rnd.choice(["x", "y", None])
            rows.append((k, v, STAMP, at))
            if rnd.random() < 0.2:
                rows.append((k, v, STAMP, at))       # repeated row in one delivery
        deliveries.append((at, rows))
    schema = "k bigint, v string, ingestion_date timestamp, delivered timestamp"
    allrows = [r for _, rows in deliveries for r in rows]
    hist = scd2_history(spark.createDataFrame(allrows, schema), ["k"], ["v"], "delivered",
                        carried=["ingestion_date"])
    state = spark.createDataFrame([], TARGET)
    for at, rows in deliveries:
        src = spark.createDataFrame(rows, schema).drop("delivered")
        state = _fix(scd2_apply(state, src, ["k"], ["v"], at, carried=["ingestion_date"]))
    assert _state(hist) == _state(state)
    current = [r for r in hist.collect() if r["is_current"]]
    assert len(current) == len({r["k"] for r in current})


def test_history_rejects_null_keys(spark):
    rows = [(None, "a", STAMP, T1), (1, "a", STAMP, T1)]
    src = spark.createDataFrame(rows, "k bigint, v string, ingestion_date timestamp, delivered timestamp")
    out = scd2_history(src, ["k"], ["v"], "delivered", carried=["ingestion_date"]).collect()
    assert [r["k"] for r in out] == [1]


def test_merge_upsert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], "k bigint, v string")
    out = sorted((r["k"] or 0, r["v"]) for r in merge_upsert(target, source, ["k"]).collect())
    assert out == [(0, "n"), (1, "a"), (2, "B"), (3, "c")]
    dup = spark.createDataFrame([(2, "x"), (2, "y")], "k bigint, v string")
    with pytest.raises(Exception, match="ambiguous"):
        merge_upsert(target, dup, ["k"]).collect()
