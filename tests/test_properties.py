"""Property tests on small generated inputs (hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.operators.cleaning import distinct_keep_earliest
from paddock.operators.merge import scd2_history

KEYS = st.integers(min_value=1, max_value=4)
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
DAYS = st.integers(min_value=0, max_value=5)
ROWS = st.lists(st.tuples(KEYS, VALUES, DAYS, DAYS), min_size=1, max_size=25)
BASE = dt.datetime(2022, 1, 1)


def _frame(spark, rows):
    data = [(k, v, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=d)) for k, v, s, d in rows]
    return spark.createDataFrame(data, "k bigint, v string, ingestion_date timestamp, "
                                       "delivered timestamp")


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_distinct_keep_earliest_is_idempotent(spark, rows):
    df = _frame(spark, rows).drop("delivered")
    once = distinct_keep_earliest(df, "ingestion_date")
    twice = distinct_keep_earliest(once, "ingestion_date")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.count() == len({(k, v) for k, v, _, _ in rows})


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_history_periods_do_not_overlap(spark, rows):
    hist = scd2_history(_frame(spark, rows), ["k"], ["v"], "delivered",
                        carried=["ingestion_date"]).collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r["k"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["start_date"])
        assert sum(r["is_current"] for r in versions) == 1
        assert versions[-1]["is_current"] and versions[-1]["end_date"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["end_date"] == b["start_date"] and a["v"] != b["v"]
    again = scd2_history(_frame(spark, rows), ["k"], ["v"], "delivered",
                         carried=["ingestion_date"]).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, hist))
