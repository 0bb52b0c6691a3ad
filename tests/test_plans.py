"""Physical plans of the report jobs: no Python evaluation, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest
from paddock.plans import laps as L
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapGroupsInPandasWithState")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(L.run_laps_led(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("time" not in line for line in scan)
    assert "PushedFilters: [IsNotNull(raceId), IsNotNull(driverId), IsNotNull(lap), " \
           "IsNotNull(milliseconds)" in plan
