"""Changes between published report versions."""

from __future__ import annotations

from paddock.operators.tables import Warehouse
from paddock.plans import silver as S
from paddock.plans.changes import figure_changes, refresh_gold_and_compare
from paddock.plans.warehouse import refresh_silver

TEAM = "team bigint, season int, points double, wins bigint"


def test_new_restated_and_gone_figures(spark):
    old = spark.createDataFrame([(1, 2000, 10.0, 1), (2, 2000, 0.3, 0), (None, 2000, 1.0, 0), (3, None, 5.0, None)], TEAM)
    new = spark.createDataFrame([(1, 2000, 12.0, 1), (2, 2000, 0.1 + 0.2, 0), (None, 2000, 1.0, 0), (4, 2001, 0.0, None)], TEAM)
    assert sorted(map(tuple, figure_changes(old, new, ["team", "season"]).collect()), key=repr) == sorted([
        (1, 2000, "points", 10.0, 12.0), (3, None, "points", 5.0, None), (4, 2001, "points", None, 0.0)], key=repr)
    assert figure_changes(new, new, ["team", "season"]).count() == 0


def test_refresh_reports_its_changes_once(spark, workdir):
    wh = Warehouse(spark, workdir)
    refresh_silver(wh)  # nothing has landed yet
    races = wh.read(S.SILVER, "races").schema
    results = wh.read(S.SILVER, "results").schema

    def rows(schema, *given):
        return spark.createDataFrame([[row.get(f.name) for f in schema] for row in given], schema)

    wh.overwrite(rows(races, {"race_id": 1, "race_year": 2000}), S.SILVER, "races")
    one = {"race_id": 1, "driver_id": 7, "constructor_id": 9, "position": 1}
    for points, expected in ((10.0, {None: 10.0}), (12.0, {10.0: 12.0}), (12.0, {})):
        wh.overwrite(rows(results, one | {"points": points}), S.SILVER, "results")
        changes = refresh_gold_and_compare(wh, maintain=False).where("measure = 'total_points'").collect()
        assert {r["old_value"]: r["new_value"] for r in changes} == expected
        assert {(r["table_name"], r["entity_id"], r["season"]) for r in changes} == ({
            ("driver_performance", 7, 2000), ("constructor_standings", 9, 2000)} if expected else set())
