"""What a refresh changed in the published reports, figure by figure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import Warehouse
from paddock.plans.gold import GOLD, GOLD_TABLES
from paddock.plans.warehouse import refresh_gold

ROUNDING = 1e-9  # share of the larger value by which equal figures may differ when recomputed


def figure_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and measure whose value is new, restated or gone.

    Measures are all other columns, which must be numbers, and keys are unique in each
    version. A side without the key, or with NULL for the measure, gives NULL. NULL keys
    equal each other. Both versions are grouped together, so they meet in one shuffle.
    """
    def figures(df: DataFrame, side: str, other: str) -> DataFrame:
        measures = [c for c in df.columns if c not in keys]
        numbers = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
        return numbers.unpivot(keys, measures, "measure", side).withColumn(other, F.lit(None).cast("double"))

    both = figures(old, "old_value", "new_value").unionByName(figures(new, "new_value", "old_value"))
    values = both.groupBy(*keys, "measure").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    before, after = F.col("old_value"), F.col("new_value")
    restated = F.abs(after - before) > ROUNDING * F.greatest(F.abs(before), F.abs(after))
    return values.where((before.isNull() != after.isNull()) | F.coalesce(restated, F.lit(False)))


def refresh_gold_and_compare(wh: Warehouse, maintain: bool = True) -> DataFrame:
    """Refresh the reports and return what changed against the versions published before.

    The result reads both versions when it is used, so store it before old versions expire.
    On a first refresh every figure is new.
    """
    before = {name: wh.current_version(GOLD, name) for name in GOLD_TABLES}
    refresh_gold(wh, maintain)
    found = []
    for name, entity in GOLD_TABLES.items():
        new = wh.read(GOLD, name)
        old = wh.read_version(before[name]) if before[name] else new.limit(0)
        keys = [c for c in (entity, "season") if c in new.columns]
        season = F.col("season") if "season" in keys else F.lit(None)
        found.append(figure_changes(old, new, keys).select(
            F.lit(name).alias("table_name"), F.col(entity).cast("bigint").alias("entity_id"),
            season.cast("int").alias("season"), "measure", "old_value", "new_value"))
    return found[0].unionByName(found[1]).unionByName(found[2])
