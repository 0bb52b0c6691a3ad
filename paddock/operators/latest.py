"""Latest delivered version of each record.

Feeds re-deliver records: a later file carries the newer version. These
operators reduce a feed to one row per key with ``groupBy`` + ``max(struct)``,
which aggregates partially on the map side, so a key that holds a large share
of the rows does not end up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _payload(cols: list[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in cols])


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   value_cols: list[str] | None = None) -> DataFrame:
    """Per non-NULL key, the row with the greatest ``order_col``.

    Ties go to the row with the greatest values (compared column by column in
    ``value_cols`` order). Output keeps the columns of ``df``.
    """
    values = value_cols or [c for c in df.columns if c not in keys and c != order_col]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    best = (df.where(cond)
            .groupBy(*keys)
            .agg(F.max(F.struct(F.col(order_col).alias("__order"),
                                _payload(values).alias("__values"))).alias("__best")))
    out = best.select(*keys, F.col("__best.__order").alias(order_col), "__best.__values.*")
    return out.select(*[c for c in df.columns if c in out.columns])


def upsert_latest(df: DataFrame, key: str, order_col: str,
                  value_cols: list[str] | None = None) -> DataFrame:
    """Replay deliveries (distinct ``order_col`` values) as upserts keyed by ``key``.

    Each delivery replaces the matched row in all columns and inserts unmatched
    keys; no row is deleted, so the final state is the row from each key's latest
    delivery. Rows with a NULL key are rejected. Of two different rows for one key
    in one delivery the greatest wins whole (see ``conflicting_rows``).
    """
    return latest_per_key(df, [key], order_col, value_cols)


def conflicting_rows(df: DataFrame, key: str, order_col: str,
                     value_cols: list[str] | None = None) -> DataFrame:
    """Keys for which one delivery holds different rows: ``key``, ``order_col``, ``versions``.

    ``versions`` counts the different rows; repeated rows count once. An upsert has to
    choose among them, so the source should be asked which one is right.
    """
    values = value_cols or [c for c in df.columns if c not in (key, order_col)]
    distinct = df.where(F.col(key).isNotNull()).select(key, order_col, *values).distinct()
    return (distinct.groupBy(key, order_col).agg(F.count("*").alias("versions"))
            .where(F.col("versions") > 1))
