"""Merges and type-2 history without a transactional table format.

A merge computes the table's next state as a DataFrame; the caller publishes it
as a new table version (see ``operators.tables``):

* ``merge_when``: conditional updates, inserts and deletes, column by column;
  ambiguous matches fail the job. ``merge_upsert`` is its plain form: update matched
  rows, insert unmatched source rows, keep the rest.
* ``scd2_expire_or_insert``: the history merge in its original form. A key with
  a current row has that row closed; any other key gets a new current row. It
  stores no successor for a changed key, and re-running it with unchanged input
  alternately closes and re-opens every key.
* ``scd2_apply`` / ``scd2_history``: complete type-2 history. A changed key has
  its current version closed and a successor opened at the same instant; an
  unchanged key is left alone. ``scd2_history`` replays every delivery in
  landing order in one pass (a window over each key's deliveries), which equals
  applying ``scd2_apply`` once per delivery. ``scd2_extend`` continues a stored history
  with any number of later deliveries.

Validity periods are half-open, ``[start_date, end_date)``; ``end_date`` is NULL
for the current version.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

IS_CURRENT = "is_current"
START = "start_date"
END = "end_date"


def _ts(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _same(cols: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


@dataclass(frozen=True)
class When:
    """What happens to a row of a merge: new values per column, on a condition.

    Both refer to the table's row as ``t`` and to the source's as ``s``, for example
    ``F.col("s.points")``. Columns without a new value keep the table's; inserted rows get NULL
    there. ``delete`` removes the row instead.
    """

    values: dict[str, Column] = field(default_factory=dict)
    condition: Column | None = None
    delete: bool = False


def merge_when(target: DataFrame, source: DataFrame, keys: list[str], matched: list[When] = (),
               not_matched: list[When] = ()) -> DataFrame:
    """Merge ``source`` into ``target`` on equal ``keys``; NULL keys never match.

    The first ``matched`` clause whose condition holds decides on a matched row, and the
    first such ``not_matched`` clause on a source row without a match. Rows that no clause
    takes up stay as they are, in the source too. Several source rows for one matched key
    would make the result depend on their order: that is checked first, by a grouped
    (map-side combined) count of source keys semi-joined to the target, which returns at
    most one row, and the merge raises.
    """
    repeated = (source.where(_keys_present(keys)).groupBy(*keys).agg(F.count("*").alias("__n"))
                .where(F.col("__n") > 1).select(*keys))
    if target.select(*keys).join(repeated, keys, "left_semi").take(1):
        raise ValueError("ambiguous merge: several source rows match one target row")
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"t.{k}") == F.col(f"s.{k}"))
    in_t, in_s = F.col("t.__t").isNotNull(), F.col("s.__s").isNotNull()
    clauses = [(in_t & in_s, when) for when in matched] + [(~in_t, when) for when in not_matched]
    chosen = F.when(in_t, -1)  # -1: stays; NULL: leaves
    for number, (applies, when) in reversed(list(enumerate(clauses))):
        holds = applies if when.condition is None else applies & F.coalesce(when.condition, F.lit(False))
        chosen = F.when(holds, F.lit(None) if when.delete else number).otherwise(chosen)

    def value(f: StructField) -> Column:
        out = F.col(f"t.`{f.name}`")
        for number, (_, when) in enumerate(clauses):
            if f.name in when.values:
                out = F.when(F.col("__clause") == number, when.values[f.name]).otherwise(out)
        return out.cast(f.dataType).alias(f.name)

    return (t.join(s, cond, "full_outer").withColumn("__clause", chosen)
            .where(F.col("__clause").isNotNull()).select(*[value(f) for f in target.schema.fields]))


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys`` (same columns on both sides).

    Matched target rows take the source row's values, unmatched source rows are
    inserted and other target rows are kept.
    """
    every = When({c: F.col(f"s.`{c}`") for c in target.columns})
    return merge_when(target, source, keys, matched=[every], not_matched=[every])


def scd2_expire_or_insert(target: DataFrame, source: DataFrame, keys: list[str],
                          as_of, columns: list[str] | None = None) -> DataFrame:
    """The history merge as originally written, on ``keys AND is_current``.

    * A current target row whose key appears in ``source`` is closed:
      ``is_current`` false, ``end_date`` = ``as_of``. Its values stay.
    * A source row whose key has no current target row is inserted as current
      from ``as_of`` (several rows per key are all inserted; a NULL key never
      matches, so it is inserted every time).
    * Every other target row is kept as it is.

    ``columns`` is the target's column list; source columns outside it are not
    stored.
    """
    cols = columns or target.columns
    when = _ts(as_of)
    current = target.where(F.col(IS_CURRENT))
    src_keys = source.where(_keys_present(keys)).select(*keys)
    closed = (current.join(src_keys.distinct(), keys, "left_semi")
              .withColumns({IS_CURRENT: F.lit(False), END: when}))
    untouched = (target.where(~F.coalesce(F.col(IS_CURRENT), F.lit(False)))
                 .unionByName(current.join(src_keys.distinct(), keys, "left_anti")))
    inserts = (source.join(current.select(*keys).distinct(), keys, "left_anti")
               .withColumns({IS_CURRENT: F.lit(True), START: when,
                             END: F.lit(None).cast("timestamp")}))
    shape = [F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols]
    return (untouched.select(*shape)
            .unionByName(closed.select(*shape))
            .unionByName(inserts.select(*shape)))


def latest_source_rows(source: DataFrame, keys: list[str], tracked: list[str],
                       carried: list[str], order_col: str | None = None) -> DataFrame:
    """One source row per key (and per ``order_col`` value if given).

    Among several rows the one with the greatest tracked values wins, then the
    greatest carried values.
    """
    group = keys + ([order_col] if order_col else [])
    best = (source.where(_keys_present(keys))
            .groupBy(*group)
            .agg(F.max(F.struct(*[F.col(c) for c in tracked + carried])).alias("__v")))
    return best.select(*group, *[F.col(f"__v.{c}").alias(c) for c in tracked + carried])


def scd2_apply(target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
               as_of, carried: list[str] | None = None) -> DataFrame:
    """One type-2 merge step at ``as_of``.

    For each key of ``source`` (latest row per key): if the target has no
    current version, open one; if the current version's tracked columns differ
    (NULL equal to NULL), close it at ``as_of`` and open the successor; if they
    are equal, change nothing. Keys absent from ``source`` are kept. Rows with a
    NULL key are rejected.
    """
    carried = carried or []
    cols = target.columns
    when = _ts(as_of)
    src = (latest_source_rows(source, keys, tracked, carried)
           .withColumn("__has_s", F.lit(True)).alias("s"))
    current = target.where(F.col(IS_CURRENT)).alias("t")
    history = target.where(~F.coalesce(F.col(IS_CURRENT), F.lit(False)))
    joined = current.join(src, keys, "full_outer")
    has_t = F.col(f"t.{IS_CURRENT}").isNotNull()
    has_s = F.col("__has_s")
    same = _same(tracked, "t", "s")
    keep = joined.where(has_t & (has_s.isNull() | same))
    change = joined.where(has_t & has_s.isNotNull() & ~same)
    fresh = joined.where(~has_t & has_s.isNotNull())

    def from_t(df: DataFrame, overrides: dict[str, Column]) -> DataFrame:
        return df.select(*[overrides.get(c, F.col(c) if c in keys else F.col(f"t.{c}")).alias(c)
                           for c in cols])

    def from_s(df: DataFrame) -> DataFrame:
        base = {IS_CURRENT: F.lit(True), START: when, END: F.lit(None).cast("timestamp")}
        return df.select(*[(base[c] if c in base else
                            F.col(c) if c in keys else F.col(f"s.{c}")).cast(target.schema[c].dataType)
                           .alias(c) for c in cols])

    closed = from_t(change, {IS_CURRENT: F.lit(False), END: when})
    return (history.select(*cols)
            .unionByName(from_t(keep, {}))
            .unionByName(closed)
            .unionByName(from_s(change))
            .unionByName(from_s(fresh)))


def scd2_history(source: DataFrame, keys: list[str], tracked: list[str], delivered_at: str,
                 carried: list[str] | None = None) -> DataFrame:
    """Full type-2 history from every delivery, replayed in ``delivered_at`` order.

    Per key and delivery the row with the greatest tracked values stands for the
    delivery. A version opens at a delivery whose tracked values differ from the
    previous delivery's (NULL equal to NULL); that delivery's time closes the
    version before. Keys with a NULL part are rejected. Output: keys, tracked,
    carried columns, ``is_current``, ``start_date``, ``end_date``.
    """
    carried = carried or []
    per = latest_source_rows(source, keys, tracked, carried, order_col=delivered_at)
    w = Window.partitionBy(*keys).orderBy(delivered_at)
    changed = F.lag(delivered_at).over(w).isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    versions = per.withColumn("__open", changed).where("__open")
    w2 = Window.partitionBy(*keys).orderBy(delivered_at)
    out = versions.withColumns({
        START: F.col(delivered_at),
        END: F.lead(delivered_at).over(w2),
    }).withColumn(IS_CURRENT, F.col(END).isNull())
    return out.select(*keys, *tracked, *carried, IS_CURRENT, START, END)


def scd2_extend(history: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
                delivered_at: str, carried: list[str] | None = None) -> DataFrame:
    """Continue a stored history with deliveries that are all newer than it.

    The current version of each key that was delivered again is put before its new
    deliveries and replayed with them; all other rows stay. The result equals
    ``scd2_history`` over old and new deliveries together.
    """
    carried = carried or []
    cols = history.columns
    delivered = source.where(_keys_present(keys)).select(*keys).distinct()
    current = F.coalesce(F.col(IS_CURRENT), F.lit(False))
    open_versions = history.where(current).join(delivered, keys, "left_semi") \
        .withColumn(delivered_at, F.col(START)).select(*keys, *tracked, *carried, delivered_at)
    replayed = scd2_history(open_versions.unionByName(source.select(*open_versions.columns)),
                            keys, tracked, delivered_at, carried)
    kept = history.where(~current).unionByName(history.where(current).join(delivered, keys, "left_anti").select(*cols))
    return kept.unionByName(replayed.select(*cols))
