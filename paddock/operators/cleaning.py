"""Row-cleaning operators: missing-value markers, null rules and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.sources.feeds import MISSING_MARKER


def replace_marker(df: DataFrame, marker: str = MISSING_MARKER,
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Turn text cells equal to ``marker`` into NULL (whole values, top-level text columns)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns({c: F.when(F.col(c) == marker, F.lit(None)).otherwise(F.col(c))
                           for c in df.columns if c in targets})


def drop_null_any(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column except those in ``ignore``."""
    skip = set(ignore)
    return df.dropna(how="any", subset=[c for c in df.columns if c not in skip])


def drop_null_all(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Drop rows whose columns, except those in ``ignore``, are all NULL."""
    skip = set(ignore)
    return df.dropna(how="all", subset=[c for c in df.columns if c not in skip])


def distinct_keep_earliest(df: DataFrame, stamp: str) -> DataFrame:
    """One row per distinct combination of all columns but ``stamp``; NULLs compare equal.

    The row keeps the earliest ``stamp`` of its copies. Grouping aggregates
    partially before the shuffle, so repeated copies collapse map-side.
    """
    others = [c for c in df.columns if c != stamp]
    grouped = df.groupBy(*others).agg(F.min(stamp).alias(stamp))
    return grouped.select(*df.columns)


def parse_int_text(col: str) -> F.Column:
    """The integer a text holds (surrounding white space ignored), else NULL."""
    return F.col(col).try_cast("int")
