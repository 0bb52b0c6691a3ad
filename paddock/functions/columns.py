"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.sources.feeds import MISSING_MARKER

LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"


def classified(position: str = "position") -> Column:
    """A result is classified when its position is neither NULL nor the missing marker."""
    return F.col(position).isNotNull() & (F.col(position) != MISSING_MARKER)


def race_date(col: str = "date") -> Column:
    """A date text read as ``yyyy-MM-dd``; NULL when it does not parse."""
    return F.when(F.col(col).rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(F.col(col), "yyyy-MM-dd"))


def lap_time_ms(col: str) -> Column:
    """``m:ss.sss`` text as whole milliseconds; NULL for markers, empty or other text."""
    parts = [F.regexp_extract(F.col(col), LAP_TIME_PATTERN, i) for i in (1, 2, 3)]
    whole = F.regexp_extract(F.col(col), LAP_TIME_PATTERN, 0)
    return F.when(whole != "", parts[0].cast("bigint") * 60000 + parts[1].cast("bigint") * 1000
                  + parts[2].cast("bigint"))


def digits_as_bigint(col: str) -> Column:
    """Text made only of digits as a bigint, else NULL."""
    return F.when(F.col(col).rlike(r"^\d+$"), F.col(col).try_cast("bigint"))


def uniform_hash(cols: list[str], seed: int) -> Column:
    """A repeatable value in [0, 1) per row, independent of partitioning and retries.

    The top 53 bits of a 64-bit hash of the key and the seed, scaled to [0, 1).
    """
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
