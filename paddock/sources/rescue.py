"""Typing text values against a schema and rescuing what does not fit.

Records are read as text first: a JSON record becomes a ``map<string,string>``
from field name to the field's original text, a CSV line a row of strings. Each
field is then converted to its schema type with ``try_cast``-style expressions.
A value that is present but does not convert, and any field the schema does not
know, is kept in ``_rescued_data``: a JSON object from source field name to the
original text, or NULL when nothing was rescued. Everything stays inside
JVM-side expressions, so it runs in whole-stage code generation and works the
same in batch and in a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DateType, MapType, StringType,
                               StructType, TimestampType)

from paddock.sources.feeds import MISSING_MARKER

RESCUED = "_rescued_data"
CORRUPT = "_corrupt_record"

_TIME_OF_DAY = r"^\s*\d{1,2}:\d{2}(:\d{2}(\.\d{1,6})?)?\s*$"


def convert_text(text: Column, dtype: DataType) -> Column:
    """Convert source text to ``dtype``; NULL when it does not fit."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, TimestampType):
        # A bare time of day is anchored to 1970-01-01 so that it does not move
        # with the wall clock.
        return (F.when(text.rlike(_TIME_OF_DAY),
                       F.concat(F.lit("1970-01-01 "), F.trim(text)).try_cast(dtype))
                .otherwise(text.try_cast(dtype)))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"), text.try_cast(dtype))
    if isinstance(dtype, StructType | MapType):
        return F.when(F.ltrim(text).startswith("{"), F.from_json(text, dtype))
    if isinstance(dtype, ArrayType):
        return F.when(F.ltrim(text).startswith("["), F.from_json(text, dtype))
    # A cast that fails costs an exception, and the missing-value marker is frequent.
    return F.when(text != MISSING_MARKER, text.try_cast(dtype))


def _unfit(name: str) -> Column:
    """The text of a field that is present but did not convert."""
    text = F.col(f"`__t_{name}`")
    return F.when(text.isNotNull() & F.col(f"`__v_{name}`").isNull(), text)


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _typed(df: DataFrame, schema: StructType, texts: dict[str, Column],
           extra: list[Column], has_extra: Column) -> DataFrame:
    """Two projections: texts and converted values side by side, then the output.

    Keeping them in separate projections means each source text is parsed and
    converted once, however often the rescue check refers to it. ``extra`` maps hold what
    lies outside the schema; they are built only for rows where ``has_extra`` is true,
    since maps cost far more than the conversion itself.
    """
    names = [f.name for f in schema.fields]
    keep = [c for c in df.columns if c not in texts]
    staged = df.select(*keep, *[texts[n].alias(f"__t_{n}") for n in names])
    staged = staged.select(*staged.columns, *[
        convert_text(F.col(f"`__t_{f.name}`"), f.dataType).alias(f"__v_{f.name}")
        for f in schema.fields])
    rescued = F.lit(None)
    if names:
        some_unfit = reduce(or_, [F.col(f"`__t_{n}`").isNotNull() & F.col(f"`__v_{n}`").isNull() for n in names])
        rescued = F.when(some_unfit, F.to_json(F.struct(*[_unfit(n).alias(n) for n in names]),
                                               {"ignoreNullFields": "true"}))
    if extra:
        pairs = [part for n in names for part in (F.lit(n), _unfit(n))]
        unfit = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()) if names else _empty_map()
        both = F.map_concat(unfit, *[F.coalesce(e, _empty_map()) for e in extra])
        rescued = F.when(has_extra, F.when(F.size(both) > 0, F.to_json(both))).otherwise(rescued)
    out = [F.col(f"`__v_{n}`").alias(n) for n in names]
    passthrough = [c for c in keep if not c.startswith("__")]
    return staged.select(*out, rescued.cast("string").alias(RESCUED), *passthrough)


def type_json_records(df: DataFrame, record: str, schema: StructType) -> DataFrame:
    """Rows of ``schema`` (plus ``_rescued_data``) from the JSON text in column ``record``.

    Other columns of ``df`` pass through. Each record is parsed once into a
    ``map<string,string>`` of field texts.
    """
    parsed = df.select("*", F.from_json(F.col(record), "map<string,string>").alias("__fields"),
                       F.col(record).alias("__record"))
    fields, text = F.col("__fields"), F.col("__record")
    names = [f.name for f in schema.fields]
    texts = {n: F.try_element_at(fields, F.lit(n)) for n in names}
    known = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    unknown = F.map_filter(fields, lambda k, v: ~F.array_contains(known, k) & v.isNotNull())
    unreadable = F.when(fields.isNull() & (F.trim(text) != ""), F.create_map(F.lit(CORRUPT), text))
    # A record with as many fields as known values has no unknown ones.
    present = sum([F.col(f"`__t_{n}`").isNotNull().cast("int") for n in names], F.lit(0))
    more = F.coalesce(F.size(fields) != present, F.lit(True))
    return _typed(parsed, schema, texts, [unknown, unreadable], more).drop(record)


def type_text_columns(df: DataFrame, schema: StructType, extra: Column | None = None) -> DataFrame:
    """Rows of ``schema`` (plus ``_rescued_data``) from string columns of the same names.

    ``extra`` is an optional ``map<string,string>`` of fields found beyond the
    schema, such as the surplus fields of a CSV line with too many values.
    """
    staged = df if extra is None else df.withColumn("__extra", extra)
    texts = {f.name: F.col(f"`{f.name}`") for f in schema.fields}
    more = F.col("__extra")
    return _typed(staged, schema, texts, [] if extra is None else [more], more.isNotNull())


def with_csv_surplus(df: DataFrame, corrupt: str, width: int) -> tuple[DataFrame, Column]:
    """Split the raw text of malformed CSV lines once; return the fields beyond ``width``.

    Spark keeps the raw text of a line whose field count differs from the schema.
    That text is split into an array of all its fields, however many, and the surplus
    becomes ``map(_c<i> -> text)`` (positions count from 0, as in Spark's names for
    headerless columns). Empty fields are left out.
    """
    # A comma, then a quoted field (quotes inside are doubled) or one without commas.
    field = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
    staged = df.withColumn("__fields", F.regexp_extract_all(
        F.concat(F.lit(","), F.col(corrupt)), F.lit(field), F.lit(1)))

    def named(text: Column, at: Column) -> Column:
        bare = F.when(text.startswith('"'), F.replace(
            F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))).otherwise(text)
        return F.struct(F.concat(F.lit("_c"), (at + width).cast("string")).alias("key"), bare.alias("value"))

    beyond = F.slice("__fields", F.lit(width + 1), F.greatest(F.size("__fields") - width, F.lit(0)))
    surplus = F.map_filter(F.map_from_entries(F.transform(beyond, named)), lambda k, v: v != "")
    return staged, F.when(F.col("__fields").isNotNull(), surplus)


def promote_fields(df: DataFrame, fields: dict[str, list[str]]) -> DataFrame:
    """Move rescued values into columns of their own.

    ``fields`` maps each column to its source field and SQL type. A column that is already
    there keeps its values and only takes rescued ones where it has none. Values that do
    not fit the type stay rescued, so doing it again changes nothing.
    """
    staged = df.withColumn("__texts", F.from_json(RESCUED, "map<string,string>"))
    staged = staged.withColumns({
        f"__v_{column}": convert_text(F.try_element_at("__texts", F.lit(source)), DataType.fromDDL(sql_type))
        for column, (source, sql_type) in fields.items()})
    moved = F.array_compact(F.array(*[F.when(F.col(f"`__v_{column}`").isNotNull(), F.lit(source))
                                      for column, (source, _) in fields.items()]))
    left = F.map_filter("__texts", lambda field, _: ~F.array_contains(moved, field))
    rescued = F.when(F.size(moved) == 0, F.col(RESCUED)).when(F.size(left) > 0, F.to_json(left))
    out = []
    for name in df.columns:
        if name == RESCUED:
            out += [F.col(f"`__v_{c}`").alias(c) for c in fields if c not in df.columns]
            out.append(rescued.alias(RESCUED))
        elif name in fields:
            out.append(F.coalesce(F.col(f"`{name}`"), F.col(f"`__v_{name}`")).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    return staged.select(*out)
