"""Schema discovery for landed feeds, with type hints and a schema store.

A feed's schema is discovered once, from the files present at its first run,
and stored as JSON beside its checkpoint. Later runs reuse it without another
inference pass, so new files are typed the same way and values that do not
fit are rescued instead of widening the table.

Rules:

* JSON: every record is parsed into a variant and ``schema_of_variant_agg``
  merges their shapes (whole numbers -> bigint, decimals -> double, text ->
  string, objects -> struct, mixed kinds -> string). Fields keep their case and
  the order in which the source writes them. A feed may ask for text everywhere.
* CSV with header: every cell is read as text; a column is ``int`` when every
  non-empty cell is a whole number (``bigint`` past the int range), ``double``
  when every one is a number, ``date`` when every one is ``yyyy-mm-dd``, else
  ``string``. One aggregation pass computes this for all columns.
* Positional CSV: the feed's fixed schema.
* Hints replace the inferred type of the fields they name.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType,
                               StringType, StructField, StructType)

from paddock.operators.tables import read_text, write_text
from paddock.sources.feeds import CSV_HEADER, CSV_POSITIONAL, JSON_ARRAY, FeedSpec
from paddock.sources.files import read_json_records
from paddock.sources.rescue import CORRUPT

SCHEMA_FILE = "schema.json"


def _parse_type(sql_type: str) -> DataType:
    return StructType.fromDDL(f"x {sql_type}").fields[0].dataType


def apply_hints(schema: StructType, hints: dict[str, str]) -> StructType:
    """Replace the types of hinted fields that the schema holds."""
    return StructType([
        StructField(f.name, _parse_type(hints[f.name]) if f.name in hints else f.dataType, True)
        for f in schema.fields])


def _field_names() -> Column:
    """Names of a record's top-level fields, in the order they are written."""
    return F.json_object_keys("record")


def _source_order(records: DataFrame) -> dict[str, int]:
    """Position of each top-level field in the order the source writes fields.

    A record that leaves a field out shifts later fields to the left, so the
    largest position seen is the field's place in a complete record.
    """
    keys = records.select(F.posexplode(_field_names()).alias("pos", "key"))
    return {r["key"]: r["pos"] for r in keys.groupBy("key").agg(F.max("pos").alias("pos")).collect()}


def _variant_type(text: str, pos: int, as_text: bool) -> tuple[DataType, int]:
    """Read one type of ``schema_of_variant_agg``'s output starting at ``pos``.

    JSON integer literals are BIGINT, decimal literals DECIMAL or DOUBLE (both
    become double), objects OBJECT<...> (structs), arrays ARRAY<...>; values of
    mixed kinds are VARIANT and all-NULL fields VOID, both kept as text. With
    ``as_text`` every scalar becomes text.
    """
    def word(i: int) -> tuple[str, int]:
        j = i
        while j < len(text) and (text[j].isalnum() or text[j] == "_"):
            j += 1
        return text[i:j], j

    name, i = word(pos)
    upper = name.upper()
    if upper == "OBJECT":
        i += 1  # '<'
        fields = []
        while text[i] != ">":
            if text[i] == "`":
                end = text.index("`", i + 1)
                fname, i = text[i + 1:end], end + 1
            else:
                j = text.index(":", i)
                fname, i = text[i:j].strip(), j
            i = text.index(":", i) + 1
            while text[i] == " ":
                i += 1
            ftype, i = _variant_type(text, i, as_text)
            fields.append(StructField(fname, ftype, True))
            while text[i] in ", ":
                i += 1
        return StructType(fields), i + 1
    if upper == "ARRAY":
        inner, i = _variant_type(text, i + 1, as_text)
        return ArrayType(inner, True), i + 1
    if upper == "DECIMAL" and i < len(text) and text[i] == "(":
        i = text.index(")", i) + 1
    if as_text:
        return StringType(), i
    scalar = {"BIGINT": LongType(), "INT": LongType(), "DECIMAL": DoubleType(),
              "DOUBLE": DoubleType(), "FLOAT": DoubleType(), "BOOLEAN": BooleanType()}
    return scalar.get(upper, StringType()), i


def infer_json_schema(spark: SparkSession, path: str, multiline: bool,
                      infer_types: bool = True) -> StructType:
    """Schema of a JSON feed from all its records in one aggregation.

    Records are read as text by the same reader as ingestion, parsed into
    variants, and ``schema_of_variant_agg`` merges their shapes across the whole
    feed in parallel. Top-level fields are then put in the source's order, which the
    longest record gives if it is complete. Only a feed without any complete record is
    read again for it.
    """
    records = read_json_records(spark, path, multiline)
    found = records.agg(F.schema_of_variant_agg(F.try_parse_json("record")).alias("merged"),
                        F.max(F.struct(F.size(_field_names()), _field_names().alias("names"))).alias("longest")).first()
    merged, names = found["merged"], (found["longest"] or {"names": None})["names"] or []
    inferred = StructType([])
    if merged and merged.upper().startswith("OBJECT"):
        inferred, _ = _variant_type(merged, 0, not infer_types)
    fields = [f for f in inferred.fields if f.name != CORRUPT]
    complete = {f.name for f in fields} <= set(names)
    order = {name: i for i, name in enumerate(names)} if complete else _source_order(records)
    fields.sort(key=lambda f: (order.get(f.name, 1 << 30), f.name))
    return StructType([StructField(f.name, f.dataType, True) for f in fields])


def infer_csv_schema(spark: SparkSession, path: str) -> StructType:
    csv = {"header": "true", "escape": '"'}
    # Left to find the names itself, a multi-line reader splits all files on the driver first.
    first = spark.read.text(path, wholetext=True).select(F.regexp_extract("value", r"(?m)^\x{FEFF}?(.*\S.*)$", 1).alias("line")) \
        .where("line <> ''").first()
    if first is None:
        return StructType([])
    names = spark.read.options(**csv).csv(spark.sparkContext.parallelize([first["line"]], 1)).columns
    schema = StructType([StructField(name, StringType(), True) for name in names])
    text = spark.read.options(**csv).option("multiLine", "true").schema(schema).csv(path)
    aggs = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        present = c.isNotNull() & (F.trim(c) != "")
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & c.try_cast("bigint").isNull()).alias(f"notlong{i}"),
            F.count_if(present & c.try_cast("int").isNull()).alias(f"notint{i}"),
            F.count_if(present & c.try_cast("double").isNull()).alias(f"notdouble{i}"),
            F.count_if(present & ~(c.rlike(r"^\d{4}-\d{2}-\d{2}$") & c.try_cast("date").isNotNull()))
            .alias(f"notdate{i}"),
        ]
    stats = text.agg(*aggs).collect()[0]
    fields = []
    for i, name in enumerate(text.columns):
        if stats[f"n{i}"] == 0:
            sql_type = "string"
        elif stats[f"notlong{i}"] == 0:
            sql_type = "int" if stats[f"notint{i}"] == 0 else "bigint"
        elif stats[f"notdouble{i}"] == 0:
            sql_type = "double"
        elif stats[f"notdate{i}"] == 0:
            sql_type = "date"
        else:
            sql_type = "string"
        fields.append(StructField(name, _parse_type(sql_type), True))
    return StructType(fields)


def infer_feed_schema(spark: SparkSession, spec: FeedSpec, path: str) -> StructType:
    """Discover a feed's schema from its landed files, hints applied."""
    if spec.fmt == CSV_POSITIONAL:
        return StructType.fromDDL(spec.fixed_schema)
    if spec.fmt == CSV_HEADER:
        schema = infer_csv_schema(spark, path)
    else:
        schema = infer_json_schema(spark, path, spec.fmt == JSON_ARRAY, spec.infer_types)
    return apply_hints(schema, spec.hints)


def load_schema(spark: SparkSession, schema_dir: str) -> StructType | None:
    text = read_text(spark, f"{schema_dir}/{SCHEMA_FILE}")
    return StructType.fromJson(json.loads(text)) if text else None


def store_schema(spark: SparkSession, schema_dir: str, schema: StructType) -> None:
    write_text(spark, f"{schema_dir}/{SCHEMA_FILE}", schema.json())


def load_or_infer_schema(spark: SparkSession, spec: FeedSpec, path: str,
                         schema_dir: str) -> tuple[StructType, bool]:
    """The stored schema, or a new one inferred and stored. Second value: inferred now."""
    stored = load_schema(spark, schema_dir)
    if stored is not None:
        return stored, False
    schema = infer_feed_schema(spark, spec, path)
    store_schema(spark, schema_dir, schema)
    return schema, True


def schema_rows(schema: StructType) -> list[tuple[str, str]]:
    """(column_name, SQL short type name) per top-level field."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
