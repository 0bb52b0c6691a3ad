"""Give a live bronze table columns for fields that its source has started to send."""

from __future__ import annotations

import json

from pyspark.sql.types import DataType, StructField, StructType

from paddock.operators.tables import PROMOTED, Warehouse, read_text, write_text
from paddock.sources.feeds import FEEDS, JSON_ARRAY, JSON_LINES
from paddock.sources.rescue import RESCUED
from paddock.sources.schema import load_schema, store_schema
from paddock.streaming.ingest import BRONZE


def promote_rescued_fields(wh: Warehouse, feed: str, fields: dict[str, str]) -> list[str]:
    """Turn rescued source fields into bronze columns; returns those that were not yet.

    ``fields`` maps source fields to SQL types. Values rescued so far appear in the new
    columns, and later runs fill them directly: the stream goes on from its checkpoint, so
    no file is read twice and rows keep their ``ingestion_date``. Text that does not fit
    the type stays rescued. Run it between two ingestion runs.

    Readers see the columns before the stream's schema is widened. A run that stops in
    between leaves a table that reads right, and can be repeated.
    """
    spec = FEEDS[feed]
    if spec.fmt not in (JSON_LINES, JSON_ARRAY):
        raise ValueError(f"{feed} is not a JSON feed: its fields have no names to promote")
    vdir = wh.current_version(BRONZE, feed)
    if vdir is None:
        raise FileNotFoundError(f"bronze table {feed} does not exist")
    schema_dir = f"{wh.schema_dir(feed)}/{vdir.rsplit('/', 1)[1]}"
    stored = load_schema(wh.spark, schema_dir)
    new = {name: sql_type for name, sql_type in fields.items() if name not in stored.names}
    if not new:
        return []
    columns = {spec.renames.get(name, name): [name, sql_type] for name, sql_type in new.items()}
    promoted = json.loads(read_text(wh.spark, f"{vdir}/{PROMOTED}") or "{}") | columns
    visible = wh.read_version(vdir).schema
    write_text(wh.spark, f"{vdir}/{PROMOTED}", json.dumps(promoted))
    at = visible.names.index(RESCUED)
    added = [StructField(column, DataType.fromDDL(sql_type)) for column, (_, sql_type) in columns.items()
             if column not in visible.names]
    wh.publish(vdir, StructType(visible.fields[:at] + added + visible.fields[at:]))
    store_schema(wh.spark, schema_dir, StructType(
        stored.fields + [StructField(name, DataType.fromDDL(sql_type)) for name, sql_type in new.items()]))
    return list(new)
