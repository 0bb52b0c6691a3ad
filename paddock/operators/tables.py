"""Versioned tables on plain Parquet.

Parquet has no transaction log, so every replace of a table writes a new
version folder beside the old one and publishes it by writing a small marker
file once the data is complete. Readers take the newest published version, so a
half-written rewrite is never seen, and a job that fails leaves the previous
version in place. Streaming sinks are version folders too: the stream's own
``_spark_metadata`` log keeps each micro-batch atomic, and the version is
published after its first successful run.

Layout: ``<root>/<layer>/<table>/v<NNNNNNNNNN>/`` with a ``_PUBLISHED`` marker
that holds the schema as JSON. A ``_DROPPED`` marker in a newer version hides
all older ones, which is how a table is dropped without deleting its files. A job that
continues from the last version says in ``_COVERED`` what that one was made from.

A stream's files cannot be rewritten while the stream appends to them, so corrections
are kept beside them and applied on reading: ``withdrawn`` lists source files whose rows
no reader sees, and ``_PROMOTED`` names rescued fields that have become columns. Whatever
rewrites the table, such as a compaction, makes them part of the data.

Files are deleted only if the same ``Warehouse`` object has written them; what an earlier
run left behind is reported, and whoever runs the job decides about it.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.files import SOURCE_FILE_COL
from paddock.sources.rescue import promote_fields

PUBLISHED = "_PUBLISHED"
DROPPED = "_DROPPED"
COVERED = "_COVERED"
STREAM_LOG = "_spark_metadata"
PROMOTED = "_PROMOTED"
WITHDRAWN = "withdrawn"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _jpath(spark: SparkSession, path: str):
    jvm = spark._jvm
    jp = jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()), jp


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jp = _jpath(spark, path)
    return bool(fs.exists(jp))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_dir, length) of the entries of a folder; empty if it is absent."""
    fs, jp = _jpath(spark, path)
    if not fs.exists(jp):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory()), int(st.getLen()))
            for st in fs.listStatus(jp)]


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds at least one data file (stops at the first one)."""
    fs, jp = _jpath(spark, path)
    if not fs.exists(jp):
        return False
    it = fs.listFiles(jp, False)
    while it.hasNext():
        if not it.next().getPath().getName().startswith((".", "_")):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jp = _jpath(spark, path)
    out = fs.create(jp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jp = _jpath(spark, path)
    if not fs.exists(jp):
        return None
    stream = fs.open(jp)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of every Parquet data file below ``path``."""
    fs, jp = _jpath(spark, path)
    if not fs.exists(jp):
        return []
    it = fs.listFiles(jp, True)
    out = []
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        name = p.getName()
        parent = p.getParent().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")) \
                and not parent.startswith("_"):
            out.append((p.toString(), int(st.getLen())))
    return out


def target_file_count(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files needed so that each holds about ``target_bytes``: at least one."""
    return max(1, math.ceil(total_bytes / target_bytes))


class Warehouse:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- locations -----------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint_dir(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/_checkpoints/{layer}.{name}/{version}"

    def schema_dir(self, feed: str) -> str:
        return f"{self.root}/_schemas/{feed}"

    def _versions(self, layer: str, name: str) -> list[str]:
        entries = list_dir(self.spark, self.table_dir(layer, name))
        return sorted(n for n, is_dir, _ in entries if is_dir and n.startswith("v"))

    def new_version(self, layer: str, name: str) -> str:
        """Folder for the next version; versions sort by their number."""
        versions = self._versions(layer, name)
        nxt = int(versions[-1][1:]) + 1 if versions else 1
        return f"{self.table_dir(layer, name)}/v{nxt:010d}"

    def current_version(self, layer: str, name: str) -> str | None:
        """Newest published version folder, or None if absent or dropped."""
        for version in reversed(self._versions(layer, name)):
            vdir = f"{self.table_dir(layer, name)}/{version}"
            names = {n for n, _, _ in list_dir(self.spark, vdir)}
            if DROPPED in names:
                return None
            if PUBLISHED in names:
                return vdir
        return None

    def latest_version(self, layer: str, name: str) -> str | None:
        """Newest version folder whether published or not (a live stream sink)."""
        versions = self._versions(layer, name)
        if not versions:
            return None
        vdir = f"{self.table_dir(layer, name)}/{versions[-1]}"
        if DROPPED in {n for n, _, _ in list_dir(self.spark, vdir)}:
            return None
        return vdir

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def published_versions(self, layer: str, name: str) -> list[str]:
        """Published version folders since the table was last dropped, oldest first."""
        found = []
        for version in self._versions(layer, name):
            vdir = f"{self.table_dir(layer, name)}/{version}"
            names = {n for n, _, _ in list_dir(self.spark, vdir)}
            if DROPPED in names:
                found = []
            elif PUBLISHED in names:
                found.append(vdir)
        return found

    # -- deleting ------------------------------------------------------
    def claim(self, path: str) -> str:
        """Note that this object is about to write a folder that does not exist yet."""
        if not path_exists(self.spark, path):
            self._written.add(path)
        return path

    def wrote(self, path: str) -> bool:
        return path in self._written

    def remove(self, path: str) -> bool:
        """Delete a folder if this object has written it; whether it did."""
        if not self.wrote(path):
            return False
        fs, jp = _jpath(self.spark, path)
        fs.delete(jp, True)
        self._written.discard(path)
        return True

    def expire_versions(self, layer: str, name: str, keep: int = 2) -> list[str]:
        """Delete all but the last ``keep`` published versions; returns those it must leave.

        Left are versions that another run has written (see ``remove``). The current version
        and live stream sinks are never deleted.
        """
        if keep < 1:
            raise ValueError("the current version has to stay")
        left = []
        for vdir in self.published_versions(layer, name)[:-keep]:
            if path_exists(self.spark, f"{vdir}/{STREAM_LOG}"):
                continue
            if not self.remove(vdir):
                left.append(vdir)
        return left

    # -- publishing ----------------------------------------------------
    def publish(self, version_dir: str, schema: StructType) -> None:
        write_text(self.spark, f"{version_dir}/{PUBLISHED}", schema.json())

    def drop(self, layer: str, name: str) -> None:
        """Hide every version of the table; the files stay where they are."""
        if not self._versions(layer, name):
            return
        vdir = self.new_version(layer, name)
        write_text(self.spark, f"{vdir}/{DROPPED}", "")

    def create_if_absent(self, layer: str, name: str, schema: StructType) -> str:
        """Create an empty table of ``schema`` unless one is already published."""
        current = self.current_version(layer, name)
        if current is not None:
            return current
        vdir = self.claim(self.new_version(layer, name))
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(vdir)
        self.publish(vdir, schema)
        return vdir

    def overwrite(self, df: DataFrame, layer: str, name: str, *,
                  partition_by: list[str] | None = None,
                  cluster_by: list[str | Column] | None = None,
                  num_files: int | None = None, covers: dict | None = None) -> str:
        """Replace the table's content with ``df`` as a new published version.

        ``partition_by`` lays rows out in one folder per value (use it for
        columns of bounded cardinality). ``cluster_by`` range-partitions and sorts
        by the columns instead, so each file covers its own key range and Parquet
        statistics let readers skip files; this is the layout for keys that
        grow with the data. ``num_files`` fixes the number of output files. ``covers`` says
        what the new version was made from, for ``covered`` to return.
        """
        vdir = self.claim(self.new_version(layer, name))
        out = df
        if cluster_by:
            if num_files:
                out = out.repartitionByRange(num_files, *cluster_by)
            else:
                out = out.repartitionByRange(*cluster_by)
            out = out.sortWithinPartitions(*cluster_by)
        elif partition_by:
            if num_files:
                out = out.repartition(num_files, *partition_by)
            else:  # adaptive execution may split a value that is larger than others
                out = out.hint("rebalance", *[F.col(c) for c in partition_by])
        elif num_files:
            out = out.repartition(num_files)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(vdir)
        if covers is not None:
            write_text(self.spark, f"{vdir}/{COVERED}", json.dumps(covers))
        self.publish(vdir, df.schema)
        return vdir

    # -- correcting ----------------------------------------------------
    def withdrawal_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/{WITHDRAWN}"

    def withdraw_files(self, layer: str, name: str, files: list[str]) -> list[str]:
        """Hide the rows of these source files from now on; returns those not hidden before.

        The record belongs to the table, so it outlasts reloads and holds for files that
        are ingested later.
        """
        folder = self.withdrawal_dir(layer, name)
        records = [n for n, _, _ in list_dir(self.spark, folder) if n.endswith(".json")]
        known = set()
        if records:
            record = self._withdrawn(folder).where(F.col("withdrawn_file").isin(files))
            known = {r["withdrawn_file"] for r in record.collect()}
        new = sorted(set(files) - known)
        if new:
            at = dt.datetime.now(dt.timezone.utc).isoformat()
            lines = [json.dumps({"withdrawn_file": f, "withdrawn_at": at}) for f in new]
            write_text(self.spark, f"{folder}/{len(records) + 1:010d}.json", "\n".join(lines))
        return new

    def _withdrawn(self, folder: str) -> DataFrame:
        return self.spark.read.schema("withdrawn_file string, withdrawn_at timestamp").json(folder)

    def corrected(self, df: DataFrame, vdir: str, withdrawn: bool = False) -> DataFrame:
        """Stored rows of a version as readers see them, or the ``withdrawn`` ones instead."""
        promoted = read_text(self.spark, f"{vdir}/{PROMOTED}")
        if promoted:
            df = promote_fields(df, json.loads(promoted))
        folder = f"{vdir.rsplit('/', 1)[0]}/{WITHDRAWN}"
        if not path_exists(self.spark, folder):
            return df.limit(0) if withdrawn else df
        return df.join(self._withdrawn(folder), F.col(SOURCE_FILE_COL) == F.col("withdrawn_file"),
                       "left_semi" if withdrawn else "left_anti")

    # -- reading -------------------------------------------------------
    def covered(self, layer: str, name: str) -> dict | None:
        """What the current version was made from, if it says so."""
        current = self.current_version(layer, name)
        text = read_text(self.spark, f"{current}/{COVERED}") if current else None
        return json.loads(text) if text else None

    def read_version(self, vdir: str, withdrawn: bool = False) -> DataFrame:
        text = read_text(self.spark, f"{vdir}/{PUBLISHED}")
        if text:
            schema = StructType.fromJson(json.loads(text))
            df = self.spark.read.schema(schema).parquet(vdir)
            df = df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
        else:
            df = self.spark.read.parquet(vdir)
        return self.corrected(df, vdir, withdrawn)

    def read(self, layer: str, name: str) -> DataFrame:
        vdir = self.current_version(layer, name)
        if vdir is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        return self.read_version(vdir)

    def register_views(self, tables: dict[str, list[str]] | None = None) -> list[str]:
        """Let SQL name the current versions as ``<layer>_<table>``; returns these names.

        ``tables`` lists tables by layer; by default all published ones are registered.
        """
        if tables is None:
            layers = [n for n, is_dir, _ in list_dir(self.spark, self.root) if is_dir and not n.startswith("_")]
            tables = {layer: [n for n, is_dir, _ in list_dir(self.spark, f"{self.root}/{layer}")
                              if is_dir and self.exists(layer, n)] for layer in layers}
        views = []
        for layer, names in tables.items():
            for name in names:
                views.append(f"{layer}_{name}")
                self.read(layer, name).createOrReplaceTempView(f"`{views[-1]}`")
        return views
