"""Run tables that streams keep current: stored in parts by run id, changed part by part.

Layout::

    <table>/version=<n>/part=<i>-of-<parts>/        all runs of a part, as of this version
    <table>/version=<n>/part=<i>-of-<parts>-more/   runs that this version adds to the part

A run's id decides its part. A version holds only what it changes: the parts
with newly reported runs, or new runs alone. The current table is each part's
newest full copy and what was added after it, so a small batch leaves most
files as they are.

Version 0 is the table at the start, and a stream's batch ``n`` writes version
``n + 1`` from the versions before it. A batch that is repeated after a crash
therefore replaces its own incomplete files and applies nothing twice. Each
table has one writing stream.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainyard.schemas import MODEL_RUNS, TASK_RUNS

#: A part begins with at most about so many runs, unless the table is small.
PART_ROWS = 1_000_000
LEAST_PARTS = 16

#: Schema, id column and path column of each kind of run.
KINDS = {"model": (MODEL_RUNS, "model_id", "model_path"), "task": (TASK_RUNS, "task_id", "result_path")}

# Beside its own columns a run keeps the report that decided its state, and
# the path that it had before any report.
_REPORT = T.StructType([
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("artifact_path", T.StringType()),
])
_STATE = [T.StructField("report", _REPORT), T.StructField("path_before", T.StringType())]

_FOLDER = re.compile(r"/(version=(\d+)/part=(\d+)-of-(\d+)(-more)?)/[^/]+$")


def _folders(spark: SparkSession, table: str, before: int | None = None) -> tuple[dict[int, list[str]], int]:
    """The current folders of each part (as of the versions below ``before``), and the number of parts."""
    try:
        files = spark.read.schema("version long").parquet(table).inputFiles()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    found = {m.groups() for m in map(_FOLDER.search, files) if m}
    found = sorted((int(version), more is not None, int(part), int(parts), folder)
                   for folder, version, part, parts, more in found)
    current: dict[int, list[str]] = {}
    for version, more, part, _, folder in found:
        if before is None or version < before:
            current[part] = [*current.get(part, []), folder] if more else [folder]
    return current, found[0][3] if found else LEAST_PARTS


def _part(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _write(runs: DataFrame, table: str, key: str, parts: int, version: int, more: bool = False) -> None:
    name = F.concat(_part(key, parts).cast("string"), F.lit(f"-of-{parts}{'-more' if more else ''}"))
    (runs.withColumn("part", name).repartition("part")
     .write.mode("overwrite").partitionBy("part").parquet(f"{table}/version={version}"))


def _with_state(runs: DataFrame, kind: str) -> DataFrame:
    schema, _, path = KINDS[kind]
    return runs.select(*schema.names, F.lit(None).cast(_REPORT).alias("report"), F.col(path).alias("path_before"))


def _read(spark: SparkSession, table: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders])


def is_stored(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` holds any run."""
    return bool(_folders(spark, table)[0])


def store_runs(runs: DataFrame, table: str, kind: str, part_rows: int = PART_ROWS) -> None:
    """Write ``runs`` (kind ``model`` or ``task``) as version 0 of ``table``."""
    parts = max(LEAST_PARTS, -(-runs.count() // part_rows))
    _write(_with_state(runs, kind), table, KINDS[kind][1], parts, version=0)


def read_runs(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The current rows of ``table``, with the columns of a run table."""
    folders, _ = _folders(spark, table)
    return _read(spark, table, [f for part in folders.values() for f in part], KINDS[kind][0])


def read_added_runs(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The rows that ``add_runs`` has added to a table that no report has changed since."""
    folders, _ = _folders(spark, table)
    return _read(spark, table, [f for part in folders.values() for f in part if f.endswith("-more")], KINDS[kind][0])


def _touched(rows: DataFrame, key: str, folders: dict[int, list[str]], parts: int) -> list[str]:
    """The current folders of the parts that the ids of ``rows`` belong to."""
    found = rows.select(_part(key, parts).alias("part")).distinct().collect()
    return [f for row in found for f in folders.get(row.part, [])]


def merge_reports(reports: DataFrame, table: str, kind: str, version: int) -> None:
    """Apply worker reports to the runs of ``table``; only parts with a reported run are written.

    The latest report of a run decides its state (ties: larger end time, then
    larger status), whichever batch it came in. A success also sets the path;
    after a failure the run has the path it had before any report. Reports
    without an id or on unknown runs change nothing.
    """
    schema, key, path = KINDS[kind]
    spark = reports.sparkSession
    folders, parts = _folders(spark, table, before=version)
    best = (reports.where((F.col("kind") == kind) & F.col(key).isNotNull())
            .groupBy(key).agg(F.max(F.struct(*_REPORT.names)).alias("_new")))
    full = T.StructType([*schema.fields, *_STATE])
    known = _read(spark, table, _touched(best, key, folders, parts), T.StructType([schema[key]]))
    best = best.join(known, key, "left_semi").persist()
    runs = _read(spark, table, _touched(best, key, folders, parts), full).join(best, key, "left")
    runs = runs.withColumn("report", F.greatest("report", "_new"))
    reported = F.col("report").isNotNull()
    now = {
        "status": F.when(reported, F.col("report.status")).otherwise(F.col("status")),
        "ended_at": F.when(reported, F.col("report.ended_at")).otherwise(F.col("ended_at")),
        path: F.when(F.col("report.status") == 1, F.col("report.artifact_path")).otherwise(F.col("path_before")),
    }
    _write(runs.select(*[now.get(c, F.col(c)).alias(c) for c in full.names]), table, key, parts, version)
    best.unpersist()


def add_runs(new: DataFrame, table: str, kind: str, version: int) -> None:
    """Add the runs of ``new`` whose id ``table`` does not hold; no stored file is read whole or rewritten."""
    schema, key, _ = KINDS[kind]
    spark = new.sparkSession
    folders, parts = _folders(spark, table, before=version)
    known = _read(spark, table, _touched(new, key, folders, parts), T.StructType([schema[key]]))
    _write(_with_state(new.join(known, key, "left_anti"), kind), table, key, parts, version, more=True)
