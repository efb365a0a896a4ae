"""Streaming jobs over landing folders of the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.operators import history
from trainyard.operators.parse import parse_lines
from trainyard.schemas import DATASET_KEY, POSITION_COLUMNS, TABLES
from trainyard.session import materialize
from trainyard.sources import run_tables


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``table`` rows from Parquet files landing at ``source``."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(query_builder, checkpoint: str, name: str):
    """Start a stream that processes everything available now, then wait for it."""
    q = (query_builder.option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- line counts

def dataset_line_counts_stream(lines: DataFrame) -> DataFrame:
    """Running per-dataset counts of all, blank and bad lines (stateful aggregation)."""
    p = parse_lines(lines, keep_blank=True)
    return p.groupBy(*DATASET_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("blank")).alias("n_blank"),
        F.count_if(~F.col("blank") & ~F.coalesce(F.col("ok"), F.lit(False))).alias("n_bad"))


def run_line_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain line counts in ``out``; the state lives in ``checkpoint``.

    Each micro-batch writes the rows whose counts changed (update mode) to its
    own folder; the current counts are the latest row per dataset.
    """
    counts = dataset_line_counts_stream(read_stream(spark, source, "dataset_lines",
                                                    max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{out}/batch={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(write),
                  checkpoint, "line_counts")
    return current_line_counts(spark, out)


def current_line_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts per dataset written by the line-count stream."""
    schema = ("user_id string, split string, name string, n_lines bigint, n_blank bigint, "
              "n_bad bigint, version bigint, batch bigint")
    rows = spark.read.schema(schema).parquet(out)
    latest = rows.groupBy(*DATASET_KEY).agg(F.max(F.struct(
        "version", "n_lines", "n_blank", "n_bad")).alias("_l"))
    return latest.select(*DATASET_KEY, "_l.n_lines", "_l.n_blank", "_l.n_bad")


# ------------------------------------------------------------------ quarantine

QUARANTINE_COLUMNS = [*POSITION_COLUMNS, "value", "reason"]


def run_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Split landing lines into ``out/quarantine`` (bad) and ``out/parsed`` (good).

    Blank lines go to neither.  Each batch is parsed once and written to both
    outputs under its batch id, so a replayed batch replaces its own files.
    Parsed lines are stored in between: tasks then read splits of files, whose
    size has a limit, where a cached partition is as large as what landed.
    """
    parsed = parse_lines(read_stream(spark, source, "dataset_lines", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        raw = F.when(~F.col("ok"), F.col("value")).alias("value")
        batch = materialize(batch.select(*POSITION_COLUMNS, raw, "label", "x", "width", "ok", "error"), "parsed-batch")
        (batch.where(~F.col("ok"))
         .select(*POSITION_COLUMNS, "value", F.col("error").alias("reason"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        (batch.where(F.col("ok"))
         .select(*POSITION_COLUMNS, "label", "x", "width")
         .write.mode("overwrite").parquet(f"{out}/parsed/batch={batch_id}"))

    run_available(parsed.writeStream.foreachBatch(write), checkpoint, "quarantine")
    return f"{out}/quarantine", f"{out}/parsed"


# --------------------------------------------------------------------- scoring

def run_scoring(spark: SparkSession, source: str, centers: DataFrame, out: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Score landing lines with one fixed 2-means model (``c0``, ``c1`` arrays).

    Lines that parse and have the model's width go to ``out/scored`` with
    their cluster; the others go to ``out/rejected`` with their position and
    reason.  The model is two centres, so it is passed as literal arrays.
    """
    model = centers.select("c0", "c1").first()
    c0 = F.array(*[F.lit(float(v)) for v in model["c0"]])
    c1 = F.array(*[F.lit(float(v)) for v in model["c1"]])
    width = len(model["c0"])
    parsed = parse_lines(read_stream(spark, source, "dataset_lines", max_files_per_trigger))
    fits = F.col("ok") & (F.col("width") == width)
    from trainyard.operators.kmeans import assign

    scored = parsed.withColumn(
        "cluster", F.when(fits, assign("x", c0, c1)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.select(*POSITION_COLUMNS, "cluster", "error"), "scored-batch")
        (batch.where(F.col("cluster").isNotNull())
         .select(*POSITION_COLUMNS, F.col("cluster").cast("int"))
         .write.mode("overwrite").parquet(f"{out}/scored/batch={batch_id}"))
        (batch.where(F.col("cluster").isNull())
         .select(*POSITION_COLUMNS,
                 F.coalesce(F.col("error"), F.lit("width differs from the model")).alias("reason"))
         .write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}"))

    run_available(scored.writeStream.foreachBatch(write), checkpoint, "scoring")
    return f"{out}/scored", f"{out}/rejected"


# -------------------------------------------------------------- run tables

def _keep_run_tables(stream: DataFrame, models: DataFrame, tasks: DataFrame, out: str, checkpoint: str,
                     name: str, change) -> tuple[str, str]:
    """Run ``change(batch, tables, version)`` for each batch on run tables that start as ``models`` and ``tasks``."""
    tables = {"model": f"{out}/model_runs", "task": f"{out}/task_runs"}
    first = {"model": models, "task": tasks}

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            for kind, table in tables.items():
                run_tables.store_runs(first[kind], table, kind)
        batch = batch.persist()
        change(batch, tables, batch_id + 1)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), checkpoint, name)
    for kind, table in tables.items():
        if not run_tables.is_stored(models.sparkSession, table):  # nothing has landed yet
            run_tables.store_runs(first[kind], table, kind)
    return tables["model"], tables["task"]


def run_outcome_merge(spark: SparkSession, source: str, models: DataFrame, tasks: DataFrame,
                      out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Keep model and task runs current from a stream of worker reports.

    The tables below ``out`` start as ``models`` and ``tasks``. Every run keeps
    the report that decided its state, so the result does not depend on
    batching, order or repeats, and a batch rewrites only the parts of the
    tables that hold its runs. Read them with ``run_tables.read_runs``.
    """
    def change(batch: DataFrame, tables: dict[str, str], version: int) -> None:
        for kind, table in tables.items():
            run_tables.merge_reports(batch, table, kind, version)

    reports = read_stream(spark, source, "run_outcomes", max_files_per_trigger)
    return _keep_run_tables(reports, models, tasks, out, checkpoint, "outcome_merge", change)


def run_submission_recorder(spark: SparkSession, source: str, models: DataFrame, tasks: DataFrame,
                            out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Append each submission once to the run tables, as a queued model or task run.

    The tables below ``out`` start as ``models`` and ``tasks``; a task is
    recorded if its model succeeded in ``models``. Duplicate deliveries are
    dropped by a stateful ``dropDuplicates`` on the submission id (the state
    lives in the checkpoint, so a copy arriving in a later batch, or after a
    restart, is still recognised), and an id that a table holds is not added
    again. Stored runs are not rewritten.
    """
    def change(batch: DataFrame, tables: dict[str, str], version: int) -> None:
        run_tables.add_runs(history.model_runs_from_submissions(batch), tables["model"], "model", version)
        run_tables.add_runs(history.task_runs_from_submissions(batch, models), tables["task"], "task", version)

    subs = read_stream(spark, source, "submissions", max_files_per_trigger).dropDuplicates(["submission_id"])
    return _keep_run_tables(subs, models, tasks, out, checkpoint, "submissions", change)


def recorded_runs(spark: SparkSession, model_table: str, task_table: str) -> DataFrame:
    """All runs the submission stream has recorded: kind, run_id, user_id, dataset, comment."""
    m = run_tables.read_added_runs(spark, model_table, "model")
    t = run_tables.read_added_runs(spark, task_table, "task")
    return (m.select(F.lit("model").alias("kind"), F.col("model_id").alias("run_id"), "user_id",
                     F.col("train_dataset").alias("dataset"), "comment")
            .unionByName(t.select(F.lit("task").alias("kind"), F.col("task_id").alias("run_id"),
                                  "user_id", F.col("input_dataset").alias("dataset"), "comment")))
