"""Streaming jobs run over a table: the stream reads the table's files as they
are, processes everything available, and the job returns the sink's contents.

The source is the table's own Parquet path.  The glob ``parque[t]`` matches
exactly ``<name>.parquet`` whether it is one file or a folder of files, which
a streaming file source needs (it accepts folders and globs, not a lone file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.operators import kmeans
from trainyard.operators.history import run_states
from trainyard.operators.partials import rows_of
from trainyard.plans.models import TRAIN_KEY
from trainyard.schemas import POSITION_COLUMNS
from trainyard.session import materialize, new_work_dir
from trainyard.sources.run_tables import read_runs
from trainyard.sources.tables import read_lines, read_table
from trainyard.streaming import jobs


def _record_submissions_sql() -> str:
    from trainyard.plans.history import (RECORD_MODEL_SUBMISSIONS_SQL,
                                         RECORD_TASK_SUBMISSIONS_SQL)

    return f"""
SELECT 'model' AS kind, model_id AS run_id, user_id, train_dataset AS dataset, comment
FROM ({RECORD_MODEL_SUBMISSIONS_SQL})
UNION ALL
SELECT 'task', task_id, user_id, input_dataset, comment FROM ({RECORD_TASK_SUBMISSIONS_SQL})
"""


# DuckDB statement of the runs the submission stream records, used to test it.
RECORDED_SUBMISSIONS_SQL = _record_submissions_sql()


def stream_source(root: str, name: str) -> str:
    """The streaming source path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_dataset_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-dataset line, blank and bad counts kept up to date as lines land."""
    work = new_work_dir(spark, "line-counts")
    return jobs.run_line_counts(spark, stream_source(root, "dataset_lines"), f"{work}/out",
                                f"{work}/checkpoint")


def stream_quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable lines diverted to a quarantine table as they land."""
    work = new_work_dir(spark, "quarantine-stream")
    bad, _ = jobs.run_quarantine(spark, stream_source(root, "dataset_lines"), f"{work}/out",
                                 f"{work}/checkpoint")
    schema = ("user_id string, split string, name string, chunk int, line_no bigint, "
              "value string, reason string, batch bigint")
    return spark.read.schema(schema).parquet(bad).drop("batch")


def largest_clean_training_model(lines: DataFrame, batch: int = 8) -> DataFrame | None:
    """2-means centres of the largest clean training dataset (ties: smallest owner, name).

    Training datasets are ranked by line count without parsing anything;
    only the leading candidates are parsed and checked, so the usual case
    parses a few datasets rather than the whole store. Each further look takes
    eight times as many, so there are few looks at any size. None if no
    dataset qualifies.
    """
    from trainyard.plans.models import parsed_training_rows, training_datasets

    train = lines.where(F.col("split") == "train")
    ranked = (train.groupBy(*TRAIN_KEY).agg(F.count(F.lit(1)).alias("_lines"))
              .orderBy(F.desc("_lines"), "user_id", "name"))
    offset = 0
    while True:
        candidates = materialize(ranked.offset(offset).limit(batch), "model-candidates")
        if candidates.isEmpty():
            return None
        parsed = parsed_training_rows(rows_of(lines, candidates, TRAIN_KEY))
        best = (training_datasets(parsed).where("clusterable").join(candidates, TRAIN_KEY)
                .orderBy(F.desc("_lines"), "user_id", "name").first())
        if best is not None:
            rows = parsed.where((F.col("user_id") == best["user_id"]) & (F.col("name") == best["name"]))
            return kmeans.fit_two_means(kmeans.weighted_points(rows, TRAIN_KEY), TRAIN_KEY)
        offset, batch = offset + batch, batch * 8


def stream_score_dataset_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines scored with one fixed 2-means model; rejected lines go to a side output.

    Without a training dataset that can be clustered there is no model, and no line is scored.
    """
    work = new_work_dir(spark, "score-stream")
    schema = ("user_id string, split string, name string, chunk int, line_no bigint, "
              "cluster int, batch bigint")
    centers = largest_clean_training_model(read_lines(spark, root))
    if centers is None:
        return spark.createDataFrame([], schema).drop("batch")
    scored, _ = jobs.run_scoring(spark, stream_source(root, "dataset_lines"), centers,
                                 f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(schema).parquet(scored).drop("batch").select(*POSITION_COLUMNS,
                                                                          "cluster")


def stream_merge_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Run states kept current from the stream of worker reports."""
    work = new_work_dir(spark, "outcome-stream")
    models, tasks = read_table(spark, root, "model_runs"), read_table(spark, root, "task_runs")
    m_out, t_out = jobs.run_outcome_merge(spark, stream_source(root, "run_outcomes"), models,
                                          tasks, f"{work}/out", f"{work}/checkpoint")
    return run_states(read_runs(spark, m_out, "model"), read_runs(spark, t_out, "task"))


def stream_record_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions appended once each to the run tables as they arrive; returns the appended runs."""
    work = new_work_dir(spark, "submission-stream")
    models, tasks = read_table(spark, root, "model_runs"), read_table(spark, root, "task_runs")
    m_out, t_out = jobs.run_submission_recorder(spark, stream_source(root, "submissions"), models, tasks,
                                                f"{work}/out", f"{work}/checkpoint")
    return jobs.recorded_runs(spark, m_out, t_out)
