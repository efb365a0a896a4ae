"""Jobs over the run history: reports, audits and table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.operators import history, reports
from trainyard.schemas import DATASET_KEY
from trainyard.session import new_work_dir
from trainyard.sources.tables import read_table

# DuckDB statements of what each report returns, used to test the jobs.
RESULT_PROVENANCE_SQL = """
SELECT t.task_id, t.result_path, t.input_dataset, t.model_id,
       m.algorithm AS model_algorithm, m.train_dataset AS model_train_dataset,
       m.status AS model_status, m.model_path
FROM task_runs t LEFT JOIN model_runs m ON m.model_id = t.model_id
WHERE t.status = 1
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT user_id FROM dataset_lines UNION SELECT user_id FROM model_runs
           UNION SELECT user_id FROM task_runs),
d AS (SELECT user_id, count(DISTINCT (split, name)) AS n_datasets, count(*) AS n_lines
      FROM dataset_lines GROUP BY user_id),
m AS (SELECT user_id, count(*) AS n_models, count(*) FILTER (WHERE status = 1) AS n_models_ok
      FROM model_runs GROUP BY user_id),
t AS (SELECT user_id, count(*) AS n_tasks, count(*) FILTER (WHERE status = 1) AS n_tasks_ok
      FROM task_runs GROUP BY user_id)
SELECT u.user_id, coalesce(n_datasets, 0) AS n_datasets, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_models, 0) AS n_models, coalesce(n_models_ok, 0) AS n_models_ok,
       coalesce(n_tasks, 0) AS n_tasks, coalesce(n_tasks_ok, 0) AS n_tasks_ok
FROM u LEFT JOIN d ON d.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN m ON m.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN t ON t.user_id IS NOT DISTINCT FROM u.user_id
"""

LATEST_MODEL_PER_DATASET_SQL = """
SELECT user_id, train_dataset, algorithm, model_id, ended_at, model_path, n_succeeded FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, train_dataset, algorithm
                               ORDER BY ended_at DESC, model_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, train_dataset, algorithm) AS n_succeeded
  FROM model_runs WHERE status = 1 AND ended_at IS NOT NULL) WHERE rn = 1
"""

ALGORITHM_OUTCOME_COUNTS_SQL = """
WITH r AS (SELECT 'model' AS kind, algorithm, status FROM model_runs
           UNION ALL SELECT 'task', algorithm, status FROM task_runs)
SELECT kind, algorithm,
       count(*) FILTER (WHERE status = 0) AS n_running,
       count(*) FILTER (WHERE status = 1) AS n_succeeded,
       count(*) FILTER (WHERE status = 2) AS n_failed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN (0, 1, 2)) AS n_other,
       coalesce(algorithm IN ('KMeans', 'GaussianMixture', 'LogisticRegression',
                              'DecisionTree', 'RandomForest'), false) AS known
FROM r GROUP BY kind, algorithm
"""

RUN_INTEGRITY_ISSUES_SQL = """
WITH r AS (SELECT 'model' AS kind, model_id AS run_id, status, model_path AS path,
                  submitted_at, ended_at FROM model_runs
           UNION ALL SELECT 'task', task_id, status, result_path, submitted_at, ended_at
           FROM task_runs)
SELECT kind, run_id, 'path_without_success' AS issue FROM r
  WHERE path IS NOT NULL AND status IS DISTINCT FROM 1
UNION ALL SELECT kind, run_id, 'success_without_path' FROM r WHERE status = 1 AND path IS NULL
UNION ALL SELECT kind, run_id, 'end_before_submit' FROM r WHERE ended_at < submitted_at
UNION ALL SELECT kind, run_id, 'queued_with_end' FROM r WHERE status = 0 AND ended_at IS NOT NULL
UNION ALL SELECT kind, run_id, 'finished_without_end' FROM r
  WHERE status IN (1, 2) AND ended_at IS NULL
UNION ALL SELECT kind, run_id, 'unknown_status' FROM r
  WHERE status IS NULL OR status NOT IN (0, 1, 2)
"""

ORPHAN_TASKS_SQL = """
SELECT t.task_id, t.model_id, t.user_id, t.status,
       CASE WHEN m.model_id IS NULL THEN 'missing_model' ELSE 'model_not_succeeded' END AS problem
FROM task_runs t LEFT JOIN model_runs m ON m.model_id = t.model_id
WHERE m.model_id IS NULL OR m.status IS DISTINCT FROM 1
"""

STALE_QUEUED_RUNS_SQL = """
WITH r AS (SELECT 'model' AS kind, model_id AS run_id, user_id, algorithm, submitted_at, status
           FROM model_runs
           UNION ALL SELECT 'task', task_id, user_id, algorithm, submitted_at, status
           FROM task_runs),
a AS (SELECT max(submitted_at) AS as_of FROM r)
SELECT kind, run_id, user_id, algorithm, submitted_at,
       date_diff('second', submitted_at, as_of) / 3600.0 AS waiting_hours
FROM r, a
WHERE status = 0 AND date_diff('second', submitted_at, as_of) > 86400
"""

MISSING_TRAIN_DATASETS_SQL = """
WITH t AS (SELECT DISTINCT user_id, name FROM dataset_lines WHERE split = 'train')
SELECT m.model_id, m.user_id, m.train_dataset, m.status,
       EXISTS (SELECT 1 FROM t WHERE t.user_id = m.user_id
               AND lower(trim(t.name, ' \t\r\n')) = lower(trim(m.train_dataset, ' \t\r\n')))
         AS near_match
FROM model_runs m
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = m.user_id AND t.name = m.train_dataset)
"""

RUN_DURATION_STATS_SQL = """
WITH r AS (SELECT 'model' AS kind, algorithm, status, submitted_at, ended_at FROM model_runs
           UNION ALL SELECT 'task', algorithm, status, submitted_at, ended_at FROM task_runs),
d AS (SELECT kind, algorithm, status, date_diff('second', submitted_at, ended_at) AS s FROM r
      WHERE status IN (1, 2) AND submitted_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT kind, algorithm, status, count(*) AS n_runs, count(*) FILTER (WHERE s < 0) AS n_negative,
       min(s) FILTER (WHERE s >= 0) AS min_s, max(s) FILTER (WHERE s >= 0) AS max_s,
       avg(s) FILTER (WHERE s >= 0) AS mean_s
FROM d GROUP BY kind, algorithm, status
"""

DAILY_RUN_COUNTS_SQL = """
WITH r AS (SELECT 'model' AS kind, submitted_at, status FROM model_runs
           UNION ALL SELECT 'task', submitted_at, status FROM task_runs)
SELECT kind, CAST(submitted_at AS DATE) AS day,
       CASE status WHEN 0 THEN 'running' WHEN 1 THEN 'succeeded' ELSE 'failed' END AS status_label,
       count(*) AS n_runs
FROM r GROUP BY ALL
"""

QUEUE_BACKLOG_PER_USER_SQL = """
WITH r AS (SELECT 'model' AS kind, user_id, submitted_at FROM model_runs WHERE status = 0
           UNION ALL SELECT 'task', user_id, submitted_at FROM task_runs WHERE status = 0)
SELECT user_id, count(*) FILTER (WHERE kind = 'model') AS queued_models,
       count(*) FILTER (WHERE kind = 'task') AS queued_tasks,
       min(submitted_at) AS oldest_queued_at
FROM r GROUP BY user_id
"""

USABLE_RUNS_SQL = """
SELECT model_id, user_id, algorithm, coalesce(category = 1, false) AS needs_test_set
FROM model_runs WHERE status = 1
"""

ARTIFACT_PATHS_SQL = """
WITH r AS (SELECT 'model' AS kind, model_id AS run_id,
                  'store/' || user_id || '/model/' || model_id AS expected,
                  model_path AS recorded FROM model_runs
           UNION ALL SELECT 'task', task_id, 'store/' || user_id || '/result/' || task_id,
                  result_path FROM task_runs)
SELECT kind, run_id, expected, recorded,
       CASE WHEN recorded IS NULL THEN NULL ELSE coalesce(recorded = expected, false) END AS matches
FROM r
"""

COUNT_RUNS_PER_USER_SQL = """
WITH r AS (SELECT user_id, 1 AS m, 0 AS t FROM model_runs
           UNION ALL SELECT user_id, 0, 1 FROM task_runs)
SELECT user_id, sum(m) AS n_models, sum(t) AS n_tasks FROM r
WHERE user_id IS NOT NULL GROUP BY user_id
"""

LOOKUP_RUNS_SQL = """
SELECT model_id, user_id, algorithm, train_dataset, status, model_path FROM model_runs
WHERE model_id IN (SELECT model_id FROM run_outcomes WHERE kind = 'model' AND model_id IS NOT NULL)
"""

RECORD_MODEL_SUBMISSIONS_SQL = """
SELECT DISTINCT submission_id AS model_id, user_id, algorithm, dataset AS train_dataset,
       CASE WHEN comment = '' THEN NULL ELSE comment END AS comment, submitted_at,
       CAST(NULL AS TIMESTAMP) AS ended_at, 0 AS status,
       CASE WHEN algorithm IN ('LogisticRegression', 'DecisionTree', 'RandomForest')
            THEN 1 ELSE 0 END AS category,
       CAST(NULL AS VARCHAR) AS model_path
FROM submissions WHERE kind = 'model'
"""

RECORD_TASK_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM submissions WHERE kind = 'task')
SELECT s.submission_id AS task_id, s.model_id, m.user_id, m.algorithm,
       coalesce(s.dataset, m.train_dataset) AS input_dataset,
       CASE WHEN s.dataset IS NULL OR s.comment = '' THEN NULL ELSE s.comment END AS comment,
       s.submitted_at, CAST(NULL AS TIMESTAMP) AS ended_at, 0 AS status, m.category,
       CASE WHEN s.dataset IS NOT NULL THEN m.model_path END AS model_path,
       CAST(NULL AS VARCHAR) AS result_path
FROM s JOIN model_runs m ON m.model_id = s.model_id AND m.status = 1
"""

MERGE_RUN_OUTCOMES_SQL = """
WITH o AS (SELECT DISTINCT kind, coalesce(model_id, task_id) AS run_id, status, ended_at,
                  artifact_path, reported_at
           FROM run_outcomes WHERE (kind = 'model' AND model_id IS NOT NULL)
                                OR (kind = 'task' AND task_id IS NOT NULL)),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, run_id ORDER BY reported_at DESC,
                                     ended_at DESC, status DESC, artifact_path DESC NULLS LAST) AS rn
        FROM o) WHERE rn = 1),
r AS (SELECT 'model' AS kind, model_id AS run_id, status, ended_at, model_path AS path
      FROM model_runs
      UNION ALL SELECT 'task', task_id, status, ended_at, result_path FROM task_runs)
SELECT r.kind, r.run_id,
       CASE WHEN w.run_id IS NULL THEN r.status ELSE w.status END AS status,
       CASE WHEN w.run_id IS NULL THEN r.ended_at ELSE w.ended_at END AS ended_at,
       CASE WHEN w.run_id IS NOT NULL AND w.status = 1 THEN w.artifact_path ELSE r.path END AS path
FROM r LEFT JOIN w ON w.kind = r.kind AND w.run_id = r.run_id
"""

APPLY_DELETE_REQUESTS_SQL = """
WITH dm AS (SELECT model_id FROM delete_requests WHERE kind = 'model' AND model_id IS NOT NULL),
dt AS (SELECT task_id FROM delete_requests WHERE kind = 'task' AND task_id IS NOT NULL)
SELECT 'model' AS kind, model_id AS run_id FROM model_runs WHERE model_id NOT IN (SELECT * FROM dm)
UNION ALL
SELECT 'task', task_id FROM task_runs
WHERE task_id NOT IN (SELECT * FROM dt) AND model_id NOT IN (SELECT * FROM dm)
"""

REFRESH_MODEL_HISTORY_SQL = f"""
WITH new AS ({RECORD_MODEL_SUBMISSIONS_SQL}),
r AS (SELECT * FROM model_runs
      UNION ALL SELECT * FROM new WHERE model_id NOT IN (SELECT model_id FROM model_runs)),
o AS (SELECT DISTINCT model_id, status, ended_at, artifact_path, reported_at FROM run_outcomes
      WHERE kind = 'model' AND model_id IS NOT NULL),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY reported_at DESC,
                                     ended_at DESC, status DESC, artifact_path DESC NULLS LAST) AS rn
        FROM o) WHERE rn = 1),
u AS (SELECT r.model_id, r.user_id, r.algorithm, r.train_dataset, r.comment, r.submitted_at,
             CASE WHEN w.model_id IS NULL THEN r.ended_at ELSE w.ended_at END AS ended_at,
             CASE WHEN w.model_id IS NULL THEN r.status ELSE w.status END AS status,
             r.category,
             CASE WHEN w.model_id IS NOT NULL AND w.status = 1 THEN w.artifact_path
                  ELSE r.model_path END AS model_path
      FROM r LEFT JOIN w ON w.model_id = r.model_id)
SELECT * FROM u WHERE model_id NOT IN (
  SELECT model_id FROM delete_requests WHERE kind = 'model' AND model_id IS NOT NULL)
"""

REJECTED_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM submissions),
d AS (SELECT DISTINCT user_id, split, name FROM dataset_lines)
SELECT s.submission_id, s.kind,
  CASE WHEN s.kind = 'model' THEN
         CASE WHEN s.algorithm IS NULL OR s.algorithm NOT IN ('KMeans', 'GaussianMixture',
                   'LogisticRegression', 'DecisionTree', 'RandomForest') THEN 'unknown_algorithm'
              WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = s.user_id AND d.split = 'train'
                               AND d.name = s.dataset) THEN 'missing_dataset' END
       ELSE
         CASE WHEN m.model_id IS NULL THEN 'unknown_model'
              WHEN m.status IS DISTINCT FROM 1 THEN 'model_not_succeeded'
              WHEN s.dataset IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM d WHERE d.user_id = m.user_id AND d.split = 'test'
                   AND d.name = s.dataset) THEN 'missing_dataset' END
  END AS reason
FROM s LEFT JOIN model_runs m ON s.kind = 'task' AND m.model_id = s.model_id
WHERE s.kind IN ('model', 'task') AND reason IS NOT NULL
"""


def task_model_mismatches_sql() -> str:
    """DuckDB statement of task_model_mismatches, built on the parse statement."""
    from trainyard.plans.datasets import PARSE_DENSE_FEATURES_SQL

    return f"""
WITH p AS ({PARSE_DENSE_FEATURES_SQL}),
w AS (SELECT user_id, split, name,
             CASE WHEN min(width) = max(width) THEN min(width) END AS width
      FROM p WHERE ok GROUP BY user_id, split, name),
j AS (SELECT t.task_id, t.model_id, t.user_id AS t_user, m.user_id AS m_user,
             t.algorithm AS t_alg, m.algorithm AS m_alg, t.input_dataset,
             CASE WHEN t.input_dataset = m.train_dataset THEN 'train' ELSE 'test' END AS t_split,
             m.train_dataset
      FROM task_runs t JOIN model_runs m ON m.model_id = t.model_id),
r AS (SELECT j.task_id, j.model_id,
             j.t_user IS DISTINCT FROM j.m_user AS user_differs,
             j.t_alg IS DISTINCT FROM j.m_alg AS algorithm_differs,
             tw.width AS task_width, mw.width AS model_width
      FROM j
      LEFT JOIN w tw ON tw.user_id = j.t_user AND tw.split = j.t_split AND tw.name = j.input_dataset
      LEFT JOIN w mw ON mw.user_id = j.m_user AND mw.split = 'train' AND mw.name = j.train_dataset)
SELECT task_id, model_id, user_differs, algorithm_differs, task_width, model_width,
       coalesce(task_width <> model_width, false) AS width_differs
FROM r WHERE user_differs OR algorithm_differs OR coalesce(task_width <> model_width, false)
"""


def _models(spark, root):
    return read_table(spark, root, "model_runs")


def _tasks(spark, root):
    return read_table(spark, root, "task_runs")


def dataset_catalog(lines: DataFrame) -> DataFrame:
    """The distinct (user_id, split, name) that hold at least one stored line."""
    return lines.select(*DATASET_KEY).distinct()


def result_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Each succeeded task's result traced to its model and the model's training data."""
    return reports.result_provenance(_tasks(spark, root), _models(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: stored datasets and lines, model and task runs, and how many succeeded."""
    return reports.user_activity(read_table(spark, root, "dataset_lines"),
                                 _models(spark, root), _tasks(spark, root))


def latest_model_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The most recently finished succeeded model per owner, training file and algorithm."""
    return reports.latest_models(_models(spark, root))


def algorithm_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Runs by kind and algorithm name as stored, split by outcome, flagging unknown names."""
    return reports.algorithm_outcomes(_models(spark, root), _tasks(spark, root))


def run_integrity_issues(spark: SparkSession, root: str) -> DataFrame:
    """Run rows breaking the history's rules on paths, end times and status codes."""
    return reports.integrity_issues(_models(spark, root), _tasks(spark, root))


def orphan_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Task runs whose model is missing or never succeeded."""
    return reports.orphan_tasks(_tasks(spark, root), _models(spark, root))


def stale_queued_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs still queued more than a day before the newest submission (no clock is read)."""
    return reports.stale_queued(_models(spark, root), _tasks(spark, root))


def missing_train_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Model runs whose training file has no stored lines, with a hint when a near name exists."""
    catalog = dataset_catalog(read_table(spark, root, "dataset_lines"))
    return reports.missing_train(_models(spark, root), catalog)


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """How long finished runs took, by kind, algorithm and outcome."""
    return reports.duration_stats(_models(spark, root), _tasks(spark, root))


def daily_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Submitted runs per day, kind and status label."""
    return reports.daily_counts(_models(spark, root), _tasks(spark, root))


def queue_backlog_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's queued models and tasks and the oldest waiting submission."""
    return reports.queue_backlog(_models(spark, root), _tasks(spark, root))


def usable_runs(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded model runs that tasks may use, flagging those that need a separate test set."""
    return reports.usable_models(_models(spark, root))


def artifact_paths(spark: SparkSession, root: str, store_root: str = "store") -> DataFrame:
    """Where each run's model or result should live under ``store_root``, against what is recorded."""
    return reports.artifact_paths(_models(spark, root), _tasks(spark, root), store_root)


def count_runs_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Model and task runs per user."""
    return reports.runs_per_user(_models(spark, root), _tasks(spark, root))


def lookup_runs(spark: SparkSession, root: str) -> DataFrame:
    """The model runs that worker reports refer to; unknown ids are skipped."""
    return reports.lookup_models(_models(spark, root), read_table(spark, root, "run_outcomes"))


def user_model_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's model history document: a count and every run with its labelled status."""
    return reports.model_history_docs(_models(spark, root))


def user_task_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's task history document; the dataset is hidden where the category says so."""
    return reports.task_history_docs(_tasks(spark, root))


def mismatches(tasks: DataFrame, models: DataFrame, widths: DataFrame) -> DataFrame:
    """Tasks whose owner or algorithm differs from their model's, or whose width does.

    A task reads its own owner's file named ``input_dataset``, from the
    training split when that is the model's training file, else from the
    test split; the model's width is that of its training file.
    """
    t = tasks.alias("t")
    m = models.select("model_id", F.col("user_id").alias("_m_user"),
                      F.col("algorithm").alias("_m_alg"), F.col("train_dataset").alias("_m_train"))
    j = t.join(m, "model_id", "inner").withColumn(
        "_t_split", F.when(F.col("input_dataset") == F.col("_m_train"), F.lit("train"))
        .otherwise(F.lit("test")))
    tw = widths.select(F.col("user_id").alias("_tw_user"), F.col("split").alias("_tw_split"),
                       F.col("name").alias("_tw_name"), F.col("width").alias("task_width"))
    mw = widths.where(F.col("split") == "train").select(
        F.col("user_id").alias("_mw_user"), F.col("name").alias("_mw_name"),
        F.col("width").alias("model_width"))
    j = (j.join(tw, (F.col("user_id") == F.col("_tw_user")) & (F.col("_t_split") == F.col("_tw_split"))
                & (F.col("input_dataset") == F.col("_tw_name")), "left")
         .join(mw, (F.col("_m_user") == F.col("_mw_user")) & (F.col("_m_train") == F.col("_mw_name")),
               "left"))
    out = j.select(
        "task_id", "model_id",
        (~F.col("user_id").eqNullSafe(F.col("_m_user"))).alias("user_differs"),
        (~F.col("algorithm").eqNullSafe(F.col("_m_alg"))).alias("algorithm_differs"),
        "task_width", "model_width",
        F.coalesce(F.col("task_width") != F.col("model_width"), F.lit(False)).alias("width_differs"))
    return out.where(F.col("user_differs") | F.col("algorithm_differs") | F.col("width_differs"))


def task_model_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose owner, algorithm or dataset width disagrees with their model's."""
    from trainyard.operators.profiles import dataset_widths
    from trainyard.sources.tables import read_lines

    return mismatches(_tasks(spark, root), _models(spark, root),
                      dataset_widths(read_lines(spark, root)))


def rejected(submissions: DataFrame, models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Submissions that cannot become runnable runs, with the first reason that applies."""
    from trainyard.functions.runs import is_known_algorithm

    s = submissions.dropDuplicates(["submission_id"]).alias("s")
    m = models.select("model_id", F.col("user_id").alias("_m_user"),
                      F.col("status").alias("_m_status"), F.lit(True).alias("_m_has"))
    train = catalog.where(F.col("split") == "train").select(
        "user_id", F.col("name").alias("_train_name"), F.lit(True).alias("_has_train"))
    test = catalog.where(F.col("split") == "test").select(
        F.col("user_id").alias("_t_user"), F.col("name").alias("_test_name"),
        F.lit(True).alias("_has_test"))
    j = (s.join(m, "model_id", "left")
         .join(train, (F.col("s.user_id") == train["user_id"])
               & (F.col("s.dataset") == F.col("_train_name")), "left")
         .join(test, (F.col("_m_user") == F.col("_t_user"))
               & (F.col("s.dataset") == F.col("_test_name")), "left"))
    model_reason = (F.when(~is_known_algorithm(F.col("s.algorithm")), F.lit("unknown_algorithm"))
                    .when(F.col("_has_train").isNull(), F.lit("missing_dataset")))
    task_reason = (F.when(F.col("_m_has").isNull(), F.lit("unknown_model"))
                   .when(~F.coalesce(F.col("_m_status") == 1, F.lit(False)),
                         F.lit("model_not_succeeded"))
                   .when(F.col("s.dataset").isNotNull() & F.col("_has_test").isNull(),
                         F.lit("missing_dataset")))
    reason = (F.when(F.col("s.kind") == "model", model_reason)
              .when(F.col("s.kind") == "task", task_reason))
    return (j.select(F.col("s.submission_id").alias("submission_id"),
                     F.col("s.kind").alias("kind"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejected_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that cannot become runnable runs, with the first reason that applies."""
    catalog = dataset_catalog(read_table(spark, root, "dataset_lines"))
    return rejected(read_table(spark, root, "submissions"), _models(spark, root), catalog)


def _write(df: DataFrame, path: str) -> None:
    """Write a new table version; an existing folder is never overwritten.

    Jobs that write take ``out``, the folder for their new table versions
    (a fresh folder below the work folder when not given).
    """
    df.write.mode("errorifexists").parquet(path)


def record_model_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Queued model runs for new submissions; writes model_runs with them appended."""
    models = _models(spark, root)
    new = history.model_runs_from_submissions(read_table(spark, root, "submissions"))
    out = out or new_work_dir(spark, "model-runs")
    _write(history.append_runs(models, new, "model_id"), out)
    return new


def record_task_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Queued task runs for new submissions.

    Writes task_runs with the new runs appended (ids already present are not
    added again, so a rerun appends nothing twice) and, beside it, the task
    submissions that were not recorded because their model is unknown or has
    not succeeded.
    """
    models, tasks = _models(spark, root), _tasks(spark, root)
    subs = read_table(spark, root, "submissions")
    new = history.task_runs_from_submissions(subs, models)
    out = out or new_work_dir(spark, "task-runs")
    _write(history.append_runs(tasks, new, "task_id"), f"{out}/task_runs")
    task_subs = subs.where(F.col("kind") == "task")
    unrecorded = (rejected(task_subs, models, dataset_catalog(read_table(spark, root, "dataset_lines")))
                  .where(F.col("reason").isin("unknown_model", "model_not_succeeded")))
    _write(unrecorded, f"{out}/rejected")
    return new


def merge_run_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply worker reports; writes the updated model_runs and task_runs."""
    outcomes = read_table(spark, root, "run_outcomes")
    models = history.apply_outcomes(_models(spark, root), outcomes, "model")
    tasks = history.apply_outcomes(_tasks(spark, root), outcomes, "task")
    out = out or new_work_dir(spark, "merged-runs")
    _write(models, f"{out}/model_runs")
    _write(tasks, f"{out}/task_runs")
    return history.run_states(spark.read.parquet(f"{out}/model_runs"),
                              spark.read.parquet(f"{out}/task_runs"))


def apply_delete_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete requested models with their tasks, and requested tasks; files are left alone."""
    requests = read_table(spark, root, "delete_requests")
    models = history.delete_models(_models(spark, root), requests)
    tasks = history.delete_tasks(_tasks(spark, root), requests)
    out = out or new_work_dir(spark, "kept-runs")
    _write(models, f"{out}/model_runs")
    _write(tasks, f"{out}/task_runs")
    kept_models = spark.read.parquet(f"{out}/model_runs")
    kept_tasks = spark.read.parquet(f"{out}/task_runs")
    return (kept_models.select(F.lit("model").alias("kind"), F.col("model_id").alias("run_id"))
            .unionByName(kept_tasks.select(F.lit("task").alias("kind"),
                                           F.col("task_id").alias("run_id"))))


def next_model_runs(models: DataFrame, submissions: DataFrame, outcomes: DataFrame,
                    requests: DataFrame) -> DataFrame:
    """Append new model submissions, apply model reports, then drop deleted models."""
    appended = history.append_runs(models, history.model_runs_from_submissions(submissions),
                                   "model_id")
    updated = history.apply_outcomes(appended, outcomes, "model")
    return history.delete_models(updated, requests)


def refresh_model_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The next model run table, written in one job to a new folder and read back."""
    nxt = next_model_runs(_models(spark, root), read_table(spark, root, "submissions"),
                          read_table(spark, root, "run_outcomes"),
                          read_table(spark, root, "delete_requests"))
    out = out or new_work_dir(spark, "model-runs")
    _write(nxt, out)
    return spark.read.parquet(out)
