"""Reports over the run history: counts, audits and per-user documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.functions.runs import (format_time, is_known_algorithm, model_location,
                                      result_location, status_label)
from trainyard.functions.text import trim_ws


def runs_of_both_kinds(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Models and tasks in one frame: kind, run_id, user_id, algorithm, times, status, path."""
    common = ["user_id", "algorithm", "submitted_at", "ended_at", "status"]
    return (models.select(F.lit("model").alias("kind"), F.col("model_id").alias("run_id"),
                          *common, F.col("model_path").alias("path"))
            .unionByName(tasks.select(F.lit("task").alias("kind"),
                                      F.col("task_id").alias("run_id"), *common,
                                      F.col("result_path").alias("path"))))


def result_provenance(tasks: DataFrame, models: DataFrame) -> DataFrame:
    """Succeeded tasks with their model's algorithm, training file, status and path."""
    m = models.select("model_id", F.col("algorithm").alias("model_algorithm"),
                      F.col("train_dataset").alias("model_train_dataset"),
                      F.col("status").alias("model_status"), "model_path")
    return (tasks.where(F.col("status") == 1)
            .select("task_id", "result_path", "input_dataset", "model_id")
            .join(m, "model_id", "left")
            .select("task_id", "result_path", "input_dataset", "model_id", "model_algorithm",
                    "model_train_dataset", "model_status", "model_path"))


def user_activity(lines: DataFrame, models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per user: datasets, lines, models and tasks with success counts (0 when none)."""
    zero = F.lit(0).cast("long")
    datasets = (lines.groupBy("user_id")
                .agg(F.count_distinct("split", "name").alias("n_datasets"),
                     F.count(F.lit(1)).alias("n_lines"))
                .select("user_id", "n_datasets", "n_lines",
                        zero.alias("n_models"), zero.alias("n_models_ok"),
                        zero.alias("n_tasks"), zero.alias("n_tasks_ok")))
    m = (models.groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n_models"),
              F.count_if(F.col("status") == 1).alias("n_models_ok"))
         .select("user_id", zero.alias("n_datasets"), zero.alias("n_lines"), "n_models",
                 "n_models_ok", zero.alias("n_tasks"), zero.alias("n_tasks_ok")))
    t = (tasks.groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n_tasks"),
              F.count_if(F.col("status") == 1).alias("n_tasks_ok"))
         .select("user_id", zero.alias("n_datasets"), zero.alias("n_lines"),
                 zero.alias("n_models"), zero.alias("n_models_ok"), "n_tasks", "n_tasks_ok"))
    cols = ["n_datasets", "n_lines", "n_models", "n_models_ok", "n_tasks", "n_tasks_ok"]
    return (datasets.unionByName(m).unionByName(t).groupBy("user_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in cols]))


def latest_models(models: DataFrame) -> DataFrame:
    """Latest finished succeeded model per owner, training file and algorithm."""
    c = models.where((F.col("status") == 1) & F.col("ended_at").isNotNull())
    best = F.max(F.struct("ended_at", "model_id", "model_path"))
    return (c.groupBy("user_id", "train_dataset", "algorithm")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_succeeded"))
            .select("user_id", "train_dataset", "algorithm",
                    F.col("_b.model_id").alias("model_id"),
                    F.col("_b.ended_at").alias("ended_at"),
                    F.col("_b.model_path").alias("model_path"), "n_succeeded"))


def algorithm_outcomes(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Run counts by kind and stored algorithm name, per outcome."""
    runs = runs_of_both_kinds(models, tasks)
    s = F.col("status")
    return (runs.groupBy("kind", "algorithm").agg(
        F.count_if(s == 0).alias("n_running"),
        F.count_if(s == 1).alias("n_succeeded"),
        F.count_if(s == 2).alias("n_failed"),
        F.count_if(s.isNull() | ~s.isin(0, 1, 2)).alias("n_other"))
        .withColumn("known", is_known_algorithm("algorithm")))


def integrity_issues(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per run and broken rule (paths, end times, status codes)."""
    runs = runs_of_both_kinds(models, tasks)
    s, path, end, sub = F.col("status"), F.col("path"), F.col("ended_at"), F.col("submitted_at")
    checks = [
        ("path_without_success", path.isNotNull() & ~F.coalesce(s == 1, F.lit(False))),
        ("success_without_path", (s == 1) & path.isNull()),
        ("end_before_submit", end < sub),
        ("queued_with_end", (s == 0) & end.isNotNull()),
        ("finished_without_end", s.isin(1, 2) & end.isNull()),
        ("unknown_status", s.isNull() | ~s.isin(0, 1, 2)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (runs.select("kind", "run_id", F.explode(F.filter(flags, lambda v: v.isNotNull()))
                        .alias("issue")))


def orphan_tasks(tasks: DataFrame, models: DataFrame) -> DataFrame:
    """Tasks whose model is missing or not succeeded, with the problem."""
    m = models.select("model_id", F.col("status").alias("_model_status"), F.lit(True).alias("_has"))
    j = tasks.join(m, "model_id", "left")
    problem = (F.when(F.col("_has").isNull(), F.lit("missing_model"))
               .when(~F.coalesce(F.col("_model_status") == 1, F.lit(False)),
                     F.lit("model_not_succeeded")))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("task_id", "model_id", "user_id", "status", "problem"))


def stale_queued(models: DataFrame, tasks: DataFrame, hours: float = 24.0) -> DataFrame:
    """Runs still queued more than ``hours`` before the latest submission of either table."""
    runs = runs_of_both_kinds(models, tasks)
    as_of = runs.agg(F.max("submitted_at")).scalar()
    waited = F.timestamp_diff("SECOND", F.col("submitted_at"), as_of)
    return (runs.where(F.col("status") == 0)
            .withColumn("_waited", waited)
            .where(F.col("_waited") > F.lit(int(hours * 3600)))
            .select("kind", "run_id", "user_id", "algorithm", "submitted_at",
                    (F.col("_waited") / F.lit(3600.0)).alias("waiting_hours")))


def missing_train(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Models whose training file has no stored lines, with a loose-match hint."""
    train = catalog.where(F.col("split") == "train")
    exact = train.select("user_id", F.col("name").alias("train_dataset"))
    missing = models.join(exact, ["user_id", "train_dataset"], "left_anti")
    loose = (train.select("user_id", F.lower(trim_ws("name")).alias("_loose"))
             .distinct().withColumn("near_match", F.lit(True)))
    return (missing.withColumn("_loose", F.lower(trim_ws("train_dataset")))
            .join(loose, ["user_id", "_loose"], "left")
            .select("model_id", "user_id", "train_dataset", "status",
                    F.coalesce("near_match", F.lit(False)).alias("near_match")))


def duration_stats(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Durations of finished runs per kind, algorithm and status; negative ones counted apart."""
    runs = runs_of_both_kinds(models, tasks)
    d = F.timestamp_diff("SECOND", F.col("submitted_at"), F.col("ended_at"))
    done = (runs.where(F.col("status").isin(1, 2) & F.col("submitted_at").isNotNull()
                       & F.col("ended_at").isNotNull())
            .withColumn("_d", d))
    ok = F.when(F.col("_d") >= 0, F.col("_d"))
    return (done.groupBy("kind", "algorithm", "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("_d") < 0).alias("n_negative"),
        F.min(ok).alias("min_s"), F.max(ok).alias("max_s"),
        F.avg(ok).alias("mean_s")))


def daily_counts(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Runs per submission day, kind and status label."""
    runs = runs_of_both_kinds(models, tasks)
    return (runs.groupBy("kind", F.to_date("submitted_at").alias("day"),
                         status_label("status").alias("status_label"))
            .agg(F.count(F.lit(1)).alias("n_runs")))


def queue_backlog(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Queued models and tasks per user and the oldest queued submission."""
    runs = runs_of_both_kinds(models, tasks).where(F.col("status") == 0)
    return (runs.groupBy("user_id").agg(
        F.count_if(F.col("kind") == "model").alias("queued_models"),
        F.count_if(F.col("kind") == "task").alias("queued_tasks"),
        F.min("submitted_at").alias("oldest_queued_at")))


def usable_models(models: DataFrame) -> DataFrame:
    """Succeeded models with whether they need a separate test set."""
    return (models.where(F.col("status") == 1)
            .select("model_id", "user_id", "algorithm",
                    F.coalesce(F.col("category") == 1, F.lit(False)).alias("needs_test_set")))


def artifact_paths(models: DataFrame, tasks: DataFrame, root: str = "store") -> DataFrame:
    """Expected against recorded model and result paths for every run."""
    m = models.select(F.lit("model").alias("kind"), F.col("model_id").alias("run_id"),
                      model_location(root, "user_id", "model_id").alias("expected"),
                      F.col("model_path").alias("recorded"))
    t = tasks.select(F.lit("task").alias("kind"), F.col("task_id").alias("run_id"),
                     result_location(root, "user_id", "task_id").alias("expected"),
                     F.col("result_path").alias("recorded"))
    return (m.unionByName(t)
            .withColumn("matches", F.when(F.col("recorded").isNotNull(),
                                          F.coalesce(F.col("recorded") == F.col("expected"),
                                                     F.lit(False)))))


def runs_per_user(models: DataFrame, tasks: DataFrame) -> DataFrame:
    """Model and task runs per non-NULL user."""
    one, zero = F.lit(1), F.lit(0)
    both = (models.select("user_id", one.alias("_m"), zero.alias("_t"))
            .unionByName(tasks.select("user_id", zero.alias("_m"), one.alias("_t")))
            .where(F.col("user_id").isNotNull()))
    return both.groupBy("user_id").agg(F.sum("_m").cast("long").alias("n_models"),
                                       F.sum("_t").cast("long").alias("n_tasks"))


def lookup_models(models: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Model runs named by model reports (semi join, so unknown ids vanish)."""
    ids = (outcomes.where((F.col("kind") == "model") & F.col("model_id").isNotNull())
           .select("model_id").distinct())
    return (models.join(ids, "model_id", "left_semi")
            .select("model_id", "user_id", "algorithm", "train_dataset", "status", "model_path"))


def model_history_docs(models: DataFrame) -> DataFrame:
    """Per owner, ``{"size": n, "content": [...]}`` with every model run ordered by id."""
    item = F.struct(
        F.col("model_id").alias("id"),
        F.col("algorithm").alias("modelName"),
        F.col("train_dataset").alias("trainData"),
        F.col("comment").alias("comment"),
        format_time("submitted_at").alias("submitTime"),
        format_time("ended_at").alias("endTime"),
        F.col("status").alias("status"),
        status_label("status").alias("statusLabel"),
        F.col("category").alias("modelCategory"))
    return _history_docs(models, item)


def task_history_docs(tasks: DataFrame) -> DataFrame:
    """Per owner, every task run ordered by id; the dataset is hidden when category is 0."""
    item = F.struct(
        F.col("task_id").alias("id"),
        F.col("algorithm").alias("modelName"),
        F.when(F.col("category").eqNullSafe(0), F.lit(None).cast("string"))
        .otherwise(F.col("input_dataset")).alias("testData"),
        F.col("comment").alias("comment"),
        format_time("submitted_at").alias("submitTime"),
        format_time("ended_at").alias("endTime"),
        F.col("status").alias("status"),
        status_label("status").alias("statusLabel"))
    return _history_docs(tasks, item)


def _history_docs(runs: DataFrame, item) -> DataFrame:
    docs = (runs.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list(item)).alias("content")))
    return docs.select("user_id", F.to_json(F.struct("size", "content"),
                                            {"ignoreNullFields": "false"}).alias("doc"))
