"""Run-history jobs against DuckDB statements over the same tables."""

from __future__ import annotations

import json

import pytest

from trainyard.plans import datasets, history
from tests.helpers import duck, same_as_sql

JOBS = [
    ("result_provenance", history.result_provenance, history.RESULT_PROVENANCE_SQL),
    ("user_activity_summary", history.user_activity_summary, history.USER_ACTIVITY_SUMMARY_SQL),
    ("latest_model_per_dataset", history.latest_model_per_dataset,
     history.LATEST_MODEL_PER_DATASET_SQL),
    ("algorithm_outcome_counts", history.algorithm_outcome_counts,
     history.ALGORITHM_OUTCOME_COUNTS_SQL),
    ("run_integrity_issues", history.run_integrity_issues, history.RUN_INTEGRITY_ISSUES_SQL),
    ("orphan_tasks", history.orphan_tasks, history.ORPHAN_TASKS_SQL),
    ("task_model_mismatches", history.task_model_mismatches, history.task_model_mismatches_sql()),
    ("stale_queued_runs", history.stale_queued_runs, history.STALE_QUEUED_RUNS_SQL),
    ("missing_train_datasets", history.missing_train_datasets,
     history.MISSING_TRAIN_DATASETS_SQL),
    ("run_duration_stats", history.run_duration_stats, history.RUN_DURATION_STATS_SQL),
    ("daily_run_counts", history.daily_run_counts, history.DAILY_RUN_COUNTS_SQL),
    ("queue_backlog_per_user", history.queue_backlog_per_user,
     history.QUEUE_BACKLOG_PER_USER_SQL),
    ("usable_runs", history.usable_runs, history.USABLE_RUNS_SQL),
    ("artifact_paths", history.artifact_paths, history.ARTIFACT_PATHS_SQL),
    ("count_runs_per_user", history.count_runs_per_user, history.COUNT_RUNS_PER_USER_SQL),
    ("lookup_runs", history.lookup_runs, history.LOOKUP_RUNS_SQL),
    ("rejected_submissions", history.rejected_submissions, history.REJECTED_SUBMISSIONS_SQL),
    ("record_model_submissions", history.record_model_submissions,
     history.RECORD_MODEL_SUBMISSIONS_SQL),
    ("record_task_submissions", history.record_task_submissions,
     history.RECORD_TASK_SUBMISSIONS_SQL),
    ("merge_run_outcomes", history.merge_run_outcomes, history.MERGE_RUN_OUTCOMES_SQL),
    ("apply_delete_requests", history.apply_delete_requests, history.APPLY_DELETE_REQUESTS_SQL),
    ("duplicate_lines_report", datasets.duplicate_lines_report, datasets.DUPLICATE_LINES_SQL),
    ("dataset_index_reconciliation", datasets.dataset_index_reconciliation,
     datasets.INDEX_RECONCILIATION_SQL),
    ("user_dataset_lists", datasets.user_dataset_lists, datasets.USER_DATASET_LISTS_SQL),
    ("copy_task_inputs_to_results", datasets.copy_task_inputs_to_results,
     datasets.COPY_TASK_INPUTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    sf = request.getfixturevalue(folder)
    ok, n, m = same_as_sql(job(spark, sf), duck(sf), sql)
    assert ok, (name, n, m)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_documents(spark, request, folder):
    sf = request.getfixturevalue(folder)
    con = duck(sf)
    docs = {r["user_id"]: json.loads(r["doc"]) for r in history.user_model_history(spark, sf)
            .collect()}
    runs = con.execute("SELECT user_id, model_id, status, strftime(submitted_at, "
                       "'%Y-%m-%d %H:%M:%S') FROM model_runs ORDER BY model_id").fetchall()
    assert set(docs) == {r[0] for r in runs}
    for user, doc in docs.items():
        mine = [r for r in runs if r[0] == user]
        assert doc["size"] == len(mine)
        assert [c["id"] for c in doc["content"]] == [r[1] for r in mine]
        for c, r in zip(doc["content"], mine):
            assert c["submitTime"] == r[3]
            assert c["statusLabel"] == {0: "running", 1: "succeeded"}.get(r[2], "failed")
            assert set(c) == {"id", "modelName", "trainData", "comment", "submitTime", "endTime",
                              "status", "statusLabel", "modelCategory"}


def test_task_documents_hide_dataset_for_category_zero(spark):
    # Made-up task rows for the test.
    from trainyard.operators.reports import task_history_docs
    from trainyard.schemas import TASK_RUNS
    import datetime as dt

    t = dt.datetime(2026, 1, 5, 10, 0, 0)
    rows = [(1, 1, "7", "KMeans", "a.txt", None, t, None, 0, 0, None, None),
            (2, 1, "7", "KMeans", "b.txt", " ", t, t, 1, None, None, "r"),
            (3, 1, "7", "KMeans", "c.txt", "x", t, t, 7, 1, None, None)]
    df = task_history_docs(spark.createDataFrame(rows, TASK_RUNS))
    doc = json.loads(df.first()["doc"])
    assert doc["size"] == 3
    assert [c["testData"] for c in doc["content"]] == [None, "b.txt", "c.txt"]
    assert [c["statusLabel"] for c in doc["content"]] == ["running", "succeeded", "failed"]
    assert doc["content"][1]["comment"] == " "
    assert doc["content"][0]["endTime"] is None


def test_stale_runs_use_no_clock(spark, sf0001):
    a = history.stale_queued_runs(spark, sf0001).collect()
    b = history.stale_queued_runs(spark, sf0001).collect()
    assert sorted(a) == sorted(b)


def test_task_results_rerun_replaces_own_partition(spark):
    import tempfile

    from trainyard.plans.datasets import read_task_results, write_task_results

    out = tempfile.mkdtemp(prefix="results-") + "/r"
    schema = "task_id bigint, chunk int, line_no bigint, value string"
    first = spark.createDataFrame([(1, 0, 0, "a"), (1, 0, 1, "b"), (2, 0, 0, "c")], schema)
    write_task_results(first, out)
    again = spark.createDataFrame([(1, 0, 0, "a2")], schema)
    write_task_results(again, out)
    rows = sorted((r.task_id, r.line_no, r.value) for r in read_task_results(spark, out).collect())
    assert rows == [(1, 0, "a2"), (2, 0, "c")]
    assert read_task_results(spark, out, task_id=99).count() == 0


def test_report_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = history.usable_runs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,1)" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "comment" not in scan and "train_dataset" not in scan
