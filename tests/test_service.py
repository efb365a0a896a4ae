"""Worker jobs on small made-up tables that exercise every validation rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from trainyard.schemas import DATASET_LINES, DELETE_REQUESTS, MODEL_RUNS, SUBMISSIONS, TASK_RUNS

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def root(spark):
    # Made-up datasets, model runs and task runs for the test.
    files = {
        ("u1", "train", "good.txt"): ["0 1 2", "1 5 6", "0 1 2.5", "", "1 5.5 6"],
        ("u1", "train", "one.txt"): ["0 1 1", "1 1 1", "0 1 1"],
        ("u1", "train", "bad.txt"): ["0 1 2", "x 1 2"],
        ("u1", "train", "three.txt"): ["2 1 2", "0 3 4"],
        ("u1", "train", "huge.txt"): ["0 1e200 2", "1 5e200 6", "0 3e200 1", "1 2e200 9"],
        ("u1", "test", "good_test.txt"): ["0 1 2", "1 5 6"],
        ("u1", "test", "wide_test.txt"): ["0 1 2 3"],
    }
    lines = [(u, s, n, 0, i, v) for (u, s, n), vs in files.items() for i, v in enumerate(vs)]
    models = [
        (1, "u1", "KMeans", "good.txt"), (2, "u1", "KMeans", "one.txt"),
        (3, "u1", "LogisticRegression", "bad.txt"), (4, "u1", "DecisionTree", "three.txt"),
        (5, "u1", "SVM", "good.txt"), (6, "u1", "kmeans", "good.txt"),
        (7, "u1", "KMeans", "missing.txt"), (8, "u1", "RandomForest", "good.txt"),
        (9, "u1", "LogisticRegression", "good.txt"), (10, "u1", None, "good.txt"),
        (11, "u1", "GaussianMixture", "huge.txt"), (12, "u1", "GaussianMixture", "good.txt"),
    ]
    model_rows = [(i, u, a, d, None, T0, None, 0, 0, None) for i, u, a, d in models]
    model_rows.append((20, "u1", "KMeans", "good.txt", None, T0, T0, 1, 0, "store/u1/model/20"))
    tasks = [(100, 20, "good.txt"), (101, 20, "good_test.txt"), (102, 20, "wide_test.txt"),
             (103, 99, "good.txt"), (104, 5, "good.txt")]
    # Two succeeded models of their own for the accuracy report; task 105 is finished.
    model_rows += [(i, "u1", a, "good.txt", None, T0, T0, 1, 0, f"store/u1/model/{i}")
                   for i, a in ((21, "DecisionTree"), (22, "RandomForest"))]
    submissions = [(200, "model", "u1", None, "KMeans", "good.txt", "", T0),
                   (201, "model", "u1", None, "SVM", "good.txt", "", T0),
                   (300, "task", "u1", 20, None, "good_test.txt", "", T0),
                   (301, "task", "u1", 1, None, None, None, T0), (302, "task", "u1", 5, None, None, None, T0)]
    requests = [(1, "model", 9, None, T0), (2, "task", None, 300, T0)]
    task_rows = [(t, m, "u1", "KMeans", d, None, T0, None, 0, 0, None, None) for t, m, d in tasks]
    task_rows += [(105 + i, m, "u1", "DecisionTree", "good_test.txt", None, T0, T0, 1, 0, None, "r") for i, m in enumerate((21, 21, 22))]
    folder = os.path.join(tempfile.mkdtemp(prefix="service-tables-"), "tables")
    for name, rows, schema in (("dataset_lines", lines, DATASET_LINES),
                               ("model_runs", model_rows, MODEL_RUNS),
                               ("task_runs", task_rows, TASK_RUNS),
                               ("submissions", submissions, SUBMISSIONS),
                               ("delete_requests", requests, DELETE_REQUESTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_times_do_not_depend_on_the_session_zone(spark):
    from trainyard.functions.runs import format_time
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t").select(format_time("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == "2026-03-08 02:30:00"
