"""Dataset-store jobs and the exact streams against DuckDB statements."""

from __future__ import annotations

import pytest

from trainyard.plans import datasets, history, streams
from tests.helpers import duck, same_as_sql

JOBS = [
    ("quarantine_bad_lines", datasets.quarantine_bad_lines, datasets.QUARANTINE_BAD_LINES_SQL,
     ["reason"]),
    ("dataset_profiles", datasets.dataset_profiles, datasets.DATASET_PROFILES_SQL, []),
    ("read_sparse_libsvm", datasets.read_sparse_libsvm, datasets.READ_SPARSE_SQL, []),
    ("read_label_feature_pairs", datasets.read_label_feature_pairs, datasets.READ_PAIRS_SQL, []),
    ("read_ratings", datasets.read_ratings, datasets.READ_RATINGS_SQL, []),
    ("train_test_overlap", datasets.train_test_overlap, datasets.TRAIN_TEST_OVERLAP_SQL, []),
    ("refresh_model_history", history.refresh_model_history, history.REFRESH_MODEL_HISTORY_SQL,
     []),
    ("stream_dataset_line_counts", streams.stream_dataset_line_counts, datasets.LINE_COUNTS_SQL,
     []),
    ("stream_quarantine_bad_lines", streams.stream_quarantine_bad_lines,
     datasets.QUARANTINE_BAD_LINES_SQL, ["reason"]),
    ("stream_merge_run_outcomes", streams.stream_merge_run_outcomes,
     history.MERGE_RUN_OUTCOMES_SQL, []),
    ("stream_record_submissions", streams.stream_record_submissions,
     streams.RECORDED_SUBMISSIONS_SQL, []),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name,job,sql,flags", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, request, folder, name, job, sql, flags):
    sf = request.getfixturevalue(folder)
    ok, n, m = same_as_sql(job(spark, sf), duck(sf), sql, flag_columns=flags)
    assert ok, (name, n, m)


def test_copying_again_clears_a_task_without_lines(spark):
    import tempfile

    from trainyard.schemas import DATASET_LINES, TASK_RUNS

    # Made-up tables for the test: two queued tasks; later the file of the first is gone.
    tasks = [(t, 1, "u", "KMeans", f"{t}.txt", None, None, None, 0, 0, None, None) for t in (1, 2)]
    lines = [("u", "train", f"{t}.txt", 0, i, f"{i} 1") for t in (1, 2) for i in range(3)]
    out = tempfile.mkdtemp(prefix="copies-")
    for kept in (lines, lines[3:]):
        root = tempfile.mkdtemp(prefix="copy-tables-")
        spark.createDataFrame(tasks, TASK_RUNS).write.parquet(f"{root}/task_runs.parquet")
        spark.createDataFrame(kept, DATASET_LINES).write.parquet(f"{root}/dataset_lines.parquet")
        got = datasets.copy_task_inputs_to_results(spark, root, out=out).collect()
        assert sorted((r.task_id, r.line_no) for r in got) == [(int(n[:-4]), i) for _, _, n, _, i, _ in kept]
