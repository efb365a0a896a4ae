"""Run tables in parts: small changes, repeated batches, late and repeated reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from trainyard.schemas import MODEL_RUNS, RUN_OUTCOMES
from trainyard.sources import run_tables

T0 = dt.datetime(2026, 3, 1, 10)


def _runs(spark, ids):
    # Made-up model runs for the test; each has a path before any report.
    return spark.createDataFrame(
        [(i, "u", "KMeans", "d.txt", None, T0, None, 0, 0, f"first/{i}") for i in ids], MODEL_RUNS)


def _reports(spark, rows):
    # Made-up worker reports: model id, hours until reported, status, path.
    return spark.createDataFrame(
        [("model", i, None, status, T0, path, None if hour is None else T0 + dt.timedelta(hours=hour))
         for i, hour, status, path in rows], RUN_OUTCOMES)


def _files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def _bag(df):
    return sorted(map(tuple, df.select(*MODEL_RUNS.names).collect()), key=repr)


@pytest.fixture
def table(spark):
    path = tempfile.mkdtemp(prefix="run-table-") + "/model_runs"
    run_tables.store_runs(_runs(spark, [*range(-50, 150), None]), path, "model", part_rows=4)
    return path


def test_a_small_batch_leaves_most_files(spark, table):
    before = _files(table)
    assert len(before) > 30
    run_tables.merge_reports(_reports(spark, [(7, 1, 1, "a"), (9999, 1, 1, "x"), (None, 1, 1, "x")]), table, "model", 1)
    run_tables.add_runs(_runs(spark, [500, 7]), table, "model", 2)
    assert before < _files(table) and len(_files(table)) == len(before) + 2
    got = {r.model_id: r for r in run_tables.read_runs(spark, table, "model").collect()}
    assert len(got) == 202 and None in got
    assert (got[7].status, got[7].model_path) == (1, "a")
    assert (got[500].status, got[500].model_path) == (0, "first/500")
    assert [r.model_id for r in run_tables.read_added_runs(spark, table, "model").collect()] == [500]


def test_reports_reach_added_runs_and_repeats_add_nothing(spark, table):
    for version in (1, 1, 2):
        run_tables.add_runs(_runs(spark, [700, 701]), table, "model", version)
    run_tables.merge_reports(_reports(spark, [(700, 1, 1, "done")]), table, "model", 3)
    got = run_tables.read_runs(spark, table, "model")
    assert got.count() == 203
    assert {(r.model_id, r.status) for r in got.where("model_id >= 700").collect()} == {(700, 1), (701, 0)}


def test_a_table_that_starts_empty(spark):
    path = tempfile.mkdtemp(prefix="run-table-") + "/model_runs"
    assert not run_tables.is_stored(spark, path)
    run_tables.store_runs(_runs(spark, []), path, "model")
    assert run_tables.read_runs(spark, path, "model").count() == 0
    run_tables.merge_reports(_reports(spark, [(1, 1, 1, "a")]), path, "model", 1)
    run_tables.add_runs(_runs(spark, [1]), path, "model", 2)
    assert [r.model_id for r in run_tables.read_runs(spark, path, "model").collect()] == [1]
