"""The line parser on invented lines, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trainyard.operators.parse import parse_lines
from trainyard.plans import datasets
from tests.helpers import duck, same_as_sql

CASES = [
    # Made-up dataset lines for the test: (line, ok, label, x).
    ("1 1:2.5 2:-3", True, 1.0, [2.5, -3.0]),
    ("1 2.5 -3", True, 1.0, [2.5, -3.0]),
    ("0 1:1 2:2 3:3 4:4 5:5 6:6 7:7 8:8 9:9 10:4", True, 0.0,
     [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 4.0]),
    ("1  2.5   -3 ", True, 1.0, [2.5, -3.0]),
    ("\t1\t2.5\r", True, 1.0, [2.5]),
    ("+1 .5 -2e3 4E-1", True, 1.0, [0.5, -2000.0, 0.4]),
    ("7", True, 7.0, []),
    ("1 2:5 12:7", False, None, None),
    ("1 01:4 2:5", True, 1.0, [4.0, 5.0]),
    ("1 1:4 3:5 2:6", False, None, None),
    ("1 1:abc", False, None, None),
    ("1 2:5 1:7", False, None, None),
    ("1 0:5 1:7", False, None, None),
    ("1 1:5 7", False, None, None),
    ("1:5 2:6", False, None, None),
    ("1 NaN 2", False, None, None),
    ("1 inf 2", False, None, None),
    ("1 1e999 2", False, None, None),
    ("1 ? 2", False, None, None),
    ("1 1. 2", False, None, None),
    ("１ ２ ３", False, None, None),
    ("0.5,0.25", False, None, None),
    ("12::7::4", False, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("u", "train", "f", 0, i, line) for i, (line, *_rest) in enumerate(CASES)]
    rows += [("u", "train", "f", 0, 100, ""), ("u", "train", "f", 0, 101, " \t\r\n")]
    df = spark.createDataFrame(rows, "user_id string, split string, name string, chunk int, "
                                     "line_no bigint, value string")
    return {r["line_no"]: r for r in parse_lines(df, keep_blank=True).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line(parsed, i):
    line, ok, label, x = CASES[i]
    r = parsed[i]
    assert r["ok"] is ok, line
    assert r["label"] == label
    assert r["x"] == x
    assert (r["error"] is None) == ok
    assert r["width"] == (len(x) if ok else None)


def test_blank_lines_are_flagged_not_parsed(parsed):
    for i in (100, 101):
        assert parsed[i]["blank"] is True
        assert parsed[i]["ok"] is None


def test_blank_lines_dropped_by_default(spark):
    df = spark.createDataFrame([("", ), ("1 2", )], "value string")
    assert parse_lines(df).count() == 1


def test_unlabelled_numbers(spark):
    df = spark.createDataFrame([("7 2 9",), ("1:2 3",)], "value string")
    rows = {r["value"]: r for r in parse_lines(df, has_label=False).collect()}
    assert rows["7 2 9"]["x"] == [7.0, 2.0, 9.0] and rows["7 2 9"]["label"] is None
    assert rows["1:2 3"]["ok"] is False


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder):
    sf = request.getfixturevalue(folder)
    df = datasets.parse_dense_features(spark, sf)
    ok, n, m = same_as_sql(df, duck(sf), datasets.PARSE_DENSE_FEATURES_SQL,
                           flag_columns=["error"])
    assert ok, (n, m)


def test_parse_runs_without_python(spark, sf0001):
    plan = datasets.parse_dense_features(spark, sf0001)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_parse_filter_not_inlined(spark, sf0001):
    """A filter on ``ok`` stays above the parse, so each step runs once per row.

    The whitespace normalisation appears in the projection and in the
    blank-line filter (and its copy pushed to the scan); if the filter on
    ``ok`` were inlined it would appear once more for every parse step.
    """
    df = datasets.parse_dense_features(spark, sf0001).where(F.col("ok"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace(value") <= 3


def test_very_wide_and_odd_rows_do_not_stop_the_job(spark):
    wide = "1 " + " ".join(f"{k}:0.5" for k in range(1, 50001))
    plain = "0 " + " ".join(["2.5"] * 50000)
    odd = "1 1:4 99999999999:5 3:6"  # made up: a middle index that fits no int
    lines = spark.createDataFrame([(wide,), (plain,), (odd,)], "value string")
    rows = parse_lines(lines).select("width", "ok").collect()
    assert [(r["width"], r["ok"]) for r in rows] == [(50000, True), (50000, True), (None, False)]
