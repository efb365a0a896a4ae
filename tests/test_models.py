"""Model fitters checked against their laws and brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from trainyard.operators import isotonic
from trainyard.session import materialize


def _points(spark, groups):
    rows = [(name, [float(v) for v in x], 1.0) for name, data in groups.items() for x in data]
    return spark.createDataFrame(rows, "name string, x array<double>, w double")


def _accuracy_ok(df: pd.DataFrame, slack: float):
    for _, g in df.groupby(["user_id", "name"]):
        acc = (g.prediction == g.label).mean()
        majority = max(g.label.mean(), 1 - g.label.mean())
        assert acc >= majority - slack


def test_isotonic_pool_matches_min_max_formula():
    rng = np.random.default_rng(3)
    for _ in range(20):
        m = int(rng.integers(1, 30))
        s = rng.normal(size=m) * 3
        c = rng.integers(1, 4, size=m).astype(float)
        fit = np.empty(m)
        for lo, hi, bs, bn in isotonic.pool(list(s), list(c)):
            fit[lo:hi + 1] = bs / bn
        cs, cc = np.concatenate([[0], np.cumsum(s)]), np.concatenate([[0], np.cumsum(c)])
        brute = [max(min((cs[k + 1] - cs[j]) / (cc[k + 1] - cc[j]) for k in range(i, m))
                     for j in range(i + 1)) for i in range(m)]
        assert np.allclose(fit, brute)


def test_isotonic_two_levels_equal_one(spark):
    # Made-up sawtooth pairs over 40 feature values, cut into many buckets.
    rows = [("u", "d", float((i % 7) + i // 10), float(i)) for i in range(40) for _ in range(2)]
    df = spark.createDataFrame(rows, "user_id string, name string, label double, feature double")
    got = isotonic.fit_isotonic(df, ["user_id", "name"], buckets=8).orderBy("feature").toPandas()
    s = np.array([2 * ((i % 7) + i // 10) for i in range(40)], dtype=float)
    c = np.full(40, 2.0)
    exp = np.empty(40)
    for lo, hi, bs, bn in isotonic.pool(list(s), list(c)):
        exp[lo:hi + 1] = bs / bn
    assert np.allclose(got.fitted.to_numpy(), exp)
    assert (got.n_rows == 2).all()


def test_isotonic_fit_over_many_parts(spark, monkeypatch):
    whole = isotonic.pool

    def bounded(sums, counts):
        assert len(sums) <= 200, "one task pools too many blocks"
        return whole(sums, counts)

    monkeypatch.setattr(isotonic, "pool", bounded)
    cloudpickle.register_pickle_by_value(isotonic)  # so that workers get the bounded version
    rng = random.Random(3)
    rows = [("rising", float(i), float(i)) for i in range(400)] + [("falling", float(i), float(-i)) for i in range(150)]
    rows += [("noisy", float(i), i / 50 + rng.gauss(0, 1)) for i in range(400)] + [("drop", float(i), float(i if i < 99 else -5000)) for i in range(100)]
    pairs = spark.createDataFrame(rows, "name string, feature double, label double")
    try:
        found = {(r["name"], r["feature"]): r["fitted"] for r in isotonic.fit_isotonic(pairs, ["name"], buckets=21).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(isotonic)
    assert len(found) == len(rows)
    for name in ("rising", "falling", "noisy", "drop"):
        labels = [y for n, _, y in rows if n == name]
        for low, high, total, n in whole(labels, [1] * len(labels)):
            assert all(abs(found[name, float(i)] - total / n) < 1e-9 for i in range(low, high + 1))


def test_isotonic_rounds_do_not_follow_a_late_drop_part_by_part(spark, monkeypatch):
    # Made-up labels: a long rise, then a drop that pulls most of it down; beside a rise without any.
    written = []
    monkeypatch.setattr(isotonic, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    labels = [float(i) for i in range(400)] + [-150.0] * 300
    rows = [("drop", y, float(i)) for i, y in enumerate(labels)] + [("rise", float(i), float(i)) for i in range(300)]
    found = isotonic.fit_isotonic(spark.createDataFrame(rows, "name string, label double, feature double"), ["name"], buckets=40)
    fitted = {(r["name"], r["feature"]): r["fitted"] for r in found.collect()}
    for a, b, total, n in isotonic.pool(labels, [1.0] * len(labels)):
        assert all(fitted["drop", float(i)] == pytest.approx(total / n) for i in range(a, b + 1))
    assert all(fitted["rise", float(i)] == i for i in range(300))
    assert written.count("isotonic-segments") <= 8
