"""Approximate jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trainyard.plans import datasets


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return datasets.read_lines(spark, sf0001).toPandas()


KEY = ["user_id", "split", "name"]


def test_approx_distinct(spark, sf0001, lines):
    got = datasets.approx_distinct_lines(spark, sf0001).toPandas().set_index(KEY)
    exact = lines.groupby(KEY).value.agg(["size", "nunique"])
    assert len(got) == len(exact)
    for k, row in exact.iterrows():
        g = got.loc[k]
        assert g.n_lines == row["size"]
        assert g.approx_distinct <= g.n_lines
        assert abs(g.approx_distinct - row["nunique"]) <= 0.05 * row["nunique"]


def test_frequent_lines(spark, sf0001, lines):
    got = datasets.approx_frequent_lines(spark, sf0001).toPandas()
    reported = {(r.user_id, r.split, r.name, r.value): r.approx_count for r in got.itertuples()}
    for k, g in lines.groupby(KEY):
        n = len(g)
        counts = g.value.value_counts()
        for value, c in counts.items():
            key = (*k, value)
            if c > 0.01 * n:
                assert key in reported
            if key in reported:
                assert c > 0.005 * n
                assert abs(reported[key] - c) <= 0.001 * n


def test_feature_quartiles(spark, sf0001):
    got = datasets.approx_feature_quantiles(spark, sf0001).toPandas()
    parsed = datasets.parse_dense_features(spark, sf0001).toPandas()
    assert len(got) > 0
    for r in got.itertuples():
        g = parsed[(parsed.user_id == r.user_id) & (parsed.split == r.split)
                   & (parsed.name == r.name)]
        assert g.ok.all()
        v = np.sort(np.array([x[r.f - 1] for x in g.x]))
        n = len(v)
        assert r.n_rows == n
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = np.nonzero(v == q)[0] + 1
            assert len(ranks) > 0, "a quartile is a value of the feature"
            assert np.min(np.abs(ranks - target)) <= 0.01 * n
