"""Fits are the same however many datasets are fitted together."""

from __future__ import annotations

import numpy as np
import pytest

from trainyard.operators import  partials


def _by_key(df, cols):
    return {(r.user_id, r.name): tuple(r[c] for c in cols) for r in df.collect()}


def test_rows_are_packed_by_dataset(spark):
    # Made-up points of 50 datasets in turn.
    rows = [(f"d{i % 50}", [float(i), 1.0], float(i % 3)) for i in range(5000)]
    points = spark.createDataFrame(rows, "name string, x array<double>, w double")
    packed = partials.packed(points, ["name"])
    assert packed.count() < 50 + spark.sparkContext.defaultParallelism * 2
    sums = partials.partial_sums(packed, ["name"], ["s"], lambda k, block: {"s": block["w"] @ block["x"]})
    expected = {f"d{d}": [sum(w * x[k] for n, x, w in rows if n == f"d{d}") for k in (0, 1)] for d in range(50)}
    assert {r.name: r.s for r in sums.collect()} == expected
