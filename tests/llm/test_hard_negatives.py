"""Hard negatives against brute force, on vectors made up for the test."""

import math

import numpy as np
import pytest

from trainyard.llm import hard_negatives
from trainyard.llm.hard_negatives import encode, mine_hard_negatives, score_intervals

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank string, code string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    out = []
    for i in range(700):
        vector = (centres[i % 4] * 0.3 + rng.normal(size=12) * 0.3).astype(np.float32)
        if i % 50 < 3:
            vector = np.full(12, 0.25, np.float32)  # ties
        out.append((i - 100, vector.tolist(), int(rng.integers(3)), "a", "b", "c"))
    out += [(1000, None, 1, "a", "b", "c"), (1020, [1.0, None], 1, "a", "b", "c"), (1040, [math.nan] * 12, 1, "a", "b", "c"),
            (1060, [math.inf] * 12, 1, "a", "b", "c"), (1080, [0.1] * 12, None, "a", "b", "c"), (1100, [], 0, "a", "b", "c"),
            (None, [0.1] * 12, 0, "a", "b", "c"), (1120, [0.5, 0.25], 2, "a", "b", "c"), (1140, [-0.0] * 12, 2, "a", "b", "c"),
            (1160, [0.3] * 12, 77, "a", "b", "c")]
    return [*out, out[0], out[20]]


def brute_force(rows, step):
    sound = {i: (label, np.floor(256 * np.pad(np.array(v, np.float64), (0, 12 - len(v)))).astype(int))
             for i, v, label, *_ in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in sound.items():
        if a % step:
            continue
        scored = sorted((-int(w @ v), i, other == label) for i, (other, w) in sound.items() if i != a)
        for p, i, _ in [x for x in scored if x[2]][:5]:
            fits = [x for x in scored if not x[2] and -80 * p <= -100 * x[0] <= -100 * p][:5]
            out |= {(a, i, k + 1, x[1], -p, -x[0]) for k, x in enumerate(fits)}
    return out


@pytest.mark.parametrize("block", [8192, 90])
def test_equals_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 5)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 20 = 0").collect()
    expected = brute_force(rows, 20)
    assert len(expected) > 300
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_few_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table.limit(0), "vec_id % 20 = 0").collect() == []
    assert mine_hard_negatives(table.where("vec_id = 1160"), "vec_id % 20 = 0").collect() == []


@pytest.mark.parametrize("width", [1, 3, 64, 130])
def test_intervals_hold_the_scores(width):
    rng = np.random.default_rng(width)
    vectors = np.floor(rng.normal(size=(300, width)) * 10.0 ** rng.integers(0, 5, size=(300, 1)))
    vectors[:5] = 0
    lowest, highest = score_intervals(vectors[:40], encode(vectors))
    scores = vectors[:40] @ vectors.T
    assert (lowest <= scores).all() and (scores <= highest).all()
    assert (highest - lowest)[scores != 0].mean() < 2 * np.abs(np.linalg.norm(vectors[:40], axis=1)[:, None] * np.linalg.norm(vectors, axis=1))[scores != 0].mean()
