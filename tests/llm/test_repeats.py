"""Repeated lines, hashes and ids that could be mistaken; all texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from trainyard.llm import hashing, near_duplicates, word_encoding
from trainyard.llm.line_duplicates import drop_repeated_lines, repeated_lines


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, old = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(old[j] + (x != y), old[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("block", [4_000_000, 700])
def test_a_line_goes_only_for_an_earlier_one(spark, block):
    rng = random.Random(8)
    base = ["".join(rng.choices("abcd ", k=rng.randrange(18, 40))) for _ in range(12)]
    lines = []
    for _ in range(260):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = rng.choice(["", "a", "x", "é"])
        lines.append("".join(line))
    expected = set()
    for i, line in enumerate(lines):
        near = [x for x in lines[:i] if x == line or (min(len(x.encode()), len(line.encode())) >= 20 and edits_between(x.encode(), line.encode()) <= 2)]
        if near and line.strip():
            expected.add((i // 4 - 30, i % 4))
    docs = spark.createDataFrame([(i // 4 - 30, "\n".join(lines[i:i + 4])) for i in range(0, len(lines), 4)], "doc_id long, text string").repartition(5)
    found = {(r["doc_id"], k) for r in repeated_lines(docs, block_bytes=block).collect() for k in r["gone"]}
    assert found == expected


def test_chains_lose_no_line_that_repeats_nothing_earlier(spark):
    rows = [(1, "item number 0000 of the long list"), (2, "item number 1111 of the long list"), (3, "item number 0011 of the long list")]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: rows[0][1], 2: rows[1][1], 3: ""}


def patterned(n):
    """Two different words of a's and b's whose polynomial hashes modulo a power of two are equal."""
    word = "a"
    while len(word) < n:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_patterned_words_have_different_hashes():
    for n in (64, 1024, 4096):
        data = np.frombuffer("".join(patterned(n)).encode(), np.uint8)
        a, b = hashing.Sums(data).hash(np.array([0, n]), np.array([n, 2 * n]))
        assert a != b
    text = np.frombuffer(b"xy" * 900 + b"z" + b"xy" * 900, np.uint8)
    a, b = hashing.Sums(text).hash(np.array([0, 1801]), np.array([1800, 3601]))
    assert a == b  # wherever it lies


def test_ids_are_reused_only_for_the_same_text(monkeypatch):
    space = np.zeros(256, bool)
    space[32] = True
    monkeypatch.setattr(word_encoding.Sums, "hash", lambda self, start, end, extra=0: (end - start).astype(np.uint64))
    encoder = word_encoding.PartEncoder(lambda texts: [[sum(t.encode()), len(t)] for t in texts], space)
    for texts in (["ab cd", "cd"], ["ef", "ab"]):
        got = [i for _, _, ids in encoder(pa.array(texts)) for i in ids]
        parts = [p for t in texts for p in ([t[:2], t[2:]] if len(t) > 2 else [t])]
        assert got == [i for p in parts for i in (sum(p.encode()), len(p))]


def test_near_copies_with_any_id(spark):
    text = " ".join(f"w{k}" for k in range(60))
    ids = [-5, -6, -1, -2, 0, 7]
    rows = [(i, text + f" end{k}") for k, i in enumerate(ids)] + [(None, text)]
    for parts in (1, 7):
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == {i: -6 for i in ids} | {None: None}
