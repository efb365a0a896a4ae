"""Text store: exact round trip of lines and pruning to one owner's folders."""

from __future__ import annotations

import os
import tempfile

from trainyard.sources import text_store
from trainyard.sources.text_store import read_text_store, write_text_store

SCHEMA = "user_id string, split string, name string, chunk int, line_no bigint, value string"


def test_round_trip_and_pruning(spark):
    # Made-up lines for the test: an owner id with leading zeros, a name with a
    # space, blank and whitespace-only lines, a carriage return, repeats and chunks.
    rows = [("007", "train", "a b.txt", 0, i, v) for i, v in
            enumerate(["1 2 3", "", "  x\r", "1\t2", "dup", "dup"])]
    rows += [("8", "test", "c.txt", c, i, f"{c}-{i}") for c in (0, 1, 2) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "s")
    write_text_store(df, store)
    back = read_text_store(spark, store)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    one = read_text_store(spark, store, user_id="007")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(user_id" in plan
    assert sorted(map(tuple, one.collect())) == sorted(r for r in rows if r[0] == "007")


def test_line_positions_when_a_file_is_split_across_tasks(spark, monkeypatch):
    # Made-up lines for the test: one 2,000-line file of varying line lengths.
    rows = [("9", "train", "big.txt", 0, i, "x" * (i % 37) + str(i)) for i in range(2000)]
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "s")
    write_text_store(spark.createDataFrame(rows, SCHEMA), store)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = read_text_store(spark, store)
        assert back.rdd.getNumPartitions() > 10
        assert sorted(map(tuple, back.collect())) == sorted(rows)
        assert "Exchange hashpartitioning" not in back._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(text_store, "MOST_SENT_SPLITS", 3)
        assert sorted(map(tuple, read_text_store(spark, store).collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
