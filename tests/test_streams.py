"""Streams stopped and restarted from their checkpoint equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from trainyard.operators import profiles
from trainyard.operators.parse import parse_lines
from trainyard.sources.run_tables import read_runs
from trainyard.sources.tables import read_table
from trainyard.streaming import jobs


def _land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


def _halves(df, column):
    return df.where(F.pmod(F.xxhash64(column), F.lit(2)) == 0), \
        df.where(F.pmod(F.xxhash64(column), F.lit(2)) == 1)


def _bag(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_line_counts_survive_restart(spark, odd):
    lines = read_table(spark, odd, "dataset_lines")
    first, second = _halves(lines, "value")
    work = tempfile.mkdtemp(prefix="stream-counts-")
    land, out, ckpt = (os.path.join(work, d) for d in ("land", "out", "ckpt"))
    _land(first, land, 0)
    jobs.run_line_counts(spark, land + "/*", out, ckpt)
    _land(second, land, 1)
    got = jobs.run_line_counts(spark, land + "/*", out, ckpt)
    exp = profiles.line_counts(lines)
    assert _bag(got, exp.columns) == _bag(exp, exp.columns)


def test_quarantine_each_line_once(spark, odd):
    lines = read_table(spark, odd, "dataset_lines")
    first, second = _halves(lines, "line_no")
    work = tempfile.mkdtemp(prefix="stream-quarantine-")
    land, out, ckpt = (os.path.join(work, d) for d in ("land", "out", "ckpt"))
    _land(first, land, 0)
    jobs.run_quarantine(spark, land + "/*", out, ckpt)
    _land(second, land, 1)
    bad_dir, good_dir = jobs.run_quarantine(spark, land + "/*", out, ckpt)
    bad = spark.read.parquet(bad_dir)
    exp = profiles.bad_lines(lines)
    cols = ["user_id", "split", "name", "chunk", "line_no", "value"]
    assert _bag(bad, cols) == _bag(exp, cols)
    good = spark.read.parquet(good_dir)
    assert good.count() == parse_lines(lines).where("ok").count()


def test_parsed_batch_is_read_in_small_pieces(spark):
    """One landed file is one task's to parse, but not one task's to pass on."""
    work = tempfile.mkdtemp(prefix="stream-pieces-")
    land, out, ckpt = (os.path.join(work, d) for d in ("land", "out", "ckpt"))
    value = F.concat_ws(" ", F.lit("1"), *[F.rand(k) for k in range(4)])
    lines = spark.range(40000).select(F.lit(0).alias("chunk"), F.col("id").alias("line_no"), F.lit("n").alias("name"),
                                      F.lit("train").alias("split"), F.lit("u").alias("user_id"), value.alias("value"))
    _land(lines, land, 0)
    limits = {"parquet.block.size": "300000", "spark.sql.files.maxPartitionBytes": "300000", "spark.sql.files.openCostInBytes": "0"}
    for name, limit in limits.items():
        spark.conf.set(name, limit)
    try:
        _, good = jobs.run_quarantine(spark, land + "/*", out, ckpt)
    finally:
        for name in limits:
            spark.conf.unset(name)
    rows = spark.read.parquet(good).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in rows) == 40000
    assert len(rows) > 3


def test_no_line_is_scored_without_a_usable_dataset(spark):
    from trainyard.plans.streams import stream_score_dataset_lines
    from trainyard.schemas import DATASET_LINES

    # Made-up datasets for the test: one with a bad line, ten whose rows are all equal.
    rows = [("u", "train", "bad.txt", 0, 0, "1 2"), ("u", "train", "bad.txt", 0, 1, "x")]
    rows += [("u", "train", f"{n}.txt", 0, i, "0 1 1") for n in range(10) for i in range(2)]
    root = tempfile.mkdtemp(prefix="stream-unusable-")
    spark.createDataFrame(rows, DATASET_LINES).write.parquet(f"{root}/dataset_lines.parquet")
    got = stream_score_dataset_lines(spark, root)
    assert got.count() == 0 and got.columns[-1] == "cluster"
