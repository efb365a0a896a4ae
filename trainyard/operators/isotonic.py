"""Isotonic (non-decreasing) least-squares regression for many datasets at once.

Rows are first reduced to one row per (dataset, feature value) with the sum
and count of labels.  The fit is then found in parts:

1. all values are cut, in order, into parts of bounded size, and each
   dataset's share of a part is pooled on its own (pool adjacent violators);
2. where borders between parts are still violated, the dataset is split at its
   mean: values fitted below the mean all come before those fitted above it, and
   the split lies where the running sum of differences from the mean is lowest.
   Both sides are fitted on their own.  Without such a split, the mean is the fit.

Each round splits all open segments at once, so the rounds grow with the
logarithm of the parts, and no task holds more than one part.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainyard.session import materialize

#: About so many feature values make a part.
PART_ROWS = 100_000

#: Sums this small beside what they add up are rounding errors.
ROUNDING = 1e-12


def pool(sums: list[float], counts: list[float]) -> list[tuple[int, int, float, float]]:
    """Pool adjacent violators over ordered (sum, count) cells.

    Returns blocks ``(first, last, sum, count)`` of cell positions whose means
    never decrease.
    """
    blocks: list[list[float]] = []
    for i, (s, n) in enumerate(zip(sums, counts)):
        blocks.append([i, i, s, n])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            last = blocks.pop()
            prev = blocks[-1]
            prev[1], prev[2], prev[3] = last[1], prev[2] + last[2], prev[3] + last[3]
    return [(int(b[0]), int(b[1]), b[2], b[3]) for b in blocks]


def _pooled(key: list[str]):
    """Pool the values of a part; a block keeps the lowest value of its first."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("low")
        blocks = pool(pdf["total"].tolist(), pdf["n"].tolist())
        out = pdf.iloc[[b[0] for b in blocks]][key + ["part", "low"]].copy()
        out["total"] = [b[2] for b in blocks]
        out["n"] = [b[3] for b in blocks]
        return out
    return run


def _fitted(key: list[str]):
    """Give each feature value the level of the last block that begins at or below it."""
    def run(cells: pd.DataFrame, levels: pd.DataFrame) -> pd.DataFrame:
        levels = levels.sort_values("low")
        at = np.searchsorted(levels["low"].to_numpy(), cells["low"].to_numpy(), side="right") - 1
        out = cells[key].copy()
        out["feature"] = cells["low"]
        out["fitted"] = levels["level"].to_numpy()[at]
        out["n_rows"] = cells["n"].astype("int64")
        return out
    return run


def _pieces(blocks: DataFrame, segment: list[str]) -> DataFrame:
    """Each segment's share of each part: the segment's mean, the sum of differences from it in
    the parts before, and whether any border between the segment's parts is violated."""
    whole = Window.partitionBy(*segment)
    order = whole.orderBy("part")
    ends = blocks.groupBy(*segment, "part").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"),
        F.min_by(F.struct("total", "n"), "low").alias("first"), F.max_by(F.struct("total", "n"), "low").alias("last"))
    before = F.lag("last").over(order)
    crossed = before["total"] * F.col("first.n") >= F.col("first.total") * before["n"]
    gap = F.coalesce(F.sum(F.col("total") - F.col("mean") * F.col("n")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (ends.withColumns({"mean": F.sum("total").over(whole) / F.sum("n").over(whole), "crossed": crossed})
            .select(*segment, "part", "mean", gap.alias("gap"), F.coalesce(F.bool_or("crossed").over(whole), F.lit(False)).alias("violated")))


def _levels(blocks: DataFrame, key: list[str]) -> DataFrame:
    """``key, part, low, level``: the fit from each block's lowest value on."""
    segment = [*key, "segment"]
    row = [*key, "part", "low"]
    waiting, done = blocks.withColumn("segment", F.lit(float("-inf"))), []
    while True:
        tried = materialize(waiting.join(_pieces(waiting, segment), [*segment, "part"]), "isotonic-segments")
        done.append(tried.where(~F.col("violated")).select(*row, (F.col("total") / F.col("n")).alias("level")))
        tried = tried.where("violated")
        if tried.isEmpty():
            break
        off = F.col("total") - F.col("mean") * F.col("n")
        so_far = F.col("gap") + F.sum(off).over(Window.partitionBy(*segment, "part").orderBy("low"))
        lowest = (tried.withColumns({"off": off, "so_far": so_far}).groupBy(*segment, "part")
                  .agg(F.min_by("low", "so_far").alias("low"), F.min("so_far").alias("so_far"), F.sum(F.abs("off")).alias("size")))
        whole = Window.partitionBy(*segment)  # a row a part
        cut = F.when(F.min("so_far").over(whole) < -ROUNDING * F.sum("size").over(whole), F.min_by("low", "so_far").over(whole))
        tried = materialize(tried.join(lowest.select(*segment, "part", cut.alias("cut")), [*segment, "part"]), "isotonic-cuts")
        done.append(tried.where("cut is null").select(*row, F.col("mean").alias("level")))
        after = F.when(F.col("low") > F.col("cut"), F.col("cut")).otherwise(F.col("segment"))
        waiting = tried.where("cut is not null").select(*row, "total", "n", after.alias("segment"))
    return reduce(DataFrame.unionByName, done)


def fit_isotonic(pairs: DataFrame, key: list[str], buckets: int | None = None) -> DataFrame:
    """``key, feature, fitted, n_rows`` for every distinct feature value of each dataset.

    ``buckets``: the least number of parts; by default that of the session's shuffles.
    """
    spark = pairs.sparkSession
    cells = materialize(pairs.groupBy(*key, F.col("feature").alias("low")).agg(
        F.sum("label").cast("double").alias("total"), F.count(F.lit(1)).cast("double").alias("n")), "isotonic-values")
    parts = max(buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-cells.count() // PART_ROWS))
    cells = materialize(cells.repartitionByRange(parts, *key, "low").withColumn("part", F.spark_partition_id()), "isotonic-parts")
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in pairs.schema.fields if f.name in key)
    block_schema = f"{key_schema}, part int, low double, total double, n double"
    blocks = cells.groupBy(*key, "part").applyInPandas(_pooled(key), block_schema)
    levels = _levels(materialize(blocks, "isotonic-blocks"), key)
    return (cells.groupBy(*key, "part").cogroup(levels.groupBy(*key, "part"))
            .applyInPandas(_fitted(key), f"{key_schema}, feature double, fitted double, n_rows long"))
