"""Staged tables and task batches shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.session import materialize


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    The written rows outlive the executors that made them, and what is derived from them
    twice agrees with itself.
    """
    return materialize(df, label)


def shuffle_width(spark: SparkSession) -> int:
    """How many partitions a shuffle of this session starts with."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
