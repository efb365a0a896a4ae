"""Read the service's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """The Parquet path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``.

    The declared schema is applied so that column types never depend on what
    a file happens to contain (user ids stay strings, times stay zone-less).
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A table stored as one or two large row groups would otherwise be parsed
    by one or two tasks.  A scan that is already wide (the normal case for a
    large table) is returned as is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The dataset_lines table, spread over the cluster's cores for parsing."""
    return spread(read_table(spark, root, "dataset_lines"))
