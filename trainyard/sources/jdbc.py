"""Bulk import of a relational table in parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def import_table(spark: SparkSession, url: str, table: str, id_column: str,
                 num_partitions: int, properties: dict[str, str] | None = None,
                 schema_ddl: str | None = None) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries on ``id_column``.

    The id bounds are read first with one ``min``/``max`` query, so the ranges
    cover every row whatever the gaps between ids; Spark's range predicates
    are half-open and the first and last ranges are unbounded, so no row is
    read twice or missed.  ``schema_ddl`` (``customSchema``) keeps owner ids
    as strings and times as zone-less timestamps.
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    return (reader.option("partitionColumn", id_column)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(num_partitions))
            .load())
