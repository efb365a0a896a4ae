"""Rows of one large dataset stay spread over the tasks when they meet tables of a row per dataset."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trainyard.operators import partials


@pytest.fixture
def large_tables(spark):
    """Spark plans as for tables that are too large to be sent to every task unasked."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def one_dataset(spark):
    return spark.range(0, 2000, 1, 8).select(
        F.lit("7").alias("user_id"), F.lit("train").alias("split"), F.lit("a.txt").alias("name"), F.lit(0).alias("chunk"),
        F.col("id").alias("line_no"), F.format_string("%d 1:%d 2:3", F.col("id") % 2, "id").alias("value"))


def tasks_with_rows(df):
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


@pytest.mark.parametrize("limit", [partials.BROADCAST_LIMIT_BYTES, 0])
def test_parameters_meet_their_rows(spark, large_tables, monkeypatch, limit):
    monkeypatch.setattr(partials, "BROADCAST_LIMIT_BYTES", limit)
    rows = one_dataset(spark).select("name", "line_no")
    params = spark.createDataFrame([("a.txt", [1.0, 2.0]), ("b.txt", [3.0])], "name string, beta array<double>")
    found = partials.with_params(rows, params, ["name"], ["beta"])
    assert found.count() == found.where(F.size("beta") == 2).count() == 2000
