"""Read the dataset text store: owner / split / file name / chunk folders.

Layout (Hive-style folders, so that Spark prunes them from filters)::

    <root>/user_id=<owner>/split=<train|test>/name=<file name>/chunk=<n>/<text files>

A file uploaded whole is chunk 0; a large upload split into chunk files has
one ``chunk=`` folder per file.  The folder layout has an explicit schema:
owner ids stay strings (``007`` is not read as 7) and chunk numbers are ints.

Lines are split on ``\\n`` only, so a carriage return before the break stays
in the value.  Each line gets its 0-based position within its chunk, computed
in parallel: every split of every file is counted, the counts are turned into
offsets, and each row adds its place within its split.  The offsets, one row
per split, are sent to the tasks, so the lines themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainyard.session import materialize

STORE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
])

_CHUNK = ["user_id", "split", "name", "chunk"]

#: Up to so many splits (50 TB in splits of 128 MB) are sent to every task, at about 200 bytes each.
MOST_SENT_SPLITS = 400_000


def read_text_store(spark: SparkSession, root: str, user_id: str | None = None,
                    split: str | None = None, name: str | None = None) -> DataFrame:
    """One row per stored line: user_id, split, name, chunk, line_no, value.

    Blank lines are kept.  Passing an owner, split or name filters on the
    folder columns, which Spark turns into partition pruning: only those
    folders are listed and read.

    The lines of each file split are counted at once; a store of more than
    ``MOST_SENT_SPLITS`` splits is joined to its offsets by a shuffle.
    """
    lines = (spark.read.schema(STORE_SCHEMA).option("lineSep", "\n")
             .option("basePath", root).text(root))
    for column, wanted in (("user_id", user_id), ("split", split), ("name", name)):
        if wanted is not None:
            lines = lines.where(F.col(column) == F.lit(wanted))
    lines = lines.select(
        *_CHUNK, "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    # Rows of one file split are consecutive within their task, so a row's
    # place in its split is its id minus the split's first id.
    splits = (lines.groupBy(*_CHUNK, "_file", "_block")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    in_chunk = Window.partitionBy(*_CHUNK).orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = materialize(splits.select(
        "_file", "_block",
        (F.coalesce(F.sum("_n").over(in_chunk), F.lit(0)) - F.col("_first")).alias("_shift")), "line-offsets")
    if offsets.count() <= MOST_SENT_SPLITS:
        offsets = F.broadcast(offsets)
    return (lines.join(offsets, ["_file", "_block"])
            .select(*_CHUNK, (F.col("_row") + F.col("_shift")).alias("line_no"), "value"))


def write_text_store(lines: DataFrame, root: str) -> None:
    """Write a table of lines (user_id, split, name, chunk, line_no, value) as a text store.

    Each chunk is written as one text file in line order.
    """
    (lines.repartition(*_CHUNK)
     .sortWithinPartitions(*_CHUNK, "line_no")
     .select(*_CHUNK, "value")
     .write.mode("errorifexists").option("lineSep", "\n")
     .partitionBy(*_CHUNK).text(root))
