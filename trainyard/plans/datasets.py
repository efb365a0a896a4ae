"""Jobs over the dataset store: parsing, quarantine, profiles and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.operators import profiles
from trainyard.session import new_work_dir
from trainyard.sources import formats
from trainyard.sources.tables import read_lines, read_table

# DuckDB number syntax, line shapes and the parse of every line (blank lines
# flagged), shared by the statements below that test the jobs.
_NUM_SQL = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PARSED_LINES_CTE = rf"""
n AS (
  SELECT user_id, split, name, chunk, line_no, value,
         trim(regexp_replace(value, '[\t\r\n ]+', ' ', 'g')) AS t
  FROM dataset_lines),
k AS (
  SELECT *, t = '' AS blank,
    regexp_full_match(t, '{_NUM_SQL}(?: {_NUM_SQL})*') AS dense,
    regexp_full_match(t, '{_NUM_SQL}(?: [0-9]+:{_NUM_SQL})+') AS indexed
  FROM n),
v AS (
  SELECT *,
    CASE WHEN blank THEN NULL
         WHEN dense THEN t
         WHEN indexed AND TRY_CAST(regexp_extract_all(t, ' ([0-9]+):', 1) AS INTEGER[])
                          = range(1, len(regexp_extract_all(t, ' ([0-9]+):', 1)) + 1)
         THEN regexp_replace(t, ' [0-9]+:', ' ', 'g') END AS nums_text
  FROM k),
d AS (SELECT *, CAST(string_split(nums_text, ' ') AS DOUBLE[]) AS nums FROM v),
o AS (
  SELECT *,
    CASE WHEN NOT blank THEN nums IS NOT NULL
         AND list_bool_and(list_transform(nums, lambda e: isfinite(e))) END AS ok
  FROM d)
"""

# DuckDB statement of what parse_dense_features returns, used to test it.
PARSE_DENSE_FEATURES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT user_id, split, name, chunk, line_no,
       CASE WHEN ok THEN nums[1] END AS label,
       CASE WHEN ok THEN nums[2:] END AS x,
       CASE WHEN ok THEN CAST(len(nums) - 1 AS INTEGER) END AS width,
       ok,
       CASE WHEN NOT ok THEN 'not ok' END AS error
FROM o WHERE NOT blank
"""

# DuckDB statement of quarantine_bad_lines, used to test it.
QUARANTINE_BAD_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT user_id, split, name, chunk, line_no, value, 'not ok' AS reason
FROM o WHERE NOT blank AND NOT ok
"""

# DuckDB statement of dataset_profiles, used to test it.
DATASET_PROFILES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT user_id, split, name, count(*) AS n_lines,
       count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT blank AND NOT ok) AS n_bad,
       count(DISTINCT value) AS n_distinct,
       CAST(min(len(nums) - 1) FILTER (WHERE ok) AS INTEGER) AS min_width,
       CAST(max(len(nums) - 1) FILTER (WHERE ok) AS INTEGER) AS max_width,
       count(*) FILTER (WHERE ok AND nums[1] = 0) AS n_label0,
       count(*) FILTER (WHERE ok AND nums[1] = 1) AS n_label1
FROM o GROUP BY user_id, split, name
"""

# DuckDB statement of the per-dataset line counts kept by the line-count stream.
LINE_COUNTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT user_id, split, name, count(*) AS n_lines,
       count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE NOT blank AND NOT ok) AS n_bad
FROM o GROUP BY user_id, split, name
"""

_TRIMMED_SQL = r"regexp_replace(value, '^[\t\r\n ]+|[\t\r\n ]+$', '', 'g')"
_PAIR_SQL = rf"^({_NUM_SQL}) *, *({_NUM_SQL})$"
_RATING_SQL = rf"^([0-9]+)::([0-9]+)::({_NUM_SQL})$"

# DuckDB statement of read_label_feature_pairs, used to test it.
READ_PAIRS_SQL = f"""
WITH s AS (SELECT *, {_TRIMMED_SQL} AS s FROM dataset_lines),
p AS (SELECT user_id, split, name, chunk, line_no,
             TRY_CAST(regexp_extract(s, '{_PAIR_SQL}', 1) AS DOUBLE) AS label,
             TRY_CAST(regexp_extract(s, '{_PAIR_SQL}', 2) AS DOUBLE) AS feature
      FROM s WHERE regexp_matches(s, '{_PAIR_SQL}'))
SELECT * FROM p WHERE isfinite(label) AND isfinite(feature)
"""

# DuckDB statement of read_ratings, used to test it.
READ_RATINGS_SQL = f"""
WITH s AS (SELECT *, {_TRIMMED_SQL} AS s FROM dataset_lines),
r AS (SELECT user_id, split, name, chunk, line_no,
             TRY_CAST(regexp_extract(s, '{_RATING_SQL}', 1) AS INTEGER) AS rater,
             TRY_CAST(regexp_extract(s, '{_RATING_SQL}', 2) AS INTEGER) AS item,
             TRY_CAST(regexp_extract(s, '{_RATING_SQL}', 3) AS DOUBLE) AS rating
      FROM s WHERE regexp_matches(s, '{_RATING_SQL}'))
SELECT user_id, split, name, chunk, line_no, rater, item, CAST(rating AS FLOAT) AS rating
FROM r WHERE rater IS NOT NULL AND item IS NOT NULL AND isfinite(rating)
"""

# DuckDB statement of read_sparse_libsvm, used to test it.
READ_SPARSE_SQL = rf"""
WITH n AS (
  SELECT user_id, split, name, chunk, line_no,
         trim(regexp_replace(value, '[\t\r\n ]+', ' ', 'g')) AS t
  FROM dataset_lines),
s AS (
  SELECT user_id, split, name, chunk, line_no,
         TRY_CAST(split_part(t, ' ', 1) AS DOUBLE) AS label,
         TRY_CAST(regexp_extract_all(t, ' ([0-9]+):', 1) AS INTEGER[]) AS indices,
         TRY_CAST(regexp_extract_all(t, ':({_NUM_SQL})', 1) AS DOUBLE[]) AS vals
  FROM n WHERE regexp_full_match(t, '{_NUM_SQL}(?: [0-9]+:{_NUM_SQL})*')),
f AS (
  SELECT * FROM s
  WHERE isfinite(label)
    AND coalesce(list_bool_and(list_transform(indices, lambda i: i IS NOT NULL AND i > 0)), true)
    AND indices = list_sort(list_distinct(indices))
    AND coalesce(list_bool_and(list_transform(vals, lambda e: isfinite(e))), true))
SELECT user_id, split, name, chunk, line_no, label,
       CAST(coalesce(max(list_max(indices)) OVER (PARTITION BY user_id, split, name), 0)
            AS INTEGER) AS size,
       indices, vals
FROM f
"""

# DuckDB statement of train_test_overlap, used to test it.
TRAIN_TEST_OVERLAP_SQL = r"""
WITH n AS (SELECT user_id, split, name, trim(regexp_replace(value, '[\t\r\n ]+', ' ', 'g')) AS t
           FROM dataset_lines),
tr AS (SELECT DISTINCT user_id, t FROM n WHERE split = 'train' AND t <> ''),
te AS (SELECT DISTINCT user_id, name FROM dataset_lines WHERE split = 'test'),
c AS (SELECT n.user_id, n.name, count(*) AS n_lines, count(tr.t) AS n_in_train
      FROM n LEFT JOIN tr ON tr.user_id = n.user_id AND tr.t = n.t
      WHERE n.split = 'test' AND n.t <> '' GROUP BY n.user_id, n.name)
SELECT te.user_id, te.name, coalesce(c.n_lines, 0) AS n_lines,
       coalesce(c.n_in_train, 0) AS n_in_train,
       CASE WHEN coalesce(c.n_lines, 0) > 0 THEN c.n_in_train / c.n_lines END AS share
FROM te LEFT JOIN c ON c.user_id = te.user_id AND c.name = te.name
"""

# DuckDB statement of duplicate_lines_report, used to test it.
DUPLICATE_LINES_SQL = """
SELECT user_id, split, name, value, count(*) AS n_copies,
       arg_min(chunk, (chunk, line_no)) AS first_chunk,
       arg_min(line_no, (chunk, line_no)) AS first_line_no
FROM dataset_lines GROUP BY user_id, split, name, value HAVING count(*) >= 2
"""

# DuckDB statement of dataset_index_reconciliation, used to test it.
INDEX_RECONCILIATION_SQL = """
WITH f AS (SELECT user_id, split, name, count(*) AS n_listings FROM dataset_files GROUP BY ALL),
     l AS (SELECT user_id, split, name, count(*) AS n_lines FROM dataset_lines GROUP BY ALL)
SELECT coalesce(f.user_id, l.user_id) AS user_id, coalesce(f.split, l.split) AS split,
       coalesce(f.name, l.name) AS name,
       CASE WHEN l.n_lines IS NULL THEN 'index_only' ELSE 'store_only' END AS side,
       coalesce(f.n_listings, 0) AS n_listings, coalesce(l.n_lines, 0) AS n_lines
FROM f FULL OUTER JOIN l ON f.user_id = l.user_id AND f.split = l.split AND f.name = l.name
WHERE f.n_listings IS NULL OR l.n_lines IS NULL
"""

# DuckDB statement of user_dataset_lists, used to test it.
USER_DATASET_LISTS_SQL = """
SELECT user_id, split, list_sort(list(name)) AS names, count(*) AS n_names
FROM dataset_files GROUP BY user_id, split
"""

# DuckDB statement of copy_task_inputs_to_results, used to test it.
COPY_TASK_INPUTS_SQL = """
SELECT t.task_id, l.chunk, l.line_no, l.value
FROM task_runs t JOIN dataset_lines l
  ON l.user_id = t.user_id AND l.split = 'train' AND l.name = t.input_dataset
WHERE t.status = 0
"""


TASK_RESULT_SCHEMA = "chunk int, line_no bigint, value string, task_id bigint"
SCORED_RESULT_SCHEMA = "chunk int, line_no bigint, label double, prediction double, task_id bigint"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root)


def parse_dense_features(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line as ``label`` and dense ``x``, or ``ok`` false with a reason."""
    return profiles.parsed_positions(_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every unparseable non-blank line to a quarantine table and return it."""
    out = out or new_work_dir(spark, "quarantine")
    profiles.bad_lines(_lines(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def dataset_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: line counts (all, blank, parsed, bad, distinct), width range and label balance."""
    return profiles.dataset_profiles(_lines(spark, root))


def read_sparse_libsvm(spark: SparkSession, root: str) -> DataFrame:
    """Labelled sparse LIBSVM lines as 1-based indices and values, with each dataset's width."""
    return formats.read_sparse_libsvm(_lines(spark, root))


def read_label_feature_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Headerless ``label,feature`` lines as two doubles; other lines are skipped."""
    return formats.read_label_feature_pairs(_lines(spark, root))


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    """``user::item::rating`` lines as rater, item and rating; other lines are skipped."""
    return formats.read_ratings(_lines(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Every exact line text occurring more than once in a dataset, with its count and first position."""
    return profiles.duplicate_lines(_lines(spark, root))


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each test dataset, how many of its lines also occur in the owner's training data."""
    return profiles.train_test_overlap(_lines(spark, root))


def dataset_index_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Datasets listed in the index but not stored, and stored datasets the index does not list."""
    return profiles.index_reconciliation(read_table(spark, root, "dataset_files"),
                                         _lines(spark, root))


def user_dataset_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's training and test file names, sorted, as offered for selection."""
    return profiles.dataset_name_lists(read_table(spark, root, "dataset_files"))


def approx_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """A HyperLogLog estimate of each dataset's distinct line texts, cheap for the largest datasets."""
    return profiles.approx_distinct_lines(_lines(spark, root))


def approx_frequent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts making up more than 1% of their dataset, with their counts."""
    return profiles.frequent_lines(_lines(spark, root))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every feature of each cleanly parsed dataset."""
    return profiles.feature_quartiles(profiles.parsed_positions(_lines(spark, root)))


def copy_task_inputs(tasks: DataFrame, lines: DataFrame) -> DataFrame:
    """Each queued task's result as the service produces it: a copy of its training file.

    The training split is read even when the task names a test file.
    """
    queued = (tasks.where(F.col("status") == 0)
              .select("task_id", "user_id", F.col("input_dataset").alias("name")))
    train = lines.where(F.col("split") == "train")
    return queued.join(train, ["user_id", "name"]).select("task_id", "chunk", "line_no", "value")


def write_task_results(results: DataFrame, out: str, without_lines: DataFrame | None = None) -> None:
    """Write results partitioned by task id; a rerun replaces only its own tasks.

    ``without_lines`` names (by ``task_id``) tasks of this run that have no result now. What an
    earlier run left for them is replaced by a single marked row, which readers pass over.
    """
    if without_lines is not None:
        results = results.withColumn("no_lines", F.lit(None).cast("boolean")).unionByName(
            without_lines.select("task_id", F.lit(True).alias("no_lines")), allowMissingColumns=True)
    (results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task_id").parquet(out))


def read_task_results(spark: SparkSession, out: str, task_id: int | None = None,
                      schema: str = TASK_RESULT_SCHEMA) -> DataFrame:
    """Read written results back; one task's results are read from its folder only."""
    df = spark.read.schema(f"{schema}, no_lines boolean").parquet(out).where("no_lines is null").drop("no_lines")
    if task_id is not None:
        df = df.where(F.col("task_id") == F.lit(task_id))
    return df


def copy_task_inputs_to_results(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Each queued task's result as the service produces it today: a copy of its training file,
    written partitioned by task id and read back.

    Run again with the same ``out``, the job replaces the results of the tasks queued now, also
    where a task's file has no lines any more."""
    out = out or new_work_dir(spark, "task-copies")
    tasks, lines = read_table(spark, root, "task_runs"), _lines(spark, root)
    stored = lines.where(F.col("split") == "train").select("user_id", F.col("name").alias("input_dataset")).distinct()
    missing = tasks.where(F.col("status") == 0).join(stored, ["user_id", "input_dataset"], "left_anti")
    write_task_results(copy_task_inputs(tasks, lines), out, missing)
    return read_task_results(spark, out).select("task_id", "chunk", "line_no", "value")
