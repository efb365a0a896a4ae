"""Schemas and codes of the service's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Run status codes; any other code, or NULL, is shown as failed.
QUEUED = 0
SUCCEEDED = 1
FAILED = 2

# Algorithm names the service can train, exactly as they must be spelled.
ALGORITHMS = ("KMeans", "GaussianMixture", "LogisticRegression", "DecisionTree", "RandomForest")
CLUSTERING = ("KMeans", "GaussianMixture")
CLASSIFIERS = ("LogisticRegression", "DecisionTree", "RandomForest")

POSITION_COLUMNS = ("user_id", "split", "name", "chunk", "line_no")
DATASET_KEY = ("user_id", "split", "name")

DATASET_LINES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

DATASET_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("train_dataset", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("model_path", T.StringType()),
])

TASK_RUNS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("input_dataset", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("result_path", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

RUN_OUTCOMES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("artifact_path", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TABLES = {
    "dataset_lines": DATASET_LINES,
    "dataset_files": DATASET_FILES,
    "model_runs": MODEL_RUNS,
    "task_runs": TASK_RUNS,
    "submissions": SUBMISSIONS,
    "run_outcomes": RUN_OUTCOMES,
    "delete_requests": DELETE_REQUESTS,
}
