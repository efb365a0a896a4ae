"""Column rules of the run history: status labels, comments, paths, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trainyard.functions.text import col_of
from trainyard.schemas import ALGORITHMS, CLASSIFIERS


def status_label(status) -> Column:
    """0 is running, 1 succeeded; any other code or NULL is shown as failed."""
    status = col_of(status)
    return (F.when(status == 0, F.lit("running"))
            .when(status == 1, F.lit("succeeded"))
            .otherwise(F.lit("failed")))


def null_if_empty(comment) -> Column:
    """An empty comment is stored as NULL; whitespace-only comments are kept."""
    comment = col_of(comment)
    return F.when(comment == "", F.lit(None).cast("string")).otherwise(comment)


def is_known_algorithm(algorithm) -> Column:
    """Exact, case-sensitive match against the trainable algorithm names."""
    return F.coalesce(col_of(algorithm).isin(*ALGORITHMS), F.lit(False))


def category_for(algorithm) -> Column:
    """1 for classifiers, which are scored on a separate test set; else 0."""
    return F.when(col_of(algorithm).isin(*CLASSIFIERS), F.lit(1)).otherwise(F.lit(0))


def model_location(root: str, user_id, model_id) -> Column:
    """``root/<user>/model/<id>``; NULL when the owner or id is NULL."""
    return F.concat(F.lit(root.rstrip("/") + "/"), col_of(user_id), F.lit("/model/"),
                    col_of(model_id).cast("string"))


def result_location(root: str, user_id, task_id) -> Column:
    """``root/<user>/result/<id>``; NULL when the owner or id is NULL."""
    return F.concat(F.lit(root.rstrip("/") + "/"), col_of(user_id), F.lit("/result/"),
                    col_of(task_id).cast("string"))


def format_time(ts) -> Column:
    """A time without zone as ``yyyy-MM-dd HH:mm:ss``, as stored, whatever the session's zone."""
    return F.substring(col_of(ts).cast("timestamp_ntz").cast("string"), 1, 19)
