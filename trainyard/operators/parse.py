"""Parse dataset lines into labels and dense feature arrays.

Accepted line shapes, after whitespace is normalised:

* ``label v1 v2 ... vn``         dense numbers
* ``label 1:v1 2:v2 ... n:vn``   LIBSVM with every index from 1 to n in order

Anything else (a bad or overflowing number, an index gap or index 0, indices
out of order, a mix of plain and indexed values, a missing label that leaves
an index first, pairs or ratings text) is marked not ok with a reason.  Blank
lines are flagged so callers can count or drop them.

The whole check is a handful of regular-expression and array expressions, so
it runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.functions.text import NUMBER, all_finite, normalise_ws

# Possessive repetition: the matcher never steps back into a row, so rows of any width match
# without using up the stack.
_DENSE = f"^{NUMBER}(?: {NUMBER})*+$"
_INDEXED = f"^{NUMBER}(?: [0-9]+:{NUMBER})++$"
_LABEL = f"^{NUMBER}$"
_INDEX_TOKEN = r" ([0-9]+):"

REASON_LABEL = "label is not a number"
REASON_TOKENS = "feature token is not a number or an index:value pair"
REASON_INDEX = "indices do not run 1, 2, ..., n in order"
REASON_RANGE = "number is not finite"


def parse_lines(lines: DataFrame, value: str = "value", has_label: bool = True,
                keep_blank: bool = False) -> DataFrame:
    """Add ``blank, label, x, width, ok, error`` to a DataFrame of raw lines.

    ``has_label=False`` reads every token as a feature (unlabelled numbers,
    no indices).  Blank lines are dropped unless ``keep_blank``; kept blank
    lines have ``blank`` true and NULL parse columns.

    The steps are separate projections so that each intermediate array is
    computed once per row and shared by the output columns.
    """
    keep = [c for c in lines.columns if c not in ("blank", "label", "x", "width", "ok", "error")]
    df = lines.withColumn("_norm", normalise_ws(value))
    df = df.withColumn("_blank", F.col("_norm") == "")
    norm = F.col("_norm")
    df = df.select("*", norm.rlike(_DENSE).alias("_dense"),
                   (norm.rlike(_INDEXED) if has_label else F.lit(False)).alias("_indexed"))
    # Indices run 1..n exactly when they rise strictly from 1 and the last is n.
    # Lines whose first index is not 1 or whose last index is not the token
    # count (most sparse lines) are rejected without extracting every index.
    n_tokens = F.size(F.split(norm, " ")) - 1
    first_idx = F.regexp_extract(norm, r"^[^ ]+ 0*([0-9]{1,9}):", 1)
    last_idx = F.regexp_extract(norm, r" 0*([0-9]{1,9}):[^ ]*$", 1)
    may_be_ordered = (first_idx == "1") & (last_idx == n_tokens.cast("string"))
    indices = F.when(may_be_ordered,
                     F.regexp_extract_all(norm, F.lit(_INDEX_TOKEN), 1).try_cast("array<int>"))
    df = df.select("*", F.when(F.col("_indexed"), indices).alias("_idx"))
    in_order = F.coalesce(F.col("_idx") == F.sequence(F.lit(1), F.size("_idx")), F.lit(False))
    df = df.select("*", in_order.alias("_in_order"))
    numbers_text = (F.when(F.col("_dense"), norm)
                    .when(F.col("_indexed") & F.col("_in_order"),
                          F.regexp_replace(norm, _INDEX_TOKEN, " ")))
    # Only text that matched the number syntax reaches the cast, so it cannot fail.
    df = df.select("*", F.split(numbers_text, " ").cast("array<double>").alias("_nums"))
    nums = F.col("_nums")
    df = df.select("*", (nums.isNotNull() & all_finite(nums)).alias("_ok"))
    ok = F.col("_ok")
    if has_label:
        label_ok = F.substring_index(norm, " ", 1).rlike(_LABEL)
        error = (F.when(ok, F.lit(None).cast("string"))
                 .when(~label_ok, F.lit(REASON_LABEL))
                 .when(F.col("_indexed") & ~F.col("_in_order"), F.lit(REASON_INDEX))
                 .when(nums.isNull(), F.lit(REASON_TOKENS))
                 .otherwise(F.lit(REASON_RANGE)))
        label = F.when(ok, F.element_at(nums, 1))
        x = F.when(ok, F.slice(nums, 2, F.size(nums) - 1))
    else:
        error = (F.when(ok, F.lit(None).cast("string"))
                 .when(nums.isNull(), F.lit(REASON_TOKENS))
                 .otherwise(F.lit(REASON_RANGE)))
        label = F.lit(None).cast("double")
        x = F.when(ok, nums)
    not_blank = ~F.col("_blank")
    parsed = F.struct(F.col("_blank").alias("blank"),
                      F.when(not_blank, label).alias("label"),
                      F.when(not_blank, x).alias("x"),
                      F.when(not_blank, ok).alias("ok"),
                      F.when(not_blank, error).alias("error"))
    # The results come out of a generator: Catalyst cannot push a filter on
    # them (``blank``, or a caller's ``ok``) below it, which would inline every
    # step above into the filter, evaluate each one many times per row, and
    # run them before the rows are spread over the cluster.
    df = df.select(*keep, F.inline(F.array(parsed)))
    if not keep_blank:
        df = df.where(~F.col("blank"))
    return df.withColumn("width", F.when(F.col("x").isNotNull(), F.size("x")).cast("int"))
