"""Dataset-level summaries over parsed lines.

Every summary groups by the dataset key with partial (map-side) aggregation,
so a dataset holding a large share of all lines is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.functions.text import normalise_ws
from trainyard.operators.parse import parse_lines
from trainyard.schemas import DATASET_KEY, POSITION_COLUMNS


def parsed_positions(lines: DataFrame) -> DataFrame:
    """Parsed non-blank lines with positions: label, x, width, ok, error."""
    return parse_lines(lines).select(*POSITION_COLUMNS, "label", "x", "width", "ok", "error")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not parse, with their raw value and a reason."""
    return (parse_lines(lines).where(~F.col("ok"))
            .select(*POSITION_COLUMNS, "value", F.col("error").alias("reason")))


def dataset_profiles(lines: DataFrame) -> DataFrame:
    """Line, blank, ok, bad and distinct counts, width range and label balance."""
    p = parse_lines(lines, keep_blank=True)
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return (p.groupBy(*DATASET_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("blank")).alias("n_blank"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~F.col("blank") & ~ok).alias("n_bad"),
        F.count_distinct("value").alias("n_distinct"),
        F.min(F.when(ok, F.col("width"))).alias("min_width"),
        F.max(F.when(ok, F.col("width"))).alias("max_width"),
        F.count_if(ok & (F.col("label") == 0)).alias("n_label0"),
        F.count_if(ok & (F.col("label") == 1)).alias("n_label1"),
    ))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per dataset: all lines, blank lines and non-blank lines that do not parse."""
    p = parse_lines(lines, keep_blank=True)
    return (p.groupBy(*DATASET_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("blank")).alias("n_blank"),
        F.count_if(~F.col("blank") & ~F.coalesce(F.col("ok"), F.lit(False))).alias("n_bad")))


def dataset_widths(lines: DataFrame) -> DataFrame:
    """Per dataset, its single common width over ok rows, else NULL."""
    p = parse_lines(lines).where(F.col("ok"))
    return (p.groupBy(*DATASET_KEY)
            .agg(F.min("width").alias("_lo"), F.max("width").alias("_hi"))
            .select(*DATASET_KEY, F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
                    .cast("int").alias("width")))


def clean_datasets(parsed: DataFrame, key=DATASET_KEY, min_distinct: int = 1) -> DataFrame:
    """Datasets whose parsed rows are all ok and share one width of at least 1.

    ``parsed`` holds non-blank parsed rows.  With ``min_distinct`` 2 a dataset
    also needs two different feature rows (what a 2-cluster fit requires).
    Returns the key columns plus ``n_rows`` and ``width``.
    """
    key = list(key)
    stats = parsed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("ok")).alias("_bad"),
        F.min("width").alias("_lo"), F.max("width").alias("_hi"),
        F.min("x").alias("_xmin"), F.max("x").alias("_xmax"))
    keep = (F.col("_bad") == 0) & (F.col("_lo") == F.col("_hi")) & (F.col("_lo") >= 1)
    if min_distinct >= 2:
        keep = keep & (F.col("_xmin") != F.col("_xmax"))
    return stats.where(keep).select(*key, "n_rows", F.col("_lo").cast("int").alias("width"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Every exact line text occurring at least twice in a dataset, with its first position."""
    return (lines.groupBy(*DATASET_KEY, "value")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min(F.struct("chunk", "line_no")).alias("_first"))
            .where(F.col("n_copies") >= 2)
            .select(*DATASET_KEY, "value", "n_copies",
                    F.col("_first.chunk").alias("first_chunk"),
                    F.col("_first.line_no").alias("first_line_no")))


def train_test_overlap(lines: DataFrame) -> DataFrame:
    """Share of each test dataset's non-blank lines found in the owner's training data."""
    norm = lines.select("user_id", "split", "name", normalise_ws("value").alias("text")) \
                .where(F.col("text") != "")
    train = (norm.where(F.col("split") == "train").select("user_id", "text").distinct()
             .withColumn("_in_train", F.lit(True)))
    test = norm.where(F.col("split") == "test")
    all_tests = lines.where(F.col("split") == "test").select("user_id", "name").distinct()
    counted = (test.join(train, ["user_id", "text"], "left")
               .groupBy("user_id", "name")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_if(F.col("_in_train").isNotNull()).alias("n_in_train")))
    return (all_tests.join(counted, ["user_id", "name"], "left")
            .select("user_id", "name",
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("n_in_train", F.lit(0)).alias("n_in_train"))
            .withColumn("share", F.when(F.col("n_lines") > 0,
                                        F.col("n_in_train") / F.col("n_lines"))))


def index_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Datasets listed in the index but not stored, and stored but not listed."""
    listed = files.groupBy(*DATASET_KEY).agg(F.count(F.lit(1)).alias("n_listings"))
    stored = lines.groupBy(*DATASET_KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    both = listed.join(stored, list(DATASET_KEY), "full_outer")
    return (both.where(F.col("n_listings").isNull() | F.col("n_lines").isNull())
            .select(*DATASET_KEY,
                    F.when(F.col("n_lines").isNull(), F.lit("index_only"))
                    .otherwise(F.lit("store_only")).alias("side"),
                    F.coalesce("n_listings", F.lit(0)).alias("n_listings"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines")))


def approx_distinct_lines(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct line texts per dataset, capped at its line count."""
    return (lines.groupBy(*DATASET_KEY)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("value", rsd).alias("_est"))
            .select(*DATASET_KEY, "n_lines",
                    F.least("_est", "n_lines").alias("approx_distinct")))


def frequent_lines(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Line texts holding more than ``min_share`` of their dataset's rows.

    The first pass counts 64-bit hashes of the text, so only fixed-size keys
    are shuffled; the second pass recounts the exact text of the few heavy
    hashes, so the reported counts are exact.
    """
    hashed = lines.select(*DATASET_KEY, "value", F.xxhash64("value").alias("_h"))
    totals = hashed.groupBy(*DATASET_KEY).agg(F.count(F.lit(1)).alias("_n"))
    heavy = (hashed.groupBy(*DATASET_KEY, "_h").agg(F.count(F.lit(1)).alias("_c"))
             .join(totals, list(DATASET_KEY))
             .where(F.col("_c") > F.col("_n") * F.lit(min_share))
             .select(*DATASET_KEY, "_h", "_n"))
    return (hashed.join(heavy, [*DATASET_KEY, "_h"], "inner")
            .groupBy(*DATASET_KEY, "value", "_n").agg(F.count(F.lit(1)).alias("approx_count"))
            .where(F.col("approx_count") > F.col("_n") * F.lit(min_share))
            .select(*DATASET_KEY, "value", "approx_count"))


def feature_quartiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of every feature of clean datasets."""
    clean = clean_datasets(parsed)
    rows = parsed.join(F.broadcast(clean.select(*DATASET_KEY)), list(DATASET_KEY), "left_semi")
    exploded = rows.select(*DATASET_KEY, F.posexplode("x").alias("_pos", "v"))
    return (exploded.groupBy(*DATASET_KEY, (F.col("_pos") + 1).cast("int").alias("f"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select(*DATASET_KEY, "f", "n_rows",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def dataset_name_lists(files: DataFrame) -> DataFrame:
    """Each owner's file names per split, sorted by code point, repeats kept."""
    return (files.groupBy("user_id", "split")
            .agg(F.sort_array(F.collect_list("name")).alias("names"))
            .withColumn("n_names", F.size("names").cast("long")))
