"""Benchmark passages in documents, found by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item (a shorter item is one window).
Of the word groups in a window the one with the smallest hash is its fingerprint, so every
passage of a window's length that two texts share gives both the same fingerprint. Documents
keep only fingerprints that the benchmark may have; around those, whole windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.llm.filters import hash_marks, may_hold
from trainyard.llm.hashing import ALPHANUMERIC, Words, text_slices, word_runs, words
from trainyard.llm.storage import staged

WINDOW = 10
GROUP = 5


def _winnow(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, window hash, fingerprint) of every full window."""
    first, whole = word_runs(found, WINDOW, short=False)
    groups = np.zeros(len(found.value), dtype=np.uint64)
    at, value = word_runs(found, GROUP, short=False)
    groups[at] = value
    least = groups[first]
    for k in range(1, WINDOW - GROUP + 1):
        least = np.minimum(least, groups[first + k])
    return first, whole, least


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            found = words(row, data, offsets, ALPHANUMERIC)
            first, whole, least = _winnow(found)
            n_words = np.diff(found.bounds)
            few = np.flatnonzero((n_words > 0) & (n_words < WINDOW))
            begin, value = word_runs(found, WINDOW)
            value = value[np.isin(begin, found.bounds[few])] if len(few) else np.zeros(0, np.uint64)
            texts = np.concatenate([found.text[first], few])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(texts + row)),
                pa.array(np.concatenate([whole, value]).view(np.int64)),
                pa.array(np.concatenate([np.full(len(first), WINDOW), n_words[few]]).astype(np.int32)),
                pa.array(np.concatenate([least, value]).view(np.int64)),
            ], ["item", "window", "length", "print"])


def _document_windows(marks: np.ndarray, lengths: list[int]):
    """n_words and the windows that may be the benchmark's, for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found = words(row, data, offsets, ALPHANUMERIC)
                first, whole, least = _winnow(found)
                keep = may_hold(marks, least)
                parts = [(first[keep], whole[keep], np.full(keep.sum(), WINDOW))]
                for n in lengths:
                    first, whole = word_runs(found, n, short=False)
                    keep = may_hold(marks, whole)
                    parts.append((first[keep], whole[keep], np.full(keep.sum(), n)))
                first, whole, length = (np.concatenate(x) for x in zip(*parts, strict=True))
                text = found.text[first]
                order = np.argsort(text, kind="stable")
                ends = pa.array(np.searchsorted(text[order], np.arange(found.n_texts + 1)).astype(np.int32))
                windows = pa.StructArray.from_arrays([
                    pa.array((first - found.bounds[text])[order].astype(np.int32)),
                    pa.array(length[order].astype(np.int32)),
                    pa.array(whole[order].view(np.int64))], ["start", "length", "window"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, found.n_texts), pa.array(np.diff(found.bounds)),
                    pa.ListArray.from_arrays(ends, windows)], ["doc_id", "n_words", "windows"])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is made of benchmark passages.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. Gives
    for every row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside any
    occurrence of a window), n_items and items (sorted ids, as text, of the items that have an
    occurring window). Null texts have no words. Benchmark items without words are never
    found; windows of items without id count as hits, but are not listed. Items that repeat an
    id count once. Other columns are ignored.
    """
    kind = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else dict(docs.dtypes)["doc_id"]
    items = staged(benchmark.select(F.col("item_id").cast("string"), "text")
                   .mapInArrow(_item_windows, "item string, window long, length int, print long"), "benchmark-windows")
    lengths = sorted(r[0] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())
    rows = docs.select("doc_id", "text").mapInArrow(
        _document_windows(hash_marks(items, "print"), lengths), f"doc_id {kind}, n_words long, windows array<struct<start:int,length:int,window:long>>")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "document-windows")
    known = items.groupBy("window", "length").agg(F.collect_set("item").alias("items"))
    hits = rows.select("row", F.inline("windows")).join(known, ["window", "length"])
    ends = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "length"))), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, w: F.struct(F.greatest(a["end"], w["start"] + w["length"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), w["start"] + w["length"] - F.greatest(w["start"], a["end"]))).alias("n")),
        lambda a: a["n"])
    found = hits.groupBy("row").agg(ends.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.select("row", "doc_id", "n_words").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"), items.alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    bad = benchmark_hits(docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
