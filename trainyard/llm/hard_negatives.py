"""Hard negatives for training an embedding model: near rows of another label.

Every vector is rotated, and the signs of its components are kept as a one-bit code, together
with how far the vector reaches along its code. Counting bits gives an estimate of an inner
product, and what lies off the code adds at most the product of both remainders' lengths
(Cauchy-Schwarz). So every score has an interval that surely holds it; only rows whose interval
reaches the scores in question are scored, in integers. Results are exact.

Anchors and rows are dealt into blocks, and every block of anchors meets every block of rows
once for the positives and once for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainyard.llm.storage import staged

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 8192

#: Bits kept of each rotated component of an anchor.
PLANES = 6

#: Anchors whose scores are estimated at once.
_AT_ONCE = 64

#: Intervals are wider by this share, which covers the rounding of sums.
_SLACK = 1e-9


class Coded(NamedTuple):
    """One-bit codes of vectors."""

    bits: np.ndarray      # (n, words) uint64
    along: np.ndarray     # reach along the code
    beside: np.ndarray    # length of what lies off the code


def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis, of bits, as 64-bit words."""
    room = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), dtype=bool)
    room[..., :bits.shape[-1]] = bits
    return np.packbits(room, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> Coded:
    turned = vectors @ rotation(vectors.shape[1])
    along = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    beside = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - along ** 2, 0))
    return Coded(_packed(turned > 0), along, beside)


def score_intervals(anchors: np.ndarray, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """(lowest, highest) inner product that each anchor can have with each row."""
    width = anchors.shape[1]
    turned = anchors @ rotation(width)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-300)
    levels = np.rint((turned - low) / step).astype(np.int64)
    kept = low + step * levels
    planes = _packed(((levels[:, None, :] >> np.arange(PLANES)[None, :, None]) & 1).astype(bool))
    count = np.zeros((len(anchors), len(rows.along)), dtype=np.int64)
    for k in range(PLANES):
        for word in range(rows.bits.shape[1]):
            count += np.bitwise_count(planes[:, k, word][:, None] & rows.bits[:, word][None, :]).astype(np.int64) << k
    ones = np.bitwise_count(rows.bits).sum(axis=1, dtype=np.int64)
    along = (2 * (low * ones + step * count) - kept.sum(axis=1, keepdims=True)) / np.sqrt(width)
    beside = np.sqrt(np.maximum((kept ** 2).sum(axis=1, keepdims=True) - along ** 2, 0))
    length = np.hypot(rows.along, rows.beside)
    lost = np.linalg.norm(turned - kept, axis=1, keepdims=True) + _SLACK * np.linalg.norm(turned, axis=1, keepdims=True)
    middle, reach = along * rows.along, beside * rows.beside + lost * length + _SLACK
    return middle - reach, middle + reach


def _products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point where that is exact."""
    if float(np.abs(vectors).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2 ** 52:
        return (vectors.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    return vectors @ anchor


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The kth largest of each row of ``values``; minus infinity where there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k]


class Block(NamedTuple):
    """Rows of one block, in order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Coded


def _positives(k: int):
    """The k best rows of an anchor's own label."""
    def search(anchor, lowest, highest, rows: Block, limits) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        able = (rows.labels == anchor.labels) & (rows.ids != anchor.ids)
        least = _kth(np.where(able, lowest, -np.inf)[None, :], k)[0]
        found = np.flatnonzero(able & (highest >= least))
        score = _products(rows.vectors[found], anchor.vectors)
        best = np.argsort(-score, kind="stable")[:k]  # rows are in order of their ids
        yield 0, found[best], score[best]
    return search


def _negatives(k: int, share: tuple[int, int]):
    """For each of an anchor's positives, the k best rows of other labels within its limits."""
    def search(anchor, lowest, highest, rows: Block, limits) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        other = rows.labels != anchor.labels
        floor, top = share[0] * limits / 100, share[1] * limits / 100
        surely = other & (lowest >= floor[:, None]) & (highest <= top[:, None])
        least = np.maximum(_kth(np.where(surely, lowest, -np.inf), k), floor)
        slack = _SLACK * (1 + np.abs(limits))[:, None]
        able = other & (highest >= least[:, None] - slack) & (lowest <= top[:, None] + slack)
        found = np.flatnonzero(able.any(axis=0))
        score = _products(rows.vectors[found], anchor.vectors)
        order = np.argsort(-score, kind="stable")
        found, score = found[order], score[order]
        for i, limit in enumerate(limits):
            fits = np.flatnonzero((100 * score >= share[0] * limit) & (100 * score <= share[1] * limit))[:k]
            yield i, found[fits], score[fits]
    return search


def _numbers(lists: pa.ChunkedArray, width: int, kind) -> np.ndarray:
    lists = lists.combine_chunks()
    out = np.zeros((len(lists), width), dtype=kind)
    out[np.arange(width)[None, :] < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def _search_block(search):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asks = table["asks"].to_numpy(zero_copy_only=False)
        width = int(table["vector"].combine_chunks().value_lengths().to_numpy().max())
        vectors = _numbers(table["vector"], width, np.int64)
        labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        words = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(table), -1)
        codes = Coded(words[~asks], table["along"].to_numpy()[~asks], table["beside"].to_numpy()[~asks])
        ids = table["id"].to_numpy()
        rows = Block(ids[~asks], labels[~asks], vectors[~asks], codes)
        limits = [np.array(x or [], dtype=np.int64) for x in table["limits"].to_pylist()]
        out = []
        for some in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // _AT_ONCE) or 1):
            lowest, highest = score_intervals(vectors[some].astype(np.float64), codes)
            for i, low, high in zip(some, lowest, highest, strict=True):
                for k, found, score in search(Block(ids[i], labels[i], vectors[i], None), low, high, rows, limits[i]):
                    out.append((np.full(len(found), ids[i]), np.full(len(found), k), rows.ids[found], score))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "place", "id", "score"])
    return run


def _coded(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encode(_numbers(pa.chunked_array([batch.column("vector")]), width, np.float64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b.tobytes() for b in codes.bits], pa.binary()), pa.array(codes.along), pa.array(codes.beside)],
                [*batch.schema.names, "code", "along", "beside"])
    return run


def _met(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search) -> DataFrame:
    """What ``search`` finds when every block of anchors meets every block of rows."""
    across, down = 1 + n_rows // BLOCK_ROWS, 1 + n_anchors // BLOCK_ANCHORS

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    columns = ["id", "label", "vector", "code", "along", "beside"]
    held = rows.select(*columns, F.lit(None).cast("array<long>").alias("limits"), F.lit(False).alias("asks"), dealt(across).alias("column"), every(down).alias("line"))
    asks = anchors.select(*columns, "limits", F.lit(True).alias("asks"), every(across).alias("column"), dealt(down).alias("line"))
    return held.unionByName(asks).groupBy("column", "line").applyInArrow(_search_block(search), "anchor long, place long, id long, score long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, n_positives: int = 5, n_negatives: int = 5,
                        share: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """Rows of another label that score almost as high as an anchor's positives.

    ``vectors`` has vec_id (long), label and embedding (array of numbers); ``is_anchor`` is an SQL
    condition on vec_id. Components become floor(scale * x), and scores are inner products of
    these, a shorter vector counting as filled up with zeros; they must fit in 64 bits. Higher
    scores come first, ties by the smaller vec_id. An anchor's positives are its first
    ``n_positives`` other rows of the same label; for each of them, the first ``n_negatives`` rows
    of other labels are found whose score lies between the two ``share`` percentages of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. An anchor without positives, or a positive without negatives, gives no row.

    Rows without vec_id or label, and vectors that are null, empty or hold null or non-finite
    components take no part. Of rows that repeat a vec_id the one with the smallest label and
    vector counts. Other columns are ignored.
    """
    x = F.transform("embedding", lambda e: F.floor(F.lit(scale) * e.cast("double")))
    finite = F.forall("embedding", lambda e: F.coalesce(F.abs(e.cast("double")) < F.lit(float("inf")), F.lit(False)))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    one = F.min(F.struct(F.col("label").cast("string").alias("label"), x.alias("vector")))
    rows = staged(sound.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*"), "vectors")
    chosen = is_anchor.replace("vec_id", "id")
    width, n_rows, n_anchors = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if(F.expr(chosen))).first()
    coded = staged(rows.mapInArrow(_coded(width or 1), "id long, label string, vector array<long>, code binary, along double, beside double"), "vector-codes")
    anchors = coded.where(chosen)

    def best(found: DataFrame, k: int, *key: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    none = anchors.withColumn("limits", F.array().cast("array<long>"))
    positives = staged(best(_met(coded, none, n_rows, n_anchors, _positives(n_positives)), n_positives, "anchor"), "positives")
    limits = positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("limits"))
    asking = anchors.join(limits, F.col("id") == F.col("anchor")).drop("anchor")
    negatives = best(_met(coded, asking, n_rows, n_anchors, _negatives(n_negatives, share)), n_negatives, "anchor", "place")
    positives = positives.select("anchor", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(positives, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
