"""Exact top-k by inner product: Fagin's threshold algorithm over sorted component lists.

Vectors are dealt into blocks, and every block of queries meets every block of candidates
once. A block has one sorted list per component. The lists are read from the end that a
query's sign prefers, deeper and deeper; each vector that turns up is scored in full, and a
query is done when the best score that an unread vector could have is below its kth result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainyard.llm.storage import staged

BLOCK_CANDIDATES = 8192
BLOCK_QUERIES = 2048

#: Entries read from each list before the first test of the threshold.
FIRST_DEPTH = 32

_NONE = -(1 << 62)  # below any score, and safe to negate


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer matrix product; through floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def threshold_search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, score) of each query's k best vectors, ties to earlier rows; row -1: none.

    ``own`` is the row that a query must not find, or -1.
    """
    m, k = len(vectors), min(k, len(vectors))
    rows, scores = np.full((len(queries), k), -1), np.full((len(queries), k), _NONE)
    order = np.argsort(vectors, axis=0, kind="stable")
    unseen, active, depth = np.ones(m, dtype=bool), np.arange(len(queries)), 0
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    while depth < m and len(active):
        deeper = min(m, max(FIRST_DEPTH, 2 * depth))
        turned_up = np.zeros(m, dtype=bool)
        turned_up[order[m - deeper:m - depth][:, up[active].any(axis=0)]] = True
        turned_up[order[depth:deeper][:, down[active].any(axis=0)]] = True
        if deeper == m:
            turned_up[:] = True  # of a query without positive or negative components nothing turns up before
        new = np.flatnonzero(turned_up & unseen)
        unseen[new] = False
        if len(new):
            score = _product(queries[active], vectors[new])
            score[own[active][:, None] == new[None, :]] = _NONE
            both = np.concatenate([scores[active], score], axis=1)
            where = np.concatenate([rows[active], np.broadcast_to(new, score.shape)], axis=1)
            if both.shape[1] > 4 * k:  # ties with the kth stay for now
                kth = np.partition(both, both.shape[1] - k, axis=1)[:, -k]
                most = int((both >= kth[:, None]).sum(axis=1).max())
                few = np.argpartition(-both, min(most, both.shape[1]) - 1, axis=1)[:, :most]
                both, where = np.take_along_axis(both, few, 1), np.take_along_axis(where, few, 1)
            best = np.lexsort((where, -both), axis=1)[:, :k]
            scores[active], rows[active] = np.take_along_axis(both, best, 1), np.take_along_axis(where, best, 1)
        bound = (_product(up[active], np.take_along_axis(vectors, order[m - deeper][None, :], 0))
                 + _product(down[active], np.take_along_axis(vectors, order[deeper - 1][None, :], 0)))[:, 0]
        active = active[scores[active, -1] <= bound]
        depth = deeper
    rows[scores == _NONE] = -1
    return rows, scores


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search_block(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        width = max(1, int(table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0)))
        vectors = _matrix(table["vector"], width)
        held = ids[~asks]
        own = np.searchsorted(held, ids[asks])
        own = np.where((own < len(held)) & (np.append(held, -1)[own] == ids[asks]), own, -1) if len(held) else np.full(asks.sum(), -1)
        rows, scores = threshold_search(vectors[asks], own, vectors[~asks], k)
        q, r = np.nonzero(rows >= 0)
        return pa.table({"query_id": ids[asks][q], "vec_id": held[rows[q, r]] if len(held) else np.zeros(0, np.int64), "score": scores[q, r]})
    return run


def top_matches(vectors: DataFrame, is_query: str, k: int, scale: int = 64) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of every query's k best matches.

    ``vectors`` has vec_id (long, unique) and embedding (array of numbers); ``is_query`` is an
    SQL condition on vec_id. Components become floor(scale * x). The score is the inner
    product, a shorter vector counting as filled up with zeros; ties go to the smaller vec_id.
    A query never finds its own row. Vectors that are null, hold null or non-finite components,
    or have no vec_id take no part. Other columns are ignored.
    """
    x = F.transform("embedding", lambda e: F.floor(F.lit(scale) * e.cast("double")))
    sound = F.forall("embedding", lambda e: F.coalesce(F.abs(e.cast("double")) < F.lit(float("inf")), F.lit(False)))
    whole = staged(vectors.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").alias("id"), x.alias("vector")), "vectors")
    n, n_queries = whole.agg(F.count("*"), F.count_if(F.expr(is_query.replace("vec_id", "id")))).first()
    across, down = 1 + n // BLOCK_CANDIDATES, 1 + n_queries // BLOCK_QUERIES

    def some(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = whole.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(across)).cast("int").alias("column"), some(down).alias("line"))
    asks = whole.where(is_query.replace("vec_id", "id")).select(
        "id", "vector", F.lit(True).alias("asks"), some(across).alias("column"), F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("line"))
    found = held.unionByName(asks).groupBy("column", "line").applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
