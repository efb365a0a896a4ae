"""Groups of near-identical documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of word shingles are at least ``percent`` % alike
(intersection over union). The join is a T-occurrence search: a partner must occur in at
least T of a document's inverted lists.

1. Every document is reduced to its set size and a fingerprint of its set. Documents with
   equal sets form a class, and only one of each class is compared.
2. A document can have a partner only if enough of its shingles occur elsewhere. The check
   needs a part of each set only, the smallest hashes, and removes nearly all documents.
3. A linked pair shares one of the rarest shingles of both. Each such shingle leads its
   documents to a search group, and groups are searched in blocks of bounded size (``blocks``)
   with DivideSkip (``occurrence.SetIndex``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.llm.blocks import linked_components
from trainyard.llm.hashing import SPACED, mix, text_slices, word_runs, words
from trainyard.llm.occurrence import SetIndex
from trainyard.llm.storage import shuffle_width, staged

#: Shingles in one block of the search; a task holds one block at a time.
BLOCK_SHINGLES = 400_000


def shingle_sets(texts, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, set sizes, hashes sorted within each text) for slices of a text column."""
    for first, data, offsets in text_slices(texts):
        found = words(first, data, offsets, SPACED)
        start, value = word_runs(found, width)
        text = found.text[start]
        order = np.argsort(value, kind="stable")
        order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
        text, value = text[order], value[order]
        new = np.ones(len(value), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        yield first, np.bincount(text[new], minlength=found.n_texts), value[new]


def _fingerprints(sizes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set: equal for equal sets, whatever made them."""
    ends = np.cumsum(sizes)
    out = []
    for terms in (values, mix(values ^ np.uint64(0x5851F42D4C957F2D))):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        out.append((total[ends] - total[ends - sizes]).view(np.int64))
    return out[0], out[1]


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(s, *_fingerprints(s, v)) for _, s, v in shingle_sets(batch.column(1), width)]
            if parts:
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "sum_a", "sum_b"])
    return run


def _needed(sizes, percent: int):
    """Shingles that a set shares with any partner, at least."""
    return -(-percent * sizes // 100)


def _spare(sizes):
    """How many shingles beyond the necessary ones the first check looks at."""
    return np.maximum(1, sizes // 8)


def _rarity_checks(width: int, percent: int, buckets: int):
    """Blobs of (hash, document) by bucket, for shingles seen once in a batch.

    A shingle that several documents of the batch have needs no further check: the documents
    get their point at once (blobs without hashes), and the hash is sent once, as a common one. A
    shingle of very many documents thus costs one entry a batch. ``batches`` have no null ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            owners, hashes = [], []
            for first, sizes, values in shingle_sets(batch.column(1), width):
                starts = np.cumsum(sizes) - sizes
                place = np.arange(len(values)) - np.repeat(starts, sizes)
                keep = place < np.repeat(sizes - _needed(sizes, percent) + _spare(sizes), sizes)
                owners.append(np.repeat(ids[first:first + len(sizes)], sizes)[keep])
                hashes.append(values[keep])
            if not hashes:
                continue
            owner, value = np.concatenate(owners), np.concatenate(hashes)
            order = np.argsort(value, kind="stable")
            owner, value = owner[order], value[order]
            first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, np.int64)
            count = np.diff(np.append(first, len(value)))
            local, points = np.unique(owner[np.repeat(count > 1, count)], return_counts=True)
            sent, owner, common = value[first], owner[first], count > 1
            bucket = (sent % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((common, bucket))  # of each bucket, the common ones last
            sent, owner, bucket, common = sent[order], owner[order], bucket[order], common[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            middle = cuts[1:] - np.bincount(bucket[common], minlength=buckets)
            turn += 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(full, turn % buckets).astype(np.int32)),
                pa.array([*(sent[cuts[i]:middle[i]].tobytes() for i in full), b""], pa.binary()),
                pa.array([*(owner[cuts[i]:middle[i]].tobytes() for i in full), local.tobytes()], pa.binary()),
                pa.array([*(sent[middle[i]:cuts[i + 1]].tobytes() for i in full), b""], pa.binary()),
                pa.array([*(b"" for _ in full), points.astype(np.int64).tobytes()], pa.binary()),
            ], ["bucket", "hashes", "owners", "common", "points"])
    return run


def _repeated_points(buckets: int):
    """Blobs of (document, points) by bucket of documents: shingles that other documents have too."""
    def settle(rows):
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for h, _, _ in rows])
        owners = np.concatenate([np.frombuffer(o, np.int64) for _, o, _ in rows])
        common = np.unique(np.concatenate([np.frombuffer(c, np.uint64) for _, _, c in rows]))
        _, place, count = np.unique(np.concatenate([hashes, common]), return_inverse=True, return_counts=True)
        return np.unique(owners[(count > 1)[place[:len(hashes)]]], return_counts=True)

    def packed(found):
        ids, points = (np.concatenate(x) for x in zip(*found, strict=True))
        ids, place = np.unique(ids, return_inverse=True)
        points = np.bincount(place, points, len(ids)).astype(np.int64)
        bucket = ids % buckets
        order = np.argsort(bucket, kind="stable")
        ids, points = ids[order], points[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays([
            pa.array(full.astype(np.int32)),
            pa.array([ids[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
            pa.array([points[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())], ["bucket", "ids", "points"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, now, found, held = [], None, [], 0
        for batch in batches:
            for bucket, hashes, owners, common, points in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if points:
                    found.append((np.frombuffer(owners, np.int64), np.frombuffer(points, np.int64)))
                    held += len(points)
                if bucket != now and rows:
                    found.append(settle(rows))
                    held += 8 * len(found[-1][0])
                    rows = []
                now = bucket
                if hashes or common:
                    rows.append((hashes, owners, common))
                if held > 1 << 24:
                    yield packed(found)
                    found, held = [], 0
        if rows:
            found.append(settle(rows))
        if found:
            yield packed(found)
    return run


def _points_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, points) from the blobs of each bucket."""
    def total(rows):
        ids = np.concatenate([np.frombuffer(i, np.int64) for i, _ in rows])
        points = np.concatenate([np.frombuffer(p, np.int64) for _, p in rows])
        ids, place = np.unique(ids, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.bincount(place, points, len(ids)).astype(np.int64))], ["doc_id", "points"])

    rows, now = [], None
    for batch in batches:
        for bucket, ids, points in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now and rows:
                yield total(rows)
                rows = []
            now = bucket
            rows.append((ids, points))
    if rows:
        yield total(rows)


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, values in shingle_sets(batch.column(1), width):
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)),
                    pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))], ["node", "shingles"])
    return run


def _search(percent: int):
    """Links found in one block: every query's partners, joined to one spanning tree."""
    def run(nodes: np.ndarray, asks: np.ndarray, held: np.ndarray, sets: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
        sets = [np.sort(s.values.to_numpy()) for s in sets]
        rows = np.flatnonzero(held)
        index = SetIndex([sets[i] for i in rows])
        for i in np.flatnonzero(asks):
            yield i, rows[index.search(sets[i], percent)]
    return run


def _possible_partners(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, shingles) of the classes that may have a partner."""
    buckets = 4 * shuffle_width(docs.sparkSession)
    points = (docs.where("doc_id is not null")
              .mapInArrow(_rarity_checks(width, percent, buckets), "bucket int, hashes binary, owners binary, common binary, points binary")
              .repartition(buckets // 4, "bucket").sortWithinPartitions("bucket")
              .mapInArrow(_repeated_points(buckets), "bucket int, ids binary, points binary")
              .repartition(buckets // 4, "bucket").sortWithinPartitions("bucket")
              .mapInArrow(_points_by_document, "doc_id long, points long"))
    enough = F.col("points") >= F.greatest(F.lit(1), F.floor(F.col("n_shingles") / 8))
    kept = classes.join(points, classes.node == points.doc_id).where(enough).select("node")
    return staged(docs.join(kept, docs.doc_id == kept.node).select("node", "text")
                  .mapInArrow(_set_rows(width), "node long, shingles array<long>"), "shingle-sets")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(group, node, size): linked nodes have a group in common.

    A group is named by the smallest node that has one of the rare shingles in question.
    """
    lists = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = lists.groupBy("shingle").agg(F.count("*").alias("df"), F.min("node").alias("group")).where("df > 1")
    rare = (lists.join(common, "shingle").groupBy("node", "size")
            .agg(F.array_sort(F.collect_list(F.struct("df", "shingle", "group"))).alias("lists")))
    first = F.size("lists") - F.ceil(F.col("size") * percent / 100) + 1
    return (rare.withColumn("first", first.cast("int")).where("first > 0")
            .select("node", "size", F.explode(F.array_distinct(F.slice("lists", 1, F.col("first")).getField("group"))).alias("group")))


def near_duplicate_links(docs: DataFrame, classes: DataFrame, width: int, percent: int,
                         block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(node, component) of the classes that have a link."""
    sets = _possible_partners(docs, classes, width, percent)
    return linked_components(_groups(sets, percent), sets, _search(percent), block_shingles)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id long, text).

    Words are runs of non-space characters, A-Z lower-cased; a shingle is ``width`` words in a
    row. A text of fewer words is one shingle; a null text or one without words has none, and
    is linked with nothing. ``component_id`` is the smallest doc_id that links lead to, the
    row's own included. A row without doc_id is linked with nothing and keeps a null
    component; rows that repeat a doc_id each get a row. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = staged(docs.mapInArrow(_summaries(width), "doc_id long, n_shingles long, sum_a long, sum_b long"), "set-summaries")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = staged(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node")), "set-classes")
    labels = near_duplicate_links(docs, classes, width, percent, block_shingles)
    named = classes.join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.join(named, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a row with a smaller doc_id group head.

    Of every group of linked documents the one with the smallest doc_id stays. All columns are
    kept; rows without doc_id or without words stay.
    """
    groups = near_duplicate_groups(docs, width, percent).where("component_id <> doc_id")
    return docs.join(groups.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
