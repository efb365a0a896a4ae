"""Repeated lines across documents, up to a few edits.

A line is a repeat when some earlier line, in order of doc_id and line number, differs from it
by at most ``edits`` edits of one byte. A line is split into edits + 1 segments, of which one
survives in any line so near, so lines are looked up by segments: every line offers its own
segments, and asks for the substrings that a line of the same length or a slightly shorter one
could hold at the places that edits allow. Lines that meet are compared with a banded
bit-parallel edit distance. Short lines are repeats only when they are equal: a few edits turn
one into another that says something else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.llm.blocks import matched_nodes
from trainyard.llm.filters import hash_marks, may_hold
from trainyard.llm.hashing import SPACED, Sums, text_slices
from trainyard.llm.storage import shuffle_width, staged

#: Shorter lines (in bytes) are compared without edits; blank ones among them are layout and stay.
SHORTEST = 20

#: Bytes of text in one block of the search.
BLOCK_BYTES = 4_000_000

#: Pairs of lines compared at once.
PAIRS = 50_000


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(start, size) of the edits + 1 segments of lines of the given lengths."""
    n = edits + 1
    short, longer = length // n, length % n
    sizes = [short + (k >= n - longer) for k in range(n)]
    starts = np.cumsum([np.zeros_like(length), *sizes[:-1]], axis=0)
    return list(zip(starts, sizes, strict=True))


def segment_keys(sums: Sums, start: np.ndarray, end: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of all segments offered (odd keys) and substrings asked for (even keys)."""
    length = end - start
    lines, keys = [], []

    def add(which, first, size, place, of, offered):
        value = sums.hash(start[which] + first, start[which] + first + size, of * (edits + 1) + place + 1)
        lines.append(which)
        keys.append((value & ~np.uint64(1)) | np.uint64(offered))

    every = np.arange(len(length))
    for k, (first, size) in enumerate(_segments(length, edits)):
        add(every, first, size, k, length, True)
    for less in range(edits + 1):
        for k, (first, size) in enumerate(_segments(length - less, edits)):
            # Edits before and after the segment allow no other shifts.
            for shift in range(max(-k, less - (edits - k)), min(k, less + edits - k) + 1):
                ok = np.flatnonzero((first + shift >= 0) & (first + shift + size <= length))
                add(ok, (first + shift)[ok], size[ok], k, (length - less)[ok], False)
    return np.concatenate(lines), np.concatenate(keys)


def within_edits(texts: np.ndarray, start: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """Whether lines a[i] and b[i] differ by at most ``edits`` edits, for many pairs at once.

    The bits of a number stand for the cells of the distance table within ``edits`` of the
    diagonal; each step takes all pairs one character further along it.
    """
    size = end - start
    longer = np.where(size[a] >= size[b], a, b)
    shorter = np.where(size[a] >= size[b], b, a)
    m, n = size[longer], size[shorter]
    out = np.zeros(len(a), dtype=bool)
    live = np.flatnonzero(m - n <= edits)
    width = np.uint64(2 * edits + 1)
    one, top = np.uint64(1), np.uint64(2 * edits)
    mask = (one << width) - one
    rows, columns = start[longer[live]], start[shorter[live]]
    m, n = m[live], n[live]
    # Differences down the band: above the table's first row there is nothing to gain.
    plus = np.full(len(live), ((one << np.uint64(edits + 1)) - one) << np.uint64(edits), dtype=np.uint64) & mask
    minus = np.zeros(len(live), dtype=np.uint64)
    distance = np.full(len(live), edits, dtype=np.int64)  # at the band's lower edge
    step = 0
    while len(live):
        done = step >= n
        if done.any():
            # The wanted cell lies above the band's lower edge; go up to it.
            up = (edits - (m - n))[done]
            value = distance[done].copy()
            for k in range(edits + 1):
                bit = np.uint64(max(0, 2 * edits - 1 - k))
                move = k < up
                value -= np.where(move, ((plus[done] >> bit) & one).astype(np.int64) - ((minus[done] >> bit) & one).astype(np.int64), 0)
            out[live[done]] = value <= edits
            keep = ~done
            live, rows, columns, m, n, plus, minus, distance = (x[keep] for x in (live, rows, columns, m, n, plus, minus, distance))
            continue
        letter = texts[columns + step]
        match = np.zeros(len(live), dtype=np.uint64)
        for k in range(2 * edits + 1):
            at = step - edits + k
            if at >= 0:
                inside = at < m
                match |= ((texts[np.where(inside, rows + at, 0)] == letter) & inside).astype(np.uint64) << np.uint64(k)
        level = (((match & plus) + plus) ^ plus) | match | minus
        ahead = minus | ~(level | plus)
        back = level & plus
        distance += 1 - ((level >> top) & one).astype(np.int64)
        shifted = (level & mask) >> one
        plus, minus = (back | ~(shifted | ahead)) & mask, shifted & ahead & mask
        step += 1
        if step % 8 == 0:
            # The lower edge can be at most 2 * edits above the cell wanted in the end.
            keep = distance <= 3 * edits
            if not keep.all():
                live, rows, columns, m, n, plus, minus, distance = (x[keep] for x in (live, rows, columns, m, n, plus, minus, distance))
    return out


def _letters(texts: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How often each of 32 kinds of bytes occurs in each line."""
    line = np.repeat(np.arange(len(start)), end - start)
    return np.bincount(line * 32 + texts % 32, minlength=32 * len(start)).reshape(-1, 32).astype(np.int32)


def _search(edits: int):
    """The lines of a block that repeat an earlier one, among those that share a key."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("line", "ascending")])
        asks, held = (table[c].to_numpy(zero_copy_only=False) for c in ("asks", "held"))
        lines = table["data"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + lines.offset + 1)[lines.offset:]
        texts = np.frombuffer(lines.buffers()[2], np.uint8) if lines.buffers()[2] else np.zeros(0, np.uint8)
        start, end = offsets[:-1], offsets[1:]
        letters = _letters(texts[offsets[0]:offsets[-1]], start, end)
        line, key = segment_keys(Sums(texts[:offsets[-1]]), start, end, edits)
        order = np.lexsort((line, key))
        line, key = line[order], key[order]
        kinds = np.unique(key[(key & np.uint64(1)) == 1])  # offered; the same key less one is asked for
        offer, offer_end = np.searchsorted(key, kinds), np.searchsorted(key, kinds, side="right")
        ask = np.searchsorted(key, kinds - np.uint64(1))
        n_ask = offer - ask
        gone = np.zeros(len(table), dtype=bool)

        def compare(a: np.ndarray, b: np.ndarray) -> None:
            first, second = np.minimum(a, b), np.maximum(a, b)
            keep = (first != second) & held[first] & asks[second] & ~gone[second]
            pairs = np.unique(first[keep] * len(table) + second[keep])
            first, second = pairs // len(table), pairs % len(table)
            for k in range(0, len(pairs), PAIRS):
                x, y = first[k:k + PAIRS], second[k:k + PAIRS]
                near = ~gone[y] & (np.abs(letters[x] - letters[y]).sum(axis=1) <= 2 * edits)
                x, y = x[near], y[near]
                gone[y[within_edits(texts, start, end, x, y, edits)]] = True

        # Most repeats are near the first line that they meet; these need no more tests.
        group = np.repeat(np.arange(len(kinds)), n_ask)
        if len(group):
            place = np.arange(len(group)) - np.repeat(np.cumsum(n_ask) - n_ask, n_ask)
            compare(line[ask[group] + place], line[offer[group]])
        pairs = np.concatenate([[0], np.cumsum(n_ask * (offer_end - offer))])
        for begin in range(0, int(pairs[-1]), PAIRS * 20):
            place = np.arange(begin, min(begin + PAIRS * 20, int(pairs[-1])))
            group = np.searchsorted(pairs, place, side="right") - 1
            place -= pairs[group]
            compare(line[ask[group] + place % n_ask[group]], line[offer[group] + place // n_ask[group]])
        return table.select(["node"]).filter(pa.array(gone))
    return run


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text, number within the text) of every line of a slice."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, breaks, side="right") - 1
    n = len(offsets) - 1
    start = np.concatenate([offsets[:-1], breaks + 1])
    end = np.concatenate([breaks, offsets[1:]])
    owner = np.concatenate([np.arange(n), text])
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    order = np.lexsort((end, np.concatenate([text, np.arange(n)])))
    end = end[order]
    first = np.searchsorted(owner, np.arange(n))
    return start, end, owner, np.arange(len(owner)) - first[owner]


def _hashed_lines(batch_column, short: bool = False) -> Iterator[tuple[int, np.ndarray, Sums, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lines of at least SHORTEST bytes; with ``short``, also shorter ones that are not blank."""
    for row, data, offsets in text_slices(batch_column):
        start, end, text, number = _lines(data, offsets)
        keep = end - start >= SHORTEST
        if short:
            filled = np.concatenate([[0], np.cumsum(SPACED[data])])
            keep |= filled[end] > filled[start]
        start, end = start[keep], end[keep]
        sums = Sums(data)
        yield row, data, sums, start, end, text[keep], number[keep], sums.hash(start, end).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, _, _, _, text, number, node in _hashed_lines(batch.column(1), short=True):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + row)), pa.array(number.astype(np.int32)), pa.array(node)], ["doc_id", "line", "node"])


def _key_blobs(edits: int, buckets: int):
    """(bucket, keys, nodes) for the distinct lines of each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, keys, nodes = np.zeros(0, np.int64), [], []
            for _, _, sums, start, end, _, _, node in _hashed_lines(batch.column(1)):
                node, first = np.unique(node, return_index=True)
                new = ~np.isin(node, known)
                node, first = node[new], first[new]
                known = np.concatenate([known, node])
                line, key = segment_keys(sums, start[first], end[first], edits)
                keys.append(key)
                nodes.append(node[line])
            if not keys:
                continue
            key, node = np.concatenate(keys), np.concatenate(nodes)
            bucket = ((key >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            key, node = key[order], node[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(full.astype(np.int32)),
                pa.array([key[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
                pa.array([node[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())], ["bucket", "keys", "nodes"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, node): the lines that meet at a key, named by the smallest of them."""
    def settle(rows):
        key = np.concatenate([np.frombuffer(k, np.uint64) for k, _ in rows])
        node = np.concatenate([np.frombuffer(n, np.int64) for _, n in rows])
        order = np.lexsort((node, key >> np.uint64(1)))
        key, node = key[order], node[order]
        start = np.flatnonzero(np.concatenate([[True], key[1:] >> np.uint64(1) != key[:-1] >> np.uint64(1)]))
        size = np.diff(np.append(start, len(key)))
        useful = (np.bitwise_or.reduceat(key & np.uint64(1), start) == 1) & (node[start] != node[start + size - 1])
        group, useful = np.repeat(node[start], size), np.repeat(useful, size)
        group, node = np.unique(np.stack([group[useful], node[useful]]), axis=1) if useful.any() else (node[:0], node[:0])
        return pa.RecordBatch.from_arrays([pa.array(group), pa.array(node)], ["group", "node"])

    rows, now = [], None
    for batch in batches:
        for bucket, keys, nodes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now and rows:
                yield settle(rows)
                rows = []
            now = bucket
            rows.append((keys, nodes))
    if rows:
        yield settle(rows)


def _wanted_lines(marks: np.ndarray):
    """(node, data) of the lines that may be wanted, once a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.zeros(0, np.int64)
            for _, data, _, start, end, _, _, node in _hashed_lines(batch.column(1)):
                node, first = np.unique(node, return_index=True)
                new = may_hold(marks, node) & ~np.isin(node, known)
                node, first = node[new], first[new]
                known = np.concatenate([known, node])
                yield pa.RecordBatch.from_arrays([
                    pa.array(node), pa.array([data[start[i]:end[i]].tobytes() for i in first], pa.binary())], ["node", "data"])
    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
            if gone:
                gone = set(gone)
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
            texts.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def repeated_lines(docs: DataFrame, edits: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id and gone (line numbers from 0) of the documents that hold lines to drop."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    buckets = 4 * shuffle_width(docs.sparkSession)
    lines = docs.mapInArrow(_occurrences, "doc_id long, line int, node long")
    place = F.struct("doc_id", "line")
    firsts = staged(lines.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n")), "distinct-lines")
    met = staged(docs.mapInArrow(_key_blobs(edits, buckets), "bucket int, keys binary, nodes binary")
                 .repartition(buckets // 4, "bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_meetings, "group long, node long").distinct(), "line-groups")
    texts = staged(docs.mapInArrow(_wanted_lines(hash_marks(met, "node")), "node long, data binary").dropDuplicates(["node"]), "line-texts")
    sized = met.join(texts.select("node", F.octet_length("data").alias("size")), "node")
    placed = texts.join(firsts.select("node", "first.doc_id", "first.line"), "node")
    near = matched_nodes(sized, placed, _search(edits), block_bytes).withColumn("near", F.lit(True))
    # Of equal lines the first one stays, unless it is itself a repeat.
    known = (firsts.join(near, "node", "left").where("near or n > 1")
             .select("node", F.when(F.col("near").isNull(), F.col("first")).alias("stays")))
    return (lines.join(known, "node").where(F.col("stays").isNull() | (place != F.col("stays")))
            .groupBy("doc_id").agg(F.collect_list("line").alias("gone")))


def drop_repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """``docs`` with the lines dropped that repeat an earlier line, up to ``edits`` edits.

    An earlier line counts whether or not it is itself dropped; a line that only later lines, or
    none, are near to always stays.

    All columns stay; ``gone`` is added: the numbers, from 0, of the lines dropped (null: none).
    Lines of under 20 bytes are dropped only when they repeat one exactly, and stay when blank.
    Everything in rows with a null text or doc_id stays.
    Earlier means a smaller doc_id, then a smaller line number. Rows that repeat a doc_id lose
    the same lines. The input must not have a column named gone.
    """
    marked = docs.join(repeated_lines(docs, edits), "doc_id", "left").select(*docs.columns, "gone")
    return marked.mapInArrow(_without_lines, marked.schema)
