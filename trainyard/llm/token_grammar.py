"""Token ids as compressed binary blocks, by Re-Pair.

The ids of a run of documents make one block. Pairs of neighbouring ids that are frequent in the
block are replaced by new symbols, again and again until none is left. The block keeps the rules, what is left
of the sequence, and where each document begins in it; the lengths that symbols expand to lead
to any place in a document without decoding what comes before. No pair reaches across
documents.

A block is bytes, all numbers little-endian: eight int64 (format, documents, tokens, rules,
symbols, first free id, two spare), then per document doc_id int64, number of tokens int64 and
first symbol int64; per rule the two symbols and the length, uint32 each; the sequence, uint32.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainyard.llm.storage import shuffle_width, staged

FORMAT = 1

#: Tokens in a block, apart from one that is a single longer document.
BLOCK_TOKENS = 2_000_000

#: Pairs that occur less often in a block are left as they are.
LEAST = 12

_TABLE_BITS = 18


class Block(NamedTuple):
    doc_ids: np.ndarray
    sizes: np.ndarray     # tokens of each document
    begins: np.ndarray    # first symbol of each document
    rules: np.ndarray     # (n, 3): two symbols and the length they expand to
    symbols: np.ndarray
    free: int             # symbols from here on are rules


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _frequent(pairs: np.ndarray) -> np.ndarray:
    """The pairs that occur at least LEAST times."""
    ordered = np.sort(pairs)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first[np.diff(first, append=len(ordered)) >= LEAST]]


def compress(ids: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray) -> Block:
    """Replace frequent pairs until none is left; ``ids`` are those of all documents in a row."""
    free = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.int64)
    last = np.zeros(len(ids), dtype=bool)  # of its document
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(free, np.int64)
    at = np.flatnonzero(~last[:-1])
    while True:
        pair = (symbols[at] << 32) | symbols[at + 1]
        chosen = _frequent(pair)
        if not len(chosen):
            break
        # Where two pairs share a slot of the table, one waits for the next round.
        number = np.full(1 << _TABLE_BITS, -1, np.int32)
        number[_slots(chosen)] = np.arange(len(chosen))
        number = number[_slots(pair)]
        hit = np.flatnonzero(number >= 0)
        at, pair, number = at[hit], pair[hit], number[hit]
        # Only these pairs, and those with a new symbol, can be frequent in the next round.
        again = np.zeros(len(symbols) + 1, dtype=bool)
        again[at] = True
        same = chosen[number] == pair
        at, number = at[same], number[same]
        # In a run of overlapping pairs every second one is replaced.
        place = np.arange(len(at))
        begin = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        even = (place - begin) % 2 == 0
        at, number = at[even], number[even]
        used = np.bincount(number, minlength=len(chosen)) > 0
        symbols[at] = len(lengths) - 1 + np.cumsum(used)[number]
        last[at] = last[at + 1]
        again[at - 1] = True  # the spare place at the end stands for what is before the first
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        # A pair that began in a removed symbol begins in the new one, which is marked.
        again = again[:-1][keep]
        symbols, last = symbols[keep], last[keep]
        at = np.flatnonzero(again[:-1] & ~last[:-1])
        parts = np.stack([chosen[used] >> 32, chosen[used] & 0xFFFFFFFF], axis=1)
        rules.append(parts)
        lengths = np.concatenate([lengths, lengths[parts].sum(axis=1)])
    table = np.concatenate(rules)
    ends = np.concatenate([[0], np.flatnonzero(last) + 1])
    begins = ends[np.cumsum(sizes > 0) - (sizes > 0)]
    return Block(doc_ids, sizes, begins, np.column_stack([table, lengths[free:]]), symbols, free)


def to_bytes(block: Block) -> bytes:
    head = [FORMAT, len(block.doc_ids), int(block.sizes.sum()), len(block.rules), len(block.symbols), block.free, 0, 0]
    docs = np.column_stack([block.doc_ids, block.sizes, block.begins])
    return b"".join(np.ascontiguousarray(x).astype(t).tobytes() for x, t in ((head, "<i8"), (docs, "<i8"), (block.rules, "<u4"), (block.symbols, "<u4")))


def from_bytes(data: bytes) -> Block:
    form, n_docs, _, n_rules, n_symbols, free, _, _ = np.frombuffer(data, "<i8", 8)
    if form != FORMAT:
        raise ValueError(f"unknown block format {form}")
    docs = np.frombuffer(data, "<i8", 3 * n_docs, 64).reshape(-1, 3)
    at = 64 + 24 * n_docs
    rules = np.frombuffer(data, "<u4", 3 * n_rules, at).reshape(-1, 3).astype(np.int64)
    return Block(docs[:, 0], docs[:, 1], docs[:, 2], rules, np.frombuffer(data, "<u4", n_symbols, at + 12 * n_rules).astype(np.int64), int(free))


def _unfold(rules: np.ndarray, free: int, symbols: np.ndarray) -> np.ndarray:
    """Replace symbols by their rules' parts until only token ids are left."""
    while True:
        nested = symbols >= free
        if not nested.any():
            return symbols
        at = np.arange(len(symbols)) + np.cumsum(nested) - nested
        out = np.empty(len(symbols) + int(nested.sum()), dtype=np.int64)
        out[at[~nested]] = symbols[~nested]
        out[at[nested]] = rules[symbols[nested] - free, 0]
        out[at[nested] + 1] = rules[symbols[nested] - free, 1]
        symbols = out


def expand(block: Block, symbols: np.ndarray) -> np.ndarray:
    """The token ids that symbols stand for."""
    used, place = np.unique(symbols, return_inverse=True) if len(symbols) < len(block.rules) else (
        np.arange(block.free + len(block.rules)), symbols)
    size = np.append(np.ones(block.free, np.int64), block.rules[:, 2])[used]
    texts = _unfold(block.rules, block.free, used)
    begin, size = (np.cumsum(size) - size)[place], size[place]
    ends = np.cumsum(size)
    return texts[np.repeat(begin - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0)]


def read_tokens(block: Block, document: int, start: int, stop: int) -> np.ndarray:
    """Tokens start to stop of one document of a block; only what holds them is expanded."""
    end = len(block.symbols) if document + 1 == len(block.begins) else block.begins[document + 1]
    symbols = block.symbols[block.begins[document]:end]
    sizes = np.append(np.ones(block.free, np.int64), block.rules[:, 2])[symbols]
    ends = np.cumsum(sizes)
    start, stop = max(0, start), min(stop, int(block.sizes[document]))
    if start >= stop:
        return np.zeros(0, np.int64)
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    skip = start - int(ends[first] - sizes[first])
    return expand(block, symbols[first:last + 1])[skip:skip + stop - start]


def _blocks(encoder: Callable, end_id: int):
    """Blocks of the documents of a partition, in their order."""
    def packed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        data = to_bytes(compress(ids, doc_ids, sizes))
        return pa.RecordBatch.from_arrays([pa.array([int(sizes.sum())]), pa.array([data], pa.binary())], ["n_tokens", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, parts, held = encoder(), [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for row, sizes, ids in encode(batch.column(1)):
                parts.append((doc_ids[row:row + len(sizes)], sizes + 1, np.insert(ids, np.cumsum(sizes), end_id)))
                held += len(ids) + len(sizes)
                if held >= BLOCK_TOKENS:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)
    return run


def write_tokens(docs: DataFrame, path: str, encoder: Callable, end_id: int) -> None:
    """Encode the texts of ``docs`` and write them to ``path`` in ascending order of doc_id.

    ``encoder()`` gives, in each task, what encodes a text column. ``end_id`` is added to every
    document, so a null or empty text has one id. Rows without doc_id are left out; those that
    repeat one are all written. The files are Parquet, with a block in each row.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    blocks = (rows.repartitionByRange(shuffle_width(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(_blocks(encoder, end_id), "n_tokens long, block binary"))
    blocks.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            block = from_bytes(data.as_buffer())
            raw = expand(block, block.symbols).astype("<u4").tobytes()
            ends = np.cumsum(block.sizes)
            sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), block.sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(block.doc_ids), pa.array(before + ends - block.sizes), pa.array(block.sizes), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            block = from_bytes(data.as_buffer())
            ends = pa.array(np.concatenate([[0], np.cumsum(block.sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids), pa.ListArray.from_arrays(ends, pa.array(expand(block, block.symbols).astype(np.int32)))], ["doc_id", "ids"])


def read_documents(files: DataFrame) -> DataFrame:
    """doc_id and ids of every document in written files (``spark.read.parquet(path)``)."""
    return files.select("block").mapInArrow(_documents, "doc_id long, ids array<int>")


def token_digests(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids_crc32 of every document."""
    part = F.shiftright("number", 33)
    totals = {r["part"]: r["n"] for r in files.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("n")).collect()}  # a row a partition
    before, total = [], 0
    for k in sorted(totals):
        before.append((k, total))
        total += totals[k]
    if not before:
        return files.selectExpr("number as doc_id", "number as start", "n_tokens", "number as ids_crc32")
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    starts = (files.select("number", "n_tokens", part.alias("part")).withColumn("earlier", F.coalesce(earlier, F.lit(0)))
              .join(F.broadcast(files.sparkSession.createDataFrame(before, "part long, before long")), "part")
              .select("number", (F.col("before") + F.col("earlier")).alias("start")))
    # Stored first, so that Spark knows their size: small ones are sent to the blocks, which then stay where they are.
    return (files.join(staged(starts, "block-starts"), "number").select("start", "block")
            .mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long"))
