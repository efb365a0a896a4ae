"""Personal data in texts: strict patterns, and a character tagger for what they miss.

The patterns' spans stand as they are. They are also the labels from which the tagger learns, on a
sample of texts. It then reads every text whole, in overlapping windows. What it finds is
reconciled over the text: parts of one span from neighbouring windows are joined, spans of the
patterns come first, and of the others the set with the greatest total score stays.
"""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainyard.llm.sequence_tagger import BEYOND, Tagger, best_tags, emissions, symbols, train

#: Characters in a window of the tagger, and how far apart windows begin.
WINDOW, STRIDE = 320, 272

#: Windows tagged at once.
AT_ONCE = 1024

#: Characters of a number that fails its check and is then no personal data of another kind either.
SHORTEST_NUMBER = 12

#: Characters in a labelled window, windows of each kind to learn from, and texts to take them from.
LABELLED, SAMPLE_WINDOWS, SAMPLE_TEXTS = 96, 600, 100_000

#: Of the median score of labelled spans of its kind, what a span of the tagger must reach.
SURE = 0.5

KINDS = ["email", "ip", "card", "phone"]

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can begin only where its run of digits does, so long runs are read once.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = str.maketrans("", "", " ().+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = at = -1
    while (sign := text.find("@", at + 1)) >= 0:
        begin = max(end, at + 1, 0)
        start = begin + len(text[begin:sign].rstrip(_LOCAL))
        at = sign
        if start < sign and (found := _DOMAIN.match(text, sign)):
            end = found.end()
            yield start, end


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in text.split(".")))


def _is_card(text: str) -> bool:
    digits = text.translate(_SIGNS)
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(text.translate(_SIGNS)) <= 15


_CHECKED = [(1, _ADDRESS, _is_address), (2, _CARD, _is_card), (3, _PHONE, _is_phone)]


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of all spans that the patterns give, in order, and (start, end) of long
    numbers that look like one of the kinds but fail its check."""
    found, failed = [(start, 0, end) for start, end in _emails(text)], []
    for kind, pattern, check in _CHECKED:
        for m in pattern.finditer(text):
            if check(m.group()):
                found.append((m.start(), kind, m.end()))
            elif m.end() - m.start() >= SHORTEST_NUMBER:
                failed.append(m.span())
    return sorted(found), failed


class Found(NamedTuple):
    """A span that the tagger sees in one window."""

    start: int
    end: int
    kind: int
    score: float    # how far it leads over being outside


def _window_spans(model: Tagger, texts: list[str]) -> Iterator[tuple[int, Found]]:
    """(text, span) for what the tagger finds in each of the overlapping windows of some texts."""
    counts = np.array([1 + max(0, -(-(len(t) - WINDOW) // STRIDE)) if t else 0 for t in texts], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    for i in range(0, len(text), AT_ONCE):
        owners, offsets = text[i:i + AT_ONCE], offset[i:i + AT_ONCE]
        windows = np.full((len(owners), WINDOW), BEYOND, np.uint8)
        for row, owner, begin in zip(windows, owners, offsets, strict=True):
            piece = symbols(texts[owner][begin:begin + WINDOW])
            row[:len(piece)] = piece
        scores = emissions(model, np.ascontiguousarray(windows.T))
        tags = best_tags(model, scores).T
        hit = np.flatnonzero(tags.any(axis=1))
        for w in hit:
            row = tags[w]
            edges = np.concatenate([[0], np.flatnonzero(np.diff(row)) + 1, [WINDOW]])
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if row[a]:
                    lead = float((scores[a:b, row[a], w] - scores[a:b, 0, w]).sum())
                    start, end = int(offsets[w] + a), min(int(offsets[w] + b), len(texts[owners[w]]))
                    if start < end:
                        yield int(owners[w]), Found(start, end, int(row[a]) - 1, lead)


def _joined(spans: list[Found]) -> list[Found]:
    """Parts of one span from neighbouring windows as one."""
    out: list[Found] = []
    for s in sorted(spans):
        last = next((k for k in range(len(out) - 1, -1, -1) if out[k].kind == s.kind), None)
        if last is not None and s.start < out[last].end:
            a = out[last]
            out[last] = Found(a.start, max(a.end, s.end), a.kind, max(a.score, s.score))
        else:
            out.append(s)
    return out


def _best_set(spans: list[Found]) -> list[Found]:
    """Spans that do not overlap, with the greatest total score."""
    spans = sorted(spans, key=lambda s: (s.end, s.start))
    best: list[tuple[float, int]] = [(0.0, -1)]    # total, and the place of the last span taken
    ends = [s.end for s in spans]
    for i, s in enumerate(spans):
        before = bisect_right(ends, s.start, 0, i)
        best.append(max(best[i], (best[before][0] + s.score, i)))
    out, i = [], len(spans)
    while i:
        if best[i] == best[i - 1]:
            i -= 1
            continue
        s = spans[best[i][1]]
        out.append(s)
        i = bisect_right(ends, s.start, 0, i - 1)
    return out[::-1]


def _added(text: str, known: list[tuple[int, int, int]], failed: list[tuple[int, int]], spans: list[Found], least: list[float]) -> list[tuple[int, int, int]]:
    """What the tagger adds to the patterns' spans: whole words, sure enough, clear of other spans."""
    taken = sorted([(a, b) for a, _, b in known] + failed)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    free = []
    for s in _joined(spans):
        piece = text[s.start:s.end]
        s = s._replace(start=s.end - len(piece.lstrip()), end=s.start + len(piece.rstrip()))
        if s.start >= s.end:
            continue
        i = bisect_left(starts, s.end)
        whole = not (text[s.start - 1:s.start].isalnum() and text[s.start].isalnum()) and not (text[s.end - 1].isalnum() and text[s.end:s.end + 1].isalnum())
        if whole and s.score >= least[s.kind] and not (i and reach[i - 1] > s.start):
            free.append(s)
    return [(s.start, s.kind, s.end) for s in _best_set(free)]


def _labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, codes, tags): a window around every span of the patterns, and one more of each text."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            if not text:
                continue
            codes, tags = symbols(text), np.zeros(len(text), np.uint8)
            spans, _ = pattern_spans(text)
            for start, kind, end in spans:
                tags[start:end] = kind + 1
            places = [(kind + 1, max(0, start - start * 7919 % (LABELLED - 20))) for start, kind, _ in spans]
            for kind, at in [*places, (0, zlib.crc32(codes) % max(1, len(text) - LABELLED + 1))]:
                piece = codes[at:at + LABELLED]
                rows.append((kind, piece.tobytes().ljust(LABELLED, bytes([BEYOND])), tags[at:at + LABELLED].tobytes().ljust(LABELLED, b"\0")))
        kinds, codes, tags = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(codes, pa.binary()), pa.array(tags, pa.binary())], ["kind", "codes", "tags"])


def learn_from_patterns(docs: DataFrame) -> tuple[Tagger, list[float]] | None:
    """A tagger, and the least score of each kind; None where the patterns find nothing.

    It learns from at most SAMPLE_WINDOWS different windows for each kind and as many without,
    from about SAMPLE_TEXTS texts chosen by a hash of their doc_id.
    """
    step = 1 + docs.count() // SAMPLE_TEXTS
    windows = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text")
               .mapInArrow(_labelled_windows, "kind int, codes binary, tags binary").distinct())
    order = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("codes"), "codes", "tags"))
    rows = windows.withColumn("place", order).where(F.col("place") <= SAMPLE_WINDOWS).orderBy("kind", "place").collect()
    if not any(r["kind"] for r in rows):
        return None
    codes, tags = (np.stack([np.frombuffer(r[c], np.uint8) for r in rows]) for c in ("codes", "tags"))
    model = train(codes, tags, len(KINDS) + 1)
    scores = emissions(model, np.ascontiguousarray(codes.T))
    least = []
    for kind in range(1, len(KINDS) + 1):
        mine = tags.T == kind
        lead = ((scores[:, kind] - scores[:, 0]) * mine).sum(axis=0)[[r["kind"] == kind for r in rows]]
        least.append(SURE * max(0.0, float(np.median(lead))) if len(lead) else float("inf"))
    return model, least


def _finder(learned: tuple[Tagger, list[float]] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [pattern_spans(t) for t in texts]
            seen: dict[int, list[Found]] = {}
            if learned:
                for i, span in _window_spans(learned[0], texts):
                    seen.setdefault(i, []).append(span)
            spans = []
            for i, (text, (sure, failed)) in enumerate(zip(texts, known, strict=True)):
                more = _added(text, sure, failed, seen[i], learned[1]) if i in seen else []
                both = sorted([(*s, True) for s in sure] + [(*s, False) for s in more])
                spans.append([{"kind": KINDS[kind], "start": start, "end": end, "by_pattern": own} for start, kind, end, own in both])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])
    return run


def find_personal_data(docs: DataFrame, learn: bool = True) -> DataFrame:
    """The personal data in every row of ``docs`` (doc_id, text): doc_id and spans.

    A span has kind (email, ip, card or phone), start and end (code points from 0, end exclusive)
    and by_pattern: whether a pattern gives it, or only the tagger. Spans are in order of start,
    then kind. ``learn``: whether to train and use a tagger. Null and empty texts have no spans.
    Rows that repeat a doc_id each get a row; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(_finder(learn_from_patterns(docs) if learn else None),
                           f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts of the patterns' spans by kind, their digest, and all spans as text, for every row."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(own, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    own = F.filter("spans", lambda s: s["by_pattern"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(own), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
