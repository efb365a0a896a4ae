"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a linear classifier over character
trigrams is fitted, which tells the languages with that bit from the others. A text's language
is the one whose codeword fits the classifiers' outputs with the least loss; the lead over the
second best is its score, so texts between two languages can be told by a low one.

The classifiers are ridge regressions, solved by conjugate gradients: Spark adds up the products
that each step needs over the sampled rows, and only weights and their sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainyard.llm.hashing import text_slices
from trainyard.llm.storage import staged

FEATURES = 1 << 13

#: At most so many rows of each language are learned from, those with the smallest hash.
SAMPLE_PER_LANGUAGE = 400

#: Weight of the penalty, and the share of the right-hand side at which the solution is close enough.
PENALTY, CLOSE = 0.1, 1e-3

#: Each bit is fitted on all sampled rows and on those outside each half, which tell its worth.
FITS = 3

#: Rows multiplied at once, and parts in which sums are added up.
ROWS, PARTS = 256, 16

UNKNOWN = "und"

_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) of every three bytes in a row, A-Z lower-cased and non-letters as one gap."""
    kind = np.concatenate([_LETTERS[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    value = kind[:-2] * np.uint32(40503) + kind[1:-1] * np.uint32(2654435) + kind[2:] * np.uint32(97531)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    use = (kind[:-2] > 0) | (kind[1:-1] > 0)
    value = value ^ (value >> np.uint32(15))
    return (value * np.uint32(2246822519) >> np.uint32(19))[use].astype(np.int64), text[use]


def _profiles(names: list[str]):
    """label (place in ``names``), half, and the trigram frequencies of each text, scaled to length one."""
    label = {name: k for k, name in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array([label[x] for x in batch.column(0).to_pylist()], dtype=np.int32)
            for row, data, offsets in text_slices(batch.column(1)):
                feature, text = _trigrams(data, offsets)
                n = len(offsets) - 1
                key, count = np.unique(text * FEATURES + feature, return_counts=True)
                value = np.sqrt(count / np.maximum(np.bincount(key // FEATURES, count, minlength=n), 1)[key // FEATURES]).astype(np.float32)
                cuts = np.searchsorted(key, np.arange(n + 1) * FEATURES)
                feature = (key % FEATURES).astype(np.int16)
                yield pa.RecordBatch.from_arrays([
                    pa.array(labels[row:row + n]), batch.column(2).slice(row, n),
                    pa.array([feature[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([value[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["label", "half", "features", "shares"])
    return run


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(labels, halves, trigram frequencies) of ROWS rows at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            x = np.zeros((part.num_rows, FEATURES))
            for k, (features, shares) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                x[k, np.frombuffer(features, np.int16)] = np.frombuffer(shares, np.float32)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), x


def _products(words: np.ndarray, weights: np.ndarray | None):
    """Sums over rows of their frequencies times their outputs: the codewords' bits without weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FITS * words.shape[1]))
        for label, half, x in _matrices(batches):
            outputs = np.tile(words[label], FITS) if weights is None else x @ weights
            learns = np.stack([half >= 0, half != 0, half != 1], axis=1)
            total += x.T @ (outputs * np.repeat(learns, words.shape[1], axis=1))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(PARTS, dtype=np.int32)), pa.array([t.tobytes() for t in np.split(total, PARTS)], pa.binary())], ["part", "sums"])
    return run


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in table["sums"])
    return pa.table({"part": table["part"].slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})


def _summed(rows: DataFrame, words: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    kind = "part int, sums binary"
    parts = rows.mapInArrow(_products(words, weights), kind).groupBy("part").applyInArrow(_added, kind).collect()  # PARTS rows
    return np.concatenate([np.frombuffer(p["sums"]) for p in sorted(parts)]).reshape(FEATURES, -1)


def _solved(rows: DataFrame, words: np.ndarray) -> np.ndarray:
    """Ridge weights (feature, fit and bit) by conjugate gradients, all columns side by side."""
    rest = _summed(rows, words)
    weights, way, size = np.zeros_like(rest), rest.copy(), (rest ** 2).sum(axis=0)
    goal = CLOSE ** 2 * size
    while (size > goal).any():
        product = _summed(rows, words, way) + PENALTY * way
        step = np.where(size > goal, size / np.maximum((way * product).sum(axis=0), 1e-300), 0)
        weights += step * way
        rest -= step * product
        before, size = size, (rest ** 2).sum(axis=0)
        way = rest + size / np.maximum(before, 1e-300) * way
    return weights


def _mistakes(words: np.ndarray, weights: np.ndarray):
    """(bit, wrong, n): how often the fit without a row's half gets each of its bits wrong."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = words.shape[1]
        for label, half, x in _matrices(batches):
            outputs = (x @ weights).reshape(len(x), FITS, bits)[np.arange(len(x)), 1 + half]
            wrong = (outputs * words[label] <= 0).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(bits)), pa.array(wrong), pa.array(np.full(bits, len(x)))], ["bit", "wrong", "n"])
    return run


def _sample(rows: DataFrame) -> DataFrame:
    """SAMPLE_PER_LANGUAGE rows of each language, or all it has: those with the smallest hash."""
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    # The share that gives twice the sample is kept first, so only few hashes are sorted.
    few = rows.select("lang", "order").join(F.broadcast(counts), "lang").where(F.col("order") / 2.0 ** 64 + 0.5 <= 2 * SAMPLE_PER_LANGUAGE / F.col("n"))
    last = few.groupBy("lang").agg(F.sort_array(F.collect_list("order")).alias("orders")).select(
        "lang", F.coalesce(F.get("orders", F.lit(SAMPLE_PER_LANGUAGE - 1)), F.array_max("orders")).alias("last"))
    return rows.join(F.broadcast(last), "lang").where(F.col("order") <= F.col("last"))


def codewords(n: int) -> np.ndarray:
    """n codewords of -1 and 1: all splits of few languages, random ones of many."""
    if n <= 5:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
    else:
        bits = np.random.default_rng(n).integers(0, 2, (n, 12 * int(np.ceil(np.log2(n)))))
    words = 2 * bits - 1
    varied = np.abs(words.sum(axis=0)) < n
    return words[:, varied] if varied.any() else words


def fit(rows: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """(languages, codewords, weights, weight of each bit) from labelled rows (lang, text, order).

    All languages are told apart; texts are used whole.
    """
    names = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not names:
        return [], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.ones(1)
    words = codewords(len(names))
    half = F.col("order").bitwiseAND(1).cast("int")
    taken = staged(_sample(rows).select("lang", "text", half.alias("half"))
                   .mapInArrow(_profiles(names), "label int, half int, features binary, shares binary"), "language-profiles")
    weights = _solved(taken, words)
    wrong = taken.mapInArrow(_mistakes(words, weights), "bit long, wrong long, n long").groupBy("bit").agg(F.sum("wrong"), F.sum("n")).collect()
    worth = np.array([max(1 - 2 * w / n, 0.01) for _, w, n in sorted(wrong)])
    return names, words, weights[:, :words.shape[1]], worth / worth.sum()


def _predictions(names: list[str], words: np.ndarray, weights: np.ndarray, worth: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                n = len(offsets) - 1
                feature, text = _trigrams(data, offsets)
                key, count = np.unique(text * FEATURES + feature, return_counts=True)
                text, feature, size = key // FEATURES, key % FEATURES, np.sqrt(count)
                norm = np.maximum(np.sqrt(np.bincount(text, count, minlength=n)), 1e-9)
                outputs = np.stack([np.bincount(text, size * w[feature], minlength=n) for w in weights.T], axis=1) / norm[:, None]
                loss = (worth * np.maximum(0, 1 - outputs) ** 2) @ (words.T > 0) + (worth * np.maximum(0, 1 + outputs) ** 2) @ (words.T < 0) if names else np.zeros((n, 1))
                fit_ = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
                best, score = loss.argmin(axis=1), 1 / fit_.sum(axis=1)
                known = letters[row:row + n] & bool(names)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n),
                    pa.array(np.where(known, np.array(names or [UNKNOWN], dtype=object)[best], UNKNOWN), pa.string()),
                    pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text, lang).

    The classifiers learn from rows where ``learn_from`` holds and lang and text are not null;
    predictions use the text alone. A text that is null or has no letter gets ``und`` and score
    0, as does every text when there is nothing to learn from. A score near one half and below
    flags a text that fits two languages. Other columns are ignored.
    """
    rows = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = fit(rows.select("lang", "text", F.xxhash64("doc_id").alias("order")))
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(_predictions(*model), f"doc_id {kind}, lang_pred string, score double")
