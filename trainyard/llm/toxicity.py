"""Toxicity by a weighted finite-state grammar over clauses.

Every word gets a class: insult, threat, target (who is spoken to or of), negation, reporting
verb or other. Small transducers read a clause word by word; one weighs insults, one threats, and
others tell whether the harm is aimed at somebody, negated or reported. They are composed into one
machine, which adds up a clause's harm by context. What each context makes of harm is learned from
the labels. A document's score is a calibrated function of its clauses' scores.

Insults are learned as word beginnings with their weights, so inflected forms count too, from
a bounded sample of labelled documents; the lists below are where it starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.llm.filters import marks_of, may_hold
from trainyard.llm.hashing import ALPHANUMERIC, Words, text_slices, words

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

WORDS = {
    INSULT: "idiot moron loser scum trash stupid pathetic worthless disgusting clown dumb jerk bastard "
            "dummkopf abschaum arschloch connard ordure crétin imbécile idiota basura escoria",
    THREAT: "kill hurt destroy beat shoot stab burn töten umbringen schlagen tuer frapper matar golpear",
    TARGET: "you your yours u they them their he she him her du dich dein deine ihr euch tu te toi vous votre tú ti usted ustedes",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote claimed called quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}

#: Weight of the insults listed above and of a threat.
LISTED = 4.0

#: Sizes, in bytes, of the word beginnings that are learned; whole words are learned too.
BEGINNINGS = (4, 5, 6, 7, 8, 9, 10)
MOST_BEGINNINGS = 20_000

#: At most so many toxic and so many other labelled documents are learned from.
SAMPLE_TOXIC, SAMPLE_OTHER = 2500, 5000

#: At most about so many labels are looked at, evenly over all of them.
MOST_LABELS = 25_000

#: Contexts of harm, one bit each, and by how much each multiplies it where labels tell nothing else.
AIMED, DENIED, REPORTED = 1, 2, 4
FACTORS = np.array([1.5, 0.6, 0.6])

#: Factors tried for a context, and how firmly they are held near FACTORS.
TRIED = 2.0 ** np.arange(-7, 4)
FIRMNESS = 0.5

#: Starting point of the calibration: constant, sum, highest clause, share of the text.
PRIOR = np.array([-4.0, 1.0, 1.0, 1.0])

_CLAUSE_ENDS = np.zeros(256, dtype=np.int64)
_CLAUSE_ENDS[[ord(c) for c in ".!?;:\n"]] = 1


class Transducer(NamedTuple):
    """Tables by state and word class: next state, contexts of what is said, own weight."""

    following: np.ndarray
    context: np.ndarray
    weight: np.ndarray


def _transducer(states: int, following: Callable[[int, int], int], context=lambda s, c: 0, weight=lambda s, c: 0.0) -> Transducer:
    classes = range(6)
    return Transducer(*(np.array([[f(s, c) for c in classes] for s in range(states)]) for f in (following, context, weight)))


def within(words_: int, opener: int) -> Callable[[int, int], int]:
    """States that count down the reach of a word of class ``opener``."""
    return lambda state, kind: words_ if kind == opener else max(0, state - 1)


def compose(a: Transducer, b: Transducer) -> Transducer:
    """Both read the same words; the contexts of either hold for the weights of both."""
    pairs = list(product(range(len(a.following)), range(len(b.following))))
    x, y = np.array(pairs).T
    return Transducer(a.following[x] * len(b.following) + b.following[y], a.context[x] | b.context[y],
                      a.weight[x] + b.weight[y])


def clause_machine() -> Transducer:
    """The composition of all parts. Insults weigh 1 here, times the word's own weight."""
    insult = _transducer(1, lambda s, c: 0, weight=lambda s, c: float(c == INSULT))
    # A threat is complete once its target is named.
    threat = _transducer(4, within(3, THREAT), weight=lambda s, c: LISTED * (c == TARGET and s > 0))
    aimed = _transducer(5, within(4, TARGET), context=lambda s, c: AIMED * (s > 0 and c == INSULT))
    denied = _transducer(4, within(3, NEGATION), context=lambda s, c: DENIED * (s > 0))
    reported = _transducer(2, lambda s, c: int(s or c == REPORT), context=lambda s, c: REPORTED * (s > 0))
    machine = insult
    for part in (threat, aimed, denied, reported):
        machine = compose(machine, part)
    return machine


def worth(factors: np.ndarray) -> np.ndarray:
    """What harm is multiplied by in each combination of contexts."""
    held = np.arange(1 << len(factors))[:, None] >> np.arange(len(factors)) & 1
    return np.prod(factors ** held, axis=1)


class Lexicon(NamedTuple):
    keys: np.ndarray      # sorted hashes of word beginnings and whole words
    weights: np.ndarray
    marks: np.ndarray


def _lexicon(keys: np.ndarray, weights: np.ndarray) -> Lexicon:
    order = np.argsort(keys)
    return Lexicon(keys[order], weights[order], marks_of(keys))


def _hashes_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(0, data, np.array([0, len(data)]), data_kind()).value


def data_kind() -> np.ndarray:
    """Bytes of words here: letters, digits, non-ASCII characters and the apostrophe."""
    kind = ALPHANUMERIC.copy()
    kind[ord("'")] = True
    return kind


def _beginnings(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, hashes) of whole words and of each size of beginning."""
    yield np.arange(len(found.value)), found.value
    size = found.end - found.start
    for n in BEGINNINGS:
        which = np.flatnonzero(size >= n)
        yield which, found.sums.hash(found.start[which], found.start[which] + n, 1)


def _sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, toxic, other): how many documents of either kind have a word with that beginning."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for row, data, offsets in text_slices(batch.column(0)):
            found = words(row, data, offsets, data_kind())
            parts = [(key, found.text[which]) for which, key in _beginnings(found)]
            key, text = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])[:len(key)]
            key, is_toxic = key[new], toxic[row + text[new]]
            key, place = np.unique(key, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), pa.array(np.bincount(place, is_toxic, len(key)).astype(np.int64)),
                pa.array(np.bincount(place, 1 - is_toxic, len(key)).astype(np.int64))], ["key", "toxic", "other"])


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Weights of telling word beginnings, from labelled rows (text, toxic 0 or 1)."""
    listed = _hashes_of(WORDS[INSULT])
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = (F.col("toxic") + 0.5) / (n.get(1, 0) + 1) / ((F.col("other") + 0.5) / (n.get(0, 0) + 1))
    told = (rows.mapInArrow(_sightings, "key long, toxic long, other long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(F.col("toxic") >= max(3, n.get(1, 0) // 100)).withColumn("weight", F.log(share)).where("weight > 1.5")
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "key").limit(MOST_BEGINNINGS).toPandas())
    keys = told["key"].to_numpy(np.int64).view(np.uint64)
    extra = listed[~np.isin(listed, keys)]
    return _lexicon(np.concatenate([keys, extra]), np.concatenate([told["weight"].to_numpy(float), np.full(len(extra), LISTED)]))


class Harm(NamedTuple):
    """Harmful clauses of some texts."""

    text: np.ndarray       # of each clause
    by_context: np.ndarray  # (clauses, combinations of contexts)
    n_words: np.ndarray    # of each text


def clause_harm(lexicon: Lexicon) -> Callable[[pa.Array], Iterator[tuple[int, Harm]]]:
    """Finds (first row, harm) of slices of a text column."""
    machine = clause_machine()
    listed = [(kind, _hashes_of(text)) for kind, text in WORDS.items() if kind != INSULT]
    classes = _lexicon(np.concatenate([h for _, h in listed]), np.concatenate([np.full(len(h), k) for k, h in listed]))
    following, context, weight = (x.tolist() for x in machine)

    def lookup(table: Lexicon, which: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        maybe = np.flatnonzero(may_hold(table.marks, hashes))
        at = np.minimum(np.searchsorted(table.keys, hashes[maybe]), len(table.keys) - 1)
        sure = table.keys[at] == hashes[maybe]
        return which[maybe[sure]], table.weights[at[sure]]

    def read(kinds: np.ndarray, insults: np.ndarray) -> list[float]:
        state, totals = 0, [0.0] * (1 << len(FACTORS))
        for kind, insult in zip(kinds.tolist(), insults.tolist(), strict=True):
            own = weight[state][kind]
            if own:
                totals[context[state][kind]] += own * (insult if kind == INSULT else 1.0)
            state = following[state][kind]
        return totals

    def run(texts: pa.Array) -> Iterator[tuple[int, Harm]]:
        for row, data, offsets in text_slices(texts):
            found = words(row, data, offsets, data_kind())
            insult = np.zeros(len(found.value))
            for which, hashes in _beginnings(found):
                which, weights = lookup(lexicon, which, hashes)
                np.maximum.at(insult, which, weights)
            kind = np.zeros(len(insult), dtype=np.int64)
            which, known = lookup(classes, np.arange(len(insult)), found.value)
            kind[which] = known
            kind[insult > 0] = INSULT
            ends = np.concatenate([[0], np.cumsum(_CLAUSE_ENDS[data])])
            clause = ends[found.start] + found.text
            first = np.flatnonzero(np.concatenate([[True], clause[1:] != clause[:-1]])) if len(clause) else np.zeros(0, np.int64)
            last = np.append(first[1:], len(clause))
            harmful = np.unique(np.searchsorted(first, np.flatnonzero((kind == INSULT) | (kind == THREAT)), side="right") - 1)
            totals = [read(kind[a:b], insult[a:b]) for a, b in zip(first[harmful], last[harmful], strict=True)]
            yield row, Harm(found.text[first[harmful]], np.array(totals).reshape(-1, 1 << len(FACTORS)), np.diff(found.bounds))
    return run


def text_features(harm: Harm, factors: np.ndarray) -> np.ndarray:
    """What calibration uses of every text: sum, highest clause and share of the text."""
    out = np.zeros((3, len(harm.n_words)))
    scores = harm.by_context @ worth(factors)
    np.add.at(out[0], harm.text, scores)
    np.maximum.at(out[1], harm.text, scores)
    out[2] = 100 * out[0] / (harm.n_words + 20)
    return np.log1p(out).T


def _sample_harm(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = clause_harm(lexicon)
        for batch in batches:
            for row, harm in find(batch.column(0)):
                ends = np.searchsorted(harm.text, np.arange(len(harm.n_words) + 1)) * harm.by_context.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(row, len(harm.n_words)), pa.array(harm.n_words),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(harm.by_context.ravel()))], ["toxic", "n_words", "harm"])
    return run


def _scores(lexicon: Lexicon, factors: np.ndarray, weights: np.ndarray):
    """Adds the score of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = clause_harm(lexicon)
        for batch in batches:
            lines = [weights[0] + text_features(harm, factors) @ weights[1:] for _, harm in find(batch.column("text"))]
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *lines])))))
    return run


def learn_factors(harm: Harm, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each context makes of harm, and the calibration: those that make the labels likeliest."""
    def tried(factors: np.ndarray) -> tuple[float, np.ndarray]:
        x = text_features(harm, factors)
        weights = calibrate(x, toxic)
        line = weights[0] + x @ weights[1:]
        near = FIRMNESS * (np.log(factors / FACTORS) ** 2).sum() + 0.25 * ((weights - PRIOR) ** 2).sum()
        return (np.logaddexp(0, line) - toxic * line).sum() + near, weights

    factors = FACTORS
    least, weights = tried(factors)
    better = True
    while better:  # each turn lowers the sum, and there are finitely many factors to try
        better = False
        for k in range(len(FACTORS)):
            for value in TRIED:
                other = np.where(np.arange(len(FACTORS)) == k, value, factors)
                loss, found = tried(other)
                if loss < least - 1e-6:
                    factors, least, weights, better = other, loss, found, True
    return factors, weights


def calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near PRIOR where labels are few."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + 0.5 * (weights - PRIOR)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.5 * np.eye(4), slope)
        size = np.abs(step).max()
        weights -= step * min(1.0, 2.0 / max(size, 1e-12))
        if size < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with a score (0 to 1) added; what comes from 0.5 on is toxic.

    ``docs`` has a text, and ``labelled`` text and toxic (0 or 1; other rows are left out). At
    most SAMPLE_TOXIC and SAMPLE_OTHER labelled rows are used, three fifths of them to learn
    words (the MOST_BEGINNINGS most telling word beginnings) and the rest to learn contexts and
    calibrate; without any, the listed words alone decide. Null and empty texts get the score of
    a text without harm. ``docs`` must not have a column named score.
    """
    if "score" in docs.columns:
        raise ValueError("the documents already have a column named score")
    rows = labelled.where("toxic in (0, 1) and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("order"))
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    part = F.pmod("order", F.lit(1 << 20))
    limits = [(F.col("toxic") == k) & (part < min(1 << 20, (most << 20) // max(1, n.get(k, 0)))) for k, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_OTHER))]
    sample = rows.where(limits[0] | limits[1])
    half = F.pmod(F.shiftright("order", 20), F.lit(5))
    lexicon = learn_lexicon(sample.where(half < 3).select("text", "toxic"))
    rest = sample.where(half >= 3).select("text", "toxic")
    tried = rest.mapInArrow(_sample_harm(lexicon), "toxic int, n_words long, harm array<double>").toPandas()
    clauses = np.concatenate([np.zeros(0), *tried["harm"]]).reshape(-1, 1 << len(FACTORS))
    text = np.repeat(np.arange(len(tried)), np.array([len(h) >> len(FACTORS) for h in tried["harm"]], dtype=np.int64))
    factors, weights = learn_factors(Harm(text, clauses, tried["n_words"].to_numpy()), tried["toxic"].to_numpy(float))
    # Undo the different shares of toxic and other rows in the sample.
    rates = {k: min(1.0, most / max(1, n.get(k, 0))) for k, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_OTHER))}
    weights[0] += np.log(rates[0] / rates[1])
    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return docs.mapInArrow(_scores(lexicon, factors, weights), f"{kinds}, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of a bounded, even share of the labels (doc_id, toxic).

    The share is small enough to be sent to every task, so no text is shuffled.
    """
    share = min(1.0, MOST_LABELS / max(1, labels.count()))
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns, one named score included.

    ``labels`` has doc_id and toxic for some of them.
    """
    clash = "score" in docs.columns
    rows = docs.withColumnRenamed("score", "_own_score") if clash else docs
    kept = score_toxicity(rows, labelled_texts(docs, labels)).where("score < 0.5").drop("score")
    return kept.withColumnRenamed("_own_score", "score") if clash else kept
