"""URL filter: stated rules first, then two character language models.

URLs that a rule allows teach one model, those that a rule blocks the other. Both are
variable-order Markov models: the chance of a character is estimated from the longest known
context and smoothed with all shorter ones. A URL without a rule is judged by the difference
of its log-likelihoods per character, against a threshold set where it separates ruled URLs
best. Counts cover every ruled URL and are kept exactly, in a Spark table with a row for each
distinct run of characters; blocks of URLs get the rows of their own runs by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainyard.llm.hashing import text_slices
from trainyard.llm.storage import staged

#: Longest run of characters that is counted: up to four of context and the one they predict.
ORDER = 5

#: Bits of a run's number that tell its characters; the bits above tell its length.
RUN_BITS = 9 * ORDER

#: At most 2**BLOCK_BITS URLs are scored at once, with the counts of their runs.
BLOCK_BITS = 12

#: How many sightings of a context weigh as much as the estimate from shorter contexts.
SMOOTHING = 2.0

#: Half of the ruled URLs, by a hash of the URL, calibrates the model of the other half.
FOLDS = 2
COUNTS = [f"n{k}" for k in range(FOLDS * 2)]  # by fold, blocked before allowed

#: Bounds and steps of the differences among which the threshold is chosen.
SPREAD, STEPS = 8.0, 1600


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str     # from the first slash on

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between :// and the path, A-Z lower-cased, and the path; both empty without ://."""
    mark = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise(F.lit(""))
    place = F.regexp_extract(rest, "^[^?#]*", 0)
    host = F.regexp_extract(place, "^[^/]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.substr(place, F.length(host) + 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """(name, verdict) of the longest rule that fits; both null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        name, verdict = F.when(fits, F.lit(rule.name)).otherwise(name), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers of the runs of 1 to ORDER characters that end at each place, texts, lengths).

    Different runs have different numbers. Every text gets a mark before its first character; a
    run that would begin earlier has number -1.
    """
    n = np.diff(offsets)
    begin = offsets[:-1] + np.arange(len(n))
    letters = np.insert(data.astype(np.int64) + 1, offsets[:-1], 0)
    text = np.repeat(np.arange(len(n)), n + 1)
    place = np.arange(len(letters)) - begin[text]
    value, runs = np.zeros(len(letters), np.int64), np.full((ORDER, len(letters)), -1)
    for k in range(ORDER):
        value[k:] += letters[:len(letters) - k] << (9 * k)
        ok = place >= k
        runs[k, ok] = value[ok] + (k << RUN_BITS)
    return runs, text, n


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, model, n) of every slice of (url, model)."""
    for batch in batches:
        model = batch.column(1).to_numpy()
        for row, data, offsets in text_slices(batch.column(0)):
            runs, text, _ = _runs(data, offsets)
            both = (runs * len(COUNTS) + model[row + text])[runs >= 0]
            both, n = np.unique(both, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(both // len(COUNTS)), pa.array(both % len(COUNTS)), pa.array(n)], ["run", "model", "n"])


def _block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, run) of every slice of (url, block), mostly without repeats."""
    for batch in batches:
        block = batch.column(1).to_numpy()
        for row, data, offsets in text_slices(batch.column(0)):
            runs, text, _ = _runs(data, offsets)
            for b in np.unique(block[row:row + len(offsets) - 1]):
                found = np.unique(runs[:, block[row + text] == b])
                found = found[found >= 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), b)), pa.array(found)], ["block", "run"])


def _per_character(seen: np.ndarray, total: int, runs: np.ndarray, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mean log-likelihood of each text's characters under the model that saw each run so often."""
    chance = np.full(runs.shape[1], 1 / 256)
    context = np.full(runs.shape[1], float(total))
    for k in range(ORDER):
        ok = runs[k] >= 0
        chance = np.where(ok, (seen[k] + SMOOTHING * chance) / (context + SMOOTHING), chance)
        # The next longer run's context is the run of this length that ends one place before.
        context = np.concatenate([[0.0], seen[k, :-1].astype(float)])
    first = np.concatenate([[True], text[1:] != text[:-1]])
    return np.bincount(text, np.where(first, 0, np.log(np.maximum(chance, 1e-300))), minlength=len(lengths)) / np.maximum(lengths, 1)


def _differences(totals: np.ndarray):
    """Adds the difference between the models for allowed and blocked URLs to a block of URLs.

    ``difference`` is under the models of all ruled URLs, ``other`` under those of the other folds.
    """
    def run(urls: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("run")
        known = np.append(counts["run"].to_numpy(), np.iinfo(np.int64).max)
        n = np.stack([np.append(counts[c].to_numpy(), 0) for c in COUNTS])
        fold = urls["fold"].to_numpy()
        whole, other = np.zeros(len(fold)), np.zeros(len(fold))
        for row, data, offsets in text_slices(urls["url"]):
            runs, text, lengths = _runs(data, offsets)
            at = np.searchsorted(known, runs)
            seen = np.where(known[at] == runs, n[:, at], 0).reshape(FOLDS, 2, *runs.shape)
            rows = slice(row, row + len(lengths))

            def difference(use: list[int]) -> np.ndarray:
                blocked, allowed = (_per_character(seen[use, v].sum(axis=0), totals[use, v].sum(), runs, text, lengths) for v in range(2))
                return allowed - blocked

            whole[rows] = difference(list(range(FOLDS)))
            for k in range(FOLDS):
                other[rows] = np.where(fold[rows] == k, difference([f for f in range(FOLDS) if f != k]), other[rows])
        return urls.append_column("difference", pa.array(whole)).append_column("other", pa.array(other))
    return run


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and difference of every row of ``pages``.

    ``difference`` is the mean log-likelihood per character under the model of allowed URLs
    less that under the model of blocked ones. A null URL counts as empty. When rules allow
    none or block none of the URLs there is nothing to compare, and URLs without a rule are
    allowed. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
            .withColumns({"rule": rule, "verdict": verdict, "fold": F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int")}))
    # Neighbouring rows of a partition share a block, so its size does not depend on the URLs.
    urls = staged(urls.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "urls")
    model = F.col("fold") * 2 + (F.col("verdict") == "allow").cast("int")
    counts = staged(urls.where("verdict is not null").select("url", model.cast("long").alias("model"))
                    .mapInArrow(_counts, "run long, model long, n long").groupBy("run")
                    .agg(*(F.sum(F.when(F.col("model") == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(COUNTS))), "character-runs")
    single = counts.where(F.col("run") < 1 << RUN_BITS).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in COUNTS)).first()
    totals = np.array(single, dtype=np.int64).reshape(FOLDS, 2)
    runs = urls.select("url", "block").mapInArrow(_block_runs, "block long, run long").distinct().join(counts, "run")
    kinds = ", ".join(f"`{c}` {t}" for c, t in urls.dtypes)
    scored = staged(urls.groupBy("block").cogroup(runs.groupBy("block"))
                    .applyInArrow(_differences(totals), f"{kinds}, difference double, other double"), "url-differences")
    threshold = -np.inf
    if totals.sum(axis=0).all():
        step = F.least(F.greatest(F.floor((F.col("other") + SPREAD) * (STEPS / (2 * SPREAD))), F.lit(0)), F.lit(STEPS - 1))
        tried = scored.where("verdict is not null").groupBy(step.alias("step"), (F.col("verdict") == "allow").alias("allowed")).count().collect()
        threshold = _best_threshold(tried)
    own = F.when(F.col("difference") >= F.lit(float(threshold)), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "difference")


def _best_threshold(tried: list) -> float:
    """Where the shares of allowed URLs above and of blocked ones below add up to the most."""
    shares = np.zeros((2, STEPS))
    for step, allowed, n in tried:
        shares[int(allowed), step] = n
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(shares, axis=1)], axis=1)
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return best[len(best) // 2] * (2 * SPREAD / STEPS) - SPREAD
