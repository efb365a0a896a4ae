"""Personal data in texts; all names and numbers are made up for the test."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from trainyard.llm import personal_data, sequence_tagger
from trainyard.llm.personal_data import find_personal_data, learn_from_patterns, pattern_spans, personal_data_digest

PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    order = [k for k, _ in PLAIN]
    found = [(m.start(), order.index(kind), m.end()) for kind, p in PLAIN for m in re.finditer(p, text) if passes(kind, m.group())]
    return sorted(found)


def card(rng):
    digits = [rng.randrange(10) for _ in range(15)]
    total = sum(d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
    return "".join(map(str, digits)) + str(-total % 10)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshrdlué", k=rng.randrange(2, 9))) for _ in range(n))

    makers = [lambda: f"{prose(1)}.{prose(1)}{rng.randrange(99)}@mail.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
              lambda: card(rng), lambda: f"+{rng.randrange(1, 99)} ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"]
    out = [f"{prose(rng.randrange(3, 90))} {rng.choice(makers)()} {prose(rng.randrange(60))}" for _ in range(900)]
    return out + [prose(50) for _ in range(200)]


def test_patterns_on_random_text():
    rng = random.Random(2)
    pieces = ["1", "22", "255", "0256", ".", ".", "-", " ", "+", "(", ")", "@", "@", "a", "b.c", "é", "4111111111111111", "+1 555", "٣"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randrange(30)))
        assert pattern_spans(text)[0] == plain_spans(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 2_000_000, "@" * 500_000, "1" * 2_000_000, "1." * 500_000, "a@" * 300_000, "+1" + " " * 1_000_000):
        pattern_spans(text)


def test_counts_and_digest(spark, texts):
    odd = [None, "", "x@y.zz", "é 10.0.0.1, 10.0.0.256", texts[0], texts[0]]
    rows = [(i, t, "s", "k") for i, t in enumerate(texts + odd)] + [(None, texts[1], "s", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind string").repartition(4)
    found = personal_data_digest(find_personal_data(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[1] if r["doc_id"] is None else rows[r["doc_id"]][1] or ""
        spans = plain_spans(text)
        listed = [f"{PLAIN[k][0]}:{a}:{b}" for a, k, b in spans]
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(k == j for _, k, _ in spans) for j in range(4)]
        assert r["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) | {""}
    assert find_personal_data(docs.limit(0)).collect() == []


def test_tagger_finds_what_patterns_miss(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = learn_from_patterns(docs)
    clean = texts[900:]
    # Without the leading plus sign no pattern applies; the number is still one.
    missed = [re.sub(r"\+\d+ (\(\d+\) 555-\d+)", r"\1", t) for t in texts if re.search(r"\+\d+ \(\d+\) 555-\d+", t)]
    missed = [("filler words here " * 40 + t) for t in missed]

    def added(text):
        sure, failed = pattern_spans(text)
        return personal_data._added(text, sure, failed, [s for _, s in personal_data._window_spans(learned[0], [text])], learned[1])

    assert not any(pattern_spans(t)[0] for t in missed)
    assert np.mean([any("555-" in t[a:b] for a, _, b in added(t)) for t in missed]) > 0.8
    assert np.mean([not added(t) for t in clean]) > 0.99


def test_gradient_of_the_tagger():
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 131, (7, 5)).astype(np.uint8), rng.integers(0, 3, (7, 5))
    model = sequence_tagger.train(codes.T, tags.T, 3, rounds=2)
    _, gradient = sequence_tagger._gradient(model, codes, tags)
    for part in ("out", "moves"):
        weights = getattr(model, part)
        for place in [(0, 0), (1, 2), (2, 1)]:
            old, change = weights[place], 1e-2
            weights[place] = old + change
            more = sequence_tagger._gradient(model, codes, tags)[0]
            weights[place] = old - change
            less = sequence_tagger._gradient(model, codes, tags)[0]
            weights[place] = old
            assert abs((more - less) / (2 * change) - getattr(gradient, part)[place]) < 2e-2


def test_best_tags_equal_a_full_search():
    rng = np.random.default_rng(4)
    model = sequence_tagger.train(np.zeros((2, 4), np.uint8), np.zeros((2, 4), np.uint8), 3, rounds=1)._replace(moves=rng.normal(size=(3, 3)).astype(np.float32))
    scores = rng.normal(size=(5, 3, 40)).astype(np.float32) * 2
    scores[:, 0, 20:] += 4
    tags = sequence_tagger.best_tags(model, scores)
    every = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
    totals = model.moves[every[:, :-1], every[:, 1:]].sum(axis=1)[:, None] + sum(scores[t][every[:, t]] for t in range(5))
    assert (every[totals.argmax(axis=0)].T == tags).all()
