"""The Merkle manifest against a plain recursive one, on rows made up for the test."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trainyard.llm.merkle_manifest import add_proofs, audit_texts

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, root string, pos int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def proven(leaves):
    """The root of a tree, and each leaf's siblings from the bottom up."""
    paths, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, k in enumerate(at):
            run = k - k % 8
            paths[i].append(("".join(level[run:k]), "".join(level[k + 1:run + 8])))
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
        at = [k // 8 for k in at]
    return level[0], paths


def folded(node, path):
    for before, after in path:
        node = digest(before, node, after)
    return node


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    langs = ["en"] * 4100 + [None] * 9 + ["é"] * 8 + ["fr"] * 65 + ["de"] + [""] * 513
    out = []
    for i, lang in enumerate(langs):
        text = rng.choice([None, "", "Äbc", "X" * rng.randrange(40)])
        out.append((i - 50, rng.choice([None, "web"]), lang, rng.choice([None, i]), text, rng.choice([text, "forged", None]), "a", "b", 3))
    out.append((9000, "web", "fr", 1, "long " * 300_000, "long " * 300_000, "a", "b", 3))
    rng.shuffle(out)
    return out


def test_equals_a_plain_tree(spark, rows):
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[2], []).append(r)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {x: proven([leaf(*r[:5]) for r in trees[x]]) for x in names}
    root, above = proven([built[x][0] for x in names])
    expected = {}
    for x, up in zip(names, above, strict=True):
        for r, path in zip(trees[x], built[x][1], strict=True):
            copy = folded(leaf(*r[:4], r[5]), path + up)
            expected[r[0]] = (leaf(*r[:5]), built[x][0], root, digest(*(p for step in path + up for p in step)), copy, copy == root)
    found = audit_texts(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(rows)


def test_repeated_rows_and_few_rows(spark):
    one = ("x", "m", "d1")
    leaves = spark.createDataFrame([one, one, one, (None, None, "d2")], "key string, lang string, leaf string")
    found = add_proofs(leaves, "lang", "key", "leaf").collect()
    assert len(found) == 4
    subroot = digest("d1", "d1", "d1")
    assert {(r["lang"], r["subroot"], r["root"]) for r in found} == {("m", subroot, digest("d2", subroot)), (None, "d2", digest("d2", subroot))}
    alone = add_proofs(leaves.where(F.col("key").isNull()), "lang", "key", "leaf").collect()
    assert [(r["subroot"], r["root"], r["siblings"]) for r in alone] == [("d2", "d2", [])]
    assert add_proofs(leaves.limit(0), "lang", "key", "leaf").collect() == []
