"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs.

Rows are the leaves of one tree per group (say, per language), in the order of a key. Up to
``FAN`` neighbouring nodes hash to their parent, and the groups' roots are the leaves of one more
tree. Digests are lower-case hex text.

Trees are built in aligned blocks of ``BLOCK`` nodes. A block keeps each of its levels as one
string of digests; parents are the hashes of its fixed-width substrings, and the siblings of a
node are the substrings to its left and right. The blocks' roots are the nodes of the next
round, so the rounds grow with the logarithm of the rows, and no tree passes through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainyard.llm.storage import shuffle_width, staged

#: Nodes that share a parent.
FAN = 8

#: Levels within one block.
HEIGHT = 3

BLOCK = FAN ** HEIGHT

#: Leaves that one task puts in order.
TASK_ROWS = 2_000_000

_DIGEST = 64  # characters


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in a row: ``-`` for null, else the UTF-8 byte count, ``:``, the text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _heights(n: Column) -> Column:
    """How many levels lie above the leaves of a tree of n leaves."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(20)), lambda k: F.pow(F.lit(float(FAN)), k) < n))


def _parents(level: Column) -> Column:
    width = FAN * _DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _in_order(leaves: DataFrame, tree: str, keys: list[str]) -> DataFrame:
    """``leaves`` with the position (pos) within their tree, and the tree's number of leaves (n)."""
    tasks = max(shuffle_width(leaves.sparkSession), leaves.count() // TASK_ROWS)
    ranged = leaves.repartitionByRange(tasks, tree, *keys).sortWithinPartitions(tree, *keys)
    # The number is the partition in the upper bits and the row's position in it in the lower 33.
    numbered = staged(ranged.withColumn("number", F.monotonically_increasing_id()), "leaves-in-order").withColumn("part", F.shiftright("number", 33))
    runs = numbered.groupBy(tree, "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task, not for each leaf
    runs = runs.select(tree, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return numbered.join(runs, [tree, "part"]).withColumn("pos", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, and each tree's root.

    ``nodes`` has tree (not null), pos, n (leaves of the tree), digest and other columns, which
    the first round's blocks keep.
    """
    rounds, roots = [], []
    while True:
        left = F.greatest(_heights(F.col("n")) - HEIGHT * len(rounds), F.lit(0))
        members = F.array_sort(F.collect_list(F.struct("pos", *(c for c in nodes.columns if c not in ("tree", "pos", "n")))))
        blocks = (nodes.groupBy("tree", F.expr(f"pos div {BLOCK}").alias("block")).agg(F.max("n").alias("n"), members.alias("members"))
                  .withColumn("left", left).withColumn("level0", F.array_join("members.digest", "").cast("binary")))
        for k in range(HEIGHT):
            blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("left") > k, _parents(F.col(f"level{k}"))))
        top = F.coalesce(*(F.col(f"level{k}") for k in reversed(range(HEIGHT + 1)))).cast("string")
        blocks = staged(blocks.withColumn("top", top).drop(f"level{HEIGHT}"), "tree-blocks")
        rounds.append(blocks)
        roots.append(blocks.where(F.col("left") <= HEIGHT).select("tree", F.col("top").alias("root")))
        nodes = blocks.where(F.col("left") > HEIGHT).select("tree", F.col("block").alias("pos"), "n", F.col("top").alias("digest"))
        if nodes.isEmpty():
            return rounds, reduce(DataFrame.unionByName, roots)


def _siblings(i: Column) -> Column:
    """What lies left and right of member i in its run, on every level of its block."""
    steps = []
    for k in range(HEIGHT):
        own = F.floor(i / FAN ** k).cast("int")
        place, level = own % FAN, F.col(f"level{k}")
        start = (own - place) * _DIGEST + 1
        steps.append(F.struct(F.substring(level, start, place * _DIGEST).cast("string").alias("before"),
                              F.substring(level, start + (place + 1) * _DIGEST, (FAN - 1 - place) * _DIGEST).cast("string").alias("after")))
    return F.slice(F.array(*steps), F.lit(1), F.least(F.col("left"), F.lit(HEIGHT)))


def _climb(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first round with all siblings on the way up, those above the trees included.

    ``above`` has tree and siblings, those of the tree's root.
    """
    higher = None
    for blocks in reversed(rounds):
        known = blocks.select("tree", "block").join(above, "tree")
        if higher is not None:
            inner = higher.select("tree", F.col("pos").alias("block"), F.col("siblings").alias("inner"))
            known = known.join(inner, ["tree", "block"], "left").select("tree", "block", F.coalesce("inner", "siblings").alias("siblings"))
        nodes = F.transform("members", lambda m, i: F.struct(m.alias("member"), _siblings(i).alias("local")))
        higher = (blocks.join(known, ["tree", "block"]).select("tree", "siblings", F.inline(nodes))
                  .select("tree", "member.*", F.concat("local", "siblings").alias("siblings")))
    return higher


def add_proofs(leaves: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Each row of ``leaves`` with subroot, root and siblings.

    ``tree`` names the column whose values have a tree each, ordered bytewise as text, null first;
    ``order`` the column that orders a tree's leaves, null first; ``digest`` the leaf's own hash.
    Rows that are equal in both are ordered by their digest. ``siblings`` lists, from the leaf to
    the root, the digests ``before`` and ``after`` each node in its run, as text; ``root_from``
    leads from a leaf and these to the root. A row alone in its tree is its subroot, a tree alone
    gives the root. An empty table gives no rows. Other columns stay, but for those that are
    called subroot, root or siblings.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit("-"))  # a null comes before any text
    rows = leaves.select(name.alias("tree"), F.col(f"`{order}`").alias("key"), F.col(f"`{digest}`").alias("digest"),
                         F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.monotonically_increasing_id().alias("tie"))
    rounds, subroots = _grow(_in_order(staged(rows, "leaves"), "tree", ["key", "digest", "tie"]).drop("key", "tie"))
    subroots = staged(subroots, "subroots")
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    tops, root = _grow(_in_order(trees, "tree", ["key"]))
    root = root.first()  # one row, or none if there are no leaves
    none = F.array().cast("array<struct<before:string,after:string>>")
    no_more = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), none.alias("siblings"))
    above = staged(_climb(tops, no_more).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "siblings"), "subroot-proofs")
    found = _climb(rounds, above.select("tree", "siblings")).join(above.select("tree", "subroot"), "tree")
    return found.select("row.*", "subroot", F.lit(root["root"] if root else None).alias("root"), "siblings")


def root_from(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def audit_texts(docs: DataFrame) -> DataFrame:
    """Check the copy of every document's text against a manifest of the documents.

    ``docs`` has doc_id, source, lang, n_chars, text and ``received``, the text of the copy.
    There is a tree for each lang. Gives for every row doc_id, leaf, subroot and root of the
    original, proof_sha256 (digest of all siblings, from leaf to root), folded_root (where the
    copy leads with the original's siblings) and verified: whether that is the root. Null fields
    are hashed as such. Other columns are ignored.
    """
    def digest(text: str) -> Column:
        return leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest("received").alias("copy"))
    proven = add_proofs(leaves, "lang", "doc_id", "leaf")
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    checked = proven.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), root_from(F.col("copy"), F.col("siblings")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
