"""Similar items and their connected components, searched in blocks of bounded size.

The caller knows groups such that similar items have one in common. Small groups are packed
together and large ones cut, and each block is searched by itself. Of a group that was cut,
items that are not yet joined with its largest component are then looked for in the group's
other blocks; what is joined already needs no more tests. No link between different
components is lost, and a large group of near copies takes time in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.llm.components import component_labels
from trainyard.llm.storage import staged

#: Gets the nodes of a block, which of them ask, which can be found, and their data; yields a
#: row and the rows similar to it.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, pa.ChunkedArray], Iterator[tuple[int, np.ndarray]]]


def _spanning_links(search: Search):
    """Run a search over one block and keep only links that join something new."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, asks, held = (table[c].to_numpy() for c in ("node", "asks", "held"))
        label, links = np.arange(len(nodes)), []
        for i, partners in search(nodes, asks, held, table["data"]):
            groups = np.unique(label[np.append(partners, i)])
            if len(groups) > 1:
                links += [(nodes[g], nodes[groups[0]]) for g in groups[1:]]
                label[np.isin(label, groups)] = groups[0]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})
    return run


def _placed(groups: DataFrame, block_size: int) -> DataFrame:
    """Each member of a group of several with the block (name, part) that it lies in; part is -1 in blocks of small groups."""
    groups = staged(groups.select("group", "node", "size"), "search-groups")
    sizes = groups.groupBy("group").agg(F.sum("size").alias("total"), F.count("*").alias("members")).where("members > 1")
    packs = 1 + (sizes.agg(F.sum("total")).first()[0] or 0) // block_size
    cut, parts = F.col("total") > block_size, F.ceil(F.col("total") / block_size)
    part = F.when(cut, F.pmod(F.xxhash64("node"), parts)).otherwise(F.lit(-1))
    name = F.when(cut, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(packs)))
    return staged(groups.join(sizes, "group").select("group", "node", "size", parts.alias("parts"), name.alias("name"), part.alias("part")), "search-blocks")


def _other_blocks(asking: DataFrame, large: DataFrame, block_size: int) -> DataFrame:
    """Rows for searches of ``asking`` members of groups that were cut in the groups' other blocks."""
    rounds = asking.groupBy("group").agg(F.ceil(F.sum("size") / block_size).alias("rounds"))
    asks = (asking.join(rounds, "group").withColumn("round", F.pmod(F.xxhash64("node", F.lit(1)), "rounds"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("other <> part")
            .select("group", F.col("other").alias("part"), "round", "node", F.lit(True).alias("asks"), F.lit(False).alias("held")))
    held = (large.join(rounds, "group").withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
            .select("group", "part", "round", "node", F.lit(False).alias("asks"), F.lit(True).alias("held")))
    return asks.unionByName(held)


def matched_nodes(groups: DataFrame, data: DataFrame, search: Callable[[pa.Table], pa.Table], block_size: int) -> DataFrame:
    """The distinct nodes for which ``search`` finds a match in one of their groups.

    ``groups`` as in ``linked_components``; ``data`` has node and what a search needs of it. A
    search gets these columns, asks and held, and gives the nodes (column node) that ask and
    match one that is held. Members of large groups that match nothing in their own block are
    looked for in the group's other blocks.
    """
    placed = _placed(groups, block_size)

    def searched(rows: DataFrame, *key: str) -> DataFrame:
        return rows.join(data, "node").groupBy(*key).applyInArrow(search, "node long").distinct()

    roles = {"asks": F.lit(True), "held": F.lit(True)}
    found = staged(searched(placed.select("name", "part", "node").distinct().withColumns(roles), "name", "part"), "matches")
    large = placed.where("part >= 0")
    if large.isEmpty():
        return found
    asking = staged(large.join(found, "node", "left_anti").select("group", "node", "size", "parts", "part"), "open-searches")
    return found.unionByName(searched(_other_blocks(asking, large, block_size), "group", "part", "round")).distinct()


def linked_components(groups: DataFrame, data: DataFrame, search: Search, block_size: int) -> DataFrame:
    """(node, component) of every node that has a similar one; see the module's description.

    ``groups`` has columns group (long), node (long) and size; ``data`` has node and one more
    column, what a search needs of the node. A block's sizes add up to about ``block_size``.
    """
    data = data.toDF("node", "data")
    placed = _placed(groups, block_size)

    def searched(rows: DataFrame, *key: str) -> DataFrame:
        return rows.join(data, "node").groupBy(*key).applyInArrow(_spanning_links(search), "a long, b long")

    roles = {"asks": F.lit(True), "held": F.lit(True)}
    links = staged(searched(placed.select("name", "part", "node").distinct().withColumns(roles), "name", "part"), "links")
    labels = component_labels(links)
    large = placed.where("part >= 0")
    if large.isEmpty():
        return labels
    known = large.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (known.groupBy("group", "component").agg(F.count("*").alias("n"))
            .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    asking = staged(known.join(main, "group").where("component <> main").select("group", "node", "size", "parts", "part"), "open-searches")
    return component_labels(links.unionByName(searched(_other_blocks(asking, large, block_size), "group", "part", "round")))
