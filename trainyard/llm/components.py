"""Connected components of a table of links, by alternating star contraction.

Each pass hooks every node to the smallest neighbour it knows, so the number of passes
grows with the logarithm of the longest chain. Only counts reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.llm.storage import staged


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.

    ``larger``: each node sends its larger neighbours to the smallest of its neighbours and
    itself; otherwise it sends its smaller neighbours and itself there.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        sent = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        sent = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        sent = sent.unionByName(least.select("a", F.col("m").alias("b")))
    return sent.where("a <> b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``links`` has two columns of type long, in any direction, repeated or not; links of a node
    to itself and links with a null end are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a.isNotNull() & b.isNotNull()).alias("whole"))
    links = staged(links.where("whole and a <> b").select("a", "b").distinct(), "links")
    summary = None
    while True:
        links = staged(_hook(_hook(links, larger=True), larger=False), "links")
        # Finished when every node hangs on one root, and no root hangs on another node.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        summary = now
