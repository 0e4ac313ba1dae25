"""Connected components of a graph given as edges.

Two steps alternate until nothing changes: every node hands its larger
neighbours to its smallest one, then every node hands its smaller neighbours to
the smallest of them.  Paths shorten by half or better each time, so the number
of rounds grows with the logarithm of the longest chain.  Nothing is gathered
per node: minima are combined before the shuffle, and a node with very many
edges is an ordinary skewed join key that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobleads.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst) but the components' own.

    ``component`` is the smallest node that can be reached; nodes may be of any
    type that can be ordered.  A node without an edge to another, and the
    smallest node of each component, have no row: they are their own component.
    """
    links = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to"))
    links = cut_lineage(links.where("node <> to").distinct())
    seen = None
    while True:
        sign = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if sign == seen or not sign[0]:
            return links.select("node", F.col("to").alias("component"))
        seen = sign
        turned = F.inline(F.array(F.struct("node", "to"), F.struct(F.col("to").alias("node"), F.col("node").alias("to"))))
        both = links.select(turned)
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        handed = F.inline(F.array(F.struct(F.col("to").alias("node"), F.col("low").alias("to")), F.struct("node", F.col("low").alias("to"))))
        links = cut_lineage(larger.join(least, "node").select(handed).where("node <> to").distinct())
