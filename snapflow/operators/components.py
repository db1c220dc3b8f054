"""Connected components in a number of rounds that grows with the logarithm of the longest chain.

Edges are rewired by alternating two steps: the large step links every larger neighbour of a
node to the node's least neighbour, the small step does the same for its smaller neighbours.
Paths halve in length while components stay connected, until each component is a star around
its least node. There is no round limit: the loop ends when a round changes nothing.

Every step is written to the shared work folder and read back, so the next plan starts from
stored rows with fresh sizes, a lost executor costs one step, and a node with very many edges
meets its minimum in a join of two plain scans, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snapflow.session import stored


def _minimum(edges: DataFrame, key: str, other: str) -> DataFrame:
    """Stored ``(key, m)``: the least ``other`` linked to each ``key``."""
    return stored(edges.groupBy(key).agg(F.min(other).alias("m")), "components")


def star_links(links: DataFrame, entity: str, value: str) -> DataFrame:
    """Edges ``(u, v)`` joining all entities of a value to the least of them.

    A value shared by n entities gives n edges, never n² pairs.
    """
    links = stored(links.select(F.col(entity).alias("u"), F.col(value).alias("value"))
                   .where(F.col("u").isNotNull() & F.col("value").isNotNull()), "components")
    return links.join(_minimum(links, "value", "u"), "value").select("u", F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` of every node that has an edge to another node; ``label`` is the least
    node of its component.

    ``edges`` holds ``u`` and ``v`` of one orderable type, in any direction; repeated edges,
    loops and edges with a null end change nothing.
    """
    ends = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v")
    edges, before = stored(ends.distinct(), "components"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (both.where("v > u").join(_minimum(both, "u", "v"), "u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))
        edges = stored(large.distinct(), "components")
        least = _minimum(edges, "u", "v")
        small = (edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")))
        seen = Observation()
        edges = stored(small.distinct().observe(seen, F.count(F.lit(1)).alias("n"),
                                                F.expr("bit_xor(xxhash64(u, v))").alias("digest")), "components")
        if seen.get == before:
            break
        before = seen.get
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("label", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)
