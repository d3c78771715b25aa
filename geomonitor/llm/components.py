"""Connected components of a link table, by alternating star contractions.

Every round joins each node's neighbours to the smallest of them, first over larger
neighbours, then over smaller ones. The tables stay as large as the links, a node's smallest
neighbour is aggregated before any row moves, and the number of rounds grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Large star: link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _smaller_ends(links: DataFrame) -> DataFrame:
    """Small star: link a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link; ``component`` is its smallest node.

    Links with a null end and links of a node to itself are ignored.
    """
    now = stored(links.where(f"{a} != {b}").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = stored(_smaller_ends(_toward_smallest(now)), "links")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
