"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Staging


def components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """Smallest reachable node for every node that has a link: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``.  Star contraction: each round points all
    neighbours of a node at the smallest of them, first the larger neighbours, then the
    smaller ones, until only stars around the smallest nodes remain.  The number of rounds
    grows with the logarithm of the longest path, and no node's neighbours need to fit
    into one task.  Each round is written to the shared folder.
    """
    both = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = staging.add(links.where("a <> b").select(*both).distinct(), f"{name}-0")
    state, round_no = None, 0
    while True:
        new_state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if new_state == state or not new_state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        state, round_no = new_state, round_no + 1
        stars = staging.add(_smaller(_larger(stars)), f"{name}-{round_no}")


def _larger(stars: DataFrame) -> DataFrame:
    """Point every neighbour larger than a node at that node's smallest neighbour."""
    around = stars.union(stars.select("v", "u"))
    lowest = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return around.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _smaller(stars: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    lowest = stars.groupBy("u").agg(F.min("v").alias("low"))
    moved = stars.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()
