"""Connected components of a large sparse graph.

Alternating large-star and small-star steps turn every component into a star
around its smallest node in a logarithmic number of rounds.  Each round is two
aggregations and two joins over the edges; neither nodes nor edges reach the
driver, which only compares one count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(low, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller neighbour, and the node itself, to the smallest one."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v")
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v")))
            .where("u > v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``u``, ``v``) to its component.

    Returns ``node`` and ``root``, the smallest node that links reach.  Loops,
    repeated and reversed edges change nothing; edges with a null end are
    ignored; no edges give no rows.
    """
    state = F.count("*").alias("n"), F.sum(F.xxhash64("u", "v") % 1_000_003).alias("s")
    now = materialize(edges.select("u", "v").where("u <> v").distinct(), "edges")
    before, after = None, now.agg(*state).first()
    while after["n"] and after != before:
        now = materialize(_small_star(_large_star(now)), "edges")
        before, after = after, now.agg(*state).first()
    return (now.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())
