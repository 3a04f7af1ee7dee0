"""Connected components of a link table, by alternating large-star and small-star steps.

Links stay distributed in every step; minima are pre-aggregated, and each
step's links are written to the shared folder, so a lost executor re-reads
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.session import materialize


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With ``both_ways`` each node's larger neighbours move; without, its
    smaller neighbours and the node itself do.  ``links`` hold a > b.
    """
    if both_ways:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = (
            links.join(least, "a")
            .where("b <> root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(least.select("a", F.col("root").alias("b")))
        )
    return moved.where("a <> b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash sum of the links, to see whether a step changed any."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Links may repeat and come in either direction.  Null ends and links of a
    node to itself say nothing and are left out.  No links give no rows.
    """
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    links = materialize(links, "links")
    before = _fingerprint(links)
    while before[0]:
        links = materialize(_star(_star(links, both_ways=True), both_ways=False), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
