"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label the nodes of a graph with the smallest node they can reach.

    ``edges`` has two long columns, ``a`` and ``b``; order, repeats, self-links
    and nulls don't matter. Returns (node, component) for every node with a link
    to another one; an empty graph gives no rows. The links are rewired in
    alternating star steps until each points at its component's smallest node,
    which takes about as many rounds as the logarithm of the longest chain.
    Nothing but a count and a checksum reaches the driver.
    """
    edges = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        .distinct()
    )
    edges = scratch.save(edges, f"{name}-0")
    before, step = None, 0
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            break
        before, step = mark, step + 1
        edges = scratch.save(_small_star(_large_star(edges)), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def components_of_copies(members: DataFrame, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label items of which many may be copies of each other; only one of each group of copies enters the graph.

    ``members`` has long columns ``item`` and ``first``, the smallest item of its
    group of copies, and is read twice. An item in several groups connects them.
    ``links`` has columns ``a`` and ``b``, both smallest items. Returns (item,
    component) with one row per item, the component being the smallest item that it reaches.
    """
    leads = members.groupBy("item").agg(F.min("first").alias("lead"))
    bridges = members.join(leads, "item").where("first <> lead").select(F.col("first").alias("a"), F.col("lead").alias("b"))
    found = connected_components(links.select("a", "b").union(bridges), scratch, name)
    return leads.join(found, leads.lead == found.node, "left").select("item", F.coalesce("component", "lead").alias("component"))
