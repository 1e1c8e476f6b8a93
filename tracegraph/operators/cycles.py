"""Strongly connected components: groups of vertices that all reach each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegraph.operators.components import cut_round


def _least_ancestors(links: DataFrame) -> DataFrame:
    """The smallest node from which each node of ``links`` (a, b) can be reached, itself included: (node, least).

    Each round takes the smallest label over the incoming links and then the
    label of that label's node, whose ancestors are ancestors too. So labels
    travel ever further in one round, and a long chain takes few rounds.
    Both sides of each join are checkpoints, which lets adaptive execution
    split a node with very many links or a label that many nodes share.
    """
    labels = cut_round(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("least")))
    while True:
        passed = links.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "least", F.lit(None).alias("before"))
        pulled = cut_round(labels.select("node", "least", F.col("least").alias("before")).unionByName(passed)
                           .groupBy("node").agg(F.min("least").alias("least"), F.max("before").alias("before")))
        above = pulled.select(F.col("node").alias("least"), F.col("least").alias("further"))
        labels = cut_round(pulled.join(above, "least").select("node", F.col("further").alias("least"), (F.col("further") != F.col("before")).alias("moved")))
        moved = labels.agg(F.max("moved")).first()[0]
        labels = labels.drop("moved")
        if not moved:
            return labels


def _within(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links whose two ends have the same label."""
    a, b = (labels.select(F.col("node").alias(end), F.col("least").alias(f"of_{end}")) for end in ("a", "b"))
    return links.join(a, "a").join(b, "b").filter("of_a = of_b").select("a", "b")


def strong_components(links: DataFrame) -> DataFrame:
    """Nodes of directed ``links`` (a, b, one comparable type) that reach each other: (node, component).

    The component is its smallest node. A node that reaches no other node
    which reaches it back may be left out: it is a component of its own.
    Links from a node to itself and rows that are null on either side are
    ignored.

    Nodes are labelled by their smallest ancestor. Two nodes of one component
    share it, so links between labels go. What reaches the node that gave the
    label is that node's component; the rest is split further by its smallest
    descendant and taken up again, until no link is left.
    """
    links = cut_round(links.filter("a != b").select("a", "b").distinct())
    found = [links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)]
    while not links.isEmpty():
        ancestors = _least_ancestors(links)
        links = cut_round(_within(links, ancestors))
        descendants = _least_ancestors(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Within one label every node is reached from its smallest one; the nodes that reach it too are its component.
        labels = cut_round(descendants.withColumnRenamed("least", "component").join(ancestors, "node")
                           .select("node", "component", (F.col("component") == F.col("least")).alias("settled")))
        found.append(labels.filter("settled").select("node", "component"))
        links = cut_round(_within(links, labels.filter("not settled").select("node", F.col("component").alias("least"))))
    return reduce(DataFrame.unionByName, found)
