"""Connected components of an undirected graph, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegraph.session import work_dir


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the session's shared folder, so later steps restart from there."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_round(df: DataFrame) -> DataFrame:
    """``cut`` for the rounds of an iteration: also forgets the estimated size of ``df``.

    A checkpoint keeps the estimate of its plan, and each join multiplies
    those of its sides: after some dozens of joins the number has billions of
    digits, which fill the driver's memory and stall planning.
    """
    spark, done = df.sparkSession, cut(df)
    return DataFrame(spark._jsparkSession.createDataFrame(done._jdf.toJavaRDD(), done._jdf.schema()), spark)


def _roots(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) pointers to their ends, doubling the distance each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        parents = cut_round(parents.join(above, "parent").select(
            "node", F.col("root").alias("parent"), (F.col("root") != F.col("parent")).alias("moved")))
        moved = parents.agg(F.max("moved")).first()[0]
        parents = parents.drop("moved")
        if not moved:
            return parents


def component_labels(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns a, b, one comparable type): (node, component).

    The component is its smallest node. Rows that are null on either side are
    ignored. Each round points every node at its smallest neighbour, follows
    the pointers to their ends and contracts the graph to those ends, which at
    least halves the nodes of every unfinished component. A node with very
    many links is safe: neighbours are reduced by a pre-aggregated minimum,
    and the joins read checkpointed inputs on both sides, so adaptive
    execution can split a hot key.
    """
    work = cut_round(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    labels = None
    while labels is None or not work.isEmpty():
        both = work.unionByName(work.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = _roots(cut_round(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                                   .select("node", F.least("node", "least").alias("parent"))))
        for end in ("a", "b"):
            work = (work.join(parents.withColumnRenamed("node", end), end)
                    .drop(end).withColumnRenamed("parent", end))
        work = cut_round(work.filter(F.col("a") != F.col("b"))
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            later = parents.select(F.col("node").alias("component"), "parent")
            labels = cut_round(labels.join(later, "component", "left")
                               .select("node", F.coalesce("parent", "component").alias("component")))
    return labels
