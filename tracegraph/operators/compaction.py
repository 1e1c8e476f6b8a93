"""A smaller edge history that keeps who could have influenced whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegraph.operators.components import cut

SERIES = ["machine_id", "src", "dst", "w3c_type"]


def _last_marks(times: DataFrame, events: DataFrame) -> DataFrame:
    """For each (machine_id, vertex, side, at) of ``times``, the last time until then that an edge did the same.

    Side is 'in' for edges that enter the vertex and 'out' for those that
    leave it, or 'in other' and 'out other' without the vertex's edges to itself.
    Both sets are merged in order of time: a busy vertex has at most one row
    of each per second, and no edge is paired with another.
    """
    def side(vertex: str, name: str):
        return F.struct(F.col(vertex).alias("vertex"), F.lit(name).alias("side"))

    always = F.array(side("dst", "in"), side("src", "out"))
    marks = (events.select("machine_id", "happened_at", F.explode(F.when(F.col("src") == F.col("dst"), always).otherwise(
        F.concat(always, F.array(side("dst", "in other"), side("src", "out other"))))).alias("_side"))
        .select("machine_id", "_side.*", F.col("happened_at").alias("at")).distinct().withColumn("mark", F.col("at")))
    so_far = Window.partitionBy("machine_id", "vertex", "side").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (times.withColumn("asked", F.lit(True)).unionByName(marks, allowMissingColumns=True)
            .withColumn("mark", F.max("mark").over(so_far)).filter("asked").drop("asked"))


def compact_edges(events: DataFrame) -> DataFrame:
    """Merge repeated edges into runs that no other flow can tell apart.

    ``events`` holds distinct edges (machine_id, src, dst, w3c_type,
    happened_at). Two neighbouring times of a series of equal edges fall in one
    run unless, from the one to the other, another edge entered the source or left
    the destination. So dating a run by its first or by its last time leaves
    the same vertices joined by paths in time.

    Returns the series with first_at, last_at and n_edges per run. Undated
    edges of a series are one more row, with null times.
    """
    counts = cut(events.groupBy(*SERIES, "happened_at").agg(F.count(F.lit(1)).alias("n")))
    series = Window.partitionBy(*SERIES).orderBy("at")
    suffix = F.when(F.col("src") == F.col("dst"), " other").otherwise("")
    dated = cut(counts.filter("happened_at is not null").withColumnRenamed("happened_at", "at")
                .withColumn("before", F.lag("at").over(series))
                .withColumn("in_side", F.concat(F.lit("in"), suffix)).withColumn("out_side", F.concat(F.lit("out"), suffix)))
    again = dated.filter("before is not null")
    asked = again.select("machine_id", F.col("src").alias("vertex"), F.col("in_side").alias("side"), "at").unionByName(
        again.select("machine_id", F.col("dst").alias("vertex"), F.col("out_side").alias("side"), "at")).distinct()
    marks = cut(_last_marks(asked, counts.filter("happened_at is not null")))

    def at_end(end: str, name: str) -> DataFrame:
        return marks.select("machine_id", F.col("vertex").alias(end), F.col("side").alias(f"{name}_side"), "at", F.col("mark").alias(f"last_{name}"))

    starts = F.col("before").isNull() | F.coalesce(F.greatest("last_in", "last_out") >= F.col("before"), F.lit(False))
    runs = (dated.join(at_end("src", "in"), ["machine_id", "src", "in_side", "at"], "left")
            .join(at_end("dst", "out"), ["machine_id", "dst", "out_side", "at"], "left")
            .withColumn("run", F.sum(starts.cast("int")).over(series)))
    undated = counts.filter("happened_at is null").select(*SERIES, F.col("happened_at").alias("first_at"), F.col("happened_at").alias("last_at"),
                                                          F.col("n").alias("n_edges"))
    return (runs.groupBy(*SERIES, "run").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.sum("n").alias("n_edges"))
            .drop("run").unionByName(undated))
