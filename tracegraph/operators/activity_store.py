"""A small store of hourly activity that counts distinct vertices without the packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.functions.timeparse import utc_hour
from tracegraph.operators.sinks import write_batch

# A sketch holds up to 2 ** SKETCH_SIZE hashes of 8 bytes. Below that many
# vertices it counts exactly, beyond it with a standard error of 0.8 percent.
SKETCH_SIZE = 14

DIMENSIONS = ["machine_id", "w3c_type", "hour"]


def add_activity(vertices: DataFrame, store: str, batch_id: int) -> None:
    """Summarise ``vertices`` (machine_id, id, w3c_type, received_at) into batch ``batch_id`` of the folder ``store``.

    One row per machine, type and UTC hour: the number of records and a
    mergeable sketch of the vertices. Earlier batches are not read; writing a
    batch again replaces it. Rows without received_at are left out.
    """
    # The length keeps (m, 1x) and (m1, x) apart.
    vertex = F.concat(F.length("machine_id").cast("string"), F.lit(":"), "machine_id", "id")
    hours = (vertices.filter("received_at is not null")
             .select("machine_id", "w3c_type", utc_hour(F.col("received_at")).alias("hour"), vertex.alias("vertex"))
             .groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n_records"), F.theta_sketch_agg("vertex", SKETCH_SIZE).alias("vertices")))
    write_batch(hours, store, batch_id)


def activity_totals(spark: SparkSession, store: str) -> DataFrame:
    """Records and distinct vertices by machine, type and hour, and for every total over one or more of them.

    Columns machine_id, w3c_type, hour, n_records, n_vertices; a null in the
    first three means all. A vertex seen in several hours, types or batches
    counts once in their total.
    """
    # Hours that several batches share are merged before they are copied to their eight totals.
    merged = _merge(spark.read.parquet(store).groupBy(*DIMENSIONS))
    return _merge(merged.cube(*DIMENSIONS)).select(
        *DIMENSIONS, "n_records", F.theta_sketch_estimate("vertices").cast("bigint").alias("n_vertices"))


def _merge(groups) -> DataFrame:
    return groups.agg(F.sum("n_records").alias("n_records"), F.theta_union_agg("vertices", SKETCH_SIZE).alias("vertices"))
