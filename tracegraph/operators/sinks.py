"""Sinks: append-only tables and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_append(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as batch ``batch_id`` of the folder at ``path``.

    Each batch lives in its own ``batch_id=N`` partition. A new batch number
    is appended. When the batch's partition already exists (a replay, or a
    retry after a failed write), only that partition is replaced (dynamic
    partition overwrite), so its rows are never added twice and other
    batches are never touched.
    """
    staged = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    writer = staged.write.format(fmt).partitionBy("batch_id")
    if _exists(df.sparkSession, f"{path.rstrip('/')}/batch_id={int(batch_id)}"):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def read_batches(spark: SparkSession, path: str, columns: list[str],
                 fmt: str = "parquet") -> DataFrame:
    """Read a batch folder back with ``batch_id`` (bigint) first, then ``columns``."""
    df = spark.read.format(fmt).load(path)
    return df.select(F.col("batch_id").cast("bigint").alias("batch_id"), *columns)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
