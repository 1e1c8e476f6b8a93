"""Readers for the landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_messages(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Landed broker messages: topic, value, received_at, qos, retained, dup.

    With ``spread``, a table that scans into fewer partitions than the
    session's default parallelism (a small file written as one row group) is
    hash-partitioned across all cores before any decoding. A large table
    already scans into many splits and is left as it is, with no shuffle.
    """
    messages = _read(spark, path, schemas.MESSAGES)
    return spread_small_input(messages) if spread else messages


def spread_small_input(df: DataFrame) -> DataFrame:
    """Hash-partition ``df`` over the default parallelism if it has fewer partitions."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.xxhash64("topic", "received_at"))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.REGISTRY)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.INCIDENTS)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
