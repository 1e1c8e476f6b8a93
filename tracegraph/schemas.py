"""Declared schemas of the input and output tables."""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("qos", T.IntegerType()),
    T.StructField("retained", T.BooleanType()),
    T.StructField("dup", T.BooleanType()),
])

REGISTRY = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("last_boot_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("notes", T.StringType()),
])

ATTRIBUTES = T.MapType(T.StringType(), T.StringType())

EDGE_COLUMNS = ["machine_id", "received_at", "edge_id", "section", "src", "dst",
                "w3c_type", "attributes"]
VERTEX_COLUMNS = ["machine_id", "received_at", "id", "section", "w3c_type", "attributes"]
REJECT_COLUMNS = ["machine_id", "topic", "received_at", "section", "record_key", "reason", "raw"]

# One folder holds a provenance run's three tables as partitions of ``output``.
OUTCOMES = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("section", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("w3c_type", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("output", T.StringType()),
])
