"""Topic scans over any DataFrame with the messages schema.

Both are plain filters, so Spark pushes the prefix test to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANNOUNCEMENT_PREFIX = "fleet/machines"
PROVENANCE_PREFIX = "fleet/provenance"


def at_or_below(topic: Column, prefix: str) -> Column:
    """Topic equals ``prefix`` or lies below it (``prefix/...``)."""
    return (topic == F.lit(prefix)) | topic.startswith(prefix + "/")


def scan_announcements(messages: DataFrame, prefix: str = ANNOUNCEMENT_PREFIX) -> DataFrame:
    """Every message published at or below the announcement topic, unchanged."""
    return messages.filter(at_or_below(F.col("topic"), prefix))


def machine_from_topic(topic: Column, prefix: str) -> Column:
    """The single segment after ``prefix/``, or null for other topics."""
    segment = F.substring(topic, len(prefix) + 2, 1 << 30)
    return F.when(topic.startswith(prefix + "/") & (segment != "") & ~segment.contains("/"),
                  segment)


def scan_provenance(messages: DataFrame, prefix: str = PROVENANCE_PREFIX,
                    machine: str | None = None) -> DataFrame:
    """Provenance messages of all machines (or one), with ``machine_id`` from the topic.

    Only ``prefix/<segment>`` matches; deeper topics and the bare prefix do not.
    """
    cond = F.col("topic").startswith(prefix + "/")
    if machine is not None:
        cond = F.col("topic") == F.lit(f"{prefix}/{machine}")
    out = (messages.filter(cond)
           .withColumn("machine_id", machine_from_topic(F.col("topic"), prefix))
           .filter(F.col("machine_id").isNotNull()))
    return out.select("machine_id", "topic", "value", "received_at", "qos", "retained", "dup")
