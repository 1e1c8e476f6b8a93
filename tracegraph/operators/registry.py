"""Merging announcements into the machine registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["machine_id", "first_seen", "last_seen", "last_boot_id", "status"]


def merge_registry(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert the registry with every valid announcement (no cut-off).

    Announced machines get first_seen = earliest and last_seen = latest of the
    stored and announced times (null stored times count as absent) and status
    'active'; new machines are inserted with a null boot ID. Machines without
    announcements keep their row as it is. Merging twice changes nothing.
    """
    ann = parsed.filter(F.col("error").isNull()).groupBy("machine_id").agg(
        F.min("announced_at").alias("_earliest"), F.max("announced_at").alias("_latest"))
    joined = registry.select(*REGISTRY_COLUMNS).join(ann, "machine_id", "full_outer")
    announced = F.col("_earliest").isNotNull()
    return joined.select(
        "machine_id",
        F.when(announced, F.least("first_seen", "_earliest")).otherwise(F.col("first_seen"))
        .alias("first_seen"),
        F.when(announced, F.greatest("last_seen", "_latest")).otherwise(F.col("last_seen"))
        .alias("last_seen"),
        F.col("last_boot_id"),
        F.when(announced, F.lit("active")).otherwise(F.col("status")).alias("status"))
