"""Routing provenance to freshly announced machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest machine set that is shipped to every task instead of shuffling the
# provenance; machine IDs are short strings, so this stays well under 100 MB.
BROADCAST_MACHINE_LIMIT = 2_000_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Count ``df`` (best checkpointed first) and say whether it may be broadcast."""
    return df.count() <= max_rows


def route_provenance(provenance: DataFrame, fresh: DataFrame,
                     broadcast_limit: int | None = BROADCAST_MACHINE_LIMIT) -> DataFrame:
    """Keep provenance rows whose machine_id is among ``fresh``'s machine IDs.

    A left semi-join: a machine announced many times never multiplies rows.
    The machine set is broadcast only after its size is checked; beyond the
    limit the join shuffles on machine_id and adaptive execution splits hot
    machines.
    """
    machines = fresh.select("machine_id")
    if broadcast_limit is not None and small_enough_to_broadcast(machines, broadcast_limit):
        machines = F.broadcast(machines)
    return provenance.join(machines, "machine_id", "left_semi")
