"""Whole jobs: machine discovery and fresh-machine provenance extraction.

``ProvenanceJob`` holds one run's inputs and parameters and builds every
derived DataFrame lazily, so queries that share a step share its plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph import schemas
from tracegraph.operators import records as rec_ops
from tracegraph.operators.machines import fresh_machines, parse_machines, summarise_fresh
from tracegraph.operators.packets import decode_packets
from tracegraph.operators.routing import BROADCAST_MACHINE_LIMIT, route_provenance
from tracegraph.operators.sinks import write_append
from tracegraph.session import scratch_path
from tracegraph.sources.tables import read_messages, table_path
from tracegraph.sources.topics import (
    ANNOUNCEMENT_PREFIX, PROVENANCE_PREFIX, scan_announcements, scan_provenance)

DEFAULT_SINCE = "2026-03-03 00:00:00"


@dataclass
class ProvenanceJob:
    """One run over a folder of landed tables.

    ``since`` is the fixed freshness cut-off (UTC); ``mode`` is 'fail' or
    'quarantine' for invalid records.
    """

    spark: SparkSession
    data_dir: str
    since: str = DEFAULT_SINCE
    announcement_prefix: str = ANNOUNCEMENT_PREFIX
    provenance_prefix: str = PROVENANCE_PREFIX
    mode: str = "quarantine"
    broadcast_limit: int | None = BROADCAST_MACHINE_LIMIT
    messages_df: DataFrame | None = None

    # Sources -------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        if self.messages_df is not None:
            return self.messages_df
        return read_messages(self.spark, table_path(self.data_dir, "messages"))

    @cached_property
    def announcements(self) -> DataFrame:
        return scan_announcements(self.messages, self.announcement_prefix)

    @cached_property
    def provenance(self) -> DataFrame:
        return scan_provenance(self.messages, self.provenance_prefix)

    # Machines ------------------------------------------------------------
    @cached_property
    def parsed_machines(self) -> DataFrame:
        return parse_machines(decode_packets(self.announcements))

    @cached_property
    def fresh(self) -> DataFrame:
        return fresh_machines(self.parsed_machines, self.since)

    @cached_property
    def discovered(self) -> DataFrame:
        """machine_id, first_fresh_at, n_fresh; checkpointed so it is computed once."""
        summary = summarise_fresh(self.fresh)
        return summary.checkpoint(eager=True)

    @cached_property
    def announcement_rejects(self) -> DataFrame:
        return self.parsed_machines.filter(F.col("error").isNotNull()).select(
            "topic", "received_at", "machine_id", "error")

    # Provenance ----------------------------------------------------------
    @cached_property
    def routed(self) -> DataFrame:
        return route_provenance(self.provenance, self.discovered, self.broadcast_limit)

    @cached_property
    def routed_decoded(self) -> DataFrame:
        return decode_packets(self.routed, keep_value=True)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every record and every undecodable packet of the routed provenance,
        each named by the table it belongs to (``output``: vertices, edges or
        rejects). One pass over the packets yields all three tables."""
        recs = rec_ops.records(self.routed_decoded, carry=["machine_id", "topic", "received_at"],
                               packet_errors=True)
        recs = rec_ops.enforce(recs, self.mode)
        valid = F.col("reason").isNull()
        output = (F.when(~valid, F.lit("rejects")).when(F.col("kind") == "vertex", F.lit("vertices"))
                  .otherwise(F.lit("edges")))
        return recs.select(*[c for c in schemas.OUTCOMES.fieldNames() if c not in ("raw", "output")],
                           F.when(~valid, F.col("raw")).alias("raw"), output.alias("output"))

    # Writing -------------------------------------------------------------
    def write_outputs(self, out_dir: str | None = None) -> str:
        """Append this run's vertices, edges and rejects to the folder ``out_dir``.

        The three tables are the ``output=vertices|edges|rejects`` partitions
        of one write, so each routed packet is decoded once and nothing is
        cached. In 'fail' mode the first invalid record stops the job and no
        file of the run is committed.
        """
        out_dir = out_dir or scratch_path(self.spark, "provenance")
        try:
            write_append(self.outcomes, out_dir, partition_by=["output"])
        except Exception as error:
            text = str(error)
            if self.mode == "fail" and rec_ops.INVALID_MARKER in text:
                start = text.index(rec_ops.INVALID_MARKER)
                raise rec_ops.InvalidRecordError(text[start:].splitlines()[0]) from error
            raise
        return out_dir


def read_outputs(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table (vertices, edges or rejects) of a folder written by ``write_outputs``."""
    rows = spark.read.schema(schemas.OUTCOMES).parquet(out_dir).filter(F.col("output") == name)
    if name == "vertices":
        return rows.select("machine_id", "received_at", F.col("record_key").alias("id"),
                           "section", "w3c_type", "attributes")
    if name == "edges":
        return rows.select("machine_id", "received_at", F.col("record_key").alias("edge_id"),
                           "section", "src", "dst", "w3c_type", "attributes")
    return rows.select(*schemas.REJECT_COLUMNS)
