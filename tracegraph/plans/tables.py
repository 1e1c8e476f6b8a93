"""The extracted provenance tables of one data folder, built once per session.

``provenance_tables`` runs the provenance job (discovery, routing, one decode
per packet, validation in quarantine mode) and writes vertices, edges and
rejects as the partitions of one Parquet folder under the session's work
folder. Reports then read
those tables instead of decoding packets again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracegraph.plans.jobs import DEFAULT_SINCE, ProvenanceJob, read_outputs
from tracegraph.sources.tables import read_messages, table_path

_BUILT: dict[tuple, "ProvenanceTables"] = {}


@dataclass
class ProvenanceTables:
    job: ProvenanceJob
    folder: str
    dimension: DataFrame | None = None

    def _read(self, name: str) -> DataFrame:
        return read_outputs(self.job.spark, self.folder, name)

    @property
    def vertices(self) -> DataFrame:
        return self._read("vertices")

    @property
    def edges(self) -> DataFrame:
        return self._read("edges")

    @property
    def rejects(self) -> DataFrame:
        return self._read("rejects")

    @property
    def record_rejects(self) -> DataFrame:
        return self.rejects.filter("section is not null")


def provenance_tables(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE,
                      reuse: bool = True) -> ProvenanceTables:
    """Build the vertex, edge and reject tables, or reuse those of this session while no message file is added or removed."""
    files = read_messages(spark, table_path(data_dir, "messages"), spread=False).inputFiles()
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), since, hash(frozenset(files)))
    if reuse and key in _BUILT:
        return _BUILT[key]
    job = ProvenanceJob(spark, data_dir, since=since, mode="quarantine")
    tables = ProvenanceTables(job, job.write_outputs())
    _BUILT[key] = tables
    return tables


def forget_tables() -> None:
    """Drop the per-session memo so the next call rebuilds the tables."""
    _BUILT.clear()
