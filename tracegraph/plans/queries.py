"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of ``<table>.parquet`` tables (messages, registry,
incidents). The cut-off and topic prefixes are keyword parameters with the
fleet's usual values. Reports over vertices and edges read the tables built
by ``provenance_tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph import schemas
from tracegraph.operators import analytics as A
from tracegraph.operators import records as R
from tracegraph.operators.machines import since_literal
from tracegraph.operators.packets import decode_packets as decode_packets_op
from tracegraph.operators.registry import REGISTRY_COLUMNS, merge_registry
from tracegraph.operators.sinks import read_batches, write_append, write_batch
from tracegraph.plans.jobs import DEFAULT_SINCE, ProvenanceJob
from tracegraph.plans.tables import provenance_tables
from tracegraph.session import scratch_path
from tracegraph.sources.tables import read_incidents, read_messages, read_registry, table_path
from tracegraph.sources.topics import (
    ANNOUNCEMENT_PREFIX, PROVENANCE_PREFIX, scan_announcements as scan_announcements_op,
    scan_provenance as scan_provenance_op)

# Expected-result SQL (DuckDB dialect) for the queries whose result can be stated
# without decoding packets; tests compare the Spark results with it.
SCAN_ANNOUNCEMENTS_SQL = """
SELECT topic, value, received_at, qos, retained, dup FROM messages
WHERE topic = 'fleet/machines' OR starts_with(topic, 'fleet/machines/')
"""

SCAN_PROVENANCE_SQL = """
SELECT substr(topic, 18) AS machine_id, topic, value, received_at, qos, retained, dup
FROM messages
WHERE starts_with(topic, 'fleet/provenance/') AND length(topic) > 17
  AND strpos(substr(topic, 18), '/') = 0
"""

DEDUPE_MESSAGES_SQL = """
SELECT topic, value, min(received_at) AS first_received_at, count(*) AS n_copies,
       coalesce(bool_or(dup), false) AS any_dup, max(qos) AS max_qos
FROM messages GROUP BY topic, value
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "messages"))


def _job(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE) -> ProvenanceJob:
    return provenance_tables(spark, data_dir, since).job


# Sources, envelope and machines ------------------------------------------------------

def scan_announcements(spark, data_dir, prefix=ANNOUNCEMENT_PREFIX):
    """Messages published at or below the announcement topic."""
    return scan_announcements_op(_messages(spark, data_dir), prefix)


def scan_provenance(spark, data_dir, prefix=PROVENANCE_PREFIX, machine=None):
    """Provenance messages of every machine (or one), machine named from the topic."""
    return scan_provenance_op(_messages(spark, data_dir), prefix, machine)


def decode_packets(spark, data_dir):
    """Every landed message with its PROV-JSON text or a decoding error."""
    return decode_packets_op(_messages(spark, data_dir))


def parse_machines(spark, data_dir):
    """Machine ID and announcement time of every announcement message."""
    job = ProvenanceJob(spark, data_dir)
    return job.parsed_machines


def fresh_machines(spark, data_dir, since=DEFAULT_SINCE):
    """Valid announcements at or after the cut-off; repeats kept."""
    return ProvenanceJob(spark, data_dir, since=since).fresh


def discover_machines(spark, data_dir, since=DEFAULT_SINCE, announcement_prefix=ANNOUNCEMENT_PREFIX,
                      provenance_prefix=PROVENANCE_PREFIX, rejects_dir=None):
    """Announcement job: fresh machines, with failed announcements written to rejects."""
    job = ProvenanceJob(spark, data_dir, since=since, announcement_prefix=announcement_prefix,
                        provenance_prefix=provenance_prefix)
    write_append(job.announcement_rejects, rejects_dir or scratch_path(spark, "announcement-rejects"))
    return job.discovered


def route_provenance(spark, data_dir, since=DEFAULT_SINCE):
    """Provenance messages of freshly announced machines, each message once."""
    return ProvenanceJob(spark, data_dir, since=since).routed


# Extraction ---------------------------------------------------------------------------

def fresh_machine_edges(spark, data_dir, since=DEFAULT_SINCE):
    """Edges of fresh machines with received_at, as written to the edges table."""
    return provenance_tables(spark, data_dir, since).edges.select(*schemas.EDGE_COLUMNS)


def fresh_machine_vertices(spark, data_dir, since=DEFAULT_SINCE):
    """Vertices of fresh machines with received_at, as written to the vertices table."""
    return provenance_tables(spark, data_dir, since).vertices.select(*schemas.VERTEX_COLUMNS)


def extract_vertices(spark, data_dir, since=DEFAULT_SINCE):
    return fresh_machine_vertices(spark, data_dir, since).drop("received_at")


def extract_edges(spark, data_dir, since=DEFAULT_SINCE):
    return fresh_machine_edges(spark, data_dir, since).drop("received_at")


def validate_records(spark, data_dir, since=DEFAULT_SINCE):
    """Invalid vertex and edge records of fresh machines with their first reason."""
    rej = provenance_tables(spark, data_dir, since).record_rejects
    return rej.select("machine_id", "section", "record_key", "reason", "raw")


def record_attributes(spark, data_dir, since=DEFAULT_SINCE):
    """Attributes of every valid vertex and edge record as key-value rows."""
    t = provenance_tables(spark, data_dir, since)
    v = t.vertices.select("machine_id", F.lit("vertex").alias("kind"), "section",
                          F.col("id").alias("record_key"), "attributes")
    e = t.edges.select("machine_id", F.lit("edge").alias("kind"), "section",
                       F.col("edge_id").alias("record_key"), "attributes")
    both = v.unionByName(e)
    return both.select("machine_id", "kind", "section", "record_key",
                       F.explode("attributes").alias("key", "value"))


def write_edges_append(spark, data_dir, since=DEFAULT_SINCE, target=None, batch_id=1):
    """Write the edges as one batch twice under one number; read the folder back."""
    target = target or scratch_path(spark, "edges-batches")
    batch = fresh_machine_edges(spark, data_dir, since)
    write_batch(batch, target, batch_id)
    write_batch(batch, target, batch_id)
    return read_batches(spark, target, schemas.EDGE_COLUMNS)


# Identifier tables ----------------------------------------------------------------------


def _all_provenance_decoded(spark, data_dir):
    return decode_packets_op(scan_provenance_op(_messages(spark, data_dir)))


# Message reports -------------------------------------------------------------------------

def dedupe_messages(spark, data_dir):
    return A.dedupe_messages(_messages(spark, data_dir))


def envelope_error_report(spark, data_dir):
    return A.envelope_error_report(decode_packets_op(_messages(spark, data_dir), keep_value=True))


def packets_per_machine_hour(spark, data_dir):
    decoded = decode_packets_op(scan_provenance_op(_messages(spark, data_dir)), keep_value=True)
    return A.packets_per_machine_hour(decoded)


# Record reports ---------------------------------------------------------------------------

def edge_type_counts_per_machine(spark, data_dir, since=DEFAULT_SINCE):
    return A.edge_type_counts(extract_edges(spark, data_dir, since))


def vertex_type_counts_per_machine(spark, data_dir, since=DEFAULT_SINCE):
    return A.vertex_type_counts(extract_vertices(spark, data_dir, since))


def reject_reason_counts(spark, data_dir, since=DEFAULT_SINCE):
    return A.reject_reason_counts(validate_records(spark, data_dir, since))


def attribute_key_stats(spark, data_dir, since=DEFAULT_SINCE):
    return A.attribute_key_stats(record_attributes(spark, data_dir, since))


def edges_per_packet_stats(spark, data_dir, since=DEFAULT_SINCE):
    """Valid edges per decodable routed packet, summarised per fresh machine."""
    routed = _job(spark, data_dir, since).routed
    decoded = decode_packets_op(routed.withColumn("packet_id", F.monotonically_increasing_id()), keep_value=True)
    recs = R.records(decoded, carry=["machine_id", "packet_id"], packet_errors=True)
    return A.edges_per_packet_stats(recs, routed)


def machine_activity_summary(spark, data_dir, since=DEFAULT_SINCE):
    t = provenance_tables(spark, data_dir, since)
    routed = t.job.routed.select("machine_id", "received_at")
    bad = t.rejects.filter(F.col("section").isNull()).select("machine_id")
    msgs = routed.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    nbad = bad.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_bad_packets"))
    nv = t.vertices.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = t.edges.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_edges"))
    nr = t.record_rejects.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_rejects"))
    out = (t.job.discovered.select("machine_id", "first_fresh_at")
           .join(msgs, "machine_id", "left").join(nbad, "machine_id", "left")
           .join(nv, "machine_id", "left").join(ne, "machine_id", "left")
           .join(nr, "machine_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("machine_id", "first_fresh_at",
                      *[F.coalesce(c, zero).alias(c) for c in (
                          "n_messages", "n_bad_packets", "n_vertices", "n_edges", "n_rejects")],
                      "first_received_at", "last_received_at")


# Vertex dimension ----------------------------------------------------------------------------


def _dimension_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("machine_id", T.StringType()), T.StructField("id", T.StringType()),
        T.StructField("section", T.StringType()), T.StructField("w3c_type", T.StringType()),
        T.StructField("attributes", schemas.ATTRIBUTES),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
        T.StructField("n_records", T.LongType())])


def duplicate_vertex_conflicts(spark, data_dir, since=DEFAULT_SINCE):
    return A.duplicate_vertex_conflicts(fresh_machine_vertices(spark, data_dir, since))


# Graph reports -------------------------------------------------------------------------------

def dangling_edges(spark, data_dir, since=DEFAULT_SINCE):
    return A.dangling_edges(fresh_machine_edges(spark, data_dir, since),
                            fresh_machine_vertices(spark, data_dir, since))


def vertex_degrees(spark, data_dir, since=DEFAULT_SINCE):
    return A.vertex_degrees(fresh_machine_edges(spark, data_dir, since),
                            fresh_machine_vertices(spark, data_dir, since))


def file_flows_between_tasks(spark, data_dir, since=DEFAULT_SINCE):
    return A.file_flows_between_tasks(fresh_machine_edges(spark, data_dir, since))


def written_then_executed(spark, data_dir, since=DEFAULT_SINCE):
    return A.written_then_executed(fresh_machine_edges(spark, data_dir, since))


def relation_tag_by_type(spark, data_dir, since=DEFAULT_SINCE):
    return A.relation_tag_by_type(fresh_machine_edges(spark, data_dir, since))


# Routing reports -------------------------------------------------------------------------------

def unrouted_provenance(spark, data_dir, since=DEFAULT_SINCE):
    job = _job(spark, data_dir, since)
    return A.unrouted_provenance(job.provenance, job.parsed_machines, job.discovered)


def late_announcements(spark, data_dir, since=DEFAULT_SINCE):
    job = _job(spark, data_dir, since)
    return A.late_announcements(job.provenance, job.parsed_machines, since_literal(since))


# Approximate and sampled reports -----------------------------------------------------------------

def approx_distinct_vertices_per_machine(spark, data_dir, since=DEFAULT_SINCE):
    return A.approx_distinct_vertices(fresh_machine_edges(spark, data_dir, since),
                                      fresh_machine_vertices(spark, data_dir, since))


def approx_inflated_size_quantiles(spark, data_dir, since=DEFAULT_SINCE):
    job = _job(spark, data_dir, since)
    sizes = decode_packets_op(job.routed).filter(F.col("error").isNull()).select(
        "machine_id", F.octet_length("doc").alias("size"))
    return A.approx_inflated_size_quantiles(sizes)


def sample_edges(spark, data_dir, since=DEFAULT_SINCE, fraction=0.01, seed=17):
    """A random share of the edges; the same seed always picks the same rows."""
    return A.sample_rows(fresh_machine_edges(spark, data_dir, since), fraction, seed)


# Incidents -------------------------------------------------------------------------------------

def incident_flow_summary(spark, data_dir, since=DEFAULT_SINCE):
    incidents = read_incidents(spark, table_path(data_dir, "incidents"))
    return A.incident_flow_summary(incidents, fresh_machine_edges(spark, data_dir, since))


def machine_baseline_drift(spark, data_dir, since=DEFAULT_SINCE):
    """Per fresh machine and UTC day, the distance of its relation-type mix from
    its first day: slow changes an hourly score against recent history misses."""
    return A.baseline_drift(fresh_machine_edges(spark, data_dir, since))
