"""Aggregate reports over messages, vertices, edges and rejects.

All are single-pass groupBy/join plans: partial aggregation runs before any
shuffle, so a machine that sends a large share of all rows costs one row per
task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracegraph.functions.identifiers import RELATION_MIN_BYTES, type_tag, with_key_bytes
from tracegraph.functions.staging import attach_scalars
from tracegraph.functions.timeparse import utc_day, utc_hour


# Messages --------------------------------------------------------------------

def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, value), compared byte for byte, with copy statistics."""
    return messages.groupBy("topic", "value").agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_copies"),
        F.coalesce(F.max(F.col("dup").cast("int")) == 1, F.lit(False)).alias("any_dup"),
        F.max("qos").alias("max_qos"))


def envelope_error_report(decoded_with_value: DataFrame) -> DataFrame:
    """Messages and payload characters per (topic, decoding outcome)."""
    outcome = F.coalesce(F.col("error"), F.lit("ok"))
    return decoded_with_value.groupBy("topic", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("n_chars"))


def packets_per_machine_hour(decoded_with_value: DataFrame) -> DataFrame:
    """Hourly volume, characters, errors and inflated bytes per machine."""
    return decoded_with_value.groupBy("machine_id", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("n_chars"),
        F.count("error").alias("n_errors"),
        F.coalesce(F.sum(F.octet_length("doc")), F.lit(0)).cast("bigint").alias("n_inflated"))


# Records -----------------------------------------------------------------------

def edge_type_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("machine_id", "w3c_type").agg(F.count(F.lit(1)).alias("n_edges"))


def vertex_type_counts(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("machine_id", "section", "w3c_type").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("id").alias("n_distinct"))


def reject_reason_counts(record_rejects: DataFrame) -> DataFrame:
    return record_rejects.groupBy("machine_id", "section", "reason").agg(
        F.count(F.lit(1)).alias("n_records"))


def attribute_key_stats(attribute_rows: DataFrame) -> DataFrame:
    return attribute_rows.groupBy("kind", "section", "key").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.countDistinct("value").alias("n_distinct_values"),
        F.countDistinct("machine_id").alias("n_machines"))


def edges_per_packet_stats(recs: DataFrame, routed: DataFrame) -> DataFrame:
    """Valid edges per decodable packet, summarised per machine.

    ``recs`` holds the records and failures of all packets, with a packet_id;
    ``routed`` one row per packet. A packet without records is in ``routed`` only.
    """
    edge = (F.col("kind") == "edge") & F.col("reason").isNull()
    packets = recs.groupBy("machine_id", "packet_id").agg(
        F.count_if(edge).alias("n_edges"), F.max(F.col("kind") == "packet").alias("failed"))
    found = packets.groupBy("machine_id").agg(
        F.count_if("failed").alias("n_failed"), F.count_if(~F.col("failed")).alias("n_filled"),
        F.min(F.when(~F.col("failed"), F.col("n_edges"))).alias("least"),
        F.max("n_edges").alias("most"), F.sum("n_edges").alias("total"))
    none = F.lit(0).cast("bigint")
    return (routed.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_routed")).join(found, "machine_id", "left")
            .withColumn("n_packets", F.col("n_routed") - F.coalesce("n_failed", none)).filter("n_packets > 0")
            .select("machine_id", "n_packets",
                    F.when(F.col("n_filled") == F.col("n_packets"), F.col("least")).otherwise(none).alias("min_edges"),
                    F.coalesce("most", none).alias("max_edges"), F.coalesce("total", none).alias("total_edges"),
                    (F.coalesce("total", none) / F.col("n_packets")).alias("avg_edges")))


# Copies of one row that a sample numbers at a time.
COPY_BLOCK = 100_000


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, copies of a row deciding separately.

    The choice follows from the seed, the row's content and the copy's number,
    so it does not depend on how the rows are partitioned.
    """
    maps = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.MapType)]
    plain = rows.select(*[F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in rows.columns])
    blocks = (plain.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_content", F.xxhash64(F.lit(seed), *rows.columns))
              .withColumn("_start", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"), F.lit(COPY_BLOCK).cast("bigint")))))
    copies = F.sequence(F.col("_start"), F.least(F.col("_copies"), F.col("_start") + COPY_BLOCK - 1))
    kept = F.filter(copies, lambda n: F.pmod(F.xxhash64(F.col("_content"), n), F.lit(2**32)) < fraction * 2**32)
    return blocks.withColumn("_copy", F.explode(kept)).select(
        *[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in rows.columns])


# Vertex dimension reports ---------------------------------------------------------

def file_catalog(dimension: DataFrame) -> DataFrame:
    files = dimension.filter(F.col("w3c_type") == "file")
    return files.select("machine_id", "id",
                        F.col("attributes")["cf:pathname"].alias("pathname"),
                        F.col("attributes")["cf:mode"].alias("mode"),
                        F.col("attributes")["cf:sha256"].alias("sha256"))


def command_inventory(dimension: DataFrame) -> DataFrame:
    tasks = dimension.filter(F.col("w3c_type") == "task").select(
        "machine_id", "id", F.col("attributes")["cf:comm"].alias("comm"),
        F.col("attributes")["cf:cmdline"].alias("cmdline"))
    return tasks.groupBy("machine_id", "comm").agg(
        F.countDistinct("id").alias("n_tasks"), F.countDistinct("cmdline").alias("n_cmdlines"))


def duplicate_vertex_conflicts(vertices: DataFrame) -> DataFrame:
    """Vertex keys declared with two or more distinct (section, type, attribute set)."""
    per_variant = vertices.groupBy(
        "machine_id", "id", "section", "w3c_type",
        F.array_sort(F.map_entries(F.col("attributes"))).alias("_attrs")).agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_variant.groupBy("machine_id", "id").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("_n").alias("n_records"))
    return out.filter(F.col("n_variants") >= 2)


def edge_endpoint_types(edges: DataFrame, dimension: DataFrame) -> DataFrame:
    """Edge counts per (machine, source type, relation type, destination type)."""
    types = dimension.select("machine_id", "id", "w3c_type")
    src_t = types.select("machine_id", F.col("id").alias("src"), F.col("w3c_type").alias("src_type"))
    dst_t = types.select("machine_id", F.col("id").alias("dst"), F.col("w3c_type").alias("dst_type"))
    typed = (edges.select("machine_id", "src", "dst", "w3c_type")
             .join(src_t, ["machine_id", "src"], "left")
             .join(dst_t, ["machine_id", "dst"], "left"))
    return typed.groupBy("machine_id", "src_type", "w3c_type", "dst_type").agg(
        F.count(F.lit(1)).alias("n_edges"))


def dangling_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct edges with an endpoint never declared as a vertex of their machine."""
    declared = vertices.select("machine_id", "id").distinct()
    grouped = edges.groupBy("machine_id", "edge_id", "src", "dst").agg(
        F.count(F.lit(1)).alias("n_occurrences"))
    src_ok = declared.select("machine_id", F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    dst_ok = declared.select("machine_id", F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    joined = (grouped.join(src_ok, ["machine_id", "src"], "left")
              .join(dst_ok, ["machine_id", "dst"], "left"))
    missing = (F.when(F.col("_src_ok").isNull() & F.col("_dst_ok").isNull(), F.lit("both"))
               .when(F.col("_src_ok").isNull(), F.lit("src"))
               .when(F.col("_dst_ok").isNull(), F.lit("dst")))
    return joined.select("machine_id", "edge_id", "src", "dst", missing.alias("missing"),
                         "n_occurrences").filter(F.col("missing").isNotNull())


def graph_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct (machine_id, id) over declared vertices and edge endpoints."""
    return (vertices.select("machine_id", "id")
            .unionByName(edges.select("machine_id", F.col("src").alias("id")))
            .unionByName(edges.select("machine_id", F.col("dst").alias("id")))
            .distinct())


def vertex_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """In- and out-degree over distinct (machine_id, edge_id, src, dst)."""
    distinct_edges = edges.select("machine_id", "edge_id", "src", "dst").distinct()
    out_deg = distinct_edges.groupBy("machine_id", F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    in_deg = distinct_edges.groupBy("machine_id", F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"))
    nodes = graph_vertices(edges, vertices)
    joined = nodes.join(in_deg, ["machine_id", "id"], "left").join(out_deg, ["machine_id", "id"], "left")
    return joined.select("machine_id", "id",
                         F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
                         F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_buckets: int = 64,
                    salt_col: str = "id") -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order``, with column ``rank``.

    Ranking runs twice: first within (group, hash(salt_col) mod buckets), which
    keeps at most k rows per bucket, then within the group over those
    candidates. A group holding a large share of all rows is thus sorted in
    many small pieces, and the final sort sees at most k * buckets rows.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    candidates = (df.withColumn("_salt", salt).withColumn("_local", F.row_number().over(local))
                  .filter(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def top_talker_tasks(degrees: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tasks per machine with most distinct edges (ties by id)."""
    tasks = dimension.filter(F.col("w3c_type") == "task").select("machine_id", "id")
    scored = degrees.join(tasks, ["machine_id", "id"], "left_semi").select(
        "machine_id", "id", (F.col("in_degree") + F.col("out_degree")).alias("n_edges"))
    ranked = top_k_per_group(scored, "machine_id", [F.col("n_edges").desc(), F.col("id").asc()], k)
    return ranked.select("machine_id", "rank", "id", "n_edges")


def file_flows_between_tasks(edges: DataFrame) -> DataFrame:
    writes = edges.filter(F.col("section") == "wasGeneratedBy").groupBy(
        "machine_id", F.col("src").alias("writer"), F.col("dst").alias("entity")).agg(
        F.countDistinct("edge_id").alias("n_writes"))
    reads = edges.filter(F.col("section") == "used").groupBy(
        "machine_id", F.col("src").alias("entity"), F.col("dst").alias("reader")).agg(
        F.countDistinct("edge_id").alias("n_reads"))
    joined = writes.join(reads, ["machine_id", "entity"]).filter(F.col("writer") != F.col("reader"))
    return joined.select("machine_id", "writer", "entity", "reader", "n_writes", "n_reads")


def written_then_executed(edges: DataFrame) -> DataFrame:
    gen = edges.filter(F.col("section") == "wasGeneratedBy").groupBy(
        "machine_id", F.col("dst").alias("entity")).agg(F.countDistinct("src").alias("n_writers"))
    execs = edges.filter((F.col("section") == "used") & (F.col("w3c_type") == "exec")).groupBy(
        "machine_id", F.col("src").alias("entity")).agg(
        F.countDistinct("dst").alias("n_executors"), F.min("received_at").alias("first_exec_at"))
    return gen.join(execs, ["machine_id", "entity"]).select(
        "machine_id", "entity", "n_writers", "n_executors", "first_exec_at")


# Identity reports -------------------------------------------------------------------

def machine_hex(machine_id):
    """The decimal topic machine ID as 8-digit lower-case hex; null unless below 2^32."""
    digits = machine_id.rlike(r"^0*[0-9]{1,10}\z")
    value = F.when(digits, F.regexp_replace(machine_id, "^0+(?=[0-9])", "").cast("decimal(20,0)"))
    return F.when(digits & (value < F.lit(4294967296)),
                  F.lower(F.lpad(F.conv(machine_id, 10, 16), 8, "0")))


def identity_machine_mismatch(vertices: DataFrame, object_ids: DataFrame) -> DataFrame:
    keys = vertices.select("machine_id", F.col("id").alias("node_key")).distinct()
    ok = object_ids.filter(F.col("error").isNull()).select(
        "node_key", F.col("machine_id").alias("machine_field"))
    joined = keys.join(ok, "node_key")
    expected = machine_hex(F.col("machine_id"))
    mismatch = expected.isNull() | (F.col("machine_field") != expected)
    return joined.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count(F.when(mismatch, F.lit(1))).alias("n_mismatch"))


def key_sightings(vertices: DataFrame) -> DataFrame:
    """First and last arrival of each key per machine, reduced before any join."""
    return vertices.groupBy("machine_id", "id").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))


def machine_boot_sessions(vertices: DataFrame, object_ids: DataFrame) -> DataFrame:
    ok = object_ids.filter(F.col("error").isNull()).select(F.col("node_key").alias("id"), "boot_id")
    return key_sightings(vertices).join(ok, "id").groupBy("machine_id", "boot_id").agg(
        F.count(F.lit(1)).alias("n_keys"), F.min("first_at").alias("first_seen_at"),
        F.max("last_at").alias("last_seen_at"))


def object_version_span(vertices: DataFrame, object_ids: DataFrame) -> DataFrame:
    keys = vertices.select("machine_id", F.col("id").alias("node_key")).distinct()
    ok = object_ids.filter(F.col("error").isNull()).select("node_key", "type", "id", "boot_id",
                                                           "version")
    joined = keys.join(ok, "node_key")
    as_number = F.conv(F.col("version"), 16, 10).cast("bigint")
    return joined.groupBy("machine_id", "type", "id", "boot_id").agg(
        F.countDistinct("version").alias("n_versions"), F.min(as_number).alias("min_version"),
        F.max(as_number).alias("max_version"))


def network_flow_summary(vertices: DataFrame, network_ids: DataFrame) -> DataFrame:
    ok = network_ids.filter(F.col("error").isNull()).select(
        F.col("node_key").alias("id"), "snd_ip", "rcv_ip", "rcv_port", "protocol")
    return key_sightings(vertices).join(ok, "id").groupBy("snd_ip", "rcv_ip", "rcv_port", "protocol").agg(
        F.countDistinct("id").alias("n_packets"), F.countDistinct("machine_id").alias("n_machines"),
        F.min("first_at").alias("first_seen_at"), F.max("last_at").alias("last_seen_at"))


def relation_tag_by_type(edges: DataFrame) -> DataFrame:
    """Edges per relation type and the type tag in their keys, null for keys that do not decode."""
    keyed = with_key_bytes(edges.select("machine_id", "edge_id", "w3c_type"), "edge_id", "key")
    tag = F.when(F.col("key_n") >= RELATION_MIN_BYTES, type_tag(F.col("key_b")))
    return keyed.groupBy("w3c_type", tag.alias("relation_type")).agg(
        F.count(F.lit(1)).alias("n_edges"), F.countDistinct("machine_id").alias("n_machines"))


# Routing reports ---------------------------------------------------------------------

def unrouted_provenance(provenance: DataFrame, parsed: DataFrame, discovered: DataFrame) -> DataFrame:
    per_machine = provenance.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    unrouted = per_machine.join(discovered.select("machine_id"), "machine_id", "left_anti")
    valid = parsed.filter(F.col("error").isNull() & F.col("machine_id").isNotNull()).select(
        "machine_id").distinct().withColumn("_valid", F.lit(True))
    failed = parsed.filter(F.col("error").isNotNull() & F.col("machine_id").isNotNull()).select(
        "machine_id").distinct().withColumn("_failed", F.lit(True))
    joined = unrouted.join(valid, "machine_id", "left").join(failed, "machine_id", "left")
    status = (F.when(F.col("_valid"), F.lit("stale"))
              .when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("unannounced")))
    return joined.select("machine_id", status.alias("status"), "n_messages", "first_received_at",
                         "last_received_at")


def late_announcements(provenance: DataFrame, parsed: DataFrame, since_col) -> DataFrame:
    fresh = parsed.filter(F.col("error").isNull() & (F.col("announced_at") >= since_col))
    first_ann = fresh.groupBy("machine_id").agg(
        F.min("received_at").alias("announce_received_at")).filter(
        F.col("announce_received_at").isNotNull())
    joined = provenance.select("machine_id", "received_at").join(first_ann, "machine_id")
    out = joined.groupBy("machine_id", "announce_received_at").agg(
        F.min("received_at").alias("first_provenance_at"),
        F.count(F.when(F.col("received_at") < F.col("announce_received_at"), F.lit(1)))
        .alias("early_messages"))
    return out.filter(F.col("early_messages") > 0).select(
        "machine_id", "announce_received_at", "first_provenance_at", "early_messages")


# Incidents ---------------------------------------------------------------------------

def incident_hours(incidents: DataFrame, data_end) -> DataFrame:
    """Each incident once per UTC hour its [opened_at, closed_at) window touches.

    ``data_end`` is a column holding the last time of the data, where open
    incidents (null closed_at) stop. Windows last hours, so an incident
    becomes a handful of rows.
    """
    end = F.coalesce(F.col("closed_at") - F.expr("INTERVAL 1 MICROSECOND"), data_end)
    valid = incidents.filter((F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at")))
                             & (end >= F.col("opened_at")))
    return valid.withColumn("hour", F.explode(F.sequence(
        utc_hour(F.col("opened_at")), utc_hour(end), F.expr("INTERVAL 1 HOUR"))))


def incident_flow_summary(incidents: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges of each incident's machine inside [opened_at, closed_at), per relation type.

    A range join made an equi-join: incidents are expanded to the hours they
    cover and joined on (machine_id, hour), then the exact time condition is
    applied. A machine with a large share of all edges is spread over its
    hours instead of meeting every incident in one task.
    """
    inc = incidents.select("incident_id", "machine_id", "opened_at", "closed_at", "label").distinct()
    e = edges.filter(F.col("received_at").isNotNull()).select(
        "machine_id", "received_at", "w3c_type", utc_hour(F.col("received_at")).alias("hour"))
    data_end = e.agg(F.max("received_at").alias("_end"))
    buckets = incident_hours(attach_scalars(inc, data_end), F.col("_end")).drop("_end")
    joined = e.join(buckets, ["machine_id", "hour"]).filter(
        (F.col("received_at") >= F.col("opened_at"))
        & (F.col("closed_at").isNull() | (F.col("received_at") < F.col("closed_at"))))
    return joined.groupBy("incident_id", "label", "w3c_type").agg(
        F.count(F.lit(1)).alias("n_edges")).select("incident_id", "label", "w3c_type", "n_edges")


# Approximate reports ---------------------------------------------------------------------

def approx_distinct_vertices(edges: DataFrame, vertices: DataFrame, rsd: float = 0.01,
                             exact_below: int = 1000) -> DataFrame:
    """Distinct keys per (machine, UTC day of receipt): a HyperLogLog++ estimate,
    replaced by the exact count for groups estimated under ``exact_below``.

    Small groups are where a sketch's relative error is largest; their exact
    count reads only their own keys, so it stays cheap however large the
    other groups are.
    """
    keys = (vertices.select("machine_id", "received_at", F.col("id").alias("k"))
            .unionByName(edges.select("machine_id", "received_at", F.col("src").alias("k")))
            .unionByName(edges.select("machine_id", "received_at", F.col("dst").alias("k")))
            .select("machine_id", utc_day(F.col("received_at")).alias("day"), "k"))
    est = keys.groupBy("machine_id", "day").agg(
        F.approx_count_distinct("k", rsd).alias("est_distinct"))
    small = est.filter(F.col("est_distinct") < exact_below).select(
        F.col("machine_id").alias("_m"), F.col("day").alias("_d"))
    in_small = (keys["machine_id"] == small["_m"]) & keys["day"].eqNullSafe(small["_d"])
    exact = (keys.join(small, in_small, "left_semi").distinct()
             .groupBy("machine_id", "day").agg(F.count(F.lit(1)).alias("_exact")))
    joined = est.join(exact, (est["machine_id"] == exact["machine_id"])
                      & est["day"].eqNullSafe(exact["day"]), "left")
    return joined.select(est["machine_id"], est["day"],
                         F.coalesce(exact["_exact"], est["est_distinct"]).alias("est_distinct"))


def approx_inflated_size_quantiles(sizes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of ``size`` per machine; each value is an observed size."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    out = sizes.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("machine_id", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def flow_pattern_heavy_hitters(patterns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Patterns whose count reaches ``min_share`` of all edges, with their counts.

    ``patterns`` holds per-machine pattern counts; summing them is a small
    aggregate, and the threshold is applied with a one-row cross product of
    the total (a scalar, not a pairing of data rows).
    """
    totals = patterns.groupBy("src_type", "w3c_type", "dst_type").agg(
        F.sum("n_edges").alias("est_edges"))
    grand = patterns.agg(F.sum("n_edges").alias("_total"))
    return (attach_scalars(totals, grand)
            .filter(F.col("est_edges") >= F.col("_total") * F.lit(min_share))
            .select("src_type", "w3c_type", "dst_type", F.col("est_edges").cast("bigint")))


def baseline_drift(edges: DataFrame) -> DataFrame:
    """Per (machine, UTC day): how far the day's relation-type mix is from the
    machine's first day with edges.

    ``drift`` is the total-variation distance between the two type shares
    (0 = same mix, 1 = disjoint types); the baseline day itself scores 0.
    Only the types present in a day are joined to the baseline: the baseline
    share of types absent from the day is 1 minus the share of those present.
    Every step is a partial aggregate keyed at least by (machine, day), so a
    machine holding most edges collapses to one row per day and type before
    any shuffle.
    """
    dated = edges.filter(F.col("received_at").isNotNull()).select(
        "machine_id", utc_day(F.col("received_at")).alias("day"), "w3c_type")
    per = dated.groupBy("machine_id", "day", "w3c_type").agg(F.count(F.lit(1)).alias("n"))
    days = per.groupBy("machine_id", "day").agg(F.sum("n").alias("n_edges"))
    first = days.groupBy("machine_id").agg(F.min("day").alias("baseline_day"))
    base_days = days.join(first, "machine_id").filter(F.col("day") == F.col("baseline_day"))
    base = (per.join(base_days.select("machine_id", "day", F.col("n_edges").alias("_base_total")),
                     ["machine_id", "day"])
            .select("machine_id", "w3c_type", (F.col("n") / F.col("_base_total")).alias("_q")))
    joined = (per.join(days, ["machine_id", "day"])
              .join(base, ["machine_id", "w3c_type"], "left")
              .select("machine_id", "day", "n_edges",
                      (F.col("n") / F.col("n_edges")).alias("_p"),
                      F.coalesce(F.col("_q"), F.lit(0.0)).alias("_q")))
    summed = joined.groupBy("machine_id", "day", "n_edges").agg(
        F.sum(F.abs(F.col("_p") - F.col("_q"))).alias("_present"),
        F.sum("_q").alias("_q_present"))
    drift = F.lit(0.5) * (F.col("_present") + (F.lit(1.0) - F.col("_q_present")))
    return summed.join(first, "machine_id").select(
        "machine_id", "day", "n_edges", "baseline_day",
        F.greatest(F.lit(0.0), drift).alias("drift"))


def object_lifetimes(vertices: DataFrame, object_ids: DataFrame) -> DataFrame:
    """Per kernel object (machine, type, id, boot): how long it stays in use.

    ``first_seen`` and ``last_seen`` are the earliest and latest arrival of
    any version of the object among the vertex records; ``lifetime_seconds``
    is their difference. Vertex occurrences are first reduced to one row per
    (machine, key), so only distinct keys meet the decoded identifier table.
    """
    per_key = (vertices.filter(F.col("received_at").isNotNull())
               .groupBy("machine_id", F.col("id").alias("node_key"))
               .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    ok = object_ids.filter(F.col("error").isNull()).select("node_key", "type", "id", "boot_id",
                                                           "version")
    objects = per_key.join(ok, "node_key").groupBy("machine_id", "type", "id", "boot_id").agg(
        F.countDistinct("version").alias("n_versions"),
        F.sum("_n").alias("n_records"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
    return objects.select(
        "machine_id", "type", "id", "boot_id", "n_versions", "n_records", "first_seen",
        "last_seen",
        ((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(1e6))
        .alias("lifetime_seconds"))
