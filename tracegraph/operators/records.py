"""From decoded documents to validated vertex and edge records.

``members`` explodes the six graph sections of every decodable document into
one row per member, in the JVM. ``records`` keeps the object-valued members
and adds type, endpoints, attributes and the first validation failure.
Vertices, edges, attribute rows and rejects are all filters of that one
DataFrame, so a caller that persists it decodes each packet once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegraph.functions.staging import materialize
from tracegraph.functions.jsonwalk import (
    DESTINATION_KEYS, EDGE_SECTIONS, GENERATED_DESTINATION_KEY, GENERATED_SOURCE_KEY,
    SOURCE_KEYS, TYPE_KEY, VERTEX_SECTIONS, attribute_map, is_json_string, last_of, readable, unmarked,
    value_of, with_entries)

# Validation failures, in the order they are checked.
REASONS = ["missing_src", "missing_dst", "missing_type", "no_attributes", "not_string"]

GRAPH_SECTIONS = VERTEX_SECTIONS + EDGE_SECTIONS


class InvalidRecordError(RuntimeError):
    """Raised in 'fail' mode for the first invalid record found."""


def members(decoded: DataFrame, sections: list[str] = GRAPH_SECTIONS,
            carry: list[str] | None = None, packet_errors: bool = False) -> DataFrame:
    """One row per member of an object-valued graph section.

    Columns: ``carry`` (default: every column except doc, error and value),
    then section, record_key, record_text (the member's JSON text, null for
    JSON null) and rec (its ordered entries, null when it is not an object).
    Each level is parsed once, in its own projection.

    With ``packet_errors``, every undecodable packet also gives one row, with
    null section, key and text, plus ``error`` and ``wire`` (its wire text);
    ``error`` and ``wire`` are null on member rows. One pass over the packets
    then yields both records and packet failures.
    """
    carry = carry if carry is not None else [
        c for c in decoded.columns if c not in ("doc", "error", "value")]
    if packet_errors:
        extra = ["error", "wire"]
        docs = decoded.select(*carry, "doc", "error",
                              F.when(F.col("error").isNotNull(), F.col("value")).alias("wire"))
        failed = F.col("error").isNotNull()
    else:
        extra = []
        docs = decoded.filter(F.col("error").isNull() & F.col("doc").isNotNull()).select(*carry, "doc")
    docs = with_entries(readable(docs, "doc"), "doc", "_top", mark_strings=True)
    picked = F.filter(F.col("_top"), lambda e: e["key"].isin(sections))
    if packet_errors:
        picked = F.when(failed, _placeholder()).otherwise(picked)
    by_section = docs.select(*carry, *extra, F.explode(picked).alias("_s"))
    by_section = by_section.select(*carry, *extra, F.col("_s.key").alias("section"),
                                   F.col("_s.value").alias("_section_text"))
    by_section = with_entries(by_section, "_section_text", "_members", mark_strings=True)
    listed = F.col("_members")
    if packet_errors:
        listed = F.when(failed, _placeholder()).otherwise(listed)
    by_member = by_section.select(*carry, *extra, "section", F.explode(listed).alias("_m"))
    flat = by_member.select(*carry, *extra, "section", F.col("_m.key").alias("record_key"),
                            F.col("_m.value").alias("record_text"))
    return materialize(with_entries(flat, "record_text", "rec").withColumn("record_text", unmarked(F.col("record_text"))))


def _placeholder() -> Column:
    """One empty (key, value) entry: keeps an undecodable packet as a single
    row through the explodes of ``members``."""
    return F.array(F.struct(F.lit(None).cast("string").alias("key"),
                            F.lit(None).cast("string").alias("value")))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def records(decoded: DataFrame, carry: list[str] | None = None,
            packet_errors: bool = False) -> DataFrame:
    """Object-valued vertex and edge records with their fields and ``reason``.

    Columns: carried columns, kind ('vertex' or 'edge'), section, record_key,
    raw (the record's JSON text), w3c_type, src, dst, attributes, reason
    (the first validation failure, null for a valid record).

    With ``packet_errors``, each undecodable packet adds one row of kind
    'packet' whose reason is its decoding error and whose raw is its wire text.
    """
    m = members(decoded, GRAPH_SECTIONS, carry, packet_errors)
    failed = F.col("error").isNotNull() if packet_errors else F.lit(False)
    m = m.filter(F.col("rec").isNotNull() | failed)
    carried = [c for c in m.columns
               if c not in ("section", "record_key", "record_text", "rec", "error", "wire")]
    rec = F.col("rec")
    section = F.col("section")
    is_edge = section.isin(EDGE_SECTIONS)
    generated = section == "wasGeneratedBy"
    src = F.when(generated, last_of(rec, [GENERATED_SOURCE_KEY])).when(
        is_edge, last_of(rec, SOURCE_KEYS))
    dst = F.when(generated, last_of(rec, [GENERATED_DESTINATION_KEY])).when(
        is_edge, last_of(rec, DESTINATION_KEYS))
    structural = (F.when(generated, F.array(*[F.lit(k) for k in (
        TYPE_KEY, GENERATED_SOURCE_KEY, GENERATED_DESTINATION_KEY)]))
        .when(is_edge, F.array(*[F.lit(k) for k in [TYPE_KEY] + SOURCE_KEYS + DESTINATION_KEYS]))
        .otherwise(F.array(F.lit(TYPE_KEY))))
    kind = F.when(is_edge, F.lit("edge")).otherwise(F.lit("vertex"))
    raw = F.col("record_text")
    if packet_errors:
        kind = F.when(failed, F.lit("packet")).otherwise(kind)
        raw = F.when(failed, F.col("wire")).otherwise(raw)
    staged = m.select(
        *carried, *(["error"] if packet_errors else []), kind.alias("kind"),
        "section", "record_key", raw.alias("raw"),
        value_of(rec, TYPE_KEY).alias("w3c_type"),
        src.alias("_src"), dst.alias("_dst"),
        attribute_map(rec, structural).alias("attributes"))
    src_value, dst_value = F.col("_src.value"), F.col("_dst.value")
    w3c_type = F.col("w3c_type")
    edge = F.col("kind") == "edge"
    not_string = (~is_json_string(F.col("raw"), F.lit(TYPE_KEY), w3c_type)
                  | (edge & (~is_json_string(F.col("raw"), F.col("_src.key"), src_value)
                             | ~is_json_string(F.col("raw"), F.col("_dst.key"), dst_value))))
    reason = (F.when(edge & _empty(src_value), F.lit("missing_src"))
              .when(edge & _empty(dst_value), F.lit("missing_dst"))
              .when(_empty(w3c_type), F.lit("missing_type"))
              .when(F.size(F.col("attributes")) == 0, F.lit("no_attributes"))
              .when(not_string, F.lit("not_string")))
    if packet_errors:
        reason = F.when(failed, F.col("error")).otherwise(reason)
    return materialize(staged.select(*carried, "kind", "section", "record_key", "raw", "w3c_type",
                                     src_value.alias("src"), dst_value.alias("dst"), "attributes",
                                     reason.alias("reason")))


# Start of the error message of a job stopped by an invalid record.
INVALID_MARKER = "invalid record: "


def enforce(recs: DataFrame, mode: str = "fail") -> DataFrame:
    """Apply a validation mode to ``records`` output.

    'quarantine' returns the rows unchanged; 'fail' makes any task that meets
    an invalid vertex or edge record stop the job with an error naming it.
    Undecodable packets (kind 'packet') never stop it.
    """
    if mode == "quarantine":
        return recs
    if mode != "fail":
        raise ValueError(f"unknown validation mode {mode!r}")
    message = F.concat(F.lit(INVALID_MARKER), F.col("reason"), F.lit(" in section "),
                       F.col("section"), F.lit(" key "), F.coalesce(F.col("record_key"), F.lit("")))
    bad = F.col("reason").isNotNull() & (F.col("kind") != "packet")
    checked = F.when(bad, F.raise_error(message)).otherwise(F.col("reason"))
    return recs.withColumn("reason", checked.cast("string"))


def first_invalid(recs: DataFrame):
    """The first invalid vertex or edge record found, or None; one bounded row at most."""
    rows = recs.filter(F.col("reason").isNotNull() & (F.col("kind") != "packet")).select(
        "section", "record_key", "reason").limit(1).collect()
    return rows[0] if rows else None


def vertices(recs: DataFrame, with_time: bool = False) -> DataFrame:
    """Valid vertex records: machine_id, [received_at], id, section, w3c_type, attributes."""
    cols = ["machine_id"] + (["received_at"] if with_time else [])
    return recs.filter((F.col("kind") == "vertex") & F.col("reason").isNull()).select(
        *cols, F.col("record_key").alias("id"), "section", "w3c_type", "attributes")


def edges(recs: DataFrame, with_time: bool = False) -> DataFrame:
    """Valid edge records, oriented cause to effect (information flow)."""
    cols = ["machine_id"] + (["received_at"] if with_time else [])
    return recs.filter((F.col("kind") == "edge") & F.col("reason").isNull()).select(
        *cols, F.col("record_key").alias("edge_id"), "section", "src", "dst", "w3c_type",
        "attributes")


def rejects(recs: DataFrame) -> DataFrame:
    """Invalid records: machine_id, section, record_key, reason, raw (+ carried topic/time)."""
    extra = [c for c in ("topic", "received_at") if c in recs.columns]
    return recs.filter(F.col("reason").isNotNull()).select(
        "machine_id", *extra, "section", "record_key", "reason", "raw")
