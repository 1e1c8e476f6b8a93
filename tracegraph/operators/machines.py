"""Machine announcements: parse, keep the fresh ones, summarise per machine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegraph.functions.jsonwalk import raw_entries, readable, value_of, with_entries
from tracegraph.functions.staging import materialize
from tracegraph.functions.timeparse import parse_announcement_date

DATE_KEY = "cf:date"


def since_literal(since) -> Column:
    """A fixed cut-off as a timestamp literal; naive values are read as UTC.

    Cut-offs are always literals, never the clock: a streaming query would
    otherwise move its cut-off with every micro-batch.
    """
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since.replace("Z", "+00:00"))
    if isinstance(since, dt.datetime) and since.tzinfo is None:
        since = since.replace(tzinfo=dt.timezone.utc)
    return F.lit(since)


def parse_machines(decoded: DataFrame, zone: str = "UTC") -> DataFrame:
    """One (machine_id, announced_at) per decoded announcement message.

    The machine is the first member of the document's ``entity`` object, in
    document order; its ``cf:date`` is read as ``y:M:d'T'H:m:s`` in ``zone``.
    Failures are named in ``error``: decoding errors pass through, then
    ``missing_machine`` and ``bad_date``.
    """
    keep = ["topic", "received_at", "doc", "error"]
    staged = with_entries(readable(decoded.select(*keep), "doc"), "doc", "_top", mark_strings=True)
    staged = staged.select(*keep[:2], "error", value_of(F.col("_top"), "entity").alias("_entity"))
    staged = staged.withColumn("_raw_members", raw_entries(F.col("_entity")))
    staged = with_entries(staged, "_entity", "_members", mark_strings=True)
    first_key = F.try_element_at(F.col("_raw_members"), F.lit(1))["key"]
    staged = staged.select("topic", "received_at", "error", first_key.alias("_machine"),
                           value_of(F.col("_members"), first_key).alias("_member_text"))
    parsed = with_entries(staged, "_member_text", "_member")
    announced = parse_announcement_date(value_of(F.col("_member"), DATE_KEY), zone)
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("_machine").isNull(), F.lit("missing_machine"))
             .when(announced.isNull(), F.lit("bad_date")))
    staged = parsed.select("topic", "received_at", "_machine", announced.alias("_at"),
                           error.alias("error"))
    return materialize(staged.select(
        "topic", "received_at",
        F.when(F.col("error").isNull() | (F.col("error") == "bad_date"),
               F.col("_machine")).alias("machine_id"),
        F.when(F.col("error").isNull(), F.col("_at")).alias("announced_at"),
        "error"))


def fresh_machines(parsed: DataFrame, since) -> DataFrame:
    """Valid announcements made at or after ``since``; repeats stay repeated."""
    return (parsed.filter(F.col("error").isNull() & (F.col("announced_at") >= since_literal(since)))
            .select("machine_id", "announced_at"))


def summarise_fresh(fresh: DataFrame) -> DataFrame:
    """One row per fresh machine: earliest fresh announcement and their count."""
    return fresh.groupBy("machine_id").agg(
        F.min("announced_at").alias("first_fresh_at"),
        F.count(F.lit(1)).alias("n_fresh"))
