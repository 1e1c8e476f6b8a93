"""Reports, samples, streams and session tables on small rows made up for the tests."""

import datetime as dt
import os
import random
import shutil
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from tracegraph.operators import analytics as A
from tracegraph.operators.components import component_labels
from tracegraph.plans import queries as Q


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


SIGHTINGS = [("m", "k1", at(1)), ("m", "k1", at(4)), ("m", "k2", at(2)), ("n", "k1", None), ("m", "bad", at(9))]


def sightings(spark):
    return spark.createDataFrame(SIGHTINGS, "machine_id string, id string, received_at timestamp")


def objects(spark):
    return spark.createDataFrame(
        [("k1", "t", "i", "b", "0a000000", None), ("k2", "t", "i", "b", "0b000000", None), ("bad", None, None, None, None, "bad_identifier")],
        "node_key string, type string, id string, boot_id string, version string, error string")


def test_boot_sessions(spark):
    assert rows(A.machine_boot_sessions(sightings(spark), objects(spark))) == [
        ("m", "b", 2, at(1), at(4)), ("n", "b", 1, None, None)]


def test_version_span(spark):
    assert rows(A.object_version_span(sightings(spark), objects(spark))) == [
        ("m", "t", "i", "b", 2, 0x0A000000, 0x0B000000), ("n", "t", "i", "b", 1, 0x0A000000, 0x0A000000)]


def test_network_flows(spark):
    flows = spark.createDataFrame([("k1", "s", "r", "p", "6", None), ("k2", "s", "r", "p", "6", None), ("bad", "s", "r", "p", "6", "bad_identifier")],
                                  "node_key string, snd_ip string, rcv_ip string, rcv_port string, protocol string, error string")
    assert rows(A.network_flow_summary(sightings(spark), flows)) == [("s", "r", "p", "6", 2, 2, at(1), at(4))]


def test_late_announcements(spark):
    provenance = spark.createDataFrame([("m", at(1)), ("m", at(2)), ("m", at(6)), ("n", at(7)), ("o", at(1))], "machine_id string, received_at timestamp")
    parsed = spark.createDataFrame([("m", at(5), at(5), None), ("m", at(3), at(4), None), ("n", at(5), at(6), None), ("o", at(1), at(6), None)],
                                   "machine_id string, announced_at timestamp, received_at timestamp, error string")
    assert rows(A.late_announcements(provenance, parsed, F.lit(at(2)))) == [("m", at(4), at(1), 2)]


def test_edges_per_packet(spark):
    recs = spark.createDataFrame([("m", 1, "edge", None), ("m", 1, "edge", None), ("m", 1, "edge", "missing_src"), ("m", 2, "vertex", None),
                                  ("m", 3, "packet", "bad_zlib"), ("n", 5, "packet", "bad_zlib"), ("o", 6, "edge", None)],
                                 "machine_id string, packet_id int, kind string, reason string")
    routed = spark.createDataFrame([("m",), ("m",), ("m",), ("m",), ("n",), ("o",), ("p",)], "machine_id string")
    assert rows(A.edges_per_packet_stats(recs, routed)) == [("m", 3, 0, 2, 2, 2 / 3), ("o", 1, 1, 1, 1, 1.0), ("p", 1, 0, 0, 0, 0.0)]


def test_sample_ignores_partitions(spark):
    data = spark.range(20000).select((F.col("id") % 5000).alias("a"), F.create_map(F.lit("x"), F.lit("y")).alias("m"), F.lit(None).cast("string").alias("n"))
    few, many = (rows(A.sample_rows(data.repartition(n), 0.1, 3)) for n in (2, 8))
    assert few == many
    assert abs(len(few) - 2000) < 5 * 1800 ** 0.5
    assert rows(A.sample_rows(data, 0.1, 4)) != few


def test_sample_of_many_copies(spark):
    copies = spark.range(250000).select(F.lit("same").alias("a"))
    assert abs(A.sample_rows(copies, 0.01, 1).count() - 2500) < 5 * 2475 ** 0.5


def landed(spark, folder, number, messages):
    """Add one file of messages to ``folder``."""
    table = spark.createDataFrame([(t, v, when, 1, False, False) for t, v, when in messages],
                                  "topic string, value string, received_at timestamp, qos int, retained boolean, dup boolean").toArrow()
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{number}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_tables_follow_added_files(spark, scratch):
    source = f"{scratch}/data/messages.parquet"
    os.makedirs(source)
    shutil.copy(f"{data_dir('sf0.001')}/messages.parquet", f"{source}/a.parquet")
    before = Q.fresh_machine_edges(spark, f"{scratch}/data").count()
    shutil.copy(f"{source}/a.parquet", f"{source}/b.parquet")
    assert Q.fresh_machine_edges(spark, f"{scratch}/data").count() == 2 * before > 0


def test_estimated_sizes_stay_small_over_many_rounds(spark):
    """Planning stalls once the estimates of joined rounds multiply."""
    order = list(range(400))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    labels = component_labels(links)
    assert {r["component"] for r in labels.collect()} == {0}
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 100
