"""Batch folder writes: new batches append, replays replace only their own rows."""

import os

from pyspark.sql import functions as F

from tracegraph.operators.sinks import read_batches, write_batch
from tracegraph.plans import queries


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_replaces_only_its_batch(spark, scratch):
    target = os.path.join(scratch, "edges")
    first = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("c", 3)], "k string, v int")
    write_batch(first, target, 1)
    write_batch(second, target, 2)
    # A replay of batch 1 with the same rows adds nothing.
    write_batch(first, target, 1)
    got = read_batches(spark, target, ["k", "v"])
    assert dict(got.dtypes)["batch_id"] == "bigint"
    assert rows(got) == [(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, "c", 3)]
    # A replay that brings other rows replaces batch 1 and leaves batch 2 alone.
    write_batch(first.filter(F.col("k") == "b"), target, 1)
    assert rows(read_batches(spark, target, ["k", "v"])) == [(1, "b", 2), (2, "c", 3)]


def test_write_edges_append_reads_back_one_copy(spark, scratch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = os.path.join(scratch, "appended")
    got = queries.write_edges_append(spark, data, target=target, batch_id=7)
    edges = queries.fresh_machine_edges(spark, data)
    assert got.columns[0] == "batch_id"
    assert got.select("batch_id").distinct().collect()[0][0] == 7
    key = ["machine_id", "edge_id", "src", "dst", "w3c_type"]
    assert rows(got.select(*key)) == rows(edges.select(*key))


def test_provenance_outputs_when_no_machine_is_fresh(spark, scratch):
    from tracegraph.plans.jobs import ProvenanceJob, read_outputs
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    job = ProvenanceJob(spark, data, since="2099-01-01 00:00:00")
    out = job.write_outputs(os.path.join(scratch, "empty"))
    for name in ("vertices", "edges", "rejects"):
        assert read_outputs(spark, out, name).count() == 0
