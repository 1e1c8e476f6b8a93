"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm.sketches import PARITY_WORDS, band_keys, may_reach, one_permutation_sketches, parities, set_sums, shingle_sets
from tracegraph.llm.words import slices
from tracegraph.operators.components import component_labels, cut, cut_round

BINS = 512
ROWS_PER_BAND = 8
SIMILARITY_PERCENT = 85

# Stars that a bucket proposes in one round.
CENTRES = 3


def _sketch_batches(batches):
    for batch in slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        keys = np.zeros((len(sizes), BINS // ROWS_PER_BAND), np.uint64)
        some = sizes > 0
        if some.any():
            keys[some] = band_keys(one_permutation_sketches(hashes, np.append(offsets[:-1][some], offsets[-1]), BINS),
                                   ROWS_PER_BAND)
        odd = parities(hashes, offsets)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), keys.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *map(pa.array, set_sums(hashes, offsets)),
             pa.StructArray.from_arrays([pa.array(odd[:, i]) for i in range(PARITY_WORDS)], names=[f"p{i}" for i in range(PARITY_WORDS)]),
             bands.cast(pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "parity", "bands"])


def _set_batches(batches):
    for batch in slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["node", "shingles"])


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) whose full shingle sets reach the similarity."""
    def side(end: str) -> DataFrame:
        return sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}"))

    shared, total = F.col("shared"), F.size("set_a") + F.size("set_b")
    return (candidates.join(side("a"), "a").join(side("b"), "b")
            .filter(100 * F.least(F.size("set_a"), F.size("set_b")) >= percent * F.greatest(F.size("set_a"), F.size("set_b")))
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
            .filter(100 * shared >= percent * (total - shared)).select("a", "b"))


def _stars(placed: DataFrame, turn: int) -> DataFrame:
    """Candidates (a, b) between the round's centres and the other members of each bucket that holds several components.

    The smallest node is the first round's first centre; all others are drawn.
    """
    orders = [F.xxhash64("node", F.lit(turn * CENTRES + i)) if turn + i else F.col("node") for i in range(CENTRES)]
    centres = (placed.groupBy("bucket")
               .agg(F.array(*[F.min(F.struct(order.alias("order"), "node", "component")) for order in orders]).alias("centres"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("bucket", F.explode("centres").alias("centre"))
               .select("bucket", F.col("centre.node").alias("a"), F.col("centre.component").alias("home")))
    return (placed.join(centres, "bucket").filter(F.col("component") != F.col("home"))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())


def _extended(labels: DataFrame | None, found: DataFrame) -> DataFrame:
    """``labels`` (node, component) once the links ``found`` (a, b) have joined components. Only these components are searched."""
    if labels is None:
        return component_labels(found)
    for end in ("a", "b"):
        found = (found.join(labels.withColumnRenamed("node", end), end, "left")
                 .withColumn(end, F.coalesce("component", end)).drop("component"))
    joined = component_labels(found)
    nodes = labels.unionByName(joined.select("node", F.col("node").alias("component"))).distinct()
    return cut_round(nodes.join(joined.select(F.col("node").alias("component"), F.col("component").alias("least")), "component", "left")
                     .select("node", F.coalesce("least", "component").alias("component")))


def _open_pairs(placed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that share a bucket of ``placed`` (bucket, node, component) but no component and may be alike.

    Sizes and parities of the sets are compared within the join, so nodes that
    only share a template are not paired. Only nodes outside a bucket's largest
    component meet the other members, so a large group of linked nodes is not
    joined with itself.
    """
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
               .filter("components > 1").select("bucket", F.col("largest.component").alias("home")))
    members = cut(placed.join(largest, "bucket").join(nodes.select("node", "n_shingles", "parity"), "node"))
    a, b = members.alias("a"), members.filter(F.col("component") != F.col("home")).alias("b")
    apart = ((F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
             & ((F.col("a.component") == F.col("a.home")) | (F.col("a.node") < F.col("b.node"))))
    return (a.join(b, apart & may_reach(percent, "a", "b"))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (doc_id = component_id), one row per input row.

    Documents with the same shingle set become one node. Each node's
    one-permutation sketch is cut into bands, and nodes that agree on a band
    share a bucket. A bucket proposes ``CENTRES`` stars, each a centre linked to
    every other member, so candidates grow with the members and not with their
    pairs. Every candidate is confirmed on the full sets. Further rounds draw
    other centres in buckets that still hold several components. Once a round finds no link,
    all pairs that still share a bucket but no component are compared, unless
    sizes or parities show that they differ too much. So two nodes of one
    bucket are never left apart unseen.

    A null or empty text, or one of white space only, has no shingles and is
    linked with nothing. Repeated rows share a doc_id and so a component.
    Rows without a doc_id come back with a null component and kept null.
    Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut(docs.mapInArrow(
        _sketch_batches, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
        f"parity struct<{', '.join(f'p{i}: bigint' for i in range(PARITY_WORDS))}>, bands array<bigint>"))
    nodes = cut(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                .agg(F.min(F.struct("doc_id", "n_shingles", "parity", "bands")).alias("least"))
                .select("set_a", "set_b", F.col("least.doc_id").alias("node"), "least.n_shingles", "least.parity", "least.bands"))
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = cut(banded.join(shared, "bucket"))
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = cut(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_set_batches, "node bigint, shingles array<bigint>")
               .dropDuplicates(["node"]))

    labels = None
    turn = 0
    settled = False
    while not settled:
        if labels is None:
            placed = members.withColumn("component", F.col("node"))
        else:
            placed = (members.join(labels, "node", "left")
                      .withColumn("component", F.coalesce("component", "node")))
        found = cut_round(_confirmed(_stars(placed, turn), sets, percent))
        if found.isEmpty():
            settled = True
            found = cut_round(_confirmed(_open_pairs(placed, nodes, percent), sets, percent))
            if found.isEmpty():
                break
        labels = _extended(labels, found)
        turn += 1

    groups = nodes.select("set_a", "set_b", "node")
    groups = (groups.withColumn("component", F.col("node")) if labels is None else
              groups.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = cut(groups.select("set_a", "set_b", "component"))
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every row of the documents table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
