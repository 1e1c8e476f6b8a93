"""Exact similarity join of texts on word shingles, with adaptive multi-match prefixes.

Order the shingles of a text from rare to frequent. Two texts that are alike
enough share one of their first few shingles, and with m - 1 more shingles on
both sides, m of them. Texts whose first shingles are frequent elsewhere get
a longer prefix and so have to share more before they are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm.sketches import PARITY_WORDS, may_reach, parities, set_sums, shingle_sets
from tracegraph.llm.words import slices
from tracegraph.operators.components import component_labels, cut

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90

# Most shared shingles that a prefix may ask for, and the cost of comparing two texts over that of a shared shingle.
MOST_MATCHES = 8
COMPARISON_COST = 20

# Rows of texts to read that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

# Texts hashed at once. Hashing takes some 60 times their size, and a worker keeps the memory that it once took.
SLICE_BYTES = 1 << 19

# Frequencies are counted per cell of a hash of the shingle, in so many blocks of so many cells.
BLOCKS, BLOCK_CELLS = 64, 1 << 14
_CELL_BITS = (BLOCKS * BLOCK_CELLS).bit_length() - 1


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _count_batches(batches):
    counts = np.zeros(BLOCKS * BLOCK_CELLS, np.int64)
    for batch in batches:
        for part in slices([batch], "text", SLICE_BYTES):
            counts += np.bincount(_cells(shingle_sets(part.column("text"), SHINGLE_WORDS)[0]), minlength=len(counts))
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in counts.reshape(BLOCKS, -1)])],
                                         names=["block", "counts"])


def _sum_batches(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                     names=["block", "counts"])


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many texts of ``docs`` have a shingle in each cell. The table has one size for any corpus (8 MB)."""
    schema = "block int, counts binary"
    totals = docs.select("text").mapInArrow(_count_batches, schema).repartition(BLOCKS, "block").mapInArrow(_sum_batches, schema)
    frequencies = np.zeros((BLOCKS, BLOCK_CELLS), np.int64)
    for row in totals.collect():
        frequencies[row.block] = np.frombuffer(row.counts, np.int64)
    return frequencies.ravel()


def prefixes(hashes: np.ndarray, offsets: np.ndarray, frequencies: np.ndarray, percent: int):
    """The prefix of each set: (elements, offsets, base lengths, matches).

    The base length is what one shared element takes; a set that asks for m
    matches has m - 1 elements more. Of 1 to MOST_MATCHES, m is what costs
    least: every occurrence of the prefix elsewhere is met once, and at most
    one in m of them leads to a comparison.
    """
    sizes = np.diff(offsets)
    frequency = frequencies[_cells(hashes)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, frequency, owner))
    met = np.concatenate([[0], np.cumsum(frequency[order] - 1)])
    # Sets that are alike enough share this many elements.
    overlap = -(-sizes * percent // 100)
    base = sizes - overlap + (sizes > 0)
    matches, least = np.minimum(sizes, 1), np.full(len(sizes), np.inf)
    for m in range(1, MOST_MATCHES + 1):
        fits = overlap >= m
        ends = offsets[:-1] + np.where(fits, base + m - 1, 0)
        cost = np.where(fits, (met[ends] - met[offsets[:-1]]) * (1 + COMPARISON_COST / m), np.inf)
        matches[cost < least] = m
        least = np.minimum(least, cost)
    lengths = base + np.maximum(matches - 1, 0)
    ends = np.cumsum(lengths)
    taken = np.repeat(offsets[:-1] - (ends - lengths), lengths) + np.arange(lengths.sum())
    return hashes[order][taken], np.concatenate([[0], ends]), base, matches


def _record_batches(frequencies, percent: int):
    def run(batches):
        for batch in batches:
            for part in slices([batch], "text", SLICE_BYTES):
                hashes, offsets = shingle_sets(part.column("text"), SHINGLE_WORDS)
                elements, ends, base, matches = prefixes(hashes, offsets, frequencies.value, percent)
                words = parities(hashes, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), *map(pa.array, set_sums(hashes, offsets)), pa.array(base), pa.array(matches),
                     pa.StructArray.from_arrays([pa.array(words[:, i]) for i in range(PARITY_WORDS)], names=[f"p{i}" for i in range(PARITY_WORDS)]),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(elements.view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "base", "matches", "parity", "prefix"])
    return run


def _set_batches(batches):
    for batch in batches:
        for part in slices([batch], "text", SLICE_BYTES):
            hashes, offsets = shingle_sets(part.column("text"), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, set_sums(hashes, offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                names=["set_a", "set_b", "shingles"])


def _confirmed(candidates: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The candidates (a, b) whose full sets reach the similarity. Only their texts are read as a whole."""
    candidates = cut(candidates)
    ends = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = cut(nodes.join(ends, "node").select("node", "set_a", "set_b", F.struct("doc_id").alias("row")))
    rows = wanted.select("row").distinct()
    if wanted.count() <= BROADCAST_ROWS:
        rows, wanted = F.broadcast(rows), F.broadcast(wanted)
    # Both joins below read the one shuffle that drops repeated rows.
    sets = (docs.withColumn("row", F.struct("doc_id")).join(rows, "row", "left_semi").select("text")
            .mapInArrow(_set_batches, "set_a bigint, set_b bigint, shingles array<bigint>")
            .join(wanted, ["set_a", "set_b"]).select("node", "shingles").dropDuplicates(["node"]))
    for end in "ab":
        candidates = candidates.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    return (candidates.withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
            .filter(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b"))


def _with_component(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` with the component of their node; without labels, each node is its own."""
    if labels is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _placed(postings: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Postings with the component of their node, without elements whose nodes are all in one component."""
    placed = _with_component(postings, labels)
    open_elements = (placed.groupBy("element").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .filter("low < high").select("element"))
    return placed.join(open_elements, "element", "left_semi")


def _from_centres(postings: DataFrame, percent: int) -> DataFrame:
    """Candidates between one node of each element and all others. The centre is the node with the fewest elements of its own."""
    centres = postings.groupBy("element").agg(F.min(F.struct("own", "node", "n_shingles", "parity")).alias("centre"))
    others = F.struct("b.own", "b.node") > F.struct("centre.own", "centre.node")
    return (postings.alias("b").join(centres, "element").filter(others & may_reach(percent, "centre", "b"))
            .select(F.col("centre.node").alias("a"), F.col("b.node").alias("b")).distinct())


def _multi_matches(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of unlinked nodes that share as many elements of their prefixes as both ask for."""
    matches = F.least("a.matches", "b.matches")
    alike: Column = ((F.col("a.element") == F.col("b.element")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
                     & (F.greatest("a.level", "b.level") <= matches) & may_reach(percent, "a", "b"))
    return (placed.alias("a").join(placed.alias("b"), alike).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), matches.alias("matches"))
            .groupBy("a", "b", "matches").agg(F.count(F.lit(1)).alias("n")).filter("n >= matches").select("a", "b"))


def similar_texts(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose three-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id (the smallest doc_id reachable
    over links), one row per input row. No link is missed.

    Texts with the same set are one node. First, one node of each shared
    prefix element is compared with all others, which gathers groups of copies
    without pairing them. Then the nodes that are still apart are joined by
    their multi-match prefixes; a pair is dropped within the join if sizes or
    parities show that it is too different.

    A null or empty text, or one of white space only, has no shingles and is
    linked with nothing. Rows are told apart by their text, so rows may repeat
    a doc_id. Those without one can link others; their component_id is null
    if no row of it has a doc_id. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(docs))
    parity = ", ".join(f"p{i}: bigint" for i in range(PARITY_WORDS))
    records = cut(docs.mapInArrow(_record_batches(frequencies, percent), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                                  f"base bigint, matches bigint, parity struct<{parity}>, prefix array<bigint>"))
    fields = ["doc_id", "n_shingles", "base", "matches", "parity", "prefix"]
    nodes = cut(records.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct(*fields)).alias("one"), F.min("doc_id").alias("least_id"))
                .select("set_a", "set_b", "one.*", "least_id").withColumn("node", F.monotonically_increasing_id()))

    spread = nodes.select("node", "base", F.posexplode("prefix").alias("at", "element"))
    shared = spread.groupBy("element").agg(F.count(F.lit(1)).alias("sharers")).filter("sharers > 1")
    met = cut(spread.join(shared, "element")
              .select("element", "node", "sharers", F.greatest(F.lit(1), F.col("at") - F.col("base") + 2).alias("level")))
    own = met.groupBy("node").agg(F.count(F.lit(1)).alias("met"))
    traits = nodes.join(own, "node").select("node", "n_shingles", "matches", "parity", (F.size("prefix") - F.col("met")).alias("own"))
    postings = cut(met.join(traits, "node"))

    links = cut(_confirmed(_from_centres(postings, percent), docs, nodes, percent))
    labels = None if links.isEmpty() else component_labels(links)
    # The centre of an element has met all its nodes, so one that only two share has nothing left to compare.
    apart = _placed(postings.filter("sharers > 2"), labels)
    found = cut(_confirmed(_multi_matches(apart, percent), docs, nodes, percent))
    if not found.isEmpty():
        labels = component_labels(links.unionByName(found))

    groups = _with_component(nodes.select("set_a", "set_b", "least_id", "node"), labels)
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = cut(groups.join(least, "component").select("set_a", "set_b", "component_id"))
    return (records.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of similar texts of every row of the documents table."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
