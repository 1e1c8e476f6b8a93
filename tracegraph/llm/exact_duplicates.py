"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.functions.staging import materialize
from tracegraph.operators.components import cut

CHUNK_CHARS = 1 << 20

# Two primes below 2**31, so a product of residues fits a signed 64-bit
# integer, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1234567891, 987654323)

_SPACES = " \t\n\x0b\x0c\r"
_BLOCK = 1 << 16


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.ones(_BLOCK + 1, np.uint64)
    for i in range(1, len(out)):
        out[i] = int(out[i - 1]) * base % prime
    return out


def fingerprint(data: bytes, powers: np.ndarray, prime: int) -> tuple[int, int]:
    """Polynomial of ``data`` (first byte highest) modulo ``prime``, and base**len(data): what joining needs."""
    value, shift = 0, 1
    raw = np.frombuffer(data, np.uint8)
    for start in range(0, len(raw), _BLOCK):
        block = raw[start : start + _BLOCK].astype(np.uint64) + np.uint64(1)
        step = int(powers[len(block)])
        part = int((block * powers[len(block) - 1 :: -1][: len(block)]).sum() % np.uint64(prime))
        value, shift = (value * step + part) % prime, shift * step % prime
    return value, shift


def _fingerprint_batches(batches):
    tables = [(_powers(base, prime), prime) for base, prime in zip(BASES, PRIMES)]
    for batch in batches:
        chunks = [x.encode() for x in batch.column("chunk").to_pylist()]
        columns = [batch.column(c) for c in ("row", "doc_id", "n_chars", "text_sha256", "at")]
        for powers, prime in tables:
            pairs = [fingerprint(x, powers, prime) for x in chunks]
            columns += [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)]
        columns.append(pa.array([len(x) for x in chunks], pa.int64()))
        yield pa.RecordBatch.from_arrays(columns, names=[
            "row", "doc_id", "n_chars", "text_sha256", "at", "hash_a", "shift_a", "hash_b", "shift_b", "n_bytes"])


def _chunks(docs: DataFrame, chunk_chars: int) -> DataFrame:
    """Chunks (at, chunk) of every text without its white space."""
    bare = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _SPACES, "")
    docs = materialize(docs.select("*", bare.alias("bare")))
    count = F.greatest(F.lit(1), F.ceil(F.length("bare") / chunk_chars)).cast("int")
    return (docs.withColumn("at", F.explode(F.sequence(F.lit(0), count - 1)))
            .withColumn("chunk", F.expr(f"substring(bare, at * {chunk_chars} + 1, {chunk_chars})")))


def _joined(which: int) -> F.Column:
    """Fingerprint of a text from those of its chunks, in order: shift what came before, add the next."""
    name, prime = "ab"[which], PRIMES[which]
    return F.aggregate("parts", F.lit(0).cast("bigint"),
                       lambda value, part: (value * part[f"shift_{name}"] + part[f"hash_{name}"]) % prime)


def exact_duplicates(docs: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose texts are equal once white space is deleted.

    White space is space, tab, line feed, vertical tab, form feed and carriage
    return; a null text counts as empty, and all empty texts are equal. Of each
    group the text with the most code points stays, then the smallest doc_id.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256 (of the text without white space). Of rows that repeat one
    doc_id and text, only one is kept. Rows without a doc_id lose to any other
    row. Other columns of ``docs`` are not read.

    Long texts are cut into chunks that are fingerprinted apart and joined by
    length-shifted arithmetic. Texts with equal fingerprints are then compared
    chunk by chunk: a chunk position whose smallest and largest text differ
    shows a false match. Minimum and maximum are pre-aggregated, so a group of
    any size is never gathered. A group with a false match is split by the
    texts' digests.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bare = F.translate(F.coalesce("text", F.lit("")), _SPACES, "")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text",
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"), F.sha2(bare, 256).alias("text_sha256"))
    parts = _chunks(rows, chunk_chars).select(
        "row", "doc_id", "n_chars", "text_sha256", "at", "chunk").mapInArrow(
        _fingerprint_batches, "row bigint, doc_id bigint, n_chars bigint, text_sha256 string, at int, "
        "hash_a bigint, shift_a bigint, hash_b bigint, shift_b bigint, n_bytes bigint")
    prints = cut(parts.groupBy("row", "doc_id", "n_chars", "text_sha256").agg(
        F.sort_array(F.collect_list(F.struct("at", "hash_a", "shift_a", "hash_b", "shift_b"))).alias("parts"),
        F.sum("n_bytes").alias("n_bytes"))
        .select("row", "doc_id", "n_chars", "text_sha256", "n_bytes", _joined(0).alias("print_a"), _joined(1).alias("print_b")))

    key = ["print_a", "print_b", "n_bytes"]
    repeated = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    suspects = prints.join(repeated, key).select("doc_id", *key).distinct()
    differing = cut(_chunks(docs.join(suspects, "doc_id"), chunk_chars).groupBy(*key, "at")
                    .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                    .filter("low <> high").select(*key).distinct().withColumn("split", F.lit(True)))
    prints = (prints.join(differing, key, "left")
              .withColumn("part", F.when(F.col("split"), F.col("text_sha256")).otherwise(F.lit(""))))

    key = [*key, "part"]
    best = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = cut(prints.groupBy(*key).agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")))
    return (prints.join(groups, key)
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every row of the documents table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
