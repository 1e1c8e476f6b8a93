"""Mix sources to target weights by pivotal dependent rounding of copy numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracegraph.operators.components import cut

WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150
MOST_COPIES = 2
LEAF_ROWS = 512
ROOT_ORDERS = 16

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share_percent: int = SHARE_PERCENT,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, size): (source, source_size, target, n_rows).

    Sources in code-point order, null last, take the weights in turn. They
    share ``share_percent`` of all words by weight; no target exceeds
    ``most_copies`` times its source, and the excess is shared again by weight.

    With sources sorted by how soon they fill up, the level at which the rest
    share follows from running sums. The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most_copies)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    budget = F.sum("source_size").over(whole) * (share_percent / 100)
    levels = (totals.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)))
    # Counting a source as full too early only lowers the level, so the right one is the largest.
    level = F.max(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))).over(whole)
    return (levels.withColumn("shared", level)
            .select("source", "source_size", "n_rows",
                    F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target")))


def settle(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move chance between documents, two at a time, until at most one is not 0 or 1.

    Each step keeps the expected words of the pair and each document's own
    expected chance, so the sum of chance times size never changes.
    """
    chances, sizes = chances.tolist(), sizes.tolist()
    left = 0
    for right in range(1, len(chances)):
        p, q, ratio = chances[left], chances[right], sizes[left] / sizes[right]
        up, down = min(1 - p, q / ratio), min(p, (1 - q) / ratio)
        if up + down > 0:
            move = up if draws[right] * (up + down) < down else -down
            p, q = p + move, q - move * ratio
            p, q = (round(p) if abs(p - round(p)) < 1e-9 else p), (round(q) if abs(q - round(q)) < 1e-9 else q)
        chances[left], chances[right] = p, q
        if 0 < q < 1:
            left = right
    return np.array(chances, float)


def _settle_leaf(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
    return rows.assign(chance=settle(rows["chance"].to_numpy(), rows["size"].to_numpy(float), rows["draw"].to_numpy()))


def _settle_root(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle a source's last open documents in several random orders and keep the one that ends nearest."""
    rows = rows.sort_values(["draw", "doc_id", "size"])
    before, sizes, best = rows["chance"].to_numpy(), rows["size"].to_numpy(float), None
    random = np.random.default_rng(int(rows["draw"].iloc[0] * (1 << 30)))
    for _ in range(ROOT_ORDERS):
        order = random.permutation(len(rows))
        after = np.empty(len(rows))
        after[order] = settle(before[order], sizes[order], random.random(len(rows))).round()
        miss = abs(((after - before) * sizes).sum())
        if best is None or miss < best[0]:
            best = miss, after
    return rows.assign(chance=best[1])


def mix_sources(docs: DataFrame, seed: int = 0, weights=WEIGHTS, share_percent: int = SHARE_PERCENT,
                most_copies: int = MOST_COPIES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Copies of each of ``docs`` (doc_id, text, source) that bring every source near its target.

    Returns doc_id, size (words of the text; 0 for null), source_size, target,
    copies and taken (copies times size), one row per input row; the same
    input and seed give the same rows. Null is a source of its own. Documents
    without words are copied once. Other columns of ``docs`` are not read.

    Every document of a source expects target / source_size copies. The whole
    part is certain; the fractions are settled in pairs, within leaves of
    about ``leaf_rows`` rows. Each leaf passes on at most one open document,
    and the open ones meet again in groups of the same size. The last group of
    a source is settled in several random orders and the nearest result
    stays, so a source misses its target by half a document at most.
    """
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = cut(sized)
    targets = cut(source_targets(sized, weights, share_percent, most_copies))
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    leaves = F.greatest(F.lit(1), F.ceil(F.col("n_rows") / leaf_rows)).cast("bigint")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("whole", F.floor(expected + 1e-12).cast("int"))
            .withColumn("chance", F.greatest(F.lit(0.0), expected - F.col("whole")))
            .withColumn("draw", draw)
            .withColumn("leaf", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), leaves))
            .select("doc_id", "source", "size", "source_size", "target", "whole", "chance", "draw", "leaf"))
    most = targets.agg(F.max("n_rows")).first()[0] or 0
    open_rows, done = rows.filter("chance > 0"), rows.filter("chance = 0")
    while most > leaf_rows:
        settled = cut(open_rows.groupBy("source", "leaf").applyInPandas(_settle_leaf, open_rows.schema))
        done = done.unionByName(settled.filter("chance = 0 or chance = 1"))
        open_rows = settled.filter("chance > 0 and chance < 1").withColumn("leaf", F.floor(F.col("leaf") / leaf_rows))
        most = -(-most // leaf_rows)
    last = open_rows.groupBy("source").applyInPandas(_settle_root, open_rows.schema)
    return (done.unionByName(last).withColumn("copies", (F.col("whole") + F.col("chance")).cast("bigint"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every row of the documents table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("copies")
