"""Passages that occur more than once in a corpus, found by difference-cover anchors."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracegraph.llm.words import mix, slices, span_hashes, split_words

WINDOW_WORDS = 35

# A difference cover: every difference modulo PERIOD is that of two members.
# So for any two positions there is a shift below PERIOD that takes both to
# cover positions.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)

# Keys a task remembers as already sent; only a saving, so it may be emptied.
REMEMBERED_KEYS = 1 << 20

# Windows travel together with their neighbours that hold the same least hash
# of this many words: equal windows agree on it, wherever they stand.
GUIDE_WORDS = 8


class _Seen:
    """Keys that one task has already sent, so that each is sent about once.

    An occurrence whose key the task has sent before is known to be repeated.
    Its row needs no partner and travels by its document, so no shuffle
    partition gets more than a few rows per task of a frequent passage.
    """

    def __init__(self):
        self.sent = np.zeros(0, np.uint64)

    def sort_out(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key whether to send it, and whether it is known to be repeated."""
        unique, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        before = np.isin(unique, self.sent, assume_unique=True)
        sends = np.zeros(len(keys), bool)
        sends[first[~before]] = True
        again = unique[(counts > 1) & ~before]
        if len(self.sent) + len(again) > REMEMBERED_KEYS:
            self.sent = np.zeros(0, np.uint64)
        self.sent = np.concatenate([self.sent, again])
        return sends, (before | (counts > 1))[inverse]


def _anchor_batches(window: int):
    """Hash the anchors of every text that has room for a window."""
    width = window - PERIOD + 1
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True

    def run(batches):
        seen = _Seen()
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            counts = np.diff(words.bounds)
            owner = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(owner)) - words.bounds[owner]
            starts = np.flatnonzero(cover[at % PERIOD] & (at + width <= counts[owner]) & (counts[owner] >= window))
            keys = span_hashes(words.hashes(), starts, starts + width)
            sends, known = seen.sort_out(keys)
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner[starts]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(sends, keys, mix(docs.view(np.uint64))).view(np.int64)), pa.array(docs),
                 pa.array(at[starts].astype(np.int32)), pa.array(known)], names=["key", "doc_id", "at", "known"])
    return run


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of values[i : i + width] for every i where it fits."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _window_batches(window: int):
    """Hash the windows that hold a repeated anchor at one of their first PERIOD starts, in runs of neighbours."""
    def run(batches):
        seen = _Seen()
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            counts = np.diff(words.bounds)
            owner = np.repeat(np.arange(len(counts)), counts)
            anchors = batch.column("anchors")
            marks = np.zeros(len(owner) + PERIOD + 1, np.int64)
            lists = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy(zero_copy_only=False))
            marks[words.bounds[lists] + anchors.flatten().to_numpy(zero_copy_only=False) + 1] = 1
            near = np.cumsum(marks)
            at = np.arange(len(owner))
            starts = np.flatnonzero((near[at + PERIOD] > near[at]) & (at - words.bounds[owner] + window <= counts[owner]))
            if not len(starts):
                continue
            hashes = words.hashes()
            keys = span_hashes(hashes, starts, starts + window)
            every = np.arange(len(hashes) - GUIDE_WORDS + 1)
            guides = _least_of(span_hashes(hashes, every, every + GUIDE_WORDS, which=1), window - GUIDE_WORDS + 1)[starts]
            sends, known = seen.sort_out(keys)
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner[starts]]
            guides = np.where(sends, guides, mix(docs.view(np.uint64)))
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(starts) != 1) | (np.diff(owner[starts]) != 0) | (guides[1:] != guides[:-1]) | (known[1:] != known[:-1])
            first = np.flatnonzero(new)
            runs = pa.ListArray.from_arrays(pa.array(np.append(first, len(starts)).astype(np.int32)),
                                            pa.array(np.where(sends, keys, 0).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(guides[first].view(np.int64)), pa.array(docs[first]),
                 pa.array((starts - words.bounds[owner[starts]])[first].astype(np.int32)), pa.array(known[first]), runs],
                names=["guide", "doc_id", "start", "known", "keys"])
    return run


def _repeated(occurrences: DataFrame, same: list[str], name: str) -> DataFrame:
    """Starts, per document, of the occurrences that are known to be repeated or share their key with another."""
    return (occurrences.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*same))).filter("known or n > 1")
            .groupBy("doc_id").agg(F.collect_list("at").alias(name)))


def _cleaned_batches(window: int):
    def run(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            starts = batch.column("windows")
            lists = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            begins = words.bounds[lists] + starts.flatten().to_numpy(zero_copy_only=False)
            n = len(words.starts)
            change = np.bincount(begins, minlength=n + 1)[: n + 1] - np.bincount(begins + window, minlength=n + 1)[: n + 1]
            keep = np.cumsum(change)[:n] == 0
            texts, removed = [], []
            raw = words.raw.tobytes()
            for i in range(batch.num_rows):
                low, high = words.bounds[i], words.bounds[i + 1]
                mine = np.flatnonzero(keep[low:high]) + low
                removed.append(high - low - len(mine))
                texts.append(b" ".join([raw[a:b] for a, b in zip(words.starts[mine].tolist(), words.ends[mine].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every word of a ``window``-word passage that also starts elsewhere.

    Returns doc_id, n_words, n_removed and text (the kept words, joined by one
    space), one row per input row. Every occurrence is removed, the first one
    too; windows are judged on the input, and may repeat within one document.
    A null text has no words. Documents shorter than the window keep all.
    Rows without a doc_id are left out; a repeated row repeats its passages.
    Other columns of ``docs`` are not read.

    Anchors, shorter windows that start at difference-cover positions, are
    hashed first. Two equal windows always share an anchor at the same
    distance from their starts, whatever their positions, so only windows
    around a repeated anchor are extended to full length, hashed and counted.
    No pairs of occurrences are formed.
    """
    if window < PERIOD + GUIDE_WORDS:
        raise ValueError(f"a window needs at least {PERIOD + GUIDE_WORDS} words")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).filter(F.col("doc_id").isNotNull())
    anchors = _repeated(docs.mapInArrow(_anchor_batches(window), "key bigint, doc_id bigint, at int, known boolean"), ["key"], "anchors")
    runs = (docs.join(anchors, "doc_id", "left").filter(F.col("anchors").isNotNull())
            .mapInArrow(_window_batches(window), "guide bigint, doc_id bigint, start int, known boolean, keys array<bigint>"))
    # Dealt out by guide, all windows with equal keys are in one partition already.
    found = (runs.repartition("guide").select("guide", "doc_id", "start", "known", F.posexplode("keys").alias("i", "key"))
             .withColumn("at", F.col("start") + F.col("i")))
    windows = _repeated(found, ["guide", "key"], "windows")
    return docs.join(windows, "doc_id", "left").mapInArrow(
        _cleaned_batches(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every row of the documents table, and a digest of what stays."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
