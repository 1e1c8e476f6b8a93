"""What each text filter removes, and what it would remove in any other order.

One pass of a byte transducer over the UTF-8 text counts everything the
filters ask for. Each text then is one string of the filters it fails, so
every order of the filters follows from the counts of those strings.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm.words import mix, slices, text_bytes
from tracegraph.operators.components import cut

# A few words, much repetition, many capitals, symbols of markup or code, and a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"

SLICE_BYTES = 1 << 19
# Longer words are hashed and compared one by one.
LONG_WORD = 64

# What the transducer does at each byte. The first flag is its next state, inside a word or outside.
INSIDE, CAPITAL, CONTINUED, SYMBOL = 1, 2, 4, 8
_ACTIONS = np.array([INSIDE * (b not in b" \t\n\x0b\x0c\r") | CAPITAL * (65 <= b <= 90) | CONTINUED * (128 <= b < 192)
                     | SYMBOL * (b in SYMBOLS) for b in range(256)], np.uint8)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class _Spans:
    """Byte spans of words, each with the text that owns it."""

    def __init__(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray):
        self.raw, self.starts, self.lengths, self.owner = raw, starts, lengths, owner
        # The eight bytes from any position on, as one number.
        padded = np.concatenate([raw, np.zeros(8, np.uint8)])
        self._eights = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))

    def _eight(self, words: np.ndarray, at: int) -> np.ndarray:
        return self._eights[self.starts[words] + at] & _MASKS[np.minimum(self.lengths[words] - at, 8)]

    def _bytes(self, word: int) -> bytes:
        return self.raw[self.starts[word] : self.starts[word] + self.lengths[word]].tobytes()

    def hashes(self) -> np.ndarray:
        """A hash per span, of its bytes and owner."""
        found = mix(self.owner.astype(np.uint64) << np.uint64(32) | self.lengths.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        left = np.arange(len(found))
        for at in range(0, LONG_WORD, 8):
            found[left] = mix(found[left] ^ self._eight(left, at))
            left = left[self.lengths[left] > at + 8]
        for word in left:
            found[word] ^= np.uint64(int.from_bytes(hashlib.blake2b(self._bytes(word), digest_size=8).digest(), "little"))
        return found

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the spans a[i] and b[i] have one owner and the same bytes."""
        same = (a == b) | (self.owner[a] == self.owner[b]) & (self.lengths[a] == self.lengths[b])
        left = np.flatnonzero(same & (a != b))
        for at in range(0, LONG_WORD, 8):
            match = self._eight(a[left], at) == self._eight(b[left], at)
            same[left[~match]] = False
            left = left[match]
            left = left[self.lengths[a[left]] > at + 8]
        for i in left:
            same[i] = self._bytes(a[i]) == self._bytes(b[i])
        return same

    def firsts(self) -> np.ndarray:
        """One span for each distinct word of each owner, by insertion into an open hash table.

        A word that meets a taken slot is compared with the word there, byte
        by byte: equal ones are repeats, others move on to the next slot.
        """
        size = 1 << (2 * len(self.starts) + 1).bit_length()
        table = np.full(size, -1, np.int64)
        slots = (self.hashes() & np.uint64(size - 1)).astype(np.int64)
        waiting, firsts = np.arange(len(slots)), []
        while len(waiting):
            wanted = slots[waiting]
            free = table[wanted] < 0
            table[wanted[free]] = waiting[free]
            holder = table[wanted]
            firsts.append(waiting[holder == waiting])
            waiting = waiting[~self.equal(holder, waiting)]
            slots[waiting] = (slots[waiting] + 1) & (size - 1)
        return np.concatenate([np.zeros(0, np.int64), *firsts])


def scan_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, distinct_words, capitals (A-Z), n_chars (code points) and symbols. Null counts as empty."""
    raw, offsets = text_bytes(texts)
    actions = _ACTIONS[raw]

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = actions & INSIDE
    # Every text starts outside a word, and its end closes one.
    was_inside = np.concatenate([[False], inside[:-1]])
    was_inside[offsets] = False
    goes_on = np.concatenate([inside[1:], [False]])
    goes_on[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~was_inside)
    ends = np.flatnonzero(inside & ~goes_on) + 1
    words = per_text(starts)
    spans = _Spans(raw, starts, ends - starts, np.repeat(np.arange(len(words)), words))
    return {"words": words,
            "distinct_words": np.bincount(spans.owner[spans.firsts()], minlength=len(words)),
            "capitals": per_text(np.flatnonzero(actions & CAPITAL)),
            "n_chars": np.diff(offsets) - per_text(np.flatnonzero(actions & CONTINUED)),
            "symbols": per_text(np.flatnonzero(actions & SYMBOL))}


COUNTS = ["words", "distinct_words", "capitals", "n_chars", "symbols"]


def _scan_batches(batches):
    for batch in slices(batches, "text", SLICE_BYTES):
        counts = scan_texts(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "part", "digest")] + [pa.array(counts[c], pa.int64()) for c in COUNTS],
            names=["doc_id", "part", "digest", *COUNTS])


def failed_filters(docs: DataFrame) -> DataFrame:
    """The letters of the filters that each of ``docs`` (doc_id, text, lang) fails: (doc_id, part, fails).

    A: under 100 words. B: under 80 distinct words in 100. C: over 10 capitals
    (A-Z) in 100 code points. D: a symbol of ``#$%&*|``. E: the text equals
    that of a smaller doc_id anywhere in the table. ``part`` is the language.

    A null text or language counts as empty. An empty text fails A, and E if
    it isn't the first one. Rows without a doc_id, and repeated rows of the
    smallest doc_id, do not fail E. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    facts = cut(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                            F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
                .mapInArrow(_scan_batches, "doc_id bigint, part string, digest binary, " + ", ".join(f"{c} bigint" for c in COUNTS)))
    # Joined by doc_id, so that many copies of one text do not meet in one task.
    originals = (facts.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                 .withColumn("original", F.lit(True)))
    fails = F.concat(
        F.when(F.col("words") < LEAST_WORDS, "A").otherwise(""),
        F.when(100 * F.col("distinct_words") < LEAST_DISTINCT_PERCENT * F.col("words"), "B").otherwise(""),
        F.when(100 * F.col("capitals") > MOST_CAPITAL_PERCENT * F.col("n_chars"), "C").otherwise(""),
        F.when(F.col("symbols") > 0, "D").otherwise(""),
        F.when(F.col("doc_id").isNotNull() & F.col("original").isNull(), "E").otherwise(""))
    return facts.join(originals, ["doc_id", "digest"], "left").select("doc_id", "part", fails.alias("fails"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every place of every order, per language of ``docs``.

    Returns part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost and shapley, one row for each part, order and step.
    ``redundant`` counts texts that the step's filter would remove had an
    earlier one not done so, ``unique_fails`` those that fail no other filter.
    ``shapley`` is what the filter removes, summed over all orders.

    ``labels`` (doc_id, quality, toxic) may cover some texts, or repeat a
    doc_id; then any row with the label counts. An empty table gives no rows.
    """
    marks = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
             .groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic")))
    # At most 32 rows per part from here on.
    tally = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    orders = F.array(*[F.lit("".join(order)) for order in itertools.permutations(FILTERS)])
    steps = (tally.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("failing", F.expr("instr(fails, substring(filter_order, step, 1)) > 0"))
             .withColumn("gone", F.expr("translate(left(filter_order, step - 1), fails, '') <> left(filter_order, step - 1)")))

    def total(condition: str, column: str = "n"):
        return F.sum(F.when(F.expr(condition), F.expr(column)).otherwise(0)).cast("bigint")

    return steps.groupBy("part", "filter_order", "step").agg(
        total("not failing and not gone").alias("kept"),
        total("failing and not gone").alias("removed"),
        total("failing and gone").alias("redundant"),
        total("failing and length(fails) = 1").alias("unique_fails"),
        total("failing and not gone", "good").alias("good_lost"),
        total("failing and not gone", "toxic").alias("toxic_lost"),
        # Of the filters that a text fails, each comes first in the same number of orders.
        total("failing", "n * 120 div length(fails)").alias("shapley"))


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the documents table, with the labels table."""
    return filter_audit(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
