"""Toxicity scores from subword embeddings averaged into a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm.words import slices, split_words

# Most labelled rows that training reads, for each of the two labels.
TRAINING_ROWS = 1500
SUBWORD_BYTES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 16

# The mean of fewer subwords than these would rest on one or two harmless words.
LEAST_SUBWORDS = 150
WARM_ROUNDS = 8
ROUNDS = 24

_MULTIPLIER = np.uint32(16777619)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass
class Subwords:
    """Subword buckets by byte position of a batch of texts, and the passages' bounds among the positions.

    ``ids`` has a row per position for each width; what would cross a word's
    end has the spare last bucket, whose weight is always 0. ``counts`` has
    the real subwords per passage.
    """

    ids: np.ndarray
    counts: np.ndarray
    passage_bounds: np.ndarray
    text_bounds: np.ndarray

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of each passage's subwords, filled up to LEAST_SUBWORDS with zeros."""
        values = weights[self.ids[0]]
        for row in self.ids[1:]:
            values += weights[row]
        sums = np.add.reduceat(np.append(values, np.float32(0)), self.passage_bounds[:-1])
        return np.where(self.counts > 0, sums, 0.0) / np.maximum(LEAST_SUBWORDS, self.counts)


def subwords(texts: pa.Array) -> Subwords:
    """Hash every run of SUBWORD_BYTES bytes that lies in one word, counting one space at either side of it.

    Bytes are compared with A-Z folded. A passage is PASSAGE_WORDS
    consecutive words of one text; a text without words has one empty passage.
    A word that repeats the one before it adds nothing.
    """
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = hashes[1:] == hashes[:-1]
    lengths = words.ends - words.starts
    # All words of all texts in one array, each as space + word + space.
    spans = np.cumsum(lengths + 2)
    size = int(spans[-1]) if len(spans) else 0
    padded = np.full(size + max(SUBWORD_BYTES), 32, np.uint32)
    at = np.arange(lengths.sum())
    before = np.cumsum(lengths) - lengths
    shift = np.repeat(words.starts - before, lengths)
    padded[at + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)] = _LOWER[words.raw[at + shift]]
    room = np.repeat(np.where(repeats, 0, spans), lengths + 2) - np.arange(size)
    ids = np.empty((len(SUBWORD_BYTES), size), np.int32)
    code = np.full(size, 2166136261, np.uint32)
    for width in range(1, max(SUBWORD_BYTES) + 1):
        code ^= padded[width - 1 : width - 1 + size]
        code *= _MULTIPLIER
        if width in SUBWORD_BYTES:
            row = ids[SUBWORD_BYTES.index(width)]
            row[:] = ((code ^ (code >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(14)
            row[room < width] = BUCKETS
    per_word = np.where(repeats, 0, sum(np.maximum(0, lengths + 3 - width) for width in SUBWORD_BYTES))
    counts = np.diff(words.bounds)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    text_bounds = np.concatenate([[0], np.cumsum(passages)])
    first = np.repeat(words.bounds[:-1], passages) + PASSAGE_WORDS * (np.arange(passages.sum()) - np.repeat(text_bounds[:-1], passages))
    first = np.append(first, len(lengths))
    return Subwords(ids, np.diff(np.concatenate([[0], np.cumsum(per_word)])[first]), np.concatenate([[0], spans])[first], text_bounds)


def joined(parts: list[Subwords]) -> Subwords:
    """The subwords of several batches as those of one."""
    def bounds(name: str) -> np.ndarray:
        ends = np.cumsum([0] + [getattr(p, name)[-1] for p in parts])
        return np.concatenate([[0]] + [getattr(p, name)[1:] + end for p, end in zip(parts, ends)])

    return Subwords(np.concatenate([p.ids for p in parts], axis=1), np.concatenate([p.counts for p in parts]),
                    bounds("passage_bounds"), bounds("text_bounds"))


def best_passages(scores: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Index of the highest-scoring passage of each text."""
    owner = np.repeat(np.arange(len(text_bounds) - 1), np.diff(text_bounds))
    order = np.lexsort((scores, owner))
    return order[text_bounds[1:] - 1]


@dataclass
class ToxicityModel:
    """What embeddings and softmax come to for a text: a weight per subword bucket, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity per text: that of its most toxic passage."""
        found = subwords(texts)
        logits = found.means(self.weights) + self.bias
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logits, found.text_bounds[:-1]), -30, 30)))


def train(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit subword embeddings and the softmax over their mean together, by AdaGrad.

    A label belongs to a whole text while a passage is what is scored. The
    first rounds take a random passage of each text; the later ones the
    passage that the model finds most toxic, which in a toxic text is the one
    that earned the label and in a clean text the hardest counterexample.
    """
    random = np.random.default_rng(seed)
    found = joined([subwords(texts.slice(i, 100)) for i in range(0, len(texts), 100)])
    embeddings = random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[BUCKETS] = 0
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    layer[:, 1] = random.normal(0, 0.1, DIMENSIONS)
    squares = [np.full_like(x, 1e-6) for x in (embeddings[:, 0], layer, bias)]
    targets = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    bounds, counts = found.text_bounds, np.diff(found.text_bounds)
    # Few examples are learned in smaller steps, so that they get enough of them.
    steps = max(1, len(counts) // 256, min(16, len(counts) // 8))
    for turn in range(ROUNDS):
        if turn < WARM_ROUNDS:
            chosen = bounds[:-1] + random.integers(0, counts)
        else:
            difference = embeddings @ (layer[:, 1] - layer[:, 0])
            chosen = best_passages(found.means(difference), bounds)
        for part in np.array_split(random.permutation(len(chosen)), steps):
            starts, ends = found.passage_bounds[chosen[part]], found.passage_bounds[chosen[part] + 1]
            spans = ends - starts
            places = np.arange(spans.sum()) + np.repeat(starts - (np.cumsum(spans) - spans), spans)
            ids = found.ids[:, places].ravel()
            owner = np.tile(np.repeat(np.arange(len(part)), spans), len(SUBWORD_BYTES))[ids < BUCKETS]
            ids = ids[ids < BUCKETS]
            used, place = np.unique(ids, return_inverse=True)
            shares = (1 / np.maximum(LEAST_SUBWORDS, found.counts[chosen[part]]))[owner]
            means = np.stack([np.bincount(owner, embeddings[ids, d] * shares, len(part)) for d in range(DIMENSIONS)], 1)
            logits = means @ layer + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            error = (chances / chances.sum(1, keepdims=True) - targets[part])
            back = error @ layer.T
            slopes = np.stack([np.bincount(place, back[owner, d] * shares, len(used)) for d in range(DIMENSIONS)], 1)
            squares[0][used] += (slopes ** 2).mean(1)
            embeddings[used] -= 0.3 * slopes / np.sqrt(squares[0][used])[:, None]
            for value, slope, square in ((layer, means.T @ error, squares[1]), (bias, error.sum(0), squares[2])):
                square += slope ** 2
                value -= 0.1 * slope / np.sqrt(square)
    return ToxicityModel((embeddings @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def training_rows(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows_per_label`` labelled texts of each label, chosen by a hash of their doc_id."""
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.col("doc_id"))
    chosen = [known.filter(F.col("toxic") == label).orderBy(order, "doc_id").limit(rows_per_label) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")


def _train_batches(batches):
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches).sort_by("doc_id")
        toxic = rows["toxic"].to_numpy()
        if len(np.unique(toxic)) == 2:
            model = train(rows["text"], toxic)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on the labelled texts among ``docs``. Without examples of both labels every score is 0.

    One task trains on the bounded sample, so the driver holds the model but no texts.
    """
    trained = training_rows(docs, labels, rows_per_label).repartition(1).mapInArrow(_train_batches, "weights binary, bias double").collect()
    if not trained:
        return ToxicityModel(np.zeros(BUCKETS + 1, np.float32), -30.0)
    return ToxicityModel(np.frombuffer(trained[0]["weights"], np.float32), trained[0]["bias"])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of ``docs`` (doc_id, text): doc_id, score (0 to 1) and predicted (1 from 0.5), one row per input row.

    The text alone decides. A null text counts as empty and gets the model's
    bias. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))],
                                             names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text and any other columns) without the rows that score 0.5 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: F.Column) -> F.Column:
    """True for the fifth of all documents whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of the documents table, learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
