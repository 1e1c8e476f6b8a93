"""Turn a documents table into packed training sequences.

Each stage takes the documents that its predecessor left and works on all of
them: toxic texts go, one text of each group of exact and then of near
duplicates stays, sources are mixed to their target weights, and what is left
is cut into token sequences. Every stage but the last returns the columns of
the documents table.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from tracegraph.session import scratch_path


# Texts whose shingle sets are this alike count as near duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labels table does not find toxic. A null text counts as empty."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The longest original of each group of texts that are equal but for white space.

    A row that repeats a doc_id goes too, and so does one without a doc_id.
    """
    kept = exact_duplicates.exact_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs, NEAR_PERCENT).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many copies of each document, none included, as bring its source near its target."""
    copies = mixing.mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("mix_copies"))
    mixed = docs.join(copies.withColumnRenamed("doc_id", "mix_id"), F.col("doc_id") == F.col("mix_id"))
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, none across two documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
