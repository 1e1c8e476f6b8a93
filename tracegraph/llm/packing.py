"""Pack token sequences by the binary digits of each document's length."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm.words import slices

MOST_TOKENS = 2048
END_ID = 1
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
END_OF_TEXT = ("<|endoftext|>", 50256)

# Runs of white space from this length on are cut before their last character,
# where tokens end anyway: the encoder's pattern runs out of stack on longer ones.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def load_encoding(rank_file: str):
    """The byte-level BPE of a rank file: one base64 token and its id per line."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict([END_OF_TEXT]))


def token_ids(encoding, text: str) -> list[int]:
    """Token ids of a whole text, however long its runs of white space are."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:
        cuts = [run.end() - 1 for run in LONG_SPACE.finditer(text)
                if run.end() < len(text) and not text.startswith(END_OF_TEXT[0], run.end())]
        parts = zip([0, *cuts], [*cuts, len(text)])
        return [i for start, end in parts for i in encoding.encode(text[start:end], allowed_special="all")]


def piece_lengths(n: int, most: int) -> list[int]:
    """Powers of two that add up to n, the largest first, none above ``most`` (a power of two)."""
    return [most] * (n // most) + [1 << bit for bit in range(most.bit_length() - 2, -1, -1) if n % most >> bit & 1]


def _piece_batches(rank_file: str, most: int, end_id: int):
    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in slices(batches, "text"):
            out = {"doc_id": [], "start": [], "length": [], "token_ids": [], "doc_tokens": []}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = token_ids(encoding, text or "")
                ids.append(end_id)
                data, start = np.array(ids, "<u4").tobytes(), 0
                for length in piece_lengths(len(ids), most):
                    for name, value in zip(out, (doc_id, start, length, data[4 * start : 4 * (start + length)], len(ids))):
                        out[name].append(value)
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[n], pa.binary() if n == "token_ids" else pa.int64()) for n in out], names=list(out))
    return run


def pack(docs: DataFrame, rank_file: str, most: int = MOST_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut the tokens of each of ``docs`` (doc_id, text) into sequences of power-of-two length.

    A document's tokens, then ``end_id``, are split into pieces of ``most``
    tokens and one piece for each binary digit of the rest. Each piece is a
    sequence of its own, so no sequence crosses documents and none is padded.
    Sequences of equal length belong together in a batch: write the result
    with ``partitionBy("length")`` to bucket them.

    Returns doc_id, start, length, token_ids (binary, little-endian unsigned
    32-bit), doc_tokens, sequence_id (unique within one result) and offset
    (0). A null or empty text is the end id alone; repeated rows are packed
    again. Other columns of ``docs`` are not read, and nothing is shuffled.
    """
    if most & (most - 1) or most < 1:
        raise ValueError("the longest sequence must be a power of two")
    pieces = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _piece_batches(rank_file, most, end_id),
        "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of every row of the documents table, with a checksum of their tokens."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
