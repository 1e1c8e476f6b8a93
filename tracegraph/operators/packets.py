"""Decoding landed wire packets into PROV-JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegraph.functions.codec import decode_value

# Error names, in the order the envelope is unwrapped.
DECODE_ERRORS = ["bad_base64", "bad_zlib", "too_large", "bad_json"]


def decode_packets(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Add ``doc`` (the JSON text) and ``error`` (a decoding error name).

    One output row per input row. ``value`` is dropped unless ``keep_value``;
    every other column passes through. ``doc`` is null whenever ``error`` is set.
    """
    kept = [c for c in messages.columns if c != "value" or keep_value]
    decoded = messages.select(*kept, decode_value(F.col("value")).alias("_packet"))
    return decoded.select(*kept, F.col("_packet.doc").alias("doc"),
                          F.col("_packet.error").alias("error"))


def inflated_size(doc_col="doc"):
    """UTF-8 byte length of a decoded document."""
    return F.octet_length(F.col(doc_col))
