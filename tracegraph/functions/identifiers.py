"""Binary identifiers of nodes, network packets and relations.

An identifier is base64 of a little-endian record. Each field is a byte range
(zero-based, end-exclusive), reversed and written as lower-case hex, two
digits per byte. Bytes past the end of a short key count as zero and bytes
past the last field are ignored. Everything here is a JVM column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegraph.functions.codec import base64_bytes

# Type tag of a network-packet node; any other value is an ordinary node.
NETWORK_PACKET_TAG = "2000000000100000"

# Field byte ranges, as (name, start, end).
OBJECT_FIELDS = [("type", 0, 8), ("id", 8, 16), ("boot_id", 16, 20),
                 ("machine_id", 20, 24), ("version", 24, 28)]
NETWORK_FIELDS = [("type", 0, 8), ("id", 8, 10), ("snd_ip", 10, 14), ("rcv_ip", 14, 18),
                  ("snd_port", 18, 20), ("rcv_port", 20, 22), ("protocol", 22, 23),
                  ("seq", 23, 27)]
RELATION_FIELDS = [("type", 0, 8), ("id", 8, 16), ("boot_id", 16, 20),
                   ("machine_id", 20, 24)]

# Shortest key, in bytes, that holds every field of a layout.
OBJECT_MIN_BYTES = 24
NETWORK_MIN_BYTES = 23
RELATION_MIN_BYTES = 20

_PADDED_BYTES = 32


def with_key_bytes(df: DataFrame, key_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_b`` (decoded key zero-padded to 32 bytes, null when the key
    is not base64) and ``<prefix>_n`` (decoded length).

    The key is decoded once, in its own projection, and every field is then a
    cheap slice of that column.
    """
    raw = f"{prefix}_raw"
    staged = df.withColumn(raw, base64_bytes(F.col(key_col)))
    return staged.select(
        "*", F.when(F.col(raw).isNotNull(), F.rpad(F.col(raw), _PADDED_BYTES, F.lit(bytes(1))))
        .alias(f"{prefix}_b"), F.length(F.col(raw)).alias(f"{prefix}_n")).drop(raw)


def hex_field(padded: Column, start: int, end: int) -> Column:
    """Bytes ``start..end`` of ``padded``, reversed, as lower-case hex."""
    reversed_bytes = F.concat(*[F.substring(padded, pos + 1, 1)
                                for pos in range(end - 1, start - 1, -1)])
    return F.lower(F.hex(reversed_bytes))


def type_tag(padded: Column) -> Column:
    return hex_field(padded, 0, 8)


def decoded_fields(padded: Column, layout, valid: Column, prefix: str = "",
                   rename: dict[str, str] | None = None) -> list[Column]:
    """One column per field of ``layout``, null where ``valid`` is false."""
    rename = rename or {}
    return [F.when(valid, hex_field(padded, start, end)).alias(prefix + rename.get(name, name))
            for name, start, end in layout]
