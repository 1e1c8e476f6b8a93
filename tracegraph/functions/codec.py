"""Wire envelope: standard base64 of one zlib stream of a UTF-8 JSON object.

Base64 is checked and decoded in the JVM. Inflating has no built-in Spark
expression, so it runs in one pandas UDF, which also checks that the text is
exactly one JSON object. Packets inflate to many times their size, so the
texts leave the UDF in parts of bounded size, however many packets come in at once.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest inflated packet accepted, in bytes; larger ones are 'too_large'.
MAX_INFLATED_BYTES = 4 * 1024 * 1024

# Inflated text, in characters, that a Python worker gathers before it hands it on.
PART_CHARACTERS = 4 * 1024 * 1024

# Standard alphabet with '=' padding only at the end; the length check below
# completes the test. A single character class keeps the JVM regex linear.
_BASE64_SHAPE = r"^[A-Za-z0-9+/]*={0,2}\z"


def is_standard_base64(col: Column) -> Column:
    """True when ``col`` is padded standard base64 (no spaces or line breaks)."""
    return (col.isNotNull() & col.rlike(_BASE64_SHAPE)
            & ((F.length(col) % 4) == 0))


def base64_bytes(col: Column) -> Column:
    """Decoded bytes of padded standard base64, or null."""
    return F.when(is_standard_base64(col), F.try_to_binary(col, F.lit("base64")))


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_TOKEN = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?'
                    r"|true|false|null|[\[\]{},:]|[ \t\n\r]++")


def json_tokens(text: str):
    """The tokens of a JSON text but for white space; ValueError at anything else."""
    at = 0
    while at < len(text):
        found = _TOKEN.match(text, at)
        if found is None:
            raise ValueError(f"not JSON at {at}")
        at = found.end()
        if found[0][0] not in " \t\n\r":
            yield found[0]


def _check_nested(text: str) -> None:
    """Raise ValueError unless ``text`` is one JSON object, however deeply nested."""
    closers: list[str] = []
    # What may come next: a value, a key, the colon after a key, or what follows a value.
    wanted, may_close = "value", False
    for token in json_tokens(text):
        first = token[0]
        if first in "}]" and closers and closers[-1] == first and (may_close or wanted == "next"):
            closers.pop()
            wanted, may_close = "next", False
        elif wanted == "value" and first in "{[" and (closers or (first == "{" and not may_close)):
            closers.append("}" if first == "{" else "]")
            wanted, may_close = ("key" if first == "{" else "value"), True
        elif wanted == "value" and first not in "}],:" and closers:
            wanted, may_close = "next", False
        elif wanted == "key" and first == '"':
            wanted, may_close = ":", False
        elif wanted == first == ":":
            wanted = "value"
        elif wanted == "next" and first == "," and closers:
            wanted = "key" if closers[-1] == "}" else "value"
        else:
            raise ValueError(f"unexpected {token[:20]}")
    if closers or wanted != "next":
        raise ValueError("incomplete")


def inflate_document(data: bytes | None, limit: int = MAX_INFLATED_BYTES):
    """Return ``(text, error)`` for the decoded bytes of one packet."""
    if data is None:
        return None, "bad_base64"
    stream = zlib.decompressobj()
    try:
        out = stream.decompress(data, limit + 1)
    except zlib.error:
        return None, "bad_zlib"
    if len(out) > limit:
        return None, "too_large"
    if not stream.eof:
        return None, "bad_zlib"
    text = out.decode("utf-8", "replace")
    try:
        try:
            # Numbers stay text: their value doesn't matter here, and long ones take long to convert.
            is_object = isinstance(json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant), dict)
        except RecursionError:
            _check_nested(text)
            is_object = True
    except ValueError:
        is_object = False
    return (text, None) if is_object else (None, "bad_json")


# Within these sizes Spark reads any number and any nesting.
LONGEST_NUMBER = 900
DEEPEST_NESTING = 400

# Documents nest sections, records and attributes, whose values lie at this depth.
_ATTRIBUTE_DEPTH = 3


def _short_number(token: str) -> str:
    """A number that Spark can read: integers with all digits, as text; others rounded to double precision."""
    if len(token) <= LONGEST_NUMBER:
        return token
    return f'"{token}"' if token.lstrip("-").isdigit() else json.dumps(max(-1.7976931348623157e308, min(1.7976931348623157e308, float(token))))


def within_limits(text: str) -> str:
    """A valid document as Spark can read it, with extreme attribute values replaced by their JSON text.

    An extreme value holds a number or nesting beyond the limits. Under a
    ``prov:`` key, where only strings are valid, it becomes 0.
    """
    out: list[str] = []
    value: list[str] = []
    depth = deepest = 0
    key = last = ""
    extreme = False
    for token in json_tokens(text):
        inside = depth > _ATTRIBUTE_DEPTH
        if token in ("{", "["):
            depth += 1
            deepest = max(deepest, depth)
        elif token in ("}", "]"):
            depth -= 1
        elif token == ":" and depth == _ATTRIBUTE_DEPTH:
            key = last
        elif token[0] in "-0123456789" and len(token) > LONGEST_NUMBER:
            extreme = True
        last = token
        if inside or depth > _ATTRIBUTE_DEPTH:
            value.append(token)
            if depth > _ATTRIBUTE_DEPTH:
                continue
            token = "".join(value)
            if extreme or deepest > DEEPEST_NESTING:
                token = "0" if key.startswith('"prov:') else json.dumps(token, ensure_ascii=False)
            value, deepest = [], 0
        elif extreme:
            token = "0" if key.startswith('"prov:') and depth == _ATTRIBUTE_DEPTH else _short_number(token)
        extreme = False
        out.append(token)
    return "".join(out)


def in_parts(batches: Iterator[pd.Series], change) -> Iterator[list]:
    """``change`` of every value in order, as lists that end once their texts reach PART_CHARACTERS.

    ``change`` returns a tuple whose first item is a text or None.
    """
    for values in batches:
        part, size = [], 0
        for value in values:
            part.append(change(value))
            size += len(part[-1][0] or "")
            if size >= PART_CHARACTERS:
                yield part
                part, size = [], 0
        if part:
            yield part


@F.pandas_udf(T.StringType())
def _within_limits_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in in_parts(batches, lambda text: (None if text is None else within_limits(text),)):
        yield pd.Series([text for text, in part], dtype=object)


# For the few documents that Spark cannot read as they are; every other row passes a null.
within_limits_udf = _within_limits_batches.asNondeterministic()

PACKET_TYPE = T.StructType([T.StructField("doc", T.StringType()),
                            T.StructField("error", T.StringType())])


@F.pandas_udf(PACKET_TYPE)
def _inflate_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for part in in_parts(batches, inflate_document):
        yield pd.DataFrame(part, columns=["doc", "error"], dtype=object)


# Marked nondeterministic so Catalyst never copies the call into a pushed-down
# filter, which would inflate every packet twice.
inflate_udf = _inflate_batches.asNondeterministic()


def decode_value(value: Column) -> Column:
    """Struct ``(doc, error)`` for a wire-packet column."""
    return inflate_udf(base64_bytes(value))
