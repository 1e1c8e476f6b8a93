"""Envelope, date and identifier rules on small inputs built here."""

import base64
import datetime as dt
import json
import zlib

import pytest
from pyspark.sql import functions as F

from tracegraph.functions.codec import MAX_INFLATED_BYTES, PART_CHARACTERS, in_parts, inflate_document
from tracegraph.functions.timeparse import parse_announcement_date
from tracegraph.operators.packets import decode_packets


def pack(obj) -> str:
    return base64.b64encode(zlib.compress(json.dumps(obj).encode())).decode()


# Identifier vectors: two keys with known fields, and synthetic ones with the
# largest unsigned values, a network packet and a relation.
VECTORS = {
    "A": ("AQAAAAAAAEBWpAEAAAAAAP2S3vK12+s85QAAAAAAAAA=",
          ["4000000000000001", "000000000001a456", "f2de92fd", "3cebdbb5", "000000e5"]),
    "B": ("AEAAAAAAACBjpAEAAAAAAP2S3vK12+s8AAAAAAAAAAA=",
          ["2000000000004000", "000000000001a463", "f2de92fd", "3cebdbb5", "00000000"]),
    "X": ("AQAAAAAAAED///////////2S3vK12+s8/////wAAAAA=",
          ["4000000000000001", "ffffffffffffffff", "f2de92fd", "3cebdbb5", "ffffffff"]),
}
NETWORK = ("AAAQAAAAACA0EgEAAAoCAKjAUMO7AQbvvq3eAAAAAAA=",
           ["2000000000100000", "1234", "0a000001", "c0a80002", "c350", "01bb", "06", "deadbeef"])
RELATION = ("AQAAAAAAAICKWQAAAAAAAP2S3vK12+s8AAAAAAAAAAA=",
            ["8000000000000001", "000000000000598a", "f2de92fd", "3cebdbb5"])


def test_inflate_rules():
    good = zlib.compress(b'{"a": 1}')
    assert inflate_document(good) == ('{"a": 1}', None)
    assert inflate_document(good + b"trailing")[1] is None
    assert inflate_document(good[:-3])[1] == "bad_zlib"
    assert inflate_document(b"")[1] == "bad_zlib"
    assert inflate_document(None)[1] == "bad_base64"
    gz = zlib.compressobj(wbits=31)
    assert inflate_document(gz.compress(b"{}") + gz.flush())[1] == "bad_zlib"
    raw = zlib.compressobj(wbits=-15)
    assert inflate_document(raw.compress(b"{}") + raw.flush())[1] == "bad_zlib"
    assert inflate_document(zlib.compress(b"[1]"))[1] == "bad_json"
    assert inflate_document(zlib.compress(b'{"a":'))[1] == "bad_json"
    assert inflate_document(zlib.compress(b'{"a":1} x'))[1] == "bad_json"
    assert inflate_document(zlib.compress(b'{"a":NaN}'))[1] == "bad_json"
    big = b'{"a":"' + b"x" * MAX_INFLATED_BYTES + b'"}'
    assert inflate_document(zlib.compress(big))[1] == "too_large"
    latin = inflate_document(zlib.compress('{"a":"caf\xe9"}'.encode("latin-1")))
    assert latin[1] is None and "�" in latin[0]


def test_decode_packets_base64_rules(spark):
    doc = pack({"a": 1})
    values = [doc, " " + doc, doc[:20] + "\n" + doc[20:], doc.replace("+", "-"), None, "",
              '{"a": 1}', doc.rstrip("=")]
    df = spark.createDataFrame([(f"t/{i}", v) for i, v in enumerate(values)], "topic string, value string")
    got = {r["topic"]: r["error"] for r in decode_packets(df).collect()}
    assert got["t/0"] is None
    assert got["t/1"] == got["t/2"] == got["t/4"] == got["t/6"] == "bad_base64"
    assert got["t/5"] == "bad_zlib"
    if "+" in doc:
        assert got["t/3"] == "bad_base64"
    if doc.endswith("="):
        assert got["t/7"] == "bad_base64"


def test_announcement_dates(spark):
    texts = ["2017:2:9T1:2:3", "2017:02:09T10:11:12", "2017-02-09T10:11:12", "2017:13:01T00:00:00",
             "2017:02:31T00:00:00", "2017:02:09T10:11:12x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_announcement_date(F.col("t"))).collect()]
    utc = dt.timezone.utc
    assert got[0].replace(tzinfo=utc) == dt.datetime(2017, 2, 9, 1, 2, 3, tzinfo=utc)
    assert got[1].replace(tzinfo=utc) == dt.datetime(2017, 2, 9, 10, 11, 12, tzinfo=utc)
    assert got[2:] == [None] * 5


def test_inflated_packets_leave_in_parts(spark):
    packets = [pack({"n": i, "text": "x" * (PART_CHARACTERS // 3)}) for i in range(10)] + ["?"]
    parts = list(in_parts([[base64.b64decode(p) for p in packets[:10]]], inflate_document))
    assert [len(part) for part in parts] == [3, 3, 3, 1]
    df = spark.createDataFrame(list(enumerate(packets)), "n int, value string").coalesce(1)
    found = {r["n"]: (r["error"], r["doc"] and json.loads(r["doc"])["n"]) for r in decode_packets(df).collect()}
    assert found == {i: (None, i) for i in range(10)} | {10: ("bad_base64", None)}
