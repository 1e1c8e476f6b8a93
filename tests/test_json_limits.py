"""Extreme but valid documents give their records. The documents are made up for the tests."""

import base64
import json
import time
import zlib

import pytest
from pyspark.sql import functions as F

from tracegraph.functions.codec import inflate_document, within_limits
from tracegraph.operators.machines import parse_machines
from tracegraph.operators.packets import decode_packets
from tracegraph.operators.records import records

DEEP = "[" * 20000 + "]" * 20000


def decoded(spark, *docs):
    values = [("m", None, base64.b64encode(zlib.compress(d.encode())).decode()) for d in docs]
    return decode_packets(spark.createDataFrame(values, "machine_id string, received_at timestamp, value string"))


def test_extreme_attributes_keep_their_packet(spark):
    extremes = {"long": "9" * 5000, "negative": "-" + "8" * 1100, "fraction": "0." + "3" * 1100, "deep": DEEP, "less": "[" * 1100 + "1" + "]" * 1100,
                "list": "[1, " + "7" * 2000 + "]", "plain": "1.50"}
    docs = ['{"prefix":{"x":%s},"entity":{"%s":{"prov:type":"file", "cf:x": %s},"other":{"prov:type":"file","cf:y":"a b"}}}' % (DEEP, k, v)
            for k, v in extremes.items()]
    got = {r["record_key"]: r for r in records(decoded(spark, *docs)).filter("record_key <> 'other'").collect()}
    assert {k: r["attributes"]["cf:x"] for k, r in got.items()} == extremes | {
        "fraction": "0.3333333333333333", "list": extremes["list"].replace(" ", ""), "plain": "1.5"}
    assert {r["reason"] for r in got.values()} == {None}
    assert records(decoded(spark, *docs)).count() == 2 * len(docs)


def test_extreme_values_are_no_strings(spark):
    docs = ['{"activity":{"a":{"prov:type":%s,"cf:x":1},"b":%s,"c":{"prov:type":"task","cf:x":1}}}' % (v, v) for v in ("5" * 1200, DEEP)]
    got = sorted((r["record_key"], r["reason"]) for r in records(decoded(spark, *docs)).na.fill("", ["reason"]).collect())
    assert got == [("a", "not_string"), ("a", "not_string"), ("c", ""), ("c", "")]


def test_announcement_with_an_extreme_value(spark):
    frame = decoded(spark, '{"entity":{"7":{"cf:date":"2026:3:4T1:2:3","x":%s}}}' % DEEP).withColumn("topic", F.lit("t"))
    assert [(r["machine_id"], r["error"]) for r in parse_machines(frame).collect()] == [("7", None)]


@pytest.mark.parametrize("text, valid", [
    ('{"a":%s}', True), ('{"a":[%s,{"b":{}}, "x\\n", -1.5e3, true]}', True), ("%s", False), ('{"a":%s', False), ('{"a":%s,}', False),
    ('{"a":%s}{}', False), ('{"a":%s]', False), ('{"a" %s}', False), ('{"a":[%s,]}', False), ('{"a":01,"b":%s}', False), ("{%s:1}", False)])
def test_deeply_nested_text_is_checked_like_any_other(text, valid):
    for inner in ("[1]", "[" * 200000 + "1" + "]" * 200000):
        assert inflate_document(zlib.compress((text % inner).encode()))[1] == (None if valid else "bad_json")


def test_documents_within_limits_keep_their_meaning():
    text = '{"entity": {"k": {"a": [1, {"b": "c, d"}], "e": "\\u00e9 \\" :", "f": -1.5}}, "x": [[[[1]]]], "y": 2}'
    assert json.loads(within_limits(text)) == json.loads(text)


def test_repeated_keys_take_no_longer(spark):
    def seconds(last_key):
        members = ",".join(f'"k{i}":{{"prov:type":"file","n":{i}}}' for i in range(20000))
        frame = decoded(spark, '{"entity":{%s,"%s":{"prov:type":"task","n":"last"}}}' % (members, last_key))
        start = time.monotonic()
        rows = {r["record_key"]: r["w3c_type"] for r in records(frame).select("record_key", "w3c_type").collect()}
        return time.monotonic() - start, rows

    seconds("warm up")
    plain, rows = seconds("new")
    assert len(rows) == 20001
    repeated, rows = seconds("k7")
    assert len(rows) == 20000 and rows["k7"] == "task"
    assert repeated < 5 * plain + 5
