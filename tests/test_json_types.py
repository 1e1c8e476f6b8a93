"""JSON strings are told from objects and numbers. The documents are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tracegraph.operators.machines import parse_machines
from tracegraph.operators.records import members, records


def packets(spark, *docs):
    return spark.createDataFrame([("m", d) for d in docs], "machine_id string, doc string").select(
        "machine_id", "doc", F.lit(None).cast("string").alias("error"))


def reasons(spark, *docs):
    return {r["record_key"]: r["reason"] for r in records(packets(spark, *docs)).collect()}


def test_strings_with_object_text_are_no_objects(spark):
    record = r'{\"prov:type\":\"task\",\"a\":\"b\"}'
    got = reasons(
        spark,
        r'{"entity":"{\"k1\":{\"prov:type\":\"t\",\"a\":1}}"}',
        '{"activity":{"k2":"' + record + '","k3":{"prov:type":"task","a":"b"}}}',
        '{"activity":{"k4":" ' + record + r'","k5":"{\"prov:type\":\"t\",\"a\":1}"}}')
    assert got == {"k3": None}


def test_text_of_a_string_member_is_unchanged(spark):
    rows = members(packets(spark, r'{"entity":{"k1":"{\"a\":1}","k2":{"a":"{x}"},"k3":"\\n","k4":"plain","k5":null}}')).collect()
    assert {r["record_key"]: r["record_text"] for r in rows} == {
        "k1": '{"a":1}', "k2": '{"a":"{x}"}', "k3": "\\n", "k4": "plain", "k5": None}
    assert [r["record_key"] for r in rows if r["rec"] is not None] == ["k2"]


@pytest.mark.parametrize("record, reason", [
    ('{"prov:type":5,"cf:x":{"prov:type":"a"}}', "not_string"),
    ('{"prov:type":"a","prov:type":5,"cf:x":1}', "not_string"),
    ('{"prov:type":5,"prov:type":"5","cf:x":1}', None),
    ('{"prov:type":"true","cf:x":1}', None),
    ('{"prov:type":{"a":1},"cf:x":1}', "not_string"),
    (r'{"prov:type":"{\"a\":1}","cf:x":"say \"prov:type\":5"}', None),
])
def test_type_must_be_a_string(spark, record, reason):
    assert reasons(spark, '{"entity":{"k":' + record + "}}") == {"k": reason}


def test_endpoints_must_be_strings(spark):
    got = reasons(spark, '{"used":{"a":{"prov:entity":12,"prov:activity":"x","prov:type":"read","n":1},'
                         '"b":{"prov:entity":"12","prov:activity":"x","prov:type":"read","n":1}}}')
    assert got == {"a": "not_string", "b": None}


def test_announcement_needs_objects(spark):
    docs = packets(spark, r'{"entity":"{\"7\":{\"cf:date\":\"2026:3:4T1:2:3\"}}"}',
                   r'{"entity":{"8":"{\"cf:date\":\"2026:3:4T1:2:3\"}"}}', '{"entity":{"9":{"cf:date":"2026:3:4T1:2:3"}}}',
                   '{"entity":{"10":{"cf:date":"2026:3:4T1:2:60"}}}', r'{"entity":{"11":{"cf:date":"2026:3:4T1:2:3\n"}}}')
    parsed = parse_machines(docs.select(F.lit("t").alias("topic"), F.current_timestamp().alias("received_at"), "doc", "error"))
    assert sorted((r["machine_id"] or "", r["error"] or "") for r in parsed.collect()) == [
        ("", "missing_machine"), ("10", "bad_date"), ("11", "bad_date"), ("8", "bad_date"), ("9", "")]
