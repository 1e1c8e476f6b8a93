"""The extraction jobs against the plain-Python oracle, on whole small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import Oracle, decode, is_announcement, read_messages
from tracegraph.plans import queries as Q

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data_dir(request.param)
    return folder, Oracle(folder)


def _ts(v):
    return None if v is None else v.replace(tzinfo=None) if v.tzinfo is None else v


def _naive(v):
    import datetime as dt
    if v is None:
        return None
    if v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def test_decode_packets(spark, case):
    folder, _ = case
    rows = read_messages(folder)
    expected = Counter((r["topic"], decode(r["value"])[1], decode(r["value"])[0]) for r in rows)
    got = Counter((r["topic"], r["error"], r["doc"]) for r in Q.decode_packets(spark, folder).collect())
    assert got == expected


def test_scans(spark, case):
    folder, oracle = case
    ann = Q.scan_announcements(spark, folder).count()
    assert ann == sum(1 for r in oracle.rows if is_announcement(r["topic"]))
    prov = Counter(r["machine_id"] for r in Q.scan_provenance(spark, folder).collect())
    assert prov == Counter(r["machine_id"] for r in oracle.provenance)


def test_parse_and_discover(spark, case):
    folder, oracle = case
    got = Counter((r["topic"], r["machine_id"], _naive(r["announced_at"]), r["error"])
                  for r in Q.parse_machines(spark, folder).collect())
    expected = Counter((p["topic"], p["machine_id"], _naive(p["announced_at"]), p["error"])
                       for p in oracle.parsed)
    assert got == expected
    disc = {r["machine_id"]: (_naive(r["first_fresh_at"]), r["n_fresh"])
            for r in Q.discover_machines(spark, folder).collect()}
    assert disc == {k: (_naive(v[0]), v[1]) for k, v in oracle.fresh.items()}
    assert Q.route_provenance(spark, folder).count() == len(oracle.routed)


def _attrs(m):
    return tuple(sorted((m or {}).items()))


def test_vertices_edges_rejects(spark, case):
    folder, oracle = case
    v = Counter((r["machine_id"], _naive(r["received_at"]), r["id"], r["section"], r["w3c_type"],
                 _attrs(r["attributes"])) for r in Q.fresh_machine_vertices(spark, folder).collect())
    assert v == Counter((m, _naive(t), *rest) for m, t, *rest in oracle.vertices)
    e = Counter((r["machine_id"], _naive(r["received_at"]), r["edge_id"], r["section"], r["src"],
                 r["dst"], r["w3c_type"], _attrs(r["attributes"]))
                for r in Q.fresh_machine_edges(spark, folder).collect())
    assert e == Counter((m, _naive(t), *rest) for m, t, *rest in oracle.edges)
    rej = Counter((r["machine_id"], r["section"], r["record_key"], r["reason"])
                  for r in Q.validate_records(spark, folder).collect())
    assert rej == Counter(x for x in oracle.rejects if x[1] is not None)


def test_counts_laws(spark, case):
    folder, oracle = case
    counts = Q.edge_type_counts_per_machine(spark, folder)
    assert counts.agg(F.sum("n_edges")).first()[0] in (len(oracle.edges), None if not oracle.edges else -1)
    expected = Counter((m, t) for m, _, _, _, _, _, t, _ in oracle.edges)
    assert {(r["machine_id"], r["w3c_type"]): r["n_edges"] for r in counts.collect()} == dict(expected)
    env = Q.envelope_error_report(spark, folder).agg(F.sum("n_messages")).first()[0]
    assert env == len(oracle.rows)
