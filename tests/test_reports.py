"""Reports against direct Python computations over the oracle's rows."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import Oracle, decode, read_messages
from tracegraph.plans import queries as Q

UTC = dt.timezone.utc


def naive(v):
    if v is None:
        return None
    return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, Oracle(folder)


def dimension(o):
    best = {}
    for m, at, k, sec, typ, attrs in o.vertices:
        rank = (at is not None, naive(at) or dt.datetime.min, tuple(sorted(attrs)), typ, sec)
        cur = best.get((m, k))
        times = [naive(at)] if at is not None else []
        if cur is None:
            best[(m, k)] = [rank, sec, typ, dict(attrs), times, 1]
        else:
            if rank > cur[0]:
                cur[0:4] = [rank, sec, typ, dict(attrs)]
            cur[4] += times
            cur[5] += 1
    return {key: (v[1], v[2], v[3], min(v[4]) if v[4] else None, max(v[4]) if v[4] else None, v[5])
            for key, v in best.items()}


def test_dangling_and_flows(spark, case):
    folder, o = case
    declared = {(m, k) for m, _, k, *_ in o.vertices}
    occ = Counter((m, k, s, d) for m, _, k, _, s, d, _, _ in o.edges)
    expected = {}
    for (m, k, s, d), n in occ.items():
        ms, md = (m, s) not in declared, (m, d) not in declared
        if ms or md:
            expected[(m, k, s, d)] = ("both" if ms and md else "src" if ms else "dst", n)
    got = {(r["machine_id"], r["edge_id"], r["src"], r["dst"]): (r["missing"], r["n_occurrences"])
           for r in Q.dangling_edges(spark, folder).collect()}
    assert got == expected
    writes, reads = defaultdict(set), defaultdict(set)
    for m, _, k, sec, s, d, t, _ in o.edges:
        if sec == "wasGeneratedBy":
            writes[(m, d, s)].add(k)
        if sec == "used":
            reads[(m, s, d)].add(k)
    exp_flow = {}
    for (m, ent, w), wk in writes.items():
        for (m2, ent2, rd), rk in reads.items():
            if m2 == m and ent2 == ent and w != rd:
                exp_flow[(m, w, ent, rd)] = (len(wk), len(rk))
    got = {(r["machine_id"], r["writer"], r["entity"], r["reader"]): (r["n_writes"], r["n_reads"])
           for r in Q.file_flows_between_tasks(spark, folder).collect()}
    assert got == exp_flow


def test_record_reports(spark, case):
    folder, o = case
    attrs = Counter()
    for m, _, k, sec, _, a in o.vertices:
        for key, val in a:
            attrs[(m, "vertex", sec, k, key, val)] += 1
    for m, _, k, sec, _, _, _, a in o.edges:
        for key, val in a:
            attrs[(m, "edge", sec, k, key, val)] += 1
    got = Counter((r["machine_id"], r["kind"], r["section"], r["record_key"], r["key"], r["value"])
                  for r in Q.record_attributes(spark, folder).collect())
    assert got == attrs
    stats = defaultdict(lambda: [0, set(), set()])
    for (m, kind, sec, _, key, val), n in attrs.items():
        s = stats[(kind, sec, key)]
        s[0] += n
        s[1].add(val)
        s[2].add(m)
    got = {(r["kind"], r["section"], r["key"]): (r["n_occurrences"], r["n_distinct_values"], r["n_machines"])
           for r in Q.attribute_key_stats(spark, folder).collect()}
    assert got == {k: (a, len(b), len(c)) for k, (a, b, c) in stats.items()}
    rej = Counter((m, sec, reason) for m, sec, _, reason in o.rejects if sec is not None)
    got = {(r["machine_id"], r["section"], r["reason"]): r["n_records"]
           for r in Q.reject_reason_counts(spark, folder).collect()}
    assert got == dict(rej)
    vt = defaultdict(lambda: [0, set()])
    for m, _, k, sec, typ, _ in o.vertices:
        vt[(m, sec, typ)][0] += 1
        vt[(m, sec, typ)][1].add(k)
    got = {(r["machine_id"], r["section"], r["w3c_type"]): (r["n_records"], r["n_distinct"])
           for r in Q.vertex_type_counts_per_machine(spark, folder).collect()}
    assert got == {k: (a, len(b)) for k, (a, b) in vt.items()}


def test_machine_reports(spark, case):
    folder, o = case
    got = {r["machine_id"]: r for r in Q.machine_activity_summary(spark, folder).collect()}
    assert set(got) == set(o.fresh)
    for m, r in got.items():
        routed = [x for x in o.routed if x["machine_id"] == m]
        assert r["n_messages"] == len(routed)
        assert r["n_bad_packets"] == sum(1 for x in routed if decode(x["value"])[1])
        assert r["n_vertices"] == sum(1 for v in o.vertices if v[0] == m)
        assert r["n_edges"] == sum(1 for e in o.edges if e[0] == m)
        assert r["n_rejects"] == sum(1 for x in o.rejects if x[0] == m and x[1] is not None)
    stats = {r["machine_id"]: r for r in Q.edges_per_packet_stats(spark, folder).collect()}
    for m, r in stats.items():
        assert r["total_edges"] == sum(1 for e in o.edges if e[0] == m)
        assert r["n_packets"] == sum(1 for x in o.routed if x["machine_id"] == m
                                     and decode(x["value"])[1] is None)
    un = {r["machine_id"]: (r["status"], r["n_messages"])
          for r in Q.unrouted_provenance(spark, folder).collect()}
    valid = {p["machine_id"] for p in o.parsed if p["error"] is None}
    failed = {p["machine_id"] for p in o.parsed if p["error"] is not None and p["machine_id"]}
    expected = {}
    for x in o.provenance:
        m = x["machine_id"]
        if m in o.fresh:
            continue
        status = "stale" if m in valid else "failed" if m in failed else "unannounced"
        expected[m] = (status, expected.get(m, (None, 0))[1] + 1)
    assert un == expected


def test_envelope_and_hourly(spark, case):
    folder, o = case
    rows = read_messages(folder)
    env = Counter()
    chars = Counter()
    for r in rows:
        out = decode(r["value"])[1] or "ok"
        env[(r["topic"], out)] += 1
        chars[(r["topic"], out)] += len(r["value"] or "")
    got = {(r["topic"], r["outcome"]): (r["n_messages"], r["n_chars"])
           for r in Q.envelope_error_report(spark, folder).collect()}
    assert got == {k: (n, chars[k]) for k, n in env.items()}
    hourly = defaultdict(lambda: [0, 0, 0, 0])
    for x in o.provenance:
        at = naive(x["received_at"])
        h = at.replace(minute=0, second=0, microsecond=0) if at else None
        doc, err = decode(x["value"])
        g = hourly[(x["machine_id"], h)]
        g[0] += 1
        g[1] += len(x["value"] or "")
        g[2] += 1 if err else 0
        g[3] += len(doc.encode()) if doc else 0
    got = {(r["machine_id"], naive(r["hour"])): list(r)[2:]
           for r in Q.packets_per_machine_hour(spark, folder).collect()}
    assert got == {k: v for k, v in hourly.items()}


def test_expected_result_sql(spark, case):
    folder, _ = case
    con = duckdb.connect()
    con.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{folder}/messages.parquet')")
    for sql, fn in ((Q.SCAN_ANNOUNCEMENTS_SQL, Q.scan_announcements),
                    (Q.SCAN_PROVENANCE_SQL, Q.scan_provenance),
                    (Q.DEDUPE_MESSAGES_SQL, Q.dedupe_messages)):
        expected = Counter(tuple(naive(v) if isinstance(v, dt.datetime) else v for v in row)
                           for row in con.execute(sql).fetchall())
        got = Counter(tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r)
                      for r in fn(spark, folder).collect())
        assert got == expected


def test_approximate_and_sampled(spark, case):
    folder, o = case
    keys = defaultdict(set)
    for m, at, k, *_ in o.vertices:
        keys[(m, naive(at).date() if at else None)].add(k)
    for m, at, _, _, s, d, _, _ in o.edges:
        keys[(m, naive(at).date() if at else None)].update((s, d))
    got = {(r["machine_id"], r["day"]): r["est_distinct"]
           for r in Q.approx_distinct_vertices_per_machine(spark, folder).collect()}
    assert set(got) == set(keys)
    for k, v in keys.items():
        exact = len(v)
        if exact < 100:
            assert got[k] == exact
        else:
            assert abs(got[k] - exact) <= 0.05 * exact
    n = len(o.edges)
    sample = Q.sample_edges(spark, folder)
    c = sample.count()
    assert abs(c - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5
    assert Q.sample_edges(spark, folder).count() == c
    sizes = defaultdict(list)
    for x in o.routed:
        doc, err = decode(x["value"])
        if err is None:
            sizes[x["machine_id"]].append(len(doc.encode()))
    for r in Q.approx_inflated_size_quantiles(spark, folder).collect():
        s = sorted(sizes[r["machine_id"]])
        assert r["n"] == len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in s
            lo, hi = s.index(v), len(s) - 1 - s[::-1].index(v)
            target = q * len(s)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else 1e9) <= 0.01 * len(s) + 1
