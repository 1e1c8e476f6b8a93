"""Incident reports, machine-hour features and the models."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import Oracle
from tracegraph.plans import models as M
from tracegraph.plans import queries as Q

UTC = dt.timezone.utc


def naive(v):
    if v is None:
        return None
    return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    incidents = pq.read_table(f"{folder}/incidents.parquet").to_pylist()
    return folder, Oracle(folder), incidents


def test_incident_flow_summary(spark, case):
    folder, o, incidents = case
    seen = {(i["incident_id"], i["machine_id"], i["opened_at"], i["closed_at"], i["label"])
            for i in incidents}
    expected = Counter()
    for iid, m, opened, closed, label in seen:
        for em, at, _, _, _, _, t, _ in o.edges:
            if em == m and at is not None and opened <= at and (closed is None or at < closed):
                expected[(iid, label, t)] += 1
    got = {(r["incident_id"], r["label"], r["w3c_type"]): r["n_edges"]
           for r in Q.incident_flow_summary(spark, folder).collect()}
    assert got == dict(expected)


def test_machine_hour_features(spark, case):
    folder, o, incidents = case
    per = defaultdict(Counter)
    for m, at, _, _, _, _, t, _ in o.edges:
        if at is not None:
            h = naive(at).replace(minute=0, second=0, microsecond=0)
            per[(m, h)][t] += 1
    labels = {}
    for (m, h), _ in per.items():
        found = set()
        for i in incidents:
            if i["machine_id"] != m:
                continue
            opened, closed = naive(i["opened_at"]), naive(i["closed_at"])
            if opened < h + dt.timedelta(hours=1) and (closed is None or closed > h) and (
                    closed is None or closed > opened):
                found.add(i["label"].strip().lower())
        labels[(m, h)] = "intrusion" if "intrusion" in found else "benign" if "benign" in found else None
    got = {(r["machine_id"], naive(r["hour"])): (r["n_edges"], dict(r["type_counts"]), r["label"])
           for r in M.machine_hour_features(spark, folder).collect()}
    assert got == {k: (sum(c.values()), dict(c), labels[k]) for k, c in per.items()}


def test_classifier_scores_every_hour(spark, case):
    folder, _, _ = case
    feats = M.machine_hour_features(spark, folder)
    scores = M.intrusion_window_classifier(spark, folder).collect()
    assert len(scores) == feats.count()
    assert all(0.0 <= r["score"] <= 1.0 for r in scores)
    labels = {(r["machine_id"], r["hour"]): r["label"] for r in feats.collect()}
    held = [(r["score"], labels[(r["machine_id"], r["hour"])]) for r in scores
            if int(r["machine_id"]) % 5 == 0 and labels[(r["machine_id"], r["hour"])]]
    pos = [s for s, label in held if label == "intrusion"]
    neg = [s for s, label in held if label == "benign"]
    if len(pos) >= 10 and len(neg) >= 10:
        auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert auc >= 0.75


def test_anomaly_and_clusters(spark, case):
    folder, _, _ = case
    anomaly = M.flow_pattern_anomaly(spark, folder).collect()
    assert all(r["score"] is None or 0.0 <= r["score"] <= 1.0 + 1e-9 for r in anomaly)
    firsts = {}
    for r in anomaly:
        firsts.setdefault(r["machine_id"], []).append(r)
    for rows in firsts.values():
        first = min(rows, key=lambda r: r["hour"])
        assert first["score"] is None and first["n_prior_edges"] == 0
    clusters = M.task_behaviour_clusters(spark, folder).collect()
    assert all(0 <= r["cluster"] < 8 for r in clusters)
    assert len({(r["machine_id"], r["task"]) for r in clusters}) == len(clusters)


def test_clusters_are_assigned_without_joining_edges_again(spark, case):
    folder, _, _ = case
    assert "Join" not in M.task_behaviour_clusters(spark, folder)._jdf.queryExecution().toString()


def test_machine_baseline_drift(spark, case):
    folder, o, _ = case
    per = defaultdict(Counter)
    for m, at, _, _, _, _, t, _ in o.edges:
        if at is not None:
            per[(m, naive(at).date())][t] += 1
    first = {}
    for m, day in per:
        first[m] = min(first.get(m, day), day)
    expected = {}
    for (m, day), counts in per.items():
        base = per[(m, first[m])]
        n, nb = sum(counts.values()), sum(base.values())
        types = set(counts) | set(base)
        tv = 0.5 * sum(abs(counts[t] / n - base[t] / nb) for t in types)
        expected[(m, day)] = (n, first[m], tv)
    got = {(r["machine_id"], r["day"]): (r["n_edges"], r["baseline_day"], r["drift"])
           for r in Q.machine_baseline_drift(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (n, base_day, tv) in expected.items():
        assert got[key][:2] == (n, base_day)
        assert got[key][2] == pytest.approx(tv, abs=1e-9)
