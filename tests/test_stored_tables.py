"""Compacted edge history and typed tables against plain versions."""

import datetime as dt
import random
import re
from collections import defaultdict

from conftest import data_dir
from oracle import parse_date
from tracegraph.operators.compaction import compact_edges
from tracegraph.operators.typed_tables import column_names

START = dt.datetime(2026, 3, 4)


def influences(edges):
    """Pairs of vertices joined by paths whose times never decrease; edges are (src, dst, at)."""
    pairs = set()
    for start in {s for s, _, _ in edges}:
        reached = {start: None}
        changed = True
        while changed:
            changed = False
            for s, d, at in edges:
                if s in reached and (reached[s] is None or reached[s] <= at) and (d not in reached or reached[d] is not None and at < reached[d]):
                    reached[d], changed = at, True
                if s in reached and (reached[s] is None or reached[s] <= at):
                    pairs.add((start, d))
    return pairs


def plain_runs(events):
    series = defaultdict(lambda: defaultdict(int))
    for m, s, d, t, at in events:
        series[m, s, d, t][at] += 1
    rows = []
    for (m, s, d, t), counts in series.items():
        if None in counts:
            rows.append((m, s, d, t, None, None, counts.pop(None)))
        runs = []
        for at in sorted(counts):
            apart = not runs or any(m2 == m and (s2, d2) != (s, d) and (d2 == s or s2 == d) and x is not None and runs[-1][-1] <= x <= at
                                    for m2, s2, d2, _, x in events)
            if apart:
                runs.append([])
            runs[-1].append(at)
        rows += [(m, s, d, t, r[0], r[-1], sum(counts[x] for x in r)) for r in runs]
    return sorted(rows, key=str)


def test_runs_of_random_histories(spark):
    rng = random.Random(9)
    events = [(f"m{k % 3}", rng.choice("abcdefgh"), rng.choice("abcdefgh"), rng.choice(["read", "read", "write"]),
               START + dt.timedelta(seconds=rng.randrange(300)) if rng.random() < 0.95 else None) for k in range(30)]
    for m, s, d, t, at in list(events):
        events += [(m, s, d, t, at and at + dt.timedelta(seconds=rng.randrange(40))) for _ in range(6)]
    frame = spark.createDataFrame([(*e[:4], e[4] and e[4].replace(tzinfo=dt.timezone.utc)) for e in events],
                                  "machine_id string, src string, dst string, w3c_type string, happened_at timestamp")
    got = sorted((tuple(r) for r in compact_edges(frame).collect()), key=str)
    assert got == plain_runs(events)
    assert len(got) < len(set(events)) - 20 and sum(r[-1] for r in got) == len(events)
    for m in ("m0", "m1", "m2"):
        whole = influences([(s, d, at) for n, s, d, _, at in events if n == m and at])
        for end in (4, 5):
            assert influences([(r[1], r[2], r[end]) for r in got if r[0] == m and r[4]]) == whole


def plain_type(values):
    number = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?")
    for name, fits in {
            "boolean": lambda v: v in ("true", "false"),
            "bigint": lambda v: number.fullmatch(v) and "." not in v and -2**63 <= int(v) < 2**63,
            "double": lambda v: number.fullmatch(v) and len(re.sub("[^0-9]", "", v)) <= 15,
            "timestamp": lambda v: parse_date(v) is not None}.items():
        if values and all(fits(v) for v in values):
            return name
    return "string"


def test_column_names_differ_in_more_than_case():
    assert column_names(["ID", "cf:a", "cf:A"], ["id"]) == {"ID": "ID~2", "cf:A": "cf:A", "cf:a": "cf:a~2"}
