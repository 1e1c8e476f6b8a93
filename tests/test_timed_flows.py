"""Searches along time-respecting paths against a plain relaxation of every edge."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from conftest import data_dir
from oracle import Oracle, parse_date
from test_reports import naive
from tracegraph.operators.timed_flows import causes_and_effects, first_exits

START = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def plain_exits(steps, exits):
    """Best (left_at, exit) of each vertex, by relaxing all steps until nothing changes."""
    best, leaving = {}, defaultdict(list)
    for step in steps:
        leaving[step[0]].append(step)
    changed = True
    while changed:
        changed = False
        for step in steps:
            _, dst, at = step
            ways = [(at, exits[dst])] if dst in exits else []
            ways += [best[s] for s in leaving[dst] if s[2] >= at and s in best]
            if ways and (step not in best or min(ways) < best[step]):
                best[step], changed = min(ways), True
    result = {}
    for (src, _, _), way in best.items():
        result[src] = min(result.get(src, way), way)
    return result


def plain_attack_graph(incidents, events):
    """{(incident, event number): (is_cause, is_effect)}; events are (machine, src, dst, at)."""
    found = {}
    for incident, machine, opened, closed in incidents:
        core = {i for i, (m, _, _, at) in enumerate(events) if m == machine and opened <= at and (closed is None or at < closed)}
        reached = []
        for back in (True, False):
            own, new = set(core), list(core)
            while new:
                _, src, dst, at = events[new.pop()]
                for i, (_, s, d, t) in enumerate(events):
                    if i not in own and (d == src and t <= at if back else s == dst and t >= at):
                        own.add(i)
                        new.append(i)
            reached.append(own)
        for i in reached[0] | reached[1]:
            found[incident, i] = (i in reached[0], i in reached[1])
    return found


def test_first_exits_of_random_graphs(spark):
    rng = random.Random(2)
    steps, exits = [], {}
    for graph in range(6):
        own = [100 * graph + v for v in range(14)]
        exits |= {v: f"exit {rng.randrange(5)}" for v in own[:3]}
        steps += {(rng.choice(own), rng.choice(own), START + dt.timedelta(seconds=rng.randrange(12))) for _ in range(10 + 8 * graph)}
    got = {r.vid: (r.left_at.replace(tzinfo=dt.timezone.utc), r.exit) for r in first_exits(
        spark.createDataFrame(steps, "src_vid bigint, dst_vid bigint, at timestamp"),
        spark.createDataFrame(list(exits.items()), "vid bigint, exit string")).collect()}
    assert got == plain_exits(steps, exits) and len(got) > 20


def test_causes_and_effects_in_random_graphs(spark):
    rng = random.Random(6)
    events = [(f"m{g}", f"{g if rng.random() < 0.9 else 0} {rng.randrange(12)}", f"{g} {rng.randrange(12)}", START + dt.timedelta(seconds=rng.randrange(40)))
              for g in range(4) for _ in range(25)]
    incidents = [(i, f"m{i % 5}", START + dt.timedelta(seconds=rng.randrange(40)), None) for i in range(3)]
    incidents += [(i, f"m{i % 4}", START + dt.timedelta(seconds=5 * i), START + dt.timedelta(seconds=5 * i + 3)) for i in range(3, 9)]
    rows = [(*e, i) for i, e in enumerate(events)] + [("m1", "a", "b", None, -1)]
    got = causes_and_effects(spark.createDataFrame(incidents, "incident_id bigint, machine_id string, opened_at timestamp, closed_at timestamp"),
                             spark.createDataFrame(rows, "machine_id string, src string, dst string, happened_at timestamp, number int")).collect()
    assert {(r.incident_id, r.number): (r.is_cause, r.is_effect) for r in got} == plain_attack_graph(incidents, events)
    assert len({(r.incident_id, r.number) for r in got}) == len(got) > 100


@pytest.fixture(scope="module")
def case():
    folder = data_dir("sf0.001")
    o = Oracle(folder)
    events = {}
    for m, _, k, sec, s, d, t, attrs in o.edges:
        at = parse_date(dict(attrs).get("cf:date"))
        if at is not None:
            events[m, k, sec, s, d, t] = min(naive(at), events.get((m, k, sec, s, d, t), naive(at)))
    return folder, o, events
