"""Groups of vertices that influence each other, against plain reachability."""

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from tracegraph.operators.cycles import strong_components


def reached(links):
    """Everything that each node reaches over one link or more."""
    out = defaultdict(set)
    for a, b in links:
        out[a].add(b)
    result = {}
    for start in {x for link in links for x in link}:
        seen, stack = set(), [start]
        while stack:
            for b in out[stack.pop()] - seen:
                seen.add(b)
                stack.append(b)
        result[start] = seen
    return result


def plain_groups(links):
    far = reached(links)
    return {a: frozenset({a} | {b for b in far[a] if a in far[b]}) for a in far}


def found_groups(spark, links):
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    rows = strong_components(frame).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


@pytest.mark.parametrize("seed, n, m", [(1, 60, 90), (2, 60, 110)])
def test_random_graphs(spark, seed, n, m):
    rng = random.Random(seed)
    links = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    links += [(100, 101), (101, 100), (101, 102), (103, 103)] + links[:5]
    expected, got = plain_groups(links), found_groups(spark, links + [(None, 1), (2, None)])
    assert {a: min(g) for a, g in expected.items()} == {a: got.get(a, a) for a in expected}
    assert max(map(len, expected.values())) > 2
    turned = found_groups(spark, [(b, a) for a, b in links])
    assert all(turned.get(a, a) == got.get(a, a) for a in expected)


def test_long_chain_and_ring(spark):
    ring = list(range(1000, 1400))
    random.Random(3).shuffle(ring)
    links = list(zip(ring, ring[1:] + ring[:1])) + [(i, i + 1) for i in range(400)] + [(400, ring[0])]
    got = found_groups(spark, links)
    assert {got[x] for x in ring} == {1000}
    assert all(got.get(i, i) == i for i in range(401))


def test_no_links(spark):
    assert found_groups(spark, [(1, 1)]) == found_groups(spark, []) == {}
