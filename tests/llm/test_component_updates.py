"""Components kept up to date as links are found, against labelling all links at once."""

import random

from tracegraph.llm.near_duplicates import _extended


def test_later_links_join_components(spark):
    rng = random.Random(3)
    labels, least = None, {}
    for size in (30, 12):
        links = [tuple(sorted(rng.sample(range(120), 2))) for _ in range(size)]
        labels = _extended(labels, spark.createDataFrame(links, "a bigint, b bigint"))
        for a, b in links:
            a, b = least.setdefault(a, a), least.setdefault(b, b)
            least = {node: min(a, b) if c in (a, b) else c for node, c in least.items()}
        assert sorted(map(tuple, labels.collect())) == sorted(least.items())
