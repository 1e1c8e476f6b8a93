"""Totals of the activity store against exact counts."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import product

from conftest import data_dir
from tracegraph.operators.activity_store import activity_totals, add_activity
from tracegraph.plans.queries import fresh_machine_vertices

START = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
SCHEMA = "machine_id string, id string, w3c_type string, received_at timestamp"


def exact(rows):
    records, vertices = Counter(), defaultdict(set)
    for machine, key, kind, at in rows:
        if at is not None:
            hour = at.replace(minute=0, second=0, microsecond=0, tzinfo=None)
            for keep in product((True, False), repeat=3):
                group = tuple(v if k else None for v, k in zip((machine, kind, hour), keep))
                records[group] += 1
                vertices[group].add((machine, key))
    return {g: (n, len(vertices[g])) for g, n in records.items()}


def totals(spark, store):
    rows = activity_totals(spark, store).collect()
    found = {(r.machine_id, r.w3c_type, r.hour and r.hour.astimezone(dt.timezone.utc).replace(tzinfo=None)): (r.n_records, r.n_vertices) for r in rows}
    assert len(found) == len(rows)
    return found


def test_batches_in_any_order(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.choice(["m", "m1"]), rng.choice(["", "1"]) + str(rng.randrange(300)), rng.choice(["file", "task"]),
             START + dt.timedelta(minutes=rng.randrange(300)) if rng.random() < 0.95 else None) for _ in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    add_activity(frame, f"{scratch}/whole", 0)
    rng.shuffle(rows)
    for batch, start in ((2, 0), (0, 700), (1, 1500), (0, 700)):
        end = {0: 700, 700: 1500, 1500: 3000}[start]
        add_activity(spark.createDataFrame(rows[start:end], SCHEMA), f"{scratch}/parts", batch)
    assert totals(spark, f"{scratch}/whole") == totals(spark, f"{scratch}/parts") == exact(rows)


def test_many_vertices_are_estimated(spark, scratch):
    frame = spark.range(300_000).selectExpr("'m' as machine_id", "cast(id % 150000 as string) as id", "'file' as w3c_type",
                                            "timestamp_seconds(1772600000 + id % 7200) as received_at")
    add_activity(frame, f"{scratch}/many", 0)
    records, vertices = totals(spark, f"{scratch}/many")[None, None, None]
    assert records == 300_000 and abs(vertices - 150_000) < 0.05 * 150_000


def test_no_activity(spark, scratch):
    add_activity(spark.createDataFrame([], SCHEMA), f"{scratch}/none", 0)
    add_activity(spark.createDataFrame([("m", "a", "file", START)], SCHEMA), f"{scratch}/none", 1)
    assert set(totals(spark, f"{scratch}/none").values()) == {(1, 1)}
