"""Streaming jobs: restarts, replays and agreement with the batch jobs."""

import datetime as dt
import os

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import SINCE, Oracle, decode, is_announcement, parse_machine, topic_machine

FOLDER = "sf0.01"
PARTS = 4


def naive(v):
    if v is None:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def split_messages(folder, target, parts=PARTS):
    """Write the messages table as ``parts`` files, oldest first, one per batch."""
    table = pq.read_table(f"{folder}/messages.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    chunks = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        chunks.append(chunk.to_pylist())
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return chunks


def expected_stream_edges(chunks):
    """Edges the monitor should emit when each chunk is one micro-batch."""
    registered = set()
    out = Counter()
    for rows in chunks:
        for r in rows:
            if is_announcement(r["topic"]):
                m, at, err = parse_machine(r)
                if err is None and at >= SINCE:
                    registered.add(m)
        routed = [r for r in rows if topic_machine(r["topic"]) in registered]
        o = Oracle.__new__(Oracle)
        o.vertices, o.edges, o.rejects = [], [], []
        for r in routed:
            doc, err = decode(r["value"])
            if err is None:
                from oracle import load
                o._walk(dict(r, machine_id=topic_machine(r["topic"])), load(doc))
        out.update((m, k, s, d) for m, _, k, _, s, d, _, _ in o.edges)
    return out


def test_fail_mode_writes_nothing(spark, scratch):
    from tracegraph.operators.records import InvalidRecordError
    from tracegraph.plans.jobs import ProvenanceJob
    folder = data_dir(FOLDER)
    job = ProvenanceJob(spark, folder, mode="fail")
    with pytest.raises(InvalidRecordError):
        job.write_outputs(f"{scratch}/out")
    written = [f for _, _, files in os.walk(f"{scratch}/out") for f in files
               if f.endswith(".parquet")]
    assert written == []
